"""Each disk's reports in time: what changed since the last one, and whether a failure is near."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smartfleet.schema import PROFILED_COLUMNS
from smartfleet.sources.tables import partitions_for

#: Reports that one task sorts; with all counters of a report and of the one before, about 1 kB each.
REPORTS_PER_TASK = 200_000


def finite(value) -> Column:
    """The value when it is a finite number, else null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def disk_reports(days: DataFrame) -> DataFrame:
    """One report per disk and report time, the first delivered, with counters that are finite or null.

    ``failed`` is true when any of the reports sent for that time carries a
    failure.  Rows stay partitioned by disk, so that windows over a disk's
    reports need no further shuffle.  Their number grows with the reports, so that
    a task never sorts much more than ``REPORTS_PER_TASK``.
    """
    values = F.struct(*[finite(c).alias(c) for c in PROFILED_COLUMNS])
    return (
        days.select("serial_number", "event_time", "seq", "failure", values.alias("_values"))
        .repartition(partitions_for(days, REPORTS_PER_TASK), "serial_number")
        .groupBy("serial_number", "event_time")
        .agg(
            F.min_by("_values", "seq").alias("_values"),
            F.coalesce(F.max(F.col("failure") == 1), F.lit(False)).alias("failed"),
        )
        .select("serial_number", "event_time", "failed", "_values.*")
    )


def with_neighbours(reports: DataFrame, horizon_days: int) -> DataFrame:
    """Add ``previous`` (the disk's counters one report earlier) and ``fails_soon``.

    ``fails_soon`` says that the disk reports a failure later than this report,
    by at most ``horizon_days``.  Both come from one sort, latest report first.
    """
    latest_first = Window.partitionBy("serial_number").orderBy(F.desc("event_time"))
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    next_failure = F.min(F.when(F.col("failed"), F.col("event_time"))).over(later)
    soon = next_failure <= F.col("event_time") + F.make_dt_interval(days=F.lit(horizon_days))
    return reports.select(
        "*",
        F.lead(F.struct(*PROFILED_COLUMNS)).over(latest_first).alias("previous"),
        F.coalesce(soon, F.lit(False)).alias("fails_soon"),
    )
