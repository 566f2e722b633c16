"""Trouble that plain counts hide: disks that fall silent, and vaults where failures pile up."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smartfleet.sources.tables import drive_days


def find_silences(days: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` days in which a disk that had not failed sent no report.

    A silence lasts until the disk's next report, or to the last day on which any
    disk reported.  ``vault_silences`` counts the silences that began in the same
    vault on the same day: many point to a broken collector, one to a lost disk.
    """
    day = F.to_date("event_time")
    last_day = days.agg(F.max(day)).first()[0]
    reported = days.groupBy("serial_number", day.alias("day")).agg(
        F.max_by(F.struct("vault_id", "model"), F.struct("event_time", "seq")).alias("at"), F.max(F.col("failure") == 1).alias("failed")
    )
    in_time = Window.partitionBy("serial_number").orderBy("day")
    before = reported.select(
        "serial_number",
        F.date_add("day", 1).alias("silent_from"),
        F.lead("day").over(in_time).alias("_next"),
        F.coalesce(F.max("failed").over(in_time), F.lit(False)).alias("_failed"),
        "at.*",
    )
    # A disk that does not return is silent on the last day too.
    until = F.coalesce("_next", F.date_add(F.lit(last_day).cast("date"), 1))
    silences = before.withColumn("days", F.date_diff(until, "silent_from")).where(~F.col("_failed") & (F.col("days") >= min_days))
    together = silences.groupBy(F.col("vault_id").alias("_vault"), F.col("silent_from").alias("_from")).agg(F.count(F.lit(1)).alias("vault_silences"))
    return silences.join(together, F.col("vault_id").eqNullSafe(F.col("_vault")) & (F.col("silent_from") == F.col("_from"))).select(
        "serial_number", "silent_from", "days", F.col("_next").isNotNull().alias("returned"), "vault_id", "model", "vault_silences"
    )


def silent_disks(spark: SparkSession, tables_dir: str, min_days: int = 3) -> DataFrame:
    """Disks that stopped reporting without a failure, and whether their vault fell silent with them."""
    return find_silences(drive_days(spark, tables_dir), min_days)


def strongest_period(days: pd.DataFrame) -> pd.DataFrame:
    """The period of one vault whose failures are least explained by its disks.

    ``days`` has a row per day with the vault's failures and those expected of its
    disk models, so it is bounded by the calendar.  Every first day is
    compared with all last days at once.
    """
    days = days.sort_values("day", ignore_index=True)
    failures, expected = (np.append(0, np.cumsum(days[c])) for c in ("failures", "expected"))
    failing = np.flatnonzero(days["failures"] > 0)
    best = None
    for i, first in enumerate(failing):
        last = failing[i:]
        n, e = failures[last + 1] - failures[first], expected[last + 1] - expected[first]
        score = np.where((n >= 2) & (n > e), np.round(n * np.log(n / e) - n + e, 9), -1)
        at = int(np.argmax(score))
        if score[at] >= 0 and (best is None or score[at] > best[-1]):
            best = (days["vault_id"][0], days["day"][first], days["day"][last[at]], int(n[at]), e[at], score[at])
    return pd.DataFrame([best] if best else [], columns=["vault_id", "first_day", "last_day", "failures", "expected", "score"])


def find_outbreaks(days: DataFrame) -> DataFrame:
    """Each vault's period in which failures exceed most what its number of disks and their models explain.

    A model's disks are expected to fail at the rate of its reports in the whole
    fleet.  The score compares failures with that expectation as a Poisson
    log-likelihood ratio.  A disk counts once a day and up to its first failure.
    """
    failed = F.coalesce(F.col("failure") == 1, F.lit(False))
    reports = (
        days.where("vault_id is not null")
        .groupBy("serial_number", F.to_date("event_time").alias("day"))
        .agg(F.min_by(F.struct("vault_id", "model"), F.struct(~failed, "seq")).alias("at"), F.max(failed).alias("failed"))
    )
    earlier = Window.partitionBy("serial_number").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    alive = reports.withColumn("_gone", F.coalesce(F.max("failed").over(earlier), F.lit(False))).where("not _gone")
    # From here on a row is a vault, day and model, however many disks that is.
    groups = alive.groupBy("at.vault_id", "day", "at.model").agg(F.count(F.lit(1)).alias("reports"), F.count_if("failed").alias("failures"))
    rates = groups.groupBy(F.col("model").alias("_model")).agg((F.sum("failures") / F.sum("reports")).alias("rate"))
    per_day = (
        groups.join(rates, F.col("model").eqNullSafe(F.col("_model")))
        .groupBy("vault_id", "day")
        .agg(F.sum("failures").alias("failures"), F.sum(F.col("reports") * F.col("rate")).alias("expected"))
    )
    return per_day.groupBy("vault_id").applyInPandas(strongest_period, "vault_id int, first_day date, last_day date, failures long, expected double, score double")


def failure_outbreaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vault's period in which more disks failed than their number and models explain."""
    return find_outbreaks(drive_days(spark, tables_dir))
