"""Reconciling a run of the six feed reports, from feed line to written line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from smartfleet.operators.failures import windowed
from smartfleet.plans.feed import report_job
from smartfleet.schema import FAILURE_WINDOWS, TEMPERATURE_HEADER, TEMPERATURE_WINDOWS, VAULT_HI, VAULT_LO
from smartfleet.session import work_dir
from smartfleet.sources.sinks import folder_name


def _stage(query: int, days, stage: str, rows) -> Column:
    """One row of the audit."""
    return F.struct(
        F.lit(query).alias("query"),
        (days if isinstance(days, Column) else F.lit(days)).cast("int").alias("window_days"),
        F.lit(stage).alias("stage"),
        (rows if isinstance(rows, Column) else F.lit(rows)).cast("long").alias("rows"),
    )


def report_run_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all six reports over the feed and count the rows that each stage passed on.

    Stages: ``lines`` of the feed, ``parsed`` readings (1) or disk events (2),
    ``kept`` readings of the reported vaults or failures, ``results`` (a window
    and a vault), ``ranked`` results (2 only) and ``written`` lines, read back
    from the report folders.  A stage without rows counts 0.
    """
    out = out_dir or work_dir(spark, "report-audit")
    feed = Observation("feed")
    report_job(spark, tables_dir, 0, out, line_count=feed)
    parsed = spark.read.parquet(f"{out}/parsed")
    totals = parsed.agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("vault_id").between(VAULT_LO, VAULT_HI)).alias("in_range"),
        F.count_if("is_event").alias("events"),
        F.count_if("is_failure").alias("failures"),
    )
    per_run = [
        _stage(query, days, stage, rows)
        for query, windows, parsed_rows, kept_rows in ((1, TEMPERATURE_WINDOWS, "readings", "in_range"), (2, FAILURE_WINDOWS, "events", "failures"))
        for days, _ in windows
        for stage, rows in (("lines", feed.get["lines"]), ("parsed", F.col(parsed_rows)), ("kept", F.col(kept_rows)))
    ]
    counted = totals.select(F.inline(F.array(*per_run)))

    def by_window(rows: DataFrame, query: int, stage: str) -> DataFrame:
        found = rows.groupBy("window_days").agg(F.count(F.lit(1)).alias("n"))
        return found.select(F.inline(F.array(_stage(query, F.col("window_days"), stage, F.col("n")))))

    results = windowed(parsed.where("is_failure"), FAILURE_WINDOWS).select("window_days", "ts", "vault_id").distinct()
    counted = (
        counted.unionByName(by_window(spark.read.parquet(f"{out}/typed-q1"), 1, "results"))
        .unionByName(by_window(results, 2, "results"))
        .unionByName(by_window(spark.read.parquet(f"{out}/typed-q2"), 2, "ranked"))
    )
    for query, windows in ((1, TEMPERATURE_WINDOWS), (2, FAILURE_WINDOWS)):
        for days, _ in windows:
            lines = spark.read.text(f"{out}/{folder_name(query, days)}").where(F.col("value") != TEMPERATURE_HEADER)
            written = lines.agg(F.count(F.lit(1)).alias("n"))
            counted = counted.unionByName(written.select(F.inline(F.array(_stage(query, days, "written", F.col("n"))))))

    every = [_stage(1, days, "results", 0) for days, _ in TEMPERATURE_WINDOWS]
    every += [_stage(2, days, stage, 0) for days, _ in FAILURE_WINDOWS for stage in ("results", "ranked")]
    zeros = spark.range(1).select(F.inline(F.array(*every)))
    return counted.unionByName(zeros).groupBy("query", "window_days", "stage").agg(F.sum("rows").alias("rows"))
