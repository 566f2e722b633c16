"""Upserting arriving report batches into a latest-state table.

Each micro-batch is merged into the current state and written as a new
version folder ``version=<batch id>``; readers take the highest version.  A
re-run of a batch after a failure rewrites the same version from the same
previous version, so the result does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.operators.upsert import STATE_COLUMNS, merge
from smartfleet.streaming.sinks import _fs
from smartfleet.streaming.start import start


def _versions(spark: SparkSession, table: str) -> list[int]:
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[8:]))
    return sorted(out)


def read_state(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The latest complete version of the state table (optionally before a version)."""
    versions = [v for v in _versions(spark, table) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{table.rstrip('/')}/version={versions[-1]:012d}").select(*STATE_COLUMNS)


def upsert_batch(spark: SparkSession, table: str, batch: DataFrame, version: int) -> None:
    """Merge ``batch`` into the state below ``version`` and write it as ``version``."""
    merged = merge(read_state(spark, table, before=version), batch)
    merged.write.mode("overwrite").parquet(f"{table.rstrip('/')}/version={version:012d}")


def upsert_stream(reports: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Merge every micro-batch of a report stream into the state table."""
    spark = reports.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, table, batch, batch_id)

    q = start(
        reports.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True})),
        spark,
    )
    q.awaitTermination()
    return q


def latest_state(spark: SparkSession, table: str) -> DataFrame:
    state = read_state(spark, table)
    if state is None:
        raise FileNotFoundError(f"no state version under {table}")
    return state.select(*STATE_COLUMNS).withColumn("ever_failed", F.col("ever_failed"))
