"""Exactly-once report sinks for micro-batches.

``foreachBatch`` may re-run a batch after a failure, so every batch writes to
its own folder ``batch=<id>`` with overwrite: a re-run replaces its own output
and never duplicates it.  The header of a text report is written by the first
batch that has rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def earlier_batches(spark: SparkSession, folder: str, batch_id: int) -> bool:
    """Whether ``folder`` holds the output of a batch before ``batch_id``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return False
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and int(name[6:]) < batch_id:
            return True
    return False


def batches_done(spark: SparkSession, folder: str) -> int:
    """Number after the last batch that is completely written to ``folder``."""
    fs, p = _fs(spark, folder)
    done = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(p, "batch=*/_SUCCESS")) if fs.exists(p) else []
    return max((int(st.getPath().getParent().getName()[6:]) + 1 for st in done), default=0)


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch={batch_id:012d}"


def write_batch_lines(lines: DataFrame, folder: str, batch_id: int, sort_cols: list[str], header: str | None) -> None:
    """Write one batch's report lines, ordered, as one file (report batches are small)."""
    spark = lines.sparkSession
    body = lines.select(F.lit(1).alias("_part"), *sort_cols, "line")
    if header is not None and not earlier_batches(spark, folder, batch_id):
        head = spark.range(1).select(
            F.lit(0).alias("_part"), *[F.lit(None).alias(c) for c in sort_cols], F.lit(header).alias("line")
        )
        body = head.unionByName(body)
    ordered = body.coalesce(1).sortWithinPartitions("_part", *sort_cols)
    ordered.select("line").write.mode("overwrite").text(batch_path(folder, batch_id))


def write_batch_table(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(batch_path(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All batches of a typed table written by :func:`write_batch_table`."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    names = [f.name for f in schema.fields]
    return spark.read.parquet(folder).select(*names)
