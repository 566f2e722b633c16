"""Typed telemetry tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.functions.columns import present_temperature
from smartfleet.session import ensure_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a glob.

    A file stream watches a folder or a glob; a glob matching just one file
    lets a table kept as a single file be read as a stream.
    """
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        path = path.rstrip("/")
        return f"{path[:-1]}[{path[-1]}]"
    return path


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Raw lines are parsed with splits and regular expressions, which is the
    heaviest per-row work of the jobs; a table kept as one large row group is
    scanned by one task, and all of that work would run there.  Large inputs
    already arrive as many partitions and pass unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def partitions_for(df: DataFrame, rows_per_task: int, rows: int | None = None) -> int:
    """Shuffle partitions that leave a task about ``rows_per_task`` rows: the session's number, or more for large inputs.

    The rows are counted unless their number is given.
    """
    rows = df.count() if rows is None else rows
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))


def drive_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed daily disk reports (one row per disk and day as delivered)."""
    return read_table(spark, tables_dir, "drive_days")


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the CSV shard files: file_name, line_no, line, modified_at."""
    return spread(read_table(spark, tables_dir, "report_lines"))


def feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records with the Kafka columns (key, value, partition, offset, ...)."""
    return spread(read_table(spark, tables_dir, "feed_messages"))


def typed_readings(days: DataFrame) -> DataFrame:
    """Temperature readings of typed reports: rows with a vault; NaN is missing."""
    return days.where(F.col("vault_id").isNotNull()).withColumn(
        "temperature", present_temperature("temperature")
    )


def typed_failures(days: DataFrame) -> DataFrame:
    """Failure rows of typed reports: failure = 1 with a vault (null is no failure)."""
    return days.where((F.col("failure") == 1) & F.col("vault_id").isNotNull())
