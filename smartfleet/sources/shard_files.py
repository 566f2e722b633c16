"""CSV shard files: header skipping, shard tagging and file streams.

A shard file has a header on line 1 followed by telemetry lines in arrival
order.  Many files live in one directory per delivery shard (``dcK/name.csv``),
so the shard is the first component of the file's relative path; or each shard
is one large file (``reports-clusterK.csv``) in a common folder.  Large files are
read in splits; a line's number comes from its place in the split and the lines
of the splits before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smartfleet.session import ensure_utc


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shard_of(file_name) -> Column:
    """Text of a relative file path before its first ``/``."""
    return F.substring_index(_col(file_name), "/", 1)


def strip_cr(line) -> Column:
    """Remove one trailing carriage return (a plain suffix test, no regular expression)."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def body_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines after each file's header, one trailing carriage return removed.

    Input columns: file_name, line_no, line.  Output: shard, file_name,
    line_no, line and the columns in ``keep``.  Blank, junk and repeated lines
    pass unchanged.
    """
    return lines.where(F.col("line_no") > 1).select(
        shard_of("file_name").alias("shard"),
        "file_name",
        "line_no",
        strip_cr("line").alias("line"),
        *keep,
    )


def union_shards(lines: DataFrame) -> DataFrame:
    """All shard directories as one input tagged with the shard (UNION ALL, no order)."""
    return body_lines(lines)


def _relative_name(folders: int) -> Column:
    """Path of a row's file relative to ``folders`` directories above it."""
    return F.substring_index(F.col("_metadata.file_path"), "/", -1 - folders)


def _split_lines(text: DataFrame, folders: int) -> DataFrame:
    return text.select(
        _relative_name(folders).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )


def split_sizes(text: DataFrame, folders: int = 1) -> DataFrame:
    """One row per split of text files: file_name, modified_at, _start, _first (id of its first row), _lines."""
    return _split_lines(text, folders).groupBy("file_name", "_start").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"), F.max("modified_at").alias("modified_at")
    )


def number_split_lines(text: DataFrame, folders: int = 1, sizes: DataFrame | None = None) -> DataFrame:
    """Lines of text files read in splits, numbered within each file: file_name, line_no, line, modified_at.

    ``text`` is what Spark's text source gives.  One task reads a split from
    start to end, so row ids grow with the lines in it.  Only one row per split
    is exchanged, which says where the split starts and what number its first line has.
    ``sizes`` are the :func:`split_sizes` of ``text``, where the caller has them.
    """
    split = _split_lines(text, folders)
    sizes = split_sizes(text, folders) if sizes is None else sizes
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file_name", "_start", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    # One row per split of about 128 MB: 100 TB make 800,000 of them, some 50 MB.
    placed = split.join(F.broadcast(starts), ["file_name", "_start"])
    return placed.select("file_name", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line", "modified_at")


def shard_glob(root: str) -> str:
    return f"{root.rstrip('/')}/*/*.csv"


def read_shard_files(spark: SparkSession, root: str, flat: bool = False) -> DataFrame:
    """Read every ``root/<shard>/*.csv`` file, or with ``flat`` every ``root/*.csv``, into numbered lines.

    The files must not change while they are read.
    """
    ensure_utc(spark)
    text = spark.read.text(f"{root.rstrip('/')}/*.csv" if flat else shard_glob(root), lineSep="\n")
    return number_split_lines(text, folders=0 if flat else 1)


def stream_shard_text(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Shard files as a stream of raw lines; new files are taken in modification-time order.

    Each micro-batch gives numbered lines with :func:`number_split_lines`.
    Without ``max_files_per_trigger`` all files that wait are one micro-batch.
    """
    ensure_utc(spark)
    reader = spark.readStream.option("latestFirst", False).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(shard_glob(root)).select("value", "_metadata")
