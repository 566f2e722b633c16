"""Packing consecutive lines into feed messages of at most 500 lines.

A shard's lines are numbered in (file_name, line_no) order without a window
over the whole shard: lines are numbered within their file (files are small),
and each file's starting position comes from a running sum over the per-file
line counts, a table with one row per file.  Messages are then groups of at
most ``size`` lines, so every group is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MESSAGE_LINES = 500


def shard_positions(lines: DataFrame) -> DataFrame:
    """Add ``pos``: 0-based position of each line in its shard, in (file_name, line_no) order.

    Input columns: shard, file_name, line_no, line.
    """
    in_file = Window.partitionBy("file_name").orderBy("line_no")
    numbered = lines.withColumn("_i", F.row_number().over(in_file) - 1)
    per_file = lines.groupBy("shard", "file_name").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = per_file.select(
        "file_name", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    return numbered.join(starts, "file_name").select(
        "shard", "file_name", "line_no", "line", (F.col("_start") + F.col("_i")).alias("pos")
    )


def pack_messages(lines: DataFrame, size: int = MESSAGE_LINES) -> DataFrame:
    """Cut each shard's lines into consecutive messages of ``size`` lines.

    Output: shard, batch (0-based), lines, value -- the lines of the message,
    each followed by a line feed.  Splitting the concatenated values of a
    shard on line feeds gives back its lines.
    """
    return pack_positioned(shard_positions(lines), size)


def pack_positioned(lines: DataFrame, size: int = MESSAGE_LINES) -> DataFrame:
    """Like :func:`pack_messages` for lines that have their position in the shard (shard, pos, line)."""
    positioned = lines.withColumn("batch", F.floor(F.col("pos") / size).cast("long"))
    grouped = positioned.groupBy("shard", "batch").agg(
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.sort_array(F.collect_list(F.struct("pos", "line"))).alias("_l"),
    )
    return grouped.select(
        "shard",
        "batch",
        "lines",
        F.concat(F.array_join(F.transform("_l", lambda e: e["line"]), "\n"), F.lit("\n")).alias("value"),
    )


def as_feed_records(packed: DataFrame, topic: str = "smart-feed") -> DataFrame:
    """Packed messages as feed records: one partition per shard, offsets in batch order.

    The partition is the shard's number (``dc2`` -> 2); the key is
    ``shard-batch`` text and carries no meaning.
    """
    return packed.select(
        F.concat_ws("-", "shard", F.col("batch").cast("string")).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.regexp_extract("shard", r"([0-9]+)$", 1).cast("int").alias("partition"),
        F.col("batch").alias("offset"),
    )
