"""Data-quality operators: re-sent records, repeated reports, de-duplication, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smartfleet.schema import DAY_MS


def resent_records(records: DataFrame) -> DataFrame:
    """Feed records whose key and value equal those of an earlier record of the partition.

    Output: partition, offset, first_offset, value_bytes.  Records are grouped
    by SHA-256 digests of key and value (plus the value's length) rather than
    by the values themselves, so only narrow rows are shuffled; a digest
    collision between different values is not a practical concern.
    """
    digested = records.select(
        "partition",
        "offset",
        F.sha2(F.col("key").cast("binary"), 256).alias("_hk"),
        F.sha2(F.col("value").cast("binary"), 256).alias("_hv"),
        F.octet_length("value").cast("int").alias("value_bytes"),
    )
    group = ["partition", "_hk", "_hv", "value_bytes"]
    firsts = digested.groupBy(*group).agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    return (
        digested.join(firsts, group)
        .where(F.col("offset") > F.col("first_offset"))
        .select("partition", "offset", "first_offset", "value_bytes")
    )


def repeated_reports(days: DataFrame) -> DataFrame:
    """Disk and report-time groups with more than one row.

    Output: serial_number, event_time, rows, distinct_seq, identical (all rows
    equal in every column; NaN equals NaN, null equals null).  Groups are found
    with a narrow count first; only rows of repeated groups are compared.
    """
    keys = ["serial_number", "event_time"]
    repeated = days.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    rows = days.join(repeated, keys, "left_semi")
    whole = F.struct(*[F.col(c) for c in days.columns])
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("seq").alias("distinct_seq"),
        (F.count_distinct(whole) == 1).alias("identical"),
    )


def first_delivered(days: DataFrame) -> DataFrame:
    """One row per (serial_number, event_time): the one with the smallest seq.

    ``min_by`` is aggregated map-side, so a group of many copies costs one
    partial row per task.
    """
    cols = days.columns
    keys = ["serial_number", "event_time"]
    picked = days.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("seq")).alias("_row")
    )
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def arrival_lag(days: DataFrame, chunk_seq: int = 1_000_000) -> DataFrame:
    """Rows per shard and lag in days behind the latest earlier-delivered report.

    ``prior_max`` is the largest event_time among rows of the shard with a
    smaller seq.  A running maximum is associative, so it is computed without
    a window over a whole shard: copies sharing a seq are first collapsed
    with their count, seqs are cut into chunks of ``chunk_seq`` values, each
    chunk gets the maximum of all earlier chunks of its shard from a small
    per-chunk table, and the running maximum within a chunk is a bounded window.
    """
    distinct = days.groupBy("shard", "seq").agg(
        F.max(F.unix_millis("event_time")).alias("t"), F.count(F.lit(1)).alias("copies")
    )
    prior = prior_max_time(distinct, ["shard"], chunk_seq)
    lag = F.floor((F.col("prior_max") - F.col("t")) / F.lit(DAY_MS))
    lag_days = F.when(F.col("prior_max").isNull() | (lag < 0), F.lit(0)).otherwise(lag).cast("int")
    return prior.groupBy("shard", lag_days.alias("lag_days")).agg(F.sum("copies").cast("long").alias("rows"))


def prior_max_time(rows: DataFrame, partition_by: list[str], chunk_seq: int = 1_000_000) -> DataFrame:
    """Largest event time (epoch ms) among rows with a smaller ``seq`` in the same group.

    Input: ``partition_by`` columns, seq, t (epoch ms), copies (rows sharing the
    seq).  The running maximum is computed per chunk of ``chunk_seq`` seq values
    with a carry from all earlier chunks (one small row per chunk), so no
    window spans a whole group.  Output adds ``prior_max`` (null when none).
    """
    chunked = rows.withColumn("chunk", F.floor(F.col("seq") / chunk_seq))
    keys = [*partition_by, "chunk"]
    chunk_max = chunked.groupBy(*keys).agg(F.max("t").alias("cmax"))
    earlier = Window.partitionBy(*partition_by).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(*keys, F.max("cmax").over(earlier).alias("carry"))
    within = Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("local", F.max("t").over(within))
    return local.join(carry, keys).withColumn("prior_max", F.greatest("local", "carry")).drop("local", "carry", "chunk")
