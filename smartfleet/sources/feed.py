"""The telemetry feed: Kafka records of packed telemetry lines.

A record's value holds up to 500 telemetry lines, each ending in a line feed.
In production the feed is a Kafka topic read from its earliest offset; the
same records can be kept as Parquet files with Kafka's columns (key, value,
topic, partition, offset, timestamp, timestampType), which both readers
accept.  ``partition`` and ``offset`` give the arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet.schema import FEED_SCHEMA
from smartfleet.session import ensure_utc
from smartfleet.sources.tables import spread, stream_path


@dataclass(frozen=True)
class KafkaFeed:
    """Connection settings of the feed topic."""

    bootstrap_servers: str
    topic: str = "smart-feed"
    group_id: str | None = None
    extra: dict = field(default_factory=dict)

    def options(self, streaming: bool) -> dict:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
        }
        if not streaming:
            opts["endingOffsets"] = "latest"
        if self.group_id:
            opts["kafka.group.id"] = self.group_id
        opts.update(self.extra)
        return opts


def _raw(spark: SparkSession, source, streaming: bool, max_per_trigger: int | None) -> DataFrame:
    # Without an explicit limit a backlog is one micro-batch: the watermark moves
    # between micro-batches, and partitions that lag would lose rows to it.
    ensure_utc(spark)
    if isinstance(source, KafkaFeed):
        reader = spark.readStream if streaming else spark.read
        reader = reader.format("kafka").options(**source.options(streaming))
        if streaming and max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load()
    if streaming:
        reader = spark.readStream.schema(FEED_SCHEMA)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        return reader.parquet(stream_path(spark, source))
    return spread(spark.read.parquet(source))


def feed_records(
    spark: SparkSession, source, streaming: bool = False, max_per_trigger: int | None = None
) -> DataFrame:
    """Raw feed records (Kafka columns) from the earliest offset, batch or stream."""
    return _raw(spark, source, streaming, max_per_trigger)


def read_feed(
    spark: SparkSession, source, streaming: bool = False, max_per_trigger: int | None = None
) -> DataFrame:
    """Feed records with key and value decoded as UTF-8 text, nothing filtered or merged.

    Columns: partition, offset, key, value, timestamp.
    """
    return decode_records(feed_records(spark, source, streaming, max_per_trigger))


def decode_records(records: DataFrame) -> DataFrame:
    return records.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def unpack_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per telemetry line of each record: partition, offset, line_index, line.

    The value is split on line feeds; ``line_index`` is the position among the
    pieces, empty pieces counted; empty pieces yield no row.  A re-sent record
    yields its lines again under its own offset.  ``keep`` names further columns
    of the record to carry along.
    """
    keep = keep or []
    text = F.col("value").cast("string")
    return (
        records.select(
            *keep,
            "partition",
            "offset",
            F.posexplode(F.split(text, "\n", -1)).alias("line_index", "line"),
        )
        .where(F.col("line") != "")
        .select(*keep, "partition", "offset", F.col("line_index").cast("int").alias("line_index"), "line")
    )
