"""Publishing feed records to Kafka, with a file stand-in.

Spark's Kafka sink takes ``key``, ``value`` and optional ``topic`` and
``partition`` columns.  Where no broker is reachable the same records can be
written as Parquet with Kafka's columns, which the feed readers accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smartfleet.sources.feed import KafkaFeed


def in_send_order(records: DataFrame) -> DataFrame:
    """Records of each feed partition in one task and by offset, so that Kafka's offsets follow them."""
    return records.repartition("partition").sortWithinPartitions("partition", "offset")


def publish(records: DataFrame, target) -> None:
    """Write feed records (key, value, topic, partition, offset) to Kafka or to a folder."""
    if isinstance(target, KafkaFeed):
        (
            in_send_order(records).select("key", "value", "partition")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("topic", target.topic)
            .save()
        )
        return
    records.select(
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).write.mode("overwrite").partitionBy("partition").parquet(target)
