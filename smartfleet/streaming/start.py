"""Starting streaming queries with a chosen number of state partitions.

A stateful streaming query fixes its number of state partitions (the shuffle
partitions of its aggregations and stateful steps) when it first starts; a
restart keeps the number recorded in its checkpoint.  Every micro-batch then
touches every state partition, so the count should follow the cluster's
cores rather than a batch default sized for large one-off shuffles.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, spark: SparkSession, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with ``state_partitions`` (default: one per core of the cluster)."""
    n = state_partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)
