"""Values at the edge of their types, large backlogs and publishing order, on invented rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from smartfleet.schema import FEED_SCHEMA
from smartfleet.sources.kafka_sink import in_send_order
from smartfleet.streaming import jobs

DAY = 86_400_000


def line(time, vault=1000, temperature="30.0", failure="0", serial="S1") -> str:
    return ",".join([str(time), serial, "M", failure, str(vault), *[""] * 20, str(temperature), *[""] * 13])


def write_feed(spark, folder: str, messages: list[tuple[int, int, str]], files: int | None = None) -> str:
    rows = spark.createDataFrame(messages, "partition int, offset long, value string")
    rows = rows.select(F.lit(b"1").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"), "partition", "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    rows = rows.select(*FEED_SCHEMA.fieldNames())
    (rows.repartitionByRange(files, "offset", "partition") if files else rows.coalesce(1)).write.parquet(f"{folder}/feed_messages.parquet")
    return folder


def test_a_backlog_of_many_files_loses_no_rows(spark, tmp_path):
    """One partition lags by days; the same records as one file and as several hundred."""
    messages = [(p, i, line((i // 40 - 6 * p + 10) * DAY, 1000 + p, 20 + i % 9, "1", f"D{i}") + "\n") for p in (0, 1) for i in range(400)]
    messages += [(0, 400, line(60 * DAY, failure="1") + "\n")]
    results = []
    for name, files in (("one", None), ("many", 300)):
        folder = write_feed(spark, str(tmp_path / name), messages, files)
        results.append([sorted(map(str, job(spark, folder).collect())) for job in (jobs.stream_q1_1d, jobs.stream_q2_1d)])
    assert results[0] == results[1] and all(results[0])


def test_published_records_follow_their_offsets(spark):
    records = spark.range(500).select((F.col("id") % 3).cast("int").alias("partition"), (499 - F.col("id")).alias("offset")).repartition(7)
    sent = in_send_order(records).withColumn("task", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()).orderBy("place").collect()
    for partition in range(3):
        own = [r for r in sent if r.partition == partition]
        assert len({r.task for r in own}) == 1 and [r.offset for r in own] == sorted(r.offset for r in own)
