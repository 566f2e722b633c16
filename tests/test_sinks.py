"""Report files, Kafka settings, replay round trip and the streaming report job."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from smartfleet.operators.packing import as_feed_records, pack_messages
from smartfleet.plans import  fleet
from smartfleet.sources.feed import KafkaFeed, unpack_messages
from smartfleet.sources.kafka_sink import publish
from smartfleet.sources.shard_files import body_lines
from smartfleet.sources.tables import report_lines
from smartfleet.streaming import jobs


def _text(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_kafka_options_read_from_earliest():
    f = KafkaFeed("broker:9092", "smart-feed", group_id="reports")
    opts = f.options(streaming=True)
    assert opts["subscribe"] == "smart-feed" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.group.id"] == "reports" and "endingOffsets" not in opts
    assert f.options(streaming=False)["endingOffsets"] == "latest"


def test_replay_round_trip_through_feed_files(spark, data_root):
    tables = f"{data_root}/sf0.01"
    body = body_lines(report_lines(spark, tables))
    packed = pack_messages(body)
    target = tempfile.mkdtemp(prefix="feed-")
    publish(as_feed_records(packed), target)
    back = unpack_messages(spark.read.parquet(target))
    want = body.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
    got = back.withColumn("shard", F.concat(F.lit("dc"), F.col("partition").cast("string"))).groupBy("shard").agg(
        F.count(F.lit(1)).alias("n")
    )
    blank = body.where(F.col("line") == "").count()
    assert sum(r.n for r in got.collect()) == sum(r.n for r in want.collect()) - blank
    assert packed.where(F.col("lines") > 500).count() == 0


def test_approximate_queries_stay_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    days = spark.read.parquet(f"{tables}/drive_days.parquet").where("vault_id IS NOT NULL")
    days = days.withColumn("ts", (F.floor(F.unix_millis("event_time") / 86400000) + 1) * 86400000)
    exact = {(r.ts, r.vault_id): r.n for r in days.groupBy("ts", "vault_id").agg(F.count_distinct("serial_number").alias("n")).collect()}
    est = fleet.approx_distinct_drives(spark, tables).collect()
    errs = [abs(r.disks_estimate - exact[(r.ts, r.vault_id)]) / exact[(r.ts, r.vault_id)] for r in est]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    temps = days.where("temperature IS NOT NULL AND NOT isnan(temperature)")
    groups = {}
    for r in temps.select("ts", "vault_id", "temperature").collect():
        groups.setdefault((r.ts, r.vault_id), []).append(r.temperature)
    for r in fleet.vault_temperature_quantiles(spark, tables).collect():
        values = sorted(groups[(r.ts, r.vault_id)])
        n = len(values)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_processing_time_streams_are_left_running(spark, data_root):
    tables = f"{data_root}/sf0.01"
    folder = tempfile.mkdtemp(prefix="feed-")
    spark.read.parquet(f"{tables}/feed_messages.parquet").coalesce(1).write.mode("append").parquet(folder)
    reports, query = jobs.run_report_streams(spark, folder, 2, trigger={"processingTime": "1 second"})
    try:
        assert query.isActive
        query.processAllAvailable()
        assert query.isActive and reports.closed(spark).count() > 0
    finally:
        query.stop()


def test_replay_gives_back_every_shard_line_in_order(spark, data_root):
    tables = f"{data_root}/odd"
    body = body_lines(report_lines(spark, tables))
    packed = pack_messages(body).collect()
    want = {}
    for r in body.orderBy("shard", "file_name", "line_no").collect():
        want.setdefault(r.shard, []).append(r.line)
    got = {}
    for r in sorted(packed, key=lambda r: (r.shard, r.batch)):
        got.setdefault(r.shard, []).append(r.value)
    assert set(got) == set(want)
    for shard, values in got.items():
        assert "".join(values).split("\n")[:-1] == want[shard]
        batches = [r for r in packed if r.shard == shard]
        assert sorted(r.batch for r in batches) == list(range(len(batches)))
        assert all(r.lines == 500 for r in batches if r.batch < len(batches) - 1)
