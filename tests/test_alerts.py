"""Counter alerts do not depend on how the feed is cut or on restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from smartfleet.streaming.alerts import run_counter_alerts, stream_error_counter_alerts


def test_restarts_and_repeated_records_add_no_alerts(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    records = spark.read.parquet(f"{tables}/feed_messages.parquet")
    middle = records.approxQuantile("offset", [0.5], 0.0)[0]
    feed, table, checkpoint = (str(tmp_path / name) for name in ("feed", "alerts", "checkpoint"))
    early = records.where(F.col("offset") <= middle)
    resent = early.withColumn("offset", F.col("offset") + 1_000_000)
    for part in (early, records.where(F.col("offset") > middle), resent):
        part.coalesce(1).write.mode("append").parquet(feed)
        run_counter_alerts(spark, feed, table, checkpoint)
    got = spark.read.parquet(table)
    want = stream_error_counter_alerts(spark, tables)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() > 0
