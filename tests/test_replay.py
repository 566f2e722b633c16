"""Shard files forwarded as they arrive, against packing them all at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from smartfleet.sources.feed import read_feed
from smartfleet.streaming import replay as replay_module
from smartfleet.streaming.replay import ShardReplay, replay_arriving_files

#: Lines of made-up shard files, in order of arrival; file names are not in that order.
FILES = [("dc0/z.csv", 7), ("dc1/a.csv", 3), ("dc0/b.csv", 0), ("dc0/a.csv", 13), ("dc1/c.csv", 2), ("dc2/x.csv", 1), ("dc0/c.csv", 5), ("dc1/b.csv", 9)]


def add_files(root, files, first=0):
    for i, (name, n) in enumerate(files, first):
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("header\r\n" + "".join(["\r\n", "same\n", f"{name} é {k}\n"][k % 3] for k in range(n)), encoding="utf-8", newline="")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def expected(size):
    lines = {}
    for name, n in FILES:
        lines.setdefault(name[:3], []).extend(["", "same", f"{name} é {k}"][k % 3] for k in range(n))
    return sorted((shard, i // size, len(part := all_[i : i + size]), "".join(f"{line}\n" for line in part)) for shard, all_ in lines.items() for i in range(0, len(all_), size))


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_any_split_into_batches_gives_the_same_messages(spark, tmp_path):
    add_files(tmp_path / "in", FILES)
    for name, files in (("one", None), ("three", 3)):
        replay = ShardReplay(str(tmp_path / name), size=5)
        replay.run(spark, str(tmp_path / "in"), files)
        assert rows(replay.messages(spark)) == [m for m in expected(5) if m[2] == 5]
        replay.end(spark)
        assert rows(replay.messages(spark)) == expected(5)
        sent = read_feed(spark, str(tmp_path / name / "feed")).select("partition", "offset", "value")
        assert rows(sent) == [(int(shard[2:]), number, value) for shard, number, _, value in expected(5)]
        with pytest.raises(ValueError, match="has ended"):
            replay.run(spark, str(tmp_path / "in"))


def test_lines_of_a_batch_stay_with_the_tasks(spark, tmp_path):
    """Only the table with one row per file is broadcast, however few the lines."""
    lines = spark.range(20).selectExpr("'dc0' AS shard", "'dc0/a.csv' AS file_name", "id + 2 AS line_no", "'text' AS line", "timestamp_seconds(0) AS modified_at")
    lines.write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    files = lines.groupBy("shard", "modified_at", "file_name").agg(F.count(F.lit(1)).alias("n"))
    placed = replay_module.placed_lines(lines, files, spark.createDataFrame([("dc0", 5)], "shard string, total long"))
    joins = [step for step in placed._jdf.queryExecution().executedPlan().toString().splitlines() if "HashJoin [file_name" in step]
    assert len(joins) == 1 and "BuildRight" in joins[0]
    assert sorted(r.pos for r in placed.collect()) == list(range(5, 25))


def test_the_text_of_a_batch_is_read_twice(spark, tmp_path):
    """Once to count the lines of its files, once to pack them."""
    add_files(tmp_path / "in", FILES)
    text, read = spark.read.text(str(tmp_path / "in/*/*.csv"), lineSep="\n").select("value", "_metadata"), spark.sparkContext.accumulator(0)
    batch = spark.createDataFrame(text.rdd.map(lambda row: read.add(1) or row), text.schema)
    replay = ShardReplay(str(tmp_path / "out"), size=5)
    replay.update(batch, 0)
    assert read.value == 2 * sum(n + 1 for _, n in FILES)
    replay.end(spark)
    assert rows(replay.messages(spark)) == expected(5)
    assert rows(spark.read.parquet(f"{tmp_path}/out/totals")) == [("dc0", 25, 0), ("dc1", 14, 0), ("dc2", 1, 0)]


def test_a_replay_goes_on_after_a_failure_and_a_restart(spark, tmp_path, monkeypatch):
    add_files(tmp_path / "in", FILES[:5])
    send, calls = replay_module.publish, []

    def failing(records, target):
        calls.append(target)
        if len(calls) == 2:
            raise OSError("made-up failure")
        send(records, target)

    monkeypatch.setattr(replay_module, "publish", failing)
    out = str(tmp_path / "out")
    with pytest.raises(Exception, match="made-up failure"):
        ShardReplay(out, size=4).run(spark, str(tmp_path / "in"), 2)
    ShardReplay(out, size=4).run(spark, str(tmp_path / "in"), 2)
    add_files(tmp_path / "in", FILES[5:], first=5)
    replay = ShardReplay(out, size=4)
    replay.run(spark, str(tmp_path / "in"), 2)
    replay.end(spark)
    assert rows(replay.messages(spark)) == expected(4)
    assert read_feed(spark, f"{out}/feed").count() == len(expected(4))


def test_files_without_lines_give_no_message(spark, tmp_path):
    add_files(tmp_path / "in", [("dc0/a.csv", 0)])
    assert replay_arriving_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 0
