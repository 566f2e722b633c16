"""Live reports against the batch reports, for feeds that arrive in any pieces."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from smartfleet.operators.impute import impute_running
from smartfleet.streaming.live import LiveReports

DAY = 86_400_000
BASE = 19448 * DAY  # 2023-04-01


def invented_messages(partition: int, days: range, latest: int) -> list[tuple[int, int, bytes]]:
    """Made-up telemetry: one message per day, with missing temperatures, failures, rows up to ``latest`` days late and a broken line."""
    draw, messages = random.Random(partition), []
    for offset, day in enumerate(days):
        lines = ["broken,line"]
        for i in range(40):
            f = [""] * 39
            f[0], f[1], f[2] = str(BASE + (day - draw.choice([0, 0, 0, latest])) * DAY), f"S{draw.randrange(50)}", draw.choice(["A", "B"])
            f[3], f[4], f[25] = draw.choice("0001"), str(draw.choice([1000, 1001, 1020, 1021, 7, *range(1002, 1012)])), draw.choice(["", "31.0", "40.5", "x", "29.125"])
            lines.append(",".join(f))
        messages.append((partition, offset, "".join(line + "\n" for line in lines).encode()))
    return messages


def add_file(folder: str, number: int, messages: list[tuple[int, int, bytes]]) -> None:
    os.makedirs(folder, exist_ok=True)
    partitions, offsets, values = zip(*messages)
    n = len(values)
    columns = {
        "key": pa.array([b"k"] * n, pa.binary()), "value": pa.array(values, pa.binary()), "topic": ["smart-feed"] * n, "partition": pa.array(partitions, pa.int32()),
        "offset": pa.array(offsets, pa.int64()), "timestamp": pa.array([0] * n, pa.timestamp("us", tz="UTC")), "timestampType": pa.array([0] * n, pa.int32()),
    }
    path = f"{folder}/part-{number:03d}.parquet"
    pq.write_table(pa.table(columns), path)
    os.utime(path, (1_700_000_000 + number * 10,) * 2)


def as_set(rows) -> set[tuple]:
    found = [(*r[:8], str(r.disks)) for r in rows.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture()
def pieces() -> list[list[tuple[int, int, bytes]]]:
    """Messages of three partitions; the last one lags by all days of the others."""
    one, two, slow = (invented_messages(p, range(12), latest=1) for p in range(3))
    return [one[:5] + two[:2], two[2:] + one[5:], slow[:6], slow[6:]]


def test_late_rows_are_counted_one_by_one_after_a_restart(spark, tmp_path):
    """With the fastest partition closing windows, fifty late rows of one vault count as fifty."""
    line = lambda day, vault: ",".join([str(BASE + day * DAY), "S", "M", "1", str(vault), *[""] * 34]) + "\n"
    batches = [[line(0, 1001)], [line(5, 1001)], [line(0, 1003)] * 50 + [line(9, 1001)]]
    for number, lines in enumerate(batches):
        add_file(str(tmp_path / "feed"), number, [(0, number, "".join(lines).encode())])
        reports = LiveReports(str(tmp_path / "out"), close_by="fastest")
        reports.run(spark, str(tmp_path / "feed"))
    late = {(r.batch, r.stage): r.rows for r in reports.progress(spark).where("stage like 'late%'").collect()}
    assert late == {(2, "late_q1_1d"): 50, (2, "late_q1_3d"): 50, (2, "late_q2_1d"): 50, (2, "late_q2_3d"): 50}
    closed = reports.closed(spark).where(f"window_days = 1 and ts = {BASE + DAY}").collect()
    assert [(r["query"], r.vault_id, r["count"]) for r in sorted(closed)] == [(1, 1001, 1), (2, 1001, 1)]


def test_imputation_goes_on_from_earlier_states(spark):
    draw = random.Random(3)
    rows = [(draw.randrange(3), i, draw.choice([None, 20.0, 31.5, 40.125])) for i in range(600)]
    frame = lambda part: spark.createDataFrame(part, "key int, i long, temperature double")
    whole = {r.i: r.temperature for r in impute_running(frame(rows), "key", ["i"]).collect()}
    states, found = {}, {}
    for part in (rows[:7], rows[7:300], rows[300:]):
        for r in sorted(impute_running(frame(part), "key", ["i"], initial=states, state="state", partitions=4).collect(), key=lambda r: r.i):
            found[r.i], states[r.key] = r.temperature, r.state
    assert found == whole
