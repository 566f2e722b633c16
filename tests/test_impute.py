"""Running-estimate imputation: hand-worked cases and a brute-force check at many partitions."""

from __future__ import annotations

import random

import numpy as np


from smartfleet.operators.impute import fill_values, impute_running


def brute_force(rows):
    """Sequential brute force: rows of (key, order, value); returns {(key, order): filled}."""
    out, states = {}, {}
    for key, order, x in sorted(rows, key=lambda r: (r[0], r[1])):
        s = states.get(key, 0.0)
        if x is None:
            out[(key, order)] = s
        else:
            out[(key, order)] = x
            states[key] = round((x + s) / 2.0, 3)
    return out


def _df(spark, rows):
    """Readings made up for the test: (key, order, temperature)."""
    return spark.createDataFrame(rows, "k int, o long, temperature double")


def test_hand_worked_sequence():
    values = [float("nan"), 20.0, 30.0, float("nan"), 25.0, float("nan")]
    filled, s = fill_values(values, 0.0)
    assert filled.tolist() == [0.0, 20.0, 30.0, 20.0, 25.0, 22.5]
    assert s == 22.5


def test_constant_input_settles_below_and_above():
    assert fill_values([23.0] * 60, 0.0)[1] == 22.999
    assert fill_values([23.0] * 60, 100.0)[1] == 23.001


def test_distributed_matches_sequential_with_keys_split_across_partitions(spark):
    rng = random.Random(7)
    rows = []
    for key in range(3):
        for o in range(400):
            x = None if rng.random() < 0.15 else float(rng.choice([20, 25, 31, 40, 255, -1]))
            rows.append((key, o, x))
    rows.append((1, 5, rows[405][2]))  # a repeated row (same key and order)
    df = _df(spark, rows)
    got = impute_running(df, "k", ["o"], partitions=17).collect()
    want = brute_force(rows)
    assert len(got) == len(rows)
    for r in got:
        assert r.temperature == want[(r.k, r.o)], (r.k, r.o)
        assert r.imputed == (next(x for k, o, x in rows if (k, o) == (r.k, r.o)) is None)


def test_partitions_that_never_meet_are_resolved_exactly(spark):
    # A long constant run keeps the two bounding trajectories apart in every partition.
    rows = [(0, o, None if o % 50 == 49 else 23.0) for o in range(600)]
    rows += [(1, o, None if o % 3 == 0 else 17.0) for o in range(300)]
    got = impute_running(_df(spark, rows), "k", ["o"], partitions=12).collect()
    want = brute_force(rows)
    assert all(r.temperature == want[(r.k, r.o)] for r in got)


def test_nan_counts_as_missing_and_null_keys_form_a_group(spark):
    rows = [(None, 0, 30.0), (None, 1, float("nan")), (2, 0, float("nan")), (2, 1, 10.0)]
    df = spark.createDataFrame(rows, "k int, o long, temperature double")
    got = {(r.k, r.o): (r.temperature, r.imputed) for r in impute_running(df, "k", ["o"], partitions=3).collect()}
    assert got == {(None, 0): (30.0, False), (None, 1): (15.0, True), (2, 0): (0.0, True), (2, 1): (10.0, False)}


def test_infinite_values_take_the_exact_path(spark):
    rows = [(0, o, float("inf") if o == 3 else (None if o % 4 == 0 else 20.0)) for o in range(40)]
    rows += [(1, o, None if o % 5 == 0 else 30.0) for o in range(40)]
    got = impute_running(_df(spark, rows), "k", ["o"], partitions=6).collect()
    want = brute_force(rows)
    assert all(r.temperature == want[(r.k, r.o)] for r in got)


def test_keys_spanning_arrow_batches(spark):
    rng = random.Random(11)
    rows = [(k, o, None if rng.random() < 0.3 else float(rng.randint(15, 50))) for k in (4, 5, 6) for o in range(120)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = impute_running(_df(spark, rows), "k", ["o"], partitions=5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = brute_force(rows)
    assert len(got) == len(rows)
    assert all(r.temperature == want[(r.k, r.o)] for r in got)


def test_rounding_uses_exact_binary_values():
    # 2.6745 lies just above the tie in binary, so it rounds up; 22.0625 is an exact tie.
    assert fill_values([5.349], 0.0)[1] == 2.675
    assert fill_values([44.125], 0.0)[1] == 22.062
    filled, s = fill_values(np.array([float("nan"), 5.349]), 0.0)
    assert filled.tolist() == [0.0, 5.349] and s == 2.675


def test_partition_count_follows_the_data(spark, data_root):
    from smartfleet.operators.impute import range_partitions

    cores = spark.sparkContext.defaultParallelism
    made_up = _df(spark, [(0, 0, 1.0)]).mapInPandas(lambda it: it, "k int, o long, temperature double")
    assert range_partitions(made_up) == cores
    table = spark.read.parquet(f"{data_root}/sf0.01/drive_days.parquet")
    assert range_partitions(table) >= cores
