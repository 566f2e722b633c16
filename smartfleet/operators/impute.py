"""Running-estimate imputation of missing temperatures.

Per key (a delivery shard, a feed partition or a disk), in arrival order, a
state ``s`` starts at 0.  A present value ``x`` is kept and sets
``s = round3((x + s) / 2)``; a missing value is replaced by ``s`` and leaves it
unchanged.  Rounding at every step means partial results cannot be merged
like a sum, and the recurrence has to see the rows of a key in order.

Exact and parallel at any key size
----------------------------------
Rows are range-partitioned on (key, order) and sorted, so a key may span many
partitions and no key has to fit into one task.  The update
``s -> round3((x + s) / 2)`` is monotone in ``s`` (IEEE addition, halving and
round-to-nearest are all monotone), so a composition of updates is monotone
too.  Every reachable state lies in ``[lo, hi]``, the hull of 0 and all values;
a partition whose incoming state is unknown runs two trajectories, from ``lo``
and from ``hi``.  The true trajectory is sandwiched between them, so from the
row where they meet the state is known exactly whatever came before.  The
first pass records, per partition, the state after its last key; a cheap
sequential pass over these per-partition summaries (one row per partition)
then gives each partition its incoming state, and the second pass emits the
exact rows.  Only when a whole partition never lets the two trajectories meet
(for example a long run of one constant value) is that partition re-run with
its now-known incoming state; each such round resolves at least one more
partition per chain, and typical data needs none.

The rows are staged once in the checkpoint folder so both passes see the
same partitions and lineage is cut.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smartfleet.session import checkpoint_root

_SUMMARY = T.StructType(
    [
        T.StructField("pid", T.IntegerType()),
        T.StructField("first_key", T.StringType()),
        T.StructField("last_key", T.StringType()),
        T.StructField("segments", T.IntegerType()),
        T.StructField("first_end", T.DoubleType()),
        T.StructField("last_end", T.DoubleType()),
    ]
)
_END = T.StructType([T.StructField("pid", T.IntegerType()), T.StructField("end", T.DoubleType())])


def step_state(values, s: float) -> float:
    """State after running ``values`` (NaN = missing) from state ``s``."""
    arr = np.asarray(values, dtype="float64")
    for x in arr[~np.isnan(arr)].tolist():
        s = round((x + s) / 2.0, 3)
    return s


def running_states(values, s: float) -> np.ndarray:
    """The state after each of ``values`` (NaN = missing), from state ``s``.

    Only present values move the state, so the sequential loop runs over
    them alone; each missing value then takes the state left by the last
    present value before it (or the incoming state), found in one
    vectorized step.
    """
    present = ~np.isnan(values)
    states = [s]
    append = states.append
    for x in values[present].tolist():
        s = round((x + s) / 2.0, 3)
        append(s)
    return np.asarray(states, dtype="float64")[np.cumsum(present)]


def fill_values(values, s: float):
    """Filled values (a float array) and the final state, from state ``s``."""
    arr = np.asarray(values, dtype="float64")
    states = running_states(arr, s)
    return np.where(np.isnan(arr), states, arr), float(states[-1]) if len(arr) else s


def _key_text(v) -> str:
    """Comparable text of a key value; an integer key read as float (nulls present) stays integral."""
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "\x00null"
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def state_bounds(vmin, vmax) -> tuple[float, float]:
    """Lowest and highest state reachable from 0 with values in [vmin, vmax].

    Padded by one so rounding cannot step outside.  With an infinite value
    the bounds are infinite: the two trajectories then never meet and every
    partition takes the exact path from its resolved incoming state.
    """
    lo = min(0.0, vmin if vmin is not None else 0.0)
    hi = max(0.0, vmax if vmax is not None else 0.0)
    lo = math.floor(lo) - 1.0 if math.isfinite(lo) else -math.inf
    hi = math.ceil(hi) + 1.0 if math.isfinite(hi) else math.inf
    return lo, hi


PARTITION_BYTES = 128 << 20


def range_partitions(df: DataFrame) -> int:
    """Partitions for the sorted rows: about 128 MB each by the optimizer's size estimate.

    At least one per core.  The sorted rows are persisted and checkpointed,
    and adaptive execution does not re-partition a cached plan, so the count
    is chosen here rather than left to the session's shuffle default.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return cores
    if size <= 0 or size >= 1 << 60:
        # No statistics (Spark then reports an effectively unbounded size).
        return cores
    return max(cores, -(-size // PARTITION_BYTES))


def _runs(keys: pd.Series):
    """(start, stop, key text) of the runs of equal keys in one sorted batch."""
    n = len(keys)
    if n == 0:
        return []
    prev = keys.shift()
    change = (keys.ne(prev) & ~(keys.isna() & prev.isna())).to_numpy()
    change[0] = True
    starts = np.flatnonzero(change).tolist()
    stops = starts[1:] + [n]
    return [(a, b, _key_text(keys.iloc[a])) for a, b in zip(starts, stops)]


def impute_running(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str = "temperature",
    flag: str = "imputed",
    partitions: int | None = None,
    initial: dict | None = None,
    state: str | None = None,
) -> DataFrame:
    """Fill ``value`` by the running estimate per ``key`` in ``order``.

    Returns the rows of ``df`` (all its columns) with ``value`` never null and
    a boolean ``flag`` marking filled rows.  Missing means null or NaN.  Rows
    equal in ``key`` and ``order`` must be identical copies; each is processed.

    ``initial`` maps keys to the state that earlier rows left (0 for others);
    ``state`` names a column for the state after each row.  With both, rows that
    come in pieces are filled as if they had come at once.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    key_name, val_name = key, value
    sort_cols = [F.col(key).asc_nulls_first(), *[F.col(c).asc() for c in order]]
    cleaned = df.withColumn(value, F.when(~F.isnan(value), F.col(value)))
    # pandas cannot hold times after 2262; they pass through it as microseconds.
    times = [f.name for f in df.schema if isinstance(f.dataType, T.TimestampType)]
    cleaned = cleaned.withColumns({c: F.unix_micros(c) for c in times})
    ranged = cleaned.repartitionByRange(partitions or range_partitions(cleaned), *sort_cols)
    sorted_rows = ranged.sortWithinPartitions(*sort_cols).persist(StorageLevel.DISK_ONLY)
    # The checkpoint fixes the partitions both passes see and cuts the
    # lineage.  It is written right after the first job over the rows (the
    # bounds), from the persisted copy, so the rows are sorted only once.
    staged = sorted_rows.checkpoint(eager=False)
    bounds = staged.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    sorted_rows.unpersist()
    initial = {_key_text(k): s for k, s in (initial or {}).items()}
    known = [x for x in (bounds["lo"], bounds["hi"], *initial.values()) if x is not None]
    lo, hi = state_bounds(min(known, default=None), max(known, default=None))

    def summarize(batches):
        # One pass over the partition's Arrow batches; memory stays at one batch.
        seen, in_first, met = False, True, False
        first_key = last_key = None
        first_end = None
        segments = 0
        a, b, s = lo, hi, 0.0
        for pdf in batches:
            vals = pdf[val_name].astype("float64").to_numpy()
            for start, stop, k in _runs(pdf[key_name]):
                if not seen:
                    seen, first_key, last_key, segments = True, k, k, 1
                elif k != last_key:
                    if in_first:
                        first_end, in_first = (a if met else None), False
                    segments, last_key, s = segments + 1, k, initial.get(k, 0.0)
                chunk = vals[start:stop]
                if in_first:
                    if not met:
                        # Python floats: round() on them rounds the exact binary value.
                        chunk = chunk.tolist()
                        i = 0
                        while i < len(chunk) and a != b:
                            x = chunk[i]
                            if x == x:
                                a = round((x + a) / 2.0, 3)
                                b = round((x + b) / 2.0, 3)
                            i += 1
                        met = a == b
                        chunk = chunk[i:] if met else []
                    a = step_state(chunk, a)
                else:
                    s = step_state(chunk, s)
        if not seen:
            return
        if in_first:
            first_end = a if met else None
            last_end = first_end
        else:
            last_end = s
        yield pd.DataFrame(
            {
                "pid": [TaskContext.get().partitionId()],
                "first_key": [first_key],
                "last_key": [last_key],
                "segments": [segments],
                "first_end": [first_end],
                "last_end": [last_end],
            }
        )

    summary = sorted(staged.mapInPandas(summarize, _SUMMARY).collect(), key=lambda r: r["pid"])
    starts = _resolve_starts(staged, summary, key_name, val_name, initial)

    out_schema = T.StructType(
        [
            T.StructField(f.name, T.DoubleType() if f.name == val_name else f.dataType, True)
            for f in staged.schema.fields
        ]
        + [T.StructField(flag, T.BooleanType(), False)]
        + ([T.StructField(state, T.DoubleType(), False)] if state else [])
    )

    def fill(batches):
        pid = TaskContext.get().partitionId()
        current, s = None, 0.0
        for pdf in batches:
            raw = pdf[val_name].astype("float64")
            vals = raw.to_numpy()
            states = np.empty(len(vals), dtype="float64")
            for start, stop, k in _runs(pdf[key_name]):
                if k != current:
                    s = starts[pid] if current is None else initial.get(k, 0.0)
                    current = k
                states[start:stop] = running_states(vals[start:stop], s)
                s = float(states[stop - 1])
            pdf[val_name] = pd.Series(np.where(np.isnan(vals), states, vals), index=pdf.index, dtype="float64")
            pdf[flag] = raw.isna().to_numpy()
            if state:
                pdf[state] = states
            yield pdf

    filled = staged.mapInPandas(fill, out_schema)
    return filled.withColumns({c: F.timestamp_micros(c) for c in times})


def _resolve_starts(staged: DataFrame, summary, key_name: str, val_name: str, initial: dict) -> dict:
    """Incoming state of each partition's first key, from the per-partition summaries."""
    ends = {r["pid"]: r["last_end"] for r in summary}
    starts: dict[int, float] = {}
    while True:
        pending: dict[int, float] = {}
        prev_key, prev_end, known = None, 0.0, True
        for r in summary:
            pid = r["pid"]
            if r["first_key"] != prev_key:
                start, start_known = initial.get(r["first_key"], 0.0), True
            else:
                start, start_known = prev_end, known
            if start_known:
                starts[pid] = start
            end = ends[pid]
            if end is None and start_known and r["segments"] == 1:
                pending[pid] = start
            known = end is not None
            prev_key, prev_end = r["last_key"], end if end is not None else 0.0
        if not pending:
            return starts
        ends.update(_exact_ends(staged, pending, key_name, val_name))


def _exact_ends(staged: DataFrame, pending: dict, key_name: str, val_name: str) -> dict:
    """End states of single-key partitions run from their known incoming state."""

    def run(batches):
        pid = TaskContext.get().partitionId()
        if pid not in pending:
            return
        s = pending[pid]
        for pdf in batches:
            s = step_state(pdf[val_name].astype("float64").to_numpy(), s)
        yield pd.DataFrame({"pid": [pid], "end": [s]})

    rows = staged.select(key_name, val_name).mapInPandas(run, _END).collect()
    return {r["pid"]: r["end"] for r in rows}
