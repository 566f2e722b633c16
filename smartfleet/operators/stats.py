"""Temperature statistics per window and vault."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smartfleet.functions.columns import epoch_ms, round3, window_end_ms
from smartfleet.schema import VAULT_HI, VAULT_LO


def in_vault_range(df: DataFrame, lo: int = VAULT_LO, hi: int = VAULT_HI) -> DataFrame:
    """Keep vaults ``lo``..``hi`` inclusive."""
    return df.where(F.col("vault_id").between(lo, hi))


def with_window(df: DataFrame, days: int, offset_days: int, time_col: str = "event_time") -> DataFrame:
    """Add ``ts``, the end of the tumbling window holding the row, in epoch ms."""
    return df.withColumn("ts", window_end_ms(epoch_ms(time_col), days, offset_days))


def exact_mean(value: str = "temperature") -> Column:
    """Mean whose value does not depend on the order rows are summed in.

    A double sum changes in its last bits with the order partial sums meet,
    and a mean that lies on a rounding tie (30.4125) would then round either
    way.  The sum is taken exactly as a decimal, converted to the nearest
    double and divided by the count.  Values too large for that decimal, or a
    sum that is, fall back to the plain average.
    """
    exact = F.col(value).try_cast("decimal(38,10)")
    mean = F.try_sum(exact).cast("double") / F.count(F.lit(1))
    return F.coalesce(F.when(F.count(exact) == F.count(F.lit(1)), mean), F.avg(value))


def stats_columns(value: str = "temperature") -> list:
    """count, mean and sample deviation (0.0 for one row), rounded to 3 decimals."""
    return [
        F.count(F.lit(1)).alias("count"),
        round3(exact_mean(value)).alias("mean_s194"),
        round3(F.coalesce(F.stddev_samp(value), F.lit(0.0))).alias("stddev_s194"),
    ]


def temperature_stats(readings: DataFrame, days: int = 1, offset_days: int = 0) -> DataFrame:
    """Per window and vault: count, mean_s194, stddev_s194 of present temperatures.

    Input rows: event_time, vault_id, temperature (never null here).  The
    aggregate is algebraic, so Spark combines it map-side before the shuffle
    on (ts, vault_id); a hot vault costs one partial row per task.
    """
    return (
        with_window(readings, days, offset_days)
        .groupBy("ts", "vault_id")
        .agg(*stats_columns())
        .select("ts", "vault_id", "count", "mean_s194", "stddev_s194")
    )


def temperature_stats_all(readings: DataFrame, windows, label: str = "end") -> DataFrame:
    """Statistics for several (days, offset) window lengths, tagged ``window_days``.

    One pass expands each reading into one row per window length (a narrow
    ``explode`` of a literal array), so the input is read once and a single
    aggregation serves all lengths.  ``ts`` labels each window by its end
    (default) or, with ``label="start"``, by its start, in epoch ms.
    """
    if label not in ("end", "start"):
        raise ValueError(f"label must be 'end' or 'start', not {label!r}")
    spec = F.array(*[F.struct(F.lit(w).alias("w"), F.lit(o).alias("o")) for w, o in windows])
    t = epoch_ms("event_time")
    expanded = readings.select("vault_id", "temperature", t.alias("_t"), F.explode(spec).alias("_win"))
    day = (F.col("_t") - F.pmod("_t", F.lit(86_400_000))) / F.lit(86_400_000)
    wd = day.cast("long") - F.col("_win.o")
    start = (wd - F.pmod(wd, F.col("_win.w"))) + F.col("_win.o")
    labelled = expanded.select(
        F.col("_win.w").cast("int").alias("window_days"),
        ((start + (F.col("_win.w") if label == "end" else F.lit(0))) * F.lit(86_400_000)).cast("long").alias("ts"),
        "vault_id",
        "temperature",
    )
    return (
        labelled.groupBy("window_days", "ts", "vault_id")
        .agg(*stats_columns())
        .select("window_days", "ts", "vault_id", "count", "mean_s194", "stddev_s194")
    )


def running_stats(readings: DataFrame) -> DataFrame:
    """Statistics per vault over all report days together."""
    return readings.groupBy("vault_id").agg(*stats_columns())
