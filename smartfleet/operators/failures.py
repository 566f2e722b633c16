"""Failure counts, failed disks by model and the top-k vault ranking.

Input rows are failure events with: event_time, vault_id, serial_number,
model and an arrival-order column ``seq`` (any orderable value, e.g. a
struct of partition, offset and position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smartfleet.schema import TOP_K


def windowed(events: DataFrame, windows) -> DataFrame:
    """Tag each event with ``window_days`` and ``ts`` for every (days, offset) length."""
    spec = F.array(*[F.struct(F.lit(w).alias("w"), F.lit(o).alias("o")) for w, o in windows])
    t = F.unix_millis("event_time")
    x = events.select("*", t.alias("_t"), F.explode(spec).alias("_win"))
    day = ((F.col("_t") - F.pmod("_t", F.lit(86_400_000))) / F.lit(86_400_000)).cast("long")
    wd = day - F.col("_win.o")
    start = (wd - F.pmod(wd, F.col("_win.w"))) + F.col("_win.o")
    return x.withColumn("window_days", F.col("_win.w").cast("int")).withColumn(
        "ts", ((start + F.col("_win.w")) * F.lit(86_400_000)).cast("long")
    ).drop("_t", "_win")


def failure_counts(events: DataFrame, keys: list[str]) -> DataFrame:
    """Failure events per group of ``keys`` (repeats counted)."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("failures"))


def group_disks(events) -> Column:
    """Failure events (model, o, serial) of one group as disks by model.

    Events are sorted by (model, arrival order): a null model first, models
    in code-point order, serials in arrival order with repeats kept.  Each
    distinct model then takes its serials.  The models of one vault are few,
    so the per-model filter is cheap.
    """
    ordered = F.array_sort(events)
    models = F.array_distinct(F.transform(ordered, lambda e: e["model"]))
    return F.transform(
        models,
        lambda m: F.struct(
            m.alias("model"),
            F.transform(F.filter(ordered, lambda e: e["model"].eqNullSafe(m)), lambda e: e["serial"]).alias("serials"),
        ),
    )


def event_entry() -> Column:
    return F.struct("model", F.col("seq").alias("o"), F.col("serial_number").alias("serial"))


def disks_by_model(events: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: failures and ``disks``, one entry per model with its serials.

    One aggregation collects each group's events (``collect_list`` merges
    partial buffers, so it starts map-side); the disks are then built from
    the group's list with array functions, without a second shuffle.
    """
    per_group = events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("failures"),
        F.collect_list(event_entry()).alias("_ev"),
    )
    return per_group.select(*keys, "failures", group_disks(F.col("_ev")).alias("disks"))


def rank_column(partition_by: list[str]) -> Column:
    """Rank by failures descending, then vault_id ascending, within the partition."""
    w = Window.partitionBy(*partition_by).orderBy(F.col("failures").desc(), F.col("vault_id").asc())
    return F.row_number().over(w)


def top_k(per_vault: DataFrame, partition_by: list[str], k: int = TOP_K) -> DataFrame:
    """Keep ranks 1..k per window (never more than k, even on a tie).

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so each task sends at most k rows per window.  Without window
    keys the ranking is global: the limit keeps k rows per task before the
    single final merge.
    """
    if partition_by:
        ranked = per_vault.withColumn("rank", rank_column(partition_by).cast("int"))
        return ranked.where(F.col("rank") <= k)
    top = per_vault.orderBy(F.col("failures").desc(), F.col("vault_id").asc()).limit(k)
    return top.withColumn("rank", rank_column([]).cast("int"))


def ranking_rows(ranked: DataFrame, partition_by: list[str]) -> DataFrame:
    """One row per window: ``ranking``, the ranked vaults in rank order.

    The group holds at most k entries, so collecting it is bounded.
    """
    entry = F.struct(
        F.col("rank").alias("r"),
        F.struct("vault_id", "failures", "disks").alias("e"),
    )
    return ranked.groupBy(*partition_by).agg(
        F.transform(F.sort_array(F.collect_list(entry)), lambda x: x["e"]).alias("ranking")
    )
