"""Mix sources to target weights along a curriculum that changes over training.

Every source gets a token target: its weighted share of the training budget,
at most ``max_passes`` times its size, with what is cut off shared out again.
Its share of the training stream follows a straight line over training time,
from ``1 - slope`` to ``1 + slope`` times its mean.  The integral of that line
is the source's cumulative demand; inverting it at the tokens that come before
a document gives the document's position between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smartfleet.llm.storage import written

RESULT_COLUMNS = ("size", "source_size", "target", "taken", "positions")


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_passes: float) -> DataFrame:
    """Size and token target of every source, from one row per (source, part).

    Sources in code-point order, null last, take ``weights`` in turn.  With a
    common level L, a source gets min(max_passes * size, L * weight); L is
    found from running sums over the sources ordered by where they are full.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_level = Window.orderBy("_full", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("part_size").alias("source_size"))
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("_most", max_passes * F.col("source_size"))
        .withColumn("_full", F.col("_most") / F.col("_weight"))
    )
    left = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = sources.withColumn("_level", left / open_weight).withColumn("_place", F.row_number().over(by_level))
    # The first source that its level does not fill settles the level of all later ones.
    settled = F.min(F.when(F.col("_level") < F.col("_full"), F.struct("_place", "_level"))).over(everything)["_level"]
    target = F.least(F.col("_most"), F.coalesce(settled * F.col("_weight"), F.col("_most")))
    return levels.select("source", "source_size", target.alias("target"), (turn % 3 - 1).cast("double").alias("_slope"))


def plan_curriculum(
    docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), budget: float = 1.5, max_passes: float = 2.0, slope: float = 0.5, parts: int | None = None, size: Column | None = None
) -> DataFrame:
    """Every row of ``docs`` with the words taken from it and its training positions.

    Adds size (words of ``text``, or ``size`` where the caller has counted them), source_size, target (the source's, in words), taken
    (words the mix takes, repeats counted) and positions (one per pass, each
    in [0, 1]).  A source is passed through in an order fixed by a hash of
    doc_id; the row at which its target is reached is taken in part.  Sources
    in turn grow rarer, stay even and grow more frequent over training.  Null
    and empty texts have size 0 and no positions; null is a source of its own.
    Rows with equal ids keep separate places.  Columns of ``docs`` named like
    a result column are replaced.  The rows come range-sorted by first
    position, those that are not used last.

    Running sums are taken per source and part, so that no source has to fit
    in one task; ``parts`` defaults to four for each shuffle partition.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in docs.columns if c not in RESULT_COLUMNS]
    order = F.xxhash64(F.col("doc_id"), F.lit("curriculum"))
    sized = written(
        docs.select(*kept, (word_count(F.col("text")) if size is None else size).alias("size")).withColumn("_order", order).withColumn("_part", F.floor((F.col("_order") / 2.0**64 + 0.5) * parts).cast("long")),
        "curriculum",
    )
    # Sources as text that is never null: the sums and the join then need the rows only once by source and part.
    named = lambda source: F.coalesce(F.concat(F.lit("="), source), F.lit(""))
    sizes = sized.groupBy("source", "_part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_starts = sizes.select("source", "_part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("_part_start"))
    plan = part_starts.alias("p").join(source_targets(sizes, weights, budget, max_passes).alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
    plan = plan.select(named(F.col("p.source")).alias("_plan_source"), F.col("_part").alias("_plan_part"), "_part_start", "source_size", "target", (F.col("_slope") * slope).alias("_slope"))
    within = Window.partitionBy("_source", "_part").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_source", named(F.col("source"))).withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(plan, (placed["_source"] == plan["_plan_source"]) & (placed["_part"] == plan["_plan_part"]))
    start = F.col("_part_start") + F.col("_before")
    goal = F.round("target").cast("long")
    passes = F.sequence(F.lit(0), F.lit(int(-(-max_passes // 1)) - 1))
    taken_in = lambda k: F.greatest(F.lit(0), F.least(F.col("size"), goal - k * F.col("source_size") - start))
    # Cumulative demand at time t is target * (t + slope * (t * t - t)); this solves it for t.
    share = lambda k: (start + k * F.col("source_size")) / F.col("target")
    even = 1 - F.col("_slope")
    position = lambda k: F.least(F.lit(1.0), 2 * share(k) / (even + F.sqrt(even * even + 4 * F.col("_slope") * share(k))))
    used = F.filter(passes, lambda k: taken_in(k) > 0)
    result = placed.select(
        *kept,
        "size",
        "source_size",
        "target",
        F.aggregate(passes, F.lit(0).cast("long"), lambda total, k: total + taken_in(k)).alias("taken"),
        F.transform(used, position).alias("positions"),
    )
    first = F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0))
    return result.repartitionByRange(first, "doc_id").sortWithinPartitions(first, "doc_id")
