"""Turn reply trees into training conversations.

Messages answer each other and so form trees.  Every root-to-leaf path of a
tree is one possible conversation; the best-scored paths are formatted with a
chat template.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smartfleet.llm.storage import written

#: Control strings of the template and of a common other one; a backslash put inside breaks them.
CONTROL_GAPS = r"(?<=<)(?=\||/s>)|(?<=\|)(?=>)|(?<=\[)(?=/?INST\])"
TURN_END = "</s>"


def escaped(text: Column) -> Column:
    """``text`` without control strings; ``unescaped`` gives it back."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL_GAPS, r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, message_id, height) for every message above and at each leaf.

    Self-joins double the distance they look up, so a tree of depth d takes
    about log2(d) of them.  A parent that is not in the tree counts as none.
    Messages whose ancestors form a loop have no root and are left out.
    """
    known = messages.select("tree_id", F.col("message_id").alias("parent_id")).distinct().alias("k")
    same = lambda a, b, up: F.col(f"{a}.tree_id").eqNullSafe(F.col(f"{b}.tree_id")) & (F.col(f"{a}.{up}") == F.col(f"{b}.{'parent_id' if b == 'k' else 'message_id'}"))
    links = written(
        messages.select("tree_id", "message_id", "parent_id").alias("m").join(known, same("m", "k", "parent_id"), "left").select("m.tree_id", "m.message_id", F.col("k.parent_id").alias("up")), "reply-links"
    )
    answered = links.where("up is not null").select("tree_id", F.col("up").alias("parent_id")).distinct().alias("k")
    leaves = links.alias("m").join(answered, same("m", "k", "message_id"), "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("height"))
    step, n_messages = 1, links.count()
    # Only messages with someone that far above them take part in the next round.
    links = links.where("up is not null")
    while True:
        above = paths.alias("p").join(links.alias("l"), same("p", "l", "message_id"))
        above = written(above.select("p.tree_id", "p.leaf_id", F.col("l.up").alias("message_id"), (F.col("p.height") + step).alias("height")), "reply-paths")
        if above.isEmpty():
            return paths
        if step > n_messages:
            endless = above.select("tree_id", "leaf_id").distinct().alias("e")
            return paths.alias("p").join(endless, F.col("p.tree_id").eqNullSafe(F.col("e.tree_id")) & (F.col("p.leaf_id") == F.col("e.leaf_id")), "left_anti")
        paths = paths.unionByName(above)
        links = written(links.alias("a").join(links.alias("l"), same("a", "l", "up")).select("a.tree_id", "a.message_id", F.col("l.up").alias("up")), "reply-links")
        step *= 2


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation for each of the ``branches`` best paths of every tree.

    ``messages`` has tree_id, message_id (unique within its tree), parent_id,
    role, text and score.  Paths are ranked by their mean score (null counts as
    0), then by length, then by leaf id.  Returns tree_id, leaf_id, branch (rank
    from 1), n_turns, formatted and loss_spans: start (from 1) and length, in
    characters of ``formatted``, of every assistant text.  Null roles and texts
    are empty.  No messages, no conversations.
    """
    keys = ["tree_id", "leaf_id"]
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    head = F.concat(F.lit("<|"), escaped(role), F.lit("|>"))
    turns = messages.select("tree_id", "message_id", F.coalesce("score", F.lit(0.0)).alias("score"), (role == "assistant").alias("_learn"), head.alias("_head"), escaped(text).alias("_body"))
    path = reply_paths(messages).alias("p")
    scored = path.join(turns.alias("t"), F.col("p.tree_id").eqNullSafe(F.col("t.tree_id")) & (F.col("p.message_id") == F.col("t.message_id"))).select("p.*", "score", "_learn", "_head", "_body")
    best = Window.partitionBy("tree_id").orderBy(F.desc("_score"), F.desc("_turns"), "leaf_id")
    ranked = scored.groupBy(*keys).agg(F.avg("score").alias("_score"), F.count("*").alias("_turns")).withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
    scored = scored.alias("s").join(ranked.alias("r"), F.col("s.tree_id").eqNullSafe(F.col("r.tree_id")) & (F.col("s.leaf_id") == F.col("r.leaf_id"))).select("s.*", "branch")
    earlier = Window.partitionBy(*keys).orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, -1)
    turn_length = F.length("_head") + F.length("_body") + len(TURN_END)
    placed = scored.withColumn("_start", F.coalesce(F.sum(turn_length).over(earlier), F.lit(0)) + F.length("_head") + 1)
    span = F.struct(F.col("_start").cast("int").alias("start"), F.length("_body").alias("length"))
    turn = F.struct((-F.col("height")).alias("order"), F.concat("_head", "_body", F.lit(TURN_END)).alias("turn"))
    return placed.groupBy(*keys, "branch").agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(turn)), lambda t: t["turn"]), "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("_learn"), span))).alias("loss_spans"),
    )


def parsed_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before formatting."""
    turns = F.filter(F.split(formatted, TURN_END), lambda t: t != "")
    role_end = lambda t: F.instr(t, "|>")
    return F.transform(turns, lambda t: F.struct(unescaped(F.substring(t, F.lit(3), role_end(t) - 3)).alias("role"), unescaped(F.substring(t, role_end(t) + 2, F.length(t))).alias("text")))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"], s["length"]))), "")


def as_reply_chains(conversations: DataFrame) -> DataFrame:
    """Conversations kept as numbered turns, as trees in which each turn answers the one before."""
    turn = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select(F.col("conv_id").alias("tree_id"), turn.alias("message_id"), (turn - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))
