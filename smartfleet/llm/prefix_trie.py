"""The trie of all conversations: which first turns they share, and what sharing them saves.

Conversations are sorted by the digests of their turns and cut into shards, so
the members of a node lie side by side.  A node whose members reach over the
cut between two shards is a prefix of the path at that cut: these paths form
the skeleton, which is small and goes to every task.  Each shard finishes all
other nodes by itself, in one pass over its sorted rows.  For skeleton nodes it
gives partial sums, which are added up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smartfleet.llm.storage import written

#: A turn in a path: 16 bytes of a digest of its role and text, then the text's code points.
TURN_BYTES = 20
#: Path bytes in a shard, and in all paths between shards together (so the skeleton has 200,000 nodes at most).
SHARD_BYTES, SKELETON_BYTES = 64 << 20, 4 << 20
SAMPLED_PER_SHARD = 32
#: Ids of conversations in one part of a node's list, and nodes in one batch.
LISTED_IDS, BATCH_NODES = 1 << 16, 1 << 15
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
FOUND = {"conv_id": "bigint", "depth": "bigint", "parent_conv_id": "bigint", **dict.fromkeys(COUNTS, "bigint"), "ends_sha256": "string"}
#: Besides its own nodes, a shard gives partial sums (``skeleton``) and parts of id lists (``ids``) of skeleton nodes.
SHARD_ROWS = {**FOUND, "above": "int", "skeleton": "int", "shard": "int", "part": "int", "ids": "string"}


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): the turns of every conversation as one string of bytes, ``TURN_BYTES`` each."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    turn = F.struct("turn", F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0")).alias("hex"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    path = F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["hex"]), "")
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(path).alias("path"))


def shard_cuts(paths: DataFrame, shards: int, n_convs: int) -> list[tuple[bytes, int]]:
    """(path, conv_id) where each shard but the first starts, from a sample chosen by a hash of conv_id.

    Long paths are cut to an equal share of ``SKELETON_BYTES``; conversations
    that share more turns than that are not told apart and stay in one shard.
    """
    longest = max(1, SKELETON_BYTES // shards // TURN_BYTES) * TURN_BYTES
    sample = paths.where(F.abs(F.xxhash64("conv_id") % n_convs) < SAMPLED_PER_SHARD * shards)
    starts = sample.select(F.substring("path", 1, longest).alias("path"), "conv_id")
    placed = starts.withColumn("place", F.row_number().over(Window.orderBy("path", "conv_id")) - 1)
    step = max(1, -(-sample.count() // shards))
    return sorted((bytes(r.path), r.conv_id) for r in placed.where((F.col("place") > 0) & (F.col("place") % step == 0)).collect())


def skeleton_of(cuts: list[tuple[bytes, int]]) -> dict[tuple[int, bytes], int]:
    """Every prefix of the ``cuts`` as a node: (parent's number, turn) to its number.  The root is 0; parents come first."""
    numbers = {}
    for path, _ in cuts:
        node = 0
        for i in range(0, len(path), TURN_BYTES):
            node = numbers.setdefault((node, path[i : i + TURN_BYTES]), len(numbers) + 1)
    return numbers


@dataclass(slots=True)
class Node:
    """An open node: totals over its members and finished children so far."""

    depth: int
    chars: int
    skeleton: int | None
    first: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ids: list[int] = field(default_factory=list)
    digest: object = None
    parts: int = 0
    #: Finished children, which still lack this node's smallest member.
    waiting: list[tuple] = field(default_factory=list)

    def absorb(self, first: int, convs: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.convs += convs


class Shard:
    """Builds the nodes of one shard from its conversations in the order of their paths."""

    def __init__(self, number: int, skeleton: dict[tuple[int, bytes], int]) -> None:
        self.number, self.skeleton = number, skeleton
        self.path, self.open, self.rows = b"", [Node(0, 0, 0)], []

    def add(self, path: bytes, conv_id: int) -> None:
        if path != self.path:
            same, limit = 0, min(len(path), len(self.path))
            while same < limit and path[same : same + TURN_BYTES] == self.path[same : same + TURN_BYTES]:
                same += TURN_BYTES
            self.close(same // TURN_BYTES)
            for i in range(same, len(path), TURN_BYTES):
                turn, above = path[i : i + TURN_BYTES], self.open[-1].skeleton
                number = None if above is None else self.skeleton.get((above, turn))
                self.open.append(Node(len(self.open), int.from_bytes(turn[16:], "big"), number))
            self.path = path
        node = self.open[-1]
        node.absorb(conv_id, 1)
        node.ids.append(conv_id)
        if len(node.ids) == LISTED_IDS:
            self.list_ids(node)

    def list_ids(self, node: Node) -> None:
        """Pass on the ids gathered so far: to the node's digest, or as a part of the skeleton node's list."""
        text = ("," if node.parts and node.skeleton is None else "") + ",".join(map(str, node.ids))
        if node.skeleton is None:
            node.digest = node.digest or hashlib.sha256()
            node.digest.update(text.encode())
        else:
            self.rows.append((*[None] * 9, node.skeleton, self.number, node.parts, text))
        node.parts, node.ids = node.parts + 1, []

    def close(self, depth: int) -> None:
        """Finish all open nodes deeper than ``depth``."""
        while len(self.open) > depth + 1:
            self.finish(self.open.pop(), self.open[-1])

    def finish(self, node: Node, parent: Node | None) -> None:
        if node.ids:
            self.list_ids(node)
        if node.skeleton is not None:
            # Summed over the shards, one member of the node and perhaps a leaf are counted wrongly; see finished_skeleton.
            node.saved += node.convs * node.chars
            self.rows.append((node.first, node.depth, None, node.convs, node.children, node.leaves, node.saved, None, None, node.skeleton, None, None, None))
        else:
            node.saved += (node.convs - 1) * node.chars
            node.leaves = node.leaves or 1
            self.rows += [(*row[:2], node.first, *row[3:]) for row in node.waiting]
            digest = (node.digest or hashlib.sha256()).hexdigest()
            row = (node.first, node.depth, None, node.convs, node.children, node.leaves, node.saved, digest, parent.skeleton, None, None, None, None)
            (self.rows if parent.skeleton is not None else parent.waiting).append(row)
            parent.children += 1
        if parent is not None:
            parent.absorb(node.first, node.convs)
            parent.leaves += node.leaves
            parent.saved += node.saved

    def end(self) -> None:
        self.close(0)
        self.finish(self.open.pop(), None)


def sharded_nodes(paths: DataFrame, cuts: list[tuple[bytes, int]], skeleton: dict[tuple[int, bytes], int]) -> DataFrame:
    """Rows of every shard: its own nodes, and what it adds to skeleton nodes."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = [bisect_right(cuts, key) for key in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.int32())], [*batch.schema.names, "shard"])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
        columns = zip(*rows) if rows else [()] * len(SHARD_ROWS)
        return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, kind in zip(columns, SHARD_ROWS.values())], list(SHARD_ROWS))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for number, path, conv_id in zip(*(batch[name].to_pylist() for name in ("shard", "path", "conv_id"))):
                if shard is None or shard.number != number:
                    if shard is not None:
                        shard.end()
                        yield as_batch(shard.rows)
                    shard = Shard(number, skeleton)
                shard.add(path, conv_id)
                if len(shard.rows) >= BATCH_NODES:
                    yield as_batch(shard.rows)
                    shard.rows = []
        if shard is not None:
            shard.end()
            yield as_batch(shard.rows)

    dealt = paths.select("conv_id", "path").mapInArrow(deal, "conv_id bigint, path binary, shard int")
    order = dealt.repartitionById(len(cuts) + 1, F.col("shard")).sortWithinPartitions("shard", "path", "conv_id")
    return order.mapInArrow(build, ", ".join(map(" ".join, SHARD_ROWS.items())))


def listed_digests(lists: DataFrame) -> DataFrame:
    """(skeleton, ends_sha256): the digest of each node's whole id list, read part by part."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for number, ids in zip(batch["skeleton"].to_pylist(), batch["ids"].to_pylist()):
                if number == node:
                    digest.update(b",")
                else:
                    done += [(node, digest.hexdigest())] if digest else []
                    node, digest = number, hashlib.sha256()
                digest.update(ids.encode())
            yield digests(done)
        yield digests([(node, digest.hexdigest())] if digest else [])

    def digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], pa.int32()), pa.array([d for _, d in rows], pa.string())], ["skeleton", "ends_sha256"])

    ordered = lists.repartition("skeleton").sortWithinPartitions("skeleton", "shard", "part")
    return ordered.select("skeleton", "ids").mapInArrow(read, "skeleton int, ends_sha256 string")


def finished_skeleton(sums: list, skeleton: dict[tuple[int, bytes], int]) -> list[tuple]:
    """Skeleton nodes from their summed parts: (skeleton, conv_id, depth, parent_conv_id, counts).

    The sums take every member of a skeleton node for one that saves its last
    text, though the first does not, and miss skeleton nodes that are leaves.
    """
    nodes = {row.skeleton: row.asDict() for row in sums}
    for (parent, _), _ in skeleton.items():
        nodes[parent]["n_children"] += 1
    above = {number: (parent, int.from_bytes(turn[16:], "big")) for (parent, turn), number in skeleton.items()}
    missed = dict.fromkeys(nodes, 0)
    extra = dict.fromkeys(nodes, 0)
    for number in sorted(nodes, reverse=True):
        node = nodes[number]
        parent, chars = above.get(number, (None, 0))
        missed[number] += node["n_children"] == 0
        extra[number] += chars
        node["n_leaves"] += missed[number]
        node["saved_tokens"] -= extra[number]
        if parent is not None:
            missed[parent] += missed[number]
            extra[parent] += extra[number]
    return [(n, r["conv_id"], r["depth"], nodes[above[n][0]]["conv_id"] if n in above else None, *(r[c] for c in COUNTS)) for n, r in nodes.items()]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; turns equal in ``turn`` (null
    comes first) are ordered by a digest of role and text, and null roles and
    texts are empty.  ``conversations`` may name further ids, whose conversations
    have no turns.  Rows without a conv_id are left out.  Returns, per node:

    * conv_id, its smallest member, and depth; the node's last turn is turn number ``depth`` of that conversation
    * parent_conv_id: conv_id of the node one turn shorter (null for the empty sequence)
    * n_convs: conversations that start with these turns; n_children: different turns that follow
    * n_leaves: nodes without children from here on, itself included
    * saved_tokens: code points that conversations from here on need not repeat if each node is stored once
    * ends_sha256: digest of the ids, ascending and joined by commas, of conversations that end here

    No conversations, no nodes.  A task holds the path of its longest
    conversation, 20 bytes a turn, and the nodes that wait for their parent.
    """
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    size = paths.agg(F.count("*").alias("convs"), F.sum(F.length("path") + TURN_BYTES).alias("bytes")).first()
    shards = max(paths.sparkSession.sparkContext.defaultParallelism, -(-(size.bytes or 0) // shard_bytes))
    cuts = shard_cuts(paths, shards, max(1, size.convs))
    skeleton = skeleton_of(cuts)
    rows = written(sharded_nodes(paths, cuts, skeleton), "trie-shards")
    partial = rows.where("skeleton is not null and ids is null").groupBy("skeleton")
    sums = partial.agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *[F.sum(c).alias(c) for c in COUNTS]).collect()
    nodes = rows.sparkSession.createDataFrame(finished_skeleton(sums, skeleton), ", ".join(["skeleton int", *(f"{c} bigint" for c in FOUND if c != "ends_sha256")]))
    digests = listed_digests(rows.where("ids is not null").select("skeleton", "shard", "part", "ids"))
    spine = nodes.join(digests, "skeleton", "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
    parents = F.broadcast(nodes.select(F.col("skeleton").alias("above"), F.col("conv_id").alias("_above_conv_id")))
    own = rows.where("skeleton is null").drop("skeleton").join(parents, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above_conv_id"))
    return own.select(*FOUND).unionByName(spine.select(*FOUND))
