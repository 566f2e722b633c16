"""Link documents whose sets of word n-grams are nearly equal: a grouped prefix join.

1. Every document becomes a set of n-gram hashes.  The hashes are exchanged by
   value in packed arrays, which shows how many sets hold each of them.
2. A hash held by one set only cannot be shared.  Most documents consist of such
   hashes and are settled here.
3. The others order their hashes by rarity.  Two sets can only be similar if
   they share a hash among their first ones, their prefixes.  Sets with the same
   prefix and size form one group; groups that share a prefix hash and fit in
   size are expanded, and their members are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smartfleet.llm import text_arrays as ta
from smartfleet.llm.components import connected_components
from smartfleet.llm.packing import HASH, binary, joined, packed_hashes, part_of_list, parts_for, parts_of, unpacked_hashes
from smartfleet.llm.storage import written

#: Hashes that a task gathers before it sends them on; documents are never split.
CHUNK_HASHES = 1_500_000
SIZE, PLACE, RARITY = np.dtype("<u4"), np.dtype("<u2"), np.dtype("u1")


def ngram_sets(texts: ta.Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct n-gram; a text of fewer words is one n-gram as a whole."""
    w = ta.words(texts, ta.NON_SPACE, lower=True)
    first, grams = ta.ngrams(w, width)
    text, hashes = [w.text[first]], [grams]
    short = w.per_text(len(texts))
    for n in range(1, width):
        first, grams = ta.ngrams(w, n)
        whole = short[w.text[first]] == n
        text.append(w.text[first][whole])
        hashes.append(ta.mix(grams[whole] + np.uint64(n)))
    text, hashes = np.concatenate(text), np.concatenate(hashes)
    _, kept = np.unique(ta.tagged(hashes, text), return_index=True)
    return text[kept], hashes[kept]


def _set_ids(text: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """A 128-bit name of each text's set, from sums that do not depend on order."""
    halves = np.zeros((n, 2), HASH)
    np.add.at(halves[:, 0], text, ta.mix(hashes))
    np.add.at(halves[:, 1], text, ta.mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
    return halves


def _sent_hashes(docs: DataFrame, width: int, parts: int) -> DataFrame:
    """Per chunk of documents: one row of hashes for each part that has any, and one row that lists the documents."""

    def pack(chunk: int, ids: pa.Array, sizes: np.ndarray, names: np.ndarray, place: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        # Hashes are uniform, so ranges of them are parts of equal size.
        order = np.argsort(hashes)
        hashes, place = hashes[order], place[order]
        cuts = parts_of(hashes, parts)
        documents = pa.array([None] * parts + [ids.to_pylist()], pa.list_(pa.int64()))
        listed = lambda a: pa.array([None] * parts + [a.tobytes()], pa.binary())
        rows = pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.arange(parts), part_of_list(chunk, parts))), pa.array(np.full(parts + 1, chunk)), packed_hashes(hashes, cuts), binary(place.astype(PLACE), cuts), documents, listed(sizes.astype(SIZE)), listed(names)],
            ["part", "chunk", "hashes", "places", "documents", "sizes", "names"],
        )
        return rows.filter(pa.array(np.append(np.diff(cuts)[:-1] > 0, True)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, waiting, count, n_docs = TaskContext.get().partitionId() << 32, [], 0, 0

        def flush() -> pa.RecordBatch:
            ids, *arrays = zip(*waiting)
            return pack(chunk, pa.concat_arrays(ids), *map(np.concatenate, arrays))

        for batch in batches:
            for texts in ta.blocks(batch["text"]):
                text, hashes = ngram_sets(texts, width)
                n = len(texts)
                if n_docs + n > np.iinfo(PLACE).max:
                    yield flush()
                    chunk, waiting, count, n_docs = chunk + 1, [], 0, 0
                waiting.append((batch["doc_id"].slice(texts.first_row, n), np.bincount(text, minlength=n), _set_ids(text, hashes, n), text + n_docs, hashes))
                count, n_docs = count + len(hashes), n_docs + n
                if count >= CHUNK_HASHES:
                    yield flush()
                    chunk, waiting, count, n_docs = chunk + 1, [], 0, 0
        if waiting:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        send, "part long, chunk long, hashes binary, places binary, documents array<long>, sizes binary, names binary"
    )


def _shared_hashes(table: pa.Table) -> pa.Table:
    """Of one part: the hashes that several sets hold, with their rarity, for each chunk."""
    cells = table["hashes"].to_pylist()
    hashes, places = unpacked_hashes(table["hashes"]), joined(table["places"], PLACE)
    _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
    rarity = np.minimum(8 * np.log2(count), 255).astype(RARITY)[which]
    shared = count[which] > 1
    cuts = np.append(0, np.cumsum([len(c) // HASH.itemsize for c in cells]))
    kept = np.append(0, np.cumsum(shared))[cuts]
    columns = {"hashes": packed_hashes(hashes[shared], kept), "places": binary(places[shared], kept), "rarity": binary(rarity[shared], kept)}
    answers = pa.table([table["chunk"], *columns.values(), table["documents"], table["sizes"], table["names"]], ["chunk", *columns, "documents", "sizes", "names"])
    return answers.filter(pa.array((np.diff(kept) > 0) | table["documents"].is_valid().to_numpy()))


def _documents_of(least_percent: int):
    """Turn the answers for one chunk into a row per document."""

    def gather(table: pa.Table) -> pa.Table:
        listing = next(r for r in table.select(["documents", "sizes", "names"]).to_pylist() if r["documents"] is not None)
        sizes = np.frombuffer(listing["sizes"], SIZE).astype(np.int64)
        names = np.frombuffer(listing["names"], "V16")
        hashes, places, rarity = unpacked_hashes(table["hashes"]), joined(table["places"], PLACE), joined(table["rarity"], RARITY)
        shared = np.bincount(places, minlength=len(sizes))
        # Only one document of each set has to go on, and only if enough of its hashes are shared.
        open_ = np.zeros(len(sizes), bool)
        open_[np.unique(np.frombuffer(listing["names"], HASH).reshape(-1, 2), axis=0, return_index=True)[1]] = True
        open_ &= (sizes > 0) & (100 * shared >= least_percent * sizes)
        kept = open_[places]
        order = np.lexsort((hashes[kept], rarity[kept], places[kept]))
        cuts = np.append(0, np.cumsum(np.where(open_, shared, 0))).astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[kept][order].view(np.int64)), mask=pa.array(~open_))
        return pa.table([pa.array(listing["documents"], pa.int64()), pa.array([n.tobytes() for n in names], pa.binary()), pa.array(sizes), tokens], ["doc_id", "set_id", "n_shingles", "shared"])

    return gather


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    content = lambda side: sets.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("shared").alias(f"shared_{side}"))
    compared = pairs.join(content("a"), "a").join(content("b"), "b").withColumn("common", F.size(F.array_intersect("shared_a", "shared_b")))
    return compared.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of similar sets, enough of them to connect all sets that similarity connects.

    First every set is compared with one hub: the set with the fewest hashes of
    its own among those that share its last prefix hash.  Sets linked to the
    same hub are connected and need no comparison with each other, so a large
    group of near copies costs one comparison a member.
    """
    # A partner shares at least percent of either size; so many hashes may be missing before the first common one.
    prefix_size = F.size("shared") - F.ceil(F.col("n_shingles") * percent / 100.0 - 1e-9) + 1
    sets = written(sets.withColumn("prefix", F.slice("shared", 1, prefix_size.cast("int"))), "similar-sets")
    slim = sets.select("set_id", "n_shingles", F.size("shared").alias("n_shared"), "prefix")
    hubs = slim.select(F.explode("prefix").alias("last"), (F.col("n_shingles") - F.col("n_shared")).alias("own"), "set_id").groupBy("last").agg(F.min(F.struct("own", "set_id"))["set_id"].alias("b"))
    to_hub = slim.select(F.col("set_id").alias("a"), F.element_at("prefix", -1).alias("last")).join(hubs, "last").where("a != b").select("a", "b")
    hub_links = written(_linked(to_hub, sets, percent), "similar-sets")

    slim = slim.join(hub_links.select(F.col("a").alias("set_id"), F.col("b").alias("hub")), "set_id", "left").withColumn("hub", F.coalesce("hub", "set_id"))
    slim = written(slim.withColumn("group", F.xxhash64("prefix", "n_shingles")), "similar-sets")
    groups = slim.groupBy("group").agg(
        F.any_value("prefix").alias("prefix"), F.any_value("n_shingles").alias("n_shingles"), F.max("n_shared").alias("n_shared"), F.min("hub").alias("hub"), F.max("hub").alias("last_hub")
    )
    # Entries leave the prefix itself behind: it grows with the text, and so would every one of them.
    entries = groups.select(F.posexplode("prefix").alias("place", "hash"), *[c for c in groups.columns if c != "prefix"])
    a, b, x, y = entries.alias("a"), entries.alias("b"), slim.alias("x"), slim.alias("y")
    # Sets of sizes m and n need percent * (m + n) / (100 + percent) common hashes.
    enough = lambda common, p, q: common * (100 + percent) >= percent * (F.col(f"{p}.n_shingles") + F.col(f"{q}.n_shingles"))
    # From their first common hash on, two sets share no more than what follows it in either.
    follow = lambda p: F.col(f"{p}.n_shared") - F.col(f"{p}.place")
    connected = (F.col("a.hub") == F.col("b.last_hub")) & (F.col("a.last_hub") == F.col("b.hub")) & (F.col("a.hub") == F.col("b.hub"))
    pairs = a.join(b, (F.col("a.hash") == F.col("b.hash")) & (F.col("a.group") < F.col("b.group")) & enough(F.least(follow("a"), follow("b")), "a", "b") & ~connected)
    pairs = pairs.select(F.col("a.group").alias("left"), F.col("b.group").alias("right")).distinct().unionByName(groups.where("hub != last_hub").select(F.col("group").alias("left"), F.col("group").alias("right")))
    ordered = (F.col("left") != F.col("right")) | (F.col("x.set_id") < F.col("y.set_id"))
    members = pairs.join(x, F.col("left") == F.col("x.group")).join(y, (F.col("right") == F.col("y.group")) & ordered & (F.col("x.hub") != F.col("y.hub")) & enough(F.least("x.n_shared", "y.n_shared"), "x", "y"))
    return hub_links.unionByName(_linked(members.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")), sets, percent))


def similar_components(docs: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word n-grams (A-Z folded) is at least ``percent`` / 100; the
    component is the smallest doc_id that links reach.  Documents with equal
    sets are linked without being paired.  A text of fewer words is one n-gram;
    null texts and texts without words have an empty set and are linked with
    nothing.  A null doc_id never names a component of others.
    """
    answers = _sent_hashes(docs, width, parts_for(docs)).groupBy("part").applyInArrow(_shared_hashes, "chunk long, hashes binary, places binary, rarity binary, documents array<long>, sizes binary, names binary")
    rows = written(answers.groupBy("chunk").applyInArrow(_documents_of(percent), "doc_id long, set_id binary, n_shingles long, shared array<long>"), "document-sets")
    sets = rows.where("shared is not null").groupBy("set_id").agg(F.any_value("n_shingles").alias("n_shingles"), F.any_value("shared").alias("shared"))
    components = connected_components(_similar_sets(sets, percent))
    named = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    named = written(named.join(components, named["set_id"] == components["node"], "left").select("set_id", "first_id", F.coalesce("component", "set_id").alias("component")), "set-components")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = named.join(smallest, "component").select("set_id", "component_id")
    linked = rows.where("n_shingles > 0").join(by_set, "set_id").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return linked.unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_similar_documents(docs: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """``docs`` with one document of every group of linked ones: the one with the smallest id.

    Of repeated rows one stays.  Different texts with one id stay or go
    together, and documents without an id stay.
    """
    same_row = Window.partitionBy("doc_id", "text").orderBy(F.lit(0))
    stays = F.bool_or(F.col("doc_id") == F.col("component_id"))
    gone = similar_components(docs, percent, width).groupBy("doc_id").agg(stays.alias("stays")).where("not stays").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").withColumn("_copy", F.row_number().over(same_row)).where("_copy = 1").select(*docs.columns)
