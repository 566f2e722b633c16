"""Remove long byte strings that occur more than once in a corpus.

Repeats are found by counting 64-bit hashes of strings, not by sorting suffixes
or by prefix doubling: ranking every byte position would exchange about ten bytes
for each byte of text in every round.  Counted first is one anchor for each run of
neighbouring positions: the smallest half-length string inside their full-length
strings.  Equal strings have equal anchors, so no repeat is missed.  An anchor's
whole surroundings are counted along with it; where those repeat, all positions
of the run do.  Only for what is left are full-length strings counted position
by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smartfleet.llm import text_arrays as ta
from smartfleet.llm.packing import binary, joined, packed_hashes, part_of_list, parts_for, parts_of, unpacked_hashes

#: Hashes that a task gathers before it sends them on; texts are never split.
CHUNK_HASHES = 1_000_000
NUMBER = np.dtype("<u4")
WHOLE, SENT = 1, 2
REQUEST = "part long, chunk long, hashes binary, places binary, keys array<string>, sizes binary"
REPLY = "chunk long, places binary, counts binary, first binary, keys array<string>, sizes binary"


@dataclass
class Anchors:
    """Runs of positions ``low`` to ``high`` whose strings share an anchor."""

    text: np.ndarray
    position: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def per_text(self, n: int) -> np.ndarray:
        return np.bincount(self.text, minlength=n)


def find_anchors(texts: ta.Texts, prefix: np.ndarray, length: int) -> Anchors:
    """The anchors of every position at which a string of ``length`` bytes fits into its text."""
    half, n = length // 2, len(texts.data)
    if n < length:
        return Anchors(*(np.zeros(0, np.int64) for _ in range(4)))
    at = np.arange(n - half + 1)
    # Upper hash bits, then the position: the leftmost of equal strings is the smallest.
    order = ta.range_hashes(prefix, at, at + half) & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    width, reach = length - half + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        order = np.minimum(order[:-step], order[step:])
        reach += step
    start = np.flatnonzero(texts.text_of(np.arange(n - length + 1)) == texts.text_of(np.arange(n - length + 1) + length - 1))
    anchor, text = (order[start] & np.uint64(0xFFFFFFFF)).astype(np.int64), texts.text_of(start)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))) if len(start) else start
    return Anchors(text[new], anchor[new], start[new], start[np.append(new[1:], len(start)) - 1] if len(start) else start)


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from ``low[i]`` to ``high[i]``, one range after the other."""
    size = high - low + 1
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)


def _flags(cells: list[list[bytes] | None], sizes: np.ndarray) -> np.ndarray:
    """Flags of every anchor of a block; those of equal texts are united."""
    united = [np.bitwise_or.reduce([np.frombuffer(c, np.uint8) for c in cell]) if cell else np.zeros(size, np.uint8) for cell, size in zip(cells, sizes)]
    return np.concatenate(united) if united else np.zeros(0, np.uint8)


class _Requests:
    """Gathers (hash, text) pairs and packs them by ranges of the hash."""

    def __init__(self, parts: int) -> None:
        self.parts, self.chunk, self.waiting, self.count = parts, TaskContext.get().partitionId() << 32, [], 0

    def add(self, keys: list[str], sizes: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.waiting.append((keys, sizes, hashes))
        self.count += len(hashes)
        if self.count >= CHUNK_HASHES:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.waiting:
            return
        keys = [k for ks, _, _ in self.waiting for k in ks]
        sizes, hashes = (np.concatenate([w[i] for w in self.waiting]) for i in (1, 2))
        place = np.argsort(hashes)
        cuts, n = parts_of(hashes[place], self.parts), self.parts
        rows = pa.RecordBatch.from_arrays(
            [
                pa.array(np.append(np.arange(n), part_of_list(self.chunk, n))),
                pa.array(np.full(n + 1, self.chunk)),
                packed_hashes(hashes[place], cuts),
                binary(place.astype(NUMBER), cuts),
                pa.array([None] * n + [keys], pa.list_(pa.string())),
                pa.array([None] * n + [sizes.astype(NUMBER).tobytes()], pa.binary()),
            ],
            [c.split()[0] for c in REQUEST.split(", ")],
        )
        yield rows.filter(pa.array(np.append(np.diff(cuts)[:-1] > 0, True)))
        self.chunk, self.waiting, self.count = self.chunk + 1, [], 0


def _counted(table: pa.Table) -> pa.Table:
    """Of one range of hashes: which occur more than once, how often, and where first."""
    cells = table["places"].to_pylist()
    hashes, places = unpacked_hashes(table["hashes"]), joined(table["places"], NUMBER)
    _, first, which, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(hashes), np.uint8)
    is_first[first] = 1
    repeated = count[which] > 1
    cuts = np.append(0, np.cumsum(repeated))[np.append(0, np.cumsum([len(c) // NUMBER.itemsize for c in cells]))]
    replies = [binary(a[repeated], cuts) for a in (places, count[which].astype(NUMBER), is_first)]
    answers = pa.table([table["chunk"], *replies, table["keys"], table["sizes"]], [c.split()[0] for c in REPLY.split(", ")])
    return answers.filter(pa.array((np.diff(cuts) > 0) | table["keys"].is_valid().to_numpy()))


def _answered(requests: DataFrame, name: str, answer: Callable[[np.ndarray, np.ndarray, np.ndarray], list[bytes | None]]) -> DataFrame:
    """(key, ``name``) for every text about which ``answer`` has something to say.

    ``answer`` gets the count of each hash sent, whether it is the first of its
    kind, and the cuts between texts.
    """

    def gather(table: pa.Table) -> pa.Table:
        keys, sizes = next((r["keys"], np.frombuffer(r["sizes"], NUMBER)) for r in table.select(["keys", "sizes"]).to_pylist() if r["keys"] is not None)
        cuts = np.append(0, np.cumsum(sizes, dtype=np.int64))
        count, first = np.ones(cuts[-1], np.int64), np.ones(cuts[-1], bool)
        places = joined(table["places"], NUMBER)
        count[places], first[places] = joined(table["counts"], NUMBER), joined(table["first"], np.dtype("u1"))
        found = [(k, a) for k, a in zip(keys, answer(count, first, cuts)) if a is not None]
        return pa.table([pa.array([k for k, _ in found], pa.string()), pa.array([a for _, a in found], pa.binary())], ["key", name])

    return requests.groupBy("part").applyInArrow(_counted, REPLY).groupBy("chunk").applyInArrow(gather, f"key string, {name} binary")


def _anchor_flags(count: np.ndarray, first: np.ndarray, cuts: np.ndarray) -> list[bytes | None]:
    """Anchors and their surroundings alternate; WHOLE marks runs that repeat as a whole, SENT those to rank one by one."""
    anchor, around, is_first = count[::2], count[1::2], first[1::2]
    flags = WHOLE * (around > 1) + SENT * ((anchor > around) & is_first)
    cells = [flags[a // 2 : b // 2] for a, b in zip(cuts, cuts[1:])]
    return [c.astype(np.uint8).tobytes() if c.any() else None for c in cells]


def _repeated_places(count: np.ndarray, first: np.ndarray, cuts: np.ndarray) -> list[bytes | None]:
    cells = [np.flatnonzero(count[a:b] > 1) for a, b in zip(cuts, cuts[1:])]
    return [c.astype(NUMBER).tobytes() if len(c) else None for c in cells]


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every row of ``docs`` without the bytes that repeated strings of ``length`` bytes cover.

    Texts are taken as UTF-8 bytes, null as empty.  A string is repeated when it
    also starts at another position of the same or of any other text; repeats
    may overlap and are judged on the input.  Adds n_bytes, n_removed, n_spans
    (runs removed) and kept (the bytes left, which may cut a character).
    Columns of ``docs`` named like these, and ``text``, are replaced.
    """
    parts = parts_for(docs)
    added = "n_bytes long, n_removed long, n_spans long, kept binary"
    names = [c.split()[0] for c in added.split(", ")]
    text = F.coalesce("text", F.lit(""))
    kept = docs.select(F.md5(text).alias("key"), text.alias("text"), F.struct(*[c for c in docs.columns if c not in ("text", *names)], F.lit(0).alias("_")).alias("row"))
    # Both joins below read this one exchange of the texts.
    keyed = kept.repartition(parts // 2, "key")

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = _Requests(parts)
        for batch in batches:
            keys = batch["key"].to_pylist()
            for texts in ta.blocks(batch["text"]):
                prefix = ta.prefix_hashes(texts.data)
                a = find_anchors(texts, prefix, length)
                anchor = ta.range_hashes(prefix, a.position, a.position + length // 2)
                around = ta.mix(ta.range_hashes(prefix, a.low, a.high + length) + np.uint64(1))
                yield from requests.add(keys[texts.first_row : texts.first_row + len(texts)], 2 * a.per_text(len(texts)), np.stack([anchor, around], 1).ravel())
        yield from requests.flush()

    def send_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests, seen = _Requests(parts), set()
        for batch in batches:
            new = [not (k in seen or seen.add(k)) for k in batch["key"].to_pylist()]
            batch = batch.filter(pa.array(new, pa.bool_()))
            keys, flags = batch["key"].to_pylist(), batch["flags"].to_pylist()
            for texts in ta.blocks(batch["text"]):
                rows = slice(texts.first_row, texts.first_row + len(texts))
                prefix = ta.prefix_hashes(texts.data)
                a = find_anchors(texts, prefix, length)
                sent = (_flags(flags[rows], a.per_text(len(texts))) & SENT) > 0
                start = _ranges(a.low[sent], a.high[sent])
                yield from requests.add(keys[rows], np.bincount(texts.text_of(start), minlength=len(texts)), ta.range_hashes(prefix, start, start + length))
        yield from requests.flush()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags, places = batch["flags"].to_pylist(), batch["places"].to_pylist()
            for texts in ta.blocks(batch["text"]):
                n, rows = len(texts), slice(texts.first_row, texts.first_row + len(texts))
                covered = np.zeros(len(texts.data), bool)
                if any(flags[rows]):
                    a = find_anchors(texts, ta.prefix_hashes(texts.data), length)
                    flag = _flags(flags[rows], a.per_text(n))
                    sent = (flag & SENT) > 0
                    start = _ranges(a.low[sent], a.high[sent])
                    first = np.searchsorted(start, texts.bounds[:-1])
                    repeated = start[np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(p, NUMBER) + f for p, f in zip(places[rows], first) if p)]).astype(np.int64)]
                    whole = (flag & WHOLE) > 0
                    change = np.bincount(np.append(a.low[whole], repeated), minlength=len(covered) + 1) - np.bincount(np.append(a.high[whole], repeated) + length, minlength=len(covered) + 1)
                    covered = np.cumsum(change[:-1]) > 0
                cuts = np.append(0, np.cumsum(~covered))[texts.bounds]
                spans = np.bincount(texts.text_of(ta.word_starts(texts, covered)), minlength=n)
                results = (np.diff(texts.bounds), texts.sums(covered), spans)
                yield pa.RecordBatch.from_arrays([batch["row"].slice(texts.first_row, n), *map(pa.array, results), binary(texts.data[~covered], cuts)], ["row", *names])

    anchors = _answered(kept.select("key", "text").mapInArrow(send_anchors, REQUEST), "flag", _anchor_flags)
    flags = anchors.groupBy("key").agg(F.collect_set("flag").alias("flags"))
    positions = _answered(keyed.join(flags, "key").mapInArrow(send_positions, REQUEST), "place", _repeated_places)
    places = positions.groupBy("key").agg(F.any_value("place").alias("places"))
    joined_rows = keyed.join(flags, "key", "left").join(places, "key", "left").select("row", "text", "flags", "places")
    return joined_rows.mapInArrow(cut, f"row {kept.schema['row'].dataType.simpleString()}, {added}").select("row.*", *names).drop("_")
