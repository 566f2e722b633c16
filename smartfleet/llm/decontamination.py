"""Find benchmark passages inside documents: a prefix-filtered containment join.

An item is cut into windows of ``width`` words.  A window can only occur where
all of its words occur, so its rarest word in the corpus is a sufficient join
prefix.  Each occurrence of that word in a document fixes where the window
would have to start; windows that would leave the document are dropped, and the
rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smartfleet.llm import text_arrays as ta
from smartfleet.llm.storage import written

HASHES = np.dtype("<u8")
PASSAGE = "array<struct<item_id: string, start: int, length: int>>"
RESULT_COLUMNS = ("n_words", "passages", "n_hit", "items", "contaminated")


class _Lookup:
    """Positions of hashes in a sorted list; a table of their top bits sorts most misses out."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.top = np.zeros(1 << 20, bool)
        self.top[values >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices into ``hashes`` that are in the list, and where in the list."""
        maybe = np.flatnonzero(self.top[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.values, hashes[maybe]), max(0, len(self.values) - 1))
        found = self.values[at] == hashes[maybe] if len(self.values) else np.zeros(0, bool)
        return maybe[found], at[found]


def _item_windows(items: DataFrame, width: int) -> DataFrame:
    """Distinct (item_id, words) windows; ``words`` holds the hashes of up to ``width`` words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.blocks(batch["text"]):
                w = ta.words(texts, ta.ALPHANUMERIC, lower=True)
                ends = np.cumsum(w.per_text(len(texts)))
                for i, (first, end) in enumerate(zip(np.append(0, ends), ends)):
                    windows = [w.hashes[k : min(k + width, end)].tobytes() for k in range(first, max(first + 1, end - width + 1)) if first < end]
                    item = batch["item_id"][texts.first_row + i].as_py()
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(windows), pa.string()), pa.array(windows, pa.binary())], ["item_id", "words"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(cut, "item_id string, words binary").distinct()


def _corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` (sorted hashes) occurs in all documents."""
    lookup = _Lookup(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for texts in ta.blocks(batch["text"]):
                total += np.bincount(lookup.find(ta.words(texts, ta.ALPHANUMERIC, lower=True).hashes)[1], minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row.word] = row.n
    return counts


class _WindowIndex:
    """A block of windows, ordered by their rarest word."""

    def __init__(self, rows: list, docs: DataFrame) -> None:
        self.length = np.array([len(r.words) // 8 for r in rows], np.int64)
        self.words = np.zeros((len(rows), self.length.max(initial=1)), HASHES)
        for i, r in enumerate(rows):
            self.words[i, : self.length[i]] = np.frombuffer(r.words, HASHES)
        inside = np.arange(self.words.shape[1]) < self.length[:, None]
        vocabulary = np.unique(self.words[inside])
        counts = _corpus_counts(docs, vocabulary)
        rarity = np.where(inside, counts[np.minimum(np.searchsorted(vocabulary, self.words), len(vocabulary) - 1)], np.iinfo(np.int64).max)
        self.offset = rarity.argmin(1)
        prefix = self.words[np.arange(len(rows)), self.offset]
        order = np.argsort(prefix, kind="stable")
        self.length, self.words, self.offset = self.length[order], self.words[order], self.offset[order]
        self.items = pa.array([rows[i].item_id for i in order], pa.string())
        distinct, self.first = np.unique(prefix[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(rows)))
        self.prefixes = _Lookup(distinct)

    def occurrences(self, w: ta.Words, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and window of every occurrence in the words of a block."""
        word, prefix = self.prefixes.find(w.hashes)
        repeat = self.count[prefix]
        window = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat) + np.repeat(self.first[prefix], repeat)
        start = np.repeat(word, repeat) - self.offset[window]
        ends = np.cumsum(w.per_text(n_texts))
        text = np.repeat(w.text[word], repeat)
        fits = (start >= np.append(0, ends)[text]) & (start + self.length[window] <= ends[text])
        start, window = start[fits], window[fits]
        for k in range(self.words.shape[1]):
            equal = (k >= self.length[window]) | (w.hashes[np.minimum(start + k, len(w.hashes) - 1)] == self.words[window, k])
            start, window = start[equal], window[equal]
        order = np.argsort(start, kind="stable")
        return start[order], window[order]


def find_benchmark_passages(docs: DataFrame, items: DataFrame, width: int = 13, hit_percent: int = 5, block_windows: int = 100_000) -> DataFrame:
    """Every row of ``docs`` with the benchmark passages that it contains.

    Words are runs of digits, letters and non-ASCII characters, A-Z folded.
    Adds n_words, passages (item_id, first word and length of every window
    found), n_hit (words in at least one of them), items (their distinct ids as
    sorted strings) and contaminated (n_hit > 0 and at least ``hit_percent`` of
    the words).  An item of fewer than ``width`` words is one window; an item
    without words, a null text and an empty table match nothing.  Windows of
    items without an id count as hits but name no item.  Columns of ``docs``
    named like a result column are replaced.

    Windows go to the executors in blocks of at most ``block_windows``; a larger
    benchmark takes one more pass over the documents for each block.
    """
    kept = [c for c in docs.columns if c not in RESULT_COLUMNS]
    result = docs.select(*kept, F.lit(0).cast("long").alias("n_words"))
    windows = written(_item_windows(items, width), "benchmark-windows")
    n_blocks = max(1, -(-windows.count() // block_windows))
    found = []
    for block in range(n_blocks):
        rows = windows.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(n_blocks)) == block).collect()
        found.append(f"_passages_{block}")
        result = _with_occurrences(result, _WindowIndex(rows, docs), found[-1])
    hit_words = F.flatten(F.transform("passages", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    return (
        result.withColumn("passages", F.concat(*found))
        .select(*kept, "n_words", "passages", F.size(F.array_distinct(hit_words)).cast("long").alias("n_hit"), F.array_sort(F.array_compact(F.array_distinct("passages.item_id"))).alias("items"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= hit_percent * F.col("n_words")))
    )


def _with_occurrences(docs: DataFrame, index: _WindowIndex, column: str) -> DataFrame:
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.blocks(batch["text"]):
                w = ta.words(texts, ta.ALPHANUMERIC, lower=True)
                start, window = index.occurrences(w, len(texts))
                n_words = w.per_text(len(texts))
                text = w.text[start]
                inner = start - (np.cumsum(n_words) - n_words)[text]
                passages = pa.StructArray.from_arrays(
                    [index.items.take(pa.array(window)), pa.array(inner.astype(np.int32)), pa.array(index.length[window].astype(np.int32))], ["item_id", "start", "length"]
                )
                offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                rows = batch.slice(texts.first_row, len(texts))
                columns = [pa.array(n_words) if name == "n_words" else c for name, c in zip(rows.schema.names, rows.columns)]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(offsets), passages)], [*rows.schema.names, column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(probe, f"{fields}, {column} {PASSAGE}")
