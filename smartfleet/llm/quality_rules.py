"""Quality rules: word statistics with fixed limits, then a calibrated classifier.

The classifier is a logistic regression over hashed word and character n-grams,
fitted on labelled documents and calibrated on labelled documents it has not
seen.  Documents are scored in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smartfleet.llm import text_arrays as ta
from smartfleet.llm.labelled_sample import labelled_texts
from smartfleet.llm.logistic import fit_sparse, platt, sigmoid

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
#: Buckets of the character 3-grams, then as many of the words and word pairs.
BUCKET_BITS = 12
BUCKETS = 2 << BUCKET_BITS
#: Text whose n-grams are made at once: they take over 100 times its memory.
BLOCK_BYTES = 512 << 10
SCORE_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, probability double, kept boolean"


@dataclass
class QualityModel:
    weights: np.ndarray
    intercept: float
    slope: float
    offset: float

    def probability(self, linear: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * (linear + self.intercept) + self.offset)


def word_blocks(column: pa.Array) -> Iterator[tuple[ta.Texts, ta.Words]]:
    """Texts and their words, a block at a time."""
    for texts in ta.blocks(column, BLOCK_BYTES):
        yield texts, ta.words(texts, ta.NON_SPACE)


def _features(texts: ta.Texts, words: ta.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and share of every n-gram; the shares of each kind sum to 1 in a text."""
    n, data = len(texts), texts.data.astype(np.uint32)
    start = np.arange(max(0, len(data) - 2))
    text = texts.text_of(start)
    inside = text == texts.text_of(start + 2)
    start, text = start[inside], text[inside]
    grams = data[start] | data[start + 1] << np.uint32(8) | data[start + 2] << np.uint32(16)
    chars = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    first, pairs = ta.ngrams(words, 2)
    word_text = np.concatenate([words.text, words.text[first]])
    tokens = (np.concatenate([words.hashes, pairs]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + (1 << BUCKET_BITS)
    share = lambda t: 1 / np.maximum(np.bincount(t, minlength=n), 1)[t]
    return np.concatenate([text, word_text]), np.concatenate([chars.astype(np.int64), tokens]), np.concatenate([share(text), share(word_text)])


def _repeated_words(words: ta.Words, n: int, width: int = 3) -> np.ndarray:
    """Words of each text inside a run of ``width`` words that occurs twice or more in it."""
    first, grams = ta.ngrams(words, width)
    _, which, count = np.unique(ta.tagged(grams, words.text[first]), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words.text) + width, bool)
    for k in range(width):
        covered[first[count[which] > 1] + k] = True
    return np.bincount(words.text[covered[: len(words.text)]], minlength=n)


def _repeated_lines(texts: ta.Texts, words: ta.Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    newline = texts.data == 10
    starts = np.union1d(np.flatnonzero(newline) + 1, texts.bounds[:-1])
    starts = starts[starts < len(texts.data)]
    hashes = ta.piece_hashes(texts.data, ~newline, starts)
    lines = np.unique(np.searchsorted(starts, words.starts, side="right") - 1)
    text = texts.text_of(starts[lines])
    _, kept = np.unique(ta.tagged(hashes[lines], text), return_index=True)
    return np.bincount(text, minlength=len(texts)) - np.bincount(text[kept], minlength=len(texts))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 1500) -> QualityModel | None:
    """Fit on at most ``sample_rows`` labelled rows, a fifth of them for calibration.

    Returns None when the labels do not show both classes in both parts.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts, words in word_blocks(batch["text"]):
                text, bucket, share = _features(texts, words)
                cell, which = np.unique(text * BUCKETS + bucket, return_inverse=True)
                total = np.bincount(which, share)
                cut = np.searchsorted(cell, np.arange(len(texts) + 1) * BUCKETS)
                rows = range(len(texts))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(texts.first_row, len(texts)),
                        "label": batch["label"].slice(texts.first_row, len(texts)),
                        "bucket": [(cell[cut[i] : cut[i + 1]] % BUCKETS).astype(np.int16).tobytes() for i in rows],
                        "share": [total[cut[i] : cut[i + 1]].astype(np.float32).tobytes() for i in rows],
                    },
                    schema=pa.schema([("doc_id", batch["doc_id"].type), ("label", pa.float64()), ("bucket", pa.binary()), ("share", pa.binary())]),
                )

    sample = labelled_texts(docs, labels, "quality", sample_rows)
    id_type = sample.schema["doc_id"].dataType.simpleString()
    rows = sorted(sample.mapInArrow(encode, f"doc_id {id_type}, label double, bucket binary, share binary").collect())
    label = np.array([r.label for r in rows])
    calibration = np.arange(len(rows)) % 5 == 4
    if not all(0 < label[part].sum() < part.sum() for part in (calibration, ~calibration)):
        return None
    row = np.repeat(np.arange(len(rows)), [len(r.bucket) // 2 for r in rows])
    bucket = np.frombuffer(b"".join(r.bucket for r in rows), np.int16).astype(np.int64)
    share = np.frombuffer(b"".join(r.share for r in rows), np.float32).astype(np.float64)
    fitting = ~calibration[row]
    place = np.cumsum(~calibration) - 1
    weights, intercept = fit_sparse(place[row[fitting]], bucket[fitting], share[fitting], label[~calibration], BUCKETS)
    linear = np.bincount(row, share * weights[bucket], len(rows)) + intercept
    return QualityModel(weights, intercept, *platt(linear[calibration], label[calibration]))


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Every row of ``docs`` with its word statistics, its calibrated probability and the verdict.

    A row fails the base rules when its text has under ``min_words`` words or
    when more than ``max_repeat_percent`` of them lie in repeated 3-word runs;
    it is kept when it passes them and its probability of being good reaches
    ``threshold``.  Null texts count as empty and fail.  Without a model every
    row has probability 1.  Columns of ``docs`` named like a result column are
    replaced.
    """
    added = [c.split()[0] for c in SCORE_COLUMNS.split(", ")]
    carried = docs.select([docs[c] for c in docs.columns if c not in added])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, words in word_blocks(batch["text"]):
                n = len(texts)
                n_words, repeated = words.per_text(n), _repeated_words(words, n)
                failed = (n_words < min_words) | (100 * repeated > max_repeat_percent * n_words)
                probability = np.ones(n)
                if model is not None:
                    text, bucket, share = _features(texts, words)
                    probability = model.probability(np.bincount(text, share * model.weights[bucket], n))
                letters = ta.NON_SPACE[texts.data] & (texts.data & 0xC0 != 0x80)
                results = (n_words, texts.sums(letters), texts.sums(SYMBOLS[texts.data]), _repeated_lines(texts, words), repeated, failed, probability, ~failed & (probability >= threshold))
                rows = batch.slice(texts.first_row, n)
                yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, results)], [*rows.schema.names, *added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema)
    return carried.mapInArrow(score, f"{fields}, {SCORE_COLUMNS}")
