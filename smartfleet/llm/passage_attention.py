"""Document quality by attention over passages (multiple-instance learning).

Only whole documents are labelled.  Every passage of a document is encoded, a
gated attention learned from the document labels weighs the passages, and the
weighted mean of their codes is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from smartfleet.llm import text_arrays as ta
from smartfleet.llm.labelled_sample import labelled_texts
from smartfleet.llm.logistic import sigmoid

PASSAGE_WORDS = 64
BUCKET_BITS = 8
#: Character 3-grams in the first half, words in the second.
BUCKETS = 2 << BUCKET_BITS
#: Most passages of a labelled text that the model learns from; 1,500 texts then take 100 MB at most.
TRAINING_PASSAGES = 64
#: And words repeated in the passage, 3-word runs repeated in the text, and the text's length.
FEATURES = BUCKETS + 3


def encode_passages(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """First passage of every text, and the features of each passage.

    These are the square roots of its n-gram shares, and how much it repeats.
    A text without words, an empty one too, is a single passage.
    """
    w = ta.words(texts, ta.NON_SPACE)
    n_words = w.per_text(len(texts))
    place = np.arange(len(w.text)) - (np.cumsum(n_words) - n_words)[w.text]
    per_text = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first = np.cumsum(per_text) - per_text
    word_passage = first[w.text] + place // PASSAGE_WORDS
    data, start = texts.data.astype(np.uint32), np.arange(max(0, len(texts.data) - 2))
    start = start[texts.text_of(start) == texts.text_of(start + 2)]
    # A 3-gram belongs to the passage of the last word that starts before its end.
    word = np.searchsorted(w.starts, start + 2, side="right") - 1
    text = texts.text_of(start)
    passage = np.where((word >= 0) & (w.text[word] == text), word_passage[word], first[text]) if len(w.text) else first[text]
    grams = data[start] | data[start + 1] << np.uint32(8) | data[start + 2] << np.uint32(16)
    chars = ((grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
    tokens = (w.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + BUCKETS // 2
    total = per_text.sum()
    shares = np.bincount(np.concatenate([passage * BUCKETS + chars, word_passage * BUCKETS + tokens]), minlength=total * BUCKETS).reshape(total, 2, -1).astype(np.float32)
    shares = np.sqrt(shares / np.maximum(shares.sum(2, keepdims=True), 1)).reshape(total, BUCKETS)
    run, runs = ta.ngrams(w, 3)
    later = lambda keys, place: np.bincount(np.delete(place, np.unique(keys, return_index=True)[1]), minlength=total)
    repeats = np.stack([later(ta.tagged(w.hashes, word_passage), word_passage), later(ta.tagged(runs, w.text[run]), word_passage[run])], 1)
    repeats = repeats / np.maximum(np.bincount(word_passage, minlength=total), 1)[:, None]
    length = np.repeat(np.log1p(n_words) / 8, per_text)[:, None]
    return first, np.concatenate([shares, repeats, length], 1).astype(np.float32)


@dataclass
class AttentionModel:
    """code = tanh(x E + e); weight ~ exp(a (tanh(code V) * sigmoid(code U))); score = sigmoid(mean code c + b)."""

    parameters: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, size = self.parameters, np.diff(np.append(first, len(x)))
        code = np.tanh(x @ p["E"] + p["e"])
        signal, gate = np.tanh(code @ p["V"]), sigmoid(code @ p["U"])
        energy = (signal * gate) @ p["a"]
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), size))
        weight /= np.repeat(np.add.reduceat(weight, first), size)
        pooled = np.add.reduceat(weight[:, None] * code, first)
        return {"code": code, "signal": signal, "gate": gate, "weight": weight, "pooled": pooled, "score": sigmoid(pooled @ p["c"] + p["b"]), "size": size}

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.parameters, self.forward(x, first)
        error = (f["score"] - label) / len(label)
        d_pooled = np.repeat(error[:, None] * p["c"], f["size"], axis=0)
        pull = (d_pooled * f["code"]).sum(1)
        d_energy = f["weight"] * (pull - np.repeat(np.add.reduceat(f["weight"] * pull, first), f["size"]))
        d_signal = d_energy[:, None] * p["a"] * f["gate"] * (1 - f["signal"] ** 2)
        d_gate = d_energy[:, None] * p["a"] * f["signal"] * f["gate"] * (1 - f["gate"])
        d_code = (f["weight"][:, None] * d_pooled + d_signal @ p["V"].T + d_gate @ p["U"].T) * (1 - f["code"] ** 2)
        return {
            "E": x.T @ d_code, "e": d_code.sum(0), "V": f["code"].T @ d_signal, "U": f["code"].T @ d_gate,
            "a": (f["signal"] * f["gate"]).T @ d_energy, "c": f["pooled"].T @ error, "b": error.sum(keepdims=True),
        }


def _train(x: np.ndarray, first: np.ndarray, label: np.ndarray, steps: int, codes: int = 24, hidden: int = 12) -> AttentionModel:
    rng = np.random.default_rng(7)
    shapes = {"E": (x.shape[1], codes), "e": (codes,), "V": (codes, hidden), "U": (codes, hidden), "a": (hidden,), "c": (codes,), "b": (1,)}
    model = AttentionModel({k: rng.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) * (k not in "eb") for k, s in shapes.items()})
    mean = {k: np.zeros(s) for k, s in shapes.items()}
    spread = {k: np.zeros(s) for k, s in shapes.items()}
    for step in range(1, steps + 1):
        for k, g in model.gradients(x, first, label).items():
            g = g + 1e-4 * model.parameters[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g**2
            move = 0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
            model.parameters[k] = (model.parameters[k] - move).astype(np.float32)
    return model


def fit_attention_model(docs: DataFrame, labels: DataFrame, where: Column | None = None, sample_rows: int = 1500, steps: int = 120, passages: int = TRAINING_PASSAGES) -> AttentionModel | None:
    """Fit on at most ``sample_rows`` labelled documents, those that satisfy ``where`` only.

    Whole texts are encoded on the executors.  Of a text with more than
    ``passages`` passages, so many are learned from, spread evenly from its first
    to its last; this bounds what reaches the driver however long texts are.
    Returns None without two classes.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.blocks(batch["text"]):
                first, x = encode_passages(texts)
                cuts = np.append(first, len(x))
                rows = batch.slice(texts.first_row, len(texts))
                chosen = [np.linspace(a, b - 1, min(b - a, passages)).round().astype(np.int64) for a, b in zip(cuts, cuts[1:])]
                codes = pa.array([x[c].astype(np.float16).tobytes() for c in chosen], pa.binary())
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["label"], codes], ["doc_id", "label", "codes"])

    sample = labelled_texts(docs, labels, "quality", sample_rows, where)
    id_type = sample.schema["doc_id"].dataType.simpleString()
    rows = sorted(sample.mapInArrow(encode, f"doc_id {id_type}, label double, codes binary").collect())
    label = np.array([r.label for r in rows], np.float32)
    if not 0 < label.sum() < len(label):
        return None
    sizes = np.array([len(r.codes) // (2 * FEATURES) for r in rows])
    x = np.frombuffer(b"".join(r.codes for r in rows), np.float16).astype(np.float32).reshape(-1, FEATURES)
    return _train(x, np.cumsum(sizes) - sizes, label, steps)


def score_by_attention(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """Every row of ``docs`` with ``score``: the probability that its whole text is good.

    Null and empty texts are scored as one empty passage.  Without a model
    every score is 0.5.  A column of ``docs`` named score is replaced.
    """
    carried = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.blocks(batch["text"], 1 << 20):
                result = np.full(len(texts), 0.5)
                if model is not None:
                    first, x = encode_passages(texts)
                    result = model.forward(x, first)["score"].astype(np.float64)
                rows = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(result)], [*rows.schema.names, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema)
    return carried.mapInArrow(score, f"{fields}, score double")
