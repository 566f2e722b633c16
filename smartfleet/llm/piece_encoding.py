"""SentencePiece ids of whole texts, from a table of the last piece of every prefix.

Pieces come about by merging neighbours, so what an encoding ends in depends on
the text before it only through one piece: of all pieces that end at a place,
exactly one may stand behind the last piece of the shorter prefix before it.  An
Aho-Corasick automaton finds the pieces that end at each place; two pieces may
stand side by side if merging their joined text gives just these two.  With the
table filled from left to right, the ids are read off it backwards, in time
proportional to the text however long it is.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Ids collected before a batch is handed on, and words whose ids a Python worker remembers.
BATCH_IDS, KNOWN_WORDS, KNOWN_LENGTH = 1 << 20, 1 << 19, 64


@lru_cache(maxsize=1)
def sentencepiece_model(model_path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


class PrefixTable(dict):
    """Ids of the words met so far, 4 bytes each; a word not met yet is encoded through its prefixes."""

    def __init__(self, model_path: str) -> None:
        self.library = sentencepiece_model(model_path)
        numbers = [i for i in range(self.library.get_piece_size()) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.numbers = {self.library.id_to_piece(i): i for i in numbers}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.numbers.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.numbers:
            if len(piece) > 1:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.adjacent = cache(self._adjacent)
        # Where no piece goes on with a space after a letter, no merge does either: words are encoded one by one.
        crossed = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.numbers)
        self.words = re.compile("(?s).+" if crossed else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored neighbours merge first, of equal ones the leftmost."""
        parts = list(text)
        while True:
            scored = [(self.scores[joined], -i) for i in range(len(parts) - 1) if (joined := parts[i] + parts[i + 1]) in self.scores]
            if not scored:
                return parts
            i = -max(scored)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _adjacent(self, piece: str, following: str) -> bool:
        """Whether ``following`` may stand behind ``piece`` (or first, if that is empty)."""
        return self.merged(piece + following) == ([piece, following] if piece else [following])

    def pieces(self, word: str) -> list[str]:
        last, adjacent, known = ["", *word], self.adjacent, -1
        for end, piece in self.automaton.iter(word):
            if end != known and adjacent(last[end + 1 - len(piece)], piece):
                last[end + 1], known = piece, end
        found, end = [], len(word)
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def other_ids(self, character: str) -> list[int]:
        """A character that is no piece gives the ids of its bytes, or the unknown id."""
        by_bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in character.encode()]
        return by_bytes if all(map(self.library.is_byte, by_bytes)) else [self.library.unk_id()]

    def __missing__(self, word: str) -> bytes:
        pieces, numbers = self.pieces(word), self.numbers
        try:
            ids = array("i", [numbers[piece] for piece in pieces]).tobytes()
        except KeyError:
            ids = array("i", chain.from_iterable([numbers[piece]] if piece in numbers else self.other_ids(piece) for piece in pieces)).tobytes()
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, 4 bytes each."""
        if self.adjacent.cache_info().currsize > KNOWN_WORDS:
            self.adjacent.cache_clear()
        return b"".join(map(self.__getitem__, self.words(self.library.normalize(text))))


@lru_cache(maxsize=1)
def prefix_table(model_path: str) -> PrefixTable:
    return PrefixTable(model_path)


def encode_pieces(docs: DataFrame, model_path: str, end: bool = True) -> DataFrame:
    """Every row of ``docs`` with its text replaced by ``ids``, the SentencePiece ids of the whole text.

    The ids equal those of the sentencepiece library for BPE models without
    user-defined or unused pieces; with ``end`` the end id follows them.  Null
    and empty texts have no other ids.  A column of ``docs`` named ids is
    replaced.  ``model_path`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = prefix_table(model_path)
        last = array("i", [table.library.eos_id()] if end else []).tobytes()
        for batch in batches:
            ids, cuts, first = bytearray(), [0], 0
            for row, text in enumerate(batch["text"], 1):
                ids += table.encode(text.as_py() or "") + last
                cuts.append(len(ids) // 4)
                if cuts[-1] >= BATCH_IDS or row == len(batch):
                    lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
                    yield pa.RecordBatch.from_arrays([batch["_row"].slice(first, row - first), lists], ["_row", "ids"])
                    ids, cuts, first = bytearray(), [0], row

    return _row_by_row(docs, "text", "ids", "array<int>", encode)


def decoded(library: SentencePieceProcessor, ids: pa.ListArray) -> list[str]:
    """The text of each list of ids."""
    # NumPy makes Python's integers many times faster than Arrow does.
    return [library.decode(row.values.to_numpy().tolist()) if row.is_valid and len(row) else "" for row in ids]


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Every row of ``encoded`` with its ``ids`` replaced by ``text``, as the sentencepiece library decodes them.

    Null ids give an empty text.  A column of ``encoded`` named text is replaced.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece_model(model_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(decoded(library, batch["ids"]), pa.string())], ["_row", "text"])

    return _row_by_row(encoded, "ids", "text", "string", decode)


def _row_by_row(rows: DataFrame, read: str, made: str, kind: str, function) -> DataFrame:
    """Replace column ``read`` by ``made``; all other columns pass in one struct, whatever their names."""
    kept = [c for c in rows.columns if c not in (read, made)]
    packed = rows.select(F.struct(*kept, F.lit(0).alias("_")).alias("_row"), read)
    result = packed.mapInArrow(function, f"_row {packed.schema['_row'].dataType.simpleString()}, {made} {kind}")
    return result.select(*[F.col("_row")[c].alias(c) for c in kept], made)
