"""Words, lines and n-grams of many texts at once, as NumPy arrays.

An Arrow batch holds its texts in one byte buffer.  The functions here work on
that buffer in blocks of a few megabytes, so the cost per word is a few
vectorised passes instead of a Python loop.  Strings are compared by 64-bit
polynomial hashes; separators are ASCII bytes, so UTF-8 is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLOCK_BYTES = 2 << 20
BLOCK_TEXTS = 1 << 15

#: Bytes of words between ASCII white space (0x09-0x0D and 0x20).
NON_SPACE = np.ones(256, bool)
NON_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words of digits, lower-case ASCII letters and any non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Texts:
    """Consecutive texts: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per byte over each text."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into blocks of at most ``BLOCK_TEXTS`` whole texts; null counts as empty.

    A block exceeds ``block_bytes`` only when a single text does.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_bytes, side="right")) - 1)
        last = min(last, row + BLOCK_TEXTS, len(column))
        yield Texts(row, data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row])
        row = last


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for ``size`` positions at least."""
    return _powers(max(BLOCK_BYTES + 1, 1 << int(size).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def piece_hashes(data: np.ndarray, kept: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the ``kept`` bytes from each start up to the next one."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(data))
    return mix(np.add.reduceat(np.where(kept, _BYTE_CODES[data] * up[: len(data)], np.uint64(0)), starts) * down[starts])


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``range_hashes`` gives any substring's hash."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * powers(len(data))[0][: len(data)], dtype=np.uint64)])


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each substring ``starts[i]:ends[i]``; equal strings hash alike."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def word_starts(texts: Texts, letters: np.ndarray) -> np.ndarray:
    """First byte of every maximal run of ``letters`` within a text."""
    first = letters.copy()
    first[1:] &= ~letters[:-1]
    heads = texts.bounds[:-1][texts.bounds[:-1] < texts.bounds[1:]]
    first[heads] = letters[heads]
    return np.flatnonzero(first)


@dataclass
class Words:
    """Every word of a block: its text, its first byte and its hash."""

    text: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray

    def per_text(self, n: int) -> np.ndarray:
        return np.bincount(self.text, minlength=n)


def words(texts: Texts, alphabet: np.ndarray, lower: bool = False) -> Words:
    """Words over ``alphabet``; with ``lower``, A-Z are folded to a-z first."""
    data = LOWER[texts.data] if lower else texts.data
    letters = alphabet[data]
    starts = word_starts(texts, letters)
    return Words(texts.text_of(starts), starts, piece_hashes(data, letters, starts))


def ngrams(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``n`` words within one text."""
    size = max(0, len(w.text) - n + 1)
    if not size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * _BASE + w.hashes[k : k + size]
    first = np.flatnonzero(w.text[:size] == w.text[n - 1 :])
    return first, mix(total[first])


def tagged(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that also tell texts apart, to find repeats within each text."""
    return mix(hashes + (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
