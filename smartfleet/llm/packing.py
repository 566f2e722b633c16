"""Many hashes in one cell: exchanging them costs a few bytes each instead of a row."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH = np.dtype("<u8")
#: Text whose hashes make up one part; a part is held whole by one task.
PART_BYTES = 16 << 20


def parts_for(docs: DataFrame) -> int:
    """Into how many parts the hashes of all texts are cut, so that parts stay as large as they are when the corpus grows."""
    n_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // PART_BYTES))


def part_of_list(chunk: int, parts: int) -> int:
    """The part that carries a chunk's list of texts; chunks of all tasks are spread evenly."""
    return int.from_bytes(hashlib.blake2b(b"%d" % chunk, digest_size=8).digest(), "big") % parts


def parts_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Cuts of sorted hashes into ``parts`` ranges of equal width, then an empty one."""
    part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    return np.append(np.searchsorted(part, np.arange(parts + 1)), len(hashes))


def binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose cell ``i`` holds the bytes of ``values[cuts[i]:cuts[i + 1]]``."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * values.itemsize).astype(np.int32).tobytes()), pa.py_buffer(np.ascontiguousarray(values).tobytes())])


def packed_hashes(hashes: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Like ``binary`` for sorted hashes, each cell with its upper 16 bits first, which compress to almost nothing."""
    return pa.array([hashes[a:b].view("<u2").reshape(-1, 4).T[::-1].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())


def unpacked_hashes(column: pa.ChunkedArray) -> np.ndarray:
    cells = [np.frombuffer(c, "<u2").reshape(4, -1)[::-1].T for c in column.to_pylist()]
    return np.ascontiguousarray(np.concatenate(cells)).view(HASH).ravel()


def joined(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)
