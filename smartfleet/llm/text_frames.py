"""Texts as seekable compressed frames, cut and rearranged for fill-in-middle training.

Each text is stored as Zstandard frames of bounded size, each of which can be
read by itself, with the number of units (a word and the white space before it)
that end before each frame.  To take a text apart at two units, only the frames
that hold the cuts are decompressed; all others move to their new place as they
are.  Frames in a row are one Zstandard stream, so the rearranged text is read,
hashed or restored frame by frame, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smartfleet.llm.rows import texts_with_rows
from smartfleet.llm.storage import written
from smartfleet.llm.text_arrays import NON_SPACE, blocks

#: Marks before the prefix, the suffix and the middle.  Texts that hold one are never rearranged.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FRAME_BYTES = 1 << 16
RESULTS = {"n_units": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint", "output": "array<binary>"}


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Places behind each unit: a word with the white space before it, or white space at the end."""
    word = np.append(NON_SPACE[data], False)
    ends = np.flatnonzero(word[:-1] & ~word[1:]) + 1
    return ends if not len(data) or word[-2] else np.append(ends, len(data))


def characters(data: np.ndarray) -> int:
    """Code points of UTF-8 text: all bytes but those that continue one."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def frame_bounds(data: np.ndarray, frame_bytes: int) -> list[int]:
    """Cuts of a text into frames of at most ``frame_bytes``, never inside a code point."""
    bounds = [0]
    while len(data) - bounds[-1] > frame_bytes:
        cut = bounds[-1] + frame_bytes
        while data[cut] & 0xC0 == 0x80:
            cut -= 1
        bounds.append(cut)
    return [*bounds, len(data)] if len(data) else bounds


def as_frames(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """(_row, n_units, frames): every text as frames, with the units and code points before each.

    ``docs`` has _row and text.  Null and empty texts have no frames and no units.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            for texts in blocks(batch["text"]):
                n_units, frames = [], []
                for a, b in zip(texts.bounds, texts.bounds[1:]):
                    data = texts.data[a:b]
                    ends, bounds = unit_ends(data), frame_bounds(data, frame_bytes)
                    units = np.searchsorted(ends, bounds, side="right").tolist()
                    chars = 0
                    frames.append([])
                    for unit, first, last in zip(units, bounds, bounds[1:]):
                        frames[-1].append({"units": unit, "chars": chars, "data": compress(data[first:last].tobytes())})
                        chars += characters(data[first:last])
                    n_units.append(len(ends))
                arrays = [batch["_row"].slice(texts.first_row, len(texts)), pa.array(n_units, pa.int64()), pa.array(frames, frame_type)]
                yield pa.RecordBatch.from_arrays(arrays, ["_row", "n_units", "frames"])

    frame_type = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
    stored = f"_row {docs.schema['_row'].dataType.simpleString()}, n_units bigint, frames array<struct<units: bigint, chars: bigint, data: binary>>"
    return docs.select("_row", "text").mapInArrow(store, stored)


def random_numbers(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


class Frames:
    """The stored frames of one text."""

    def __init__(self, frames: list[dict]) -> None:
        self.frames = frames
        self.compress, self.decompress = zstandard.ZstdCompressor().compress, zstandard.ZstdDecompressor().decompress

    def find(self, unit: int) -> tuple[int, int, int]:
        """Where the first ``unit`` units end: the frame, the byte within it and the code points before."""
        if not unit:
            return 0, 0, 0
        i = max(i for i, frame in enumerate(self.frames) if frame["units"] < unit)
        data = np.frombuffer(self.decompress(self.frames[i]["data"]), np.uint8)
        place = int(unit_ends(data)[unit - self.frames[i]["units"] - 1])
        return i, place, self.frames[i]["chars"] + characters(data[:place])

    def between(self, start: tuple[int, int], end: tuple[int, int]) -> list[bytes]:
        """Frames of the text from one place to another; only those cut are packed anew."""
        found = []
        for i in range(start[0], min(end[0] + 1, len(self.frames))):
            data = self.frames[i]["data"]
            first, last = start[1] if i == start[0] else 0, end[1] if i == end[0] else None
            if first or last is not None:
                data = self.decompress(data)[first:last]
                data = self.compress(data) if data else b""
            found += [data] if data else []
        return found


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Every row of ``docs`` with its text cut in three and rearranged for fill-in-middle training.

    The two cuts fall between units, or at either end of the text, by a hash of
    ``seed`` and doc_id.  ``percent`` of the texts are rearranged, of these
    ``suffix_first`` percent in form spm (suffix, prefix, middle) and the others
    in form psm; empty texts and texts that hold a mark stay plain.  Replaces the
    text by n_units, form, prefix_chars and middle_chars (code points, null if
    plain) and output, the Zstandard frames of the rearranged text in order.
    Columns of ``docs`` named like a result are replaced.  Rows with equal ids
    are cut alike.  One text and its frames must fit in memory.
    """
    marked = F.col("text").rlike("|".join(mark.decode() for mark in (PREFIX, SUFFIX, MIDDLE)))
    rows = texts_with_rows(docs).select("text", F.struct("_row", marked.alias("marked")).alias("_row"))
    stored = written(as_frames(rows, frame_bytes), "text-frames")
    one, two, chosen, order = random_numbers(F.col("_row._row.doc_id"), seed)
    cuts = [one % (F.col("n_units") + 1), two % (F.col("n_units") + 1)]
    plain = F.col("_row.marked") | (F.col("n_units") == 0) | (chosen % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    planned = stored.select("_row._row", "n_units", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"), "frames")

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = {mark: zstandard.ZstdCompressor().compress(mark) for mark in (PREFIX, SUFFIX, MIDDLE)}
        for batch in batches:
            prefix, middle, output = [], [], []
            for form, first, second, frames in zip(*(batch[name].to_pylist() for name in ("form", "first", "second", "frames"))):
                before = length = None
                parts = [frame["data"] for frame in frames]
                if form != "plain":
                    text = Frames(frames)
                    (*start, before), (*stop, until) = text.find(first), text.find(second)
                    length = until - before
                    head = [marks[PREFIX], *text.between([0, 0], start)]
                    tail = [marks[SUFFIX], *text.between(stop, [len(frames), 0])]
                    parts = [*(head + tail if form == "psm" else tail + head), marks[MIDDLE], *text.between(start, stop)]
                prefix.append(before)
                middle.append(length)
                output.append(parts)
            made = [pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["n_units"], batch["form"], *made], ["_row", *RESULTS])

    result = planned.mapInArrow(rearrange, ", ".join([f"_row {planned.schema['_row'].dataType.simpleString()}", *map(" ".join, RESULTS.items())]))
    return result.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != "text" and c not in RESULTS], *RESULTS)


def restored_frames(output: list[bytes], form: str) -> list[bytes]:
    """The frames of the text as it was before it was rearranged."""
    if form == "plain":
        return output
    parts = {}
    for frame in output:
        mark = zstandard.ZstdDecompressor().decompress(frame) if zstandard.frame_content_size(frame) == len(PREFIX) else None
        if mark in (PREFIX, SUFFIX, MIDDLE):
            parts[mark] = part = []
        else:
            part.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def frame_digests(filled: DataFrame) -> DataFrame:
    """Results of ``fill_in_middle`` with ``output`` replaced by two SHA-256 digests, read frame by frame.

    output_sha256 is that of the rearranged text, restored_sha256 that of the
    text rebuilt from it and its form.
    """

    def digest(frames: list[bytes]) -> str:
        total, decompress = hashlib.sha256(), zstandard.ZstdDecompressor().decompress
        for frame in frames:
            total.update(decompress(frame))
        return total.hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(zip(batch["output"].to_pylist(), batch["form"].to_pylist()))
            digests = [[digest(output) for output, _ in texts], [digest(restored_frames(*text)) for text in texts]]
            yield pa.RecordBatch.from_arrays([batch["_row"], *(pa.array(d, pa.string()) for d in digests)], ["_row", *names])

    names = ["output_sha256", "restored_sha256"]
    kept = [c for c in filled.columns if c != "output" and c not in names]
    rows = filled.select(F.struct(*kept).alias("_row"), "form", "output")
    result = rows.mapInArrow(read, f"_row {rows.schema['_row'].dataType.simpleString()}, output_sha256 string, restored_sha256 string")
    return result.select(*[F.col("_row")[c].alias(c) for c in kept], *names)
