"""Piece ids and fill-in-middle frames on small invented texts."""

from __future__ import annotations

import hashlib
import os
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from smartfleet.llm.piece_encoding import PrefixTable, decode_pieces, decoded, encode_pieces
from smartfleet.llm.text_frames import fill_in_middle, frame_digests

#: Made-up texts: null, empty, white space, control strings, characters in no vocabulary, long words and long texts.
TEXTS = [
    None, "", " ", " \n\t ", "word", "  two  words\n", "a\x00b", "</s><0x0A>", "▁ ▁▁", " " * 35 + "x", "日本語 漢字", "😀é́", "x" * 3000, "ab" * 700 + " c",
    "the thing is nothing\n" * 200, "<P>quoted", "a<M>", "1 22 333", " a　b", *(f"text {i} with some words and an é" for i in range(60)),
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, one of them twice, with columns named like results."""
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, output string, ids int").repartition(3)


def test_ids_and_decoded_texts_equal_the_library(docs, model_path):
    library = SentencePieceProcessor(model_file=model_path)
    encoded = encode_pieces(docs, model_path)
    found = sorted((r.doc_id, r.output, r.ids) for r in encoded.collect())
    assert found == sorted((i, "x", library.encode(TEXTS[i] or "", add_eos=True)) for i in [*range(len(TEXTS)), 5])
    decoded = {r.doc_id: r.text for r in decode_pieces(encoded, model_path).collect()}
    assert decoded == {i: library.decode(library.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_ids_of_mixed_pieces_equal_the_library(model_path):
    table = PrefixTable(model_path)
    parts = [*"abeht19.é日▁\n😀", " ", "  ", " " * 17, "the", "ing", "er", "==", "____", "###"]
    for seed in range(4000):
        text = "".join(parts[(seed * 31 + i * i * 7 + i * (seed % 29)) % len(parts)] for i in range(seed % 15))
        assert np.frombuffer(table.encode(text), np.int32).tolist() == table.library.encode(text), text


def test_decoding_costs_little_more_than_in_the_library(model_path):
    library = SentencePieceProcessor(model_file=model_path)
    lists = [library.encode("some words that are made up " * 500)] * 100
    column = pa.array(lists, pa.list_(pa.int32()))

    def seconds(work) -> float:
        began = time.process_time()
        work()
        return time.process_time() - began

    plain = min(seconds(lambda: [library.decode(ids) for ids in lists]) for _ in range(5))
    assert min(seconds(lambda: decoded(library, column)) for _ in range(5)) < 3 * plain


@pytest.mark.parametrize("frame_bytes", [4, 50, 1 << 16])
def test_texts_are_cut_between_units_and_rebuilt(docs, frame_bytes):
    sha256 = lambda data: hashlib.sha256(data).hexdigest()
    filled = fill_in_middle(docs, seed=7, percent=70, suffix_first=50, frame_bytes=frame_bytes)
    digests = {r.doc_id: (r.output_sha256, r.restored_sha256) for r in frame_digests(filled).collect()}
    rows, forms = filled.collect(), set()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        output = b"".join(zstandard.ZstdDecompressor().decompress(frame) for frame in row.output)
        one, two, chosen, order = (int(sha256(f"7:{row.doc_id}".encode())[k : k + 8], 16) for k in (0, 8, 16, 24))
        first, second = sorted((one % (len(units) + 1), two % (len(units) + 1)))
        prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
        form = "plain" if not text or re.search("<[PSM]>", text) or chosen % 100 >= 70 else "spm" if order % 100 < 50 else "psm"
        expected = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (row.n_units, row.form, output.decode()) == (len(units), form, expected)
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if form == "plain" else (len(prefix), len(middle)))
        assert digests[row.doc_id] == (sha256(output), sha256(text.encode()))
        forms.add(form)
    assert forms == {"plain", "spm", "psm"}


def test_empty_tables_give_empty_results(docs, model_path):
    none = docs.where(F.lit(False))
    assert decode_pieces(encode_pieces(none, model_path), model_path).count() == 0
    assert frame_digests(fill_in_middle(none)).count() == 0
