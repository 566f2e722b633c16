"""Operators on whole texts, against plain Python versions on small invented rows."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from smartfleet.llm.decontamination import find_benchmark_passages
from smartfleet.llm.packing import part_of_list, parts_for
from smartfleet.llm.passage_attention import fit_attention_model, score_by_attention
from smartfleet.llm.quality_rules import _features, fit_quality_model, score_quality, word_blocks
from smartfleet.llm.repeated_passages import remove_repeats
from smartfleet.llm.similar_documents import drop_similar_documents, similar_components

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pé", "ro") for b in ("da", "fe", "gi", "so", "tu", "ßen", "x")]


def prose(seed: int, n: int) -> list[str]:
    """Invented words in an order that depends on the seed."""
    return [WORDS[(seed * 7919 + i * i * 31 + i * (seed % 13 + 1) + (i * seed) // 7) % len(WORDS)] + str((seed * i) % 17) for i in range(n)]


#: Made-up texts: null, blank, tiny, repeated, near copies, a shared passage and a long text.
BASE = prose(3, 120)
ODD_TEXTS = [
    None, "", " \n\t ", "one", "one two", "ONE two", "a\x0bb c", " ".join(BASE), " ".join(BASE), " ".join(BASE).upper().lower(),
    " ".join([*BASE[:60], "changed", *BASE[61:]]), " ".join([*BASE[:20], "x", *BASE[21:80], "y", *BASE[81:]]), " ".join(prose(5, 40) + BASE[:50] + prose(6, 40)),
    "same line\nsame line\n\nsame line \n", "z" * 700, " ".join(prose(11, 4000)), "# * $ % & | < >", "é" * 150 + "b" + "é" * 150,
]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd texts, with a repeated and a null id and with columns named like results."""
    rows = [(None if i == 4 else 1 if i == 2 else i, t, "s", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int").repartition(3)


def test_word_statistics_equal_a_plain_count(odd):
    for row in score_quality(odd, None).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_features_of_many_texts_need_little_memory():
    column = pa.array([" ".join(prose(i, 2000)) for i in range(300)])
    tracemalloc.start()
    try:
        assert sum(len(_features(texts, words)[0]) > 0 for texts, words in word_blocks(column)) > 1
        assert tracemalloc.get_traced_memory()[1] < 150e6
    finally:
        tracemalloc.stop()


def labelled(spark):
    """Invented good prose and bad symbol-ridden copies of it."""
    good = [(i, " ".join(prose(i, 80)), 1) for i in range(0, 400, 2)]
    bad = [(i, " ".join(w + "%&#$"[j % 4] * 3 for j, w in enumerate(prose(i, 80))), 0) for i in range(1, 400, 2)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    return rows.drop("quality"), rows.drop("text")


def test_both_classifiers_are_right_on_documents_they_have_not_seen(spark):
    docs, labels = labelled(spark)
    seen = F.col("doc_id") % 5 != 0
    rules = score_quality(docs, fit_quality_model(docs, labels.where(seen))).select("doc_id", F.col("kept").cast("int").alias("verdict"))
    attention = score_by_attention(docs, fit_attention_model(docs, labels, seen)).select("doc_id", (F.col("score") > 0.5).cast("int").alias("verdict"))
    for verdicts in (rules, attention):
        right = verdicts.join(labels, "doc_id").where(~seen).agg(F.avg((F.col("verdict") == F.col("quality")).cast("int"))).first()[0]
        assert right > 0.95


def test_classifiers_without_labels_still_return_every_row(odd, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert fit_quality_model(odd, labels) is None and fit_attention_model(odd, labels) is None
    assert score_by_attention(odd, None).where("score = 0.5").count() == len(ODD_TEXTS)


def test_benchmark_passages_equal_a_plain_search(odd, spark):
    items = [(1, " ".join(BASE[10:40]).upper()), (2, "one TWO"), (3, None), (4, "..."), (5, " ".join(prose(99, 20))), (5, "b c"), (None, "same line")]
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(str(i) if i else None, tuple(w[k : k + 13])) for i, t in items if (w := cut(t)) for k in range(max(1, len(w) - 12))}
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_windows in (100_000, 5):
        for row in find_benchmark_passages(odd, table, block_windows=block_windows).collect():
            words, hit, found = cut(row.text), set(), set()
            for item, window in windows:
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k : k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        found |= {item} - {None}
            assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))
            assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_repeated_strings_equal_a_plain_search(odd):
    texts = [(t or "").encode() for t in ODD_TEXTS]
    for length in (200, 40):
        count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
        expected = Counter()
        for text in texts:
            gone = {i + k for i in range(len(text) - length + 1) if count[text[i : i + length]] > 1 for k in range(length)}
            expected[len(text), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(text) if i not in gone)] += 1
        assert Counter((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(odd, length).collect()) == expected


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


@pytest.mark.parametrize("percent, width", [(90, 3), (80, 5)])
def test_components_equal_comparing_all_pairs(spark, percent, width):
    """A chain of near copies, many copies with one or two changed words, and unrelated texts."""
    texts, chain = [*ODD_TEXTS], list(prose(21, 150))
    for i in range(12):
        chain[i * 11] = f"edit{i}"
        texts.append(" ".join(chain))
    for i in range(40):
        copy = list(BASE)
        copy[(i * 37) % 120] = f"new{i}"
        copy[(i * 53) % 120] = f"new{i}" if i % 2 else copy[(i * 53) % 120]
        texts.append(" ".join(copy))
    sets = [shingles(t, width) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(docs, percent, width).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}
    assert {r.doc_id for r in drop_similar_documents(docs, percent, width).collect()} == {i for i, c in enumerate(component) if i == c}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (similar_components(none), remove_repeats(none), find_benchmark_passages(none, items), score_quality(none, None)):
        assert result.count() == 0


def test_clashing_names_and_odd_ids_do_not_lose_rows(odd, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (similar_components(odd), remove_repeats(odd), find_benchmark_passages(odd, items), drop_similar_documents(odd.limit(0)).union(odd)):
        assert result.count() == len(ODD_TEXTS)


def test_lists_of_texts_are_spread_over_all_parts():
    """Tasks number their chunks from multiples of a power of two."""
    for parts in (16, 400):
        used = Counter(part_of_list((task << 32) + chunk, parts) for task in range(1000) for chunk in range(5))
        assert len(used) == parts and max(used.values()) < 4 * 5000 / parts


def test_parts_grow_with_the_text(spark):
    docs = spark.range(40).select(F.repeat(F.lit("a"), 1 << 20).alias("text"))
    fewest = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts_for(docs.limit(0)) == parts_for(docs) == fewest
    assert parts_for(docs.crossJoin(spark.range(20))) == max(fewest, 800 // 16)
