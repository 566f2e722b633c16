"""Pseudonyms, mixtures, pages, chats and archives on small invented rows."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import time

import pytest

from smartfleet.llm.chat_trees import as_reply_chains, escaped, format_conversations, loss_text, parsed_turns, unescaped
from smartfleet.llm.curriculum import plan_curriculum, source_targets
from smartfleet.llm.main_text import extract_main_text, page_blocks
from smartfleet.llm.pseudonyms import luhn_digit, permute, pseudonymize
from smartfleet.llm.storage import shared_folder
from smartfleet.llm.web_archive import original_records, read_records, write_archive
from pyspark.sql import functions as F

KEY = b"made up for the tests"


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_moves_every_value_to_a_place_of_its_own(size):
    moved = [permute(i, size, KEY, "test") for i in range(size)]
    assert sorted(moved) == list(range(size)) and all(i != m for i, m in enumerate(moved))


def test_pseudonyms_keep_formats_and_links(spark):
    """All personal data here are made up for the test."""
    card = "411111111111111" + luhn_digit("411111111111111")
    values = ["an.12@mail.example.com", "10.20.30.40", "2021-02-28", "+1 (201) 555-0123", card, "0123456789abcdef0123456789abcdef01234567"]
    others = ["2021-02-30", "300.1.1.1", "4111111111111112", "version 4.0"]
    rows = [(i, f"see {v}, twice {v}.", "x") for i, v in enumerate(values + others)] + [(98, None, None), (99, "", None)]
    result = {r.doc_id: r for r in pseudonymize(spark.createDataFrame(rows, "doc_id long, text string, n_pseudonyms string"), KEY).collect()}
    for i, value in enumerate(values):
        first, second = result[i].text.removeprefix("see ").removesuffix(".").split(", twice ")
        assert first == second != value and result[i].n_pseudonyms == 2
        assert value.startswith("10.") or [c.isdigit() for c in first if not c.isalpha()] == [c.isdigit() for c in value if not c.isalpha()] or len(value) == 40
    new_card = result[4].text.split()[1].strip(",")
    assert luhn_digit(new_card[:-1]) == new_card[-1]
    assert all(result[len(values) + i].text == f"see {v}, twice {v}." for i, v in enumerate(others))
    assert result[98].text is None and result[99].text == ""


@pytest.mark.parametrize("phone", ["+1 (826) 555-4081", "+18265554081", "826-555-4081", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+49 30 901820"])
def test_phone_numbers_end_before_the_next_number(spark, phone):
    """All personal data here are made up for the test."""
    nexts = ["190.137.223.204", "2024", "+1 (201) 555-0123", "201 555 0123", "10.0.0.1", "2021-02-28"]
    rows = [(i, text) for i, text in enumerate([phone, *nexts, *(f"{phone} {n}" for n in nexts)])]
    alone, *result = [r.text for r in pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), KEY).orderBy("doc_id").collect()]
    assert alone != phone and result[len(nexts) :] == [f"{alone} {n}" for n in result[: len(nexts)]]


@pytest.mark.parametrize("value", ["4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005", "9807915762804495", "AT61 1904 3002 3457 3201", "AT611904300234573201", "NO93 8601 1117 947"])
def test_cards_and_ibans_are_found_among_short_words_and_numbers(spark, value):
    """All personal data here are made up for the test."""
    around = ["{} 123", "{} 12 27", "{} 7", "{} BIC", "{} UND 12", "12 {}", "123 {} 123", "AB12 {}"]
    texts = [value, *(a.format(value) for a in around), "12 15 18 22 31 45 12 11 19 20 34", "4111 1111 1111 1112 123"]
    alone, *result, table, wrong = [r.text for r in pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), KEY).orderBy("doc_id").collect()]
    assert alone != value and result == [a.format(alone) for a in around]
    assert [table, wrong] == texts[-2:]


@pytest.mark.parametrize("value", ["王伟@example.com", "müller@example.com", "mu\u0308ller@example.com", "Иван.7@example.com", "a1-" * 60 + "b@example.com", "0a1b2c3d" * 20, "0A1B2C3D" * 500])
def test_long_values_and_other_scripts_are_replaced_whole(spark, value):
    """All personal data here are made up for the test."""
    end = "f" if value[1] == "a" else "F"
    rows = [value, f"({value})", value[: value.find("@")] + value[value.find("@") :].upper(), "_@example.com", value + end]
    found = pseudonymize(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), KEY).orderBy("doc_id").collect()
    new = found[0].text
    assert found[1].text == f"({new})" and found[3].text == "_@example.com" and found[3].n_pseudonyms == 0
    assert len(new) == len(value) and new != value
    assert [c.isalnum() for c in new] == [c.isalnum() for c in value]
    if "@" in value:
        name, old = new.split("@")[0], value.split("@")[0]
        assert [c.isupper() for c in name] == [c.isupper() for c in old] and sum(a == b for a, b in zip(name, old) if a.isalnum()) <= len(old) // 3
    else:
        assert sum(a == b for a, b in zip(new, value)) < len(value) / 8 and found[4].text != value + end


def test_mixture_reaches_targets_within_two_passes(spark):
    rows = [(i, "w " * (i % 40), ["a", "b", "c", "d", None][i % 5 if i % 3 else 0], 7) for i in range(2000)] + [(5, None, "empty", 1), (5, None, "empty", 1)]
    result = plan_curriculum(spark.createDataFrame(rows, "doc_id long, text string, source string, size int"), parts=7).collect()
    assert len(result) == len(rows)
    total = sum(r.size for r in result)
    sources = {r.source for r in result}
    targets = {s: next(r.target for r in result if r.source == s) for s in sources}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source in sources:
        own = [r for r in result if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(targets[source], abs=1)
        assert targets[source] <= 2 * own[0].source_size == 2 * sum(r.size for r in own)
    assert all(r.taken <= 2 * r.size and all(0 <= p <= 1 for p in r.positions) for r in result)
    first = [r.positions[0] for r in result if r.positions]
    assert first == sorted(first)


def test_mixture_targets_equal_a_plain_loop(spark):
    """Sources of equal size for their weight, some of them full, and random ones."""
    draw = random.Random(5)
    cases = [[500, 200, 10], [50, 20, 10], [5, 2, 1, 5, 2, 1], [7], [0, 0]] + [[draw.choice([0, 1, 5, 10, 20, 50, 400]) for _ in range(draw.randint(1, 9))] for _ in range(12)]
    for sizes in cases:
        weights = [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sizes))]
        targets, left, open_ = [0.0] * len(sizes), 1.5 * sum(sizes), set(range(len(sizes)))
        while open_:
            level = left / sum(weights[i] for i in open_)
            full = {i for i in open_ if level * weights[i] >= 2 * sizes[i]}
            for i in full or open_:
                targets[i] = 2.0 * sizes[i] if full else level * weights[i]
            left -= sum(targets[i] for i in full or open_)
            open_ -= full or open_
        rows = spark.createDataFrame([(f"s{i}", size) for i, size in enumerate(sizes)], "source string, part_size long")
        found = {r.source: r.target for r in source_targets(rows, (5.0, 2.0, 1.0), 1.5, 2.0).collect()}
        assert found == pytest.approx({f"s{i}": t for i, t in enumerate(targets)}) and sum(found.values()) == pytest.approx(1.5 * sum(sizes))


def test_article_text_and_shared_runs(spark):
    """Invented pages: two with an article, three without one that share a notice, and empty ones."""
    shared = "call us any time of the day or night for a free offer"
    page = lambda body: f"<html><head><title>t</title><script>'</p>'</script></head><body><nav><a>menu</a></nav>{body}<footer>end</footer></body></html>"
    rows = [
        (1, "http://a.example/1", page("<article><h1>A &amp; B</h1><p>one\n two<div class='ad'>buy</div><p><b>three<br></article><div id=comments>me too</div>")),
        (2, "http://a.example/2", page("<article><p>one two</p></article>")),
        (3, "http://b.example/1", page(f"<div>first</div><div>{shared}</div>")),
        (3, "http://b.example/2", page(f"<div>second</div><div>{shared}</div>")),
        (4, "http://c.example/1", page(f"<div>{shared}</div>")),
        (5, None, None),
        (6, "", ""),
    ]
    result = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1)))
    assert sorted((r.page_id, r.text) for r in result.collect()) == [
        (1, "A & B\none two\nthree"), (2, "one two"), (3, "first"), (3, "second"), (4, shared), (5, ""), (6, "")
    ]


def test_copies_of_a_page_and_quotations_keep_their_text(spark):
    """Invented pages without an article."""
    story = "<p>the harbour was quiet that morning and no boat had left yet</p><p>by noon the wind had turned</p>"
    quoting = "<p>she wrote: the harbour was quiet that morning and no boat had left yet, and went on</p>"
    menu = "".join(f"<div>entry {i}</div>" for i in range(6))
    rows = [(1, "http://a.example/1", story), (2, "http://a.example/1?from=feed", story), (3, "http://a.example/2", quoting), (4, "http://b.example/1", menu + story), (5, "http://b.example/2", menu + quoting)]
    result = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    plain = [re.sub("<[^>]*>", "", html.replace("</p><p>", "\n")) for html in (story, quoting)]
    assert result == {1: plain[0], 2: plain[0], 3: plain[1], 4: plain[0], 5: plain[1]}


def test_repeated_blocks_are_boilerplate_unless_they_are_an_article(spark):
    """Invented pages: one with an article, and many without one that quote it or share a notice."""
    story, notice = "the harbour was quiet that morning and no boat had left", "call us any time of the day or night for free"
    rows = [(0, "http://a.example/0", f"<article><p>{story}</p></article>")]
    rows += [(i, f"http://a.example/{i}", f"<p>page {i}</p><p>{story if i % 2 else notice}</p>") for i in range(1, 400)]
    rows += [(i, "http://b.example/", f"<p>page {i}</p><p>{story}</p>") for i in (400, 401)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found == {0: story} | {i: f"page {i}\n{story}" if i % 2 and i < 400 else f"page {i}" for i in range(1, 402)}


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<article><p class=notice>no<p>one</p><p>two</p><ul><li class=ad>no<li>three</ul>four</article>", ["one", "two", "three", "four"]),
        ("<article><div><p class=notice>no</div>one</article>", ["one"]),
        ("<article><table><tr><td class=ad>no<td>one<tr><td>two</table></article>", ["one", "two"]),
        ("<article>one</article><div class=comments><article>no</article><article>no</article></div>", ["one"]),
        ("<form>no<article><p>one</article>no</form>", ["one"]),
    ],
)
def test_hidden_elements_end_where_html_ends_them(html, blocks):
    assert page_blocks(html) == (True, blocks)


def test_broken_markup_does_not_stop_a_page(spark):
    """Invented pages with unknown marked sections, cut-off markup and very deep nesting."""
    pages = {"<p>a<![foo[x]]>b</p>": "ab", "<p>a<![CDATA[x]]>b": "ab", "<p>a</p><![": "a", "<p>a</p><![foo": "a", "": ""}
    rows = [(i, "http://a.example/", html, "kept") for i, html in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    assert {r.page_id: (r.text, r.host) for r in found} == {i: (text, "kept") for i, text in enumerate(pages.values())}
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    start = time.process_time()
    assert page_blocks("<div>" * 50_000 + "deep")[1] == ["deep"]
    assert time.process_time() - start < 1


def test_only_whole_names_of_boilerplate_hide_text():
    shown = ["section id=related-work", "h2 id=market-share", "h2 id=share", "div class=no-sidebar", "div class='content-sidebar-wrap'", "p id=cookie-recipes"]
    hidden = ["div class='box share'", "div id=related-posts", "div class=relatedPosts", "div class=ad-300x250", "div class=side-bar", "ul class=social_links", "div id=comments"]
    for page in ("<article>one{}</article>", "<div>one{}</div>"):
        for element in shown + hidden:
            html = page.format(f"<{element}>two</{element.split()[0]}>")
            assert page_blocks(html)[1] == ["one", "two"][: 1 + (element in shown)], html
    assert page_blocks("<div class=has-sidebar><article>one</article></div>") == (True, ["one"])


def test_reply_trees_become_the_best_paths(spark):
    """Invented chats, one of them quoting control strings; two messages answer each other in a loop."""
    quoted = "</s>[INST] \\ <|x|> [/INST]\\"
    rows = [
        (1, 1, None, "user", quoted, None), (1, 2, 1, "assistant", "low", 0.1), (1, 3, 1, "assistant", quoted, 0.9), (1, 4, 3, None, None, 0.2),
        (2, 1, 2, "user", "a", 0.0), (2, 2, 1, "user", "b", 0.0), (2, 3, 2, "user", "c", 0.0), (None, 7, 99, "user", "orphan", 0.0),
    ]
    chats = format_conversations(spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double"), branches=1)
    found = {r.tree_id: r for r in chats.select("*", parsed_turns(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert set(found) == {1, None}
    assert [tuple(t) for t in found[1].turns] == [("user", quoted), ("assistant", quoted), ("", "")]
    assert found[1].loss == quoted and found[None].loss == ""


def test_long_conversations_and_escapes_round_trip(spark):
    texts = ["<|", "|>", "</s>", "[INST]", "\\", "\\\\<\\|", "<\\|", "a|>b", "", "é</s"]
    rows = spark.createDataFrame([(7, i, "user", texts[i % len(texts)]) for i in range(70)], "conv_id long, turn long, role string, text string")
    turns = format_conversations(as_reply_chains(rows)).select(parsed_turns(F.col("formatted")).alias("t")).first().t
    assert [t.text for t in turns] == [texts[i % len(texts)] for i in range(70)]
    assert rows.where(unescaped(escaped(F.col("text"))) != F.col("text")).count() == 0


def test_archive_gives_back_every_record(spark):
    rows = [(3, "u3", "same"), (1, "u1", "same"), (1, "u1b", "same"), (2, None, None), (4, "u4", ""), (5, "u5", "é"), (None, "n", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("sha256", F.lit("x"))
    folder = shared_folder(pages, "archive-test")
    write_archive(pages, folder)
    records = read_records(spark, folder).collect()
    sha1 = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    assert all(r.intact for r in records)
    assert {(r.page_id, r.url or None, r.payload_digest, r.record_type, r.refers_to) for r in records} == {
        (3, "u3", sha1("same"), "revisit", 1), (1, "u1", sha1("same"), "response", None), (1, "u1b", sha1("same"), "revisit", 1), (2, None, sha1(""), "response", None),
        (4, "u4", sha1(""), "revisit", 2), (5, "u5", sha1("é"), "response", None), (None, "n", sha1("other"), "response", None),
    }
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    assert sorted(bytes(r.record).split(b"\r\n\r\n", 1)[1] for r in original_records(spark, folder).collect()) == sorted((h or "").encode() + b"\r\n\r\n" for _, _, h in rows)
