"""Main text of web pages: page structure first, then what pages of one host share.

Menus, adverts, footers and the like are recognised by their elements.  Where a
page marks its article, that is its text.  Then a suffix array over the blocks of
all pages shows what the pages of a host repeat.  Whole blocks that different
pages share are boilerplate and are removed, unless one of the pages has them in
its article.  Copies of a page do not count as different, so each keeps its text.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smartfleet.llm.storage import written

#: Elements that never hold main text.
HIDDEN = {"script", "style", "noscript", "template", "nav", "aside", "footer", "form", "button", "select", "iframe", "svg", "head", "dialog", "menu"}
#: Words that mark boilerplate where a whole class, id or role consists of them and of words for page parts:
#: "related-posts" does, but "related-work", "market-share" and "no-sidebar" do not.
HIDDEN_WORD = re.compile("ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|cookies?|consent|notice|newsletter|subscribe|share|social|menu|nav[a-z]*|breadcrumbs?|footer|banner")
ASIDE_WORD = re.compile("sidebar|comments?|respond|related")
PART_WORD = re.compile("[0-9]+(x[0-9]+)?|site|page|main|top|bottom|google|posts?|entry|articles?|story|stories|links?|lists?|items?|box|block|bar|buttons?|icons?|widgets?|area|section|wrap|wrapper|container|slot|unit|form|signup|popup|modal|overlay|header|toolbar")
CAMEL = re.compile("(?<=[a-z])(?=[A-Z])")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that stand inside a line of text; all others start a new block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
SPACE = re.compile(r"\s+")
MAIN = {"article", "main"}
#: Whether the text of an element shows.  An article within a hidden element shows, but not among comments or in a sidebar.
SHOWN, HIDES, ASIDE = 0, 1, 2
#: Elements whose end tag may be left out: a start tag ends the open elements named first, but not from within those named second.
TABLE = {"table", "thead", "tbody", "tfoot", "tr"}
SCOPE = MAIN | {"table", "td", "th", "caption", "button", "template"}
IN_HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
ENDS_P = set("address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li dt dd main menu nav ol p pre section table ul".split())
ENDS = {
    "li": ({"li"}, SCOPE | {"ul", "ol", "menu"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, SCOPE | {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, MAIN | {"table", "tr"})),
    "tr": ({"tr"}, MAIN | {"table"}),
    **dict.fromkeys(["thead", "tbody", "tfoot"], ({"thead", "tbody", "tfoot"}, MAIN | {"table"})),
    **dict.fromkeys(["option", "optgroup"], ({"option"}, SCOPE | {"select"})),
}


@lru_cache(maxsize=1 << 16)
def _named(name: str) -> int:
    """Whether the text of an element with this class, id or role shows."""
    words = re.findall("[^_-]+", CAMEL.sub("-", name).lower().replace("side-bar", "sidebar"))
    states = [ASIDE if ASIDE_WORD.fullmatch(w) else HIDES if HIDDEN_WORD.fullmatch(w) else SHOWN for w in words]
    return max(states, default=SHOWN) if all(s or PART_WORD.fullmatch(w) for s, w in zip(states, words)) else SHOWN


class _Blocks(HTMLParser):
    """Collect text blocks, and which of them stand in an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[bool, str]] = []
        self.parts: list[str] = []
        self.article = 0
        #: Open elements and whether they show; inline ones only where text is hidden.
        self.open = [("", SHOWN)]
        self.n_open: Counter[str] = Counter()

    def end_block(self) -> None:
        if text := SPACE.sub(" ", "".join(self.parts)).strip():
            self.blocks.append((self.article > 0, text))
        self.parts = []

    def close_element(self, tags: set[str], stops: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all within it, unless one of ``stops`` lies between."""
        if not any(self.n_open[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            tag, state = self.open[i]
            if tag in tags:
                if state == SHOWN and tag not in INLINE:
                    self.end_block()
                self.article -= sum(t in MAIN and s == SHOWN for t, s in self.open[i:])
                self.n_open.subtract(t for t, _ in self.open[i:])
                del self.open[i:]
                return
            if tag in stops or tag not in INLINE and tags <= INLINE:
                return

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.n_open[self.open.pop()[0]] -= 1
        if tag in ENDS_P:
            self.close_element({"p"}, SCOPE)
        if tag in ENDS:
            self.close_element(*ENDS[tag])
        above = self.open[-1][1]
        state = above
        if tag in MAIN:
            state = ASIDE if above == ASIDE else SHOWN
        elif tag not in VOID and tag not in ("html", "body"):
            own = ASIDE if tag == "aside" else HIDES if tag in HIDDEN or tag == "header" and not self.article else SHOWN
            # ids of headings are made from their text
            named = [_named(name) for k, v in attributes if v and (k in ("class", "role") or k == "id" and tag not in HEADINGS) for name in v.split()]
            state = max(above, own, *named)
        if above == SHOWN or state == SHOWN:
            if tag not in INLINE:
                self.end_block()
            elif tag == "br":
                self.parts.append(" ")
        if tag not in VOID and (state or tag not in INLINE):
            self.open.append((tag, state))
            self.n_open[tag] += 1
            self.article += tag in MAIN and state == SHOWN

    def handle_endtag(self, tag: str) -> None:
        if self.open[-1][1] == SHOWN:
            if tag in INLINE:
                return
            self.end_block()
        self.close_element({tag}, MAIN if tag in MAIN or tag in TABLE else ENDS[tag][1] if tag in ENDS else SCOPE)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, as browsers do; one without an end reaches to the end of the page."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] == SHOWN:
            self.parts.append(data)


def page_blocks(html: str) -> tuple[bool, list[str]]:
    """Whether the page marks an article, and the text blocks of it or else of the page."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    article = [text for inside, text in parser.blocks if inside]
    return bool(article), article or [text for _, text in parser.blocks]


def _parsed(pages: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(html or "") for html in batch["html"].to_pylist()]
            rest = [(name, column) for name, column in zip(batch.schema.names, batch.columns) if name != "html"]
            marked, text = pa.array([m for m, _ in found], pa.bool_()), pa.array(["\n".join(b) for _, b in found], pa.string())
            yield pa.RecordBatch.from_arrays([*(c for _, c in rest), marked, text], [*(n for n, _ in rest), "_marked", "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != "html")
    return pages.mapInArrow(parse, f"{fields}, _marked boolean, text string")


def _passages(text: str, width: int) -> Iterator[tuple[int, int]]:
    """For every block, the fewest whole blocks from it on that hold ``width`` words: first and behind the last."""
    sizes = [len(block.split()) for block in text.split("\n")]
    last = words = 0
    for first, size in enumerate(sizes):
        while words < width and last < len(sizes):
            words += sizes[last]
            last += 1
        if words < width:
            return
        yield first, last
        words -= size


def _suffixes(pages: DataFrame, width: int) -> DataFrame:
    """(_row, place, page, article, suffix): what follows from every block of every page on, the block included.

    A suffix is the digest of the host, then those of the blocks.  It ends once
    it holds ``width`` words: what comes later does not decide whether it repeats.
    """

    def digest(text: str) -> bytes:
        return hashlib.blake2b(text.encode(), digest_size=8).digest()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, host, marked, text in zip(*(batch[name].to_pylist() for name in ("_row", "_host", "_marked", "text"))):
                start, page, blocks = digest(host), digest(text), [digest(block) for block in text.split("\n")]
                found += [(row, first, page, marked, start + b"".join(blocks[first:last])) for first, last in _passages(text, width)]
            columns = zip(*found) if found else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.binary(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["_row", "place", "page", "article", "suffix"])

    return pages.select("_row", "_host", "_marked", "text").mapInArrow(cut, "_row long, place int, page binary, article boolean, suffix binary")


def _boilerplate(suffixes: DataFrame) -> DataFrame:
    """The suffixes that pages with different texts share and that no page has in its article.

    All suffixes are sorted, so that those of a host lie together and equal ones
    are neighbours.  A frequent one may reach over several batches and partitions;
    each of them tells what it saw of it.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            suffix, page, article = batch["suffix"], batch["page"], batch["article"].to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.append(True, pc.not_equal(suffix[1:], suffix[:-1]).to_numpy(zero_copy_only=False)))
            last = np.append(first[1:], len(batch)) - 1
            # Equal suffixes are sorted by page: if any two pages differ, the first and the last do.
            low, high, in_article = page.take(pa.array(first)), page.take(pa.array(last)), np.logical_or.reduceat(article, first)
            told = pc.not_equal(low, high).to_numpy(zero_copy_only=False) & ~in_article
            told[[0, -1]] = True
            runs = pa.RecordBatch.from_arrays([suffix.take(pa.array(first)), low, high, pa.array(in_article)], ["suffix", "low", "high", "article"])
            yield runs.filter(pa.array(told))

    order = ["suffix", "page"]
    in_order = suffixes.select(*order, "article").repartitionByRange(*order).sortWithinPartitions(*order)
    runs = in_order.mapInArrow(compare, "suffix binary, low binary, high binary, article boolean")
    seen = runs.groupBy("suffix").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.bool_or("article").alias("article"))
    return seen.where("low < high and not article").select("suffix")


def _without_boilerplate(pages: DataFrame, width: int) -> DataFrame:
    """Remove from each text the whole blocks, ``width`` words or more in a row, that are boilerplate of its host."""
    suffixes = _suffixes(pages, width)
    boilerplate = written(_boilerplate(suffixes), "host-boilerplate")
    # Written, so that Spark knows their size and moves the texts only where many pages lose blocks.
    covered = written(suffixes.join(boilerplate, "suffix", "left_semi").groupBy("_row").agg(F.collect_set("place").alias("_shared")), "boilerplate-places")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, places in zip(batch["text"].to_pylist(), batch["_shared"].to_pylist()):
                if places:
                    places = set(places)
                    gone = {i for first, last in _passages(text, width) if first in places for i in range(first, last)}
                    text = "\n".join(block for i, block in enumerate(text.split("\n")) if i not in gone)
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if n == "text" else c for n, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    joined = pages.join(covered, "_row", "left")
    return joined.mapInArrow(strip, joined.schema).drop("_shared")


def extract_main_text(pages: DataFrame, width: int = 8) -> DataFrame:
    """Every row of ``pages`` with its html replaced by ``text``, its main text.

    White space inside a block becomes one space; blocks are joined by line
    feeds.  Null and empty pages, and pages without main text, give an empty
    text.  The host comes from ``url``; pages without one share a host.  Removed
    are blocks, ``width`` words or more in a row, that a page of the host with
    another text repeats and that no page of the host has in its article.  A
    column of ``pages`` named text is replaced.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    parsed = written(_parsed(pages.drop("text").withColumn("_row", F.monotonically_increasing_id()).withColumn("_host", host)), "page-text")
    kept = [c for c in pages.columns if c not in ("html", "text")] + ["text"]
    return _without_boilerplate(parsed, width).select(*kept)
