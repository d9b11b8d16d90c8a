"""Main text of web pages.

A page is read as blocks of text in three kinds: inside a marked article,
marked as something else (menus, footers, adverts and so on), and unmarked.
Text outside the article that a host repeats on several pages is its template:
the pages' token streams are cut into suffixes, suffixes of one host that agree
on their first ``MIN_RUN`` tokens are brought together, and where they come from
different pages, those tokens are boilerplate.  Of the unmarked blocks the
unique runs stay.  An article's own text is never cut, however often it recurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.scratch import Scratch

#: Tokens that must recur in a row on another page of the host to count as its template.
MIN_RUN = 8
ARTICLE, OPEN, MARKED = 0, 1, 2

#: Elements that never hold main text.
OTHER = {"head", "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "svg", "button", "select", "textarea", "dialog", "menu"}
#: Words in a class, id or role that mark such text.
NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
         "cookies", "disqus", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
         "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
#: Elements that a new one of the listed kind closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SPLIT = regex.compile(r"[^a-z0-9]+").split


class _Blocks(HTMLParser):
    """Collects (kind, text) of every block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []

    def end_block(self) -> None:
        """Close the block gathered so far."""
        if self.text and (text := " ".join("".join(self.text).split())):
            self.blocks.append((self.open[-1][1] if self.open else OPEN, text))
        self.text = []

    def _leave(self, at: int) -> None:
        if any(tag not in INLINE for tag, _ in self.open[at:]):
            self.end_block()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        """Enter an element; its kind is that of its parent unless it says otherwise."""
        if tag == "br":
            self.text.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            closes = CLOSES.get(tag, {"p"})
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in closes:
                    self._leave(at)
                    break
                if self.open[at][0] not in INLINE:
                    break
        if tag in VOID:
            return
        kind = self.open[-1][1] if self.open else OPEN
        named = {word for name, value in attrs if name in ("class", "id", "role") and value for word in _SPLIT(value.lower())}
        inside = kind == ARTICLE
        if kind != MARKED and (tag in OTHER or tag == "header" and not inside or tag not in ("html", "body", "article", "main") and named & NAMES):
            self._switch(tag, MARKED)
        elif kind != MARKED and (tag in ("article", "main") or "main" in named):
            self._switch(tag, ARTICLE)
        else:
            self.open.append((tag, kind))

    def _switch(self, tag: str, kind: int) -> None:
        self.end_block()
        self.open.append((tag, kind))

    def handle_endtag(self, tag: str) -> None:
        """Leave the innermost element of that name, and what it left open."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if at and self.open[at - 1][1] != self.open[at][1]:
                    self.end_block()
                self._leave(at)
                break

    def handle_data(self, data: str) -> None:
        """Take text."""
        self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[int, str]]:
    """(kind, text) of a page's blocks in order, white space made single spaces."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("text", pa.string())]))
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            found = [[{"kind": k, "text": t} for k, t in page_blocks(html.as_py())] for html in part["html"]]
            yield pa.RecordBatch.from_arrays([part["page"], part["page_id"], part["url"], pa.array(found, kind)], ["page", "page_id", "url", "blocks"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first tokens of every suffix of the text outside the article, as a hash, with what open text they touch."""
    for batch in batches:
        rows = []
        for page, host, blocks in zip(batch["page"].to_pylist(), batch["host"].to_pylist(), batch["frame"].to_pylist(), strict=True):
            tokens, is_open = [], []
            for block in blocks:
                words = block["text"].split()
                tokens += words
                is_open += [block["kind"] == OPEN] * len(words)
            for at in range(len(tokens) - MIN_RUN + 1):
                run = " ".join([host, *tokens[at:at + MIN_RUN]])
                rows.append((page, at, xxhash.xxh64_intdigest(run) - 2**63, any(is_open[at:at + MIN_RUN])))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["page", "at", "run", "open"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html; others are ignored).

    Blocks are joined by a line end.  ``text`` is empty, never null, where a
    page is null, empty or has no main text.  The host is what stands between
    ``//`` and the next ``/`` of the url; pages with a null url share one.
    Repeated rows give repeated results and do not make their text a template.
    """
    scratch = Scratch(pages.sparkSession, "html-text")
    url = F.coalesce("url", F.lit(""))
    parsed = scratch.save(pages.select(F.xxhash64("page_id", "url", "html").alias("page"), "page_id", "url", "html").mapInArrow(
        _parse, "page long, page_id long, url string, blocks array<struct<kind:int,text:string>>"), "blocks")
    frames = parsed.select("page", F.lower(F.regexp_extract(url, "//([^/?#]*)", 1)).alias("host"),
                           F.filter("blocks", lambda b: b["kind"] != ARTICLE).alias("frame"))
    runs = scratch.save(frames.mapInArrow(_suffixes, "page long, at long, run long, open boolean"), "runs")
    template = runs.groupBy("run").agg(F.min("page").alias("one"), F.max("page").alias("other")).where("one <> other").select("run")
    covered = runs.where("open").join(template, "run").groupBy("page").agg(F.collect_set("at").alias("covered"))
    covered = scratch.save(covered, "covered")  # its stored size lets Spark choose the join
    scratch.drop("runs")

    @F.arrow_udf("string")
    def assemble(blocks: pa.Array, covered: pa.Array) -> pa.Array:
        out = []
        for found, cut in zip(blocks.to_pylist(), covered.to_pylist(), strict=True):
            gone, at, lines = {i for start in cut or () for i in range(start, start + MIN_RUN)}, 0, []
            for block in found:
                text = block["text"]
                if block["kind"] != ARTICLE:
                    words = text.split()
                    kept = [w for i, w in enumerate(words, at) if i not in gone]
                    at, text = at + len(words), " ".join(kept) if block["kind"] == OPEN else ""
                if text:
                    lines.append(text)
            out.append("\n".join(lines))
        return pa.array(out, pa.string())

    return (parsed.join(covered, "page", "left").select("page_id", "url", assemble("blocks", "covered").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
