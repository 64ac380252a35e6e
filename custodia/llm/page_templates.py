"""Main text of web pages by deducing each host's template.

The tokens of a page are its structural elements, named by their tags and
classes from the root down, and the texts that stand in them. Tokens that occur
equally often on each of a host's pages have the same occurrence vector and form
an equivalence class. A class that most pages have and that holds an element is
part of the template; as tokens are named from the root down, it lies within the
classes of the elements above it. Texts of such classes are the same wherever
their place in the template occurs, and go. The slots in which the pages differ
are the pages' text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.common import read, stored

#: Comments, elements whose content is no text, and tags; the groups are the end mark, the name and the attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|button|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Names such as "post-123" differ from page to page by their number only.
NUMBERS = re.compile(r"\d+")
STRUCTURE = frozenset("main article section div header footer nav aside form table ul ol dl figure dialog menu fieldset".split())
BLOCKS = STRUCTURE | frozenset("html body head title p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption thead tbody tfoot blockquote pre hr address figcaption details summary legend".split())
#: Elements that are never part of an article by their tag; outside of articles also by a word of class or role.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead "
    "cookie cookies consent notice notices popup modal overlay newsletter subscribe signup login search share sharing social related recommended comment comments respond replies widget".split()
)
#: An id names such an element only if all its words do or tell a place: "site-footer", but not a heading's "related-work".
PLACE_NAMES = ASIDE_NAMES | frozenset("site main page top bottom left right header wrapper container box area section".split())
#: Share of a host's pages that a template class covers, and the pages from which a template can be told.
COVERAGE, LEAST_PAGES = 0.5, 3


def _token(above: int, name: str) -> int:
    return int.from_bytes(blake2b(f"{above}/{name}".encode(), digest_size=8).digest(), "little", signed=True)


def _named_aside(attributes: str) -> bool:
    for name, *values in NAMES.findall(attributes):
        words = set(re.split(r"[^a-z]+", "".join(values).lower())) - {""}
        if not ASIDE_NAMES.isdisjoint(words) and (name.lower() != "id" or words <= PLACE_NAMES):
            return True
    return False


def parse(html: str) -> tuple[list[tuple[int, str]], dict[int, list]]:
    """A page's text blocks with the number of their element, and its elements.

    Elements are [token, number of the element above, is an article]. Blocks of
    elements that never belong to an article are left out.
    """
    elements, blocks, text = {0: [0, 0, False]}, [], []
    open_now: list[tuple[str, int, bool]] = [("", 0, False)]

    def end_block():
        if text:
            if line := " ".join(unescape("".join(text)).split()):
                blocks.append((open_now[-1][1], line))
            text.clear()

    at = 0
    for mark in MARKUP.finditer(html):
        if mark.start() > at and not open_now[-1][2]:
            text.append(html[at : mark.start()])
        at = mark.end()
        if not mark[3]:
            continue
        tag = mark[3].lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCKS:
            continue
        end_block()
        if tag not in STRUCTURE and tag not in ASIDE_TAGS:
            continue
        if mark[2]:
            for k in range(len(open_now) - 1, 0, -1):
                if open_now[k][0] == tag:
                    del open_now[k:]
                    break
        else:
            names = " ".join(x for _, *found in NAMES.findall(mark[4]) for x in found if x).lower() if mark[4] else ""
            _, above, aside = open_now[-1]
            in_article = elements[above][2]
            aside = aside or tag in ASIDE_TAGS or not in_article and (tag == "header" or tag not in ("article", "main") and _named_aside(mark[4]))
            elements[len(elements)] = [_token(elements[above][0], f"{tag}.{NUMBERS.sub('', names)}"), above, in_article or tag in ("article", "main")]
            open_now.append((tag, len(elements) - 1, aside))
    if not open_now[-1][2]:
        text.append(html[at:])
    end_block()
    return blocks, elements


def _own_texts(blocks: list[tuple[int, str]], elements: dict[int, list]) -> dict[int, int]:
    """For each element with text of its own the token of that text."""
    lines: dict[int, list[str]] = {}
    for k, line in blocks:
        lines.setdefault(k, []).append(line)
    return {k: _token(elements[k][0], "\n".join(["", *found])) for k, found in lines.items()}


def main_text(html: str | None, fixed: Collection[int] = (), slots: Collection[int] = ()) -> str:
    """A page's text without the texts ``fixed`` by the template.

    On a page with articles these are its text, together with the template's
    ``slots`` outside of them. Where the template has all of the text, as on a
    host of equal pages, that text stays.
    """
    blocks, elements = parse(html or "")
    texts = _own_texts(blocks, elements)
    article = {k for k in texts if elements[k][2]}
    kept = {k for k, token in texts.items() if token not in fixed}
    if article:
        kept = (article & kept or article) | {k for k in kept - article if elements[k][0] in slots}
    return "\n".join(line for k, line in blocks if k in (kept or texts))


def templates(pages: DataFrame) -> DataFrame:
    """For each host of ``pages`` (host, html) the texts that its template fixes and the slots outside of articles that differ from page to page: (host, fixed, slots)."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, list] = {}
            for page, host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                blocks, elements = parse(html or "")
                counts = Counter((token, None, False) for token, _, _ in elements.values())
                counts.update((token, None if elements[k][2] else elements[k][0], True) for k, token in _own_texts(blocks, elements).items())
                for token, n in counts.items():
                    sum_ = found.setdefault((host, *token), [0, 0])
                    sum_[0], sum_[1] = sum_[0] + 1, sum_[1] ^ _token(n, str(page))
            rows = [[*k, *v] for k, v in found.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()))],
                ["host", "token", "slot", "is_text", "pages", "vector"],
            )

    rows = pages.select(F.monotonically_increasing_id().alias("page"), "host", "html").mapInArrow(tokens, "host string, token long, slot long, is_text boolean, pages long, vector long")
    by_token = stored(rows.groupBy("host", "token", "slot", "is_text").agg(F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector")), "page-tokens")
    whole = by_token.where("token = 0").select("host", F.col("pages").alias("host_pages"))
    common = by_token.where(F.col("pages") >= LEAST_PAGES).join(whole, "host").where(F.col("pages") >= COVERAGE * F.col("host_pages"))
    classes = common.groupBy("host", "vector").agg(F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"), F.bool_and("is_text").alias("loose"))
    fixed = classes.where("not loose").groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("fixed"))
    # A slot differs from page to page if it has at least half as many texts as pages with text.
    differing = by_token.where("slot is not null").groupBy("host", "slot").agg(F.count("*").alias("texts"), F.sum("pages").alias("filled")).where("2 * texts >= filled")
    slots = common.where("not is_text").select("host", F.col("token").alias("slot")).join(differing, ["host", "slot"]).groupBy("host").agg(F.collect_list("slot").alias("slots"))
    return stored(fixed.join(slots, "host", "left"), "templates")


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars).

    White space within a block becomes one space and blocks are lines. A null or
    empty html gives an empty text. Pages without a readable host share a
    template; repeated rows each give a row.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str, tuple] = {}
            texts = []
            for row, (host, html) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html"), strict=True)):
                if host not in known:
                    known[host] = tuple(frozenset(batch.column(c)[row].as_py() or ()) for c in ("fixed", "slots"))
                texts.append(main_text(html.as_py(), *known[host]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(templates(pages), "host", "left").select("page_id", "url", "host", "html", "fixed", "slots").mapInArrow(fill, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract(read(spark, data_dir, "pages"))
