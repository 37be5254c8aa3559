"""Main text of web pages by site style trees.

The pages of one host are merged into a tree of their elements.  What a site
repeats on page after page is furniture, what differs is content: an element
matters by how much its texts and the arrangement of its children differ over
the pages that have it.  What is of low importance is left out of each page,
inside articles too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored

#: Elements of which the tree is made; all others belong to the text around them.
CONTAINERS = frozenset(
    "html head body main article section div nav header footer aside form ul ol dl table tr td th figure blockquote details dialog menu template noscript".split()
)
#: Elements that start a new block of text within a container.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr br address caption figcaption summary legend title option".split())
#: Elements whose own content is never text of the page.
HIDDEN = frozenset("script style textarea select button iframe object svg canvas".split())
#: Elements that are furniture, and words in class, id or role that mark furniture, blocks of text included.
FURNITURE = frozenset("head nav footer aside form menu dialog template noscript".split())
MARKS = frozenset(
    """ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    disclaimer footer masthead menu menubar modal nav navbar navigation newsletter notice popup promo sidebar sponsor sponsored""".split()
)
#: Words that a story may use for parts of its own: inside an article they mark nothing, and the site's tree decides.
VAGUE = frozenset("alert banner related search share social subscribe toolbar widget".split())
#: Elements that such words do not make furniture; nor do they any container around an article.
UNMARKED = frozenset("html body main article".split())
#: Importance below which a branch is left out, and the fewest pages that can show what a site repeats.
LEAST_IMPORTANCE, LEAST_PAGES = 0.5, 4
#: How far each arrangement of an element's children lowers the weight of what is in them.
FADE = 0.9
_WORDS = re.compile(r"[^a-z]+")


def _named(attrs: list[tuple[str, str | None]]) -> list[str]:
    named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
    return sorted(set(_WORDS.split(named)) - {""})


@dataclass(slots=True)
class _Element:
    tag: str
    path: str
    parent: int
    marked: bool
    role: int = 0
    children: list[str] = field(default_factory=list)


class _Blocks(HTMLParser):
    """The blocks of a page, in order: (number of their container, name of their own element if any, text)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, str]] = []
        self.elements = [_Element("", "", 0, False)]
        self.open = [0]
        self.articles = 0
        self.block = ""
        self.left_out = False
        self.hidden = ""
        self.text: list[str] = []

    def end_block(self) -> None:
        if (text := " ".join("".join(self.text).split())) and not self.left_out:
            self.blocks.append((self.open[-1], self.block, text))
            if self.block:
                self.elements[self.open[-1]].children.append(self.block)
        self.text, self.block, self.left_out = [], "", False

    def marks(self, words: list[str]) -> bool:
        """Whether words of an element that starts here mark it as furniture."""
        inside = any(self.elements[n].tag in ("article", "main") for n in self.open)
        return not MARKS.isdisjoint(words) or not inside and not VAGUE.isdisjoint(words)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden = tag
        elif tag in CONTAINERS:
            self.end_block()
            words = _named(attrs)
            marked = self.marks(words)
            if tag in ("article", "main") and not any(self.elements[n].tag in FURNITURE for n in self.open):
                # Comments are often articles too; they say so, and come after the page's own.
                if not marked or not self.articles:
                    for n in self.open:
                        self.elements[n].marked = False
                self.articles += 1
            within, name = self.elements[self.open[-1]], ".".join([tag, *words])
            within.children.append(name)
            self.elements.append(_Element(tag, f"{within.path}/{name}", self.open[-1], marked and tag not in UNMARKED))
            self.open.append(len(self.elements) - 1)
        elif tag in BLOCKS:
            self.end_block()
            words = _named(attrs)
            self.block = ".".join([tag, *words]) if tag not in ("br", "hr") else ""
            self.left_out = self.marks(words)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden = "" if tag == self.hidden else self.hidden
        elif tag in CONTAINERS:
            # An end without a start is passed over; one further out ends all that was left open.
            at = next((n for n in range(len(self.open) - 1, 0, -1) if self.elements[self.open[n]].tag == tag), 0)
            if at:
                self.end_block()
                del self.open[at:]
        elif tag in BLOCKS:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)

    def give_roles(self) -> None:
        """Roles are -1 inside furniture, 1 in an article or main element, else 0."""
        for element in self.elements[1:]:
            role = self.elements[element.parent].role
            if role < 0 or element.tag in FURNITURE or element.marked or element.tag == "header" and role < 1:
                role = -1
            elif element.tag in ("article", "main") and role == 0:
                role = 1
            element.role = role


def parsed(html: str | None) -> tuple[list[tuple[str, str]], dict[str, list[str]]]:
    """The blocks of a page outside furniture, as (path, text) in order, and the children under each path."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    parser.give_roles()
    arranged: dict[str, list[str]] = {}
    for element in parser.elements:
        if element.role >= 0:
            arranged.setdefault(element.path, []).extend(element.children)
    inside = ((parser.elements[n], name, text) for n, name, text in parser.blocks)
    return [(f"{e.path}/{name}" if name else e.path, text) for e, name, text in inside if e.role >= 0], arranged


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1 or 1


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pages of a host have a feature in an element; counted within each batch first.

    A feature is a text (positive), an arrangement of children (negative) or
    the element itself (0).  `least` and `most` bound the numbers of the whole
    texts of these pages: where they are equal, one page was counted repeatedly.
    """
    for batch in batches:
        seen: dict[tuple[str, str, int], list[int]] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            texts, arranged = parsed(html.as_py())
            page = _number("\n".join(text for _, text in texts))
            found = {(path, _number(text)) for path, text in texts}
            found |= {(path, -_number(" ".join(children))) for path, children in arranged.items() if children}
            for path, feature in found | {(path, 0) for path, _ in found}:
                count = seen.setdefault((host, path, feature), [0, page, page])
                count[0] += 1
                count[1], count[2] = min(count[1], page), max(count[2], page)
        host, path, feature = zip(*seen) if seen else ((), (), ())
        pages, least, most = zip(*seen.values()) if seen else ((), (), ())
        kinds = [pa.string()] * 2 + [pa.int64()] * 4
        columns = [pa.array(c, k) for c, k in zip((host, path, feature, pages, least, most), kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["host", "path", "feature", "pages", "least", "most"])


def unimportant(elements: list[dict]) -> list[str]:
    """Paths of a site's elements that, like their texts and all below them, have an importance below the least.

    `elements` have path, pages, texts (how many differ), logs (the sum of the
    logarithms of their pages), arrangements (how many differ) and spread (the
    sum of n log n over their pages n).  With m pages, a text on n of them has
    entropy log n / log m, and texts matter by one less their mean entropy.
    Arrangements matter by their entropy over the pages.  An element with many
    arrangements matters by these, one with few by its texts and children.
    """
    # Of all elements below a path, the sum of importance times pages, the pages, and whether one is important.
    below: dict[str, list] = {}
    low = []
    for e in sorted(elements, key=lambda e: -e["path"].count("/")):
        scale = math.log(e["pages"]) if e["pages"] > 1 else 0
        total, weight, important = below.get(e["path"], (0.0, 0, False))
        if e["texts"]:
            differ = 1 - e["logs"] / e["texts"] / scale if scale else 1
            total += e["pages"] * differ
            weight += e["pages"]
            important = important or differ >= LEAST_IMPORTANCE
        own = 1 - e["spread"] / e["pages"] / scale if scale else 1
        fade = FADE ** e["arrangements"]
        importance = (1 - fade) * own + fade * (total / weight if weight else 0)
        important = important or e["pages"] < LEAST_PAGES or importance >= LEAST_IMPORTANCE
        if not important:
            low.append(e["path"])
        above = below.setdefault(e["path"].rpartition("/")[0], [0.0, 0, False])
        above[0] += importance * e["pages"]
        above[1] += e["pages"]
        above[2] = above[2] or important
    return low


def repeated_parts(pages: DataFrame) -> DataFrame:
    """What each site repeats: (host, repeated), where `repeated` lists (path, text).

    `pages` has host and html.  Text 0 stands for all text right in the element.
    Other texts are the numbers of those that over half of the pages with the
    element have, which tells a repeated paragraph from its neighbours.
    """
    counts = pages.select("host", "html").mapInArrow(_features, "host string, path string, feature long, pages long, least long, most long")
    counts = counts.groupBy("host", "path", "feature").agg(F.sum("pages").alias("pages"), F.min("least").alias("least"), F.max("most").alias("most"))
    # Copies of one page don't show what a site repeats.
    counts = stored(counts.select("host", "path", "feature", F.when(F.col("least") == F.col("most"), 1).otherwise(F.col("pages")).alias("pages")), "features")
    n, text, arrangement = F.col("pages"), F.col("feature") > 0, F.col("feature") < 0
    elements = counts.groupBy("host", "path").agg(
        F.max(F.when(F.col("feature") == 0, n)).alias("pages"),
        F.count(F.when(text, 1)).alias("texts"),
        F.coalesce(F.sum(F.when(text, F.ln(n))), F.lit(0.0)).alias("logs"),
        F.count(F.when(arrangement, 1)).alias("arrangements"),
        F.coalesce(F.sum(F.when(arrangement, n * F.ln(n))), F.lit(0.0)).alias("spread"),
    )
    elements = stored(elements, "elements")

    @F.udf("array<string>")
    def low(tree):
        return unimportant([e.asDict() for e in tree])

    trees = elements.groupBy("host").agg(F.collect_list(F.struct("path", "pages", "texts", "logs", "arrangements", "spread")).alias("tree"))
    whole = trees.select("host", F.explode(low("tree")).alias("path"), F.lit(0).cast("long").alias("text"))
    usual = counts.where(text & (n >= LEAST_PAGES / 2)).join(elements.where(n >= LEAST_PAGES).select("host", "path", n.alias("all")), ["host", "path"])
    single = usual.where(n * 2 > F.col("all")).select("host", "path", F.col("feature").alias("text"))
    return whole.union(single).groupBy("host").agg(F.collect_list(F.struct("path", "text")).alias("repeated"))


def main_text(html: str | None, repeated: list[dict]) -> str:
    """The text of a page without furniture and without what `repeated` lists."""
    left_out = {(r["path"], r["text"]) for r in repeated}
    return " ".join(text for path, text in parsed(html)[0] if (path, 0) not in left_out and (path, _number(text)) not in left_out)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of `pages` (page_id, url, html).

    Elements that say they are navigation, page headers, footers, sidebars,
    notices, adverts, forms or comments never count as text: adverts and comments differ
    from page to page as stories do.  For all others, articles included, the site's
    tree decides.  Null, empty and unreadable html gives an empty text; pages
    without a host form a site of their own.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    read = pages.select("page_id", "url", "html", host.alias("host"))
    low = stored(repeated_parts(read), "repeated")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(html.as_py(), low or []) for html, low in zip(batch.column("html"), batch.column("repeated").to_pylist())]
            yield batch.select(["page_id", "url"]).append_column("text", pa.array(found, pa.string()))

    schema = read.select("page_id", "url", F.lit("").alias("text")).schema
    return read.join(low, "host", "left").select("page_id", "url", "html", "repeated").mapInArrow(texts, schema)
