"""Main text of web pages, found by scoring the tree of elements.

Each paragraph gives points for its length and commas to the elements around it,
fewer the further out they are. Links lower an element's points by their share of
its text. The best element and those beside it that also read like text are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxroll.llm.storage import read_table, ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without article text, unless they are wrapped around the article (see ``keep_wrappers``).
SKIPPED = frozenset(
    "aside button canvas datalist dialog fieldset footer form head iframe input label math menu nav noscript object "
    "option script select style svg template textarea title audio video".split()
)
#: Those of them that some pages wrap around the article.
WRAPPERS = frozenset("aside dialog fieldset footer form".split())
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words of class names and ids that mark adverts, notices, menus, sidebars and comments.
MARKS = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|adsense|advert\w*|sponsor\w*|promo\w*|banner|popup|modal|overlay|cookies?|consent|gdpr|notices?|notification|"
    r"newsletter|subscri\w+|signup|login|paywall|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|sidebar|masthead|"
    r"footer|related|recommend\w*|share|sharing|social|comments?|commentlist|disqus|replies|respond|toolbar|skip)(?=$|[\s_-])"
    # These are common parts of other names, such as those of page builders, so only whole names count.
    r"|(?:^|\s)(?:side|widgets?|widget[_-]area)(?=$|\s)",
    re.IGNORECASE,
)
#: Those of them that mark text by others or about other things, however long it is.
FOREIGN = re.compile(
    r"(?:^|[\s_-])(?:ads?|adsense|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|notification|newsletter|footer|related|"
    r"recommend\w*|comments?|commentlist|disqus|replies|respond)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: Why an element is skipped: it never has article text, is about other things, or looks like a part around the article.
NEVER, OTHER, AROUND = 3, 2, 1
#: What an open element ends when the key begins, as page authors leave out end tags.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table tbody thead tfoot body html".split())
PARAGRAPHS = frozenset("p pre blockquote td li dd div section article main body".split())


class Element:
    """An element with its texts and elements in page order."""

    __slots__ = ("tag", "parent", "children", "skipped", "size", "linked", "points", "plain", "article")

    def __init__(self, tag: str, parent: Element | None, skipped: int = 0):
        self.tag, self.parent, self.children, self.skipped = tag, parent, [], skipped
        self.size, self.linked, self.points = 0, 0, 0.0
        self.plain, self.article = 0, ""


class TreeBuilder(HTMLParser):
    """Builds the tree of elements, closing what page authors left open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        self.elements = [self.root]

    def _close(self, tags: set[str], within: frozenset[str]) -> None:
        at = self.open
        while at.parent and at.tag not in tags and at.tag not in within:
            at = at.parent
        if at.parent and at.tag in tags:
            self.open = at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"p"}, HOLDERS | {"article", "section", "div", "td"})
        if tag in ENDS:
            self._close(ENDS[tag], HOLDERS)
        skipped = 0
        if tag in SKIPPED:
            skipped = NEVER if tag not in WRAPPERS else AROUND if tag in ("form", "fieldset") else OTHER
        known = dict(attrs)
        marks = f"{known.get('class') or ''} {known.get('id') or ''}" if attrs else ""
        if skipped != NEVER and attrs and tag not in ("html", "body", "article", "main"):
            if known.get("role") in SKIPPED_ROLES - {"form"} or "hidden" in known or FOREIGN.search(marks) and MARKS.search(marks):
                skipped = OTHER
            elif known.get("role") == "form" or MARKS.search(marks):
                skipped = skipped or AROUND
        child = Element(tag, self.open, skipped)
        if tag == "main" or tag == "article" and not FOREIGN.search(marks):
            child.article = tag
        self.open.children.append(child)
        self.elements.append(child)
        if tag not in VOID:
            self.open = child

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        at = self.open
        while at.parent and at.tag != tag:
            at = at.parent
        if at.parent:
            self.open = at.parent

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)


def keep_wrappers(elements: list[Element]) -> None:
    """Keeps skipped elements that are wrapped around the article; ``elements`` are in page order.

    They hold the ``main`` element, or most of the text outside links, comments
    and notices: half of it if that is a form or has an ``article`` element, else
    three quarters. Comments, notices and the like need such an element in any case.
    """
    if all(at.skipped in (0, NEVER) for at in elements):
        return
    for at in reversed(elements):
        at.plain = 0 if at.tag == "a" else at.plain + sum(len(child.strip()) for child in at.children if isinstance(child, str))
        if at.parent and at.skipped != NEVER:
            at.parent.article = max(at.parent.article, at.article)  # "main" comes after "article"
            at.parent.plain += at.plain if at.skipped != OTHER else 0
    whole = elements[0].plain
    for at in elements:
        if at.skipped in (OTHER, AROUND):
            total = whole + at.plain if at.skipped == OTHER else whole
            most = at.plain > total * (0.5 if at.article or at.tag == "form" else 0.75)
            if at.article == "main" or most and (at.article or at.skipped == AROUND):
                at.skipped = 0


def text_blocks(elements: list[Element]) -> list[str]:
    """The texts between block elements, in page order, each with single spaces."""
    blocks, parts = [], []

    def end() -> None:
        if text := " ".join("".join(parts).split()):
            blocks.append(text)
        parts.clear()

    todo: list = list(reversed(elements))
    while todo:
        at = todo.pop()
        if at is None:
            end()
        elif isinstance(at, str):
            parts.append(at)
        elif not at.skipped:
            if at.tag == "br":
                parts.append(" ")
            if at.tag in BLOCKS:
                end()
                todo.append(None)
            todo.extend(reversed(at.children))
    end()
    return blocks


def score(root: Element) -> list[Element]:
    """Fills in text sizes and points; returns the elements that may hold the article."""
    order, todo = [], [root]
    while todo:
        at = todo.pop()
        order.append(at)
        todo.extend(child for child in at.children if isinstance(child, Element) and not child.skipped)
    for at in reversed(order):
        own = "".join(child if isinstance(child, str) else " " for child in at.children if isinstance(child, str) or child.tag in VOID)
        inline = [child for child in at.children if isinstance(child, Element) and not child.skipped]
        length = len(own.strip()) + sum(child.size for child in inline if child.tag not in BLOCKS)
        at.size = len(own.strip()) + sum(child.size for child in inline)
        at.linked = at.size if at.tag == "a" else sum(child.linked for child in inline)
        if at.tag in PARAGRAPHS and length >= 25:
            given = 1 + own.count(",") + min(length / 100, 3)
            holder, share = at.parent if at.tag in ("p", "pre", "blockquote", "li", "td", "dd") and at.parent else at, 1
            while holder and share <= 4:
                holder.points += given / share
                holder, share = holder.parent, share * 2
    for at in order:
        at.points *= 1 - at.linked / max(at.size, 1)
    return order


def main_text(html: str | None) -> str:
    """The article of a page as blocks with an empty line between them; empty if it has none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    keep_wrappers(builder.elements)
    found = score(builder.root)
    best = max(found, key=lambda x: x.points)
    if not best.points:  # no paragraph of some length: all text outside menus and the like
        return "\n\n".join(text_blocks([builder.root]))
    at = best
    while at:  # an article is kept whole, also if one of its sections has the most points
        best = at if at.tag in ("article", "main") and best.tag != "article" else best
        at = at.parent
    kept = [best]
    if best.parent:
        reads = lambda x: x.points >= 0.2 * best.points or x.tag == "p" and x.size >= 80 and x.linked < 0.25 * x.size
        beside = [x for x in best.parent.children if isinstance(x, Element)]
        kept = [x for x in beside if x is best or not x.skipped and (x.tag == "h1" or reads(x))]
    return "\n\n".join(text_blocks(kept))


def with_main_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Adds the main text of each whole page as ``output``; null, empty and text-free pages have an empty one.

    Other columns stay; one named ``output`` is replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text).astype(object)

    return pages.withColumn(output, extract(F.col(html)))


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``folder`` and its length in characters."""
    pages = with_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
