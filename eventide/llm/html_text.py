"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered where
much of the text lies in links. Only blocks and links count as tags, so bold words
and line breaks do not change a density. The smallest density on the path from the
body to the densest element is the threshold. Under every element that reaches it,
the one whose children have the largest sum of densities is part of the main text, so
an article keeps all its sections. Elements below the threshold are left out of the sums.
Titles, leads and closing paragraphs that stand beside the chosen elements in their article
are added, and pages that hold little but links have no main text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from eventide.llm.text import batches_of

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Never part of the main text, whatever their density.
LEFT_OUT = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe svg object canvas dialog menu".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Blocks that belong to the text beside them; containers do so only within an article.
_PROSE = _HEADINGS | frozenset("p blockquote pre figure table ul ol dl".split())
# Parts of class names and ids, as in "comments-section": these count anywhere in a name,
_ASIDE = frozenset(
    "advert adverts advertisement sponsored promo comment comments disqus cookie cookies consent newsletter breadcrumb breadcrumbs"
    " navbar navigation popup modal".split()
)
# these as its first or last part,
_ASIDE_AT_ENDS = frozenset("ad ads banner menu nav sidebar footer notice share social related".split())
# these only as the whole name, as an article can have a header of its own.
_PAGE_HEADERS = frozenset("header site-header global-header top-header main-header masthead".split())
# Names with these parts describe a layout, as in "has-sidebar".
_LAYOUT = frozenset("no has with without hide show layout".split())
_NOT_MAIN_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form".split())
# An opening tag of the first kind ends an open element of the second kind.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_SCOPES = frozenset("ul ol dl table article section div main body".split())


class _Element:
    __slots__ = ("tag", "parent", "content", "chars", "tags", "link_chars", "link_tags", "density", "total", "skipped", "best", "main", "inside", "article")

    def __init__(self, tag, parent, skipped=False):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.content = []  # texts and elements in page order
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.best = None  # of this element and all below it, the one with the largest total
        self.main = self.inside = False
        self.article = tag == "article" or parent is not None and parent.article


def _names_aside(name: str, tag: str, in_article: bool) -> bool:
    """Whether a class name or id stands for something beside the article, such as comments or adverts."""
    parts = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "-", name).lower().replace("_", "-").split("-")
    if tag == "article":  # articles are named after their topics, too
        return "comment" in parts
    if not _LAYOUT.isdisjoint(parts):
        return False
    return (
        not _ASIDE.isdisjoint(parts)
        or not _ASIDE_AT_ENDS.isdisjoint((parts[0], parts[-1]))
        or not in_article and "-".join(parts) in _PAGE_HEADERS
    )


class _Page(HTMLParser):
    """Builds the tree of a page; unclosed and misplaced tags end where browsers would end them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("body", None)
        self.order = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._end(("p",), _SCOPES)
        if tag in _ENDS:
            self._end(_ENDS[tag], _SCOPES)
        element = _Element(tag, self.at, self.at.skipped or tag in LEFT_OUT or self._marked(tag, attrs))
        self.at.content.append(element)
        self.order.append(element)
        if tag not in VOID:
            self.at = element

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in VOID:
            self._end((tag,), ())

    def handle_data(self, data):
        self.at.content.append(data)

    def _marked(self, tag, attrs):
        if tag in ("main", "h1"):
            return False
        if tag == "header" and self.at is self.root:
            return True
        for name, value in attrs:
            if tag != "article" and (name == "hidden" or name == "role" and (value or "").lower() in _NOT_MAIN_ROLES):
                return True
            if name in ("class", "id") and value and any(_names_aside(word, tag, self.at.article) for word in value.split()):
                return True
        return False

    def _end(self, tags, stop):
        element = self.at
        while element.parent is not None and element.tag not in tags:
            if element.tag in stop:
                return
            element = element.parent
        if element.parent is not None:
            self.at = element.parent


def _measure(order: list[_Element]) -> None:
    """Counts of all subtrees, then densities; children come after their parents in ``order``."""
    for element in reversed(order):
        if element.skipped:
            continue
        own = sum(len(x.strip()) for x in element.content if type(x) is str)
        element.chars += own
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.link_tags + 1
        if element.parent is not None:
            parent = element.parent
            parent.chars += element.chars
            parent.tags += element.tags + (element.tag in BLOCKS or element.tag == "a")
            parent.link_chars += element.link_chars
            parent.link_tags += element.link_tags
    body = order[0]
    share = body.link_chars / max(body.chars, 1)
    for element in order:
        if not element.chars or element.skipped or element.tag not in BLOCKS:
            continue
        chars, tags = element.chars, max(element.tags, 1)
        links, link_tags = max(element.link_chars, 1), max(element.link_tags, 1)
        plain = max(chars - element.link_chars, 1)
        spread = log(chars / plain * links + share * chars + e)
        element.density = chars / tags * log(max(chars / links * tags / link_tags, 1.0)) / log(spread)


def _mostly_links(element: _Element) -> bool:
    return element.link_chars * 3 > element.chars * 2


def main_elements(order: list[_Element]) -> list[_Element]:
    """The elements that hold the main text, in page order, none inside another."""
    _measure(order)
    densest = max(order, key=lambda x: x.density)
    if not densest.density:
        return [] if _mostly_links(order[0]) else order[:1]
    threshold, element = densest.density, densest
    while element is not None:
        # Inline elements have no density of their own.
        threshold = min(threshold, element.density or threshold)
        element = element.parent
    for element in order:
        if element.parent is not None and element.density >= threshold:
            element.parent.total += element.density
    for element in reversed(order):
        best, parent = element.best or element, element.parent
        element.best = element if element.total >= best.total else best
        if parent is not None and (parent.best is None or element.best.total >= parent.best.total):
            parent.best = element.best
    for element in order:
        if element.density >= threshold:
            element.best.main = True
    found = []
    for element in order:
        element.inside = element.parent is not None and (element.parent.main or element.parent.inside)
        if element.main and not element.inside and not _mostly_links(element):
            found.append(element)
    return found


def _belongs(part: _Element | str, around: _Element) -> bool:
    """Whether a text or element beside the main elements is part of their article."""
    if around.parent is None:  # beside the article itself only its title counts
        return type(part) is not str and part.tag == "h1"
    if type(part) is str or part.tag in _HEADINGS:
        return True
    if around.article:
        return part.tag not in BLOCKS or part.tag == "p" or not _mostly_links(part)
    return (part.tag in _PROSE or part.tag not in BLOCKS) and not _mostly_links(part)


def _keep_article(found: list[_Element]) -> None:
    """Takes everything out of the page but the main elements and what belongs to them."""
    kept, around = set(found), []
    for element in found:
        while element.parent is not None and element.parent not in kept:
            element = element.parent
            kept.add(element)
            around.append(element)
    for element in around:
        element.content = [x for x in element.content if x in kept or _belongs(x, element)]


def _blocks(element: _Element) -> list[str]:
    """The element's texts, one per block, white space evened out."""
    found, open_text = [], []

    def close():
        text = " ".join("".join(open_text).split())
        if text:
            found.append(text)
        open_text.clear()

    stack = [iter((element,))]
    ends = [False]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if ends.pop():
                close()
        elif type(part) is str:
            open_text.append(part)
        elif not part.skipped:
            block = part.tag in BLOCKS
            if block:
                close()
            elif part.tag == "br":
                open_text.append(" ")
            stack.append(iter(part.content))
            ends.append(block)
    close()
    return found


def extract(html: str | None) -> str:
    """The main text of a page, its blocks separated by an empty line; empty for a page without text or with little but links."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    found = main_elements(page.order)
    if not found:
        return ""
    _keep_article(found)
    return "\n\n".join(_blocks(page.root))


def main_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``html`` replaced by ``text``, the main text of the page.

    Null, empty and text-free pages give an empty text. Repeated rows give
    repeated results. A column already named ``text`` is replaced.
    """
    others = [f for f in pages.schema if f.name not in (html, "text")]

    def run(batches):
        for batch in batches:
            for part in batches_of(batch, html):
                texts = pa.array(map(extract, part.column(html).to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in others], texts], [*[f.name for f in others], "text"])

    return pages.mapInArrow(run, StructType([*others, StructField("text", StringType())]))
