"""Extract a web page's article by scoring the element tree.

Paragraphs earn points by their length and commas and pass them to the elements
around them; links cost points. The best container is kept with all beside it that
has text and is no list of links.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.session import ship_package
from motionml.sources.folder import read_table

#: Elements that are no part of an article, by name and by role.
DROPPED = set("script style noscript template head title nav footer aside button select textarea input label "
              "iframe object svg canvas audio video dialog menu".split())
DROPPED_ROLES = set("navigation banner complementary contentinfo search alert alertdialog dialog menu menubar "
                    "toolbar status".split())
#: Words in class or id that mark what stands beside an article, unless the article itself is in there.
SIDE_WORDS = set("ad ads advert advertisement adverts advertising sponsor sponsored promo promotion banner cookie "
                 "cookies consent notice gdpr popup modal overlay newsletter subscribe subscription signup login "
                 "share sharing social related recommended sidebar menu nav navbar navigation breadcrumb "
                 "breadcrumbs masthead footer comment comments disqus respond reply replies toolbar pagination "
                 "widget alert".split())
COMMENT_WORDS = set("comment comments disqus respond reply replies".split())
#: Names that only say which parts a page has.
_LAYOUT = re.compile(r"(?<![a-z0-9])(?:has|no|with|without)[-_]\S*|comments?[-_](?:open|closed)")
#: Elements that start a block of text of their own.
BLOCKS = set("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th "
             "thead tr ul".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = {"p", "pre", "li", "dd", "td", "blockquote"} | HEADINGS
#: Text that stands in these, outside headings and links, is part of an article and no site's name.
ARTICLE_TEXT = PARAGRAPHS - HEADINGS | {"article", "main"}
#: All that a head can hold; anything else ends it.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag on the left ends an open element on the right, if no element in between holds it.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
         "tr": {"tr", "td", "th"}}
_HOLDERS = {"ul", "ol", "dl", "table"}
#: Parts of a table pass points on to the container around it, as many short cells are no article.
_TABLE = {"table", "thead", "tbody", "tfoot", "tr"}
#: A cell with so much text of its own is a column of the page.
COLUMN_CHARS = 300


class Element:
    __slots__ = ("name", "parent", "inside", "dropped", "score", "chars", "linked", "container")

    def __init__(self, name: str, parent: Element | None, dropped: bool = False):
        self.name, self.parent, self.dropped = name, parent, dropped
        self.inside: list[Element | str] = []
        self.score, self.chars, self.linked = 0.0, 0, 0
        # Parts of a table pass their points on to what holds the table.
        self.container = parent.container if parent and name in _TABLE else self


def _unwanted(name: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    if name in DROPPED or name == "header" and not in_article:  # an article's own header holds its title
        return True
    for key, value in attributes:
        value = (value or "").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value in DROPPED_ROLES:
            return name not in ("html", "body")
    return False


def _marks(name: str, attributes: list[tuple[str, str | None]]) -> tuple[set[str], set[str]]:
    """What marks an element as standing beside the article, and the words of an id that may name a topic."""
    marks, topic = {"form"} if name == "form" else set(), set()
    if name in ("html", "body", "main"):
        return marks, topic
    known = {"comment", "comments", "reply"} if name == "article" else SIDE_WORDS
    for key, value in attributes:
        if key == "class" or key == "id" and name not in HEADINGS:
            words = set(re.split(r"[^a-z0-9]+", _LAYOUT.sub(" ", (value or "").lower()))) - {""}
            if key == "id" and words & known and words - known:
                topic = words
            else:
                marks |= words & known
    return marks, topic


class _Tree(HTMLParser):
    """Builds the element tree the way browsers mend unclosed tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("", None)
        self.open = [self.root]
        #: Where the open elements of each name lie in ``open``, so that no tag searches the whole tree.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.marked: dict[Element, tuple[set[str], set[str]]] = {}

    def _innermost(self, names: set[str]) -> int:
        return max((places[-1] for name in names if (places := self.places.get(name))), default=0)

    def _close_to(self, names: set[str], stop: set[str]) -> None:
        """Close the innermost open element of these names, and all in it."""
        place = self._innermost(names)
        if place and place >= self._innermost(stop):
            for element in self.open[place:]:
                self.places[element.name].pop()
            del self.open[place:]
            self.at = self.open[-1]

    def handle_starttag(self, name, attributes):
        if name == "body" or self.at.name == "head" and name not in IN_HEAD:
            self._close_to({"head"}, set())
        if name in BLOCKS:
            self._close_to({"p"}, BLOCKS - {"p"})
        if name in HEADINGS:
            self._close_to(HEADINGS, BLOCKS - HEADINGS)
        if name in _ENDS:
            self._close_to(_ENDS[name], _HOLDERS)
        in_article = bool(self.places.get("article") or self.places.get("main"))
        dropped = self.at.dropped or _unwanted(name, attributes, in_article)
        element = Element(name, self.at, dropped)
        if not dropped and any(marks := _marks(name, attributes)):
            self.marked[element] = marks
        self.at.inside.append(element)
        if name not in VOID:
            self.at = element
            self.places[name].append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, name, attributes):
        self.handle_starttag(name, attributes)

    def handle_endtag(self, name):
        # An inline end tag doesn't reach out of its block.
        self._close_to({name}, set() if name in BLOCKS or name in DROPPED else BLOCKS)

    def handle_data(self, data):
        if self.at.name == "head" and data.strip():
            self._close_to({"head"}, set())
        if not self.at.dropped:
            self.at.inside.append(data)


def _elements(root: Element) -> list[Element]:
    """All kept elements, parents first."""
    found = [root]
    for element in found:
        found += [x for x in element.inside if isinstance(x, Element) and not x.dropped]
    return found


@functools.lru_cache(maxsize=16)
def _words(text: str) -> set[str]:
    return set(re.split(r"[^a-z0-9]+", text.lower()))


def _first_blocks(root: Element, wanted: set[Element]) -> dict[Element, str]:
    """The first block of text in each of these elements, found in one walk over the page."""
    found, waiting, open_block = {}, [], []
    left: list = [root] if wanted else []
    while left:
        item = left.pop()
        if isinstance(item, str):
            open_block.append(item)
        elif isinstance(item, Element):
            if not item.dropped:
                border = [(None,)] if item.name in BLOCKS else []
                left += border + ([(item,)] if item in wanted else []) + item.inside[::-1]
                left += ([(item, True)] if item in wanted else []) + border
        elif len(item) == 2:
            waiting.append(item[0])
        elif item[0] is None or waiting and waiting[-1] is item[0]:
            text = " ".join("".join(open_block).split())
            if text:
                found.update(dict.fromkeys(waiting, text))
                waiting.clear()
            elif item[0]:
                waiting.pop()  # it ends without any text
            if item[0] is None:
                open_block = []
    return found


def _drop_sides(tree: _Tree) -> None:
    """Drop the marked elements that stand beside the article, but none that it stands in."""
    spans: dict[Element, tuple[int, ...]] = {}  # characters of prose and of links, before the start and the end
    prose = linked = 0
    first_text = None  # where the text of an article begins, as characters of prose before it
    inside = dict.fromkeys(("link", "heading", "marked", "text"), 0)
    left: list = [tree.root] if tree.marked else []
    while left:
        item = left.pop()
        if isinstance(item, str):
            if inside["link"]:
                linked += len(item.strip())
            elif item.strip():
                if first_text is None and inside["text"] and not inside["heading"] and not inside["marked"]:
                    first_text = prose
                prose += len(item.strip())
        elif isinstance(item, tuple):  # the end of an element
            element, kinds = item
            spans[element] += prose, linked
            for kind in kinds:
                inside[kind] -= 1
        elif not item.dropped:
            kinds = [kind for kind, holds in (("link", item.name == "a"), ("heading", item.name in HEADINGS),
                                              ("marked", item in tree.marked), ("text", item.name in ARTICLE_TEXT))
                     if holds]
            if kinds:
                for kind in kinds:
                    inside[kind] += 1
                spans[item] = prose, linked
                left.append((item, kinds))
            left += item.inside[::-1]

    around, clear = set(), []
    for name in ("article", "main"):
        found = [x for x in spans if x.name == name and x not in tree.marked]
        place = max(found, key=lambda x: spans[x][2] - spans[x][0], default=None)
        if place:
            span, free = spans[place], True
            while place:
                around.add(place)
                free &= place not in tree.marked
                place = place.parent
            clear += [span] if free else []

    titles = _first_blocks(tree.root, {element for element, (_, topic) in tree.marked.items() if topic})
    sides, gone, reached = {}, 0, 0
    for element, (marks, topic) in tree.marked.items():
        start, links_before, end, links_after = spans[element]
        if topic:  # a section's id often repeats its heading
            title = _words(titles.get(element, ""))
            if (element.name != "section" and not topic <= title) or 3 * (links_after - links_before) > end - start:
                marks = marks | topic & SIDE_WORDS
        # Comments follow a text, however short it is.
        comments = not marks.isdisjoint(COMMENT_WORDS) and first_text is not None and start > first_text
        # Beside an article that is marked as such, even a long element is a side element.
        share = 0.9 if clear and not any(a[0] <= start and end <= a[2] for a in clear) else 0.5
        most = end - start > share * prose and not comments
        if marks and element not in around and not most:
            sides[element] = comments
            gone += max(0, end - max(start, reached))
            reached = max(reached, end)
    # Where every piece of the text is marked, the marks say nothing.
    few = 10 * (prose - gone) < prose
    for element, comments in sides.items():
        element.dropped = comments or not few


def _score(elements: list[Element]) -> None:
    """Points by container, and each element's characters and linked characters."""
    for element in reversed(elements):  # children first
        own = [x for x in element.inside if isinstance(x, str)]
        own_chars = sum(len(x.strip()) for x in own)
        element.chars += own_chars
        if element.name == "a":
            element.linked = element.chars
        # Text that stands in a container itself counts like a paragraph in it.
        direct = own_chars and element.name in BLOCKS and element.name not in PARAGRAPHS or (
            element.name == "td" and own_chars >= COLUMN_CHARS)
        if element.chars and (element.name in PARAGRAPHS or direct):
            commas = sum(x.count(",") for x in own)
            points = (1 + commas + min(element.chars // 100, 3)) * (1 - element.linked / element.chars)
            nearest = (element if direct else element.parent).container
            nearest.score += points
            if nearest.parent:
                nearest.parent.container.score += points / 2
        if element.parent:
            element.parent.chars += element.chars
            element.parent.linked += element.linked


def _density(element: Element) -> float:
    return element.linked / element.chars if element.chars else 0.0


def _prose(element: Element) -> int:
    return element.chars - element.linked


def _fitting(inside: list[Element | str], best: Element, least: float) -> list[Element | str]:
    """The best part and all around it that has text and is no list of links, or has enough points."""
    kept = []
    for inline, run in groupby(inside, lambda x: isinstance(x, str) or x.name not in BLOCKS and x is not best):
        run = [x for x in run if isinstance(x, str) or not x.dropped]
        for part in [run] if inline else [[x] for x in run]:
            chars = sum(len(x.strip()) if isinstance(x, str) else x.chars for x in part)
            linked = sum(x.linked for x in part if isinstance(x, Element))
            first = None if inline or not part else part[0]
            most = 0.5 if inline or first.name in PARAGRAPHS else 0.25
            if (first is best or chars and linked < most * chars
                    or first and (first.name in HEADINGS or first.score * (1 - _density(first)) >= least)):
                kept += part
    return kept


def _kept(elements: list[Element]) -> list[Element]:
    """The best container with what belongs to it, in page order."""
    best = max(elements, key=lambda e: e.score * (1 - _density(e)))
    outer = best
    while outer and outer.name not in ("article", "main"):
        outer = outer.parent
    if outer:  # marked as the article: all of it counts
        least = max(10, outer.score / 5)
        return [x for x in outer.parent.inside if isinstance(x, Element) and not x.dropped and (
            x is outer or x.score * (1 - _density(x)) >= least
            or x.name in HEADINGS or x.name == "p" and x.chars and _density(x) < 0.25)]
    if not best.parent or best.name == "body":
        return [best]
    # Further out only where that adds much: the article's parts can be nested differently.
    whole = around = best.parent
    while around:
        if _prose(around) > 1.25 * _prose(whole):
            whole = around
        around = around.parent
    least = max(10, best.score / 5)
    while best is not whole:
        best.parent.inside = _fitting(best.parent.inside, best, least)
        best = best.parent
    return [whole]


def _blocks(roots: list[Element]) -> list[str]:
    """The text of each block; white space in it becomes single spaces."""
    blocks, open_block = [], []
    left: list = list(reversed(roots))
    while left:
        item = left.pop()
        if isinstance(item, Element):
            if item.dropped:
                continue
            border = [None] if item.name in BLOCKS else []
            left += border + (["\n"] if item.name == "br" else item.inside[::-1]) + border
        elif item is None:
            blocks.append("".join(open_block))
            open_block = []
        else:
            open_block.append(item)
    blocks.append("".join(open_block))
    return [text for block in blocks if (text := " ".join(block.split()))]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, with an empty line between them."""
    tree = _Tree()
    tree.feed(html or "")
    if not tree.rawdata.startswith("<!--"):  # an unclosed comment hides the rest
        tree.close()
    _drop_sides(tree)
    elements = _elements(tree.root)
    _score(elements)
    return "\n\n".join(_blocks(_kept(elements)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article's ``text`` for every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are dropped. A
    null or empty page, or one without an article, has an empty text. Repeated rows
    are returned each. The time grows with a page's length alone, also where its tags
    are broken.
    """
    ship_package(pages.sparkSession)

    def extracted(batches):
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return pages.mapInArrow(extracted, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, with its length."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
