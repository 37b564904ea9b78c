"""HTML extraction: the main text of a web page, chosen by the text its tag paths carry.

Every text node has a root-to-leaf tag path. Article paths carry long, punctuated text;
menus and teasers carry many short pieces. Text length and punctuation are averaged per
path, smoothed along the page and multiplied; nodes above a threshold are content. All content
is returned, with the short pieces between and the rest of the part that holds nearly all of it.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold article text.
LEFT_OUT_TAGS = frozenset(
    "head title script style noscript template iframe object svg math canvas nav header footer aside "
    "button select textarea label legend menu dialog".split()
)
# Classes, ids and roles of adverts, notices, footers and reader comments. They count as whole
# names: "no-comments" says something about the page, not the element.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion footer contentinfo "
    "share sharing social comment comments disqus reply replies notice notices cookie cookies consent popup "
    "modal newsletter subscribe ad-banner ad-container ad-slot ad-wrapper comment-list comments-area "
    "comments-section cookie-banner cookie-consent cookie-notice newsletter-signup page-footer post-comments "
    "share-buttons site-footer social-links social-share".split()
)
# Those of menus, headers and sidebars. Page templates also put them on what wraps the whole page.
LAYOUT_NAMES = frozenset(
    "banner nav navbar navigation menu breadcrumb breadcrumbs header masthead sidebar complementary widget "
    "related search breadcrumb-nav main-menu main-nav main-navigation nav-menu page-header related-articles "
    "related-posts search-form sidebar-left sidebar-right site-header site-nav site-navigation".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr br".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TAGS = ("script", "style", "noscript", "template", "iframe", "textarea", "title")
ARTICLES = frozenset(("article", "main"))
CONTAINERS = frozenset("html body form div section article main table tbody tr td center".split())
# Start tags that end an open paragraph or an open sibling of the same kind.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}

SMOOTHED_OVER = 2  # neighbours on each side
CONTENT_SHARE = 0.1  # content nodes score at least this share of the page's best node
HELD_SHARE = 0.9  # the chosen part holds at least this share of the content's score

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_WORD_START = re.compile(r"(?<![&#\w])\w")  # not within a character reference
_PUNCTUATION = re.compile(r"[.,;:!?…、。，？！]")


@dataclass(slots=True)
class _Element:
    tag: str
    path: int  # number of its root-to-leaf tag path
    parent: _Element | None
    left_out: bool
    in_article: bool
    layout: bool = False  # a menu, header, sidebar or form, unless it wraps the page
    number: int = 0  # elements that start earlier
    end: int = 0  # elements that start before it ends
    articles: int = 0  # in it, itself included
    score: float = 0.0


@dataclass(slots=True)
class _Block:
    element: _Element
    text: str
    only_links: bool


def _names(attributes: str) -> set[str]:
    names = " ".join(value for found in _NAMES.findall(attributes) for value in found)
    return set(names.lower().replace("_", "-").split())


class _Page:
    """The elements of a page in the order in which they start, and its blocks of text.

    Elements that are left out yield no block. Inline tags don't end a block; ``br`` is white space.
    Broken markup is read leniently: end tags without a start are ignored, and elements that
    are still open end with the page.
    """

    def __init__(self, page: str):
        self.current = _Element("", 0, None, False, False)
        self.elements = [self.current]
        self.blocks: list[_Block] = []
        self._paths: dict[tuple[int, str], int] = {}
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._only_links = False, True
        at = 0
        while m := _PIECE.search(page, at):
            self._add(page[at : m.start()])
            at = m.end()
            if m["tag"] and self._read_tag(m["tag"].lower(), bool(m["end"]), m["rest"]):
                close = re.compile(rf"</{self.current.tag}[\s/>]", re.IGNORECASE).search(page, at)
                at = close.start() if close else len(page)
        self._add(page[at:])
        self._end_block()
        while self.current.parent:
            self._close()
        self._close()

    def _add(self, piece: str) -> None:
        if not self.current.left_out:
            self._pieces.append(piece)
            self._only_links = self._only_links and (self._in_link or not _WORD_START.search(piece))

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._pieces)).split())
        self._pieces.clear()
        if text:
            self.blocks.append(_Block(self.current, text, self._only_links))
        self._in_link, self._only_links = False, True

    def _close(self) -> None:
        self._open[self.current.tag] -= 1
        self.current.end = len(self.elements)
        self.current = self.current.parent or self.current

    def _read_tag(self, tag: str, ends: bool, attributes: str) -> bool:
        """Take in one tag; whether what follows is no markup up to the tag's end."""
        if tag == "a":
            self._in_link = not ends
        if tag == "br":
            self._pieces.append(" ")
        names = set() if ends or tag in ("html", "body") else _names(attributes)
        left_out = tag in LEFT_OUT_TAGS or not LEFT_OUT_NAMES.isdisjoint(names)
        layout = tag == "form" or tag not in ARTICLES and not LAYOUT_NAMES.isdisjoint(names)
        if tag in INLINE_TAGS and (tag in VOID_TAGS or not (self._open[tag] if ends else left_out or layout)):
            return False
        self._end_block()
        if ends:
            if self._open[tag] > 0:
                while self.current.tag != tag:
                    self._close()
                self._close()
            return False
        for closed in (("p",) if tag not in INLINE_TAGS else ()) + SIBLINGS.get(tag, ()):
            if self.current.tag == closed:
                self._close()
        if tag in VOID_TAGS or attributes.endswith("/"):
            return False
        parent = self.current
        path = self._paths.setdefault((parent.path, tag), len(self._paths) + 1)
        self.current = _Element(
            tag, path, parent, parent.left_out or left_out, parent.in_article or tag in ARTICLES, layout, len(self.elements)
        )
        self.current.articles = int(tag in ARTICLES and not self.current.left_out)
        self.elements.append(self.current)
        self._open[tag] += 1
        return tag in RAW_TAGS

    def score(self) -> list[float]:
        """Score the blocks, and each element by the blocks in it."""
        for element in self.elements:
            element.score = 0.0
        scores = _content_scores(self.blocks)
        for block, score in zip(self.blocks, scores, strict=True):
            block.element.score += score
        for element in reversed(self.elements[1:]):
            element.parent.score += element.score
        return scores

    def leave_out_layout(self) -> None:
        """Drop the blocks of menus, headers, sidebars and forms.

        One that holds nearly all content, and every article, is the page's wrapper and stays.
        """
        if not self.blocks or not any(e.layout for e in self.elements):
            return
        self.score()
        for element in reversed(self.elements[1:]):
            element.parent.articles += element.articles
        root = self.elements[0]
        for element in self.elements[1:]:
            wraps = element.score >= HELD_SHARE * root.score and element.articles == root.articles
            element.left_out = element.left_out or element.parent.left_out or element.layout and not wraps
        self.blocks = [b for b in self.blocks if not b.element.left_out]


def _content_scores(blocks: list[_Block]) -> list[float]:
    """The fused text and punctuation ratio of each block's tag path, 0 below the threshold."""
    totals: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        path = totals[block.element.path]
        path[0] += 1
        path[1] += len(block.text)
        path[2] += len(_PUNCTUATION.findall(block.text))
    ratios = [(length / n, marks / n) for n, length, marks in (totals[b.element.path] for b in blocks)]
    fused = []
    for i in range(len(ratios)):
        near = ratios[max(0, i - SMOOTHED_OVER) : i + SMOOTHED_OVER + 1]
        fused.append(sum(x for x, _ in near) / len(near) * (1 + sum(y for _, y in near) / len(near)))
    least = CONTENT_SHARE * max(fused, default=0.0)
    return [x if x >= least else 0.0 for x in fused]


def main_text(page: str | None) -> str:
    """The main text of one page, blocks joined by line feeds; empty if there is none.

    The part that holds nearly all content is kept in full. Outside it, all other content and
    what stands between is kept, except blocks of links alone, which are menus. If the part
    is an ``article`` or ``main``, only others of these count outside it.
    """
    read = _Page(page or "")
    read.leave_out_layout()
    blocks = read.blocks
    if not blocks:
        return ""
    scores = read.score()
    children: dict[int, list[_Element]] = defaultdict(list)
    for element in read.elements[1:]:
        if element.tag in CONTAINERS and not element.left_out:
            children[element.parent.number].append(element)
    root = part = read.elements[0]
    while part.tag not in ARTICLES:
        inner = max(children[part.number], key=lambda c: c.score, default=None)
        if inner is None or inner.score < HELD_SHARE * root.score:
            break
        part = inner
    within = [part.number <= b.element.number < part.end for b in blocks]
    eligible = [
        inside or not block.only_links and (part.tag not in ARTICLES or block.element.in_article)
        for block, inside in zip(blocks, within, strict=True)
    ]
    content = [i for i, score in enumerate(scores) if score and eligible[i]]
    between = range(content[0], content[-1] + 1) if content else range(0)
    return "\n".join(b.text for i, b in enumerate(blocks) if within[i] or eligible[i] and i in between)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``. A null or empty page, or one without an
    article, gives an empty text. Repeated rows are kept and other columns ignored. The time
    for a page grows in proportion to its length, however deeply its elements are nested.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
