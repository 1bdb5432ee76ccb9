"""The main text of web pages, found by two passes of rules over text blocks.

A page is cut into blocks at its block-level tags. The first pass labels each
block by its length, its density of stop words and the share of its text inside
links; menus, footers, forms, adverts and comments are recognised by their
elements and names. Short blocks, and long ones without stop words, stay open; the
second pass gives them the label of the nearest decided block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frequent short words of English, French, Spanish, German, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from has have he in is it its not of on or that the their this to was were will
    with you au aux avec ce cette dans de des du elle en est et il la le les ne nous par pas pour que qui se son sur un
    une al como con del el ella ellos los las lo más no para pero por se su sus una y auch auf aus bei das dem den der
    die ein eine er es für ich im ist mit nicht sich sie sind und von war wie zu zum che di gli i non per sono um uma
    os não em do da dos het een van op te dat niet zijn""".split())

#: Words in a class, id or role that name parts of a page beside its main text.
SIDE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice notification alert popup modal overlay dialog sidebar widget complementary nav navbar navigation menu
    breadcrumb breadcrumbs pagination pager header masthead footer contentinfo share sharing social related recommended
    newsletter subscribe subscription signup login search comment comments reply replies respond disqus disclaimer
    copyright toolbar""".split())

_SIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
#: Elements whose content is no running text.
_HIDDEN_TAGS = frozenset("noscript template button select datalist svg math object canvas video audio head".split())
_RAW_TAGS = frozenset("script style textarea title iframe xmp".split())
_BLOCK_TAGS = frozenset("""
    html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th
    blockquote pre figure figcaption address header center details summary fieldset hgroup""".split()) | _SIDE_TAGS | _HIDDEN_TAGS
#: Elements that end when another of their kind begins.
_CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}

_TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|!--|[!?/])""")
_PLAIN_TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)([^>]*)>|!--|[!?/])")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_INVISIBLE = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass(slots=True)
class Block:
    text: str
    tag: str
    link_chars: int
    article: int  # number of the article element around it, 0 for none
    in_main: bool
    side: int  # number of the innermost side part around it, 0 for none


@dataclass(slots=True)
class _Open:
    tag: str
    article: int
    in_main: bool
    side: int
    hidden: bool


def _names(attributes: str) -> list[str]:
    return [w.lower() for value in _NAMES.findall(attributes) for w in _NAME_WORDS.findall(value)]


class _Page:
    """Reads a page from start to end and collects its blocks."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.stack = [_Open("", 0, False, 0, False)]
        self.open: Counter[str] = Counter()
        self.articles = 0
        self.sides = [(0, False)]  # (the side part around it, whether it is one)
        self.parts: list[str] = []
        self.link_chars, self.link_depth, self.line_ended = 0, 0, False

    def add_text(self, text: str) -> None:
        if self.stack[-1].hidden or not text:
            return
        text = unescape(text) if "&" in text else text
        self.parts.append(text)
        if text.strip():
            self.line_ended = False
            if self.link_depth:
                self.link_chars += len(text)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = self.stack[-1]
            self.blocks.append(Block(text, at.tag, self.link_chars, at.article, at.in_main, at.side))
        self.parts, self.link_chars, self.line_ended = [], 0, False

    def close(self, tags: tuple[str, ...]) -> None:
        """Close the innermost open element of ``tags`` and all in it."""
        if any(self.open[t] for t in tags):
            while True:
                tag = self.stack.pop().tag
                self.open[tag] -= 1
                if tag in tags:
                    break
            if len(self.stack) < self.link_depth:
                self.link_depth = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.link_depth = len(self.stack)
        elif tag == "br":
            if self.line_ended:
                self.end_block()
            self.parts.append(" ")
            self.line_ended = True
        elif tag == "hr":
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if self.stack[-1].tag == "p":
                self.close(("p",))
            if self.stack[-1].tag in _CLOSED_BY.get(tag, ()):
                self.close(_CLOSED_BY[tag])
            self._open(tag, attributes)

    def _open(self, tag: str, attributes: str) -> None:
        around = self.stack[-1]
        names = _names(attributes) if attributes and tag not in ("html", "body") else []
        side = tag in _SIDE_TAGS or tag == "header" and not around.article
        # "has-sidebar" and the like describe what else is on the page.
        named = any(w in SIDE_WORDS for w in names) and not {"has", "with", "no"} & set(names)
        if named and around.article and "header" in names and not SIDE_WORDS & (set(names) - {"header"}):
            named = False
        is_article = tag == "article" or "articlebody" in "".join(names) or (
            bool({"article", "post", "entry", "story"} & set(names)) and bool({"body", "content", "text"} & set(names)))
        is_main = tag == "main" or "main" in names and tag in ("div", "section")
        at = _Open(tag, around.article, around.in_main or is_main, around.side,
                   around.hidden or tag in _HIDDEN_TAGS or bool(attributes and _INVISIBLE.search(attributes)))
        if side or named and not is_main and tag != "article" or named and tag == "article" and "comment" in "".join(names):
            self.sides.append((around.side, True))
            at.side = len(self.sides) - 1
        elif is_article and not around.article and not around.side:
            self.articles += 1
            at.article = self.articles
        if is_main or tag == "h1" and not around.in_main:
            self._not_beside(around.side)
        self.stack.append(at)
        self.open[tag] += 1

    def _not_beside(self, side: int) -> None:
        """Named parts around the main heading are frames of the page, not parts beside its text."""
        while side and self.sides[side][1]:
            self.sides[side] = (self.sides[side][0], False)
            side = self.sides[side][0]

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self.close((tag,))


def read_blocks(html: str) -> tuple[list[Block], list[bool], int]:
    """The text blocks of a page in order, whether each side part is beside the main text, and the number of articles."""
    page, at, pattern, last = _Page(), 0, _TAG, html.rfind(">")
    while 0 <= (start := html.find("<", at)) < last:
        found = pattern.match(html, start)
        if found is None and pattern is _TAG and html[start + 1:start + 2].isalpha():
            # A quote is never closed: from here on, quotes don't count.
            pattern = _PLAIN_TAG
            found = pattern.match(html, start)
        if found is None:
            page.add_text(html[at:start + 1])
            at = start + 1
            continue
        page.add_text(html[at:start])
        closing, tag, attributes = found.groups()
        at = found.end()
        if tag is None:
            end = "-->" if found.group() == "<!--" else ">"
            at = html.find(end, at)
            at = len(html) if at < 0 else at + len(end)
        elif closing:
            page.end(tag.lower())
        elif (name := tag.lower()) in _RAW_TAGS:
            close = re.compile(f"</{name}[^>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
        else:
            page.start(name, attributes)
    page.add_text(html[at:])
    page.end_block()
    beside = [False]
    for around, is_side in page.sides[1:]:
        beside.append(is_side or beside[around])
    return page.blocks, beside, page.articles


def judge(block: Block, least_chars: int, stop_density: float, link_density: float) -> bool | None:
    """The first pass: True for main text, False for other text, None if the block is too short to tell."""
    if block.link_chars > link_density * len(block.text):
        return None if block.article and block.tag in ("p", "h1", "h2", "h3") else False
    if len(block.text) < least_chars:
        return None
    words = _WORDS.findall(block.text.lower())
    return True if sum(w in STOP_WORDS for w in words) >= stop_density * len(words) > 0 else None


def inherit(labels: list[bool | None], default: bool) -> list[bool]:
    """The second pass: open blocks take the label of the nearest decided one; main text wins ties."""
    nearest: list[list[tuple[int, bool]]] = []
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last, found = None, [(len(labels), default)] * len(labels)
        for k in order:
            last = k if labels[k] is not None else last
            if last is not None:
                found[k] = (abs(k - last), labels[last])
        nearest.append(found)
    return [min(a, b, key=lambda x: (x[0], not x[1]))[1] for a, b in zip(*nearest)]


def main_text(html: str | None, least_chars: int = 60, stop_density: float = 0.1, link_density: float = 0.5) -> str:
    """The main text of one page, a line per block; empty for null, empty and textless pages.

    If the page has article elements, the one with the most text is the page's
    text, with the main heading before it; all else on the page is left out.
    """
    blocks, beside, articles = read_blocks(html or "")
    sizes: Counter[int] = Counter()
    for b in blocks:
        if b.article and not beside[b.side]:
            sizes[b.article] += len(b.text)
    if sizes:
        chosen = max(sizes, key=lambda a: (sizes[a], -a))
        within = [b for b in blocks if not beside[b.side] and (b.article == chosen or not b.article and b.in_main and b.tag == "h1")]
        labels = [judge(b, least_chars, stop_density, link_density) for b in within]
        default = True
    else:
        within = [b for b in blocks if b.in_main] or blocks
        labels = [False if beside[b.side] else judge(b, least_chars, stop_density, link_density) for b in within]
        default = not any(x is False for x in labels)
    if True not in labels:
        # Nothing is long enough to decide: what isn't ruled out is the text, unless the page has an empty article.
        return "" if articles and not sizes else "\n".join(b.text for b, label in zip(within, labels) if label is None)
    return "\n".join(b.text for b, keep in zip(within, inherit(labels, default)) if keep)


def extract_text(html: Column) -> Column:
    """The main text of each whole page, as :func:`main_text` finds it."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(p.as_py()) for p in pages], type=pa.string())

    return extract(html)
