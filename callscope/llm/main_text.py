"""Extract the main text of web pages by tag-path ratios.

A page becomes text blocks, each with the path of tags from the root to it. All blocks of one path share a ratio: their
text length and punctuation over their number, less what is link text. Ratios are smoothed along the page and fused with
the share of punctuation; blocks above the threshold are content. The article is the article or main element around
nearly all of that, or else the innermost element that holds all of it. Its text is returned whole, without parts that
serve other purposes, such as menus or comments.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rb rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without readable text. They may stand within a sentence and don't part it.
_HIDDEN = frozenset(
    "script style noscript template iframe object svg canvas audio video button select textarea label datalist".split()
)
#: Elements that never hold article text.
_ASIDE = frozenset("head title nav footer aside dialog menu legend".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words of class names and ids that mark such parts, and words that may stand beside them. A name with any other word,
#: such as "has-sidebar" or "related-work", says nothing.
_COMMENT_WORDS = frozenset("comment comments commentlist respond replies disqus".split())
_ASIDE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads advert adverts advertisement advertisements advertising adsense adbox sponsor sponsored sponsors promo promos "
    "promotion promotions banner banners sidebar sidebars menu menus nav navbar navigation breadcrumb breadcrumbs pagination "
    "pager footer masthead topbar cookie cookies consent gdpr notice notices notification notifications alert alerts disclaimer "
    "popup popups modal overlay share sharing social related recommended newsletter subscribe subscription signup login search "
    "widget widgets taglist".split()
)
_BESIDE_WORDS = frozenset(
    "area articles bar block body bottom box buttons card center column container content form global group header holder icons "
    "inline inner items left links list main message middle outer page panel posts primary reader right row secondary section "
    "site slot text thread top unit user wrap wrapper".split()
)
_JOINED = {"side bar": "sidebar", "top bar": "topbar", "pop up": "popup", "sign up": "signup", "log in": "login", "tag list": "taglist",
           "site header": "masthead", "page header": "masthead"}
#: An opening tag ends these open elements.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
_SCOPES = frozenset("html body article main section div table ul ol dl td th blockquote".split())
_PUNCTUATION = re.compile(r"[.,;:!?…،。、！？]")
#: Share of the content's characters that an article or main element holds.
_HELD = 0.9


@lru_cache(10_000)
def _purpose(names: str) -> str:
    """What class names or an id say of an element: ``comments``, ``aside`` or nothing."""
    found = ""
    for name in names.split():
        plain = " ".join(re.findall("[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()))
        for parts, joined in _JOINED.items():
            plain = plain.replace(parts, joined)
        words = set(plain.split())
        if words & _ASIDE_WORDS and words <= _ASIDE_WORDS | _BESIDE_WORDS:
            if words & _COMMENT_WORDS:
                return "comments"
            found = "aside"
    return found


@dataclass(eq=False)
class _Element:
    """``purpose`` is ``never`` for parts that can't hold the article, ``aside`` or ``comments`` for those that may surround it."""

    tag: str
    parent: _Element | None
    path: str
    hidden: bool = False
    in_article: bool = False
    purpose: str = ""
    doubtful: _Element | None = None


@dataclass
class _Block:
    element: _Element
    text: str
    linked: int


@dataclass
class _Page(HTMLParser):
    """Collects the text blocks of a page with their elements; tolerates missing and misplaced end tags."""

    blocks: list[_Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [_Element("", None, "")]
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            element = next(e for e in reversed(self.stack) if e.tag not in _INLINE and not e.hidden)
            self.blocks.append(_Block(element, text, min(self.linked, len(text))))
        self.parts.clear()
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self.stack[-1]
        if tag in _VOID:
            if tag == "br":
                self.parts.append(" ")
            elif tag == "hr" and not parent.hidden:
                self.flush()
            return
        if parent.hidden or tag in _HIDDEN or tag in _INLINE:
            hidden = parent.hidden or tag in _HIDDEN
            self.stack.append(_Element(tag, parent, parent.path, hidden, parent.in_article, "", parent.doubtful))
            return
        self.flush()
        closes = _CLOSES.get(tag, set()) | {"p"}
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in closes:
                del self.stack[i:]
                break
            if self.stack[i].tag in _SCOPES:
                break
        parent, given = self.stack[-1], dict(attrs)
        element = _Element(tag, parent, f"{parent.path}/{tag}", False, parent.in_article, "", parent.doubtful)
        self.stack.append(element)
        if tag in _ASIDE:
            element.purpose = "never"
        elif tag in ("article", "main"):
            element.in_article = True
        elif tag == "form" or (given.get("role") or "").lower() in _ASIDE_ROLES or (tag == "header" and not parent.in_article):
            element.purpose = "aside"
        elif tag not in ("html", "body", *_HEADINGS):
            element.purpose, by_id = _purpose(given.get("class") or ""), _purpose(given.get("id") or "")
            if by_id == "comments" or not parent.in_article:
                element.purpose = element.purpose or by_id
            elif by_id and not element.purpose and not element.doubtful:
                element.doubtful = element  # ids within an article may come from the titles of its sections

    def handle_endtag(self, tag: str) -> None:
        if tag in _VOID:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            element = self.stack[i]
            if element.tag == tag:
                if tag not in _INLINE and not element.hidden:
                    self.flush()
                del self.stack[i:]
                return
            if (tag in _INLINE or tag in _HIDDEN) and element.tag not in _INLINE and not element.hidden:
                return  # the block that it was opened in is closed

    def handle_data(self, data: str) -> None:
        if self.stack[-1].hidden:
            return
        self.parts.append(data)
        if any(e.tag == "a" for e in self.stack[-4:]):
            self.linked += len(data.strip())


def _without_other_parts(blocks: list[_Block]) -> list[_Block]:
    """Leave out parts of other purposes.

    A form, or an element whose name speaks against it, stays if most of the page's text is in it, as it then surrounds
    the article. Comments and adverts can be longer than the article, so parts other than forms must hold the main
    heading, too, if there is one.
    """
    never: dict[_Element | None, bool] = {None: False}
    dropped: dict[_Element | None, bool] = {None: False}
    held: dict[_Element, int] = defaultdict(int)
    titles: dict[_Element, int] = defaultdict(int)

    def spread(found: dict[_Element | None, bool], element: _Element, test: Callable[[_Element], bool]) -> bool:
        chain = []
        while element not in found:
            chain.append(element)
            element = element.parent
        for e in reversed(chain):
            found[e] = found[e.parent] or test(e)
        return found[chain[0] if chain else element]

    blocks = [b for b in blocks if not spread(never, b.element, lambda e: e.purpose == "never")]
    for b in blocks:
        element = b.element
        while element:
            held[element] += len(b.text)
            titles[element] += b.element.tag == "h1"
            root, element = element, element.parent

    def other(e: _Element) -> bool:
        around = held[e] > held[root] / 2 and (e.tag == "form" or titles[e] > 0 or not titles[root])
        return bool(e.purpose) and not around

    return [b for b in blocks if not spread(dropped, b.element, other)]


def _content(blocks: list[_Block]) -> np.ndarray:
    """Which blocks are content by the ratios of their tag paths."""
    text, marks, count = defaultdict(float), defaultdict(float), defaultdict(int)
    for b in blocks:
        text[b.element.path] += len(b.text) - b.linked
        marks[b.element.path] += len(_PUNCTUATION.findall(b.text)) if b.linked < len(b.text) else 0
        count[b.element.path] += 1
    ratio = np.array([text[b.element.path] / count[b.element.path] for b in blocks])
    pauses = np.array([marks[b.element.path] / count[b.element.path] for b in blocks])
    window = np.array([1.0, 2.0, 4.0, 2.0, 1.0])
    near = np.convolve(np.ones(len(blocks)), window)[2:-2]
    fused = np.convolve(ratio, window)[2:-2] / near * np.log1p(1 + np.convolve(pauses, window)[2:-2] / near)
    return (fused >= fused.std()) & (ratio > 0) if len(blocks) > 1 else ratio > 0


def _without_asides(blocks: list[_Block]) -> list[_Block]:
    """Leave out doubtful parts of which less than half the text is content."""
    if not any(b.element.doubtful for b in blocks):
        return blocks
    balance: dict[int, int] = defaultdict(int)
    for b, content in zip(blocks, _content(blocks)):
        balance[id(b.element.doubtful)] += len(b.text) if content else -len(b.text)
    return [b for b in blocks if not b.element.doubtful or balance[id(b.element.doubtful)] >= 0]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line; empty if there is none."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    page.flush()
    blocks = _without_asides(_without_other_parts(page.blocks))
    if not blocks:
        return ""
    content = _content(blocks)
    held: dict[int, int] = defaultdict(int)
    for block in (b for b, c in zip(blocks, content) if c):
        element: _Element | None = block.element
        while element:
            held[id(element)] += len(block.text)
            element = element.parent
    if not held:
        return ""
    total, article = max(held.values()), None
    for block in blocks:
        chain, element = [], block.element
        while element:
            chain.append(element)
            element = element.parent
        # The innermost element with enough content, but never less than a whole article.
        for element in chain:
            if held[id(element)] >= _HELD * total:
                article = element
                break
        if article:
            named = [e for e in chain[chain.index(article) :] if e.tag in ("article", "main")]
            article = named[0] if named else next(e for e in chain if held[id(e)] == total)
            article = article if article.tag not in ("p", "li", "h1", "h2", "h3") else article.parent
            break

    def inside(element: _Element | None) -> bool:
        while element and element is not article:
            element = element.parent
        return element is not None

    links = defaultdict(list)
    for b in blocks:
        links[b.element.path].append(b.linked >= 0.9 * len(b.text.replace(" ", "")))
    menu = {path for path, all_links in links.items() if len(all_links) > 2 and all(all_links)}
    return "\n\n".join(b.text for b in blocks if b.element.path not in menu and inside(b.element))


def extract_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of every page as ``name`` and drop the markup column; a column of that name is replaced.

    The whole markup is read. Character references are decoded and white space inside a block becomes one space. A null
    or empty page, and one without an article, gives an empty text. Repeated rows stay.
    """
    kept = [c for c in pages.columns if c not in (html, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column(len(kept)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], texts], [*kept, name])

    schema = StructType([*[pages.schema[c] for c in kept], StructField(name, StringType())])
    return pages.select(*kept, html).mapInArrow(run, schema)
