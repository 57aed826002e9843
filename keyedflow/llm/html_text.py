"""Main text of web pages by scoring the element tree.

Every text block passes points for its length and commas to the elements
around it, fewer with distance. An element's points are discounted by the share
of its text that lies in links. The best element leads to the article: the
article or main element around it, with siblings that score well, or on pages
without one all text around it that is not mostly links. Elements that never
hold article text (menus, forms, scripts and so on) are cut before, and so are
those named as adverts, reader comments and the like, unless the page's article
lies in them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import map_rows

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style noscript template iframe textarea title svg object canvas annotation".split())
_CUT = frozenset("nav aside footer form button select dialog menu audio video head".split()) | _RAW
_INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    q s samp small span strike strong sub sup time tt u var wbr
    math mfrac mi mn mo mover mroot mrow ms msqrt mstyle msub msubsup msup mtext munder munderover semantics
    """.split())
# Elements that a run of text goes on around.
_WITHIN_TEXT = _INLINE | _RAW
_CUT_ROLES = frozenset("""navigation banner contentinfo complementary search dialog alertdialog alert
    form menu menubar toolbar""".split())
# Class and id names that mark what is not the article: each word of the name is among these,
# or only says what kind of part it is.
_CUT_NAMES = frozenset("""ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments commentlist consent cookie cookies disqus footer gdpr login menu modal nav navbar
    navigation newsletter notice notices notification pagination popup promo promoted related replies
    reply share sharing sidebar signup sponsor sponsored subscribe teaser toolbar topbar widget""".split())
_PART_NAMES = frozenset("""area articles bar block blog box button buttons container content form google header
    icons items link links list main page posts primary reader readers secondary section site slot social
    stories thread top user users wrap wrapper""".split())
# Names for texts by others, which can outgrow the article.
_OTHER_TEXTS = frozenset("comment comments commentlist disqus related replies reply teaser".split())
# Within an article, other ids than these and adverts come from the titles of sections.
_ADVERTS = frozenset("ad ads adsbygoogle advert adverts advertisement advertising sponsored".split())
_SOME, _SURE = 1, 2
# Deeper elements hang on the last allowed level, as in browsers; their text is kept.
_MAX_DEPTH = 512
_TOKEN = re.compile(
    r"<!--(?P<note>.*?)(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^'\"<>]++|\"[^\"]*+\"|'[^']*+')*+)>?"
    r"|<[!?][^>]*+>?", re.DOTALL)
_ATTR = re.compile(r"(class|id|role|hidden|style)(?![\w-])\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?",
                   re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    cut: bool = False
    depth: int = 0
    doubt: int = 0  # whether its names speak against it: _SOME or _SURE
    plain: int = 0  # characters outside links
    has_article: bool = False
    points: float = 0.0
    chars: int = 0
    linked: int = 0

    def path(self) -> Iterator[_Element]:
        at: _Element | None = self
        while at is not None:
            yield at
            at = at.parent

    def score(self) -> float:
        return self.points * (1 - self.linked / max(1, self.chars))


def _judge(tag: str, attributes: str, inside: set[str]) -> tuple[bool, int]:
    """Whether an element never holds article text, and how much its names speak against it."""
    if tag in _CUT:
        return True, 0
    found = {name.lower(): a or b or c for name, a, b, c in _ATTR.findall(attributes)} if attributes else {}
    if "hidden" in found or re.search(r"display\s*:\s*none", found.get("style", "")):
        return True, 0
    names = _marks(found.get("class", ""))
    own = _marks(found.get("id", ""))
    names |= own & (_OTHER_TEXTS | _ADVERTS) if "article" in inside else own
    if tag in ("html", "body", "main") or tag == "article" and "article" not in inside and "comment" not in names:
        return False, 0
    if found.get("role", "").lower() in _CUT_ROLES:
        return True, 0
    # Headings take their ids from their titles, and paragraphs their classes from what they say.
    if re.fullmatch("h[1-6]", tag) or tag == "p" and found.get("class", "").lower() not in _CUT_NAMES:
        return False, 0
    if names & _OTHER_TEXTS:
        return False, _SURE
    # The header of an article holds its title; any other is the site's.
    site = "article" not in inside and (tag == "header" or names & {"header", "masthead"})
    return False, _SOME if site or names & _CUT_NAMES else 0


def _marks(names: str) -> set[str]:
    """The words of those names that as a whole mark something else than article text."""
    found = set()
    for name in names.split():
        words = {w.lower() for w in _NAME_PARTS.findall(name)}
        if words <= {"header", "masthead"} or words & _CUT_NAMES and words <= _CUT_NAMES | _PART_NAMES:
            found |= words
    return found


def _cut_doubtful(elements: list[_Element]) -> None:
    """Cut the elements whose names speak against them, unless the page's article may lie in them.

    It may where they hold an article or main element, or most of the text
    around them that is not in links. Where such an element lies outside all
    doubtful ones, only what is inside it can be the article.
    """
    if not any(e.doubt for e in elements):
        return
    for e in reversed(elements):
        e.has_article = e.has_article or e.tag in ("article", "main") and not e.doubt and e.plain > 0
        if e.parent is not None:
            e.parent.plain += e.plain
            e.parent.has_article |= e.has_article and e.doubt != _SURE
    found = any(e.tag in ("article", "main") and e.plain and not any(o.doubt for o in e.path()) for e in elements)
    for e in elements[1:]:
        e.cut = e.cut or e.parent.cut
        if e.doubt and not e.cut:
            home = next((o for o in e.parent.path() if o.tag in ("article", "main")), elements[0])
            e.cut = (e.doubt == _SURE or found and home is elements[0]
                     or not e.has_article and 2 * e.plain <= home.plain)


def _tree(page: str) -> tuple[list[tuple[_Element, str, int]], list[_Element]]:
    """The page's text blocks in order (element, text, characters in links), and its elements."""
    at = root = _Element("#root", None)
    elements, runs = [root], []
    text: list[tuple[_Element, str, int]] = []
    depth_a, pos = 0, 0

    def end_block(owner: _Element) -> None:
        nonlocal text
        if text:
            runs.append((owner, text))
            text = []

    def block_of(e: _Element) -> _Element:
        while e.tag in _INLINE and e.parent is not None:
            e = e.parent
        return e

    def add(piece: str) -> None:
        if piece and not at.cut:
            n = len(piece.strip())
            text.append((at, piece, n if depth_a else 0))
            at.plain += 0 if depth_a else n

    while (m := _TOKEN.search(page, pos)) is not None:
        add(page[pos:m.start()])
        pos = m.end()
        if m["tag"] is None:
            continue
        tag = m["tag"].lower()
        if m["close"]:
            if tag not in _WITHIN_TEXT:
                end_block(block_of(at))
            opened = next((e for e in at.path() if e.tag == tag or e.tag in ("td", "th", "table")
                           and tag in _INLINE), None)
            if opened is not None and opened.tag == tag:
                depth_a -= tag == "a" and depth_a > 0
                at = opened.parent or root
            continue
        if tag == "br":
            add(" ")
            continue
        if tag not in _WITHIN_TEXT:
            end_block(block_of(at))
            # A paragraph ends where the next block begins; a list item, cell or row at the next.
            closes = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
                      "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}.get(tag, ())
            for e in list(at.path()):
                if e.tag in closes or e.tag == "p":
                    at, depth_a = e.parent or root, 0
                    break
                if e.tag not in _INLINE and e.tag not in ("dt", "dd", "td", "th"):
                    break
        if tag in _VOID:
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.IGNORECASE).search(page, pos)
            pos = end.start() if end else len(page) if tag in ("script", "style") else pos
        inside = {e.tag for e in at.path()} if tag in ("article", "header") or m["rest"] else set()
        if at.depth >= _MAX_DEPTH and at.parent is not None:
            at = at.parent
        cut, doubt = (True, 0) if at.cut else _judge(tag, m["rest"], inside)
        at = _Element(tag, at, cut, at.depth + 1, doubt)
        elements.append(at)
        if tag == "a":
            depth_a += 1
    add(page[pos:])
    end_block(block_of(at))
    _cut_doubtful(elements)
    blocks = []
    for owner, pieces in runs:
        joined = " ".join(html.unescape("".join(piece for e, piece, _ in pieces if not e.cut)).split())
        if joined:
            blocks.append((owner, joined, min(sum(n for e, _, n in pieces if not e.cut), len(joined))))
    return blocks, elements


def main_text(page: str | None) -> str:
    """The article of one page, its blocks joined by line feeds; empty for a null or empty page."""
    if not page:
        return ""
    blocks, elements = _tree(page)
    for owner, text, linked in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3.0)
        for distance, e in enumerate(owner.path()):
            e.chars += len(text)
            e.linked += linked
            # The element around a paragraph takes its points whole, those further out a share.
            e.points += points if distance <= 1 else points / (2 * distance)
    best = max((e for e in elements if e.tag not in ("p", *_INLINE)), key=_Element.score)
    around = {id(e) for e in best.path()}
    outer = [e for e in best.path() if e.tag == "article"] or [e for e in best.path() if e.tag == "main"]
    best = outer[-1] if outer else best
    keep = {id(best)}
    if outer and best.parent is not None:
        keep |= {id(e) for e in elements if e.parent is best.parent and e.tag not in _INLINE
                 and e.score() >= max(5.0, 0.2 * best.score()) and e.linked < 0.3 * e.chars}

    def stays(owner: _Element, text: str, linked: int) -> bool:
        path = list(owner.path())
        if any(e.doubt and best not in path for e in path if id(e) not in around):
            return False
        # Without an article or main element, its title, lead and sections can lie anywhere around the best.
        return any(id(e) in keep for e in path) or not outer and (owner.tag == "h1" or 2 * linked < len(text))

    return "\n".join(text for owner, text, linked in blocks if stays(owner, text, linked))


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                      ) -> DataFrame:
    """One row per page: the ``keep`` columns, ``text`` and ``n_chars``, its length in code points.

    A null or empty page, and one without article text, gives an empty text.
    Pages of any length are read whole. Repeated rows give repeated rows, an empty
    table an empty one, and columns not named in ``keep`` are ignored.
    """
    fields = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*keep, "text", "n_chars"])

    rows = pages.select(*keep, F.col(html_col).alias("_html"))
    return map_rows(rows, extract, ", ".join([*fields, "text string", "n_chars long"]))
