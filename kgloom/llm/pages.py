"""Extract the main text of web pages by two passes of rules over blocks.

The first pass decides the clear blocks: those in menus, footers and the like and
those made of links are boilerplate, long ones with the stop words of running
text are content. The second pass gives each remaining block, too short or too
odd to tell, the label of the nearest decided block around it.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from kgloom.llm.words import map_text

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|select)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that begin and end a block.
_BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead title tr ul".split()
)
#: Those of them that hold text rather than other blocks, and often lack an end tag.
_SIMPLE = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "li", "td", "th", "tr", "hr", "dt", "dd", "option", "pre", "legend"}
#: Elements whose content is not the page's text.
_BOILERPLATE = {"head", "nav", "header", "footer", "aside", "form", "dialog", "menu", "button"}
_CONTENT = {"article", "main"}
_VOID = {"area", "base", "col", "embed", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.IGNORECASE)
_MARKS = (
    "ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|modal|nav|navbar|navigation|"
    "newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|social|sponsored|subscribe|toolbar"
)
#: Whole names of a class, id or role that mark an element as boilerplate: "site-footer", but not "has-sidebar".
_MARKED = re.compile(
    rf"(?:(?:site|page|main|top|bottom|primary|secondary|global|mobile|post|article)[-_]+)*(?:{_MARKS})"
    rf"(?:[-_]+(?:{_MARKS}|area|bar|block|body|box|buttons?|form|items?|links?|list|message|posts?|section|slot|text|unit|widget|\d+))*",
    re.IGNORECASE,
)
#: Marks of elements whose articles are not the page's own.
_FOREIGN = re.compile(r"(?:^|[-_])(?:comments?|disqus|replies|related|promo|sponsored|ads?|adverts?|advertisement)(?:$|[-_])", re.IGNORECASE)
#: How surely an element is boilerplate. An article in one that is not ``_FIXED`` is judged anew.
_OPEN, _FORM, _MARK, _FIXED = range(4)
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = set(
    "a an and are as at be by for from has have in is it of on or that the this to was were which will with "
    "als auf aus bei das dem den der des die ein eine er es für ich im ist mit nicht sich sie sind und von zu "
    "au aux avec ce dans de du elle en est et il la le les mais ne ou par pas pour qui que se sur un une "
    "al como con del el los las más no para pero por se sin su una y".split()
)
_LETTERS = re.compile(r"[^\W\d_]+")
#: UTF-8 bytes of letters in a long block: about 15 Latin, 8 Cyrillic or 20 Chinese words.
_LONG = 90


def _mark(attributes: str) -> int:
    """How surely an element's names mark it as boilerplate."""
    found = [n for m in _NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").split() if _MARKED.fullmatch(n)]
    return _FIXED if any(map(_FOREIGN.search, found)) else _MARK if found else _OPEN


class _Block:
    __slots__ = ("count", "inside", "links", "place", "text", "verdict")

    def __init__(self, text: str, links: int, count: int, place: int, inside: int) -> None:
        self.text, self.links, self.count, self.place, self.inside = text, links, count, place, inside
        self.verdict = False if inside > _FORM else None

    def is_link(self) -> bool:
        return self.links > 0.5 * len(self.text)


class _Elements:
    """The open elements that matter: name, how surely boilerplate, number of the content element around."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int, int]] = []
        self.open: Counter[str] = Counter()
        self.contents = 0

    def around(self) -> tuple[int, int]:
        return self.stack[-1][1:] if self.stack else (_OPEN, 0)

    def end(self, name: str) -> None:
        """Close the innermost element of that name and all inside it."""
        while self.open[name]:
            last = self.stack.pop()[0]
            self.open[last] -= 1
            if last == name:
                return

    def start(self, name: str, attributes: str) -> None:
        last = self.stack[-1][0] if self.stack else ""
        if last == "p" or (last == name and name in _SIMPLE):
            self.end(last)  # a paragraph ends where a block starts, an item where the next one does
        if attributes.endswith("/") or name == "hr":
            return
        if name == "body":
            self.end("head")
        mark = _OPEN if name in ("html", "body") else _mark(attributes)
        if name in _SIMPLE and mark == _OPEN and not self.open[name]:
            return
        inside, place = self.around()
        if name in _CONTENT:
            self.contents += 1
            place = self.contents
            inside = _FIXED if _FIXED in (inside, mark) else _OPEN
        elif name == "form":
            inside = max(inside, mark, _FORM)
        elif name in _BOILERPLATE and not (name == "header" and place):
            inside = _FIXED
        else:
            inside = max(inside, mark)
        self.stack.append((name, inside, place))
        self.open[name] += 1


def split_blocks(html: str) -> list[_Block]:
    """The page's blocks of text in order. ``place`` numbers the element that holds the block, 0 outside content elements."""
    html += ">"  # ends a tag that the page breaks off in, so that nothing is read twice in search of its end
    blocks: list[_Block] = []
    parts: list[str] = []
    elements = _Elements()
    in_link = links = count = at = 0
    in_code = False
    hidden, depth = "", 0  # a marked element within a line, and how many of its kind are open

    def end_block() -> None:
        nonlocal links, count, hidden, depth
        text = "".join(parts)
        parts.clear()
        text = " ".join((unescape(text) if "&" in text else text).split())
        if text:
            inside, place = elements.around()
            blocks.append(_Block(text, links, count, place, inside))
        links = count = depth = 0
        hidden = ""

    for m in _TOKEN.finditer(html):
        if m.start() > at and not hidden:
            parts.append(html[at : m.start()])
            if in_link:
                links += m.start() - at
        at = m.end()
        if m[3] is None:
            continue
        name, closing = m[3].lower(), bool(m[2])
        if name == "a":
            in_link = not closing
            count += in_link
        if name == "br":
            parts.append(" ")
        elif name in _BLOCKS or name == "button":
            end_block()
            in_link = 0
            in_code = name == "pre" and not closing
            if closing:
                elements.end(name)
            else:
                elements.start(name, m[4])
        elif hidden:
            if name == hidden:
                depth += -1 if closing else 1
                hidden = hidden if depth else ""
        elif not closing and not in_code and name not in _VOID and not m[4].endswith("/") and _mark(m[4]):
            hidden, depth = name, 1
    if not hidden:
        parts.append(html[at:-1])
    end_block()
    return blocks


def classify(blocks: list[_Block]) -> None:
    """Set the verdict of each block: True for content.

    Links are boilerplate, but a single one between the paragraphs of an article is
    judged like any other block. A form's text is boilerplate, unless the page has its content in the form.
    Where the stop words fit too little of a page, its language is another one,
    and long blocks count as content without them.
    """
    words = {i: _LETTERS.findall(b.text.lower()) for i, b in enumerate(blocks) if b.verdict is None}
    common = {i: sum(w in STOP_WORDS for w in found) for i, found in words.items()}
    foreign = sum(common.values()) < 0.1 * sum(map(len, words.values()))
    for i, found in words.items():
        b = blocks[i]
        if b.is_link() and not (b.place and b.count == 1 and _stands_alone(blocks, i)):
            b.verdict = False
        elif len(found) >= 10 and common[i] >= 0.1 * len(found):
            b.verdict = True
        elif foreign and sum(len(w.encode()) for w in found) >= _LONG:
            b.verdict = True
    if any(b.verdict and b.inside == _OPEN for b in blocks) or not any(b.verdict for b in blocks):
        for b in blocks:
            if b.inside == _FORM:
                b.verdict = False
    before = _nearest(blocks, range(len(blocks)))
    after = _nearest(blocks, range(len(blocks) - 1, -1, -1))
    found = any(b.verdict for b in blocks)
    for i, b in enumerate(blocks):
        if b.verdict is None:
            near = sorted(x for x in (before.get(i), after.get(i)) if x)
            b.verdict = not near[0][1] if near else b.place > 0 or not found


def _stands_alone(blocks: list[_Block], i: int) -> bool:
    """True if no block next to this one in the same element is a link too."""
    near = (blocks[j] for j in (i - 1, i + 1) if 0 <= j < len(blocks))
    return not any(b.is_link() and b.place == blocks[i].place for b in near)


def _nearest(blocks: list[_Block], order: range) -> dict[int, tuple[int, bool]]:
    """(distance, is boilerplate) of the last decided block before each undecided one in the same content element.

    Links and adverts inside a content element say nothing about its text and are passed over,
    and so are menus, footers and the like, which end where their element does.
    """
    last: dict[int, int] = {}
    out = {}
    for i in order:
        b = blocks[i]
        if b.verdict is None:
            if b.place in last:
                out[i] = (abs(i - last[b.place]), not blocks[last[b.place]].verdict)
        elif b.verdict or not (b.place or b.inside > _FORM):
            last[b.place] = i
    return out


def main_text(html: str) -> str:
    """The page's content blocks, one in a line. White space in a block is one space."""
    blocks = split_blocks(html)
    classify(blocks)
    return "\n".join(b.text for b in blocks if b.verdict)


def _extract(pages: pa.Array) -> list[pa.Array]:
    return [pa.array([main_text(p) for p in pages.to_pylist()], pa.string())]


def extract_pages(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """``keep`` columns of every page with its ``main_text``.

    A page without content, a null or an empty one has an empty text. Broken
    markup is read as far as it goes; an element left open ends with the page.
    """
    return map_text(pages, html, keep, "main_text string", _extract)
