"""Leaf blocks of an HTML page: runs of text between block-level tags, with what is known of their surroundings."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead "
    "tr ul".split()
)
#: Elements that split words but not blocks.
_SPACE = frozenset(["br", "td", "th", "wbr", "img"])
#: Elements whose content is never text of the page: code, controls, and what stands in for missing features.
_SILENT = frozenset("audio button canvas datalist head iframe math noscript object select svg template video".split())
#: Elements whose content is not markup.
_RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
_TELLING = frozenset("article aside figure footer form header main nav section table".split())
#: What an opening tag closes, if the last block opened is such an element.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>""")
_NAMED = re.compile(r"""(?<![\w-])(class|id|role|style|hidden)(?![\w-])(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Block:
    """A leaf block: its text, the characters of it inside links, its element, and the marks of elements around it.

    ``near`` are the marks of the closest element that says what it is for.
    """

    text: str
    linked: int
    tag: str
    marks: tuple[str, ...]
    near: tuple[str, ...]


@lru_cache(1 << 14)
def _marks(tag: str, attributes: str) -> tuple[str, ...]:
    """The name of an element and the parts of its class, id and role; ``hidden`` if it isn't shown."""
    marks = {f"<{tag}>"}
    for name, value in _NAMED.findall(attributes[:2000]) if attributes else ():
        name = name.lower()
        if name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value):
            marks.add("hidden")
        elif name != "style":
            marks.update(part.lower() for part in _PART.findall(value)[:20] if len(part) > 1)
    return tuple(marks)


class _Page:
    """Open elements and the text since the last block border."""

    def __init__(self, known: frozenset[str] | None) -> None:
        self.known = known
        self.stack: list[tuple[str, tuple[str, ...], tuple[str, ...]]] = []  # tag, marks, and marks of the closest telling element
        self.open: Counter[str] = Counter()  # by tag
        self.around: Counter[str] = Counter()  # by mark
        self.silent = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def text(self, raw: str) -> None:
        if not self.silent:
            text = unescape(raw) if "&" in raw else raw
            self.parts.append(text)
            if self.open["a"]:
                self.linked += len(text)

    def border(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                near = self.stack[-1][2] if self.stack else ()
                self.blocks.append(Block(text, self.linked, self.innermost(), tuple(m for m, n in self.around.items() if n), near))
            self.parts, self.linked = [], 0

    def innermost(self) -> str:
        return next((tag for tag, *_ in reversed(self.stack) if tag in _BLOCK), "body")

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK:
            self.border()
            if self.open["p"]:
                self.end("p")
            if tag in _CLOSES and self.innermost() in _CLOSES[tag]:
                self.end(self.innermost())
        elif tag in _SPACE:
            self.text(" ")
        if tag not in _VOID:
            marks = _marks(tag, attributes)
            if self.known is not None:
                marks = tuple(m for m in marks if m in self.known)
            telling = tuple(m for m in marks if m[0] != "<" or tag in _TELLING)
            self.stack.append((tag, marks, telling or (self.stack[-1][2] if self.stack else ())))
            self.open[tag] += 1
            self.around.update(marks)
            self.silent += tag in _SILENT

    def end(self, tag: str) -> None:
        if tag in _BLOCK:
            self.border()
        while self.open[tag]:
            last, marks, _ = self.stack.pop()
            self.open[last] -= 1
            self.around.subtract(marks)
            self.silent -= last in _SILENT
            if last == tag:
                break


def page_blocks(html: str, known: frozenset[str] | None = None) -> list[Block]:
    """The leaf blocks of a page in order, character references decoded and white space collapsed.

    ``known`` limits the marks that blocks carry.  Unclosed and misplaced tags
    are taken as browsers take them in the usual cases; a tag, comment or script
    that never ends reaches to the end of the page.
    """
    page, at, n = _Page(known), 0, len(html)
    while at < n:
        start = html.find("<", at)
        if start < 0:
            page.text(html[at:])
            break
        if start > at:
            page.text(html[at:start])
        following = html[start + 1 : start + 3]
        if following[:1] in "!?" and following or following[:1] == "/" and not following[1:].isalpha():
            comment = html.startswith("<!--", start)
            end = html.find("-->" if comment else ">", start + (2 if comment else 1))
            at = n if end < 0 else end + (3 if comment else 1)
            continue
        if not following.lstrip("/")[:1].isalpha() or not following.lstrip("/")[:1].isascii():
            page.text("<")
            at = start + 1
            continue
        tag = _TAG.match(html, start)
        if not tag:
            break
        at, name = tag.end(), tag[2].lower()
        if tag[1]:
            page.end(name)
        elif name in _RAW:
            end = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
            at = end.start() if end else n
            closing = html.find(">", at)
            at = n if closing < 0 else closing + 1
        else:
            page.start(name, tag[3])
    page.border()
    return page.blocks
