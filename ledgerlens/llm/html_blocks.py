"""Cutting web pages into leaf blocks of text, each with its path of tags."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# Elements that run within a line of text and do not end a block.
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small
                      span strike strong sub sup time tt u var wbr""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head iframe noscript object script select style svg template textarea title".split())
# All that may stand in a head; anything else ends it, as pages may leave out </head> and <body>.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# An opening tag that also ends an open element of the same group, up to the nearest of the containers.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table select".split())

# Elements whose content is plain text up to their own end tag.
RAW = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style", "textarea", "title")}

# A comment, a tag whose quoted values may hold ">", a tag with a stray quote, or a declaration.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)
                      |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
                      |<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>
                      |<[!?/][^>]*+>""", re.S | re.X)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class Block:
    """White space in ``text`` is single; ``path`` holds tag names and the words of their class, id and role."""
    path: tuple[str, ...]
    text: str
    linked: float  # share of the characters that lie in links


class _Blocks:
    def __init__(self):
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.pieces: list[str] = []
        self.linked = self.unseen = self.links = 0
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            path = tuple(name for _, names in self.open for name in names)
            self.blocks.append(Block(path, text, min(1.0, self.linked / len(text))))
        self.pieces, self.linked = [], 0

    def _close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[at:]

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self.pieces.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            if tag == "body":
                self._close(0)
            closes = SIBLINGS.get(tag, ())
            for at in reversed(range(len(self.open))):
                above = self.open[at][0]
                # Any block ends an open paragraph.
                if above in closes or above == "p":
                    self._close(at)
                elif above in CONTAINERS or above not in INLINE:
                    break
        if tag in EMPTY:
            return
        names = [tag]
        if "=" in attributes and tag not in INLINE:
            for values in _MARKS.findall(attributes):
                names += [f".{word}" for word in _NAME.findall("".join(values).lower())]
        self.open.append((tag, tuple(names) if tag not in INLINE else ()))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in reversed(range(len(self.open))):
            if self.open[at][0] == tag:
                self._close(at)
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def text(self, data: str) -> None:
        if self.unseen and data.strip():
            self._end_head()
        if not self.unseen:
            data = unescape(data)
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def blocks(html: str) -> list[Block]:
    """The visible text blocks of a page, in page order."""
    page, at = _Blocks(), 0
    while match := _TAG.search(html, at):
        if match.start() > at:
            page.text(html[at:match.start()])
        at = match.end()
        closing, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            page.end(tag)
        else:
            page.start(tag, attributes)
            if tag in RAW:
                close = RAW[tag].search(html, at)
                at = close.start() if close else len(html)
    page.text(html[at:])
    page.end_block()
    return page.blocks
