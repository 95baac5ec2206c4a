"""Cut an HTML page into blocks of text, each with the tags that it stands in."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Elements whose content is never text of the page.
SILENT = "script|style|title|textarea|iframe|noscript|template|svg|select"
# As in a browser, markup that never ends takes the rest of the page; so no part is
# searched for an end again and again.
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <svg\b[^>]*+(?<=/)>
    | <(?P<silent>{SILENT})\b[^>]*+(?:>.*?(?:</(?P=silent)\s*+>|\Z)|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^=>]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)
    | <[!?][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Za-z]+")

# Elements that stand inside a line of text and do not end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of these closes an open one of the same group.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class Path:
    """Names of the elements around a text. Texts in the same element share the outer part."""

    __slots__ = ("outer", "own", "read")

    def __init__(self, outer: Path | None, own: tuple[str, ...]):
        self.outer, self.own = outer, own
        # What a reader of the path wants to keep for the paths that go on from here.
        self.read = None

    def names(self) -> tuple[str, ...]:
        """All names, the outermost first."""
        found, path = [], self
        while path is not None:
            found.append(path.own)
            path = path.outer
        return tuple(name for own in reversed(found) for name in own)


class Block(NamedTuple):
    """Text with single spaces, the names around it, and the share of it in links."""

    text: str
    path: Path
    linked: float


def page_blocks(html: str | None) -> list[Block]:
    """All blocks in page order, menus and notices included."""
    html = html or ""
    found: list[Block] = []
    page = Path(None, ())
    stack: list[tuple[str, Path]] = []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    link_depth, linked, at = 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, stack[-1][1] if stack else page, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def leave() -> str:
        tag = stack.pop()[0]
        opened[tag] -= 1
        return tag

    for match in MARKUP.finditer(html):
        if match.start() > at:
            text = unescape(html[at : match.start()])
            parts.append(text)
            linked += len(text) * bool(link_depth)
        at = match.end()
        tag = match["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            link_depth = 0 if match["end"] else 1
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close_block()
        if match["end"]:
            if opened[tag]:
                while leave() != tag:
                    pass
            continue
        if stack and stack[-1][0] in CLOSES.get(tag, ("p",)):
            leave()
        if tag not in VOID:
            names = [part.lower() for value in NAMES.findall(match["attributes"]) for part in NAME_PART.findall(value)]
            stack.append((tag, Path(stack[-1][1] if stack else page, (tag, *("." + name for name in names)))))
            opened[tag] += 1
    if at < len(html):
        parts.append(unescape(html[at:]))
    close_block()
    return found
