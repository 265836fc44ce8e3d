"""The leaf blocks of a web page, with what the page's structure says about each.

A leaf block is text that no block-level tag interrupts. Pages are read in one
pass and may be malformed: tags without an end, ends without a start and
attributes without quotes are all common.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Container
from dataclasses import dataclass

#: A comment, a drawing closed in its own tag, an element whose content is no text, a tag, or a declaration; the last one takes what is malformed.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b[^>]*+(?<=/)>|<(script|style|noscript|template|svg|iframe|object|canvas)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z!?][^>]*+(?:>|\Z)""",
    re.I | re.S,
)
#: Elements that hold blocks, elements that are one, and line breaks inside a block.
_CONTAINERS = frozenset("html head body header footer nav main article section aside div form fieldset ul ol dl table thead tbody tfoot tr figure blockquote details dialog menu select".split())
_LEAVES = frozenset("title p h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption legend pre address summary option textarea button label hr".split())
_SPACES = frozenset(["br", "img", "input", "wbr"])
#: What an element inside one of these is called also says what it is to the article: its header isn't the site's.
_ARTICLES = frozenset(["in article", "in main"])
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    traits: set[str]


def _text_traits(text: str, linked: int) -> set[str]:
    words = text.count(" ") + 1
    traits = {f"words<={next((n for n in (2, 5, 10, 20, 50) if words <= n), 'more')}"}
    if linked * 2 > len(text):
        traits.add("mostly link")
    if text[-1] in ".!?\"»”":
        traits.add("ends a sentence")
    if "©" in text:
        traits.add("copyright")
    return traits


def leaf_blocks(page: str | None, known: Container[str] | None = None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space made single; none for a null or empty page.

    With ``known``, only names among these traits are recorded, so deep pages
    with ever new names take little memory.
    """
    blocks: list[Block] = []
    if not page:
        return blocks
    # The open containers, each with the traits that it and those around it give to their blocks.
    around: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    # Where the open containers of each tag stand in that list.
    opened: defaultdict[str, list[int]] = defaultdict(list)
    leaf, parts, in_link, linked, at = ("", frozenset()), [], False, 0, 0
    title = ""

    def flush() -> None:
        nonlocal linked, title
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                traits = {*around[-1][1], f"directly in {around[-1][0]}", f"is {leaf[0]}", *leaf[1], *_text_traits(text, linked)}
                if leaf[0] == "title":
                    title = title or text
                elif title.startswith(text):
                    traits.add("opens the title")
                blocks.append(Block(text, traits))
            parts.clear()
        linked = 0

    def names(attributes: str) -> frozenset[str]:
        if not attributes:
            return frozenset()
        found = (f"named {w}" for value in _NAMES.findall(attributes) for w in _WORD.findall(value.lower()))
        return frozenset(found if known is None else (n for n in found if n in known))

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = m[3].lower() if m[3] else ""
        if tag == "a":
            in_link = not m[2]
        elif tag in _SPACES:
            parts.append(" ")
        elif tag in _LEAVES:
            flush()
            leaf = ("", frozenset()) if m[2] else (tag, names(m[4]))
        elif tag in _CONTAINERS:
            flush()
            leaf, in_link = ("", frozenset()), False
            if not m[2]:
                given, new = around[-1][1], names(m[4]) | {f"in {tag}"}
                if given & _ARTICLES:
                    own = {f"{t} of an article" for t in new}
                    new |= own if known is None else {t for t in own if t in known}
                opened[tag].append(len(around))
                around.append((tag, given if new <= given else given | new))
            elif opened[tag]:
                found = opened[tag][-1]
                while len(around) > found:
                    opened[around.pop()[0]].pop()
    parts.append(page[at:])
    flush()
    if any(b.traits & _ARTICLES for b in blocks):
        for b in blocks:
            if not b.traits & _ARTICLES:
                b.traits.add("outside the article")
    return blocks
