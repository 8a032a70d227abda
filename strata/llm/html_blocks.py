"""Leaf text blocks of an HTML page with the path of tags that leads to each.

A page is read once from front to back, whatever its markup looks like, so time grows with its length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

_NAME = re.compile(r"/?([a-zA-Z][a-zA-Z0-9-]*)")
_ENDS_OR_QUOTES = re.compile("[>\"']")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+")
_HIDDEN = frozenset("script style noscript template head title textarea select option button svg iframe object canvas".split())
_RAW = frozenset("script style textarea title iframe noscript".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What may stand in a head; anything else ends one whose end tag is left out.
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: An opening tag that ends an open element of these names, as HTML lets authors leave out the end tag.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}


#: Words kept of a path, the innermost ones.
PATH_WORDS = 200


class Block:
    """Text of one block, the tag and name words on its path, and how much of it is link text."""

    __slots__ = ("text", "path", "linked")

    def __init__(self, text: str, path: tuple[str, ...], linked: float):
        self.text, self.path, self.linked = text, path, linked


def tags(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """``start, end, name, closing, attributes`` of every tag; comments and declarations have no name.

    A ``>`` inside quotes does not end a tag, and a quote without a partner is an ordinary sign. What follows the last
    tag that ends is text. After a tag whose content is not markup, send the place to go on from.
    """
    last = {sign: page.rfind(sign) for sign in ">\"'"}
    at = page.find("<")
    while 0 <= at < last[">"]:
        name = _NAME.match(page, at + 1)
        if name:
            end = name.end()
            while True:
                sign = _ENDS_OR_QUOTES.search(page, end)
                if not sign:
                    return
                end = sign.end()
                if sign[0] == ">":
                    break
                if sign.start() < last[sign[0]]:
                    end = page.index(sign[0], end) + 1
            found = (at, end, name[1].lower(), page[at + 1] == "/", page[name.end() : end - 1])
        elif page.startswith("<!--", at):
            past = page.find("-->", at + 2)
            end = past + 3 if past >= 0 else len(page)
            found = (at, end, "", False, "")
        elif page[at + 1] in "!?":
            end = page.index(">", at) + 1
            found = (at, end, "", False, "")
        else:
            at = page.find("<", at + 1)
            continue
        resumed = yield found
        at = page.find("<", end if resumed is None else resumed)


class _Open:
    """The open elements, innermost last, with the places of each name, so that none is searched for."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, int]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.words: list[str] = []
        self.hidden = 0

    def push(self, name: str, words: list[str]) -> None:
        self.places[name].append(len(self.stack))
        self.stack.append((name, len(self.words)))
        self.words += words
        self.hidden += name in _HIDDEN

    def _innermost(self, names) -> int:
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)

    def close(self, names: tuple[str, ...], stop: frozenset[str] = frozenset()) -> None:
        """End the innermost element of these names and all inside it, unless one of ``stop`` lies between."""
        place = self._innermost(names)
        if place < 0 or self._innermost(stop) > place:
            return
        while len(self.stack) > place:
            name, words = self.stack.pop()
            self.places[name].pop()
            del self.words[words:]
            self.hidden -= name in _HIDDEN


def blocks(page: str) -> list[Block]:
    """The visible text blocks in page order; white space is single and character references are decoded.

    Block-level tags end a block, inline tags do not, and a line break counts as white space.
    """
    out: list[Block] = []
    elements = _Open()
    pieces: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                out.append(Block(text, tuple(elements.words[-PATH_WORDS:]), min(1.0, linked / len(text))))
            pieces.clear()
        linked = 0

    def read(start: int, end: int, tag: str) -> None:
        """Take the text between two tags; a head whose end tag is left out ends at what cannot stand in it."""
        nonlocal linked
        text = page[start:end]
        if elements.stack and elements.stack[-1][0] == "head" and (text.strip() or tag and tag not in _IN_HEAD):
            elements.close(("head",))
        if text and not elements.hidden:
            pieces.append(text)
            linked += len(text) if elements.places["a"] else 0

    found, at, resumed = tags(page), 0, None
    while True:
        try:
            start, end, name, closing, attributes = found.send(resumed)
        except StopIteration:
            break
        resumed = None
        read(at, start, "" if closing else name)
        at = end
        if not name:
            continue
        if name == "br":
            pieces.append(" ")
            continue
        if name not in _INLINE:
            flush()
        if closing:
            elements.close((name,))
            continue
        if name in _RAW:
            past = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = resumed = past.end() if past else len(page)
            continue
        if name in _VOID:
            continue
        if name not in _INLINE:
            elements.close(("p",), frozenset(("td", "th", "button", "object")))
        if name in _ENDS:
            elements.close(_ENDS[name], frozenset(("ul", "ol", "dl", "table")))
        words = [name]
        if "=" in attributes:
            for values in _NAMES.findall(attributes):
                words += [w.lower() for w in _NAME_WORDS.findall("".join(values))]
        elements.push(name, words if name not in _INLINE or name == "a" else [])
    read(at, len(page), "")
    flush()
    return out
