"""Web pages as sequences of text blocks, each with the path of elements around it."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements whose content is never text of the page.
UNSEEN = frozenset("script style template svg math title select textarea object iframe canvas audio video".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text; all others begin and end blocks.
INLINE = UNSEEN | frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open one of the same row, whose end tag may be left out.
ENDS_OPEN = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements that no end tag left out reaches beyond.
HOLDERS = frozenset("ul ol dl table article section main div body".split())


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str]] = []
        self.open: list[tuple[str, str]] = []
        self.text: list[str] = []
        self.path: tuple[str, ...] = ()
        self.unseen = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.path, text))
        self.text = []

    def close_to(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.unseen -= tag in UNSEEN
        del self.open[place:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if tag not in INLINE:
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            # a new block ends an open paragraph, and a list item or cell the one before it
            ended = ("p", *ENDS_OPEN.get(tag, ()))
            for place in range(len(self.open) - 1, -1, -1):
                if self.open[place][0] in HOLDERS:
                    break
                if self.open[place][0] in ended:
                    self.close_to(place)
        names = " ".join(value for key, value in attributes if value and key in ("class", "id", "role"))
        self.open.append((tag, names))
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN:
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self.close_to(place)
                return
            if tag in INLINE and self.open[place][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.unseen:
            return
        if not self.text or not any(map(str.strip, self.text)):
            self.path = tuple(part for tag, names in self.open for part in (tag, *_name_parts(names)))
        self.text.append(data)


_CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _name_parts(names: str) -> list[str]:
    """The words in class names and ids: ``cookieNotice main-2`` gives cookie, notice, main, each marked by a dot."""
    return ["." + part.lower() for part in _NAME_PART.findall(names)] if names else []


def text_blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """``(path, text)`` of every block of text in page order.

    Character references are decoded, white space is one space, and scripts,
    styles, comments, the title and a tag cut off at the end are no text. End tags
    may be missing.
    The path lists the open elements from the outside in, each followed by the
    words in its class, id and role.
    """
    reader = _Reader()
    reader.feed(_CUT_TAG.sub("", html))
    reader.close()
    reader.end_block()
    return reader.blocks
