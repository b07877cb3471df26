"""Web pages as trees of block elements whose leaves are blocks of text.

A block of text is what stands between two starts or ends of block elements.  Inline elements belong
to the text around them.  End tags that authors left out are added where a browser would do so, and
those without a start are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements that belong to the line of text in which they stand.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content; a line break counts as white space, a rule ends the block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never shown as text of the page.
HIDDEN = frozenset("audio button canvas datalist iframe math noscript object script select style svg template textarea title video".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What the start of an element ends, and the elements beyond which it ends nothing.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
        "tr": ("tr", "table"), "tbody": ("thead tbody", "table"), "tfoot": ("thead tbody", "table"), "body": ("head", "html")}
TABLE_PARTS = frozenset("table thead tbody tfoot tr td th caption".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    """A block element, or a block of text if ``text`` is set."""

    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    mark: str | None = None
    text: str | None = None
    linked: int = 0


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("page", -1)]
        self.open = [0]
        self.run: list[str] = []
        self.linked = 0
        self.link: int | None = None  # how many elements were open where the current link began
        self.hidden: list[str] = []

    def _to_the_end(self, stop: int) -> int:
        """Markup that is never closed reaches to the end of the page."""
        return len(self.rawdata) if stop < 0 else stop

    def parse_starttag(self, i: int) -> int:
        return self._to_the_end(super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._to_the_end(super().parse_endtag(i))

    def parse_comment(self, i: int, report: int = 1) -> int:
        return self._to_the_end(super().parse_comment(i, report))

    def end_block(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self.nodes.append(Node("text", self.open[-1], text=text, linked=min(self.linked, len(text))))
        self.run, self.linked = [], 0

    def leave(self, tags: frozenset | set, within: frozenset | set = frozenset()) -> None:
        """End the innermost open element of ``tags`` and all inside it, unless one of ``within`` comes first."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[at]].tag
            if tag in tags:
                self.end_block()
                del self.open[at:]
                if self.link is not None and self.link > at:
                    self.link = None
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.append(tag)
        elif tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "a":
            self.link = len(self.open)
        elif tag == "br":
            self.run.append(" ")
        elif tag not in INLINE and (tag not in VOID or tag == "hr"):
            self.end_block()
            if self.nodes[self.open[-1]].tag in ({"p"} | HEADINGS if tag in HEADINGS else {"p"}):
                self.open.pop()
            if tag in ENDS:
                self.leave(*(set(x.split()) for x in ENDS[tag]))
            if tag != "hr":
                own = dict(attrs)
                names = " ".join(own.get(name) or "" for name in ("class", "id", "role", "itemprop"))
                self.nodes.append(Node(tag, self.open[-1], [x.lower() for x in _WORD.findall(names)], own.get("data-main")))
                self.open.append(len(self.nodes) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
        elif tag == "a":
            self.link = None
        elif tag not in INLINE and tag not in VOID and tag not in ("body", "html"):
            if tag == "p":
                self.end_block()
            self.leave(HEADINGS if tag in HEADINGS else {tag}, frozenset() if tag in TABLE_PARTS else TABLE_PARTS)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            if self.link is not None:
                self.linked += len(data)


def parse(html: str) -> list[Node]:
    """The page's nodes in order, each after its parent; the first one stands for the page."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    builder.end_block()
    return builder.nodes
