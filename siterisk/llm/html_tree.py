"""Turn an HTML page into a tree of its block elements and texts, however badly the page is formed.

Takes time in proportion to the page's length for any input.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements nested deeper than this only separate texts, as in browsers.
MOST_DEPTH = 500
#: Elements whose content is never shown as text.
UNSEEN = frozenset("canvas datalist iframe math noembed noframes noscript object script select style svg template textarea title video audio".split())
#: An element of the key ends an open one of these, up to the nearest element that may hold the key.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}
MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[!?/][^>]*+>)""", re.S)
MARKUP_BEGINS = re.compile(r"<[a-zA-Z!?/]")
LOOSE = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|[!?/][^>]*+>)")
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Tree:
    """Parallel lists over the nodes; a parent comes before its children. `text` is None for elements."""

    parent: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    names: list[tuple[str, ...]] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def add(self, parent: int, tag: str, names: tuple[str, ...] = (), text: str | None = None, linked: int = 0) -> int:
        for column, value in zip((self.parent, self.tag, self.names, self.text, self.linked), (parent, tag, names, text, linked)):
            column.append(value)
        return len(self.parent) - 1


def name_words(attributes: str) -> tuple[str, ...]:
    """Lower-case words in an element's class, id, role and item property."""
    return tuple(w.lower() for found in NAMES.findall(attributes) for w in WORDS.findall("".join(found))) if "=" in attributes else ()


class Builder:
    """The tree and what is open at the present place of the page."""

    def __init__(self):
        self.tree = Tree()
        self.open = [(self.tree.add(-1, "root"), "root")]
        self.counts: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.link_depth = 0  # elements that were open where the link began

    def text(self, found: str) -> None:
        found = unescape(found)
        self.parts.append(found)
        if self.link_depth:
            self.linked += len(found)

    def end_text(self) -> None:
        """White space becomes single blanks; a text of nothing else is none."""
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.tree.add(self.open[-1][0], "#text", text=text, linked=min(self.linked, len(text)))
            self.parts, self.linked = [], 0

    def close(self) -> None:
        self.counts[self.open.pop()[1]] -= 1
        if len(self.open) < self.link_depth:
            self.link_depth = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.link_depth = len(self.open)
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_text()
            if self.open[-1][1] == "p":
                self.close()
            ended, within = ENDS.get(tag, ((), ()))
            if any(self.counts[t] for t in ended):
                place = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][1] in ended or self.open[i][1] in within), 0)
                if self.open[place][1] in ended:
                    while len(self.open) > place:
                        self.close()
            if tag != "hr" and len(self.open) < MOST_DEPTH:
                self.open.append((self.tree.add(self.open[-1][0], tag, name_words(attributes)), tag))
                self.counts[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        elif tag in BLOCKS:
            self.end_text()
            while self.counts[tag] > 0:
                last = self.open[-1][1]
                self.close()
                if last == tag:
                    break


def parse(page: str) -> Tree:
    """The tree of `page` below a root node. Comments, scripts and the like are left out; a text spans inline elements."""
    built, at, pattern = Builder(), 0, MARKUP
    while (begin := page.find("<", at)) >= 0:
        if not MARKUP_BEGINS.match(page, begin):
            built.text(page[at : begin + 1])
            at = begin + 1
            continue
        found = pattern.match(page, begin)
        if not found and pattern is MARKUP:
            pattern = LOOSE  # a quote is never closed, so from here on quotes say nothing
            found = pattern.match(page, begin)
        if not found:  # nothing below ends a tag
            break
        if begin > at:
            built.text(page[at:begin])
        at = found.end()
        if found[2]:
            tag = found[2].lower()
            if found[1]:
                built.end(tag)
            elif tag not in UNSEEN:
                built.start(tag, found[3])
            elif not found[3].endswith("/"):
                end = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
    built.text(page[at:])
    built.end_text()
    return built.tree
