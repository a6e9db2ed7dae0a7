"""A small, forgiving HTML parser: elements and texts, with the end tags that browsers add."""

from __future__ import annotations

import re
from html import unescape

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead"
    " tr ul".split()
)
#: An element of the key ends the open elements named, unless one of the last group lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
MAX_DEPTH = 200  # deeper elements become siblings; no text is lost

_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*>"
    r"|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)


class Element:
    """``names``: the words of its class and role; ``anchor``: those of its id.

    ``kids``: elements and decoded texts in page order.
    """

    __slots__ = ("anchor", "kids", "names", "tag")

    def __init__(self, tag: str, names: tuple[str, ...] = (), anchor: tuple[str, ...] = ()) -> None:
        self.tag, self.names, self.anchor, self.kids = tag, names, anchor, []


def _names(attributes: str) -> tuple[tuple[str, ...], tuple[str, ...]]:
    found: tuple[list[str], list[str]] = ([], [])
    for kind, value in _NAMES.findall(attributes):
        found[kind.lower() == "id"].append(value.strip("\"'"))
    return tuple(tuple(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(f)).lower())) for f in found)


def parse(html: str) -> Element:
    """The page below one root. Comments, scripts, styles and other text that browsers don't show are left out."""
    stack = [Element("")]
    for match in _TOKEN.finditer(html):
        _, slash, tag, attributes, text = match.groups()
        if text:
            stack[-1].kids.append(unescape(text))
        elif tag and slash:
            _close(stack, tag.lower())
        elif tag:
            tag = tag.lower()
            if tag in BLOCK:
                _end(stack, {"p"}, BLOCK - {"p"})
            if tag in ENDS:
                _end(stack, *ENDS[tag])
            element = Element(tag, *_names(attributes)) if "=" in attributes else Element(tag)
            stack[-1].kids.append(element)
            if tag not in VOID and not attributes.endswith("/") and len(stack) < MAX_DEPTH:
                stack.append(element)
    return stack[0]


def _end(stack: list[Element], tags: set[str], within: set[str]) -> None:
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in tags:
            del stack[i:]
            return
        if stack[i].tag in within:
            return


def _close(stack: list[Element], tag: str) -> None:
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag == tag:
            del stack[i:]
            return
        if tag not in BLOCK and stack[i].tag in BLOCK:
            return
