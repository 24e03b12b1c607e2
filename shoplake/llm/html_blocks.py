"""Splitting of a web page into blocks of text with the tags around them. Runs inside Spark tasks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements whose content is never text of the page. That of the first ones has no tags: it runs to their end tag, or to the
# end of the page.
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*(?:>|\Z)", re.IGNORECASE) for name in "script style title textarea iframe".split()}
_HIDDEN = set("noscript template svg math object canvas select button".split())
_DRAWN = {"svg", "math"}  # "/>" ends these, and any element inside them
# Elements that stay within a block of text.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# An element on the left ends an open one of those on the right, unless a container lies between them.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_CONTAINERS = set("ul ol dl table body article main section div aside nav header footer form blockquote".split())

# Elements that hold the page's own text: a hidden element without an end tag hides nothing from there on.
_FLOW = _CONTAINERS | set(
    "body p div h1 h2 h3 h4 h5 h6 li dt dd thead tbody tfoot tr td th caption pre hr figure figcaption details summary fieldset address center hgroup".split()
)

# Quotes count only behind an equals sign: elsewhere they are part of a name. A tag that never ends takes the rest of the page.
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"'=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|[=\"'])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|[^<]+|<",
    re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_DEPTH = 64  # elements around a block that its path tells of, from the innermost


@dataclass
class Block:
    """Text with single spaces, the tags and names on the path to it (the innermost ones on a very deep path), and how
    many of its characters are links."""

    text: str
    path: list[str]
    linked: int


def _tokens(page: str) -> tuple[list[re.Match], dict[int, int]]:
    """The tags, texts and comments of a page, and for each hidden element with an end the places of its tags in that list."""
    found: list[re.Match] = []
    ends: dict[int, int] = {}
    started: dict[str, list[int]] = {name: [] for name in _HIDDEN}
    at, drawn = 0, False
    while at < len(page):
        token = _TOKEN.match(page, at)
        at = token.end()
        found.append(token)
        if token[2] is None:
            continue
        name, last = token[2].lower(), len(found) - 1
        if name in _RAW:
            if not token[1] and not (drawn and token[3].endswith("/")):
                end = _RAW[name].search(page, at)
                at = end.end() if end else len(page)
        elif name in _HIDDEN:
            if token[1]:
                if started[name]:
                    ends[started[name].pop()] = last
            elif name in _DRAWN and token[3].endswith("/"):
                ends[last] = last
            else:
                started[name].append(last)
            if name in _DRAWN:
                drawn = any(started[x] for x in _DRAWN)
        elif name in _FLOW:
            drawn = False
        elif name == "foreignobject" and token[1]:
            drawn = True
    return found, ends


def blocks(page: str) -> list[Block]:
    """The non-empty blocks of a page in order. Unclosed and stray tags are put up with.

    A hidden element without an end tag hides what stands before the next element with text of the page, or before the
    end of the element around it.
    """
    out: list[Block] = []
    stack: list[tuple[str, list[str]]] = []
    opened: Counter[str] = Counter()  # how often each element is on the stack
    parts: list[str] = []
    linked, links = 0, 0
    unclosed, inner = "", 0  # the hidden element without an end tag that is open, and how many inline ones are open in it

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            out.append(Block(text, [x for _, names in stack[-_DEPTH:] for x in names], linked))
        parts.clear()
        linked = 0

    def close(names: tuple[str, ...], within: set[str]) -> None:
        if not any(opened[name] for name in names):
            return
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in names:
                opened.subtract(name for name, _ in stack[i:])
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    tokens, ends = _tokens(page)
    at = -1
    while (at := at + 1) < len(tokens):
        token = tokens[at]
        if token[2] is None:
            if not unclosed and (token[0][0] != "<" or token[0] == "<"):
                text = html.unescape(token[0])
                parts.append(text)
                linked += len(text) if links else 0
            continue
        name = token[2].lower()
        if name in _RAW or name in _HIDDEN:
            parts.append(" ")
            if name in _HIDDEN and not token[1]:
                if at in ends:
                    at = ends[at]
                else:
                    unclosed, inner = name, 0
            continue
        if name in _INLINE:
            if name == "a":
                links = 0 if token[1] else 1
            elif name == "br":
                parts.append(" ")
            if unclosed:
                inner += 0 if name in _EMPTY else -1 if token[1] else 1
                if inner < 0 or (unclosed in _DRAWN and name != "a"):
                    unclosed = ""
            continue
        if unclosed and not (opened[name] if token[1] else name in _FLOW):
            continue
        unclosed = ""
        end_block()
        links = 0
        if token[1]:
            close((name,), set())
        else:
            close(("p",), _CONTAINERS)
            if name in _ENDS:
                close(_ENDS[name], _CONTAINERS - {name})
            if name not in _EMPTY and name != "head" and not token[3].endswith("/"):
                named = " ".join(a or b or c for a, b, c in _NAMES.findall(token[3])).lower()
                stack.append((name, [f"<{name}>", *_WORD.findall(named)]))
                opened[name] += 1
    end_block()
    return out
