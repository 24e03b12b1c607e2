"""The main text of web pages: blocks labelled as article or not by a recurrent network over the whole page.

The network reads each block's tag path and words as hashed vectors, in both directions, so that a block is judged
by what stands around it. It is trained on page layouts made up here from common ways to name the parts of a page, and
on layouts that leave such names out. Names it doesn't know say nothing to it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm.hashing import U64, word_hashes
from shoplake.llm.html_blocks import Block, blocks
from shoplake.llm.lstm import Weights, fit, padded, predict

PATH_BITS, WORD_BITS = 9, 5
WORD_SHARE = 0.3  # words say less than tags, and much the same ones stand inside and outside articles
LAYOUTS = 2400  # made-up pages to train on
PLACES = 1 << 13  # blocks, padding included, that go through the network at a time

#: How the parts of a page are tagged: those outside the article, then those that hold it.
AROUND = {
    "menu": ["nav", "nav ul li", "ul.menu li", "div.navbar ul li", "div.navigation", "div.menu", "div.breadcrumbs", "div.topbar ul li", "div.nav", "ul.nav li", "div.nav p"],
    "header": ["header", "header h", "header h", "header div", "header div h", "div.header", "div.masthead", "div.site.header", "div.banner"],
    "footer": ["footer", "footer p", "div.footer", "div.footer ul li", "div.copyright", "div.site.footer"],
    "sidebar": ["aside", "aside ul li", "div.sidebar", "div.sidebar p", "div.widget", "div.related ul li", "div.secondary"],
    "notice": ["div.notice", "div.cookie", "div.cookies p", "div.consent", "div.alert", "div.popup", "div.modal", "div.newsletter", "div.subscribe"],
    "advert": ["div.ad", "div.ads", "div.advert", "div.advertisement", "div.sponsored", "div.promo", "div.adsbygoogle", "aside.ad", "div.sponsor p"],
    "form": ["form", "form p", "form.search", "form.login div", "form.comment div", "div.search form"],
    "comments": ["div.comments p", "div.comment", "section.comments div", "section.comments p", "ol.comments li", "div.comments div.comment p", "div.replies p", "ul.comment li p", "div.respond", "div.responses p", "div.reactions p", "section.disqus p", "div.discussion p", "div.disqus div", "div.reviews p", "div.feedback p"],
    "share": ["div.share", "div.social ul li", "div.tags", "div.pagination"],
}
ARTICLE = ["article", "article", "article div", "main", "main article", "main div", "div.content", "div.article", "div.post", "div.entry.content", "div.story", "div.article.body", "section.article", "div.main", "div", ""]
INSIDE = ["p", "p", "p", "p", "p", "h", "h", "ul li", "blockquote p", "table tr td", "pre", "div", "figure figcaption", "section p", "ol li", ""]
#: Names of elements around several parts of a page, with or without the article.
WRAPPERS = ["wrapper", "page", "container", "site", "content.wrap", "content.sidebar.wrap", "row", "layout", "main.wrapper", "has.sidebar", "single.post", "no.comments", ""]
PLAIN = set("nav header footer aside form article main".split())  # tags that say what they hold
BEFORE, AFTER = ["header", "menu", "notice", "advert", "sidebar", "share", "form"], ["share", "comments", "form", "sidebar", "advert", "footer", "notice", "menu"]


#: Names that say something; longer ones can be made of them, as "topnav" or "commentlist".
KNOWN = {name for specs in [*AROUND.values(), ARTICLE, [f"div.{x}" for x in WRAPPERS]] for spec in specs for element in spec.split() for name in element.split(".")[1:] if name}


def _path(spec: str, random: np.random.Generator, unnamed: float = 0.0) -> list[str]:
    """Tags and names of a path. Elements lose their names with probability ``unnamed``."""
    out = []
    for element in spec.split():
        tag, *names = element.split(".")
        if random.random() < unnamed:
            names = []
        out += [f"<{tag if tag != 'h' else f'h{random.integers(1, 5)}'}>", *names]
    return out


def made_up_page(random: np.random.Generator) -> tuple[list[Block], list[int]]:
    """The blocks of one made-up layout and whether each belongs to the article."""
    found, labels = [], []
    wrapper = lambda share: _path(f"div.{WRAPPERS[random.integers(len(WRAPPERS))]}".rstrip("."), random) if random.random() < share else []
    base, inner = ["<html>", "<body>", *wrapper(0.4)], wrapper(0.3)

    def add(path: list[str], words: int, linked: bool, label: int) -> None:
        # Some blocks repeat a few words, so that no single word decides.
        fresh = words if random.random() < 0.8 else min(words, int(random.integers(1, 4)))
        known = ["".join(chr(97 + c) for c in random.integers(0, 26, random.integers(2, 9))) for _ in range(fresh)]
        text = " ".join(known[i * fresh // words] for i in range(words))
        found.append(Block(text, base + path, len(text) if linked else 0))
        labels.append(label)

    def around(kinds: list[str], inside: list[str]) -> None:
        for kind in kinds:
            spec = AROUND[kind][random.integers(len(AROUND[kind]))]
            if random.random() < 0.2:
                add(inside + _path(spec.rpartition(" ")[0] or spec, random) + _path("h", random), int(random.integers(1, 6)), random.random() < 0.3, 0)
            for _ in range(random.integers(1, 7) if spec.endswith("li") or kind == "comments" else random.integers(1, 3)):
                long = kind in ("comments", "advert", "notice", "sidebar", "footer") and random.random() < 0.6
                add(inside + _path(spec, random, 0.3 if spec.split()[0].split(".")[0] in PLAIN else 0.0), int(random.integers(4, 60) if long else random.integers(1, 5)), kind in ("menu", "share") or random.random() < 0.2, 0)

    pick = lambda kinds: [k for k in kinds if random.random() < 0.45]
    around(pick(BEFORE), [])
    holder = inner + _path(ARTICLE[random.integers(len(ARTICLE))], random, 0.3)
    if random.random() < 0.7:
        titled = _path(["header", "header.entry.header"][random.integers(2)], random) if "<article>" in holder and random.random() < 0.2 else []
        add(holder + titled + ["<h1>"], int(random.integers(1, 14)), False, 1)
    most, many = 5 if random.random() < 0.25 else 90, 50 if random.random() < 0.1 else 14
    for _ in range(random.integers(0, many)):
        add(holder + _path(INSIDE[random.integers(len(INSIDE))], random), int(random.integers(1, most)), random.random() < 0.03, 1)
        if random.random() < 0.06:
            around([["advert", "share", "notice", "form"][random.integers(4)]], holder)
    around(pick(AFTER), [holder, inner, inner, [], []][random.integers(5)])
    return found, labels


def vectors(found: list[Block]) -> np.ndarray:
    """One row per block: hashed path, hashed words, length, and share of links.

    Names that are on the path to every block, like those of the body, tell none of them apart and are left out.
    """
    paths, words = 1 << PATH_BITS, 1 << WORD_BITS
    out = np.zeros((len(found), paths + words + 3), np.float32)
    hashes, first = word_hashes(pa.array([b.text for b in found], pa.large_string()))
    row = np.repeat(np.arange(len(found)), np.diff(first))
    np.add.at(out, (row, paths + (hashes >> U64(64 - WORD_BITS)).astype(np.int64)), 1)
    out[:, paths : paths + words] *= WORD_SHARE / np.maximum(np.diff(first), 1)[:, None]
    shared = len(commonprefix([b.path for b in found])) if len(found) > 1 else 0
    for i, block in enumerate(found):
        for depth, name in enumerate(block.path):
            if depth >= shared or name[0] == "<":
                out[i, _slots(name)] = 1
        if len(block.path) > shared:
            out[i, _slots("last " + block.path[-1])] = 1
        out[i, -3:] = np.log1p(len(block.text)) / 8, block.linked / len(block.text), 1
    return out


@lru_cache(1 << 16)
def _slots(name: str) -> list[int]:
    """Where a tag or name counts: at its own place, or at those of the known names that it starts and ends with."""
    last, bare = ("last ", name[5:]) if name.startswith("last ") else ("", name)
    if bare[0] == "<" or bare in KNOWN:
        parts = {bare}
    else:
        known = [k for k in KNOWN if len(k) > 2]
        parts = {max(found, key=len) for found in ([k for k in known if bare.startswith(k)], [k for k in known if bare.endswith(k)]) if found}
    return [zlib.crc32((last + part).encode()) % (1 << PATH_BITS) for part in sorted(parts)]


@lru_cache(1)
def block_labeller() -> Weights:
    """The trained network; the same on every call."""
    random = np.random.default_rng(11)
    pages = [page for page in (made_up_page(random) for _ in range(LAYOUTS)) if page[0]]
    return fit([vectors(b) for b, _ in pages], [np.array(y) for _, y in pages])


def article_texts(pages: list[str], weights: Weights) -> list[str]:
    """The main text of each page."""
    found = [blocks(page) for page in pages]
    out = [""] * len(pages)
    order = sorted((i for i, b in enumerate(found) if b), key=lambda i: len(found[i]))
    at = 0
    while at < len(order):  # pages of like length together
        to = at + 1
        while to < len(order) and (to + 1 - at) * len(found[order[to]]) <= PLACES:
            to += 1
        group = [found[i] for i in order[at:to]]
        rows = vectors([b for page in group for b in page])
        ends = np.cumsum([len(page) for page in group])
        chosen = predict(*padded(np.split(rows, ends[:-1])), weights) >= 0.5
        for k, i in enumerate(order[at:to]):
            out[i] = " ".join(b.text for b, keep in zip(found[i], chosen[:, k]) if keep)
        at = to
    return out


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages`` (page_id, url, html).

    The text is that of the article's blocks in page order, joined by single spaces, with character references
    decoded and white space inside a block turned into single spaces. A null or empty page has an empty text.
    """
    weights = block_labeller()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = article_texts([x or "" for x in part.column(2).to_pylist()], weights)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
