"""Byte-level BPE over many texts at once: splitting, encoding and decoding with a tokenizer file.

Text is split into words by character classes with array operations, equal words of a batch are encoded once, and
their ids are put back in place. Everything here runs inside Spark tasks on Arrow batches.

The encoder keeps a pair occurrence index over all distinct words of a batch: for each active merge the positions of
its pair. Merges are applied in ascending rank, each to all its positions at once, and only the lists of the pairs
beside a merged position change.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from shoplake.llm.hashing import U64, hash_spans, slices, text_bytes

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")  # after an apostrophe they are words of their own
_WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
RANK_BLOCK = 256
TOGETHER = 12 << 20  # bytes of text whose new words are encoded together
KNOWN_WORDS = 1_000_000  # words whose ids a Python worker remembers before it starts afresh


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[_WHITE] = SPACE
    return table


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of valid UTF-8 and the byte at which each starts."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    return np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32), at


def split_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start in the UTF-8 bytes of texts that start at ``offsets``.

    A word is a run of letters, of numbers or of other signs, each with the single space before it, or a run of
    white space without the one character that the next word takes or that stands alone before it. An apostrophe
    that starts a word forms one with the contraction behind it.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    chars, at = _code_points(data)
    kind = _classes()[chars]
    first = np.zeros(len(chars) + 1, dtype=bool)
    first[np.searchsorted(at, offsets)] = True
    start = first[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    blank = chars == 0x20
    last_white = (kind == SPACE) & np.append(kind[1:] != SPACE, True) & ~first[1:]
    start[last_white] = True  # the last white space before a word leaves the run
    joined = np.flatnonzero(blank & last_white) + 1
    start[joined] = False  # and a space goes to the word
    quote = np.flatnonzero((chars == 0x27) & start & ~first[1:])
    quote = quote[kind[quote + 1] == LETTER]
    for letters in CONTRACTIONS:
        end, fits = quote + 1, np.ones(len(quote), dtype=bool)
        for letter in letters:
            inside = end < len(chars)
            fits &= inside & (chars[np.minimum(end, len(chars) - 1)] == ord(letter)) & ((end == quote + 1) | ~first[end])
            end = np.minimum(end + 1, len(chars))
        hit = quote[fits]
        start[hit + 1] = False
        behind = hit + 1 + len(letters)
        start[behind[behind < len(chars)]] = True
    return at[start]


class Bpe:
    """A byte-level BPE tokenizer file: its merges, its token bytes and its special tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte = {c: b for b, c in enumerate(byte_letters())}
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.tokens[i] = token.encode() if token in self.special else bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = np.array([vocab[c] for c in byte_letters()], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        keys = (self.left << 32) | self.right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self._forget()

    def _forget(self) -> None:
        """Remember the special tokens alone; no ordinary word has the text of one."""
        names = list(self.special)
        data = np.frombuffer("".join(names).encode(), np.uint8)
        ends = np.cumsum([len(x.encode()) for x in names], dtype=np.int64)
        self.known, self.first, self.length, self.ids = np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        if names:
            self._remember(hash_spans(data, np.append(0, ends[:-1]), ends), np.array(list(self.special.values())), np.arange(len(names) + 1))

    def _remember(self, hashes: np.ndarray, ids: np.ndarray, first: np.ndarray) -> None:
        """Add words by hash; ``known`` stays sorted, ``first`` and ``length`` say where each word's ids lie."""
        known, begin = np.append(self.known, hashes), np.append(self.first, first[:-1] + len(self.ids))
        order = np.argsort(known, kind="stable")
        self.known, self.first, self.length = known[order], begin[order], np.append(self.length, np.diff(first))[order]
        self.ids = np.append(self.ids, ids.astype(np.int32))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or the number of merges where it has none."""
        key = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.order[at], len(self.keys))

    def encode_words(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that lie one after the other in ``data``, and each word's first id (with a final end)."""
        n, none = len(data), len(self.keys)
        ids = np.append(self.byte_ids[data], [-1, -1]).astype(np.int32)  # two guards: position n ends the last word
        after, before = np.arange(1, n + 3, dtype=np.int32), np.arange(-1, n + 1, dtype=np.int32)
        opens = np.zeros(n + 2, dtype=bool)
        opens[starts], opens[n] = True, True
        last = np.append(opens[1:], True)
        at = np.flatnonzero(~last[:n]).astype(np.int32)
        rank = self.ranks(ids[at], ids[at + 1])
        later = [(rank[rank < none], at[rank < none])]
        for low in range(0, none, RANK_BLOCK):
            rank, at = (np.concatenate(x) for x in zip(*later))
            now = rank < low + RANK_BLOCK
            later = [(rank[~now], at[~now])]
            rank, at = rank[now], at[now]
            by = np.argsort(rank, kind="stable")
            rank, at = rank[by], at[by]
            cuts = np.flatnonzero(np.diff(rank, prepend=-1))
            index = {int(rank[i]): [part] for i, part in zip(cuts, np.split(at, cuts[1:]))} if len(cuts) else {}
            for r in range(low, min(low + RANK_BLOCK, none)):
                if r not in index:
                    continue
                lists = index.pop(r)
                at = lists[0] if len(lists) == 1 else np.concatenate(lists)
                a, b = self.left[r], self.right[r]
                follow = after[at]
                at = at[(ids[at] == a) & (ids[follow] == b) & ~opens[follow]]
                if not len(at):
                    continue
                if len(lists) > 1 or a == b:
                    at = np.unique(at)
                if a == b:
                    at = _without_overlaps(at, after)
                gone = after[at]
                beyond = after[gone]
                ids[at], ids[gone] = self.merged[r], -1
                after[at], before[beyond] = beyond, at
                # Only the pairs to the left and right of the merged positions are new.
                head = before[at[~opens[at]]]
                tail = at[~opens[beyond]]
                near = np.concatenate((head, tail))
                rank = self.ranks(ids[near], ids[after[near]])
                soon = rank < low + RANK_BLOCK
                if soon.any():
                    for k in set(rank[soon].tolist()):
                        index.setdefault(k, []).append(near[rank == k])
                far = ~soon & (rank < none)
                if far.any():
                    later.append((rank[far], near[far]))
        live = np.flatnonzero(ids[:n] >= 0)
        return ids[live], np.searchsorted(live, np.append(starts, n))

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Row ranges of a text column with their ids and each row's first id; null counts as empty."""
        for begin, end in slices(column, TOGETHER):
            for a, b, ids, first in self._encode(column.slice(begin, end - begin)):
                yield begin + a, begin + b, ids, first

    def _encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Encode the new words of all texts together, then put the ids together range by range."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        special = re.compile("|".join(map(re.escape, self.special)).encode()) if self.special else None
        parts, fresh = [], []
        for start, end in slices(column):
            data, offsets = text_bytes(column.slice(start, end - start))
            cuts = [m.span() for m in special.finditer(data.tobytes())] if special else []
            bounds = np.union1d(offsets, np.array(cuts, dtype=np.int64).ravel()) if cuts else offsets
            words = split_words(data, bounds)
            for a, b in cuts:
                inner = slice(np.searchsorted(words, a, side="right"), np.searchsorted(words, b))
                words = np.delete(words, inner)
            hashes = hash_spans(data, words, np.append(words[1:], len(data)))
            distinct, example, place = np.unique(hashes, return_index=True, return_inverse=True)
            parts.append((start, end, distinct, place.astype(np.int32), np.searchsorted(words, offsets)))
            new = ~np.isin(distinct, self.known, assume_unique=True)
            from_, to = words[example[new]], np.append(words[1:], len(data))[example[new]]
            own = np.cumsum(to - from_) - (to - from_)
            fresh.append((distinct[new], to - from_, data[np.arange((to - from_).sum()) + np.repeat(from_ - own, to - from_)]))
        if fresh:
            hashes, length, data = (np.concatenate(x) for x in zip(*fresh))
            if len(hashes):
                self._remember(*self._encode_once(hashes, length, data))
        for start, end, distinct, place, first in parts:
            at = np.searchsorted(self.known, distinct)
            begin, length = self.first[at][place], self.length[at][place]
            total = np.append(0, np.cumsum(length))
            ids = self.ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], length)]
            yield start, end, ids, total[first]

    def _encode_once(self, hashes: np.ndarray, length: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, ids and first ids of the distinct words among those given, which lie one after the other."""
        starts = np.cumsum(length) - length
        distinct, example = np.unique(hashes, return_index=True)
        length, starts = length[example], starts[example]
        own = np.cumsum(length) - length
        return distinct, *self.encode_words(data[np.arange(length.sum()) + np.repeat(starts - own, length)], own)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are not valid UTF-8 become replacement characters."""
        return b"".join([self.tokens[i] for i in ids]).decode("utf-8", errors="replace")


def _without_overlaps(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of sorted positions whose pairs overlap in runs, every second one from each run's start."""
    chained = np.zeros(len(at), dtype=bool)
    chained[1:] = after[at[:-1]] == at[1:]
    start = np.maximum.accumulate(np.where(~chained, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - start) % 2 == 0]


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary: its own, or one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    out, extra = [], 0x100
    for b in range(256):
        out.append(chr(b if b in plain else extra))
        extra += b not in plain
    return out


@lru_cache(2)
def load_bpe(path: str) -> Bpe:
    """The tokenizer of a file, read once per Python worker."""
    return Bpe(path)
