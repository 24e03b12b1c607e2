"""Prefix-free parsing of texts into overlapping phrases, for finding long strings that occur again.

A rolling hash runs over short pieces of text, and the smallest hash among the pieces of a string of ``length`` bytes
is that string's trigger. Neighbouring strings with the same trigger form a phrase. Triggers depend on nothing but
the string, so wherever it occurs again, it lies in a phrase with the same trigger. Runs inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shoplake.llm.hashing import BYTE_VALUES, U64, mix, powers

PIECE = 64  # bytes under the rolling hash
BLOCK = 8
_PLACE_BITS = 20
_CHUNK = 1 << 19  # strings looked at together, which bounds the memory however long a text is
_BASE = 0xD6E8FEB86659FD93


class Rolling:
    """Hashes of any stretch of some bytes from one running sum."""

    _up = powers(_BASE, 1 << _PLACE_BITS)
    _down = powers(pow(_BASE, -1, 1 << 64), 1 << _PLACE_BITS)

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.append(U64(0), np.cumsum(BYTE_VALUES[data] * self._up[: len(data)], dtype=U64))

    def at(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of the bytes from each start to each end."""
        return mix((self.sums[end] - self.sums[start]) * self._down[start])


def chunks(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, Rolling, np.ndarray]]:
    """Parts of some texts with their place, rolling hash, and whether a string of ``length`` bytes starts at each byte."""
    for start in range(0, max(len(data) - length + 1, 0), _CHUNK):
        part = data[start : start + _CHUNK + length - 1]
        n = len(part) - length + 1
        open_ = np.zeros(n + 1, dtype=np.int64)
        begin, end = offsets[:-1] - start, offsets[1:] - start - length + 1
        real = (end > begin) & (end > 0) & (begin < n)
        np.add.at(open_, np.clip(begin[real], 0, n), 1)
        np.add.at(open_, np.clip(end[real], 0, n), -1)
        yield start, Rolling(part), np.cumsum(open_[:-1]) > 0


def _triggers(rolling: Rolling, n: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The trigger of each of the first ``n`` strings and the place where it first occurs in the string."""
    width = length - PIECE + 1
    pieces = np.arange(n + width - 1)
    hashes = rolling.at(slice(0, len(pieces)), slice(PIECE, PIECE + len(pieces)))
    least, size = hashes >> U64(_PLACE_BITS) << U64(_PLACE_BITS) | pieces.astype(U64), 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[width - size : width - size + n])
    return (least >> U64(_PLACE_BITS)).view(np.int64), (least & U64((1 << _PLACE_BITS) - 1)).view(np.int64)


def _runs(same: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of real strings, where ``same`` says which belong with the one before."""
    new = np.append(True, ~same) | np.append(True, ~real[:-1])
    return np.flatnonzero(new & real), np.flatnonzero(np.append(new[1:] | ~real[1:], True) & real)


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """One row per phrase: trigger, hash of its bytes, place of its first string, number of strings, and whether its
    trigger occurs more than once in it. A phrase may be cut where a chunk ends."""
    found = [np.zeros((0, 5), np.int64)]
    for start, rolling, real in chunks(data, offsets, length):
        trigger, place = _triggers(rolling, len(real), length)
        first, last = _runs(trigger[1:] == trigger[:-1], real)
        content = rolling.at(first, last + length).view(np.int64)
        found.append(np.stack([trigger[first], content, first + start, last - first + 1, place[first] != place[last]], axis=1))
    return np.concatenate(found)


def blocks(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """As ``phrases``, for blocks of up to ``BLOCK`` neighbouring strings at fixed distances from their trigger.

    Instead of the trigger a block has the hash of the bytes that all strings of a full block share; no string of
    two blocks can be equal unless those are.
    """
    found = [np.zeros((0, 5), np.int64)]
    for start, rolling, real in chunks(data, offsets, length):
        _, place = _triggers(rolling, len(real), length)
        block = (place - np.arange(len(place))) // BLOCK
        first, last = _runs((place[1:] == place[:-1]) & (block[1:] == block[:-1]), real)
        core = place[first] - block[first] * BLOCK
        key = mix(rolling.at(core, core - BLOCK + 1 + length) + block[first].astype(U64)).view(np.int64)
        content = rolling.at(first, last + length).view(np.int64)
        found.append(np.stack([key, content, first + start, last - first + 1, np.zeros_like(first)], axis=1))
    return np.concatenate(found)


def strings(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """As ``phrases``, for every single string, with the hash of its bytes in place of the trigger."""
    found = [np.zeros((0, 5), np.int64)]
    for start, rolling, real in chunks(data, offsets, length):
        first = np.flatnonzero(real)
        content = rolling.at(first, first + length).view(np.int64)
        found.append(np.stack([content, content, first + start, np.ones_like(first), np.zeros_like(first)], axis=1))
    return np.concatenate(found)
