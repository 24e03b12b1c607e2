"""Hashed presence features of texts and the linear scorers over them, for whole Arrow columns at once.

A scorer is trained on a bounded sample in one task; its few weights go to all tasks, which score every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.ftrl import train
from shoplake.llm.hashing import LOWER, U64, hash_spans, mix, slices, text_bytes, word_spans

BITS = 20
REPEATED = (0, 0x55555, 0xAAAAA)  # turn a feature into the one for its second and for its third occurrence
STEMS = (5, 7)  # leading bytes of a word that count as its stems
_KINDS = np.full(256, 4, dtype=np.uint8)  # lower case, upper case, number, other letter, sign
for _kind, _range in enumerate([(0x61, 0x7B), (0x41, 0x5B), (0x30, 0x3A), (0x80, 0x100)]):
    _KINDS[slice(*_range)] = _kind
_SIGNS = np.ones(256, dtype=bool)
_SIGNS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


Extractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _numbers(kinds: list[np.ndarray], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = np.stack(kinds, axis=1).ravel() >> U64(64 - BITS)
    return found.astype(np.int32), first * len(kinds)


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers below 2**BITS and each text's first one; a feature may repeat within a text.

    Features are words, their stems, pairs of neighbouring words, and skip-grams: pairs with one word left out.
    Case and ASCII punctuation don't matter.
    """
    data, offsets = text_bytes(column)
    data = np.where(_SIGNS[data], np.uint8(0x20), LOWER[data])
    starts, ends, first = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    n = len(words)
    kinds = [mix(words ^ U64(1))]
    for stem in STEMS:
        kinds.append(mix(hash_spans(data, starts, np.minimum(ends, starts + stem)) ^ U64(stem)))
    text = np.repeat(np.arange(len(column)), np.diff(first))
    for gap in (1, 2):
        pair = np.zeros(n, dtype=U64)
        if n > gap:
            pair[:-gap] = np.where(text[:-gap] == text[gap:], mix(words[:-gap] * U64(3) + words[gap:] + U64(gap)), U64(0))
        kinds.append(pair)
    return _numbers(kinds, first)


def shape_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_features``, but for how words are written: their last bytes, the kinds of their first and last
    signs, and whether they repeat the word before."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    words, kinds = hash_spans(data, starts, ends), _KINDS[data]
    again = np.zeros(len(words), dtype=U64)
    again[1:] = words[1:] == words[:-1]
    return _numbers([
        mix(hash_spans(data, np.maximum(starts, ends - 3), ends)),
        mix(hash_spans(kinds, np.maximum(starts, ends - 4), ends) ^ U64(1)),
        mix(hash_spans(kinds, starts, np.minimum(ends, starts + 3)) ^ U64(2)),
        mix(again + U64(3)),
    ], first)


def _levels(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Features of a text with one more for each of those that occur twice, and another for three times or more."""
    return np.concatenate([found[counts > i] ^ level for i, level in enumerate(REPEATED)])


def feature_sets(column: pa.Array, extract: Extractor) -> Iterator[np.ndarray]:
    """Each text's distinct features, repeated ones with their levels."""
    for start, end in slices(column, 2 << 20):
        found, first = extract(column.slice(start, end - start))
        yield from (_levels(*np.unique(found[a:b], return_counts=True)) for a, b in zip(first, first[1:]))


def used_features(weights: np.ndarray) -> np.ndarray:
    """Which features weigh something on any level."""
    every = np.arange(len(weights))
    return np.logical_or.reduce([weights[every ^ level] != 0 for level in REPEATED])


def linear_scores(column: pa.Array, weights: np.ndarray, bias: float, used: np.ndarray, extract: Extractor) -> np.ndarray:
    """Each text's bias plus the weights of its feature set, as a probability."""
    out = np.empty(len(column))
    for start, end in slices(column, 2 << 20):
        found, first = extract(column.slice(start, end - start))
        at = np.flatnonzero(used[found])  # most features weigh nothing
        text = np.searchsorted(first, at, side="right") - 1
        once, counts = np.unique(text.astype(np.int64) << BITS | found[at], return_counts=True)
        sums = np.zeros(end - start)
        for i, level in enumerate(REPEATED):
            here = once[counts > i]
            sums += np.bincount(here >> BITS, weights[(here & ((1 << BITS) - 1)) ^ level], end - start)
        out[start:end] = 1 / (1 + np.exp(-np.clip(bias + sums, -50, 50)))
    return out


def fit(examples: DataFrame, extract: Extractor) -> tuple[np.ndarray, np.ndarray, float]:
    """Train on a bounded sample (text, target) in one task; the features that weigh something, weights, bias."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, targets = [], []
        for batch in batches:
            sets += feature_sets(batch.column(0), extract)
            targets += batch.column(1).to_pylist()
        weights, bias = train(sets, np.array(targets, dtype=float), 1 << BITS)
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(weights[at], bias))], ["feature", "weight"])

    ordered = examples.select("text", F.col("target").cast("double")).repartition(1).sortWithinPartitions(F.xxhash64("text"), "target")
    table = ordered.mapInArrow(learn, "feature long, weight double").toArrow().sort_by("feature")
    feature, weight = table["feature"].to_numpy(), table["weight"].to_numpy()
    if not len(weight):  # nothing to learn from
        return feature, weight, -1.0
    return feature[1:], weight[1:], float(weight[0])


def score(text: Column, model: tuple[np.ndarray, np.ndarray, float], extract: Extractor) -> Column:
    """The model's probability for a text column; null counts as empty."""
    feature, weight, bias = model

    @F.arrow_udf("double")
    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << BITS)
        weights[feature] = weight
        used = used_features(weights)
        for column in columns:
            yield pa.array(linear_scores(column, weights, bias, used, extract))

    return scores(text)
