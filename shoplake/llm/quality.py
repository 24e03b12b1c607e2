"""Quality of documents without any labels: a label model over simple rules teaches a linear scorer.

Each rule looks at one trait of a text and votes for good, for bad or not at all. The rules overlap and err, so an
expectation-maximisation estimates how often each is right from how they agree. It needs only the number of
documents with each combination of votes, which all documents enter and which are at most 3 to the power of the
number of rules. The resulting probabilities are the targets of a hashed linear scorer, which judges every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.features import fit, score, shape_features
from shoplake.llm.hashing import U64, hash_spans, mix, slices, text_bytes, word_spans
from shoplake.llm.storage import stored

SAMPLE = 8192  # documents that the scorer learns from
GOOD, BAD, NONE = 1, 0, 2
FALSE_ALARMS = 0.002
#: Rule: the trait is good up to the first value, bad from the second on, and says nothing in between.
RULES = {
    "signs": (0.06, 0.12),  # share of characters that are signs other than those of ordinary prose
    "capitals": (0.15, 0.5),  # share of letters in upper case
    "repeats": (0.02, 0.1),  # share of words equal to the word before
    "old_pairs": (0.5, 0.7),  # share of pairs of neighbouring words that occurred earlier in the text
    "no_letters": (0.1, 0.25),  # share of words without a letter
    "odd_endings": (0.1, 0.3),  # share of words that end in two signs
}


def _table(chars: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[[ord(c) for c in chars]] = True
    return out


_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _table("abcdefghijklmnopqrstuvwxyz")
_LETTER[0x80:] = True
_SIGN = np.ones(256, dtype=bool) & ~_LETTER & ~_table("0123456789 \t\n\r\x0b\x0c")
_ODD = _SIGN & ~_table(".,;:'\"-()?")


def traits(column: pa.Array) -> np.ndarray:
    """One row per text with the share that each rule looks at; NaN where a text has no words."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    words = np.diff(first)
    with np.errstate(invalid="ignore", divide="ignore"):
        count = lambda flags, at: np.diff(np.append(0, np.cumsum(flags))[at])
        hashes = hash_spans(data, starts, ends)
        text = np.repeat(np.arange(len(words)), words)
        again = np.append(False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))[: len(hashes)]
        pairs = mix(hashes[:-1] * U64(3) + hashes[1:])[text[:-1] == text[1:]]
        inside = text[1:][text[:-1] == text[1:]]
        order = np.lexsort((pairs, inside))
        pairs, inside = pairs[order], inside[order]
        old = np.bincount(inside[1:][(pairs[1:] == pairs[:-1]) & (inside[1:] == inside[:-1])], minlength=len(words))
        letters = np.append(0, np.cumsum(_LETTER[data]))
        last_two = _SIGN[data[ends - 1]] & _SIGN[data[np.maximum(ends - 2, starts)]] & (ends - starts > 1)
        return np.stack([
            count(_ODD[data], offsets) / np.diff(offsets),
            count(_UPPER[data], offsets) / count(_LETTER[data], offsets),
            count(again, first) / words,
            np.where(words > 1, old / (words - 1), np.nan),
            count(letters[ends] == letters[starts], first) / words,
            count(last_two, first) / words,
        ], axis=1)


def votes(column: pa.Array) -> np.ndarray:
    """The rules' votes on each text as the digits of one number to the base 3."""
    found = np.concatenate([traits(column.slice(a, b - a)) for a, b in slices(column)] or [np.zeros((0, len(RULES)))])
    code = np.zeros(len(found), dtype=np.int64)
    for trait, (good, bad) in zip(found.T, RULES.values()):
        code = code * 3 + np.where(trait <= good, GOOD, np.where(trait >= bad, BAD, NONE))
    return code


def label_model(codes: np.ndarray, counts: np.ndarray, rules: int, rounds: int = 100) -> np.ndarray:
    """The probability that documents with each combination of votes are good.

    Starts from doubt about all documents with a bad vote, then alternates between each rule's rates of good, bad and
    missing votes on good and on bad documents, and the probabilities that follow from them. Rules are taken to be
    better than chance: none may call more than ``FALSE_ALARMS`` of the good documents bad.
    """
    digits = codes[:, None] // 3 ** np.arange(rules)[::-1] % 3
    good = np.where((digits == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        chance = []
        for weight in (counts * good, counts * (1 - good)):
            rates = np.stack([((digits == v) * weight[:, None]).sum(axis=0) + 0.5 for v in range(3)])
            rates /= rates.sum(axis=0)
            if not chance:
                rates[BAD] = np.minimum(rates[BAD], FALSE_ALARMS)
            chance.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.log(rates[digits, np.arange(rules)]).sum(axis=1))
        good = 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -50, 50)))
    return good


def with_quality(docs: DataFrame, name: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """``docs`` (doc_id, text, ...) with a column from 0 to 1, higher for better texts.

    The label model counts all documents; the scorer learns from at most ``sample`` of them, drawn by a hash of
    their ids. A null text counts as empty. An empty table stays empty.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes(batch.column(1)))], ["doc_id", "votes"])

    voted = stored(docs.select("doc_id", "text").mapInArrow(vote, "doc_id long, votes long"), "quality-votes")
    table = voted.groupBy("votes").count().toArrow()  # at most 3 ** len(RULES) rows
    codes = table["votes"].to_numpy()
    good = label_model(codes, table["count"].to_numpy(), len(RULES))
    known = docs.sparkSession.createDataFrame([(int(c), float(p)) for c, p in zip(codes, good)], "votes long, target double")
    drawn = voted.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).join(F.broadcast(known), "votes")
    examples = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "target")  # `sample` rows at most
    return docs.withColumn(name, score(F.col("text"), fit(examples, shape_features), shape_features))


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, score and kept (from a score of one half on)."""
    return with_quality(docs.select("doc_id", "text"), "score").select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))
