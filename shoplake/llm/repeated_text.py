"""Removal of long passages that occur more than once in a corpus, to the byte.

Texts are parsed into overlapping phrases by rolling-hash triggers (see ``phrases``). Equal phrases are found by
grouping, and all their strings are repeated. Where phrases with the same trigger differ, which happens at the ends
of repeated passages, one of each kind is cut into small blocks, compared the same way, and what still differs into
single strings. So each level handles only what the one before could not settle, all work is grouping and joining
by hash, and a passage that is in a third of all documents is one phrase with a count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.hashing import slices, text_bytes
from shoplake.llm.phrases import blocks, phrases, strings
from shoplake.llm.storage import discard, stored

LENGTH = 200
Cutter = Callable[[np.ndarray, np.ndarray, int], np.ndarray]
_UNITS = "doc long, start long, n long, key long, content long, several boolean"


def _units(doc: pa.Array, start: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [doc, pa.array(start), pa.array(rows[:, 3]), pa.array(rows[:, 0]), pa.array(rows[:, 1]), pa.array(rows[:, 4] > 0)],
        ["doc", "start", "n", "key", "content", "several"],
    )


def _parse(docs: DataFrame, length: int) -> DataFrame:
    """All phrases of all texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                data, offsets = text_bytes(batch.column(1).slice(begin, end - begin))
                rows = phrases(data, offsets, length)
                text = np.searchsorted(offsets, rows[:, 2], side="right") - 1
                yield _units(batch.column(0).take(pa.array(text + begin)), rows[:, 2] - offsets[text], rows)

    return docs.select("doc", "text").mapInArrow(cut, _UNITS)


def _spans(units: DataFrame) -> DataFrame:
    """One row per document with the places of its units, which its length bounds."""
    return units.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def _cut_again(docs: DataFrame, units: DataFrame, cutter: Cutter, length: int) -> DataFrame:
    """Cut the given units of the texts into smaller ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                data, offsets = text_bytes(part.column(1))
                lists = part.column(2)
                text = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                start, n = (lists.flatten().field(i).to_numpy() for i in range(2))
                size = n + length - 1
                own = np.append(0, np.cumsum(size))
                picked = data[np.arange(own[-1]) + np.repeat(offsets[text] + start - own[:-1], size)]
                rows = cutter(picked, own, length)
                unit = np.searchsorted(own, rows[:, 2], side="right") - 1
                yield _units(part.column(0).take(pa.array(text[unit])), rows[:, 2] - own[unit] + start[unit], rows)

    return docs.join(_spans(units), "doc").select("doc", "text", "spans").mapInArrow(cut, _UNITS)


def _settle(units: DataFrame, made: list[str]) -> tuple[DataFrame, DataFrame]:
    """The units whose content occurs again, and one of each content whose key has others beside it."""
    several = (F.count(F.lit(1)) > 1) | F.max("several")
    keys = units.groupBy("key").agg(several.alias("shared")).where("shared").select("key")
    shared = stored(units.join(keys, "key"), "shared", made)
    contents = stored(
        shared.groupBy("key", "content").agg(
            F.count(F.lit(1)).alias("copies"), F.max("several").alias("several"), F.min(F.struct("doc", "start", "n")).alias("one")
        ),
        "distinct",
        made,
    )
    again = shared.join(contents.where("copies > 1").select("key", "content"), ["key", "content"]).select("doc", "start", "n")
    mixed = contents.groupBy("key").agg(several.alias("mixed")).where("mixed").select("key")
    return again, contents.join(mixed, "key").select("one.*")


def _remove(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """The text without the given stretches, and how many separate ones they form."""
    change = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(change, np.minimum(starts, len(text)), 1)
    np.add.at(change, np.minimum(ends, len(text)), -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``docs`` (doc, text) with repeated text: doc, and spans (start, n) of n neighbouring strings of
    ``length`` bytes that each occur somewhere else too. No two rows may share a doc, and none may lack one."""
    spark, found = docs.sparkSession, []
    places: list[str] = []
    cut: list[str] = []
    units = stored(_parse(docs, length), "phrases", cut)
    for cutter in (blocks, strings, None):
        made: list[str] = []
        again, rest = _settle(units, made)
        found.append(stored(again, "repeated", places))
        discard(spark, cut)
        if cutter:
            units = stored(_cut_again(docs, rest, cutter, length), cutter.__name__, cut)
        discard(spark, made)
    spans = stored(_spans(reduce(DataFrame.union, found)), "spans")
    discard(spark, places)
    return spans


def without_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """``docs`` (doc_id, text, ...) with n_bytes, n_removed, n_spans and kept, the bytes that are left of the text.

    Removes every byte that a string of ``length`` bytes covers which also starts somewhere else, in the same or in
    another document; strings are judged on the given texts. A null text counts as empty. Every row is a document of
    its own, whether its id is null, repeated or neither.

    With ``as_text``, kept is a string, without the parts of characters that a cut has left.
    """

    @F.arrow_udf(f"struct<n_bytes: long, n_removed: long, n_spans: long, kept: {'string' if as_text else 'binary'}>")
    def remove(text: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for one, places in zip(text, spans):
            whole = (one.as_py() or "").encode()
            if places.is_valid:
                start, n = (places.values.field(i).to_numpy() for i in range(2))
                kept, runs = _remove(whole, start, start + n + length - 1)
            else:
                kept, runs = whole, 0
            rows.append((len(whole), len(whole) - len(kept), runs, kept.decode("utf-8", errors="ignore") if as_text else kept))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_bytes", "n_removed", "n_spans", "kept"])

    # Stored, because the numbers could differ if the rows were read again.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "texts")
    spans = repeated_spans(rows.select(F.col("_row").alias("doc"), "text"), length).toDF("_doc", "_spans")
    # Called nondeterministic so that a filter on the result doesn't make Spark compute it twice, in more workers.
    done = remove.asNondeterministic()("text", "_spans")
    both = rows.join(spans, rows["_row"] == spans["_doc"], "left").withColumn("_done", done)
    return both.select(*(rows[c] for c in docs.columns), "_done.*")


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (separate removed stretches) and kept_sha256."""
    cleaned = without_repeats(docs.select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
