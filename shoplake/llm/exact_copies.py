"""Exact copies of documents, with frequent texts settled apart from the rest.

Texts are equal when they are identical without white space. A few texts can make up much of a corpus; sent by
their digest they would all meet in a few tasks. So each task first summarises its digests with a Misra-Gries
counter, the merged summaries name at most ``FREQUENT`` candidates, and an exact count of those (partial sums per
task) gives a small table that is broadcast to settle their rows in place. Only the other rows are shuffled, and
no group among them holds more than about ``2 / FREQUENT`` of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored

FREQUENT = 1024
WHITE_SPACE = " \t\n\x0b\x0c\r"


def misra_gries(batches: Iterator[pa.RecordBatch], size: int) -> dict[bytes, int]:
    """At most ``size`` digests with lower bounds of their counts; each bound is short by n / (size + 1) at most."""
    counters: dict[bytes, int] = {}
    for batch in batches:
        for pair in pc.value_counts(batch.column(0)).to_pylist():
            counters[pair["values"]] = counters.get(pair["values"], 0) + pair["counts"]
        if len(counters) > size:
            cut = sorted(counters.values(), reverse=True)[size]
            counters = {k: n - cut for k, n in counters.items() if n > cut}
    return counters


def frequent_digests(digests: DataFrame, size: int = FREQUENT) -> DataFrame:
    """At most ``size`` values of the only column, among them all that make up over 2 / size of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = misra_gries(batches, size)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["digest", "n"])

    parts = digests.toDF("digest").mapInArrow(summarise, "digest binary, n long")
    return parts.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(size).select("digest")


def exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", frequent: int = FREQUENT) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most code points stays, then the smallest doc_id. A null text counts as
    empty, and empty texts are equal. A null doc_id stays only where its group has no other.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    digests = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.length(plain).alias("n_chars"),
            F.unhex(F.sha2(F.translate(plain, WHITE_SPACE, ""), 256)).alias("digest"),
        ),
        "text-digests",
    )
    best: Column = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("id")))["id"]
    groups = [best.alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    candidates = frequent_digests(digests.select("digest"), frequent)
    # At most `frequent` rows, whatever the size of the corpus.
    settled = F.broadcast(stored(digests.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*groups), "frequent-texts"))
    rest = digests.join(settled.select("digest"), "digest", "left_anti")
    found = digests.join(settled, "digest").unionByName(rest.join(rest.groupBy("digest").agg(*groups), "digest"))
    return found.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
