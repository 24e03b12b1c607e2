"""Near duplicates of documents by SimHash fingerprints of their words.

Fingerprints of 64 bits that differ in two bits agree in six of their eight bytes at least. So an inverted index lists
fingerprints by bytes and their positions, the bytes that two of them share are counted, and pairs with six or more
are verified bit by bit.

A list for a single byte would hold a 256th of the corpus. Two differing bytes leave two of the four byte pairs whole,
so each list stands for two byte pairs at once. Lists that still have more than ``CROWD`` fingerprints are made anew
for six bytes at once; only two bytes are open there, which bounds a list for any corpus. A list gives the links that
connect its fingerprints, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import components
from shoplake.llm.storage import stored

SEED = 42
BITS, SHARED_BYTES = 2, 6
CROWD = 512
STEP = 1 << 16  # shingles whose bits are counted at a time
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def simhash(text: bytes, words: int = 3) -> int:
    """The fingerprint of a text: a bit is set if it is in over half the hashes of its shingles, repeats included."""
    found = text.translate(LOWER).split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(found))
    spans = list(zip(starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist()))
    count = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), STEP):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans[at : at + STEP]], dtype="<u8")
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and fingerprint, as a signed number, of every row of ``docs`` (doc_id, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(x or b"", words) for x in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(compute, "doc_id long, fingerprint long")


def _masks(positions: list[tuple[int, ...]]) -> Column:
    """Masks that leave the bytes at some positions, one for each entry."""
    values = [sum(255 << 8 * p for p in some) for some in positions]
    return F.array(*(F.lit(v - (1 << 64) if v >> 63 else v) for v in values))


BYTE_PAIRS = [(2 * a, 2 * a + 1, 2 * b, 2 * b + 1) for a, b in combinations(range(4), 2)]
SIX_BYTES = list(combinations(range(8), SHARED_BYTES))


def _index(prints: DataFrame, positions: list[tuple[int, ...]]) -> DataFrame:
    """The inverted index: each fingerprint under the bytes it has at each choice of positions."""
    return prints.select("rep", "fingerprint", F.explode(_masks(positions)).alias("mask")).withColumn("bytes", F.col("fingerprint").bitwiseAND(F.col("mask")))


def connected(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint of a list the first one that links reach within it."""
    parts, first = prints.view(np.uint8).reshape(-1, 8), np.arange(len(prints))
    links = []
    for start in range(0, len(prints), CROWD):
        tally = sum((parts[start : start + CROWD, None, p] == parts[None, :, p]).view(np.uint8) for p in range(8))
        a, b = np.nonzero(tally >= SHARED_BYTES)
        a += start
        near = (a < b) & (np.bitwise_count(prints[a] ^ prints[b]) <= BITS)
        links.append((a[near], b[near]))
    a, b = (np.concatenate(x) for x in zip(*links))
    while True:
        before, least = first.copy(), np.minimum(first[a], first[b])
        np.minimum.at(first, a, least)
        np.minimum.at(first, b, least)
        first = first[first]
        if (first == before).all():
            return first


def _links(lists: DataFrame) -> DataFrame:
    """Links (a, b) between the documents whose fingerprints are in one list."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for reps, prints in zip(batch.column(0), batch.column(1)):
                reps, prints = (x.values.to_numpy(zero_copy_only=False) for x in (reps, prints))
                order = np.argsort(reps)
                reps, first = reps[order], connected(prints[order].view(np.uint64))
                linked = np.flatnonzero(first != np.arange(len(first)))
                a.append(reps[first[linked]])
                b.append(reps[linked])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    members = F.collect_list(F.struct("rep", "fingerprint"))
    gathered = lists.groupBy("mask", "bytes").agg(members.alias("x")).where(F.size("x") > 1)
    return gathered.select("x.rep", "x.fingerprint").mapInArrow(link, "a long, b long")


def similar_fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Documents whose fingerprints differ in two bits or fewer are linked; component_id is the smallest doc_id that links
    reach. Words are separated by ASCII white space and A-Z count as a-z. A text of fewer than ``words`` words is one
    shingle. A null text or one without words has the fingerprint zero and is linked like any other. A null doc_id has
    no component. An empty table has no result.
    """
    base = stored(fingerprints(docs, words), "fingerprints")
    reps = stored(base.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("rep")), "distinct-fingerprints")
    index = stored(_index(reps, BYTE_PAIRS), "fingerprint-index")
    sizes = index.groupBy("mask", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(index.join(sizes, ["mask", "bytes"]), "shared-bytes")
    crowded = shared.where(F.col("n") > CROWD).select("rep", "fingerprint").distinct()
    links = _links(shared.where(F.col("n") <= CROWD)).union(_links(_index(crowded, SIX_BYTES)))
    groups = components(links).withColumnRenamed("node", "rep")
    named = reps.join(groups, "rep", "left").select("fingerprint", F.coalesce("component", "rep").alias("component"))
    return base.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"))
