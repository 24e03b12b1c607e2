"""Packing of documents into training sequences of a fixed length, by minimum bin slack.

Pieces of one length are alike for packing, so it is planned on the number of pieces of each length, which are at
most as many numbers as a sequence has tokens, whatever the size of the corpus. For each sequence the longest piece
left is taken, and a subset-sum over the available lengths, kept as the bits of one integer, finds the combination
that fills the rest best. A combination is used as long as its pieces last. The pieces then find their place by
their number among those of their length, without meeting in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.bpe import load_bpe
from shoplake.llm.storage import stored

CAPACITY = 1024
END_OF_TEXT = 2


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The pieces (length: how many) of those available that fill ``room`` best; the longest first where several do."""
    reach, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & (2 << room) - 1
            left, take = left - take, take * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Combinations of piece lengths with the number of sequences that each fills; they use up all pieces."""
    counts, out = {k: n for k, n in counts.items() if n}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest({k: n for k, n in counts.items() if n}, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in chosen.items())
        out.append((chosen, times))
        for k, n in chosen.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
    return out


def places(combinations: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """For each length and combination: length, first piece number, first sequence, pieces a sequence, offset; sorted."""
    rows, used, sequence = [], {}, 0
    for chosen, times in combinations:
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used.get(length, 0), sequence, n, offset))
            used[length] = used.get(length, 0) + n * times
            offset += length * n
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Every document's pieces, each with its number among the pieces of its length in the same task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task, seen = load_bpe(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for begin, _, ids, first in bpe.encode(batch.column(1)):
                rows = []
                ids = ids.astype("<u4")
                for i, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
                    own, total = np.append(ids[a:b], np.uint32(END_OF_TEXT)), b - a + 1
                    ends = range((total - 1) % capacity + 1, total + 1, capacity)
                    for k, end in enumerate(ends):
                        start = max(0, end - capacity) if k else 0
                        rows.append((begin + i, k, start, end - start, zlib.crc32(own[start:end].tobytes()), seen[end - start]))
                        seen[end - start] += 1
                table = np.array(rows, dtype=np.int64).reshape(-1, 6)
                columns = [batch.column(0).take(pa.array(table[:, 0])), *map(pa.array, table[:, 1:].T), pa.array(np.full(len(table), task))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "task"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece long, start long, length long, ids_crc32 long, nth long, task long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text): doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and an end mark, so an empty or null text is one piece of length 1. Only documents
    longer than a sequence are cut, into full pieces behind a first one that may be shorter.
    """
    cut = stored(pieces(docs, tokenizer, capacity), "pieces")
    per_task = cut.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    table = places(plan(counts, capacity))
    keys = (table[:, 0] << 48) | table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            _, start, sequence, n, offset = table[np.searchsorted(keys, (length << 48) | number, side="right") - 1].T
            nth = number - start
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(5)), pa.array(sequence + nth // n), pa.array(offset + nth % n * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = cut.join(before, ["length", "task"]).select(
        "doc_id", F.col("piece").cast("int"), "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("number")
    )
    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
