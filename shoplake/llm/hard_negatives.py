"""Hard negatives for contrastive training: rows of another label that score a little below an anchor's positives.

Vectors are stored by dimension, in blocks. A block is scanned once for each anchor, dimension by dimension, from the
anchor's largest component on. What the dimensions left can still add, by the block's least and greatest values, bounds
every row's score. Rows that can't be among the best, or can't come into any of the wanted ranges of scores, leave the
set of candidates, and the rest end with exact scores.

Spark brings each block of anchors together with each block of vectors, so every task has a bounded size. A first scan
finds the anchors' positives, a second one the negatives in the ranges that the positives' scores set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import stored

SCALE = 256
BLOCK, ANCHORS = 4096, 4096  # vectors and anchors that meet at a time
TASKS = 4096  # at most, for all meetings of blocks
DIMENSIONS = 8  # read between two looks at the candidates


def packed(vector: np.ndarray) -> bytes:
    """Whole numbers in two bytes each where they fit, else in eight; a first byte says which."""
    small = bool((np.abs(vector) < 1 << 15).all())
    return (b"\2" + vector.astype(np.int16).tobytes()) if small else (b"\10" + vector.tobytes())


def unpacked(vector: bytes) -> np.ndarray:
    return np.frombuffer(vector, np.int16 if vector[0] == 2 else np.int64, offset=1).astype(np.int64)


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """vec_id, label and floor(SCALE * x) of each component x, of the rows that have all of them."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [packed(np.floor(np.array(x, dtype=float) * SCALE).astype(np.int64)) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], ["vec_id", "label", "vector"])

    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    clean = rows.where("vec_id is not null and label is not null").where(F.forall("embedding", usable))
    return clean.dropDuplicates(["vec_id"]).mapInArrow(convert, "vec_id long, label long, vector binary")


def matrix(rows: list[bytes]) -> np.ndarray:
    """Vectors as columns, one row for each dimension; shorter ones are filled with zeros."""
    values = [unpacked(x) for x in rows]
    out = np.zeros((max(map(len, values), default=0), len(values)), dtype=np.int64)
    for i, x in enumerate(values):
        out[: len(x), i] = x
    return out


class Block:
    """A block of vectors by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: list[bytes]) -> None:
        self.ids, self.labels, columns = ids, labels, matrix(vectors)
        self.least, self.most = columns.min(axis=1), columns.max(axis=1)
        # Doubles are faster, and exact while no score can leave their whole numbers.
        self.size = int(np.abs(columns).max(initial=0)) * max(1, len(columns))
        self.columns, self.doubles = columns, columns.astype(float)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The candidates that are left after all dimensions, and their scores.

        ``keep`` gets the lower and upper bounds of the candidates' scores and says which of them stay.
        """
        n = min(len(anchor), len(self.columns))
        anchor = anchor[:n]
        exact = self.size * int(np.abs(anchor).max(initial=0)) < 2**53
        columns, weights = (self.doubles, anchor.astype(float)) if exact else (self.columns, anchor)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least[:n], anchor * self.most[:n]])[:, order]
        # What the dimensions from each place of the order on add at least and at most.
        low, high = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(candidates), dtype=columns.dtype)
        for at in range(0, n, DIMENSIONS):
            now = order[at : at + DIMENSIONS]
            scores += weights[now] @ columns[np.ix_(now, candidates)]
            left = min(at + DIMENSIONS, n)
            stay = keep(scores + low[left], scores + high[left])
            candidates, scores = candidates[stay], scores[stay]
            if not len(candidates):
                break
        return candidates, scores.astype(np.int64)

    def best(self, scores: np.ndarray, rows: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` highest scores as (vec_id, score), ties by the smaller vec_id."""
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return list(zip(self.ids[rows[order]].tolist(), scores[order].tolist()))

    def positives(self, anchor_id: int, label: int, anchor: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best rows of the anchor's label."""

        def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return high >= np.partition(low, -k)[-k] if len(low) > k else np.ones(len(low), dtype=bool)

        rows, scores = self.scan(anchor, np.flatnonzero((self.labels == label) & (self.ids != anchor_id)), keep)
        return self.best(scores, rows, k)

    def negatives(self, label: int, anchor: np.ndarray, ranges: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each range of scores the ``k`` best rows of other labels in it."""
        ranges = [(int(a), int(b)) for a, b in ranges]

        def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            stay = np.zeros(len(low), dtype=bool)
            for least, most in ranges:
                reach = (high >= least) & (low <= most)
                sure = low[(low >= least) & (high <= most)]
                if len(sure) >= k:  # so many are in the range for certain; worse ones don't count
                    reach &= high >= np.partition(sure, -k)[-k]
                stay |= reach
            return stay

        rows, scores = self.scan(anchor, np.flatnonzero(self.labels != label), keep)
        found = []
        for least, most in ranges:
            inside = (scores >= least) & (scores <= most)
            found.append(self.best(scores[inside], rows[inside], k))
        return found


def _blocks(rows: DataFrame, size: int, count: int, names: str, name: str) -> DataFrame:
    """``rows`` in blocks of about ``size``: the number of the block and lists of the columns."""
    columns = [x.split()[0] for x in names.split(", ")]
    block = F.pmod(F.xxhash64(columns[0]), F.lit(-(-count // size)))
    return rows.groupBy(block.alias(name)).agg(*(F.collect_list(F.struct(*columns))[c].alias(c) for c in columns))


def _scanned(vectors: DataFrame, anchors: DataFrame, n_vectors: int, n_anchors: int, names: str, scan: Callable, schema: str) -> DataFrame:
    """What ``scan`` finds for each anchor in each block of vectors."""
    parts, groups = -(-n_vectors // BLOCK), -(-n_anchors // ANCHORS)
    blocks = _blocks(vectors, BLOCK, n_vectors, "vec_id, label, vector", "part").withColumnsRenamed({"label": "labels", "vector": "vectors"})
    asked = _blocks(anchors, ANCHORS, n_anchors, names, "group")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # Every copy of a block goes to one task only. Spark judges the copies by the size of one of them, and would send
    # all of them to all executors.
    dealt = lambda copies: copies.repartition(min(parts * groups, TASKS), "part", "group")
    both = dealt(blocks.withColumn("group", every(groups))).join(dealt(asked.withColumn("part", every(parts))).hint("merge"), ["part", "group"])
    fields = [x.split()[0] for x in names.split(", ")]
    types = [x.split()[0] for x in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(len(batch)):
                ids, labels, rows, *asked = (batch.column(k)[i].values for k in range(len(batch.columns)))
                block = Block(ids.to_numpy(), labels.to_numpy(), rows.to_pylist())
                for anchor in zip(*(x.to_pylist() for x in asked)):
                    found += scan(block, *anchor)
            columns = zip(*found) if found else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], types)

    return both.select("vec_id", "labels", "vectors", *fields).mapInArrow(search, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding, and ``is_anchor`` says which rows are anchors. A score is the inner
    product with the anchor of the components as whole numbers, floor(256 * x). An anchor's positives are the
    ``positives`` best other rows of its label. For each of them the ``negatives`` best rows of other labels are given
    whose score is within ``percent`` of the positive's. Equal scores rank by vec_id.

    Rows with a null vec_id, label or vector, or a null or non-finite component, take no part; missing components of
    shorter vectors count as zero. Of rows that repeat a vec_id one takes part. Scores must fit 64 bits. An empty
    table, one without anchors and a negative positive score give no rows.
    """
    whole = stored(whole_numbers(vectors), "vectors")
    anchors = stored(whole.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor")), "anchors")
    n_vectors, n_anchors = max(1, whole.count()), max(1, anchors.count())
    least, most = percent

    def near(block: Block, anchor_id: int, label: int, anchor: bytes) -> list[tuple]:
        return [(anchor_id, *x) for x in block.positives(anchor_id, label, unpacked(anchor), positives)]

    def between(block: Block, anchor_id: int, label: int, anchor: bytes, chosen: list[dict]) -> list[tuple]:
        ranges = [(-(-least * x["score"] // 100), most * x["score"] // 100) for x in chosen]
        found = block.negatives(label, unpacked(anchor), ranges, negatives)
        return [(anchor_id, x["vec_id"], x["score"], *y) for x, some in zip(chosen, found) for y in some]

    names = "anchor_id, anchor_label, anchor"
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    best = _scanned(whole, anchors, n_vectors, n_anchors, names, near, "anchor_id long, vec_id long, score long")
    chosen = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    wanted = stored(anchors.join(chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("chosen")), "anchor_id"), "positives")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _scanned(whole, wanted, n_vectors, n_anchors, f"{names}, chosen", between, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
