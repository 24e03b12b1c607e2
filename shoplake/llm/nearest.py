"""Exact top-k search by inner product over all vectors of a table.

Pivots chosen from a bounded sample divide the vectors into cells, the top level of a cover tree. The first few of
them, which lie farthest apart, divide the queries in the same way, into no more groups than their number asks for:
each group that a cell of candidates is compared with takes a copy of its vectors. For each group of queries, cells of
candidates that can't hold a better score than the queries already have from the sample are left out. The other pairs
are searched in tasks of bounded size, each with a dual-tree search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.cover_tree import Search, bound, farthest_first, inner_products
from shoplake.llm.storage import stored

SCALE = 1024
CELL, QUERIES = 16384, 4096  # vectors and queries that meet in one task
PIVOTS, SAMPLE = 1024, 4096


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of whole numbers as doubles; shorter ones are filled with zeros."""
    rows = [np.frombuffer(x, np.int64) for x in column.to_pylist()]
    out = np.zeros((len(rows), max([width or 1, *map(len, rows)])))
    for row, values in zip(out, rows):
        row[: len(values)] = values
    return out


def _whole_numbers(vectors: DataFrame) -> DataFrame:
    """vec_id and floor(SCALE * x) of each component, for vectors without null or non-finite components."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.floor(np.array(x, dtype=float) * SCALE).astype(np.int64).tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["vec_id", "vector"])

    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    clean = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & F.forall("embedding", usable))
    return clean.dropDuplicates(["vec_id"]).mapInArrow(convert, "vec_id long, vector binary")


def _in_cells(vectors: DataFrame, sample: pa.Table, pivots: np.ndarray, groups: int, k: int) -> DataFrame:
    """Each vector's nearest pivot and distance; for queries also the nearest of the first ``groups`` pivots, the distance
    to it, and the kth best score within the sample."""
    sample_ids, sampled = sample["vec_id"].to_numpy(), _matrix(sample["vector"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points, queries = _matrix(batch.column(1), sampled.shape[1]), batch.column(2).to_numpy(zero_copy_only=False)
            near, width = np.pad(pivots, ((0, 0), (0, points.shape[1] - pivots.shape[1]))), points.shape[1]
            squares = (points**2).sum(axis=1)[:, None] - 2 * points @ near.T + (near**2).sum(axis=1)
            cell = squares.argmin(axis=1)
            group = squares[:, :groups].argmin(axis=1)
            floors = np.full(len(points), -np.inf)
            asked = np.flatnonzero(queries)
            if len(asked) and len(sampled) > k:
                scores = inner_products(points[asked], np.pad(sampled, ((0, 0), (0, width - sampled.shape[1])))).astype(float)
                scores[sample_ids == batch.column(0).to_numpy()[asked][:, None]] = -np.inf
                floors[asked] = np.partition(scores, -k, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(x) for at in (cell, group) for x in (at, np.linalg.norm(points - near[at], axis=1))), pa.array(floors)],
                ["vec_id", "vector", "is_query", "cell", "distance", "query_cell", "query_distance", "floor"],
            )

    columns = "vec_id long, vector binary, is_query boolean, cell long, distance double, query_cell long, query_distance double, floor double"
    return vectors.select("vec_id", "vector", "is_query").mapInArrow(assign, columns)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best candidates of every query: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding, ``is_query`` says which rows are queries; every other row is a candidate of
    each. The score is the inner product of the components as whole numbers, floor(1024 * x), and equal scores rank by
    vec_id. Vectors that are null or hold a null or non-finite component take no part, and missing components of
    shorter ones count as zero. Of rows that repeat a vec_id one takes part. An empty table has no result.
    """
    spark = vectors.sparkSession
    whole = stored(_whole_numbers(vectors), "vectors").withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    points = _matrix(sample["vector"])
    size = whole.agg(F.count(F.lit(1)).alias("all"), F.count_if("is_query").alias("queries")).first()
    cells = min(PIVOTS, 1 + size["all"] // CELL)
    pivots = points[farthest_first(points, cells)[0]] if len(points) else np.zeros((1, 1))
    placed = stored(_in_cells(whole, sample, pivots, min(cells, 1 + size["queries"] // QUERIES), k), "cells")
    # One row per pivot each.
    stats = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).collect()
    asked = placed.where("is_query").groupBy("query_cell").agg(F.count(F.lit(1)).alias("n"), F.max("query_distance").alias("reach"), F.min("floor").alias("worst")).collect()
    pairs = [
        (q.query_cell, 1 + q.n // QUERIES, c.cell, 1 + c.n // CELL)
        for q in asked for c in stats
        if bound(pivots[q.query_cell], q.reach, pivots[c.cell], c.radius) >= q.worst
    ]
    plan = spark.createDataFrame(pairs, "query_cell long, query_parts long, cell long, parts long")
    spread = lambda parts: F.pmod(F.xxhash64("vec_id"), parts)
    task = F.struct("query_cell", "query_part", "cell", "part").alias("task")
    # Each part of a cell goes to every part of the queries it is compared with, and the other way round.
    candidates = placed.select("vec_id", "vector", "cell").join(F.broadcast(plan), "cell").withColumn("part", spread(F.col("parts"))).withColumn(
        "query_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("query_parts") - 1))
    ).select(task, "vec_id", "vector")
    queries = placed.where("is_query").select("vec_id", "vector", "query_cell", "floor").join(F.broadcast(plan), "query_cell").withColumn(
        "query_part", spread(F.col("query_parts"))
    ).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(task, F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "floor")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        a = _matrix(left["query"])
        b = _matrix(right["vector"], a.shape[1])
        a = np.pad(a, ((0, 0), (0, b.shape[1] - a.shape[1])))
        ids = left["query_id"].to_numpy()
        found = Search(a, ids, left["floor"].to_numpy(), b, right["vec_id"].to_numpy(), k)
        return pa.table([ids[found.query], found.found, found.score], names=names)

    best = queries.groupBy("task").cogroup(candidates.groupBy("task")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
