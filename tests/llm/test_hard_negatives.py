"""Hard negatives against a comparison of every anchor with all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import hard_negatives as module
from shoplake.llm.hard_negatives import hard_negatives


def plain(vectors: dict[int, tuple[int, np.ndarray]], anchors: list[int]) -> set[tuple]:
    found = set()
    for anchor in anchors:
        label, own = vectors[anchor]
        scores = {i: int(own @ v) for i, (_, v) in vectors.items()}
        ranked = sorted(vectors, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if vectors[i][0] == label and i != anchor][:5]:
            inside = [i for i in ranked if vectors[i][0] != label and 50 * scores[positive] <= 100 * scores[i] <= 95 * scores[positive]]
            found |= {(anchor, positive, k, i, scores[positive], scores[i]) for k, i in enumerate(inside[:3], start=1)}
    return found


@pytest.mark.parametrize(("block", "scale"), [(4096, 1.0), (50, 1.0), (50, 1e5)])
def test_all_anchors(spark, monkeypatch, block, scale):
    random = np.random.default_rng(2)
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "ANCHORS", block)
    rows = [(i, int(random.integers(0, 4)), (random.normal(size=20).round(1) * scale).tolist()) for i in range(400)]
    rows += [(i, rows[i % 9][1], rows[i % 5][2]) for i in range(400, 450)]  # ties
    rows += [(450, 7, [0.0] * 20), (451, 1, [1.0 * scale] * 3), (460, 99, [1.0 * scale] * 20)]  # no score, short, alone with its label
    odd = [(500, 1, None), (510, None, [1.0]), (520, 1, [None, 1.0]), (530, 1, [float("nan")]), (540, 1, [float("inf")]), (None, 1, [1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, rank string")
    whole = {i: (label, np.pad(np.floor(np.array(v) * 256).astype(np.int64), (0, 20 - len(v)))) for i, label, v in rows}
    found = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain(whole, [i for i in whole if i % 10 == 0])


def test_without_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(one, F.col("vec_id") % 10 == 0).count() == 0


def test_blocks_are_not_sent_to_all_executors(spark):
    rows = [(i, i % 3, [float(i), 1.0]) for i in range(40)]
    found = hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"), F.col("vec_id") % 10 == 0)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
