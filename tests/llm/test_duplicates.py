"""Exact copies, near duplicates, similar lines and repeated passages against plain versions of their rules."""

import hashlib
import re
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import near_duplicates as module
from shoplake.llm import similar_lines
from shoplake.llm.components import components
from shoplake.llm.exact_copies import exact_copies, misra_gries
from shoplake.llm.near_duplicates import near_duplicates
from shoplake.llm.repeated_text import repeats_report, without_repeats
from shoplake.llm.similar_lines import without_repeated_lines
from shoplake.session import shared_dir
from tests.llm.texts import made_up_documents, table

DOCS = made_up_documents()


@pytest.mark.parametrize("frequent", [1, 1024])
def test_exact_copies(spark, frequent):
    digest = {i: hashlib.sha256(re.sub("[\x20\x09-\x0d]", "", t or "").encode()).hexdigest() for i, t in DOCS}
    for row in exact_copies(table(spark), frequent=frequent).collect():
        same = [(-len(t or ""), i) for i, t in DOCS if digest[i] == digest[row.doc_id]]
        assert (row.keep_id, row.group_size, row.text_sha256) == (min(same)[1], len(same), digest[row.doc_id])
        assert row.kept == (row.doc_id == row.keep_id)


def test_frequent_digests_survive_small_counters():
    import pyarrow as pa

    values = [b"hot" if i % 3 == 0 else str(i).encode() for i in range(3000)]
    batches = [pa.record_batch([pa.array(values[i : i + 100], pa.binary())], ["d"]) for i in range(0, 3000, 100)]
    assert b"hot" in misra_gries(iter(batches), 4)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize(("words", "percent", "crowd", "leaders"), [(3, 85, 32, 2), (5, 80, 32, 2), (3, 85, 1, 0), (5, 80, 3, 0)])
def test_near_duplicates(spark, monkeypatch, words, percent, crowd, leaders):
    monkeypatch.setattr(module, "CROWD", crowd)
    monkeypatch.setattr(module, "BLOCK", 4 * crowd)
    monkeypatch.setattr(module, "LEADER_ROUNDS", leaders)
    sets = {}
    for i, text in DOCS:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates(table(spark), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_marked_documents(spark):
    docs, ids = spark.range(100_000).toDF("doc_id"), spark.range(0, 100_000, 10).toDF("doc_id")
    found = {r.doc_id for r in module._marked(docs, ids).collect()}
    assert found >= set(range(0, 100_000, 10)) and len(found) < 10_500


def test_shared_shingles(monkeypatch):
    monkeypatch.setattr(module, "COLUMNS", 7)
    random = np.random.default_rng(4)
    sets = [np.unique(random.integers(0, 60, n).astype(np.uint64)) for n in (1, 5, 30, 30, 60, 3)]
    common = module.shared_shingles(sets)
    assert all(common[i, j] == len(np.intersect1d(a, b)) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j)


def test_similar_lines(spark):
    seen, expected = [], {}
    for i, text in DOCS:
        left = []
        for line in (text or "").split("\n"):
            words = set(re.split("[ \t\r\x0b\x0c]+", line.lower())) - {""}
            if not any(words and 100 * len(words & s) >= 80 * len(words | s) for s in seen):
                left.append(line)
            seen.append(words)
        expected[i] = text and "\n".join(left)
    found = without_repeated_lines(table(spark))
    assert found.columns == ["doc_id", "text", "n", "key", "kept", "n_lines", "n_removed"]
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_repeated_passages(spark):
    texts = {i: (t or "").encode() for i, t in DOCS}
    count = Counter(t[s : s + 200] for t in texts.values() for s in range(len(t) - 199))
    rows = {r.doc_id: r for r in repeats_report(table(spark)).collect()}
    for i, text in texts.items():
        gone = {s + k for s in range(len(text) - 199) if count[text[s : s + 200]] > 1 for k in range(200)}
        left = bytes(b for k, b in enumerate(text) if k not in gone)
        runs = sum(k - 1 not in gone for k in gone)
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(text), len(gone), runs)
        assert rows[i].kept_sha256 == hashlib.sha256(left).hexdigest()


def test_repeated_passages_without_unique_ids(spark):
    result = lambda docs: sorted(tuple(r)[1:] for r in repeats_report(docs).collect())
    docs = table(spark)
    ids = F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 3)  # null, 1 or 2
    assert result(docs.withColumn("doc_id", ids)) == result(docs)


def test_empty_tables(spark):
    empty = table(spark, []).limit(0)
    for operator in (exact_copies, near_duplicates, without_repeated_lines, without_repeats):
        assert operator(empty).count() == 0


def test_lines_of_common_words_are_not_paired(spark, monkeypatch):
    random, compared = Random(3), []
    lines = [" ".join(random.sample([f"w{i}" for i in range(60)], 12)) for _ in range(400)]
    confirmed = similar_lines._confirmed
    monkeypatch.setattr(similar_lines, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    assert without_repeated_lines(table(spark, [(i, line) for i, line in enumerate(lines)])).where("n_removed > 0").count() == 0
    assert sum(compared) < 40


def test_repeated_passages_leave_no_steps_on_disk(spark):
    folder = Path(shared_dir(spark).removeprefix("file:")) / "shoplake"
    before = set(folder.glob("*"))
    without_repeats(table(spark)).collect()
    assert {x.name.rpartition("-")[0] for x in set(folder.glob("*")) - before} == {"texts", "spans"}
