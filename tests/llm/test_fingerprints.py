"""SimHash fingerprints and their groups against a plain version."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplake.llm import fingerprints
from shoplake.llm.fingerprints import connected, similar_fingerprints, simhash
from tests.llm.texts import made_up_documents, table


def plain_fingerprint(text: str | None, words: int = 3) -> int:
    found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_documents(spark):
    docs = [*made_up_documents(), (900, "word " * 70_000), (901, "Word\n" * 70_000)]
    prints = {i: plain_fingerprint(t) for i, t in docs}
    group = plain_groups(prints)
    rows = similar_fingerprints(table(spark, docs)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert similar_fingerprints(table(spark, docs).limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [2, 512])
def test_clouds_of_near_fingerprints(spark, monkeypatch, crowd):
    """Links survive where many fingerprints share most of their bytes."""
    random = np.random.default_rng(3)
    prints = []
    for centre in random.integers(0, 2**63, 6).tolist():
        prints += [centre ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in random.integers(0, 64, (40, 3))]
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    monkeypatch.setattr(fingerprints, "fingerprints", lambda docs, words: docs)
    found = similar_fingerprints(spark.createDataFrame([*rows, (None, rows[0][1])], "doc_id long, fingerprint long")).collect()
    group = plain_groups(dict(enumerate(prints)))
    assert {r.doc_id: r.component_id for r in found} == {**group, None: None}


def test_hash_equals_sparks(spark):
    (row,) = spark.range(1).select(F.xxhash64(F.lit("a b c")).alias("h")).collect()
    assert simhash(b"A  b\tC") == row.h % 2**64


def test_connected_chain():
    chain = np.array([sum(3 << 2 * k for k in range(i)) for i in range(20)], dtype=np.uint64)
    assert connected(chain).tolist() == [0] * 20
