"""Token ids, decoding and packing against the tokenizers library."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm.packing import pack, plan
from shoplake.llm.queries import tokenizer_file
from shoplake.llm.tokens import encode_decode
from tests.llm.texts import made_up_documents, table

ODD = ["it's 'til  we've\n\n don't'll", "a<|endoftext|> b<|endoftext|>", " " * 3000 + "x", "aaaa" * 500, "12³ ½ \x1c\x85\xa0🙂👩‍👧 'S 's"]
DOCS = [*made_up_documents(), *enumerate(ODD, start=1000)]


@pytest.fixture(scope="module")
def expected():
    library = Tokenizer.from_file(tokenizer_file())
    return {i: (ids := library.encode(t or "", add_special_tokens=False).ids, library.decode(ids, skip_special_tokens=False)) for i, t in DOCS}


def test_ids_and_text(spark, expected):
    rows = encode_decode(table(spark, DOCS), tokenizer_file()).collect()
    assert {r.doc_id: (r.ids, r.decoded) for r in rows} == expected


@pytest.mark.parametrize("capacity", [64, 1024])
def test_packing(spark, expected, capacity):
    rows = pack(table(spark, DOCS), tokenizer_file(), capacity).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.array([*expected[r.doc_id][0], 2][r.start : r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids.tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.piece, r.start, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    for i, (ids, _) in expected.items():
        cut = sorted(documents[i])
        assert [p for p, _, _ in cut] == list(range(-(-(len(ids) + 1) // capacity)))
        assert all(n == capacity for _, _, n in cut[1:]) and sum(n for _, _, n in cut) == len(ids) + 1


def test_plan_uses_every_piece_and_fills_sequences():
    counts = {600: 3, 424: 3, 1000: 2, 24: 1, 12: 2}
    combinations = plan(counts, 1024)
    used = defaultdict(int)
    for chosen, times in combinations:
        for length, n in chosen.items():
            used[length] += n * times
    assert dict(used) == counts and sum(times for _, times in combinations) == 5
