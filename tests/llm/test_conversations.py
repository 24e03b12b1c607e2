"""Repair of conversations against a search through all ways to edit them."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from shoplake.llm import conversations
from shoplake.llm.conversations import repair_report, repaired_turns

SPACE = " \t\n\x0b\x0c\r"


def made_up_turns(longest: int, n: int) -> dict[int, list[tuple]]:
    """Conversations made up for the test, with faults of every kind: (turn, role, text) in order."""
    rng = random.Random(11)
    found = {}
    for i in range(n):
        rows = [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                 rng.choice(["a.", "b!", "c? \n", "d", "e", "", " \x0b", None, "é."])) for _ in range(rng.randint(1, longest))]
        found[i] = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or 0), (r[1] is not None, r[1] or ""), (r[2] is not None, r[2] or "")))
    return found


def faults(rows: list[tuple]) -> list[str]:
    seen, out = set(), []
    for _, role, text in rows:
        written = (text or "").strip(SPACE)
        out.append("blank" if not written else "duplicate" if (role, text) in seen else "truncated" if written[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows: list[tuple]) -> tuple[int, str, str]:
    """The best of all edits, with up to two inserted turns at each place."""
    kinds, best = faults(rows), None
    for letters in itertools.product("DKR", repeat=len(rows)):
        if any(k in ("blank", "duplicate") and x != "D" for k, x in zip(kinds, letters)):
            continue
        for gaps in itertools.product(range(3), repeat=len(rows) + 1):
            audit, turns = "I" * gaps[0], [("?", "")] * gaps[0]
            cost = 3 * sum(gaps)
            for letter, kind, (_, role, text), n in zip(letters, kinds, rows, gaps[1:]):
                audit += letter + "I" * n
                cost += {"D": 4, "K": 0, "R": 3}[letter] + 3 * (kind == "truncated" and letter != "D")
                turns += [(role or " ", text)] * (letter == "K") + [("?", text)] * (letter == "R") + [("?", "")] * n
            due = ["system"] * (len(turns) % 2) + ["user", "assistant"] * (len(turns) // 2)
            legal = len(turns) != 1 and all(r[:1] == d[:1] or r == "?" and d != "system" for (r, _), d in zip(turns, due))
            if legal and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(f"{d if r == '?' else r}:{t}" for (r, t), d in zip(turns, due))
    return best


def table(spark, found):
    rows = [(i, *r, "k") for i, rows in found.items() for r in rows]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copy string").orderBy(F.rand(1))


def test_repair_is_the_cheapest_of_all(spark):
    found = made_up_turns(4, 150)
    turns = table(spark, found)
    report = repair_report(turns).cache()
    new = {}
    for r in repaired_turns(turns, report).orderBy("conv_id", "turn").collect():
        new.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    rows = {r.conv_id: r for r in report.collect()}
    assert rows.keys() == found.keys()
    for i, own in found.items():
        cost, audit, text = cheapest(own)
        r, kinds = rows[i], faults(own)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), own
        assert "\n".join(new.get(i, [])) == text
        assert (r.blank, r.duplicate, r.truncated) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        initials = [" " if role is None else role[:1] for _, role, _ in own]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t for t, _, _ in own} - {None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


@pytest.mark.parametrize("block", [1, 2, 7])
def test_long_conversations_in_small_blocks(monkeypatch, block):
    """The number of rows that are settled at a time changes nothing."""

    def reports():
        out = []
        for rows in made_up_turns(60, 60).values():
            repair, seen = conversations.Repair(), set()
            for turn, role, text in rows:
                repair.add(turn, role, text, (role, text) in seen)
                seen.add((role, text))
            out.append(repair.report())
        return out

    whole = reports()
    monkeypatch.setattr(conversations, "BLOCK", block)
    monkeypatch.setattr(conversations, "WIDTH", 1 + 3 * block + 2)
    assert reports() == whole


def test_one_long_conversation_and_null_ids(spark):
    found = {None: [(0, "user", "x."), (1, "assistant", "y.")], 5: [(i, "ua"[i % 2] + "x", f"{i}" * 50 + ".") for i in range(5000)]}
    rows = {r.conv_id: r for r in repair_report(table(spark, found)).collect()}
    assert (rows[None].audit, rows[5].audit, rows[5].cost) == ("KK", "K" * 5000, 0)
    assert repair_report(table(spark, found).limit(0)).count() == 0
