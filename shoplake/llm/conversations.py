"""Repair of damaged conversations at the least cost, with an audit trail.

A whole conversation is an optional system turn and then user and assistant turns in alternation. The cheapest edits
that make it whole are a shortest path through a small graph: a node for each row and role that may come last, and an
edge for each edit. A path's weight is one whole number. Its high digits are the cost; below them each letter of the
audit has a digit of its own, from the first letter down, with zeros behind the last. The least number is so the
cheapest repair and, among equal ones, the first in alphabetical order.

Spark sorts each conversation's rows, and a task reads them as a stream. It works on ``BLOCK`` rows at a time and keeps
one path for each role that may come last, so a conversation of any length takes little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 64
SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = range(1, 5)  # digits of the audit letters, in alphabetical order; 0 is no letter
LETTERS = " DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
# The role that came last, and the initials that may follow it with the state they lead to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
WHOLE = (NOTHING, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
DIGIT = 3  # bits
WIDTH = 1 + 3 * BLOCK + 2  # the rank of the path so far, each row's letter behind two inserted ones, and two at the end
LEGAL_PAIRS = {"su", "ua", "au"}
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


@dataclass
class Path:
    """The best repair so far that ends in one state."""

    cost: int = 0
    rank: int = 0  # its place in alphabetical order among the paths of the other states
    audit: tuple = ()  # pairs of what came before and the letters of a block
    text: object = field(default_factory=hashlib.sha256)


class Repair:
    """The repair and the faults of one conversation, whose rows are added in order."""

    def __init__(self) -> None:
        self.paths = {NOTHING: Path()}
        self.rows: list[tuple[str, str, bool, bool]] = []
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.initial: str | None = None
        self.first = self.last = None
        self.turns = 0

    def add(self, turn: int | None, role: str | None, text: str | None, seen: bool) -> None:
        role, text = " " if role is None else role, text or ""
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns, self.last = self.turns + (turn != self.last), turn
        written = text.rstrip(SPACE)
        drop = not written or seen
        cut = not drop and written[-1] not in ".!?"
        self.blank, self.duplicate, self.truncated = self.blank + (not written), self.duplicate + bool(written and seen), self.truncated + cut
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in LEGAL_PAIRS
        self.initial = role[:1]
        self.rows.append((role, text, drop, cut))
        if len(self.rows) == BLOCK:
            self._settle()

    def _settle(self, end: bool = False) -> None:
        """Carry the paths through the rows at hand."""
        # Per state: weight, letters so far, and the edits as (edits before, state at the start), letter, role, text.
        best = {state: ((path.cost << DIGIT * WIDTH) + (path.rank << DIGIT * (WIDTH - 1)), 1, (state,)) for state, path in self.paths.items()}

        def reach(nodes: dict, state: int, node: tuple, letter: int, extra: int = 0, role: str = "", text: str = "") -> None:
            weight, n, edits = node
            weight += (COSTS[letter] + extra << DIGIT * WIDTH) + (letter << DIGIT * (WIDTH - 1 - n))
            if state not in nodes or weight < nodes[state][0]:
                nodes[state] = weight, n + 1, (edits, letter, role, text)

        def insert(nodes: dict) -> None:
            for _ in range(2):
                for state, node in list(nodes.items()):
                    for initial, role in ROLES.items():
                        if initial in NEXT[state]:
                            reach(nodes, NEXT[state][initial], node, INSERT, role=role)

        for role, text, drop, cut in self.rows:
            insert(best)
            after: dict = {}
            extra = TRUNCATED_COST * cut
            for state, node in best.items():
                reach(after, state, node, DELETE)
                if drop:
                    continue
                for initial, to in NEXT[state].items():
                    if role[:1] == initial:
                        reach(after, to, node, KEEP, extra, role, text)
                    elif initial in ROLES:
                        reach(after, to, node, REROLE, extra, ROLES[initial], text)
            best = after
        if end:
            insert(best)
            best = dict([min(((s, x) for s, x in best.items() if s in WHOLE), key=lambda x: x[1][0])])
        audits = {state: weight & (1 << DIGIT * WIDTH) - 1 for state, (weight, _, _) in best.items()}
        ranks = {audit: i for i, audit in enumerate(sorted(set(audits.values())))}
        paths = {}
        for state, (weight, _, edits) in best.items():
            steps = []
            while len(edits) > 1:
                edits, *step = edits
                steps.append(step)
            origin = self.paths[edits[0]]
            whole, empty = origin.text.copy(), edits[0] == NOTHING
            for letter, role, text in reversed(steps):
                if letter != DELETE:
                    whole.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                    empty = False
            letters = "".join(LETTERS[letter] for letter, _, _ in reversed(steps))
            paths[state] = Path(weight >> DIGIT * WIDTH, ranks[audits[state]], (origin.audit, letters), whole)
        self.paths, self.rows = paths, []

    def report(self) -> tuple:
        """The values of ``REPORT``; no row can follow."""
        self._settle(end=True)
        (path,) = self.paths.values()
        parts, audit = [], path.audit
        while audit:
            audit, letters = audit
            parts.append(letters)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, path.cost, "".join(reversed(parts)), path.text.hexdigest()


def _in_order(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The rows with ``seen``, whether role and text came earlier in the conversation, and the order of its rows.

    Both need a conversation's rows in one partition, which one shuffle gives; each sorts them there, on disk if need be.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
    return rows.withColumn("copy", F.row_number().over(same)).withColumn("seen", F.col("copy") > 1), [*order, F.col("copy")]


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, the cheapest repair, and a digest.

    Rows count in the order of turn, nulls first, then role and text. A row's first fault counts: blank (no text but
    white space), duplicate (role and text came before) or truncated (the text ends without ``.``, ``!`` or ``?``).
    gaps is the number of turns missing between the first and the last, and illegal that of neighbours whose roles
    can't follow each other. The edits cost 0 to keep a row, 3 to make it a user's or an assistant's, 4 to delete it
    (blank rows and duplicates must go), 3 to insert an empty turn, and 3 more for each truncated row that stays. audit
    has the initial of each edit. repaired_sha256 is the digest of the repaired turns as ``role:text`` lines.

    A null text counts as blank and a null role as a space. A null conv_id is a conversation like any other. An empty
    table has no conversations.
    """
    rows, order = _in_order(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", *(x.split()[0] for x in REPORT.split(", "))]
        types = [pa.string() if x.endswith("string") else pa.int64() for x in REPORT.split(", ")]
        conversation, current, key_type = None, None, pa.int64()

        def table(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), [key_type, *types])], names)

        for batch in batches:
            found, key_type = [], batch.schema.field(0).type
            for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation is None or key != current:
                    if conversation is not None:
                        found.append((current, *conversation.report()))
                    conversation, current = Repair(), key
                conversation.add(*row)
            if found:
                yield table(found)
        if conversation is not None:
            yield table([(current, *conversation.report())])

    streamed = rows.sortWithinPartitions("conv_id", *order).select("conv_id", "turn", "role", "text", "seen")
    return streamed.mapInArrow(repair, f"conv_id {kind}, {REPORT}")


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The repaired conversations themselves: conv_id, turn (numbered anew from 0), role and text.

    ``report`` is what ``repair_report`` gives for ``turns``. Each letter of an audit finds the row it edits by number.
    """
    rows, order = _in_order(turns)
    numbered = rows.withColumn("row", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))).select(
        F.col("conv_id").alias("_conv_id"), F.col("row").alias("_row"), "role", "text")
    letters = report.where("audit <> ''").select("conv_id", "audit", F.posexplode(F.split("audit", "")).alias("at", "edit"))
    before = F.substring(F.col("audit"), F.lit(1), F.col("at") + 1)
    placed = letters.where("edit <> 'D'").select(
        "conv_id", "edit",
        F.when(F.col("edit") != "I", F.length(F.translate(before, "I", ""))).alias("row"),
        (F.length(F.translate(before, "D", "")) - 1).alias("turn"),
        # Users and assistants alternate up to the end, which is an assistant's turn.
        F.when(F.length(F.translate(F.expr("substring(audit, at + 1)"), "D", "")) % 2 == 0, "user").otherwise("assistant").alias("due"),
    )
    both = placed.join(numbered, placed["conv_id"].eqNullSafe(numbered["_conv_id"]) & (placed["row"] == numbered["_row"]), "left")
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("due"))
    return both.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
