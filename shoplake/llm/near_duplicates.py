"""Near duplicates of documents by their word shingles, found through HyperMinHash sketches.

A document's sketch has one small register per hash function: the leading-zero count of the smallest hash and the
ten bits behind it. Groups of registers form bands; documents that share a band are candidates. A sketch estimate
corrected for chance collisions drops the unlikely ones, and full shingle sets confirm the rest.

Copies with the same set share one representative. Members of a band are first compared with one leader of it, so a
large group of variants costs one comparison each. Only bands that still hold members of different groups are then
compared member by member, and only across those groups: a link inside a group can't change it. Where such a band is
crowded, no pairs are listed: blocks of its members meet in tasks of bounded size, which count the shingles that each
two share by matrix products and give only the links that connect them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import components
from shoplake.llm.hashing import U64, mix, shingle_sets, slices
from shoplake.llm.storage import stored

BANDS, ROWS = 30, 5  # at a similarity of 0.85 a link is missed with a probability of 2e-8, at 0.8 of 7e-6
MANTISSA = 10
LEADER_ROUNDS = 2
CROWD, BLOCK = 32, 512  # members of a band that are listed in pairs at most, and of a crowded one that meet as a block
COLUMNS = 4096  # shingles counted at a time
PLACES = 1 << 24  # bits of the map that marks the documents whose full sets are wanted, for any corpus
_FACTORS = mix(np.arange(1, 1 + BANDS * ROWS, dtype=U64)) | U64(1)


def registers(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of registers per non-empty set; ``first`` is where each of those sets starts in ``values``."""
    out = np.empty((len(first), len(_FACTORS)), dtype=np.uint16)
    for i, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat((values ^ (factor >> U64(7))) * factor, first).astype(np.float64)
        # A double holds the position of the leading one as its exponent, followed by the next bits.
        out[:, i] = np.clip((least.view(np.int64) >> (52 - MANTISSA)) - (1023 << MANTISSA), 0, 0xFFFF)
    return out


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from two sketches, less the share of registers that agree by chance."""
    n_a, n_b = n_a.astype(float), n_b.astype(float)
    chance = np.log(2) / (1 << MANTISSA) * n_a * n_b / (n_a + n_b) ** 2
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the shingle set, and the sketch (both null for an empty set)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1), 1 << 20):
                part = batch.slice(start, end - start)
                values, first = shingle_sets(part.column(1), words)
                size = np.diff(first)
                full = np.flatnonzero(size)
                keys, regs = np.full(len(part), None), np.full(len(part), None)
                if len(full):
                    key = np.stack([np.add.reduceat(mix(values ^ U64(c)), first[full]) for c in (1, 2)], axis=1)
                    keys[full] = [x.tobytes() for x in key]
                    regs[full] = [x.tobytes() for x in registers(values, first[full])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size, pa.int64()), pa.array(keys, pa.binary()), pa.array(regs, pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, sketch binary")


def _bands(reps: DataFrame) -> DataFrame:
    """One row per representative and band: band, rep."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            regs = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(len(batch), BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=U64), (len(batch), BANDS)).copy()
            for i in range(ROWS):
                band = mix(band * U64(3) + regs[:, :, i])
            reps_of = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(band.ravel().view(np.int64)), pa.array(reps_of, pa.int64())], ["band", "rep"])

    return reps.select("rep", "sketch").mapInArrow(split, "band long, rep long")


def _likely(pairs: DataFrame, reps: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose sketches and sizes leave a similarity of ``least`` possible."""
    slack = 5.5 * (least * (1 - least) / (BANDS * ROWS)) ** 0.5

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(len(batch), -1) for k in (2, 3))
                n_a, n_b = (batch.column(k).to_numpy() for k in (4, 5))
                fits = np.minimum(n_a, n_b) >= least * np.maximum(n_a, n_b) - 1e-9
                yield batch.select([0, 1]).filter(pa.array(fits & (estimate(a, b, n_a, n_b) >= least - slack)))

    side = lambda x: reps.select(F.col("rep").alias(x), F.col("sketch").alias(f"sketch_{x}"), F.col("n").alias(f"n_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", "sketch_a", "sketch_b", "n_a", "n_b").mapInArrow(keep, "a long, b long")


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and some others.

    A map of ``PLACES`` bits, which is small enough for every task, marks the ids. It saves most texts the way to the
    exact join that follows.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))
    bucket, bit = F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place)
    bits = F.broadcast(ids.groupBy(bucket).agg(F.bitmap_construct_agg(bit).alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.withColumn("_bucket", bucket).join(bits, "_bucket")
    return found.where(F.lit(1) == F.call_function("getbit", byte, (bit % 8).cast("int"))).drop("_bucket", "_bits")


def _full_sets(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The whole shingle sets of some documents (doc_id): id and shingles, sorted."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                part = batch.slice(start, end - start)
                values, first = shingle_sets(part.column(1), words)
                found = pa.array([values[i:j].tobytes() for i, j in zip(first, first[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), found], ["id", "shingles"])

    ids = stored(ids.distinct(), "wanted-ids")
    wanted = _marked(docs.select("doc_id", "text"), ids).join(ids, "doc_id", "left_semi")
    return stored(wanted.mapInArrow(sets, "id long, shingles binary"), "shingle-sets").dropDuplicates(["id"])


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of doc_ids for which 100 * intersection >= percent * union on their full shingle sets."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), U64) for v in (x, y))
                both = np.concatenate((x, y))
                both.sort(kind="stable")  # merges two sorted runs
                same = int((both[1:] == both[:-1]).sum())
                linked.append(100 * same >= percent * (len(both) - same))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    full = _full_sets(pairs.select("a").union(pairs.select("b")).toDF("doc_id"), docs, words)
    side = lambda x: full.select(F.col("id").alias(x), F.col("shingles").alias(f"shingles_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "shingles_a", "shingles_b")
    return both.mapInArrow(check, "a long, b long").distinct()


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of some sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(count > 1) - 1  # shingles of one set only don't count
    owner, shingle = owner[count[shingle] > 1], number[shingle[count[shingle] > 1]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, COLUMNS):
        a, b = np.searchsorted(shingle, (start, start + COLUMNS))
        held = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        held[owner[a:b], shingle[a:b] - start] = 1
        common += held @ held.T
    return common


def connections(sets: list[np.ndarray], group: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) that connect all groups with similar sets among those given; at most one for each set."""
    common, size = shared_shingles(sets), np.array([len(x) for x in sets], dtype=np.float32)
    a, b = np.nonzero((100 * common >= percent * (size[:, None] + size - common)) & (group[:, None] < group))
    _, start, own = np.unique(group, return_index=True, return_inverse=True)
    first = np.arange(len(start))  # the group that each group is connected with
    a, b = own[a], own[b]
    while True:
        before, least = first.copy(), np.minimum(first[a], first[b])
        np.minimum.at(first, a, least)
        np.minimum.at(first, b, least)
        first = first[first]
        if (first == before).all():
            moved = np.flatnonzero(first != np.arange(len(first)))
            return start[first[moved]], start[moved]


def _crowded(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the groups in crowded bands; ``members`` has band, rep, group and n, the band's size."""

    def compare(table: pa.Table) -> pa.Table:
        reps, group = table["rep"].to_numpy(), table["group"].to_numpy()
        i, j = connections([np.frombuffer(x.as_buffer(), U64) for x in table["shingles"]], group, percent)
        return pa.table([pa.array(reps[i]), pa.array(reps[j])], names=["a", "b"])

    parts = F.ceil(F.col("n") / BLOCK).cast("long")
    part, other = F.pmod(F.xxhash64("rep"), parts), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    dealt = members.withColumn("part", part).withColumn("other", other).select(
        "rep", "group", F.struct("band", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")).alias("task"))
    full = _full_sets(members.select(F.col("rep").alias("doc_id")), docs, words).withColumnRenamed("id", "rep")
    return dealt.join(full, "rep").groupBy("task").applyInArrow(compare, "a long, b long")


def _links(docs: DataFrame, reps: DataFrame, words: int, percent: int) -> DataFrame:
    """Enough confirmed links (a, b) between representatives to connect all that links connect."""
    bands = stored(_bands(reps), "bands")
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(bands.join(shared.select("band"), "band").withColumn("group", F.col("rep")), "band-members")
    links = reps.select(F.col("rep").alias("a"), F.col("rep").alias("b")).limit(0)
    for turn in range(LEADER_ROUNDS + 1):
        if turn < LEADER_ROUNDS:
            # Another leader in each turn: the smallest doc_id, then one drawn by a hash.
            order = F.col("rep") if not turn else F.xxhash64("rep", F.lit(turn))
            leaders = members.groupBy("band").agg(F.min(F.struct(order.alias("o"), F.col("rep").alias("leader"), F.col("group").alias("own"))).alias("x"))
            pairs = members.join(leaders.select("band", "x.leader", "x.own"), "band").where("group <> own").select(F.col("leader").alias("a"), F.col("rep").alias("b"))
        else:
            sized = stored(members.join(members.groupBy("band").agg(F.count(F.lit(1)).alias("n")), "band"), "band-members")
            links = links.union(stored(_crowded(sized.where(F.col("n") > CROWD), docs, words, percent), "links"))
            few = sized.where(F.col("n") <= CROWD)
            other = few.select("band", F.col("rep").alias("a"), F.col("group").alias("own"))
            pairs = few.withColumnRenamed("rep", "b").join(other, "band").where("group < own").select("a", "b")
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        likely = stored(_likely(pairs, reps, percent / 100), "likely-pairs")
        links = links.union(stored(_confirmed(likely, docs, words, percent), "links"))
        if turn == LEADER_ROUNDS:
            return links
        groups = components(links)
        named = members.drop("group").join(groups.withColumnRenamed("node", "rep"), "rep", "left").select("band", "rep", F.coalesce("component", "rep").alias("group"))
        mixed = named.groupBy("band").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y")
        members = stored(named.join(mixed.select("band"), "band"), "band-members")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` / 100 or more are
    linked; component_id is the smallest doc_id that links reach, and that document is kept. Words are separated by
    ASCII white space and A-Z count as a-z. A text of fewer words is one shingle; a null text or one without words
    has none and is linked with nothing. A null doc_id is linked with nothing either.
    """
    base = stored(sketches(docs, words), "sketches")
    full = base.where("set_key is not null and doc_id is not null")
    reps = stored(full.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), "distinct-sets")
    groups = components(_links(docs, reps, words, percent))
    named = reps.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select("set_key", F.coalesce("component", "rep").alias("component"))
    return base.drop("sketch").join(named, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
