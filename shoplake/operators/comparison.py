"""Comparison of two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(columns: list[str]) -> Column:
    """A 64-bit digest of some columns in which NULL equals NULL only."""
    return F.xxhash64(*(x for c in columns for x in (F.col(c).isNull(), F.col(c))))


def drift(current: DataFrame, full: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row: the number of keys of ``full``, of those that ``current`` lacks, and of those with another value in ``columns``.

    Keys are unique in both tables, and a NULL key equals a NULL key. Only keys and digests are shuffled.
    They are joined by sorting: a table can be small as a file and still take much memory as a copy in every task.
    """
    old = current.select(F.col(key).alias("_key"), row_digest(columns).alias("_digest"))
    new = full.select(key, row_digest(columns).alias("digest"))
    both = new.join(old.hint("merge"), new[key].eqNullSafe(old["_key"]), "left")
    return both.agg(
        F.count(F.lit(1)).alias("full_keys"),
        F.count_if(F.col("_digest").isNull()).alias("missing_keys"),
        F.count_if(F.col("_digest") != F.col("digest")).alias("changed_keys"),
    )
