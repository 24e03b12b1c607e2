"""Declared key checks: not-null, unique and relationships.

Checks are declared as rows of a small control table (check_id, table_name,
column_name, check_name, to_table, to_column). The declarations are read on
the driver -- they are configuration, not data. Each table is read once for
all its not-null checks and once for all its keys: every row gives the values
that some check looks at, and one count per check and value, summed in each
task before the shuffle, tells repeated values and values without a parent.
Checks report; they never block or undo writes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import short_key

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"


def _declared(checks: DataFrame, name: str | None = None) -> list:
    rows = checks.where(F.col("check_name") == name) if name else checks
    return sorted(rows.collect(), key=lambda r: r["check_id"])


def _table(tables: dict[str, DataFrame], name: str) -> DataFrame:
    if name not in tables:
        raise KeyError(f"no table named {name!r} to check")
    return tables[name]


def _union(parts: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts) if parts else empty


def _null_counts(declared: list, tables: dict[str, DataFrame]) -> list[DataFrame]:
    """check_id, table_name, column_name and failures of not-null checks, from one scan of each table."""
    by_table: dict[str, list] = {}
    for c in declared:
        by_table.setdefault(c["table_name"], []).append(c)
    return [
        _table(tables, name).agg(F.array(*[
            F.struct(
                F.lit(c["check_id"]).cast("bigint").alias("check_id"),
                F.lit(name).alias("table_name"),
                F.lit(c["column_name"]).alias("column_name"),
                F.count_if(F.col(c["column_name"]).isNull()).alias("failures"),
            )
            for c in group
        ]).alias("_counts")).select(F.inline("_counts"))
        for name, group in by_table.items()
    ]


def _key_counts(declared: list, tables: dict[str, DataFrame], form: Callable[[Column], Column] = lambda text: text) -> DataFrame | None:
    """check_id, value, rows that hold it, and whether the parent table has it, for unique and relationship checks.

    A value is given as text, or in the ``form`` made of it.
    """
    looked_at: dict[str, list] = {}

    def look(table: str, column: str, check_id: int, counts: int) -> None:
        value = F.struct(F.lit(check_id).cast("bigint").alias("check_id"), form(F.col(column).cast("string")).alias("value"), F.lit(counts).alias("counts"))
        looked_at.setdefault(table, []).append(value)

    for c in declared:
        if c["check_name"] in (UNIQUE, RELATIONSHIPS):
            look(c["table_name"], c["column_name"], c["check_id"], 1)
            if c["check_name"] == RELATIONSHIPS:
                look(c["to_table"], c["to_column"], c["check_id"], 0)
    parts = [_table(tables, name).select(F.inline(F.array(*values))) for name, values in looked_at.items()]
    if not parts:
        return None
    return reduce(DataFrame.unionByName, parts).where("value is not null").groupBy("check_id", "value").agg(
        F.sum("counts").alias("rows"), (F.min("counts") == 0).alias("has_parent"))


def check_not_null(checks: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared not-null check: failures is the number of NULL rows."""
    spark = checks.sparkSession
    parts = _null_counts(_declared(checks, NOT_NULL), tables)
    empty = spark.createDataFrame([], "check_id bigint, table_name string, column_name string, failures bigint")
    return _union(parts, empty).withColumn("passed", F.col("failures") == 0)


def check_unique(checks: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared unique check and repeated non-NULL value."""
    counts = _key_counts(_declared(checks, UNIQUE), tables)
    if counts is None:
        return checks.sparkSession.createDataFrame([], "check_id bigint, value string, occurrences bigint")
    return counts.where(F.col("rows") > 1).select("check_id", "value", F.col("rows").alias("occurrences"))


def check_relationships(checks: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared relationship check and child value without a parent."""
    counts = _key_counts(_declared(checks, RELATIONSHIPS), tables)
    if counts is None:
        return checks.sparkSession.createDataFrame([], "check_id bigint, value string, child_rows bigint")
    return counts.where(~F.col("has_parent")).select("check_id", "value", F.col("rows").alias("child_rows"))


def run_checks(checks: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared check summarised as failures and pass or fail.

    not_null counts NULL rows; unique counts distinct values held by two or
    more rows; relationships counts child rows whose value has no parent.
    """
    spark = checks.sparkSession
    declared = _declared(checks)
    for c in declared:
        if c["check_name"] not in (NOT_NULL, UNIQUE, RELATIONSHIPS):
            raise ValueError(f"unknown check {c['check_name']!r} in check {c['check_id']}")
    found = _union([x.select("check_id", "failures") for x in _null_counts([c for c in declared if c["check_name"] == NOT_NULL], tables)],
                   spark.createDataFrame([], "check_id bigint, failures bigint"))
    counts = _key_counts(declared, tables, short_key)
    if counts is not None:
        named = counts.join(F.broadcast(checks.select("check_id", "check_name")), "check_id")
        failures = F.when(F.col("check_name") == UNIQUE, (F.col("rows") > 1).cast("bigint")).when(~F.col("has_parent"), F.col("rows")).otherwise(0)
        found = found.union(named.groupBy("check_id").agg(F.sum(failures).cast("bigint")))
    # A check on a table without values has no count.
    return checks.join(found, "check_id", "left").select(
        F.col("check_id").cast("bigint").alias("check_id"), "table_name", "column_name", "check_name",
        F.coalesce("failures", F.lit(0).cast("bigint")).alias("failures"),
    ).withColumn("passed", F.col("failures") == 0)
