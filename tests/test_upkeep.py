"""Upkeep of stored tables: erasing users, merging small files, late history, and the audit."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplake.operators.comparison import drift
from shoplake.plans import build, erasure, refresh, silver
from shoplake.plans.tables import ALL_TABLES, DIM_USERS
from shoplake.session import new_run_dir
from shoplake.sources.tables import TableStore


def rows(df):
    """Rows without what a build may draw from any of several rows."""
    return sorted(map(repr, df.drop("last_campaign_id").collect()))


def stored_ids(store, column="user_id"):
    """The users that any Parquet file below the store names."""
    found = set()
    for path in Path(store.root.removeprefix("file:")).rglob("*.parquet"):
        if path.is_file():
            table = store.spark.read.parquet(str(path))
            found |= {r[0] for r in table.select(column).distinct().collect()} if column in table.columns else set()
    return found


@pytest.fixture(scope="module")
def small_bronze(spark, sf0001):
    bronze = spark.read.parquet(f"{sf0001}/bronze_events.parquet")
    shared = bronze.where("user_id = 'user_1'").limit(9).withColumn("user_id", F.lit("user_2"))  # copies under another user
    return bronze.unionByName(shared)


@pytest.fixture(scope="module")
def without_user_1(spark, small_bronze):
    store = TableStore(spark, new_run_dir(spark, "without"))
    build.full_rebuild(store, small_bronze.where("user_id is null or user_id <> 'user_1'"))
    return {spec.name: rows(build.read_table(store, spec)) for spec in ALL_TABLES}


def test_late_history_reaches_the_users_it_concerns(spark, small_bronze):
    known = dt.datetime(2024, 4, 25)
    store = TableStore(spark, new_run_dir(spark, "late"))
    first = silver.dim_users(silver.fct_events(small_bronze.where(F.col("inserted_at") < refresh.ntz_literal(known))))
    mark = F.when(F.col("user_id") == "user_1", F.lit(0)).otherwise(F.col("total_events"))
    build.write_table(store, DIM_USERS, first.withColumn("total_events", mark))
    for _ in range(2):
        refresh.refresh_late_history(store, DIM_USERS, small_bronze, dt.datetime(2024, 4, 20), known, silver.dim_users)
        assert rows(build.read_table(store, DIM_USERS)) == rows(silver.dim_users(silver.fct_events(small_bronze)))
    # Users without news keep their rows, even wrong ones.
    build.write_table(store, DIM_USERS, first.withColumn("total_events", F.lit(0).cast("long")))
    future = dt.datetime(2030, 1, 1)
    refresh.refresh_late_history(store, DIM_USERS, small_bronze, future, future, silver.dim_users)
    assert {r.total_events for r in build.read_table(store, DIM_USERS).collect()} == {0}


def test_drift_tells_missing_from_changed(spark):
    table = lambda *x: spark.createDataFrame(list(x), "k string, a int, b int, c double")
    full = table(("same", 1, None, 0.1), ("moved", None, 1, 0.1), ("missing", 1, 1, 0.1), (None, 2, 2, 0.1))
    current = table(("same", 1, None, 0.2), ("moved", 1, None, 0.1), (None, 2, 2, 0.1), ("more", 1, 1, 0.1))
    assert tuple(drift(current, full, "k", ["a", "b"]).first()) == (4, 1, 1)


def test_erasing_a_user_leaves_other_rows_where_they_are(spark, monkeypatch):
    store, given = TableStore(spark, new_run_dir(spark, "in-place")), []
    table = spark.createDataFrame([("u1", 1), ("u2", 1), (None, 2)], "user_id string, day int")
    store.write(table, "silver", "t", "day")
    monkeypatch.setattr(TableStore, "replace_partitions", lambda self, kept, *x, arranged=False: given.append((kept, arranged)))
    erasure._remove_rows(store, "silver", "t", "day", spark.createDataFrame([("u1",)], "user_id string"))
    ((kept, arranged),) = given
    assert arranged and [r.user_id for r in kept.collect()] == ["u2"]
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()


def test_tables_are_compared_without_a_copy_in_every_task(spark):
    full = spark.sql("select * from values ('a', 1), ('b', 2), ('c', null), (null, 4) as t(k, n)")
    current = spark.sql("select * from values ('a', 1), ('b', 3), (null, 4), ('gone', 5) as t(k, n)")
    found = drift(current, full, "k", ["n"])
    assert tuple(found.first()) == (4, 1, 1)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
