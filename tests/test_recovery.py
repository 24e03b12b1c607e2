"""Positions on large tables, replacements that stop midway, added columns, and loads from a landing folder."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from shoplake.session import new_run_dir
from shoplake.sources.tables import TableStore


def dated(spark, rows):
    return spark.createDataFrame(rows, "k string, v int, event_date string").withColumn("event_date", F.col("event_date").cast("date"))


def files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root.removeprefix("file:")).rglob("*")}


def stop_before_copying(patched, store, new, partitioned):
    """Stage a replacement in full and stop, with the table itself half overwritten."""

    def stop(self, staging, layer, name):
        if not partitioned:  # Spark has emptied the table before it copies
            self.spark.createDataFrame([], new.schema).write.mode("overwrite").parquet(self.path(layer, name))
        raise KeyboardInterrupt

    patched.setattr(TableStore, "_copy_back", stop)
    with pytest.raises(KeyboardInterrupt):
        (store.replace_rows_by_partition if partitioned else store.replace_rows)(new, "silver", "t", ["k"])


@pytest.mark.parametrize("partitioned", [False, True])
def test_a_stopped_replacement_counts_and_reads_write_nothing(spark, monkeypatch, partitioned):
    store = TableStore(spark, new_run_dir(spark, "recovery"))
    store.write(dated(spark, [("a", 1, "2024-01-01"), ("b", 1, "2024-01-02"), (None, 1, None)]), "silver", "t", "event_date" if partitioned else None)
    with monkeypatch.context() as patched:
        stop_before_copying(patched, store, dated(spark, [("b", 2, "2024-01-03"), ("c", 2, "2024-01-01")]), partitioned)
    expected, before = {("a", 1, "2024-01-01"), (None, 1, "None"), ("b", 2, "2024-01-03"), ("c", 2, "2024-01-01")}, files(store.root)
    read = lambda: {(r.k, r.v, str(r.event_date)) for r in TableStore(spark, store.root).read("silver", "t").collect()}
    assert read() == expected and files(store.root) == before
    more = dated(spark, [("d", 3, "2024-01-02")])
    (store.replace_rows_by_partition if partitioned else store.replace_rows)(more, "silver", "t", ["k"])
    assert read() == expected | {("d", 3, "2024-01-02")}
    staged = [p for p in files(f"{store.root}/_staging") if p.suffix == ".parquet"]
    assert all(spark.read.parquet(str(p)).count() == 0 for p in staged)


@pytest.mark.parametrize("partitioned", [False, True])
def test_a_full_build_discards_what_a_stopped_refresh_left(spark, monkeypatch, partitioned):
    store, by = TableStore(spark, new_run_dir(spark, "rebuild")), "event_date" if partitioned else None
    store.write(dated(spark, [("a", 1, "2024-01-01"), ("b", 1, "2024-01-01")]), "silver", "t", by)
    with monkeypatch.context() as patched:
        stop_before_copying(patched, store, dated(spark, [("a", 2, "2024-01-01")]), partitioned)
    store.write(dated(spark, [("a", 3, "2024-01-01"), ("b", 3, "2024-01-01")]), "silver", "t", by)
    assert {(r.k, r.v) for r in store.read("silver", "t").collect()} == {("a", 3), ("b", 3)}


def test_a_moved_key_is_found_by_its_index(spark):
    store = TableStore(spark, new_run_dir(spark, "index"))
    store.write(dated(spark, [(f"k{i}", 1, f"2024-01-{i % 9 + 1:02}") for i in range(90)]), "silver", "t", "event_date")
    untouched = lambda: {p: t for p, t in files(store.path("silver", "t")).items() if "2024-01-05" in str(p)}
    before = untouched()
    for day in ("2024-01-08", "2024-01-09"):  # the first refresh makes the index, the second uses what it left
        store.replace_rows_by_partition(dated(spark, [("k1", 2, day)]), "silver", "t", ["k"])
        assert [str(r.event_date) for r in store.read("silver", "t").where("k = 'k1'").collect()] == [day]
    locations = store.key_locations("silver", "t", ["k"])
    table = store.read("silver", "t").select(F.xxhash64("k").alias("key_hash"), "event_date")
    assert locations.exceptAll(table).count() == table.exceptAll(locations).count() == 0
    assert before and untouched() == before


def test_added_columns_stay(spark):
    store = TableStore(spark, new_run_dir(spark, "columns"))
    rows = lambda *x, extra="": spark.createDataFrame(list(x), f"k string, event_date string{extra}").withColumn("event_date", F.col("event_date").cast("date"))
    store.write(rows(("a", "2024-01-01"), ("b", "2024-01-02")), "silver", "t", "event_date")
    store.replace_rows_by_partition(rows(("b", "2024-01-02", 1), extra=", c int"), "silver", "t", ["k"])
    store.replace_rows_by_partition(rows(("z", "2024-01-02")), "silver", "t", ["k"])
    assert {(r.k, r.c) for r in store.read("silver", "t").collect()} == {("a", None), ("b", 1), ("z", None)}
