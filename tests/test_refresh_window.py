"""What refreshes read and replace: one row for each active key, and in a backfill only what has changed since the day before."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.functions.time import lookback_cutoff
from shoplake.plans import build, gold, refresh, silver
from shoplake.plans.tables import DIM_USERS, FCT_EVENTS, FUNNEL_DAILY
from shoplake.session import new_run_dir
from shoplake.sources.tables import TableStore

# Events made up for the test: (id, event day, load day) in January 2024; some have no id, come late, or come again.
EVENTS = [(f"e{i}", 1 + i % 16, 1 + i % 16) for i in range(48)] + [
    (None, 9, 9), (None, 14, 15), ("e3", 4, 15), ("late", 6, 15), ("two", 4, 4), ("two", 12, 12), ("new", 5, 14), ("new", 15, 16), ("same", 14, 16), ("same", 14, 16)]


def raw_events(spark):
    rows = [(k, "purchase", dt.datetime(2024, 1, day, 12), "u1", "s1", None, dt.datetime(2024, 1, loaded, 13)) for k, day, loaded in EVENTS]
    return spark.createDataFrame(rows, "event_id string, event_type string, event_ts timestamp_ntz, user_id string, session_id string, payload string, inserted_at timestamp_ntz")


def test_active_keys_are_picked_after_their_events_are_summed_up(spark, monkeypatch):
    events, batches = silver.fct_events(raw_events(spark).withColumn("user_id", F.coalesce("event_id", F.lit("u")))), []
    store = TableStore(spark, new_run_dir(spark, "active"))
    monkeypatch.setattr(TableStore, "replace_rows", lambda self, batch, *x: batches.append(batch))
    cutoff = dt.datetime(2024, 1, 14)
    refresh.refresh_active_keys(store, DIM_USERS, events, cutoff, silver.dim_users)
    (batch,) = batches
    assert {r.user_id for r in batch.collect()} == {r.user_id for r in events.where(F.col("event_ts") >= F.lit(cutoff).cast("timestamp_ntz")).collect()}
    assert "Join" not in batch._jdf.queryExecution().optimizedPlan().toString()


def test_a_backfill_replaces_only_what_has_changed(spark, monkeypatch):
    bronze, days = raw_events(spark), [dt.date(2024, 1, 13) + dt.timedelta(days=i) for i in range(4)]
    until = lambda day: bronze.where(F.col("inserted_at") < refresh.ntz_literal(dt.datetime.combine(day, dt.time())))
    stores = [TableStore(spark, new_run_dir(spark, "backfill")) for _ in range(2)]
    for store in stores:
        build.write_table(store, FUNNEL_DAILY, gold.funnel_daily(build.write_table(store, FCT_EVENTS, silver.fct_events(until(days[0])))))
    for day in days:  # each day's whole window
        events = refresh.refresh_fact(stores[0], FCT_EVENTS, until(day + dt.timedelta(days=1)), lookback_cutoff(day), silver.fct_events)
        refresh.refresh_funnel_daily(stores[0], events, lookback_cutoff(day))
    sizes, replace = [], TableStore.replace_rows_by_partition
    monkeypatch.setattr(TableStore, "replace_rows_by_partition", lambda self, batch, *x: (sizes.append(batch.count()), replace(self, batch, *x)))
    refresh.backfill_daily(stores[1], bronze, days[0], days[-1])
    for spec in (FCT_EVENTS, FUNNEL_DAILY):
        expected, found = (sorted(map(repr, build.read_table(store, spec).collect())) for store in stores)
        assert found == expected
    assert len(sizes) == 4 and max(sizes[1:]) < sizes[0] / 2
