"""Incremental refresh: recompute a lookback window and replace rows by key.

``as_of`` is resolved once per run and the cutoff (midnight ``as_of`` minus
ten days, inclusive, no upper bound) is passed down as a literal, so every
table of one run sees the same window and scans can prune on it.

* Facts recompute bronze rows whose event time falls in the window and
  replace stored rows by event id (items: by event id and product id). A NULL
  key never matches, so such stored rows stay. Only the fact partitions the
  batch touches are rewritten.
* Dimensions recompute the keys active in the window from their whole stored
  history and replace those rows; other keys are left alone.
* Daily marts recount the window's dates; entity marts re-derive the rows of
  entities whose last activity is in the window.

Late events older than the window reach silver only through a full build.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.time import LOOKBACK_DAYS, lookback_cutoff
from shoplake.plans import gold, silver
from shoplake.plans.build import read_table, record_checks, stored_tables, table_row_counts
from shoplake.plans.tables import (
    ALL_TABLES,
    CAMPAIGN_PERFORMANCE,
    DIM_CAMPAIGNS,
    DIM_PRODUCTS,
    DIM_SESSIONS,
    DIM_USERS,
    FCT_EVENT_ITEMS,
    FCT_EVENTS,
    FUNNEL_DAILY,
    PRODUCT_PERFORMANCE,
    REVENUE_DAILY,
    TableSpec,
)
from shoplake.sources.bronze import ingest_folder, ingest_new_files, read_bronze
from shoplake.sources.tables import TableStore

LAYERS = ("silver", "gold")


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, comparable with stored event times and pushed to the scan."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def in_window(df: DataFrame, cutoff: dt.datetime, ts: str = "event_ts", partition: str | None = None) -> DataFrame:
    """Rows with ``ts`` at or after ``cutoff``; also bounds the partition column so
    partitioned facts are pruned to the window's days."""
    out = df.where(F.col(ts) >= ntz_literal(cutoff))
    if partition:
        out = out.where(F.col(partition) >= date_literal(cutoff.date()))
    return out


def refresh_fact(store: TableStore, spec: TableSpec, bronze: DataFrame, cutoff: dt.datetime,
                 model: Callable[[DataFrame], DataFrame], null_safe: bool = False) -> DataFrame:
    """Recompute the window from bronze and replace the fact's rows by its key."""
    batch = model(in_window(bronze, cutoff))
    store.replace_rows_by_partition(batch, spec.layer, spec.name, spec.replace_key, spec.columns, null_safe)
    return read_table(store, spec)


def refresh_active_keys(store: TableStore, spec: TableSpec, fact: DataFrame, cutoff: dt.datetime,
                        model: Callable[[DataFrame], DataFrame]) -> None:
    """Recompute keys active in the window from their whole history; leave the rest.

    A key is active if its last event is in the window. This is asked of the
    computed rows, one for each key: to pick the events of active keys first
    would bring all events of a heavy user to one task.
    """
    store.replace_rows(in_window(model(fact), cutoff, spec.last_ts), spec.layer, spec.name, spec.replace_key, spec.columns)


def refresh_late_history(store: TableStore, spec: TableSpec, bronze: DataFrame, cutoff: dt.datetime, loaded_since: dt.datetime,
                         model: Callable[[DataFrame], DataFrame]) -> None:
    """Recompute the keys that the raw table has news of, also where the news is older than the window.

    These are the keys with an event in the window, and those with a row loaded
    at or after ``loaded_since``, the time of the last refresh, whatever its
    event time. Their rows come from their whole history in the raw table, so
    they equal a full build; the rows of other keys stay as they are. The
    facts are not touched.
    """
    key = spec.replace_key[0]
    news = (F.col("event_ts") >= ntz_literal(cutoff)) | (F.col("inserted_at") >= ntz_literal(loaded_since))
    changed = bronze.where(F.col(key).isNotNull() & news).select(key).distinct()
    store.replace_rows(model(silver.fct_events(bronze.join(changed, key, "left_semi"))), spec.layer, spec.name, spec.replace_key, spec.columns)


def refresh_facts(store: TableStore, bronze: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    events = refresh_fact(store, FCT_EVENTS, bronze, cutoff, silver.fct_events)
    items = refresh_fact(store, FCT_EVENT_ITEMS, bronze, cutoff, silver.fct_event_items)
    return events, items


def refresh_dimensions(store: TableStore, events: DataFrame, items: DataFrame, cutoff: dt.datetime) -> None:
    refresh_active_keys(store, DIM_USERS, events, cutoff, silver.dim_users)
    refresh_active_keys(store, DIM_SESSIONS, events, cutoff, silver.dim_sessions)
    refresh_active_keys(store, DIM_PRODUCTS, items, cutoff, silver.dim_products)
    refresh_active_keys(store, DIM_CAMPAIGNS, events, cutoff, lambda ev: silver.dim_campaigns(ev, items))


def refresh_funnel_daily(store: TableStore, events: DataFrame, cutoff: dt.datetime) -> None:
    batch = gold.funnel_daily(events.where(F.col("event_date") >= date_literal(cutoff.date())))
    store.replace_rows(batch, FUNNEL_DAILY.layer, FUNNEL_DAILY.name, FUNNEL_DAILY.replace_key, FUNNEL_DAILY.columns)


def refresh_revenue_daily(store: TableStore, items: DataFrame, cutoff: dt.datetime) -> None:
    batch = gold.revenue_daily(in_window(items, cutoff, partition="event_date"))
    store.replace_rows(batch, REVENUE_DAILY.layer, REVENUE_DAILY.name, REVENUE_DAILY.replace_key, REVENUE_DAILY.columns)


def refresh_entity_mart(store: TableStore, spec: TableSpec, dimension: TableSpec, cutoff: dt.datetime,
                        model: Callable[[DataFrame], DataFrame]) -> None:
    """Re-derive mart rows of entities whose last activity is in the window.

    The dimension key is unique, so filtering the dimension equals joining it
    to its recent keys.
    """
    recent = read_table(store, dimension).where(F.col("last_event_ts") >= ntz_literal(cutoff))
    store.replace_rows(model(recent), spec.layer, spec.name, spec.replace_key, spec.columns)


def refresh_marts(store: TableStore, events: DataFrame, items: DataFrame, cutoff: dt.datetime) -> None:
    refresh_funnel_daily(store, events, cutoff)
    refresh_revenue_daily(store, items, cutoff)
    refresh_entity_mart(store, PRODUCT_PERFORMANCE, DIM_PRODUCTS, cutoff, gold.product_performance)
    refresh_entity_mart(store, CAMPAIGN_PERFORMANCE, DIM_CAMPAIGNS, cutoff, gold.campaign_performance)


def refresh(store: TableStore, bronze: DataFrame, as_of: dt.date | str, layers=LAYERS,
            lookback_days: int = LOOKBACK_DAYS) -> None:
    """Refresh silver then gold for ``as_of``; a single layer can be refreshed alone."""
    cutoff = lookback_cutoff(as_of, lookback_days)
    if "silver" in layers:
        events, items = refresh_facts(store, bronze, cutoff)
        refresh_dimensions(store, events, items, cutoff)
    if "gold" in layers:
        events, items = read_table(store, FCT_EVENTS), read_table(store, FCT_EVENT_ITEMS)
        refresh_marts(store, events, items, cutoff)


def has_coupon(bronze: DataFrame) -> Column:
    """1 when the payload has a top-level ``coupon`` key, else 0 (also for a NULL payload)."""
    keys = F.json_object_keys(F.col("payload"))
    return F.when(F.array_contains(keys, "coupon"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def fct_events_with_coupon(bronze: DataFrame) -> DataFrame:
    """The event fact with one more column, ``has_coupon``, last."""
    return silver.fct_events(bronze, extra={"has_coupon": has_coupon(bronze)})


def refresh_all(store: TableStore, landing: DataFrame | str, as_of: dt.date | str, checks: DataFrame | None = None,
                layers=LAYERS, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The scheduled run: load new landing files into bronze, refresh silver then
    gold for ``as_of``, then run the checks.

    ``landing`` is the landing folder, or its (file_path, line) rows. ``as_of`` is
    resolved once here. A rerun after a stop loads no file twice and reaches
    the same tables, because each step replaces by key. Returns each table's
    row count, bronze included.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    (ingest_folder if isinstance(landing, str) else ingest_new_files)(store, landing, loaded_at)
    bronze = read_bronze(store)
    refresh(store, bronze, as_of, layers)
    if checks is not None:
        record_checks(store, checks, stored_tables(store, bronze))
    return table_row_counts(store, ALL_TABLES, extra={"bronze_events": read_bronze(store)})


@contextmanager
def not_yet_refreshed(store: TableStore, bronze: DataFrame, day: dt.date, cutoff: dt.datetime) -> Iterator[DataFrame]:
    """The window's rows that a refresh of the event fact for ``day`` has to replace if the day before was refreshed, too.

    That refresh has left each event id with its rows from a window that began
    a day earlier. So an id differs now only if a row of it was loaded on
    ``day``, or if one has left the window while others are still in it. All
    rows of such ids are given, and those without an id, which every refresh adds.
    """
    new = F.col("inserted_at") >= ntz_literal(dt.datetime.combine(day, dt.time()))
    inside, known = F.col("event_ts") >= ntz_literal(cutoff), F.xxhash64("event_id")
    near = in_window(bronze, cutoff - dt.timedelta(days=1)).where("event_id is not null")
    moved = near.groupBy(known.alias("id_hash")).agg(F.bool_or(inside & ~new).alias("stays"), F.bool_or(new | ~inside).alias("moves"))
    with store.held(moved.where("stays and moves").select("id_hash"), "moved-events") as ids:
        rows, added = in_window(bronze, cutoff), new | F.col("event_id").isNull()
        yield rows.where(added).unionByName(rows.where(~added).join(ids, known == F.col("id_hash"), "left_semi"))


def backfill_daily(store: TableStore, bronze: DataFrame, first_day: dt.date, last_day: dt.date,
                   lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Catch up missed daily refreshes of the event fact and the daily funnel.

    One run per day, in date order. Each run sees only the bronze rows loaded
    before the end of its day, as the missed run would have, so a date keeps
    the counts of the last run that covered it. After the first day a run
    replaces only what the run before has not left as it should be. Returns the funnel afterwards.
    """
    day = first_day
    while day <= last_day:
        loaded_by_then = bronze.where(F.col("inserted_at") < ntz_literal(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())))
        cutoff = lookback_cutoff(day, lookback_days)
        if day == first_day:
            events = refresh_fact(store, FCT_EVENTS, loaded_by_then, cutoff, silver.fct_events)
        else:
            with not_yet_refreshed(store, loaded_by_then, day, cutoff) as rows:
                events = refresh_fact(store, FCT_EVENTS, rows, cutoff, silver.fct_events)
        refresh_funnel_daily(store, events, cutoff)
        day += dt.timedelta(days=1)
    return read_table(store, FUNNEL_DAILY)
