"""Erasing users: from the raw table and from every table that their events were part of."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.plans import gold, silver
from shoplake.plans.build import read_table, table_row_counts, write_table
from shoplake.plans.tables import (
    ALL_TABLES, CAMPAIGN_PERFORMANCE, DIM_CAMPAIGNS, DIM_PRODUCTS, DIM_SESSIONS, DIM_USERS, FCT_EVENT_ITEMS, FCT_EVENTS,
    FUNNEL_DAILY, PRODUCT_PERFORMANCE, REVENUE_DAILY, TableSpec,
)
from shoplake.sources.bronze import BRONZE_LAYER, BRONZE_TABLE, read_bronze
from shoplake.sources.tables import FEW_ROWS, TableStore, anti_by_keys, in_partitions


def _correct(store: TableStore, spec: TableSpec, touched: DataFrame, rebuilt: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the rows of the touched keys by what ``rebuilt`` gives for them, which may be fewer rows or none."""
    key = spec.replace_key[0]
    with store.held(touched.select(key).distinct(), f"erased-{spec.name}") as keys:
        kept = anti_by_keys(read_table(store, spec), keys, [key], null_safe=True)
        store.replace_table(kept.unionByName(rebuilt(keys)), spec.layer, spec.name)


def _remove_rows(store: TableStore, layer: str, name: str, partition: str, users: DataFrame) -> None:
    """Rewrite the partitions that hold rows of the users, without these rows."""
    table = store.read(layer, name)
    touched = [r[0] for r in table.join(users, "user_id", "left_semi").select(partition).distinct().collect()]  # calendar days
    kept = table.where(in_partitions(partition, touched))
    if few := users.count() <= FEW_ROWS // 20:  # the rows that stay are then written from where they are
        users = F.broadcast(users)
    store.replace_partitions(kept.join(users, "user_id", "left_anti"), layer, name, touched, arranged=few)


def erase_users(store: TableStore, users: DataFrame) -> DataFrame:
    """Remove all rows of ``users`` (user_id, exact text) and correct every total they were part of.

    Afterwards the ten tables are what a full build gives for the rows that are left, and no stored or staged file of
    the store holds a row of the users. Only the days, sessions, products and campaigns that they touched are computed
    anew. These are found through the facts, which are rewritten after all that depends on them, and the raw table
    comes last: so a run after a stop finds again what is left to do, and erasing the same users twice changes nothing.
    Results that streams keep, and their state, are not covered; start those streams anew.

    Returns each table's number of rows before and after: table_name, rows_before, rows_after.
    """
    counts = lambda: table_row_counts(store, ALL_TABLES, extra={"bronze_events": read_bronze(store)})
    store.settle_all()
    with store.held(counts(), "rows-before") as before, store.held(users.select("user_id").where("user_id is not null").distinct(), "erased-users") as gone:
        events, items = read_table(store, FCT_EVENTS), read_table(store, FCT_EVENT_ITEMS)
        their_events, their_items = (x.join(gone, "user_id", "left_semi") for x in (events, items))
        events, items = (x.join(gone, "user_id", "left_anti") for x in (events, items))
        of = lambda rows, keys, key: rows.join(keys.withColumnRenamed(key, "_key"), F.col(key).eqNullSafe(F.col("_key")), "left_semi")

        _correct(store, DIM_USERS, their_events, lambda keys: read_table(store, DIM_USERS).limit(0))
        _correct(store, DIM_SESSIONS, their_events, lambda keys: silver.dim_sessions(of(events, keys, "session_id")))
        _correct(store, DIM_PRODUCTS, their_items, lambda keys: silver.dim_products(of(items, keys, "product_id")))
        # Copies of an event under another user are counted with all items of its id.
        copies = events.join(their_items.select("event_id").distinct(), "event_id", "left_semi")
        campaigns = their_events.select("campaign_id").union(copies.select("campaign_id"))
        _correct(store, DIM_CAMPAIGNS, campaigns, lambda keys: silver.dim_campaigns(of(events, keys, "campaign_id"), items))
        _correct(store, FUNNEL_DAILY, their_events, lambda keys: gold.funnel_daily(of(events, keys, "event_date")))
        _correct(store, REVENUE_DAILY, their_items, lambda keys: gold.revenue_daily(of(items, keys, "event_date")))
        write_table(store, PRODUCT_PERFORMANCE, gold.product_performance(read_table(store, DIM_PRODUCTS)))
        write_table(store, CAMPAIGN_PERFORMANCE, gold.campaign_performance(read_table(store, DIM_CAMPAIGNS)))

        for spec in (FCT_EVENT_ITEMS, FCT_EVENTS):
            _remove_rows(store, spec.layer, spec.name, spec.partition_by, gone)
        _remove_rows(store, BRONZE_LAYER, BRONZE_TABLE, "load_date", gone)
        both = before.withColumnRenamed("rows", "rows_before").join(counts().withColumnRenamed("rows", "rows_after"), "table_name")
        store.write(both, "meta", "last_erasure")
    return store.read("meta", "last_erasure")
