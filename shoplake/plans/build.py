"""Full builds: every silver and gold table from the whole bronze table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.quality import run_checks
from shoplake.plans import gold, silver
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
from shoplake.sources.tables import TableStore

CHECKS_LAYER = "quality"
CHECK_RESULTS = "check_results"


def read_table(store: TableStore, spec: TableSpec) -> DataFrame:
    return store.read(spec.layer, spec.name, spec.columns)


def write_table(store: TableStore, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Create or replace a table from rows that do not read it, and return the stored table."""
    store.write(df.select(*spec.columns), spec.layer, spec.name, spec.partition_by)
    return read_table(store, spec)


def build_facts(store: TableStore, bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    events = write_table(store, FCT_EVENTS, silver.fct_events(bronze))
    items = write_table(store, FCT_EVENT_ITEMS, silver.fct_event_items(bronze))
    return events, items


def build_dimensions(store: TableStore, events: DataFrame, items: DataFrame) -> None:
    write_table(store, DIM_USERS, silver.dim_users(events))
    write_table(store, DIM_SESSIONS, silver.dim_sessions(events))
    write_table(store, DIM_PRODUCTS, silver.dim_products(items))
    write_table(store, DIM_CAMPAIGNS, silver.dim_campaigns(events, items))


def build_marts(store: TableStore, events: DataFrame, items: DataFrame) -> None:
    write_table(store, FUNNEL_DAILY, gold.funnel_daily(events))
    write_table(store, REVENUE_DAILY, gold.revenue_daily(items))
    write_table(store, PRODUCT_PERFORMANCE, gold.product_performance(read_table(store, DIM_PRODUCTS)))
    write_table(store, CAMPAIGN_PERFORMANCE, gold.campaign_performance(read_table(store, DIM_CAMPAIGNS)))


def stored_tables(store: TableStore, bronze: DataFrame | None = None) -> dict[str, DataFrame]:
    """The stored tables by name, for checks and reports."""
    tables = {spec.name: read_table(store, spec) for spec in ALL_TABLES}
    if bronze is not None:
        tables["bronze_events"] = bronze
    return tables


def table_row_counts(store: TableStore, specs=ALL_TABLES, extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """(table_name, rows) for the stored tables, as one job."""
    frames = dict(extra or {})
    frames.update({spec.name: read_table(store, spec) for spec in specs})
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def record_checks(store: TableStore, checks: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Run the declared checks on stored tables and keep the results as a table.

    A failing check is reported in the results and holds back nothing.
    """
    results = run_checks(checks, tables)
    store.write(results, CHECKS_LAYER, CHECK_RESULTS)
    return store.read(CHECKS_LAYER, CHECK_RESULTS)


def full_rebuild(store: TableStore, bronze: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Rebuild the ten tables from ``bronze`` (facts, dimensions, marts), then run the checks.

    Returns each table's row count after the rebuild. Later steps read the
    stored facts and dimensions, so bronze is parsed once per fact.
    """
    events, items = build_facts(store, bronze)
    build_dimensions(store, events, items)
    build_marts(store, events, items)
    if checks is not None:
        record_checks(store, checks, stored_tables(store, bronze))
    return table_row_counts(store)
