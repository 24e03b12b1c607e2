"""Runnable jobs: each takes a session and the folder holding the input tables.

Input tables are Parquet files named ``<table>.parquet`` in ``data_dir``
(``bronze_events``, ``landing_lines``, ``load_history``, ``quality_checks``).
Jobs that store tables write below a fresh folder under the session's shared
folder (``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import quality
from shoplake.plans import analytics, build, gold, reports, silver
from shoplake.plans.tables import (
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
)
from shoplake.session import new_run_dir, prepare_session
from shoplake.sources import landing
from shoplake.sources.bronze import append_load, new_load
from shoplake.sources.tables import TableStore


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_input(spark, data_dir, "bronze_events")


def new_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


def _events(spark, data_dir):
    return silver.fct_events(bronze_events(spark, data_dir))


def _items(spark, data_dir):
    return silver.fct_event_items(bronze_events(spark, data_dir))


# -- full builds that store one table -------------------------------------------

def build_fct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the silver event fact built from all bronze rows."""
    return build.write_table(new_store(spark, "fct_events"), FCT_EVENTS, _events(spark, data_dir))


def build_fct_event_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the silver item fact built from all bronze rows."""
    return build.write_table(new_store(spark, "fct_event_items"), FCT_EVENT_ITEMS, _items(spark, data_dir))


def build_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.write_table(new_store(spark, "dim_users"), DIM_USERS, silver.dim_users(_events(spark, data_dir)))


def build_dim_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.write_table(new_store(spark, "dim_sessions"), DIM_SESSIONS, silver.dim_sessions(_events(spark, data_dir)))


def build_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.write_table(new_store(spark, "dim_products"), DIM_PRODUCTS, silver.dim_products(_items(spark, data_dir)))


def build_dim_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = silver.dim_campaigns(_events(spark, data_dir), _items(spark, data_dir))
    return build.write_table(new_store(spark, "dim_campaigns"), DIM_CAMPAIGNS, rows)


def build_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.write_table(new_store(spark, "funnel_daily"), FUNNEL_DAILY, gold.funnel_daily(_events(spark, data_dir)))


def build_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.write_table(new_store(spark, "revenue_daily"), REVENUE_DAILY, gold.revenue_daily(_items(spark, data_dir)))


def build_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = gold.product_performance(silver.dim_products(_items(spark, data_dir)))
    return build.write_table(new_store(spark, "product_performance"), PRODUCT_PERFORMANCE, rows)


def build_campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = gold.campaign_performance(silver.dim_campaigns(_events(spark, data_dir), _items(spark, data_dir)))
    return build.write_table(new_store(spark, "campaign_performance"), CAMPAIGN_PERFORMANCE, rows)


def full_rebuild_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all ten tables, run the declared checks, return row counts per table."""
    store = new_store(spark, "full_rebuild")
    checks = read_input(spark, data_dir, "quality_checks")
    return build.full_rebuild(store, bronze_events(spark, data_dir), checks)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the event fact with each event id once, its last-loaded copy kept."""
    rows = analytics.latest_copy_per_event(silver.fct_events(bronze_events(spark, data_dir)))
    store = new_store(spark, "fct_events_dedup")
    store.write(rows, "silver", "fct_events_dedup", "event_date")
    return store.read("silver", "fct_events_dedup", FCT_EVENTS.columns)


# -- reports -------------------------------------------------------------------

def _product_performance(spark, data_dir):
    return gold.product_performance(silver.dim_products(_items(spark, data_dir)))


def _campaign_performance(spark, data_dir):
    return gold.campaign_performance(silver.dim_campaigns(_events(spark, data_dir), _items(spark, data_dir)))


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_report(_product_performance(spark, data_dir))


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.campaign_report(_campaign_performance(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(_product_performance(spark, data_dir))


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_campaigns(_campaign_performance(spark, data_dir))


def funnel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.funnel_kpis(gold.funnel_daily(_events(spark, data_dir)))


def cumulative_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cumulative_funnel(reports.funnel_kpis(gold.funnel_daily(_events(spark, data_dir))))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_revenue(gold.revenue_daily(_items(spark, data_dir)))


def revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_series(gold.revenue_daily(_items(spark, data_dir)))


# -- analyses ------------------------------------------------------------------

def funnel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.funnel_hourly(_events(spark, data_dir))


def funnel_daily_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.funnel_daily_by_campaign(_events(spark, data_dir))


def revenue_daily_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_daily_by_campaign(_items(spark, data_dir))


def revenue_daily_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_daily_by_currency(_items(spark, data_dir))


def purchase_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.purchase_revenue_daily(_items(spark, data_dir))


def revenue_daily_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.revenue_daily(silver.fct_event_items(bronze_events(spark, data_dir), price_scale=2))


def event_type_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.event_type_mix_daily(_events(spark, data_dir))


def campaign_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.campaign_product_revenue(_items(spark, data_dir))


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_daily_sales(_items(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_active_users(_events(spark, data_dir))


def campaign_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.campaign_daily_reach(_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.abandoned_carts(_items(spark, data_dir))


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekly_user_retention(_events(spark, data_dir))


def daily_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_overview_report(gold.funnel_daily(_events(spark, data_dir)), gold.revenue_daily(_items(spark, data_dir)))


def session_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.session_funnel_daily(silver.dim_sessions(_events(spark, data_dir)))


def new_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.new_users_daily(silver.dim_users(_events(spark, data_dir)))


def user_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.user_revenue(_events(spark, data_dir), _items(spark, data_dir))


def last_touch_revenue_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    events, items = _events(spark, data_dir), _items(spark, data_dir)
    return analytics.last_touch_revenue_by_campaign(silver.dim_users(events), analytics.user_revenue(events, items))


def user_event_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.user_event_recency(_events(spark, data_dir))


def campaign_performance_events_once(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = silver.dim_campaigns_events_once(_events(spark, data_dir), _items(spark, data_dir))
    return gold.campaign_performance(dims)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_arrivals(bronze_events(spark, data_dir))


def duplicate_event_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_event_loads(bronze_events(spark, data_dir))


def load_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.load_latency_daily(bronze_events(spark, data_dir))


def approx_unique_users_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_unique_users_by_campaign(_events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_daily_active_users(_events(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_price_quantiles(_items(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_viewed_products(_items(spark, data_dir))


# -- checks --------------------------------------------------------------------

def _checked_tables(spark, data_dir):
    """Full-build every table, then hand the stored tables (and bronze) to the checks."""
    store = new_store(spark, "checked")
    bronze = bronze_events(spark, data_dir)
    build.full_rebuild(store, bronze)
    return read_input(spark, data_dir, "quality_checks"), build.stored_tables(store, bronze)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(*_checked_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(*_checked_tables(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_relationships(*_checked_tables(spark, data_dir))


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_checks(*_checked_tables(spark, data_dir))


# -- landing files -------------------------------------------------------------

def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_input(spark, data_dir, "landing_lines")


def load_bronze_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed line into a fresh bronze table and return the appended rows."""
    store = new_store(spark, "bronze_load")
    load = new_load()
    return append_load(store, landing.bronze_rows(landing_lines(spark, data_dir), load.loaded_at), load)


def bad_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.bad_lines(landing_lines(spark, data_dir))


def landing_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_status(landing_lines(spark, data_dir), read_input(spark, data_dir, "load_history"))


def write_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table back out as landing files and return the written lines."""
    root = new_run_dir(spark, "landing_out")
    return landing.write_landing_files(bronze_events(spark, data_dir), root)
