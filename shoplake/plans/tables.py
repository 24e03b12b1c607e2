"""The ten modelled tables: where each lives, its columns, key and partitioning."""

from __future__ import annotations

from dataclasses import dataclass

from shoplake.plans.gold import (
    CAMPAIGN_PERFORMANCE_COLUMNS,
    FUNNEL_DAILY_COLUMNS,
    PRODUCT_PERFORMANCE_COLUMNS,
    REVENUE_DAILY_COLUMNS,
)
from shoplake.plans.silver import (
    DIM_CAMPAIGNS_COLUMNS,
    DIM_PRODUCTS_COLUMNS,
    DIM_SESSIONS_COLUMNS,
    DIM_USERS_COLUMNS,
    FCT_EVENT_ITEMS_COLUMNS,
    FCT_EVENTS_COLUMNS,
)


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str
    columns: list
    replace_key: list
    partition_by: str | None = None
    last_ts: str = "last_event_ts"  # in a dimension, the time of the key's last event


FCT_EVENTS = TableSpec("fct_events", "silver", FCT_EVENTS_COLUMNS, ["event_id"], "event_date")
FCT_EVENT_ITEMS = TableSpec("fct_event_items", "silver", FCT_EVENT_ITEMS_COLUMNS, ["event_id", "product_id"], "event_date")
DIM_USERS = TableSpec("dim_users", "silver", DIM_USERS_COLUMNS, ["user_id"])
DIM_SESSIONS = TableSpec("dim_sessions", "silver", DIM_SESSIONS_COLUMNS, ["session_id"], last_ts="session_end_ts")
DIM_PRODUCTS = TableSpec("dim_products", "silver", DIM_PRODUCTS_COLUMNS, ["product_id"])
DIM_CAMPAIGNS = TableSpec("dim_campaigns", "silver", DIM_CAMPAIGNS_COLUMNS, ["campaign_id"])
FUNNEL_DAILY = TableSpec("funnel_daily", "gold", FUNNEL_DAILY_COLUMNS, ["event_date"])
REVENUE_DAILY = TableSpec("revenue_daily", "gold", REVENUE_DAILY_COLUMNS, ["event_date"])
PRODUCT_PERFORMANCE = TableSpec("product_performance", "gold", PRODUCT_PERFORMANCE_COLUMNS, ["product_id"])
CAMPAIGN_PERFORMANCE = TableSpec("campaign_performance", "gold", CAMPAIGN_PERFORMANCE_COLUMNS, ["campaign_id"])

# Dependency order: facts, then dimensions, then marts.
FACTS = (FCT_EVENTS, FCT_EVENT_ITEMS)
DIMENSIONS = (DIM_USERS, DIM_SESSIONS, DIM_PRODUCTS, DIM_CAMPAIGNS)
MARTS = (FUNNEL_DAILY, REVENUE_DAILY, PRODUCT_PERFORMANCE, CAMPAIGN_PERFORMANCE)
ALL_TABLES = FACTS + DIMENSIONS + MARTS
BY_NAME = {t.name: t for t in ALL_TABLES}

BRONZE_LAYER = "bronze"
BRONZE_TABLE = "events"
BRONZE_COLUMNS = ["event_id", "event_type", "event_ts", "user_id", "session_id", "payload", "inserted_at"]
