"""Analyses over the facts and dimensions beyond the four marts.

Each function takes the DataFrames it needs and returns one result. Groupings
use Spark's partial (map-side) aggregation, so a heavy user, product or
campaign is reduced inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import (
    EVENT_TYPE_ADD_TO_CART,
    EVENT_TYPE_PURCHASE,
    EVENT_TYPE_VIEW_ITEM,
    FUNNEL_EVENT_TYPES,
    ratio_or_null,
)
from shoplake.functions.time import LOOKBACK_DAYS
from shoplake.operators.ranking import newest_first_rank
from shoplake.operators.sketches import approx_distinct, approx_quantiles
from shoplake.plans.gold import FUNNEL_DAILY_COLUMNS, REVENUE_DAILY_COLUMNS, funnel_counts, revenue_totals


def funnel_hourly(events: DataFrame) -> DataFrame:
    """Stage counts and rates per clock hour of event time; NULL time is one group."""
    hourly = events.withColumn("hour_start", F.date_trunc("hour", F.col("event_ts")).cast("timestamp_ntz"))
    cols = ["hour_start"] + FUNNEL_DAILY_COLUMNS[1:]
    return funnel_counts(hourly, "hour_start").select(*cols)


def funnel_daily_by_campaign(events: DataFrame) -> DataFrame:
    """Daily funnel split by campaign id as written; NULL date and NULL campaign are groups."""
    cols = ["event_date", "campaign_id"] + FUNNEL_DAILY_COLUMNS[1:]
    return funnel_counts(events, "event_date", "campaign_id").select(*cols)


def revenue_daily_by_campaign(items: DataFrame) -> DataFrame:
    """Daily revenue split by campaign, over items of every event type."""
    return revenue_totals(items, "event_date", "campaign_id").select(
        "event_date", "campaign_id", "total_revenue", "total_qty", "avg_price"
    )


def revenue_daily_by_currency(items: DataFrame) -> DataFrame:
    """Daily item rows, revenue and quantity per currency code exactly as written."""
    return items.groupBy("event_date", "currency").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("gross_revenue").alias("total_revenue"),
        F.sum("qty").alias("total_qty"),
    )


def purchase_revenue_daily(items: DataFrame) -> DataFrame:
    """Daily revenue counting only items of purchase events."""
    purchases = items.where(F.col("event_type") == EVENT_TYPE_PURCHASE)
    return revenue_totals(purchases, "event_date").select(*REVENUE_DAILY_COLUMNS)


def event_type_mix_daily(events: DataFrame) -> DataFrame:
    """Rows per day and raw event type, flagging the types the funnel counts."""
    return events.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("events")).select(
        "event_date",
        "event_type",
        "events",
        F.when(F.col("event_type").isin(*FUNNEL_EVENT_TYPES), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("flagged"),
    )


def campaign_product_revenue(items: DataFrame) -> DataFrame:
    """Item rows, quantity and revenue per (campaign, product), all event types."""
    return (
        items.where(F.col("campaign_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("campaign_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.sum("qty").alias("total_qty"),
            F.sum("gross_revenue").alias("total_revenue"),
        )
    )


def product_daily_sales(items: DataFrame) -> DataFrame:
    """Per day and product: item rows, quantity, revenue, distinct view and purchase events."""
    return (
        items.where(F.col("product_id").isNotNull())
        .groupBy("event_date", "product_id")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.sum("qty").alias("total_qty"),
            F.sum("gross_revenue").alias("total_revenue"),
            F.count_distinct(F.when(F.col("event_type") == EVENT_TYPE_VIEW_ITEM, F.col("event_id"))).alias("views"),
            F.count_distinct(F.when(F.col("event_type") == EVENT_TYPE_PURCHASE, F.col("event_id"))).alias("purchases"),
        )
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Exact distinct non-NULL users and rows per event date."""
    return events.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
    )


def session_funnel_daily(dim_sessions: DataFrame) -> DataFrame:
    """Sessions per start day, and how many reached a view, a cart add and a purchase."""
    return (
        dim_sessions.groupBy(F.to_date("session_start_ts").alias("start_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("views_count") > 0).alias("with_view"),
            F.count_if(F.col("add_to_cart_count") > 0).alias("with_cart"),
            F.count_if(F.col("purchase_count") > 0).alias("with_purchase"),
        )
        .withColumn("conversion_rate", ratio_or_null("with_purchase", "sessions"))
    )


def new_users_daily(dim_users: DataFrame) -> DataFrame:
    """Users per day of their first event; unknown first times form one group."""
    return dim_users.groupBy(F.to_date("first_event_ts").alias("first_date")).agg(
        F.count(F.lit(1)).alias("new_users")
    )


def user_revenue(events: DataFrame, items: DataFrame) -> DataFrame:
    """Per user: distinct purchase events, and the revenue of items of purchase events.

    Both sides are reduced to one row per user before they are joined.
    """
    purchases = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct(F.when(F.col("is_purchase") == 1, F.col("event_id"))).alias("purchase_events"))
    )
    revenue = (
        items.where(F.col("user_id").isNotNull() & (F.col("event_type") == EVENT_TYPE_PURCHASE))
        .groupBy("user_id")
        .agg(F.sum("gross_revenue").alias("_revenue"))
    )
    return purchases.join(revenue, "user_id", "left").select(
        "user_id",
        "purchase_events",
        F.coalesce(F.col("_revenue"), F.lit(0).cast("decimal(38,0)")).alias("purchase_revenue"),
    )


def last_touch_revenue_by_campaign(dim_users: DataFrame, user_revenue_rows: DataFrame) -> DataFrame:
    """Purchase revenue credited to each user's last-touch campaign; NULL is a group."""
    return (
        dim_users.select("user_id", "last_campaign_id")
        .join(user_revenue_rows.select("user_id", "purchase_revenue"), "user_id")
        .groupBy("last_campaign_id")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("purchase_revenue").alias("purchase_revenue"))
    )


def user_event_recency(events: DataFrame) -> DataFrame:
    """Every user's rows numbered newest first -- the ranking behind the last-touch campaign."""
    ranked = newest_first_rank(
        events.where(F.col("user_id").isNotNull()).select("user_id", "event_id", "event_ts", "campaign_id"),
        "user_id",
    )
    return ranked.select("user_id", "recency_rank", "event_id", "event_ts", "campaign_id")


def latest_copy_per_event(events: DataFrame) -> DataFrame:
    """Raw or typed events with one row per non-NULL event id: its last-loaded copy.

    Rows with a NULL event id are all kept. The choice is a ``max_by`` on
    ``inserted_at`` inside a grouping, so map-side partial aggregation folds a
    heavily repeated id down to one row per task before the shuffle.
    """
    cols = events.columns
    latest = (
        events.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.max_by(F.struct(*[c for c in cols if c != "event_id"]), F.col("inserted_at")).alias("_row"))
        .select("event_id", "_row.*")
        .select(*cols)
    )
    return latest.unionByName(events.where(F.col("event_id").isNull()))


def duplicate_event_loads(bronze: DataFrame) -> DataFrame:
    """Event ids held by two or more bronze rows, with copies, distinct rows and load times.

    Whole rows are grouped first (NULLs equal), then ids: both steps are
    partial aggregations, so a heavily copied id never sits whole in one task.
    Payloads are compared by their SHA-256 digest, so their text isn't shuffled.
    """
    cols = [F.unhex(F.sha2("payload", 256)).alias("payload") if c == "payload" else F.col(c) for c in bronze.columns]
    per_row = (
        bronze.where(F.col("event_id").isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_row.groupBy("event_id")
        .agg(
            F.sum("_n").cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("inserted_at").alias("first_inserted_at"),
            F.max("inserted_at").alias("last_inserted_at"),
        )
        .where(F.col("copies") >= 2)
    )


def late_arrivals(bronze: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Bronze rows loaded after the lookback of their load day had already passed them.

    A refresh on the load day keeps event times from midnight of that day
    minus ``lookback_days``; older events reach silver only by a full build.
    """
    load_day = F.to_date("inserted_at")
    cutoff = F.date_sub(load_day, lookback_days).cast("timestamp_ntz")
    return bronze.where(F.col("event_ts").isNotNull() & (F.col("event_ts") < cutoff)).select(
        "event_id",
        "event_ts",
        "inserted_at",
        F.datediff(load_day, F.to_date("event_ts")).cast("bigint").alias("days_late"),
    )


def _micros(ts: str):
    return F.unix_micros(F.col(ts).cast("timestamp"))


def load_latency_daily(bronze: DataFrame) -> DataFrame:
    """Per load day: rows, late rows (over 24 hours), rows from the future, rows
    without event time, and the longest delay in whole seconds."""
    delay_us = _micros("inserted_at") - _micros("event_ts")
    day_us = 24 * 3600 * 1_000_000
    return bronze.groupBy(F.to_date("inserted_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > day_us).alias("late_rows"),
        F.count_if(delay_us < 0).alias("future_rows"),
        F.count_if(F.col("event_ts").isNull()).alias("null_ts_rows"),
        F.max((delay_us / F.lit(1_000_000)).cast("bigint")).alias("max_delay_seconds"),
    )


def approx_unique_users_by_campaign(events: DataFrame) -> DataFrame:
    """Estimated distinct users per campaign id as written."""
    return events.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        approx_distinct("user_id").alias("approx_unique_users")
    )


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    """Estimated distinct active users per event date."""
    return events.groupBy("event_date").agg(approx_distinct("user_id").alias("approx_active_users"))


def approx_price_quantiles(items: DataFrame) -> DataFrame:
    """Exact item count and approximate median and 90th-percentile price per day."""
    return (
        items.where(F.col("price").isNotNull())
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("item_rows"), approx_quantiles("price", [0.5, 0.9]).alias("_q"))
        .select("event_date", "item_rows", F.col("_q")[0].alias("median_price"), F.col("_q")[1].alias("p90_price"))
    )


def top_viewed_products(items: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` products with the most view item rows, with their view counts.

    Counting is a grouped count with map-side combining, so each task sends
    one partial count per product it saw; the top ``n`` is then a distributed
    top-k. The counts are exact, which meets any stated error bound.
    """
    views = (
        items.where(F.col("product_id").isNotNull() & (F.col("event_type") == EVENT_TYPE_VIEW_ITEM))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).cast("double").alias("approx_views"))
    )
    return views.orderBy(F.col("approx_views").desc(), F.col("product_id").asc()).limit(n)


def campaign_daily_reach(events: DataFrame) -> DataFrame:
    """Exact distinct users per event date and campaign."""
    return (
        events.where(F.col("campaign_id").isNotNull())
        .groupBy("event_date", "campaign_id")
        .agg(F.count_distinct("user_id").alias("unique_users"))
    )


def abandoned_carts(items: DataFrame) -> DataFrame:
    """Products a user put in the cart and did not buy at or after the latest time they did."""
    known = items.where("user_id is not null and product_id is not null and event_ts is not null")
    added, bought = F.col("event_type") == EVENT_TYPE_ADD_TO_CART, F.col("event_type") == EVENT_TYPE_PURCHASE
    return (
        known.where(added | bought)
        .groupBy("user_id", "product_id")
        .agg(
            F.max(F.when(added, F.col("event_ts"))).alias("last_added_ts"),
            F.max(F.when(bought, F.col("event_ts"))).alias("_bought_ts"),
            F.count_distinct(F.when(added, F.col("event_id"))).alias("add_events"),
        )
        .where("last_added_ts is not null and (_bought_ts is null or _bought_ts < last_added_ts)")
        .drop("_bought_ts")
    )


def weekly_user_retention(events: DataFrame) -> DataFrame:
    """Users active again in each later week, by the Monday of the week they were first seen.

    A user's weeks are one small set, however many events the user has.
    """
    week = F.to_date(F.date_trunc("week", F.col("event_ts")))
    users = events.where("user_id is not null and event_ts is not null").groupBy("user_id").agg(
        F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks")
    )
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = users.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", later.alias("weeks_later")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select(
        "cohort_week", "weeks_later", cohort.alias("cohort_users"), "active_users", (F.col("active_users") / cohort).alias("retention_rate")
    )


def daily_overview_report(funnel_daily: DataFrame, revenue_daily: DataFrame) -> DataFrame:
    """Both daily marts side by side, numbered in date order with the unknown date last."""
    revenue = revenue_daily.withColumnRenamed("event_date", "_date")
    both = funnel_daily.join(revenue, funnel_daily["event_date"].eqNullSafe(revenue["_date"]), "full_outer")
    days = both.withColumn("event_date", F.coalesce("event_date", "_date")).drop("_date")
    # One row per calendar day.
    position = F.row_number().over(Window.orderBy(F.col("event_date").asc_nulls_last())).cast("bigint")
    return days.select(position.alias("position"), "*")
