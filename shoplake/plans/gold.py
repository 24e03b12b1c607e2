"""Gold layer: daily funnel and revenue marts, and product and campaign marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import ratio_or_null

FUNNEL_DAILY_COLUMNS = [
    "event_date", "total_events", "views", "add_to_cart", "purchases",
    "view_to_cart_rate", "cart_to_purchase_rate", "view_to_purchase_rate",
]
REVENUE_DAILY_COLUMNS = ["event_date", "total_revenue", "total_qty", "avg_price"]
PRODUCT_PERFORMANCE_COLUMNS = [
    "product_id", "first_event_ts", "last_event_ts", "total_views", "total_purchases",
    "total_qty_sold", "total_revenue", "view_to_purchase_rate", "avg_ticket",
]
CAMPAIGN_PERFORMANCE_COLUMNS = [
    "campaign_id", "first_event_ts", "last_event_ts", "total_events", "total_views",
    "total_add_to_cart", "total_purchases", "unique_users", "total_revenue",
    "view_to_cart_rate", "cart_to_purchase_rate", "view_to_purchase_rate", "avg_ticket",
]


def funnel_counts(events: DataFrame, *keys) -> DataFrame:
    """Rows and stage sums per group, with the three conversion rates.

    Rates are ratios of event counts (not of users) and may exceed 1; a
    denominator that is not positive gives NULL. NULL keys form their own group.
    """
    return (
        events.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.sum("is_view_item").cast("bigint").alias("views"),
            F.sum("is_add_to_cart").cast("bigint").alias("add_to_cart"),
            F.sum("is_purchase").cast("bigint").alias("purchases"),
        )
        .withColumn("view_to_cart_rate", ratio_or_null("add_to_cart", "views"))
        .withColumn("cart_to_purchase_rate", ratio_or_null("purchases", "add_to_cart"))
        .withColumn("view_to_purchase_rate", ratio_or_null("purchases", "views"))
    )


def funnel_daily(events: DataFrame) -> DataFrame:
    """Daily stage counts and conversion rates; a day without events has no row."""
    return funnel_counts(events, "event_date").select(*FUNNEL_DAILY_COLUMNS)


def revenue_totals(items: DataFrame, *keys) -> DataFrame:
    """Revenue, quantity and quantity-weighted average price per group.

    Items of every event type count, and currencies are added together.
    """
    return (
        items.groupBy(*keys)
        .agg(F.sum("gross_revenue").alias("total_revenue"), F.sum("qty").alias("total_qty"))
        .withColumn("avg_price", ratio_or_null("total_revenue", "total_qty"))
    )


def revenue_daily(items: DataFrame) -> DataFrame:
    """Daily whole-unit revenue, units and average price; a day without items has no row."""
    return revenue_totals(items, "event_date").select(*REVENUE_DAILY_COLUMNS)


def product_performance(dim_products: DataFrame) -> DataFrame:
    """Product totals with view-to-purchase rate and average ticket.

    The average ticket divides revenue of every event type by purchases.
    """
    return dim_products.select(
        "product_id", "first_event_ts", "last_event_ts", "total_views", "total_purchases",
        "total_qty_sold", "total_revenue",
        ratio_or_null("total_purchases", "total_views").alias("view_to_purchase_rate"),
        ratio_or_null("total_revenue", "total_purchases").alias("avg_ticket"),
    )


def campaign_performance(dim_campaigns: DataFrame) -> DataFrame:
    """Campaign totals with the three funnel rates and average ticket."""
    return dim_campaigns.select(
        "campaign_id", "first_event_ts", "last_event_ts", "total_events", "total_views",
        "total_add_to_cart", "total_purchases", "unique_users", "total_revenue",
        ratio_or_null("total_add_to_cart", "total_views").alias("view_to_cart_rate"),
        ratio_or_null("total_purchases", "total_add_to_cart").alias("cart_to_purchase_rate"),
        ratio_or_null("total_purchases", "total_views").alias("view_to_purchase_rate"),
        ratio_or_null("total_revenue", "total_purchases").alias("avg_ticket"),
    )
