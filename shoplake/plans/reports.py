"""Dashboard data: the marts in report order, headline KPIs and chart series.

Only final rows reach the caller; rankings are distributed top-k or
range-partitioned positions, never a fetch of the whole mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import ratio_or_zero
from shoplake.operators.ranking import revenue_order, top_by, with_position

TOP_N = 15


def product_report(product_performance: DataFrame) -> DataFrame:
    """Every product row with its position in revenue order (NULL revenue first)."""
    return with_position(product_performance, revenue_order("product_id"))


def campaign_report(campaign_performance: DataFrame) -> DataFrame:
    """Every campaign row with its position in revenue order (NULL revenue first)."""
    return with_position(campaign_performance, revenue_order("campaign_id"))


def top_products(product_performance: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` products with the highest revenue. Every chart ranks by revenue,
    the quantity chart included."""
    top = top_by(product_performance, revenue_order("product_id"), n)
    return top.select("position", "product_id", "total_revenue", "total_qty_sold", "view_to_purchase_rate")


def top_campaigns(campaign_performance: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` campaigns with the highest revenue."""
    top = top_by(campaign_performance, revenue_order("campaign_id"), n)
    return top.select("position", "campaign_id", "total_revenue", "view_to_purchase_rate", "avg_ticket")


def funnel_kpis(funnel_daily: DataFrame) -> DataFrame:
    """Stage totals, cumulative stages and overall rates over all days.

    Rates are ratios of totals, not means of daily rates, and 0.0 when the
    denominator is 0. Empty input gives no row.
    """
    totals = funnel_daily.agg(
        F.count(F.lit(1)).alias("_days"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("double").alias("total_views"),
        F.coalesce(F.sum("add_to_cart"), F.lit(0)).cast("double").alias("total_add"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("double").alias("total_purch"),
    ).where(F.col("_days") > 0)
    v, a, p = F.col("total_views"), F.col("total_add"), F.col("total_purch")
    return totals.select(
        v.alias("total_views"),
        a.alias("total_add"),
        p.alias("total_purch"),
        (v + a + p).alias("funnel_interactions"),
        (a + p).alias("funnel_intent"),
        p.alias("funnel_conversions"),
        ratio_or_zero(a, v).alias("view_to_cart"),
        ratio_or_zero(p, a).alias("cart_to_purchase"),
        ratio_or_zero(p, v).alias("view_to_purchase"),
    )


# The funnel chart's stages, in order, with the KPI column each one shows.
FUNNEL_STAGES = (
    (1, "interactions", "funnel_interactions"),
    (2, "intent", "funnel_intent"),
    (3, "conversions", "funnel_conversions"),
)


def cumulative_funnel(kpis: DataFrame) -> DataFrame:
    """The three cumulative stages as ordered (stage_order, stage, value) rows."""
    stages = F.array(*[
        F.struct(F.lit(order).cast("int").alias("stage_order"), F.lit(stage).alias("stage"),
                 F.col(column).cast("double").alias("value"))
        for order, stage, column in FUNNEL_STAGES
    ])
    return kpis.select(F.inline(stages))


def total_revenue(revenue_daily: DataFrame) -> DataFrame:
    """Overall revenue as one double; 0.0 when there is no row or every value is NULL."""
    return revenue_daily.agg(
        F.coalesce(F.sum("total_revenue").cast("double"), F.lit(0.0)).alias("total_revenue")
    )


def revenue_series(revenue_daily: DataFrame) -> DataFrame:
    """(day at midnight, revenue) points for the revenue chart."""
    return revenue_daily.select(
        F.col("event_date").cast("timestamp_ntz").alias("day"), "total_revenue"
    )
