"""Silver layer: typed event and item facts, and per-entity dimensions.

Every function takes DataFrames and returns a DataFrame; callers decide what
to read and where to store the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import (
    EVENT_TYPE_ADD_TO_CART,
    EVENT_TYPE_PURCHASE,
    EVENT_TYPE_VIEW_ITEM,
    event_date,
    event_flag,
    payload_struct,
    seconds_between,
    short_key,
    whole_units,
)

FCT_EVENTS_COLUMNS = [
    "event_id", "event_type", "event_ts", "event_date", "user_id", "session_id",
    "campaign_id", "currency", "inserted_at", "is_view_item", "is_add_to_cart", "is_purchase",
]
FCT_EVENT_ITEMS_COLUMNS = [
    "event_id", "event_type", "event_ts", "event_date", "user_id", "session_id",
    "campaign_id", "currency", "product_id", "qty", "price", "gross_revenue", "inserted_at",
]
DIM_USERS_COLUMNS = [
    "user_id", "first_event_ts", "last_event_ts", "total_events", "total_purchases",
    "last_purchase_ts", "last_campaign_id",
]
DIM_SESSIONS_COLUMNS = [
    "session_id", "session_start_ts", "session_end_ts", "session_duration_seconds", "events_count",
    "views_count", "add_to_cart_count", "purchase_count", "has_purchase", "user_id", "campaign_id",
]
DIM_PRODUCTS_COLUMNS = [
    "product_id", "first_event_ts", "last_event_ts", "total_qty_sold", "total_revenue",
    "total_views", "total_purchases",
]
DIM_CAMPAIGNS_COLUMNS = [
    "campaign_id", "first_event_ts", "last_event_ts", "total_events", "total_views",
    "total_add_to_cart", "total_purchases", "unique_users", "total_revenue",
]


def _envelope(bronze: DataFrame, payload_fields) -> list:
    """The columns both facts share, in fact order up to ``currency``."""
    return [
        F.col("event_id"),
        F.col("event_type"),
        F.col("event_ts"),
        event_date("event_ts").alias("event_date"),
        F.col("user_id"),
        F.col("session_id"),
        payload_fields.getField("campaign_id").alias("campaign_id"),
        payload_fields.getField("currency").alias("currency"),
    ]


def fct_events(bronze: DataFrame, extra: dict | None = None) -> DataFrame:
    """One typed, flagged row per bronze row; nothing is cleaned or deduplicated.

    ``campaign_id`` and ``currency`` are read from the payload as written.
    The three flags match the event type exactly, so ``Purchase`` is not a
    purchase; at most one flag is set.
    """
    p = payload_struct("payload", with_items=False)
    return (
        bronze.select("*", p.alias("_p"))
        .select(
            *_envelope(bronze, F.col("_p")),
            F.col("inserted_at"),
            event_flag("event_type", EVENT_TYPE_VIEW_ITEM).alias("is_view_item"),
            event_flag("event_type", EVENT_TYPE_ADD_TO_CART).alias("is_add_to_cart"),
            event_flag("event_type", EVENT_TYPE_PURCHASE).alias("is_purchase"),
            *[expr.alias(name) for name, expr in (extra or {}).items()],
        )
    )


def fct_event_items(bronze: DataFrame, price_scale: int = 0) -> DataFrame:
    """One row per element of the payload's ``items``, for every event type.

    Quantities and prices are exact numbers rounded to whole units (halves
    away from zero) before they are multiplied, so 3 x 19.99 is 60. With
    ``price_scale=2`` prices keep their cents instead. A NULL payload, or a
    missing, empty or non-array ``items``, gives no row. The flatten is a
    ``Generate`` inside the scan's stage: no shuffle.
    """
    price_type = "decimal(38,0)" if price_scale == 0 else f"decimal(38,{price_scale})"
    parsed = bronze.select("*", payload_struct("payload", with_items=True).alias("_p"))
    exploded = parsed.select(
        *_envelope(parsed, F.col("_p")),
        F.col("inserted_at"),
        F.explode(F.col("_p.items")).alias("_item"),
    )
    qty = whole_units(F.col("_item.qty"))
    price = F.col("_item.price").cast(price_type)
    return exploded.select(
        "event_id", "event_type", "event_ts", "event_date", "user_id", "session_id",
        "campaign_id", "currency",
        F.col("_item.product_id").alias("product_id"),
        qty.alias("qty"),
        price.alias("price"),
        (qty * price).cast(price_type).alias("gross_revenue"),
        "inserted_at",
    )


def dim_users(events: DataFrame) -> DataFrame:
    """Lifetime activity and last-touch campaign per non-NULL user.

    The last campaign is the campaign of the user's latest row -- NULL event
    time counts as latest, ties go to the greater event id -- even when that
    campaign is NULL. It is one ``max_by`` in the same aggregate as the other
    columns, so no ranking window or join back is needed, and map-side partial
    aggregation absorbs a heavy user.
    """
    latest = F.struct(
        F.col("event_ts").isNull().alias("ts_missing"),
        F.col("event_ts").alias("ts"),
        F.col("event_id").alias("id"),
    )
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            F.count(F.lit(1)).alias("total_events"),
            F.sum("is_purchase").cast("bigint").alias("total_purchases"),
            F.max(F.when(F.col("is_purchase") == 1, F.col("event_ts"))).alias("last_purchase_ts"),
            F.max_by("campaign_id", latest).alias("last_campaign_id"),
        )
        .select(*DIM_USERS_COLUMNS)
    )


def dim_sessions(events: DataFrame) -> DataFrame:
    """Span, duration, stage counts and conversion per non-NULL session id.

    Sessions come from the event's own ``session_id`` and can mix users; the
    session's user and campaign are taken together from its first row by
    ``(event_ts, event_id)``, which makes the choice repeatable.
    """
    first_row = F.min_by(
        F.struct("user_id", "campaign_id"),
        F.struct(F.col("event_ts").alias("ts"), F.col("event_id").alias("id")),
    )
    agg = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("event_ts").alias("session_start_ts"),
            F.max("event_ts").alias("session_end_ts"),
            F.count(F.lit(1)).alias("events_count"),
            F.sum("is_view_item").cast("bigint").alias("views_count"),
            F.sum("is_add_to_cart").cast("bigint").alias("add_to_cart_count"),
            F.sum("is_purchase").cast("bigint").alias("purchase_count"),
            first_row.alias("_first"),
        )
    )
    return agg.select(
        "session_id",
        "session_start_ts",
        "session_end_ts",
        seconds_between("session_start_ts", "session_end_ts").alias("session_duration_seconds"),
        "events_count",
        "views_count",
        "add_to_cart_count",
        "purchase_count",
        F.when(F.col("purchase_count") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("has_purchase"),
        F.col("_first.user_id").alias("user_id"),
        F.col("_first.campaign_id").alias("campaign_id"),
    )


def dim_products(items: DataFrame) -> DataFrame:
    """Quantity, revenue and distinct view and purchase events per product.

    Quantity and revenue cover items of every event type. Views and purchases
    count distinct event ids, so a product listed twice in one event, or an
    event loaded twice, counts once there.
    """
    return (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            F.sum("qty").alias("total_qty_sold"),
            F.sum("gross_revenue").alias("total_revenue"),
            F.count_distinct(F.when(F.col("event_type") == EVENT_TYPE_VIEW_ITEM, short_key("event_id"))).alias("total_views"),
            F.count_distinct(F.when(F.col("event_type") == EVENT_TYPE_PURCHASE, short_key("event_id"))).alias("total_purchases"),
        )
        .select(*DIM_PRODUCTS_COLUMNS)
    )


def item_totals_by_event(items: DataFrame) -> DataFrame:
    """Per non-NULL event id, as its short key: the number of attributed item rows and their revenue.

    Only items with a campaign are counted. Pre-aggregating items to one row
    per event id lets campaign counts be taken "after the item join" without
    materialising the join's pairs, so a heavily repeated event id cannot
    blow up the join.
    """
    return (
        items.where(F.col("event_id").isNotNull() & F.col("campaign_id").isNotNull())
        .groupBy(short_key("event_id").alias("event_key"))
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.sum("gross_revenue").alias("item_revenue"),
        )
    )


def _campaign_events_with_items(events: DataFrame, items: DataFrame) -> DataFrame:
    """Attributed event rows, each with its event's item count and revenue."""
    attributed = events.where(F.col("campaign_id").isNotNull()).select(
        "campaign_id", short_key("event_id").alias("event_key"), "event_ts", "user_id", "is_view_item", "is_add_to_cart", "is_purchase"
    )
    totals = item_totals_by_event(items)
    # Rows without an event id can match nothing; keeping them out of the join
    # keeps a flood of NULL ids from landing in one shuffle partition.
    with_id = attributed.where(F.col("event_key").isNotNull()).join(totals, "event_key", "left")
    without_id = attributed.where(F.col("event_key").isNull()).select(
        "*", F.lit(None).cast("bigint").alias("item_rows"), F.lit(None).cast("decimal(38,0)").alias("item_revenue")
    )
    return with_id.unionByName(without_id)


def dim_campaigns(events: DataFrame, items: DataFrame) -> DataFrame:
    """Activity, reach and revenue per campaign, counted after pairing events with items.

    Each attributed event row is paired with every attributed item row of the
    same event id; an event without items stays once. Counts and flags are
    summed over those pairs, so a two-item purchase counts twice. The pair
    count per event row is its event's item count (or 1), so the pairs are
    counted, never built. Span and reach don't depend on the items, so times
    and users stay out of the join.
    """
    rows = _campaign_events_with_items(events, items)
    pairs = F.coalesce(F.col("item_rows"), F.lit(1))
    reach = events.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_distinct("user_id").alias("unique_users"),
    )
    return (
        rows.groupBy("campaign_id")
        .agg(
            F.sum(pairs).cast("bigint").alias("total_events"),
            F.sum(F.col("is_view_item") * pairs).cast("bigint").alias("total_views"),
            F.sum(F.col("is_add_to_cart") * pairs).cast("bigint").alias("total_add_to_cart"),
            F.sum(F.col("is_purchase") * pairs).cast("bigint").alias("total_purchases"),
            F.sum("item_revenue").alias("total_revenue"),
        )
        .join(reach, "campaign_id")
        .select(*DIM_CAMPAIGNS_COLUMNS)
    )


def dim_campaigns_events_once(events: DataFrame, items: DataFrame) -> DataFrame:
    """Per campaign, as :func:`dim_campaigns` but each event row counts once.

    Each event row adds its event's item revenue once; a repeated event row
    adds it again.
    """
    rows = _campaign_events_with_items(events, items)
    return (
        rows.groupBy("campaign_id")
        .agg(
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            F.count(F.lit(1)).alias("total_events"),
            F.sum("is_view_item").cast("bigint").alias("total_views"),
            F.sum("is_add_to_cart").cast("bigint").alias("total_add_to_cart"),
            F.sum("is_purchase").cast("bigint").alias("total_purchases"),
            F.count_distinct("user_id").alias("unique_users"),
            F.sum("item_revenue").alias("total_revenue"),
        )
        .select(*DIM_CAMPAIGNS_COLUMNS)
    )
