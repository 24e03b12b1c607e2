"""Event-type constants and the funnel flags derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three funnel stages, matched exactly (case and blanks count).
EVENT_TYPE_VIEW_ITEM = "view_item"
EVENT_TYPE_ADD_TO_CART = "add_to_cart"
EVENT_TYPE_PURCHASE = "purchase"
FUNNEL_EVENT_TYPES = (EVENT_TYPE_VIEW_ITEM, EVENT_TYPE_ADD_TO_CART, EVENT_TYPE_PURCHASE)


def event_flag(event_type: Column | str, value: str) -> Column:
    """1 when the event type equals ``value`` exactly, else 0 (NULL gives 0)."""
    col = F.col(event_type) if isinstance(event_type, str) else event_type
    return F.when(col == F.lit(value), F.lit(1)).otherwise(F.lit(0)).cast("int")


def short_key(text: Column | str) -> Column:
    """A binary stand-in for a text key in joins, groups and distinct counts: equal if and only if the texts are.

    A UUID takes 16 bytes instead of 36, in memory and in shuffles. Other texts get a fixed end that makes them longer.
    """
    col = F.col(text) if isinstance(text, str) else text
    uuid = col.rlike(r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z")
    return F.when(uuid, F.unhex(F.translate(col, "-", ""))).otherwise(F.concat(col, F.lit(" " * 17)).cast("binary"))


def text_of_key(key: Column | str) -> Column:
    """The text that ``short_key`` has made a key of."""
    col = F.col(key) if isinstance(key, str) else key
    uuid = F.regexp_replace(F.lower(F.hex(col)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.when(F.length(col) == 16, uuid).otherwise(F.substring(col, F.lit(1), F.length(col) - 17).cast("string"))
