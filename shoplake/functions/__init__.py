"""Column expressions shared by the table definitions, reports and loaders."""

from shoplake.functions.events import (
    EVENT_TYPE_ADD_TO_CART,
    EVENT_TYPE_PURCHASE,
    EVENT_TYPE_VIEW_ITEM,
    FUNNEL_EVENT_TYPES,
    event_flag,
    short_key,
    text_of_key,
)
from shoplake.functions.json import payload_struct, payload_items, whole_units, cents
from shoplake.functions.numbers import ratio_or_null, ratio_or_zero, sum_or_zero
from shoplake.functions.time import (
    event_date,
    iso_utc_text,
    lookback_cutoff,
    parse_event_ts,
    seconds_between,
)

__all__ = [
    "EVENT_TYPE_ADD_TO_CART",
    "EVENT_TYPE_PURCHASE",
    "EVENT_TYPE_VIEW_ITEM",
    "FUNNEL_EVENT_TYPES",
    "cents",
    "event_date",
    "event_flag",
    "iso_utc_text",
    "lookback_cutoff",
    "parse_event_ts",
    "payload_items",
    "payload_struct",
    "ratio_or_null",
    "ratio_or_zero",
    "seconds_between",
    "short_key",
    "sum_or_zero",
    "text_of_key",
    "whole_units",
]
