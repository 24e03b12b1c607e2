"""Reading the event payload, a JSON object stored as text.

The payload is parsed once per row with ``from_json`` and a schema that names
only the keys the tables use; other keys (long user agents, coupons) are
skipped by the parser without being materialised. Numbers are read as their
exact JSON text and then cast, so no price passes through a binary float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys read from the payload. Item fields are read as text: a JSON number keeps
# its written digits, and a string keeps its value.
ITEM_SCHEMA = "struct<product_id:string,price:string,qty:string>"
PAYLOAD_SCHEMA = f"campaign_id string, currency string, items array<{ITEM_SCHEMA}>"
PAYLOAD_HEADER_SCHEMA = "campaign_id string, currency string"

WHOLE_UNITS = "decimal(38,0)"
CENTS = "decimal(38,2)"


def payload_struct(payload: Column | str, with_items: bool = True) -> Column:
    """The payload's ``campaign_id``, ``currency`` and, optionally, ``items``.

    A missing key, a JSON null or a NULL payload gives NULL fields; an
    ``items`` value that is not an array gives NULL items while the other
    keys are still read.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(col, PAYLOAD_SCHEMA if with_items else PAYLOAD_HEADER_SCHEMA)


def payload_items(payload_fields: Column) -> Column:
    """The ``items`` array of a parsed payload."""
    return payload_fields.getField("items")


def whole_units(text: Column) -> Column:
    """An exact number rounded to whole units, halves away from zero."""
    return text.cast(WHOLE_UNITS)


def cents(text: Column) -> Column:
    """An exact number rounded to two decimals, halves away from zero."""
    return text.cast(CENTS)
