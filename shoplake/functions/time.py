"""Time expressions on wall-clock UTC values without a zone (``timestamp_ntz``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOKBACK_DAYS = 10
DATE_TIME = r"^\s*\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?\s*([Zz]|[+-]\d{2}(:?\d{2})?)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp; NULL stays NULL."""
    return F.to_date(_col(ts))


def lookback_cutoff(as_of: dt.date | str, days: int = LOOKBACK_DAYS) -> dt.datetime:
    """Midnight of ``as_of`` minus ``days``: the inclusive lower bound of a refresh.

    The bound follows the run's date, not the data, and has no upper end. It is
    resolved once per run on the driver and passed down as a literal, so that
    every table of one run uses the same cutoff and the scan can prune on it.
    """
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    if isinstance(day, dt.datetime):
        day = day.date()
    return dt.datetime.combine(day - dt.timedelta(days=days), dt.time())


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the second first, so 00.9 to 01.1 is 1.
    """
    s = F.date_trunc("second", _col(start).cast("timestamp"))
    e = F.date_trunc("second", _col(end).cast("timestamp"))
    return F.timestamp_diff("SECOND", s, e).cast("bigint")


def parse_event_ts(text: Column | str) -> Column:
    """ISO-8601 text to a zone-less timestamp; any offset is dropped, not applied.

    Text that is not a date-time gives NULL, a date or a year alone included.
    """
    return F.when(_col(text).rlike(DATE_TIME), _col(text).try_cast("timestamp_ntz"))


def iso_utc_text(ts: Column | str) -> Column:
    """ISO-8601 text with six fraction digits and ``+00:00``; the fraction is
    left out when it is zero."""
    c = _col(ts)
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(c, "SSSSSS")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(whole, F.when(frac == "000000", F.lit("")).otherwise(F.concat(F.lit("."), frac)), F.lit("+00:00"))
    )
