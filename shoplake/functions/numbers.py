"""Guarded ratios and totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_or_null(num: Column | str, den: Column | str) -> Column:
    """Float division when the denominator is positive, else NULL.

    Rates are ratios of counts and may exceed 1. A negative denominator is
    not divided by, unlike ``try_divide``.
    """
    n, d = _col(num), _col(den)
    return F.when(d > 0, n.cast("double") / d.cast("double"))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """Like :func:`ratio_or_null`, but 0.0 when the denominator is not positive."""
    return F.coalesce(ratio_or_null(num, den), F.lit(0.0))


def sum_or_zero(c: Column | str) -> Column:
    """A sum that skips NULLs and gives 0 when every value is NULL."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))
