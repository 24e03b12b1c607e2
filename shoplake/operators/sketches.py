"""Approximate aggregates for large data, with their error bounds.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
sketches merge map-side, so a heavy key costs one small sketch per task.
Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``),
which also merge partially. A relative standard deviation of 1% keeps
estimates well inside a 5% bound; an accuracy of 10,000 keeps quantile ranks
within 0.01% of the row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str) -> Column:
    """Estimated number of distinct non-NULL values, as a double (0 when none)."""
    return F.approx_count_distinct(c, rsd=DISTINCT_RSD).cast("double")


def approx_quantiles(c: str, qs: list[float]) -> Column:
    """Approximate quantiles of ``c``: each is a value of the column."""
    return F.percentile_approx(F.col(c).cast("double"), qs, QUANTILE_ACCURACY)
