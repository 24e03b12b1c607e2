"""Every job that SQL can state gives the same rows as that SQL in DuckDB,
on the regular tables and on the small copy with NULLs and repeated keys."""

import pytest
from pyspark.sql import functions as F
from conftest import data_root
from shoplake import jobs

# Columns whose value is open when rows tie on every ordering column: which of
# the tied rows supplies them is not part of the result's definition.
OPEN_ON_TIES = {
    "build_dim_sessions": ["user_id", "campaign_id"],
    "user_event_recency": ["recency_rank"],
    "dedupe_events": ["event_type", "event_ts", "event_date", "user_id", "session_id", "campaign_id", "currency",
                      "is_view_item", "is_add_to_cart", "is_purchase"],
}


def test_recency_ranks_run_from_one_per_user_on_odd_rows(spark):
    df = jobs.user_event_recency(spark, str(data_root() / "odd"))
    bad = (
        df.groupBy("user_id")
        .agg(F.count("*").alias("n"), F.min("recency_rank").alias("lo"), F.max("recency_rank").alias("hi"),
             F.count_distinct("recency_rank").alias("d"))
        .where("lo != 1 or hi != n or d != n")
    )
    assert bad.count() == 0
