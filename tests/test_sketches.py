"""Approximate queries stay within their stated error of brute-force exact answers."""

import math

import duckdb
from pyspark.sql import functions as F

from compare import INPUT_TABLES
from shoplake import jobs
from shoplake.plans.expected_sql import expected_sql


def _exact(data_dir, sql):
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def test_unique_users_by_campaign_within_five_percent(spark, sf001):
    approx = {r[0]: r[1] for r in jobs.approx_unique_users_by_campaign(spark, sf001).collect()}
    exact = dict(_exact(sf001, "WITH " + expected_sql("build_fct_events")[5:].split("\nSELECT * FROM fct_events")[0]
                        + "\nSELECT campaign_id, count(DISTINCT user_id) FROM fct_events WHERE campaign_id IS NOT NULL GROUP BY 1"))
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_daily_active_users_within_five_percent(spark, sf001):
    approx = {r[0]: r[1] for r in jobs.approx_daily_active_users(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in jobs.daily_active_users(spark, sf001).select("event_date", "active_users").collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_price_quantiles_rank_within_one_percent(spark, sf001):
    items = jobs._items(spark, sf001).where(F.col("price").isNotNull())
    prices = {}
    for day, price in items.select("event_date", "price").collect():
        prices.setdefault(day, []).append(float(price))
    result = jobs.approx_price_quantiles(spark, sf001).collect()
    assert len(result) == len(prices)
    for day, n, median, p90 in result:
        values = sorted(prices[day])
        assert n == len(values)
        for q, got in ((0.5, median), (0.9, p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (day, q, got)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (day, q, got)


def test_top_viewed_products_meet_the_cut(spark, sf001):
    items = jobs._items(spark, sf001)
    exact = {r[0]: r[1] for r in items.where("product_id is not null and event_type = 'view_item'")
             .groupBy("product_id").count().collect()}
    top = jobs.approx_top_products(spark, sf001).collect()
    assert len(top) == min(15, len(exact))
    fifteenth = sorted(exact.values(), reverse=True)[min(15, len(exact)) - 1]
    assert len({r[0] for r in top}) == len(top)
    for pid, approx in top:
        assert exact[pid] >= 0.98 * fifteenth
        assert abs(approx - exact[pid]) <= 0.02 * exact[pid]
