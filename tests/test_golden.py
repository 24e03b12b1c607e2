"""Hand-checked results on eight events built to expose the tricky rules:
whole-unit rounding, all-type revenue, counting after the item join, second
boundaries, ties, NULL keys and unknown types."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from shoplake.plans import gold, reports, silver


def _payload(campaign, items):
    body = {"currency": "BRL"}
    if campaign is not None:
        body["campaign_id"] = campaign
    if items is not None:
        body["items"] = [{"product_id": p, "qty": q, "price": pr} for p, q, pr in items]
    return json.dumps(body)


def T(day, h=0, m=0, s=0, us=0):
    return dt.datetime(2024, 1, day, h, m, s, us)


EVENTS = [
    ("e1", "view_item", T(19, 23, 59, 59, 999999), "u1", "s1", _payload("A", [("p1", 1, 10.50)])),
    ("e2", "view_item", T(20), "u1", "s1", _payload("A", [("p1", 2, 10.49)])),
    ("e3", "add_to_cart", T(20, 10, 0, 0, 900000), "u2", "s2", _payload("A", [("p2", 1, 20.00)])),
    ("e4", "purchase", T(20, 10, 0, 1, 100000), "u2", "s2", _payload("A", [("p1", 1, 10.50), ("p2", 3, 19.99)])),
    ("e5", "purchase", T(21, 9), "u1", "s3", _payload(None, [("p3", 1, 5.00), ("p3", 2, 5.00)])),
    ("e6", "view_item", T(22, 8), "u3", "s4", _payload("B", [])),
    ("e7", "signup", T(22, 8), "u3", "s4", _payload("C", None)),
    ("e8", "add_to_cart", T(22, 12), None, None, _payload("B", [(None, 1, 7.00)])),
]


@pytest.fixture(scope="module")
def bronze(spark):
    rows = [r + (T(25),) for r in EVENTS]
    return spark.createDataFrame(
        rows, "event_id string, event_type string, event_ts timestamp_ntz, user_id string, session_id string, "
              "payload string, inserted_at timestamp_ntz")


def test_item_revenue_rounds_prices_first(bronze):
    items = silver.fct_event_items(bronze)
    got = sorted(int(r.gross_revenue) for r in items.collect())
    assert got == sorted([11, 20, 20, 11, 60, 5, 10, 7])
    assert silver.fct_events(bronze).count() == 8


def test_dim_users_last_touch(bronze):
    users = {r.user_id: r for r in silver.dim_users(silver.fct_events(bronze)).collect()}
    assert (users["u1"].total_events, users["u1"].total_purchases, users["u1"].last_campaign_id) == (3, 1, None)
    assert (users["u2"].total_events, users["u2"].last_campaign_id) == (2, "A")
    assert (users["u3"].total_events, users["u3"].last_campaign_id) == (2, "C")


def test_dim_sessions(bronze):
    s = {r.session_id: r for r in silver.dim_sessions(silver.fct_events(bronze)).collect()}
    got = {k: (v.session_duration_seconds, v.events_count, v.views_count, v.add_to_cart_count, v.purchase_count,
               v.has_purchase, v.user_id, v.campaign_id) for k, v in s.items()}
    assert got == {
        "s1": (1, 2, 2, 0, 0, 0, "u1", "A"),
        "s2": (1, 2, 0, 1, 1, 1, "u2", "A"),
        "s3": (0, 1, 0, 0, 1, 1, "u1", None),
        "s4": (0, 2, 1, 0, 0, 0, "u3", "B"),
    }


def test_product_report_order_and_values(bronze):
    perf = gold.product_performance(silver.dim_products(silver.fct_event_items(bronze)))
    rows = sorted(reports.product_report(perf).collect(), key=lambda r: r.position)
    got = [(r.position, r.product_id, r.total_views, r.total_purchases, int(r.total_qty_sold), int(r.total_revenue),
            r.view_to_purchase_rate, r.avg_ticket) for r in rows]
    assert got == [(1, "p2", 0, 1, 4, 80, None, 80.0), (2, "p1", 2, 1, 4, 42, 0.5, 42.0), (3, "p3", 0, 1, 3, 15, None, 15.0)]


def test_campaign_report_counts_after_item_join(bronze):
    events, items = silver.fct_events(bronze), silver.fct_event_items(bronze)
    rows = sorted(reports.campaign_report(gold.campaign_performance(silver.dim_campaigns(events, items))).collect(),
                  key=lambda r: r.position)
    got = [(r.campaign_id, r.total_events, r.total_views, r.total_add_to_cart, r.total_purchases, r.unique_users,
            None if r.total_revenue is None else int(r.total_revenue), r.view_to_cart_rate, r.cart_to_purchase_rate,
            r.view_to_purchase_rate, r.avg_ticket) for r in rows]
    assert got == [
        ("C", 1, 0, 0, 0, 1, None, None, None, None, None),
        ("A", 5, 2, 1, 2, 2, 122, 0.5, 2.0, 1.0, 61.0),
        ("B", 2, 1, 1, 0, 1, 7, 1.0, 0.0, 0.0, None),
    ]


def test_daily_marts_and_kpis(bronze):
    events, items = silver.fct_events(bronze), silver.fct_event_items(bronze)
    funnel = {r.event_date.day: tuple(r)[1:] for r in gold.funnel_daily(events).collect()}
    assert funnel == {19: (1, 1, 0, 0, 0.0, None, 0.0), 20: (3, 1, 1, 1, 1.0, 1.0, 1.0),
                      21: (1, 0, 0, 1, None, None, None), 22: (3, 1, 1, 0, 1.0, 0.0, 0.0)}
    revenue = {r.event_date.day: (int(r.total_revenue), int(r.total_qty), r.avg_price)
               for r in gold.revenue_daily(items).collect()}
    assert revenue == {19: (11, 1, 11.0), 20: (111, 7, 111 / 7), 21: (15, 3, 5.0), 22: (7, 1, 7.0)}
    kpis = reports.funnel_kpis(gold.funnel_daily(events)).collect()[0]
    assert (kpis.total_views, kpis.total_add, kpis.total_purch) == (3.0, 2.0, 2.0)
    assert [r.value for r in sorted(reports.cumulative_funnel(reports.funnel_kpis(gold.funnel_daily(events))).collect())] == [7.0, 4.0, 2.0]
    assert reports.total_revenue(gold.revenue_daily(items)).collect()[0][0] == 144.0


def test_empty_input_gives_no_kpi_row_and_zero_revenue(spark, bronze):
    empty = bronze.limit(0)
    assert reports.funnel_kpis(gold.funnel_daily(silver.fct_events(empty))).count() == 0
    assert reports.total_revenue(gold.revenue_daily(silver.fct_event_items(empty))).collect()[0][0] == 0.0
    assert Decimal(0) == Decimal(0)
