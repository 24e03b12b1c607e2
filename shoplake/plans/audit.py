"""How far the refreshed tables have drifted from a full build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.comparison import drift
from shoplake.plans import gold, silver
from shoplake.plans.build import read_table
from shoplake.plans.tables import BY_NAME, DIMENSIONS, MARTS
from shoplake.sources.tables import TableStore

# Values that are drawn from a row among several, so that two right builds can differ in them.
OPEN = {"dim_users": ["last_campaign_id"], "dim_sessions": ["user_id", "campaign_id"]}


def drift_report(store: TableStore, bronze: DataFrame) -> DataFrame:
    """Per dimension and mart: table_name, full_keys, missing_keys and changed_keys, against a full build from ``bronze``.

    A refresh leaves out what arrives too late for it, so the tables drift, and this tells when a full build is worth
    it. The stored tables stay as they are. Ratios are not compared, as they follow from the other columns.
    """
    with store.held(silver.fct_events(bronze), "all-events") as events, store.held(silver.fct_event_items(bronze), "all-items") as items:
        products, campaigns = silver.dim_products(items), silver.dim_campaigns(events, items)
        full = {
            "dim_users": silver.dim_users(events), "dim_sessions": silver.dim_sessions(events), "dim_products": products,
            "dim_campaigns": campaigns, "funnel_daily": gold.funnel_daily(events), "revenue_daily": gold.revenue_daily(items),
            "product_performance": gold.product_performance(products), "campaign_performance": gold.campaign_performance(campaigns),
        }
        parts = []
        for name in (spec.name for spec in DIMENSIONS + MARTS):
            (key,) = BY_NAME[name].replace_key
            compared = [c for c, kind in full[name].dtypes if c not in (key, *OPEN.get(name, ())) and kind != "double"]
            found = drift(read_table(store, BY_NAME[name]), full[name], key, compared)
            parts.append(found.select(F.lit(name).alias("table_name"), "full_keys", "missing_keys", "changed_keys"))
        store.write(reduce(DataFrame.unionByName, parts), "quality", "drift_report")
    return store.read("quality", "drift_report")
