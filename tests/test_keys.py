"""Short keys stand for texts exactly, and carry event ids through shuffles."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.functions import short_key, text_of_key
from shoplake.plans import silver
from shoplake.session import new_run_dir
from shoplake.sources.tables import TableStore

UUID = "0b9f6c1e-55af-4525-8097-000eea61c61c"
# Made-up ids, close to a UUID or as long as its short form.
IDS = [UUID, UUID.upper(), UUID + "\n", UUID.replace("-", ""), UUID[:-1], "", " ", " " * 17, "sixteen letters.", "\u00fcber", "7", None]


def test_short_keys_are_exact(spark):
    keys = spark.createDataFrame([(i,) for i in IDS], "id string").select("id", short_key("id").alias("key"))
    rows = keys.select("id", "key", text_of_key("key").alias("back")).collect()
    assert [r.back for r in rows] == [r.id for r in rows] == IDS
    assert len({bytes(r.key) for r in rows if r.id is not None}) == len(IDS) - 1
    assert len(rows[0].key) == 16


def test_tables_hold_whole_event_ids_and_count_them_exactly(spark):
    day = dt.datetime(2024, 1, 20, 10)
    events = spark.createDataFrame([(i, day, "c", f"user_{n}", 1, 0, 0) for n, i in enumerate(IDS)],
                                   "event_id string, event_ts timestamp_ntz, campaign_id string, user_id string, "
                                   "is_view_item int, is_add_to_cart int, is_purchase int")
    items = events.select("event_id", "event_ts", "campaign_id", F.lit("p").alias("product_id"), F.lit("view_item").alias("event_type"),
                          F.lit(1).cast("decimal(38,0)").alias("qty"), F.lit(2).cast("decimal(38,0)").alias("gross_revenue"))
    items = items.union(items)
    campaign, = silver.dim_campaigns(events, items).collect()
    known = len(IDS) - 1  # the event without an id has no items
    assert (campaign.total_events, campaign.total_revenue, campaign.unique_users) == (2 * known + 1, 4 * known, len(IDS))
    product, = silver.dim_products(items).collect()
    assert (product.total_views, product.total_revenue) == (known, 4 * len(IDS))

    store = TableStore(spark, new_run_dir(spark, "keys"))
    store.write(events.withColumn("event_date", F.to_date("event_ts")), "silver", "made_up", "event_date")
    assert {r.event_id for r in store.read("silver", "made_up").collect()} == set(IDS)
