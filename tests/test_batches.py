"""Jobs that add rows to stored tables: several batches, reruns, uneven keys, growing feeds."""

import datetime as dt

from pyspark.sql import functions as F

from fanledger.operators import billing_day, requests
from fanledger.plans.ids import assign_ids
from tests.helpers import d, money, tables, ts

DAY = dt.datetime(2026, 7, 15)


def platform(spark, asked):
    return tables(
        spark, requests=asked,
        users=[{"id": i, "birth_date": d("2000-01-01" if i != 3 else "2012-01-01")} for i in (1, 2, 3, 9)],
        creators=[{"user_id": 9, "is_nsfw": True}], tiers=[{"id": 5, "creator_id": 9, "price": money(10)},
                                                          {"id": 6, "creator_id": 9, "price": money(20)}],
        payment_methods=[{"id": 70 + i, "user_id": i} for i in (1, 2, 3, 4)],
        subscriptions=[{"id": 100, "user_id": 9, "tier_id": 5, "status": "Cancelada", "agreed_price": money(7)}],
        invoices=[{"id": 1000, "subscription_id": 100, "issued_at": ts("2026-01-01"), "total": money(8)}])


def ask(i, user, tier, card):
    return {"request_id": i, "user_id": user, "tier_id": tier, "payment_method_id": card}


def test_requests_are_served_in_order_and_a_second_batch_sees_the_first(spark, tmp_path):
    first = platform(spark, [ask(1, 1, 5, 72), ask(2, 1, 5, 71), ask(3, 1, 6, 71), ask(4, 3, 5, 73),
                             ask(5, 2, 8, 72), ask(6, 4, 5, 74), ask(7, None, None, None)])
    got = billing_day.create_subscriptions(spark, first, DAY, str(tmp_path), "a")
    assert {r.request_id: r.reason for r in got.collect()} == {
        1: "card_not_owned", 2: None, 3: "already_subscribed", 4: "underage", 5: "unknown_tier",
        6: "unknown_user", 7: "unknown_tier"}
    assert [(r.subscription_id, r.invoice_total) for r in got.where("accepted").collect()] == [(101, money("11.60"))]
    second = platform(spark, [ask(8, 1, 6, 71), ask(9, 2, 6, 72)])
    for _ in range(2):  # the rerun changes nothing
        got = billing_day.create_subscriptions(spark, second, DAY, str(tmp_path), "b")
        assert {r.request_id: (r.reason, r.subscription_id) for r in got.collect()} == {
            8: ("already_subscribed", None), 9: (None, 102)}
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/invoices").collect()) == [1001, 1002]


def test_closing_a_day_bills_requests_and_counts_new_rows(spark, tmp_path):
    t = platform(spark, [ask(1, 1, 5, 71), {"request_id": 2, "subscription_id": 100}, {"request_id": 3, "subscription_id": 100},
                         {"request_id": 4, "subscription_id": 101}])
    for _ in range(2):
        row = billing_day.close_billing_day(spark, t, DAY, str(tmp_path)).collect()[0]
        assert (row.new_subscriptions, row.new_invoices, row.active_subscriptions) == (1, 3, 1)
        assert (row.billed, row.fee + row.net) == (money("11.60"), money("11.60"))


def test_a_thousand_new_tags_get_distinct_ids(spark, tmp_path):
    t = tables(spark, creators=[{"user_id": 1}], tags=[{"id": 3, "name": "a"}])
    names = ",".join(f"tag{i}" for i in range(1000))
    asked = spark.createDataFrame([(1, 1, "t", "TEXTO", "h", "s", names)], "request_id long, creator_id long, "
                                  "title string, content_type string, html string, free_summary string, tags_csv string")
    for name, kind in {"published_at": "timestamp_ntz", "is_public": "boolean", "duration_s": "int", "resolution": "string",
                       "stream_url": "string", "width": "int", "height": "int", "format": "string", "alt_text": "string",
                       "image_url": "string"}.items():
        asked = asked.withColumn(name, F.lit(None).cast(kind))
    for batch, post in (("x", 1), ("y", 2)):
        assert requests.publish_posts(spark, t, asked, batch, str(tmp_path)).first().post_id == post
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/tags").collect()) == list(range(4, 1004))


def test_ids_stay_balanced_with_one_far_key(spark):
    keys = spark.range(2000).select(F.when(F.col("id") == 7, 2**62).otherwise(F.col("id") - 2**62).alias("k"))
    got = assign_ids(keys, "k", 10).orderBy("id").collect()
    assert [r.id for r in got] == list(range(11, 2011))
    assert [r.k for r in got] == sorted(r.k for r in got)
