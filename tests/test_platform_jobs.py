"""Renewals, the search index and the consistent load on hand-built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fanledger.operators.billing_day import create_subscriptions, renew_subscriptions
from fanledger.operators.consistency import load_consistent_platform, orphaned_replies
from fanledger.operators.search import build_search_index, search_posts
from tests.helpers import d, money, tables, ts


def _subscribers(spark):
    sub = dict(tier_id=1, start_date=d("2026-01-15"), renewal_date=d("2026-07-10"), end_date=d("2026-07-10"), status="activa ",
               agreed_price=money("10.03"))
    card = dict(expires_on=d("2026-07-15"), last4="1111", brand="Visa", holder="A", is_default=False)
    return tables(
        spark, tiers=[dict(id=1, creator_id=9, price=money(20))], creators=[dict(user_id=9, is_nsfw=False)],
        users=[dict(id=i, birth_date=d("1990-01-01")) for i in range(1, 7)],
        subscriptions=[dict(sub, id=1, user_id=1), dict(sub, id=2, user_id=2), dict(sub, id=3, user_id=1, tier_id=7),
                       dict(sub, id=4, user_id=1, end_date=d("2026-07-16")), dict(sub, id=5, user_id=1, status="Vencida")],
        payment_methods=[dict(card, id=1, user_id=1), dict(card, id=2, user_id=1), dict(card, id=3, user_id=2, expires_on=d("2026-07-14"))],
        invoices=[dict(id=40, subscription_id=1)], requests=[dict(request_id=1, user_id=1, tier_id=1, payment_method_id=1)])


def test_due_subscriptions_renew_or_expire_day_by_day(spark, tmp_path):
    t, out = _subscribers(spark), str(tmp_path / "store")
    day = dt.datetime(2026, 7, 15)
    got = renew_subscriptions(spark, t, day, out).collect()
    assert {tuple(r) for r in got} == {
        (1, "Activa", d("2026-08-15"), d("2026-08-15"), money("11.63")),
        (2, "Vencida", d("2026-07-10"), d("2026-07-10"), None), (3, "Vencida", d("2026-07-10"), d("2026-07-10"), None)}
    assert sorted(renew_subscriptions(spark, t, day, out).collect()) == sorted(got)
    # The next day knows what was renewed and what expired; only subscription 4 is due.
    later = renew_subscriptions(spark, t, dt.datetime(2026, 7, 16), out).collect()
    assert [(r.subscription_id, r.status) for r in later] == [(4, "Vencida")]
    stored = spark.read.parquet(f"{out}/all_subscriptions/batch=20260716-renewals")
    assert {(r.id, r.status) for r in stored.collect()} == {(1, "Activa"), (2, "Vencida"), (3, "Vencida"), (4, "Vencida"), (5, "Vencida")}
    invoices = spark.read.parquet(f"{out}/invoices")
    assert [(r.id, r.subscription_id, r.transaction_code) for r in invoices.collect()] == [(41, 1, "20260715-1-1-1-9")]
    with pytest.raises(ValueError):
        renew_subscriptions(spark, t, dt.datetime(2026, 7, 14), out)


def test_renewals_include_subscriptions_created_in_the_same_store(spark, tmp_path):
    t, out = _subscribers(spark), str(tmp_path / "store")
    t = t.with_table("subscriptions", t.subscriptions.where("id = 5"))
    t = t.with_table("payment_methods", t.payment_methods.withColumn("expires_on", F.lit(d("2027-01-01"))))
    created = create_subscriptions(spark, t, dt.datetime(2026, 7, 15), out).first()
    assert created.accepted
    got = renew_subscriptions(spark, t, dt.datetime(2026, 8, 15), out).first()
    assert (got.subscription_id, got.end_date, got.invoice_total) == (created.subscription_id, d("2026-09-15"), money("23.20"))
    ids = [r.id for r in spark.read.parquet(f"{out}/invoices").collect()]
    assert sorted(ids) == [41, 42]


def test_search_finds_posts_by_all_words(spark, tmp_path):
    post = dict(creator_id=1, is_public=False, published_at=ts("2026-07-15 00:00:00"))
    t = tables(
        spark, posts=[dict(post, id=1, title="Música en VIVO, música!", content_type="texto "), dict(post, id=2, title=None, content_type="IMAGEN"),
                      dict(post, id=3, title="musica", content_type="VIDEO"), dict(post, id=4, title="vivo", content_type="VIDEO", published_at=ts("2026-07-15 00:00:01"))],
        texts=[dict(post_id=1, free_summary="x_1 café", content_html="secreto"), dict(post_id=2, free_summary="ajeno")],
        images=[dict(post_id=2, alt_text="Vivo"), dict(post_id=3, alt_text="ajeno")],
        tags=[dict(id=1, name=" Rock & Roll "), dict(id=2, name="rock & roll")],
        post_tags=[dict(post_id=2, tag_id=1), dict(post_id=2, tag_id=2), dict(post_id=9, tag_id=1)])
    out = str(tmp_path / "index")
    rows = {tuple(r) for r in build_search_index(spark, t, out=out).collect()}
    assert rows == {("música", 1, 2, True), ("en", 1, 1, True), ("vivo", 1, 1, True), ("x", 1, 1, False), ("1", 1, 1, False),
                    ("café", 1, 1, False), ("vivo", 2, 1, False), ("rock", 2, 1, False), ("roll", 2, 1, False), ("musica", 3, 1, True)}
    assert {tuple(r) for r in search_posts(spark, out, "VIVO").collect()} == {(1, 1, 1), (2, 1, 0)}
    assert [tuple(r) for r in search_posts(spark, out, "vivo, Música vivo").collect()] == [(1, 3, 2)]
    assert not search_posts(spark, out, "vivo musica").collect() and not search_posts(spark, out, " -- ").collect()
    assert {tuple(r) for r in spark.read.parquet(f"{out}/words").where("posts > 1").collect()} == {("vivo", 2)}


def test_replies_below_missing_comments_are_orphans_at_any_depth(spark):
    rng = random.Random(5)
    chain = [(i, i - 1) for i in range(1001, 1200)]  # below 1000, which is missing
    circle = [(2000, 2001), (2001, 2002), (2002, 2000), (2003, 2001), (2004, 2004)]
    forest = {i: rng.choice([None, rng.randrange(1, 400)]) for i in rng.sample(range(1, 400), 300)}
    parents = dict(chain + circle) | forest

    def lost(i):
        seen = set()
        while i is not None and i not in seen:
            if i not in parents:
                return True
            seen.add(i)
            i = parents[i]
        return False

    got = orphaned_replies(spark.createDataFrame(list(parents.items()), "id long, parent_id long"))
    assert {r.id for r in got.collect()} & set(parents) == {i for i in parents if lost(i)}


def test_refused_rows_take_everything_below_them_along(spark, tmp_path):
    user = dict(password_hash="h", birth_date=d("1990-01-01"), country="MX", is_active=True)
    said = dict(body="hola", created_at=ts("2026-01-01 00:00:00"), post_id=1)
    liked = dict(post_id=1, user_id=1)
    t = tables(
        spark, users=[dict(user, id=1, email="a@mail.com", nickname="Ana"), dict(user, id=2, email="b@mail.com", nickname="ANA  "),
                      dict(user, id=3, email="bad", nickname="Eva")],
        categories=[dict(id=1, name="c", description="c")],
        creators=[dict(user_id=u, bio="b", bank_name="b", bank_account="1", is_nsfw=False, category_id=1) for u in (1, 2)],
        posts=[dict(id=p, creator_id=p, title="t", published_at=ts("2026-01-01 00:00:00"), is_public=True, content_type="TEXTO") for p in (1, 2)],
        texts=[dict(post_id=p, content_html="", free_summary="") for p in (1, 2, 3)],
        comments=[dict(said, id=1, user_id=3), dict(said, id=2, user_id=1, parent_id=1), dict(said, id=3, user_id=1, parent_id=2),
                  dict(said, id=4, user_id=1)] + [dict(said, id=5, user_id=1, parent_id=4)] * 3,
        reactions=[dict(liked, reaction_type_id=2, reacted_at=ts("2026-01-02 00:00:00"))] * 2
        + [dict(liked, reaction_type_id=7, reacted_at=ts("2026-01-01 00:00:00")), dict(liked, reaction_type_id=8, reacted_at=ts("2026-01-03 00:00:00")),
           dict(liked, reaction_type_id=None)])
    out = str(tmp_path / "load")
    got = {r.table_name: tuple(r)[1:] for r in load_consistent_platform(spark, t, out=out).collect()}
    assert {k: v for k, v in got.items() if v[0]} == {
        "users": (3, 2, 0, 0, 1), "categories": (1, 0, 0, 0, 1), "creators": (2, 0, 1, 0, 1), "posts": (2, 0, 1, 0, 1),
        "texts": (3, 1, 1, 0, 1), "comments": (7, 0, 3, 2, 2), "reactions": (5, 1, 1, 2, 1)}
    assert len(got) == 15
    kept = spark.read.parquet(f"{out}/reactions").where("load_status = 'stored'").first()
    assert (kept.reaction_type_id, kept.reacted_at) == (2, ts("2026-01-02 00:00:00"))
    reasons = spark.read.parquet(f"{out}/comments").where("load_status = 'orphan'").select("id", "reason").collect()
    assert {tuple(r) for r in reasons} == {(1, "missing:user_id"), (2, "missing:parent_id"), (3, "missing:parent_id")}
