"""Accounts, attribution, recommendations and feeds on hand-built rows, against brute force."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from fanledger.operators import accounts, audience, billing, catalog, consistency, sketches
from fanledger.plans.components import connected_components
from tests.helpers import d, money, tables, ts


def test_a_long_chain_forms_one_group(spark):
    # Account i shares a card with i + 1; ids are shuffled so that the chain zigzags.
    ids = random.Random(2).sample(range(1, 10_000), 1000)
    cards = [dict(id=2 * i + side, user_id=ids[i + side], last4=f"{i:04}", brand="Visa", holder=f"Ana {i}", expires_on=d("2027-01-31"))
             for i in range(999) for side in (0, 1)]
    rows = accounts.linked_accounts(spark, tables(
        spark, users=[dict(id=i, email=f"user{i}@mail.com") for i in ids], payment_methods=cards)).collect()
    assert {(r.user_id, r.group_id, r.accounts) for r in rows} == {(i, min(ids), 1000) for i in ids}


def test_shared_details_ignore_case_and_spaces_but_not_form(spark):
    users = [dict(id=i, email=e) for i, e in enumerate(
        [" Ana@mail.com", "ana@MAIL.com ", "x@y", "x@y", "josé@mail.com", "jose@mail.com", None, None], 1)]
    card = dict(last4="1234", brand="VISA", holder="Eva Gil ", expires_on=d("2027-01-31"))
    cards = [dict(card, id=1, user_id=5), dict(card, id=2, user_id=3, brand=" visa", holder="EVA GIL"),
             dict(card, id=3, user_id=99), dict(card, id=4, user_id=4, expires_on=d("2027-02-28")),
             dict(card, id=5, user_id=7, holder=None), dict(card, id=6, user_id=8, holder=None)]
    rows = accounts.linked_accounts(spark, tables(spark, users=users, payment_methods=cards)).collect()
    assert {tuple(r) for r in rows} == {(1, 1, 2), (2, 1, 2), (3, 3, 2), (5, 3, 2)}


def test_components_with_hubs_equal_union_find(spark):
    rng = random.Random(8)
    links = [(0, i) for i in range(1, 3000)] + [(rng.randrange(3000, 6000), rng.randrange(3000, 6000)) for _ in range(2500)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    nodes = {x for a, b in links if a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((x, find(x)) for x in nodes)


def test_attribution_equals_brute_force(spark, tmp_path):
    rng = random.Random(4)
    day = [dt.datetime(2026, 1, 1) + dt.timedelta(days=n) for n in range(20)].__getitem__
    posts = [dict(id=p, creator_id=p % 3) for p in range(1, 13)]
    subs = [dict(id=i, user_id=rng.randrange(4), tier_id=rng.randrange(4), start_date=day(rng.randrange(20)).date()) for i in range(60)]
    tiers = [dict(id=i, creator_id=i) for i in range(3)]  # tier 3 is missing
    touches = [(rng.randrange(4), rng.randrange(1, 15), day(rng.randrange(20)) + dt.timedelta(hours=12 * rng.randrange(2))) for _ in range(150)]
    comments = [dict(id=i, user_id=u, post_id=p, created_at=at) for i, (u, p, at) in enumerate(touches[:80])]
    reactions = [dict(user_id=u, post_id=p, reaction_type_id=1, reacted_at=at) for u, p, at in touches[80:] + touches[80:90]]
    t = tables(spark, posts=posts, subscriptions=subs, tiers=tiers, comments=comments, reactions=reactions)
    expected = set()
    for s in subs:
        if s["tier_id"] < 3:
            start = dt.datetime.combine(s["start_date"], dt.time())
            own = [(at, -p) for u, p, at in touches if u == s["user_id"] and p < 13 and p % 3 == s["tier_id"] and at < start]
            at, post = max(own, default=(None, None))
            expected.add((s["id"], s["tier_id"], post and -post, at, len({p for _, p in own})))
    out = str(tmp_path / "won")
    assert {tuple(r) for r in audience.subscription_attribution(spark, t, out=out).collect()} == expected
    won = spark.read.parquet(f"{out}/won_per_post").agg(F.sum("subscriptions_won")).first()[0]
    assert won == sum(e[2] is not None for e in expected) > 0


def followers(*pairs):
    return [dict(id=i, user_id=u, tier_id=c, start_date=d("2026-01-01"), status=s) for i, (u, c, s) in enumerate(pairs)]


def test_feeds_cut_posts_before_followers_join(spark, tmp_path):
    posts = [dict(id=p, creator_id=p % 2, published_at=ts("2026-07-01") if p < 60 else ts("2026-08-01")) for p in range(70)]
    t = tables(spark, posts=posts, tiers=[dict(id=c, creator_id=c) for c in range(2)] + [dict(id=9, creator_id=1)],
               subscriptions=followers((5, 1, "activa "), (5, 9, "Activa"), (6, 0, "Activa"), (6, 1, "Activa"), (7, 0, "Vencida")))
    rows = audience.build_home_feeds(spark, t, out=str(tmp_path / "feeds")).collect()
    assert [r.post_id for r in sorted(rows) if r.user_id == 5] == list(range(59, 20, -2))
    assert [r.post_id for r in sorted(rows) if r.user_id == 6] == list(range(59, 39, -1))
    assert {r.user_id for r in rows} == {5, 6}
    plan = audience.home_feed_rows(t, dt.datetime(2026, 7, 15), 20)._jdf.queryExecution().optimizedPlan().toString()
    joined = plan.index("Join Inner, (creator_id")
    assert "row_number() windowspecdefinition(creator_id" in plan[joined:] and "(n#" in plan[joined:]


def test_recommendations_respect_age_ties_and_own_creators(spark, tmp_path):
    # Creators 1 to 4 share fan 10 with each other; 3 is for adults and 4 has no creators row.
    t = tables(spark, tiers=[dict(id=c, creator_id=c) for c in (1, 2, 3, 4, 5, 11)],
               creators=[dict(user_id=c, is_nsfw=c == 3) for c in (1, 2, 3, 5, 11)],
               users=[dict(id=u, birth_date=d(b)) for u, b in [(10, "1990-01-01"), (11, "1990-01-01"), (12, "2008-07-16"), (13, "2008-07-15")]],
               subscriptions=followers(*[(10, c, "Activa") for c in (1, 2, 3, 4, 11)], (11, 1, "Activa"), (11, 1, "Activa"),
                                       (12, 1, "Activa"), (13, 1, "Activa"), (99, 1, "Activa")))
    rows = audience.recommend_creators(spark, t, out=str(tmp_path / "r")).collect()
    got = {u: [(r.creator_id, r.score) for r in sorted(rows) if r.user_id == u] for u in (10, 11, 12, 13, 99)}
    fifth = money("0.200000")
    assert got == {10: [], 11: [(2, fifth), (3, fifth)], 12: [(2, fifth), (11, fifth)],
                   13: [(2, fifth), (3, fifth), (11, fifth)], 99: []}


def test_more_subscriptions_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(audience, "CANDIDATES_PER_TASK", 100)
    t = tables(spark, tiers=[dict(id=c, creator_id=c) for c in range(4)], creators=[dict(user_id=c) for c in range(4)],
               users=[dict(id=u) for u in range(10, 20)],
               subscriptions=followers(*[(u, c, "Activa") for u in range(10, 20) for c in (u % 4, (u + 1) % 4)]))
    rows = audience.recommend_creators(spark, t, out=str(tmp_path / "r"))
    assert re.search(r"RepartitionByExpression \[user_id#\w+\], 11\b", rows._jdf.queryExecution().optimizedPlan().toString())
    assert rows.count() == 20


def test_feed_rows_are_ordered_by_as_many_tasks_as_asked(spark):
    rows = spark.createDataFrame([(1, "a", None, "stored"), (1, "a", None, "stored"), (1, "b", None, "stored"), (None, "c", "r", "refused")],
                                 "id long, content string, reason string, load_status string").withColumn("rows", F.lit(1))
    kept = consistency._one_per_key(rows, ["id"], [], 7)
    assert re.search(r"RepartitionByExpression \[id#\w+, apart#\w+\], 7\b", kept._jdf.queryExecution().optimizedPlan().toString())
    assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert {(r.id, r.content, r.load_status, r.rows) for r in kept.collect()} == {
        (1, "a", "stored", 1), (1, "a", "repeat", 1), (1, "b", "repeat", 1), (None, "c", "refused", 1)}


def test_posts_are_sketched_by_more_tasks_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(sketches, "REACTIONS_PER_TASK", 1000)
    seen = [(1, u) for u in range(5000)] + [(p, u) for p in range(2, 1500) for u in range(p % 4)] + [(3000, None), (None, 1)]
    t = tables(spark)
    t.reactions = spark.createDataFrame(seen, "post_id long, user_id long").repartition(5)
    got = sketches.approx_distinct_reactors_per_post(spark, t)
    tasks = 1 + len(seen) // 1000
    assert re.search(rf"RepartitionByExpression \[post_id#\w+\], {tasks}\b", got._jdf.queryExecution().optimizedPlan().toString())
    plain = t.reactions.groupBy("post_id").agg(F.approx_count_distinct("user_id", 0.02))
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.toDF("post_id", "reactors").collect()))


def test_catalog_shuffles_each_table_once(spark):
    plan = catalog.catalog_rows(tables(spark))._jdf.queryExecution().sparkPlan().toString()
    assert set(re.findall(r"Join \[(\w+)#", plan)) == {"tag_id", "name_key"}  # only tags meet their catalogue


def test_cards_that_expire_before_the_next_billing_put_payments_at_risk(spark):
    t = tables(spark, tiers=[dict(id=1, creator_id=7)],
               subscriptions=[dict(s, agreed_price=money("10.03")) for s in followers(*[(u, 1, "Activa") for u in (1, 2, 3)])],
               payment_methods=[dict(id=1, user_id=1, expires_on=d("2026-07-31")), dict(id=2, user_id=1, expires_on=d("2026-08-15")),
                                dict(id=3, user_id=2, expires_on=d("2026-08-14"))])
    assert [tuple(r) for r in billing.payments_at_risk(spark, t).collect()] == [(7, 3, 2, 1, money("23.26"))]
