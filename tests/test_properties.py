"""Brute-force, round-trip and held-out checks for jobs without expected-result SQL
or whose plan differs from the obvious one."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fanledger.operators import billing, churn, engagement, reach, sketches, threads
from fanledger.plans.ids import assign_ids
from fanledger.sources.tables import Tables
from fanledger.streaming import feeds
from tests.helpers import d, frame, tables


def test_surrogate_ids_ignore_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k"))
    a = assign_ids(base.repartition(1), "k", 100).collect()
    b = assign_ids(base.repartition(13), "k", 100, max_buckets=7).collect()
    ma = {r.k: r.id for r in a}
    assert ma == {r.k: r.id for r in b}
    ks = sorted(ma)
    assert [ma[k] for k in ks] == list(range(101, 101 + len(ks)))


def test_threads_chains_broken_and_cycles(spark):
    # Made-up comment graph: a chain, a dangling parent, a two-comment cycle
    # and a comment hanging under the cycle.
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, None), (10, None)]
    comments = frame(spark, "comments", [{"id": i, "parent_id": p, "post_id": 1, "user_id": i,
                                          "created_at": dt.datetime(2026, 1, 1)} for i, p in rows])
    got = {r.comment_id: (r.root_id, r.depth, r.broken)
           for r in threads.thread_links(spark, comments).collect()}
    assert got == {1: (1, 0, False), 2: (1, 1, False), 3: (1, 2, False), 4: (1, 3, False),
                   5: (None, 0, True), 6: (None, 1, True), 7: (None, None, True), 8: (None, None, True),
                   9: (None, None, True), 10: (10, 0, False)}


def _brute_sessions(events, gap):
    by_user = defaultdict(list)
    for u, t, c, r in events:
        by_user[u].append((t, c, r))
    out = set()
    for u, evs in by_user.items():
        evs.sort()
        cur = None
        for t, c, r in evs:
            if cur is None or t - cur[1] > gap:
                if cur:
                    out.add((u, *cur))
                cur = [t, t, c, r]
            else:
                cur[1] = t
                cur[2] += c
                cur[3] += r
        out.add((u, *cur))
    return {(u, s, e, c, r) for u, s, e, c, r in out}


def test_sessions_match_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    comments, reactions, events = [], [], []
    for i in range(400):
        u = rnd.randint(1, 5)
        t = base + dt.timedelta(minutes=rnd.choice([0, 15, 30, 31, 45, 59, 60, 61, 90]) + 30 * rnd.randint(0, 60))
        if i % 2:
            comments.append({"id": i, "user_id": u, "post_id": 1, "created_at": t})
            events.append((u, t, 1, 0))
        else:
            reactions.append({"user_id": u, "post_id": i, "reaction_type_id": 1, "reacted_at": t})
            events.append((u, t, 0, 1))
    comments.append(dict(comments[0]))
    reactions.append(dict(reactions[0]))
    t = tables(spark, comments=comments, reactions=reactions)
    got = {tuple(r) for r in engagement.user_activity_sessions(spark, t).collect()}
    assert got == _brute_sessions(events, dt.timedelta(minutes=30))


def test_daily_running_matches_brute_force(spark):
    rnd = random.Random(3)
    subs, truth = [], defaultdict(lambda: [0, set()])
    tiers = [{"id": k, "creator_id": k % 3} for k in range(6)]
    lo, hi = d("2026-01-01"), d("2026-06-30")
    for i in range(300):
        s = d("2025-12-01") + dt.timedelta(days=rnd.randint(0, 240))
        e = s + dt.timedelta(days=rnd.randint(-5, 90))
        u, tier = rnd.randint(1, 30), rnd.randint(0, 6)
        subs.append({"id": i, "user_id": u, "tier_id": tier, "start_date": s, "end_date": e, "status": "Activa"})
        if tier < 6:
            day = max(s, lo)
            while day < e and day <= hi:
                truth[(tier % 3, day)][0] += 1
                truth[(tier % 3, day)][1].add(u)
                day += dt.timedelta(days=1)
    got = {(r.creator_id, r.day): (r.running, r.running_users)
           for r in billing.daily_active_subscriptions(spark, tables(spark, subscriptions=subs, tiers=tiers)).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in truth.items()}


def test_retention_matches_brute_force(spark):
    rnd = random.Random(5)
    subs = []
    for i in range(300):
        s = d("2025-01-01") + dt.timedelta(days=rnd.randint(0, 120))
        subs.append({"id": i, "start_date": s, "end_date": s + dt.timedelta(days=rnd.randint(-3, 400))})
    got = {(r.cohort, r.months_after): r.retained
           for r in billing.subscription_cohort_retention(spark, tables(spark, subscriptions=subs)).collect()}
    import calendar

    def plus_months(day, m):
        y, mo = divmod(day.month - 1 + m, 12)
        y += day.year
        return dt.date(y, mo + 1, min(day.day, calendar.monthrange(y, mo + 1)[1]))
    want = defaultdict(int)
    for s in subs:
        for m in range(13):
            want[(s["start_date"].strftime("%Y-%m"), m)] += int(s["end_date"] >= plus_months(s["start_date"], m))
    assert got == dict(want)


def test_ledger_and_rollup_laws(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    ledger = billing.payout_ledger_monthly(spark, folder, out=str(tmp_path / "ledger")).collect()
    assert ledger and all(r.fee + r.net == r.billed for r in ledger)
    roll = billing.revenue_rollup_by_category(spark, folder).collect()
    grand = [r.billed for r in roll if r.category_id is None]
    subs = [r.billed for r in roll if r.category_id is not None and r.month is None]
    cells = [r.billed for r in roll if r.month is not None]
    assert grand == [sum(subs)] and sum(cells) == sum(subs)


def test_watermarked_windows_count_each_comment_once(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    got = feeds.stream_comments_watermarked(spark, folder, out=str(tmp_path / "w"))
    t = Tables.of(spark, folder)
    assert got.agg(F.sum("comments")).first()[0] <= t.comments.select("id").distinct().count()
    assert got.groupBy("post_id", "window_start").count().filter("count > 1").count() == 0


def test_approx_distinct_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = Tables.of(spark, folder)
    exact = {r.post_id: r.n for r in t.reactions.groupBy("post_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    approx = {r.post_id: r.reactors for r in sketches.approx_distinct_reactors_per_post(spark, folder).collect()}
    assert set(approx) == set(exact)
    ok = sum(1 for p, n in exact.items()
             if (abs(approx[p] - n) <= 5 if n < 100 else abs(approx[p] - n) <= 0.05 * n))
    assert ok >= 0.95 * len(exact)


def test_heavy_hitters_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = Tables.of(spark, folder)
    n = t.reactions.count()
    exact = {r.post_id: r["count"] for r in t.reactions.groupBy("post_id").count().collect()}
    got = {r.post_id: r.rows_estimate for r in sketches.approx_heavy_hitter_posts(spark, folder).collect()}
    assert {p for p, c in exact.items() if c > 0.001 * n} <= set(got)
    assert all(exact[p] >= 0.9 * 0.001 * n and exact[p] - 0.1 * 0.001 * n <= e <= exact[p] for p, e in got.items())


@pytest.mark.parametrize("seed", [0])
def test_churn_model_beats_chance_on_held_out(spark, data_root, seed):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    folder = os.path.join(data_root, "sf0.01")
    feats = churn.churn_features(Tables.of(spark, folder)).filter(F.col("label").isNotNull())
    train = feats.filter(F.xxhash64("subscription_id") % 4 != 0)
    test = feats.filter(F.xxhash64("subscription_id") % 4 == 0)
    model = churn.churn_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.5
    scored = churn.churn_risk_model(spark, folder)
    assert scored.filter((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0


def test_hot_groups_spread_gives_same_pairs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    plain = sorted(engagement.audience_overlap(spark, folder).collect())
    spread = sorted(engagement.audience_overlap(spark, folder, hot_group_size=1).collect())
    assert plain == spread and plain
    plain = sorted(engagement.tag_cooccurrence(spark, folder).collect())
    spread = sorted(engagement.tag_cooccurrence(spark, folder, hot_group_size=1).collect())
    assert plain == spread and plain


def test_threads_resolve_long_chains(spark):
    # A made-up chain of 300 replies under one root, plus a second root.
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 301)] + [(1000, None)]
    comments = frame(spark, "comments", [{"id": i, "parent_id": p, "post_id": 1, "user_id": 1,
                                          "created_at": dt.datetime(2026, 1, 1)} for i, p in rows])
    got = {r.comment_id: (r.root_id, r.depth, r.broken) for r in threads.thread_links(spark, comments).collect()}
    assert got[300] == (1, 299, False) and got[150] == (1, 149, False) and got[1000] == (1000, 0, False)
    assert len(got) == 301


def comment_feed(spark, folder, *deliveries):
    """Made-up comments (id, time, parent), one file per delivery."""
    for rows in deliveries:
        frame(spark, "comments", [{"id": i, "user_id": i, "post_id": 7, "parent_id": parent, "created_at": dt.datetime.fromisoformat(at)}
                                  for i, at, parent in rows]).coalesce(1).write.mode("append").parquet(f"{folder}/comments.parquet")
    return str(folder)


def test_watermark_discards_comments_a_day_late(spark, tmp_path):
    # The watermark that the first delivery sets applies from the third on.
    feed = comment_feed(
        spark, tmp_path / "feed",
        [(1, "2026-03-10 12:01", None), (2, "2026-03-10 12:04", None)],
        [(4, "2026-03-10 12:08", None), (2, "2026-03-10 12:04", None), (5, "2026-03-09 13:00", None)],
        [(3, "2026-03-08 09:00", None), (6, "2026-03-09 13:05", None)])
    got = feeds.stream_comments_watermarked(spark, feed, out=str(tmp_path / "w"), max_files_per_trigger=1)
    rows = sorted((r.window_start, r.comments) for r in got.collect())
    assert rows == [(dt.datetime(2026, 3, 9, 13, 0), 2), (dt.datetime(2026, 3, 10, 12, 0), 3)]


def test_quick_replies_arrive_in_any_order(spark, tmp_path):
    deliveries = [[(2, "2026-03-02 10:00", 1), (3, "2026-03-02 10:00:01", 1), (4, "2026-03-01 09:59", 1), (9, "2026-03-01 10:00", 9)],
                  [(1, "2026-03-01 10:00", None), (5, "2026-03-01 10:00", 1), (6, "2026-03-02 08:00", 99)],
                  [(1, "2026-03-01 10:00", None), (7, "2026-03-02 11:00", 2), (2, "2026-03-02 10:00", 1)]]
    for name, order in (("a", deliveries), ("b", deliveries[::-1])):
        feed = comment_feed(spark, tmp_path / name, *order)
        for _ in range(2):  # the second run finds nothing new
            got = feeds.stream_quick_replies(spark, feed, out=str(tmp_path / f"out_{name}"), max_files_per_trigger=1)
            assert sorted((r.reply_id, r.parent_id) for r in got.collect()) == [(2, 1), (5, 1), (7, 2)]


def test_quick_replies_forget_old_comments_when_told_to(spark, tmp_path):
    feed = comment_feed(spark, tmp_path / "feed", [(1, "2026-03-01 10:00", None)],
                        [(2, "2026-04-01 10:00", None), (3, "2026-04-01 11:00", 2)], [(5, "2026-04-01 12:00", None)],
                        [(4, "2026-03-01 11:00", 1)])
    kept = {late_by: {r.reply_id for r in feeds.stream_quick_replies(
        spark, feed, late_by=late_by, out=str(tmp_path / f"o{late_by}"), max_files_per_trigger=1).collect()} for late_by in (None, "2 days")}
    assert kept == {None: {3, 4}, "2 days": {3}}


def test_an_invoice_over_a_month_late_is_not_taken_for_the_next(spark):
    codes = ["20260101-1-1-1-7", "20260201-1-1-1-7", "20260301-1-1-1-7", "old form"]
    issued = ["2026-01-01", "2026-03-20", "2026-03-01", "2026-04-01"]
    t = tables(spark, tiers=[dict(id=1, creator_id=7)], subscriptions=[dict(id=1, user_id=1, tier_id=1, start_date=dt.date(2026, 1, 1))],
               invoices=[dict(id=i, subscription_id=1, transaction_code=c, issued_at=dt.datetime.fromisoformat(at))
                         for i, (c, at) in enumerate(zip(codes, issued))])
    assert [tuple(r) for r in billing.billing_delays(spark, t).collect()] == [(7, 4, 1, 47.0)]


def test_reach_of_any_range_is_close_and_late_rows_count(spark, data_root, tmp_path):
    t, out = Tables.of(spark, os.path.join(data_root, "sf0.1")), str(tmp_path / "reach")
    ranges = [*reach.RANGES, (dt.date(2022, 1, 1), dt.date(2026, 7, 15))]
    touches = (t.comments.select("user_id", "post_id", F.to_date("created_at").alias("day"))
               .unionByName(t.reactions.select("user_id", "post_id", F.to_date("reacted_at").alias("day")))
               .join(t.posts.select(F.col("id").alias("post_id"), "creator_id"), "post_id").distinct().cache())
    exact = {}
    for a, b in ranges:
        rows = touches.where(F.col("day").between(a, b)).groupBy("creator_id").agg(F.countDistinct("user_id").alias("n")).collect()
        exact |= {(a, b, r.creator_id): r.n for r in rows}
    got = {(r.start_date, r.end_date, r.creator_id): r.reach for r in reach.creator_reach_by_dates(spark, t, ranges, out).collect()}
    assert got.keys() == exact.keys()
    close = [abs(got[k] - n) <= (5 if n < 100 else 0.05 * n) for k, n in exact.items()]
    assert sum(close) >= 0.95 * len(close) and max(exact.values()) > 3000
    creator = next(iter(exact))[2]
    post = t.posts.where(F.col("creator_id") == creator).first().id
    late = t.with_table("comments", frame(spark, "comments", [{"id": -u, "user_id": -u, "post_id": post, "created_at": dt.datetime(2021, 5, 1)}
                                                              for u in (1, 2, 2)]))
    day = [(dt.date(2021, 5, 1), dt.date(2021, 5, 1))]
    assert [tuple(r)[2:] for r in reach.creator_reach_by_dates(spark, late, day, out).collect()] == [(creator, 2)]
    stored = reach.daily_reach(spark, out)
    assert len(stored.parts()) == 1 and stored.read().groupBy("creator_id", "day").count().where("count > 1").isEmpty()


def test_streams_over_several_deliveries_equal_the_batch_answer(spark, tmp_path):
    # Made-up reaction feed in three deliveries: later deliveries repeat
    # rows exactly, carry re-reactions and rows older than ones already seen.
    rnd = random.Random(11)
    base = dt.datetime(2026, 5, 1)
    rows = [{"user_id": rnd.randint(1, 6), "post_id": rnd.randint(1, 4), "reaction_type_id": rnd.randint(1, 8),
             "reacted_at": base + dt.timedelta(minutes=17 * rnd.randint(0, 400))} for _ in range(150)]
    deliveries = [rows[:60], rows[60:110] + rows[:10], rows[110:] + rows[30:35]]
    comments = [{"id": i, "user_id": 1, "post_id": rnd.randint(1, 5), "created_at": base} for i in range(40)]
    feed = tmp_path / "feed"
    for part in deliveries:
        frame(spark, "reactions", part).coalesce(1).write.mode("append").parquet(str(feed / "reactions.parquet"))
    frame(spark, "comments", comments).coalesce(1).write.parquet(str(feed / "comments.parquet"))
    frame(spark, "comments", comments[:7]).coalesce(1).write.mode("append").parquet(str(feed / "comments.parquet"))
    all_rows = [r for part in deliveries for r in part]
    distinct = {tuple(sorted(r.items())) for r in all_rows}
    want_hourly = defaultdict(lambda: [0, set()])
    for r in map(dict, distinct):
        key = (r["post_id"], r["reacted_at"].replace(minute=0, second=0, microsecond=0))
        want_hourly[key][0] += 1
        want_hourly[key][1].add(r["user_id"])
    got = {(r.post_id, r.window_start): (r.reactions, r.users)
           for r in feeds.stream_reaction_counts_hourly(spark, str(feed), out=str(tmp_path / "h"),
                                                         max_files_per_trigger=1).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want_hourly.items()}
    latest = {}
    for r in all_rows:
        k = (r["user_id"], r["post_id"])
        latest[k] = max(latest.get(k, (r["reacted_at"], r["reaction_type_id"])), (r["reacted_at"], r["reaction_type_id"]))
    state = {(r.user_id, r.post_id): (r.reacted_at, r.reaction_type_id)
             for r in feeds.stream_reaction_state_upsert(spark, str(feed), out=str(tmp_path / "s"),
                                                        max_files_per_trigger=1).collect()}
    assert state == latest
    totals = {r.post_id: (r.comments, r.reactions)
              for r in feeds.stream_post_engagement_totals(spark, str(feed), out=str(tmp_path / "t"),
                                                          max_files_per_trigger=1).collect()}
    want_c = defaultdict(set)
    for c in comments:
        want_c[c["post_id"]].add(c["id"])
    want_r = defaultdict(set)
    for r in all_rows:
        want_r[r["post_id"]].add(r["user_id"])
    posts = set(want_c) | set(want_r)
    assert totals == {p: (len(want_c[p]), len(want_r[p])) for p in posts}
