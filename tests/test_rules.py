"""Unit cases on small hand-built tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fanledger.functions.rules import revenue_band
from fanledger.operators import audits, dashboard, guards, reports, requests, scores
from tests.helpers import d, frame, money, tables, ts


def test_tax_rounds_to_cents_half_away_from_zero(spark):
    t = tables(spark, invoices=[
        {"id": 1, "subscription_id": 1, "subtotal": money(100), "tax": money(16), "total": money(116)},
        {"id": 2, "subscription_id": 1, "subtotal": money("4.99"), "tax": money("0.80"), "total": money("5.79")},
        {"id": 2, "subscription_id": 1, "subtotal": money("4.99"), "tax": money("0.80"), "total": money("5.79")},
        {"id": 3, "subscription_id": 1, "subtotal": money(10), "tax": money(1), "total": money(11)},
        {"id": 4, "subscription_id": 1, "subtotal": None, "tax": money(0), "total": money(0)},
    ])
    rows = {r.id: r for r in scores.apply_tax(spark, t).collect()}
    assert len(rows) == 4
    assert (rows[1].tax, rows[1].total, rows[1].matches) == (Decimal("16.00"), Decimal("116.00"), True)
    assert (rows[2].tax, rows[2].total, rows[2].matches) == (Decimal("0.80"), Decimal("5.79"), True)
    assert rows[3].matches is False
    assert rows[4].tax is None and rows[4].total is None and rows[4].matches is False


def test_revenue_bands(spark):
    df = spark.createDataFrame([(Decimal(x) if x else None,) for x in
                                ["1500", "750", "250", "1000.01", "1000", "500", "499.99", None]],
                               "amount decimal(10,2)")
    bands = [r[0] for r in df.select(revenue_band("amount")).collect()]
    assert bands == ["Diamante", "Oro", "Plata", "Diamante", "Oro", "Oro", "Plata", "Plata"]


def _creator_world(spark, subscribers=10, recent=20):
    users = [{"id": i, "nickname": f"u{i}", "email": f"u{i}@mail.example", "birth_date": d("1990-01-01")}
             for i in range(1, subscribers + 2)]
    return dict(
        users=users,
        creators=[{"user_id": 1, "is_nsfw": False, "category_id": 1, "bank_name": "B", "bank_account": "A"}],
        categories=[{"id": 1, "name": "Gaming"}],
        tiers=[{"id": 1, "creator_id": 1, "name": "Fan", "price": money(5), "tier_rank": 1}],
        subscriptions=[{"id": i, "user_id": i, "tier_id": 1, "status": "Activa" if i % 2 else "activa ",
                        "start_date": d("2026-01-01"), "end_date": d("2026-12-01"), "agreed_price": money(5)}
                       for i in range(2, subscribers + 2)],
        posts=[{"id": 1, "creator_id": 1, "title": "p", "published_at": ts("2026-01-31 10:00:00"),
                "content_type": "VIDEO", "is_public": True}],
        reactions=[{"user_id": 100 + i, "post_id": 1, "reaction_type_id": 1,
                    "reacted_at": ts("2026-01-20 00:00:00")} for i in range(recent)],
    )


def test_reputation_example(spark):
    t = tables(spark, **_creator_world(spark))
    row = scores.creator_reputation(spark, t, as_of=dt.datetime(2026, 2, 1)).collect()[0]
    assert (row.subscribers, row.recent_reactions, row.tenure_months) == (10, 20, 1)
    assert row.reputation == Decimal("9.00")


def test_reputation_is_capped(spark):
    t = tables(spark, **_creator_world(spark, subscribers=300, recent=0))
    row = scores.creator_reputation(spark, t, as_of=dt.datetime(2026, 2, 1)).collect()[0]
    assert row.reputation == Decimal("100.00")


def test_price_changes(spark):
    tiers = frame(spark, "tiers", [{"id": 1, "price": money(10)}, {"id": 2, "price": money(0)},
                                   {"id": 3, "price": money(20)}])
    changes = spark.createDataFrame(
        [(1, 1, Decimal("15.00")), (2, 1, Decimal("15.01")), (3, 2, Decimal("99.00")),
         (4, 3, Decimal("40.00")), (5, 3, Decimal("26.00")), (6, 9, Decimal("1.00")), (7, 1, Decimal("5.00"))],
        "request_id long, tier_id long, new_price decimal(10,2)")
    got = {r.request_id: r.reason for r in guards.price_change_decisions(tiers, changes).collect()}
    assert got == {1: None, 2: "rise_above_limit", 3: None, 4: "rise_above_limit", 5: None,
                   6: "unknown_tier", 7: None}


def test_adult_gate_birthdays(spark):
    base = _creator_world(spark)
    base["creators"][0]["is_nsfw"] = True
    base["users"] = [{"id": 1, "nickname": "c", "birth_date": d("1980-01-01")},
                     {"id": 2, "nickname": "a", "birth_date": d("2008-03-10")},
                     {"id": 3, "nickname": "b", "birth_date": d("2008-03-11")},
                     {"id": 4, "nickname": "leap", "birth_date": d("2008-02-29")}]
    base["subscriptions"] = [
        {"id": 1, "user_id": 2, "tier_id": 1, "start_date": d("2026-03-10")},
        {"id": 2, "user_id": 3, "tier_id": 1, "start_date": d("2026-03-10")},
        {"id": 3, "user_id": 4, "tier_id": 1, "start_date": d("2026-02-28")},
        {"id": 4, "user_id": 99, "tier_id": 1, "start_date": d("2026-02-28")},
        {"id": 5, "user_id": 2, "tier_id": 42, "start_date": d("2026-02-28")}]
    t = tables(spark, **base)
    got = {r.id: r.reason for r in guards.adult_content_decisions(t, t.subscriptions).collect()}
    assert got == {1: None, 2: "underage", 3: None, 4: "unknown_reference", 5: "unknown_reference"}


def test_signup_age(spark):
    users = frame(spark, "users", [
        {"id": 1, "birth_date": d("2013-07-15"), "registered_at": ts("2026-07-15 09:00:00")},
        {"id": 2, "birth_date": d("2013-07-16"), "registered_at": ts("2026-07-15 09:00:00")},
        {"id": 3, "birth_date": d("2013-07-16"), "registered_at": None},
        {"id": 4, "birth_date": d("2013-03-01"), "registered_at": ts("2026-03-01 00:00:00")},
        {"id": 5, "birth_date": d("2000-01-01"), "registered_at": None}])
    got = {r.id: r.reason for r in guards.signup_age_decisions(users, dt.date(2026, 7, 15)).collect()}
    assert got == {1: None, 2: "under_13", 3: "under_13", 4: None, 5: None}


def test_viral_ties_are_all_kept(spark):
    w = _creator_world(spark)
    w["posts"] = [{"id": i, "creator_id": 1, "title": f"p{i}", "published_at": ts("2026-01-01 00:00:00"),
                   "content_type": "VIDEO"} for i in (1, 2, 3)]
    w["reactions"] = [{"user_id": u, "post_id": p, "reaction_type_id": 1, "reacted_at": ts("2026-01-02 00:00:00")}
                      for p in (1, 2) for u in (5, 6)]
    got = sorted(r.post_id for r in reports.top_viral_post_per_category(spark, tables(spark, **w)).collect())
    assert got == [1, 2]
    w["reactions"] = []
    got = sorted(r.post_id for r in reports.top_viral_post_per_category(spark, tables(spark, **w)).collect())
    assert got == [1, 2, 3]


def test_email_domains_threshold_and_case(spark):
    users = ([{"id": i, "email": f"u{i}@Big.example  "} for i in range(11)]
             + [{"id": 100 + i, "email": f"u{i}@small.example"} for i in range(10)])
    got = [(r.domain, r.users) for r in reports.email_domains(spark, tables(spark, users=users)).collect()]
    assert got == [("big.example", 11)]


def test_retention_days_truncate(spark):
    w = _creator_world(spark)
    w["subscriptions"] = [{"id": 1, "user_id": 2, "tier_id": 1, "status": "Cancelada",
                           "start_date": d("2026-01-01"), "end_date": d("2026-01-31")},
                          {"id": 2, "user_id": 3, "tier_id": 1, "status": "cancelada ",
                           "start_date": d("2026-01-01"), "end_date": d("2026-02-01")}]
    rows = reports.churn_retention_days(spark, tables(spark, **w)).collect()
    assert [(r.tier_name, r.avg_days) for r in rows] == [("Fan", 30)]


def test_video_time_and_size_example(spark):
    w = _creator_world(spark)
    w["posts"] = [{"id": 1, "creator_id": 1, "content_type": "TEXTO"}, {"id": 2, "creator_id": 1}]
    videos = [{"post_id": 1, "duration_s": 3600, "resolution": "4K"},
              {"post_id": 2, "duration_s": 600, "resolution": "1080p "}]
    row = reports.video_time_and_size(spark, tables(spark, videos=videos, **w)).collect()[0]
    assert (row.duration, row.est_gb) == ("1h 10m", Decimal("31.00"))


def test_cross_category_spenders_example(spark):
    cats = [{"id": 1, "name": "Tecnología"}, {"id": 2, "name": "Fitness"}]
    creators = [{"user_id": 10, "category_id": 1}, {"user_id": 20, "category_id": 2}]
    tiers = [{"id": 1, "creator_id": 10}, {"id": 2, "creator_id": 20}]
    users = [{"id": u, "nickname": f"n{u}"} for u in (1, 2, 3)]
    subs = [{"id": 11, "user_id": 1, "tier_id": 1}, {"id": 12, "user_id": 1, "tier_id": 2},
            {"id": 21, "user_id": 2, "tier_id": 1}, {"id": 22, "user_id": 2, "tier_id": 2},
            {"id": 31, "user_id": 3, "tier_id": 1}]
    inv = [{"id": 1, "subscription_id": 11, "total": money(100)}, {"id": 2, "subscription_id": 12, "total": money(50)},
           {"id": 2, "subscription_id": 12, "total": money(50)},
           {"id": 3, "subscription_id": 21, "total": money(20)}, {"id": 4, "subscription_id": 22, "total": money(20)},
           {"id": 5, "subscription_id": 31, "total": money(200)}]
    t = tables(spark, categories=cats, creators=creators, tiers=tiers, users=users, subscriptions=subs, invoices=inv)
    assert [(r.user_id, r.spend) for r in reports.cross_category_spenders(spark, t).collect()] == [(1, Decimal("150.00"))]


def test_controversial_mean_of_ratios(spark):
    users = [{"id": 1, "nickname": "a"}, {"id": 2, "nickname": "b"}]
    creators = [{"user_id": 1}, {"user_id": 2}]
    posts = [{"id": 1, "creator_id": 1}, {"id": 2, "creator_id": 1}, {"id": 3, "creator_id": 1},
             {"id": 4, "creator_id": 2}, {"id": 5, "creator_id": 2}]

    def load(post, comments, reactions):
        c = [{"id": post * 100 + i, "user_id": 1, "post_id": post} for i in range(comments)]
        r = [{"user_id": 1000 + i, "post_id": post, "reaction_type_id": 1, "reacted_at": ts("2026-01-01 00:00:00")}
             for i in range(reactions)]
        return c, r
    cs, rs = [], []
    for post, c, r in [(1, 5, 1), (2, 3, 1), (3, 7, 0), (4, 1, 5), (5, 4, 2)]:
        a, b = load(post, c, r)
        cs += a
        rs += b
    t = tables(spark, users=users, creators=creators, posts=posts, comments=cs, reactions=rs)
    got = [(r.creator_id, r.posts, r.avg_ratio) for r in reports.controversial_creators(spark, t).collect()]
    assert got == [(1, 3, 4.0)]


def test_lurkers_example(spark):
    users = [{"id": u, "nickname": f"n{u}"} for u in (1, 2, 3)]
    subs = [{"id": 1, "user_id": 1, "tier_id": 1, "status": "Activa", "start_date": d("2026-01-15"),
             "renewal_date": d("2026-02-15")},
            {"id": 2, "user_id": 2, "tier_id": 1, "status": "Activa", "start_date": d("2026-01-15")},
            {"id": 3, "user_id": 3, "tier_id": 1, "status": "Vencida", "start_date": d("2026-01-15")}]
    inv = [{"id": 1, "subscription_id": 1, "total": money(15)}, {"id": 2, "subscription_id": 1, "total": money(15)}]
    comments = [{"id": 1, "user_id": 2, "post_id": 1}]
    t = tables(spark, users=users, subscriptions=subs, invoices=inv, comments=comments)
    got = [(r.user_id, r.last_subscription, r.spent) for r in reports.lurkers(spark, t).collect()]
    assert got == [(1, d("2026-02-15"), Decimal("30.00"))]


def test_full_coverage_uses_current_reactions(spark):
    users = [{"id": 1, "nickname": "a"}, {"id": 2, "nickname": "b"}]
    r = [{"user_id": 1, "post_id": p, "reaction_type_id": p, "reacted_at": ts("2026-01-01 00:00:00")} for p in range(1, 8)]
    r += [{"user_id": 2, "post_id": p, "reaction_type_id": p % 3 + 1, "reacted_at": ts("2026-01-01 00:00:00")}
          for p in range(1, 8)]
    r += [{"user_id": 2, "post_id": 1, "reaction_type_id": 7, "reacted_at": ts("2025-01-01 00:00:00")}]
    got = [(x.user_id, x.reactions) for x in reports.full_reaction_coverage(spark, tables(spark, users=users, reactions=r)).collect()]
    assert got == [(1, 7)]


def test_payout_example(spark):
    w = _creator_world(spark, subscribers=1)
    w["invoices"] = [{"id": 1, "subscription_id": 2, "issued_at": ts("2026-07-01 00:00:00"), "total": money(116)},
                     {"id": 2, "subscription_id": 2, "issued_at": ts("2026-08-01 00:00:00"), "total": money(50)}]
    row = reports.creator_payouts(spark, tables(spark, **w)).collect()[0]
    assert (row.billed, row.fee, row.net) == (Decimal("116.00"), Decimal("23.2000"), Decimal("92.8000"))
    assert row.fee + row.net == row.billed


def test_dashboard_end_day_is_midnight(spark):
    w = _creator_world(spark, subscribers=1)
    w["invoices"] = [{"id": 1, "subscription_id": 2, "issued_at": ts("2026-06-30 00:00:00"), "total": money(10)},
                     {"id": 2, "subscription_id": 2, "issued_at": ts("2026-06-30 10:00:00"), "total": money(20)}]
    row = dashboard.dashboard_kpis(spark, tables(spark, **w)).collect()[0]
    assert row.earned == Decimal("10.00")


def test_publish_parses_tag_lists(spark, tmp_path):
    t = tables(spark, tags=[{"id": 1, "name": "a"}], creators=[{"user_id": 5}],
               posts=[{"id": 10, "creator_id": 5}])
    req = spark.createDataFrame(
        [(1, 5, "hola", "texto ", "<p>hola</p>", "hola", " a, ,b,A "),
         (2, 5, "sin tipo", "AUDIO", None, None, "c"),
         (3, 6, "nadie", "TEXTO", "<p/>", "x", None),
         (4, 5, "falta", "TEXTO", None, "x", None)],
        "request_id long, creator_id long, title string, content_type string, html string, "
        "free_summary string, tags_csv string")
    for col, typ in [("published_at", "timestamp_ntz"), ("is_public", "boolean"), ("duration_s", "int"),
                     ("resolution", "string"), ("stream_url", "string"), ("width", "int"), ("height", "int"),
                     ("format", "string"), ("alt_text", "string"), ("image_url", "string")]:
        req = req.withColumn(col, F.lit(None).cast(typ))
    got = {r.request_id: (r.reason, r.post_id) for r in requests.publish_posts(spark, t, req, "first", out=str(tmp_path)).collect()}
    assert got == {1: (None, 11), 2: ("bad_content_type", None), 3: ("unknown_creator", None),
                   4: ("missing_subtype_field", None)}
    new_tags = [(r.id, r.name) for r in spark.read.parquet(f"{tmp_path}/tags/batch=first").collect()]
    assert new_tags == [(2, "b")]
    links = sorted((r.post_id, r.tag_id) for r in spark.read.parquet(f"{tmp_path}/post_tags/batch=first").collect())
    assert links == [(11, 1), (11, 2)]
    texts = spark.read.parquet(f"{tmp_path}/texts/batch=first").collect()
    assert [r.post_id for r in texts] == [11]


def test_email_pattern(spark):
    users = [{"id": 1, "email": "a@bc.de"}, {"id": 2, "email": "a@b.de"}, {"id": 3, "email": None}]
    rows = audits.audit_row_rules(spark, tables(spark, users=users)).filter(
        (F.col("table_name") == "users") & (F.col("column_name") == "email") & (F.col("rule") == "check")).collect()
    assert rows[0].violations == 1


def test_reject_batch_mode_rejects_everything(spark):
    tiers = frame(spark, "tiers", [{"id": 1, "price": money(10)}])
    changes = spark.createDataFrame([(1, 1, Decimal("12.00")), (2, 1, Decimal("30.00"))],
                                    "request_id long, tier_id long, new_price decimal(10,2)")
    decided = guards.price_change_decisions(tiers, changes)
    alone = {r.request_id: r.reason for r in guards.apply_mode(decided).collect()}
    whole = {r.request_id: r.reason for r in guards.apply_mode(decided, "reject_batch").collect()}
    assert alone == {1: None, 2: "rise_above_limit"}
    assert whole == {1: "batch_rejected", 2: "rise_above_limit"}


def test_dashboard_for_one_creator(spark):
    w = _creator_world(spark, subscribers=3)
    w["creators"].append({"user_id": 2, "category_id": 1})
    t = tables(spark, **w)
    assert [r.creator_id for r in dashboard.dashboard_kpis(spark, t, creator_id=2).collect()] == [2]
    assert {r.creator_id for r in dashboard.dashboard_top_fans(spark, t, creator_id=1).collect()} == {1}


def test_load_table_defaults(spark, tmp_path):
    from fanledger.sources.loading import load_table

    users = frame(spark, "users", [{"id": 1, "email": "a@bc.de", "registered_at": None},
                                   {"id": 2, "email": "nope", "registered_at": ts("2026-01-01 00:00:00")}])
    users.write.parquet(str(tmp_path / "users.parquet"))
    rows = {r.id: r for r in load_table(spark, str(tmp_path), "users").collect()}
    assert rows[1].registered_at == dt.datetime(2026, 7, 15) and rows[2].quarantine_rule is not None


def test_tax_and_band_on_any_frame(spark):
    from fanledger.functions.rules import add_revenue_band, add_tax_columns

    df = spark.createDataFrame([(Decimal("100.00"),), (Decimal("1500.00"),)], "amount decimal(10,2)")
    rows = add_revenue_band(add_tax_columns(df, "amount"), "total").collect()
    assert [(r.tax, r.total, r.band) for r in rows] == [
        (Decimal("16.00"), Decimal("116.00"), "Plata"), (Decimal("240.00"), Decimal("1740.00"), "Diamante")]


def test_audits_for_chosen_tables(spark):
    t = tables(spark, users=[{"id": 1, "nickname": "Ana"}, {"id": 2, "nickname": "ana "}])
    rows = audits.audit_unique_keys(spark, t, tables=["users"]).collect()
    assert {(r.key_name, r.repeated_values, r.extra_rows) for r in rows} == {("id", 0, 0), ("nickname", 1, 1)}
    assert {r.table_name for r in audits.audit_row_rules(spark, t, tables=["users"]).collect()} == {"users"}


def test_natural_keys_chain_and_keep_the_first_failure(spark):
    users = frame(spark, "users", [{"id": 1, "email": "a@x.example"}, {"id": 2, "email": " A@x.example"},
                                   {"id": 3, "email": "b@x.example"}])
    posts = frame(spark, "posts", [{"id": 10, "creator_id": 5, "title": "Hola"},
                                   {"id": 11, "creator_id": 5, "title": "hola "},
                                   {"id": 12, "creator_id": 5, "title": "Adiós"}])
    batch = spark.createDataFrame([(1, "a@x.example", "Adiós"), (2, "b@x.example", "hola"),
                                   (3, "b@x.example", "Adiós"), (4, "c@x.example", "Adiós")],
                                  "request_id long, email string, title string")
    email = F.lower(F.trim(F.col("email")))
    step1 = requests.resolve_natural_key(batch, users, [email], [email], "id").withColumnRenamed("id", "user_id")
    step2 = requests.resolve_natural_key(step1, posts.withColumn("creator_id", F.lit(5)),
                                         [F.lit(5), F.lower(F.rtrim("title"))],
                                         [F.col("creator_id"), F.lower(F.rtrim("title"))], "id")
    got = {r.request_id: (r.user_id, r.id, r.reason) for r in step2.collect()}
    assert got == {1: (None, 12, "ambiguous_key"), 2: (3, None, "ambiguous_key"),
                   3: (3, 12, None), 4: (None, 12, "unknown_key")}


def test_upgrades_follow_the_next_subscription(spark):
    from fanledger.operators import billing

    tiers_rows = [{"id": 1, "creator_id": 9, "tier_rank": 1}, {"id": 2, "creator_id": 9, "tier_rank": 2},
                  {"id": 3, "creator_id": 9, "tier_rank": 3}]
    subs = [{"id": 10, "user_id": 1, "tier_id": 1, "start_date": d("2026-01-31"), "end_date": d("2026-03-01")},
            {"id": 11, "user_id": 1, "tier_id": 3, "start_date": d("2026-02-01"), "end_date": d("2026-04-01")},
            {"id": 12, "user_id": 1, "tier_id": 2, "start_date": d("2026-05-01"), "end_date": d("2026-06-01")},
            {"id": 13, "user_id": 2, "tier_id": 2, "start_date": d("2026-01-01"), "end_date": d("2026-02-01")},
            {"id": 14, "user_id": 2, "tier_id": 1, "start_date": d("2026-01-01"), "end_date": d("2026-02-01")}]
    got = sorted(tuple(r) for r in billing.tier_upgrade_paths(spark, tables(spark, tiers=tiers_rows, subscriptions=subs)).collect())
    assert got == [(1, 9, 1, 3, 1, 3, 1)]
