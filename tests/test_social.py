"""Engagement questions on small made-up app tables, with the awkward cases of each.

Every user, photo, like and comment below is invented for the tests.
"""

from __future__ import annotations

import datetime

import pytest

from cairn.plans import social

T0 = datetime.datetime(2016, 6, 1, 10, 0)


def users(spark, rows):
    return spark.createDataFrame([(i, n, T0 + datetime.timedelta(days=i)) for i, n in rows],
                                 "id bigint, username string, created_at timestamp_ntz")


def photos(spark, rows):
    return spark.createDataFrame([(i, f"https://img.test/{i}", u, T0) for i, u in rows],
                                 "id bigint, image_url string, user_id bigint, created_date timestamp_ntz")


def likes(spark, rows):
    return spark.createDataFrame([(u, p, T0) for u, p in rows], "user_id bigint, photo_id bigint, created_at timestamp_ntz")


def comments(spark, rows):
    return spark.createDataFrame([(k, "nice", u, p, T0) for k, (u, p) in enumerate(rows)],
                                 "id bigint, comment_text string, user_id bigint, photo_id bigint, created_at timestamp_ntz")


def test_average_posts_counts_everyone_and_rounds(spark):
    u = users(spark, [(i, f"u{i}") for i in range(1500)])
    p = photos(spark, [(i, i % 7) for i in range(2000)] + [(5000, 99999)])
    row = social.average_posts(u, p).first()
    assert (row.total_photos, row.total_users, str(row.average_photos_per_user)) == (2001, 1500, "1.33")


def test_namesakes_merge_by_username(spark):
    # Two users share a name; only one of them comments.
    u = users(spark, [(1, "sam"), (2, "sam"), (3, "kim")])
    c = comments(spark, [(1, 10)])
    never = [(r.username, r.number_of_comments) for r in social.never_commented(u, c).collect()]
    assert never == [("kim", 0)]
    p = photos(spark, [(10, 1), (11, 2)])
    share = social.extremes_share(u, c, p).first()
    # Per id: user 2 and user 3 never commented.
    assert (share.total_users, share.bots_celebs_accounts) == (3, 2)
    assert share.bots_celebs_accounts_pct == pytest.approx(200 / 3)


def test_row_count_versus_true_division(spark):
    u = users(spark, [(1, "a"), (2, "b"), (3, "c")])
    p = photos(spark, [(10, 1), (11, 1)])
    # User 1 likes photo 10 twice; user 2 likes both photos; user 3 likes photo 10 and a missing photo.
    lk = likes(spark, [(1, 10), (1, 10), (2, 10), (2, 11), (3, 10), (3, 99), (3, None)])
    by_count = sorted(r.username for r in social.liked_everything(u, lk, p).collect())
    exact = sorted(r.username for r in social.liked_every_photo_exact(u, lk, p).collect())
    assert by_count == ["a", "b", "c"]
    assert exact == ["b"]


def test_division_with_no_photos_keeps_everyone(spark):
    u = users(spark, [(1, "a"), (2, "b")])
    p = photos(spark, [])
    lk = likes(spark, [(1, 10)])
    got = sorted((r.id, r.photos_liked) for r in social.liked_every_photo_exact(u, lk, p).collect())
    assert got == [(1, 0), (2, 0)]


def test_unknown_commenters_form_one_null_group(spark):
    u = users(spark, [(1, "a"), (2, "b")])
    c = comments(spark, [(1, 10), (7, 10), (8, 11), (8, 12)])
    got = sorted(((r.id, r.username, r.number_of_comments) for r in social.commenters(u, c).collect()),
                 key=lambda t: (t[0] is None, t[0] or 0))
    assert got == [(1, "a", 1), (None, None, 3)]
    assert social.commenter_count(u, c).first()[0] == 1


def test_comment_extremes_keeps_qualifying_unknown_group(spark):
    u = users(spark, [(1, "a"), (2, "b")])
    p = photos(spark, [(10, 1), (11, 1)])
    c = comments(spark, [(1, 10), (1, 11), (9, 10), (9, 11)])
    got = [(r.username, r.number_of_comments) for r in social.comment_extremes(u, c, p).collect()]
    assert got == [("b", 0), (None, 2), ("a", 2)]


def test_most_liked_photo_breaks_ties_by_photo_id(spark):
    u = users(spark, [(1, "a"), (2, "b")])
    p = photos(spark, [(10, 2), (11, 1), (12, 1)])
    lk = likes(spark, [(1, 12), (2, 12), (1, 11), (2, 11), (1, 10), (1, 99), (2, None)])
    row = social.most_liked_photo(lk, p, u).first()
    assert (row.photo_id, row.number_of_likes, row.user_id, row.username) == (11, 2, 1, "a")


def test_oldest_users_cut_ties_by_id(spark):
    u = spark.createDataFrame([(i, f"u{i}", T0 if i < 4 else T0 + datetime.timedelta(hours=i)) for i in range(8, 0, -1)],
                              "id bigint, username string, created_at timestamp_ntz")
    assert [r.id for r in social.oldest_users(u, k=5).collect()] == [1, 2, 3, 4, 5]


def test_top_hashtags_treat_case_as_different(spark):
    pt = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 2), (5, 3), (6, None), (7, 42)], "photo_id bigint, tag_id bigint")
    tags = spark.createDataFrame([(1, "sun", T0), (2, "Sun", T0), (3, "sun ", T0)],
                                 "id bigint, tag_name string, created_at timestamp_ntz")
    got = [(r.tag_name, r.tag_id, r.number_of_times_tag_is_used) for r in social.top_hashtags(pt, tags, k=2).collect()]
    assert got == [("sun", 1, 2), ("Sun", 2, 2)]


def test_clean_and_violations_account_for_every_row(spark):
    # Made-up raw export rows: valid, unpadded, impossible date, NULL name, padded with a space.
    raw = spark.createDataFrame([
        (1, "ann", "13-04-2017 08:04", "personal"),
        (2, "bob", "3-4-2017 8:04", "personal"),
        (3, "cy", "31-02-2017 08:04", "personal"),
        (4, None, None, "creator"),
        (5, "dee", " 13-04-2017 08:04", "personal"),
    ], "id bigint, name string, created_time string, account_type string")
    clean = social.clean(raw, "users")
    assert clean.columns == ["id", "username", "created_at"]
    assert sorted(r.id for r in clean.collect()) == [1, 2]
    assert [f.nullable for f in clean.schema.fields] == [False, False, False]
    v = sorted(((r.column_name, r.raw_value, r.reason) for r in social.violations(raw, "users").collect()),
               key=lambda t: (t[0], t[1] or "", t[2]))
    assert v == [("created_at", None, "null"), ("created_at", " 13-04-2017 08:04", "invalid_time"),
                 ("created_at", "31-02-2017 08:04", "invalid_time"), ("username", None, "null")]


def test_missing_allowed_column_fails(spark):
    raw = spark.createDataFrame([(1, "x")], "id bigint, nickname string")
    with pytest.raises(ValueError):
        social.clean(raw, "users")


def test_ingest_replaces_tables_on_rerun(spark, scratch_dir):
    raw = {"users": spark.createDataFrame([(1, "ann", "13-04-2017 08:04", "p"), (2, "bob", "bad", "p")],
                                          "id bigint, name string, created_time string, account_type string")}
    first = [tuple(r) for r in social.ingest(raw, scratch_dir, prefix="t_").collect()]
    second = [tuple(r) for r in social.ingest(raw, scratch_dir, prefix="t_").collect()]
    assert first == second == [("users", 2, 1, 1)]
    assert spark.table("t_users").count() == 1
    assert spark.table("t_users_rejected").count() == 1


def test_ingest_from_csv_exports(spark, scratch_dir):
    import os
    # Made-up raw users export: an extra column first, then the allowed ones; one id is not a number.
    path = os.path.join(scratch_dir, "users.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("account_type,id,name,created_time\n")
        out.write("personal,1,ann ,13-04-2017 08:04\n")
        out.write('creator,2,"Zoë, the second",3-4-2017 8:04\n')
        out.write("personal,x3,bob,13-04-2017 08:04\n")
        out.write("personal,4,,13-04-2017 08:04\n")
    raw = social.read_exports_csv(spark, {"users": path})
    clean = social.clean(raw["users"], "users")
    assert sorted((r.id, r.username) for r in clean.collect()) == [(1, "ann "), (2, "Zoë, the second")]
    reasons = sorted((r.column_name, r.reason) for r in social.violations(raw["users"], "users").collect())
    assert reasons == [("id", "invalid_value"), ("username", "null")]
    counts = [tuple(r) for r in social.ingest(raw, scratch_dir, prefix="csv_").collect()]
    assert counts == [("users", 4, 2, 2)]


def test_engagement_hours_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on this day does not exist in New York; a time without zone keeps its hour.
        at = datetime.datetime(2017, 3, 12, 2, 30)
        lk = spark.createDataFrame([(1, 10, at), (2, 10, at)], "user_id bigint, photo_id bigint, created_at timestamp_ntz")
        c = spark.createDataFrame([(1, "x", 1, 10, at.replace(hour=23))],
                                  "id bigint, comment_text string, user_id bigint, photo_id bigint, created_at timestamp_ntz")
        got = [tuple(r) for r in social.engagement_by_hour(lk, c).collect()]
        assert got == [(2, 2, 0), (23, 0, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_text_beyond_its_length_bound_is_rejected(spark):
    from cairn.operators.schema import FieldSpec, conform, violations
    fields = [FieldSpec("id", "id", "bigint", True), FieldSpec("name", "username", "string", True, max_length=5)]
    # Made-up raw rows: one name is longer than the bound.
    raw = spark.createDataFrame([(1, "ann"), (2, "bartholomew")], "id bigint, name string")
    assert [r.id for r in conform(raw, fields).collect()] == [1]
    assert [(r.column_name, r.reason) for r in violations(raw, fields, "people").collect()] == [("username", "too_long")]


def test_published_clean_tables_declare_not_null(spark, scratch_dir):
    import glob
    import pyarrow.parquet as pq
    raw = {"users": spark.createDataFrame([(1, "ann", "13-04-2017 08:04", "p")],
                                          "id bigint, name string, created_time string, account_type string"),
           "photo_tags": spark.createDataFrame([(1, None, "x")], "photo bigint, tag_id bigint, added_by string")}
    social.ingest(raw, scratch_dir, prefix="nn_")
    users_file = glob.glob(f"{scratch_dir}/nn_users/*/*.parquet")[0]
    tags_file = glob.glob(f"{scratch_dir}/nn_photo_tags/*/*.parquet")[0]
    assert [f.nullable for f in pq.read_schema(users_file)] == [False, False, False]
    assert [f.nullable for f in pq.read_schema(tags_file)] == [False, True]


def test_rankings_order_ties_by_name_and_id(spark):
    u = users(spark, [(1, "zoe"), (2, "ann"), (3, "kim"), (4, "idle")])
    p = photos(spark, [(10, 1), (11, 2), (12, 3), (13, 3), (14, 99)])
    assert [tuple(r) for r in social.post_ranking(u, p).collect()] == [("kim", 2), ("ann", 1), ("zoe", 1)]
    assert social.poster_count(u, p).first()[0] == 3
    assert [r.username for r in social.never_posted(u, p).collect()] == ["idle"]
    c = comments(spark, [(3, 10), (1, 10), (2, 10), (2, 11)])
    assert [tuple(r) for r in social.commenters(u, c).collect()] == [(1, "zoe", 1), (3, "kim", 1), (2, "ann", 2)]
    assert social.commenter_count(u, c).first()[0] == 3


def test_distributions_read_unordered_counts(spark):
    u, p = users(spark, [(1, "zoe"), (2, "ann")]), photos(spark, [(10, 1), (11, 2)])
    plan = social.posts_density(u, p)._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort [total_posts" not in plan


def test_exports_are_read_as_declared_and_a_missing_column_fails(spark, scratch_dir):
    for name, fields in social.EXPORTS.items():
        columns = ", ".join(f"{f.raw} {'string' if f.day_first_time else f.dtype}" for f in fields)
        spark.createDataFrame([], f"extra int, {columns}").write.parquet(f"{scratch_dir}/{name}.parquet")
    raw = social.read_exports(spark, scratch_dir)
    assert raw["users"].columns == ["id", "name", "created_time"]
    (spark.createDataFrame([(1, "01-02-2023 10:00")], "id long, created_time string")
     .write.mode("overwrite").parquet(f"{scratch_dir}/users.parquet"))
    with pytest.raises(ValueError, match="name"):
        social.read_exports(spark, scratch_dir)


def test_ingest_counts_a_row_that_breaks_two_rules_once(spark, scratch_dir):
    users = spark.createDataFrame([(1, "ann", "01-02-2023 10:00"), (None, None, "01-02-2023 10:00"), (3, "cy", "soon")],
                                  "id long, name string, created_time string")
    report = social.ingest({"users": users}, scratch_dir, prefix="twice_").collect()
    assert [tuple(r) for r in report] == [("users", 3, 1, 2)]
    assert spark.table("twice_users_rejected").count() == 3


def test_signups_by_weekday_rank_the_busiest_day_first(spark):
    # 2 June 2016 was a Thursday; ids 1 and 8 are a week apart.
    u = users(spark, [(1, "a"), (2, "b"), (8, "c"), (15, "c")])
    assert [tuple(r) for r in social.signups_by_weekday(u).collect()] == [("Thursday", 3), ("Friday", 1)]


def test_posters_are_counted_by_name(spark):
    u = users(spark, [(1, "sam"), (2, "sam"), (3, "Sam"), (4, "kim")])
    assert social.poster_count(u, photos(spark, [(1, 1), (2, 1), (3, 2), (4, 3), (5, 77)])).first()[0] == 2
    assert social.poster_count(u, photos(spark, [])).first()[0] == 0


def test_follower_counts_list_users_nobody_follows(spark):
    u = users(spark, [(1, "a"), (2, "b"), (3, "c")])
    follows = spark.createDataFrame([(1, 2), (3, 2), (3, 2), (1, None), (9, 1)], "follower_id bigint, followee_id bigint")
    got = {r.id: (r.followers, r.following) for r in social.follower_counts(u, follows).collect()}
    assert got == {1: (1, 2), 2: (3, 0), 3: (0, 2)}
