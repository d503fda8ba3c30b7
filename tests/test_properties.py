"""Properties that must hold on any input: splits add up, totals agree, results ignore partitioning.

All inputs are small tables generated for the tests.
"""

from __future__ import annotations

import datetime

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cairn.operators.metrics import running_total
from cairn.plans import social

T0 = datetime.datetime(2016, 6, 1)
ids = st.integers(min_value=1, max_value=8)


def users_frame(spark, user_ids):
    return spark.createDataFrame([(i, f"name{i % 3}", T0) for i in sorted(set(user_ids))],
                                 "id bigint, username string, created_at timestamp_ntz")


def photos_frame(spark, owners):
    return spark.createDataFrame([(k, f"https://img.test/{k}", o, T0) for k, o in enumerate(owners)],
                                 "id bigint, image_url string, user_id bigint, created_date timestamp_ntz")


@settings(max_examples=10, deadline=None)
@given(st.lists(ids, min_size=1, max_size=8), st.lists(ids, max_size=10))
def test_posters_and_non_posters_split_the_users(spark, user_ids, owners):
    users, photos = users_frame(spark, user_ids), photos_frame(spark, owners)
    never = {r.id for r in social.never_posted(users, photos).collect()}
    posted = {r.id for r in users.join(photos, users["id"] == photos["user_id"], "left_semi").collect()}
    assert never | posted == set(user_ids) and not never & posted
    assert social.total_posts(users, photos).first()[0] == sum(o in set(user_ids) for o in owners)
    ranking = social.post_ranking(users, photos).collect()
    assert sum(r.total_posts for r in ranking) == social.total_posts(users, photos).first()[0]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 5), st.one_of(st.none(), st.integers(-3, 9))),
                min_size=1, max_size=15))
def test_last_running_total_equals_group_sum(spark, rows):
    df = spark.createDataFrame(rows, "k string, d int, v int")
    with_total = df.withColumn("t", running_total(F.col("v"), ["k"], ["d"]))
    last = with_total.groupBy("k").agg(F.max_by("t", "d").alias("last"), F.sum("v").alias("total"))
    for r in last.collect():
        assert r.last == r.total


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(ids, st.one_of(st.none(), ids)), max_size=20), st.integers(1, 5))
def test_commenters_ignore_partitioning(spark, pairs, parts):
    users = users_frame(spark, [1, 2, 3, 4])
    comments = spark.createDataFrame([(k, "c", u, p, T0) for k, (u, p) in enumerate(pairs)],
                                     "id bigint, comment_text string, user_id bigint, photo_id bigint, created_at timestamp_ntz")
    def key(row):
        return tuple((x is None, x if x is not None else 0) for x in row)

    a = sorted((tuple(r) for r in social.commenters(users, comments).collect()), key=key)
    b = sorted((tuple(r) for r in social.commenters(users.repartition(parts), comments.repartition(parts)).collect()),
               key=key)
    assert a == b
    assert sum(r[2] for r in a) == len(pairs)
