"""Profiles, suggestions, retention and hashtags on made-up users, with the rows that are easy to get wrong."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

import pytest

from cairn.plans import audience

PHOTOS = "id long, image_url string, user_id long, created_date timestamp_ntz"
LIKES = "user_id long, photo_id long, created_at timestamp_ntz"
COMMENTS = "id long, comment_text string, user_id long, photo_id long, created_at timestamp_ntz"
FOLLOWS = "follower_id long, followee_id long, created_at timestamp_ntz"
USERS = "id long, username string, created_at timestamp_ntz"


def day(month: int, of: int = 1) -> datetime.datetime:
    return datetime.datetime(2017, month, of, 12)


@pytest.fixture(scope="module")
def app(spark):
    """Three users; user 3 signed up last and never did anything. User 9 and photo 99 are unknown."""
    return {
        "users": spark.createDataFrame([(1, "ann", day(1)), (2, "bo", day(1)), (3, "cy", day(3))], USERS),
        "photos": spark.createDataFrame([(10, "a", 1, day(1)), (11, "b", 1, day(2)), (12, "c", 2, day(1))], PHOTOS),
        "likes": spark.createDataFrame(
            [(1, 10, day(1)), (2, 10, day(1)), (2, 10, day(1)), (9, 10, day(1)), (2, 99, day(4)), (2, None, day(5, 2))], LIKES),
        "comments": spark.createDataFrame(
            [(20, "x", 1, 12, day(1)), (20, "x", 1, 12, day(1)), (21, None, 9, 12, day(6)), (22, "y", 1, None, day(1))],
            COMMENTS),
        "follows": spark.createDataFrame([(1, 2, day(1)), (1, 2, day(1)), (2, None, day(1)), (9, 1, day(1))], FOLLOWS),
    }


def test_profiles(app):
    rows = {r["id"]: tuple(r)[3:] for r in audience.user_profiles(**app).collect()}
    assert rows == {1: (2, 1, 3, 2, 0, 1, 1, day(2)), 2: (1, 2, 0, 0, 2, 0, 1, day(5, 2)), 3: (0,) * 7 + (None,)}


def test_a_rerun_replaces_the_profiles(spark, app, scratch_dir):
    profiles = audience.user_profiles(**app)
    audience.publish_profiles(profiles, scratch_dir, "profiles_rerun")
    assert audience.publish_profiles(profiles.filter("id = 1"), scratch_dir, "profiles_rerun").count() == 1
    assert spark.table("profiles_rerun").count() == 1


def test_retention_has_months_without_activity(app):
    rows = [tuple(r) for r in audience.cohort_retention(**app).orderBy("cohort_month", "months_since_signup").collect()]
    january, march = datetime.date(2017, 1, 1), datetime.date(2017, 3, 1)
    # The last activity of a known user is in May; the comment in June is by an unknown one.
    assert rows == [(january, 0, 2, 2, 100.0), (january, 1, 2, 1, 50.0), (january, 2, 2, 0, 0.0),
                    (january, 3, 2, 1, 50.0), (january, 4, 2, 1, 50.0),
                    (march, 0, 1, 0, 0.0), (march, 1, 1, 0, 0.0), (march, 2, 1, 0, 0.0)]


def test_retention_without_activity_has_no_rows(app):
    nothing = {name: rows.limit(0) for name, rows in app.items() if name != "users"}
    assert audience.cohort_retention(app["users"], **nothing).count() == 0


def test_hashtags_count_each_photo_once(spark, app):
    links = spark.createDataFrame([(10, 1), (10, 1), (11, 1), (10, 2), (99, 2), (12, None), (12, 77)],
                                  "photo_id long, tag_id long")
    tags = spark.createDataFrame([(1, "sun"), (2, "Sun"), (3, "unused")], "id long, tag_name string")
    rows = audience.hashtag_engagement(links, tags, app["photos"], app["likes"], app["comments"]).collect()
    assert [tuple(r) for r in rows] == [(2, "Sun", 1, 3.0, 0.0), (1, "sun", 2, 1.5, 0.0)]


@pytest.mark.parametrize("side", [3, 1000])
def test_suggestions_match_a_walk_over_two_steps(spark, side):
    pick = random.Random(5)
    ids = range(1, 41)
    # Account 7 follows and is followed by nearly everybody; accounts over 35 are unknown.
    pairs = [(pick.choice(ids), pick.choice(ids)) for _ in range(250)] + [(i, 7) for i in ids] + [(7, i) for i in range(5, 41)]
    known = {i for i in ids if i <= 35}
    followed = defaultdict(set)
    for a, b in pairs:
        followed[a].add(b)
    expected = set()
    for user in known:
        ways = Counter(w for middle in followed[user] for w in followed[middle]
                       if w in known and w != user and w not in followed[user])
        best = sorted(ways.items(), key=lambda x: (-x[1], x[0]))[:4]
        expected |= {(user, w, f"u{w}", n, rank) for rank, (w, n) in enumerate(best, 1)}
    users = spark.createDataFrame([(i, f"u{i}", day(1)) for i in known], USERS)
    follows = spark.createDataFrame([(a, b, day(1)) for a, b in pairs] + [(1, None, day(1))], FOLLOWS)
    assert {tuple(r) for r in audience.follow_suggestions(users, follows, k=4, side=side).collect()} == expected
