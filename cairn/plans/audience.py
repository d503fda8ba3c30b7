"""Who to address and whom to pay: profiles, suggestions, retention and hashtag reception.

All functions take clean app tables, as ``cairn.plans.social.clean`` returns
them. Likes, comments and follows hold repeated rows and a few users or photos
with a large share of all rows, so each table is reduced to distinct facts, and
those to counts, before it meets another one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import percentage
from cairn.sources.tables import publish_table

# Followers and followees of one account that are paired in one task.
PAIRING_SIDE = 1000


def _tagged(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def photo_reception(likes: DataFrame, comments: DataFrame) -> DataFrame:
    """``photo_id, likes, comments``: distinct users that liked a photo, distinct comments on it."""
    facts = _tagged(likes.select("photo_id", F.lit(True).alias("liked"), F.col("user_id").alias("fact")),
                    comments.select("photo_id", F.lit(False).alias("liked"), F.col("id").alias("fact")))
    return (facts.filter("photo_id is not null").distinct().groupBy("photo_id")
            .agg(F.count_if("liked").alias("likes"), F.count_if(~F.col("liked")).alias("comments")))


def user_profiles(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame,
                  follows: DataFrame) -> DataFrame:
    """One row per user: what they posted, gave and received, and when they were last active.

    Everything a user did is one row of a kind and the item it was done to, so a
    single pass over distinct rows gives all counts. What a photo received is
    counted per photo and then credited to its owner.
    """
    def done(rows: DataFrame, user: str, kind: str, item: str, at: str | None) -> DataFrame:
        time = F.lit(None).cast("timestamp_ntz") if at is None else F.col(at)
        return rows.select(F.col(user).alias("user_id"), F.lit(kind).alias("kind"), F.col(item).alias("item"),
                           time.alias("at"))

    deeds = _tagged(done(photos, "user_id", "photos_posted", "id", "created_date"),
                    done(likes, "user_id", "likes_given", "photo_id", "created_at"),
                    done(comments, "user_id", "comments_given", "id", "created_at"),
                    done(follows, "follower_id", "following", "followee_id", "created_at"),
                    done(follows, "followee_id", "followers", "follower_id", None))
    counted = ["photos_posted", "likes_given", "comments_given", "following", "followers"]
    received = ["likes_received", "comments_received"]
    given = (deeds.filter("user_id is not null").groupBy("user_id", "kind", "item").agg(F.max("at").alias("at"))
             .groupBy("user_id").agg(*[F.count_if((F.col("kind") == k) & F.col("item").isNotNull()).alias(k)
                                       for k in counted], F.max("at").alias("last_active_at")))
    owners = photos.select(F.col("id").alias("photo_id"), "user_id").distinct()
    credited = (photo_reception(likes, comments).join(owners, "photo_id").groupBy("user_id")
                .agg(F.sum("likes").alias("likes_received"), F.sum("comments").alias("comments_received")))
    order = ["photos_posted", "likes_given", "likes_received", "comments_given", "comments_received", "following",
             "followers"]
    return (users.select(F.col("id").alias("user_id"), "username", "created_at")
            .join(given, "user_id", "left").join(credited, "user_id", "left")
            .fillna(0, counted + received)
            .select(F.col("user_id").alias("id"), "username", "created_at", *order, "last_active_at"))


def publish_profiles(profiles: DataFrame, root: str, name: str = "user_profiles") -> DataFrame:
    """Write the profiles as table ``name``, replacing an earlier version as a whole."""
    return publish_table(profiles, name, root)


def hashtag_engagement(photo_tags: DataFrame, tags: DataFrame, photos: DataFrame, likes: DataFrame,
                       comments: DataFrame) -> DataFrame:
    """Average likes and comments per photo that carries a tag, best liked tags first.

    What a photo received is counted once and then spread over its tags. A
    repeated link counts once; a photo without likes or comments counts as 0.
    """
    links = photo_tags.filter("tag_id is not null").distinct()
    known = photos.select(F.col("id").alias("photo_id")).distinct()
    reception = (known.join(photo_reception(likes, comments), "photo_id", "left")
                 .fillna(0, ["likes", "comments"]))
    per_tag = links.join(reception, "photo_id").groupBy("tag_id").agg(
        F.count("*").alias("photo_count"), F.avg("likes").alias("average_likes"),
        F.avg("comments").alias("average_comments"))
    names = tags.select(F.col("id").alias("tag_id"), "tag_name").distinct()
    return (names.join(per_tag, "tag_id")
            .select("tag_id", "tag_name", "photo_count", "average_likes", "average_comments")
            .orderBy(F.col("average_likes").desc(), "tag_id"))


def cohort_retention(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame,
                     follows: DataFrame) -> DataFrame:
    """Active users per sign-up month and month since, up to the latest month with any activity.

    Months in which nobody of a cohort was active appear with 0. Activity before
    the sign-up month, and by unknown users, is ignored.
    """
    def month(column: str) -> Column:
        return F.trunc(F.to_date(column), "month")

    cohorts = users.select("id", month("created_at").alias("cohort_month")).distinct()
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_users"))
    active = _tagged(*[rows.select(F.col(user).alias("id"), month(at).alias("month")) for rows, user, at in (
        (photos, "user_id", "created_date"), (likes, "user_id", "created_at"),
        (comments, "user_id", "created_at"), (follows, "follower_id", "created_at"))]).distinct()
    cells = (active.join(cohorts, "id").filter("month >= cohort_month")
             .groupBy("cohort_month", "month").agg(F.count("*").alias("active_users")))
    latest = F.broadcast(cells.agg(F.max("month").alias("latest")))
    # One row per cohort meets the one latest month, and is then spread over its months.
    grid = (sizes.join(latest, F.col("cohort_month") <= F.col("latest"))
            .withColumn("month", F.explode(F.sequence("cohort_month", "latest", F.expr("interval 1 month")))))
    return (grid.join(cells, ["cohort_month", "month"], "left").fillna(0, ["active_users"])
            .select("cohort_month",
                    F.months_between("month", "cohort_month").cast("bigint").alias("months_since_signup"),
                    "cohort_users", "active_users",
                    percentage("active_users", "cohort_users").alias("retention_pct")))


def follow_suggestions(users: DataFrame, follows: DataFrame, k: int = 10, side: int = PAIRING_SIDE) -> DataFrame:
    """For each user the ``k`` accounts that most of those they follow already follow.

    Pairing everyone who follows an account with everyone it follows makes one
    row per two-step path. An account with many of both is cut into a grid of
    cells with about ``side`` followers and ``side`` followees, so that no task
    holds all its pairs. Existing follows travel with the paths and cancel them
    in the same aggregation.
    """
    known = users.select(F.col("id").alias("user_id")).distinct()
    links = follows.filter("followee_id is not null").select("follower_id", "followee_id").distinct()
    incoming = (links.withColumnsRenamed({"follower_id": "user_id", "followee_id": "middle"})
                .join(known, "user_id", "left_semi"))
    outgoing = (links.withColumnsRenamed({"follower_id": "middle", "followee_id": "user_id"})
                .join(known, "user_id", "left_semi").withColumnRenamed("user_id", "suggested"))
    degrees = (_tagged(incoming.select("middle", F.lit(1).alias("i"), F.lit(0).alias("o")),
                       outgoing.select("middle", F.lit(0).alias("i"), F.lit(1).alias("o")))
               .groupBy("middle").agg(F.sum("i").alias("i"), F.sum("o").alias("o")).filter("i > 0 and o > 0")
               .select("middle", F.ceil(F.col("i") / side).alias("rows"), F.ceil(F.col("o") / side).alias("columns")))

    def placed(part: DataFrame, node: str, own: str, other: str) -> DataFrame:
        """Each link in its own row or column of its account's grid, copied along the other one."""
        return (part.join(degrees, "middle")
                .withColumn(f"{own}_at", F.pmod(F.xxhash64(node), own))
                .withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .select("middle", "rows_at", "columns_at", node))

    paths = placed(incoming, "user_id", "rows", "columns").join(
        placed(outgoing, "suggested", "columns", "rows"), ["middle", "rows_at", "columns_at"])
    seen = _tagged(paths.filter("user_id <> suggested").select("user_id", "suggested", F.lit(1).alias("path")),
                   incoming.select("user_id", F.col("middle").alias("suggested"), F.lit(0).alias("path")))
    candidates = (seen.groupBy("user_id", "suggested")
                  .agg(F.sum("path").alias("followed_by"), F.min("path").alias("new")).filter("new = 1"))
    best = Window.partitionBy("user_id").orderBy(F.col("followed_by").desc(), "suggested")
    names = users.groupBy(F.col("id").alias("suggested")).agg(F.min("username").alias("suggested_username"))
    return (candidates.withColumn("suggestion_rank", F.row_number().over(best)).filter(F.col("suggestion_rank") <= k)
            .join(names, "suggested")
            .select("user_id", F.col("suggested").alias("suggested_user_id"), "suggested_username", "followed_by",
                    F.col("suggestion_rank").cast("bigint").alias("suggestion_rank")))


def activity_bursts(users: DataFrame, photos: DataFrame, likes: DataFrame, comments: DataFrame, follows: DataFrame,
                    minutes: int = 60) -> DataFrame:
    """The most actions that each user ever made within ``minutes``, and when that span first started.

    Spans start at an action. An action is also placed on the earlier days from
    which a span can reach it, so each day of a user is counted on its own and an
    account with very many actions is spread over its days.
    """
    acted = _tagged(*[rows.distinct().select(F.col(user).alias("user_id"), F.col(at).alias("at")) for rows, user, at in (
        (photos, "user_id", "created_date"), (likes, "user_id", "created_at"), (comments, "user_id", "created_at"),
        (follows, "follower_id", "created_at"))])
    reach = F.expr(f"INTERVAL '{minutes}' MINUTE")
    placed = acted.withColumn("day", F.explode(F.sequence(F.to_date(F.col("at") - reach), F.to_date("at"))))
    spans = placed.withColumn("n", F.expr(f"""count(*) OVER (PARTITION BY user_id, day ORDER BY at
        RANGE BETWEEN CURRENT ROW AND INTERVAL '{minutes * 60 - 0.000001:.6f}' SECOND FOLLOWING)"""))
    peaks = (spans.filter(F.to_date("at") == F.col("day")).groupBy("user_id", "n").agg(
        F.min("at").alias("start"), F.count("*").alias("actions"))
        .groupBy("user_id").agg(F.sum("actions").alias("actions"), F.max(F.struct("n", "start")).alias("peak")))
    return (users.select("id", "username").join(peaks, F.col("id") == F.col("user_id"))
            .select("id", "username", "actions", F.col("peak.n").alias("peak_actions"), F.col("peak.start").alias("peak_start"))
            .orderBy(F.desc("peak_actions"), "id"))
