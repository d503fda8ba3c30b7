"""Photo-sharing engagement: loading the app's raw exports and the questions asked of them.

Raw exports (``users``, ``photos``, ``likes``, ``comments``, ``follows``,
``photo_tags``, ``tags``) carry the export's own headers, one column the app
does not use, and times as day-first text. ``EXPORTS`` declares, for each, the
allowed columns, their clean names and types, and which may not be NULL.
``clean`` turns a raw export into its clean table; ``violations`` lists what
it rejects; ``ingest`` publishes all seven and reports the counts.

The questions work on the clean tables. Activity tables are counted per key
before any join (see ``cairn.operators.relations``), which keeps a user who
likes every photo, or a photo everybody likes, from overloading one task.
Queries that group by username merge namesakes on purpose, as the questions
are asked per username.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cairn.functions.columns import format_clock, format_month_day_year, percentage, truncate_to_second, weekday_name
from cairn.operators import distributions
from cairn.operators.metrics import one_row_total, top_k
from cairn.operators.relations import counts_per_key, outer_activity
from cairn.operators.schema import FieldSpec, check_columns, conform, raw_schema, valid_row
from cairn.operators.schema import violations as rule_violations
from cairn.sources.batches import load_batch
from cairn.sources.files import csv_scan
from cairn.sources.jdbc import jdbc_sink, row_count
from cairn.sources.tables import publish_tables, read_table, table_path

S = FieldSpec
# Allowed raw columns of each export, with clean name, type, NOT NULL and time flags.
EXPORTS: dict[str, list[FieldSpec]] = {
    "comments": [S("id", "id", "bigint", True), S("comment", "comment_text", "string"),
                 S("user_id", "user_id", "bigint", True), S("photo_id", "photo_id", "bigint"),
                 S("created_timestamp", "created_at", "timestamp_ntz", True, True)],
    "follows": [S("follower", "follower_id", "bigint", True), S("followee", "followee_id", "bigint"),
                S("created_time", "created_at", "timestamp_ntz", True, True)],
    "likes": [S("user_id", "user_id", "bigint", True), S("photo", "photo_id", "bigint"),
              S("created_time", "created_at", "timestamp_ntz", True, True)],
    "photo_tags": [S("photo", "photo_id", "bigint", True), S("tag_id", "tag_id", "bigint")],
    "photos": [S("id", "id", "bigint", True), S("image_link", "image_url", "string", True),
               S("user_id", "user_id", "bigint", True),
               S("created_date", "created_date", "timestamp_ntz", True, True)],
    "tags": [S("id", "id", "bigint", True), S("tag_text", "tag_name", "string", True),
             S("created_time", "created_at", "timestamp_ntz", True, True)],
    "users": [S("id", "id", "bigint", True), S("name", "username", "string", True),
              S("created_time", "created_at", "timestamp_ntz", True, True)],
}
# The timestamp column of each clean table that has one.
TIME_COLUMNS = {"comments": "created_at", "follows": "created_at", "likes": "created_at",
                "photos": "created_date", "tags": "created_at", "users": "created_at"}


def clean(raw: DataFrame, table: str) -> DataFrame:
    """The clean table of one raw export: allowed columns, clean names, valid rows only."""
    return conform(raw, EXPORTS[table])


def violations(raw: DataFrame, table: str) -> DataFrame:
    """Rejected raw rows of one export, one row per broken rule."""
    return rule_violations(raw, EXPORTS[table], table)


def schema_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """The quarantine of every raw export: table_name, column_name, raw_value, reason."""
    parts = [violations(df, name) for name, df in raw.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_exports(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All raw exports, read with their declared columns and types.

    The files' own columns are checked first, as Spark reads a declared column
    that a file lacks as NULLs.
    """
    raw = {}
    for name, fields in EXPORTS.items():
        check_columns(read_table(spark, base_dir, name), fields)
        raw[name] = spark.read.schema(raw_schema(fields)).parquet(table_path(base_dir, name))
    return raw


def read_exports_csv(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Raw exports from CSV files with a header line, every column read as text.

    The allowed columns are then found by header name and typed by ``clean``,
    so the exports may carry extra columns in any order.
    """
    return {name: csv_scan(spark, path, infer=False) for name, path in paths.items()}


def ingest(raw: dict[str, DataFrame], root: str, prefix: str = "") -> DataFrame:
    """Publish the clean tables and their quarantine; one row of counts per table.

    A rerun publishes new versions and switches the tables to them, so the
    tables are replaced, never appended to. Each count is taken on its own:
    rows read and rejected while the tables are written, rows loaded from the
    written table. A job that loses a row therefore shows it.
    """
    spark = next(iter(raw.values())).sparkSession
    frames, seen = {}, {}
    for name, df in raw.items():
        fields = EXPORTS[name]
        check_columns(df, fields)
        read, rejected = seen[name] = Observation(), Observation()
        declared = df.select([F.col(f"`{f.raw}`") for f in fields])
        count = F.count(F.lit(1)).alias("n")
        frames[f"{prefix}{name}"] = clean(declared.observe(read, count), name)
        frames[f"{prefix}{name}_rejected"] = violations(
            declared.filter(~valid_row(fields)).observe(rejected, count), name)
    counts = publish_tables(frames, root)
    rows = [(name, read.get["n"], counts[f"{prefix}{name}"], rejected.get["n"])
            for name, (read, rejected) in seen.items()]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")


def load_export_batch(raw: DataFrame, table: str, batch: int, root: str, prefix: str = "") -> bool:
    """Add one delivered batch of a raw export to its clean table; a batch that is in already adds nothing."""
    return load_batch(clean(raw, table), f"{prefix}{table}", batch, root)


def batch_counts(raw: DataFrame, batch_column: str, table: str, batches: int, prefix: str = "") -> DataFrame:
    """Rows read, loaded and rejected for each of ``batches`` batches, empty ones included.

    Rows read are counted in the export, rows loaded in the clean table.
    """
    spark = raw.sparkSession
    read = raw.groupBy(F.col(batch_column).cast("bigint").alias("batch")).agg(F.count("*").alias("read"))
    loaded = spark.table(f"{prefix}{table}").groupBy("batch").agg(F.count("*").alias("loaded"))
    n_read, n_loaded = F.coalesce("read", F.lit(0)), F.coalesce("loaded", F.lit(0))
    return (spark.range(batches).withColumnRenamed("id", "batch").join(read, "batch", "left").join(loaded, "batch", "left")
            .select(F.lit(table).alias("table_name"), "batch", n_read.alias("rows_read"), n_loaded.alias("rows_loaded"),
                    (n_read - n_loaded).alias("rows_rejected")))


def normalize_timestamps(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored timestamp, truncated to whole seconds, with its MM/dd/yyyy HH:mm:ss text."""
    parts = []
    for name, column in TIME_COLUMNS.items():
        if name not in tables:
            continue
        ts = truncate_to_second(F.col(column))
        parts.append(tables[name].select(
            F.lit(name).alias("table_name"), ts.alias("created_at"),
            F.concat(format_month_day_year(ts), F.lit(" "), format_clock(ts)).alias("created_text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_to_database(tables: dict[str, DataFrame], url: str, batch_size: int = 10_000,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Replace each clean table in the database; one row per table with the rows it holds.

    The tables are independent, so their writes run as concurrent Spark jobs
    from a few driver threads; each table is inserted in batches and its rows
    are then counted by the database.
    """
    spark = next(iter(tables.values())).sparkSession

    def export(name: str) -> tuple[str, int]:
        jdbc_sink(tables[name], url, name, batch_size=batch_size, properties=properties)
        return name, row_count(spark, url, name, properties)

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
        rows = list(pool.map(export, tables))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


# ---- Questions over the clean tables -------------------------------------------------------


def oldest_users(users: DataFrame, k: int = 5) -> DataFrame:
    """The k earliest registrations, ties at the cut to the smaller id."""
    return top_k(users.select("id", "username", "created_at"), k, [F.col("created_at"), F.col("id")])


def signups_by_weekday(users: DataFrame) -> DataFrame:
    """Registrations per English weekday name, most first."""
    return (users.groupBy(weekday_name("created_at").alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("registered_users"))
            .orderBy(F.col("registered_users").desc()))


def _owners(photos: DataFrame) -> DataFrame:
    """Distinct photo owners; the partial aggregation collapses prolific owners before the join."""
    return photos.select(F.col("user_id").alias("__owner")).distinct()


def never_posted(users: DataFrame, photos: DataFrame) -> DataFrame:
    """Users whose id owns no photo, with number_of_photos 0, by id."""
    owners = _owners(photos)
    return (users.join(owners, users["id"] == owners["__owner"], "left_anti")
            .select("id", "username").distinct()
            .withColumn("number_of_photos", F.lit(0).cast("bigint"))
            .orderBy("id"))


def most_liked_photo(likes: DataFrame, photos: DataFrame, users: DataFrame) -> DataFrame:
    """The photo with the most likes and its owner; ties to the smaller photo id, then user id."""
    per_photo = counts_per_key(likes.filter(F.col("photo_id").isNotNull()), "photo_id", name="__likes")
    owned = per_photo.join(photos.select(F.col("id").alias("photo_id"), "user_id"), "photo_id")
    named = owned.join(users.select(F.col("id").alias("user_id"), "username"), "user_id")
    grouped = (named.groupBy("photo_id", "user_id", "username")
               .agg(F.sum("__likes").alias("number_of_likes")))
    return top_k(grouped.select("photo_id", "number_of_likes", "user_id", "username"), 1,
                 [F.col("number_of_likes").desc(), F.col("photo_id"), F.col("user_id"), F.col("username")])


def average_posts(users: DataFrame, photos: DataFrame) -> DataFrame:
    """Photos rows, distinct users, and distinct photos per user rounded to 2 places.

    The two sides are aggregated separately: counting distinct values of both
    over one join would multiply rows through an Expand.
    """
    p = photos.agg(F.count(F.lit(1)).alias("total_photos"), F.count_distinct("id").alias("__distinct_photos"))
    u = users.agg(F.count_distinct("id").alias("total_users"))
    ratio = F.round(F.try_divide(F.col("__distinct_photos").cast("decimal(20,0)"),
                                 F.col("total_users").cast("decimal(20,0)")), 2)
    return p.crossJoin(u).select("total_photos", "total_users",
                                 ratio.cast("decimal(18,2)").alias("average_photos_per_user"))


def _posts_per_user(users: DataFrame, photos: DataFrame) -> DataFrame:
    per_owner = counts_per_key(photos, "user_id", name="__posts")
    return per_owner.join(users.select(F.col("id").alias("user_id"), "username"), "user_id")


def _posts_by_name(users: DataFrame, photos: DataFrame) -> DataFrame:
    return _posts_per_user(users, photos).groupBy("username").agg(F.sum("__posts").alias("total_posts"))


def post_ranking(users: DataFrame, photos: DataFrame) -> DataFrame:
    """Usernames by number of photos posted, most first, then by name; namesakes merge."""
    return _posts_by_name(users, photos).orderBy(F.col("total_posts").desc(), "username")


def total_posts(users: DataFrame, photos: DataFrame) -> DataFrame:
    """Number of (photo, owner) pairs whose owner is a known user."""
    return _posts_per_user(users, photos).agg(
        F.coalesce(F.sum("__posts"), F.lit(0)).cast("bigint").alias("total_posts"))


def poster_count(users: DataFrame, photos: DataFrame) -> DataFrame:
    """Number of distinct usernames that own at least one photo."""
    owners = _owners(photos)
    return (users.join(owners, users["id"] == owners["__owner"], "left_semi")
            .agg(F.count_distinct("username").alias("total_users_posted")))


def top_hashtags(photo_tags: DataFrame, tags: DataFrame, k: int = 5) -> DataFrame:
    """The k most used tags, ties at the cut to the smaller tag id."""
    per_tag = counts_per_key(photo_tags.filter(F.col("tag_id").isNotNull()), "tag_id", name="__uses")
    named = per_tag.join(tags.select(F.col("id").alias("tag_id"), "tag_name"), "tag_id")
    grouped = named.groupBy("tag_id", "tag_name").agg(F.sum("__uses").alias("number_of_times_tag_is_used"))
    return top_k(grouped.select("tag_name", "tag_id", "number_of_times_tag_is_used"), k,
                 [F.col("number_of_times_tag_is_used").desc(), F.col("tag_id"), F.col("tag_name")])


def _photo_total(photos: DataFrame, total_photos: int | None) -> DataFrame:
    if total_photos is not None:
        return photos.sparkSession.range(1).select(F.lit(total_photos).cast("bigint").alias("__total"))
    return one_row_total(photos, "__total")


def liked_everything(users: DataFrame, likes: DataFrame, photos: DataFrame,
                     total_photos: int | None = None) -> DataFrame:
    """Usernames whose like count equals the number of photos (likely bots)."""
    per_user = counts_per_key(likes, "user_id", counted="photo_id", name="__likes")
    named = per_user.join(users.select(F.col("id").alias("user_id"), "username"), "user_id")
    grouped = named.groupBy("username").agg(F.sum("__likes").alias("number_of_likes"))
    total = F.broadcast(_photo_total(photos, total_photos))
    return (grouped.crossJoin(total).filter(F.col("number_of_likes") == F.col("__total"))
            .select("username", "number_of_likes").orderBy("username"))


def liked_every_photo_exact(users: DataFrame, likes: DataFrame, photos: DataFrame) -> DataFrame:
    """Users who liked every distinct photo at least once, by set division."""
    photo_ids = photos.select(F.col("id").alias("photo_id")).distinct()
    liked = (likes.select("user_id", "photo_id").filter(F.col("photo_id").isNotNull()).distinct()
             .join(photo_ids, "photo_id", "left_semi")
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("__liked")))
    total = F.broadcast(one_row_total(photo_ids, "__total"))
    matched = users.select("id", "username").join(liked, users["id"] == liked["user_id"], "left")
    return (matched.crossJoin(total)
            .withColumn("photos_liked", F.coalesce(F.col("__liked"), F.lit(0)).cast("bigint"))
            .filter(F.col("photos_liked") == F.col("__total"))
            .select("id", "username", "photos_liked"))


def _comment_groups(users: DataFrame, comments: DataFrame, keys: list[str]) -> DataFrame:
    """Users fully outer joined to their comment counts, then grouped by ``keys``.

    Comments by unknown users come back with NULL id and username and so form
    one group of their own.
    """
    joined = outer_activity(users.select("id", "username"), "id", comments.select("user_id"), "user_id",
                            name="__comments")
    return joined.groupBy(*keys).agg(F.sum("__comments").cast("bigint").alias("number_of_comments"))


def never_commented(users: DataFrame, comments: DataFrame) -> DataFrame:
    """Usernames none of whose namesakes ever commented, by username."""
    return (_comment_groups(users, comments, ["username"])
            .filter(F.col("number_of_comments") == 0).orderBy("username"))


def comment_extremes(users: DataFrame, comments: DataFrame, photos: DataFrame,
                     total_photos: int | None = None) -> DataFrame:
    """Usernames that never commented or commented as often as there are photos."""
    total = F.broadcast(_photo_total(photos, total_photos))
    return (_comment_groups(users, comments, ["username"]).crossJoin(total)
            .filter((F.col("number_of_comments") == 0) | (F.col("number_of_comments") == F.col("__total")))
            .select("username", "number_of_comments")
            .orderBy("number_of_comments", "username"))


def extremes_share(users: DataFrame, comments: DataFrame, photos: DataFrame,
                   total_photos: int | None = None) -> DataFrame:
    """Accounts that never comment or comment on every photo: count and share of users."""
    total = F.broadcast(_photo_total(photos, total_photos))
    n = F.col("number_of_comments")
    flagged = (_comment_groups(users, comments, ["id", "username"]).crossJoin(total)
               .withColumn("__flag", F.when((n == 0) | (n == F.col("__total")), 1).otherwise(0)))
    return (flagged.agg(F.count("username").alias("total_users"),
                        F.coalesce(F.sum("__flag"), F.lit(0)).cast("bigint").alias("bots_celebs_accounts"))
            .withColumn("bots_celebs_accounts_pct", percentage("bots_celebs_accounts", "total_users")))


def _comments_by_user(users: DataFrame, comments: DataFrame) -> DataFrame:
    return (_comment_groups(users, comments, ["id", "username"])
            .filter(F.col("number_of_comments") != 0)
            .select("id", "username", "number_of_comments"))


def commenters(users: DataFrame, comments: DataFrame) -> DataFrame:
    """Users (and the unknown-user group) with at least one comment, fewest first, then by id."""
    return _comments_by_user(users, comments).orderBy("number_of_comments", "id")


def commenter_count(users: DataFrame, comments: DataFrame) -> DataFrame:
    """Number of known users who commented at least once."""
    return _comments_by_user(users, comments).agg(F.count("username").alias("total_users_with_comments"))


def follower_counts(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Every user with the number of follows rows naming them as followee and as follower.

    Follows are counted per user before the joins, so a user followed by a
    large share of everyone is reduced on the map side.
    """
    followers = counts_per_key(follows.filter(F.col("followee_id").isNotNull()), "followee_id", name="followers")
    following = counts_per_key(follows, "follower_id", name="following")
    u = users.select("id", "username")
    joined = (u.join(followers, u["id"] == followers["followee_id"], "left")
              .join(following, u["id"] == following["follower_id"], "left"))
    return (joined.select("id", "username",
                          F.coalesce(F.col("followers"), F.lit(0).cast("bigint")).alias("followers"),
                          F.coalesce(F.col("following"), F.lit(0).cast("bigint")).alias("following"))
            .orderBy(F.col("followers").desc(), F.col("id")))


def engagement_by_hour(likes: DataFrame, comments: DataFrame) -> DataFrame:
    """Likes and comments per hour of the day of their timestamps, for hours with any activity.

    Each table is counted per hour on its own (a partial aggregation down to at
    most 24 rows per task) before the two are put side by side.
    """
    per_hour = [
        likes.groupBy(F.hour("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("likes")),
        comments.groupBy(F.hour("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("comments")),
    ]
    joined = per_hour[0].join(per_hour[1], on="hour", how="full")
    return (joined.select(F.col("hour").cast("bigint").alias("hour"),
                          F.coalesce(F.col("likes"), F.lit(0).cast("bigint")).alias("likes"),
                          F.coalesce(F.col("comments"), F.lit(0).cast("bigint")).alias("comments"))
            .orderBy("hour"))


def posts_histogram(users: DataFrame, photos: DataFrame, bins: int = 10) -> DataFrame:
    """Posts per username in ``bins`` equal-width bins."""
    return distributions.histogram_fixed(_posts_by_name(users, photos), "total_posts", bins)


def posts_density(users: DataFrame, photos: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian density of posts per username on a grid."""
    return distributions.kernel_density(_posts_by_name(users, photos), "total_posts", points)


def comments_histogram(users: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments per commenter in a data-chosen number of equal-width bins."""
    return distributions.histogram_auto(_comments_by_user(users, comments), "number_of_comments")


def comments_density(users: DataFrame, comments: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian density of comments per commenter on a grid."""
    return distributions.kernel_density(_comments_by_user(users, comments), "number_of_comments", points)
