"""Runnable jobs: each reads its input tables from a base folder and returns its result.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the input
tables as ``<table>.parquet``. Jobs that must keep something (staged tables,
published extracts, clean tables, a CSV history, a stream checkpoint) write it
under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from cairn.plans import audience, epidemic, housing, prices, social
from cairn.sources.jdbc import jdbc_source
from cairn.sources.tables import new_run_dir, output_root, read_table
from cairn.streaming import price_stream

# Raw app exports, in load order.
SOCIAL_EXPORTS = ["comments", "follows", "likes", "photo_tags", "photos", "tags", "users"]
# Embedded database used when no other JDBC URL is configured; it lives inside
# this Spark process, so it only suits a local master.
DEFAULT_JDBC_URL = "jdbc:derby:memory:cairn_app;create=true"
JDBC_URL_SETTING = "spark.cairn.jdbc.url"


def _deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "deaths")


def _vaccinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vaccinations")


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "property_sales")


def _clean(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [social.clean(read_table(spark, base_dir, n), n) for n in names]


def jdbc_url(spark: SparkSession) -> str:
    """The database to export to: ``spark.cairn.jdbc.url`` if set, else the embedded one.

    The embedded database writes its log beside the job's other output rather
    than into the working folder of the process.
    """
    url = spark.conf.get(JDBC_URL_SETTING, DEFAULT_JDBC_URL)
    folder = output_root(spark).removeprefix("file:")
    if url == DEFAULT_JDBC_URL and folder.startswith("/"):
        system = spark.sparkContext._jvm.java.lang.System
        if system.getProperty("derby.stream.error.file") is None:
            os.makedirs(folder, exist_ok=True)
            system.setProperty("derby.stream.error.file", f"{folder}/derby.log")
    return url


# ---- Epidemic panel -------------------------------------------------------------------------

def epi_deaths_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.deaths_listing(_deaths(spark, base_dir))


def epi_vaccinations_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.vaccinations_listing(_vaccinations(spark, base_dir))


def epi_core_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.core_series(_deaths(spark, base_dir))


def epi_fatality_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.fatality_rate(_deaths(spark, base_dir))


def epi_infection_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.infection_rate(_deaths(spark, base_dir))


def epi_peak_infection(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.peak_infection(_deaths(spark, base_dir))


def epi_deaths_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.deaths_by_country(_deaths(spark, base_dir))


def epi_deaths_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.deaths_by_region(_deaths(spark, base_dir))


def epi_world_cumulative_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.world_cumulative_sums(_deaths(spark, base_dir))


def epi_rolling_vaccinations(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.rolling_vaccinations(_deaths(spark, base_dir), _vaccinations(spark, base_dir))


def epi_vaccinated_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.vaccinated_share(_deaths(spark, base_dir), _vaccinations(spark, base_dir),
                                     output_root(spark))


def epi_weekly_new_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.weekly_new_cases(_deaths(spark, base_dir))


def epi_monthly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.monthly_report(_deaths(spark, base_dir), _vaccinations(spark, base_dir))


def epi_region_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.region_audit(_deaths(spark, base_dir))


def epi_deaths_by_vaccination_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.deaths_by_vaccination_level(_deaths(spark, base_dir), _vaccinations(spark, base_dir))


def dash_global_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.global_totals(_deaths(spark, base_dir))


def dash_deaths_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.deaths_by_location(_deaths(spark, base_dir))


def dash_infection_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.infection_by_location(_deaths(spark, base_dir))


def dash_infection_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.infection_by_date(_deaths(spark, base_dir))


def epi_dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return epidemic.dashboard_refresh(_deaths(spark, base_dir), output_root(spark))


# ---- Property sales -------------------------------------------------------------------------

def housing_standardize_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing.standardize_date(_sales(spark, base_dir))


def housing_missing_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing.missing_addresses(_sales(spark, base_dir))


def housing_fill_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing.fill_candidates(_sales(spark, base_dir))


def housing_fill_address(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing.fill_address(_sales(spark, base_dir))


def housing_split_property_address(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing.split_property_address(_sales(spark, base_dir))


def housing_split_owner_address(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing.split_owner_address(_sales(spark, base_dir))


def housing_vacancy_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing.vacancy_counts(_sales(spark, base_dir))


def housing_normalize_vacancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing.normalize_vacancy(_sales(spark, base_dir))


def housing_deduplicate(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing.deduplicate(_sales(spark, base_dir))


def housing_duplicate_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing.duplicate_sales(_sales(spark, base_dir))


def housing_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing.clean(_sales(spark, base_dir), output_root(spark))


def housing_sales_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing.sales_by_city(_sales(spark, base_dir))


def housing_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing.price_index(_sales(spark, base_dir))


def housing_assessment_fairness(spark: SparkSession, base_dir: str) -> DataFrame:
    return housing.assessment_fairness(_sales(spark, base_dir))


# ---- Photo-sharing app ----------------------------------------------------------------------

def social_clean_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(spark, base_dir, "comments")[0]


def social_clean_follows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(spark, base_dir, "follows")[0]


def social_clean_likes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(spark, base_dir, "likes")[0]


def social_clean_photo_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(spark, base_dir, "photo_tags")[0]


def social_clean_photos(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(spark, base_dir, "photos")[0]


def social_clean_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(spark, base_dir, "tags")[0]


def social_clean_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(spark, base_dir, "users")[0]


def social_schema_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.schema_violations(social.read_exports(spark, base_dir))


def social_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.ingest(social.read_exports(spark, base_dir), output_root(spark), prefix="app_")


def social_normalize_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ["comments", "follows", "likes", "photos", "tags", "users"]
    return social.normalize_timestamps(dict(zip(names, _clean(spark, base_dir, *names))))


def social_export_to_database(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = dict(zip(SOCIAL_EXPORTS, _clean(spark, base_dir, *SOCIAL_EXPORTS)))
    return social.export_to_database(tables, jdbc_url(spark))


def database_table_read(spark: SparkSession, base_dir: str) -> DataFrame:
    url = jdbc_url(spark)
    social.export_to_database({"users": _clean(spark, base_dir, "users")[0]}, url)
    return jdbc_source(spark, url, table="users", partition_column="id", num_partitions=8)


def social_oldest_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.oldest_users(*_clean(spark, base_dir, "users"))


def social_signups_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.signups_by_weekday(*_clean(spark, base_dir, "users"))


def social_never_posted(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.never_posted(*_clean(spark, base_dir, "users", "photos"))


def social_most_liked_photo(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.most_liked_photo(*_clean(spark, base_dir, "likes", "photos", "users"))


def social_average_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.average_posts(*_clean(spark, base_dir, "users", "photos"))


def social_post_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.post_ranking(*_clean(spark, base_dir, "users", "photos"))


def social_total_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.total_posts(*_clean(spark, base_dir, "users", "photos"))


def social_poster_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.poster_count(*_clean(spark, base_dir, "users", "photos"))


def social_top_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.top_hashtags(*_clean(spark, base_dir, "photo_tags", "tags"))


def social_liked_everything(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.liked_everything(*_clean(spark, base_dir, "users", "likes", "photos"))


def social_liked_every_photo_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.liked_every_photo_exact(*_clean(spark, base_dir, "users", "likes", "photos"))


def social_never_commented(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.never_commented(*_clean(spark, base_dir, "users", "comments"))


def social_comment_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.comment_extremes(*_clean(spark, base_dir, "users", "comments", "photos"))


def social_extremes_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.extremes_share(*_clean(spark, base_dir, "users", "comments", "photos"))


def social_commenters(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.commenters(*_clean(spark, base_dir, "users", "comments"))


def social_commenter_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.commenter_count(*_clean(spark, base_dir, "users", "comments"))


def social_follower_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.follower_counts(*_clean(spark, base_dir, "users", "follows"))


def social_engagement_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.engagement_by_hour(*_clean(spark, base_dir, "likes", "comments"))


def social_user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    profiles = audience.user_profiles(*_clean(spark, base_dir, "users", "photos", "likes", "comments", "follows"))
    return audience.publish_profiles(profiles, output_root(spark))


def social_follow_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience.follow_suggestions(*_clean(spark, base_dir, "users", "follows"))


def social_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience.cohort_retention(*_clean(spark, base_dir, "users", "photos", "likes", "comments", "follows"))


def social_hashtag_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience.hashtag_engagement(*_clean(spark, base_dir, "photo_tags", "tags", "photos", "likes", "comments"))


def social_activity_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audience.activity_bursts(*_clean(spark, base_dir, "users", "photos", "likes", "comments", "follows"))


def social_posts_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.posts_histogram(*_clean(spark, base_dir, "users", "photos"))


def social_posts_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.posts_density(*_clean(spark, base_dir, "users", "photos"))


def social_comments_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.comments_histogram(*_clean(spark, base_dir, "users", "comments"))


def social_comments_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return social.comments_density(*_clean(spark, base_dir, "users", "comments"))


# ---- Product pages --------------------------------------------------------------------------

def price_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.price_extract(read_table(spark, base_dir, "page_snapshots"))


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.price_history(read_table(spark, base_dir, "page_snapshots"), new_run_dir(spark, "price_history"))


def _stream_dirs(spark: SparkSession, base_dir: str, purpose: str) -> tuple[str, str, str]:
    """What a stream of the stored snapshots reads, where it writes, and its checkpoint.

    There is one of each per input, so that a run goes on where the one before stopped.
    """
    # A glob names the stored table as the set of files to pick up.
    landing = f"{base_dir.rstrip('/')}/page_snapshots.parquet*"
    run = f"{output_root(spark)}/{purpose}/{hashlib.sha256(landing.encode()).hexdigest()[:16]}"
    return landing, f"{run}/rows", f"{run}/checkpoint"


def price_history_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the snapshots stored since the last run into the history of this input, and read it back."""
    landing, history, checkpoint = _stream_dirs(spark, base_dir, "streamed_price_history")
    price_stream.run_until_caught_up(spark, landing, history, checkpoint)
    return price_stream.read_stream_history(spark, history)


def price_watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the watchlist up to date with the snapshots stored since the last run, and read it."""
    landing, lines, checkpoint = _stream_dirs(spark, base_dir, "price_watchlist")
    price_stream.finish(price_stream.watchlist_stream(spark, landing, lines, checkpoint))
    return price_stream.read_watchlist(spark, lines)


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.price_changes(read_table(spark, base_dir, "page_snapshots"))


def page_first_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.page_first_matches(read_table(spark, base_dir, "pages"))
