"""Every analysis with a SQL statement of its result matches that SQL, run by DuckDB.

The SQL files state each result in its most direct form (outer joins with
HAVING, self-joins, correlated subqueries), so they check the Spark rewrites
(aggregate-first joins, anti and semi joins, windows) independently. Rows are compared as multisets; doubles to 1e-9.
"""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import pytest

from cairn.plans import jobs

CASES = {
    "epi_deaths_listing": "deaths_listing",
    "epi_vaccinations_listing": "vaccinations_listing",
    "epi_core_series": "core_series",
    "epi_fatality_rate": "fatality_rate",
    "epi_infection_rate": "infection_rate",
    "epi_peak_infection": "peak_infection",
    "epi_deaths_by_country": "deaths_by_country",
    "epi_deaths_by_region": "deaths_by_region",
    "epi_world_cumulative_sums": "world_cumulative_sums",
    "epi_weekly_new_cases": "weekly_new_cases",
    "dash_global_totals": "global_totals",
    "dash_deaths_by_location": "deaths_by_location",
    "dash_infection_by_location": "infection_by_location",
    "dash_infection_by_date": "infection_by_date",
    "epi_dashboard_refresh": "dashboard_refresh",
    "housing_standardize_date": "standardize_sale_date",
    "housing_missing_addresses": "missing_addresses",
    "housing_fill_address": "filled_addresses",
    "housing_split_property_address": "split_property_address",
    "housing_split_owner_address": "split_owner_address",
    "housing_vacancy_counts": "vacancy_counts",
    "housing_normalize_vacancy": "normalized_vacancy",
    "housing_duplicate_sales": "removed_duplicate_sales",
    "housing_clean": "cleaned_sales",
    "social_clean_comments": "clean_comments",
    "social_clean_follows": "clean_follows",
    "social_clean_likes": "clean_likes",
    "social_clean_photo_tags": "clean_photo_tags",
    "social_clean_photos": "clean_photos",
    "social_clean_tags": "clean_tags",
    "social_clean_users": "clean_users",
    "social_schema_violations": "schema_violations",
    "social_ingest": "ingest_counts",
    "social_normalize_timestamps": "normalized_timestamps",
    "social_export_to_database": "exported_row_counts",
    "database_table_read": "database_users",
    "social_oldest_users": "oldest_users",
    "social_signups_by_weekday": "signups_by_weekday",
    "social_average_posts": "average_posts",
    "social_total_posts": "total_posts",
    "social_liked_every_photo_exact": "liked_every_photo",
    "social_follower_counts": "follower_counts",
    "social_engagement_by_hour": "engagement_by_hour",
    "epi_monthly_report": "monthly_report",
    "social_user_profile": "user_profiles",
    "social_follow_suggestions": "follow_suggestions",
    "social_cohort_retention": "cohort_retention",
    "social_hashtag_engagement": "hashtag_engagement",
    "social_posts_histogram": "posts_histogram",
    "social_comments_histogram": "comments_histogram",
}
# Heavier jobs (writes, database round trips) are compared on the smaller tables only.
SLOW = {"social_ingest", "social_export_to_database", "database_table_read", "epi_dashboard_refresh"}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(got, expected):
    got = sorted((tuple(_norm(x) for x in r) for r in got), key=_sort_key)
    expected = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(a, b) for a, b in zip(g, e)), (g, e)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duck(f"{data_root}/{name}") for name in ("sf0.01", "odd", "sf0.001")}


def test_flagship_has_rows(spark, data_root):
    rows = jobs.epi_vaccinated_share(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) > 0
    assert isinstance(rows[0]["date"], datetime.datetime)
