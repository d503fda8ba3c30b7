"""Epidemic analyses on small made-up panels, with the awkward rows of each."""

from __future__ import annotations

import datetime

import pytest

from cairn.plans import epidemic

DEATHS = ("iso_code string, continent string, location string, date timestamp_ntz, population double, "
          "total_cases double, new_cases double, total_deaths string, new_deaths string")
VACCINATIONS = ("iso_code string, continent string, location string, date timestamp_ntz, new_tests string, "
                "total_vaccinations string, people_vaccinated string, new_vaccinations string")


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2021, 1, 1) + datetime.timedelta(days=n)


def deaths(spark, rows):
    return spark.createDataFrame([(f"X{loc}", cont, loc, day(d), pop, tc, nc, td, nd)
                                  for cont, loc, d, pop, tc, nc, td, nd in rows], DEATHS)


def vaccinations(spark, rows):
    return spark.createDataFrame([(f"X{loc}", "Asia", loc, day(d), None, None, None, nv) for loc, d, nv in rows],
                                 VACCINATIONS)


def test_running_total_shares_equal_dates_and_starts_null(spark):
    d = deaths(spark, [("Asia", "A", 1, 10.0, 1.0, 1.0, "1", "1"), ("Asia", "A", 2, 10.0, 2.0, 1.0, "1", "0"),
                       ("Asia", "A", 3, 10.0, 3.0, 1.0, "1", "0")])
    # Day 2 appears twice in the vaccinations (a repeated row), so it joins twice.
    v = vaccinations(spark, [("A", 1, None), ("A", 2, "1"), ("A", 2, "2"), ("A", 3, "n/a")])
    got = sorted(((r.new_vaccinations, r.rolling_people_vaccinated)
                  for r in epidemic.rolling_vaccinations(d, v).collect()), key=str)
    assert got == sorted([(None, None), ("1", 3), ("2", 3), ("n/a", 3)], key=str)


def test_staged_share_types_and_zero_population(spark, scratch_dir):
    d = deaths(spark, [("Asia", "A", 1, 2.5, 1.0, 1.0, "1", "1"), ("Asia", "B", 1, 0.0, 1.0, 1.0, "1", "1")])
    v = vaccinations(spark, [("A", 1, "5"), ("B", 1, "5")])
    rows = {r.location: r for r in epidemic.vaccinated_share(d, v, scratch_dir, "staged_share_test").collect()}
    assert str(rows["A"].population) == "3"
    assert rows["A"].percent_population_vaccinated == pytest.approx(5 / 3 * 100)
    assert rows["B"].percent_population_vaccinated is None


def test_deaths_compare_as_numbers_and_skip_junk(spark):
    d = deaths(spark, [("Asia", "A", 1, 1.0, 1.0, 1.0, "9", None), ("Asia", "A", 2, 1.0, 1.0, 1.0, "10", None),
                       ("Asia", "A", 3, 1.0, 1.0, 1.0, "", None), ("Asia", "B", 1, 1.0, 1.0, 1.0, "x", None),
                       (None, "World", 1, 1.0, 1.0, 1.0, "50", None)])
    assert [tuple(r) for r in epidemic.deaths_by_country(d).collect()] == [("A", 10), ("B", None)]
    assert [tuple(r) for r in epidemic.deaths_by_region(d).collect()] == [("World", 50)]


def test_world_sums_add_running_totals(spark):
    d = deaths(spark, [(None, "World", 1, 1.0, 1.0, None, "1", None), (None, "World", 2, 1.0, 3.0, None, "1", None),
                       (None, "World", 3, 1.0, 6.0, None, None, None), ("Europe", "World", 4, 1.0, 99.0, None, "9", None)])
    row = epidemic.world_cumulative_sums(d).first()
    assert (row.total_cases_sum, row.total_deaths_sum) == (10.0, 2)
    assert row.death_percentage == pytest.approx(20.0)


def test_fatality_rate_guards_zero_cases(spark):
    d = deaths(spark, [("NA", "Trinidad and Tobago", 1, 1.0, 0.0, 0.0, "3", None),
                       ("NA", "Trinidad and Tobago", 2, 1.0, 4.0, 4.0, "1", None),
                       ("NA", "trinidad and tobago", 3, 1.0, 4.0, 4.0, "1", None)])
    assert [r.death_percentage for r in epidemic.fatality_rate(d).collect()] == [None, 25.0]


def test_global_totals_keep_corrections(spark):
    d = deaths(spark, [("Asia", "A", 1, 1.0, 1.0, 10.0, None, "2"), ("Asia", "A", 2, 1.0, 1.0, -4.0, None, "-1"),
                       (None, "World", 1, 1.0, 1.0, 100.0, None, "50")])
    row = epidemic.global_totals(d).first()
    assert (row.total_cases, row.total_deaths, row.death_percentage) == (6.0, 1, pytest.approx(100 / 6))


def test_weekly_average_counts_each_day_once(spark):
    rows = [("Asia", "A", n, 1.0, 1.0, float(n), None, None) for n in range(10) if n != 5]
    rows.append(rows[0])
    got = {r.date: r.new_cases_7day_avg for r in epidemic.weekly_new_cases(deaths(spark, rows)).collect()}
    assert len(got) == 9
    assert got[day(0)] == 0.0
    # Day 8 averages days 2..8 except the missing day 5.
    assert got[day(8)] == pytest.approx((2 + 3 + 4 + 6 + 7 + 8) / 6)


def test_reruns_replace_published_tables(spark, scratch_dir):
    d = deaths(spark, [("Asia", "A", 1, 10.0, 1.0, 1.0, "1", "1"), ("Asia", "B", 1, 20.0, 2.0, 2.0, "1", "2"),
                       (None, "World", 1, 30.0, 3.0, 3.0, "2", "3")])
    v = vaccinations(spark, [("A", 1, "4"), ("B", 1, "5")])
    first = sorted(tuple(r) for r in epidemic.dashboard_refresh(d, scratch_dir).collect())
    second = sorted(tuple(r) for r in epidemic.dashboard_refresh(d, scratch_dir).collect())
    assert first == second == [("dash_deaths_by_location", 2), ("dash_global_totals", 1),
                               ("dash_infection_by_date", 3), ("dash_infection_by_location", 3)]
    assert spark.table("dash_deaths_by_location").count() == 2
    for _ in range(2):
        epidemic.vaccinated_share(d, v, scratch_dir, "staged_rerun_test").collect()
    assert spark.table("staged_rerun_test").count() == 2


def test_weekly_average_drops_copies_before_the_first_shuffle(spark, data_root):
    panel = spark.read.parquet(f"{data_root}/sf0.001/deaths.parquet")
    plan = epidemic.weekly_new_cases(panel)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan.rsplit("Exchange hashpartitioning", 1)[1]


# Rows in no order: a repeated day, an aggregate row, and countries without cases, people or a known population.
PANEL = [("Asia", "B", 2, 10.0, 4.0, 1.0, "2", "1"), ("Asia", "B", 1, 10.0, 3.0, 3.0, "1", "1"),
         ("Asia", "B", 1, 10.0, 3.0, 3.0, "1", "1"), (None, "World", 1, 100.0, 90.0, 9.0, "9", "9"),
         ("Europe", "A", 1, 0.0, 5.0, 5.0, None, "n/a"), ("Europe", "C", 1, None, 7.0, 7.0, "", "-2"),
         ("Europe", "World", 3, 50.0, None, None, "5", "5")]


def test_listings_keep_every_row_in_order(spark):
    d = deaths(spark, PANEL)
    listed = [(r.location, r.date) for r in epidemic.deaths_listing(d).collect()]
    assert listed == [("A", day(1)), ("B", day(1)), ("B", day(1)), ("B", day(2)), ("C", day(1)),
                      ("World", day(1)), ("World", day(3))]
    assert epidemic.deaths_listing(d).columns == d.columns
    series = [tuple(r) for r in epidemic.core_series(d).collect()]
    assert series == [("A", day(1), 5.0, 5.0, None, 0.0), ("B", day(1), 3.0, 3.0, "1", 10.0),
                      ("B", day(1), 3.0, 3.0, "1", 10.0), ("B", day(2), 4.0, 1.0, "2", 10.0),
                      ("C", day(1), 7.0, 7.0, "", None), ("World", day(3), None, None, "5", 50.0)]
    v = vaccinations(spark, [("B", 2, "1"), ("A", 1, None), ("B", 1, "x")]).union(
        spark.createDataFrame([("XW", None, "World", day(1), None, None, None, "8")], VACCINATIONS))
    assert [(r.location, r.date, r.new_vaccinations) for r in epidemic.vaccinations_listing(v).collect()] == [
        ("A", day(1), None), ("B", day(1), "x"), ("B", day(2), "1")]


def test_infection_rates_have_no_value_without_people(spark):
    d = deaths(spark, PANEL)
    assert [tuple(r) for r in epidemic.infection_rate(d, "B").collect()] == [
        ("B", day(1), 10.0, 3.0, 3.0 / 10.0 * 100), ("B", day(1), 10.0, 3.0, 3.0 / 10.0 * 100),
        ("B", day(2), 10.0, 4.0, 4.0 / 10.0 * 100)]
    assert [tuple(r) for r in epidemic.infection_rate(d, "A").collect()] == [("A", day(1), 0.0, 5.0, None)]
    assert epidemic.infection_rate(d, "b").count() == 0


def test_peak_infections_rank_missing_rates_last(spark):
    d = deaths(spark, PANEL)
    countries = [("B", 10.0, 4.0, 40.0), ("A", 0.0, 5.0, None), ("C", None, 7.0, None), ("World", 50.0, None, None)]
    assert [tuple(r) for r in epidemic.peak_infection(d).collect()] == countries
    assert [tuple(r) for r in epidemic.infection_by_location(d).collect()] == [("World", 100.0, 90.0, 90.0), *countries]
    by_date = [(r.location, r.date, r.percent_population_infected) for r in epidemic.infection_by_date(d).collect()]
    assert by_date == [("World", day(1), 90.0), ("B", day(2), 40.0), ("B", day(1), 3.0 / 10.0 * 100),
                       ("A", day(1), None), ("C", day(1), None), ("World", day(3), None)]


def test_daily_deaths_add_up_per_country(spark):
    assert [tuple(r) for r in epidemic.deaths_by_location(deaths(spark, PANEL)).collect()] == [
        ("B", 3), ("C", -2), ("A", None)]


def test_monthly_report_counts_days_once_and_keeps_missing_values(spark):
    # Day 40 is in February. B has no population, and no vaccinations at all.
    d = deaths(spark, [("Asia", "A", 1, 1000.0, 1.0, 5.0, "1", "2")] * 2 + [("Asia", "A", 2, 2000.0, 1.0, None, "1", "n/a"),
                       ("Asia", "A", 40, 2000.0, 1.0, None, "1", None), ("Asia", "B", 1, None, 1.0, 4.0, "1", "1"),
                       ("Asia", "World", 1, 9.0, 1.0, 1.0, "1", "1"), (None, "Asia", 1, 9.0, 1.0, 1.0, "1", "1")])
    v = vaccinations(spark, [("A", 1, "7"), ("A", 1, "7"), ("A", 40, "x")])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in epidemic.monthly_report(d, v).collect()}
    january, february = datetime.date(2021, 1, 1), datetime.date(2021, 2, 1)
    assert got == {("A", january): (2000.0, 5.0, 2, 7, None, 2500.0, 1000.0, None),
                   ("A", february): (2000.0, None, None, None, None, None, None, None),
                   ("B", january): (None, 4.0, 1, None, None, None, None, None)}
