"""Epidemic panel analyses: rates, rankings and running vaccination totals.

Inputs are two long-format panels keyed by location and day:

- ``deaths``: iso_code, continent, location, date, population, total_cases,
  new_cases, total_deaths, new_deaths;
- ``vaccinations``: iso_code, continent, location, date, new_tests,
  total_vaccinations, people_vaccinated, new_vaccinations.

A NULL continent marks an aggregate row (World, continents, unions) mixed in
with the country rows. Counts of deaths and vaccinations are integers held as
text; they are read with ``text_to_int`` so that blanks and junk become NULL
and numbers compare as numbers.

Scale: the panels grow by adding locations while the date span stays fixed, so
every window partition (one location) stays bounded; aggregations are two-phase
and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import percentage, text_to_int
from cairn.operators.metrics import running_total
from cairn.sources.tables import publish_table, publish_tables

DEFAULT_PLACE = "Trinidad and Tobago"
# Aggregate locations left out of the per-country dashboard death totals.
DASHBOARD_EXCLUDED = ("World", "European Union", "International")


def _countries():
    return F.col("continent").isNotNull()


def _aggregates():
    return F.col("continent").isNull()


def deaths_listing(deaths: DataFrame) -> DataFrame:
    """Every deaths row, aggregates included, by location then date (NULLs first)."""
    return deaths.orderBy(F.col("location").asc_nulls_first(), F.col("date").asc_nulls_first())


def vaccinations_listing(vaccinations: DataFrame) -> DataFrame:
    """Vaccination rows of countries only, all columns, by location then date."""
    return vaccinations.filter(_countries()).orderBy("location", "date")


def core_series(deaths: DataFrame) -> DataFrame:
    """Country rows: location, date, total_cases, new_cases, total_deaths, population."""
    return (deaths.filter(_countries())
            .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
            .orderBy("location", "date"))


def fatality_rate(deaths: DataFrame, place: str = DEFAULT_PLACE) -> DataFrame:
    """Day by day deaths per confirmed case, in percent, for one country."""
    return (deaths.filter((F.col("location") == F.lit(place)) & _countries())
            .select("location", "date", "total_cases", "total_deaths",
                    percentage(text_to_int("total_deaths"), "total_cases").alias("death_percentage"))
            .orderBy("date"))


def infection_rate(deaths: DataFrame, place: str = DEFAULT_PLACE) -> DataFrame:
    """Day by day confirmed cases per inhabitant, in percent, for one country."""
    return (deaths.filter((F.col("location") == F.lit(place)) & _countries())
            .select("location", "date", "population", "total_cases",
                    percentage("total_cases", "population").alias("infection_percentage"))
            .orderBy("date"))


def _peak_infection(rows: DataFrame, keys: list[str], rate_name: str) -> DataFrame:
    return (rows.groupBy(*keys)
            .agg(F.max("total_cases").alias("highest_infection_count"),
                 F.max(percentage("total_cases", "population")).alias(rate_name))
            .orderBy(F.col(rate_name).desc_nulls_last(), *keys))


def peak_infection(deaths: DataFrame) -> DataFrame:
    """Countries ranked by the highest share of their population ever infected."""
    return _peak_infection(deaths.filter(_countries()), ["location", "population"], "infection_percentage")


def _highest_deaths(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("location")
            .agg(F.max(text_to_int("total_deaths")).alias("total_death_count"))
            .orderBy(F.col("total_death_count").desc_nulls_last()))


def deaths_by_country(deaths: DataFrame) -> DataFrame:
    """Countries ranked by their highest cumulative death count."""
    return _highest_deaths(deaths.filter(_countries()))


def deaths_by_region(deaths: DataFrame) -> DataFrame:
    """Aggregate rows (world, continents, unions) ranked by their highest cumulative death count."""
    return _highest_deaths(deaths.filter(_aggregates()))


def world_cumulative_sums(deaths: DataFrame, place: str = "World") -> DataFrame:
    """Sum of the aggregate row's cumulative cases and deaths over all days, and their ratio.

    The columns added up are already running totals; the sums are kept as the
    published "global numbers" are defined, not as true totals (see
    ``global_totals`` for those).
    """
    return (deaths.filter((F.col("location") == F.lit(place)) & _aggregates())
            .groupBy("location")
            .agg(F.sum("total_cases").alias("total_cases_sum"),
                 F.sum(text_to_int("total_deaths")).alias("total_deaths_sum"))
            .withColumn("death_percentage", percentage("total_deaths_sum", "total_cases_sum")))


def _joined_countries(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Country rows paired with vaccination rows of the same location and day, with the running total.

    The running total of a pair is the sum of vaccinations over every pair of
    its location up to its day. Each day contributes (country rows of that day)
    x (sum of that day's vaccinations), so the total is a running sum over one
    row per location and day, joined back to the pairs on (location, date).
    The window therefore never holds more than the days of one location, however
    often a location-day repeats, and the pairs are shuffled once, for the join.
    """
    d = deaths.filter(_countries()).select("continent", "location", "date", "population")
    v = vaccinations.select("location", "date", "new_vaccinations")
    keys = ["location", "date"]
    country_rows = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    vaccinated = v.groupBy(*keys).agg(F.sum(text_to_int("new_vaccinations")).alias("__vaccinated"))
    daily = (country_rows.join(vaccinated, on=keys, how="inner")
             .select(*keys, (F.col("__rows") * F.col("__vaccinated")).alias("__day_total")))
    totals = daily.select(*keys, running_total(F.col("__day_total"), ["location"], ["date"])
                          .alias("rolling_people_vaccinated"))
    pairs = d.join(v, on=keys, how="inner")
    return pairs.join(totals, on=keys, how="inner")


def rolling_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Country rows of both panels joined by location and day, with a running vaccination total."""
    return (_joined_countries(deaths, vaccinations)
            .orderBy("location", "date")
            .select("continent", "location", "population", "new_vaccinations", "rolling_people_vaccinated"))


def vaccinated_share_staged(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """The joined country panel in its staged types (decimal(18,0) counts)."""
    return _joined_countries(deaths, vaccinations).select(
        "continent", "location", "date",
        F.round(F.col("population")).cast("decimal(18,0)").alias("population"),
        text_to_int("new_vaccinations").cast("decimal(18,0)").alias("new_vaccinations"),
        F.col("rolling_people_vaccinated").cast("decimal(18,0)").alias("rolling_people_vaccinated"))


def with_vaccinated_share(staged: DataFrame) -> DataFrame:
    """Add the running share of the population vaccinated, in percent (no cap at 100)."""
    return staged.withColumn("percent_population_vaccinated",
                             percentage("rolling_people_vaccinated", "population"))


def vaccinated_share(deaths: DataFrame, vaccinations: DataFrame, root: str,
                     staged_name: str = "percent_population_vaccinated") -> DataFrame:
    """Stage the joined panel as a table (replacing an earlier one), then add the share.

    The staged table cuts the lineage: the share is computed from the written
    rows, which later readers can also use.
    """
    staged = publish_table(vaccinated_share_staged(deaths, vaccinations), staged_name, root)
    return with_vaccinated_share(staged)


def global_totals(deaths: DataFrame) -> DataFrame:
    """One row: the sum of daily cases and deaths over country rows, and the death percentage."""
    return (deaths.filter(_countries())
            .agg(F.sum("new_cases").alias("total_cases"),
                 F.sum(text_to_int("new_deaths")).alias("total_deaths"))
            .withColumn("death_percentage", percentage("total_deaths", "total_cases")))


def deaths_by_location(deaths: DataFrame, excluded: tuple[str, ...] = DASHBOARD_EXCLUDED) -> DataFrame:
    """Total deaths per country from daily counts, leaving out the listed aggregate locations."""
    return (deaths.filter(_countries() & ~F.col("location").isin(*excluded))
            .groupBy("location")
            .agg(F.sum(text_to_int("new_deaths")).alias("total_death_count"))
            .orderBy(F.col("total_death_count").desc_nulls_last()))


def infection_by_location(deaths: DataFrame) -> DataFrame:
    """Highest infection count and infected share per location and population, all rows."""
    return _peak_infection(deaths, ["location", "population"], "percent_population_infected")


def infection_by_date(deaths: DataFrame) -> DataFrame:
    """Infection count and infected share per location, population and day, all rows."""
    return _peak_infection(deaths, ["location", "population", "date"], "percent_population_infected")


def weekly_new_cases(deaths: DataFrame, days: int = 7) -> DataFrame:
    """Per country and day, the average of new_cases over that day and the six before it.

    Repeated rows of a location and day are copies, so each day counts once.
    Days missing from the panel are simply absent from the window. Copies are
    dropped before anything is shuffled by location, so a day that repeats very
    often does not weigh on its location's window.
    """
    days_seen = (deaths.filter(_countries()).groupBy("location", "date")
                 .agg(F.first("new_cases").alias("new_cases")))
    window = (Window.partitionBy("location").orderBy(F.unix_date(F.to_date("date")))
              .rangeBetween(-(days - 1), 0))
    return (days_seen.withColumn("new_cases_7day_avg", F.avg("new_cases").over(window))
            .orderBy("location", "date"))


def monthly_report(deaths: DataFrame, vaccinations: DataFrame,
                   excluded: tuple[str, ...] = DASHBOARD_EXCLUDED) -> DataFrame:
    """Cases, deaths and vaccinations per country and month, with their rates in the population.

    Repeated rows of a location and day are copies, so each panel is reduced to
    one row per day before they are put side by side. A sum or peak of nothing
    but NULLs stays NULL, and so does a rate without a population.
    """
    keys = ["location", "date"]
    cases = (deaths.filter(_countries() & ~F.col("location").isin(*excluded)).groupBy(*keys)
             .agg(F.first("population").alias("population"), F.first("new_cases").alias("new_cases"),
                  F.first(text_to_int("new_deaths")).alias("new_deaths")))
    doses = vaccinations.groupBy(*keys).agg(
        F.first(text_to_int("new_vaccinations")).alias("new_vaccinations"),
        F.first(text_to_int("people_vaccinated")).alias("people_vaccinated"))
    months = (cases.join(doses, keys, "left")
              .groupBy("location", F.trunc(F.to_date("date"), "month").alias("month"))
              .agg(F.max("population").alias("population"),
                   *[F.sum(c).alias(c) for c in ("new_cases", "new_deaths", "new_vaccinations")],
                   F.max("people_vaccinated").alias("people_vaccinated")))
    return months.withColumns({
        "cases_per_million": percentage("new_cases", "population") * 10_000,
        "deaths_per_million": percentage("new_deaths", "population") * 10_000,
        "vaccinated_pct": percentage("people_vaccinated", "population")})


DASHBOARD_EXTRACTS = {
    "dash_global_totals": global_totals,
    "dash_deaths_by_location": deaths_by_location,
    "dash_infection_by_location": infection_by_location,
    "dash_infection_by_date": infection_by_date,
}


def dashboard_refresh(deaths: DataFrame, root: str) -> DataFrame:
    """Publish the four dashboard extracts as tables; one row per extract with its row count.

    Each extract is written to a new version and then switched in as a whole,
    so a reader sees either the previous extract or the new one.
    """
    counts = publish_tables({name: build(deaths) for name, build in DASHBOARD_EXTRACTS.items()}, root)
    return deaths.sparkSession.createDataFrame(list(counts.items()), "extract_name string, row_count bigint")


def region_audit(deaths: DataFrame, excluded: tuple[str, ...] = DASHBOARD_EXCLUDED) -> DataFrame:
    """Published figures of the world and the continents beside the sums of their countries, day by day.

    Repeated rows of a location and day are copies and count once. Sums skip
    NULLs; without any value they are NULL, and so is the gap.
    """
    days = deaths.select("continent", "location", "date", "new_cases", text_to_int("new_deaths").alias("new_deaths")
                         ).dropDuplicates(["location", "date"])
    countries = days.filter(_countries() & ~F.col("location").isin(*excluded))
    summed = (countries.withColumn("region", F.explode(F.array_distinct(F.array("continent", F.lit("World")))))
              .groupBy("region", "date").agg(F.sum("new_cases").alias("summed_cases"), F.sum("new_deaths").alias("summed_deaths")))
    regions = countries.select(F.col("continent").alias("region")).union(
        deaths.sparkSession.createDataFrame([("World",)], "region string")).distinct()
    reported = days.filter(_aggregates()).select(
        F.col("location").alias("region"), "date", F.col("new_cases").alias("reported_cases"),
        F.col("new_deaths").alias("reported_deaths")).join(regions, "region", "left_semi")
    return reported.join(summed, ["region", "date"], "left").select(
        "region", "date", "reported_cases", "summed_cases", (F.col("reported_cases") - F.col("summed_cases")).alias("cases_gap"),
        "reported_deaths", "summed_deaths", (F.col("reported_deaths") - F.col("summed_deaths")).alias("deaths_gap"))


def deaths_by_vaccination_level(deaths: DataFrame, vaccinations: DataFrame, step: int = 10,
                                excluded: tuple[str, ...] = DASHBOARD_EXCLUDED) -> DataFrame:
    """Deaths per case and per inhabitant on days with equally many people vaccinated, in steps of ``step`` percent.

    A day takes the most people vaccinated that its country has reported up to
    then, so days without a report keep the level reached before.
    """
    keys = ["location", "date"]
    days = (deaths.filter(_countries() & (F.col("population") > 0) & ~F.col("location").isin(*excluded))
            .select(*keys, "population", "new_cases", text_to_int("new_deaths").alias("new_deaths"), F.lit(True).alias("counted"))
            .dropDuplicates(keys))
    reports = vaccinations.groupBy(*keys).agg(F.max(text_to_int("people_vaccinated")).alias("vaccinated"))
    so_far = Window.partitionBy("location").orderBy("date")
    level = F.floor(F.col("reached") * 100 / F.col("population") / step) * step
    return (days.join(reports, keys, "full").withColumn("reached", F.coalesce(F.max("vaccinated").over(so_far), F.lit(0)))
            .filter("counted").groupBy(level.alias("vaccinated_from_pct"))
            .agg(F.count("*").alias("country_days"), F.count_distinct("location").alias("countries"),
                 F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"), F.sum("population").alias("people"))
            .select("vaccinated_from_pct", "country_days", "countries", "new_cases", "new_deaths",
                    percentage("new_deaths", "new_cases").alias("death_percentage"),
                    (percentage("new_deaths", "people") * 10_000).alias("daily_deaths_per_million")))
