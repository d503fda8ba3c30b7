"""Property-sales cleaning: dates, missing addresses, address parts, flags, duplicates.

Input: ``property_sales`` (unique_id, parcel_id, land_use, property_address,
sale_date, sale_price, legal_reference, sold_as_vacant, owner_name,
owner_address, acreage, tax_district, land_value, building_value, total_value,
year_built, bedrooms, full_bath, half_bath).

Each step is a function from a DataFrame to a new DataFrame; ``clean`` chains
them in order and publishes the result as a table, leaving the input as it is.
Address filling and deduplication are aggregations plus joins, which stay
balanced when one parcel or one group of re-recorded sales holds a large
share of the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import part_from_right, text_after_first, text_before_first
from cairn.operators import cleaning
from cairn.sources.tables import publish_table

# The facts that identify a sale: re-recorded copies agree on all of them.
SALE_FACTS = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]
# The same facts once sale_date has been reduced to its calendar date.
SALE_FACTS_BY_DAY = ["parcel_id", "property_address", "sale_price", "sale_date_converted", "legal_reference"]
# Sold-as-vacant shorthands and what they stand for.
VACANCY_CODES = {"Y": "Yes", "N": "No"}
# Columns the cleaned table no longer needs once their contents are split out.
UNUSED_AFTER_CLEANING = ["property_address", "sale_date", "owner_address", "tax_district"]


def standardize_date(sales: DataFrame) -> DataFrame:
    """Add sale_date_converted, the calendar date of sale_date."""
    return sales.withColumn("sale_date_converted", F.to_date("sale_date"))


def missing_addresses(sales: DataFrame) -> DataFrame:
    """Sales whose property address is NULL (empty text is not missing)."""
    return sales.filter(F.col("property_address").isNull())


def fill_candidates(sales: DataFrame) -> DataFrame:
    """Every (sale missing its address, other sale of the parcel) pair with the value it would supply."""
    return cleaning.fill_candidates(sales, "property_address", "parcel_id", "unique_id")


def fill_address(sales: DataFrame) -> DataFrame:
    """Fill a missing property address with the smallest address among the parcel's other sales."""
    return cleaning.fill_from_group(sales, "property_address", "parcel_id")


def split_property_address(sales: DataFrame) -> DataFrame:
    """Street before the first comma and city after it, spaces kept; no comma: no city."""
    return sales.withColumns({
        "property_split_address": text_before_first("property_address", ","),
        "property_split_city": text_after_first("property_address", ","),
    })


def split_owner_address(sales: DataFrame) -> DataFrame:
    """Owner street, city and state: the third, second and first dot-or-comma part from the right."""
    dotted = F.replace(F.col("owner_address"), F.lit(","), F.lit("."))
    return sales.withColumns({
        "owner_split_address": part_from_right(dotted, 3),
        "owner_split_city": part_from_right(dotted, 2),
        "owner_split_state": part_from_right(dotted, 1),
    })


def vacancy_counts(sales: DataFrame) -> DataFrame:
    """Each sold_as_vacant value with the number of non-NULL occurrences, ascending."""
    return (sales.groupBy("sold_as_vacant")
            .agg(F.count("sold_as_vacant").alias("vacancy_count"))
            .orderBy("vacancy_count"))


def normalize_vacancy(sales: DataFrame) -> DataFrame:
    """Y becomes Yes and N becomes No; every other value stays."""
    return cleaning.recode(sales, "sold_as_vacant", VACANCY_CODES)


def deduplicate(sales: DataFrame, facts: list[str] | None = None) -> DataFrame:
    """One sale per group of equal sale facts: the one with the smallest unique_id."""
    return cleaning.keep_lowest(sales, facts or SALE_FACTS, "unique_id")


def duplicate_sales(sales: DataFrame, facts: list[str] | None = None) -> DataFrame:
    """The sales that ``deduplicate`` removes, each with kept_unique_id of its survivor."""
    return cleaning.removed_duplicates(sales, facts or SALE_FACTS, "unique_id", "kept_unique_id")


def cleaned(sales: DataFrame) -> DataFrame:
    """The whole cleaning chain, without writing anything."""
    steps = (sales
             .transform(standardize_date)
             .transform(fill_address)
             .transform(split_property_address)
             .transform(split_owner_address)
             .transform(normalize_vacancy))
    return deduplicate(steps, SALE_FACTS_BY_DAY).drop(*UNUSED_AFTER_CLEANING)


def sales_by_city(sales: DataFrame) -> DataFrame:
    """Cleaned sales and their exact median price per city, spaces around its name removed.

    Sales without a city form one row with a NULL city. Sales without a price
    are counted, but have no part in the median.
    """
    return (cleaned(sales).groupBy(F.trim("property_split_city").alias("city"))
            .agg(F.count("*").alias("sales_count"), F.percentile("sale_price", F.lit(0.5)).alias("median_sale_price")))


def assessment_fairness(sales: DataFrame) -> DataFrame:
    """How assessed values compare with sale prices, and how evenly, per land use.

    ``median_ratio`` is the median of value over price, ``dispersion_pct`` the mean
    distance from it in percent of it. ``price_bias`` is the mean ratio over the
    ratio of the sums: above 1, dear properties are assessed low. Only cleaned
    sales with a finite price and value above 0 count.
    """
    known = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("sale_price", "total_value")]
    ratios = cleaned(sales).filter(known[0] & known[1]).select(
        "land_use", "sale_price", "total_value", (F.col("total_value") / F.col("sale_price")).alias("ratio"))
    middle = ratios.groupBy("land_use").agg(
        F.count("*").alias("sales_count"), F.percentile("ratio", F.lit(0.5)).alias("median_ratio"),
        (F.avg("ratio") / (F.sum("total_value") / F.sum("sale_price"))).alias("price_bias"))
    spread = (ratios.join(middle, "land_use").groupBy("land_use")
              .agg((F.avg(F.abs(F.col("ratio") - F.col("median_ratio"))) / F.first("median_ratio") * 100).alias("dispersion_pct")))
    return middle.join(spread, "land_use").select("land_use", "sales_count", "median_ratio", "dispersion_pct", "price_bias")


def _repeat_sales(sales: DataFrame) -> DataFrame:
    """``earlier, later, pairs, growth``: successive sales of a parcel in different quarters, summed.

    ``growth`` is the sum of the logarithms of later price over earlier price.
    Only a quarter's first and last sale of a parcel have a neighbour in another
    quarter, so a parcel is reduced to one row per quarter before it is ordered.
    """
    priced = (sales.select("unique_id", "parcel_id", "property_address", "sale_price", "sale_date", "legal_reference")
              .transform(standardize_date).transform(fill_address))
    kept = (priced.groupBy(*SALE_FACTS_BY_DAY).agg(F.min("unique_id").alias("unique_id"))
            .filter((F.col("sale_price") > 0) & (F.col("sale_price") < float("inf")) & F.col("parcel_id").isNotNull()))
    sale = F.struct("sale_date_converted", "unique_id", F.log("sale_price").alias("log_price"))
    quarters = (kept.groupBy("parcel_id", F.to_date(F.date_trunc("quarter", "sale_date_converted")).alias("later"))
                .agg(F.min(sale)["log_price"].alias("first"), F.max(sale)["log_price"].alias("last")))
    by_time = Window.partitionBy("parcel_id").orderBy("later")
    return (quarters.withColumns({"earlier": F.lag("later").over(by_time),
                                  "growth": F.col("first") - F.lag("last").over(by_time)})
            .filter("earlier is not null").groupBy("earlier", "later")
            .agg(F.count("*").alias("pairs"), F.sum("growth").alias("growth")))


def _index_of_quarters(links: pd.DataFrame) -> pd.DataFrame:
    """The index of each quarter from the summed pairs between quarters.

    Solves the normal equations of the least-squares fit for the quarters that
    pairs connect with the earliest one; the others have no index.
    """
    quarters, ends = np.unique(links[["earlier", "later"]].to_numpy(), return_inverse=True)
    earlier, later = ends.reshape(-1, 2).T
    pairs, growth = links["pairs"].to_numpy(float), links["growth"].to_numpy(float)
    weights, sums = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters))
    np.add.at(weights, (np.r_[earlier, later], np.r_[later, earlier]), np.r_[pairs, pairs])
    np.add.at(sums, np.r_[later, earlier], np.r_[growth, -growth])
    linked = np.arange(len(quarters)) == 0
    while (grown := linked | (weights[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = grown
    solved = np.flatnonzero(linked)[1:]
    level = np.full(len(quarters), np.nan)
    level[0] = 0.0
    degrees = np.diag(weights.sum(axis=1))
    level[solved] = np.linalg.solve((degrees - weights)[np.ix_(solved, solved)], sums[solved])
    index = [None if np.isnan(b) else 100 * float(np.exp(b)) for b in level]
    return pd.DataFrame({"quarter_start": quarters, "pair_count": weights.sum(axis=1).astype("int64"),
                         "price_index": pd.Series(index, dtype="object")})


def price_index(sales: DataFrame) -> DataFrame:
    """Repeat-sales price index per quarter: the earliest has 100, one without a link to it NULL.

    Uses cleaned sales with a price above 0. The fit sees one row per pair of
    quarters, whatever the number of sales, so it is solved here, when called.
    """
    links = pd.DataFrame(_repeat_sales(sales).collect(), columns=["earlier", "later", "pairs", "growth"])
    index = _index_of_quarters(links).itertuples(index=False, name=None) if len(links) else []
    return sales.sparkSession.createDataFrame(list(index), "quarter_start date, pair_count bigint, price_index double")


def clean(sales: DataFrame, root: str, name: str = "property_sales_clean") -> DataFrame:
    """Clean the sales end to end and publish them as table ``name``; the input is not changed."""
    return publish_table(cleaned(sales), name, root)
