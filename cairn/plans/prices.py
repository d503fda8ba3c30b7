"""Product prices from stored page snapshots, and the CSV price history.

Input: ``page_snapshots`` (snapshot_id, url, fetched_at, http_status, html),
one row per stored fetch of a product page; a redelivered snapshot repeats its
row exactly. The title is the text of the element with id ``productTitle``;
the price is the text of the first ``span`` inside a ``span`` of class
``a-price``, with its first character (the currency sign) removed.

Pages are parsed where they are stored and only the small extracted rows are
shuffled to drop redelivered snapshots; the HTML itself never crosses the
network.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.columns import drop_first_char, price_amount
from cairn.operators.extraction import html_select_first
from cairn.sources.files import csv_append, csv_scan

# Where a product page keeps its title and its price.
TITLE_SELECTOR = "#productTitle"
PRICE_SELECTOR = "span.a-price span"
# Columns of the CSV price history, in file order.
HISTORY_SCHEMA = "Title string, Price string, Date date"


def extract_rows(snapshots: DataFrame) -> DataFrame:
    """snapshot_id, url, title, price, price_amount, date, fetched_at for every snapshot row (repeats kept)."""
    parsed = html_select_first(snapshots, "html", {"title": TITLE_SELECTOR, "__price_text": PRICE_SELECTOR},
                               keep=["snapshot_id", "url", "fetched_at"])
    price = drop_first_char("__price_text")
    return parsed.select("snapshot_id", "url", "title", price.alias("price"),
                         price_amount(price).alias("price_amount"),
                         F.to_date("fetched_at").alias("date"), "fetched_at")


def price_extract(snapshots: DataFrame) -> DataFrame:
    """One row per distinct snapshot: title, price (sign removed), price_amount and date."""
    return (extract_rows(snapshots).dropDuplicates(["snapshot_id"])
            .select("snapshot_id", "url", "title", "price", "price_amount", "date"))


def product_key(url: Column) -> Column:
    """The product a page url stands for: the url without its query string."""
    return F.regexp_replace(url, r"\?.*\z", "")


def price_changes(snapshots: DataFrame) -> DataFrame:
    """Each priced snapshot of a product with the previous priced snapshot's amount and the change.

    A product is its url without the query string, since the same page is
    fetched under both forms. Snapshots are ordered by fetch time, then id;
    snapshots without a readable amount are left out. The first snapshot of a
    product has no previous amount.

    The ordering work is split by day: each (product, day) is
    ordered on its own, and the first snapshot of a day takes the last
    amount of the product's latest earlier day from a small per-product
    window over day summaries. A product fetched far more often than others
    is thereby spread over as many tasks as it has days.
    """
    priced = (extract_rows(snapshots).dropDuplicates(["snapshot_id"])
              .filter(F.col("price_amount").isNotNull())
              .select(product_key(F.col("url")).alias("product_url"), "snapshot_id", "fetched_at", "price_amount",
                      F.to_date("fetched_at").alias("__day")))
    in_day = Window.partitionBy("product_url", "__day").orderBy("fetched_at", "snapshot_id")
    ordered = priced.withColumn("__previous_in_day", F.lag("price_amount").over(in_day))
    day_last = (priced.groupBy("product_url", "__day")
                  .agg(F.max_by("price_amount", F.struct("fetched_at", "snapshot_id")).alias("__last")))
    carried = day_last.select(
        "product_url", "__day",
        F.lag("__last").over(Window.partitionBy("product_url").orderBy("__day")).alias("__carried"))
    previous = F.coalesce(F.col("__previous_in_day"), F.col("__carried"))
    return (ordered.join(carried, on=["product_url", "__day"], how="left")
            .select("product_url", "snapshot_id", "fetched_at", "price_amount",
                    previous.alias("previous_price_amount"))
            .withColumn("price_change", F.col("price_amount") - F.col("previous_price_amount")))


def read_history(spark: SparkSession, history_dir: str, schema: str = HISTORY_SCHEMA) -> DataFrame:
    """Every row of a CSV price history folder, with lower-case column names."""
    # Stands in for a quoted empty field, so that '' and NULL stay apart; new each time, so no stored text equals it.
    empty_mark = uuid.uuid4().hex
    raw = csv_scan(spark, history_dir, schema, emptyValue=empty_mark)
    return raw.select([
        (F.when(F.col(f.name) == F.lit(empty_mark), F.lit("")).otherwise(F.col(f.name))
         if f.dataType.typeName() == "string" else F.col(f.name)).alias(f.name.lower())
        for f in raw.schema.fields])


def append_history(rows: DataFrame, history_dir: str) -> None:
    """Append (title, price, date) rows to the history; a new history starts with its header."""
    csv_append(rows.select(F.col("title").alias("Title"), F.col("price").alias("Price"),
                           F.col("date").alias("Date")), history_dir)


def price_history(snapshots: DataFrame, history_dir: str) -> DataFrame:
    """Extract the snapshots, append them to the history and read the whole history back."""
    append_history(price_extract(snapshots), history_dir)
    return read_history(snapshots.sparkSession, history_dir)


def page_first_matches(pages: DataFrame) -> DataFrame:
    """First title, article heading, ad, navigation link and footer text of each page."""
    return html_select_first(pages, "html", {
        "title_text": "title",
        "headline": "article h1",
        "ad_text": "div.ad",
        "nav_link": "nav a",
        "footer_text": "footer",
    }, keep=["page_id"])
