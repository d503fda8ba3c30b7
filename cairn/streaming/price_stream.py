"""The price history kept current by Structured Streaming.

New snapshot files in a landing folder are picked up as they arrive, parsed by
the same extraction as the batch job, stripped of snapshots already seen, and
appended to the history. The checkpoint records which files are done. A
redelivery can come at any time and late snapshots must be kept, so each batch
is compared with the snapshot ids of the stored history instead of keeping all
of them in the stream's state. That also makes a batch safe to run again: what
it wrote before it broke off is already there.

The watchlist needs no comparison: the latest, lowest and highest price of a
product don't change when a snapshot comes twice or late, so its state is one
line per product.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairn.plans.prices import extract_rows, product_key, read_history
from cairn.sources.files import csv_append

# Schema of the stored page snapshots read from the landing folder.
SNAPSHOT_SCHEMA = "snapshot_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"
# Columns of the streamed history, in file order.
STREAM_HISTORY_SCHEMA = "snapshot_id bigint, title string, price string, date date"


def _snapshots(spark: SparkSession, landing: str, source_format: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA).format(source_format)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return extract_rows(reader.load(landing))


def _start(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, mode: str, daily: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode(mode)
    return (writer.trigger(processingTime="1 day") if daily else writer.trigger(availableNow=True)).start()


def price_history_stream(spark: SparkSession, landing: str, history_dir: str, checkpoint: str,
                         daily: bool = False, max_files_per_trigger: int | None = None,
                         source_format: str = "parquet") -> StreamingQuery:
    """Start the stream from ``landing`` into ``history_dir``.

    ``daily=True`` runs one micro-batch a day; otherwise the stream processes
    everything available (in batches of ``max_files_per_trigger`` files) and stops.
    """
    def append_new(batch: DataFrame, _: int) -> None:
        new = batch.dropDuplicates(["snapshot_id"])
        try:
            stored = read_stream_history(batch.sparkSession, history_dir).select("snapshot_id")
            new = new.join(stored, "snapshot_id", "left_anti")
        except AnalysisException as missing:  # the first batch
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        csv_append(new, history_dir)

    rows = _snapshots(spark, landing, source_format, max_files_per_trigger).select("snapshot_id", "title", "price", "date")
    return _start(rows, append_new, checkpoint, "append", daily)


def watchlist_stream(spark: SparkSession, landing: str, list_dir: str, checkpoint: str, daily: bool = False,
                     max_files_per_trigger: int | None = None, source_format: str = "parquet") -> StreamingQuery:
    """Start the stream that keeps the latest, lowest and highest price of every product in ``list_dir``.

    Each batch adds the new lines of the products that it changes; ``read_watchlist`` takes the last of each.
    """
    def add_lines(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number)).write.mode("append").parquet(list_dir)

    priced = _snapshots(spark, landing, source_format, max_files_per_trigger).filter("price_amount is not null")
    lines = priced.groupBy(product_key(F.col("url")).alias("product_url")).agg(
        F.max(F.struct("fetched_at", "snapshot_id", "title", "price_amount")).alias("latest"),
        F.min(F.struct("price_amount", "fetched_at")).alias("lowest"), F.max("price_amount").alias("highest_price"))
    return _start(lines, add_lines, checkpoint, "update", daily)


def read_watchlist(spark: SparkSession, list_dir: str) -> DataFrame:
    """One line per product: its latest price beside the lowest and highest so far."""
    lines = spark.read.parquet(list_dir)
    last = lines.groupBy("product_url").agg(F.max_by(F.struct("latest", "lowest", "highest_price"), "batch").alias("line"))
    latest, lowest = F.col("line.latest.price_amount"), F.col("line.lowest.price_amount")
    return last.select("product_url", "line.latest.title", latest.alias("latest_price"),
                       F.col("line.latest.fetched_at").alias("latest_at"), lowest.alias("lowest_price"),
                       F.col("line.lowest.fetched_at").alias("lowest_at"), "line.highest_price",
                       (latest == lowest).alias("is_lowest"))


def run_until_caught_up(spark: SparkSession, landing: str, history_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, source_format: str = "parquet") -> None:
    """Process every file now in ``landing`` and stop."""
    query = price_history_stream(spark, landing, history_dir, checkpoint, daily=False,
                                 max_files_per_trigger=max_files_per_trigger, source_format=source_format)
    finish(query)


def finish(query: StreamingQuery) -> None:
    """Wait until ``query`` has stopped, and fail if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_stream_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The committed rows of the streamed history."""
    return read_history(spark, history_dir, STREAM_HISTORY_SCHEMA)
