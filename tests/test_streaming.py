"""The streamed price history equals the batch extraction, across batches, stops and restarts."""

from __future__ import annotations

import datetime
import time

from cairn.plans import prices
from cairn.streaming import price_stream

SCHEMA = "snapshot_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"


def page(title, price):
    # Made-up product page in the shape stored by the fetcher.
    return f'<span id="productTitle">{title}</span><span class="a-price"><span>{price}</span></span>'


def arrive(spark, landing, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def test_stream_matches_batch_and_survives_restarts(spark, scratch_dir):
    landing, history, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/history", f"{scratch_dir}/checkpoint"
    day = datetime.datetime(2023, 1, 10, 12, 0)
    first = [(i, f"u{i}", day, 200, page(f"Item {i}", f"${i}.50")) for i in range(1, 6)]
    # Batch two redelivers snapshot 3, adds a failed fetch and a snapshot fetched days earlier.
    second = [first[2], (6, "u6", day, 503, None), (7, "u7", day - datetime.timedelta(days=9), 200, page("Late", "$2.00"))]
    arrive(spark, landing, first, "part1")
    price_stream.run_until_caught_up(spark, f"{landing}/*", history, checkpoint, source_format="parquet")
    arrive(spark, landing, second, "part2")
    price_stream.run_until_caught_up(spark, f"{landing}/*", history, checkpoint, max_files_per_trigger=1)
    after_two = price_stream.read_stream_history(spark, history).collect()
    # A restart with nothing new adds nothing.
    price_stream.run_until_caught_up(spark, f"{landing}/*", history, checkpoint)
    after_restart = price_stream.read_stream_history(spark, history).collect()

    expected = prices.price_extract(spark.createDataFrame(first + second, SCHEMA)) \
        .select("snapshot_id", "title", "price", "date").collect()
    assert sorted(after_two) == sorted(expected)
    assert sorted(after_restart) == sorted(expected)
    assert len(after_two) == 7


def test_daily_schedule_processes_what_has_arrived(spark, scratch_dir):
    landing, history, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/history", f"{scratch_dir}/checkpoint"
    day = datetime.datetime(2023, 2, 1, 9, 0)
    rows = [(i, f"u{i}", day, 200, page(f"Item {i}", f"${i}.00")) for i in range(1, 4)]
    arrive(spark, landing, rows, "part1")
    query = price_stream.price_history_stream(spark, f"{landing}/*", history, checkpoint, daily=True)
    try:
        # The first daily batch starts at once; wait for it (bounded), then stop before the next day.
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not any(p["numInputRows"] > 0 for p in query.recentProgress):
            time.sleep(0.5)
    finally:
        query.stop()
    got = sorted(tuple(r) for r in price_stream.read_stream_history(spark, history).collect())
    assert got == [(i, f"Item {i}", f"{i}.00", day.date()) for i in range(1, 4)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_stored_snapshots_stream_to_the_batch_result(spark, data_root):
    from cairn.plans import jobs
    for folder in ("odd", "sf0.01"):
        base = f"{data_root}/{folder}"
        extracted = jobs.price_extract(spark, base)
        assert _rows(jobs.price_history_stream(spark, base)) == _rows(
            extracted.select("snapshot_id", "title", "price", "date"))
        # A second run goes on from the first and finds nothing new.
        assert jobs.price_history_stream(spark, base).count() == extracted.count()
        assert _rows(jobs.price_history(spark, base)) == _rows(extracted.select("title", "price", "date"))
