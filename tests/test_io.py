"""Sinks and sources: CSV round trips, table publishing and JDBC."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import functions as F

from cairn.plans import prices
from cairn.sources.files import csv_append, csv_create
from cairn.sources.tables import publish_table

# Made-up titles that stress CSV quoting.
AWKWARD = ['Lamp, "Pro"\nEdition', "  outer spaces  ", "", None, "Crème brûlée – 2-Pack", "a\r\nb", '"']


def test_price_history_round_trip_and_append(spark, scratch_dir):
    rows = spark.createDataFrame([(t, "1.00", datetime.date(2022, 1, i + 1)) for i, t in enumerate(AWKWARD)],
                                 "title string, price string, date date")
    history = f"{scratch_dir}/history"
    prices.append_history(rows, history)
    back = prices.read_history(spark, history)
    assert back.columns == ["title", "price", "date"]
    assert sorted(back.collect(), key=lambda r: r.date) == sorted(rows.collect(), key=lambda r: r.date)
    prices.append_history(rows, history)
    assert prices.read_history(spark, history).count() == 2 * len(AWKWARD)


def test_csv_create_overwrites(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    df = spark.createDataFrame([("x", 1)], "a string, b int")
    csv_create(df, path)
    csv_append(df, path)
    csv_create(df, path)
    assert spark.read.option("header", "true").csv(path).count() == 1


def test_publish_replaces_as_a_whole(spark, scratch_dir):
    first = publish_table(spark.range(5), "published_test", scratch_dir)
    assert first.count() == 5
    second = publish_table(spark.range(3), "published_test", scratch_dir)
    assert second.count() == 3
    assert spark.table("published_test").count() == 3
    changed = publish_table(spark.range(2).withColumn("x", F.lit("a")), "published_test", scratch_dir)
    assert changed.columns == ["id", "x"]


def test_recreate_and_append(spark, scratch_dir):
    from cairn.sources.tables import append_by_position, append_rows, recreate_table
    table = recreate_table(spark, "appended_test", "id bigint, name string", scratch_dir)
    assert table.count() == 0
    append_rows(spark.createDataFrame([("x", 1)], "name string, id int"), "appended_test")
    append_by_position(spark.createDataFrame([(2, "y")], "n int, s string"), "appended_test")
    assert sorted(tuple(r) for r in spark.table("appended_test").collect()) == [(1, "x"), (2, "y")]
    recreate_table(spark, "appended_test", "id bigint, name string", scratch_dir)
    assert spark.table("appended_test").count() == 0


def test_sql_over_named_tables_with_bound_parameters(spark):
    from cairn.sources.sql import sql_query
    people = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "id bigint, name string")
    got = sql_query(spark, "SELECT name, COUNT(*) AS n FROM people WHERE id >= :low GROUP BY name",
                    tables={"people": people}, args={"low": 2})
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1), ("b", 1)]


def test_csv_load_many_registers_views(spark, scratch_dir):
    from cairn.sources.files import csv_load_many
    path = f"{scratch_dir}/tags.csv"
    with open(path, "w", encoding="utf-8") as out:
        # Made-up tag export with a quoted comma and a doubled quote.
        out.write('id,tag text\n1,"sun, sea"\n2,"say ""hi"""\n')
    frames = csv_load_many(spark, {"tags_csv": path})
    assert [tuple(r) for r in frames["tags_csv"].orderBy("id").collect()] == [(1, "sun, sea"), (2, 'say "hi"')]
    assert spark.sql("SELECT COUNT(*) FROM tags_csv").first()[0] == 2


def test_stage_table_reads_back_written_rows(spark, scratch_dir):
    from cairn.sources.tables import publish_tables, stage_table
    staged = stage_table(spark.range(4).withColumn("twice", F.col("id") * 2), "staged_test", scratch_dir)
    assert staged.inputFiles() and all("staged_test" in f for f in staged.inputFiles())
    assert sorted(r.twice for r in staged.collect()) == [0, 2, 4, 6]
    counts = publish_tables({"many_a": spark.range(3), "many_b": spark.range(5)}, scratch_dir)
    assert counts == {"many_a": 3, "many_b": 5}
