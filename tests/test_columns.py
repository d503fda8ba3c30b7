"""Column functions on small hand-made values, odd ones included."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cairn.functions import columns as C


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_text_to_int_reads_only_plain_integers(spark):
    df = one_column(spark, ["9", "10", "", "x", " 5", "5 ", "-3", "+4", "12.0", "99999999999999999999", None, "007"])
    got = [r[0] for r in df.select(C.text_to_int("v")).collect()]
    assert got == [9, 10, None, None, None, None, -3, None, None, None, None, 7]
    assert df.agg(F.max(C.text_to_int("v"))).first()[0] == 10


def test_text_to_int_sums_past_32_bits(spark):
    df = one_column(spark, ["2000000000", "2000000000"])
    assert df.agg(F.sum(C.text_to_int("v"))).first()[0] == 4_000_000_000


def test_percentage_divides_first_and_guards_zero(spark):
    df = spark.createDataFrame([(1.0, 4.0), (1.0, 0.0), (1.0, None), (None, 2.0), (3.0, -0.0)], "a double, b double")
    got = [r[0] for r in df.select(C.percentage("a", "b")).collect()]
    assert got == [25.0, None, None, None, None]


def test_property_address_split(spark):
    df = one_column(spark, ["1 A ST, X, Y", "1 A ST", None, ",X", "A,"])
    got = [tuple(r) for r in df.select(C.text_before_first("v"), C.text_after_first("v")).collect()]
    assert got == [("1 A ST", " X, Y"), ("1 A ST", None), (None, None), ("", "X"), ("A", "")]


def test_owner_address_parts_from_right(spark):
    df = one_column(spark, ["1 OAK ST, X, QS", "X, QS", "1 ST. JOHN RD, X, QS", "A, B, C, D, E", None, "A,, QS"])
    dotted = F.replace(F.col("v"), F.lit(","), F.lit("."))
    got = [tuple(r) for r in df.select(*[C.part_from_right(dotted, n) for n in (3, 2, 1)]).collect()]
    assert got == [("1 OAK ST", " X", " QS"), (None, "X", " QS"), (" JOHN RD", " X", " QS"),
                   (None, None, None), (None, None, None), ("A", None, " QS")]


def test_day_first_times(spark):
    df = one_column(spark, ["3-4-2017 8:04", "13-04-2017 08:04", "31-02-2017 08:04", " 13-04-2017 08:04",
                            "13-04-2017 24:00", "13-04-2017 23:60", "13/04/2017 08:04", "", None,
                            "13-04-2017 08:04\n", "13-04-17 08:04", "13-04-2017  08:04"])
    got = [r[0] for r in df.select(C.parse_day_first("v")).collect()]
    assert got[0] == datetime.datetime(2017, 4, 3, 8, 4)
    assert got[1] == datetime.datetime(2017, 4, 13, 8, 4)
    assert got[2:] == [None] * 10


def test_timestamp_text_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 02:30 on this day does not exist in New York; the value has no time zone, so it must not move.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(datetime.datetime(2017, 3, 12, 2, 30, 5, 999000),)], "t timestamp_ntz")
        row = df.select(C.truncate_to_second("t").alias("s"), C.format_month_day_year("t"), C.format_clock("t"),
                        C.weekday_name("t")).first()
        assert row[0] == datetime.datetime(2017, 3, 12, 2, 30, 5)
        assert tuple(row[1:]) == ("03/12/2017", "02:30:05", "Sunday")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_price_amount_and_currency_sign(spark):
    df = one_column(spark, ["$1,299.00", "£22.17", "€12,50", "CDN$ 32.89", "$5", "$1,29.00", "$12.345", None, "$"])
    price = C.drop_first_char("v")
    got = [tuple(r) for r in df.select(price, C.price_amount(price)).collect()]
    assert got == [("1,299.00", Decimal("1299.00")), ("22.17", Decimal("22.17")), ("12,50", None),
                   ("DN$ 32.89", None), ("5", Decimal("5.00")), ("1,29.00", None), ("12.345", None),
                   (None, None), ("", None)]


def test_quick_validity_agrees_with_full_parse(spark):
    import random
    rng = random.Random(11)
    texts = ["0-1-2017 00:00", "1-1-0000 00:00", "29-02-2016 12:00", "29-02-2017 12:00", "31-04-2017 10:10",
             "28-02-2017 23:59", "1-13-2017 1:1", "01-01-2017 1:60", None, "", "1-1-2017 1:1 "]
    for _ in range(400):
        texts.append(f"{rng.randint(0, 32)}-{rng.randint(0, 13)}-{rng.choice(['0000', '2016', '2017', '1900', '2000'])} "
                     f"{rng.randint(0, 25)}:{rng.randint(0, 61):0{rng.choice([1, 2])}d}")
    df = one_column(spark, texts)
    rows = df.select(C.is_day_first_time("v").alias("quick"), C.parse_day_first("v").isNotNull().alias("full")).collect()
    assert all(r.quick == r.full for r in rows)


def test_length_and_stamp_date(spark):
    df = one_column(spark, ["ab  ", "  a", None])
    assert [r[0] for r in df.select(C.length_without_trailing_spaces("v")).collect()] == [2, 3, None]
    row = df.limit(1).select(C.stamp_date(datetime.date(2022, 1, 2)).alias("d"), C.stamp_date().alias("today")).first()
    assert row.d == datetime.date(2022, 1, 2) and isinstance(row.today, datetime.date)
