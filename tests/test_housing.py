"""Property-sales cleaning on small made-up sales, including the awkward cases.

Every sale, owner and address below is invented for the tests.
"""

from __future__ import annotations

import datetime
import itertools
import math
import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings, strategies as st

from cairn.plans import housing

COLUMNS = ("unique_id bigint, parcel_id string, land_use string, property_address string, sale_date timestamp_ntz, "
           "sale_price double, legal_reference string, sold_as_vacant string, owner_name string, owner_address string, "
           "acreage double, tax_district string, land_value double, building_value double, total_value double, "
           "year_built bigint, bedrooms bigint, full_bath bigint, half_bath bigint")
DAY = datetime.datetime(2015, 3, 1)


def sale(uid, parcel, address, when=DAY, price=100.0, ref="R1", vacant="No", owner="1 A ST, X, QS"):
    return (uid, parcel, "SINGLE FAMILY", address, when, price, ref, vacant, "OWNER", owner,
            0.5, "DISTRICT", 1.0, 2.0, 3.0, 1990, 3, 2, 1)


def frame(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def test_fill_takes_smallest_donor_and_keeps_rows(spark):
    df = frame(spark, [sale(1, "P1", None), sale(2, "P1", "B"), sale(3, "P1", "A"),
                       sale(4, None, None), sale(5, None, "A"), sale(6, "P2", None), sale(7, "P3", "")])
    got = {r.unique_id: r.property_address for r in housing.fill_address(df).collect()}
    assert got == {1: "A", 2: "B", 3: "A", 4: None, 5: "A", 6: None, 7: ""}


def test_fill_candidates_lists_null_donors(spark):
    df = frame(spark, [sale(1, "P1", None), sale(2, "P1", None), sale(3, "P1", "A"), sale(4, None, None)])
    got = sorted((r.a_unique_id, r.b_unique_id, r.fill_value) for r in housing.fill_candidates(df).collect())
    assert got == [(1, 2, None), (1, 3, "A"), (2, 1, None), (2, 3, "A")]


def test_vacancy_counts_give_null_group_zero(spark):
    df = frame(spark, [sale(i, "P", "A", vacant=v) for i, v in enumerate(["Y", "y", None, None, None, "Yes"])])
    got = {r.sold_as_vacant: r.vacancy_count for r in housing.vacancy_counts(df).collect()}
    assert got == {"Y": 1, "y": 1, None: 0, "Yes": 1}


def test_normalize_vacancy_is_exact(spark):
    df = frame(spark, [sale(1, "P", "A", vacant="Y"), sale(2, "P", "A", vacant="y"), sale(3, "P", "A", vacant=None),
                       sale(4, "P", "A", vacant="N")])
    got = {r.unique_id: r.sold_as_vacant for r in housing.normalize_vacancy(df).collect()}
    assert got == {1: "Yes", 2: "y", 3: None, 4: "No"}


def test_deduplicate_keeps_lowest_id_and_groups_nulls(spark):
    rows = [sale(5, "P", "A", ref=None), sale(3, "P", "A", ref=None), sale(9, "P", "A"), sale(1, "Q", None),
            sale(2, "Q", None), sale(4, "Q", None, when=DAY.replace(hour=9))]
    df = frame(spark, rows)
    kept = sorted(r.unique_id for r in housing.deduplicate(df).collect())
    removed = sorted((r.unique_id, r.kept_unique_id) for r in housing.duplicate_sales(df).collect())
    assert kept == [1, 3, 4, 9]
    assert removed == [(2, 1), (5, 3)]


def test_clean_collapses_time_of_day_and_filled_address(spark, scratch_dir):
    later = DAY.replace(hour=14, minute=30)
    df = frame(spark, [sale(10, "P", "1 MAIN ST, TOWN"), sale(11, "P", None, when=later)])
    rows = housing.clean(df, scratch_dir, name="cleaned_sales_test").collect()
    assert [r.unique_id for r in rows] == [10]
    r = rows[0]
    assert (r.property_split_address, r.property_split_city) == ("1 MAIN ST", " TOWN")
    assert (r.owner_split_address, r.owner_split_city, r.owner_split_state) == ("1 A ST", " X", " QS")
    assert r.sale_date_converted == DAY.date()
    assert "property_address" not in rows[0].asDict() and "tax_district" not in rows[0].asDict()
    # The input is untouched.
    assert df.count() == 2


addresses = st.one_of(st.none(), st.sampled_from(["A", "B", "C", ""]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["P1", "P2", None]), addresses), min_size=1, max_size=12))
def test_fill_properties(spark, rows):
    df = frame(spark, [sale(i, p, a) for i, (p, a) in enumerate(rows)])
    once = housing.fill_address(df)
    twice = housing.fill_address(once)
    before = {r.unique_id: r.property_address for r in df.collect()}
    after = {r.unique_id: r.property_address for r in once.collect()}
    assert len(after) == len(before)
    assert all(after[k] == v for k, v in before.items() if v is not None)
    assert after == {r.unique_id: r.property_address for r in twice.collect()}
    for k, v in before.items():
        parcel = rows[k][0]
        donors = [a for i, (p, a) in enumerate(rows) if p == parcel and parcel is not None and a is not None and i != k]
        if v is None:
            assert after[k] == (min(donors) if donors else None)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["P1", None]), addresses, st.sampled_from([1.0, 2.0])), min_size=1,
                max_size=12))
def test_deduplicate_properties(spark, rows):
    df = frame(spark, [sale(i, p, a, price=x) for i, (p, a, x) in enumerate(rows)])
    kept = housing.deduplicate(df)
    removed = housing.duplicate_sales(df)
    ids = sorted([r.unique_id for r in kept.collect()] + [r.unique_id for r in removed.collect()])
    assert ids == list(range(len(rows)))
    assert sorted(r.unique_id for r in housing.deduplicate(kept).collect()) == sorted(r.unique_id for r in kept.collect())
    groups = {(p, a, x) for p, a, x in rows}
    assert kept.count() == len(groups)


def test_sales_by_city_count_all_and_take_the_exact_median(spark):
    df = frame(spark, [sale(1, "P1", "1 A ST, X", price=100.0), sale(2, "P2", "2 A ST,X ", price=400.0),
                       sale(3, "P3", "3 A ST, X", price=None), sale(4, "P4", "NO COMMA", price=5.0),
                       sale(5, "P5", None, price=None), sale(6, "P6", "4 A ST,", price=None),
                       # A copy of the first sale, which cleaning removes.
                       sale(7, "P1", "1 A ST, X", price=100.0)])
    got = {tuple(r) for r in housing.sales_by_city(df).collect()}
    assert got == {("X", 3, 250.0), (None, 2, 5.0), ("", 1, None)}


def test_sale_dates_drop_the_time_of_day(spark):
    df = frame(spark, [sale(1, "P1", "A", datetime.datetime(2015, 3, 1, 23, 59)), sale(2, "P1", "A", None)])
    out = housing.standardize_date(df)
    assert out.columns == [*df.columns, "sale_date_converted"]
    assert {r.unique_id: r.sale_date_converted for r in out.collect()} == {1: datetime.date(2015, 3, 1), 2: None}


def test_only_null_addresses_are_missing(spark):
    df = frame(spark, [sale(1, "P1", None), sale(2, "P1", ""), sale(3, None, " "), sale(4, None, None)])
    assert sorted(r.unique_id for r in housing.missing_addresses(df).collect()) == [1, 4]


def test_price_index_matches_a_direct_least_squares_fit(spark):
    pick = random.Random(11)
    when = [datetime.datetime(2013 + q // 4, 1 + 3 * (q % 4), 2) for q in range(10)]
    rows = [sale(n, f"P{pick.randrange(25)}", f"ADDRESS {n}, X", when[pick.randrange(6)] + datetime.timedelta(pick.randrange(80)),
                 pick.uniform(50, 500), f"R{n}") for n in range(120)]
    # Two later quarters are linked with each other only, and odd prices never count.
    rows += [sale(500, "Q", "Q, X", when[7], 100.0), sale(501, "Q", "Q, X", when[8], 150.0), sale(502, "Q", "Q, X", when[9], 0.0),
             sale(503, "Q", "Q, X", when[9], None), sale(504, "Q", "Q, X", when[9], float("nan"), "R2"),
             sale(505, "Q", "Q, X", when[9], float("inf"))]
    quarter = lambda d: datetime.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    parcels = defaultdict(list)
    for row in rows:
        if row[5] and 0 < row[5] < float("inf"):
            parcels[row[1]].append((row[4], row[0], row[5]))
    pairs = [(quarter(a[0]), quarter(b[0]), math.log(b[2] / a[2]))
             for sales in parcels.values() for a, b in itertools.pairwise(sorted(sales)) if quarter(a[0]) != quarter(b[0])]
    quarters = sorted({q for a, b, _ in pairs for q in (a, b)})
    linked = quarters[:-2]
    used = [p for p in pairs if p[0] in linked]
    design = np.zeros((len(used), len(linked)))
    for i, (a, b, _) in enumerate(used):
        design[i, linked.index(a)], design[i, linked.index(b)] = -1, 1
    level = np.linalg.lstsq(design[:, 1:], np.array([p[2] for p in used]), rcond=None)[0]
    got = [tuple(r) for r in housing.price_index(frame(spark, rows)).orderBy("quarter_start").collect()]
    assert [r[:2] for r in got] == [(q, sum(q in p[:2] for p in pairs)) for q in quarters]
    assert np.allclose([r[2] for r in got[:-2]], 100 * np.exp(np.r_[0, level]))
    assert [r[2] for r in got[-2:]] == [None, None]


def test_price_index_without_pairs_is_empty(spark):
    assert housing.price_index(frame(spark, [sale(1, "P", "A"), sale(2, "Q", "A")])).count() == 0
