"""Histograms and densities against brute-force computations in numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cairn.operators import distributions as D


def values(spark, xs):
    return spark.createDataFrame([(None if x is None else float(x),) for x in xs], "v double")


def test_fixed_bins_put_maximum_in_last_bin(spark):
    rows = D.histogram_fixed(values(spark, [0, 0, 10]), "v", 10).orderBy("bin").collect()
    assert [r.value_count for r in rows] == [2, 0, 0, 0, 0, 0, 0, 0, 0, 1]
    assert (rows[0].bin_start, rows[-1].bin_end) == (0.0, 10.0)


def test_constant_column_widens_by_half(spark):
    rows = D.histogram_fixed(values(spark, [3, 3, 3]), "v", 2).orderBy("bin").collect()
    assert [(r.bin_start, r.bin_end, r.value_count) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 3)]


def test_no_values_no_bins(spark):
    assert D.histogram_fixed(values(spark, [None]), "v", 10).count() == 0
    assert D.kernel_density(values(spark, [4.0]), "v").count() == 0
    assert D.kernel_density(values(spark, [4.0, 4.0]), "v").count() == 0


def test_fixed_bins_match_numpy(spark):
    rng = np.random.default_rng(7)
    xs = rng.integers(1, 60, 500).astype(float).tolist()
    got = [r.value_count for r in D.histogram_fixed(values(spark, xs), "v", 10).orderBy("bin").collect()]
    expected, _ = np.histogram(xs, bins=10, range=(min(xs), max(xs)))
    assert got == expected.tolist()


def test_auto_bins_use_narrower_rule(spark):
    rng = np.random.default_rng(3)
    xs = rng.integers(1, 300, 800).astype(float).tolist()
    rows = D.histogram_auto(values(spark, xs), "v").orderBy("bin").collect()
    n, lo, hi = len(xs), min(xs), max(xs)
    q1, q3 = np.percentile(xs, [25, 75])
    width = min((hi - lo) / (math.log2(n) + 1), 2 * (q3 - q1) * n ** (-1 / 3))
    assert len(rows) == max(1, math.ceil((hi - lo) / width))
    assert sum(r.value_count for r in rows) == n


def test_density_matches_brute_force(spark):
    xs = [1, 1, 2, 3, 5, 8, 13, 21, 21, 40]
    rows = D.kernel_density(values(spark, xs), "v", points=200).orderBy("point").collect()
    a = np.asarray(xs, dtype=float)
    h = a.std(ddof=1) * len(a) ** (-0.2)
    grid = a.min() + np.arange(200) * (a.max() - a.min()) / 199
    dens = np.exp(-((grid[:, None] - a[None, :]) / h) ** 2 / 2).sum(axis=1) / (len(a) * h * math.sqrt(2 * math.pi))
    assert [r.point for r in rows] == list(range(200))
    assert [r.x for r in rows] == pytest.approx(grid.tolist())
    assert [r.density for r in rows] == pytest.approx(dens.tolist(), rel=1e-9)


def test_histogram_survives_repartitioning(spark):
    xs = [float(i % 17) for i in range(300)]
    a = D.histogram_fixed(values(spark, xs), "v", 10).orderBy("bin").collect()
    b = D.histogram_fixed(values(spark, xs).repartition(7), "v", 10).orderBy("bin").collect()
    assert a == b


def test_many_bins_span_several_chunks(spark):
    bins = D.SPINE_CHUNK + 10
    rows = D.histogram_fixed(values(spark, [0, 1, 2, 1000]), "v", bins)
    assert rows.count() == bins
    assert rows.agg({"value_count": "sum"}).first()[0] == 4
    assert sorted(r.bin for r in rows.filter("value_count > 0").collect())[-1] == bins


@pytest.mark.parametrize("query,values_query,column", [
    ("social_posts_density", "social_post_ranking", "total_posts"),
    ("social_comments_density", "social_commenters", "number_of_comments"),
])
def test_app_densities_match_brute_force(spark, data_root, query, values_query, column):
    from cairn.plans import jobs
    base = f"{data_root}/sf0.01"
    a = np.asarray([r[column] for r in getattr(jobs, values_query)(spark, base).collect()], dtype=float)
    h = a.std(ddof=1) * len(a) ** (-0.2)
    grid = a.min() + np.arange(200) * (a.max() - a.min()) / 199
    dens = np.exp(-((grid[:, None] - a[None, :]) / h) ** 2 / 2).sum(axis=1) / (len(a) * h * math.sqrt(2 * math.pi))
    rows = getattr(jobs, query)(spark, base).orderBy("point").collect()
    assert [r.x for r in rows] == pytest.approx(grid.tolist())
    assert [r.density for r in rows] == pytest.approx(dens.tolist(), rel=1e-9, abs=1e-15)
