"""Distributions of a numeric column: equal-width histograms and a Gaussian density.

Both work from one-row statistics (count, minimum, maximum, quartiles and
standard deviation), which are partial aggregates, and then bin or smooth the
values where they lie. Nothing is collected to the driver; the one-row
statistics are joined to the values as a broadcast of a single row.

Bins: equal widths over [lo, hi]; a constant column uses lo - 0.5 and hi + 0.5;
value v goes to bin floor((v - lo) / w) + 1 and the maximum to the last bin;
empty bins are returned.

Automatic bin count: the smaller of the Sturges width (hi - lo) / (log2 n + 1)
and the Freedman-Diaconis width 2 IQR n^(-1/3) (Sturges alone when the IQR is
0), and ceil((hi - lo) / width) bins, at least one.

Density: Scott's bandwidth h = s n^(-1/5) with s the sample standard deviation,
evaluated on ``points`` equally spaced points over [lo, hi]; no rows when there
are fewer than two values or the variance is 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stats(values: DataFrame, column: str, quartiles: bool = False) -> DataFrame:
    v = F.col(column).cast("double")
    aggs = [F.count(v).alias("__n"), F.min(v).alias("__lo"), F.max(v).alias("__hi"),
            F.stddev_samp(v).alias("__sd")]
    if quartiles:
        # The exact percentile aggregate keeps a map of distinct values to counts,
        # merged across partitions, so its memory grows with distinct values only.
        aggs += [F.percentile(v, F.lit(0.25)).alias("__q1"), F.percentile(v, F.lit(0.75)).alias("__q3")]
    return values.filter(F.col(column).isNotNull()).agg(*aggs).filter(F.col("__n") > 0)


def _bin_edges(stats: DataFrame, bins: Column) -> DataFrame:
    constant = F.col("__lo") == F.col("__hi")
    lo = F.when(constant, F.col("__lo") - 0.5).otherwise(F.col("__lo"))
    hi = F.when(constant, F.col("__hi") + 0.5).otherwise(F.col("__hi"))
    return (stats.withColumn("__bins", bins.cast("bigint"))
            .withColumn("__blo", lo).withColumn("__bhi", hi)
            .withColumn("__w", (F.col("__bhi") - F.col("__blo")) / F.col("__bins")))


# Bins generated per spine chunk; chunks are spread over tasks before they are expanded.
SPINE_CHUNK = 65536


def _bin_spine(edges: DataFrame) -> DataFrame:
    """Every bin number 1..bins, generated in bounded chunks spread over tasks.

    A data-chosen bin count can be very large, so no single array holds all
    bins: the one-row statistics first yield one row per chunk, the chunks are
    redistributed, and each expands only its own range.
    """
    chunks = edges.select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("__bins") - 1) / SPINE_CHUNK))).alias("__chunk"),
        "__bins", "__blo", "__w").repartition("__chunk")
    first = F.col("__chunk") * SPINE_CHUNK + 1
    last = F.least(F.col("__bins"), (F.col("__chunk") + 1) * SPINE_CHUNK)
    return chunks.select(F.explode(F.sequence(first, last)).alias("bin"), "__blo", "__w")


def _histogram(values: DataFrame, column: str, edges: DataFrame) -> DataFrame:
    one = F.broadcast(edges.select("__bins", "__blo", "__w"))
    v = F.col(column).cast("double")
    binned = (values.filter(F.col(column).isNotNull()).select(v.alias("__v")).crossJoin(one)
              .select(F.least(F.floor((F.col("__v") - F.col("__blo")) / F.col("__w")) + 1,
                               F.col("__bins")).cast("bigint").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("value_count")))
    spine = _bin_spine(edges)
    return (spine.join(binned, on="bin", how="left")
            .select("bin",
                    (F.col("__blo") + (F.col("bin") - 1) * F.col("__w")).alias("bin_start"),
                    (F.col("__blo") + F.col("bin") * F.col("__w")).alias("bin_end"),
                    F.coalesce(F.col("value_count"), F.lit(0).cast("bigint")).alias("value_count")))


def histogram_fixed(values: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins: bin, bin_start, bin_end, value_count."""
    if bins < 1:
        raise ValueError("bins must be at least 1")
    return _histogram(values, column, _bin_edges(_stats(values, column), F.lit(bins)))


def auto_bin_count(stats: DataFrame) -> Column:
    """Bin count from the data: the narrower of the Sturges and Freedman-Diaconis widths."""
    n = F.col("__n").cast("double")
    span = F.col("__hi") - F.col("__lo")
    sturges = span / (F.log2(n) + 1)
    iqr = F.col("__q3") - F.col("__q1")
    fd = 2 * iqr * F.pow(n, F.lit(-1.0 / 3.0))
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    return F.greatest(F.lit(1), F.coalesce(F.ceil(F.try_divide(span, width)), F.lit(1)))


def histogram_auto(values: DataFrame, column: str) -> DataFrame:
    """Histogram whose bin count is chosen from the data (see the module notes)."""
    stats = _stats(values, column, quartiles=True)
    return _histogram(values, column, _bin_edges(stats, auto_bin_count(stats)))


def kernel_density(values: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on a grid: point, x, density.

    Values are first reduced to distinct values with their multiplicity. Each
    distinct value then yields its contribution to every grid point through a
    generator, and the contributions are summed per point with a partial
    aggregation, so the work is linear in (distinct values x points).
    """
    if points < 2:
        raise ValueError("points must be at least 2")
    v = F.col(column).cast("double")
    counted = values.filter(F.col(column).isNotNull()).groupBy(v.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    stats = (_stats(values, column)
             .filter((F.col("__n") >= 2) & (F.col("__sd") > 0))
             .withColumn("__h", F.col("__sd") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))))
    one = F.broadcast(stats.select("__n", "__lo", "__hi", "__h"))
    def grid_x(j: Column) -> Column:
        return F.col("__lo") + j * (F.col("__hi") - F.col("__lo")) / F.lit(points - 1)

    def contribution(j: Column) -> Column:
        return F.col("__c") * F.exp(-F.pow((grid_x(j) - F.col("__v")) / F.col("__h"), 2) / 2)

    contributions = F.transform(F.sequence(F.lit(0), F.lit(points - 1)), contribution)
    norm = F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi))
    return (counted.crossJoin(one)
            .select(F.posexplode(contributions).alias("point", "__k"), "__lo", "__hi", "__n", "__h")
            .groupBy("point", "__lo", "__hi", "__n", "__h").agg(F.sum("__k").alias("__s"))
            .select(F.col("point").cast("bigint").alias("point"),
                    grid_x(F.col("point")).alias("x"),
                    (F.col("__s") / norm).alias("density")))
