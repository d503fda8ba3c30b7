"""Rankings, running totals and one-row totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(value: Column, partition: list[str], order: list[str]) -> Column:
    """Cumulative sum per partition with the default RANGE frame.

    Rows with equal order keys share one total; NULLs add nothing and the total
    is NULL until the first non-NULL value.
    """
    return F.sum(value).over(Window.partitionBy(*partition).orderBy(*order))


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; the order must end with a unique tiebreak.

    ``orderBy`` next to ``limit`` plans as a top-k (TakeOrderedAndProject): each
    partition keeps only its best ``k`` rows, so no full sort happens.
    """
    return df.orderBy(*order).limit(k)


def one_row_total(df: DataFrame, name: str, value: Column | None = None) -> DataFrame:
    """A one-row frame holding a count (or the given aggregate) of ``df``."""
    return df.agg((F.count(F.lit(1)) if value is None else value).alias(name))
