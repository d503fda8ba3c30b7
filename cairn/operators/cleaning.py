"""General cleaning operators: recode, fill and deduplicate.

All of them return a new DataFrame; the input is never changed. The fill and
deduplication operators are written as aggregations plus joins rather than as
window functions: a partial aggregation collapses a hot key on the map side
before the shuffle, and adaptive execution can split a skewed join partition,
whereas a window would send every row of a hot key to a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def recode(df: DataFrame, column: str, mapping: dict[str, str]) -> DataFrame:
    """Replace the listed values of ``column``; every other value, NULL included, passes through."""
    c = F.col(column)
    expr: Column | None = None
    for old, new in mapping.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None
                else expr.when(c == F.lit(old), F.lit(new)))
    if expr is None:
        return df
    return df.withColumn(column, expr.otherwise(c))


def fill_from_group(df: DataFrame, column: str, key: str) -> DataFrame:
    """Fill NULLs of ``column`` with the smallest non-NULL value among rows of the same ``key``.

    Rows that already have a value, and rows whose key is NULL, are unchanged;
    the row count never changes. Only the rows to fill take part in the join;
    the donors are reduced to one row per key by a partially aggregated groupBy.
    """
    donors = (df.filter(F.col(column).isNotNull() & F.col(key).isNotNull())
              .groupBy(key).agg(F.min(column).alias("__donor")))
    has_value = df.filter(F.col(column).isNotNull())
    to_fill = df.filter(F.col(column).isNull())
    filled = (to_fill.join(donors, on=key, how="left")
              .withColumn(column, F.coalesce(F.col(column), F.col("__donor")))
              .select(df.columns))
    return has_value.unionByName(filled)


def fill_candidates(df: DataFrame, column: str, key: str, row_id: str) -> DataFrame:
    """Pair every row missing ``column`` with every other row of its ``key``.

    Output: ``a_<id>, a_<key>, a_<column>, b_<id>, b_<key>, b_<column>, fill_value``.
    NULL keys match nothing; donors without a value are listed with a NULL fill value.
    """
    a = df.filter(F.col(column).isNull()).select(
        F.col(row_id).alias(f"a_{row_id}"), F.col(key).alias(f"a_{key}"), F.col(column).alias(f"a_{column}"))
    b = df.select(F.col(row_id).alias(f"b_{row_id}"), F.col(key).alias(f"b_{key}"), F.col(column).alias(f"b_{column}"))
    pairs = a.join(b, (F.col(f"a_{key}") == F.col(f"b_{key}")) & (F.col(f"a_{row_id}") != F.col(f"b_{row_id}")), "inner")
    return pairs.withColumn("fill_value", F.coalesce(F.col(f"a_{column}"), F.col(f"b_{column}")))


def keep_lowest(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per group of equal ``keys`` (NULLs equal): the row with the smallest ``order_col``.

    ``order_col`` must be unique. The whole row travels as one struct through a
    single partially aggregated groupBy, so there is one shuffle and a hot group
    is reduced on the map side.
    """
    others = [c for c in df.columns if c != order_col]
    packed = F.struct(F.col(order_col).alias(order_col), *[F.col(c).alias(c) for c in others])
    best = df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(F.min(packed).alias("__row"))
    return best.select([F.col(f"__row.{c}").alias(c) for c in df.columns])


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str], right_prefix: str) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(right[f"{right_prefix}{k}"]) for k in keys])


def removed_duplicates(df: DataFrame, keys: list[str], order_col: str, kept_name: str) -> DataFrame:
    """The rows ``keep_lowest`` drops, each with the ``order_col`` of its group's survivor."""
    kept = df.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(F.min(order_col).alias(kept_name))
    joined = df.join(kept, _null_safe_on(df, kept, keys, "__k_"), "inner")
    return (joined.filter(F.col(order_col) != F.col(kept_name))
            .select(*[df[c] for c in df.columns], F.col(kept_name)))
