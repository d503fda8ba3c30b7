"""SQL over named tables.

A query text is run by Spark SQL against frames registered as temporary views,
with named parameters bound by Spark rather than pasted into the text.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register(tables: dict[str, DataFrame]) -> None:
    """Register every frame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_query(spark: SparkSession, text: str, tables: dict[str, DataFrame] | None = None,
              args: dict[str, Any] | None = None) -> DataFrame:
    """Run ``text`` over the given tables (and the catalog) and return the result frame."""
    if tables:
        register(tables)
    return spark.sql(text, args=args or None)
