"""CSV readers and writers.

CSV is read and written with the same options everywhere so that text survives
a round trip exactly: doubled quotes inside quoted fields, outer spaces kept,
embedded newlines allowed, and NULL kept apart from the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options shared by reading and writing.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None, infer: bool = True,
             **options: str) -> DataFrame:
    """Read CSV files with a header.

    A declared schema is preferred. Without one, types are inferred, or with
    ``infer=False`` every column is read as text.
    """
    reader = spark.read.options(**CSV_OPTIONS).options(**options)
    if schema is None:
        reader = reader.option("inferSchema", "true" if infer else "false")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_load_many(spark: SparkSession, paths: dict[str, str], schemas: dict[str, StructType] | None = None) -> dict[str, DataFrame]:
    """Load a set of CSV exports as named tables and register each as a temporary view."""
    frames = {}
    for name, path in paths.items():
        df = csv_scan(spark, path, (schemas or {}).get(name))
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def csv_write(df: DataFrame, path: str, mode: str) -> None:
    """Write ``df`` as CSV with a header line, in UTF-8."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def csv_create(df: DataFrame, path: str) -> None:
    """Create (or overwrite) a CSV folder holding the header and the rows of ``df``."""
    csv_write(df, path, "overwrite")


def csv_append(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` to a CSV folder, keeping earlier rows and repeats."""
    csv_write(df, path, "append")
