"""Intermediate results that several later steps read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cairn.sources.tables import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    The rows survive lost executors, and Spark's cleaner can drop the files
    once nothing refers to them (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def staged(df: DataFrame, name: str, key: str | None = None) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    For wide results of which later steps read only some columns. With ``key``
    the files are bucketed by that column: joins on it leave these rows where
    they are and shuffle only the other side.
    """
    spark = df.sparkSession
    tag = uuid.uuid4().hex
    path = f"{shared_dir(spark)}/cairn-corpus/{name}-{tag}"
    if key is None:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    table = f"cairn_staged_{tag}"
    # With fewer buckets than shuffle partitions, Spark would shuffle both sides.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").option("path", path).option("compression", "zstd").bucketBy(buckets, key).saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the catalog's entry; the files stay
    return rows
