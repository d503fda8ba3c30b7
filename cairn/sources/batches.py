"""Tables that grow by batches, each of which gets in once.

A batch is a partition of the table. Its rows are written to a folder of their
own first; only then does the catalog learn of the partition, in one step. A run
that breaks off before leaves the table as it was, and the next delivery of the
batch starts again; a batch that the catalog knows is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def loaded_batches(spark: SparkSession, name: str) -> set[int]:
    """The batches that are in table ``name``."""
    if not spark.catalog.tableExists(name):
        return set()
    return {int(row[0].removeprefix("batch=")) for row in spark.sql(f"SHOW PARTITIONS `{name}`").collect()}


def load_batch(rows: DataFrame, name: str, batch: int, root: str) -> bool:
    """Add ``rows`` to table ``name`` as ``batch``, unless that batch is in; whether it was added.

    The table is created with the first batch. Beside the columns of ``rows`` it has a column ``batch``.
    """
    spark = rows.sparkSession
    if batch in loaded_batches(spark, name):
        return False
    folder = f"{root.rstrip('/')}/{name}"
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({columns}, batch BIGINT) USING parquet "
              f"PARTITIONED BY (batch) LOCATION '{folder}'")
    location = f"{folder}/{batch}-{uuid.uuid4().hex}"
    rows.write.parquet(location)
    spark.sql(f"ALTER TABLE `{name}` ADD IF NOT EXISTS PARTITION (batch = {batch}) LOCATION '{location}'")
    return True
