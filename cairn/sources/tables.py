"""Reading input tables and publishing result tables.

Inputs are Parquet files named ``<table>.parquet`` under a base folder. Results
that a job must keep are published as versioned Parquet folders under a shared
output root and exposed through a catalog table, so that replacing a table is a
single metadata switch: readers see either the old rows or the new ones, never
a mix.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """All rows of table ``name``; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is used and set
    as the checkpoint folder; on a cluster the setting is required, because a
    machine-local folder would not be visible to every executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="cairn-checkpoint-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the whole cluster")


def output_root(spark: SparkSession, name: str = "cairn-output") -> str:
    """A folder for published results beside the checkpoint folder."""
    return f"{shared_dir(spark)}/{name}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder for one run of a job (a history, a stream checkpoint)."""
    return f"{output_root(spark)}/{purpose}/{_version_tag()}"


def _version_tag() -> str:
    return f"v{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


def publish_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and switch the table to it.

    The rows are written to a fresh folder first; only then does the catalog
    table ``name`` point at that folder, so a reader never sees a partly
    written or mixed table. Returns the published table.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/{name}/{_version_tag()}"
    df.write.mode("errorifexists").parquet(location)
    quoted = f"`{name}`"
    if spark.catalog.tableExists(name):
        old_schema = spark.table(name).schema
        if old_schema.simpleString() == spark.read.parquet(location).schema.simpleString():
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {quoted}")
    spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{location}'")
    return spark.table(name)


def publish_tables(frames: dict[str, DataFrame], root: str, max_parallel: int = 8) -> dict[str, int]:
    """Publish several independent tables; return the row count of each published table.

    The writes are separate Spark jobs submitted side by side from a few driver
    threads, so that a small table does not leave the rest of the cluster idle
    while it is written. No rows pass through the driver; each table is still
    switched in as a whole.
    """
    def publish_and_count(name: str) -> int:
        return publish_table(frames[name], name, root).count()

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(frames)))) as pool:
        counts = dict(zip(frames, pool.map(publish_and_count, frames)))
    return counts


def recreate_table(spark: SparkSession, name: str, schema: str, root: str) -> DataFrame:
    """Drop table ``name`` if present and publish it again, empty, with ``schema``."""
    return publish_table(spark.createDataFrame([], schema), name, root)


def append_rows(df: DataFrame, name: str, columns: list[str] | None = None) -> None:
    """Append the rows of ``df`` to table ``name``, matching columns by name.

    ``columns`` picks and orders the columns taken from ``df``; the table's own
    types are applied with explicit casts, so text that does not fit fails the
    write instead of being stored silently as NULL.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    source = df.select(*(columns or [f.name for f in target.fields]))
    if len(source.columns) != len(target.fields):
        raise ValueError(f"table {name} has {len(target.fields)} columns, got {len(source.columns)}")
    typed = source.select([source[c].cast(f.dataType).alias(f.name) for c, f in zip(source.columns, target.fields)])
    typed.write.insertInto(name)


def append_by_position(df: DataFrame, name: str) -> None:
    """Append a query result to table ``name`` by column position, casting to the table's types."""
    append_rows(df, name, columns=df.columns)


def stage_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Stage an intermediate result as a table and read it back, cutting the lineage.

    Later steps read the written rows instead of recomputing the plan, which
    also makes them survive the loss of executors that held shuffle output.
    """
    return publish_table(df, name, root)

