"""Join patterns that the analyses share.

The activity tables (likes, comments, photos) are much larger than the entity
tables and skewed towards a few entities, so every operator here aggregates
the activity side per key first. The partial aggregation runs before the
shuffle, so the shuffle carries at most one row per key and map task, and the
join that follows sees one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def counts_per_key(activity: DataFrame, key: str, counted: str | None = None, name: str = "n") -> DataFrame:
    """Rows per ``key`` (or non-NULL ``counted`` values per key), reduced map-side."""
    value = F.count(F.lit(1)) if counted is None else F.count(F.col(counted))
    return activity.groupBy(key).agg(value.alias(name))


def outer_activity(entities: DataFrame, entity_key: str, activity: DataFrame, activity_key: str,
                   name: str = "n") -> DataFrame:
    """Every entity with its activity count, plus activity of unknown entities.

    Equivalent to a full outer join of the entities with the raw activity rows
    followed by a count of activity rows per entity; activity whose key matches
    no entity comes back with NULL entity columns. The activity is counted per
    key before the join, so the join is between one row per entity and one row
    per activity key.
    """
    counts = counts_per_key(activity, activity_key, name=name).withColumnRenamed(activity_key, "__akey")
    joined = entities.join(counts, entities[entity_key] == counts["__akey"], "full")
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint"))).drop("__akey")
