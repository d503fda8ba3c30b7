"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.staging import checkpointed

LINKS_PER_TASK = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of the links ``a, b``.

    Each round hangs every neighbour on the smallest node it can see. The number
    of links never grows, and a chain shrinks by a constant factor each round.
    """
    links = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        # So few partitions that a small graph isn't shuffled at all.
        links = links.coalesce(1 + state[0] // LINKS_PER_TASK)
        both = _pairs(links, ("a", "b"), ("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        # Larger neighbours first, then the smaller ones together with the node itself.
        hung = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        links = checkpointed(_pairs(hung.join(least, "a"), ("b", "least"), ("a", "least")).filter("a <> b").distinct())
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b")).distinct())


def _pairs(rows: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """Links ``a, b`` from each pair of columns; unlike a union, it computes ``rows`` only once."""
    return rows.select(F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in columns])))
