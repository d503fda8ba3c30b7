"""Mixing sources to target weights with hash thresholds.

Every document gets a fixed hash. Words are summed by source and hash bucket;
the bucket where a source's budget runs out is the only one looked at more
closely, bucket by finer bucket. What remains per source is a threshold, and
the mix is a filter on the hash: nothing is sorted, and reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.staging import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
# Each level splits a bucket into 2^12; three levels tell about 7e10 documents of a source apart.
BUCKET_BITS, LEVELS = 12, 3
# After the threshold, the words still missing are filled from documents that fit into them.
FILLS = 3
# Tables with a row per source are broadcast up to so many sources, about 10 MB; beyond, they are shuffled.
MOST_BROADCAST = 100_000
FEW_SOURCES = 500


def mix_sources(documents: DataFrame, *, text: str = "text", row_id: str = "doc_id", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most_copies: int = MOST_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``share`` times all words. No source may exceed ``most_copies`` times its own
    words; the excess goes to the others by weight. A null text has no words.
    Rows with equal identifier, source and size stand or fall together. Returns
    ``doc_id, size, source_size, target, taken, copies``; ``taken`` counts words
    with repeats. The tables per source hold one row for each source.
    """
    sizes = checkpointed(documents.select(
        documents[row_id].alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), documents[source]), F.lit("")).alias("origin"),
        F.coalesce(F.regexp_count(documents[text], F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("place", F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 64 - BUCKET_BITS * LEVELS)))
    totals = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    budget = _targets(totals, weights, share, most_copies)
    budget = checkpointed(budget
                          .withColumn("whole", F.when(F.col("source_size") > 0, F.least(
                              F.floor(F.col("target") / F.col("source_size")), F.lit(most_copies))).otherwise(0))
                          .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")))
    sources = budget.count()
    beside = F.broadcast if sources <= MOST_BROADCAST else (lambda per_source: per_source)
    # Histograms of few sources fit into one task, which saves shuffling them again and again. They are summed before.
    gathered = (lambda rows: rows.repartition(1)) if sources <= FEW_SOURCES else (lambda rows: rows)
    rounds = []
    budget = budget.coalesce(1) if sources <= FEW_SOURCES else budget
    left = budget.select("origin", F.col("missing").alias("fits"), F.lit(0).cast("long").alias("start"))
    for _ in range(FILLS):
        found = checkpointed(_threshold(sizes, left, beside, gathered))
        rounds.append(found)
        left = found.select("origin", F.col("rest").alias("fits"), F.col("stop").alias("start"))
    bounds = reduce(lambda a, b: a.join(b, "origin"),
                    [r.select("origin", F.struct("fits", "start", "stop").alias(f"round{k}")) for k, r in enumerate(rounds)])
    extra = reduce(lambda a, b: a | b, [
        (F.col("size") <= F.col(f"round{k}.fits")) & (F.col("place") >= F.col(f"round{k}.start"))
        & (F.col("place") < F.col(f"round{k}.stop")) for k in range(FILLS)])
    return (sizes.join(beside(budget.join(bounds, "origin")), "origin")
            .withColumn("copies", F.least(F.col("whole") + extra.cast("int"), F.lit(most_copies)).cast("int"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "copies"))


def apply_mix(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus in the documents' own columns, a row for each copy taken."""
    row_id = options.get("row_id", "doc_id")
    copies = (mix_sources(documents, **options).filter("copies > 0")
              .select(F.col("doc_id").alias("__id"), F.col("copies").alias("__copies")).distinct())
    return (documents.join(copies, documents[row_id].eqNullSafe(F.col("__id")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*[documents[c] for c in documents.columns]))


def _targets(totals: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> DataFrame:
    """``target`` words of each source: a common level times its weight, up to its cap.

    In order of cap over weight, sources are full as long as the level that the
    others would then reach is above their own.
    """
    everything = Window.partitionBy()
    turn = F.element_at(F.array(*map(F.lit, weights)),
                        ((F.row_number().over(everything.orderBy(F.col("origin") == "", "origin")) - 1)
                         % len(weights) + 1).cast("int"))
    before = everything.orderBy(F.col("cap") / F.col("weight"), "origin").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (totals.withColumn("weight", turn)
            .withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level")))
                        .over(everything))
            .select("origin", "source_size",
                    F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def _threshold(sizes: DataFrame, left: DataFrame, beside, gathered) -> DataFrame:
    """Per source, the place at which its documents from ``start`` on, each of at most ``fits`` words, fill ``fits``.

    Adds ``stop``, and ``rest``: the words still missing there.
    """
    bounds = left.withColumn("rest", F.col("fits")).withColumn("stop", F.lit(0).cast("long"))
    for level in range(LEVELS):
        shift = BUCKET_BITS * (LEVELS - 1 - level)
        inside = (F.col("size") <= F.col("fits")) & (F.col("place") >= F.col("start"))
        if level:
            inside &= F.shiftright("place", shift + BUCKET_BITS) == F.shiftright("stop", shift + BUCKET_BITS)
        bucket = F.shiftright("place", shift)
        histogram = gathered(sizes.join(beside(bounds), "origin").filter(inside)
                             .groupBy("origin", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
        running = Window.partitionBy("origin").orderBy("bucket")
        reached = (histogram.withColumn("upto", F.sum("words").over(running))
                   .join(bounds.select("origin", F.col("rest").alias("budget")), "origin")
                   .groupBy("origin").agg(
                       F.min(F.when(F.col("upto") > F.col("budget"), F.col("bucket"))).alias("edge"),
                       F.coalesce(F.max(F.when(F.col("upto") <= F.col("budget"), F.col("upto"))), F.lit(0)).alias("spent")))
        bounds = (bounds.join(reached, "origin", "left")
                  .withColumn("rest", F.col("rest") - F.coalesce("spent", F.lit(0)))
                  # A source whose documents all fit has no edge; it stays open up to the last place.
                  .withColumn("stop", F.when(F.col("edge").isNotNull(), F.shiftleft("edge", shift)).otherwise(
                      F.lit(1 << BUCKET_BITS * LEVELS) if level == 0 else F.col("stop")))
                  .drop("edge", "spent"))
    return bounds
