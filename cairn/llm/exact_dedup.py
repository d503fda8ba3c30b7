"""Exact deduplication by sorting whole texts.

Texts are range-partitioned by sampled splitters and sorted on disk, so that
equal texts become neighbours and are compared in full. A text with very many
copies is cut into blocks of copies, which sort partitions can share; only such
blocks, one row each, are compared once more across partitions. Hashes decide
where a text goes, never whether two are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Copies of one text that are sorted together.
BLOCK = 1 << 16
# Splitters are sampled from so many leading characters; the sort behind them compares whole texts.
SPLITTER_CHARS = 64


def group_copies(documents: DataFrame, *, text: str = "text", row_id: str = "doc_id", keep: str = "smallest",
                 normalise=None) -> DataFrame:
    """One row per document with the row that stays of its group of equal texts.

    ``normalise`` maps the text column to what is compared; by default texts are
    compared unchanged. ``keep`` names the identifier that stays: ``smallest`` or
    ``largest``. A null text counts as empty. Rows that repeat an identifier are
    all returned and counted; rows without an identifier stay only if their whole
    group has none. Returns ``doc_id, keep_id, group_size, kept, text_sha256``;
    an empty table gives no rows, and other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    pick = F.max if keep == "largest" else F.min
    compared = F.coalesce(documents[text], F.lit(""))
    if normalise is not None:
        compared = F.coalesce(normalise(compared), F.lit(""))
    rows = documents.select(documents[row_id].cast("long").alias("doc_id"), compared.alias("body")).withColumn(
        "place", F.xxhash64("body"))
    many = rows.groupBy("place").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("blocks > 1")
    # There are fewer such texts, and hardly more of their blocks, than a BLOCK-th of the rows.
    dealt = (rows.join(F.broadcast(many), "place", "left")
             .withColumn("block", F.coalesce(F.pmod(F.xxhash64("doc_id"), "blocks"), F.lit(0))))
    block = ["place", "block", "body"]
    parts = (dealt.filter("blocks > 1").groupBy(*block).agg(pick("doc_id").alias("block_id"), F.count("*").alias("n"))
             .groupBy("body").agg(pick("block_id").alias("keep_id"), F.sum("n").alias("group_size"),
                                  F.collect_list(F.struct("place", "block", "block_id")).alias("parts"))
             .select("keep_id", "group_size", F.inline("parts")))

    neighbours = Window.partitionBy("head", *block)
    found = (dealt.withColumn("head", F.substring("body", 1, SPLITTER_CHARS))
             .repartitionByRange("head", "place", "block")
             .select("doc_id", "place", "block", pick("doc_id").over(neighbours).alias("block_id"),
                     F.count("*").over(neighbours).alias("n"), F.sha2("body", 256).alias("text_sha256")))
    same = [found[name].eqNullSafe(parts[name]) for name in ("place", "block", "block_id")]
    # Without a partner, the block is the whole group.
    keep_id = F.when(parts["group_size"].isNull(), found["block_id"]).otherwise(parts["keep_id"])
    return found.join(F.broadcast(parts), same, "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", "n").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame, *, text: str = "text", row_id: str = "doc_id", keep: str = "smallest",
                normalise=None) -> DataFrame:
    """The documents without their exact copies, in their own columns.

    Rows that share the surviving identifier and text are all kept; see
    :func:`group_copies` for nulls.
    """
    groups = group_copies(documents, text=text, row_id=row_id, keep=keep, normalise=normalise)
    dropped = groups.filter(~F.col("kept")).select(F.col("doc_id").alias("dropped_id")).distinct()
    return documents.join(dropped, documents[row_id].cast("long").eqNullSafe(dropped["dropped_id"]), "left_anti")
