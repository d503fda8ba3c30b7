"""Removing boilerplate lines by how many pages of their own site have them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_site_lines(documents: DataFrame, *, text: str = "text", row_id: str = "doc_id", site: str = "source",
                    max_share: float = 0.05, prior_pages: float = 40.0) -> DataFrame:
    """Each document without the lines that more than ``max_share`` of its site's pages contain.

    Lines end at ``\\n`` and are compared without outer white space; blank lines
    stay. The share is smoothed with ``prior_pages`` pages that lack the line, so
    that a small site loses what is on all of its pages, but not what one or two
    of them have. A null text has no lines and stays null; rows with a null site
    form a site of their own. Returns ``doc_id, text, n_lines, n_dropped``.

    A site's list of boilerplate holds at most as many lines as its average page
    has, divided by ``max_share``, however large the site is.
    """
    rows = documents.select(documents[row_id].alias("doc_id"), documents[text].alias("text"),
                            F.coalesce(F.concat(F.lit("="), documents[site]), F.lit("")).alias("site"))
    lines = F.split("text", "\n")
    shared = (rows.select("site", F.explode(F.array_distinct(F.transform(lines, _fingerprint))).alias("line"))
              .filter("line is not null").groupBy("site", "line").agg(F.count("*").alias("pages"))
              .filter(F.col("pages") > max_share * prior_pages))
    totals = rows.groupBy("site").agg(F.count("*").alias("site_pages"))
    boilerplate = (shared.join(totals, "site").filter(F.col("pages") > max_share * (F.col("site_pages") + prior_pages))
                   .groupBy("site").agg(F.collect_set("line").alias("boilerplate")))
    kept = F.filter(lines, lambda line: ~F.coalesce(
        F.array_contains("boilerplate", _fingerprint(line)), F.lit(False)))
    return (rows.join(boilerplate, "site", "left").withColumn("kept", kept)
            .select("doc_id", F.array_join("kept", "\n").alias("text"),
                    F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped")))


def _fingerprint(line):
    """64 bits for a line within its site; null for a blank one."""
    trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(trimmed != "", F.xxhash64(trimmed))
