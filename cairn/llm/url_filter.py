"""Judging web addresses by host rules and by a tree of path templates.

Rules decide the addresses that they fit. Those decisions then label the tree:
each host's paths are generalised into templates, with a wildcard for every
segment that varies, and a template of which most labelled pages are blocked
blocks its pages that no rule fits. All of that goes by shares, never by numbers
of pages, so that a site keeps its verdicts while it grows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for ``host`` with its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def judge_urls(pages: DataFrame, *, url: str = "url", row_id: str = "page_id", rules: tuple[Rule, ...] = RULES,
               literal_share: float = 0.02, prior_share: float = 0.1, alike: float = 0.1,
               reject_purity: float = 0.8) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, template, purity``.

    A path segment stays literal in its host's templates if it has no digit and
    at least ``literal_share`` of the host's pages have it in that position.
    Pages that a rule fits are labelled. ``purity`` is the blocked share of a
    template's labelled pages, smoothed with the share of blocked ones in all pages
    of the host, which weighs as much as ``prior_share`` of the template's pages and
    is itself smoothed with the share in all pages. So a template without labels
    follows its host, and rules that block a part of a host don't block the rest. A
    template whose blocked share is within ``alike`` of that of all templates of the
    same shape on that host is judged together with them. Pages without a rule are
    blocked from ``reject_purity`` on. A null address, or one without ``://``, has an
    empty host and path and fits no rule. Of equally long rules, the one with the
    longer host counts. Repeated rows are judged alike and all count.
    """
    address = F.coalesce(pages[url], F.lit(""))
    ruled = (pages.select(
        pages[row_id].alias("page_id"),
        F.translate(F.regexp_extract(address, ADDRESS, 1), CAPITALS, SMALL).alias("host"),
        F.regexp_extract(address, ADDRESS, 2).alias("path"))
        .withColumn("fitting", _fitting(rules))
        .select("page_id", "host", "path", F.col("fitting.rule").alias("rule"), F.col("fitting.verdict").alias("ruled")))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shape = F.concat_ws("/", F.transform(segments, lambda s: F.lit("*")))
    templated = _templates(ruled, segments, literal_share).withColumn("shape", shape)
    purity = _purity(templated, prior_share, alike)
    return (templated.join(purity, ["host", "template", "shape"], "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("purity") >= reject_purity, "block")
                               .otherwise("allow")).alias("verdict"),
                    "template", "purity"))


def _fitting(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits host and path, as ``(rule, verdict)``; null without one."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    return F.coalesce(F.lit(None), *[
        F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered])


def _templates(ruled: DataFrame, segments: Column, literal_share: float) -> DataFrame:
    """Adds ``template``: the path with a wildcard for each segment that varies on its host.

    Frequent segments are found for each host and position. A position has at
    most ``1 / literal_share`` of them, so a host's list stays short.
    """
    placed = ruled.select("host", F.posexplode(segments).alias("place", "segment"))
    worded = placed.filter(~F.col("segment").rlike("[0-9]")).groupBy("host", "place", "segment").agg(
        F.count("*").alias("n"))
    pages = ruled.groupBy("host").agg(F.count("*").alias("pages"))
    literal = (worded.join(pages, "host").filter(F.col("n") >= literal_share * F.col("pages"))
               .groupBy("host").agg(F.collect_set(F.concat_ws("/", "place", "segment")).alias("literals")))
    return (ruled.join(literal, "host", "left")
            .withColumn("template", F.concat_ws("/", F.transform(segments, lambda s, i: F.when(
                F.array_contains(F.coalesce("literals", F.array().cast("array<string>")),
                                 F.concat_ws("/", i.cast("string"), s)), s).otherwise("*"))))
            .drop("literals"))


def _purity(templated: DataFrame, prior_share: float, alike: float) -> DataFrame:
    """``purity`` of every template of every host."""
    labelled = F.col("ruled").isNotNull().cast("long")
    blocked = F.coalesce(F.col("ruled") == "block", F.lit(False)).cast("long")
    leaves = templated.groupBy("host", "shape", "template").agg(
        F.count("*").alias("pages"), F.sum(labelled).alias("n"), F.sum(blocked).alias("bad"))
    branches = leaves.groupBy("host", "shape").agg(*[F.sum(c).alias(f"branch_{c}") for c in ("pages", "n", "bad")])
    hosts = branches.groupBy("host").agg(F.sum("branch_pages").alias("host_pages"), F.sum("branch_bad").alias("host_bad"))
    overall = hosts.agg((F.sum("host_bad") / F.sum("host_pages")).alias("overall"))
    merged = F.abs(F.col("bad") / F.col("n") - F.col("branch_bad") / F.col("branch_n")) <= alike
    pages, n, bad = (F.when(F.col("merged"), F.col(f"branch_{c}")).otherwise(F.col(c)) for c in ("pages", "n", "bad"))
    host_share = (F.col("host_bad") / F.col("host_pages") + prior_share * F.col("overall")) / (1 + prior_share)
    return (leaves.join(branches, ["host", "shape"]).join(hosts, "host").join(F.broadcast(overall))
            .withColumn("merged", (F.col("n") > 0) & F.when(F.col("n") > 0, merged))
            .select("host", "template", "shape",
                    ((bad + prior_share * pages * host_share) / (n + prior_share * pages)).alias("purity")))
