"""The HTML extraction jobs against a brute-force, pattern-based reading of the stored pages.

The stored pages follow a fixed template, so plain patterns can find the same
elements once comments and scripts are cut out. This checks the parser-based
jobs on every stored page, independently of the parser.
"""

from __future__ import annotations

import html
import re

import pytest

from cairn.plans import prices

HIDDEN = re.compile(r"<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>", re.S | re.I)
TAGS = re.compile(r"<[^>]+>")


def text_of(fragment: str | None) -> str | None:
    if fragment is None:
        return None
    return html.unescape(TAGS.sub("", fragment)).strip()


def first(pattern: str, page: str) -> str | None:
    m = re.search(pattern, page, re.S | re.I)
    return m.group(1) if m else None


def snapshot_fields(page: str | None) -> tuple[str | None, str | None]:
    if page is None:
        return None, None
    visible = HIDDEN.sub("", page)
    title = text_of(first(r'<span[^>]*\bid="productTitle"[^>]*>(.*?)</span>', visible))
    price = text_of(first(r'<span[^>]*\bclass="(?:[^"]*\s)?a-price(?:\s[^"]*)?"[^>]*>\s*<span[^>]*>(.*?)</span>', visible))
    return title, (None if price is None else price[1:])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_extract_matches_patterns(spark, data_root, folder):
    snapshots = spark.read.parquet(f"{data_root}/{folder}/page_snapshots.parquet")
    expected = {}
    for r in snapshots.select("snapshot_id", "html").collect():
        expected[r.snapshot_id] = snapshot_fields(r.html)
    got = {r.snapshot_id: (r.title, r.price) for r in prices.price_extract(snapshots).collect()}
    assert got == expected


def page_fields(page: str | None):
    if page is None:
        return (None,) * 5
    visible = HIDDEN.sub("", page)
    return (text_of(first(r"<title[^>]*>(.*?)</title>", page)),
            text_of(first(r"<article\b.*?<h1[^>]*>(.*?)</h1>", visible)),
            text_of(first(r'<div[^>]*\bclass="(?:[^"]*\s)?ad(?:\s[^"]*)?"[^>]*>(.*?)</div>', visible)),
            text_of(first(r"<nav\b.*?<a\b[^>]*>(.*?)</a>", visible)),
            text_of(first(r"<footer[^>]*>(.*?)</footer>", visible)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_first_matches_match_patterns(spark, data_root, folder):
    pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet")
    expected = {r.page_id: page_fields(r.html) for r in pages.select("page_id", "html").collect()}
    got = {r.page_id: (r.title_text, r.headline, r.ad_text, r.nav_link, r.footer_text)
           for r in prices.page_first_matches(pages).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_changes_match_a_sorted_walk(spark, data_root, folder):
    snapshots = spark.read.parquet(f"{data_root}/{folder}/page_snapshots.parquet")
    seen = {}
    for r in snapshots.select("snapshot_id", "url", "fetched_at", "html").collect():
        price = snapshot_fields(r.html)[1]
        amount = prices_amount(price)
        if amount is not None:
            seen[r.snapshot_id] = (r.url.split("?")[0], r.fetched_at, amount)
    expected, last = {}, {}
    for sid, (product, when, amount) in sorted(seen.items(), key=lambda kv: (kv[1][0], kv[1][1], kv[0])):
        expected[sid] = last.get(product)
        last[product] = amount
    got = {r.snapshot_id: r.previous_price_amount for r in prices.price_changes(snapshots).collect()}
    assert got == expected


def prices_amount(price):
    from decimal import Decimal
    if price is None or not re.fullmatch(r"([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?", price):
        return None
    return Decimal(price.replace(",", "")).quantize(Decimal("0.01"))
