"""HTML extraction: the parsing helper and the Spark jobs built on it."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from cairn.functions.html import first_texts, parse_selector
from cairn.plans import prices

SELECTORS = [parse_selector(s) for s in ["#productTitle", "span.a-price span", "title", "article h1", "div.ad",
                                         "nav a", "footer"]]


def test_comments_scripts_and_entities():
    # A made-up product page with decoy copies in a comment and a script.
    page = """<html><head><title>Lamp &amp; Co : Home</title>
    <script>var x = '<span id="productTitle">Decoy</span><span class="a-price"><span>$0.01</span></span>';</script>
    </head><body><!-- <span id="productTitle">Old</span> -->
    <h1><span id="productTitle">
        Desk Lamp &quot;Pro&quot; &amp; Stand
    </span></h1>
    <span class="a-price big"><span class="a-offscreen">$1,299.00</span><span>$1,299.00</span></span>
    <span class="a-price"><span>$1,499.00</span></span></body></html>"""
    title, price, page_title, *_ = first_texts(page, SELECTORS)
    assert title == 'Desk Lamp "Pro" & Stand'
    assert price == "$1,299.00"
    assert page_title == "Lamp & Co : Home"


def test_unclosed_tags_close_as_a_browser_would():
    page = ("<nav><ul><li><a href=/x>First<li><a href=/y>Second</ul></nav>"
            "<div class='ad wide'>Buy <b>now<p>later</div>"
            "<article><p><b>Intro<h1>Head &middot; line</h1><p>Body</article><footer>&copy; site<br>more</footer>")
    _, _, _, headline, ad, nav, footer = first_texts(page, SELECTORS)
    assert nav == "First"
    assert ad == "Buy nowlater"
    assert headline == "Head · line"
    assert footer == "© sitemore"


def test_missing_elements_and_null_page():
    assert first_texts("<div class='adx'>no</div><p>text", SELECTORS) == [None] * 7
    assert first_texts(None, SELECTORS) == [None] * 7


def test_title_text_is_not_markup():
    assert first_texts("<title>a <b>b</b> &lt;c&gt;</title>", SELECTORS)[2] == "a <b>b</b> <c>"


def snapshots(spark, rows):
    return spark.createDataFrame(rows, "snapshot_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string")


def page(title, price):
    # Made-up product page in the shape stored by the fetcher.
    return (f'<span id="productTitle"> {title} </span>'
            f'<span class="a-price big"><span>{price}</span><span>0</span></span>')


def test_price_extract_counts_redelivered_snapshots_once(spark):
    t = datetime.datetime(2022, 5, 1, 23, 59, 59)
    rows = [(1, "u1", t, 200, page("Item &amp; 1", "$1,299.00")),
            (1, "u1", t, 200, page("Item &amp; 1", "$1,299.00")),
            (2, "u2", t, 503, None),
            (3, "u3", t, 200, page("Item 3", "€12,50")),
            (4, "u4", t, 200, "<html><body>no product here</body></html>")]
    got = sorted(tuple(r) for r in prices.price_extract(snapshots(spark, rows)).collect())
    assert got == [(1, "u1", "Item & 1", "1,299.00", Decimal("1299.00"), t.date()),
                   (2, "u2", None, None, None, t.date()),
                   (3, "u3", "Item 3", "12,50", None, t.date()),
                   (4, "u4", None, None, None, t.date())]


def test_page_first_matches_on_stored_pages(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    rows = prices.page_first_matches(pages).collect()
    assert len(rows) == pages.count()
    assert sum(r.title_text is not None for r in rows) > 0
    assert all(r.title_text is None or r.title_text == r.title_text.strip() for r in rows)


def test_price_changes_follow_each_product_in_fetch_order(spark):
    t = datetime.datetime(2022, 5, 1, 8, 0)
    rows = [(10, "https://shop.test/p/1", t, 200, page("A", "$10.00")),
            (11, "https://shop.test/p/1?ref=x", t + datetime.timedelta(days=1), 200, page("A", "$12.50")),
            (12, "https://shop.test/p/1", t + datetime.timedelta(days=2), 503, None),
            (12, "https://shop.test/p/1", t + datetime.timedelta(days=2), 503, None),
            (13, "https://shop.test/p/1", t + datetime.timedelta(days=3), 200, page("A", "$9.00")),
            (20, "https://shop.test/p/2", t, 200, page("B", "$1,000.00"))]
    got = sorted((r.product_url, r.snapshot_id, r.price_amount, r.previous_price_amount, r.price_change)
                 for r in prices.price_changes(snapshots(spark, rows)).collect())
    assert got == [("https://shop.test/p/1", 10, Decimal("10.00"), None, None),
                   ("https://shop.test/p/1", 11, Decimal("12.50"), Decimal("10.00"), Decimal("2.50")),
                   ("https://shop.test/p/1", 13, Decimal("9.00"), Decimal("12.50"), Decimal("-3.50")),
                   ("https://shop.test/p/2", 20, Decimal("1000.00"), None, None)]


def test_raw_text_elements_keep_markup_as_text():
    page = "<footer><noscript><b>on</b></noscript> &amp; <style>p{}</style>off</footer>"
    assert first_texts(page, SELECTORS)[6] == "<b>on</b> & off"


def test_price_changes_carry_across_months(spark):
    rows = []
    amounts = [5, 7, 6, 9, 9, 4, 8]
    for k, a in enumerate(amounts):
        when = datetime.datetime(2022, 1, 30) + datetime.timedelta(days=15 * k)
        rows.append((100 + k, "https://shop.test/p/9", when, 200, page("C", f"${a}.00")))
    got = sorted((r.snapshot_id, r.previous_price_amount) for r in prices.price_changes(snapshots(spark, rows)).collect())
    expected = [(100 + k, None if k == 0 else Decimal(f"{amounts[k - 1]}.00")) for k in range(len(amounts))]
    assert got == expected


@pytest.mark.parametrize("page, selector, text", [
    # Made-up pages with broken markup.
    ('<span class="a-price"><div>q</span><span>$5</span></div></span>', "span.a-price span", "$5"),
    ("<table><tr><td><div class=ad>x<td>y</table>", "div.ad", "x"),
    ("<table><tr><td>a<tr><td class=ad>x<table><tr><td>in</table>y<tbody><tr><td>z</table>", "td.ad", "xiny"),
    ("<title>unclosed", "title", "unclosed"),
    ("<title>a &amp;amp; b</title>", "title", "a &amp; b"),
    ("<footer>a<!-- x --!>b</footer>", "footer", "ab"),
    ("<footer>a<!-->b</footer>", "footer", "ab"),
    ("<footer>a<!-- never closed </footer> b", "footer", "a"),
    ("<nav><a>one<div>two</a>three</div></nav>", "nav a", "one"),
    ("<nav><a>one<div>two</div>three</a>four</nav>", "nav a", "onetwothree"),
    ("<template><footer>a</footer></template><footer>b<template>c</template>d</footer>", "footer", "bd"),
    ("<footer>a</body></html>b", "footer", "ab"),
])
def test_broken_markup_reads_as_in_a_browser(page, selector, text):
    assert first_texts(page, [parse_selector(selector)]) == [text]


def test_history_keeps_odd_texts_apart(spark, scratch_dir):
    day = datetime.date(2023, 1, 10)
    rows = [("", "1", day), (None, "2", day), ("\u0000", "3", day)]
    prices.append_history(spark.createDataFrame(rows, "title string, price string, date date"), f"{scratch_dir}/h")
    assert sorted((r.price, r.title) for r in prices.read_history(spark, f"{scratch_dir}/h").collect()) == [
        ("1", ""), ("2", None), ("3", "\u0000")]
