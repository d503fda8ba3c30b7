"""Generic operators on small made-up frames."""

from __future__ import annotations

from cairn.operators.extraction import html_text_by_id
from cairn.operators.relations import outer_activity


def test_outer_activity_keeps_unknown_keys(spark):
    people = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    acts = spark.createDataFrame([(1,), (1,), (5,)], "who bigint")
    got = sorted(((r.id, r.name, r.n) for r in outer_activity(people, "id", acts, "who").collect()),
                 key=lambda t: (t[0] is None, t[0] or 0))
    assert got == [(1, "a", 2), (2, "b", 0), (None, None, 1)]


def test_text_by_id(spark):
    # Made-up pages.
    pages = spark.createDataFrame([(1, "<p id='x'> one <b>two</b></p>"), (2, None), (3, "<p id='y'>no</p>")],
                                  "page_id bigint, html string")
    got = sorted(tuple(r) for r in html_text_by_id(pages, "html", "x", "text").collect())
    assert got == [(1, "one two"), (2, None), (3, None)]
