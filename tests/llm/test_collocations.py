"""Phrases against counts of every word sequence in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from cairn.llm import collocations
from cairn.llm.staging import staged

SCHEMA = "doc_id long, text string, lang string, n long, words string"


def expected(rows, least: int, most: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = (text or "").translate({k: k + 32 for k in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(words[k:k + size] for k in range(len(words) - size + 1))
    found = []
    for lang, of in counts.items():
        often = {words: a for words, a in of.items() if len(words) > 1 and a >= least}
        ranked = []
        for words, a in often.items():
            inside = [b for other, b in often.items() if len(other) > len(words)
                      and any(other[k:k + len(words)] == words for k in range(len(other)))]
            if not any(b >= a for b in inside):
                score, _, l, r = min((1000 * a * totals[lang] // (of[words[:k]] * of[words[k:]]), k, of[words[:k]], of[words[k:]])
                                     for k in range(1, len(words)))
                ranked.append((-score, -a, " ".join(words).encode(), l, r))
        found += [(lang, n, phrase.decode(), -a, l, r, totals[lang], -score)
                  for n, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found)


def test_phrases_match_counts_of_all_sequences(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MERGED", 3000)  # several blocks
    pick = random.Random(4)
    words = ["Of", "the", "york", "New", "é", "𝄞", "｡", "a\xa0b", "x", "y", "z"] + [f"w{k}" for k in range(40)]
    joints = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", "!"]

    def text() -> str:
        parts = [pick.choice(words) if pick.random() < 0.8 else "New York city council of the" for _ in range(pick.randrange(80))]
        return "".join(part + pick.choice(joints) for part in parts)

    rows = [(text(), pick.choice(["en", "en", "de", None, "und"])) for _ in range(400)]
    rows += [(None, "en"), ("", None), (" . ", "xx"), ("one", "xx"), ("a a a a a a a a", "yy")] + rows[:30]
    documents = spark.createDataFrame([(k % 50, *row, 1, "x") for k, row in enumerate(rows)], SCHEMA).repartition(3)
    for least, most in ((5, 2000), (12, 7)):
        found = collocations.frequent_phrases(documents, least=least, most=most)
        assert sorted(map(tuple, found.collect())) == expected(rows, least, most)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "STRETCH", 50)
    text = "red green blue, red green " * 40 + "blue " * 60 + "red"
    stretches = list(collocations._stretches(iter([pa.record_batch([[text], ["en"]], ["text", "lang"])])))
    assert len(stretches) > 10
    assert sum(sum(part["counts"][0].as_py()) for part in stretches) == 40 * 5 + 61


def test_permutation_is_invertible():
    pick = np.random.default_rng(1)
    lanes = [pick.integers(0, 2**64, 1000, np.uint64) for _ in range(3)]
    back = collocations.restored(collocations.permuted(lanes))
    assert all((a == b).all() for a, b in zip(lanes, back))


def test_filter_entries_come_back_and_compress():
    pick = np.random.default_rng(2)
    numbers = pick.integers(1, 5000, 40_000).astype(np.uint32)
    lanes = collocations.permuted(collocations.packed(numbers, (2,), None), 4)
    # Sixteen even blocks, although no number reaches the top bits.
    assert np.bincount((lanes[0] >> np.uint64(60)).astype(int), minlength=16).min() > 2200
    lanes, counts, _ = collocations.tallied(lanes, np.ones(len(lanes[0]), np.int64))
    entries = np.stack([*lanes, counts.view(np.uint64)], axis=1)
    blocks = [collocations.by_byte(part) for part in (entries[:7], entries[7:7], entries[7:])]
    assert (collocations.from_bytes(blocks, 4) == entries).all()
    assert len(pa.compress(blocks[2], "lz4", asbytes=True)) < 5 * len(entries)


def test_rows_staged_by_a_key_stay_in_place_in_joins(spark, capsys):
    rows = staged(spark.range(50).withColumnRenamed("id", "stretch"), "bucketed-test", "stretch")
    joined = rows.join(spark.range(40).selectExpr("id % 20 AS stretch").groupBy("stretch").count().hint("merge"), "stretch")
    capsys.readouterr()
    joined.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(map(tuple, joined.collect())) == [(k, 2) for k in range(20)]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("cairn_staged")]


def test_empty_table(spark):
    assert collocations.frequent_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
