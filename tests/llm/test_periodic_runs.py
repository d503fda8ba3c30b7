"""Periodic runs against a search of every period at every place. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from cairn.llm import periodic_runs

SPACES = " \t\n\x0b\x0c\r"


def all_runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, 2 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(pick: random.Random) -> list[str]:
    words = pick.choices("ab" if pick.random() < 0.5 else ["x", "y", "é", "long", "词"], k=pick.randrange(60))
    for _ in range(pick.randrange(4)):
        start = pick.randrange(len(words) + 1)
        words[start:start] = words[start:start + pick.randrange(1, 9)] * pick.randrange(1, 9)
    return words


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    pick = random.Random(5)
    rows = [(k, "".join(word + pick.choice(SPACES) for word in repetitive(pick))) for k in range(300)]
    long = [str(pick.randrange(300)) for _ in range(4000)]
    return rows + [(300, None), (301, ""), (302, " \n "), (303, "one"), (304, "a " * 3000), (7, "b c " * 20), (None, "d " * 12),
                   (305, " ".join(long[:1500] + long[700:1500] * 3 + long[1500:])), (306, "d " * 11), (307, "\xa0 " * 12)]


def test_runs_match_brute_force(spark, texts):
    documents = spark.createDataFrame([(k, t, 1, "x") for k, t in texts], "doc_id long, text string, runs int, collapsed string")
    found = periodic_runs.find_runs(documents.repartition(3))
    expected, digests = [], []
    for key, text in texts:
        words = [w for w in (text or "").translate(dict.fromkeys(map(ord, SPACES), " ")).split(" ") if w]
        runs = all_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.append((key, runs, left))
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        digests.append((key, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                        hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest()))
    def by_key(row):
        return str(row)

    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=by_key) == sorted(expected, key=by_key)
    assert sorted(map(tuple, periodic_runs.summarise(found).collect()), key=by_key) == sorted(digests, key=by_key)


def test_extensions_match_comparison():
    pick = np.random.default_rng(3)
    for size in (2, 5, 40, 300):
        inner = pick.integers(0, 2, size)
        symbols = np.concatenate([[7], inner, inner, [8]])
        levels = periodic_runs.grammar(symbols)
        one, other = (grid.ravel() for grid in np.triu_indices(len(symbols), 1))
        found = periodic_runs.common_extensions(levels, one, other)
        for a, b, length in zip(one.tolist(), other.tolist(), found.tolist()):
            assert (symbols[a:a + length] == symbols[b:b + length]).all() and symbols[a + length] != symbols[b + length]


def test_empty_table(spark):
    found = periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string"))
    assert periodic_runs.summarise(found).count() == 0
