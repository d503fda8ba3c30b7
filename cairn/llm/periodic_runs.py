"""Runs of words that repeat with a period, found exactly in every text.

The words of a slice of texts are compressed into a grammar by turns: blocks of
equal symbols become one symbol, then neighbouring pairs do. Equal stretches of
words are compressed alike except at their ends, so the longest common
extension of two places is found by climbing the grammar while the symbols agree
and going down again where they differ. A run with period ``q`` holds two places
of a grid with steps of ``q``, so the extensions of equal neighbours on all such
grids give every run; the grids of all periods have about ``n log n`` places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrow_text import slices

# Neighbours on the grids that are extended at a time; the only effect is on memory.
TOGETHER = 1 << 20
LEAST = 12
WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Level(NamedTuple):
    """Symbols, and the groups that the next level replaces by one symbol each."""

    symbols: np.ndarray
    starts: np.ndarray  # first symbol of each group, and the number of symbols as a last entry
    group: np.ndarray  # group of each symbol
    blocks: bool  # whether groups are blocks of equal symbols, not pairs


def grammar(symbols: np.ndarray) -> list[Level]:
    """The levels of the grammar, from the symbols themselves to a single one."""
    levels, fresh, turn = [], int(symbols.max(initial=0)) + 1, 0
    while len(symbols) > 1:
        turn += 1
        blocks = turn % 2 == 1
        joined = np.zeros(len(symbols), bool)  # whether a symbol belongs to the group of the one before
        if blocks:
            joined[1:] = symbols[1:] == symbols[:-1]
        else:
            # Each symbol is on one of two sides, which change from level to level; left ones pair with right ones.
            right = (symbols * 0x9E3779B1 + turn * 0x85EBCA6B) * 0xC2B2AE35 >> 29 & 1
            joined[1:] = right[1:] > right[:-1]
        if not joined.any():
            continue
        starts = np.append(np.flatnonzero(~joined), len(symbols))
        sizes = np.diff(starts)
        levels.append(Level(symbols, starts, np.repeat(np.arange(len(sizes)), sizes), blocks))
        many = np.flatnonzero(sizes > 1)
        second = sizes[many] if blocks else symbols[starts[many] + 1]
        names, distinct = pd.factorize(symbols[starts[many]] * (int(second.max()) + 1) + second)
        symbols = symbols[starts[:-1]]
        symbols[many] = fresh + names
        fresh += len(distinct)
    return levels


def mirrored(levels: list[Level]) -> list[Level]:
    """The grammar of the reversed text."""
    return [Level(level.symbols[::-1], len(level.symbols) - level.starts[::-1],
                  len(level.starts) - 2 - level.group[::-1], level.blocks) for level in levels]


def common_extensions(levels: list[Level], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many symbols from each place in ``one`` and in ``other`` on are equal; the places differ.

    The text must end with a symbol that occurs once.
    """
    a, b = one.copy(), other.copy()
    reached = np.zeros(len(a), np.int64)
    going = np.arange(len(a))
    for height, level in enumerate(levels):
        going = going[level.symbols[a[going]] == level.symbols[b[going]]]
        if not len(going):
            break
        x, y = a[going], b[going]
        x_end, y_end = level.starts[level.group[x] + 1], level.starts[level.group[y] + 1]
        inside = (level.starts[level.group[x]] < x) | (level.starts[level.group[y]] < y)
        step = np.where(inside, np.minimum(x_end - x, y_end - y), 0)
        a[going], b[going] = x, y = x + step, y + step
        # After a cut block, one text goes on with its symbol and the other doesn't.
        level_up = ~inside | (x_end - x == y_end - y)
        going, x, y = going[level_up], x[level_up], y[level_up]
        a[going], b[going] = level.group[x], level.group[y]
        reached[going] = height + 1
    for height in range(int(reached.max(initial=0)), 0, -1):
        level = levels[height - 1]
        down = np.flatnonzero(reached >= height)
        x, y = level.starts[a[down]], level.starts[b[down]]
        step = np.minimum(level.starts[a[down] + 1] - x, level.starts[b[down] + 1] - y) if level.blocks else 1
        step = np.where(level.symbols[x] == level.symbols[y], step, 0)
        a[down], b[down] = x + step, y + step
    return a - one


def _neighbours(symbols: np.ndarray, longest: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places with the same symbol one period later, on a grid for each period; and their periods."""
    places, periods, held = [], [], 0
    for period in range(1, longest // 2 + 1):
        step = max(period, least - period)
        equal = np.flatnonzero(symbols[:-period:step] == symbols[period::step]) * step
        if len(equal):
            places.append(equal)
            periods.append(np.full(len(equal), period))
            held += len(equal)
        if held >= TOGETHER:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def runs_of(symbols: np.ndarray, longest: int, least: int = LEAST) -> np.ndarray:
    """``start, end, period`` of every run of at least ``least`` symbols and two periods, by start, then end.

    The first and the last of ``symbols`` occur once; no run is longer than ``longest``.
    """
    levels = grammar(symbols)
    backwards = mirrored(levels)
    found = [np.zeros((0, 3), np.int64)]
    for place, period in _neighbours(symbols, longest, least):
        after = common_extensions(levels, place, place + period)
        before = common_extensions(backwards, len(symbols) - place, len(symbols) - place - period)
        enough = before + after >= np.maximum(least - period, period)
        found.append(np.unique(np.column_stack([place - before, place + period + after, period])[enough], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run is found again with each multiple of its period that fits twice, with the same ends.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def _runs_in(texts: list[list[str]], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of all texts with the text of each, and for each word of all texts whether it repeats an earlier period."""
    sizes = np.array([len(words) for words in texts])
    encoded = pa.array(chain.from_iterable(texts), pa.string()).dictionary_encode()
    # Before, between and after the texts stand symbols that occur once.
    symbols = len(encoded.dictionary) + np.arange(sizes.sum() + len(texts) + 1)
    starts = np.append(0, np.cumsum(sizes + 1)) + 1
    own = np.ones(len(symbols), bool)
    own[starts - 1] = False
    symbols[own] = encoded.indices.to_numpy()
    runs = runs_of(symbols, int(sizes.max()), least)
    depth = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 1], -1)
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    found = np.column_stack([runs[:, 0] - starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]])
    order = np.lexsort((found[:, 2], found[:, 0], text))
    return found[order], text[order], np.cumsum(depth)[:-1][own] > 0


def find_runs(documents: DataFrame, *, text: str = "text", row_id: str = "doc_id", least: int = LEAST) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``documents``.

    A run is a stretch of at least ``least`` words, and of at least two periods,
    in which words one period apart are equal, with the smallest such period, and
    that can't be made longer. ``runs`` lists ``start`` (the first word, from 0),
    ``length`` and ``period`` by start, then period. ``collapsed`` has the words
    that no run repeats, joined by one space: of each run only its first period
    stays. Null and texts without words have no runs and an empty ``collapsed``.
    Rows that repeat an identifier are searched separately; other columns are
    left out. A text is searched as a whole, in about 300 bytes of memory a word.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = [WORD.findall(value or "") for value in part.column("text").to_pylist()]
            found, owner, repeated = _runs_in(texts, least)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                [np.ascontiguousarray(column) for column in found.T], fields=list(RUN)))
            kept = iter((~repeated).tolist())
            left = [" ".join(compress(words, kept)) if words else "" for words in texts]
            yield pa.record_batch([part.column("doc_id"), runs, pa.array(left, pa.string())], ["doc_id", "runs", "collapsed"])

    rows = documents.select(documents[row_id].alias("doc_id"), documents[text].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarise(found: DataFrame) -> DataFrame:
    """One row per row of ``find_runs``: the number of runs, the longest one, and hashes of all runs and of the rest.

    Of equally long runs, the one that starts first counts, then the one with the smaller period.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("best", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
