"""Quality rules: a verdict on each document from statistics of its whole text.

Two plain rules come first: too few words, or too many repeated ones. The rest is
decided by boosted trees that learn from labelled documents what those statistics
look like in good text. More symbols, repeated lines or repeated words can only
lower a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm import boosting
from cairn.llm.arrow_text import SPACE, shingles, slices, utf8, words
from cairn.llm.staging import checkpointed

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Features of the trees, each with the direction in which it may move the score.
FEATURES = {"symbol_share": -1, "repeated_share": -1, "duplicate_line_share": -1, "capital_share": 0, "digit_share": 0,
            "mark_share": 0, "word_length": 0, "line_words": 0, "lone_mark_share": 0}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Documents that the trees learn from, at most about so many.
TRAINING_ROWS = 20_000
# Share of the labelled good documents that the trees may reject.
GOOD_REJECTED = 0.002

_SYMBOLS, _MARKS = np.zeros(256, bool), np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_MARKS[list(b"!?.,;:")] = True
_WHITE = " \t\n\x0b\x0c\r"


def _repeated_lines(text: str) -> int:
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        if line in seen:
            repeated += bool(line.strip(_WHITE))
        else:
            seen.add(line)
    return repeated


def _statistics(part: pa.RecordBatch) -> pa.RecordBatch:
    data, at = utf8(part.column("text"))
    rows = part.num_rows

    def per_row(flags: np.ndarray) -> np.ndarray:
        upto = np.append(0, np.cumsum(flags, dtype=np.int64))
        return upto[at[1:]] - upto[at[:-1]]

    hashes, row, starts = words(data, at)
    n_words = np.bincount(row, minlength=rows)
    windows = shingles(hashes, WINDOW)
    whole = np.flatnonzero(row[:len(windows)] == row[WINDOW - 1:]) if len(windows) else np.zeros(0, np.int64)
    # A window counts with its row, so that only repeats within one text are found.
    keys = windows[whole] + row[whole].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    ordered = np.sort(keys)
    twice = whole[np.isin(keys, ordered[1:][ordered[1:] == ordered[:-1]])]
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + WINDOW, -1)
    n_repeated = np.bincount(row[covered.cumsum()[:-1] > 0], minlength=rows)
    characters = (data & 0xC0) != 0x80
    inside = characters & ~SPACE[data]
    word_chars, n_symbols = per_row(inside), per_row(_SYMBOLS[data])
    n_dup = np.array([_repeated_lines(t) if t and "\n" in t else 0 for t in part.column("text").to_pylist()], np.int64)
    n_lines = per_row(data == 10) + 1
    lone = np.diff(np.append(starts, len(data))) <= 2
    some_words, some_chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    features = (n_symbols / some_chars, n_repeated / some_words, n_dup / n_lines,
                per_row((data >= 65) & (data <= 90)) / some_chars, per_row((data >= 48) & (data <= 57)) / some_chars,
                per_row(_MARKS[data]) / some_chars, word_chars / some_words, n_words / n_lines,
                np.bincount(row[lone & ~_letter(data, starts)], minlength=rows) / some_words)
    return pa.record_batch([part.column("doc_id"), n_words, word_chars, n_symbols, n_dup, n_repeated, *features],
                           ["doc_id", *COUNTS, *FEATURES])


def _letter(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    first = data[starts]
    return ((first | 32) >= 97) & ((first | 32) <= 122) | (first >= 128)


def text_statistics(documents: DataFrame, *, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Counts and features of every whole text; null counts as empty.

    ``n_repeat_words`` counts the words that lie in a stretch of eight words found
    twice or more in the same text; ``n_dup_lines`` the lines equal to an earlier one.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_statistics, slices(batches, "text"))

    rows = documents.select(documents[row_id].cast("long").alias("doc_id"), documents[text].alias("text"))
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{f} double" for f in FEATURES)])
    return rows.mapInArrow(scan, schema)


def judge_quality(documents: DataFrame, labels: DataFrame, *, text: str = "text", row_id: str = "doc_id",
                  label: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``score`` and ``kept`` for every document.

    The trees learn from labelled rows chosen by a hash of the identifier, about
    ``training_rows`` of them at most, and reject a document whose score is lower
    than that of nearly all good ones. Without labels of both kinds, only the
    plain rules decide and the score is null.
    """
    statistics = checkpointed(text_statistics(documents, text=text, row_id=row_id))
    known = labels.select(labels[row_id].cast("long").alias("doc_id"), labels[label].cast("int").alias("good"))
    known = known.filter("good in (0, 1) and doc_id is not null")
    share = min(1.0, training_rows / max(1, known.count()))
    sample = (known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
              .join(statistics.select("doc_id", *FEATURES), "doc_id").orderBy("doc_id").toPandas())
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    judged = statistics.withColumn("base_failed", base_failed)
    counts = ["doc_id", *COUNTS, "base_failed"]
    if sample["good"].nunique() < 2:
        return judged.select(*counts, F.lit(None).cast("double").alias("score"), (~F.col("base_failed")).alias("kept"))
    features, good = sample[list(FEATURES)].to_numpy(float), sample["good"].to_numpy(float)
    forest = boosting.fit(features, good, np.array(list(FEATURES.values())))
    least = min(0.5, float(np.quantile(forest.score(features[good == 1]), GOOD_REJECTED)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.stack([batch.column(f).to_numpy() for f in FEATURES], axis=1)
            yield pa.record_batch([*(batch.column(c) for c in counts), forest.score(columns)], [*counts, "score"])

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean", "score double"])
    return judged.mapInArrow(score, schema).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least))
