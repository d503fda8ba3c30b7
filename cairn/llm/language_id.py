"""Telling languages apart with character models.

Each language has an interpolated Kneser-Ney model over runs of letters, kept as
sorted arrays of hashes. A text belongs to the language that needs the fewest
bits per character for it, and is rejected if even that language finds it
stranger than the texts it was calibrated on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrow_text import mixed, powers, slices

ORDER = 4
UNKNOWN = "und"
# Documents per language, about, that the models are fitted on; whole texts are used.
TRAINING_DOCUMENTS = 1_500
# One in so many training documents only calibrates the rejection.
CALIBRATION = 5
# Rejected: costlier than the calibration texts' mean by so many standard deviations, and by so much at least.
# Short texts vary more, so they may cost so much more in total.
REJECT_DEVIATIONS, REJECT_NATS, SHORT_TEXT_NATS = 8.0, 0.75, 50.0


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters as numbers, each stretch of other characters as one 0, and where each text starts.

    Every text starts with enough zeros to be the context of its first letter.
    """
    raw = [("\0" * ORDER + (t or "").lower()).encode("utf-32-le", "replace") for t in texts]
    codes = np.frombuffer(b"".join(raw), np.uint32)
    at = np.append(0, np.cumsum([len(r) // 4 for r in raw]))
    codes = np.where(_letters()[codes], codes, 0)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    for k in range(ORDER):
        keep[at[:-1] + k] = True
    upto = np.append(0, np.cumsum(keep))
    return codes[keep].astype(np.uint64), upto[at]


def _grams(codes: np.ndarray) -> list[np.ndarray]:
    """For each length from 0 to ORDER, a hash of the characters that end at each place."""
    out = [np.zeros(len(codes), np.uint64)]
    for k, power in enumerate(powers(ORDER)[:ORDER]):
        shifted = np.zeros(len(codes), np.uint64)
        shifted[k:] = codes[:len(codes) - k]
        out.append(out[-1] + (shifted + np.uint64(1)) * power)
    return out


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), otherwise)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], otherwise)


class CharacterModel(NamedTuple):
    """Per length: sorted hashes with their discounted shares, and sorted contexts with what they leave to shorter ones."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    floor: float

    def chance(self, ending: list[np.ndarray], before: list[np.ndarray]) -> np.ndarray:
        """The chance of each character after its context; both are given by length."""
        chance = np.full(len(ending[0]), self.floor)
        for k in range(ORDER):
            chance = _found(*self.grams[k], ending[k + 1], 0.0) + _found(*self.contexts[k], before[k], 1.0) * chance
        return chance


def fit_model(texts: pd.DataFrame, alphabet: int) -> CharacterModel:
    """Interpolated Kneser-Ney from ``gram`` (ORDER characters) and ``n``.

    Below the full length, a run counts once for each character seen before it.
    """
    grams, contexts = [], []
    counts = pd.Series(texts["n"].to_numpy(float), index=texts["gram"])
    for _ in range(ORDER):
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        context = counts.index.str[:-1]
        total = counts.groupby(context).transform("sum")
        rest = discount * counts.groupby(context).size() / counts.groupby(context).sum()
        grams.append(_sorted(counts.index, ((counts - discount) / total.to_numpy()).to_numpy()))
        contexts.append(_sorted(rest.index, rest.to_numpy()))
        counts = counts.groupby(counts.index.str[1:]).size().astype(float)
    return CharacterModel(grams[::-1], contexts[::-1], 1 / (alphabet + 1))


def _sorted(grams: pd.Index, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.zeros(len(grams), np.uint64)
    for k, power in enumerate(powers(ORDER)[:len(grams[0])], 1):
        keys += (np.array([ord(g[-k]) for g in grams], np.uint64) + np.uint64(1)) * power
    order = np.argsort(keys)
    return keys[order], values[order]


class LanguageModels(NamedTuple):
    """All languages, and a table with every language's cost of every known run of ORDER characters."""

    names: list[str]
    models: list[CharacterModel]
    known: np.ndarray
    costs: np.ndarray
    limits: np.ndarray

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean cost per character of each text in each language, in nats; and each text's number of letters."""
        codes, at = _codes(texts)
        ending = _grams(codes)
        place = np.minimum(np.searchsorted(self.known, ending[ORDER]), len(self.known) - 1)
        strange = np.flatnonzero(self.known[place] != ending[ORDER])
        costs = self.costs[place]
        if len(strange):
            _, first, again = np.unique(ending[ORDER][strange], return_index=True, return_inverse=True)
            costs[strange] = self.cost_of(ending, strange[first])[again]
        scored = np.ones(len(codes), bool)
        for k in range(ORDER):
            scored[at[:-1] + k] = False
        costs[~scored] = 0
        letters = np.add.reduceat((codes != 0).astype(np.int64), at[:-1])
        size = np.maximum(np.add.reduceat(scored.astype(np.int64), at[:-1]), 1)
        return np.add.reduceat(costs, at[:-1], axis=0) / size[:, None], letters

    def cost_of(self, ending: list[np.ndarray], places: np.ndarray) -> np.ndarray:
        here, before = [e[places] for e in ending], [e[places - 1] for e in ending]
        before[0] = np.zeros(len(places), np.uint64)
        return np.stack([-np.log(m.chance(here, before)) for m in self.models], axis=1).astype(np.float32)


def _sample(documents: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` labelled rows of each language, chosen by a hash of the identifier."""
    sizes = documents.groupBy("lang").agg(F.count("*").alias("rows"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return documents.join(F.broadcast(sizes), "lang").filter(chance < per_language / F.col("rows")).drop("rows")


def fit(documents: DataFrame, *, text: str = "text", lang: str = "lang", row_id: str = "doc_id",
        per_language: int = TRAINING_DOCUMENTS) -> LanguageModels | None:
    """Models of all languages in ``lang``; rows without text or language are left out. None without any.

    Only counts of character runs in the bounded sample come to the driver.
    """
    rows = documents.select(documents[row_id].cast("string").alias("doc_id"), documents[text].alias("text"),
                            documents[lang].alias("lang")).filter("text is not null and lang is not null")
    sample = _sample(rows, per_language)
    spare = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(CALIBRATION)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            langs = np.array(part.column("lang").to_pylist(), object)
            texts = np.array(part.column("text").to_pylist(), object)
            for name in sorted(set(langs)):
                codes, at = _codes(list(texts[langs == name]))
                keys = mixed(_grams(codes)[ORDER])
                start = np.zeros(len(codes), bool)
                for k in range(ORDER):
                    start[at[:-1] + k] = True
                places = np.flatnonzero(~start)
                _, first, n = np.unique(keys[places], return_index=True, return_counts=True)
                runs = ["".join(map(chr, codes[p - ORDER + 1:p + 1].tolist())) for p in places[first].tolist()]
                yield pa.record_batch([pa.array([name] * len(runs), pa.string()), pa.array(runs, pa.string()), n],
                                      ["lang", "gram", "n"])

    counted = (sample.filter(~spare).select("lang", "text").mapInArrow(count, "lang string, gram string, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    if counted.empty:
        return None
    counted = counted.sort_values(["lang", "gram"])
    alphabet = len(set("".join(counted["gram"])))
    names = sorted(counted["lang"].unique())
    models = [fit_model(counted[counted["lang"] == name], alphabet) for name in names]
    runs = sorted(counted["gram"].unique())
    codes = np.array([[ord(c) for c in run] for run in runs], np.uint64).ravel()
    ending = _grams(codes)
    last = np.arange(ORDER - 1, len(codes), ORDER)
    found = LanguageModels(names, models, np.zeros(1, np.uint64), np.zeros((1, len(names)), np.float32), np.zeros(0))
    order = np.argsort(ending[ORDER][last])
    found = found._replace(known=ending[ORDER][last][order], costs=found.cost_of(ending, last)[order])
    return found._replace(limits=_limits(found, sample.filter(spare)))


def _limits(found: LanguageModels, calibration: DataFrame) -> np.ndarray:
    """The highest cost per character at which each language still accepts a text."""
    shared = calibration.sparkSession.sparkContext.broadcast(found)

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            costs, letters = shared.value.entropies(part.column("text").to_pylist())
            own = [shared.value.names.index(x) if x in shared.value.names else 0 for x in part.column("lang").to_pylist()]
            yield pa.record_batch([part.column("lang"), costs[np.arange(len(own)), own].astype(float), letters],
                                  ["lang", "cost", "letters"])

    spread = (calibration.select("lang", "text").mapInArrow(cost, "lang string, cost double, letters long")
              .filter("letters > 0").groupBy("lang")
              .agg(F.avg("cost").alias("mean"), F.coalesce(F.stddev("cost"), F.lit(0.0)).alias("deviation")).toPandas())
    by_name = {row.lang: row.mean + max(REJECT_DEVIATIONS * row.deviation, REJECT_NATS) for row in spread.itertuples()}
    return np.array([by_name.get(name, np.inf) for name in found.names])


def identify(documents: DataFrame, found: LanguageModels | None, *, text: str = "text",
             row_id: str = "doc_id") -> DataFrame:
    """``doc_id, lang_pred, score, entropy, rejected`` for every whole text.

    A text that is null or has no letter is ``und`` with score 0 and rejected. The
    score compares the best language with the others, from 0 to 1. Without models
    every text is ``und``.
    """
    rows = documents.select(documents[row_id].cast("long").alias("doc_id"), documents[text].alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(found)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for part in slices(batches, "text"):
            if models is None:
                score = entropy = np.zeros(part.num_rows)
                known = rejected = np.zeros(part.num_rows, bool)
                names = [UNKNOWN] * part.num_rows
            else:
                costs, letters = models.entropies(part.column("text").to_pylist())
                best = costs.argmin(axis=1)
                known = letters > 0
                entropy = costs.min(axis=1).astype(float)
                gap = np.minimum(letters, 50)[:, None] * (costs - entropy[:, None])
                score = np.where(known, 1 / np.exp(-gap).sum(axis=1), 0.0)
                rejected = entropy > models.limits[best] + SHORT_TEXT_NATS / np.maximum(letters, 1)
                names = [models.names[b] if k else UNKNOWN for b, k in zip(best, known)]
            yield pa.record_batch([part.column("doc_id"), pa.array(names, pa.string()), score.astype(float),
                                   np.where(known, entropy, 0.0), ~known | rejected],
                                  ["doc_id", "lang_pred", "score", "entropy", "rejected"])

    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, entropy double, rejected boolean")
