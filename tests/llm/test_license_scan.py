"""Licence notices against a walk over every phrase place and every block. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from cairn.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEMPLATES = license_scan.TEMPLATES


def lowered(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def expected(text: str | None, containment: float) -> tuple:
    words = WORD.findall(lowered(text))
    places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    length = max(len(sentence.split()) for _, sentence in TEMPLATES)
    found, share = set(), 0.0
    for start in range(0, len(words), length):
        block = set(words[start:start + 2 * length])
        for label, sentence in TEMPLATES:
            template = set(sentence.split())
            if len(block & template) >= containment * len(template) - 1e-9:
                found.add(label)
                share = max(share, len(block & template) / len(template))
    base = {label for _, label in places}
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | found)), 1.0 if places else pytest.approx(share))


def texts() -> list[str | None]:
    pick = random.Random(3)
    common = sorted({w for _, sentence in TEMPLATES for w in sentence.split()})
    made = [None, "", " .,;", "mit", "MIT-license", "cc by cc by", "The Apache\nLicense", "é licencé ÉÀ 𝒳𝒴 cc\tBY", "a" * 9000]
    for n in range(60):
        words = pick.choices(common + ["other", "Words", "élan"], k=pick.randrange(120))
        sentence = pick.choice(TEMPLATES)[1].split()
        if n % 3:  # a reworded notice somewhere in the text, with a word left out or its order changed
            pick.shuffle(sentence)
            at = pick.randrange(len(words) + 1)
            words[at:at] = sentence[n % 2:]
        made.append(pick.choice([" ", ", ", "\n"]).join(words))
    return made


@pytest.mark.parametrize("containment", [0.9, 0.7])
def test_notices_match_a_walk_over_all_blocks(spark, containment):
    made = texts()
    documents = spark.createDataFrame(
        [(i, text, "x", "y") for i, text in enumerate(made)], "doc_id long, text string, label string, words string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in license_scan.scan_licenses(documents, containment=containment).collect()}
    assert found == {i: expected(text, containment) for i, text in enumerate(made)}


def test_repeated_and_missing_identifiers_keep_their_rows(spark):
    rows = [(7, "Released under the MIT License."), (7, "nothing"), (None, "Licensed under CC BY-NC 4.0."), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r["doc_id"]), r["n_words"], r["labels"]) for r in license_scan.scan_licenses(documents).collect())
    assert found == [("7", 1, "mit"), ("7", 5, "mit"), ("None", 0, "cc-by-nc-4.0"), ("None", 7, "cc-by,cc-by-nc-4.0")]
    assert license_scan.scan_licenses(documents.limit(0)).count() == 0
