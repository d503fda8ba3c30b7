"""Finding licence notices: named phrases at their places, and reworded notices by set similarity.

A notice is found wherever a block of text holds most of the distinct words of a
template. The words of all templates are ranked by how rare they are in the
corpus. A block can only reach a template's threshold if it has one of the
template's rarest words (prefix filter), enough template words at all (length
filter) and enough of them left behind the first common one (positional
filter), so that few blocks are compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.staging import checkpointed
from cairn.llm.url_filter import CAPITALS, SMALL

# What separates words, once A-Z is in lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that name a licence, each with its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# The sentences by which public licences are commonly applied, as words.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)


def scan_licenses(documents: DataFrame, *, text: str = "text", row_id: str = "doc_id",
                  phrases: dict[str, str] = PHRASES, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  containment: float = 0.9) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for every document.

    Words are letters, digits and characters beyond ASCII, A-Z in lower case.
    ``n_base`` counts the places where the words of a phrase follow each other,
    overlapping ones too; ``first_word`` and ``last_word`` are the smallest and
    largest of these places. ``labels`` adds the label of each template of which
    some block has at least the share ``containment`` of its distinct words.
    Blocks are twice as long as the longest template and start at every such
    length, so that any passage of that length lies in one. ``score`` is the
    largest share found, 1 with a phrase, else 0.

    A null text counts as empty: no words, no places, empty labels. Rows that
    repeat an identifier, or have none, share the template labels of each other.
    """
    lowered = F.translate(F.coalesce(documents[text], F.lit("")), CAPITALS, SMALL)
    spaced = F.trim(F.regexp_replace(lowered, BETWEEN_WORDS, " "))
    rows = documents.select(documents[row_id].cast("long").alias("doc_id"),
                            F.filter(F.split(spaced, " "), lambda w: w != "").alias("words"))
    order, index = _index(rows, templates, containment)
    length = max(len(sentence.split()) for _, sentence in templates)
    read = checkpointed(rows.select("doc_id", F.size("words").cast("long").alias("n_words"),
                                    _places(phrases).alias("places"), _blocks(order, index, length).alias("blocks")))

    places = F.col("places")
    starts = F.transform(places, lambda p: p["start"])
    base = F.array_distinct(F.transform(places, lambda p: p["label"]))
    found = _join(read, index).groupBy(F.col("doc_id").alias("__doc")).agg(
        F.collect_set("label").alias("matched"), F.max("share").alias("share"))
    return (read.join(found, F.col("doc_id").eqNullSafe(F.col("__doc")), "left")
            .select("doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    F.array_join(F.array_sort(base), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union(base, F.coalesce("matched", F.array().cast("array<string>")))),
                                 ",").alias("labels"),
                    F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))


def _strings(values) -> Column:
    return F.lit(list(values)) if values else F.array().cast("array<string>")


def _places(phrases: dict[str, str]) -> Column:
    """``start, label`` for each place of each phrase; texts without a phrase's first word are not walked."""
    found = []
    for phrase, label in phrases.items():
        wanted = phrase.split()
        starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1),
                          lambda i: F.slice("words", i + 1, F.lit(len(wanted))) == _strings(wanted))
        found.append(F.when(F.array_contains("words", wanted[0]), F.transform(
            starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))))
    none = F.array().cast("array<struct<start:long,label:string>>")
    return F.concat(*[F.coalesce(each, none) for each in found]) if found else none


def _index(rows: DataFrame, templates, containment: float) -> tuple[list[str], DataFrame]:
    """The words of all templates, rarest first, and the prefix entries of each template.

    An entry has the word's rank, its place in the template, and the ranks of the
    whole template. Only counts of template words reach Spark's driver.
    """
    sets = [(label, set(sentence.split())) for label, sentence in templates]
    vocabulary = sorted(set().union(*[words for _, words in sets]))
    known = F.filter("words", lambda w: w.isin(vocabulary))
    counts = dict(rows.select(F.explode(known).alias("word")).groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    rank = {word: n for n, word in enumerate(order)}
    entries = []
    for label, words in sets:
        ranks = sorted(rank[word] for word in words)
        needed = math.ceil(containment * len(ranks) - 1e-9)
        entries += [(ranks[place], place, needed, label, ranks) for place in range(len(ranks) - needed + 1)]
    return order, rows.sparkSession.createDataFrame(
        entries, "rank int, place int, needed int, label string, template array<int>").coalesce(1)


def _blocks(order: list[str], index: DataFrame, length: int) -> Column:
    """For each block with a word of some prefix: the ranks of its template words, rarest first."""
    prefixes = [order[row["rank"]] for row in index.select("rank").distinct().collect()]
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("words") - 1) / length).cast("int")),
                         lambda b: F.slice("words", b * length + 1, F.lit(2 * length)))
    # Places are searched in the ranked list, which starts at 1; 0 means that no template has the word.
    ranked = F.transform(F.filter(blocks, lambda block: F.arrays_overlap(block, _strings(prefixes))), lambda block:
                         F.array_sort(F.array_distinct(F.filter(F.transform(
                             block, lambda w: (F.array_position(_strings(order), w) - 1).cast("int")), lambda r: r >= 0))))
    return F.when(F.arrays_overlap("words", _strings(prefixes)), ranked)


def _join(read: DataFrame, index: DataFrame) -> DataFrame:
    """``doc_id, label, share`` for each block and template that reach the threshold."""
    blocks = read.select("doc_id", F.explode("blocks").alias("block"))
    worded = blocks.select("doc_id", "block", F.posexplode("block").alias("at", "rank"))
    left = F.least(F.size("template") - F.col("place"), F.size("block") - F.col("at"))
    shared = F.size(F.array_intersect("block", "template"))
    # The index is as small as the templates, which come as a parameter.
    return (worded.join(F.broadcast(index), "rank")
            .filter((F.size("block") >= F.col("needed")) & (left >= F.col("needed")))
            .withColumn("shared", shared).filter("shared >= needed")
            .select("doc_id", "label", (F.col("shared") / F.size("template")).alias("share")))
