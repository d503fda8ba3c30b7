"""Phrases whose words stand together far more often than chance would have it.

Words that are frequent enough get numbers, and word sequences are packed from
them. Each stretch of text counts its packed sequences in a quotient filter: an
invertible permutation spreads them evenly over the values of their top bits (the
quotient), which choose a block, and the block keeps all other bits (the remainder)
in order, with a count. Nothing is lost, so the filters of all stretches are merged
block by block into exact counts. Pairs of words come first; longer sequences are
only counted where all shorter ones within them are frequent.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.arrow_text import mixed, slices
from cairn.llm.staging import checkpointed, staged

BREAKS = ".,;:!?\n\x0b\x0c\r"
BREAK = re.compile(f"[{BREAKS}]")
TOKEN = re.compile(f"[{BREAKS}]|[^ \t{BREAKS}]+")
# Characters of text with one filter, and the word sequences that one merge of filters has to hold on average.
STRETCH, MERGED = 1 << 23, 1 << 20
WORD_BITS = np.uint64(32)
ENTRY = ["first", "second", "third"]
# Sequences of these lengths are counted together, after all shorter ones.
LENGTHS = ((2,), (3,), (4, 5))
UNKNOWN = "und"


def frequent_phrases(documents: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 100,
                     most: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` best phrases of two to five words of each language.

    Texts, A-Z in lower case, are cut into pieces at punctuation and line ends, and
    pieces into words at spaces and tabs. A phrase has ``a``, at least ``least``,
    places within pieces, out of ``n`` words of its language. Cut in two parts with
    ``l`` and ``r`` places, it scores ``1000 * a * n / (l * r)``, rounded down; the
    cut with the lowest score counts, the earliest of several. A phrase goes if a
    longer one has it at all of its places. Ties in score are ranked by ``a``, then
    by phrase. A null language is ``und``, a null text is empty; repeated rows all
    count, and other columns are ignored. At most 2^32 different words are numbered.
    """
    rows = documents.select(F.coalesce(documents[lang], F.lit(UNKNOWN)).alias("lang"), documents[text].alias("text"))
    read = staged(rows.mapInArrow(_stretches, "lang string, codes binary, words array<string>, counts array<long>")
                  .withColumn("stretch", F.monotonically_increasing_id()), "stretches", "stretch")
    totals = checkpointed(read.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + c))
                                                   .alias("n")).filter("n > 0"))
    bits = max(0, int(totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]) // MERGED).bit_length()
    words = staged(_numbered(read, bits, least), "frequent-words")
    numbers = words.filter("stretch is null").select("lang", "word", "number", "f")
    known = words.filter("stretch is not null").groupBy("stretch").agg(
        F.collect_list(F.struct("codes", "numbers")).alias("known"))
    numbered = staged(read.select("stretch", "codes").join(known, "stretch").mapInArrow(
        _with_numbers, "stretch long, numbers binary"), "numbered-words", "stretch")
    within, counted = numbered.withColumn("known", F.lit(None).cast("array<long>")), []
    for lengths in LENGTHS:
        merged = staged(_merged(within, lengths, bits, least), "word-sequences")
        known = F.flatten(F.collect_list("known")).alias("known")
        within = numbered.join(merged.filter("stretch is not null").groupBy("stretch").agg(known), "stretch")
        counted.append(merged.filter("stretch is null").select(*ENTRY, "f"))
    counted = reduce(DataFrame.union, counted)
    phrases = checkpointed(_spelled(counted, numbers).union(numbers.select("lang", F.array("word"), "f")))
    return _ranked(phrases, totals, most)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each language as codes of the words listed beside them; 0 ends a piece."""
    for part in slices(batches, "text", STRETCH):
        texts = defaultdict(list)
        lowered = pc.ascii_lower(pc.fill_null(part.column("text"), ""))
        for lang, text in zip(part.column("lang").to_pylist(), lowered.to_pylist()):
            texts[lang].append(text)
        for lang, own in texts.items():
            whole, start = "\n".join(own), 0
            while start < len(whole):
                end = BREAK.search(whole, start + STRETCH)
                end = end.end() if end else len(whole)
                tokens = pa.array(TOKEN.findall(whole[start:end]), pa.string()).dictionary_encode()
                start = end
                word = ~np.isin(np.array(tokens.dictionary.to_pylist(), object), list(BREAKS))
                codes = np.where(word, np.cumsum(word), 0)[tokens.indices.to_numpy()].astype(np.int32)
                counts = np.bincount(codes, minlength=word.sum() + 1)[1:]
                yield pa.record_batch([pa.array([lang]), pa.array([codes.tobytes()]),
                                       pa.array([tokens.dictionary.filter(pa.array(word)).to_pylist()], pa.list_(pa.string())),
                                       pa.array([counts], pa.list_(pa.int64()))], ["lang", "codes", "words", "counts"])


def _numbered(stretches: DataFrame, bits: int, least: int) -> DataFrame:
    """Numbers, from 1 on, for the words with at least ``least`` places in their language.

    Each word comes once as ``lang, word, number, f``, and for each stretch come
    lists of the ``codes`` and ``numbers`` of the words that it has.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stretch, lang, words, counts in zip(*batch.columns):
                hashes = pd.util.hash_array(words.values.to_numpy(zero_copy_only=False), categorize=False)
                block = (hashes & np.uint64(2**bits - 1)).view(np.int64)
                order = np.argsort(block, kind="stable")
                found, starts = np.unique(block[order], return_index=True)
                offsets = pa.array(np.append(starts, len(order)).astype(np.int32))
                lists = [words.values.take(pa.array(order)), pa.array(order + 1), counts.values.take(pa.array(order))]
                yield pa.record_batch([found, np.full(len(found), stretch.as_py()), pa.array([lang.as_py()] * len(found), pa.string()),
                                       *[pa.ListArray.from_arrays(offsets, each) for each in lists]],
                                      ["block", "stretch", "lang", "words", "codes", "counts"])

    def number(held: pa.Table) -> pa.Table:
        held = held.combine_chunks()
        sizes = pc.list_value_length(held["words"]).to_numpy()
        word, lang = (column.combine_chunks().dictionary_encode() for column in (
            pc.list_flatten(held["words"]), held["lang"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))))
        keys = lang.indices.to_numpy().astype(np.int64) * len(word.dictionary) + word.indices.to_numpy()
        distinct, place = np.unique(keys, return_inverse=True)
        f = np.zeros(len(distinct), np.int64)
        np.add.at(f, place, pc.list_flatten(held["counts"]).to_numpy())
        often = f >= least
        numbers = np.cumsum(often) << bits | held["block"][0].as_py()
        own = often[place]
        offsets = pa.array(np.append(0, np.cumsum(own))[np.append(0, np.cumsum(sizes))].astype(np.int32))
        listed = pa.table({"stretch": held["stretch"],
                           "codes": pa.ListArray.from_arrays(offsets, pa.array(pc.list_flatten(held["codes"]).to_numpy()[own])),
                           "numbers": pa.ListArray.from_arrays(offsets, pa.array(numbers[place][own]))})
        of_lang, of_word = np.divmod(distinct[often], len(word.dictionary))
        named = pa.table({"lang": lang.dictionary.take(pa.array(of_lang)), "word": word.dictionary.take(pa.array(of_word)),
                          "number": numbers[often], "f": f[often]})
        return pa.concat_tables([listed, named], promote_options="default")

    return (stretches.select("stretch", "lang", "words", "counts").mapInArrow(
        blocks, "block long, stretch long, lang string, words array<string>, codes array<long>, counts array<long>")
        .groupBy("block").applyInArrow(number, "stretch long, codes array<long>, numbers array<long>, "
                                               "lang string, word string, number long, f long"))


def _with_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbers of the words of each stretch; 0 for other words and ends of pieces, once in a row."""
    for batch in batches:
        for stretch, codes, known in zip(*batch.columns):
            codes = np.frombuffer(codes.as_buffer(), np.int32)
            number = np.zeros(int(codes.max()) + 1, np.uint32)
            number[known.values.field("codes").flatten().to_numpy()] = known.values.field("numbers").flatten().to_numpy()
            numbers = number[codes]
            numbers = numbers[(numbers > 0) | (np.append(0, numbers[:-1]) > 0)]
            yield pa.record_batch([pa.array([stretch.as_py()]), pa.array([numbers.tobytes()])], ["stretch", "numbers"])


def sequences(numbers: np.ndarray, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """The ``length`` words from each of ``starts`` on, two to a lane of 64 bits."""
    words = [numbers[starts + k] if k < length else np.zeros(len(starts), np.uint64) for k in range(5)]
    return [words[0] << WORD_BITS | words[1], words[2] << WORD_BITS | words[3], words[4]]


def packed(numbers: np.ndarray, lengths: tuple[int, ...], known: np.ndarray | None) -> list[np.ndarray]:
    """All sequences of the given lengths in which each one that is a word shorter than those is ``known``.

    That goes by hashes. Should two of them ever be equal, then one sequence more
    is counted, and counted right.
    """
    numbers = np.append(numbers, np.zeros(5, np.uint32)).astype(np.uint64)
    linked, shorter = numbers > 0, lengths[0] - 1
    if known is not None:
        starts = np.flatnonzero(np.logical_and.reduce([linked[k:len(linked) - 5 + k] for k in range(shorter)]))
        linked = np.zeros(len(numbers), bool)
        linked[starts[np.isin(hashed(sequences(numbers, starts, shorter)), known)]] = True
    found, going = [], np.flatnonzero(linked)
    for length in lengths:
        going = going[linked[going + length - shorter]]
        found.append(sequences(numbers, going, length))
    return [np.concatenate(lane) for lane in zip(*found)]


def hashed(lanes: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each packed sequence."""
    first, second, third = lanes
    return mixed(first + mixed(second + mixed(third)))


def permuted(lanes: list[np.ndarray], bits: int = 32) -> list[np.ndarray]:
    """The packed words with their top ``bits`` bits scrambled by all others.

    The others stay as they are: in order, neighbours share words and compress well.
    """
    first, *others = lanes
    rest = np.uint64(2**(64 - bits) - 1)
    return [first ^ hashed([first & rest, *others]) & ~rest, *others]


def restored(lanes: list[np.ndarray], bits: int = 32) -> list[np.ndarray]:
    """The inverse of ``permuted``, which is its own."""
    return permuted(lanes, bits)


def by_byte(entries: np.ndarray) -> bytes:
    """Rows of 64-bit values with the first bytes of all rows first, then all second ones, and so on."""
    return entries.view(np.uint8).T.tobytes()


def from_bytes(blocks: list[bytes], width: int) -> np.ndarray:
    """The rows of several results of ``by_byte``, with ``width`` values each, one after the other."""
    columns = [np.frombuffer(block, np.uint8).reshape(8 * width, -1) for block in blocks]
    return np.ascontiguousarray(np.concatenate(columns, axis=1).T).view(np.uint64)


def tallied(lanes: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Distinct entries in order with their summed counts, and the place of each given entry among them."""
    order = np.lexsort(lanes[::-1])
    lanes = [lane[order] for lane in lanes]
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.logical_or.reduce([lane[1:] != lane[:-1] for lane in lanes])
    starts = np.flatnonzero(fresh)
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return [lane[starts] for lane in lanes], np.add.reduceat(counts[order], starts) if len(starts) else counts, place


def _merged(stretches: DataFrame, lengths: tuple[int, ...], bits: int, least: int) -> DataFrame:
    """``first, second, third, f``: packed sequences with at least ``least`` places.

    For each stretch come lists of those that it has, as ``packed`` wants to know them.
    """
    rest = np.uint64(2**(64 - bits) - 1)

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stretch, numbers, known in zip(*batch.columns):
                lanes = permuted(packed(np.frombuffer(numbers.as_buffer(), np.uint32), lengths,
                                        known.values.to_numpy().view(np.uint64) if known.is_valid else None), bits)
                lanes, counts, _ = tallied(lanes, np.ones(len(lanes[0]), np.int64))
                quotients, starts = np.unique(lanes[0] & ~rest, return_index=True)
                entries = np.stack([lanes[0] & rest, *lanes[1:], counts.view(np.uint64)], axis=1)
                blocks = [by_byte(entries[a:b]) for a, b in zip(starts, np.append(starts[1:], len(entries)))]
                yield pa.record_batch([quotients.view(np.int64), np.full(len(quotients), stretch.as_py()),
                                       pa.array(blocks, pa.binary())], ["quotient", "stretch", "entries"])

    def merge(blocks: pa.Table) -> pa.Table:
        entries = blocks["entries"].to_pylist()
        remainder, *others, counts = from_bytes(entries, len(ENTRY) + 1).T
        lanes, counts = [remainder | blocks["quotient"].to_numpy()[:1].view(np.uint64), *others], counts.astype(np.int64)
        distinct, sums, place = tallied(lanes, counts)
        often = sums >= least
        distinct = restored([lane[often] for lane in distinct], bits)
        total = pa.table([lane.view(np.int64) for lane in distinct] + [sums[often]], [*ENTRY, "f"])
        own = often[place]
        ends = np.append(0, np.cumsum([len(block) // (8 * len(ENTRY) + 8) for block in entries]))
        offsets = pa.array(np.append(0, np.cumsum(own))[ends].astype(np.int32))
        known = hashed(distinct)[(np.cumsum(often) - 1)[place[own]]]
        listed = pa.table({"stretch": blocks["stretch"],
                           "known": pa.ListArray.from_arrays(offsets, pa.array(known.view(np.int64)))})
        return pa.concat_tables([listed, total], promote_options="default")

    return (stretches.select("stretch", "numbers", "known").mapInArrow(filters, "quotient long, stretch long, entries binary")
            .groupBy("quotient").applyInArrow(merge, "stretch long, known array<long>, first long, second long, third long, f long"))


def _spelled(counted: DataFrame, numbers: DataFrame) -> DataFrame:
    """``lang, words, f`` for packed sequences."""
    unpacked = [F.shiftrightunsigned(lane, 32) if half == "upper" else F.col(lane).bitwiseAND(2**32 - 1)
                for lane in ENTRY[:2] for half in ("upper", "lower")]
    placed = counted.select(*ENTRY, "f", F.posexplode(F.array(*unpacked, F.col("third"))).alias("place", "number"))
    return (placed.filter("number > 0").join(numbers.select("number", "lang", "word"), "number").groupBy(*ENTRY, "f")
            .agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
            .select("lang", F.col("words.word").alias("words"), "f"))


def _ranked(phrases: DataFrame, totals: DataFrame, most: int) -> DataFrame:
    size = F.size("words")
    several = phrases.filter(size > 1).withColumnRenamed("f", "a")
    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), length ->
        transform(sequence(1, size(words) - length + 1), start -> slice(words, start, length))))""")
    covered = several.filter(size > 2).select("lang", F.explode(inner).alias("words"), "a").groupBy("lang", "words").agg(
        F.max("a").alias("longer"))
    left = several.join(covered, ["lang", "words"], "left").filter("longer is null or longer < a").drop("longer")
    cuts = left.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    part = {side: phrases.select("lang", F.col("words").alias(f"{side}_words"), F.col("f").alias(side)) for side in "lr"}
    scored = (cuts.withColumn("l_words", F.slice("words", F.lit(1), F.col("k")))
              .withColumn("r_words", F.slice("words", F.col("k") + 1, size))
              .join(part["l"], ["lang", "l_words"]).join(part["r"], ["lang", "r_words"]).join(totals, "lang")
              .withColumn("score", F.expr("""1000 * cast(a as decimal(19, 0)) * cast(n as decimal(19, 0))
                                             div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))""")))
    best = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
