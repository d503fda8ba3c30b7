"""Near-duplicate documents: all pairs whose sets of word runs overlap enough.

Documents with equal sets are joined first. Min-hash keys then put documents that
may be similar into clusters; a pair right at the limit is missed with a chance
below 1e-10. Inside a cluster the overlap is counted exactly over inverted lists:
short lists are merged, long ones only probed for documents that can still reach
the required overlap. A large cluster is searched in blocks that share its
smallest document. Where that leaves documents apart that have a key in common,
they are searched again, in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrow_text import mixed, powers, shingles, slices, utf8, words
from cairn.llm.components import connected_components
from cairn.llm.staging import checkpointed, staged

WIDTH, PERCENT = 5, 80
KEYS, KEY_HASHES = 60, 5
# Word runs that are searched together; a larger cluster is split.
BLOCK = 1 << 20
# Tables of identifiers are broadcast up to so many rows, about 100 MB; beyond, they are shuffled.
MOST_BROADCAST = 4_000_000

_FACTORS = np.random.default_rng(7).integers(0, 2**32, KEYS * KEY_HASHES, np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct runs of ``width`` words of each text, A-Z in lower case.

    A shorter text has one run: all its words. One without words has none.
    """
    data, at = utf8(texts)
    data = np.where((data >= 65) & (data <= 90), data | np.uint8(32), data)
    hashes, row, _ = words(data, at)
    edges = np.searchsorted(row, np.arange(len(texts) + 1))
    runs = shingles(hashes, width)
    return [np.unique(runs[a:b - width + 1] if b - a >= width else shingles(hashes[a:b], b - a)) if b > a
            else runs[:0] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def _keys(runs: np.ndarray) -> np.ndarray:
    """One key per group of min-hashes; equal for two sets with a chance of their similarity to the power KEY_HASHES."""
    low = (runs >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for start in range(0, len(low), 2048):
        np.minimum(least, (low[start:start + 2048, None] * _FACTORS).min(axis=0), out=least)
    groups = least.reshape(KEYS, KEY_HASHES).astype(np.uint64)
    return mixed((groups * powers(KEY_HASHES + 1)[1:KEY_HASHES + 1]).sum(axis=1) + np.arange(KEYS, dtype=np.uint64))


def _signatures(documents: DataFrame, width: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column("text"), width)
            total = np.array([s.sum() for s in sets], np.uint64).view(np.int64)
            other = np.array([mixed(s).sum() for s in sets], np.uint64).view(np.int64)
            keys = pa.array([_keys(s).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64()))
            yield pa.record_batch([part.column("doc_id"), np.array([len(s) for s in sets]), total, other, keys],
                                  ["doc_id", "n_shingles", "total", "other", "keys"])

    return documents.mapInArrow(scan, "doc_id long, n_shingles long, total long, other long, keys array<long>")


def links_between(ids: np.ndarray, sets: list[np.ndarray], asking: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the documents as all pairs of at least ``percent`` similarity with an ``asking`` one do."""
    count = len(ids)
    sizes = np.array([len(s) for s in sets])
    tokens, postings = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(count), sizes)
    entries = np.sort(postings * count + owner)  # the inverted lists, one after the other
    starts = np.searchsorted(entries, np.arange(len(tokens) + 1) * count)
    group = np.arange(count)
    links = []
    for query in np.flatnonzero(asking).tolist():
        if (group == group[query]).all():
            break
        size = sizes[query]
        # Any partner shares so many runs, as it is at least ``percent`` as large.
        required = -(-percent * size // 100)
        lists = np.searchsorted(tokens, sets[query])
        lengths = starts[lists + 1] - starts[lists]
        order = np.argsort(lengths)
        aside = min(required - 1, int(required / (np.log2(lengths.max() + 1) + 1)))
        short, long = lists[order[:size - aside]], lists[order[size - aside:]]
        merged = np.concatenate([entries[starts[t]:starts[t + 1]] for t in short.tolist()]) % count
        shared = np.bincount(merged, minlength=count)
        able = np.flatnonzero((shared >= required - aside) & (group != group[query]))
        if len(long) and len(able):
            probes = long[:, None] * count + able
            place = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
            shared[able] += (entries[place] == probes).sum(axis=0)
        for other in able[100 * shared[able] >= percent * (size + sizes[able] - shared[able])].tolist():
            if group[other] != group[query]:
                links.append((int(ids[query]), int(ids[other])))
                group[group == group[other]] = group[query]
    return links


def _search(documents: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` within each ``cluster, block`` of ``members``; those with ``asking`` are compared with all others."""
    members = checkpointed(members)
    if members.count() <= MOST_BROADCAST:
        members = F.broadcast(members)

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        sets = shingle_sets(pa.array(group["text"], pa.string()), width)
        return pd.DataFrame(links_between(group["doc_id"].to_numpy(), sets, group["asking"].to_numpy(), percent),
                            columns=["a", "b"], dtype="int64")

    return (documents.join(members, "doc_id").groupBy("cluster", "block").applyInPandas(solve, "a long, b long"))


def _across_blocks(keyed: DataFrame, wide: DataFrame, found: DataFrame) -> DataFrame:
    """Members to search in pairs of blocks: documents that have a key in common but are still in different components.

    However many keys lead there, a document meets each other block once.
    """
    parts = checkpointed(wide.join(found, wide["doc_id"] == found["node"], "left").select(
        wide["*"], F.coalesce("component", "doc_id").alias("part")))
    held = keyed.select("doc_id", "key").join(parts, "doc_id")
    keys = (held.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.collect_set("block").alias("reached"))
            .filter((F.col("low") < F.col("high")) & (F.size("reached") > 1)).select("key", "reached"))
    others = F.array_distinct(F.flatten(F.collect_set("reached")))
    own, other = F.col("block"), F.col("other")
    return (held.join(keys, "key").groupBy("doc_id", "cluster", "blocks", "block").agg(others.alias("others"))
            .withColumn("other", F.explode("others")).filter(own != other)
            # The lower block asks; the pairs inside a block are known.
            .select("doc_id", "cluster", (F.least(own, other) * F.col("blocks") + F.greatest(own, other)).alias("block"),
                    (own < other).alias("asking")))


def near_duplicates(documents: DataFrame, *, text: str = "text", row_id: str = "doc_id", width: int = WIDTH,
                    percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked when their sets of ``width``-word runs have
    ``100 * intersection >= percent * union``; a component has the smallest
    identifier that links reach. A text without words, or null, is linked with
    nothing. Rows without an identifier are returned and never linked; rows that
    repeat an identifier are taken as one document. ``percent`` is at least 80,
    for which the keys are made.
    """
    if percent < PERCENT:
        raise ValueError(f"the candidate keys need a similarity of at least {PERCENT} percent")
    rows = documents.select(documents[row_id].cast("long").alias("doc_id"), documents[text].alias("text"))
    signed = staged(_signatures(rows, width), "shingle-keys")
    linkable = signed.filter("n_shingles > 0 and doc_id is not null")
    same_set = ["n_shingles", "total", "other"]
    classes = linkable.groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    distinct = linkable.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")

    keyed = distinct.select("doc_id", F.posexplode("keys").alias("place", "key"))
    centres = (keyed.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n"), F.first("place").alias("place"))
               .filter("n > 1"))
    # The place is joined too, so that both sides are shuffled for the join and a huge key can be split.
    clusters = connected_components(keyed.join(centres, ["key", "place"]).select(F.col("doc_id").alias("a"), "b"))
    clusters = clusters.join(distinct.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    sizes = clusters.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    placed = checkpointed(clusters.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks",
        F.pmod(F.xxhash64("node"), "blocks").alias("block")))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    once = placed.filter("doc_id <> cluster").select("doc_id", "cluster", "block", F.lit(True).alias("asking"))
    links = _search(rows, once.union(placed.filter("doc_id = cluster").select(
        "doc_id", "cluster", everywhere, F.lit(True))), width, percent)
    links = checkpointed(links)

    wide = placed.filter("blocks > 1")
    if not wide.isEmpty():
        apart = _across_blocks(keyed, wide, connected_components(links))
        links = links.union(_search(rows, apart, width, percent))

    copies = linkable.join(classes, same_set).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    components = connected_components(links.union(copies))
    return (signed.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
