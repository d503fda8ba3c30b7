"""Removing long passages that the corpus contains earlier, byte for byte.

Every string of ``length`` bytes has a signature: the smallest hash among its
shorter runs. Neighbouring strings mostly share it, so a text falls into few
stretches of strings with one signature, and equal strings always meet under the
same one. Of stretches that are equal as a whole, all but the earliest repeat.
Only different stretches that share a signature travel with their bytes. Where
they meet, a Burrows-Wheeler order of all their suffixes is built column by
column, one symbol of every stretch per round; suffixes next to each other in it
are compared, and every string but the earliest of its kind is marked. Where too
many stretches share a signature for one task, their strings are spread by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.arrow_text import between, rolling, slices, utf8
from cairn.llm.staging import checkpointed

LENGTH = 100
# Stretches whose suffixes are ordered together; signatures with more have their strings spread.
TOGETHER = 4_000
# Bytes of text searched for stretches at a time: each takes some 200 bytes of memory meanwhile.
SEARCHED = 1 << 18
# Lists of places are broadcast up to so many of them, about 100 MB; beyond, texts are shuffled to them.
MOST_BROADCAST = 4_000_000


def _extreme(choose, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbouring values."""
    done = 1
    count = len(values) - width + 1
    while 2 * done <= width:
        values = choose(values[:-done], values[done:])
        done *= 2
    return choose(values[:count], values[width - done:])


class Stretches(NamedTuple):
    """Stretches of strings with one signature: row, first string, end, signature, and a hash of all their bytes.

    Places count from the start of the data. ``near``: the signature's run comes
    twice in a row, so that the stretch itself may hold equal strings.
    """

    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    signature: np.ndarray
    whole: np.ndarray
    near: np.ndarray


def find_stretches(data: np.ndarray, at: np.ndarray, length: int) -> Stretches:
    inner = max(1, length // 4)  # shorter runs give fewer stretches, but more of them share a signature by chance
    width = length - inner + 1
    if len(data) < length:
        nothing = np.zeros(0, np.int64)
        return Stretches(nothing, nothing, nothing, nothing, nothing, np.zeros(0, bool))
    runs = rolling(data, inner)
    signature = _extreme(np.minimum, runs, width)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(signature)]
    place = np.arange(len(signature))
    change = np.ones(len(signature), bool)
    change[1:] = (signature[1:] != signature[:-1]) | (row[1:] != row[:-1])
    # Text that repeats itself keeps its signature for long; such stretches are cut, so that all stay short.
    begin = np.maximum.accumulate(np.where(change, place, 0))
    change |= (place - begin) % width == 0
    places = np.append(np.flatnonzero(change), len(signature))
    inside = places[:-1] + length <= at[row[places[:-1]] + 1]
    first = places[:-1][inside]
    # A row's last stretch ends with its last whole string.
    stop = np.minimum(places[1:][inside], at[row[first] + 1] - length + 1)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), signature, np.zeros(width - 1, np.uint64)])
    chosen = runs[runs == _extreme(np.maximum, padded, width)]
    again = np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
    return Stretches(row[first], first, stop, signature[first], between(data, first, stop + length - 1),
                     np.isin(signature[first], again))


def _scan(length: int):
    """From texts to the places and hashes of their stretches."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SEARCHED):
            data, at = utf8(part.column("text"))
            found = find_stretches(data, at, length)
            yield pa.record_batch([found.signature.view(np.int64), found.whole.view(np.int64),
                                   part.column("doc_id").take(pa.array(found.row)),
                                   (found.first - at[found.row]).astype(np.int32),
                                   (found.stop - at[found.row] + length - 1).astype(np.int32), found.near],
                                  ["signature", "whole", "doc_id", "start", "stop", "near"])

    return scan


def suffix_order(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of all texts in order, as text number and start.

    Each round puts one more symbol in front of every text's suffix. The symbol is
    entered in the transform at the suffix's place, and its rank there is the
    place of the longer suffix.
    """
    count = len(texts)
    sizes = np.array([len(t) for t in texts])
    width = int(sizes.max())
    columns = np.zeros((width, count), np.uint16)
    for k, text in enumerate(texts):
        columns[:len(text), k] = np.frombuffer(text, np.uint8)[::-1] + np.uint16(1)
    transform = np.zeros(count, np.uint16)
    owner = np.arange(count, dtype=np.int32)
    begin = sizes.astype(np.int32)
    place = np.arange(count)
    for k in range(width):
        live = np.flatnonzero(sizes > k)
        transform[place[live]] = columns[k, live]
        order = np.argsort(transform, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        ended = len(transform) - np.count_nonzero(transform)
        new = count + rank[place[live]] - ended
        old = np.ones(len(transform) + len(live), bool)
        old[new] = False
        moved = np.flatnonzero(old)
        grown = np.zeros(len(old), np.uint16), np.empty(len(old), np.int32), np.empty(len(old), np.int32)
        grown[0][moved], grown[1][moved], grown[2][moved] = transform, owner, begin
        grown[1][new], grown[2][new] = live, sizes[live] - k - 1
        transform, owner, begin = grown
        place = moved[place]
        place[live] = new
    return owner, begin


def repeated_strings(texts: list[bytes], document: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """For each text, in a row of flags, the strings that occur earlier: in a smaller document, or before in the same."""
    owner, begin = suffix_order(texts)
    sizes = np.array([len(t) for t in texts])
    whole = begin + length <= sizes[owner]
    owner, begin = owner[whole], begin[whole]
    content = np.frombuffer(b"".join(texts), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(content, length)
    first = (np.cumsum(sizes) - sizes)[owner] + begin
    equal = np.zeros(len(first), bool)
    for k in range(1, len(first), 1 << 16):
        part = slice(k, min(len(first), k + (1 << 16)))
        equal[part] = (windows[first[part]] == windows[first[part.start - 1:part.stop - 1]]).all(axis=1)
    group = np.cumsum(~equal)
    order = np.lexsort((start[owner] + begin, document[owner], group))
    later = np.append(False, group[order][1:] == group[order][:-1])
    flags = np.zeros((len(texts), int(sizes.max()) - length + 1), bool)
    flags[owner[order][later], begin[order][later]] = True
    return flags


def _resolve(length: int):
    """Per task: different stretches, sorted by signature and age, to the byte ranges that repeat earlier ones."""
    def ranges(held: pa.Table, known: np.ndarray) -> tuple[list[pa.RecordBatch], np.ndarray]:
        """The ranges, and the hashes of all strings; ``known`` has those of older stretches with the first signature."""
        texts = held["content"].to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        begins = np.append(0, ends[:-1])
        strings = rolling(np.frombuffer(b"".join(texts), np.uint8), length)
        owner = np.repeat(np.arange(len(texts)), ends - begins)[:len(strings)]
        whole = np.arange(len(strings)) + length <= ends[owner]
        flags = np.zeros((len(texts), int((ends - begins).max()) - length + 1), bool)
        old = np.flatnonzero(whole & np.isin(strings, known))
        flags[owner[old], old - begins[owner[old]]] = True
        strings, owner = strings[whole], owner[whole]
        # Stretches without a string whose hash comes again need not be ordered.
        order = np.argsort(strings)
        equal = np.flatnonzero(strings[order][1:] == strings[order][:-1])
        some = np.unique(owner[order[np.concatenate([equal, equal + 1])]])
        if len(some):
            document, start = (held[c].to_numpy()[some] for c in ("doc_id", "start"))
            found = repeated_strings([texts[k] for k in some.tolist()], document, start, length)
            flags[some, :found.shape[1]] |= found
        edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, first), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        start = held["start"].to_numpy()[row]
        batch = pa.record_batch([held["doc_id"].to_numpy()[row], (start + first).astype(np.int32),
                                 (start + stop - 1 + length).astype(np.int32)], ["doc_id", "start", "stop"])
        return [batch] * bool(len(row)), strings

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = None, np.zeros(0, np.uint64)
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            while held.num_rows > TOGETHER:
                signature = held["signature"].to_numpy()
                cuts = np.flatnonzero(np.diff(signature[:TOGETHER + 1])) + 1
                # One signature with more stretches goes on in the next part, which gets the hashes of its strings.
                cut = int(cuts[-1]) if len(cuts) else TOGETHER
                found, strings = ranges(held.slice(0, cut), known)
                yield from found
                known = known[:0] if len(cuts) else np.union1d(known, strings)
                held = held.slice(cut)
        if held is not None and held.num_rows:
            yield from ranges(held, known)[0]

    return resolve


def _strings(length: int):
    """From stretches to the hashes and places of all their strings."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column("content").to_pylist()
            sizes = np.array([len(t) for t in texts])
            ends = np.cumsum(sizes)
            strings = rolling(np.frombuffer(b"".join(texts), np.uint8), length)
            owner = np.repeat(np.arange(len(texts)), sizes)[:len(strings)]
            whole = np.flatnonzero(np.arange(len(strings)) + length <= ends[owner])
            owner = owner[whole]
            start = batch.column("start").to_numpy()[owner] + whole - (ends - sizes)[owner]
            yield pa.record_batch([batch.column("signature").take(pa.array(owner)), strings[whole].view(np.int64),
                                   batch.column("doc_id").take(pa.array(owner)), start.astype(np.int32)],
                                  ["signature", "string", "doc_id", "start"])

    return spell


def _repeats(strings: DataFrame, length: int) -> DataFrame:
    """The byte range of every string but the earliest of its kind."""
    kind = ["signature", "string"]
    first = checkpointed(strings.groupBy(*kind).agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
                         .filter("n > 1").select(*kind, "first"))
    return (strings.join(F.broadcast(first) if first.count() <= MOST_BROADCAST else first, kind)
            .filter("doc_id <> first.doc_id or start <> first.start")
            .select("doc_id", "start", (F.col("start") + length).cast("int").alias("stop")))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's sorted ranges, with those that touch or overlap made one."""
    for batch in batches:
        documents, starts, stops = [], [], []
        for document, found in zip(batch.column("doc_id").to_pylist(), batch.column("ranges")):
            values = found.values
            start, stop = values.field("start").to_numpy(), np.maximum.accumulate(values.field("stop").to_numpy())
            apart = np.flatnonzero(start[1:] > stop[:-1])
            documents.append(document)
            starts.append(start[np.append(0, apart + 1)])
            stops.append(stop[np.append(apart, len(stop) - 1)])
        yield pa.record_batch([pa.array(documents, pa.int64()), pa.array(starts, pa.list_(pa.int32())),
                               pa.array(stops, pa.list_(pa.int32()))], ["doc_id", "starts", "stops"])


def _beside(documents: DataFrame, lists: DataFrame, size: str) -> DataFrame:
    """``documents`` with their lists, which are broadcast if they are small together."""
    lists = checkpointed(lists)
    total = lists.agg(F.sum(F.size(size) + 2)).first()[0] or 0
    return documents.join(F.broadcast(lists) if total <= MOST_BROADCAST else lists, "doc_id", "left")


def remove_repeated_passages(documents: DataFrame, *, text: str = "text", row_id: str = "doc_id",
                             length: int = LENGTH) -> DataFrame:
    """Each document without the bytes of any ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller identifier, or before in the same
    one. Strings are judged on the input, and never cross documents. Null counts
    as empty. Identifiers must be unique; rows without one are returned
    unchanged. Returns ``doc_id, kept`` (the remaining UTF-8 bytes), ``n_bytes,
    n_removed, n_spans``.
    """
    rows = documents.select(documents[row_id].cast("long").alias("doc_id"), documents[text].alias("text"))

    # Found twice, as they take less time to find than disk to keep; the first time, only signatures are shuffled.
    stretches = rows.filter("doc_id is not null").mapInArrow(
        _scan(length), "signature long, whole long, doc_id long, start int, stop int, near boolean")
    again = checkpointed(stretches.groupBy("signature").agg(F.count("*").alias("n"), F.max("near").alias("near"))
                         .filter("n > 1 or near").select("signature", (F.col("n") > TOGETHER).alias("crowded")))
    shared = checkpointed(stretches.join(again.select("signature"), "signature", "left_semi"))
    earliest = checkpointed(shared.groupBy("signature", "whole").agg(
        F.min(F.struct("doc_id", "start", "stop")).alias("first"), F.max("near").alias("near")))
    copies = (shared.join(earliest.select("signature", "whole", "first"), ["signature", "whole"])
              .filter("doc_id <> first.doc_id or start <> first.start").select("doc_id", "start", "stop"))

    def listed(some: DataFrame) -> DataFrame:
        return some.groupBy("first.doc_id").agg(
            F.collect_list(F.struct("first.start", "first.stop", "signature")).alias("parts"))

    # At most one in TOGETHER stretches has a crowded signature of its own, so their list is short.
    crowded = again.filter("crowded").select("signature")
    crowds = not crowded.isEmpty()
    few = earliest.join(F.broadcast(crowded), "signature", "left_anti") if crowds else earliest
    mixed = few.withColumn("n", F.count("*").over(Window.partitionBy("signature"))).filter("n > 1 or near")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            parts = part.column("parts")
            row = np.repeat(np.arange(len(parts)), parts.value_lengths().to_numpy())
            start, stop, signature = parts.flatten().flatten()
            texts = [value.encode() for value in part.column("text").to_pylist()]
            content = [texts[k][a:b] for k, a, b in zip(row.tolist(), start.to_pylist(), stop.to_pylist())]
            yield pa.record_batch([part.column("doc_id").take(pa.array(row)), start, signature,
                                   pa.array(content, pa.binary())], ["doc_id", "start", "signature", "content"])

    def contents(some: DataFrame) -> DataFrame:
        return (_beside(rows, listed(some), "parts").filter("parts is not null")
                .mapInArrow(cut, "doc_id long, start int, signature long, content binary"))

    resolved = (contents(mixed).repartition("signature").sortWithinPartitions("signature", "doc_id", "start")
                .mapInArrow(_resolve(length), "doc_id long, start int, stop int"))
    if crowds:
        strings = contents(earliest.join(F.broadcast(crowded), "signature", "left_semi")).mapInArrow(
            _strings(length), "signature long, string long, doc_id long, start int")
        resolved = resolved.union(_repeats(strings, length))
    found = (copies.union(resolved).groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("ranges"))
             .mapInArrow(_joined, "doc_id long, starts array<int>, stops array<int>"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            out = []
            for value, starts, stops in zip(*(part.column(c).to_pylist() for c in ("text", "starts", "stops"))):
                content, starts, stops = (value or "").encode(), starts or [], stops or []
                kept = b"".join(content[a:b] for a, b in zip([0, *stops], [*starts, len(content)]))
                out.append((kept, len(content), len(content) - len(kept), len(starts)))
            kept, *counts = zip(*out)
            yield pa.record_batch([part.column("doc_id"), pa.array(kept, pa.binary()),
                                   *(np.array(c, np.int64) for c in counts)],
                                  ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return _beside(rows, found, "starts").mapInArrow(
        remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
