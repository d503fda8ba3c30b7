"""Packing tokenised documents into training sequences of bounded length.

Documents stay in order, and every task packs its own stretch of them. Windows
are cut by dynamic programming where padding plus the cost of cutting a document
is least; a monotone queue finds the best earlier cut for each place. Cuts at
document ends are free, cuts at sentence ends cheap, others dear.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cairn.llm.arrow_text import slices

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
# Inside sentences, one possible cut in so many tokens.
GRID = 16
SENTENCE_CUT, WORD_CUT = 4, 24
PACKED_BYTES = 8 << 20
MOST_CACHED = 400_000


class Tokens(dict):
    """Token ids, as little-endian bytes, of text pieces that follow a space.

    The vocabulary splits text before a space that follows a visible character,
    so such pieces can be encoded apart and their ids be kept for the next time.
    """

    def __init__(self, vocabulary: bytes, ranks: bytes):
        super().__init__()
        import tiktoken
        from tokenizers import Tokenizer

        by_bytes = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=by_bytes, special_tokens={})
        self.full = Tokenizer.from_str(vocabulary.decode())
        special = [token.content for token in self.full.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.ends_sentence = np.zeros(self.full.get_vocab_size(), bool)
        for token, rank in by_bytes.items():
            self.ends_sentence[rank] = token[-1:] in b".!?\n"

    def encode(self, piece: str) -> bytes:
        if self.special and self.special.search(piece):  # these count as one token each
            ids = self.full.encode(piece, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_ordinary(piece)
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MOST_CACHED:
            self.clear()
        ids = self.encode(" " + piece)
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def document(self, text: str) -> bytes:
        if _SPACE_RUN.search(text):
            first, *rest = _BEFORE_SPACE.split(text)
            return self.encode(first) + b"".join([self[piece[1:]] for piece in rest])
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


_SPACE_RUN = re.compile(r"\s ")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
_tokens: dict[int, Tokens] = {}


def cut_windows(ends_sentence: np.ndarray, document_ends: np.ndarray, size: int) -> list[int]:
    """Where to cut a stretch of tokens into windows of at most ``size``: the ends of the windows.

    Least sum of padding up to ``size`` and cutting costs over all document ends,
    all sentence ends, and every ``GRID``-th token.
    """
    total = len(ends_sentence)
    grid = max(1, min(GRID, size // 2))
    kind = 1 + ends_sentence.astype(np.int64)
    kind[document_ends - 1] = 3
    offered = kind > 1
    offered[grid - 1::grid] = True
    offered[-1] = True
    places = (np.flatnonzero(offered) + 1).tolist()
    costs = np.array([0, WORD_CUT, SENTENCE_CUT, 0])[kind[offered]].tolist()
    came_from = [0] * len(places)
    queue = deque([(0, 0, -1)])  # cost of the best cuts up to a place, plus the place; the place; its number
    for number, place in enumerate(places):
        while place - queue[0][1] > size:
            queue.popleft()
        least, _, came_from[number] = queue[0]
        value = least + size + costs[number]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, number))
    cuts, number = [], len(places) - 1
    while number >= 0:
        cuts.append(places[number])
        number = came_from[number]
    return cuts[::-1]


def _without_padding(start: int, stop: int, size: int) -> list[int]:
    """The last window's ends: cut into powers of two, which need no padding."""
    ends = []
    while start < stop:
        start += size if stop - start >= size else 1 << (stop - start).bit_length() - 1
        ends.append(start)
    return ends


def pack(documents: DataFrame, *, tokenizer_dir: str | None = None, text: str = "text", row_id: str = "doc_id",
         size: int = 1024, end_token: int = 0) -> DataFrame:
    """The pieces of documents that make up the packed sequences.

    A document is its token ids and then ``end_token``; a null text has only that.
    Each id lies in exactly one piece. Returns for each piece ``doc_id``, ``start``
    and ``length`` in the document, a checksum of its ids, the document's number
    of tokens, and ``sequence_id`` and ``offset`` in the sequence. The files of
    ``tokenizer_dir`` (by default the folder in TOKENIZER_DIR) are read here and sent
    to the tasks. Ids of sequences depend on how the input is split into tasks.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    vocabulary = documents.sparkSession.sparkContext.broadcast(tuple(files))
    last = np.array([end_token], "<u4").tobytes()

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The worker process serves many tasks; what it has encoded stays useful.
        key = zlib.crc32(vocabulary.value[0])
        tokens = _tokens.get(key) or _tokens.setdefault(key, Tokens(*vocabulary.value))
        sequence = TaskContext.get().partitionId() << 33
        for part in slices(batches, "text", PACKED_BYTES):
            encoded = [tokens.document(value or "") + last for value in part.column("text").to_pylist()]
            content = b"".join(encoded)
            lengths = np.array([len(ids) // 4 for ids in encoded])
            del encoded
            ends = np.cumsum(lengths)
            windows = cut_windows(tokens.ends_sentence[np.frombuffer(content, "<u4")], ends, size)
            begin = windows[-2] if len(windows) > 1 else 0
            windows = np.array(windows[:-1] + _without_padding(begin, windows[-1], size))
            stops = np.union1d(windows, ends)
            starts = np.append(0, stops[:-1])
            document = np.searchsorted(ends, starts, "right")
            window = np.searchsorted(windows, starts, "right")
            view = memoryview(content)
            sums = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(starts.tolist(), stops.tolist())]
            yield pa.record_batch(
                [part.column("doc_id").take(pa.array(document)), starts - (ends - lengths)[document], stops - starts,
                 pa.array(sums, pa.int64()), lengths[document], sequence + window,
                 starts - np.append(0, windows)[window]],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            sequence += len(windows)

    rows = documents.select(documents[row_id].cast("long").alias("doc_id"), documents[text].alias("text"))
    return rows.mapInArrow(pack_task, PIECES)
