"""Byte-level byte-pair encoding by ranks, as a tree of joined halves, and decoding up the same kind of tree.

Lowest-rank-first merging has a property that lets encodings be joined: tokens
are the encoding of their bytes exactly if every two neighbours are the encoding
of theirs.  (No merge that crosses a border between tokens can come first, since
it would also come first where only these two are encoded.)  So when two
encodings meet, only a window around the border is encoded again; once the
window's outermost tokens come out as they were, their pairs with the tokens
outside are known to hold, and nothing outside can change.
"""

from __future__ import annotations

import base64
import operator
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.llm.batches import gather, lists, steps

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: The parts of a text that are encoded each by itself.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: No part goes on from a visible character to a blank, so a text can be cut there.
CUT = regex.compile(r"\S(?= )")

#: Bytes in a leaf of the tree, characters split at a time, and tokens in a leaf when decoding.
LEAF_BYTES, SPLIT_CHARS, LEAF_TOKENS = 8, 1 << 20, 4096

#: Parts, and leaves or windows of at most so many bytes, whose ids a task remembers; beyond that it starts afresh.
REMEMBERED, SHORT_BYTES = 400_000, 16


def fold[T](parts: list[T], join: Callable[[T, T], T]) -> T:
    """Joins neighbours, then neighbours of these, until one part is left."""
    while len(parts) > 1:
        parts = [join(*pair) if len(pair) == 2 else pair[0] for pair in batched(parts, 2)]
    return parts[0]


def slices(text: str, size: int = SPLIT_CHARS) -> Iterator[str]:
    """A text in slices that split as the whole does; only a text without blanks has longer ones than ``size``."""
    at = 0
    while len(text) - at > size and (cut := CUT.search(text, at + size)):
        yield text[at : cut.end()]
        at = cut.end()
    yield text[at:]


class TreeBpe:
    """Encodes byte strings by the ranks of tokens, which are their ids too."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.known: dict[str, list[int]] = {}
        self.short: dict[bytes, list[int]] = {}

    def forget(self) -> None:
        self.known.clear()
        self.short.clear()

    def encoded(self, data: bytes) -> list[int]:
        """``merge`` of a leaf or window; short ones come up again and again."""
        if len(data) > SHORT_BYTES:
            return self.merge(data)
        if data not in self.short:
            self.short[data] = self.merge(data)
        return self.short[data]

    def merge(self, data: bytes) -> list[int]:
        """Joins the two neighbours whose bytes have the lowest rank, the leftmost first, as long as there are any."""
        ranks, size = self.ranks, len(data)
        ends, before = list(range(1, size + 1)), list(range(-1, size))
        pairs = [(ranks[data[i : i + 2]], i, i + 2) for i in range(size - 1) if data[i : i + 2] in ranks]
        heapify(pairs)
        while pairs:
            _, start, end = heappop(pairs)
            middle = ends[start]
            if not start < middle < end or ends[middle] != end:
                continue  # one of the two has been merged since
            ends[start], ends[middle], before[end] = end, 0, start
            if end < size and (rank := ranks.get(data[start : ends[end]])) is not None:
                heappush(pairs, (rank, start, ends[end]))
            if start and (rank := ranks.get(data[before[start] : end])) is not None:
                heappush(pairs, (rank, before[start], end))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[data[at : ends[at]]])
            at = ends[at]
        return ids

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbours together."""
        back, ahead = 1, 1
        while True:
            window = self.encoded(b"".join(map(self.tokens.__getitem__, left[-back:] + right[:ahead])))
            left_holds = back >= len(left) or window[0] == left[-back]
            right_holds = ahead >= len(right) or window[-1] == right[ahead - 1]
            if left_holds and right_holds:
                return left[:-back] + window + right[ahead:]
            back, ahead = back if left_holds else 2 * back, ahead if right_holds else 2 * ahead

    def part(self, text: str) -> list[int]:
        """The ids of one part of a text; a part that is a token is that token."""
        data = text.encode()
        if data in self.ranks:
            return [self.ranks[data]]
        return fold([self.encoded(data[i : i + LEAF_BYTES]) for i in range(0, len(data), LEAF_BYTES)], self.join)

    def parts(self, found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, end to end, and the number of ids of each; equal parts are encoded once."""
        if max(len(self.known), len(self.short)) > REMEMBERED:
            self.forget()
        coded = pa.array(found, pa.string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        for text in distinct:
            if text not in self.known:
                self.known[text] = self.part(text)
        ids = [self.known[text] for text in distinct]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat, starts, where = np.fromiter(chain.from_iterable(ids), np.int32), np.cumsum(lengths) - lengths, coded.indices.to_numpy()
        return gather(flat, starts[where], lengths[where]), lengths[where]

    def texts(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text."""
        ids, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        waiting: list[str] = []
        counts: list[tuple[int, int]] = []

        def encode() -> None:
            found, lengths = self.parts(waiting)
            owners = np.repeat(*np.array(counts, np.int64).reshape(-1, 2).T)
            sizes[:] += np.bincount(owners, lengths, len(texts)).astype(np.int64)
            ids.append(found)
            waiting.clear()
            counts.clear()

        for i, text in enumerate(texts.to_pylist()):
            for piece in slices(text):
                found = SPLIT.findall(piece)
                counts.append((i, len(found)))
                waiting += found
                if len(waiting) > SPLIT_CHARS // 4:
                    encode()
        encode()
        return lists(np.concatenate(ids), sizes)

    def bytes(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        leaves = [b"".join(map(self.tokens.__getitem__, leaf)) for leaf in batched(ids, LEAF_TOKENS)]
        return fold(leaves or [b""], operator.add)


@lru_cache(1)
def load(ranks_file: str) -> TreeBpe:
    """The tokens of a file of lines with a token in base64 and its rank, kept by a Python worker from one task to the next."""
    with open(ranks_file, "rb") as f:
        return TreeBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)})


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id and ids (array of int) of every document; the text of special tokens is ordinary text.

    A null or empty text has no ids.  Repeated rows are encoded each; no
    documents give no rows.  Long texts are split in slices, and long parts
    without a border inside take time in proportion to n log n.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_file)
        for batch in steps(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], bpe.texts(batch["text"])], ["doc_id", "ids"])
        # The worker may go on to tasks of another kind.
        bpe.forget()

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, ids and data: the bytes of the ids.  Null or no ids give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                data = pa.array([bpe.bytes(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in part["ids"]], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], data], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")
