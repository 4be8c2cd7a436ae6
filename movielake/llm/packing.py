"""Packing of tokenized documents into sequences of one length, by concatenation and cutting."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from movielake.llm.batches import gather, steps
from movielake.llm.pieces import STEP_BYTES, PieceEncoder
from movielake.llm.word_bpe import byte_letters
from movielake.session import fresh_folder

TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level tokenizers split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts whose pieces depend on each other: runs of white space around a blank, or the text of a special token.
WHOLE_TEXT = r"\s\x20(\s|$)|[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|<\|"


class ByteBpe:
    """A byte-level tokenizer file, applied to the distinct pieces of many texts at once."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        of_letter = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(of_letter[x] for x in token): i for token, i in spec["model"]["vocab"].items()}
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(x) for x in ranks]
        # Ids follow the order of the merges, so they serve as ranks.
        self.merges = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokenizer_file = tokenizer_file
        self.by_piece = PieceEncoder(self.encode_pieces)

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pieces that open with one blank are encoded as one text, which is then cut where each ends."""
        joined = pc.match_substring_regex(pieces, r"^ \S").to_numpy(zero_copy_only=False)
        ids = self.merges.encode_to_numpy("".join(pieces.filter(pa.array(joined)).to_pylist()), disallowed_special=()).astype(np.int64)
        ends = np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False)[joined])
        cuts = np.searchsorted(np.cumsum(self.sizes[ids]), ends, side="left") + 1
        lengths, own = np.zeros(len(pieces), np.int64), []
        lengths[joined] = np.diff(cuts, prepend=0)
        for i in np.flatnonzero(~joined).tolist():
            own.append(self.merges.encode_ordinary(pieces[i].as_py()))
            lengths[i] = len(own[-1])
        starts = np.zeros(len(pieces), np.int64)
        starts[joined] = cuts - lengths[joined]
        starts[~joined] = len(ids) + np.cumsum(lengths[~joined]) - lengths[~joined]
        ids = np.concatenate([ids, np.fromiter((x for found in own for x in found), np.int64)])
        return gather(ids, starts, lengths), lengths

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's own tokenizer, for the few texts that can't be cut into pieces."""
        tokenizer = Tokenizer.from_file(self.tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def texts(self, texts: pa.Array) -> pa.ListArray:
        whole = pc.match_substring_regex(texts, WHOLE_TEXT)
        ids = self.by_piece.texts(pc.if_else(whole, "", texts))
        if not pc.any(whole).as_py():
            return ids
        return pa.array([self.tokenizer.encode(text, add_special_tokens=False).ids if alone else found.values for text, alone, found in zip(texts.to_pylist(), whole.to_pylist(), ids, strict=True)], pa.list_(pa.int32()))


@lru_cache(2)
def load(tokenizer_file: str) -> ByteBpe:
    """The tokenizer of a file, kept by a Python worker from one task to the next."""
    return ByteBpe(tokenizer_file)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """The ids of every document with ``end_id`` after them, and where they start among those of their partition.

    Columns: part, part_start, doc_id, n_tokens, ids (four bytes each, little-endian).  A null text is an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, start = load(tokenizer_file), 0
        for batch in steps(batches, "text", STEP_BYTES):
            ids = tokenizer.texts(batch["text"])
            offsets, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
            lengths = np.diff(offsets) + 1
            starts = start + np.cumsum(lengths) - lengths
            start = int(starts[-1] + lengths[-1])
            rows = [np.append(flat[a:b], end_id).astype("<u4").tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["part"], pa.array(starts), batch["doc_id"], pa.array(lengths.astype(np.int64)), pa.array(rows, pa.binary())], ["part", "part_start", "doc_id", "n_tokens", "ids"])
        # The worker may go on to tasks of another kind.
        tokenizer.by_piece.forget()

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.spark_partition_id().alias("part"))
    return texts.mapInArrow(run, "part int, part_start long, doc_id long, n_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Lays the ids of all documents end to end and cuts them into sequences of ``length``.

    The first pass tokenizes each partition and writes the ids with their start
    inside the partition.  Running sums over the partitions' totals (one row for
    each partition) then place every document in the whole corpus, and the
    second pass cuts documents where a sequence ends.  Only the last sequence
    can need padding.

    One row for each piece: doc_id, start (ids of its document before it),
    length, doc_tokens, sequence_id, offset (in the sequence) and ids (four
    bytes each, little-endian).  An empty or null text still has ``end_id``;
    repeated rows are packed as often as they occur; no documents give no rows.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "tokens")
    tokenize(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each partition of the input: small whatever the partitions hold.
    bases = totals.select("part", before.alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").select("doc_id", "n_tokens", (F.col("base") + F.col("part_start")).alias("at"), "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "ids"):
            at, sizes = batch["at"].to_numpy(), batch["n_tokens"].to_numpy()
            first = at // length
            counts = (at + sizes - 1) // length - first + 1
            doc = np.repeat(np.arange(len(at)), counts)
            sequence = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = np.maximum(at[doc], sequence * length)
            end = np.minimum(at[doc] + sizes[doc], (sequence + 1) * length)
            start = begin - at[doc]
            ids = [memoryview(x.as_buffer()) for x in batch["ids"]]
            pieces = [bytes(ids[d][4 * s : 4 * (s + n)]) for d, s, n in zip(doc.tolist(), start.tolist(), (end - begin).tolist(), strict=True)]
            columns = [batch["doc_id"].take(pa.array(doc)), *map(pa.array, (start, end - begin, sizes[doc], sequence, begin - sequence * length)), pa.array(pieces, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return placed.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
