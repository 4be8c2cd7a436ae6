"""Near-duplicate documents by SimHash fingerprints, linked through the anchors of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.llm.batches import steps
from movielake.llm.components import components
from movielake.llm.words import SPACE
from movielake.session import fresh_folder

SHINGLE_WORDS, MAX_BITS = 4, 4
HASH_SEED = 42
#: Shingles hashed in one step, so that a very long text needs little more memory than itself.
STEP_SHINGLES = 1 << 14


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits over the hashes of a text's shingles, repeats included; 0 without words."""
    data = np.frombuffer(text.encode().lower().strip(), np.uint8)
    if not len(data):
        return 0
    space = SPACE[data]
    one_blank = np.where(space, np.uint8(32), data)[~(space & np.append(False, space[:-1]))]
    joined, blanks = one_blank.tobytes(), np.flatnonzero(one_blank == 32)
    n = max(1, len(blanks) + 2 - shingle)
    starts, ends = np.append(0, blanks + 1)[:n], np.append(blanks, len(joined))[-n:]
    counts = np.zeros(64, np.int64)
    for at in range(0, n, STEP_SHINGLES):
        places = zip(starts[at : at + STEP_SHINGLES].tolist(), ends[at : at + STEP_SHINGLES].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in places], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every document; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            found = np.array([fingerprint(text, shingle) for text in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


#: Two fingerprints that differ in at most 5 bits differ in at most one bit of one of these three windows (first bit, bits).
WINDOWS = ((0, 22), (22, 21), (43, 21))
MOST_BITS = 5


def flips(width: int, most: int) -> np.ndarray:
    """All values of ``width`` bits with at most ``most`` of them set, fewest first."""
    return np.array([sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(width), n)], np.uint64)


def is_anchor(values: np.ndarray) -> np.ndarray:
    """Whether the lowest 15 bits are a word of the perfect Hamming code, all of whose words and neighbours cover every value once."""
    syndrome = np.zeros(1 << 15, np.uint8)
    for bit in range(15):
        syndrome[np.arange(1 << 15) >> bit & 1 == 1] ^= bit + 1
    return syndrome[(values & np.uint64(0x7FFF)).astype(np.int64)] == 0


def anchored(prints: DataFrame) -> DataFrame:
    """Every (fingerprint, first_id) once for each anchor within the covering radius (1) plus one bit, for each window.

    ``home`` marks the nearest anchor, of which each window has one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                bits = part["fingerprint"].to_numpy().view(np.uint64)
                for number, (first, width) in enumerate(WINDOWS):
                    value = bits >> np.uint64(first) & np.uint64((1 << width) - 1)
                    masks = flips(width, 2)
                    near = value[:, None] ^ masks
                    row, mask = np.nonzero(is_anchor(near))
                    anchor = near[row, mask].astype(np.int64) | number << 32
                    # Covered by one of the 15 code bits or none; a free bit never leads to the nearest anchor.
                    home = np.diff(row, prepend=-1) != 0
                    taken = pa.array(row)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), part["fingerprint"].take(taken), part["first_id"].take(taken), pa.array(home)], ["anchor", "fingerprint", "first_id", "home"])

    return prints.mapInArrow(run, "anchor long, fingerprint long, first_id long, home boolean")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    Two documents are linked when their fingerprints differ in at most
    ``max_bits`` bits (5 at most); component_id is the smallest doc_id that
    links lead to, the document's own included.

    Equal fingerprints are one candidate.  Each goes to its nearest anchor in
    three windows of its bits and to all anchors that a linked fingerprint can
    have as nearest one; only fingerprints that meet at an anchor are compared.

    Texts without words (null and empty ones) share fingerprint zero and so a
    component.  Repeated rows come back each.  No rows give no rows.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be from 0 to {MOST_BITS}")
    spark = docs.sparkSession
    folder = fresh_folder(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(folder)
    marked = spark.read.parquet(folder)
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    folder = fresh_folder(spark, "anchors")
    anchored(distinct).write.parquet(folder)
    members = spark.read.parquet(folder)
    a, b = members.filter("home").drop("home").alias("a"), members.drop("home").alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    met = (F.col("a.anchor") == F.col("b.anchor")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near
    links = a.join(b, met).select(F.col("a.first_id").alias("a"), F.col("b.first_id").alias("b"))
    roots = components(links)
    groups = distinct.join(roots, distinct.first_id == roots.node, "left").select("fingerprint", F.coalesce("root", "first_id").alias("component_id"))
    return marked.join(groups, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without those that have a near duplicate of smaller doc_id in their component.

    Rows that share a doc_id are one document, and stay or go together; rows without one stay.
    """
    copies = near_duplicates(docs, shingle, max_bits).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
