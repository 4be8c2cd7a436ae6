"""Passages that documents share, found through a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from movielake.llm.batches import steps
from movielake.llm.words import text_bytes, window_hashes, word_hashes, word_places
from movielake.session import fresh_folder

PASSAGE_WORDS = 50
#: Words by which suffixes are sorted; each passage retains the suffix with the smallest hash of these.
SORTED_WORDS = 20


def minimisers(texts: pa.Array, passage: int, head: int) -> tuple[np.ndarray, ...]:
    """For all texts at once: word counts, word hashes, hashes of ``head`` words, and for every passage start its retained suffix (-1: the passage is cut off by its text's end)."""
    data, offsets = text_bytes(texts)
    starts, ends, counts = word_places(data, offsets)
    words = word_hashes(data, starts, ends)
    heads = window_hashes(words, head)
    # Of equal hashes the first counts, so equal passages retain the same place.
    order = heads & ~np.uint64((1 << 28) - 1) | np.arange(len(heads), dtype=np.uint64)
    span, reach = passage - head + 1, 1
    while reach < span and len(order):
        more = min(reach, span - reach)
        order = np.minimum(order[: max(0, len(order) - more)], order[more:])
        reach += more
    chosen = np.full(len(words), -1, np.int64)
    chosen[: len(order)] = (order & np.uint64((1 << 28) - 1)).astype(np.int64)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    chosen[left < passage] = -1
    return counts, words, heads, chosen


def suffixes(docs: DataFrame, passage: int, head: int) -> DataFrame:
    """head (hash of the suffix's first words), doc_id and word (its place) of every retained suffix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            counts, _, heads, chosen = minimisers(batch["text"], passage, head)
            places = np.unique(chosen[chosen >= 0])
            doc = np.searchsorted(np.cumsum(counts), places, side="right")
            word = places - (np.cumsum(counts) - counts)[doc]
            yield pa.RecordBatch.from_arrays([pa.array(heads[places].view(np.int64)), batch["doc_id"].take(pa.array(doc)), pa.array(word)], ["head", "doc_id", "word"])

    return docs.mapInArrow(run, "head long, doc_id long, word long")


def with_equal_neighbour(sorted_suffixes: DataFrame) -> DataFrame:
    """Rows of a sorted table whose head equals the one before or after.

    ``edge`` marks the first and last row of each partition, which come in any
    case: their neighbours lie in other partitions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at_start = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            head = batch["head"].to_numpy()
            same = np.zeros(len(head) + 1, bool)
            same[1:-1] = head[1:] == head[:-1]
            if held is not None:
                same[0] = held_same
            keep = np.flatnonzero((same[:-1] | same[1:])[:-1])
            if at_start:
                yield edge(batch, 0)
                at_start = False
            yield marked(batch.take(pa.array(keep)), False)
            held, held_same = batch.slice(len(head) - 1), bool(same[-2])
        if held is not None:
            if held_same:
                yield marked(held, False)
            yield edge(held, 0)

    def marked(rows: pa.RecordBatch, is_edge: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(rows.num_rows, is_edge))], ["head", "doc_id", "word", "edge"])

    def edge(rows: pa.RecordBatch, at: int) -> pa.RecordBatch:
        return marked(rows.slice(at, 1), True)

    return sorted_suffixes.mapInArrow(run, "head long, doc_id long, word long, edge boolean")


def occurrences(docs: DataFrame, passage: int, head: int) -> DataFrame:
    """passage (a hash of its words), doc_id and word (its start) of every passage around the suffixes in ``words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            counts, words, _, chosen = minimisers(batch["text"], passage, head)
            first = np.cumsum(counts) - counts
            wanted = np.zeros(len(words) + 1, bool)
            sizes = np.diff(batch["words"].offsets.to_numpy())
            wanted[batch["words"].flatten().to_numpy() + np.repeat(first, sizes)] = True
            wanted[-1] = False
            start = np.flatnonzero(wanted[chosen])
            doc = np.searchsorted(np.cumsum(counts), start, side="right")
            yield pa.RecordBatch.from_arrays([pa.array(window_hashes(words, passage)[start].view(np.int64)), batch["doc_id"].take(pa.array(doc)), pa.array(start - first[doc])], ["passage", "doc_id", "word"])

    return docs.mapInArrow(run, "passage long, doc_id long, word long")


def later_copies(sorted_passages: DataFrame) -> DataFrame:
    """For rows sorted by passage and doc_id: first_id, the smallest doc_id with the passage as far as the partition shows.

    Rows without a smaller one are dropped, save those that share the
    partition's first passage (``open``).  Rows with a null word say with which
    document the first and the last passage of a partition begin.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening = last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            passage, doc = batch["passage"].to_numpy(), batch["doc_id"].to_numpy()
            new = np.diff(passage, prepend=passage[0]) != 0
            new[0] = last is None or passage[0] != last[0]
            begins = np.flatnonzero(new)
            first = np.concatenate([[0 if last is None else last[1]], doc[begins]])[np.cumsum(new)]
            if opening is None:
                opening = passage[0]
                yield summary(passage[0], first[0])
            is_open = passage == opening
            keep = is_open | (first < doc)
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (passage, doc, batch["word"].to_numpy(), first, is_open)], names)
            last = (passage[-1], first[-1])
        if last is not None:
            yield summary(*last)

    names = ["passage", "doc_id", "word", "first_id", "open"]

    def summary(passage: int, first: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([passage], pa.int64()), pa.array([first], pa.int64()), pa.array([None], pa.int64()), pa.array([first], pa.int64()), pa.array([True])], names)

    return sorted_passages.mapInArrow(run, "passage long, doc_id long, word long, first_id long, open boolean")


def repeated_passages(docs: DataFrame, passage: int = PASSAGE_WORDS, head: int = SORTED_WORDS) -> DataFrame:
    """Stretches of each document whose every passage of ``passage`` words also stands in a document of smaller doc_id.

    One row for each stretch: doc_id, word (its first word, from 0), n_words and
    first_ids (the smallest doc_id holding each of its passages).

    Of every run of ``passage`` words one suffix is retained, the one that opens
    with the smallest hash, so equal runs retain equal suffixes.  Sorted over
    the cluster, suffixes that open alike are neighbours.  Around each such
    suffix every window of ``passage`` words is hashed, and a second sort brings
    equal windows together; those that overlap or touch make one stretch.  No two
    texts need to meet in one task for it.

    Null, empty and shorter texts and those without a doc_id share nothing;
    passages repeated only inside one document don't count, nor do repeated rows
    of one doc_id.
    """
    spark = docs.sparkSession

    def written(rows: DataFrame, purpose: str) -> DataFrame:
        folder = fresh_folder(spark, purpose)
        rows.write.parquet(folder)
        return spark.read.parquet(folder)

    texts = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    retained = written(suffixes(texts, passage, head), "suffixes")
    # Sorting by the document too lets a suffix that many documents share span partitions.
    order = ["head", "doc_id", "word"]
    alike = written(with_equal_neighbour(retained.repartitionByRange(*order).sortWithinPartitions(*order)), "neighbours")
    edges = alike.filter("edge")
    across = edges.groupBy("head").agg(F.min(F.struct("doc_id", "word")).alias("a"), F.max(F.struct("doc_id", "word")).alias("b")).filter("a <> b")
    # Two rows for each partition at most.
    matches = alike.filter("not edge").drop("edge").union(edges.drop("edge").join(F.broadcast(across), "head", "left_semi"))
    places = matches.groupBy("doc_id").agg(F.collect_set("word").alias("words"))
    around = written(occurrences(texts.join(places, "doc_id"), passage, head), "passages")
    order = ["passage", "doc_id", "word"]
    copies = written(later_copies(around.repartitionByRange(*order).sortWithinPartitions(*order)), "copies")
    begun = copies.filter("word is null").groupBy("passage").agg(F.min("first_id").alias("begun_id"))
    copies = copies.filter("word is not null").join(F.broadcast(begun), "passage", "left")
    copies = copies.select("doc_id", "word", F.least("first_id", F.when(F.col("open"), F.col("begun_id"))).alias("first_id")).filter("first_id < doc_id")
    by_place = Window.partitionBy("doc_id").orderBy("word")
    apart = F.coalesce(F.col("word") > F.lag("word").over(by_place) + passage, F.lit(True))
    stretches = copies.withColumn("apart", apart.cast("int")).withColumn("stretch", F.sum("apart").over(by_place))
    return stretches.groupBy("doc_id", "stretch").agg(
        F.min("word").alias("word"),
        (F.max("word") - F.min("word") + passage).alias("n_words"),
        F.sort_array(F.collect_set("first_id")).alias("first_ids"),
    ).drop("stretch")


#: A column name that no input has.
SPANS = "repeated stretches of this text"


@F.arrow_udf(StringType())
def without_stretches(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the words in ``spans``, each with the white space after it."""
    kept = []
    for text, cuts in zip(texts, spans, strict=True):
        if not cuts.is_valid:
            kept.append(text.as_py())
            continue
        data, parts, at = text.as_buffer().to_pybytes(), [], 0
        starts, _, _ = word_places(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        starts = np.append(starts, len(data))
        for cut in cuts.as_py():
            parts.append(data[at : starts[cut["word"]]])
            at = starts[cut["word"] + cut["n_words"]]
        kept.append(b"".join([*parts, data[at:]]).decode())
    return pa.array(kept, pa.string())


def cut_repeats(docs: DataFrame, passage: int = PASSAGE_WORDS, head: int = SORTED_WORDS) -> DataFrame:
    """The documents with each repeated stretch cut out, so that a passage stays in the document of smallest doc_id.

    A document of which nothing is left goes; all others keep their columns, and
    n_chars, if there is one, follows the text.
    """
    stretches = F.sort_array(F.collect_list(F.struct("word", "n_words"))).alias(SPANS)
    spans = repeated_passages(docs, passage, head).groupBy("doc_id").agg(stretches)
    marked = docs.join(spans, "doc_id", "left").withColumn("text", without_stretches("text", SPANS))
    left = marked.filter(F.col(SPANS).isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col(SPANS).isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return left.select(docs.columns)
