"""One call for each operator, over the whole tables in a folder."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from movielake.llm import byte_bpe, clusters, infill, line_rules, metric_search, packing, quality_model, secret_scan, simhash, suffix_dedup, warc, word_bpe
from movielake.session import fresh_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of documents whose passages of 50 words also stand in another document of smaller doc_id."""
    return suffix_dedup.repeated_passages(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the word-level tokenizer and decoded again: number of ids, digests of ids and text."""
    file = tokenizer(word_bpe.TOKENIZER_FILE)
    decoded = word_bpe.decode(word_bpe.encode(table(spark, folder, "documents"), file), file)
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences of 1024 tokens, with a checksum of its ids."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer(packing.TOKENIZER_FILE), length=1024, end_id=0)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document and whether it is kept; the line model is fitted on labelled documents."""
    docs = table(spark, folder, "documents")
    return line_rules.judge(docs, line_rules.fit(docs, table(spark, folder, "labels")))


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product for every vector whose id is divisible by 50."""
    return metric_search.top_matches(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, looked up in their index and read back."""
    pages = table(spark, folder, "pages")
    place = fresh_folder(spark, "archive")
    warc.archive(pages, place)
    keys = pages.select(warc.key_of(F.col("url"), F.col("page_id")).alias("key"))
    found = warc.read_records(place, warc.locate(spark, place, keys))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents, with their place and score."""
    model = secret_scan.fit(secret_scan.example_findings(spark))
    return secret_scan.findings(table(spark, folder, "documents"), model)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of all ids is held out from learning."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = quality_model.score(docs, quality_model.fit(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form and sizes, and digests of the example and of the text restored from it."""
    examples = infill.transform(table(spark, folder, "documents"), seed="7:")
    digests = [F.sha2("text", 256).alias("output_sha256"), F.sha2(infill.restored(), 256).alias("restored_sha256")]
    return examples.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", *digests)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the byte-level ranks for many languages and decoded again: number of ids, digests of ids and bytes."""
    file = tokenizer(byte_bpe.RANKS_FILE)
    decoded = byte_bpe.decode(byte_bpe.encode(table(spark, folder, "documents"), file), file)
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with its squared distance, the sums of these over the cluster and over all, and a digest of the centroid."""
    assigned, centroids = clusters.cluster(table(spark, folder, "embeddings"), k=8, rounds=10, size=64, scale=1024, seed="3:")
    digests = [(i, sha256(",".join(map(str, row)).encode()).hexdigest()) for i, row in enumerate(centroids.tolist())]
    # One row for each centroid.
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    sums = sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return assigned.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
