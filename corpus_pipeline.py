"""Prepares a corpus for training: filters, deduplicates, cleans and packs the documents of a folder.

Each stage reads what the one before wrote and returns documents with the same
columns; the last returns packed pieces of token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from movielake.llm import line_rules, packing, secret_scan, simhash, suffix_dedup
from movielake.llm.queries import table, tokenizer
from movielake.session import fresh_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves or are mostly boilerplate."""
    return line_rules.keep_content(docs, table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_first(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has too."""
    return suffix_dedup.cut_repeats(docs)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts."""
    return secret_scan.remove_secrets(docs, secret_scan.fit(secret_scan.example_findings(spark)))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024."""
    return packing.pack(docs, tokenizer(packing.TOKENIZER_FILE))


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; each result is written, and read again by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        place = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
