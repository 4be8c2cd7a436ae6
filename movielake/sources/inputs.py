"""All raw inputs of the lake under one root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from movielake.schemas import FEED_SCHEMA
from movielake.sources.documents import read_document_folder, read_landed_documents
from movielake.sources.dumps import Dumps


class Inputs:
    """The dumps, the movie documents and the rating feed.

    By default every input is a landed table under ``root``:
    ``<root>/<dump>.parquet``, ``<root>/tmdb_docs.parquet`` and
    ``<root>/rating_updates.parquet``.  ``layout="tsv"`` reads the dumps as
    gzipped text instead, ``dump_paths`` points single dumps elsewhere (a
    folder or glob of shards reads in parallel), and ``documents_folder``
    reads the documents straight from a folder of JSON files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: str = "landed",
        documents_folder: str | None = None,
        feed_path: str | None = None,
        dump_paths: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dumps = Dumps(spark, self.root, layout, dump_paths)
        self.documents_folder = documents_folder
        self.feed_path = feed_path or f"{self.root}/rating_updates.parquet"

    def raw(self, table: str) -> DataFrame:
        return self.dumps.raw(table)

    def documents(self) -> DataFrame:
        if self.documents_folder:
            return read_document_folder(self.spark, self.documents_folder)
        return read_landed_documents(self.spark, f"{self.root}/tmdb_docs.parquet")

    def feed(self) -> DataFrame:
        return self.spark.read.schema(FEED_SCHEMA).parquet(self.feed_path)

    def archive(self) -> DataFrame:
        """Readings of the years before the feed; they have no landing time."""
        schema = T.StructType([field for field in FEED_SCHEMA if field.name != "landed_at"])
        return self.spark.read.schema(schema).parquet(f"{self.root}/rating_archive.parquet")
