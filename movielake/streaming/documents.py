"""Streaming ingest of movie documents as they land in a folder.

Each micro-batch parses its new files with the batch document reader and
appends the staging rows (and the quarantine rows of broken files) to
changelog tables, one partition per micro-batch, so a replayed batch replaces
its own output.  The stream source records which files it has read in its
checkpoint, and the view keeps each file name from the first batch that
read it, so a file landing twice is loaded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from movielake.schemas import DOCUMENTS_SCHEMA
from movielake.sources.documents import document_elements, quarantine_rows, staging_rows, typed_elements
from movielake.streaming.changelog import run_available


def read_document_stream(spark: SparkSession, landing: str, named_by_folder: bool = False,
                         max_files_per_trigger: int | None = None, bundled: bool = False) -> DataFrame:
    """Newly landed files as ``(file_name, body, landed_at)``.

    With ``named_by_folder`` each file sits in a ``file_name=<name>`` folder
    and keeps that name; otherwise its path is its name.  With ``bundled`` the
    documents land as Parquet files that hold these three columns for many
    documents each, since listing and opening a file takes far longer than
    reading one document.
    """
    if bundled:
        reader = spark.readStream.schema(DOCUMENTS_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(landing)
    schema = "value string, file_name string" if named_by_folder else "value string"
    reader = spark.readStream.schema(schema).option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.format("text").load(landing)
    name = F.col("file_name") if named_by_folder else F.col("_metadata.file_path")
    return files.select(
        name.alias("file_name"), F.col("value").alias("body"), F.col("_metadata.file_modification_time").alias("landed_at")
    )


def ingest_writer(staging_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        typed = typed_elements(document_elements(batch)).persist()
        try:
            tag = F.lit(batch_id).cast("long")
            loaded = typed.where(F.col("id").isNotNull())
            rows = loaded.select("file_name", *staging_rows(loaded).columns)
            for df, path in ((rows, staging_path), (quarantine_rows(typed), quarantine_path)):
                (
                    df.withColumn("batch_id", tag)
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .parquet(path)
                )
        finally:
            typed.unpersist()

    return write


def run_document_ingest(spark: SparkSession, landing: str, staging_path: str, quarantine_path: str,
                        checkpoint: str, named_by_folder: bool = False,
                        max_files_per_trigger: int | None = None, bundled: bool = False) -> None:
    stream = read_document_stream(spark, landing, named_by_folder, max_files_per_trigger, bundled)
    run_available(stream, ingest_writer(staging_path, quarantine_path), checkpoint, "append")


def first_load_only(log: DataFrame) -> DataFrame:
    """Rows of each file name from the earliest batch that loaded it."""
    first = F.min("batch_id").over(Window.partitionBy("file_name"))
    return log.withColumn("_first", first).where(F.col("batch_id") == F.col("_first")).drop("_first", "batch_id")


def ingested_rows(spark: SparkSession, staging_path: str) -> DataFrame:
    schema = (
        "file_name string, id bigint, imdb_id string, revenue bigint, budget bigint, overview string, "
        "popularity double, release_date string, status string, vote_average double, vote_count bigint, "
        "batch_id bigint"
    )
    return first_load_only(spark.read.schema(schema).parquet(staging_path))
