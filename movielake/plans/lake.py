"""The batch job that builds the whole lake, and the quality gate in front of it.

Order: the title dimension is computed and checked first; an empty title
dimension stops the run before any table is replaced.  Then the TMDB staging
table, the details dimension, the two facts, credits and people are written.
Facts, credits and people are built from the tables just written, so each
stage starts from a materialized table rather than the whole lineage, and a
lost executor only repeats work of the current stage.

Every table is replaced as a whole by a new version: readers see the old table
until the new one is complete, and never an unfinished one, so a stopped run that
is started again with the same arguments ends with exactly the tables of one
uninterrupted run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from movielake.config import Scope
from movielake.plans import movies as M
from movielake.schemas import LAKE_TABLE_ORDER, QUARANTINE_SCHEMA
from movielake.sinks.tables import read_parquet_table, read_table, table_path, write_parquet, write_table
from movielake.sources.documents import (
    DOCUMENT_FIELDS,
    document_elements,
    quarantine_rows,
    staging_rows,
    typed_elements,
)
from movielake.sources.dumps import malformed_counts, raw_columns
from movielake.sources.inputs import Inputs

log = logging.getLogger(__name__)


class EmptyTitlesError(RuntimeError):
    """The title dimension for the requested scope has no rows."""


@dataclass
class LakeBuild:
    """Result of one build: the written tables' row counts and input quality counts."""

    table_rows: DataFrame
    metrics: dict[str, dict] = field(default_factory=dict)


def require_rows(df: DataFrame, name: str) -> None:
    """Fail when ``df`` has no row; only the first row is ever computed."""
    if df.isEmpty():
        raise EmptyTitlesError(f"{name} has no rows for this scope; nothing was written")


def observed_dump(inputs: Inputs, table: str) -> tuple[DataFrame, Observation]:
    """A dump's declared columns, counting rows and malformed numbers as they are read."""
    observation = Observation(f"{table}_quality")
    raw = raw_columns(inputs.raw(table), table)
    return raw.observe(observation, F.count(F.lit(1)).alias("rows"), *malformed_counts(raw, table)), observation


def _has_issue(field_name: str):
    return F.exists("issues", lambda issue: issue["field"] == F.lit(field_name))


def typed_documents(docs: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    """Typed document elements, counting broken documents and mistyped fields as they are parsed."""
    files = Observation("documents_quality")
    elements = document_elements(docs).observe(
        files,
        F.count(F.lit(1)).alias("objects"),
        F.sum((~F.col("parsed")).cast("long")).alias("unparsable_documents"),
    )
    fields = Observation("document_fields_quality")
    typed = typed_elements(elements).observe(
        fields,
        F.sum((F.col("id").isNull() & (F.col("element") > 0)).cast("long")).alias("objects_without_id"),
        *[F.sum(_has_issue(f).cast("long")).alias(f"mistyped_{f}") for f, _, _ in DOCUMENT_FIELDS],
    )
    return typed, files, fields


QUARANTINE_TABLE = "tmdb_quarantine"


def stage_documents(inputs: Inputs, output_root: str) -> tuple[int, Observation, Observation]:
    """Write the TMDB staging table and, next to it, the quarantine of documents
    and objects that could not be loaded whole.  Returns the staging row count.

    Documents are parsed once; the typed elements are kept for both writes.
    """
    typed, files_obs, fields_obs = typed_documents(inputs.documents())
    typed = typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        count = write_counted(staging_rows(typed.where(F.col("id").isNotNull())), output_root, "tmdb_movies")
        write_parquet(quarantine_rows(typed), table_path(output_root, QUARANTINE_TABLE))
    finally:
        typed.unpersist()
    return count, files_obs, fields_obs


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_parquet_table(spark, table_path(root, QUARANTINE_TABLE), QUARANTINE_SCHEMA)


def write_counted(df: DataFrame, root: str, name: str, **options) -> int:
    """Write a lake table and return its row count, counted while writing."""
    observation = Observation(f"{name}_rows")
    write_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), root, name, **options)
    return int(observation.get["rows"])


def build_lake(
    inputs: Inputs,
    output_root: str,
    scope: Scope = Scope(),
    replace_partitions_only: bool = False,
    credits_folder_per_title: bool = False,
) -> LakeBuild:
    """Build and write the seven lake tables for ``scope`` under ``output_root``.

    ``replace_partitions_only`` replaces only the region and year partitions
    this run writes in the four partitioned tables, so loading another year
    keeps earlier ones.  ``credits_folder_per_title`` writes one credits
    folder per movie instead of id-clustered files.
    """
    spark = inputs.spark
    observations: dict[str, Observation] = {}

    titles = M.movies_titles(inputs.raw("title_basics"), inputs.raw("title_akas"), scope)
    titles = titles.persist(StorageLevel.MEMORY_AND_DISK)
    rows: dict[str, int] = {}
    try:
        require_rows(titles, "movies_titles")
        rows["movies_titles"] = write_counted(
            titles, output_root, "movies_titles", replace_partitions_only=replace_partitions_only
        )
    finally:
        titles.unpersist()
    titles = read_table(spark, output_root, "movies_titles")

    rows["tmdb_movies"], files_obs, fields_obs = stage_documents(inputs, output_root)
    observations["documents"], observations["document_fields"] = files_obs, fields_obs
    tmdb = read_table(spark, output_root, "tmdb_movies")

    basics, observations["title_basics"] = observed_dump(inputs, "title_basics")
    akas, observations["title_akas"] = observed_dump(inputs, "title_akas")
    details = M.movies_titles_details(basics, akas, tmdb, scope)
    rows["movies_titles_details"] = write_counted(
        details, output_root, "movies_titles_details", replace_partitions_only=replace_partitions_only
    )

    ratings_raw, observations["title_ratings"] = observed_dump(inputs, "title_ratings")
    rows["movies_ratings"] = write_counted(
        M.movies_ratings(titles, ratings_raw, tmdb),
        output_root,
        "movies_ratings",
        replace_partitions_only=replace_partitions_only,
    )
    rows["movies_finances"] = write_counted(
        M.movies_finances(titles, tmdb), output_root, "movies_finances", replace_partitions_only=replace_partitions_only
    )

    principals, observations["title_principals"] = observed_dump(inputs, "title_principals")
    crew = M.movies_principal_crew(principals, titles)
    if credits_folder_per_title:
        rows["movies_principal_crew"] = write_counted(
            crew, output_root, "movies_principal_crew", partition_by=["imdb_title_id"]
        )
    else:
        rows["movies_principal_crew"] = write_counted(
            crew, output_root, "movies_principal_crew", sort_by=["imdb_title_id", "ordering"]
        )
    crew = read_table(spark, output_root, "movies_principal_crew")

    names, observations["name_basics"] = observed_dump(inputs, "name_basics")
    rows["movies_crew_names"] = write_counted(M.movies_crew_names(names, crew), output_root, "movies_crew_names")

    metrics = {name: dict(obs.get) for name, obs in observations.items()}
    for name, values in metrics.items():
        log.info("input quality %s: %s", name, values)
    counts = spark.createDataFrame([(n, rows[n]) for n in LAKE_TABLE_ORDER], "table_name string, rows bigint")
    return LakeBuild(counts, metrics)


def non_empty_report(spark: SparkSession, root: str) -> DataFrame:
    """Per lake table, whether it holds at least one row."""
    flags = [(name, not read_table(spark, root, name).isEmpty()) for name in LAKE_TABLE_ORDER]
    return spark.createDataFrame(flags, "table_name string, has_rows boolean")


def register_views(spark: SparkSession, root: str) -> None:
    """Expose the seven written tables to SQL under their own names."""
    for name in LAKE_TABLE_ORDER:
        read_table(spark, root, name).createOrReplaceTempView(name)


def load_titles(inputs: Inputs, output_root: str, scope: Scope, replace_partitions_only: bool = False) -> None:
    """Build and write only the title dimension for ``scope``.

    With ``replace_partitions_only`` the region and year partitions of this
    scope are replaced and all others stay, so years can be loaded one by one
    and reloading a year is idempotent.
    """
    titles = M.movies_titles(inputs.raw("title_basics"), inputs.raw("title_akas"), scope)
    titles = titles.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        require_rows(titles, "movies_titles")
        write_table(titles, output_root, "movies_titles", replace_partitions_only)
    finally:
        titles.unpersist()
