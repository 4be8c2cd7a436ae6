"""Reader for the movie documents of the second catalogue.

Documents arrive as files in a landing folder, or as a landed table of
``(file_name, body, landed_at)``.  A body is one JSON value: an object is one
movie, a top-level array holds one movie per element.  Bodies are parsed once
into Spark's VARIANT type, so the shape and the JSON type of every field can
be checked without leaving the JVM.  A field whose JSON type does not match
its declared type is null (and reported); the other fields of the object stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from movielake.functions.json import with_json_value
from movielake.schemas import DOCUMENTS_SCHEMA

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Fields of a movie document with their JSON kind and the Spark type they load as.
DOCUMENT_FIELDS: list[tuple[str, str, str]] = [
    ("imdb_id", "string", "string"),
    ("title", "string", "string"),
    ("revenue", "integer", "bigint"),
    ("budget", "integer", "bigint"),
    ("overview", "string", "string"),
    ("popularity", "number", "double"),
    ("release_date", "string", "string"),
    ("status", "string", "string"),
    ("vote_average", "number", "double"),
    ("vote_count", "integer", "bigint"),
    ("runtime", "integer", "int"),
]

# The staging table's ten columns, in order.
STAGING_COLUMNS = [
    "id",
    "imdb_id",
    "revenue",
    "budget",
    "overview",
    "popularity",
    "release_date",
    "status",
    "vote_average",
    "vote_count",
]


def read_document_folder(spark: SparkSession, path: str) -> DataFrame:
    """Each file of a folder as one row ``(file_name, body, landed_at)``.

    ``landed_at`` is the file's modification time, the moment it landed.
    """
    files = spark.read.format("text").option("wholetext", True).option("recursiveFileLookup", True).load(path)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def read_landed_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(path)


def distinct_files(docs: DataFrame) -> DataFrame:
    """One row per file: a file that was landed twice is the same copy."""
    return docs.dropDuplicates(["file_name"])


def _type_of(elem: str, field: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get({elem}, '$.{field}'))")


def _is_kind(type_col: Column, kind: str) -> Column:
    if kind == "integer":
        return type_col.isin(*INTEGER_TYPES)
    if kind == "number":
        return type_col.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | type_col.startswith("DECIMAL")
    return type_col == F.lit("STRING")


def document_elements(docs: DataFrame) -> DataFrame:
    """One row per movie object, with parse status.

    Columns: ``file_name, landed_at, parsed`` (false for an empty or broken
    body, which then has one row with ``element`` 0), ``element`` (1-based
    position in a top-level array, 1 for a single object) and ``_elem``, the
    object as a variant.
    """
    parsed = with_json_value(distinct_files(docs), F.col("body"), "_doc").select("file_name", "landed_at", "_doc")
    elements = F.when(F.col("_doc").isNull(), F.array(F.lit(None).cast("variant"))).otherwise(
        F.coalesce(F.expr("try_variant_get(_doc, '$', 'array<variant>')"), F.array(F.col("_doc")))
    )
    exploded = parsed.select(
        "file_name",
        "landed_at",
        F.col("_doc").isNotNull().alias("parsed"),
        F.posexplode(elements).alias("_pos", "_elem"),
    )
    return exploded.select(
        "file_name",
        "landed_at",
        "parsed",
        F.when(F.col("parsed"), F.col("_pos") + 1).otherwise(F.lit(0)).cast("int").alias("element"),
        "_elem",
    )


def typed_elements(elements: DataFrame) -> DataFrame:
    """Typed fields of every object plus the list of its problems.

    ``issues`` holds ``(reason, field)`` pairs: ``unparsable`` for a body
    that is not JSON (its one row has element 0 and no fields), ``no_id``
    when ``id`` is not a JSON integer, and ``mistyped`` for each field whose
    JSON type is wrong.  Both the staging rows and the quarantine come from
    this one pass over the parsed documents.
    """
    id_type = _type_of("_elem", "id")
    types = elements.select(
        "file_name",
        "landed_at",
        "element",
        "parsed",
        "_elem",
        id_type.alias("_t_id"),
        *[_type_of("_elem", f).alias(f"_t_{f}") for f, _, _ in DOCUMENT_FIELDS],
    )
    values = [
        F.when(_is_kind(F.col(f"_t_{f}"), kind), F.expr(f"try_variant_get(_elem, '$.{f}', '{spark_type}')")).alias(f)
        for f, kind, spark_type in DOCUMENT_FIELDS
    ]
    unparsable = F.when(
        ~F.col("parsed"), F.struct(F.lit("unparsable").alias("reason"), F.lit(None).cast("string").alias("field"))
    )
    no_id = F.when(
        F.col("parsed") & ~F.coalesce(F.col("_t_id").isin(*INTEGER_TYPES), F.lit(False)),
        F.struct(F.lit("no_id").alias("reason"), F.lit(None).cast("string").alias("field")),
    )
    mistyped = [
        F.when(
            F.col(f"_t_{f}").isNotNull() & (F.col(f"_t_{f}") != "VOID") & ~_is_kind(F.col(f"_t_{f}"), kind),
            F.struct(F.lit("mistyped").alias("reason"), F.lit(f).alias("field")),
        )
        for f, kind, _ in DOCUMENT_FIELDS
    ]
    genre_names = F.filter(
        F.transform(
            F.expr("try_variant_get(_elem, '$.genres', 'array<variant>')"),
            lambda g: F.try_variant_get(g, "$.name", "string"),
        ),
        lambda n: n.isNotNull(),
    )
    return types.select(
        "file_name",
        "element",
        "landed_at",
        F.when(F.col("_t_id").isin(*INTEGER_TYPES), F.expr("try_variant_get(_elem, '$.id', 'bigint')")).alias("id"),
        *values,
        genre_names.alias("genre_names"),
        F.filter(F.array(unparsable, no_id, *mistyped), lambda x: x.isNotNull()).alias("issues"),
    )


SCAN_COLUMNS = [
    "file_name",
    "element",
    "landed_at",
    "id",
    "imdb_id",
    "title",
    "revenue",
    "budget",
    "overview",
    "popularity",
    "release_date",
    "status",
    "vote_average",
    "vote_count",
    "runtime",
    "genre_names",
]


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per loadable movie object: every object with an integer id."""
    typed = typed_elements(document_elements(docs))
    return typed.where(F.col("id").isNotNull()).select(*SCAN_COLUMNS)


def quarantine_rows(typed: DataFrame) -> DataFrame:
    """``file_name, element, reason, field`` for every problem of typed elements."""
    flagged = typed.select("file_name", "element", F.explode("issues").alias("issue"))
    return flagged.select("file_name", "element", "issue.reason", "issue.field")


def quarantine(docs: DataFrame) -> DataFrame:
    """Files and objects that could not be loaded whole, with the reason.

    ``(file, 0, unparsable, null)`` for a body that is not JSON;
    ``(file, element, no_id, null)`` for an object without an integer id;
    ``(file, element, mistyped, field)`` for each field of the wrong JSON type.
    """
    return quarantine_rows(typed_elements(document_elements(docs)))


def staging_rows(scanned: DataFrame) -> DataFrame:
    """The staging table's ten columns from scanned objects; no deduplication."""
    return scanned.select(*STAGING_COLUMNS)
