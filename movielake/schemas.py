"""Declared schemas: the raw dumps, their typed form, the documents and the lake tables.

Dumps are read as text and typed by column name, so a dump with extra or
reordered columns still binds correctly.  Each typed column says how its text
is read: ``text`` keeps the value (null tokens become null), ``int`` accepts
plain digits with an optional sign that fit a 32-bit integer, ``rating``
accepts digits with at most one decimal point.
"""

from __future__ import annotations

from pyspark.sql import types as T

# (column, kind) per dump, in the dump's header order.
DUMP_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "title_basics": [
        ("tconst", "text"),
        ("titleType", "text"),
        ("primaryTitle", "text"),
        ("originalTitle", "text"),
        ("isAdult", "int"),
        ("startYear", "int"),
        ("endYear", "int"),
        ("runtimeMinutes", "int"),
        ("genres", "text"),
    ],
    "title_akas": [
        ("titleId", "text"),
        ("ordering", "int"),
        ("title", "text"),
        ("region", "text"),
        ("language", "text"),
        ("types", "text"),
        ("attributes", "text"),
        ("isOriginalTitle", "int"),
    ],
    "title_ratings": [
        ("tconst", "text"),
        ("averageRating", "rating"),
        ("numVotes", "int"),
    ],
    "title_principals": [
        ("tconst", "text"),
        ("ordering", "int"),
        ("nconst", "text"),
        ("category", "text"),
        ("job", "text"),
        ("characters", "text"),
    ],
    "name_basics": [
        ("nconst", "text"),
        ("primaryName", "text"),
        ("birthYear", "int"),
        ("deathYear", "int"),
        ("primaryProfession", "text"),
        ("knownForTitles", "text"),
    ],
}

# Columns whose equal values mark copies of one dump row.
DUMP_KEYS: dict[str, list[str]] = {
    "title_basics": ["tconst"],
    "title_akas": ["titleId", "ordering"],
    "title_ratings": ["tconst"],
    "title_principals": ["tconst", "ordering"],
    "name_basics": ["nconst"],
}

KIND_TYPES = {"text": T.StringType(), "int": T.IntegerType(), "rating": T.DoubleType()}


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "binary": T.BinaryType(),
}


def columns(spec: str) -> T.StructType:
    """A schema from ``"name type, name type"`` with simple column types."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name]))
    return T.StructType(fields)


def raw_dump_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c, _ in DUMP_COLUMNS[table]])


def typed_dump_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, KIND_TYPES[k]) for c, k in DUMP_COLUMNS[table]])


DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("tconst", T.StringType()),
        T.StructField("averageRating", T.DoubleType()),
        T.StructField("numVotes", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)



# The seven lake tables: schema in column order and partition columns.
LAKE_TABLES: dict[str, tuple[T.StructType, list[str]]] = {
    "movies_titles": (
        columns(
            "imdb_title_id string, title string, is_adult int, language string, region string, start_year int"
        ),
        ["region", "start_year"],
    ),
    "tmdb_movies": (
        columns(
            "id bigint, imdb_id string, revenue bigint, budget bigint, overview string, popularity double, "
            "release_date string, status string, vote_average double, vote_count bigint"
        ),
        [],
    ),
    "movies_titles_details": (
        columns(
            "imdb_title_id string, title string, original_title string, primary_title string, "
            "is_original_title int, ordering int, genres string, language string, region string, "
            "overview string, start_year int, runtime int, release_date string"
        ),
        ["region", "start_year"],
    ),
    "movies_ratings": (
        columns(
            "imdb_title_id string, title string, region string, language string, start_year int, "
            "imdb_total_votes int, imdb_avg_rating double, tmdb_total_votes bigint, tmdb_avg_rating double"
        ),
        ["region", "start_year"],
    ),
    "movies_finances": (
        columns(
            "imdb_title_id string, title string, language string, region string, start_year int, "
            "revenue bigint, budget bigint"
        ),
        ["region", "start_year"],
    ),
    "movies_principal_crew": (
        columns(
            "imdb_title_id string, ordering int, imdb_name_id string, category string, job string, characters string"
        ),
        [],
    ),
    "movies_crew_names": (
        columns(
            "imdb_name_id string, primary_name string, birth_year int, death_year int, "
            "primary_profession string, known_for_titles string"
        ),
        ["birth_year"],
    ),
}

LAKE_TABLE_ORDER = [
    "movies_titles",
    "tmdb_movies",
    "movies_titles_details",
    "movies_ratings",
    "movies_finances",
    "movies_principal_crew",
    "movies_crew_names",
]

QUARANTINE_SCHEMA = columns("file_name string, element int, reason string, field string")

LATEST_SCHEMA = columns(
    "id bigint, imdb_id string, revenue bigint, budget bigint, overview string, popularity double, "
    "release_date string, status string, vote_average double, vote_count bigint, file_name string, "
    "landed_at timestamp"
)

RATINGS_TABLE_SCHEMA = columns("tconst string, num_votes bigint, avg_rating double, source string, as_of timestamp")

HISTORY_SCHEMA = columns(
    "tconst string, valid_from timestamp, avg_rating double, num_votes bigint, valid_to timestamp, is_current boolean"
)

REFRESH_SCHEMA = columns(
    "imdb_title_id string, title string, region string, language string, start_year int, "
    "imdb_total_votes bigint, imdb_avg_rating double, tmdb_total_votes bigint, tmdb_avg_rating double"
)
