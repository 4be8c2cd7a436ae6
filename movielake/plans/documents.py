"""Analytics over the movie documents: current versions, duplicates, links and field drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.functions.json import with_json_value
from movielake.functions.text import normalized_title
from movielake.operators.latest import best_per_key
from movielake.operators.misspelling import one_error_apart
from movielake.plans.movies import eligible_movies
from movielake.sources.documents import STAGING_COLUMNS, distinct_files
from movielake.sources.dumps import typed

LATEST_COLUMNS = STAGING_COLUMNS + ["file_name", "landed_at"]


def latest_documents(scanned: DataFrame) -> DataFrame:
    """One current document per TMDB id: latest landing, then larger file name, then first element."""
    payload = [c for c in LATEST_COLUMNS if c != "id"]
    order = [F.col("landed_at"), F.col("file_name"), -F.col("element")]
    return best_per_key(scanned, ["id"], order, payload).select(*LATEST_COLUMNS)


def duplicate_titles(scanned: DataFrame) -> DataFrame:
    """Titles that two or more distinct TMDB ids point at, with those ids and their files."""
    linked = scanned.where(F.col("imdb_id").isNotNull() & (F.col("imdb_id") != ""))
    ids = linked.select("imdb_id", "id").distinct().groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("ids"), F.sort_array(F.collect_list("id")).alias("tmdb_ids")
    )
    files = linked.select("imdb_id", "file_name").distinct().groupBy("imdb_id").agg(F.count(F.lit(1)).alias("documents"))
    return ids.where(F.col("ids") >= 2).join(files, "imdb_id", "inner")


def unmatched_documents(scanned: DataFrame, basics_raw: DataFrame) -> DataFrame:
    """Objects whose IMDb id is missing (null or empty) or names no known title."""
    titles = typed(basics_raw, "title_basics", ["tconst"], distinct=False).where(F.col("tconst").isNotNull())
    missing = scanned.where(F.col("imdb_id").isNull() | (F.col("imdb_id") == "")).withColumn("reason", F.lit("missing"))
    linked = scanned.where(F.col("imdb_id").isNotNull() & (F.col("imdb_id") != ""))
    unknown = linked.join(titles.distinct(), F.col("imdb_id") == F.col("tconst"), "left_anti").withColumn(
        "reason", F.lit("unknown")
    )
    columns = ["file_name", "element", "id", "imdb_id", "reason"]
    return missing.select(*columns).unionByName(unknown.select(*columns))


def _unlinked_titles(scanned: DataFrame, basics_raw: DataFrame) -> DataFrame:
    """``tmdb_id, imdb_id, wanted`` (normalized title) and ``released`` (year) of current documents without a usable IMDb id."""
    payload = ["imdb_id", "title", "release_date"]
    order = [F.col("landed_at"), F.col("file_name"), -F.col("element")]
    current = best_per_key(scanned, ["id"], order, payload)
    known = typed(basics_raw, "title_basics", ["tconst"], distinct=False).where(F.col("tconst").isNotNull()).distinct()
    unlinked = current.join(known, F.col("imdb_id") == F.col("tconst"), "left_anti")
    released = F.when(F.col("release_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.year(F.try_to_date("release_date", "yyyy-MM-dd")))
    return unlinked.select(F.col("id").alias("tmdb_id"), "imdb_id", normalized_title("title").alias("wanted"), released.alias("released"))


def _movie_names(basics_raw: DataFrame) -> DataFrame:
    """Distinct ``imdb_title_id, start_year, name`` of eligible movies, for primary and original titles, normalized."""
    movies = eligible_movies(basics_raw, ["imdb_title_id", "primary_title", "original_title", "start_year"], distinct=False)
    names = movies.select("imdb_title_id", "start_year", F.explode(F.array("primary_title", "original_title")).alias("name")).distinct()
    return names.select("imdb_title_id", "start_year", normalized_title("name").alias("name")).where("name <> ''").distinct()


def link_by_title(scanned: DataFrame, basics_raw: DataFrame) -> DataFrame:
    """The movie meant by each current document whose IMDb id is missing or unknown.

    A document means a movie when its title equals the movie's primary or
    original title, both normalized, and it came out in the movie's start year.
    ``candidates`` counts such movies; ``imdb_title_id`` names one only if it is
    the only one.  Movies are counted for each title and year before the join, so
    common titles make no pairs.
    """
    wanted = _unlinked_titles(scanned, basics_raw)
    by_name = _movie_names(basics_raw).groupBy("name", "start_year").agg(F.count("*").alias("found"), F.min("imdb_title_id").alias("movie"))
    linked = wanted.join(by_name, (F.col("wanted") == F.col("name")) & (F.col("released") == F.col("start_year")), "left")
    only = F.when(F.col("found") == 1, F.col("movie")).alias("imdb_title_id")
    return linked.select("tmdb_id", "imdb_id", F.coalesce("found", F.lit(0)).alias("candidates"), only)


def link_misspelt(scanned: DataFrame, basics_raw: DataFrame, shortest: int = 5) -> DataFrame:
    """The movie probably meant by documents that ``link_by_title`` finds none for, allowing one typing error.

    The title has to be one error away (see ``operators.misspelling``) from a
    title of a movie that started in the document's release year or the year
    before or after, or equal to one of a neighbouring year.  Titles of fewer than ``shortest``
    letters are left out, since one letter makes another title of them.

    One row per document with a match: tmdb_id, imdb_id, title (normalized),
    candidates (distinct movies), imdb_title_id (if there is only one) and names
    (their titles, sorted).
    """
    wanted = _unlinked_titles(scanned, basics_raw).where(F.length("wanted") >= shortest)
    names = _movie_names(basics_raw).where(F.col("start_year").isNotNull())
    exact = names.select(F.col("name").alias("wanted"), F.col("start_year").alias("released")).distinct()
    missed = wanted.where(F.col("released").isNotNull()).join(exact, ["wanted", "released"], "left_anti")
    nearby = missed.withColumn("start_year", F.explode(F.array(*(F.col("released") + d for d in (-1, 0, 1)))))
    asked = nearby.select("start_year", F.col("wanted").alias("name")).distinct()
    spelt = names.where(F.length("name") >= shortest).select("start_year", "name").distinct()
    pairs = one_error_apart(asked, spelt, "name", ["start_year"])
    movies = pairs.join(names.withColumnRenamed("name", "near"), ["start_year", "near"])
    # Counted for each title and year, before copies of a title meet their movies.
    found = nearby.select("wanted", "released", "start_year").distinct().join(movies.withColumnRenamed("name", "wanted"), ["wanted", "start_year"])
    found = found.groupBy("wanted", "released").agg(
        F.count_distinct("imdb_title_id").alias("candidates"),
        F.min("imdb_title_id").alias("movie"),
        F.sort_array(F.collect_set("near")).alias("names"),
    )
    only = F.when(F.col("candidates") == 1, F.col("movie")).alias("imdb_title_id")
    return missed.join(found, ["wanted", "released"]).select("tmdb_id", "imdb_id", F.col("wanted").alias("title"), "candidates", only, "names")


def field_profile(docs: DataFrame) -> DataFrame:
    """Which top-level fields occur with which JSON type, counted over objects.

    The JSON type comes from the parsed value; whether a number is an
    integer comes from its text, because ``1.0`` and ``1`` parse alike.
    """
    files = with_json_value(distinct_files(docs), F.col("body"), "_doc").where(F.col("_doc").isNotNull())
    is_array = F.try_variant_get("_doc", "$", "array<variant>").isNotNull()
    typed_maps = F.when(is_array, F.from_json("body", "array<map<string,variant>>")).otherwise(
        F.array(F.from_json("body", "map<string,variant>"))
    )
    text_maps = F.when(is_array, F.from_json("body", "array<map<string,string>>")).otherwise(
        F.array(F.from_json("body", "map<string,string>"))
    )
    objects = files.select(F.explode(F.arrays_zip(typed_maps.alias("t"), text_maps.alias("s"))).alias("o"))
    fields = objects.select(F.explode("o.t").alias("field", "value"), F.col("o.s").alias("texts"))
    kind = F.expr("schema_of_variant(value)")
    text = F.element_at(F.col("texts"), F.col("field"))
    json_type = (
        F.when(kind == "VOID", "null")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "STRING", "string")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .when(text.rlike(r"^-?[0-9]+$"), "integer")
        .otherwise("number")
    )
    return fields.groupBy("field", json_type.alias("json_type")).agg(F.count(F.lit(1)).alias("objects"))


def latest_documents_with_genres(scanned: DataFrame) -> DataFrame:
    """The current document per TMDB id with its overview and genre names."""
    order = [F.col("landed_at"), F.col("file_name"), -F.col("element")]
    return best_per_key(scanned, ["id"], order, ["overview", "genre_names"])
