"""The lake's tables: title and details dimensions, ratings and finances facts,
credits and people.

Each builder is a pure function from DataFrames to a DataFrame; reading and
writing stay at the edges (:mod:`movielake.plans.lake`).  The builders keep
the lake's grain on purpose: facts repeat a movie's measures on every title
row, and every TMDB document matching a title adds a row, so sums over a fact
overcount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.config import Scope
from movielake.functions.dump import NULL_TOKENS
from movielake.operators.joins import left_join_split
from movielake.session import shared_folder
from movielake.sources.dumps import typed

# Basics columns under their lake names.
BASICS_RENAMES = {
    "tconst": "imdb_title_id",
    "titleType": "title_type",
    "primaryTitle": "primary_title",
    "originalTitle": "original_title",
    "genres": "genres",
    "runtimeMinutes": "runtime",
    "isAdult": "is_adult",
    "startYear": "start_year",
    "endYear": "end_year",
}
ELIGIBLE_COLUMNS = list(BASICS_RENAMES.values())


def eligible_movies(basics_raw: DataFrame, columns: list[str] | None = None, distinct: bool = True) -> DataFrame:
    """Feature films not flagged adult: type exactly ``movie`` and adult flag 0.

    One row per title; a null or malformed flag excludes the title.  Only
    ``columns`` (lake names) are produced, so the scan reads no more.  With
    ``distinct=False`` repeated dump rows stay, for callers that deduplicate
    their own result.
    """
    wanted = columns or ELIGIBLE_COLUMNS
    back = {v: k for k, v in BASICS_RENAMES.items()}
    raw_names = list(dict.fromkeys(["tconst", "titleType", "isAdult"] + [back[c] for c in wanted]))
    movies = typed(basics_raw.where(F.col("titleType") == "movie"), "title_basics", raw_names, distinct)
    movies = movies.where((F.col("titleType") == "movie") & (F.col("isAdult") == 0))
    return movies.select(*[F.col(back[c]).alias(c) for c in wanted])


def _language_filter_raw(scope: Scope):
    lang = F.col("language")
    keep = lang == F.lit(scope.language)
    if scope.keep_unknown_language:
        keep = keep | lang.isNull() | lang.isin(*NULL_TOKENS)
    return keep


def _scoped_akas_raw(akas_raw: DataFrame, scope: Scope) -> DataFrame:
    """Akas narrowed on the raw text, so the scan can skip data early.

    Exact text equality with the scope's region is the same test as on the
    typed column, because a region value is never a null token.
    """
    rows = akas_raw
    if scope.region is not None:
        rows = rows.where(F.col("region") == F.lit(scope.region))
    return rows


def movies_titles(basics_raw: DataFrame, akas_raw: DataFrame, scope: Scope) -> DataFrame:
    """Title dimension: distinct titles in the scope's language of eligible movies.

    Movies join their alternate titles (movies without one drop out), keep
    the scope's language with a known region and year, then the scope's year
    and region.  One row per (movie, title, adult flag, language, region, year).
    """
    # The result is deduplicated at the end, so repeated input rows need no
    # shuffle of their own.
    movies = eligible_movies(basics_raw, ["imdb_title_id", "is_adult", "start_year"], distinct=False)
    akas = typed(
        _scoped_akas_raw(akas_raw, scope).where(_language_filter_raw(scope)),
        "title_akas",
        ["titleId", "title", "region", "language"],
        distinct=False,
    )
    akas = akas.where(scope.language_predicate(F.col("language")))
    joined = movies.join(akas, akas["titleId"] == movies["imdb_title_id"], "inner")
    joined = joined.where(scope.place_predicate(F.col("region"), F.col("start_year")))
    return joined.select("imdb_title_id", "title", "is_adult", "language", "region", "start_year").distinct()


def movies_titles_details(
    basics_raw: DataFrame, akas_raw: DataFrame, tmdb: DataFrame, scope: Scope
) -> DataFrame:
    """Details dimension: every alternate title of eligible movies in scope, any language.

    Adds basics attributes and, per matching TMDB document, its overview and
    release date (a left join: several documents give several rows).
    """
    movies = eligible_movies(
        basics_raw, ["imdb_title_id", "primary_title", "original_title", "genres", "runtime", "start_year"]
    )
    akas = typed(
        _scoped_akas_raw(akas_raw, scope),
        "title_akas",
        ["titleId", "ordering", "title", "region", "language", "isOriginalTitle"],
    )
    joined = movies.join(akas, akas["titleId"] == movies["imdb_title_id"], "inner").where(
        scope.place_predicate(F.col("region"), F.col("start_year"))
    )
    # The join with documents reads its left side twice.
    shared_folder(joined.sparkSession)
    return with_documents(joined.withColumnRenamed("isOriginalTitle", "is_original_title").checkpoint(), tmdb)


def with_documents(details: DataFrame, tmdb: DataFrame) -> DataFrame:
    """The details dimension from its titles: one row for each document of the movie, or one without."""
    docs = tmdb.select("imdb_id", "overview", "release_date")
    return left_join_split(details, docs, "imdb_title_id", "imdb_id").select(
        "imdb_title_id",
        "title",
        "original_title",
        "primary_title",
        "is_original_title",
        "ordering",
        "genres",
        "language",
        "region",
        "overview",
        "start_year",
        "runtime",
        "release_date",
    )


def dump_ratings(ratings_raw: DataFrame) -> DataFrame:
    """Distinct ratings rows, typed: ``tconst, averageRating, numVotes``."""
    return typed(ratings_raw, "title_ratings")


def movies_ratings(titles: DataFrame, ratings_raw: DataFrame, tmdb: DataFrame) -> DataFrame:
    """Ratings fact: each title row with IMDb votes and rating and TMDB votes and average.

    Both joins are left joins on the movie id; a movie with two different
    ratings rows or several documents gets one row per combination.
    """
    ratings = dump_ratings(ratings_raw)
    docs = tmdb.select("imdb_id", "vote_count", "vote_average")
    out = titles.join(ratings, ratings["tconst"] == titles["imdb_title_id"], "left")
    out = left_join_split(out, docs, "imdb_title_id", "imdb_id")
    return out.select(
        "imdb_title_id",
        "title",
        "region",
        "language",
        "start_year",
        F.col("numVotes").alias("imdb_total_votes"),
        F.col("averageRating").alias("imdb_avg_rating"),
        F.col("vote_count").alias("tmdb_total_votes"),
        F.col("vote_average").alias("tmdb_avg_rating"),
    )


def movies_finances(titles: DataFrame, tmdb: DataFrame) -> DataFrame:
    """Finances fact: each title row with revenue and budget of every matching document."""
    docs = tmdb.select("imdb_id", "revenue", "budget")
    out = left_join_split(titles, docs, "imdb_title_id", "imdb_id")
    return out.select("imdb_title_id", "title", "language", "region", "start_year", "revenue", "budget")


def movie_ids(titles: DataFrame) -> DataFrame:
    return titles.select("imdb_title_id").distinct()


def movies_principal_crew(principals_raw: DataFrame, titles: DataFrame) -> DataFrame:
    """Credits of the movies in the title dimension, each distinct credit once.

    A semi join keeps credits whose movie is present, however many titles the
    movie has; credits naming unknown people stay.  The semi join runs on the
    raw rows (a title id is never a null token, so raw and typed ids agree),
    so only the credits in scope are deduplicated.
    """
    ids = movie_ids(titles)
    in_scope = principals_raw.join(ids, principals_raw["tconst"] == ids["imdb_title_id"], "left_semi")
    credits = typed(in_scope, "title_principals")
    return credits.select(
        F.col("tconst").alias("imdb_title_id"),
        "ordering",
        F.col("nconst").alias("imdb_name_id"),
        "category",
        "job",
        "characters",
    )


def movies_crew_names(names_raw: DataFrame, crew: DataFrame) -> DataFrame:
    """People named by the credits, once each, with years, professions and known-for titles.

    The person ids are deduplicated first (map-side), so a person credited on
    a large share of all credits does not load one task with their rows; the
    semi join then runs on the raw people rows before their deduplication.
    """
    ids = crew.select(F.col("imdb_name_id")).distinct()
    named = names_raw.join(ids, names_raw["nconst"] == ids["imdb_name_id"], "left_semi")
    people = typed(named, "name_basics")
    return people.select(
        F.col("nconst").alias("imdb_name_id"),
        F.col("primaryName").alias("primary_name"),
        F.col("birthYear").alias("birth_year"),
        F.col("deathYear").alias("death_year"),
        F.col("primaryProfession").alias("primary_profession"),
        F.col("knownForTitles").alias("known_for_titles"),
    )
