"""People and credits analytics.

Credits are skewed: one person can hold a large share of all credits.  Every
count here is therefore an aggregation that Spark combines in each task before
shuffling (distinct counts are done as two grouped aggregations), so the
prolific person's rows never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from movielake.functions.json import with_json_value
from movielake.functions.dump import split_list, typed_column
from movielake.operators.overlap import top_overlaps
from movielake.operators.teams import recurring_groups
from movielake.plans.movies import eligible_movies
from movielake.schemas import DUMP_COLUMNS
from movielake.sources.dumps import raw_columns, typed

CAST_CATEGORIES = ["actor", "actress", "self"]


def credits(principals_raw: DataFrame) -> DataFrame:
    """Distinct credits, typed: ``tconst, ordering, nconst, category, job, characters``."""
    return typed(principals_raw, "title_principals")


def movie_credits(principals_raw: DataFrame, basics_raw: DataFrame) -> DataFrame:
    """Distinct credits on eligible movies, with the movie's start year.

    Raw credits are joined to the eligible movies first (a title id is never
    a null token, so raw and typed ids agree) and only the credits that remain
    are deduplicated; the start year depends on the movie alone, so the
    distinct rows are the same as deduplicating all credits first.

    The join deals both sides out by title id, so a task deduplicates the
    credits of some movies and not those of a whole file split.
    """
    movies = eligible_movies(basics_raw, ["imdb_title_id", "start_year"])
    raw = raw_columns(principals_raw, "title_principals")
    on_movies = raw.join(movies.hint("merge"), raw["tconst"] == movies["imdb_title_id"], "inner")
    names = [c for c, _ in DUMP_COLUMNS["title_principals"]]
    kinds = dict(DUMP_COLUMNS["title_principals"])
    rows = on_movies.select(*names, "imdb_title_id", "start_year").distinct()
    return rows.select(*[typed_column(c, kinds[c]) for c in names], "imdb_title_id", "start_year")


def most_credited_people(principals_raw: DataFrame, names_raw: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` people with the most distinct titles (then credits, then id), with names."""
    per_title = credits(principals_raw).groupBy("nconst", "tconst").agg(F.count(F.lit(1)).alias("c"))
    per_person = per_title.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("c").cast("long").alias("credits")
    )
    order = [F.desc("titles"), F.desc("credits"), F.asc("nconst")]
    winners = per_person.orderBy(*order).limit(n)
    # Only the winners' rows of the people dump are deduplicated; ``n`` bounds what is broadcast.
    theirs = names_raw.join(F.broadcast(winners.select("nconst")), "nconst", "left_semi")
    named = winners.join(typed(theirs, "name_basics", ["nconst", "primaryName"]), "nconst", "left")
    rank = F.row_number().over(Window.orderBy(*order))
    return named.select(
        rank.cast("int").alias("rank"),
        F.col("nconst").alias("imdb_name_id"),
        F.col("primaryName").alias("primary_name"),
        "titles",
        "credits",
    )


def person_filmography(principals_raw: DataFrame, basics_raw: DataFrame) -> DataFrame:
    """Per person and category: eligible movies and the first and last year they span."""
    per_movie = (
        movie_credits(principals_raw, basics_raw)
        .groupBy("nconst", "category", "tconst")
        .agg(F.first("start_year").alias("start_year"))
    )
    return per_movie.groupBy(F.col("nconst").alias("imdb_name_id"), "category").agg(
        F.count(F.lit(1)).alias("movies"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
    )


def exact_distinct_counts(pairs: DataFrame, group: str, item: str, alias: str) -> DataFrame:
    return pairs.select(group, item).distinct().groupBy(group).agg(F.count(F.lit(1)).alias(alias))


def distinct_people_by_year(principals_raw: DataFrame, basics_raw: DataFrame) -> DataFrame:
    """Distinct people credited on eligible movies per start year (null its own row), counted exactly.

    People are made distinct in each task before rows are shuffled, so a person
    with many credits in a year is one row of each task.
    """
    pairs = movie_credits(principals_raw, basics_raw)
    return exact_distinct_counts(pairs, "start_year", "nconst", "people")


def heavy_hitter_people(principals_raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """People holding at least ``min_share`` of all distinct credits, with their credit counts.

    Counts are exact: per-person counts are combined in each task before the
    shuffle, so the shuffle carries one row per person and task.
    """
    rows = credits(principals_raw)
    per_person = rows.groupBy("nconst").agg(F.count(F.lit(1)).alias("credits"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return per_person.where(F.col("credits") >= total * F.lit(min_share)).select(
        F.col("nconst").alias("imdb_name_id"), "credits"
    )


def profession_counts(names_raw: DataFrame) -> DataFrame:
    """People per profession, from the comma-separated profession lists."""
    people = typed(names_raw, "name_basics", ["nconst", "primaryProfession"])
    listed = people.select("nconst", F.explode(split_list("primaryProfession")).alias("profession"))
    return exact_distinct_counts(listed, "profession", "nconst", "people")


def credits_by_category_year(principals_raw: DataFrame, basics_raw: DataFrame) -> DataFrame:
    """Per category and start year (null its own group): credits, distinct movies and people."""
    rows = movie_credits(principals_raw, basics_raw)
    counts = rows.groupBy("category", "start_year").agg(F.count(F.lit(1)).alias("credits"))
    films = exact_distinct_counts(rows.withColumn("g", F.struct("category", "start_year")), "g", "tconst", "movies")
    people = exact_distinct_counts(rows.withColumn("g", F.struct("category", "start_year")), "g", "nconst", "people")
    keyed = counts.withColumn("g", F.struct("category", "start_year"))
    return (
        keyed.join(films, "g", "inner")
        .join(people, "g", "inner")
        .select("category", "start_year", "credits", "movies", "people")
    )


def cast_size_by_movie(principals_raw: DataFrame, basics_raw: DataFrame) -> DataFrame:
    """Per eligible movie: credits, distinct people, cast members and directors (zeros when none)."""
    movies = eligible_movies(basics_raw, ["imdb_title_id"])
    # Dealt out by title id, so that no task deduplicates a whole file split.
    on_movies = principals_raw.join(movies.hint("merge"), principals_raw["tconst"] == movies["imdb_title_id"], "left_semi")
    rows = credits(on_movies)
    per_person = rows.groupBy("tconst", "nconst").agg(
        F.count(F.lit(1)).alias("c"),
        F.max(F.col("category").isin(*CAST_CATEGORIES).cast("int")).alias("is_cast"),
        F.max((F.col("category") == "director").cast("int")).alias("is_director"),
    )
    per_movie = per_person.groupBy("tconst").agg(
        F.sum("c").cast("long").alias("credits"),
        F.count(F.lit(1)).alias("people"),
        F.sum(F.coalesce("is_cast", F.lit(0))).cast("long").alias("cast"),
        F.sum(F.coalesce("is_director", F.lit(0))).cast("long").alias("directors"),
    )
    out = movies.join(per_movie, F.col("tconst") == F.col("imdb_title_id"), "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "imdb_title_id",
        *[F.coalesce(c, zero).alias(c) for c in ["credits", "people", "cast", "directors"]],
    )


def character_names(principals_raw: DataFrame) -> DataFrame:
    """One row per character of a credit's role list (a JSON array of strings)."""
    rows = with_json_value(credits(principals_raw), F.col("characters"), "_v")
    # An array whose elements are all strings; a null element disqualifies it.
    is_strings = F.expr("schema_of_variant(_v)") == F.lit("ARRAY<STRING>")
    values = F.expr("try_variant_get(_v, '$', 'array<string>')")
    names = F.when(is_strings & F.forall(values, lambda x: x.isNotNull()), values)
    exploded = rows.select("tconst", "ordering", "nconst", F.posexplode(names).alias("_pos", "character"))
    return exploded.select(
        "tconst", "ordering", "nconst", (F.col("_pos") + 1).cast("int").alias("position"), "character"
    )


def orphan_credits(principals_raw: DataFrame, names_raw: DataFrame) -> DataFrame:
    """Distinct credits whose person is missing from the people dump."""
    people = typed(names_raw, "name_basics", ["nconst"], distinct=False).where(F.col("nconst").isNotNull())
    missing = credits(principals_raw).join(people.distinct(), "nconst", "left_anti")
    return missing.select("tconst", "ordering", "nconst", "category")


def related_movies(principals_raw: DataFrame, basics_raw: DataFrame, n: int = 10) -> DataFrame:
    """For every eligible movie the ``n`` others that share the most people with it, in any category."""
    cast = movie_credits(principals_raw, basics_raw).select(F.col("imdb_title_id").alias("item"), F.col("nconst").alias("member"))
    found = top_overlaps(cast.where(F.col("member").isNotNull()).distinct(), n)
    return found.select(F.col("item").alias("imdb_title_id"), "rank", F.col("other").alias("related_id"), "shared")


def recurring_teams(principals_raw: DataFrame, basics_raw: DataFrame, min_movies: int = 3) -> DataFrame:
    """Groups of two or more people who are credited together, in any category, on at least ``min_movies`` eligible movies."""
    credits = movie_credits(principals_raw, basics_raw).where(F.col("nconst").isNotNull())
    links = credits.groupBy(F.col("imdb_title_id").alias("item"), F.col("nconst").alias("member")).agg(F.min("start_year").alias("year"))
    return recurring_groups(links, min_movies).withColumnRenamed("items", "movies")
