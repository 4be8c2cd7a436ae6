"""Reports over the facts: most-voted and highest-revenue movies.

Groups are (movie, measure(s), region, language, year) and each gathers the
movie's titles into one list sorted by code point; repeated fact rows repeat
titles in the list.  The ranking keys are all group keys, so the winning
groups are chosen from the distinct keys first and only their titles are
gathered: a report over a large lake never builds a list for every group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movielake.config import Scope
from movielake.operators.ranking import gather_for, gather_sorted, null_safe_match, top_k, top_k_per_group

VOTED_KEYS = ["imdb_title_id", "imdb_total_votes", "imdb_avg_rating", "region", "language", "start_year"]
GROSSING_KEYS = ["imdb_title_id", "revenue", "budget", "region", "language", "start_year"]
VOTED_COLUMNS = ["imdb_title_id", "title", "imdb_total_votes", "imdb_avg_rating", "region", "language", "start_year"]
GROSSING_COLUMNS = ["imdb_title_id", "title", "revenue", "budget", "region", "language", "start_year"]


def english_or_unknown(language: str = "en") -> Column:
    return F.col("language").isNull() | (F.col("language") == F.lit(language))


def _in_scope(fact: DataFrame, scope: Scope | None) -> DataFrame:
    if scope is None:
        return fact
    keep = F.lit(True)
    if scope.year is not None:
        keep = keep & (F.col("start_year") == F.lit(scope.year))
    if scope.region is not None:
        keep = keep & (F.col("region") == F.lit(scope.region))
    return fact.where(keep)


# The most-voted report written as SQL over the registered lake tables.
TOP_VOTED_SPARK_SQL = """
SELECT imdb_title_id, sort_array(collect_list(title)) AS title, imdb_total_votes, imdb_avg_rating,
       region, language, start_year
FROM movies_ratings
WHERE language IS NULL OR language = 'en'
GROUP BY imdb_title_id, imdb_total_votes, imdb_avg_rating, region, language, start_year
ORDER BY imdb_total_votes DESC NULLS LAST, imdb_title_id, region, language NULLS LAST, start_year,
         imdb_avg_rating NULLS LAST
LIMIT 10
"""


def voted_order() -> list[Column]:
    return [
        F.col("imdb_total_votes").desc_nulls_last(),
        F.col("imdb_title_id").asc(),
        F.col("region").asc(),
        F.col("language").asc_nulls_last(),
        F.col("start_year").asc(),
        F.col("imdb_avg_rating").asc_nulls_last(),
    ]

def grossing_order() -> list[Column]:
    return [
        F.col("revenue").desc_nulls_last(),
        F.col("imdb_title_id").asc(),
        F.col("region").asc(),
        F.col("language").asc_nulls_last(),
        F.col("start_year").asc(),
        F.col("budget").asc_nulls_last(),
    ]


def _ranked_report(rows: DataFrame, keys: list[str], order: list[Column], columns: list[str], n: int) -> DataFrame:
    winners = top_k(rows.select(*keys).distinct(), order, n)
    gathered = gather_for(rows, winners, keys, "title", "title", bounded=True)
    return gathered.orderBy(*order).select(*columns)


def top_voted(ratings: DataFrame, n: int = 10, scope: Scope | None = None, language: str = "en") -> DataFrame:
    """The ``n`` most-voted movie groups, titles in English or of unknown language.

    Order: votes descending (nulls last), then movie id, region, language
    (nulls last), year and rating.  ``scope`` narrows an unscoped lake to a
    year and region; on a partitioned table that reads only those partitions.
    """
    rows = _in_scope(ratings, scope).where(english_or_unknown(language))
    return _ranked_report(rows, VOTED_KEYS, voted_order(), VOTED_COLUMNS, n)


def top_grossing(finances: DataFrame, n: int = 10, scope: Scope | None = None, language: str = "en") -> DataFrame:
    """The ``n`` highest-revenue movie groups with known revenue (zero counts)."""
    rows = _in_scope(finances, scope).where(F.col("revenue").isNotNull() & english_or_unknown(language))
    return _ranked_report(rows, GROSSING_KEYS, grossing_order(), GROSSING_COLUMNS, n)


def ratings_by_movie(ratings: DataFrame) -> DataFrame:
    """Every rating group with its sorted titles: the report's aggregation alone."""
    return gather_sorted(ratings, VOTED_KEYS, "title", "title").select(*VOTED_COLUMNS)


def finances_by_movie(finances: DataFrame) -> DataFrame:
    """Every revenue and budget group with its sorted titles."""
    return gather_sorted(finances, GROSSING_KEYS, "title", "title").select(*GROSSING_COLUMNS)


def _ranked_per_place(
    rows: DataFrame, keys: list[str], order: list[Column], n: int, measures: list[str]
) -> DataFrame:
    winners = top_k_per_group(rows.select(*keys).distinct(), ["region", "start_year"], order, n).alias("w")
    facts = rows.select(*keys, "title").alias("f")
    match = null_safe_match(facts, winners, keys)
    joined = facts.join(winners, match, "inner").select(*[F.col(f"w.{k}") for k in keys], "w.rank", "f.title")
    gathered = gather_sorted(joined, keys + ["rank"], "title", "title")
    return gathered.select(
        "region",
        "start_year",
        F.col("rank").cast("int").alias("rank"),
        "imdb_title_id",
        "title",
        *measures,
        "language",
    )


def top_voted_by_region_year(ratings: DataFrame, n: int = 10, language: str = "en") -> DataFrame:
    """The ``n`` most-voted groups of every (region, year), ranked 1..n.

    Within a place the order is votes descending (nulls last), movie id,
    language (nulls last) and rating, the same as :func:`top_voted`.
    """
    order = [
        F.col("imdb_total_votes").desc_nulls_last(),
        F.col("imdb_title_id").asc(),
        F.col("language").asc_nulls_last(),
        F.col("imdb_avg_rating").asc_nulls_last(),
    ]
    rows = ratings.where(english_or_unknown(language))
    return _ranked_per_place(rows, VOTED_KEYS, order, n, ["imdb_total_votes", "imdb_avg_rating"])


def top_grossing_by_region_year(finances: DataFrame, n: int = 10, language: str = "en") -> DataFrame:
    """The ``n`` highest-revenue groups of every (region, year), ranked 1..n."""
    order = [
        F.col("revenue").desc_nulls_last(),
        F.col("imdb_title_id").asc(),
        F.col("language").asc_nulls_last(),
        F.col("budget").asc_nulls_last(),
    ]
    rows = finances.where(F.col("revenue").isNotNull() & english_or_unknown(language))
    return _ranked_per_place(rows, GROSSING_KEYS, order, n, ["revenue", "budget"])
