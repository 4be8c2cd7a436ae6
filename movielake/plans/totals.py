"""Movies and people per region, genre and release year, with every subtotal, kept year by year.

A movie has one release year, so counts of movies add up over years.  People
don't, so each year keeps sketches of them that can be merged.  A new year is
loaded beside the others and no earlier year is read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movielake.plans.catalog import movie_genres
from movielake.plans.movies import eligible_movies
from movielake.schemas import columns
from movielake.session import shared_folder
from movielake.sinks.tables import read_parquet_table, write_parquet
from movielake.sources.dumps import typed

#: Sketches hold up to 2^14 people exactly; beyond that their counts are within 1 % as a rule.
SKETCH_SIZE = 14

TOTALS_SCHEMA = columns("level string, region string, genre string, start_year int, movies bigint, people binary")


def yearly_totals(basics: DataFrame, akas: DataFrame, principals: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Per release year and each combination of region and genre: movies, and a sketch of the people credited on them.

    Eligible movies with a known year and an alternate title of a known region
    count, once in every group.  ``years`` restricts the release years.
    """
    movies = eligible_movies(basics, ["imdb_title_id", "genres", "start_year"]).where(F.col("start_year").isNotNull())
    if years is not None:
        movies = movies.where(F.col("start_year").isin(years))
    regions = typed(akas, "title_akas", ["titleId", "region"]).where(F.col("region").isNotNull())
    shared_folder(basics.sparkSession)  # checkpoints go there
    placed = movie_genres(movies, keep_unknown=True).join(regions, F.col("titleId") == F.col("imdb_title_id"))
    placed = placed.select("imdb_title_id", "region", "genre", "start_year").checkpoint()
    ids = placed.select(F.col("imdb_title_id").alias("id")).distinct()
    cast = typed(principals.join(ids, F.col("tconst") == F.col("id"), "left_semi"), "title_principals", ["tconst", "nconst"])
    # One row without a person stands for the movie itself.
    counted = cast.where(F.col("nconst").isNotNull()).select(F.col("tconst").alias("id"), "nconst").unionByName(ids.withColumn("nconst", F.lit(None).cast("string")))

    def level(*keys: str) -> DataFrame:
        groups = placed.select("imdb_title_id", "start_year", *keys).distinct().join(counted, F.col("imdb_title_id") == F.col("id"))
        totals = groups.groupBy("start_year", *keys).agg(F.count_if(F.col("nconst").isNull()).alias("movies"), F.theta_sketch_agg("nconst", SKETCH_SIZE).alias("people"))
        free = [F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in ("region", "genre")]
        return totals.select(F.lit(",".join(keys)).alias("level"), *free, "start_year", "movies", "people")

    return reduce(DataFrame.unionByName, [level(), level("region"), level("genre"), level("region", "genre")])


def load_years(folder: str, basics: DataFrame, akas: DataFrame, principals: DataFrame, years: list[int] | None = None) -> None:
    """Adds release years to the totals in ``folder``, or replaces them."""
    write_parquet(yearly_totals(basics, akas, principals, years), folder, ["start_year"], replace_partitions_only=True)


def catalogue_totals(stored: DataFrame) -> DataFrame:
    """All eight groupings of region, genre and release year, from the stored totals of each year."""
    over_years = stored.groupBy("level", "region", "genre").agg(F.sum("movies").alias("movies"), F.theta_union_agg("people", SKETCH_SIZE).alias("people"))
    rows = stored.withColumn("by_year", F.lit("start_year")).unionByName(over_years.withColumn("by_year", F.lit("")), allowMissingColumns=True)
    names = F.concat_ws(",", F.nullif("level", F.lit("")), F.nullif("by_year", F.lit("")))
    return rows.select(names.alias("grouped_by"), "region", "genre", "start_year", "movies", F.theta_sketch_estimate("people").alias("people"))


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The stored totals of all years loaded so far."""
    return read_parquet_table(spark, folder, TOTALS_SCHEMA)
