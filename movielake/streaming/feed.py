"""Streaming jobs over the rating feed.

The feed lands as Parquet files in a folder; readings may land in any order
and files of any age may come together.  Whether a reading is late is decided
by its own times (``landed_at`` more than 48 hours after ``observed_at``), never
by what else has arrived: no watermark drops readings.  Late readings are kept
out of the windowed jobs and go to a side table instead.

A redelivered reading is a copy with the same ``update_id``.  The ids seen stay
in the stream's state for good, one small entry for each reading; on a large
feed, choose the RocksDB state store, which keeps them on disk.

Every aggregate is keyed (per title, per title and day, per hour and title)
and combines readings with order-free functions (counts, maxima of
``(observed_at, update_id, value)`` structs), so the result does not depend
on the order readings arrive in, and each key's state is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from movielake.schemas import FEED_SCHEMA, columns
from movielake.streaming.changelog import changelog_writer, current_rows, run_available

LATENESS = "48 hours"


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def append_available(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append everything that has landed to a Parquet table; the file sink commits each batch once."""
    query = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def is_late(limit: str = LATENESS) -> Column:
    return F.col("landed_at") > F.col("observed_at") + F.expr(f"INTERVAL {limit}")


def distinct_readings(feed: DataFrame) -> DataFrame:
    """Each reading once, however late a copy of it arrives."""
    return feed.dropDuplicates(["update_id"])


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _later(*value: str) -> Column:
    return F.struct(F.col("observed_at"), F.col("update_id"), *[F.col(v) for v in value])


# --- current votes and rating per title -------------------------------------------------------

LATEST_STATE = columns(
    "tconst string, readings bigint, latest_observed timestamp, latest_id bigint, num_votes bigint, "
    "rated_observed timestamp, rated_id bigint, avg_rating double"
)


def latest_per_title(readings: DataFrame) -> DataFrame:
    """Per title: reading count, the latest reading's votes, the latest non-null rating."""
    rated = F.when(F.col("averageRating").isNotNull(), _later("averageRating"))
    agg = readings.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(_later("numVotes")).alias("latest"),
        F.max(rated).alias("rated"),
    )
    return agg.select(
        "tconst",
        "readings",
        F.col("latest.observed_at").alias("latest_observed"),
        F.col("latest.update_id").alias("latest_id"),
        F.col("latest.numVotes").alias("num_votes"),
        F.col("rated.observed_at").alias("rated_observed"),
        F.col("rated.update_id").alias("rated_id"),
        F.col("rated.averageRating").alias("avg_rating"),
    )


def run_latest_ratings(spark: SparkSession, landing: str, state_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Fold newly landed readings into the per-title state table."""
    stream = latest_per_title(distinct_readings(read_feed_stream(spark, landing, max_files_per_trigger)))
    run_available(stream, changelog_writer(state_path), checkpoint, "update")


def current_ratings(spark: SparkSession, state_path: str) -> DataFrame:
    """``tconst, num_votes, avg_rating, as_of, readings`` from the state table."""
    state = current_rows(spark, state_path, LATEST_STATE, ["tconst"])
    return state.select(
        "tconst", "num_votes", "avg_rating", F.col("latest_observed").alias("as_of"), "readings"
    )


# --- daily and hourly aggregates --------------------------------------------------------------

DAILY_STATE = columns(
    "tconst string, day date, readings bigint, last_observed timestamp, last_id bigint, end_votes bigint"
)
HOURLY_STATE = columns("window_start timestamp, tconst string, readings bigint, max_votes bigint")


def on_time_readings(feed: DataFrame) -> DataFrame:
    return distinct_readings(feed.where(~is_late()))


def daily_per_title(readings: DataFrame) -> DataFrame:
    agg = readings.groupBy("tconst", F.window("observed_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.max(_later("numVotes")).alias("last")
    )
    return agg.select(
        "tconst",
        utc_date(F.col("w.start")).alias("day"),
        "readings",
        F.col("last.observed_at").alias("last_observed"),
        F.col("last.update_id").alias("last_id"),
        F.col("last.numVotes").alias("end_votes"),
    )


def hourly_per_title(readings: DataFrame) -> DataFrame:
    agg = readings.groupBy(F.window("observed_at", "1 hour").alias("w"), "tconst").agg(
        F.count(F.lit(1)).alias("readings"), F.max("numVotes").alias("max_votes")
    )
    return agg.select(F.col("w.start").alias("window_start"), "tconst", "readings", "max_votes")


def run_daily(spark: SparkSession, landing: str, state_path: str, checkpoint: str,
              max_files_per_trigger: int | None = None) -> None:
    stream = daily_per_title(on_time_readings(read_feed_stream(spark, landing, max_files_per_trigger)))
    run_available(stream, changelog_writer(state_path), checkpoint, "update")


def run_hourly(spark: SparkSession, landing: str, state_path: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    stream = hourly_per_title(on_time_readings(read_feed_stream(spark, landing, max_files_per_trigger)))
    run_available(stream, changelog_writer(state_path), checkpoint, "update")


def gain_by_day(days: DataFrame) -> DataFrame:
    """Per title and day: readings, end-of-day votes and the gain over the title's previous day."""
    previous = F.lag("end_votes").over(Window.partitionBy("tconst").orderBy("day"))
    return days.select("tconst", "day", "readings", "end_votes", (F.col("end_votes") - previous).alias("gain"))


def daily_vote_gain(spark: SparkSession, state_path: str) -> DataFrame:
    return gain_by_day(current_rows(spark, state_path, DAILY_STATE, ["tconst", "day"]))


def readings_per_hour(spark: SparkSession, state_path: str) -> DataFrame:
    """Per observation hour: readings, distinct titles and the greatest vote count."""
    hours = current_rows(spark, state_path, HOURLY_STATE, ["window_start", "tconst"])
    return hours.groupBy("window_start").agg(
        F.sum("readings").cast("long").alias("readings"),
        F.count(F.lit(1)).alias("titles"),
        F.max("max_votes").alias("max_votes"),
    )


# --- late readings side table -------------------------------------------------------------------

LATE_COLUMNS = ["update_id", "tconst", "observed_at", "landed_at", "lateness_seconds"]


def late_readings_stream(feed: DataFrame) -> DataFrame:
    late = distinct_readings(feed).where(is_late())
    seconds = F.floor(
        (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("observed_at"))) / F.lit(1_000_000)
    ).cast("long")
    return late.select("update_id", "tconst", "observed_at", "landed_at", seconds.alias("lateness_seconds"))


def run_late(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
             max_files_per_trigger: int | None = None) -> None:
    """Append late readings to a Parquet side table."""
    append_available(late_readings_stream(read_feed_stream(spark, landing, max_files_per_trigger)), table_path, checkpoint)


def late_readings(spark: SparkSession, table_path: str) -> DataFrame:
    schema = columns(
        "update_id bigint, tconst string, observed_at timestamp, landed_at timestamp, lateness_seconds bigint"
    )
    return spark.read.schema(schema).parquet(table_path).distinct()
