"""Watch the feed for vote surges: times when a title gains far more votes than in the weeks before.

The stream only stores the readings that count, so it keeps no state, and a
restart continues behind the last file it took in.  Surges are found in the
stored readings; they don't depend on the order of arrival.

A title's readings are spread over periods of five weeks, and no task needs more
than two of these and one older reading, so a title with very many readings is
worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from movielake.schemas import columns
from movielake.streaming.feed import append_available, is_late, read_feed_stream

DAY = 86_400_000_000  # microseconds
WEEK, PERIOD = 7 * DAY, 35 * DAY

COUNTED_SCHEMA = columns("update_id bigint, tconst string, observed_at timestamp, numVotes bigint")


def run_watch(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
              max_files_per_trigger: int | None = None) -> None:
    """Append newly landed readings that aren't late to a Parquet table."""
    counted = read_feed_stream(spark, landing, max_files_per_trigger).where(~is_late())
    append_available(counted.select(*COUNTED_SCHEMA.names), table_path, checkpoint)


def watched_readings(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(COUNTED_SCHEMA).parquet(table_path)


def _with_earlier(readings: DataFrame) -> DataFrame:
    """Each period's readings (``own``) with those of the period before and the last one before that."""
    last = readings.groupBy("tconst", "period").agg(F.max(F.struct("at", "votes")).alias("last"))
    older = Window.partitionBy("tconst").orderBy("period").rangeBetween(Window.unboundedPreceding, -2)
    oldest = last.select("tconst", "period", F.max("last").over(older).alias("last")).where("last is not null")
    spread = readings.withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1))))
    spread = spread.select("tconst", (F.col("period") + F.col("ahead")).alias("period"), "at", "votes", (F.col("ahead") == 0).alias("own"))
    return spread.unionByName(oldest.select("tconst", "period", "last.at", "last.votes", F.lit(False).alias("own")))


def vote_surges(readings: DataFrame, least_gain: int = 100) -> DataFrame:
    """``tconst, started_at, ended_at, readings, peak_gain``: unbroken runs of surging readings.

    A reading surges if its title gained at least ``least_gain`` votes in the
    seven days up to it, and more than in the four weeks before these.  A title
    without a reading from 35 days before or earlier, or without one in the week
    before the last, can't be judged and doesn't surge.  Copies of a reading
    count once; of readings made at the same time the one with the greatest
    ``update_id`` counts.
    """
    at = F.unix_micros("observed_at").alias("at")
    latest = readings.groupBy("tconst", at).agg(F.max(F.struct("update_id", "numVotes")).alias("latest"))
    period = F.floor(F.col("at") / F.lit(PERIOD)).alias("period")
    seen = _with_earlier(latest.select("tconst", period, "at", F.col("latest.numVotes").alias("votes")))

    by_time = Window.partitionBy("tconst", "period").orderBy("at")
    until_week = by_time.rangeBetween(Window.unboundedPreceding, -WEEK)
    until_period = by_time.rangeBetween(Window.unboundedPreceding, -PERIOD)
    gains = seen.select(
        "*",
        F.lag("at").over(by_time).alias("previous"),
        F.last("at").over(until_week).alias("week_at"),
        F.last("votes").over(until_week).alias("week_votes"),
        F.last("votes").over(until_period).alias("period_votes"),
    ).where("own").withColumn("gain", F.col("votes") - F.col("week_votes"))
    surges = (
        (F.col("gain") >= least_gain)
        & (F.col("gain") > F.col("week_votes") - F.col("period_votes"))
        & (F.col("week_at") > F.col("at") - 2 * WEEK)
    )
    judged = gains.withColumn("surges", F.coalesce(surges, F.lit(False)))
    calm = F.count_if(~F.col("surges")).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    runs = judged.withColumn("calm", calm).where("surges").groupBy("tconst", "period", "calm").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.min("previous").alias("previous"),
        F.count("*").alias("readings"), F.max("gain").alias("peak_gain"),
    )
    # A run goes on in the next period if no other reading lies between.
    in_title = Window.partitionBy("tconst").orderBy("start")
    is_new = ~F.lag("end").over(in_title).eqNullSafe(F.col("previous"))
    surge = F.count_if("is_new").over(in_title.rowsBetween(Window.unboundedPreceding, 0))
    return runs.withColumn("is_new", is_new).withColumn("surge", surge).groupBy("tconst", "surge").agg(
        F.timestamp_micros(F.min("start")).alias("started_at"),
        F.timestamp_micros(F.max("end")).alias("ended_at"),
        F.sum("readings").alias("readings"),
        F.max("peak_gain").alias("peak_gain"),
    ).drop("surge")
