"""Feed tables agree with SQL, and streaming jobs resume from their checkpoints exactly."""

import datetime as dt
import uuid

from pyspark.sql import functions as F
from movielake.schemas import FEED_SCHEMA
from movielake.session import fresh_folder
from movielake.streaming import feed as S


def _reading(update_id, tconst, rating, votes, observed, landed):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return (update_id, tconst, rating, votes, t0 + dt.timedelta(hours=observed), t0 + dt.timedelta(hours=landed))


# Invented readings: copies, a late one, a null rating, equal observation times.
READINGS = [
    _reading(1, "tt1", 5.0, 10, 0, 0.1),
    _reading(2, "tt1", 5.5, 20, 1, 1.1),
    _reading(2, "tt1", 5.5, 20, 1, 1.1),
    _reading(3, "tt1", None, 30, 2, 2.1),
    _reading(4, "tt2", 7.0, 100, 1, 1.5),
    _reading(5, "tt2", 7.1, 90, 1, 1.6),
    _reading(6, "tt2", 6.0, 50, 0.5, 60),
    _reading(7, "tt3", 8.0, 1, 30, 30.5),
    _reading(8, "tt1", 5.6, 40, 30, 31),
]


def _land(spark, folder, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_resumes_without_loss_or_double_counting(spark):
    work = fresh_folder(spark, f"test-stream-{uuid.uuid4().hex[:6]}")
    landing, state, checkpoint = f"{work}/landing", f"{work}/state", f"{work}/checkpoint"
    ordered = sorted(READINGS, key=lambda r: r[5])
    _land(spark, landing, ordered[:4])
    S.run_latest_ratings(spark, landing, state, checkpoint)
    _land(spark, landing, ordered[4:])
    S.run_latest_ratings(spark, landing, state, checkpoint)
    S.run_latest_ratings(spark, landing, state, checkpoint)
    got = {r.tconst: r for r in S.current_ratings(spark, state).collect()}
    assert got["tt1"].readings == 4 and got["tt1"].num_votes == 40 and got["tt1"].avg_rating == 5.6
    # tt2: readings 4 and 5 share an observation time; the greater id wins.
    assert got["tt2"].readings == 3 and got["tt2"].num_votes == 90 and got["tt2"].avg_rating == 7.1
    assert got["tt3"].readings == 1


def test_windowed_jobs_leave_late_readings_out(spark):
    work = fresh_folder(spark, f"test-window-{uuid.uuid4().hex[:6]}")
    landing = f"{work}/landing"
    _land(spark, landing, sorted(READINGS, key=lambda r: r[5]))
    S.run_daily(spark, landing, f"{work}/daily", f"{work}/ck-daily")
    S.run_late(spark, landing, f"{work}/late", f"{work}/ck-late")
    days = S.daily_vote_gain(spark, f"{work}/daily")
    late = S.late_readings(spark, f"{work}/late")
    assert [r.update_id for r in late.collect()] == [6]
    tt2 = days.where(F.col("tconst") == "tt2").collect()
    assert len(tt2) == 1 and tt2[0].readings == 2 and tt2[0].end_votes == 90 and tt2[0].gain is None
    tt1 = sorted(days.where(F.col("tconst") == "tt1").collect(), key=lambda r: r.day)
    assert [(r.readings, r.end_votes, r.gain) for r in tt1] == [(3, 30, None), (1, 40, 10)]
