"""Vote surges against a plain-Python version on readings made up for the tests."""

import bisect
import datetime as dt
import random

import pytest

from movielake.streaming.surges import COUNTED_SCHEMA, vote_surges

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def expected_surges(readings):
    counted = {}
    for update_id, title, at, votes in sorted(readings):
        counted.setdefault(title, {})[at] = votes
    found = []
    for title, by_time in counted.items():
        times, run = sorted(by_time), []

        def before(at, days, times=times):
            place = bisect.bisect_right(times, at - dt.timedelta(days=days))
            return times[place - 1] if place else None

        for at in [*times, None]:
            gain = None
            if at and (old := before(at, 35)) and (week := before(at, 7)) > at - dt.timedelta(days=14):
                gain = by_time[at] - by_time[week]
                if gain < 100 or gain <= by_time[week] - by_time[old]:
                    gain = None
            if gain is not None:
                run.append((at, gain))
            elif run:
                found.append((title, run[0][0], run[-1][0], len(run), max(g for _, g in run)))
                run = []
    return found


@pytest.mark.parametrize("seed", range(3))
def test_equals_plain_python(spark, seed):
    rng = random.Random(seed)
    readings = []
    for title in range(12):
        hours, votes = 0, 1000
        for _ in range(rng.choice([1, 5, 120])):
            # Whole weeks put readings on the edges of the periods compared.
            hours += rng.choice([6, 24, 72, 168, 168, 24 * 35 if title % 3 else 24])
            votes += rng.choice([0, 10, 60, 100, 500, -20])
            readings.append((len(readings), f"tt{title}", START + dt.timedelta(hours=hours), votes))
    readings += [(len(readings) + i, title, at, votes + 150) for i, (_, title, at, votes) in enumerate(rng.sample(readings, 20))]
    rows = readings + readings[::7]
    rng.shuffle(rows)
    found = vote_surges(spark.createDataFrame(rows, COUNTED_SCHEMA)).collect()
    expected = expected_surges(readings)
    assert len(expected) > 5
    utc = [(r.tconst, r.started_at.astimezone(dt.timezone.utc), r.ended_at.astimezone(dt.timezone.utc), r.readings, r.peak_gain) for r in found]
    assert sorted(utc) == sorted(expected)


def test_no_readings(spark):
    assert vote_surges(spark.createDataFrame([], COUNTED_SCHEMA)).count() == 0
