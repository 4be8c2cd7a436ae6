"""Input that looks almost right: JSON bodies, numbers and titles, and feeds landing in any order.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from movielake.functions.dump import parse_int, parse_rating
from movielake.functions.text import normalized_title
from movielake.plans.learning import overview_words
from movielake.schemas import FEED_SCHEMA
from movielake.session import fresh_folder
from movielake.sources.documents import quarantine, scan_documents
from movielake.streaming import feed as S

BODIES = {
    "one": ('{"id": 1}', [1]),
    "list": (' [{"id": 2}, {"id": 3}]\n', [2, 3]),
    "two values": ('{"id": 4}{"id": 5}', None),
    "two values with a comma": ('{"id": 4},{"id": 5}', None),
    "more after it": ('{"id": 6} etc', None),
    "closed too early": ('{"id": 7}],["x"', None),
    "empty": ("", None),
    "cut off": ('{"id": 8', None),
    "repeated key": ('{"id": 9, "title": "a", "title": "b"}', [9]),
}


def test_a_body_is_exactly_one_json_value(spark):
    rows = [(name, body, dt.datetime(2026, 1, 1)) for name, (body, _) in BODIES.items()]
    docs = spark.createDataFrame(rows, "file_name string, body string, landed_at timestamp")
    found = {}
    for row in scan_documents(docs).collect():
        found.setdefault(row.file_name, []).append(row.id)
    assert {name: sorted(ids) for name, ids in found.items()} == {name: ids for name, (_, ids) in BODIES.items() if ids}
    broken = {r.file_name for r in quarantine(docs).where("reason = 'unparsable'").collect()}
    assert broken == {name for name, (_, ids) in BODIES.items() if not ids}


def test_numbers_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("2021",), ("2021\n",), ("+7",), (" 7",)], "x string")
    rows = texts.select(parse_int("x").alias("i"), parse_rating("x").alias("r")).collect()
    assert [tuple(r) for r in rows] == [(2021, 2021.0), (None, None), (7, 7.0), (None, None)]


def test_titles_match_whatever_white_space_is_around_them(spark):
    titles = spark.createDataFrame([("\tFoo  bar\n",), ('" foo\tBAR "',), ("foo bar",)], "t string")
    assert {r[0] for r in titles.select(normalized_title("t")).collect()} == {"foo bar"}


def test_overviews_in_any_script_have_words(spark):
    docs = spark.createDataFrame([(1, "Дом у моря, é 12")], "id long, overview string")
    assert {r.word for r in overview_words(docs).collect()} == {"дом", "у", "моря", "é"}


@pytest.mark.parametrize("backwards", [False, True])
def test_readings_count_in_whatever_order_files_land(spark, backwards):
    start = dt.datetime(2026, 1, 1)
    hours = lambda n: dt.timedelta(hours=n)
    rows = [(i, f"tt{i % 5}", 5.0, 100 + i, start + hours(40 * i), start + hours(40 * i + (60 if i % 7 == 0 else 1))) for i in range(60)]
    schema = ["update_id", "tconst", "averageRating", "numVotes", "observed_at", "landed_at"]
    feed = spark.createDataFrame(rows, schema).select(*[F.col(f.name).cast(f.dataType) for f in FEED_SCHEMA.fields])
    work = fresh_folder(spark, "any-order")
    parts = [(0, 15), (15, 30), (30, 45), (40, 60)]  # some readings arrive twice
    parts = parts[::-1] if backwards else parts
    runs = [(S.run_latest_ratings, "latest"), (S.run_hourly, "hourly"), (S.run_late, "late")]
    for half in (parts[:2], parts[2:]):
        for low, high in half:
            feed.where(F.col("update_id").between(low, high - 1)).repartition(6).write.mode("append").parquet(f"{work}/landing")
        for run, name in runs:  # the second time from where the first one stopped
            run(spark, f"{work}/landing", f"{work}/{name}", f"{work}/{name}-state", 5)
    assert S.current_ratings(spark, f"{work}/latest").agg(F.sum("readings")).first()[0] == 60
    assert {r.tconst: r.num_votes for r in S.current_ratings(spark, f"{work}/latest").collect()} == {f"tt{i % 5}": 100 + i for i in range(55, 60)}
    late = {i for i in range(60) if i % 7 == 0}
    assert {r.update_id for r in S.late_readings(spark, f"{work}/late").collect()} == late
    assert S.readings_per_hour(spark, f"{work}/hourly").agg(F.sum("readings")).first()[0] == 60 - len(late)
