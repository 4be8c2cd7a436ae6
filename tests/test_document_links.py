"""Links from documents to movies by title and year.  All rows are made up for the tests."""

import datetime as dt
import json

from movielake.plans.documents import link_by_title
from movielake.plans.movies import BASICS_RENAMES
from movielake.sources.documents import scan_documents

MOVIES = [("tt1", "Café  Noir", "Black Coffee", "2020"), ("tt2", "Twins", "Twins", "2021"), ("tt3", "TWINS", None, "2021"), ("tt4", "Undated", "Undated", None)]
DOCUMENTS = {
    1: (None, '"café noir"', "2020-02-29", 1, "tt1"),
    2: ("", "black coffee", "2020-01-01", 1, "tt1"),
    3: ("tt99", "twins", "2021-05-05", 2, None),
    4: (None, "Twins", "2021-02-30", 0, None),
    5: (None, "Undated", None, 0, None),
    6: (None, None, "2020-01-01", 0, None),
}


def test_documents_find_their_movie_by_title_and_year(spark):
    names = list(BASICS_RENAMES)
    fill = {"titleType": "movie", "isAdult": "0"}
    rows = [fill | {"tconst": t, "primaryTitle": p, "originalTitle": o, "startYear": y} for t, p, o, y in MOVIES]
    basics = spark.createDataFrame([tuple(r.get(n) for n in names) for r in [*rows, rows[0]]], ", ".join(f"{n} string" for n in names))
    bodies = [{"id": i, "imdb_id": d[0], "title": d[1], "release_date": d[2]} for i, d in DOCUMENTS.items()] + [{"id": 7, "imdb_id": "tt1", "title": "Twins"}]
    docs = spark.createDataFrame([("a.json", json.dumps(bodies), dt.datetime(2026, 1, 1))], "file_name string, body string, landed_at timestamp")
    found = {r.tmdb_id: (r.imdb_id, r.candidates, r.imdb_title_id) for r in link_by_title(scan_documents(docs), basics).collect()}
    assert found == {i: (d[0], d[3], d[4]) for i, d in DOCUMENTS.items()}
