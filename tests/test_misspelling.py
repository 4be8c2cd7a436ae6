"""Typing errors in titles.  All titles and documents are made up for the tests."""

import datetime as dt
import json
import random

from movielake.operators.misspelling import one_error_apart
from movielake.plans.documents import link_misspelt
from movielake.plans.movies import BASICS_RENAMES
from movielake.sources.documents import scan_documents


def is_one_error(a: str, b: str) -> bool:
    """Whether changing ``a`` in one place gives ``b``, without touching a digit."""
    if a == b:
        return True
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) == len(b):
        if a[i + 1 :] == b[i + 1 :]:
            return not (a[i].isdigit() or b[i].isdigit())
        return a[i : i + 2] == b[i : i + 2][::-1] and a[i + 2 :] == b[i + 2 :] and not a[i : i + 2].isdigit()
    longer, shorter = (a, b) if len(a) > len(b) else (b, a)
    return longer[:i] + longer[i + 1 :] == shorter and not longer[i].isdigit()


def test_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = sorted({"".join(rng.choices("abé1", k=rng.randint(0, 5))) for _ in range(400)})
    rows = spark.createDataFrame([(k, t) for t in texts for k in (1, 2) if k == 1 or len(t) < 3], "kind int, name string")
    asked, known = rows.where("kind = 1 or name < 'b'"), rows
    found = {(r.kind, r.name, r.near) for r in one_error_apart(asked, known, "name", ["kind"]).collect()}
    left, right = ([(r.kind, r.name) for r in t.collect()] for t in (asked, known))
    assert found == {(k, a, b) for k, a in left for other, b in right if k == other and is_one_error(a, b)}


MOVIES = [("tt1", "The Long Harbour", "2020"), ("tt2", "Night Ferry", "2021"), ("tt3", "Night Merry", "2021"), ("tt4", "Part 2 of Us", "2020"), ("tt5", "Ice", "2020")]
DOCUMENTS = {
    1: ("The Long Habrour", "2020-03-01", 1, "tt1"),  # swapped letters
    2: ("The Long Harbour", "2021-01-02", 1, "tt1"),  # released a year later
    3: ("Night Jerry", "2021-06-01", 2, None),  # two movies are as near
    4: ("Night Ferry", "2021-06-01", None, None),  # exact, so not misspelt
    5: ("Part 3 of Us", "2020-06-01", None, None),  # another part
    6: ("Ace", "2020-06-01", None, None),  # too short
    7: (None, "2020-06-01", None, None),
    8: ("The Long Harbur", None, None, None),
    9: ("The Long Habrour", "2020-09-09", 1, "tt1"),  # the same error again
    10: ("The Long Harbor", "2023-01-01", None, None),  # too late
}


def test_misspelt_documents_find_their_movie(spark):
    names = list(BASICS_RENAMES)
    fill = {"titleType": "movie", "isAdult": "0"}
    rows = [fill | {"tconst": t, "primaryTitle": p, "originalTitle": p, "startYear": y} for t, p, y in MOVIES]
    basics = spark.createDataFrame([tuple(r.get(n) for n in names) for r in [*rows, rows[0]]], ", ".join(f"{n} string" for n in names))
    bodies = [{"id": i, "title": d[0], "release_date": d[1]} for i, d in DOCUMENTS.items()] + [{"id": 11, "imdb_id": "tt2", "title": "Night Fery", "release_date": "2021-01-01"}]
    docs = spark.createDataFrame([("a.json", json.dumps(bodies), dt.datetime(2026, 1, 1))], "file_name string, body string, landed_at timestamp")
    found = {r.tmdb_id: (r.candidates, r.imdb_title_id) for r in link_misspelt(scan_documents(docs), basics).collect()}
    assert found == {i: (d[2], d[3]) for i, d in DOCUMENTS.items() if d[2]}
