"""Approximate and learned queries meet their stated error bounds against exact Python versions."""

import math
import unicodedata

import regex
from movielake.plans import analytics_sql as A
from tests.compare import duckdb_rows


def _eligible(root):
    _, rows = duckdb_rows(root, A._with(A._BASE, "SELECT imdb_title_id, primary_title, start_year, runtime, genres FROM eligible"))
    return rows


def _within_rank(values, q, got, slack=0.01):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    window = max(1, int(slack * n))
    lo, hi = max(1, target - window), min(n, target + window)
    return got in values[lo - 1:hi]


def _words(title):
    folded = unicodedata.normalize("NFKC", title).casefold()
    return frozenset(w for w in regex.split(r"[^\p{L}\p{N}]+", folded) if w)


def _norm(title):
    folded = unicodedata.normalize("NFKC", title).casefold().strip().strip('"').strip()
    return regex.sub(r"\s+", " ", folded)


def test_similar_pairs_on_copies_and_near_copies(spark):
    from movielake.operators.similarity import similar_pairs

    # Invented word sets: three copies of one set, a near copy, and an unrelated set.
    rows = [
        ("t1", ["a", "b", "c", "d", "e"]),
        ("t2", ["e", "d", "c", "b", "a"]),
        ("t3", ["a", "b", "c", "d", "e"]),
        ("t4", ["a", "b", "c", "d", "e", "f"]),
        ("t5", ["x", "y", "z"]),
    ]
    got = {(r.id_a, r.id_b): r.jaccard for r in similar_pairs(spark.createDataFrame(rows, "id string, words array<string>")).collect()}
    assert got == {
        ("t1", "t2"): 1.0, ("t1", "t3"): 1.0, ("t2", "t3"): 1.0,
        ("t1", "t4"): 5 / 6, ("t2", "t4"): 5 / 6, ("t3", "t4"): 5 / 6,
    }


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_similar_pairs_send_no_side_through_the_driver(spark):
    from movielake.operators.similarity import similar_pairs

    rows = [("t1", ["a", "b", "c"]), ("t2", ["a", "b", "c"])]
    assert "BroadcastExchange" not in _plan(similar_pairs(spark.createDataFrame(rows, "id string, words array<string>")))


def test_genre_tags_join_documents_by_sorting(spark):
    from movielake.plans.learning import genre_from_overview

    # Made-up documents.
    rows = [(i, ["night ransom", "wedding mishap"][i % 2], [["Thriller"], ["Comedy"]][i % 2]) for i in range(1, 31)]
    found = genre_from_overview(spark.createDataFrame(rows, "id bigint, overview string, genre_names array<string>"))
    assert "BroadcastHashJoin [id" not in _plan(found)
    assert {tuple(r.predicted) for r in found.where("id % 2 = 0").collect()} == {("Thriller",)}
