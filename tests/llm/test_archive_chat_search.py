"""Archives, chat formatting and vector search against brute force.  All pages and turns are made up for the tests."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from movielake.llm import chat_format, metric_search, warc
from movielake.session import fresh_folder


def test_archived_pages_come_back(spark):
    same = "<p>é same</p>" * 20
    pages = {i: (f"http://{'abc'[i % 3]}.example.com:80/p?q={i % 5}", same if i % 3 else f"<b>{i}</b>" * 30) for i in range(60)}
    pages |= {100: (None, None), 101: ("no url\r\nX: y", ""), 102: ("http://a.example.com", "short"), 103: ("http://a.example.com", "short"), 104: ("https://é.example/ü", "x\r\n\r\n" * 50_000)}
    rows = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in pages.items()], "page_id long, url string, html string, key string").repartition(4)
    folder = fresh_folder(spark, "archive")
    warc.archive(rows, folder)
    keys = rows.select(warc.key_of(F.col("url"), F.col("page_id")).alias("key"))
    found = {r.page_id: r for r in warc.read_records(folder, warc.locate(spark, folder, keys)).collect()}
    assert set(found) == set(pages)
    for i, (_, html) in pages.items():
        payload = (html or "").encode()
        revisit = html == same and i != 1
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), sha256(payload).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 1) if revisit else ("response", None))
        assert found[i].payload == (None if revisit else payload)
    nameless = spark.createDataFrame([(None, None, None), (None, "http://a.example.com", same), (3, "http://a.example.com", same), (3, "http://a.example.com", same), (9, None, same)], "page_id long, url string, html string")
    other = fresh_folder(spark, "archive")
    warc.archive(nameless, other)
    keys = nameless.select(warc.key_of(F.col("url"), F.col("page_id")).alias("key"))
    found = warc.read_records(other, warc.locate(spark, other, keys)).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in found) == {(None, "response", None): 2, (3, "response", None): 2, (9, "revisit", 3): 1}
    unknown = spark.createDataFrame([("",), ("zz,none)/ 1",)], "key string")
    assert warc.locate(spark, folder, unknown).count() == 0


def test_folders_of_object_stores_are_known_to_pyarrow():
    names = ["s3a://bucket/archive", "s3n://bucket/archive", "s3://bucket/s3a://x", "file:///tmp/x", "hdfs://host/x"]
    assert [warc.pyarrow_uri(name) for name in names] == ["s3://bucket/archive", "s3://bucket/archive", *names[2:]]


def test_empty_tables_give_no_rows(spark):
    folder = fresh_folder(spark, "archive")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.archive(pages, folder)
    assert warc.read_records(folder, warc.locate(spark, folder, pages.select(warc.key_of(F.col("url"), F.col("page_id")).alias("key")))).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.digests(chat_format.format_conversations(turns)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert metric_search.top_matches(vectors, F.col("vec_id") % 50 == 0).count() == 0


def test_very_long_roles_and_texts_come_back(spark):
    rows = [(1, 0, "x" * 100_000, "text"), (1, 1, ":\\# " * 30_000, "\\### " * 50_000)]
    done = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(t) for t in done.select(chat_format.read_turns(F.col("formatted")).alias("turns")).first().turns] == [row[2:] for row in rows]


def test_equal_keys_are_found_in_all_their_blocks(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    ids = [None] * 11 + [1, 2, 2, 2, 2, 3] + [7] * 6 + [8]
    pages = spark.createDataFrame([(i, "http://a.example.com/p", f"page {n}") for n, i in enumerate(ids)], "page_id long, url string, html string")
    folder = fresh_folder(spark, "archive")
    warc.archive(pages, folder)
    assert spark.read.parquet(f"{folder}/directory").count() >= len(ids) / 3
    keys = pages.select(warc.key_of(F.col("url"), F.col("page_id")).alias("key"))
    found = warc.read_records(folder, warc.locate(spark, folder, keys)).collect()
    assert Counter((r.page_id, bytes(r.payload)) for r in found) == Counter((i, f"page {n}".encode()) for n, i in enumerate(ids))


def test_conversations_come_back(spark):
    texts = ["plain", "", None, "</turn>", "### user: hi", r"\### assistant: </turn> ok", "<\\/turn>", "a\\", "#", "x\n### assistant: y</turn>\n", ": "]
    rng = random.Random(2)
    turns = {c: [(t, rng.choice(["user", "assistant", "odd: #role\\", None]), rng.choice(texts)) for t in range(rng.randint(1, 9))] for c in range(80)}
    rows = [(c, *turn, "x") for c, own in turns.items() for turn in own]
    rng.shuffle(rows)
    done = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rows string"))
    for row in done.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("segments")).alias("learned")).collect():
        own = [(role or "", text or "") for _, role, text in turns[row.conv_id]]
        assert [tuple(t) for t in row.turns] == own
        assert row.learned == "".join(text for role, text in own if role == "assistant")
        assert row.formatted.count("### ") == 1 + sum(a[0] != b[0] for a, b in zip(own, own[1:]))


def test_vector_search_is_exact(spark):
    rng = random.Random(4)
    vectors = {i: [rng.gauss(0, 1) for _ in range(8)] for i in range(700)} | {i: [0.5] * 8 for i in range(700, 1000)}
    vectors |= {1000: None, 1050: [1.0, None], 1100: [float("nan")] * 8, 1150: [float("inf")] * 8, 1200: [3.0], 1250: []}
    repeated = [(50, vectors[50], 1), (None, vectors[50], 1), (None, None, 1)]
    rows = spark.createDataFrame([*((i, v, 1) for i, v in vectors.items()), *repeated], "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in metric_search.top_matches(rows, F.col("vec_id") % 50 == 0, tree_rows=300, block_rows=7).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = {i: [int(256 * x // 1) for x in v] for i, v in vectors.items() if i < 1000 or i >= 1200}
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for q in [i for i in whole if i % 50 == 0]:
        best = sorted((-score(whole[q], v), i) for i, v in [*whole.items(), (50, whole[50])] if i != q)[:5]
        assert found.pop(q) == {k: (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert not found


def test_one_query_for_each_id(spark):
    rows = spark.createDataFrame([(50, [1.0, 0.0]), (50, [0.0, 2.0]), (1, [1.0, 0.0]), (2, [3.0, 0.0])], "vec_id long, embedding array<double>")
    found = metric_search.top_matches(rows, F.col("vec_id") == 50, k=2, scale=1).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 2, 3), (2, 1, 1)]


def test_grouped_vectors_are_searched_in_few_regions(spark):
    rng = np.random.default_rng(6)
    middles = rng.normal(0, 40, (12, 16))
    points = np.floor(middles[rng.integers(0, 12, 3000)] + rng.normal(0, 1, (3000, 16)))
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())], "vec_id long, embedding array<double>")
    found = {}
    for r in metric_search.top_matches(rows, F.col("vec_id") % 20 == 0, scale=1, tree_rows=50, block_rows=40).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    scores = points[::20] @ points.T
    for q, own in zip(range(0, 3000, 20), scores, strict=True):
        best = sorted((-s, i) for i, s in enumerate(own.tolist()) if i != q)[:5]
        assert found[q] == {k: (i, -s) for k, (s, i) in enumerate(best, 1)}
    # With the fifth score known, few regions can hold a better one.
    near = np.argmin(((points[:, None] - middles) ** 2).sum(2), axis=1)
    radii = np.array([np.linalg.norm(points[near == g] - m, axis=1).max() for g, m in enumerate(middles)])
    regions = metric_search.Regions(middles, radii, np.ones(12, np.int64))
    queries = [(q, points[q].tolist(), 0, 0, float(found[q][5][1])) for q in found]
    asked = spark.createDataFrame(queries, "vec_id long, v array<double>, home long, block long, least double")
    assert metric_search.promising(asked, regions).count() < 0.2 * 12 * len(found)


def test_vector_search_in_empty_table(spark):
    rows = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert metric_search.top_matches(rows, F.col("vec_id") == 1).count() == 0
    unasked = spark.createDataFrame([(1, [1.0])], rows.schema)
    assert metric_search.top_matches(unasked, F.col("vec_id") == 2).count() == 0
