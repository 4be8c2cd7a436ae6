"""Fill-in-the-middle examples against a plain version.  All texts are made up for the tests."""

import random
import re
from hashlib import sha256

import pytest

from movielake.llm import infill

PARTS = ["\n", "\n\n", "a", "é", "漢", " b ", "\r\n", "<", "<P", ">", "<S>", "\\E", "x" * 50]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = ["".join(rng.choices(PARTS, [6, 2, 5, 5, 5, 5, 2, 2, 2, 2, 0.3, 1, 1], k=rng.randint(1, 20))) for _ in range(500)]
    return dict(enumerate([None, "", "\n", "one line", "<P>", "long line\n" * 50_000, "y" * 300_000, *odd]))


def plain_version(doc_id, text, share):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in infill.MARKS) or h[2] % 100 >= share:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("share", [100, 40])
def test_equals_the_plain_version_and_comes_back(spark, texts, share):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, form string").repartition(3)
    rows = infill.transform(docs, "7:", share).withColumn("restored", infill.restored()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert tuple(row)[1:6] == plain_version(row.doc_id, text, share), repr(text[:100])
        assert row.restored == text
    assert {r.form for r in rows} == {"plain", "spm", "psm"}


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "c")], "doc_id long, text string")
    rows = infill.transform(docs, "7:").collect()
    assert len(rows) == 3 and len({r.text for r in rows if r.doc_id == 1}) == 1
    assert infill.transform(docs.filter("false"), "7:").count() == 0
