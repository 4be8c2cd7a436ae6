"""Tree encoding against the tiktoken library.  All texts are made up for the tests."""

import os
import random
import time

import pytest
import tiktoken

from movielake.llm import byte_bpe

PARTS = ["a", "B", "é", " ", "  ", "\n", "\t", "'s", "'re", "'", "12", "#", "!!", " ", "漢", "字漢", "😀", "\x1c", "\x85", "\r", "aaaa", "haha", "ing", "tion", "Ünder", "мир", "<|endoftext|>"]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)


@pytest.fixture(scope="module")
def library(file):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=byte_bpe.load(file).ranks, special_tokens={})


def test_equals_the_library(spark, file, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SPLIT_CHARS", 64)
    rng = random.Random(5)
    odd = ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(3000)]
    texts = dict(enumerate([None, "", "   ", " a", "a ", "the same", "the same", "long words " * 30_000, *odd]))
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, ids long").repartition(3)
    rows = byte_bpe.decode(byte_bpe.encode(docs, file), file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.ids, bytes(row.data)) == (library.encode_ordinary(text), text.encode()), repr(text[:100])


def test_parts_without_borders_equal_the_library(file, library):
    bpe, rng = byte_bpe.load(file), random.Random(6)
    for letters in ("a", "ab", "ha", "abc", "=-", "etaoinshrdlu", "漢字", "éa"):
        for size in (1, 7, 8, 9, 63, 500, 3001):
            for text in ("".join(rng.choices(letters, k=size)), "x" + (letters * size)[:size]):
                for part in byte_bpe.SPLIT.findall(text):
                    assert bpe.part(part) == library.encode_ordinary(part), part[:50]


def test_one_long_part_takes_time_in_proportion(file):
    bpe = byte_bpe.load(file)
    begun = time.monotonic()
    ids = bpe.part("x" + "ha" * 100_000)
    assert bpe.bytes(ids) == b"x" + b"ha" * 100_000
    assert time.monotonic() - begun < 60


def test_slices_split_like_the_whole():
    rng = random.Random(7)
    for _ in range(500):
        text = "".join(rng.choices(PARTS, k=60))
        pieces = list(byte_bpe.slices(text, 10))
        assert "".join(pieces) == text
        assert [x for piece in pieces for x in byte_bpe.SPLIT.findall(piece)] == byte_bpe.SPLIT.findall(text)


def test_empty_table_and_null_ids(spark, file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode(docs, file).count() == 0
    none = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert {bytes(r.data) for r in byte_bpe.decode(none, file).collect()} == {b""}
