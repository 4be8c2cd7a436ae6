"""Encoding and packing against the tokenizers library.  All texts are made up for the tests."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from movielake.llm import packing, word_bpe

PARTS = ["a", "B", "é", "é", " ", "  ", "\n", "\t", "'s", "'S", "12", "#", "!!", " ", "漢", "😀", "　", "<|endoftext|>", "<|startoftext|>", "<|", "Σ", "İ", "ß", "\\", "word", " the", "\x1c", "\x85", "\r", "aaaa"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    odd = ["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(3000)]
    return dict(enumerate([None, "", "   ", " a", "a ", "the same", "the same", "long " * 30_000, *odd]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, ids long").repartition(3)


def test_word_bpe_equals_the_library(docs, texts):
    file = path(word_bpe.TOKENIZER_FILE)
    own = Tokenizer.from_file(file)
    rows = word_bpe.decode(word_bpe.encode(docs, file), file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.text) == (ids, own.decode(ids, skip_special_tokens=False)), repr(texts[row.doc_id])


def test_packing_holds_every_id_once(docs, texts):
    file = path(packing.TOKENIZER_FILE)
    own = Tokenizer.from_file(file)
    pieces, sequences = {}, {}
    for row in packing.pack(docs, file, length=64).collect():
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        assert len(row.ids) == 4 * row.length and crc32(row.ids)
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(r.ids for r in sorted(pieces[doc_id], key=lambda r: r.start)), "<u4").tolist()
        assert ids == [*own.encode(text or "", add_special_tokens=False).ids, 0], repr(text)
        assert {r.doc_tokens for r in pieces[doc_id]} == {len(ids)}
    assert sorted(sequences) == list(range(len(sequences)))
    for number, parts in sequences.items():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] == 64 or number == len(sequences) - 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, path(packing.TOKENIZER_FILE)).count() == 0
    assert word_bpe.encode(docs, path(word_bpe.TOKENIZER_FILE)).count() == 0
