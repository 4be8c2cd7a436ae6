"""Shared passages and near duplicates against brute force.  All texts are made up for the tests."""

import random
from itertools import combinations

import pytest
import xxhash

from movielake.llm import simhash, suffix_dedup

DOCS = "doc_id long, text string, lang string, word long, n_chars long"


def invented(words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(words)]


@pytest.fixture(scope="module")
def shared_docs():
    p, q = invented(60, 1), invented(50, 2)
    texts = {
        1: " ".join(invented(100, 3) + p),
        2: "\n".join(invented(30, 4) + p + invented(30, 5)),
        3: " ".join(q),
        4: " \t" + " ".join(q) + " ",
        5: " ".join(invented(20, 6) + q[:49] + invented(20, 7)),
        6: "",
        7: None,
        8: " ".join(["again"] * 300),
        9: " ".join(invented(10, 8) + ["again"] * 70),
        10: " ".join(p[20:] + invented(5, 9) + q + p),
        11: "short text",
        12: "short text",
    }
    for i in range(20, 60):
        texts[i] = " ".join(invented(5, i) + p[:55] + invented(7, -i))
    return texts


def brute_force_words(texts: dict, size: int = 50) -> dict[int, set[int]]:
    """Places of words in passages that a document of smaller id has too."""
    first, found = {}, {}
    split = {i: (t or "").split() for i, t in sorted(texts.items())}
    for i, words in split.items():
        for at in range(len(words) - size + 1):
            first.setdefault(tuple(words[at : at + size]), i)
    for i, words in split.items():
        hit = {at + k for at in range(len(words) - size + 1) if first[tuple(words[at : at + size])] < i for k in range(size)}
        if hit:
            found[i] = hit
    return found


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeated_passages_equal_brute_force(spark, shared_docs, partitions):
    docs = spark.createDataFrame([(i, t, "xx", 5, len(t or "")) for i, t in shared_docs.items()], DOCS).repartition(partitions)
    found = {}
    for row in suffix_dedup.repeated_passages(docs).collect():
        found.setdefault(row.doc_id, set()).update(range(row.word, row.word + row.n_words))
        assert all(i < row.doc_id for i in row.first_ids)
    assert found == brute_force_words(shared_docs)


def test_cut_repeats_leaves_one_copy(spark, shared_docs):
    docs = spark.createDataFrame([(i, t, "xx", 5, len(t or "")) for i, t in shared_docs.items()], DOCS)
    left = {r.doc_id: r for r in suffix_dedup.cut_repeats(docs).collect()}
    assert 4 not in left and {3, 6, 7, 11, 12} <= set(left)
    marked = brute_force_words(shared_docs)
    for i, row in left.items():
        if i in marked:
            assert row.text.split() == [w for k, w in enumerate(shared_docs[i].split()) if k not in marked[i]]
            assert row.n_chars == len(row.text)
        else:
            assert row.text == shared_docs[i]
    assert suffix_dedup.cut_repeats(docs).columns == docs.columns


def brute_force_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    base = invented(400, 11)
    texts = {i: " ".join(base[:i] + ["Changed"] + base[i + 1 :]) for i in range(0, 400, 9)}
    texts |= {1000 + i: " ".join(invented(40, i)) for i in range(40)} | {2000: None, 2001: "", 2002: " \n", 2003: "É ONE two", 2004: "É one TWO"}
    prints = {i: brute_force_fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    linked = [(a, b) for a, b in combinations(texts, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    for _ in texts:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    docs = spark.createDataFrame([(i, t, "xx", 5, 0) for i, t in texts.items()], DOCS)
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", root[i]) for i in texts}
    kept = {r.doc_id for r in simhash.keep_first(docs).collect()}
    assert kept == set(root.values())


def test_anchors_meet_for_every_close_pair(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        pairs.append((a, b))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = [(signed(x), k) for k, pair in enumerate(pairs) for x in pair]
    placed = simhash.anchored(spark.createDataFrame(rows, "fingerprint long, first_id long")).collect()
    at = {}
    for r in placed:
        at.setdefault((r.first_id, r.fingerprint, r.home), set()).add(r.anchor)
    for k, (a, b) in enumerate(pairs):
        assert at[k, signed(a), True] & (at[k, signed(b), True] | at[k, signed(b), False])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert suffix_dedup.repeated_passages(docs).count() == 0
    assert suffix_dedup.cut_repeats(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0


def test_long_texts_are_fingerprinted_in_steps(monkeypatch):
    text = " ".join(f"Word{i % 37}\n\t{i % 11}" for i in range(500))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "STEP_SHINGLES", 7)
    assert simhash.fingerprint(text) == whole
