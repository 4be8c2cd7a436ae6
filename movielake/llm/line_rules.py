"""Quality rules: word and line counts, and a conditional random field that tells content lines from boilerplate."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from movielake.llm.batches import steps
from movielake.llm.words import SPACE, apart_hashes, mix, text_bytes, window_hashes, word_hashes, word_places

MIN_WORDS, MAX_REPEATED_PERCENT, MIN_CONTENT_SHARE = 50, 50, 0.5
#: Most labelled documents that the field is fitted on; those with the smallest hash of their id are taken.
FIT_DOCUMENTS = 4_000
#: Most lines of each of these that count for the fit, from the middle of longer ones.
FIT_LINES = 500

SYMBOL, UPPER, DIGIT, STOP = (np.isin(np.arange(256), list(x)) for x in (b"#*$%&|<>", bytes(range(65, 91)), b"0123456789", b".?!:"))
CONTINUED = (np.arange(256) & 0xC0) == 0x80
N_FEATURES = 9


class Field(NamedTuple):
    """A linear chain over the states boilerplate (0) and content (1): weights of line features for content, and of transitions."""

    features: np.ndarray
    steps: np.ndarray


class Lines(NamedTuple):
    """Lines of many texts: their text, features and characters in words; and counts by text."""

    text: np.ndarray
    features: np.ndarray
    chars: np.ndarray
    counts: dict[str, np.ndarray]


def first_of_equal(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether an equal one came before, and whether there is any other equal one."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order], prepend=keys[order[:1]] ^ np.uint64(1)) == 0
    later, any_other = np.empty(len(keys), bool), np.empty(len(keys), bool)
    later[order] = same
    any_other[order] = same | np.append(same[1:], False)
    return later, any_other


def lines_of(texts: pa.Array) -> Lines:
    data, offsets = text_bytes(texts)
    n = len(texts)
    newlines = np.flatnonzero(data == 10)
    text_of = np.searchsorted(offsets, newlines, side="right") - 1
    text = np.concatenate([np.arange(n), text_of])
    order = np.lexsort((np.concatenate([offsets[:-1], newlines + 1]), text))
    starts = np.concatenate([offsets[:-1], newlines + 1])[order]
    ends = np.concatenate([offsets[1:], newlines])
    ends = ends[np.lexsort((ends, text))]
    text = text[order]

    def count(marked: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(marked, out=sums[1:])
        return sums[ends] - sums[starts]

    word_starts, word_ends, n_words = word_places(data, offsets)
    chars = count(~(CONTINUED | SPACE)[data])
    words = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
    symbols = count(SYMBOL[data])
    of_text = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
    repeated, _ = first_of_equal(apart_hashes(data, starts, ends) ^ of_text[text])
    repeated &= words > 0

    word_text = np.repeat(np.arange(n), n_words)
    triples = window_hashes(word_hashes(data, word_starts, word_ends), 3) ^ of_text[word_text[: max(0, len(word_text) - 2)]]
    inside = np.flatnonzero(word_text[:-2] == word_text[2:]) if len(word_text) > 2 else np.zeros(0, np.int64)
    _, again = first_of_equal(triples[inside])
    covered = np.zeros(len(word_text) + 2, bool)
    for shift in range(3):
        covered[inside[again] + shift] = True

    size = np.maximum(chars, 1)
    last = np.searchsorted(word_ends, ends, side="right") - 1
    stops = np.zeros(len(starts), bool)
    stops[words > 0] = STOP[data[word_ends[last[words > 0]] - 1]]
    features = np.stack([np.ones(len(starts)), symbols / size, count(UPPER[data]) / size, count(DIGIT[data]) / size, np.log1p(words) / 5, np.minimum(chars / np.maximum(words, 1), 30) / 10, repeated, stops, words == 0], axis=1)
    sums = lambda x: np.bincount(text, x, n).astype(np.int64)
    counts = {"n_words": n_words.astype(np.int64), "word_chars": sums(chars), "n_symbols": sums(symbols), "n_dup_lines": sums(repeated), "n_repeat_words": np.bincount(word_text, covered[:-2], n).astype(np.int64)}
    return Lines(text, features, chars, counts)


def decode(lines: Lines, n: int, field: Field) -> np.ndarray:
    """The likeliest state of each line (Viterbi), for all texts side by side."""
    sizes = np.bincount(lines.text, minlength=n)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    content = lines.features @ field.features
    score = np.zeros((n, 2))
    came = np.zeros((len(content), 2), np.int8)
    longest = int(sizes[0]) if n else 0
    open_texts = np.searchsorted(-sizes, -np.arange(longest), side="left")  # texts with more than so many lines
    for at, m in enumerate(open_texts.tolist()):
        row = first[:m] + at
        if at:
            paths = score[:m, :, None] + field.steps
            came[row] = paths.argmax(1)
            score[:m] = paths.max(1)
        score[:m, 1] += content[row]
    states = np.zeros(len(content), np.int8)
    state = score.argmax(1)
    for at in range(longest - 1, -1, -1):
        m = open_texts[at]
        row = first[:m] + at
        states[row] = state[:m]
        state[:m] = came[row, state[:m]]
    return states


def with_joined(features: list[np.ndarray], labels: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Lines and line states to learn from: documents whose lines all have the document's label, and such documents joined.

    A good document and a bad one, one after the other, show the field where
    content and boilerplate meet.
    """
    states = [np.full(len(f), label) for f, label in zip(features, labels, strict=True)]
    pairs = list(zip(np.flatnonzero(labels == 1), np.flatnonzero(labels == 0), strict=False))
    pairs = [pair[:: 1 if i % 2 else -1] for i, pair in enumerate(pairs)]
    join = lambda parts: [np.concatenate([parts[i] for i in pair]) for pair in pairs]
    return features + join(features), states + join(states)


def fit_field(features: list[np.ndarray], states: list[np.ndarray], rounds: int = 150) -> Field:
    """Fits the field to documents with a state for every line, by gradient ascent on the likelihood."""
    width = features[0].shape[1] if features else N_FEATURES
    w, steps_ = np.zeros(width), np.zeros((2, 2))
    if not features:
        return Field(w, steps_)
    order = np.argsort([-len(f) for f in features], kind="stable")
    features = [features[i] for i in order]
    sizes = np.array([len(f) for f in features])
    flat, text = np.concatenate(features), np.repeat(np.arange(len(sizes)), sizes)
    first, y = np.cumsum(sizes) - sizes, np.concatenate([states[i] for i in order])
    inner = np.flatnonzero(np.diff(text) == 0)
    open_texts = [int((sizes > at).sum()) for at in range(sizes[0])]
    true_w = (flat * y[:, None]).sum(0)
    true_steps = np.bincount(2 * y[inner] + y[inner + 1], minlength=4).reshape(2, 2).astype(float)
    moment, second = np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, rounds + 1):
        emit = np.stack([np.zeros(len(flat)), flat @ w], axis=1)
        ahead, back = np.zeros((len(flat), 2)), np.zeros((len(flat), 2))
        for at, m in enumerate(open_texts):
            row = first[:m] + at
            ahead[row] = emit[row] + (np.logaddexp.reduce(ahead[row - 1][:, :, None] + steps_, axis=1) if at else 0)
        for at in range(len(open_texts) - 1, 0, -1):
            row = first[: open_texts[at]] + at
            back[row - 1] = np.logaddexp.reduce(steps_ + (emit[row] + back[row])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[first + sizes - 1], axis=1)[text]
        pairs = np.exp(ahead[inner][:, :, None] + steps_ + (emit[inner + 1] + back[inner + 1])[:, None, :] - total[inner][:, None, None])
        content = np.exp(ahead[:, 1] + back[:, 1] - total)
        gradient = np.concatenate([true_w - content @ flat, (true_steps - pairs.sum(0)).ravel()]) / len(flat) - 1e-4 * np.concatenate([w, steps_.ravel()])
        moment, second = 0.9 * moment + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        change = 0.2 * moment / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w, steps_ = w + change[:width], steps_ + change[width:].reshape(2, 2)
    return Field(w, steps_)


def fit(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> Field:
    """The field fitted on at most ``most`` documents with a quality label (0 or 1), whose line features come to the driver."""
    chosen = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            lines = lines_of(batch["text"])
            cuts = np.searchsorted(lines.text, np.arange(batch.num_rows + 1))
            over = np.maximum(np.diff(cuts) - FIT_LINES, 0)
            begins, ends = cuts[:-1] + over // 2, cuts[1:] - (over + 1) // 2
            rows = [lines.features[a:b].astype("<f4").tobytes() for a, b in zip(begins, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"].cast(pa.int32()), pa.array(rows, pa.binary())], ["doc_id", "quality", "features"])

    rows = sample.mapInArrow(run, "doc_id long, quality int, features binary").orderBy("doc_id").collect()
    features = [np.frombuffer(r.features, "<f4").reshape(-1, N_FEATURES).astype(float) for r in rows]
    return fit_field(*with_joined(features, np.array([r.quality for r in rows], np.int64)))


def verdicts(texts: pa.Array, field: Field) -> dict[str, np.ndarray]:
    """Counts and verdict of each text, by column of ``judge``."""
    n = len(texts)
    lines = lines_of(texts)
    c = lines.counts
    failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])
    share = np.bincount(lines.text, lines.chars * decode(lines, n, field), n) / np.maximum(c["word_chars"], 1)
    return c | {"base_failed": failed, "content_share": share, "kept": ~failed & (share >= MIN_CONTENT_SHARE)}


def judge(docs: DataFrame, field: Field) -> DataFrame:
    """Counts and verdict of every document.

    doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in a
    run of three that the text has twice), base_failed (fewer than 50 words, or
    over half of them repeated), content_share (of word characters, in lines that
    the field takes for content) and kept (base passed and half is content).

    A null or empty text has no words and fails.  Repeated rows are judged each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            found = verdicts(batch["text"], field)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found.values())], ["doc_id", *found])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, content_share double, kept boolean")


def keep_content(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; each row is judged by its own text."""
    field = fit(docs, labels)

    @F.arrow_udf(BooleanType())
    def passes(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([pc.fill_null(texts, "")], ["text"])
        return pa.concat_arrays([pa.array([], pa.bool_()), *(pa.array(verdicts(part["text"], field)["kept"]) for part in steps(iter([batch]), "text"))])

    return docs.filter(passes("text"))
