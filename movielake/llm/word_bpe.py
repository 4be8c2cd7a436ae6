"""Byte-pair encoding and decoding with word ends, by batched merge rounds in numpy."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.llm.batches import gather, lists, steps
from movielake.llm.pieces import STEP_BYTES, PieceEncoder

TOKENIZER_FILE = "word_bpe_49k.json"

#: Printable Latin text, which has one normal form and whose lower case is the same everywhere.
PLAIN = r"^[\n\x20-\x7e\x{a1}-\x{ff}]*$"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself, or one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@lru_cache(2)
def load(tokenizer_file: str) -> WordBpe:
    """The tokenizer of a file, kept by a Python worker from one task to the next."""
    return WordBpe(tokenizer_file)


@lru_cache(2)
def tokens(tokenizer_file: str) -> pa.Array:
    """All tokens of a file, by id."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())


class WordBpe:
    """The merges of a tokenizer file as sorted arrays, applied to many words at once."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Regex, Tokenizer, pre_tokenizers

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model, vocab = spec["model"], spec["model"]["vocab"]
        letters, self.end = byte_letters(), model["end_of_word_suffix"] or ""
        self.inner = np.array([vocab[x] for x in letters], np.int64)
        self.last = np.array([vocab[x + self.end] for x in letters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # The file's own rules for normal forms and word boundaries; bytes and merges are done here.
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalize = tokenizer.normalizer.normalize_str
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        self.plain_parts = regex.compile("\t|" + split["pattern"]["Regex"]).findall
        self.split = pre_tokenizers.Split(Regex(split["pattern"]["Regex"]), "removed", invert=split["invert"]).pre_tokenize_str
        self.pieces = PieceEncoder(self.encode_pieces)

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.and_(pc.match_substring_regex(pieces, PLAIN), pc.invert(pc.match_substring(pieces, "<|")))
        where = np.flatnonzero(plain.to_numpy(zero_copy_only=False))
        # Plain pieces are lower-cased and split in one go; tabs, which they don't hold, keep them apart.
        parts = pa.array(self.plain_parts("\t".join(pieces.filter(plain).to_pylist()).lower()), pa.string()).dictionary_encode()
        tab = pc.index(parts.dictionary, "\t").as_py()
        parts_at = parts.indices.to_numpy()
        words, owner = parts.dictionary.to_pylist(), where[np.cumsum(parts_at == tab)[parts_at != tab]] if len(where) else where
        index = [parts_at[parts_at != tab]]
        owners = [owner]
        special: dict[int, int] = {}
        for i in np.flatnonzero(~plain.to_numpy(zero_copy_only=False)).tolist():
            for part, token in self._apart(pieces[i].as_py()):
                found = [w for w, _ in self.split(self.normalize(part))] if part else []
                if token is not None:
                    special[len(words)] = token
                    found = [" "]
                index.append(np.arange(len(words), len(words) + len(found)))
                owners.append(np.full(len(found), i))
                words += found
        ids, lengths = self.merge([w.encode() for w in words])
        starts = np.cumsum(lengths) - lengths
        for at, token in special.items():
            ids[starts[at]] = token
        chosen, owner = np.concatenate(index).astype(np.int64), np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        chosen, owner = chosen[order], owner[order]
        return gather(ids, starts[chosen], lengths[chosen]), np.bincount(owner, lengths[chosen], len(pieces)).astype(np.int64)

    def _apart(self, piece: str) -> list[tuple[str, int | None]]:
        """Cuts special tokens out of a piece, the leftmost first: texts with None, then a special token's id."""
        parts: list[tuple[str, int | None]] = []
        while hits := [(piece.find(t), t) for t in self.special if t in piece]:
            at, token = min(hits)
            parts += [(piece[:at], None), ("", self.special[token])]
            piece = piece[at + len(token) :]
        return [*parts, (piece, None)]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, end to end, and the number of ids of each.

        In each round every word that is not finished merges its pair of lowest
        rank, wherever it occurs in the word, from the left.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[flat]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.last[flat[ends - 1]]
        done = np.zeros(len(symbols), np.int64)
        starts, open_words, left = ends - lengths, np.arange(len(words)), lengths.copy()
        home = starts.copy()
        while len(open_words):
            word = np.repeat(np.arange(len(left)), left)
            pair = np.full(len(symbols), len(self.ranks), np.int64)
            inside = np.flatnonzero(word[:-1] == word[1:])
            keys = symbols[inside] << 32 | symbols[inside + 1]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[at] == keys
            pair[inside[hit]] = self.ranks[at[hit]]
            lowest = np.minimum.reduceat(pair, np.cumsum(left) - left)
            going = lowest < len(self.ranks)
            # Words without a pair are finished.
            ended = ~going
            size = left[ended]
            to = np.repeat(home[ended] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            done[to] = symbols[ended[word]]
            lengths[open_words[ended]] = size
            chosen = (pair == lowest[word]) & going[word]
            where = np.flatnonzero(chosen)
            if len(where):
                # In a run of overlapping pairs (aaa) every second one counts.
                run = np.flatnonzero(np.diff(where, prepend=-2) != 1)
                place = np.arange(len(where)) - np.repeat(run, np.diff(run, append=len(where)))
                where = where[place % 2 == 0]
            symbols[where] = self.merged[pair[where]]
            keep = going[word]
            keep[where + 1] = False
            symbols = symbols[keep]
            left = np.bincount(word[keep], minlength=len(left))[going]
            open_words, home = open_words[going], home[going]
        return gather(done, starts, lengths), lengths


def decode_ids(ids: pa.ListArray, tokenizer_file: str) -> pa.Array:
    """The tokens of each list joined by blanks, as the tokenizer gives them without a decoder."""
    flat = tokens(tokenizer_file).take(ids.flatten())
    return pc.binary_join(lists(flat, pc.list_value_length(ids).to_numpy(zero_copy_only=False)), " ")


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and ids (array of int) of every document.

    Equal to the tokenizer's own ids without added special tokens; special
    tokens written in a text have their own ids.  A null or blank text has no
    ids.  Repeated rows are encoded each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer_file)
        for batch in steps(batches, "text", STEP_BYTES):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], bpe.pieces.texts(batch["text"])], ["doc_id", "ids"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, ids and text: the decoded ids.  No ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], decode_ids(part["ids"], tokenizer_file)], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
