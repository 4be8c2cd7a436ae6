"""Words of many texts at once: their places, and hashes of words and of runs of words, in numpy.

A word is a run of characters other than blank, tab, newline, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD1342543DE82EF95
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2^64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(1 << 16, n + n // 4)
        _POWERS.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            _POWERS.append(np.multiply.accumulate(powers))
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def apart_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:end]`` for each of some runs in order that don't overlap, equal for equal runs.

    Every byte is mixed with its place in the run, so no pattern of bytes makes
    hashes meet more often than by chance.
    """
    sizes = np.diff(starts, append=len(data)) if len(starts) else starts
    begin = starts[0] if len(starts) else len(data)
    places = (np.arange(begin, len(data)) - np.repeat(starts, sizes)).astype(np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(_BYTE_VALUES[data[begin:]] + places * np.uint64(_BASE)), out=sums[begin + 1 :])
    return mix(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each text begins, with the end of the last."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[at[0] : at[-1]], at - at[0]


def word_places(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words of each text."""
    inside = ~SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = texts[:-1][np.diff(texts) > 0]
    before[edges] = False
    after[edges[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.diff(np.searchsorted(starts, texts))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return apart_hashes(data, starts, ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words, by the place of the first."""
    up, down = _powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    starts = np.arange(max(0, len(words) - size + 1))
    return mix((sums[starts + size] - sums[starts]) * down[starts])
