"""Vectorised hashes of the words in a column of texts.

Words are maximal runs without ASCII white space, compared with A-Z lower-cased.
Each gets a 64-bit hash computed for a whole run of texts at once with NumPy, so
word counts and n-grams need no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUE = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64)
_CASED = _VALUE.copy()
_VALUE[65:91] = _VALUE[97:123]
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        size = max(n, RUN_BYTES + 1)
        step = np.full(size, _BASE if kind == "up" else pow(_BASE, -1, 2**64), np.uint64)
        step[0] = 1
        _powers[kind] = np.multiply.accumulate(step)
    return _powers[kind]


def word_edges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the texts data[bounds[i]:bounds[i+1]] begins and ends."""
    n = len(data)
    solid = ~_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    starts, ends = bounds[:-1][bounds[:-1] < n], bounds[1:][bounds[1:] > 0] - 1
    first[starts] = solid[starts]
    last[ends] = solid[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def range_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray,
                 fold_case: bool = True) -> np.ndarray:
    """A hash of each data[begin:end]; equal bytes give equal hashes wherever they stand."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_VALUE if fold_case else _CASED)[data] * _power("up", n)[:n], out=total[1:])
    return mixed((total[end] - total[begin]) * _power("down", n + 1)[begin])


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts, and where each text's words begin."""
    begin, end = word_edges(data, bounds)
    return range_hashes(data, begin, end), np.searchsorted(begin, bounds)


def text_cuts(data: np.ndarray, size: int) -> list[int]:
    """Bounds of parts of about ``size`` bytes, each but the last ending with a word's end."""
    cuts, at = [0], 0
    while len(data) - at > size:
        space = _SPACE[data[at + size - 1:at + 2 * size]]
        ends = np.flatnonzero(space[1:] & ~space[:-1])
        if len(ends):
            at += size + int(ends[0])
            cuts.append(at)
        else:
            at += size
    return [*cuts, len(data)]


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (null counts as empty) and the texts' bounds."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def hashed_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, offsets) for runs of rows with about RUN_BYTES of text."""
    if not len(texts):
        return
    data, bounds = byte_view(texts)
    row, rows = 0, len(texts)
    while row < rows:
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + RUN_BYTES, "right")) - 1)
        part = data[bounds[row]:bounds[to]]
        if len(part) > RUN_BYTES:
            cuts = text_cuts(part, RUN_BYTES)
            words = np.concatenate([_words(part[a:b], np.array([0, b - a]))[0]
                                    for a, b in zip(cuts[:-1], cuts[1:])])
            yield row, words, np.array([0, len(words)])
        else:
            yield row, *_words(part, bounds[row:to + 1] - bounds[row])
        row = to


def hashed_texts(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn."""
    for _, words, at in hashed_runs(texts):
        for i in range(len(at) - 1):
            yield words[at[i]:at[i + 1]]


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words; fewer words count as one run, none give none."""
    if not len(words):
        return words
    n = min(n, len(words))
    count = len(words) - n + 1
    out = words[:count].copy()
    for i in range(1, n):
        out = mixed(out + words[i:i + count] * np.uint64(2 * i + 1))
    return out
