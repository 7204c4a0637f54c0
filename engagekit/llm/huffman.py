"""Canonical length-limited Huffman codes over token ids, coded and decoded with NumPy."""

from __future__ import annotations

import numpy as np

#: Longest code of up to 65,536 ids; more ids get longer ones.
MAX_BITS = 16
#: A reader can start at every so many ids of a document.
MARK_EVERY = 256


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each id's code (0 where the count is 0), optimal for the longest one allowed."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    max_bits = MAX_BITS if len(used) <= 1 << MAX_BITS else len(used).bit_length() + 2
    if max_bits > 25:
        raise ValueError(f"{len(used)} ids need codes of more than 25 bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    # Package-merge: pair up the lightest packages of each level with the next level's leaves.
    levels, weights = [], leaves
    for _ in range(max_bits - 1):
        pairs = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        merged = np.argsort(both, kind="stable")
        levels.append(merged < len(leaves))
        weights = both[merged]
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    lengths[order[:take]] += 1
    return lengths


def _depth(lengths: np.ndarray) -> int:
    return max(MAX_BITS, int(lengths.max(initial=0)))


def codes(lengths: np.ndarray) -> np.ndarray:
    """The canonical code of each id: by length, then id."""
    ids = np.flatnonzero(lengths)
    ids = ids[np.argsort(lengths[ids], kind="stable")]
    sizes = lengths[ids].astype(np.int64)
    depth = _depth(lengths)
    step = np.int64(1) << (depth - sizes)
    out = np.zeros(len(lengths), np.uint64)
    out[ids] = (np.cumsum(step) - step) >> (depth - sizes)
    return out


def encode(ids: np.ndarray, lengths: np.ndarray, table: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' bits, padded to bytes, and the bit offset of every MARK_EVERY-th id."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    word = starts >> 5
    window = table[ids] << (64 - (starts & 31) - sizes).astype(np.uint64)
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    joined = np.bitwise_or.reduceat(window, first)
    out = np.zeros(int(word[-1]) + 2, np.uint32)
    out[word[first]] = (joined >> np.uint64(32)).astype(np.uint32)
    out[word[first] + 1] |= joined.astype(np.uint32)
    return out.astype(">u4").tobytes()[:-(-int(ends[-1]) // 8)], starts[::MARK_EVERY]


def decoder(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all bits ahead that a code may have: the id they begin with, and its length."""
    ids = np.flatnonzero(lengths)
    ids = ids[np.argsort(lengths[ids], kind="stable")]
    depth = _depth(lengths)
    span = np.int64(1) << (depth - lengths[ids].astype(np.int64))
    symbol, size = np.zeros(1 << depth, np.uint32), np.ones(1 << depth, np.int64)
    filled = int(span.sum())
    symbol[:filled], size[:filled] = np.repeat(ids, span), np.repeat(lengths[ids], span)
    return symbol, size


def decode(payload: bytes, marks: np.ndarray, counts: np.ndarray,
           table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """All ids of a block; each mark starts an independent run of ``counts`` ids."""
    symbol, size = table
    depth = len(symbol).bit_length() - 1
    data = np.frombuffer(payload + b"\0\0\0\0", np.uint8).astype(np.uint32)
    ahead = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    at = marks.astype(np.int64)
    out = np.zeros((int(counts.max(initial=0)), len(at)), np.uint32)
    for row in out:
        window = (ahead[np.minimum(at >> 3, len(ahead) - 1)]
                  >> (32 - depth - (at & 7)).astype(np.uint32)) & np.uint32(len(symbol) - 1)
        row[:] = symbol[window]
        at += size[window]
    out = out.T
    return out[np.arange(out.shape[1]) < counts[:, None]]
