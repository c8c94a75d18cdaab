"""Vectorised words, shingles and hashes of UTF-8 texts inside Arrow batches.

A text is a NumPy view on the batch's own buffer: nothing is decoded and no
Python object is made per word. Words are maximal runs of bytes other than
space and 0x09 to 0x0D, with A to Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
IS_WORD = ~IS_SPACE

# Longest stretch hashed at once; a longer text is cut at white space.
STRETCH = 1 << 20

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE = mix(np.arange(1, 257, dtype=np.uint64))[LOWER]  # equal for a letter's two cases
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of BASE and of its inverse."""
    if len(_powers[0]) <= n:
        size = max(2 * n, 4096)
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of a string column; a null gives no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for k in range(len(column)):
        yield raw[ends[k] : ends[k + 1]] if valid[k] else raw[:0]


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end (exclusive) of each word."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = IS_WORD[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _stretches(raw: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The text in pieces of about STRETCH bytes that end at white space."""
    start = 0
    while len(raw) - start > STRETCH:
        end, step = start + STRETCH, 1 << 16
        while end < len(raw) and not (gap := IS_SPACE[raw[end : end + step]]).any():
            end += step
        end = min(len(raw), end + int(gap.argmax()) if end < len(raw) else end)
        yield start, raw[start:end]
        start = end
    yield start, raw[start:]


def word_hashes(raw: np.ndarray, beginnings: tuple[int, ...] = ()) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order.

    With ``beginnings``, hashes of the words' first so many bytes follow, which
    stand for stems; a beginning hashes like a word of the same letters.

    The hash is a polynomial over the word's bytes, taken for all words at once
    from running sums and moved to a common power with the inverse base.
    """
    parts = []
    for _, piece in _stretches(raw):
        starts, ends = word_spans(piece)
        powers, inverses = power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE[piece] * powers[: len(piece)], out=sums[1:])
        for ends in (ends, *(np.minimum(ends, starts + first) for first in beginnings)):
            parts.append(mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64)))
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def shingles(raw: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    words = word_hashes(raw)
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    runs = words[:n]
    for k in range(1, size):
        runs = mix(runs * np.uint64(3) + words[k : k + n])
    return np.unique(runs)
