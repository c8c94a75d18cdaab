"""SetSketch: mergeable, locality-sensitive registers of a set.

Each element of a set stands for a Poisson process of points in time; every
point falls on one register, and a register keeps its earliest point on an
exponentially spaced, truncated scale. Two sets agree in a register with about
the probability of their Jaccard similarity, and the registers of a union are
the element-wise maxima.
"""

from __future__ import annotations

import numpy as np

from quarry.llm.words import mix

SPACING = 1.001  # base of the exponential scale
OFFSET = 8000  # scale steps kept for points later than 1
LARGEST = 65535


def registers(elements: np.ndarray, count: int) -> np.ndarray:
    """Registers (16 bits each) of a non-empty set of distinct 64-bit hashes.

    ``count`` is a power of two. Points are made in ascending time per element
    and only up to a horizon by which every register has one; if one has none,
    the horizon is doubled, so the registers never depend on it.
    """
    n, horizon = len(elements), (np.log(count) + 3) / len(elements)
    first = np.full(count, np.inf)
    while True:
        block = int(count * horizon / 2) + 2
        alive, at, step = elements, np.zeros(len(elements)), 0
        while len(alive):
            index = np.arange(step + 1, step + block + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
            draws = mix(alive[:, None] + index)
            times = at[:, None] - np.cumsum(np.log(((draws >> np.uint64(11)) + np.uint64(1)) * 2.0**-53), axis=1) / count
            early = times <= horizon
            np.minimum.at(first, (draws[early] & np.uint64(count - 1)).astype(np.int64), times[early])
            more = early[:, -1]
            alive, at, step = alive[more], times[more, -1], step + block
        if np.isfinite(first).all():
            break
        horizon *= 2
    scale = np.floor(1 - np.log(first) / np.log(SPACING)) + OFFSET
    return np.clip(scale, 0, LARGEST).astype(np.uint16)


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` registers; registers left over take no part."""
    bands = len(values) // rows
    table = values[: bands * rows].reshape(bands, rows).astype(np.uint64)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(3) + table[:, k])
    return keys


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of register rows ``a`` and ``b``.

    The counts of registers where a is above, below and equal to b are judged
    jointly with the known set sizes; the likelihood is concave, so its slope is
    halved down to the root.
    """
    above, below = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - above - below
    share = size_a / (size_a + size_b)
    rest, scale = 1 - share, (SPACING - 1) / SPACING

    def chance(x):
        inner = np.maximum(1 - x * scale, 1e-12)
        return -np.log(inner) / np.log(SPACING), scale / (inner * np.log(SPACING))

    low, high = np.zeros(len(share)), np.minimum(share / rest, rest / share)
    for _ in range(30):
        middle = (low + high) / 2
        up, up_slope = chance(share - rest * middle)
        down, down_slope = chance(rest - share * middle)
        up, down, same = (np.maximum(x, 1e-12) for x in (up, down, 1 - up - down))
        slope = equal * (rest * up_slope + share * down_slope) / same - above * rest * up_slope / up - below * share * down_slope / down
        low, high = np.where(slope > 0, middle, low), np.where(slope > 0, high, middle)
    return low
