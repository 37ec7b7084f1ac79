"""The batched FastDTW equals a plain one-pair FastDTW written from the algorithm."""

from __future__ import annotations

import time

import numpy as np
import pytest

from tickscope.operators import detect_kernels as dk


def _dtw(x, y, window):
    """DTW inside a window of cells; ties prefer up, then left, then the diagonal."""
    inf = float("inf")
    d = {(-1, -1): (0.0, None)}
    for i, j in window:
        c = abs(x[i] - y[j])
        options = [(d.get((i - 1, j), (inf,))[0], (i - 1, j)),
                   (d.get((i, j - 1), (inf,))[0], (i, j - 1)),
                   (d.get((i - 1, j - 1), (inf,))[0], (i - 1, j - 1))]
        best = min(options, key=lambda o: o[0])
        d[i, j] = (best[0] + c, best[1])
    path, cell = [], (len(x) - 1, len(y) - 1)
    while cell != (-1, -1):
        path.append(cell)
        cell = d[cell][1]
    return d[len(x) - 1, len(y) - 1][0], path[::-1]


def _fast_dtw(x, y, radius):
    if len(x) < radius + 2 or len(y) < radius + 2:
        return _dtw(x, y, [(i, j) for i in range(len(x)) for j in range(len(y))])
    half = lambda s: [(s[k] + s[k + 1]) / 2 for k in range(0, len(s) - len(s) % 2, 2)]
    _, coarse = _fast_dtw(half(x), half(y), radius)
    near = {(i + a, j + b) for i, j in coarse for a in range(-radius, radius + 1) for b in range(-radius, radius + 1)}
    cells = {(2 * i + p, 2 * j + q) for i, j in near for p in (0, 1) for q in (0, 1)}
    window = []
    for i in range(len(x)):
        cols = [j for j in range(len(y)) if (i, j) in cells]
        # The band of a row is the span of its cells; the last row reaches the last column.
        lo, hi = (min(cols), max(cols)) if cols else (window[-1][1], window[-1][1])
        if i == len(x) - 1:
            hi = len(y) - 1
        window += [(i, j) for j in range(lo, hi + 1)]
    return _dtw(x, y, window)


@pytest.mark.parametrize("seed", range(12))
def test_batched_fast_dtw_matches_plain(seed):
    # Integer series keep every sum and halving exact, so equal-cost paths tie exactly and
    # both versions must break the ties the same way.
    rng = np.random.default_rng(seed)
    n = int(rng.integers(2, 48))
    x = np.cumsum(rng.integers(-3, 4, size=(3, n)), axis=1).astype(float)
    y = np.cumsum(rng.integers(-3, 4, size=(3, n)), axis=1).astype(float)
    got = dk.fast_dtw(x, y, 1)[0]
    want = [_fast_dtw(list(x[r]), list(y[r]), 1)[0] for r in range(3)]
    assert got.tolist() == want


@pytest.mark.parametrize("seed", range(6))
def test_fast_dtw_bounds_exact_dtw(seed):
    rng = np.random.default_rng(100 + seed)
    n = int(rng.integers(2, 60))
    x = np.cumsum(rng.normal(size=(4, n)), axis=1)
    y = x * 0.8 + rng.normal(size=(4, n))
    assert np.all(dk.fast_dtw(x, y, 1)[0] >= dk.exact_dtw(x, y) - 1e-9)


def test_exact_dtw_of_known_pair():
    # |1-1| + |2-2| + |3-2| + |4-3| warps 1,2,3,4 onto 1,2,3 at cost 1.
    assert dk.exact_dtw(np.array([1.0, 2, 3, 4]), np.array([1.0, 2, 3]))[0] == pytest.approx(1.0)


def test_fast_warping_is_faster_than_exact_warping():
    rng = np.random.default_rng(3)
    x = np.cumsum(rng.normal(size=(256, 1000)), axis=1)
    y = x * 0.8 + rng.normal(size=x.shape)

    def seconds(warp):
        start = time.process_time()
        warp(x, y)
        return time.process_time() - start

    assert min(seconds(dk.fast_dtw) for _ in range(3)) < 0.7 * seconds(dk.exact_dtw)
