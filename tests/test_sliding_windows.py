"""Curves and fits carried from one window to the next equal those of each window by itself."""

from __future__ import annotations

import numpy as np
import pytest

from tickscope.operators import detect_kernels as dk

K = 120


def _market(seed: int, bars: int = 200) -> np.ndarray:
    """Made-up features of bars, with many ties, pauses of the price and mids that are the mean of both quotes."""
    rng = np.random.default_rng(seed)
    mid = 50 + np.cumsum(rng.integers(-1, 2, bars) * (rng.random(bars) < 0.3)) * 0.5
    price = np.where(rng.random(bars) < 0.5, mid, mid + rng.integers(-1, 2, bars) * 0.25)
    sizes = rng.integers(1, 900, (3, bars))
    return np.array([price, sizes[0], mid + 0.25, mid - 0.25, sizes[1], sizes[2], mid, rng.random(bars), -rng.random(bars)], dtype=float)


def _fit(features, signs, y, start):
    return dk.fit_least_squares(np.column_stack([features[:, start:start + K].T, signs]), y)


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("starts", [np.arange(30), np.array([0, 1, 2, 9, 10, 31]), np.array([3]), np.array([0, 75])])
def test_windows_in_a_row_equal_single_ones(seed, starts):
    features = _market(seed)
    mid = features[6]
    signs = dk.window_signs(features[0], mid, starts, K)
    mids = np.lib.stride_tricks.sliding_window_view(mid, K)[starts]
    y = dk.sliding_response(signs, mids, starts)
    for s, m, curve in zip(signs, mids, y):
        assert curve == pytest.approx([0.0] + [np.mean(s[:K - t] * (m[t:] - m[:K - t])) for t in range(1, K)], abs=1e-12)
    beta = dk.fit_windows(features, signs, y, starts)
    assert beta == pytest.approx(np.array([_fit(features, *w) for w in zip(signs, y, starts)]), rel=1e-6, abs=1e-9)
    yhat = dk.predict_windows(features, signs, beta, starts)
    for row, b, s, start in zip(yhat, beta, signs, starts):
        assert row == pytest.approx(dk.predict(np.column_stack([features[:, start:start + K].T, s]), b), abs=1e-9)


def test_a_mid_that_stands_still_gives_exact_zeros():
    # The mean of 120 copies of 50.07 is not 50.07 in its last bits.
    features = _market(1)
    features[6] = 50.07
    starts = np.arange(20)
    signs = dk.window_signs(features[0], features[6], starts, K)
    y = dk.sliding_response(signs, np.full((20, K), 50.07), starts)
    assert not y.any() and not dk.fit_windows(features, signs, y, starts).any()
    assert dk.fast_dtw(y, y)[0].tolist() == [0.0] * 20


def test_windows_in_a_row_share_their_work(monkeypatch):
    features, starts = _market(2, 1300), np.arange(32)
    transformed, k = [], 1000
    fft = np.fft.rfft
    monkeypatch.setattr(np.fft, "rfft", lambda a, *rest, **more: transformed.append(len(a)) or fft(a, *rest, **more))
    signs = dk.window_signs(features[0], features[6], starts, k)
    dk.sliding_response(signs, np.lib.stride_tricks.sliding_window_view(features[6], k)[starts], starts)
    assert sum(transformed) == 2
