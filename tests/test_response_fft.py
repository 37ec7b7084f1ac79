"""The FFT response curve equals a brute-force sum over pairs, across block seams."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tickscope.operators import response as rs


def _brute(s: np.ndarray, m: np.ndarray, tau_max: int) -> dict[int, float]:
    n = len(s)
    return {tau: float(np.mean(s[: n - tau] * (m[tau:] - m[: n - tau]))) for tau in range(1, min(n, tau_max))}


@pytest.mark.parametrize("n_rows,n_origin,lag_hi", [(50, 50, 10), (30, 20, 10), (7, 7, 20), (1, 1, 5)])
def test_block_kernel_matches_direct_sums(n_rows, n_origin, lag_hi):
    rng = np.random.default_rng(n_rows)
    s = rng.choice([-1.0, 0.0, 1.0], n_rows)
    m = 100 + np.cumsum(rng.normal(0, 0.01, n_rows))
    lags, n, total, _ = rs.block_lag_sums_fft(s, m, n_origin, 1, lag_hi)
    for tau, cnt, tot in zip(lags, n, total):
        origins = np.arange(n_origin)
        ok = origins + tau < n_rows
        assert cnt == ok.sum()
        want = (s[origins[ok]] * (m[origins[ok] + tau] - m[origins[ok]])).sum()
        assert tot == pytest.approx(want, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("places,low,high", [(2, 3900, 4100), (4, 9000, 9100), (2, 1, 4000)])
def test_block_moments_by_fft_equal_those_by_pairs(places, low, high):
    rng = np.random.default_rng(places + high)
    n = 6000
    m = rng.integers(low, high, n) / 10**places + rng.integers(0, 2, n) / (2 * 10**places)
    m = np.rint(m * 2 * 10**places) / (2 * 10**places)
    m[1000:1400] = m[1000]
    s = rng.choice([-1.0, 0.0, 1.0], n)
    m[rng.random(n) < 0.1] = np.nan
    s[rng.random(n) < 0.05] = np.nan
    fft = rs.block_lag_sums_fft(s, m, 4000, 1, 2500, exact=True)
    pairs = rs.block_lag_moments(s, m, 4000, 1, 2500, rs.RESPONSE)
    for got, want in zip(fft, pairs):
        assert np.allclose(got, want, rtol=1e-12, atol=1e-9)


def test_flat_prices_have_no_spread_and_odd_ones_are_left_to_pairs():
    s, flat = np.ones(500), np.full(500, 12.345)
    _, n, total, m2 = rs.block_lag_sums_fft(s, flat, 500, 1, 499, exact=True)
    assert (n > 0).all() and not total.any() and not m2.any()
    assert rs.block_lag_sums_fft(s, flat + np.pi * np.arange(500), 500, 1, 499, exact=True) is None
    stub = np.where(np.arange(500) == 9, 50000.0, flat)
    assert rs.block_lag_sums_fft(s, stub, 500, 1, 499, exact=True) is None
    assert not rs.block_lag_sums_fft(s, np.full(500, np.nan), 500, 1, 499)[1].any()


def test_long_curves_equal_those_by_pairs_across_blocks(spark):
    rng = np.random.default_rng(3)
    # Made-up half-cent mids of one session, some unknown.
    n = 3000
    rows = pd.DataFrame({
        "ticker": "AAA.N", "session_date": dt.date(2010, 5, 6),
        "ts": pd.Timestamp("2010-05-06 14:00:00") + pd.to_timedelta(np.arange(n) * 7, unit="s"),
        "mid_price": np.where(rng.random(n) < 0.1, np.nan, (8000 + np.cumsum(rng.integers(-1, 2, n))) / 200),
        "sign": rng.choice([-1, 0, 1], n)})
    signed = spark.createDataFrame(rows).replace(float("nan"), None, ["mid_price"])
    curves = [rs.response_curve(signed, tau_max=800, block_rows=size).toPandas().sort_values("tau") for size in (900, None)]
    m, s = rows["mid_price"].to_numpy(), rows["sign"].to_numpy()
    for curve in curves:
        assert list(curve["tau"]) == list(range(1, 800))
        for tau, count, r, std in curve[["tau", "n", "r", "r_std"]].itertuples(index=False):
            v = s[:-tau] * (m[tau:] - m[:-tau])
            assert (count, r, std) == (np.sum(~np.isnan(v)), pytest.approx(np.nanmean(v)), pytest.approx(np.nanstd(v)))


def test_fft_curve_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(7)
    rows = []
    day = dt.date(2010, 5, 6)
    base = pd.Timestamp("2010-05-06 14:00:00")
    for ticker, n in (("AAA.N", 95), ("BBB.OQ", 3), ("CCC.N", 1)):
        for t in range(n):
            mid = 20 + 0.01 * t + rng.normal(0, 0.02)
            # Made-up odd rows: a missing size drops a trade from the curve; a zero sign stays in it.
            vol = None if t % 17 == 5 else int(rng.integers(1, 500))
            rows.append((ticker, day, base + pd.Timedelta(seconds=t), 20.0, vol, mid - 0.01, 100,
                         mid + 0.01, 100, mid, int(rng.choice([-1, 0, 1]))))
    cols = ["ticker", "session_date", "ts", "trade_price", "trade_volume", "bid_price", "bid_volume",
            "ask_price", "ask_volume", "mid_price", "sign"]
    signed = spark.createDataFrame(pd.DataFrame(rows, columns=cols))
    got = rs.response_curve_fft(signed, tau_max=12, block_rows=16).toPandas()
    pairs = rs.response_curve(signed.dropna(subset=cols[3:]), tau_max=12, std=None, block_rows=16).toPandas()
    key = ["ticker", "session_date", "tau"]
    merged = got.merge(pairs, on=key, suffixes=("", "_pairs"), how="outer")
    assert len(merged) == len(got) == len(pairs)
    assert np.allclose(merged["r"], merged["r_pairs"], rtol=1e-9, atol=1e-12)
    full = pd.DataFrame(rows, columns=cols).dropna()
    for ticker, g in full.groupby("ticker"):
        want = _brute(g["sign"].to_numpy(float), g["mid_price"].to_numpy(), 12)
        have = dict(zip(got.loc[got.ticker == ticker, "tau"], got.loc[got.ticker == ticker, "r"]))
        assert set(have) == set(want)
        for tau, r in want.items():
            assert have[tau] == pytest.approx(r, rel=1e-9, abs=1e-12)


def test_side_and_hour_cuts_by_fft_match_pairs_on_complete_trades(spark):
    rng = np.random.default_rng(11)
    rows = []
    day = dt.date(2010, 5, 6)
    for ticker in ("AAA.N", "BBB.OQ"):
        for t in range(240):
            ts = pd.Timestamp("2010-05-06 13:50:00") + pd.Timedelta(seconds=47 * t)
            mid = 30 + 0.01 * rng.integers(-5, 6) + 0.001 * t
            # Made-up odd rows: some trades lack a quote size, so only complete ones count.
            size = None if rng.random() < 0.3 else 100
            rows.append((ticker, day, ts, 30.0, 10, mid - 0.01, size, mid + 0.01, 100, mid,
                         int(rng.choice([-1, 0, 1]))))
    cols = ["ticker", "session_date", "ts", "trade_price", "trade_volume", "bid_price", "bid_volume",
            "ask_price", "ask_volume", "mid_price", "sign"]
    signed = spark.createDataFrame(pd.DataFrame(rows, columns=cols))
    complete = signed.dropna()
    for cut, key in ((rs.response_by_side, "sign"), (rs.response_by_hour, "hour")):
        fft = cut(signed, tau_max=20, method="fft", block_rows=32).toPandas()
        pairs = cut(complete, tau_max=20, std=None).toPandas()
        keys = ["ticker", "session_date", key, "tau"]
        merged = fft.merge(pairs, on=keys, suffixes=("", "_pairs"), how="outer")
        assert len(merged) == len(fft) == len(pairs) > 0
        assert merged[key].nunique() > 1
        assert np.allclose(merged["r"], merged["r_pairs"], rtol=1e-9, atol=1e-12)
    with pytest.raises(ValueError):
        rs.response_by_side(signed, method="other")
