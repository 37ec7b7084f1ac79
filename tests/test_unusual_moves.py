"""Unusual half hours against a plain search over all windows, on made-up trades."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import numpy as np
import pytest

from tickscope.operators.unusual import minute_prices, unusual_price_moves

SCHEMA = "ticker string, session_date date, ts timestamp, trade_price double, trade_volume long"


def _trades(scale: float = 1.0):
    """Sessions a month and more apart, with empty minutes, a late start and odd prices; one stock has one session."""
    rng = np.random.default_rng(8)
    rows = []
    for ticker, days in (("AAA.N", (3, 4, 40)), ("BBB.N", (3,))):
        for day in days:
            date = dt.date(2010, 5, 1) + dt.timedelta(days=day)
            opening = dt.datetime(date.year, date.month, date.day, 13, 30, tzinfo=dt.timezone.utc)
            walk = 30 * np.exp(np.cumsum(rng.normal(0, 0.002, 390)))
            for minute in np.flatnonzero(rng.random(390) < 0.5):
                if minute < 20 * (day == 4):
                    continue
                for k in range(int(rng.integers(1, 4))):
                    price = round(float(walk[minute]) + 0.01 * k, 2) * (scale if day == 4 else 1)
                    rows.append((ticker, date, opening + dt.timedelta(minutes=int(minute), seconds=7 * k), price, 1))
            rows.append((ticker, date, opening + dt.timedelta(minutes=390), 99.0, 1))
            rows.append((ticker, date, opening + dt.timedelta(minutes=60, seconds=50), 0.0, 1))
    return rows


def _plain(rows, length):
    sessions = {}
    for ticker, day, ts, price, _ in rows:
        minute = int((ts - dt.datetime(day.year, day.month, day.day, 13, 30, tzinfo=dt.timezone.utc)).total_seconds() // 60)
        if price > 0 and minute < 390:
            sessions.setdefault((ticker, day), {}).setdefault(minute, []).append(price)
    windows = {}
    for key, by_minute in sessions.items():
        prices, last = [], None
        for m in range(390):
            last = statistics.median(by_minute[m]) if m in by_minute else last
            prices.append(last)
        for m in range(390 - length + 1):
            if prices[m] is not None:
                windows[(*key, m)] = np.log(np.array(prices[m:m + length]) / prices[m])
    best = {}
    for (ticker, day, m), course in windows.items():
        other = np.array([c for (t, d, _), c in windows.items() if t == ticker and d != day])
        best[ticker, day, m] = math.sqrt(((other - course) ** 2).sum(axis=1).min()) if len(other) else None
    return best


@pytest.mark.parametrize("scale", [1.0, 3.0])
def test_equals_plain_search_at_any_price_level(spark, scale):
    want = _plain(_trades(), 30)
    got = {}
    for r in unusual_price_moves(minute_prices(spark.createDataFrame(_trades(scale), SCHEMA))).collect():
        opening = dt.datetime(r.session_date.year, r.session_date.month, r.session_date.day, 13, 30)
        got[r.ticker, r.session_date, int((r.window_start - opening).total_seconds() // 60)] = r.distance
        assert (r.match_date is None) == (r.match_start is None) == (r.distance is None)
        assert r.match_date != r.session_date
    assert set(got) == set(want)
    assert all(got[k] == (None if v is None else pytest.approx(v, abs=1e-6)) for k, v in want.items())
