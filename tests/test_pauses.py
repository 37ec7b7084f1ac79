"""Trading pauses against a plain loop over all pairs, on made-up price courses."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tickscope.operators.pauses import trading_pauses

DAY = dt.date(2010, 5, 6)
START = dt.datetime(2010, 5, 6, 13, 30, tzinfo=dt.timezone.utc)


def _plain(rows, move, width, pause):
    """rows: (second, price, volume) in time order."""
    found, free_from = [], -1.0
    for s, p, _ in rows:
        if s < free_from:
            continue
        earlier = [(abs(p - q) / q, -t, q) for t, q, _ in rows if free_from <= t and s - width < t < s]
        if earlier and max(earlier)[0] >= move - 1e-9:
            _, t, q = max(earlier)
            held = [(x, v) for u, x, v in rows if s < u < s + pause]
            prices = [x for x, _ in held]
            found.append((s, p, q, -t, len(held), sum(v or 0 for _, v in held), min(prices, default=None), max(prices, default=None)))
            free_from = s + pause
    return found


def _courses():
    rng = np.random.default_rng(2)
    for k in range(6):
        seconds = np.sort(rng.choice(23_000, 700, replace=False))
        walk = 40 * np.exp(np.cumsum(rng.normal(0, (0.001, 0.004, 0.02)[k % 3], 700)))
        yield [(int(s), round(float(p), 2), None if rng.random() < 0.1 else int(rng.integers(1, 500))) for s, p in zip(seconds, walk)]
    yield [(0, 10.0, 5), (299, 11.0, 5), (300, 10.0, 5), (598, 11.1, None), (599, 10.0, 7), (898, 9.0, 5)]
    yield [(0, 10.0, 5), (300, 11.0, 5), (700, 0.01, 5), (701, 50.0, 5)]


@pytest.mark.parametrize("width,pause", [(300, 300), (120, 600)])
def test_equals_plain_loop(spark, width, pause):
    courses = {f"T{k}.N": rows for k, rows in enumerate(_courses())}
    rows = [(ticker, DAY, START + dt.timedelta(seconds=s), p, v) for ticker, course in courses.items() for s, p, v in course]
    rows += [("T0.N", DAY, START + dt.timedelta(seconds=1, microseconds=5), bad, 1) for bad in (0.0, None)]
    trades = spark.createDataFrame(rows, "ticker string, session_date date, ts timestamp, trade_price double, trade_volume long")
    got = {}
    for r in sorted(trading_pauses(trades, width_seconds=width, pause_seconds=pause).collect(), key=lambda r: (r.ticker, r.pause)):
        own = got.setdefault(r.ticker, [])
        assert r.pause == len(own) + 1 and r.end_ts - r.start_ts == dt.timedelta(seconds=pause)
        second, since = ((t.replace(tzinfo=dt.timezone.utc) - START).total_seconds() for t in (r.start_ts, r.from_ts))
        own.append((second, r.trigger_price, r.from_price, since, r.held_trades, r.held_volume, r.held_low, r.held_high))
    want = {t: found for t, course in courses.items() if (found := _plain(course, 0.1, width, pause))}
    assert got == want and len(want) >= 3 and max(map(len, want.values())) > 5


def test_no_trades(spark):
    none = spark.createDataFrame([], "ticker string, session_date date, ts timestamp, trade_price double, trade_volume long")
    assert trading_pauses(none).count() == 0
