"""Small hand-built cases with values worked out by hand from the definitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickscope.operators import events as ev
from tickscope.operators import labels as lb
from tickscope.operators import response as rs
from tickscope.operators import signing as sg

BASE = dt.datetime(2010, 5, 6, 18, 0, 0, tzinfo=dt.timezone.utc)
DAY = dt.date(2010, 5, 6)
EVENT_SCHEMA = ("ticker string, session_date date, ts timestamp, trade_price double, trade_volume bigint, "
                "bid_price double, bid_volume bigint, ask_price double, ask_volume bigint")

# (trade price, volume, bid, ask) per event, one second apart.
SIGN_ROWS = [
    (10.00, 100, None, None),
    (None, None, 10.00, 10.50),
    (10.50, 100, None, None),
    (10.25, 200, None, None),
    (10.00, 100, None, None),
    (10.25, 200, None, None),
    (10.25, 100, None, None),
    (10.50, 200, 10.50, 11.00),
    (None, None, 10.75, 11.25),
    (11.00, 100, None, None),
]


def sign_events(spark, ticker="AAA", shift=0.0):
    rows = []
    for i, (p, v, b, a) in enumerate(SIGN_ROWS):
        rows.append((ticker, DAY, BASE + dt.timedelta(seconds=i),
                     None if p is None else p + shift, v, None if b is None else b + shift, None if b is None else 5,
                     None if a is None else a + shift, None if a is None else 7))
    return spark.createDataFrame(rows, EVENT_SCHEMA)


@pytest.mark.parametrize("chunk_seconds", [1, 2, 60])
def test_both_sign_rules(spark, chunk_seconds):
    e = sign_events(spark)
    w6 = sg.signed_trades(e, chunk_seconds=chunk_seconds).orderBy("ts").collect()
    w5 = sg.lagged_quote_signs(e, chunk_seconds=chunk_seconds).orderBy("ts").collect()
    assert [r["sign"] for r in w6] == [0, 1, -1, -1, 1, 1, -1, 1]
    assert [r["sign"] for r in w5] == [-1, 1, -1, -1, 1, -1, 1, -1]
    assert [r["mid_price"] for r in w6] == [None, 10.25, 10.25, 10.25, 10.25, 10.25, 10.75, 11.0]


def test_signs_ignore_a_constant_price_shift(spark):
    base = [r["sign"] for r in sg.signed_trades(sign_events(spark)).orderBy("ts").collect()]
    moved = [r["sign"] for r in sg.signed_trades(sign_events(spark, shift=64.0)).orderBy("ts").collect()]
    assert base == moved


def test_a_trade_at_the_mid_ties_at_every_price_level(spark):
    # In binary, many of these cent prices differ from the computed mean of bid and ask.
    def signs(shift):
        rows = []
        for i in range(400):
            at, bid = BASE + dt.timedelta(seconds=i), 2200 + 7 * i + shift
            rows.append(("AAA", DAY, at, (bid + 1) / 100, 100, bid / 100, 5, (bid + 2) / 100, 5))
        got = sg.signed_trades(spark.createDataFrame(rows, EVENT_SCHEMA)).orderBy("ts").collect()
        assert all(r.trade_price == r.mid_price for r in got)
        return [r.sign for r in got]

    assert signs(0) == signs(700) == [0] + [1] * 399


def test_existing_sign_and_mid_are_kept(spark):
    e = sign_events(spark).withColumn("sign", F.lit(7)).withColumn("mid_price", F.lit(1.5))
    out = sg.signed_trades(e).collect()
    assert {r["sign"] for r in out} == {7} and {r["mid_price"] for r in out} == {1.5}


def test_signing_needs_event_columns(spark):
    with pytest.raises(ValueError):
        sg.signed_trades(sign_events(spark).drop("ask_volume"))


def _curve(spark, tau_max=4, **kw):
    signed = sg.signed_trades(sign_events(spark), chunk_seconds=1)
    return {r["tau"]: r for r in rs.response_curve(signed, tau_max=tau_max, **kw).collect()}


@pytest.mark.parametrize("block_rows", [None, 3, 5])
def test_response_curve(spark, block_rows):
    c = _curve(spark, block_rows=block_rows)
    assert [c[t]["n"] for t in (1, 2, 3)] == [6, 5, 4]
    assert [round(c[t]["r"], 6) for t in (1, 2, 3)] == [0.041667, 0.25, 0.0625]
    assert [round(c[t]["r_std"], 6) for t in (1, 2, 3)] == [0.224382, 0.316228, 0.446339]


def test_response_band_and_trend_and_ccdf(spark):
    signed = sg.signed_trades(sign_events(spark))
    band = {r["tau"]: r for r in rs.response_band(signed, tau_max=4).collect()}
    assert [round(band[t]["r_std"], 6) for t in (1, 2, 3)] == [0.245798, 0.353553, 0.515388]
    assert band[2]["upper"] - band[2]["lower"] == pytest.approx(2 * band[2]["r_std"])
    assert band[2]["lower"] == pytest.approx(band[2]["r"] - band[2]["r_std"])
    curve = rs.response_curve(signed, tau_max=4)
    trend = rs.response_trend(curve).collect()[0]
    assert (trend["lags"], round(trend["slope"], 6), round(trend["intercept"], 6)) == (3, 0.010417, 0.107639)
    ccdf = {r["tau"]: r["ccdf"] for r in rs.response_ccdf(curve).collect()}
    assert [round(ccdf[t], 6) for t in (1, 2, 3)] == [round(2 / 3, 6), 0.0, round(1 / 3, 6)]


def test_response_at_lag_matches_band(spark):
    signed = sg.signed_trades(sign_events(spark))
    r = rs.response_at_lag(signed, tau=1).collect()[0]
    assert (r["n"], round(r["r"], 6), round(r["r_std"], 6)) == (6, 0.041667, 0.245798)


def test_response_by_side_and_volume(spark):
    signed = sg.signed_trades(sign_events(spark))
    side = {(r["sign"], r["tau"]): r["r"] for r in rs.response_by_side(signed, tau_max=2).collect()}
    assert side[(1, 1)] == pytest.approx(0.25) and side[(-1, 1)] == pytest.approx(-0.25)
    assert (0, 1) not in side
    vol = {r["trade_volume"]: r["r"] for r in rs.response_by_volume(signed, tau=1).collect()}
    assert vol[100] == pytest.approx(0.1875) and vol[200] == pytest.approx(0.125)


def test_sign_acf(spark):
    signed = sg.signed_trades(sign_events(spark))
    acf = {r["lag"]: r["acf"] for r in rs.sign_acf(signed, max_lag=2).collect()}
    assert [round(acf[k], 6) for k in (0, 1, 2)] == [1.0, -0.293182, -0.440909]


def test_one_ticker_never_affects_another(spark):
    both = sign_events(spark, "AAA").unionByName(sign_events(spark, "BBB", shift=3.0))
    curve = rs.response_curve(sg.signed_trades(both), tau_max=4)
    per = {(r["ticker"], r["tau"]): r["r"] for r in curve.collect()}
    for t in (1, 2, 3):
        assert per[("AAA", t)] == pytest.approx(per[("BBB", t)])


def test_serial_time_and_session_edges(spark):
    rows = [
        (40304.56249998843, False),   # 2010-05-06 09:29:59.999 New York
        (40304.5625, True),           # 09:30:00
        (40304.833333333336, True),   # 16:00:00
        (40304.83333334491, False),   # 16:00:00.001
        (40182.5625, False),          # 2010-01-04 08:30:00 (winter time)
        (40182.604166666664, True),   # 2010-01-04 09:30:00
    ]
    raw = spark.createDataFrame(
        [("AAA", "f", i, x, 10.0, 100, "uncategorized", "", "") for i, (x, _) in enumerate(rows)],
        "ticker string, file string, seq long, xltime double, trade_price double, trade_volume long, "
        "trade_stringflag string, trade_rawflag string, trade_exchange string",
    )
    kept = {r["seq"] for r in ev.trade_lines(raw).collect()}
    assert kept == {i for i, (_, k) in enumerate(rows) if k}


def test_lines_at_one_instant_merge(spark):
    trades = spark.createDataFrame(
        [("AAA", "f", 0, 40304.6, 10.0, 100, "uncategorized"), ("AAA", "f", 1, 40304.6, 11.0, 300, "uncategorized"),
         ("AAA", "f", 2, 40304.6, float("nan"), None, "uncategorized"),
         ("AAA", "f", 3, 40304.6, 99.0, 5, "Uncategorized")],
        "ticker string, file string, seq long, xltime double, trade_price double, trade_volume long, trade_stringflag string",
    )
    t = ev.load_trades(trades).collect()
    assert [(r["trade_price"], r["trade_volume"]) for r in t] == [(10.5, 400)]
    quotes = spark.createDataFrame(
        [("AAA", "a", 0, 40304.6, 10.0, 1, 10.5, 2), ("AAA", "a", 1, 40304.6, 10.25, 3, None, None)],
        "ticker string, file string, seq long, xltime double, bid_price double, bid_volume long, "
        "ask_price double, ask_volume long",
    )
    q = ev.load_quotes(quotes).collect()
    assert [(r["bid_price"], r["ask_price"], r["bid_volume"], r["ask_volume"]) for r in q] == [(10.25, 10.5, 3, 2)]


def test_copies_of_a_line_count_once(spark):
    line = ("AAA", "f", 0, 40304.6, 10.0, 100, "uncategorized")
    trades = spark.createDataFrame(
        [line, line, ("AAA", "g", 0, 40304.6, 10.0, 100, "uncategorized")],
        "ticker string, file string, seq long, xltime double, trade_price double, trade_volume long, trade_stringflag string",
    )
    assert ev.load_trades(trades).collect()[0]["trade_volume"] == 200


@pytest.mark.parametrize("width_blocks_offset", [0, 7, 1799])
def test_crash_labels(spark, width_blocks_offset):
    start = BASE + dt.timedelta(seconds=width_blocks_offset)
    rows = [("AAA", DAY, start + dt.timedelta(seconds=s), 1.0, 1, m, 1, m, 1, float(m))
            for s, m in ((0, 100.0), (600, 94.0), (1800, 94.0), (2399, 100.0), (3600, 100.0))]
    df = spark.createDataFrame(rows, EVENT_SCHEMA + ", mid_price double")
    out = lb.crash_labels(df).orderBy("ts").collect()
    assert [round(r["up_range"], 6) for r in out] == [0.0, 0.06383, 0.0, 0.06383, 0.0]
    assert [round(r["down_range"], 6) for r in out] == [0.0, -0.06, 0.0, -0.06, 0.0]
    assert [r["is_crash"] for r in out] == [0, 1, 0, 1, 0]


def test_walk_forward_windows(spark):
    rows = [("AAA", DAY, BASE + dt.timedelta(seconds=i), 1 if i == 4 else 0) for i in range(10)]
    bars = spark.createDataFrame(rows, "ticker string, session_date date, bar_ts timestamp, is_crash int")
    out = lb.walk_forward_windows(bars, k=3).orderBy("step").collect()
    assert [r["step"] for r in out] == [3, 4, 5, 6, 7, 8]
    assert [r["clean"] for r in out] == [True, True, False, False, False, True]
    assert [r["target_label"] for r in out] == [1, 0, 0, 0, 0, 0]
    assert [r["fit_step"] for r in out] == [3, 4, 4, 4, 4, 8]


def test_fill_trade_quotes_backfills_leading_gap(spark):
    rows = [("AAA", DAY, BASE + dt.timedelta(seconds=i), 10.0, 100, b, None if b is None else 1,
             None if b is None else b + 1, None if b is None else 2) for i, b in enumerate([None, None, 9.0, None, 8.0])]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    out = sg.fill_trade_quotes(df, chunk_seconds=1).orderBy("ts").collect()
    assert [r["bid_price"] for r in out] == [9.0, 9.0, 9.0, 9.0, 8.0]
    assert [r["mid_price"] for r in out] == [9.5, 9.5, 9.5, 9.5, 8.5]
