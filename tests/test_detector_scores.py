"""Statistical tests against published values; exact warping; threshold sweep; alarms on made-up bars."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickscope.operators import detect as de
from tickscope.operators import detect_kernels as dk

DAY = dt.date(2010, 5, 6)
START = dt.datetime(2010, 5, 6, 14, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("t,df,p", [
    (6.314, 1, 0.95), (12.706, 1, 0.975), (2.920, 2, 0.95), (1.812, 10, 0.95), (2.228, 10, 0.975), (2.764, 10, 0.99),
    (2.042, 30, 0.975), (1.980, 120, 0.975), (-2.228, 10, 0.025),
])
def test_t_distribution_equals_printed_tables(t, df, p):
    assert dk.t_cdf(t, df) == pytest.approx(p, abs=5e-5)


@pytest.mark.parametrize("z,p", [(0.0, 0.5), (1.0, 0.84134), (1.645, 0.95002), (1.96, 0.97500), (-2.326, 0.01001)])
def test_normal_distribution_equals_printed_tables(z, p):
    assert dk.normal_cdf(z) == pytest.approx(p, abs=1e-5)


def test_welch_test_of_a_textbook_example():
    # Two samples with unequal variances: t = -2.46 on 25.0 degrees of freedom, two-sided p = 0.021.
    a = [27.5, 21.0, 19.0, 23.6, 17.0, 17.9, 16.9, 20.1, 21.9, 22.6, 23.1, 19.6, 19.0, 21.7, 21.4]
    b = [27.1, 22.0, 20.8, 23.4, 23.4, 23.5, 25.8, 22.0, 24.8, 20.2, 21.9, 22.1, 22.9, 20.5, 24.4]
    t, df, p = (float(v[0]) for v in dk.welch_test_batch(np.array([a]), np.array([b])))
    assert (round(t, 2), round(df, 1), round(2 * p, 3)) == (-2.46, 25.0, 0.021)


def test_rank_sum_test_of_a_textbook_example():
    # Permeability of membranes at term and earlier (Hollander and Wolfe, 1973): W = 35 above its least value.
    term = [0.80, 0.83, 1.89, 1.04, 1.45, 1.38, 1.91, 1.64, 0.73, 1.46]
    earlier = [1.15, 0.88, 0.90, 0.74, 1.21]
    rank_sum, z, p = (float(np.ravel(v)[0]) for v in dk.rank_sum_test_batch(np.array([term]), np.array([earlier])))
    assert rank_sum - 10 * 11 / 2 == 35
    assert z == pytest.approx((35 - 25) / math.sqrt(10 * 5 * 16 / 12)) and p == pytest.approx(0.8897, abs=1e-4)


def _plain_dtw(x, y):
    d = np.full((len(x) + 1, len(y) + 1), np.inf)
    d[0, 0] = 0
    for i, a in enumerate(x):
        for j, b in enumerate(y):
            d[i + 1, j + 1] = abs(a - b) + min(d[i, j + 1], d[i + 1, j], d[i, j])
    return d[-1, -1]


@pytest.mark.parametrize("n,m", [(1, 1), (1, 5), (2, 9), (40, 40), (33, 70), (70, 33)])
def test_exact_warping_with_and_without_a_bound(n, m):
    rng = np.random.default_rng(n * m)
    x, y = np.cumsum(rng.normal(size=(9, n)), axis=1), np.cumsum(rng.normal(size=(9, m)), axis=1)
    want = [_plain_dtw(a, b) for a, b in zip(x, y)]
    assert dk.exact_dtw(x, y, rows=4) == pytest.approx(want)
    for slack in (1.0, 1.01, 3.0):
        assert dk.exact_dtw(x, y, np.array(want) * slack, rows=4) == pytest.approx(want)
    assert (dk.exact_dtw(x, y, np.array(want)) <= np.array(want)).all()


def _bars(spark, n: int, crash: range):
    """Made-up bars: a calm price that jumps about while it is labelled a crash."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(n):
        mid = round(float(50 + 0.01 * rng.integers(-3, 4) + (rng.integers(-400, 400) * 0.01 if i in crash else 0)), 2)
        price = round(float(mid + 0.01 * rng.integers(-1, 2)), 2)
        swing = 0.1 if i in crash else 0.001
        rows.append(("AAA.N", DAY, START + dt.timedelta(seconds=i), price, int(rng.integers(1, 900)), mid + 0.01, mid - 0.01,
                     int(rng.integers(1, 50)), int(rng.integers(1, 50)), mid, swing, -swing, int(i in crash)))
    return spark.createDataFrame(
        rows, "ticker string, session_date date, bar_ts timestamp, trade_price double, trade_volume long, ask_price double, "
        "bid_price double, ask_volume long, bid_volume long, mid_price double, up_range double, down_range double, is_crash int")


@pytest.fixture(scope="module")
def scores(spark):
    return de.score_steps(_bars(spark, 160, range(100, 130)), k=16, both_dtw=True).cache()


def test_gap_between_fast_and_exact_warping(scores):
    rows = de.dtw_gap(scores).collect()
    assert len(rows) == 160 - 16 - 1
    for r in rows:
        assert r.gap == r.fast_distance - r.exact_distance >= 0
        assert r.relative_gap == (pytest.approx(r.gap / r.exact_distance) if r.exact_distance else None)
    assert any(r.gap > 0 for r in rows)


@pytest.mark.parametrize("model,threshold", [("one_sided", 0.9), ("two_sided", 0.95), ("three_sigma", 3.0), ("dtw", 1.5)])
def test_sweep_holds_the_alarms_of_each_detector(scores, model, threshold):
    trace = de.detector_trace(scores, model, baseline=20).collect()
    row = next(r for r in de.threshold_sweep(scores, 20).collect() if r.model == model and abs(r.threshold - threshold) < 1e-9)
    alarms = [r.actual for r in trace if r.alarm]
    crashes = sum(r.actual for r in trace)
    assert (row.tp, row.false_alarms, row.missed) == (sum(alarms), len(alarms) - sum(alarms), crashes - sum(alarms))
    assert row.tp + row.false_alarms + row.missed + row.tn == len(trace) == 143 and crashes == 30
    assert row.recall == pytest.approx(sum(alarms) / crashes)


def test_sweep_counts_by_hand(spark):
    # Three steps without a crash and two with one, by score.
    rows = [("AAA.N", DAY, i, s, y) for i, (s, y) in enumerate([(0.2, 0), (0.5, 1), (0.9, 1), (0.9, 0), (None, 0)])]
    given = spark.createDataFrame(rows, "ticker string, session_date date, step int, pvalue_score double, target_label int")
    given = given.withColumns({"stability_score": F.col("pvalue_score"), "dtw": F.col("pvalue_score")})
    got = {round(r.threshold, 2): r for r in de.threshold_sweep(given, 3).where("model = 'one_sided'").collect()}
    assert len(got) == 101
    assert [(got[t].tp, got[t].false_alarms) for t in (0.0, 0.2, 0.21, 0.5, 0.51, 0.9, 0.91)] == [
        (2, 2), (2, 2), (2, 1), (2, 1), (1, 1), (1, 1), (0, 0)]
    assert got[0.5].precision == pytest.approx(2 / 3) and got[0.5].recall == 1 and got[0.5].f1 == pytest.approx(0.8)
    assert got[0.91].precision is None and got[0.91].f1 == 0


def test_alarm_log_shows_the_curves_of_the_first_alarms(spark, scores):
    bars = _bars(spark, 160, range(100, 130))
    log = de.alarm_log(scores, bars, k=16, first_alarms=2, baseline=20).collect()
    assert len(log) == 4 * 143
    for model in de.MODELS:
        own = sorted((r for r in log if r.model == model), key=lambda r: r.step)
        shown = [r.step for r in own if r.y is not None]
        assert shown == [r.step for r in own if r.alarm][:2]
        assert all(len(r.y) == 16 and r.y[0] == 0 for r in own if r.y is not None)
    two_sided = {r.step for r in log if r.model == "two_sided" and r.alarm}
    assert two_sided == {r.step for r in scores.collect() if r.pvalue_score >= 0.95 or r.pvalue_score <= 0.05}


def test_curves_are_not_shuffled_once_computed(spark):
    scored = de.score_steps(_bars(spark, 60, range(0)), k=16, columns=["yhat"])
    assert scored.columns == ["ticker", "session_date", "step", "fit_step", "yhat", "target_ts", "target_label", "clean"]
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("FlatMapCoGroupsInArrow")
    assert all(len(r.yhat) == 16 for r in scored.collect())
