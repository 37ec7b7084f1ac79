"""The block-parallel detector equals a plain sequential loop written from the definitions."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest

from tickscope.operators import detect as de
from tickscope.operators import detect_kernels as dk
from tickscope.plans import jobs

K = 16
BASELINE = 20


def _signs(p, m):
    out, last = [], 0
    for i in range(len(p)):
        if i > 0 and p[i] != p[i - 1]:
            last = 1 if p[i] > p[i - 1] else -1
        out.append(1 if p[i] > m[i] else -1 if p[i] < m[i] else last)
    return np.array(out, dtype=float)


def _curve(s, m):
    k = len(s)
    return np.array([0.0] + [np.mean(s[: k - t] * (m[t:] - m[: k - t])) for t in range(1, k)])


def sequential(session_bars, k):
    """One session's bars (sorted) -> {step: (fit_step, pvalue, stability, dtw)}."""
    feats = session_bars[list(dk.FEATURES)].to_numpy(float)
    labels = session_bars["is_crash"].to_numpy()
    price, mid = feats[:, 0], feats[:, 6]
    out, beta, fit_step = {}, None, None
    for i in range(k, len(feats) - 1):
        lo = i - k
        s = _signs(price[lo:i], mid[lo:i])
        y = _curve(s, mid[lo:i])
        x = np.column_stack([feats[lo:i], s])
        if labels[lo:i].sum() == 0:
            beta, fit_step = dk.fit_least_squares(x, y), i
        if beta is None:
            out[i] = (None, math.nan, math.nan, math.nan)
            continue
        yhat = dk.predict(x, beta)
        p = dk.pvalue_score(dk.welch_test(yhat, y)[2], dk.rank_sum_test(yhat, y)[2])
        stab = dk.stability_score(p, dk.stability_gap(yhat, y))
        d = float(dk.fast_dtw(y[None, :], yhat[None, :], 1)[0][0])
        out[i] = (fit_step, p, stab, d)
    return out


@pytest.fixture(scope="module")
def sf001_bars(spark, data_dir):
    """Real bars of three sessions (two tickers on the crash day and one other day)."""
    b = jobs.bars(spark, os.path.join(data_dir, "sf0.01"), start="2010-05-06", end="2010-05-07")
    keep = b.select("ticker", "session_date").distinct().orderBy("session_date", "ticker").limit(3)
    return b.join(keep, ["ticker", "session_date"], "left_semi").cache()


@pytest.fixture(scope="module")
def sequential_scores(sf001_bars):
    bars = sf001_bars.toPandas().sort_values(["ticker", "session_date", "bar_ts"])
    return {key: sequential(g.reset_index(drop=True), K) for key, g in bars.groupby(["ticker", "session_date"])}


@pytest.mark.parametrize("block_steps", [None, 5, 37])
def test_block_job_equals_sequential_loop(sf001_bars, sequential_scores, block_steps):
    got = de.score_steps(sf001_bars, k=K, block_steps=block_steps).toPandas()
    checked = 0
    for (ticker, day), ref in sequential_scores.items():
        mine = got[(got.ticker == ticker) & (got.session_date == day)].set_index("step")
        assert set(mine.index) == set(ref)
        for step, (fit, p, stab, d) in ref.items():
            row = mine.loc[step]
            assert (None if row["fit_step"] is None or row["fit_step"] is pd_na() else int(row["fit_step"])) == fit
            for a, b in ((row["pvalue_score"], p), (row["stability_score"], stab), (row["dtw"], d)):
                assert (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b, rel=1e-7, abs=1e-9)
            checked += 1
    assert checked > 100


def test_exact_dtw_mode_bounds_fast_dtw(sf001_bars):
    fast = de.score_steps(sf001_bars, k=K).select("ticker", "session_date", "step", "dtw")
    exact = de.score_steps(sf001_bars, k=K, exact_dtw=True).select("ticker", "session_date", "step", "dtw")
    both = fast.withColumnRenamed("dtw", "fast").join(exact.withColumnRenamed("dtw", "exact"),
                                                      ["ticker", "session_date", "step"]).toPandas().dropna()
    assert len(both) > 100
    assert (both["exact"] <= both["fast"] + 1e-9).all()


def pd_na():
    import pandas as pd
    return pd.NA


def test_baseline_rules_and_metrics(spark):
    steps = [(1, 10.0, 0), (2, 20.0, 0), (3, 23.0, 1), (4, 40.0, 1), (5, 22.0, 0), (6, 30.0, 0)]
    day = dt.date(2010, 5, 6)
    ts = dt.datetime(2010, 5, 6, 18, tzinfo=dt.timezone.utc)
    scores = spark.createDataFrame(
        [("AAA", day, s, ts + dt.timedelta(seconds=s), lab, sc, sc) for s, sc, lab in steps],
        "ticker string, session_date date, step int, target_ts timestamp, target_label int, "
        "stability_score double, dtw double",
    )
    base = {r["step"]: r for r in de.trailing_baseline(scores, "dtw", 2).collect()}
    assert [base[s]["base_mean"] for s in (3, 4, 5, 6)] == [15.0, 15.0, 15.0, 21.0]
    assert [base[s]["base_std"] for s in (3, 4, 5, 6)] == [5.0, 5.0, 5.0, 1.0]

    def alarms(model):
        # Warm-up threshold 70 for both rules in this case, as in the worked example.
        tr = de.detector_trace(scores, model, baseline=2)
        if model == "three_sigma":
            tr = tr.drop("alarm").join(
                de.trailing_baseline(scores, "stability_score", 2).select("step", "base_n", "base_mean", "base_std"),
                "step",
            ).selectExpr("*", "CASE WHEN base_n >= 2 THEN abs(score - base_mean) > 3 * base_std ELSE score > 70 END AS alarm")
        return {r["step"]: r["alarm"] for r in tr.collect()}

    assert [alarms("dtw")[s] for s in range(1, 7)] == [False, False, True, True, False, False]
    assert [alarms("three_sigma")[s] for s in range(1, 7)] == [False, False, False, True, False, True]
    ev = {r["model"]: r for r in de.evaluate(de.detector_trace(scores, "dtw", baseline=2)).collect()}["dtw"]
    assert (ev["tp"], ev["fp"], ev["fn"], ev["tn"], ev["f1_lenient"], ev["accuracy"]) == (2, 0, 0, 4, 1.0, 1.0)


def test_metric_edge_cases(spark):
    day = dt.date(2010, 5, 6)
    rows = [("never", False, 1)] * 2 + [("never", False, 0)] * 4 + \
           [("wrong", True, 0)] + [("wrong", False, 1)] * 2 + [("wrong", False, 0)] * 3
    traces = spark.createDataFrame(
        [(m, "AAA", day, i, a, y) for i, (m, a, y) in enumerate(rows)],
        "model string, ticker string, session_date date, step int, alarm boolean, actual int",
    )
    ev = {r["model"]: r for r in de.evaluate(traces).collect()}
    assert (ev["never"]["f1_lenient"], ev["never"]["f1"], round(ev["never"]["accuracy"], 6)) == (1.0, 0.0, round(4 / 6, 6))
    assert (ev["wrong"]["f1_lenient"], ev["wrong"]["accuracy"]) == (0.0, 0.5)
