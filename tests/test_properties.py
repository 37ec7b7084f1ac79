"""Properties of the lagged statistics on generated trade series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickscope.operators import response as rs

COLUMNS = ["ticker", "session_date", "ts", "trade_price", "mid_price", "sign"]
BASE = pd.Timestamp("2010-05-06 15:00:00")

series = st.lists(
    st.tuples(st.integers(1, 5), st.integers(-3, 3), st.sampled_from([-1, 0, 1]), st.booleans()),
    min_size=2, max_size=60,
)


def _frame(spark, rows, shift=0.0):
    """Made-up signed trades: steps of gaps (seconds), mid moves (cents), signs and gaps in the mid."""
    out, t, mid = [], 0, 20.0
    for gap, move, sign, known in rows:
        t += gap
        mid += move / 100
        out.append(("AAA.N", dt.date(2010, 5, 6), BASE + pd.Timedelta(seconds=t), mid,
                    (mid + shift) if known else None, sign))
    return spark.createDataFrame(pd.DataFrame(out, columns=COLUMNS))


def _curve(df, **kw):
    return rs.response_curve(df, tau_max=8, **kw).toPandas().sort_values("tau").reset_index(drop=True)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series, shift=st.floats(-50, 50))
def test_curve_ignores_price_shift_and_block_size(spark, rows, shift):
    base = _curve(_frame(spark, rows))
    shifted = _curve(_frame(spark, rows, shift))
    small_blocks = _curve(_frame(spark, rows), block_rows=7)
    for other in (shifted, small_blocks):
        assert other["tau"].tolist() == base["tau"].tolist()
        assert other["n"].tolist() == base["n"].tolist()
        assert np.allclose(other["r"], base["r"], rtol=1e-9, atol=1e-9)
        assert np.allclose(other["r_std"], base["r_std"], rtol=1e-7, atol=1e-7)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series)
def test_acf_starts_at_one(spark, rows):
    df = _frame(spark, rows)
    acf = rs.sign_acf(df, max_lag=5).toPandas().sort_values("lag")
    signs = np.array([r[2] for r in rows], dtype=float)
    if np.all(signs == signs[0]):
        assert acf["acf"].isna().all()
    else:
        assert acf["acf"].iloc[0] == 1.0 or abs(acf["acf"].iloc[0] - 1.0) < 1e-12
        assert (acf["acf"].abs() <= 1 + 1e-12).all()
