"""Every job with reference SQL returns the same rows as DuckDB does over the same tables.

Run on the smallest scale and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from compare import compare, duck
from tickscope.plans import jobs
from tickscope.plans.reference_sql import QUERY_SQL

KEYS = {
    "load_trades": ["ticker", "ts"], "load_quotes": ["ticker", "ts"], "build_events": ["ticker", "ts"], "event_table": ["ticker", "ts"],
    "export_events_arrow": ["ticker", "ts"], "prevailing_quote": ["ticker", "ts"],
    "signed_trades": ["ticker", "ts"], "lagged_quote_signs": ["ticker", "ts"],
    "fill_trade_quotes": ["ticker", "ts"], "quote_spread": ["ticker", "ts"],
    "trade_counts": ["ticker", "bucket_start"], "counts_by_sign": ["sign"],
    "describe_events": ["ticker", "column"], "distinct_groups": ["ticker", "session_date", "hour"],
    "first_events": ["ticker", "session_date", "rank"], "future_mid": ["ticker", "ts"],
    "response_curve": ["ticker", "session_date", "tau"], "response_band": ["ticker", "session_date", "tau"],
    "response_at_lag": ["ticker", "session_date"],
    "response_curve_complete_rows": ["ticker", "session_date", "tau"],
    "response_curve_fft": ["ticker", "session_date", "tau"],
    "response_trend": ["ticker", "session_date"], "response_ccdf": ["ticker", "session_date", "tau"],
    "response_by_side": ["ticker", "session_date", "sign", "tau"],
    "response_by_hour": ["ticker", "session_date", "hour", "tau"],
    "response_by_bucket": ["ticker", "session_date", "bucket_start", "tau"],
    "response_by_volume": ["ticker", "session_date", "trade_volume"],
    "crash_response_contrast": ["ticker", "split", "part", "tau"],
    "liquidity_timeline": ["ticker", "session_date", "bucket_start"],
    "cross_response": ["ticker", "other_ticker", "lag"],
    "sign_acf": ["ticker", "session_date", "lag"], "sign_acf_by_hour": ["ticker", "session_date", "hour", "lag"],
    "crash_labels": ["ticker", "ts"], "crash_days": ["ticker", "session_date"],
    "time_bars": ["ticker", "bar_ts"], "label_shares": ["level", "ticker", "is_crash"],
    "walk_forward_windows": ["ticker", "session_date", "step"],
    "tick_file_catalog": ["archive", "member"], "archive_type_counts": ["ext"],
    "partition_raw_ticks": ["kind", "file", "seq"], "intraday_series": ["ticker", "ts"],
    "crash_episodes": ["ticker", "session_date", "episode"], "market_crash_timeline": ["session_date", "minute_start"],
    "clean_tick_tape": ["kind", "file", "seq"],
    "delivery_audit": ["kind", "file"], "session_report": ["ticker", "session_date"],
    "response_by_day": ["ticker", "session_date", "tau"],
    "response_half_hour_marks": ["ticker", "session_date", "bucket_start", "tau"],
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    tables = os.path.join(data_dir, scale)
    ref = duck(tables).execute(QUERY_SQL[name]).df()
    got = getattr(jobs, name)(spark, tables).toPandas()
    assert compare(got, ref, KEYS[name], rel=1e-7, abs_tol=1e-9) == []


def test_every_reference_has_keys():
    assert set(QUERY_SQL) <= set(KEYS)
