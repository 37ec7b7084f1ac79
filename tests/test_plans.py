"""Plan checks: filters and columns reach the scan, the merge shuffles once, no window
runs unpartitioned."""

from __future__ import annotations

import os
import re

from tickscope.operators import events as ev
from tickscope.operators import profile as pf
from tickscope.operators import response as rs
from tickscope.operators import signing as sg
from tickscope.plans import jobs
from tickscope.sources.tables import read_quotes, read_trades


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _events(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    return ev.build_events(read_trades(spark, sf), read_quotes(spark, sf))


def test_scans_prune_columns_and_push_the_flag(spark, data_dir):
    plan = _plan(_events(spark, data_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    trades = next(s for s in scans if "trade_price" in s)
    quotes = next(s for s in scans if "bid_price" in s)
    assert "EqualTo(trade_stringflag,uncategorized)" in trades
    for unused in ("trade_rawflag", "trade_exchange"):
        assert unused not in trades
    for unused in ("bid_count", "ask_count", "bid_exchange", "ask_exchange"):
        assert unused not in quotes


def test_merge_shuffles_once_on_session_chunks(spark, data_dir):
    plan = _plan(_events(spark, data_dir))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1
    assert re.search(r"hashpartitioning\(ticker#\d+, session_date#\d+, chunk#\d+L?", exchanges[0])


def test_large_tables_are_merged_in_more_tasks(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    before = sorted(jobs.distinct_groups(spark, folder).collect())
    lines = read_trades(spark, folder).count() + read_quotes(spark, folder).count()
    monkeypatch.setattr(ev, "LINES_PER_TASK", lines // 50)
    assert _events(spark, data_dir).rdd.getNumPartitions() >= 50
    assert sorted(jobs.distinct_groups(spark, folder).collect()) == before


def test_summary_statistics_scan_each_table_once(spark, data_dir):
    counts = pf.value_counts(_events(spark, data_dir))
    assert _plan(counts).count("FileScan parquet") == 2
    described = jobs.describe_events(spark, os.path.join(data_dir, "sf0.001"))
    assert not [f for f in described.inputFiles() if "tick_" in f]
    assert not re.search(r"windowspecdefinition\(ticker#\d+, column#\d+, x#", _plan(described))


def test_windows_are_partitioned_by_session(spark, data_dir):
    signed = sg.signed_trades(_events(spark, data_dir))
    plans = [_plan(signed), _plan(rs.response_curve(signed, tau_max=10)), _plan(rs.sign_acf(signed, max_lag=5))]
    for plan in plans:
        specs = re.findall(r"windowspecdefinition\(([^,)]*)", plan)
        assert specs, "expected window operators"
        assert all(s.startswith("ticker#") for s in specs), specs
