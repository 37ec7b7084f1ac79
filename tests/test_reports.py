"""Reports do not depend on how files and sessions are cut into blocks."""

from __future__ import annotations

import os

from compare import compare, duck
from tickscope.plans import jobs
from tickscope.plans.reference_sql import DELIVERY_AUDIT_SQL, SESSION_REPORT_SQL


def test_audit_carries_lines_across_blocks(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    ref = duck(tables).execute(DELIVERY_AUDIT_SQL).df()
    assert (ref[["late_lines", "repeated_lines", "resent_lines", "unpriced_lines"]].sum() > 0).all()
    got = jobs.delivery_audit(spark, tables, block_lines=3).toPandas()
    assert compare(got, ref, ["kind", "file"]) == []


def test_session_report_with_longer_chunks(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    ref = duck(tables).execute(SESSION_REPORT_SQL).df()
    events = jobs.events(spark, tables, chunk_seconds=300)
    got = jobs.rp.session_report(events, chunk_seconds=300).toPandas()
    assert compare(got, ref, ["ticker", "session_date"], rel=1e-7) == []


def test_unmerged_lines_keep_vendor_columns_on_request(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    whole = jobs.load_trades(spark, tables, merge_sub_trades=False, drop_columns=False)
    assert whole.drop("trade_stringflag", "trade_rawflag", "trade_exchange").columns == list(jobs.ev.TRADE_COLUMNS)
    assert {r.trade_stringflag for r in whole.select("trade_stringflag").distinct().collect()} == {"uncategorized"}
    quotes = jobs.load_quotes(spark, tables, merge_sub_trades=False, drop_columns=False)
    assert quotes.columns == [*jobs.ev.QUOTE_COLUMNS, *jobs.ev.QUOTE_VENDOR_COLUMNS]
