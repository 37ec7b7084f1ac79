"""Saved event tables: Parquet timestamp encodings read back to the same rows."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from tickscope.plans import jobs
from tickscope.session import new_work_dir
from tickscope.sources import store


@pytest.mark.parametrize("encoding,physical", [("INT96", "INT96"), ("TIMESTAMP_MICROS", "INT64")])
def test_timestamp_encoding(spark, data_dir, encoding, physical):
    tables = os.path.join(data_dir, "sf0.001")
    out = new_work_dir(spark, "events-ts")
    before = spark.conf.get("spark.sql.parquet.outputTimestampType", None)
    saved = jobs.build_events(spark, tables, out_dir=out, timestamp_type=encoding)
    assert spark.conf.get("spark.sql.parquet.outputTimestampType", None) == before
    local = out[len("file:"):] if out.startswith("file:") else out
    one = sorted(glob.glob(os.path.join(local, "*", "*", "*.parquet")))[0]
    column = pq.ParquetFile(one).schema.column(0)
    assert column.name == "ts" and column.physical_type == physical
    plain = jobs.event_table(spark, tables)
    cols = list(store.EVENT_COLUMNS)
    assert saved.select(*cols).exceptAll(plain.select(*cols)).count() == 0
    assert plain.select(*cols).exceptAll(saved.select(*cols)).count() == 0


def test_unknown_timestamp_encoding_raises(spark, data_dir):
    with pytest.raises(ValueError):
        store.write_events(jobs.event_table(spark, os.path.join(data_dir, "sf0.001")), "/nonexistent", "parquet", "INT32")


def test_arrow_exports_into_one_folder_keep_every_event_once(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    out = new_work_dir(spark, "events-arrow-again")
    cols = list(store.EVENT_COLUMNS)
    plain = jobs.event_table(spark, tables).select(*cols).cache()
    first = plain.orderBy("ticker", "ts").first()
    jobs.export_events_arrow(spark, tables, out_dir=out)
    jobs.export_events_arrow(spark, tables, out_dir=out, tickers=[first.ticker])
    saved = jobs.export_events_arrow(spark, tables, out_dir=out, start=first.session_date, end=first.session_date)
    assert saved.count() == plain.count()
    assert saved.select(*cols).exceptAll(plain).count() == 0
    plain.unpersist()


def test_unmerged_lines_are_all_kept(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    lines = jobs.load_trades(spark, tables, merge_sub_trades=False)
    merged = jobs.load_trades(spark, tables)
    assert lines.columns == merged.columns
    assert lines.select("ticker", "ts").distinct().count() == merged.count() < lines.count()
