"""Loose tick files: reader by suffix, line numbers across pieces, unusable files skipped."""

from __future__ import annotations

import gzip

import pandas as pd
import pyarrow as pa
import pyarrow.ipc as ipc

from tickscope.sources import files

# Made-up trade lines in the vendor's column names.
HEADER = "xltime,trade-price,trade-volume,trade-stringflag\n"
BODY = "".join(f"40300.{i},{10 + i}.5,{i},uncategorized\n" for i in range(7))


def test_pieces_keep_line_numbers(spark, tmp_path):
    (tmp_path / "2010-05-06-ABC.N-trade-000.csv").write_text(HEADER + BODY)
    rows = files.read_tick_files(spark, str(tmp_path), chunk_rows=2).orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(7))
    assert [r["trade_volume"] for r in rows] == list(range(7))
    assert [r["trade_price"] for r in rows] == [10.5 + i for i in range(7)]
    assert {r["ticker"] for r in rows} == {"ABC.N"} and {r["kind"] for r in rows} == {"trade"}


def test_formats_by_suffix_and_unusable_files(spark, tmp_path):
    (tmp_path / "2010-05-06-ABC.N-trade-000.csv.gz").write_bytes(gzip.compress((HEADER + BODY).encode()))
    table = pa.table({"xltime": [40300.25, 40300.5], "bid-price": [9.5, None], "ask-price": [10.0, 10.5],
                      "bid-volume": [100, 200]})
    pd_table = table.to_pandas()
    pd_table.to_parquet(tmp_path / "2010-05-06-ABC.N-bbo-000.parquet", index=False)
    with pa.OSFile(str(tmp_path / "2010-05-07-ABC.N-bbo-000.arrow"), "wb") as sink, ipc.new_file(sink, table.schema) as w:
        w.write_table(table)
    # Made-up unusable files: damaged gzip, empty, header only, unknown suffix, unknown kind.
    (tmp_path / "2010-05-07-ABC.N-trade-000.csv.gz").write_bytes(gzip.compress((HEADER + BODY).encode())[:-6])
    (tmp_path / "2010-05-08-ABC.N-trade-000.csv").write_bytes(b"")
    (tmp_path / "2010-05-09-ABC.N-trade-000.csv").write_text(HEADER)
    (tmp_path / "2010-05-06-ABC.N-trade-001.txt").write_text(HEADER + BODY)
    (tmp_path / "2010-05-06-ABC.N-news-000.csv").write_text(HEADER + BODY)
    got = files.read_tick_files(spark, str(tmp_path)).toPandas()
    counts = got.groupby("file").size().to_dict()
    assert counts == {"2010-05-06-ABC.N-trade-000.csv.gz": 7, "2010-05-06-ABC.N-bbo-000.parquet": 2,
                      "2010-05-07-ABC.N-bbo-000.arrow": 2}
    quotes = got[got.kind == "bbo"].sort_values(["file", "seq"])
    assert quotes["bid_price"].isna().tolist() == [False, True, False, True]
    assert quotes["bid_volume"].tolist() == [100, 200, 100, 200]
    assert quotes["ask_volume"].isna().all()
