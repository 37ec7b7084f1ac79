"""Damaged contents, lost connections and odd values in tick files, all made up for the tests."""

from __future__ import annotations

import gzip
import io
import tarfile

import pandas as pd
import pyarrow as pa
import pyarrow.ipc as ipc
import pytest
from pyspark.sql import functions as F

from tickscope.operators.profile import local_bound
from tickscope.sources.archives import TRADE_COLUMNS, csv_pieces, read_tick_archives, typed_lines, whole_file
from tickscope.sources.files import read_tick_files


class LostConnection(io.RawIOBase):
    def readable(self) -> bool:
        return True

    def readinto(self, b) -> int:
        raise ConnectionResetError("connection reset")


def _pieces(stream) -> list[int]:
    return [len(piece) for piece in whole_file(lambda: csv_pieces(gzip.GzipFile(fileobj=stream()), 2))]


def test_damaged_gzip_is_left_out_but_a_lost_connection_fails():
    good = gzip.compress(b"xltime,trade-price\n" + b"40300.5,10.5\n" * 5)
    assert _pieces(lambda: io.BytesIO(good)) == [2, 2, 1]
    assert _pieces(lambda: io.BytesIO(good[:-5])) == []
    assert _pieces(lambda: io.BytesIO(good[:-5] + b"12345")) == []
    assert _pieces(lambda: io.BytesIO(b"not gzip at all")) == []
    with pytest.raises(ConnectionResetError):
        _pieces(lambda: io.BufferedReader(LostConnection()))


def test_a_fault_in_a_later_piece_leaves_the_whole_file_out(spark, tmp_path):
    lines = ["xltime,trade-price,trade-volume"] + [f"40300.{i},10.5,{i}" for i in range(8)]
    broken = [*lines[:7], "40300.9,10.5,1,one,too,many", *lines[7:]]
    (tmp_path / "2010-05-06-ABC.N-trade-000.csv").write_text("\n".join(lines))
    (tmp_path / "2010-05-07-ABC.N-trade-000.csv").write_text("\n".join(broken))
    (tmp_path / "2010-05-08-ABC.N-trade-000.csv.gz").write_bytes(gzip.compress("\n".join(broken).encode()))
    table = pa.table({"xltime": [40300.25] * 400, "bid-price": [9.5] * 400})
    for name, batches in (("2010-05-06-ABC.N-bbo-000.arrow", 8), ("2010-05-07-ABC.N-bbo-000.arrow", 3)):
        with io.BytesIO() as sink:
            with ipc.new_stream(sink, table.schema) as w:
                for batch in table.to_batches(max_chunksize=50):
                    w.write_batch(batch)
            data = sink.getvalue()
        (tmp_path / name).write_bytes(data if batches == 8 else data[: len(data) // 2])
    got = read_tick_files(spark, str(tmp_path), chunk_rows=2).groupBy("file").count().collect()
    assert {r["file"]: r["count"] for r in got} == {"2010-05-06-ABC.N-trade-000.csv": 8, "2010-05-06-ABC.N-bbo-000.arrow": 400}


def test_a_damaged_archive_member_adds_no_rows(spark, tmp_path):
    good = "xltime,trade-price\n" + "40300.5,10.5\n" * 250_000
    members = {"2010-05-06-ABC.N-trade-000.csv.gz": good, "2010-05-07-ABC.N-trade-000.csv.gz": good + "40300.5,10.5,7,8\n"}
    with tarfile.open(tmp_path / "ABC.N.tar", "w") as tar:
        for name, text in members.items():
            data = gzip.compress(text.encode(), 1)
            info = tarfile.TarInfo(f"ABC.N/{name}")
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    got = read_tick_archives(spark, str(tmp_path)).groupBy("file").agg(F.count("*").alias("n"), F.max("seq").alias("last")).collect()
    assert [(r.file, r.n, r.last) for r in got] == [("2010-05-06-ABC.N-trade-000.csv.gz", 250_000, 249_999)]


def test_a_fractional_size_becomes_null():
    size = next(vendor for vendor, name in TRADE_COLUMNS.items() if name == "trade_volume")
    lines = typed_lines("trade", "A.N", "a.csv.gz", pd.DataFrame({size: ["100", "100.5", "x"]}))
    assert [None if pd.isna(v) else int(v) for v in lines["trade_volume"]] == [100, None, None]


def test_local_bound_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        seconds = set()
        for session_zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            seconds.add(spark.range(1).select(local_bound("2010-05-06 10:00:00").cast("long")).first()[0])
        assert seconds == {1273154400}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
