"""Reading vendor tar archives of gzip CSV tick files, distributed per member.

A vendor delivers one tar archive per ticker holding one gzip CSV file per kind (trade
or bbo) and session, in nested folders, along with stray files. Archives can be large
and one ticker can dominate, so work is split per member, not per archive:

1. :func:`archive_manifest` lists each archive's members with the byte offset of their
   data (tar headers only; one task per archive reads the headers and seeks past data).
2. :func:`read_tick_archives` keeps the tick files (catalog rules), spreads them over
   tasks, and each task seeks to its members' data and parses it in pieces of bounded
   size, numbering lines from 0 in file order: once to its end before any line is
   passed on, and again if it has several pieces. No member is held in memory whole.

Files are opened through ``pyarrow.fs``, so paths may be local, HDFS or object stores. A
damaged, empty or header-only file adds no rows; a damaged file adds none at all.
"""

from __future__ import annotations

import csv
import datetime as _dt
import gzip
import io
import tarfile
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickscope.operators.layout import compute_partitions
from tickscope.sources.catalog import tick_file_catalog
from tickscope.sources.store import _fs

MANIFEST_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("archive_path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("member_type", T.StringType()),
    T.StructField("member_size", T.LongType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("data_offset", T.LongType()),
])

# Vendor column names of the two kinds of files, and ours.
TRADE_COLUMNS = {
    "xltime": "xltime", "trade-price": "trade_price", "trade-volume": "trade_volume",
    "trade-stringflag": "trade_stringflag", "trade-rawflag": "trade_rawflag", "trade-exchange": "trade_exchange",
}
QUOTE_COLUMNS = {
    "xltime": "xltime", "bid-price": "bid_price", "bid-volume": "bid_volume", "ask-price": "ask_price",
    "ask-volume": "ask_volume", "bid-count": "bid_count", "ask-count": "ask_count",
    "bid-exchange": "bid_exchange", "ask-exchange": "ask_exchange",
}
LINE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("ticker", T.StringType()),
    T.StructField("file", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("xltime", T.DoubleType()),
    T.StructField("trade_price", T.DoubleType()), T.StructField("trade_volume", T.LongType()),
    T.StructField("trade_stringflag", T.StringType()), T.StructField("trade_rawflag", T.StringType()),
    T.StructField("trade_exchange", T.StringType()),
    T.StructField("bid_price", T.DoubleType()), T.StructField("bid_volume", T.LongType()),
    T.StructField("ask_price", T.DoubleType()), T.StructField("ask_volume", T.LongType()),
    T.StructField("bid_count", T.LongType()), T.StructField("ask_count", T.LongType()),
    T.StructField("bid_exchange", T.StringType()), T.StructField("ask_exchange", T.StringType()),
])
_TYPES = {f.name: f.dataType for f in LINE_SCHEMA.fields}


def _list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Paths of the .tar files below ``path`` (file contents are not read)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.tar")
        .load(path)
        .select("path")
    )


def _member_type(info: tarfile.TarInfo) -> str:
    if info.isdir():
        return "dir"
    if info.issym() or info.islnk():
        return "symlink"
    return "file" if info.isfile() else "other"


def _manifest_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for uri in batch["path"]:
            fs, local = _fs(uri)
            name = local.rsplit("/", 1)[-1]
            rows = []
            with fs.open_input_file(local) as f, tarfile.open(fileobj=f, mode="r:") as tar:
                for info in tar:
                    kind = _member_type(info)
                    rows.append({
                        "archive": name, "archive_path": uri, "member": info.name + ("/" if kind == "dir" else ""),
                        "member_type": kind, "member_size": info.size if kind == "file" else None,
                        "modified": _dt.datetime.fromtimestamp(info.mtime, tz=_dt.timezone.utc).replace(tzinfo=None),
                        "data_offset": info.offset_data if kind == "file" else None,
                    })
            yield pd.DataFrame(rows, columns=[f.name for f in MANIFEST_SCHEMA.fields])


def archive_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per member of every archive below ``path``, with its data offset."""
    archives = _list_archives(spark, path)
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return archives.repartition(n, "path").mapInPandas(_manifest_rows, MANIFEST_SCHEMA)


def _exact_doubles(v: pd.Series) -> np.ndarray:
    """Doubles from text, correctly rounded (serial times need every bit); junk becomes NaN."""
    try:
        return v.astype("float64").to_numpy()
    except (TypeError, ValueError):
        return np.array([_to_float(x) for x in v], dtype="float64")


def _to_float(x) -> float:
    try:
        return float(x)
    except (TypeError, ValueError):
        return float("nan")


# Lines per parsed piece of a file: memory per task stays bounded however large a file is.
CHUNK_ROWS = 200_000
_BEYOND = "beyond the header"
# What damaged contents raise. Other I/O errors, such as a lost connection, fail the task, so Spark retries it.
_READ_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error, ValueError, UnicodeDecodeError,
                pd.errors.ParserError, pd.errors.EmptyDataError, pa.ArrowException)


class ByteSlice(io.RawIOBase):
    """A read-only stream over ``size`` bytes of an open file from ``offset``."""

    def __init__(self, f, offset: int, size: int):
        self._f, self._pos, self._end = f, offset, offset + size

    def readable(self) -> bool:
        return True

    def readinto(self, b) -> int:
        n = min(len(b), self._end - self._pos)
        if n <= 0:
            return 0
        self._f.seek(self._pos)
        data = self._f.read(n)
        b[:len(data)] = data
        self._pos += len(data)
        return len(data)


def whole_file(read: Callable[[], Iterator[pd.DataFrame]]) -> Iterator[pd.DataFrame]:
    """The pieces that ``read`` gives of a file, or none at all if any part of it is damaged.

    The file is read to its end before its first piece is passed on, and a file of several
    pieces is then read again, so no more than one piece is in memory.
    """
    try:
        pieces = read()
        first = next(pieces, None)
        more = sum(1 for _ in pieces)
    except _READ_ERRORS:
        return
    if more:
        del first
        yield from read()
    elif first is not None:
        yield first


def typed_lines(kind: str, ticker: str, file: str, df: pd.DataFrame, seq0: int = 0) -> pd.DataFrame:
    """Vendor columns of one piece of a file, renamed and typed; seq counts from ``seq0``."""
    names = TRADE_COLUMNS if kind == "trade" else QUOTE_COLUMNS
    df = df.rename(columns=names)
    out = pd.DataFrame({"kind": kind, "ticker": ticker, "file": file, "seq": range(seq0, seq0 + len(df))})
    for c in names.values():
        v = df[c] if c in df.columns else pd.Series([None] * len(df), index=df.index)
        t = _TYPES[c]
        if isinstance(t, T.DoubleType):
            out[c] = _exact_doubles(v)
        elif isinstance(t, T.LongType):
            number = pd.to_numeric(v, errors="coerce")
            out[c] = number.where((number % 1 == 0) & (number.abs() < 2**63)).astype("Int64").to_numpy()
        else:
            out[c] = v.to_numpy()
    return out


def csv_pieces(stream, chunk_rows: int = CHUNK_ROWS) -> Iterator[pd.DataFrame]:
    """The lines of a CSV stream as text, ``chunk_rows`` at a time.

    A line with more fields than the header is damage wherever it stands: a further column
    takes what is too much, since the parser itself lets it pass at the start of a piece.
    """
    header = next((line for line in stream if line.strip()), None)
    if header is None:
        return
    names = next(csv.reader([header.decode("utf-8-sig")]))
    pieces = pd.read_csv(stream, header=None, names=[*names, _BEYOND], index_col=False, dtype=str, keep_default_na=False,
                         na_values=[""], chunksize=chunk_rows)
    for piece in pieces:
        if piece[_BEYOND].notna().any():
            raise ValueError("a line has more fields than the header")
        yield piece


def typed_pieces(kind: str, ticker: str, file: str, pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Typed lines of a file's pieces, numbered through from 0."""
    seq = 0
    for piece in pieces:
        if len(piece):
            yield typed_lines(kind, ticker, file, piece, seq)
            seq += len(piece)


_ARROW_TYPES = {T.StringType(): "string", T.LongType(): "int64", T.DoubleType(): "float64"}
LINE_ARROW_SCHEMA = pa.schema([(f.name, _ARROW_TYPES[f.dataType]) for f in LINE_SCHEMA.fields])


def to_line_batches(pieces: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
    for piece in pieces:
        yield from pa.Table.from_pandas(piece.reindex(columns=LINE_ARROW_SCHEMA.names), schema=LINE_ARROW_SCHEMA,
                                        preserve_index=False).to_batches()


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            fs, local = _fs(row["archive_path"])
            offset, size = int(row["data_offset"]), int(row["member_size"])

            def read() -> Iterator[pd.DataFrame]:
                with fs.open_input_file(local) as f:
                    yield from csv_pieces(gzip.GzipFile(fileobj=io.BufferedReader(ByteSlice(f, offset, size))))

            yield from to_line_batches(typed_pieces(row["kind"], row["ticker"], row["file"], whole_file(read)))


def read_tick_archives(
    spark: SparkSession,
    path: str,
    start: _dt.date | str = "0001-01-01",
    end: _dt.date | str = "9999-12-31",
) -> DataFrame:
    """Typed trade and quote lines of every tick file in the archives below ``path``, of all
    dates unless ``start`` or ``end`` (both inclusive) limit them.

    One row per CSV line with kind ('trade' or 'bbo'), ticker (archive stem), file (member
    base name) and seq (0-based line number); the columns of the other kind are NULL.
    """
    manifest = archive_manifest(spark, path)
    catalog = tick_file_catalog(manifest.drop("archive_path", "data_offset"), start, end)
    members = catalog.join(manifest.select("archive", "member", "archive_path", "data_offset"),
                           ["archive", "member"], "inner")
    # An explicit number of tasks: a member's row is small, whatever its file holds, so adaptive
    # execution would read all files in one task.
    members = members.repartition(compute_partitions(spark), "archive", "member").select(
        "kind", "ticker", "file", "archive_path", "data_offset", "member_size"
    )
    return members.mapInArrow(_line_rows, LINE_SCHEMA)


def split_kinds(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw trade lines and raw quote lines, with the columns of ``tick_trades`` and ``tick_quotes``."""
    trades = lines.filter(F.col("kind") == "trade").select(
        "ticker", "file", "seq", "xltime", *[c for c in TRADE_COLUMNS.values() if c != "xltime"]
    )
    quotes = lines.filter(F.col("kind") == "bbo").select(
        "ticker", "file", "seq", "xltime", *[c for c in QUOTE_COLUMNS.values() if c != "xltime"]
    )
    return trades, quotes
