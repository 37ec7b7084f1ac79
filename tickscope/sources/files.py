"""Reading loose vendor tick files, with the reader picked by each file's suffix.

Unpacked deliveries, or files saved by other tools, sit in folders as one file per
ticker, kind and session: gzip CSV, CSV, Parquet or Arrow IPC, all with the vendor's
column names (``trade-price``, ``bid-volume``, ...). :func:`read_tick_files` lists them
(paths only), spreads the files over tasks, and each task streams its files in pieces
of bounded size, numbering lines from 0 in file order, so a file of any size is read
without holding it in memory.

Files that cannot be used add no rows: unknown suffixes and names that are neither
trade nor bbo files are skipped; an empty or header-only file adds nothing, and a file
with damage anywhere adds nothing at all, whatever its format: it is read to its end
before its first line is passed on.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.ipc as ipc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.paths import base_name
from tickscope.operators.layout import compute_partitions
from tickscope.sources.archives import (
    CHUNK_ROWS, LINE_SCHEMA, csv_pieces, to_line_batches, typed_pieces, whole_file,
)
from tickscope.sources.store import _fs

# Suffixes read, longest first: the reader of a file is chosen by the end of its name.
SUFFIX_FORMATS = ((".csv.gz", "csv.gz"), (".csv", "csv"), (".parquet", "parquet"), (".arrow", "arrow"))

# How Arrow reports a file that ends too early or breaks off; its other I/O errors are not the file's fault.
_CUT_SHORT = ("Expected to be able to read", "Unexpected end of stream", "Couldn't deserialize thrift")


def list_tick_files(spark: SparkSession, path: str) -> DataFrame:
    """Tick files below ``path``: path, file (base name), ticker, kind and format.

    The ticker is the part of the name between the date and the kind, as in
    ``2010-05-06-FYYB.N-trade-000.csv.gz``; a name containing 'trade' is a trade file,
    otherwise one containing 'bbo' a quote file. Only the listing is read here.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path")
    )
    name = base_name("path")
    fmt = F.lit(None).cast("string")
    for suffix, label in reversed(SUFFIX_FORMATS):
        fmt = F.when(name.endswith(suffix), F.lit(label)).otherwise(fmt)
    kind = F.when(name.contains("trade"), F.lit("trade")).when(name.contains("bbo"), F.lit("bbo"))
    ticker = F.regexp_extract(name, r"^\d{4}-\d{2}-\d{2}-(.+?)-(?:trade|bbo)", 1)
    return (
        listing.select("path", name.alias("file"), ticker.alias("ticker"), kind.alias("kind"), fmt.alias("format"))
        .filter(F.col("format").isNotNull() & F.col("kind").isNotNull() & (F.col("ticker") != ""))
    )


def _arrow_batches(f) -> Iterator[pa.RecordBatch]:
    """Record batches of an Arrow IPC file, or of an IPC stream if it is not a file."""
    try:
        reader = ipc.open_file(f)
    except pa.ArrowInvalid:
        f.seek(0)
        yield from ipc.open_stream(f)
        return
    for i in range(reader.num_record_batches):
        yield reader.get_batch(i)


def _file_pieces(path: str, fmt: str, chunk_rows: int) -> Iterator[pd.DataFrame]:
    fs, local = _fs(path)
    if fmt in ("csv", "csv.gz"):
        with fs.open_input_stream(local, compression=None) as raw:
            yield from csv_pieces(gzip.GzipFile(fileobj=raw) if fmt == "csv.gz" else io.BufferedReader(raw), chunk_rows)
        return
    with fs.open_input_file(local) as f:
        try:
            batches = pq.ParquetFile(f).iter_batches(batch_size=chunk_rows) if fmt == "parquet" else _arrow_batches(f)
            for batch in batches:
                yield batch.to_pandas()
        except OSError as error:
            if str(error).startswith(_CUT_SHORT):
                raise EOFError(f"{path} is damaged") from error
            raise


def _file_rows(chunk_rows: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = whole_file(partial(_file_pieces, row["path"], row["format"], chunk_rows))
                yield from to_line_batches(typed_pieces(row["kind"], row["ticker"], row["file"], found))

    return rows


def read_tick_files(spark: SparkSession, path: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Typed trade and quote lines of every tick file below ``path``.

    One row per line with kind ('trade' or 'bbo'), ticker, file (base name) and seq
    (0-based line number), in the layout of :func:`archives.read_tick_archives`; split it
    with :func:`archives.split_kinds`. Files are spread over an explicit number of tasks,
    since a listing is small in bytes but each file costs a read.
    """
    files = list_tick_files(spark, path)
    n = compute_partitions(spark)
    return files.repartition(n, "path").mapInArrow(_file_rows(chunk_rows), LINE_SCHEMA)
