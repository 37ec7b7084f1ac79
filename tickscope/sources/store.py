"""Saving and reading event and raw tick datasets.

* Events are saved as Parquet partitioned by ticker and session_date. Writes use dynamic
  partition overwrite, so a rerun over some sessions replaces exactly those partitions,
  and rebalance rows on the folder keys first, so each folder gets few, sizeable files.
* Raw trade and quote lines are saved as two Parquet datasets partitioned by ticker and
  year-month.
* Events can also be exported as Arrow IPC files, one folder per ticker, for tools that
  memory-map Arrow. Spark has no Arrow file source, so tasks write and read the files
  themselves through ``pyarrow.fs`` (local, HDFS or object stores alike). Each session is
  one file under a fixed name, written through a temporary name and a rename, so a retried
  task or a later export replaces it and never duplicates rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.ipc as ipc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickscope.functions.paths import year_month
from tickscope.functions.timefn import serial_to_timestamp, session_date
from tickscope.operators.events import EVENT_COLUMNS

FORMATS = ("parquet", "arrow")
ARROW_SUFFIX = ".arrow"

EVENT_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("session_date", T.DateType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("trade_price", T.DoubleType()),
    T.StructField("trade_volume", T.LongType()),
    T.StructField("bid_price", T.DoubleType()),
    T.StructField("bid_volume", T.LongType()),
    T.StructField("ask_price", T.DoubleType()),
    T.StructField("ask_volume", T.LongType()),
])


def check_format(fmt: str) -> str:
    """Raise on an output format this library cannot write."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {FORMATS}")
    return fmt


TIMESTAMP_TYPES = ("TIMESTAMP_MICROS", "TIMESTAMP_MILLIS", "INT96")
_TS_CONF = "spark.sql.parquet.outputTimestampType"


def write_events(events: DataFrame, path: str, fmt: str = "parquet", timestamp_type: str = "TIMESTAMP_MICROS") -> None:
    """Save an event table; Parquet partitioned by ticker and session_date, or Arrow.

    ``timestamp_type`` picks how Parquet stores ``ts``: 64-bit microseconds by default,
    or INT96 for readers that expect the older encoding.
    """
    check_format(fmt)
    if timestamp_type not in TIMESTAMP_TYPES:
        raise ValueError(f"timestamp_type must be one of {TIMESTAMP_TYPES}")
    df = events.select(*EVENT_COLUMNS)
    if fmt == "arrow":
        write_events_arrow(df, path)
        return
    spark = df.sparkSession
    before = spark.conf.get(_TS_CONF, None)
    spark.conf.set(_TS_CONF, timestamp_type)
    try:
        _write_partitioned_events(df, path)
    finally:
        if before is None:
            spark.conf.unset(_TS_CONF)
        else:
            spark.conf.set(_TS_CONF, before)


def _write_partitioned_events(df: DataFrame, path: str) -> None:
    # Rebalance on the folder keys: about one file per session, with a heavy session split
    # by adaptive execution into pieces of the advisory size, instead of one small file per
    # session and task.
    (
        df.hint("rebalance", "ticker", "session_date")
        .sortWithinPartitions("ticker", "session_date", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ticker", "session_date")
        .parquet(path)
    )


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Open a saved event table with its documented column order."""
    check_format(fmt)
    if fmt == "arrow":
        return read_events_arrow(spark, path)
    return spark.read.schema(EVENT_SCHEMA).parquet(path).select(*EVENT_COLUMNS)


def raw_with_time(lines: DataFrame) -> DataFrame:
    """Raw tick lines with ts, session_date and year_month added."""
    return (
        lines.withColumn("ts", serial_to_timestamp("xltime"))
        .withColumn("session_date", session_date("ts"))
        .withColumn("year_month", year_month("session_date"))
    )


def write_raw_ticks(lines: DataFrame, path: str) -> None:
    """Save raw lines (all source columns plus ts) partitioned by ticker and year_month."""
    df = raw_with_time(lines).drop("session_date")
    (
        df.hint("rebalance", "ticker", "year_month")
        .sortWithinPartitions("ticker", "year_month", "file", "seq")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ticker", "year_month")
        .parquet(path)
    )


# Arrow IPC ----------------------------------------------------------------------------

def _fs(root: str) -> tuple[pafs.FileSystem, str]:
    if "://" not in root and not root.startswith("file:"):
        return pafs.LocalFileSystem(), root
    if root.startswith("file:") and not root.startswith("file://"):
        root = "file://" + root[len("file:"):]
    return pafs.FileSystem.from_uri(root)


def _arrow_writer(root: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _fs(root)
        session, writer, stream, names = None, None, None, ("", "")
        files = rows = 0

        def finish() -> None:
            writer.close()
            stream.close()
            fs.move(*names)

        for batch in batches:
            if batch.num_rows == 0:
                continue
            tickers, days = batch["ticker"], batch["session_date"]
            new = pc.or_(pc.not_equal(tickers[1:], tickers[: batch.num_rows - 1]), pc.not_equal(days[1:], days[: batch.num_rows - 1]))
            cuts = [0, *(pc.indices_nonzero(new).to_numpy() + 1).tolist(), batch.num_rows]
            for at, to in zip(cuts[:-1], cuts[1:], strict=True):
                found = tickers[at].as_py(), days[at].as_py()
                if found != session:
                    if writer is not None:
                        finish()
                    session = found
                    folder = f"{base}/ticker={session[0]}"
                    fs.create_dir(folder, recursive=True)
                    names = f"{folder}/.tmp-{uuid.uuid4().hex}", f"{folder}/{session[1]}{ARROW_SUFFIX}"
                    stream = fs.open_output_stream(names[0])
                    writer = ipc.new_file(stream, batch.schema)
                    files += 1
                writer.write_batch(batch.slice(at, to - at))
                rows += to - at
        if writer is not None:
            finish()
        yield pa.RecordBatch.from_pydict({"files": [files], "rows": [rows]})

    return write


def write_events_arrow(events: DataFrame, path: str) -> tuple[int, int]:
    """Write events as ``path/ticker=<ticker>/<session date>.arrow``; returns the numbers of
    files and rows.

    A session of a ticker is one file under a fixed name, so writing it again replaces it,
    whichever other sessions are written along. Its rows, at most one per instant, pass
    through one task in time order; they are never held together.
    """
    laid_out = events.select(*EVENT_COLUMNS).repartition("ticker", "session_date").sortWithinPartitions(
        "ticker", "session_date", "ts")
    written = laid_out.mapInArrow(_arrow_writer(path), "files long, rows long")
    total = written.selectExpr("coalesce(sum(files), 0) AS files", "coalesce(sum(rows), 0) AS rows").first()
    return total.files, total.rows


def _open_any(fs: pafs.FileSystem, path: str) -> Iterator[pa.RecordBatch]:
    """Record batches of an Arrow IPC file in file or stream framing."""
    with fs.open_input_file(path) as f:
        try:
            reader = ipc.open_file(f)
            for i in range(reader.num_record_batches):
                yield reader.get_batch(i)
            return
        except pa.ArrowInvalid:
            pass
    with fs.open_input_stream(path) as f:
        yield from ipc.open_stream(f)


def _arrow_reader(schema: pa.Schema):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                fs, local = _fs(p)
                for b in _open_any(fs, local):
                    if b.num_rows:
                        yield from pa.Table.from_batches([b]).select(schema.names).cast(schema).to_batches()

    return read


def read_events_arrow(spark: SparkSession, path: str) -> DataFrame:
    """Read Arrow IPC event files (file or stream framing) below ``path``.

    The listing holds paths only (the binary content column is never read); tasks open
    the files themselves, so file size is not limited by Spark's binary-file reader.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{ARROW_SUFFIX}")
        .load(path)
        .select("path")
    )
    schema = pa.schema([
        ("ticker", pa.string()), ("session_date", pa.date32()), ("ts", pa.timestamp("us", tz="UTC")),
        ("trade_price", pa.float64()), ("trade_volume", pa.int64()), ("bid_price", pa.float64()),
        ("bid_volume", pa.int64()), ("ask_price", pa.float64()), ("ask_volume", pa.int64()),
    ])
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return listing.repartition(n, "path").mapInArrow(_arrow_reader(schema), EVENT_SCHEMA)
