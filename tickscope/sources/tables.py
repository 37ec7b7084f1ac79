"""Reading the tick tables.

A tick store holds three Parquet tables side by side in one folder: ``tick_trades`` and
``tick_quotes`` (one row per line of a vendor file, with the file name and the line's
position in it) and ``archive_members`` (a listing of the vendor archives). The readers
here only select and type columns; filters and aggregations are left to the operators, so
Catalyst can push them into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.missing import nan_to_null

#: The main feed; a store may hold others with the same columns, such as ``paired_trades`` and ``paired_quotes``.
FEED = "tick"
ARCHIVE_MEMBERS = "archive_members"

RAW_TRADE_COLUMNS = (
    "ticker", "file", "seq", "xltime", "trade_price", "trade_volume",
    "trade_stringflag", "trade_rawflag", "trade_exchange",
)
RAW_QUOTE_COLUMNS = (
    "ticker", "file", "seq", "xltime", "bid_price", "bid_volume", "ask_price", "ask_volume",
    "bid_count", "ask_count", "bid_exchange", "ask_exchange",
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table in a tick store folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tick store, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def typed_trades(raw: DataFrame) -> DataFrame:
    """Raw trade lines with NaN prices turned into NULL."""
    cols = [c for c in RAW_TRADE_COLUMNS if c in raw.columns]
    return raw.select(*[nan_to_null(c).alias(c) if c == "trade_price" else F.col(c) for c in cols])


def typed_quotes(raw: DataFrame) -> DataFrame:
    """Raw quote lines with NaN prices turned into NULL."""
    cols = [c for c in RAW_QUOTE_COLUMNS if c in raw.columns]
    return raw.select(*[nan_to_null(c).alias(c) if c in ("bid_price", "ask_price") else F.col(c) for c in cols])


def read_trades(spark: SparkSession, tables_dir: str, feed: str = FEED) -> DataFrame:
    """Raw trade lines of a tick store."""
    return typed_trades(read_table(spark, tables_dir, f"{feed}_trades"))


def read_quotes(spark: SparkSession, tables_dir: str, feed: str = FEED) -> DataFrame:
    """Raw quote lines of a tick store."""
    return typed_quotes(read_table(spark, tables_dir, f"{feed}_quotes"))


def read_archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive listing of a tick store."""
    return read_table(spark, tables_dir, ARCHIVE_MEMBERS)
