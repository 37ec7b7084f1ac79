"""Cleaning tick lines and merging trades with quotes into one event table.

The event table has one row per (ticker, ts) at which a trade, a quote, or both happened.
Vendor files often print several lines at one instant (sub-trades of one order, bursts of
quote updates), so lines are merged per instant first:

* trades: the unweighted mean of the prices and the sum of the volumes;
* quotes: per column, the last non-null value in file order (file name, then line).

Both merges and the trade/quote full outer join run as one aggregation over the union of
trade and quote lines. The lines are shuffled once, by (ticker, session_date, chunk), and
the result keeps that layout for the ordered work that follows.
"""

from __future__ import annotations

from collections.abc import Iterable
import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.timefn import (
    DEFAULT_CLOSE,
    DEFAULT_OPEN,
    EXCHANGE_TZ,
    in_trading_hours,
    serial_range_for_sessions,
    serial_to_timestamp,
    session_date,
)
from tickscope.operators.layout import CHUNK, DEFAULT_CHUNK_SECONDS, SESSION_KEYS, chunk_of

EVENT_VALUE_COLUMNS = ("trade_price", "trade_volume", "bid_price", "bid_volume", "ask_price", "ask_volume")
EVENT_COLUMNS = ("ticker", "session_date", "ts", *EVENT_VALUE_COLUMNS)
TRADE_COLUMNS = ("ticker", "session_date", "ts", "trade_price", "trade_volume")
QUOTE_COLUMNS = ("ticker", "session_date", "ts", "bid_price", "bid_volume", "ask_price", "ask_volume")
#: Columns of a vendor's line that the event table does not need.
TRADE_VENDOR_COLUMNS = ("trade_stringflag", "trade_rawflag", "trade_exchange")
QUOTE_VENDOR_COLUMNS = ("bid_count", "ask_count", "bid_exchange", "ask_exchange")
REGULAR_TRADE_FLAG = "uncategorized"
# Prices are averaged as decimals so a merged price does not depend on row order.
PRICE_DECIMAL = "decimal(28,10)"
#: Lines merged by one task, about; a task's tables of lines and instants grow with them.
LINES_PER_TASK = 500_000


def require_event_columns(df: DataFrame) -> None:
    """Fail unless the six event value columns are present."""
    missing = [c for c in EVENT_VALUE_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"event table lacks columns {missing}")


def _select_lines(
    raw: DataFrame,
    values: Iterable[str],
    *,
    tickers: Iterable[str] | None,
    start: _dt.date | str | None,
    end: _dt.date | str | None,
    regular_hours: bool,
    open_time: str,
    close_time: str,
    tz: str,
    extra_filter: Column | None = None,
) -> DataFrame:
    df = raw
    if tickers is not None:
        df = df.filter(F.col("ticker").isin(list(tickers)))
    loose = serial_range_for_sessions(start, end)
    if loose is not None:
        df = df.filter(loose)
    if extra_filter is not None:
        df = df.filter(extra_filter)
    df = df.select(
        "ticker",
        "file",
        "seq",
        serial_to_timestamp("xltime").alias("ts"),
        *values,
    ).withColumn("session_date", session_date("ts", tz))
    if regular_hours:
        df = df.filter(in_trading_hours("ts", open_time, close_time, tz))
    if start is not None:
        df = df.filter(F.col("session_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col("session_date") <= F.lit(end).cast("date"))
    return df


def trade_lines(
    raw_trades: DataFrame,
    *,
    tickers: Iterable[str] | None = None,
    start: _dt.date | str | None = None,
    end: _dt.date | str | None = None,
    only_regular_trades: bool = True,
    drop_columns: bool = True,
    regular_hours: bool = True,
    open_time: str = DEFAULT_OPEN,
    close_time: str = DEFAULT_CLOSE,
    tz: str = EXCHANGE_TZ,
) -> DataFrame:
    """Trade lines kept for the event table, with ts and session_date.

    Regular trades are those whose string flag is exactly 'uncategorized'; case and white
    space matter, so the equality is pushed into the Parquet scan as it is. The vendor's
    other columns are carried further only if ``drop_columns`` is false.
    """
    flag = F.col("trade_stringflag") == F.lit(REGULAR_TRADE_FLAG) if only_regular_trades else None
    return _select_lines(
        raw_trades,
        ["trade_price", "trade_volume", *(() if drop_columns else TRADE_VENDOR_COLUMNS)],
        tickers=tickers, start=start, end=end, regular_hours=regular_hours,
        open_time=open_time, close_time=close_time, tz=tz, extra_filter=flag,
    )


def quote_lines(
    raw_quotes: DataFrame,
    *,
    tickers: Iterable[str] | None = None,
    start: _dt.date | str | None = None,
    end: _dt.date | str | None = None,
    drop_columns: bool = True,
    regular_hours: bool = True,
    open_time: str = DEFAULT_OPEN,
    close_time: str = DEFAULT_CLOSE,
    tz: str = EXCHANGE_TZ,
) -> DataFrame:
    """Quote lines kept for the event table, with ts and session_date."""
    return _select_lines(
        raw_quotes,
        ["bid_price", "bid_volume", "ask_price", "ask_volume", *(() if drop_columns else QUOTE_VENDOR_COLUMNS)],
        tickers=tickers, start=start, end=end, regular_hours=regular_hours,
        open_time=open_time, close_time=close_time, tz=tz,
    )


def _last_in_file_order(c: str) -> Column:
    """Last non-null value of a column in file order (file name, then line)."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("file", "seq"))).alias(c)


def _trade_aggs() -> list[Column]:
    return [
        F.avg(F.col("trade_price").cast(PRICE_DECIMAL)).cast("double").alias("trade_price"),
        F.sum("trade_volume").alias("trade_volume"),
    ]


def _quote_aggs() -> list[Column]:
    return [_last_in_file_order(c) for c in ("bid_price", "bid_volume", "ask_price", "ask_volume")]


def _distinct_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Drop exact copies of a line: a (file, seq) pair names one line of one file."""
    return lines.dropDuplicates([*keys, "ts", "file", "seq"])


def merge_tasks(*raw: DataFrame) -> int | None:
    """Into how many tasks to lay out the lines of some tables, so that no task grows with them.

    None if one task could hold them all: adaptive execution may then join its tasks as it
    likes. It joins them by their compressed size, though, and a task's memory takes many times
    that. Tables are counted whole, which reads no column of a Parquet file.
    """
    tasks = -(-sum(df.count() for df in raw) // LINES_PER_TASK)
    return max(tasks, raw[0].sparkSession.sparkContext.defaultParallelism) if tasks > 1 else None


def _lay_out(lines: DataFrame, keys: list[str], tasks: int | None) -> DataFrame:
    return lines.repartition(tasks, *keys) if tasks else lines.repartition(*keys)


def merge_trades(lines: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS, tasks: int | None = None) -> DataFrame:
    """One row per (ticker, ts): unweighted mean price and summed volume of its lines."""
    keys = [*SESSION_KEYS, CHUNK]
    df = _lay_out(lines.withColumn(CHUNK, chunk_of("ts", chunk_seconds)), keys, tasks)
    return _distinct_lines(df, keys).groupBy(*keys, "ts").agg(*_trade_aggs())


def merge_quotes(lines: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """One row per (ticker, ts): each quote column's last non-null value in file order.

    Copies of a line do not change a last value, so no de-duplication is needed and the
    aggregate runs partially before the shuffle.
    """
    keys = [*SESSION_KEYS, CHUNK]
    return lines.withColumn(CHUNK, chunk_of("ts", chunk_seconds)).groupBy(*keys, "ts").agg(*_quote_aggs())


def merge_events(
    trades: DataFrame, quotes: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS, tasks: int | None = None
) -> DataFrame:
    """Full outer join of trade and quote lines on exact (ticker, ts), merged per instant.

    Written as one aggregate over the union of both kinds of lines rather than two merges
    and a join: a full outer join loses the input partitioning, while this keeps the
    (ticker, session_date, chunk) layout for the ordered scans downstream. The result
    carries the ``chunk`` column.
    """
    keys = [*SESSION_KEYS, CHUNK]
    t = trades.select(
        *SESSION_KEYS, "ts", "file", "seq", F.lit(True).alias("is_trade"),
        "trade_price", "trade_volume",
        *[F.lit(None).cast(dt).alias(c) for c, dt in
          (("bid_price", "double"), ("bid_volume", "bigint"), ("ask_price", "double"), ("ask_volume", "bigint"))],
    )
    q = quotes.select(
        *SESSION_KEYS, "ts", "file", "seq", F.lit(False).alias("is_trade"),
        F.lit(None).cast("double").alias("trade_price"), F.lit(None).cast("bigint").alias("trade_volume"),
        "bid_price", "bid_volume", "ask_price", "ask_volume",
    )
    lines = _lay_out(t.unionByName(q).withColumn(CHUNK, chunk_of("ts", chunk_seconds)), keys, tasks)
    lines = lines.dropDuplicates([*keys, "ts", "is_trade", "file", "seq"])
    return lines.groupBy(*keys, "ts").agg(*_trade_aggs(), *_quote_aggs()).select(
        *SESSION_KEYS, "ts", *EVENT_VALUE_COLUMNS, CHUNK
    )


def load_trades(raw_trades: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS, *,
                merge_sub_trades: bool = True, drop_columns: bool = True, **kwargs) -> DataFrame:
    """Clean trades: regular trades in regular hours, sub-trades at one instant merged unless
    ``merge_sub_trades`` is false. Unmerged lines keep the vendor's other columns if
    ``drop_columns`` is false."""
    if not merge_sub_trades:
        lines = trade_lines(raw_trades, drop_columns=drop_columns, **kwargs)
        more = () if drop_columns else TRADE_VENDOR_COLUMNS
        return _distinct_lines(lines, list(SESSION_KEYS)).select(*TRADE_COLUMNS, *more)
    return merge_trades(trade_lines(raw_trades, **kwargs), chunk_seconds, merge_tasks(raw_trades)).select(*TRADE_COLUMNS)


def load_quotes(raw_quotes: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS, *,
                merge_sub_trades: bool = True, drop_columns: bool = True, **kwargs) -> DataFrame:
    """Clean quotes: regular hours, one row per instant with each column's last value, or every
    line if ``merge_sub_trades`` is false. Unmerged lines keep the vendor's other columns if
    ``drop_columns`` is false."""
    if not merge_sub_trades:
        lines = quote_lines(raw_quotes, drop_columns=drop_columns, **kwargs)
        more = () if drop_columns else QUOTE_VENDOR_COLUMNS
        return _distinct_lines(lines, list(SESSION_KEYS)).select(*QUOTE_COLUMNS, *more)
    return merge_quotes(quote_lines(raw_quotes, **kwargs), chunk_seconds).select(*QUOTE_COLUMNS)


def build_events(
    raw_trades: DataFrame,
    raw_quotes: DataFrame,
    *,
    tickers: Iterable[str] | None = None,
    start: _dt.date | str | None = None,
    end: _dt.date | str | None = None,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    tz: str = EXCHANGE_TZ,
) -> DataFrame:
    """The event table of the given tickers and sessions (all by default), with ``chunk``."""
    t = trade_lines(raw_trades, tickers=tickers, start=start, end=end, tz=tz)
    q = quote_lines(raw_quotes, tickers=tickers, start=start, end=end, tz=tz)
    return merge_events(t, q, chunk_seconds, merge_tasks(raw_trades, raw_quotes))
