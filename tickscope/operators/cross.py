"""How price moves pass from one stock to another, second by second.

Events are first reduced to one row per stock and second, at most 23,401 per session whatever
was traded, so no stock outweighs the others by more than that. Pairs of stocks are then
compared a block of stocks against another at a time: one matrix product over a session's
seconds counts all cases of a block pair.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.functions.timefn import (
    DEFAULT_CLOSE, DEFAULT_OPEN, MICROS_PER_SECOND, clock_micros, exact_div, local_time_of_day_micros,
)
from tickscope.operators.layout import SESSION_KEYS
from tickscope.operators.scan import scan_events
from tickscope.operators.signing import quote_sign

FIRST_SECOND = clock_micros(DEFAULT_OPEN) // MICROS_PER_SECOND
SECONDS = clock_micros(DEFAULT_CLOSE) // MICROS_PER_SECOND - FIRST_SECOND + 1
#: Stocks in a block: its prices of a session take about 24 MB.
BLOCK = 128
PAIRS = "session_date date, ticker string, other_ticker string, lag int, n long, total long"


def by_second(events: DataFrame) -> DataFrame:
    """Per stock and second with an event: the direction of its trades (the sign of their summed
    signs, 0 without any) and its latest mid price."""
    scanned = scan_events(events)
    second = exact_div(local_time_of_day_micros("ts"), MICROS_PER_SECOND) - FIRST_SECOND
    sign = F.when(F.col("trade_price").isNotNull(), quote_sign())
    return scanned.groupBy(*SESSION_KEYS, second.cast("int").alias("second")).agg(
        F.coalesce(F.signum(F.sum(sign)), F.lit(0)).cast("int").alias("direction"), F.max_by("mid_price", "ts").alias("price"))


def _matrix(table: pa.Table, column: str, empty: float) -> tuple[list[str], np.ndarray]:
    """The stocks of a table, and a column of it as one row of seconds per stock."""
    stocks = table["ticker"].combine_chunks().dictionary_encode()
    out = np.full((len(stocks.dictionary), SECONDS), empty)
    out[stocks.indices.to_numpy(), table["second"].to_numpy()] = table[column].to_numpy()
    return stocks.dictionary.to_pylist(), out


def follow_counts(direction: np.ndarray, price: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of a row of ``direction`` and one of ``price``: the seconds with a direction
    and both prices known, and the sum of direction times the sign of the price's change."""
    change = np.sign(price[:, lag:] - price[:, : price.shape[1] - lag])
    known = ~np.isnan(change)
    moved = direction[:, : price.shape[1] - lag].astype(np.float32)
    total = moved @ np.where(known, change, 0).astype(np.float32).T
    return (np.abs(moved) @ known.astype(np.float32).T).astype(np.int64), np.rint(total).astype(np.int64)


def cross_response(seconds: DataFrame, *, crash_date: _dt.date | str = "2010-05-06",
                   lags: Sequence[int] = (1, 10, 60, 300)) -> DataFrame:
    """For every ordered pair of stocks and lag in seconds, how one's price follows the other's trades.

    ``seconds`` comes from :func:`by_second`. ``crash_follow`` is the mean, over the crash day's
    ``crash_n`` seconds in which ``ticker`` has a direction, of that direction times the sign of
    ``other_ticker``'s price change over the lag: 1 if it always follows, -1 if it always goes
    the other way. ``normal_*`` are the same over all other sessions. A stock is paired with itself too.
    """
    blocks = max(1, -(-seconds.select("ticker").distinct().count() // BLOCK))
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    key = ["session_date", "block", "other_block"]
    moves = seconds.where("direction <> 0").select("session_date", own.alias("block"), every.alias("other_block"), "ticker", "second", "direction")
    prices = seconds.where("price is not null").select("session_date", every.alias("block"), own.alias("other_block"), "ticker", "second", "price")
    # Both sides come from one table; new column identities keep them apart.
    moves, prices = (side.select(*(F.col(c).alias(c) for c in side.columns)) for side in (moves, prices))
    names = [f.split()[0] for f in PAIRS.split(", ")]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        if left.num_rows and right.num_rows:
            tickers, direction = _matrix(left, "direction", 0.0)
            others, price = _matrix(right, "price", np.nan)
            latest = np.maximum.accumulate(np.where(np.isnan(price), 0, np.arange(SECONDS)), axis=1)
            price = np.take_along_axis(price, latest, axis=1)
            day = left["session_date"][0]
            for lag in lags:
                n, total = follow_counts(direction, price, lag)
                a, b = np.nonzero(n)
                columns = [pa.array([day.as_py()] * len(a), pa.date32()), pa.array(tickers).take(pa.array(a)),
                           pa.array(others).take(pa.array(b)), pa.array(np.full(len(a), lag, np.int32)), pa.array(n[a, b]), pa.array(total[a, b])]
                parts.append(pa.table(columns, names=names))
        if parts:
            return pa.concat_tables(parts)
        kinds = [pa.date32(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
        return pa.table([pa.array([], k) for k in kinds], names=names)

    pairs = moves.groupBy(key).cogroup(prices.groupBy(key)).applyInArrow(compare, PAIRS)
    crash = F.col("session_date") == F.lit(crash_date).cast("date")
    sums = [F.coalesce(F.sum(F.when(days, F.col(c))), F.lit(0)).alias(f"{name}_{c}")
            for name, days in (("crash", crash), ("normal", ~crash)) for c in ("n", "total")]
    means = [c for name in ("crash", "normal") for c in (
        F.col(f"{name}_n"), F.try_divide(f"{name}_total", f"{name}_n").alias(f"{name}_follow"))]
    return pairs.groupBy("ticker", "other_ticker", "lag").agg(*sums).select("ticker", "other_ticker", "lag", *means)
