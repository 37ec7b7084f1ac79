"""Abnormal half hours found without labels: price courses unlike any other of the same stock.

Trades are reduced to one price a minute, 390 per session whatever was traded. Each window of 30
minutes is compared with all windows of the stock's other sessions, a month of sessions
against another at a time, as matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.functions.timefn import DEFAULT_CLOSE, DEFAULT_OPEN, MICROS_PER_SECOND, clock_micros, floor_micros, local_time_of_day_micros
from tickscope.operators.layout import SESSION_KEYS

MINUTE = 60 * MICROS_PER_SECOND
OPENING = clock_micros(DEFAULT_OPEN)
MINUTES = (clock_micros(DEFAULT_CLOSE) - OPENING) // MINUTE
#: Calendar days whose sessions are compared together.
BLOCK_DAYS = 32
FOUND = "ticker string, session_date date, slot long, distance double, match_date date, match_slot long"


def minute_prices(trades: DataFrame) -> DataFrame:
    """Median price of each stock and local clock minute with trades, from the opening to before the close.

    ``minute`` counts from the opening, ``slot`` from 1970 in UTC.
    """
    minute = F.floor((local_time_of_day_micros("ts") - F.lit(OPENING)) / F.lit(MINUTE)).cast("int")
    placed = trades.where(F.col("trade_price") > 0).select(
        *SESSION_KEYS, minute.alias("minute"), floor_micros("ts", MINUTE).alias("slot"), "trade_price")
    return placed.where(F.col("minute").between(0, MINUTES - 1)).groupBy(*SESSION_KEYS, "minute", "slot").agg(
        F.median("trade_price").alias("price"))


def price_courses(minutes: np.ndarray, price: np.ndarray, length: int) -> tuple[int, np.ndarray]:
    """The first minute with a price, and the log courses of all windows from there on."""
    filled = np.full(MINUTES, np.nan)
    filled[minutes] = np.log(price)
    first = int(minutes.min())
    latest = np.maximum.accumulate(np.where(np.isnan(filled), 0, np.arange(MINUTES)))
    known = filled[latest][first:]
    if len(known) < length:
        return first, np.empty((0, length))
    windows = np.lib.stride_tricks.sliding_window_view(known, length)
    return first, windows - windows[:, :1]


def _sessions(table: pa.Table, length: int) -> list[tuple]:
    """Date, UTC slot of the opening, first window and courses of each session."""
    days, minutes, slots, prices = (table[c].to_numpy() for c in ("session_date", "minute", "slot", "price"))
    found = []
    for day in np.unique(days):
        own = days == day
        found.append((day, int((slots[own] - minutes[own])[0]), *price_courses(minutes[own], prices[own], length)))
    return found


def unusual_price_moves(minutes: DataFrame, *, length: int = 30) -> DataFrame:
    """For every window of ``length`` minutes, the distance to the most similar one in another session.

    ``minutes`` comes from :func:`minute_prices`; a minute without trades keeps the price before
    it. A course is the log of prices relative to the window's first, so price levels do not
    matter; its distance from another is Euclidean. Windows of a stock's only session have none.
    """
    own = minutes.withColumn("block", F.floor(F.unix_date("session_date") / F.lit(BLOCK_DAYS)))
    blocks = own.select("ticker", "block").distinct()
    key = ["ticker", "block", "other_block"]
    left = own.join(blocks.withColumnRenamed("block", "other_block"), "ticker")
    right = own.withColumnRenamed("block", "other_block").join(blocks, "ticker")
    columns = ["session_date", "minute", "slot", "price"]
    names = [f.split()[0] for f in FOUND.split(", ")]

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        ticker = some["ticker"][0].as_py()
        known = _sessions(others, length)
        parts = []
        for day, opening, first, courses in _sessions(some, length):
            compared = [s for s in known if s[0] != day and len(s[3])]
            n = len(courses)
            distance, match_day, match_slot = np.full(n, np.nan), np.full(n, np.datetime64("NaT", "D")), np.zeros(n, dtype=np.int64)
            if compared and n:
                rest = np.concatenate([s[3] for s in compared])
                nearest = ((rest**2).sum(axis=1) - 2 * courses @ rest.T).argmin(axis=1)
                distance = np.sqrt(((courses - rest[nearest]) ** 2).sum(axis=1))
                match_day = np.concatenate([np.full(len(s[3]), s[0], "datetime64[D]") for s in compared])[nearest]
                match_slot = np.concatenate([s[1] + s[2] + np.arange(len(s[3])) for s in compared])[nearest]
            none = np.isnan(distance)
            parts.append(pa.table([
                pa.array([ticker] * n, pa.string()), pa.array(np.full(n, day, "datetime64[D]")), pa.array(opening + first + np.arange(n)),
                pa.array(distance, mask=none), pa.array(match_day, mask=none), pa.array(match_slot, mask=none)], names=names))
        return pa.concat_tables(parts)

    # Both sides come from one table; new column identities keep them apart.
    left, right = (side.select(*(F.col(c).alias(c) for c in (*key, *columns))) for side in (left, right))
    found = left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(compare, FOUND)
    best = F.min(F.when(F.col("distance").isNotNull(), F.struct("distance", "match_date", "match_slot")))
    nearest = found.groupBy(*SESSION_KEYS, "slot").agg(best.alias("best"))
    return nearest.select(
        *SESSION_KEYS, F.timestamp_micros(F.col("slot") * F.lit(MINUTE)).alias("window_start"), "best.distance", "best.match_date",
        F.timestamp_micros(F.col("best.match_slot") * F.lit(MINUTE)).alias("match_start"))
