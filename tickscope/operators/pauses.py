"""What a circuit breaker would have done: trading pauses after large moves, and what they hold back.

Whether a trade sets off a pause depends on the pauses before it, so trades are worked through in
time order, but only where prices move enough: a summary per minute finds the minutes in which
a pause may begin, and stretches of minutes around them are independent of each other. Most
sessions have none, and a busy one is cut into several.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.timefn import MICROS_PER_SECOND
from tickscope.operators.layout import CHUNK, SESSION_KEYS, chunk_of

#: Moves are compared with this much slack, so that a move of exactly the limit counts.
SLACK = 1e-9
FOUND = (
    "ticker string, session_date date, start_us long, trigger_price double, from_price double, from_us long, "
    "held_trades long, held_volume long, held_low double, held_high double"
)


def find_pauses(us: np.ndarray, price: np.ndarray, volume: np.ndarray, move: float, width: int, pause: int) -> list[tuple]:
    """The pauses of trades in time order; times and lengths in microseconds."""
    found = []
    first = at = 0
    lows: deque[int] = deque()
    highs: deque[int] = deque()
    while at < len(us):
        for ends in (lows, highs):
            while ends and us[ends[0]] <= us[at] - width:
                ends.popleft()
        p = price[at]
        if lows and max(p / price[lows[0]] - 1, 1 - p / price[highs[0]]) >= move - SLACK - 1e-12:
            since = max(first, int(np.searchsorted(us, us[at] - width, side="right")))
            change = np.abs(p - price[since:at]) / price[since:at]
            largest = int(change.argmax())
            if change[largest] >= move - SLACK:
                end = int(np.searchsorted(us, us[at] + pause))
                held = price[at + 1:end]
                found.append((us[at], p, price[since + largest], us[since + largest], len(held), int(volume[at + 1:end].sum()),
                              held.min() if len(held) else None, held.max() if len(held) else None))
                first = at = end
                lows.clear()
                highs.clear()
                continue
        while lows and price[lows[-1]] >= p:
            lows.pop()
        lows.append(at)
        while highs and price[highs[-1]] <= p:
            highs.pop()
        highs.append(at)
        at += 1
    return found


def trading_pauses(trades: DataFrame, *, move: float = 0.10, width_seconds: int = 300, pause_seconds: int = 300) -> DataFrame:
    """Every pause that a move of ``move`` within ``width_seconds`` sets off, per stock and session.

    A trade sets off a pause of ``pause_seconds`` if its price is that far from an earlier
    trade's; ``from_price`` and ``from_ts`` are the earlier trade it moved most from. Trades
    during the pause are held: they set off nothing, and trades after it are compared with each
    other only. Trades without a positive price are left out.
    """
    minute = 60
    back, ahead = -(-width_seconds // minute), -(-pause_seconds // minute)
    placed = trades.where(F.col("trade_price") > 0).withColumn(CHUNK, chunk_of("ts", minute))
    minutes = placed.groupBy(*SESSION_KEYS, CHUNK).agg(F.min("trade_price").alias("_low"), F.max("trade_price").alias("_high"))
    by_time = Window.partitionBy(*SESSION_KEYS).orderBy(CHUNK)
    recent = by_time.rangeBetween(-back, 0)
    moved = F.max("_high").over(recent) / F.min("_low").over(recent) - 1 >= move - 2 * SLACK
    minutes = minutes.select(*SESSION_KEYS, CHUNK, moved.alias("_moved"))
    minutes = minutes.withColumn("_near", F.max("_moved").over(by_time.rangeBetween(-ahead, back))).where("_near")
    # Minutes further apart than a pause or a comparison reaches begin another stretch.
    apart = F.coalesce(F.col(CHUNK) - F.lag(CHUNK).over(by_time) > max(back, ahead), F.lit(True))
    minutes = minutes.withColumn("_apart", apart.cast("int"))
    stretches = minutes.select(*SESSION_KEYS, CHUNK, F.sum("_apart").over(by_time).alias("_stretch"))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("us")
        columns = (rows[c].to_numpy() for c in ("us", "price", "volume"))
        found = find_pauses(*columns, move, width_seconds * MICROS_PER_SECOND, pause_seconds * MICROS_PER_SECOND)
        return pd.DataFrame([(key[0], key[1], *f) for f in found], columns=[f.split()[0] for f in FOUND.split(", ")])

    near = placed.join(stretches, [*SESSION_KEYS, CHUNK]).select(
        *SESSION_KEYS, "_stretch", F.unix_micros("ts").alias("us"), F.col("trade_price").alias("price"),
        F.coalesce("trade_volume", F.lit(0)).alias("volume"))
    found = near.groupBy(*SESSION_KEYS, "_stretch").applyInPandas(run, FOUND)
    number = F.row_number().over(Window.partitionBy(*SESSION_KEYS).orderBy("start_us"))
    return found.select(
        *SESSION_KEYS, number.alias("pause"), F.timestamp_micros("start_us").alias("start_ts"),
        F.timestamp_micros(F.col("start_us") + F.lit(pause_seconds * MICROS_PER_SECOND)).alias("end_ts"),
        "trigger_price", "from_price", F.timestamp_micros("from_us").alias("from_ts"),
        "held_trades", "held_volume", "held_low", "held_high")
