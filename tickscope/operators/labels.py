"""Crash labels, one-second bars and label summaries.

A trade is labelled a crash when, over the trailing ``width`` (30 minutes by default),
the mid price both rose and fell by at least ``threshold`` relative to the window's
extremes; a rise is labelled like a fall.

Sliding maxima and minima over a time frame are computed block-wise (van Herk, 1992)
rather than with a sliding window frame, which Spark would re-evaluate for every row.
Time is cut into blocks of one frame width. The frame (t - width, t] of a row is the part
of its own block up to t, covered by a running extreme, plus the part of the previous
block later than t - width. Each row is therefore also copied into the next block with
its time moved forward by one width, and a running extreme in descending time over those
copies gives the second part. Each block is one window partition, so the work per task
is bounded by one frame width of one ticker, not by a session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.timefn import MICROS_PER_SECOND, exact_div, floor_micros, session_date
from tickscope.operators.layout import SESSION_KEYS

LABELLED_COLUMNS = (
    "ticker", "session_date", "ts", "trade_price", "trade_volume", "bid_price", "bid_volume",
    "ask_price", "ask_volume", "mid_price", "up_range", "down_range", "is_crash",
)
BAR_COLUMNS = (
    "ticker", "session_date", "bar_ts", "trade_price", "trade_volume", "ask_price", "bid_price",
    "ask_volume", "bid_volume", "mid_price", "up_range", "down_range", "is_crash",
)
DEFAULT_WIDTH_SECONDS = 1800
DEFAULT_THRESHOLD = 0.05


def rolling_extremes(
    df: DataFrame, value: str, width_seconds: int, keys: Sequence[str] = SESSION_KEYS
) -> DataFrame:
    """Add ``_max`` and ``_min`` of ``value`` over rows with ts in (ts - width, ts].

    Rows with a NULL ``value`` are left out of the result.
    """
    keys = list(keys)
    width = width_seconds * MICROS_PER_SECOND
    us = F.unix_micros("ts")
    base = df.filter(F.col(value).isNotNull()).withColumn("_us", us).withColumn("_blk", exact_div(us, width))
    real = base.select(*base.columns, F.lit(0).alias("_ghost"), F.col("_us").alias("_key"))
    ghosts = base.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in (*keys, value, "_blk", "_us") else F.col(f.name)
          for f in base.schema.fields],
        F.lit(1).alias("_ghost"), (F.col("_us") + F.lit(width)).alias("_key"),
    ).withColumn("_blk", F.col("_blk") + 1)
    both = real.unionByName(ghosts)
    fwd = Window.partitionBy(*keys, "_blk").orderBy("_key", "_ghost").rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy(*keys, "_blk").orderBy(F.desc("_key"), "_ghost").rowsBetween(Window.unboundedPreceding, 0)
    own = F.when(F.col("_ghost") == 0, F.col(value))
    old = F.when(F.col("_ghost") == 1, F.col(value))
    out = both.select(
        *both.columns,
        F.max(own).over(fwd).alias("_own_max"), F.min(own).over(fwd).alias("_own_min"),
        F.max(old).over(back).alias("_old_max"), F.min(old).over(back).alias("_old_min"),
    ).filter(F.col("_ghost") == 0)
    return out.select(
        *df.columns,
        F.greatest("_own_max", "_old_max").alias("_max"),
        F.least("_own_min", "_old_min").alias("_min"),
    )


def crash_labels(
    filled_trades: DataFrame,
    *,
    width_seconds: int = DEFAULT_WIDTH_SECONDS,
    threshold: float = DEFAULT_THRESHOLD,
    keys: Sequence[str] = SESSION_KEYS,
) -> DataFrame:
    """Trades with a mid price, with up_range, down_range and the crash label."""
    ext = rolling_extremes(filled_trades, "mid_price", width_seconds, keys)
    up = F.try_divide(F.col("_max") - F.col("_min"), F.col("_min"))
    down = F.try_divide(F.col("_min") - F.col("_max"), F.col("_max"))
    out = ext.withColumn("up_range", up).withColumn("down_range", down).withColumn(
        "is_crash", ((F.col("down_range") <= -threshold) & (F.col("up_range") >= threshold)).cast("int")
    )
    cols = [c for c in LABELLED_COLUMNS if c in out.columns]
    return out.select(*cols)


def crash_days(labelled: DataFrame) -> DataFrame:
    """Sessions with at least one crash label: their count, all trades, first and last."""
    crash = F.col("is_crash") == 1
    return (
        labelled.groupBy(*SESSION_KEYS)
        .agg(
            F.count_if(crash).alias("crash_trades"),
            F.count(F.lit(1)).alias("trades"),
            F.min(F.when(crash, F.col("ts"))).alias("first_crash_ts"),
            F.max(F.when(crash, F.col("ts"))).alias("last_crash_ts"),
        )
        .filter(F.col("crash_trades") > 0)
    )


def _avg_exact(c: str):
    """Mean of a price column summed as decimals, so it does not depend on row order."""
    return F.avg(F.col(c).cast("decimal(28,10)")).cast("double")


def time_bars(labelled: DataFrame, seconds: int = 1) -> DataFrame:
    """Bars of ``seconds`` (1 by default) of labelled trades; bars with a NULL are dropped.

    Means for prices, sums for sizes, the largest up range, the smallest down range and
    the largest label. A plain aggregate: partial sums run before the shuffle.
    """
    width = seconds * MICROS_PER_SECOND
    bars = labelled.groupBy("ticker", floor_micros("ts", width).alias("_bar")).agg(
        _avg_exact("trade_price").alias("trade_price"),
        F.sum("trade_volume").alias("trade_volume"),
        _avg_exact("ask_price").alias("ask_price"),
        _avg_exact("bid_price").alias("bid_price"),
        F.sum("ask_volume").alias("ask_volume"),
        F.sum("bid_volume").alias("bid_volume"),
        F.avg(F.col("mid_price").cast("decimal(28,10)")).cast("double").alias("mid_price"),
        F.max("up_range").alias("up_range"),
        F.min("down_range").alias("down_range"),
        F.max("is_crash").alias("is_crash"),
    )
    bars = bars.withColumn("bar_ts", F.timestamp_micros(F.col("_bar") * F.lit(width))).withColumn(
        "session_date", session_date("bar_ts")
    )
    return bars.select(*BAR_COLUMNS).dropna()


def label_shares(labelled: DataFrame, bars: DataFrame, start=None, end=None) -> DataFrame:
    """Count and share of each label on trades and on bars, per ticker, in [start, end)."""

    def one(df: DataFrame, level: str) -> DataFrame:
        if start is not None:
            df = df.filter(F.col("session_date") >= F.lit(start).cast("date"))
        if end is not None:
            df = df.filter(F.col("session_date") < F.lit(end).cast("date"))
        counts = df.groupBy("ticker", "is_crash").agg(F.count(F.lit(1)).alias("rows"))
        w = Window.partitionBy("ticker")
        return counts.select(
            F.lit(level).alias("level"), "ticker", "is_crash", "rows",
            (F.col("rows") / F.sum("rows").over(w)).alias("share"),
        )

    return one(labelled, "trades").unionByName(one(bars, "bars"))


def walk_forward_windows(bars: DataFrame, *, k: int = 1000, start_time: str | None = None) -> DataFrame:
    """Walk-forward steps over the bars of each session.

    Bars are numbered i = 0..n-1 per session. Step i (k <= i <= n - 2) uses bars i-k..i-1
    as its window and bar i + 1 as its target; ``clean`` says no window bar is labelled,
    and ``fit_step`` is the latest clean step at or before i. A session has at most one
    bar per second of the trading day (23,401), so a window over one session is bounded
    whatever the tick volume.
    """
    from tickscope.functions.timefn import clock_micros, local_time_of_day_micros

    df = bars
    if start_time is not None:
        df = df.filter(local_time_of_day_micros("bar_ts") >= clock_micros(start_time))
    w = Window.partitionBy(*SESSION_KEYS).orderBy("bar_ts")
    # Labels inside bars i-k..i-1 as a difference of running totals: a k-row sliding
    # frame would be re-aggregated row by row, k times the work.
    running = df.select(
        *SESSION_KEYS, "bar_ts", "is_crash",
        F.sum(F.coalesce(F.col("is_crash").cast("long"), F.lit(0))).over(
            w.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
    )
    numbered = running.select(
        *SESSION_KEYS, "bar_ts", "is_crash",
        (F.row_number().over(w) - 1).cast("int").alias("step"),
        F.lag("bar_ts", k).over(w).alias("window_start_ts"),
        F.lead("bar_ts", 1).over(w).alias("target_ts"),
        F.lead("is_crash", 1).over(w).alias("target_label"),
        (F.lag("_upto", 1, 0).over(w) - F.lag("_upto", k + 1, 0).over(w)).alias("_labels"),
    )
    steps = numbered.filter((F.col("step") >= k) & F.col("target_ts").isNotNull()).withColumn(
        "clean", F.coalesce(F.col("_labels"), F.lit(0)) == 0
    )
    ws = Window.partitionBy(*SESSION_KEYS).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        *SESSION_KEYS, "step", "window_start_ts", "target_ts", F.col("target_label").cast("int").alias("target_label"),
        "clean", F.last(F.when(F.col("clean"), F.col("step")), True).over(ws).cast("int").alias("fit_step"),
    )
