"""Descriptive views of the event table: series, counts, summaries and previews."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.timefn import (
    EXCHANGE_TZ,
    MICROS_PER_SECOND,
    floor_micros,
    local_hour,
    local_timestamp_ntz,
    slot_start,
)
from tickscope.operators.events import EVENT_VALUE_COLUMNS
from tickscope.operators.layout import DEFAULT_CHUNK_SECONDS, SESSION_KEYS
from tickscope.operators.scan import number_rows


def local_bound(local_time: str, tz: str = EXCHANGE_TZ):
    """UTC instant of a wall-clock time in ``tz`` (a literal column)."""
    instant = dt.datetime.fromisoformat(local_time).replace(tzinfo=ZoneInfo(tz))
    since = instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(since // dt.timedelta(microseconds=1)).cast("long"))


def intraday_series(events: DataFrame, ticker: str, start: str, end: str, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Unfilled events of one ticker with local time in [start, end), plus ``local_ts``."""
    df = events.filter(
        (F.col("ticker") == ticker) & (F.col("ts") >= local_bound(start, tz)) & (F.col("ts") < local_bound(end, tz))
    )
    return df.select("ticker", "ts", local_timestamp_ntz("ts", tz).alias("local_ts"), *EVENT_VALUE_COLUMNS)


def trade_counts(events: DataFrame, minutes: int = 5) -> DataFrame:
    """Merged trades per clock-aligned bucket, every bucket from a session's first event
    to its last, empty ones with 0.

    The spine of buckets is generated per session from two numbers (first and last
    bucket), so it has at most one row per bucket of the trading day.
    """
    width = minutes * 60 * MICROS_PER_SECOND
    b = events.withColumn("_b", floor_micros("ts", width))
    counts = b.groupBy(*SESSION_KEYS, "_b").agg(F.count("trade_volume").alias("trades"))
    spine = (
        counts.groupBy(*SESSION_KEYS)
        .agg(F.min("_b").alias("_lo"), F.max("_b").alias("_hi"))
        .select(*SESSION_KEYS, F.explode(F.sequence("_lo", "_hi")).alias("_b"))
    )
    return spine.join(counts, [*SESSION_KEYS, "_b"], "left").select(
        *SESSION_KEYS, slot_start("_b", width).alias("bucket_start"), F.coalesce("trades", F.lit(0)).cast("long").alias("trades")
    )


def counts_by_sign(signed: DataFrame, ticker: str | None = None) -> DataFrame:
    """Per sign value, the number of signed trades with each column present."""
    df = signed if ticker is None else signed.filter(F.col("ticker") == ticker)
    return df.filter(F.col("sign").isNotNull()).groupBy("sign").agg(
        *[F.count(c).alias(f"n_{c}") for c in ("trade_price", "trade_volume", "bid_price", "ask_price", "mid_price")]
    )


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def value_counts(events: DataFrame, columns: Sequence[str] = EVENT_VALUE_COLUMNS,
                 group: Sequence[str] = ("ticker",)) -> DataFrame:
    """How often each value of each column occurs per group: group, column, x (null too), count.

    One pass over the events; counts are aggregated before the shuffle.
    """
    each = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns))
    return events.select(*group, F.explode(each).alias("_v")).groupBy(*group, "_v.column", "_v.x").count()


def describe_counts(counts: DataFrame, group: Sequence[str] = ("ticker",)) -> DataFrame:
    """Count, missing, mean, sample std, min, quartiles and max from :func:`value_counts`.

    Values are cut into ranges about 2% wide. Totals per range, a few hundred rows per
    column, give each range the rank of its first value, so the order statistics around a
    quartile are found inside the ranges and no task holds all values of a column.
    """
    keys = [*group, "column"]
    x, c = F.col("x"), F.col("count")
    # Rises with x; 40,000 is more than the logarithm of any double gives, and null comes first.
    size = F.floor(F.log2(F.abs(x)) * 32) + 40_000
    value_range = F.when(x.isNull(), -100_000).when(x == 0, 0).otherwise(F.signum(x) * size).cast("long")
    ranged = counts.withColumn("_range", value_range).withColumn("_n", F.when(x.isNull(), 0).otherwise(c))
    totals = ranged.groupBy(*keys, "_range").agg(
        F.sum("_n").alias("_n"), F.sum(c).alias("_rows"), F.sum(x * c).alias("_sum"), F.min(x).alias("_min"), F.max(x).alias("_max"))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    n = F.sum("_n").over(whole)
    totals = totals.select(
        *keys, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), n.alias("n"),
        (F.sum("_rows").over(whole) - n).alias("missing"), F.try_divide(F.sum("_sum").over(whole), n).alias("mean"),
        F.min("_min").over(whole).alias("min"), F.max("_max").over(whole).alias("max"),
    )
    inside = Window.partitionBy(*keys, "_range").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(totals, [*keys, "_range"]).withColumn("_upto", F.col("_before") + F.sum("_n").over(inside))

    def at(rank):
        """The value of a rank, counted from 0."""
        return F.max(F.when((F.col("_upto") - F.col("_n") <= rank) & (rank < F.col("_upto")), x))

    quartiles = []
    for name, p in QUARTILES.items():
        place = F.lit(p) * (F.col("n") - 1)
        quartiles += [at(F.floor(place)).alias(f"_{name}_lo"), at(F.ceil(place)).alias(f"_{name}_hi")]
    one = ["n", "missing", "mean", "min", "max"]
    found = ranked.groupBy(*keys, *one).agg(F.sum(c * (x - F.col("mean")) * (x - F.col("mean"))).alias("_m2"), *quartiles)
    place = {name: F.lit(p) * (F.col("n") - 1) for name, p in QUARTILES.items()}
    between = {name: F.col(f"_{name}_lo") + (F.col(f"_{name}_hi") - F.col(f"_{name}_lo")) * (at_ - F.floor(at_))
               for name, at_ in place.items()}
    return found.select(
        *keys, "n", "missing", "mean", F.when(F.col("n") > 1, F.sqrt(F.col("_m2") / (F.col("n") - 1))).alias("std"), "min",
        *(q.alias(name) for name, q in between.items()), "max",
    )


def describe_events(events: DataFrame, columns: Sequence[str] = EVENT_VALUE_COLUMNS,
                    group: Sequence[str] = ("ticker",)) -> DataFrame:
    """Summary statistics of each column per group; see :func:`describe_counts`."""
    return describe_counts(value_counts(events, columns, group), group)


def distinct_groups(events: DataFrame) -> DataFrame:
    """Tickers, sessions and local hours present, with event and trade counts."""
    return events.groupBy(*SESSION_KEYS, local_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count("trade_price").alias("trades")
    )


def first_events(events: DataFrame, n: int = 5) -> DataFrame:
    """The n earliest events of each ticker and session, ranked from 1.

    The rank filter lets Spark keep only n rows per session in each task before the
    shuffle (a window group limit), so the preview does not move a whole session.
    """
    w = Window.partitionBy(*SESSION_KEYS).orderBy("ts")
    ranked = events.select(*SESSION_KEYS, "ts", *EVENT_VALUE_COLUMNS, F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= n).select(*SESSION_KEYS, "rank", "ts", *EVENT_VALUE_COLUMNS)


def future_mid(signed: DataFrame, tau: int = 1, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Each signed trade with the mid price ``tau`` trades later in its session.

    Trades are numbered per session and joined to themselves on (session, t + tau); the
    join is hash partitioned on the trade number, so a large session spreads evenly.
    """
    if tau < 1:
        raise ValueError("tau must be at least 1")
    numbered = number_rows(signed, list(SESSION_KEYS), chunk_seconds=chunk_seconds)
    later = numbered.select(*SESSION_KEYS, (F.col("t") - tau).alias("t"), F.col("mid_price").alias("future_mid"))
    out = numbered.join(later, [*SESSION_KEYS, "t"], "left")
    change = F.col("future_mid") - F.col("mid_price")
    return out.select(
        *SESSION_KEYS, "ts", "sign", "mid_price", "future_mid",
        change.alias("change"), (F.col("sign") * change).alias("response"),
    )
