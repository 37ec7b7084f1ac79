"""How liquidity dries up and returns: spread and quoted depth in steps of a session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.timefn import (
    DEFAULT_CLOSE, DEFAULT_OPEN, EXCHANGE_TZ, MICROS_PER_DAY, MICROS_PER_SECOND, clock_micros, floor_micros, slot_start,
)
from tickscope.operators.layout import SESSION_KEYS

QUOTED = ("bid_price", "ask_price", "bid_volume", "ask_volume")
MEASURES = ("spread", "bid_depth", "ask_depth")


def _median_of_others(values: Column, own: Column) -> Column:
    """Median of a sorted array without one element equal to ``own`` (with all if that is null)."""
    gone = F.when(own.isNull(), F.size(values)).otherwise(F.array_position(values, own) - 1)
    left = F.size(values) - F.when(own.isNull(), 0).otherwise(1)

    def at(k: Column) -> Column:
        return F.get(values, (k + F.when(k >= gone, 1).otherwise(0)).cast("int"))

    return F.when(left > 0, (at(F.floor((left - 1) / 2)) + at(F.floor(left / 2))) / 2)


def liquidity_timeline(quotes: DataFrame, seconds: int = 300, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Time-weighted relative spread and quoted sizes per stock, session and step of the day.

    A quoted price or size holds until the next one; a crossed, stub or zero-size quote counts
    like any other. ``normal_*`` is the median of the same step over the stock's other sessions.
    Every step from the opening to the close has a row, without values before the first quote.

    A step is computed from its own quotes and what was in force when it began, which comes
    from a summary of one row per step, so no task holds a whole session.
    """
    width = seconds * MICROS_PER_SECOND
    opening, closing = clock_micros(DEFAULT_OPEN), clock_micros(DEFAULT_CLOSE)
    if width <= 0 or opening % width or closing % width:
        raise ValueError("seconds must divide the time from midnight to the opening and to the close")
    steps = (closing - opening) // width
    keys = [*SESSION_KEYS, "_slot"]
    placed = quotes.select(*SESSION_KEYS, "ts", *QUOTED).withColumn("_slot", floor_micros("ts", width))
    latest = placed.groupBy(*keys).agg(*(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("ts"))).alias(c) for c in QUOTED))
    wall_clock = F.timestamp_micros(F.unix_date("session_date") * F.lit(MICROS_PER_DAY) + F.lit(opening))
    first = floor_micros(F.to_utc_timestamp(wall_clock, tz), width)
    spine = latest.select(*SESSION_KEYS).distinct().select(
        *SESSION_KEYS, first.alias("_first"), F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_step"))
    spine = spine.withColumn("_slot", F.col("_first") + F.col("_step"))
    earlier = Window.partitionBy(*SESSION_KEYS).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    in_force = spine.join(latest, keys, "left").select(
        *keys, "_step", slot_start("_slot", width).alias("ts"), F.lit(False).alias("_quoted"),
        *(F.last(c, True).over(earlier).alias(c) for c in QUOTED))
    rows = in_force.unionByName(placed.withColumns({"_quoted": F.lit(True), "_step": F.lit(None).cast("int")}))

    order = Window.partitionBy(*keys).orderBy("ts", "_quoted")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("ts").over(order), slot_start(F.col("_slot") + 1, width))
    held = rows.select(*keys, "_step", (F.unix_micros(until) - F.unix_micros("ts")).alias("_held"),
                       *(F.last(c, True).over(upto).alias(c) for c in QUOTED))
    mid = (F.col("ask_price") + F.col("bid_price")) / 2
    values = {"spread": F.when(mid > 0, (F.col("ask_price") - F.col("bid_price")) / mid),
              "bid_depth": F.col("bid_volume"), "ask_depth": F.col("ask_volume")}

    def mean(value: Column) -> Column:
        return F.try_divide(F.sum(value * F.col("_held")), F.sum(F.when(value.isNotNull(), F.col("_held"))).cast("double"))

    means = held.groupBy(*keys).agg(F.max("_step").alias("_step"), *(mean(v).alias(name) for name, v in values.items()))
    means = means.where(F.col("_step").isNotNull())  # quotes at the very close begin no step
    usual = means.groupBy("ticker", "_step").agg(*(F.sort_array(F.collect_list(m)).alias(f"_{m}") for m in MEASURES))
    return means.join(usual, ["ticker", "_step"]).select(
        *SESSION_KEYS, slot_start("_slot", width).alias("bucket_start"), *MEASURES,
        *(_median_of_others(F.col(f"_{m}"), F.col(m)).alias(f"normal_{m}") for m in MEASURES))
