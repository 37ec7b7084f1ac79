"""Ordered scans over sessions cut into time chunks.

Filling quotes forward, looking at the previous event and the tick test all read a
session in time order. Each is computed in two levels so that no task holds a whole
session:

1. inside each (ticker, session_date, chunk) with ordinary windows, which reuse the
   layout set up by the event merge;
2. across chunks with a window over one summary row per chunk. A session has at most
   (session length / chunk width) such rows (390 for one-minute chunks), whatever the
   number of ticks, and the summary is joined back to the rows on the chunk key, which
   shuffles only the summary side.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.operators.events import PRICE_DECIMAL
from tickscope.operators.layout import CHUNK, DEFAULT_CHUNK_SECONDS, SESSION_KEYS, with_chunk

_UNB = Window.unboundedPreceding


def _local(keys: Sequence[str], order: str = "ts"):
    return Window.partitionBy(*keys, CHUNK).orderBy(order)


def _across(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(CHUNK)


def _last_non_null(c: str, order: str = "ts") -> Column:
    """Aggregate: the value of ``c`` at the latest ``order`` among rows where it is set."""
    return F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("o"), F.col(c).alias("v"))))["v"]


def _first_non_null(c: str, order: str = "ts") -> Column:
    return F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("o"), F.col(c).alias("v"))))["v"]


def _last_value(c: str, order: str = "ts") -> Column:
    """Aggregate: the value of ``c`` (null or not) at the latest ``order``."""
    return F.max(F.struct(F.col(order).alias("o"), F.col(c).alias("v")))["v"]


def forward_fill(
    df: DataFrame,
    cols: Iterable[str],
    *,
    keys: Sequence[str] = SESSION_KEYS,
    backfill_leading: bool = False,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Replace each of ``cols`` by its latest non-null value at or before the row.

    With ``backfill_leading``, rows before a column's first non-null value in the group
    take that first value (the earliest non-null value after them). Groups are ``keys``;
    rows are ordered by ``ts``. The result keeps the ``chunk`` column.
    """
    cols = list(cols)
    df = with_chunk(df, chunk_seconds)
    past = _local(keys).rowsBetween(_UNB, 0)
    local = df.select(*df.columns, *[F.last(c, True).over(past).alias(f"_f_{c}") for c in cols])

    summary = df.groupBy(*keys, CHUNK).agg(
        *[_last_non_null(c).alias(f"_l_{c}") for c in cols],
        *([_first_non_null(c).alias(f"_b_{c}") for c in cols] if backfill_leading else []),
    )
    before = _across(keys).rowsBetween(_UNB, -1)
    everything = _across(keys).rowsBetween(_UNB, Window.unboundedFollowing)
    carry = summary.select(
        *keys, CHUNK,
        *[F.last(f"_l_{c}", True).over(before).alias(f"_c_{c}") for c in cols],
        *([F.first(f"_b_{c}", True).over(everything).alias(f"_s_{c}") for c in cols] if backfill_leading else []),
    )
    out = local.join(carry, [*keys, CHUNK], "left")
    filled = []
    for c in cols:
        v = F.coalesce(F.col(f"_f_{c}"), F.col(f"_c_{c}"))
        if backfill_leading:
            v = F.coalesce(v, F.col(f"_s_{c}"))
        filled.append(v.alias(c))
    return out.select(*[F.col(c) for c in df.columns if c not in cols], *filled)


def mean_price(bid: Column, ask: Column) -> Column:
    """Mean of two prices, added as decimals and converted once, as merged trade prices are: a
    trade at the mid then equals it exactly. Prices beyond the decimal range are added as they are."""
    exact = (bid.try_cast(PRICE_DECIMAL) + ask.try_cast(PRICE_DECIMAL)) / F.lit(2)
    return F.coalesce(exact.cast("double"), (bid + ask) / F.lit(2.0))


def scan_events(
    events: DataFrame,
    *,
    keys: Sequence[str] = SESSION_KEYS,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Event rows with the ordered quantities the trade-signing rules need.

    Adds, per row and within its group ordered by ``ts``:

    * ``bid_filled``, ``ask_filled``: latest non-null bid and ask price at or before it;
    * ``mid_price``: their mean (NULL if either is NULL), unless a ``mid_price`` is given;
    * ``prev_mid``, ``prev_trade``: the filled mid and the raw trade price of the event
      row just before it (NULL for the first row);
    * ``tick_dir``: on trade rows, the direction (+1/-1) from the latest earlier trade
      whose price differs from this one, NULL if there is none.

    ``tick_dir`` is the last non-zero price change between consecutive trades up to this
    trade: every trade after the latest different price repeats this trade's price.
    """
    df = with_chunk(events, chunk_seconds)
    w = _local(keys)
    past = w.rowsBetween(_UNB, 0)
    before = w.rowsBetween(_UNB, -1)
    step1 = df.select(
        *df.columns,
        F.last("bid_price", True).over(past).alias("_bid_l"),
        F.last("ask_price", True).over(past).alias("_ask_l"),
        F.last("bid_price", True).over(before).alias("_pbid_l"),
        F.last("ask_price", True).over(before).alias("_pask_l"),
        F.lag("trade_price").over(w).alias("_ptp_l"),
        F.row_number().over(w).alias("_rn"),
        F.last("trade_price", True).over(before).alias("_prev_trade_l"),
    ).withColumn(
        "_tick_l",
        F.when(F.col("trade_price").isNotNull() & F.col("_prev_trade_l").isNotNull(),
               F.signum(F.col("trade_price") - F.col("_prev_trade_l")).cast("int")),
    )
    step2 = step1.withColumn(
        "_dir_l", F.last(F.nullif(F.col("_tick_l"), F.lit(0)), True).over(past)
    )

    summary = step2.groupBy(*keys, CHUNK).agg(
        _last_non_null("bid_price").alias("_lbid"),
        _last_non_null("ask_price").alias("_lask"),
        _last_value("trade_price").alias("_last_row_tp"),
        _first_non_null("trade_price").alias("_first_tp"),
        _last_non_null("trade_price").alias("_last_tp"),
        _last_non_null("_dir_l").alias("_inner_dir"),
    )
    ws = _across(keys)
    wsb = ws.rowsBetween(_UNB, -1)
    s1 = summary.select(
        *keys, CHUNK, "_inner_dir", "_first_tp",
        F.last("_lbid", True).over(wsb).alias("_cbid"),
        F.last("_lask", True).over(wsb).alias("_cask"),
        F.lag("_last_row_tp").over(ws).alias("_prev_row_tp"),
        F.last("_last_tp", True).over(wsb).alias("_prev_chunk_tp"),
    ).withColumn(
        "_boundary_tick", F.signum(F.col("_first_tp") - F.col("_prev_chunk_tp")).cast("int")
    ).withColumn(
        "_chunk_dir", F.coalesce(F.col("_inner_dir"), F.nullif(F.col("_boundary_tick"), F.lit(0)))
    )
    carry = s1.select(
        *keys, CHUNK, "_cbid", "_cask", "_prev_row_tp", "_boundary_tick",
        F.last("_chunk_dir", True).over(wsb).alias("_carry_dir"),
    )

    out = step2.join(carry, [*keys, CHUNK], "left")
    bid_f = F.coalesce(F.col("_bid_l"), F.col("_cbid"))
    ask_f = F.coalesce(F.col("_ask_l"), F.col("_cask"))
    pbid = F.coalesce(F.col("_pbid_l"), F.col("_cbid"))
    pask = F.coalesce(F.col("_pask_l"), F.col("_cask"))
    mid = F.col("mid_price") if "mid_price" in df.columns else mean_price(bid_f, ask_f)
    is_trade = F.col("trade_price").isNotNull()
    tick_dir = F.when(
        is_trade,
        F.coalesce(F.col("_dir_l"), F.nullif(F.col("_boundary_tick"), F.lit(0)), F.col("_carry_dir")),
    )
    base = [c for c in df.columns if c != "mid_price"]
    return out.select(
        *base,
        bid_f.alias("bid_filled"),
        ask_f.alias("ask_filled"),
        mid.alias("mid_price"),
        mean_price(pbid, pask).alias("prev_mid"),
        F.when(F.col("_rn") == 1, F.col("_prev_row_tp")).otherwise(F.col("_ptp_l")).alias("prev_trade"),
        tick_dir.cast("int").alias("tick_dir"),
    )


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    *,
    order: str = "ts",
    index: str = "t",
    totals: Sequence[str] = (),
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Add ``index``: the 0-based position of each row in its ``group`` by ``order``.

    Rows are counted per (group, chunk) and the counts are summed across chunks, so the
    numbering never sorts a whole group in one task. ``order`` must be unique within a
    group and increase with ``ts``. Also adds ``group_n``, the number of rows of the
    group, and ``group_sum_<c>`` for each column in ``totals``, from the same summary.
    """
    df = with_chunk(df, chunk_seconds)
    local = df.withColumn("_rn", F.row_number().over(_local(group, order)) - 1)
    counts = df.groupBy(*group, CHUNK).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in totals]
    )
    whole = _across(group).rowsBetween(_UNB, Window.unboundedFollowing)
    offsets = counts.select(
        *group, CHUNK,
        F.coalesce(F.sum("_n").over(_across(group).rowsBetween(_UNB, -1)), F.lit(0)).alias("_off"),
        F.sum("_n").over(whole).alias("group_n"),
        *[F.sum(f"_t_{c}").over(whole).alias(f"group_sum_{c}") for c in totals],
    )
    return (
        local.join(offsets, [*group, CHUNK], "left")
        .withColumn(index, (F.col("_off") + F.col("_rn")).cast("long"))
        .drop("_off", "_rn")
    )
