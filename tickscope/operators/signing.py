"""Quotes in force at a trade, and buyer/seller signs of trades.

Two signing rules are provided, since they disagree on ties:

* :func:`signed_trades` (quote rule with a tick test): +1 above the prevailing mid, -1
  below; on a tie or with no mid, the direction from the latest earlier trade at a
  different price, and 0 if there is none (Lee and Ready, 1991).
* :func:`lagged_quote_signs`: compares with the previous event's mid, then with the
  previous event's trade price; never 0.

Both keep every trade row and compute in one ordered scan per session
(:func:`tickscope.operators.scan.scan_events`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.operators.events import require_event_columns
from tickscope.operators.layout import CHUNK, DEFAULT_CHUNK_SECONDS, SESSION_KEYS
from tickscope.operators.scan import forward_fill, mean_price, scan_events

SIGNED_COLUMNS = (
    "ticker", "session_date", "ts", "trade_price", "trade_volume",
    "bid_price", "bid_volume", "ask_price", "ask_volume", "mid_price", "sign",
)
PREVAILING_COLUMNS = SIGNED_COLUMNS[:-1]
LAGGED_SIGN_COLUMNS = ("ticker", "session_date", "ts", "trade_price", "mid_price", "prev_mid", "prev_trade", "sign")


def _keep_chunk(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [*cols, CHUNK] if CHUNK in df.columns else list(cols)


def prevailing_quote(events: DataFrame, *, keys: Sequence[str] = SESSION_KEYS,
                     chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Trade rows with the latest bid and ask price at or before them, and the mid.

    A backward as-of join of trades to quotes with no age limit, computed as a forward
    fill over the merged events; a quote at the trade's instant counts. Sizes stay the
    row's own.
    """
    require_event_columns(events)
    s = scan_events(events, keys=keys, chunk_seconds=chunk_seconds).filter(F.col("trade_price").isNotNull())
    out = s.withColumn("bid_price", F.col("bid_filled")).withColumn("ask_price", F.col("ask_filled"))
    return out.select(*_keep_chunk(out, PREVAILING_COLUMNS))


def quote_sign() -> Column:
    """Sign of a scanned trade row by the quote rule with a tick test."""
    p, m = F.col("trade_price"), F.col("mid_price")
    sign = F.when(p > m, F.lit(1)).when(p < m, F.lit(-1)).otherwise(F.coalesce(F.col("tick_dir"), F.lit(0)))
    return sign.cast("int")


def signed_trades(events: DataFrame, *, keys: Sequence[str] = SESSION_KEYS,
                  chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Trades signed against the prevailing quote, with a tick test on ties.

    A ``mid_price`` or ``sign`` column already present is kept as given.
    """
    require_event_columns(events)
    given_sign = "sign" in events.columns
    s = scan_events(events, keys=keys, chunk_seconds=chunk_seconds).filter(F.col("trade_price").isNotNull())
    out = (
        s.withColumn("bid_price", F.col("bid_filled"))
        .withColumn("ask_price", F.col("ask_filled"))
        .withColumn("sign", F.col("sign").cast("int") if given_sign else quote_sign())
    )
    return out.select(*_keep_chunk(out, SIGNED_COLUMNS))


def lagged_quote_signs(events: DataFrame, *, keys: Sequence[str] = SESSION_KEYS,
                       chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Trades signed by the previous event's mid, then by the previous event's trade.

    +1 above the previous mid, -1 below; otherwise +1 above the previous event's trade
    price and -1 if not (a missing previous trade counts as not above). Never 0. The
    output also carries the filled ``bid_price``, ``ask_price`` and the ``trade_volume``.
    """
    require_event_columns(events)
    s = scan_events(events, keys=keys, chunk_seconds=chunk_seconds).filter(F.col("trade_price").isNotNull())
    p = F.col("trade_price")
    sign = (
        F.when(p > F.col("prev_mid"), F.lit(1))
        .when(p < F.col("prev_mid"), F.lit(-1))
        .when(p > F.col("prev_trade"), F.lit(1))
        .otherwise(F.lit(-1))
    )
    out = (
        s.withColumn("sign", sign.cast("int"))
        .withColumn("bid_price", F.col("bid_filled"))
        .withColumn("ask_price", F.col("ask_filled"))
    )
    return out.select(*_keep_chunk(out, [*LAGGED_SIGN_COLUMNS, "trade_volume", "bid_price", "ask_price"]))


def fill_trade_quotes(events: DataFrame, *, keys: Sequence[str] = SESSION_KEYS,
                      chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Trade rows only, with quote columns filled forward and leading gaps backward.

    Quote rows are dropped before filling, so only quotes sharing an instant with a trade
    are used; a trade before the session's first such quote takes that first quote.
    """
    require_event_columns(events)
    trades = events.filter(F.col("trade_price").isNotNull())
    filled = forward_fill(
        trades, ["bid_price", "bid_volume", "ask_price", "ask_volume"],
        keys=keys, backfill_leading=True, chunk_seconds=chunk_seconds,
    )
    out = filled.withColumn("mid_price", mean_price(F.col("bid_price"), F.col("ask_price")))
    return out.select(*_keep_chunk(out, PREVAILING_COLUMNS))


def quote_spread(events: DataFrame) -> DataFrame:
    """Ask minus bid of each event row from its own quote; NULL on trade-only rows."""
    out = events.withColumn("spread", F.col("ask_price") - F.col("bid_price"))
    return out.select(*_keep_chunk(out, ["ticker", "session_date", "ts", "spread"]))
