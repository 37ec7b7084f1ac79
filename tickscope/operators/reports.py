"""Reports for people: is a delivery complete, and how did a stock trade on a day.

Both cut long files and sessions into blocks, measure the blocks apart, and put the results
together from one small summary row per block, so that no task holds a whole file or session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.missing import nan_to_null
from tickscope.functions.timefn import MICROS_PER_SECOND, exact_div, floor_micros
from tickscope.operators.events import QUOTE_VENDOR_COLUMNS, TRADE_VENDOR_COLUMNS, quote_lines, trade_lines
from tickscope.operators.layout import CHUNK, DEFAULT_CHUNK_SECONDS, SESSION_KEYS
from tickscope.operators.scan import number_rows, scan_events
from tickscope.operators.signing import quote_sign
from tickscope.sources.catalog import tick_file_catalog

BLOCK_LINES = 1_000_000
_UNB = Window.unboundedPreceding
_FILE = ("kind", "file")
_PRINT = ("ticker", "xltime", "price", "size", "other_price", "other_size")
_AUDIT_COUNTS = ("members", "lines", "late_lines", "repeated_lines", "resent_lines", "unpriced_lines")

TAPE_COLUMNS = (
    *SESSION_KEYS, "position", "ts", "kind", "file", "seq", "trade_price", "trade_volume", *TRADE_VENDOR_COLUMNS,
    "bid_price", "bid_volume", "ask_price", "ask_volume", *QUOTE_VENDOR_COLUMNS,
)


def _prints(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Trade and quote lines with the columns that tell one print from another."""
    t = trades.select(
        F.lit("trade").alias("kind"), "file", "seq", "ticker", nan_to_null("xltime").alias("xltime"),
        F.col("trade_price").alias("price"), F.col("trade_volume").alias("size"),
        F.lit(None).cast("double").alias("other_price"), F.lit(None).cast("long").alias("other_size"),
        F.col("trade_price").isNull().alias("unpriced"),
    )
    q = quotes.select(
        F.lit("bbo").alias("kind"), "file", "seq", "ticker", nan_to_null("xltime").alias("xltime"),
        F.col("bid_price").alias("price"), F.col("bid_volume").alias("size"),
        F.col("ask_price").alias("other_price"), F.col("ask_volume").alias("other_size"),
        (F.col("bid_price").isNull() | F.col("ask_price").isNull()).alias("unpriced"),
    )
    return t.unionByName(q)


def delivery_audit(trades: DataFrame, quotes: DataFrame, members: DataFrame,
                   block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per tick file, listed in the archives or present as lines, with what is odd in it.

    ``late_lines`` have an earlier time than some line above them; ``repeated_lines`` equal the
    line just above in ticker, time, prices and sizes; ``resent_lines`` equal a line of another
    file of their kind; ``unpriced_lines`` lack a price. ``status`` is 'unlisted' for a file
    that no archive lists, 'empty' for one without lines, else 'ok'.
    """
    lines = _prints(trades, quotes).withColumn("block", exact_div(F.col("seq"), block_lines))
    same = F.struct(*_PRINT)
    in_block = Window.partitionBy(*_FILE, "block").orderBy("seq")
    marked = lines.select(
        "*", F.max("xltime").over(in_block.rowsBetween(_UNB, -1)).alias("latest"),
        F.lag(same).over(in_block).alias("above"),
    )
    by_block = Window.partitionBy(*_FILE).orderBy("block")
    edges = lines.groupBy(*_FILE, "block").agg(F.max("xltime").alias("top"), F.max_by(same, "seq").alias("last")).select(
        *_FILE, "block", F.max("top").over(by_block.rowsBetween(_UNB, -1)).alias("latest_before"),
        F.lag("last").over(by_block).alias("last_before"),
    )
    counted = marked.join(edges, [*_FILE, "block"]).groupBy(*_FILE).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("xltime") < F.greatest("latest", "latest_before")).alias("late_lines"),
        F.count_if(F.coalesce("above", "last_before").eqNullSafe(same)).alias("repeated_lines"),
        F.count_if("unpriced").alias("unpriced_lines"),
    )
    equal = Window.partitionBy("kind", *_PRINT)
    resent = lines.select(*_FILE, (F.min("file").over(equal) < F.max("file").over(equal)).alias("resent"))
    resent = resent.where("resent").groupBy(*_FILE).agg(F.count("*").alias("resent_lines"))
    listed = tick_file_catalog(members, "0001-01-01", "9999-12-31").groupBy(*_FILE).agg(F.count("*").alias("members"))
    parts = counted.unionByName(resent, True).unionByName(listed, True)
    files = parts.groupBy(*_FILE).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _AUDIT_COUNTS])
    status = F.when(F.col("members") == 0, "unlisted").when(F.col("lines") == 0, "empty").otherwise("ok")
    return files.select(*_FILE, "members", "lines", status.alias("status"), *_AUDIT_COUNTS[2:])


def clean_tick_tape(trades: DataFrame, quotes: DataFrame, *, chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                    **kwargs) -> DataFrame:
    """Regular trades and quotes of regular hours, line by line, in time order per session.

    Nothing is merged and the vendor's columns stay. ``position`` counts from 1 by time, then
    quotes before trades, since a quote at a trade's instant is in force for it, then by file
    and line. ``kwargs`` limit tickers and dates as for the event table.
    """
    t = trade_lines(trades, drop_columns=False, **kwargs).withColumn("kind", F.lit("trade"))
    q = quote_lines(quotes, drop_columns=False, **kwargs).withColumn("kind", F.lit("bbo"))
    place = F.struct("ts", (F.col("kind") == "trade").alias("is_trade"), "file", "seq")
    lines = t.unionByName(q, True).withColumn("place", place)
    tape = number_rows(lines, SESSION_KEYS, order="place", index="position", chunk_seconds=chunk_seconds)
    return tape.withColumn("position", F.col("position") + 1).select(*TAPE_COLUMNS)


def _micros_between(start: str, end: str):
    return F.unix_micros(end) - F.unix_micros(start)


def session_report(events: DataFrame, *, bucket_seconds: int = 300,
                   chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """One row per stock and session with a trade: prices, volume and market quality.

    ``imbalance`` is bought minus sold volume over their sum; ``spread`` the mean of ask minus
    bid, weighted by how long each stood; ``volatility`` the root of the summed squared log
    returns between the last prices of clock-aligned buckets; ``max_drop`` the deepest fall
    from the highest price so far. A measure without weight, or with a price of 0 or less where
    it needs a ratio, is null. A bucket must hold whole chunks.
    """
    if bucket_seconds % chunk_seconds:
        raise ValueError("bucket_seconds must be a multiple of chunk_seconds")
    in_chunk = Window.partitionBy(*SESSION_KEYS, CHUNK).orderBy("ts")
    price = F.col("trade_price")
    traded_at = F.when(price.isNotNull(), F.col("ts"))
    rows = scan_events(events, chunk_seconds=chunk_seconds).select(
        *SESSION_KEYS, CHUNK, "ts", "trade_price", quote_sign().alias("sign"),
        F.when(price.isNotNull(), F.coalesce("trade_volume", F.lit(0))).alias("size"),
        (F.col("ask_filled") - F.col("bid_filled")).alias("spread"),
        F.lead("ts").over(in_chunk).alias("next_ts"),
        F.max("trade_price").over(in_chunk.rowsBetween(_UNB, 0)).alias("top"),
    ).withColumn("stood", F.when(F.col("spread").isNotNull(), _micros_between("ts", "next_ts")))
    chunks = rows.groupBy(*SESSION_KEYS, CHUNK).agg(
        F.min_by("trade_price", traded_at).alias("open"), F.max("trade_price").alias("high"),
        F.min("trade_price").alias("low"), F.max_by("trade_price", traded_at).alias("close"),
        F.count("trade_price").alias("trades"), F.sum("size").alias("volume"),
        F.sum(price * F.col("size")).alias("turnover"),
        F.sum(F.when(F.col("sign") == 1, F.col("size"))).alias("bought"),
        F.sum(F.when(F.col("sign") == -1, F.col("size"))).alias("sold"),
        F.sum(F.col("spread") * F.col("stood")).alias("spread_time"), F.sum("stood").alias("stood"),
        F.max_by("spread", "ts").alias("last_spread"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min(F.try_divide(price, F.col("top"))).alias("kept"),
        floor_micros(F.max(traded_at), bucket_seconds * MICROS_PER_SECOND).alias("bucket"),
    )
    by_chunk = Window.partitionBy(*SESSION_KEYS).orderBy(CHUNK)
    earlier, later = by_chunk.rowsBetween(_UNB, -1), by_chunk.rowsBetween(1, Window.unboundedFollowing)
    ends_bucket = ~F.col("bucket").eqNullSafe(F.first("bucket", True).over(later))
    chunks = chunks.select(
        "*", F.lead("first_ts").over(by_chunk).alias("next_ts"), F.max("high").over(earlier).alias("high_before"),
        F.when(ends_bucket, F.col("close")).alias("bucket_close"),
    ).select(
        "*", F.when(F.col("last_spread").isNotNull(), _micros_between("last_ts", "next_ts")).alias("last_stood"),
        F.pow(F.ln(F.try_divide("bucket_close", F.last("bucket_close", True).over(earlier))), 2).alias("change_squared"),
    )

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0))

    last_spread_time = F.coalesce(F.sum(F.col("last_spread") * F.col("last_stood")), F.lit(0.0))
    kept = F.min(F.least("kept", F.try_divide("low", "high_before")))
    has_trade = F.when(F.col("trades") > 0, F.col(CHUNK))
    return chunks.groupBy(*SESSION_KEYS).agg(
        F.min_by("open", has_trade).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", has_trade).alias("close"), F.sum("trades").alias("trades"), total("volume").alias("volume"),
        F.try_divide(F.sum("turnover"), F.sum("volume")).alias("vwap"),
        F.try_divide(total("bought") - total("sold"), total("bought") + total("sold")).alias("imbalance"),
        F.try_divide(total("spread_time") + last_spread_time, total("stood") + total("last_stood")).alias("spread"),
        F.when(F.min("bucket_close") > 0, F.sqrt(total("change_squared"))).alias("volatility"),
        F.when(F.min("low") > 0, kept - 1).alias("max_drop"),
    ).where("trades > 0")
