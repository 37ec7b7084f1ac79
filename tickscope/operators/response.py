"""Price response to signed trades, and sign autocorrelation.

For the signed trades t = 0..N-1 of a group in time order, the response at lag tau is
the mean of ``sign[t] * (mid[t + tau] - mid[t])`` over the pairs whose two mids are known
(Bouchaud, Gefen, Potters and Wyart, 2004). Lags count trades, not time.

A curve over lags up to ``tau_max`` touches N * tau_max pairs. They are never
materialised as rows: each group is numbered (see :func:`scan.number_rows`) and cut into
blocks of ``B >= tau_max`` consecutive trades. A block receives its own trades and the
first trades of the next block, so every pair starting in the block is inside it, and a
pandas function computes per-lag count, sum and centred sum of squares with numpy, pair by
pair for few lags and by FFT cross-correlation for hundreds or thousands. Spark
shuffles only the (group, block) rows and merges the per-block moments exactly (Chan's
parallel formula). No task ever holds more than two blocks, whatever the group size.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as _dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickscope.functions.timefn import MICROS_PER_SECOND, floor_micros, local_hour, slot_start
from tickscope.operators.layout import CHUNK, DEFAULT_CHUNK_SECONDS, SESSION_KEYS, compute_partitions
from tickscope.operators.scan import number_rows

RESPONSE = "response"          # s[t] * (m[t+tau] - m[t])
SQUARED_RESPONSE = "squared"   # s[t] * (m[t+tau] - m[t]) ** 2
PRODUCT = "product"            # s[t] * m[t+tau]
_KINDS = (RESPONSE, SQUARED_RESPONSE, PRODUCT)
BUCKET_MINUTES = 15
# Origins per numpy slice inside a block, to bound the lag matrix in memory.
_SLICE = 512
#: From so many lags on, one transform of a block costs less than its pairs.
LONG_LAGS = 200


def _pair_values(kind: str, s: np.ndarray, m_origin: np.ndarray, m_target: np.ndarray) -> np.ndarray:
    if kind == RESPONSE:
        return s[:, None] * (m_target - m_origin[:, None])
    if kind == SQUARED_RESPONSE:
        return s[:, None] * (m_target - m_origin[:, None]) ** 2
    return s[:, None] * m_target


def block_lag_moments(s: np.ndarray, m: np.ndarray, n_origin: int, lag_lo: int, lag_hi: int, kind: str):
    """Per-lag pair count, sum and centred sum of squares for the first ``n_origin`` rows.

    ``s`` and ``m`` hold consecutive rows (NaN for unknown); a pair (t, t + lag) counts
    when both values are known and t + lag is inside the arrays.
    """
    lags = np.arange(lag_lo, lag_hi + 1)
    width = lag_hi + 1
    s = np.asarray(s, dtype="float64")
    m = np.asarray(m, dtype="float64")
    padded = np.concatenate([m, np.full(width, np.nan)])
    n = np.zeros(len(lags), dtype="int64")
    total = np.zeros(len(lags))
    slices = []
    for a in range(0, n_origin, _SLICE):
        b = min(a + _SLICE, n_origin)
        win = np.lib.stride_tricks.sliding_window_view(padded[a:b + width - 1], width)[:, lag_lo:]
        v = _pair_values(kind, s[a:b], m[a:b], win)
        ok = ~np.isnan(v)
        n += ok.sum(axis=0)
        total += np.where(ok, v, 0.0).sum(axis=0)
        slices.append((a, b))
    mean = np.divide(total, n, out=np.zeros_like(total), where=n > 0)
    m2 = np.zeros(len(lags))
    for a, b in slices:
        win = np.lib.stride_tricks.sliding_window_view(padded[a:b + width - 1], width)[:, lag_lo:]
        v = _pair_values(kind, s[a:b], m[a:b], win)
        d = v - mean[None, :]
        m2 += np.where(np.isnan(d), 0.0, d * d).sum(axis=0)
    return lags, n, total, m2


def _price_units(m: np.ndarray) -> tuple[np.ndarray, float]:
    """Mids as whole numbers of a decimal unit, and how many units make 1; as they are, with 0, if there is none.

    Mids are means of two decimal prices, so they lie on a grid of half a cent, or of half a
    smaller decimal unit.
    """
    known = m[~np.isnan(m)]
    for places in range(2, 7):
        scale = 2.0 * 10**places
        if np.array_equal(np.rint(known * scale) / scale, known):
            return np.rint(m * scale), scale
    return m, 0.0


def block_lag_sums_fft(s: np.ndarray, m: np.ndarray, n_origin: int, lag_lo: int, lag_hi: int, exact: bool = False):
    """As :func:`block_lag_moments` for kind 'response', in O(B log B) for any number of lags.

    With w = s[a] over the origins and m over the targets, each 0 where unknown, the count,
    the sum and the sum of squares of s[a] * (m[b] - m[a]) over b = a + lag are sums of
    products of one series of a and one of b. Each is a cross-correlation, taken for
    every lag at once from the transforms of three target series: known, m and m squared.

    Prices are counted in whole units where they have one; then all sums are integers, and
    rounding makes them exact unless prices spread too far. With ``exact``, None is
    returned where they do, or where there is no unit.
    """
    lags = np.arange(lag_lo, lag_hi + 1)
    s = np.asarray(s, dtype="float64")
    price, scale = _price_units(np.asarray(m, dtype="float64"))
    known = ~np.isnan(price)
    if not known.any():
        return lags, np.zeros(len(lags), dtype="int64"), np.zeros(len(lags)), np.zeros(len(lags))
    centre = np.median(price[known])
    price = np.where(known, price - (np.rint(centre) if scale else centre), 0.0)
    origin = (known & ~np.isnan(s))[:n_origin]
    w, own = np.where(origin, s[:n_origin], 0.0), price[:n_origin]
    size = 1 << int(math.ceil(math.log2(n_origin + lag_hi + 1)))

    def transform(*series: np.ndarray) -> np.ndarray:
        return np.fft.rfft(np.array(series, dtype="float64"), size)

    pairs = np.conj(transform(origin, w, w * own, w * w, w * w * own, (w * own) ** 2))
    later = transform(known, price, price * price)
    n, total, squares = np.fft.irfft(np.array([
        pairs[0] * later[0],
        pairs[1] * later[1] - pairs[2] * later[0],
        pairs[3] * later[2] - 2 * pairs[4] * later[1] + pairs[5] * later[0],
    ]), size)[:, lags]
    n = np.rint(n).astype("int64")
    # Rounding errors of a transform grow with the norms of both series and the log of its size.
    reach = np.linalg.norm(w * w) * np.linalg.norm(price * price) + np.linalg.norm((w * own) ** 2) * math.sqrt(len(price))
    whole = bool(scale) and np.array_equal(w, np.rint(w))
    sharp = whole and reach * math.log2(size) * np.finfo("float64").eps < 0.05 and float(squares.max()) * n_origin < 2**62
    if exact and not sharp:
        return None
    if whole:
        total = np.rint(total)
    at_least_one = np.maximum(n, 1)
    if sharp:
        # The difference of two large numbers: as integers, so that equal values have no spread.
        ints, sums = np.rint(squares).astype("int64"), total.astype("int64")
        m2 = (ints * n - sums * sums) / at_least_one
    else:
        m2 = np.maximum(squares - total * total / at_least_one, 0.0)
    scale = scale or 1.0
    return lags, n, np.where(n > 0, total / scale, 0.0), np.where(n > 0, m2 / scale**2, 0.0)


def lag_moments(
    rows: DataFrame,
    group: Sequence[str],
    *,
    weight: str,
    value: str,
    lag_lo: int,
    lag_hi: int,
    kind: str = RESPONSE,
    block_rows: int | None = None,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    method: str | None = None,
) -> DataFrame:
    """Per (group, lag): n pairs, their sum, and their sum of squared deviations.

    ``method`` 'pairs' works through the pairs of each block; 'fft' correlates each block by
    FFT, for kind 'response', with rounding errors in m2 where prices share no decimal unit.
    Both skip unknown values. By default the FFT serves kind 'response' from LONG_LAGS lags
    on, in every block where it is exact.

    ``rows`` needs ``ts`` (unique and increasing within a group), the ``group`` columns,
    ``weight`` (s) and ``value`` (m), and may carry ``t`` from :func:`scan.number_rows`.
    Lags run from ``lag_lo`` to ``lag_hi``; lags with no pair give no row.
    """
    if kind not in _KINDS:
        raise ValueError(f"kind must be one of {_KINDS}")
    if method not in (None, "pairs", "fft") or (method == "fft" and kind != RESPONSE):
        raise ValueError("method is 'pairs', or 'fft' for kind 'response'")
    if lag_lo < 0 or lag_hi < lag_lo:
        raise ValueError("need 0 <= lag_lo <= lag_hi")
    group = list(group)
    by_fft = method == "fft" or (method is None and kind == RESPONSE and lag_hi >= LONG_LAGS)
    size = int(block_rows or max(2 * lag_hi, 2048))
    if size < lag_hi:
        raise ValueError("block_rows must be at least the largest lag")
    keep = [*group, "ts", F.col(weight).cast("double").alias("_s"), F.col(value).cast("double").alias("_m")]
    if "t" in rows.columns:
        numbered = rows.select(*keep, "t")
    else:
        numbered = number_rows(
            rows.select(*keep, *([CHUNK] if CHUNK in rows.columns else [])), group, chunk_seconds=chunk_seconds
        )
    blk = F.floor(F.col("t") / F.lit(size)).cast("long")
    own = F.struct(blk.alias("_block"), F.lit(True).alias("_origin"))
    prev = F.struct((blk - 1).alias("_block"), F.lit(False).alias("_origin"))
    needs_prev = (blk > 0) & (F.col("t") - blk * F.lit(size) < F.lit(lag_hi))
    copies = numbered.select(
        *group, "t", "_s", "_m",
        F.explode(F.when(needs_prev, F.array(own, prev)).otherwise(F.array(own))).alias("_c"),
    ).select(*group, "t", "_s", "_m", "_c._block", "_c._origin")

    key_fields = [f for f in copies.schema.fields if f.name in group]
    out_schema = T.StructType(
        [*key_fields,
         T.StructField("tau", T.IntegerType()), T.StructField("n", T.LongType()),
         T.StructField("total", T.DoubleType()), T.StructField("m2", T.DoubleType())]
    )

    def per_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t", kind="stable")
        n_origin = int(pdf["_origin"].sum())
        if n_origin == 0:
            return pd.DataFrame({f.name: [] for f in out_schema.fields})
        s = pdf["_s"].to_numpy(dtype="float64", na_value=np.nan)
        m = pdf["_m"].to_numpy(dtype="float64", na_value=np.nan)
        found = block_lag_sums_fft(s, m, n_origin, lag_lo, lag_hi, exact=method is None) if by_fft else None
        lags, n, total, m2 = found or block_lag_moments(s, m, n_origin, lag_lo, lag_hi, kind)
        keep = n > 0
        out = pd.DataFrame({"tau": lags[keep].astype("int32"), "n": n[keep], "total": total[keep], "m2": m2[keep]})
        for g in group:
            out.insert(0, g, pdf[g].iloc[0])
        return out[[f.name for f in out_schema.fields]]

    # The blocks cost numpy time, not bytes: an explicit count keeps them spread over tasks.
    n_parts = compute_partitions(rows.sparkSession)
    parts = copies.repartition(n_parts, *group, "_block").groupBy(*group, "_block").applyInPandas(per_block, out_schema)
    return parts.groupBy(*group, "tau").agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        (F.sum("m2") + F.sum(F.col("total") * F.col("total") / F.col("n"))).alias("_q"),
    ).select(
        *group, "tau", "n", "total",
        F.greatest(F.col("_q") - F.col("total") * F.col("total") / F.col("n"), F.lit(0.0)).alias("m2"),
    )


def _curve(moments: DataFrame, group: Sequence[str], std: str | None) -> DataFrame:
    cols = [*group, "tau", "n", (F.col("total") / F.col("n")).alias("r")]
    if std == "pop":
        cols.append(F.sqrt(F.col("m2") / F.col("n")).alias("r_std"))
    elif std == "sample":
        cols.append(F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (F.col("n") - 1))).alias("r_std"))
    return moments.select(*cols)


def response_curve(
    signed: DataFrame,
    *,
    tau_max: int = 100,
    group: Sequence[str] = SESSION_KEYS,
    std: str | None = "pop",
    block_rows: int | None = None,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    method: str | None = None,
) -> DataFrame:
    """R(tau) for tau = 1..tau_max-1 per group: n pairs, mean r, and its spread.

    ``std`` is 'pop' (population), 'sample' (n - 1) or None; ``method`` is that of :func:`lag_moments`.
    """
    if tau_max < 2:
        raise ValueError("tau_max must be at least 2")
    m = lag_moments(signed, group, weight="sign", value="mid_price", lag_lo=1, lag_hi=tau_max - 1,
                    block_rows=block_rows, chunk_seconds=chunk_seconds, method=method)
    return _curve(m, group, std)


def response_band(signed: DataFrame, *, tau_max: int = 1000, **kw) -> DataFrame:
    """Response curve with r_std the sample deviation, and the band r -/+ r_std."""
    c = response_curve(signed, tau_max=tau_max, std="sample", **kw)
    return c.withColumn("lower", F.col("r") - F.col("r_std")).withColumn("upper", F.col("r") + F.col("r_std"))


def lag_pairs(
    rows: DataFrame, group: Sequence[str], *, tau: int, weight: str = "sign", value: str = "mid_price",
    squared: bool = False, chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """One row per pair (t, t + tau) of a group with both values known, with ``v``.

    For a single lag the pairs are no more numerous than the rows, so they are built in
    the JVM: rows are numbered and joined to themselves on (group, t + tau), a join hash
    partitioned on the row number.
    """
    group = list(group)
    numbered = number_rows(rows, group, chunk_seconds=chunk_seconds)
    later = numbered.select(*group, (F.col("t") - tau).alias("t"), F.col(value).alias("_later"))
    diff = F.col("_later") - F.col(value)
    v = F.col(weight) * (diff * diff if squared else diff)
    return (
        numbered.join(later, [*group, "t"], "inner")
        .filter(F.col(value).isNotNull() & F.col("_later").isNotNull())
        .select(*group, F.lit(tau).cast("int").alias("tau"), v.cast("double").alias("v"))
    )


def response_at_lag(signed: DataFrame, *, tau: int = 1, group: Sequence[str] = SESSION_KEYS, **kw) -> DataFrame:
    """Response at one lag per group: n, mean r and sample deviation r_std."""
    if tau < 1:
        raise ValueError("tau must be at least 1")
    pairs = lag_pairs(signed, group, tau=tau, **kw)
    return pairs.groupBy(*group, "tau").agg(
        F.count("v").alias("n"), F.avg("v").alias("r"), F.stddev_samp("v").alias("r_std")
    )


def response_curve_complete_rows(
    signed: DataFrame, *, tau_max: int = 100, complete_rows: bool = False,
    group: Sequence[str] = SESSION_KEYS, **kw,
) -> DataFrame:
    """Curve over the trades with a mid price only, lags counted among those trades.

    With ``complete_rows``, trades with any null column are dropped instead, which keeps
    only trades that share an instant with a quote.
    """
    value_cols = ["trade_price", "trade_volume", "bid_price", "bid_volume", "ask_price", "ask_volume",
                  "mid_price", "sign"]
    subset = [c for c in value_cols if c in signed.columns] if complete_rows else ["mid_price"]
    kept = signed.dropna(subset=subset)
    return response_curve(kept, tau_max=tau_max, group=group, std=None, **kw)


def response_curve_fft(
    signed: DataFrame, *, tau_max: int = 100, group: Sequence[str] = SESSION_KEYS, **kw,
) -> DataFrame:
    """Response curve by FFT cross-correlation over the trades with no missing column.

    Lags count among the kept trades; a group of N trades gives lags 1..min(N, tau_max)-1.
    Each block of trades is correlated in O(B log B) however long the lags, which pays off
    for curves of thousands of lags.
    """
    value_cols = [c for c in ("trade_price", "trade_volume", "bid_price", "bid_volume", "ask_price",
                              "ask_volume", "mid_price", "sign") if c in signed.columns]
    if tau_max < 2:
        raise ValueError("tau_max must be at least 2")
    kept = signed.dropna(subset=value_cols)
    m = lag_moments(kept, group, weight="sign", value="mid_price", lag_lo=1, lag_hi=tau_max - 1,
                    method="fft", **kw)
    return _curve(m, group, None)


def _curves(df: DataFrame, *, tau_max: int, group: Sequence[str], method: str, **kw) -> DataFrame:
    """Curves by pairs (unknown mids skipped) or by FFT over trades with every column known."""
    if method == "pairs":
        return response_curve(df, tau_max=tau_max, group=group, **kw)
    if method == "fft":
        return response_curve_fft(df, tau_max=tau_max, group=group, **kw)
    raise ValueError("method is 'pairs' or 'fft'")


def response_by_day(
    signed: DataFrame, *, start_date: _dt.date | str, days: int = 3, tau_max: int = 1000,
    ticker: str | None = None, method: str = "pairs", **kw,
) -> DataFrame:
    """Curves of each session in [start_date, start_date + days), optionally one ticker.

    ``method`` 'fft' gives the mean-only curve over complete trades (see
    :func:`response_curve_fft`); the same holds for the side and hour cuts.
    """
    start = F.lit(start_date).cast("date")
    df = signed.filter((F.col("session_date") >= start) & (F.col("session_date") < F.date_add(start, days)))
    if ticker is not None:
        df = df.filter(F.col("ticker") == ticker)
    return _curves(df, tau_max=tau_max, group=SESSION_KEYS, method=method, **kw)


def crash_response_contrast(
    signed: DataFrame, *, crash_date: _dt.date | str = "2010-05-06", tau_max: int = 5000, **kw,
) -> DataFrame:
    """Curves of the crash day beside those of all other sessions together, over long lags.

    Every trade with a mid price is in three groups of its session: all trades ('day'),
    those of its sign ('side') and those of its local hour ('hour'); ``part`` names which.
    Lags count trades within the group. ``crash_n`` and ``crash_r`` are the pairs and their
    mean on ``crash_date``, ``normal_n`` and ``normal_r`` those of the other sessions; a
    lag that only one of them has gives 0 pairs and no mean to the other.
    """
    if tau_max < 2:
        raise ValueError("tau_max must be at least 2")
    cuts = {"day": F.lit("all"), "side": F.col("sign").cast("string"), "hour": local_hour("ts").cast("string")}
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("split"), v.alias("part")) for k, v in cuts.items())))
    trades = signed.filter(F.col("mid_price").isNotNull()).withColumn("_cut", each)
    trades = trades.withColumns({"split": F.col("_cut.split"), "part": F.col("_cut.part")}).drop("_cut")
    m = lag_moments(trades, [*SESSION_KEYS, "split", "part"], weight="sign", value="mid_price", lag_lo=1,
                    lag_hi=tau_max - 1, method="fft", **kw)
    crash = F.col("session_date") == F.lit(crash_date).cast("date")
    sums = [F.coalesce(F.sum(F.when(days, F.col(c))), F.lit(0)).alias(f"{name}_{c}")
            for name, days in (("crash", crash), ("normal", ~crash)) for c in ("n", "total")]
    means = [c for name in ("crash", "normal") for c in (
        F.col(f"{name}_n"), F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_total") / F.col(f"{name}_n")).alias(f"{name}_r"))]
    return m.groupBy("ticker", "split", "part", "tau").agg(*sums).select("ticker", "split", "part", "tau", *means)


def response_by_side(signed: DataFrame, *, tau_max: int = 1000, method: str = "pairs", **kw) -> DataFrame:
    """Curves of buyer-, seller- and un-initiated trades apart; lags count same-sign trades."""
    return _curves(signed, tau_max=tau_max, group=[*SESSION_KEYS, "sign"], method=method, **kw)


def response_by_hour(signed: DataFrame, *, tau_max: int = 1000, method: str = "pairs", **kw) -> DataFrame:
    """Curves per local clock hour; pairs never cross the hour."""
    df = signed.withColumn("hour", local_hour("ts"))
    return _curves(df, tau_max=tau_max, group=[*SESSION_KEYS, "hour"], method=method, **kw)


def with_bucket(df: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Add ``bucket_start``: start of the clock-aligned bucket holding ts."""
    width = minutes * 60 * MICROS_PER_SECOND
    return df.withColumn("bucket_start", slot_start(floor_micros("ts", width), width))


def response_by_bucket(signed: DataFrame, *, tau_max: int = 1000, minutes: int = BUCKET_MINUTES, **kw) -> DataFrame:
    """Curves per non-empty clock bucket (15 minutes by default) of each session."""
    df = with_bucket(signed, minutes)
    return response_curve(df, tau_max=tau_max, group=[*SESSION_KEYS, "bucket_start"], **kw)


def response_half_hour_marks(
    signed: DataFrame, *, start_date: _dt.date | str, tau_max: int = 1000, **kw
) -> DataFrame:
    """Bucket curves of one session, only for buckets starting on the hour or half hour."""
    df = signed.filter(F.col("session_date") == F.lit(start_date).cast("date"))
    curves = response_by_bucket(df, tau_max=tau_max, **kw)
    into_hour = F.pmod(F.unix_micros("bucket_start"), F.lit(3600 * MICROS_PER_SECOND))
    return curves.filter(into_hour.isin(0, 1800 * MICROS_PER_SECOND))


def response_by_volume(signed: DataFrame, *, tau: int = 1, **kw) -> DataFrame:
    """Per exact trade size: mean of sign * (mid change)^2 at lag tau within that size."""
    if tau < 1:
        raise ValueError("tau must be at least 1")
    df = signed.dropna(subset=["trade_volume", "mid_price"])
    group = [*SESSION_KEYS, "trade_volume"]
    pairs = lag_pairs(df, group, tau=tau, squared=True, **kw)
    return pairs.groupBy(*group, "tau").agg(F.count("v").alias("n"), F.avg("v").alias("r"))


def response_trend(curves: DataFrame, group: Sequence[str] = SESSION_KEYS) -> DataFrame:
    """Least-squares line r = intercept + slope * (tau - 1) through each curve."""
    x = (F.col("tau") - 1).cast("double")
    return (
        curves.groupBy(*group)
        .agg(F.count("r").alias("lags"), F.regr_slope("r", x).alias("slope"), F.regr_intercept("r", x).alias("intercept"))
        .filter(F.col("lags") >= 2)
    )


def response_ccdf(curves: DataFrame, group: Sequence[str] = SESSION_KEYS) -> DataFrame:
    """1 - ECDF of each curve's r values; equal values share one value.

    A curve has at most tau_max rows, so the window per curve is bounded.
    """
    w = Window.partitionBy(*group).orderBy("r")
    return curves.select(*group, "tau", "r", (F.lit(1.0) - F.cume_dist().over(w)).alias("ccdf"))


def sign_acf(
    signs: DataFrame, *, max_lag: int = 100, group: Sequence[str] = SESSION_KEYS,
    min_trades: int = 2, **kw,
) -> DataFrame:
    """Autocorrelation of the sign series at lags 0..max_lag per group.

    One mean over the whole series and the full sum of squares serve every lag (the
    usual sample ACF). Groups need at least ``min_trades`` trades; a constant series
    gives NULL.
    """
    group = list(group)
    chunk_seconds = kw.pop("chunk_seconds", DEFAULT_CHUNK_SECONDS)
    numbered = number_rows(
        signs.select(*group, "ts", F.col("sign").cast("double").alias("sign"),
                     *([CHUNK] if CHUNK in signs.columns else [])),
        group, totals=["sign"], chunk_seconds=chunk_seconds,
    )
    centred = numbered.filter(F.col("group_n") >= min_trades).withColumn(
        "_y", F.col("sign") - F.col("group_sum_sign") / F.col("group_n")
    )
    m = lag_moments(centred, group, weight="_y", value="_y", lag_lo=0, lag_hi=max_lag, kind=PRODUCT,
                    chunk_seconds=chunk_seconds, **kw)
    w = Window.partitionBy(*group)
    denom = F.max(F.when(F.col("tau") == 0, F.col("total"))).over(w)
    return m.select(
        *group, F.col("tau").alias("lag"),
        F.when(denom > 0, F.col("total") / denom).alias("acf"),
    )


def sign_acf_by_hour(signs: DataFrame, *, max_lag: int = 100, min_trades: int = 11, **kw) -> DataFrame:
    """Sign autocorrelation per local hour, for hours with more than ten trades."""
    df = signs.withColumn("hour", local_hour("ts"))
    return sign_acf(df, max_lag=max_lag, group=[*SESSION_KEYS, "hour"], min_trades=min_trades, **kw)
