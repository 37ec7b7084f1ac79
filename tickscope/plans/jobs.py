"""Jobs over a tick store folder.

Each job takes a SparkSession and the folder holding ``tick_trades``, ``tick_quotes`` and
``archive_members``, plus its own parameters, and returns a DataFrame. Jobs only compose
operators. Tables that several branches of a job read are saved when the job is called; the
rest stays lazy until the caller acts on the result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.timefn import serial_to_timestamp, session_date
from tickscope.operators import crashes as cr
from tickscope.operators import cross as xr
from tickscope.operators import detect as dt
from tickscope.operators import events as ev
from tickscope.operators import labels as lb
from tickscope.operators import liquidity as lq
from tickscope.operators import pauses as ps
from tickscope.operators import profile as pf
from tickscope.operators import reports as rp
from tickscope.operators import response as rs
from tickscope.operators import signing as sg
from tickscope.operators import unusual as un
from tickscope.operators.layout import DEFAULT_CHUNK_SECONDS
from tickscope.session import new_work_dir
from tickscope.sources import catalog as ct
from tickscope.sources import store as st
from tickscope.sources.tables import FEED, read_archive_members, read_quotes, read_trades

SIGNED_COLUMNS = sg.SIGNED_COLUMNS


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Save a table that several branches of a job read, and cut its lineage there.

    The rows are written as Parquet to a fresh folder under the shared
    ``spark.checkpoint.dir`` and read back: each branch then reads the saved rows
    instead of recomputing the scans and shuffles below them, and a lost executor costs a
    re-read, not a rerun. Parquet is compact and fast to write; the price is that the
    hash layout is not kept, so the next keyed step shuffles once. Without a checkpoint
    folder the table is left lazy.
    """
    spark = df.sparkSession
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        return df
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def events(spark: SparkSession, tables_dir: str, *, tickers=None, start=None, end=None,
           chunk_seconds: int = DEFAULT_CHUNK_SECONDS, saved: bool = True, feed: str = FEED) -> DataFrame:
    """The merged event table of a feed, keeping its (ticker, session_date, chunk) layout.

    Jobs whose plan reads the events in several branches (ordered scans with per-chunk
    carries) get them saved once; single-pass jobs pass ``saved=False`` and read them
    lazily rather than writing the whole table only to read it back once.
    """
    merged = ev.build_events(read_trades(spark, tables_dir, feed), read_quotes(spark, tables_dir, feed),
                             tickers=tickers, start=start, end=end, chunk_seconds=chunk_seconds)
    return materialize(merged, "events") if saved else merged


def signed(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return materialize(sg.signed_trades(events(spark, tables_dir, **kw)), "signed")


def lagged_signs(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return materialize(sg.lagged_quote_signs(events(spark, tables_dir, **kw)), "lagged-signs")


def labelled(spark: SparkSession, tables_dir: str, *, width_seconds: int = lb.DEFAULT_WIDTH_SECONDS,
             threshold: float = lb.DEFAULT_THRESHOLD, **kw) -> DataFrame:
    filled = materialize(sg.fill_trade_quotes(events(spark, tables_dir, **kw)), "filled")
    return lb.crash_labels(filled, width_seconds=width_seconds, threshold=threshold)


def bars(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return materialize(lb.time_bars(labelled(spark, tables_dir, **kw)), "bars")


def first_session(spark: SparkSession, tables_dir: str) -> _dt.date:
    """Earliest local session date with a trade line (one small aggregate)."""
    row = read_trades(spark, tables_dir).agg(F.min(session_date(serial_to_timestamp("xltime")))).first()
    return row[0]


def first_ticker(spark: SparkSession, tables_dir: str) -> str:
    """Alphabetically first ticker with a trade line (one small aggregate)."""
    return read_trades(spark, tables_dir).agg(F.min("ticker")).first()[0]


# Cleaning and merging -----------------------------------------------------------------

def load_trades(spark, tables_dir, **kw):
    return ev.load_trades(read_trades(spark, tables_dir), **kw)


def load_quotes(spark, tables_dir, **kw):
    return ev.load_quotes(read_quotes(spark, tables_dir), **kw)


def event_table(spark, tables_dir, **kw):
    return events(spark, tables_dir, saved=False, **kw).select(*ev.EVENT_COLUMNS)


# Quotes and signs ---------------------------------------------------------------------

def prevailing_quote(spark, tables_dir, **kw):
    return sg.prevailing_quote(events(spark, tables_dir, **kw)).select(*sg.PREVAILING_COLUMNS)


def fill_trade_quotes(spark, tables_dir, **kw):
    return sg.fill_trade_quotes(events(spark, tables_dir, **kw)).select(*sg.PREVAILING_COLUMNS)


def signed_trades(spark, tables_dir, **kw):
    return signed(spark, tables_dir, **kw).select(*SIGNED_COLUMNS)


def lagged_quote_signs(spark, tables_dir, **kw):
    return lagged_signs(spark, tables_dir, **kw).select(*sg.LAGGED_SIGN_COLUMNS)


def quote_spread(spark, tables_dir, **kw):
    return sg.quote_spread(events(spark, tables_dir, saved=False, **kw)).select("ticker", "session_date", "ts", "spread")


# Profiles -----------------------------------------------------------------------------

def intraday_series(spark, tables_dir, ticker: str | None = None, start: str | None = None,
                    end: str | None = None, **kw):
    """Events of one ticker (the first one by default) in a local time range (all by default)."""
    ticker = ticker or first_ticker(spark, tables_dir)
    start = start or "1900-01-01 00:00:00"
    end = end or "2200-01-01 00:00:00"
    lo = _dt.datetime.fromisoformat(start).date()
    hi = _dt.datetime.fromisoformat(end).date()
    e = events(spark, tables_dir, tickers=[ticker], start=lo, end=hi, saved=False, **kw)
    return pf.intraday_series(e, ticker, start, end)


def trade_counts(spark, tables_dir, minutes: int = 5, **kw):
    return pf.trade_counts(events(spark, tables_dir, saved=False, **kw), minutes)


def counts_by_sign(spark, tables_dir, ticker: str | None = None, **kw):
    if ticker is not None:
        kw["tickers"] = [ticker]
    return pf.counts_by_sign(lagged_signs(spark, tables_dir, **kw), ticker)


def describe_events(spark, tables_dir, **kw):
    """Summary statistics of the event columns; the value counts, read twice, are saved in between."""
    return pf.describe_counts(materialize(pf.value_counts(events(spark, tables_dir, saved=False, **kw)), "value-counts"))


def distinct_groups(spark, tables_dir, **kw):
    return pf.distinct_groups(events(spark, tables_dir, saved=False, **kw))


def first_events(spark, tables_dir, n: int = 5, **kw):
    return pf.first_events(events(spark, tables_dir, saved=False, **kw), n)


def future_mid(spark, tables_dir, tau: int = 1, **kw):
    return pf.future_mid(signed(spark, tables_dir, **kw), tau)


# Response -----------------------------------------------------------------------------

def response_curve(spark, tables_dir, tau_max: int = 100, **kw):
    return rs.response_curve(signed(spark, tables_dir, **kw), tau_max=tau_max)


def response_band(spark, tables_dir, tau_max: int = 1000, **kw):
    return rs.response_band(signed(spark, tables_dir, **kw), tau_max=tau_max)


def response_at_lag(spark, tables_dir, tau: int = 1, **kw):
    return rs.response_at_lag(signed(spark, tables_dir, **kw), tau=tau)


def response_curve_complete_rows(spark, tables_dir, tau_max: int = 100, complete_rows: bool = False, **kw):
    return rs.response_curve_complete_rows(signed(spark, tables_dir, **kw), tau_max=tau_max,
                                           complete_rows=complete_rows)


def response_curve_fft(spark, tables_dir, tau_max: int = 100, **kw):
    """Response curve of trades with every column known, computed by FFT per block."""
    return rs.response_curve_fft(signed(spark, tables_dir, **kw), tau_max=tau_max)


def response_by_day(spark, tables_dir, start_date=None, days: int = 3, tau_max: int = 1000,
                    ticker: str | None = None, method: str = "pairs", **kw):
    start_date = start_date or first_session(spark, tables_dir)
    start = _dt.date.fromisoformat(str(start_date))
    s = signed(spark, tables_dir, start=start, end=start + _dt.timedelta(days=days - 1),
               tickers=[ticker] if ticker else None, **kw)
    return rs.response_by_day(s, start_date=start, days=days, tau_max=tau_max, ticker=ticker, method=method)


def response_trend(spark, tables_dir, tau_max: int = 1000, **kw):
    return rs.response_trend(rs.response_curve(signed(spark, tables_dir, **kw), tau_max=tau_max))


def response_ccdf(spark, tables_dir, tau_max: int = 1000, **kw):
    # Summed pair by pair: which means are equal to the last bit decides their ranks.
    return rs.response_ccdf(rs.response_curve(signed(spark, tables_dir, **kw), tau_max=tau_max, method="pairs"))


def response_by_side(spark, tables_dir, tau_max: int = 1000, method: str = "pairs", **kw):
    return rs.response_by_side(signed(spark, tables_dir, **kw), tau_max=tau_max, method=method)


def response_by_hour(spark, tables_dir, tau_max: int = 1000, method: str = "pairs", **kw):
    return rs.response_by_hour(signed(spark, tables_dir, **kw), tau_max=tau_max, method=method)


def response_by_bucket(spark, tables_dir, tau_max: int = 1000, **kw):
    return rs.response_by_bucket(signed(spark, tables_dir, **kw), tau_max=tau_max)


def response_half_hour_marks(spark, tables_dir, start_date=None, tau_max: int = 1000, **kw):
    start_date = start_date or first_session(spark, tables_dir)
    s = signed(spark, tables_dir, start=start_date, end=start_date, **kw)
    return rs.response_half_hour_marks(s, start_date=start_date, tau_max=tau_max)


def crash_response_contrast(spark, tables_dir, crash_date="2010-05-06", tau_max: int = 5000, **kw):
    """Response curves of the crash day beside those of all other days, over thousands of lags."""
    return rs.crash_response_contrast(signed(spark, tables_dir, **kw), crash_date=crash_date, tau_max=tau_max)


def cross_response(spark, tables_dir, crash_date="2010-05-06", lags=(1, 10, 60, 300), **kw):
    """How each stock's price follows the trades of every other, on the crash day and on other days."""
    seconds = materialize(xr.by_second(events(spark, tables_dir, **kw)), "seconds")
    return xr.cross_response(seconds, crash_date=crash_date, lags=lags)


def response_by_volume(spark, tables_dir, tau: int = 1, **kw):
    return rs.response_by_volume(signed(spark, tables_dir, **kw), tau=tau)


def sign_acf(spark, tables_dir, max_lag: int = 100, **kw):
    return rs.sign_acf(lagged_signs(spark, tables_dir, **kw), max_lag=max_lag)


def sign_acf_by_hour(spark, tables_dir, max_lag: int = 100, **kw):
    return rs.sign_acf_by_hour(lagged_signs(spark, tables_dir, **kw), max_lag=max_lag)


# Labels and bars ----------------------------------------------------------------------

def crash_labels(spark, tables_dir, **kw):
    return labelled(spark, tables_dir, **kw)


def crash_days(spark, tables_dir, **kw):
    return lb.crash_days(labelled(spark, tables_dir, **kw))


def _quoted_labels(spark, tables_dir, width_seconds: int, threshold: float, **kw) -> DataFrame:
    """Crash labels by the quote in force at each trade, whenever it was given."""
    quoted = sg.prevailing_quote(events(spark, tables_dir, **kw))
    return materialize(lb.crash_labels(quoted, width_seconds=width_seconds, threshold=threshold), "quoted-labels")


def crash_episodes(spark, tables_dir, width_seconds: int = lb.DEFAULT_WIDTH_SECONDS,
                   threshold: float = lb.DEFAULT_THRESHOLD, **kw):
    """Each crash of each stock: when it was, how deep, and how much was regained by the close."""
    return cr.crash_episodes(_quoted_labels(spark, tables_dir, width_seconds, threshold, **kw),
                             width_seconds=width_seconds)


def market_crash_timeline(spark, tables_dir, width_seconds: int = lb.DEFAULT_WIDTH_SECONDS,
                          threshold: float = lb.DEFAULT_THRESHOLD, **kw):
    """Minute by minute, how many stocks are in a crash and how far prices have moved."""
    return cr.market_crash_timeline(_quoted_labels(spark, tables_dir, width_seconds, threshold, **kw))


def time_bars(spark, tables_dir, **kw):
    return bars(spark, tables_dir, **kw)


def label_shares(spark, tables_dir, start=None, end=None, **kw):
    lab = labelled(spark, tables_dir, start=start, end=end, **kw)
    return lb.label_shares(lab, lb.time_bars(lab), start, end)


def walk_forward_windows(spark, tables_dir, k: int = 1000, start_time: str | None = None, **kw):
    return lb.walk_forward_windows(bars(spark, tables_dir, **kw), k=k, start_time=start_time)


# Archive catalog ----------------------------------------------------------------------

def tick_file_catalog(spark, tables_dir, start=ct.DEFAULT_START, end=ct.DEFAULT_END):
    return ct.tick_file_catalog(read_archive_members(spark, tables_dir), start, end)


def archive_type_counts(spark, tables_dir):
    return ct.archive_type_counts(read_archive_members(spark, tables_dir))


# Reports ------------------------------------------------------------------------------

def delivery_audit(spark, tables_dir, **kw):
    """Every tick file of a delivery with its listing, line count and odd lines."""
    return rp.delivery_audit(read_trades(spark, tables_dir), read_quotes(spark, tables_dir),
                             read_archive_members(spark, tables_dir), **kw)


def clean_tick_tape(spark, tables_dir, **kw):
    """Clean trade and quote lines, unmerged, as one time-ordered tape per stock and session."""
    return rp.clean_tick_tape(read_trades(spark, tables_dir), read_quotes(spark, tables_dir), **kw)


def session_report(spark, tables_dir, bucket_seconds: int = 300, **kw):
    """Prices, volume and market quality per stock and session."""
    return rp.session_report(events(spark, tables_dir, **kw), bucket_seconds=bucket_seconds)


def liquidity_timeline(spark, tables_dir, seconds: int = 300, **kw):
    """Spread and quoted depth of every stock in five-minute steps, beside what is normal then."""
    return lq.liquidity_timeline(materialize(load_quotes(spark, tables_dir, **kw), "quotes"), seconds)


def trading_pauses(spark, tables_dir, move: float = 0.10, width_seconds: int = 300, pause_seconds: int = 300, **kw):
    """Every trading pause that a large move would have set off, and the trades it holds back."""
    trades = materialize(load_trades(spark, tables_dir, **kw), "trades")
    return ps.trading_pauses(trades, move=move, width_seconds=width_seconds, pause_seconds=pause_seconds)


def unusual_price_moves(spark, tables_dir, length: int = 30, **kw):
    """How far each stock's price course over half an hour lies from any in its other sessions."""
    return un.unusual_price_moves(materialize(un.minute_prices(load_trades(spark, tables_dir, **kw)), "minutes"), length=length)


# Saved datasets -----------------------------------------------------------------------

def build_events(spark, tables_dir, out_dir: str | None = None, fmt: str = "parquet",
                 timestamp_type: str = "TIMESTAMP_MICROS", **kw):
    """Build the event table, save it (Parquet partitioned by ticker and session_date by
    default) and return it read back from the saved files, limited to the
    ``tickers`` and the inclusive ``start`` and ``end`` dates, if given.

    ``out_dir`` defaults to a fresh folder under the shared checkpoint folder;
    ``timestamp_type`` 'INT96' stores Parquet timestamps in the older encoding.
    """
    st.check_format(fmt)
    out_dir = out_dir or new_work_dir(spark, "events")
    e = ev.build_events(read_trades(spark, tables_dir), read_quotes(spark, tables_dir), **kw)
    ev.require_event_columns(e)
    st.write_events(e, out_dir, fmt, timestamp_type)
    saved = st.read_events(spark, out_dir, fmt)
    if kw.get("tickers") is not None:
        saved = saved.filter(F.col("ticker").isin(list(kw["tickers"])))
    if kw.get("start") is not None:
        saved = saved.filter(F.col("session_date") >= F.lit(kw["start"]).cast("date"))
    if kw.get("end") is not None:
        saved = saved.filter(F.col("session_date") <= F.lit(kw["end"]).cast("date"))
    return saved


def export_events_arrow(spark, tables_dir, out_dir: str | None = None, **kw):
    """Save the event table as Arrow IPC files (one folder per ticker); read them back."""
    out_dir = out_dir or new_work_dir(spark, "events-arrow")
    st.write_events_arrow(ev.build_events(read_trades(spark, tables_dir), read_quotes(spark, tables_dir), **kw),
                          out_dir)
    return st.read_events_arrow(spark, out_dir)


def partition_raw_ticks(spark, tables_dir, out_dir: str | None = None):
    """Save raw trade and quote lines as two datasets partitioned by ticker and
    year-month, and return one row per saved line read back from them."""
    out_dir = out_dir or new_work_dir(spark, "raw-ticks")

    def saved(lines: DataFrame, kind: str, values: list[str]):
        path = f"{out_dir}/{kind}"
        st.write_raw_ticks(lines, path)
        # With its schema given, a ticker of digits stays text.
        df = spark.read.schema(st.raw_with_time(lines).schema).parquet(path)
        n_values = sum(F.col(c).isNotNull().cast("int") for c in values)
        return df.select(
            F.lit(kind).alias("kind"), "ticker", "year_month", "file", "seq", "ts",
            session_date("ts").alias("session_date"), n_values.cast("int").alias("n_values"),
        )

    return saved(read_trades(spark, tables_dir), "trade", ["trade_price", "trade_volume"]).unionByName(
        saved(read_quotes(spark, tables_dir), "bbo", ["bid_price", "bid_volume", "ask_price", "ask_volume"])
    )


# Crash detection ----------------------------------------------------------------------

def detection_scores(spark, tables_dir, k: int = dt.DEFAULT_K, start_time: str | None = None,
                     with_dtw: bool = True, block_steps: int | None = None, exact_dtw: bool = False, columns=None, **kw):
    return dt.score_steps(bars(spark, tables_dir, **kw), k=k, start_time=start_time, with_dtw=with_dtw,
                          block_steps=block_steps, exact_dtw=exact_dtw, columns=columns)


def window_response(spark, tables_dir, k: int = dt.DEFAULT_K, start_time: str | None = None, **kw):
    """Per step, the window's response curve y (length k, y[0] = 0)."""
    s = dt.score_steps(bars(spark, tables_dir, **kw), k=k, start_time=start_time, columns=["y"])
    return s.select("ticker", "session_date", "step", "target_ts", "y")


def rolling_regression(spark, tables_dir, k: int = dt.DEFAULT_K, start_time: str | None = None, **kw):
    """Per step, the step whose fit is in force, its coefficients and the predicted curve."""
    s = dt.score_steps(bars(spark, tables_dir, **kw), k=k, start_time=start_time, columns=["beta", "yhat"])
    return s.select("ticker", "session_date", "step", "clean", "fit_step", "beta", "yhat")


def welch_test(spark, tables_dir, **kw):
    columns = ["t_stat", "t_df", "p_t"]
    s = detection_scores(spark, tables_dir, columns=columns, **kw)
    return s.select("ticker", "session_date", "step", *columns)


def rank_sum_test(spark, tables_dir, **kw):
    columns = ["rank_sum", "z", "p_u"]
    s = detection_scores(spark, tables_dir, columns=columns, **kw)
    return s.select("ticker", "session_date", "step", *columns)


def pvalue_score(spark, tables_dir, **kw):
    columns = ["p_t", "p_u", "pvalue_score"]
    s = detection_scores(spark, tables_dir, columns=columns, **kw)
    return s.select("ticker", "session_date", "step", *columns)


def stability_score(spark, tables_dir, **kw):
    columns = ["pvalue_score", "cv_true", "cv_pred", "cv_gap", "stability_score"]
    s = detection_scores(spark, tables_dir, columns=columns, **kw)
    return s.select("ticker", "session_date", "step", *columns)


def dtw_score(spark, tables_dir, exact_dtw: bool = False, **kw):
    """Per step, the warping distance of the predicted from the actual curve (FastDTW, or
    exact DTW with ``exact_dtw``)."""
    s = detection_scores(spark, tables_dir, columns=["dtw"], exact_dtw=exact_dtw, **kw)
    return s.select("ticker", "session_date", "step", "dtw")


def dtw_approximation_gap(spark, tables_dir, k: int = dt.DEFAULT_K, start_time: str | None = None, feed: str = "paired", **kw):
    """Per detector step, exact warping distance beside the fast approximation.

    By default on the feed that sends a quote along with most trades, where bars see a crash.
    """
    b = bars(spark, tables_dir, feed=feed, **kw)
    return dt.dtw_gap(dt.score_steps(b, k=k, start_time=start_time, both_dtw=True))


def detector_threshold_sweep(spark, tables_dir, baseline: int = dt.DEFAULT_BASELINE, feed: str = "paired", **kw):
    """Precision, recall, F1 and false alarms of the four detectors over a range of thresholds."""
    s = materialize(detection_scores(spark, tables_dir, feed=feed, **kw), "scores")
    return dt.threshold_sweep(s, baseline)


def trailing_baseline(spark, tables_dir, baseline: int = dt.DEFAULT_BASELINE, **kw):
    """Baselines of the two scores that use one: the stability score and the DTW distance."""
    s = materialize(detection_scores(spark, tables_dir, with_dtw=True, **kw), "scores")
    parts = []
    for model, col in (("three_sigma", "stability_score"), ("dtw", "dtw")):
        b = dt.trailing_baseline(s, col, baseline)
        parts.append(b.select(F.lit(model).alias("model"), "ticker", "session_date", "step", "target_label",
                              F.col(col).alias("score"), "base_n", "base_mean", "base_std"))
    return parts[0].unionByName(parts[1])


def _trace(model: str, with_dtw: bool):
    def job(spark, tables_dir, baseline: int = dt.DEFAULT_BASELINE, **kw):
        s = detection_scores(spark, tables_dir, with_dtw=with_dtw, **kw)
        if model in ("three_sigma", "dtw"):  # their baselines read the scores twice
            s = materialize(s, "scores")
        return dt.detector_trace(s, model, baseline)
    job.__name__ = f"detect_{model}"
    job.__doc__ = f"Detector trace of the {model.replace('_', ' ')} model: one row per step."
    return job


detect_one_sided = _trace("one_sided", False)
detect_two_sided = _trace("two_sided", False)
detect_three_sigma = _trace("three_sigma", False)
detect_dtw = _trace("dtw", True)


def detector_evaluation(spark, tables_dir, baseline: int = dt.DEFAULT_BASELINE, **kw):
    s = materialize(detection_scores(spark, tables_dir, with_dtw=True, **kw), "scores")
    return dt.evaluate(dt.all_traces(s, baseline))


def alarm_log(spark, tables_dir, k: int = dt.DEFAULT_K, start_time: str | None = None,
              baseline: int = dt.DEFAULT_BASELINE, **kw):
    b = bars(spark, tables_dir, **kw)
    s = materialize(dt.score_steps(b, k=k, start_time=start_time, with_dtw=True), "scores")
    return dt.alarm_log(s, b, k=k, start_time=start_time, baseline=baseline)


def crash_detection(spark, tables_dir, k: int = dt.DEFAULT_K, start_time: str | None = None,
                    baseline: int = dt.DEFAULT_BASELINE, out_dir: str | None = None, **kw):
    """The whole detection job: labels, bars, scores, four detectors and their evaluation.

    Bars, scores and traces are saved under ``out_dir`` (a fresh folder under the shared
    checkpoint folder by default), which also cuts the lineage between the stages; the
    evaluation per model and session is returned.
    """
    out_dir = out_dir or new_work_dir(spark, "crash-detection")
    lb.time_bars(labelled(spark, tables_dir, **kw)).write.mode("overwrite").parquet(f"{out_dir}/bars")
    saved_bars = spark.read.parquet(f"{out_dir}/bars")
    dt.score_steps(saved_bars, k=k, start_time=start_time, with_dtw=True).write.mode("overwrite").parquet(
        f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")
    dt.all_traces(scores, baseline).write.mode("overwrite").parquet(f"{out_dir}/traces")
    return dt.evaluate(spark.read.parquet(f"{out_dir}/traces"))
