"""Walk-forward crash detection over one-second bars, as a batch job over all sessions.

For each step i of a session (see :func:`labels.walk_forward_windows`), the window is the
k bars before i. The window's response curve y (trades signed afresh inside the window)
is regressed on the bars' features; the fit is refreshed only on clean windows (no
crash label inside), otherwise the last clean fit is reused. The predicted curve yhat is
compared with y by a Welch t test, a rank-sum test, the gap between their coefficients
of variation and a FastDTW distance. Four detectors turn those scores into alarms, some
against a trailing baseline of earlier scores, and are scored against the label of bar
i + 1.

Which fit is in force and which scores form a baseline depend only on labels, never on
earlier alarms, so the seemingly sequential loop is computed in parallel: steps are cut
into blocks; each block receives the bars of its windows and, when its first step is not
clean, the window of the step whose fit is in force. An Arrow function scores a block
with numpy (:mod:`detect_kernels`); baselines, alarms and metrics are column
expressions over windows of one session, which has at most 23,401 bars.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickscope.functions.flags import exceeds
from tickscope.functions.timefn import clock_micros, local_time_of_day_micros
from tickscope.operators import detect_kernels as dk
from tickscope.operators.labels import walk_forward_windows
from tickscope.operators.layout import SESSION_KEYS, compute_partitions

DEFAULT_K = 1000
DEFAULT_BASELINE = 200
MODELS = ("one_sided", "two_sided", "three_sigma", "dtw")

SCORES = ("t_stat", "t_df", "p_t", "rank_sum", "z", "p_u", "pvalue_score", "cv_true", "cv_pred", "cv_gap", "stability_score", "dtw")
CURVES = ("y", "yhat", "beta")
WINDOWS_AT_ONCE = 32


def _numbered_bars(bars: DataFrame, start_time: str | None) -> DataFrame:
    df = bars
    if start_time is not None:
        df = df.filter(local_time_of_day_micros("bar_ts") >= clock_micros(start_time))
    w = Window.partitionBy(*SESSION_KEYS).orderBy("bar_ts")
    return df.select(*SESSION_KEYS, (F.row_number().over(w) - 1).cast("int").alias("i"), *dk.FEATURES)


def _fresh(df: DataFrame) -> DataFrame:
    """The same columns under new identities, so two frames built from one input can be
    grouped side by side without ambiguity."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def _lists(values: np.ndarray, missing: np.ndarray) -> pa.Array:
    """Rows of a matrix as lists, null where they are missing."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()), mask=pa.array(missing),
                                    type=pa.list_(pa.field("element", pa.float64())))


def _block_scorer(k: int, radius: int, exact_dtw: bool, schema: T.StructType):
    names = schema.names
    wanted = set(names)
    blended = {"pvalue_score", "stability_score"} & wanted
    with_welch, with_ranks = (blended or set(part) & wanted for part in (("t_stat", "t_df", "p_t"), ("rank_sum", "z", "p_u")))
    with_gap = {"cv_true", "cv_pred", "cv_gap", "stability_score"} & wanted
    with_fit = wanted & {*SCORES, "exact_dtw", "yhat", "beta"}
    # Which of several equally short paths FastDTW takes hangs on the last bits of the curves. Where its
    # error is measured, which takes far longer than the curves, no rounding is carried between windows.
    one_by_one = "exact_dtw" in wanted

    def compare(yhat: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        found = {}
        if with_welch:
            found |= zip(("t_stat", "t_df", "p_t"), dk.welch_test_batch(yhat, y))
        if with_ranks:
            found |= zip(("rank_sum", "z", "p_u"), dk.rank_sum_test_batch(yhat, y))
        if blended:
            found["pvalue_score"] = dk.pvalue_score(found["p_t"], found["p_u"])
        if with_gap:
            found |= {"cv_true": dk.coefficient_of_variation_batch(y), "cv_pred": dk.coefficient_of_variation_batch(yhat)}
            found["cv_gap"] = dk.stability_gap_batch(found["cv_pred"], found["cv_true"])
        if "stability_score" in wanted:
            found["stability_score"] = dk.stability_score(found["pvalue_score"], found["cv_gap"])
        return found

    def score(bars: pa.Table, steps: pa.Table) -> pa.Table:
        steps = steps.sort_by("step")
        at = bars["i"].to_numpy()
        first = int(at.min())
        dense = np.full((len(dk.FEATURES), int(at.max()) - first + 1), np.nan)
        for row, name in zip(dense, dk.FEATURES):
            row[at - first] = bars[name].to_numpy()
        price, mid = dense[dk.FEATURES.index("trade_price")], dense[dk.FEATURES.index("mid_price")]
        windows = np.lib.stride_tricks.sliding_window_view(dense, k, axis=1)
        mids = windows[dk.FEATURES.index("mid_price")]

        step = steps["step"].to_numpy()
        fit_step = steps["fit_step"].to_numpy().astype("float64")  # NaN where there is none
        has_fit = ~np.isnan(fit_step) if with_fit else np.zeros(len(step), dtype=bool)
        fits = np.unique(fit_step[has_fit]).astype(np.int64)
        fit_of = np.searchsorted(fits, np.where(has_fit, fit_step, 0))
        y, yhat = np.zeros((2, len(step), k))
        beta = np.zeros((len(fits) + 1, len(dk.FEATURES) + 2))
        values = {n: np.full(len(step), np.nan) for n in names if n in SCORES or n == "exact_dtw"}
        # In order of time, since a step never uses a later fit; a few windows at once stay in the cache.
        needed = np.union1d(step, fits)
        for part in np.split(needed, range(WINDOWS_AT_ONCE, len(needed), WINDOWS_AT_ONCE)):
            starts = part - k - first
            signs = dk.window_signs(price, mid, starts, k)
            curves = dk.window_response(signs, mids[starts]) if one_by_one else dk.sliding_response(signs, mids[starts], starts)
            _, own, rows = np.intersect1d(part, step, assume_unique=True, return_indices=True)
            y[rows] = curves[own]
            if not with_fit:
                continue
            design = np.concatenate([windows[:, starts].swapaxes(0, 1), signs[:, None]], axis=1) if one_by_one else None
            _, clean, new = np.intersect1d(part, fits, assume_unique=True, return_indices=True)
            if len(new) and one_by_one:
                beta[new] = dk.fit_least_squares_batch(design[clean].swapaxes(1, 2), curves[clean])
            elif len(new):
                beta[new] = dk.fit_windows(dense, signs[clean], curves[clean], starts[clean])
            own, rows = own[has_fit[rows]], rows[has_fit[rows]]
            if len(rows):
                b = beta[fit_of[rows]]
                if one_by_one:
                    yhat[rows] = b[:, :1] + (b[:, None, 1:] @ design[own])[:, 0]
                else:
                    yhat[rows] = dk.predict_windows(dense, signs[own], b, starts[own])
                for n, v in compare(yhat[rows], y[rows]).items():
                    if n in values:
                        values[n][rows] = v
        if has_fit.any() and {"dtw", "exact_dtw"} & wanted:
            fast = dk.fast_dtw(y[has_fit], yhat[has_fit], radius)[0]
            exact = dk.exact_dtw(y[has_fit], yhat[has_fit], fast) if exact_dtw or "exact_dtw" in wanted else None
            if "dtw" in wanted:
                values["dtw"][has_fit] = exact if exact_dtw else fast
            if "exact_dtw" in wanted:
                values["exact_dtw"][has_fit] = exact
        out = {n: pa.array(np.where(np.isfinite(v), v, np.nan), from_pandas=True) for n, v in values.items()}
        if "y" in wanted:
            out["y"] = _lists(y, np.zeros(len(step), dtype=bool))
        if "yhat" in wanted:
            out["yhat"] = _lists(yhat, ~has_fit)
        if "beta" in wanted:
            out["beta"] = _lists(beta[fit_of], ~has_fit)
        return pa.table({n: out[n] if n in out else steps[n] for n in names})

    return score


def score_steps(
    bars: DataFrame,
    *,
    k: int = DEFAULT_K,
    block_steps: int | None = None,
    start_time: str | None = None,
    with_dtw: bool = True,
    radius: int = 1,
    curves: bool = False,
    only_steps: DataFrame | None = None,
    exact_dtw: bool = False,
    both_dtw: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Per walk-forward step: the window's fit in force and every score of the detectors.

    ``only_steps`` (ticker, session_date, step) limits the work to those steps, e.g. to
    fetch curves of a few alarms. ``exact_dtw`` replaces FastDTW by exact DTW; ``both_dtw``
    adds it as a column ``exact_dtw`` beside FastDTW; ``curves`` adds the actual and the
    predicted curve and the fit. ``columns`` names the scores, curves and fits to compute
    instead. Blocks hold ``block_steps`` steps (k by default); a bar is copied into the
    k / block_steps + 1 blocks whose windows it is in.
    """
    if columns is None:
        columns = [*(n for n in SCORES if with_dtw or n != "dtw"), *(["exact_dtw"] if both_dtw else []), *(CURVES if curves else ())]
    size = int(block_steps or k)
    steps = walk_forward_windows(bars, k=k, start_time=start_time).dropna(subset=list(SESSION_KEYS))
    if only_steps is not None:
        steps = steps.join(only_steps.select(*SESSION_KEYS, "step"), [*SESSION_KEYS, "step"], "left_semi")
    steps = steps.withColumn("block", F.floor((F.col("step") - k) / F.lit(size)).cast("int"))
    blocks = steps.groupBy(*SESSION_KEYS, "block").agg(
        F.min("step").alias("first"), F.max("step").alias("last"),
        F.min_by("fit_step", "step").alias("f0"), F.min_by("clean", "step").alias("clean0"),
    )
    own = blocks.select(*SESSION_KEYS, "block", F.explode(F.sequence(F.col("first") - k, F.col("last") - 1)).alias("i"))
    fit = blocks.filter(~F.col("clean0") & F.col("f0").isNotNull() & (F.col("f0") < F.col("first"))).select(
        *SESSION_KEYS, "block", F.explode(F.sequence(F.col("f0") - k, F.col("f0") - 1)).alias("i")
    )
    wanted = own.unionByName(fit).distinct()
    numbered = _numbered_bars(bars, start_time)
    # Both sides share one explicit hash layout on (session, block), so the cogroup needs
    # no further shuffle and each task scores a few blocks. What a step's row keeps passes
    # through the scoring: joined afterwards, all curves would be shuffled.
    n = compute_partitions(bars.sparkSession)
    block_bars = _fresh(wanted.join(numbered, [*SESSION_KEYS, "i"], "inner")).repartition(n, *SESSION_KEYS, "block")
    block_steps = _fresh(steps.drop("window_start_ts")).repartition(n, *SESSION_KEYS, "block")
    kept = [steps.schema[c] for c in (*SESSION_KEYS, "step", "fit_step")]
    found = [T.StructField(c, T.ArrayType(T.DoubleType()) if c in CURVES else T.DoubleType()) for c in columns]
    schema = T.StructType([*kept, *found, *(steps.schema[c] for c in ("target_ts", "target_label", "clean"))])
    return (
        block_bars.groupBy(*SESSION_KEYS, "block")
        .cogroup(block_steps.groupBy(*SESSION_KEYS, "block"))
        .applyInArrow(_block_scorer(k, radius, exact_dtw, schema), schema)
    )


def trailing_baseline(scores: DataFrame, score: str, length: int = DEFAULT_BASELINE) -> DataFrame:
    """Add base_n, base_mean and base_std (population) of the last ``length`` earlier
    non-null scores whose target label was 0, per session."""
    w = Window.partitionBy(*SESSION_KEYS).orderBy("step")
    zero = scores.filter((F.col("target_label") == 0) & F.col(score).isNotNull()).select(
        *SESSION_KEYS, "step",
        F.count(score).over(w.rowsBetween(-(length - 1), 0)).alias("_n"),
        F.avg(score).over(w.rowsBetween(-(length - 1), 0)).alias("_mean"),
        F.stddev_pop(score).over(w.rowsBetween(-(length - 1), 0)).alias("_std"),
    )
    joined = scores.join(zero, [*SESSION_KEYS, "step"], "left")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(
        *scores.columns,
        F.coalesce(F.last("_n", True).over(before), F.lit(0)).cast("long").alias("base_n"),
        F.last("_mean", True).over(before).alias("base_mean"),
        F.last("_std", True).over(before).alias("base_std"),
    )


def detector_trace(scores: DataFrame, model: str, baseline: int = DEFAULT_BASELINE) -> DataFrame:
    """Alarms of one detector per step: model, step, target time, score, alarm, actual."""
    if model == "one_sided":
        df, s = scores, F.col("pvalue_score")
        alarm = s >= 0.9
    elif model == "two_sided":
        df, s = scores, F.col("pvalue_score")
        alarm = (s >= 0.95) | (s <= 0.05)
    elif model == "three_sigma":
        df = trailing_baseline(scores, "stability_score", baseline)
        s = F.col("stability_score")
        alarm = F.when(F.col("base_n") >= baseline, F.abs(s - F.col("base_mean")) > 3 * F.col("base_std")).otherwise(exceeds(s, 0.9))
    elif model == "dtw":
        df = trailing_baseline(scores, "dtw", baseline)
        s = F.col("dtw")
        alarm = F.when(F.col("base_n") >= baseline, F.abs(s) > 1.5 * F.abs(F.col("base_mean"))).otherwise(exceeds(s, 70.0))
    else:
        raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")
    return df.select(
        F.lit(model).alias("model"), *SESSION_KEYS, "step", "target_ts", s.alias("score"),
        F.coalesce(alarm, F.lit(False)).alias("alarm"), F.col("target_label").alias("actual"),
    )


def all_traces(scores: DataFrame, baseline: int = DEFAULT_BASELINE) -> DataFrame:
    traces = [detector_trace(scores, m, baseline) for m in MODELS]
    out = traces[0]
    for t in traces[1:]:
        out = out.unionByName(t)
    return out


def evaluate(traces: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall, both F1 variants and accuracy per model and session.

    ``f1_lenient`` is 1 when nothing was predicted or nothing was positive and 0 when
    there is no true positive otherwise; ``f1`` is the standard score (0 when undefined).
    """
    a, y = F.col("alarm"), F.col("actual") == 1
    c = traces.groupBy("model", *SESSION_KEYS).agg(
        F.count_if(a & y).alias("tp"), F.count_if(a & ~y).alias("fp"),
        F.count_if(~a & y).alias("fn"), F.count_if(~a & ~y).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    f1 = F.try_divide(2 * tp, 2 * tp + fp + fn)
    return c.select(
        "model", *SESSION_KEYS, "tp", "fp", "fn", "tn",
        precision.alias("precision"), recall.alias("recall"),
        F.when((F.col("tp") + F.col("fp") == 0) | (F.col("tp") + F.col("fn") == 0), F.lit(1.0))
        .when(F.col("tp") == 0, F.lit(0.0)).otherwise(f1).alias("f1_lenient"),
        F.coalesce(f1, F.lit(0.0)).alias("f1"),
        F.try_divide(tp + tn, tp + tn + fp + fn).alias("accuracy"),
    )


def dtw_gap(scores: DataFrame) -> DataFrame:
    """By how much FastDTW overstates the exact warping distance, per step with a fit.

    ``scores`` are those of :func:`score_steps` with ``both_dtw``.
    """
    gap = F.col("dtw") - F.col("exact_dtw")
    return scores.filter(F.col("fit_step").isNotNull()).select(
        *SESSION_KEYS, "step", "target_ts", "fit_step", F.col("exact_dtw").alias("exact_distance"),
        F.col("dtw").alias("fast_distance"), gap.alias("gap"), F.try_divide(gap, F.col("exact_dtw")).alias("relative_gap"),
    )


# Per model: the first threshold of a sweep, the step to the next, how many there are, and whether a
# score on the threshold is an alarm already.
SWEEPS = {
    "one_sided": (0.0, 0.01, 101, True),
    "two_sided": (0.5, 0.005, 101, True),
    "three_sigma": (0.0, 0.1, 101, False),
    "dtw": (0.0, 0.05, 101, False),
}


def critical_thresholds(scores: DataFrame, model: str, baseline: int = DEFAULT_BASELINE) -> DataFrame:
    """Per step, the largest threshold of a detector at which it still raises an alarm.

    The threshold is the score itself for 'one_sided', its distance from the nearer end of 0..1
    turned round for 'two_sided' (0.95 stands for below 0.05 or from 0.95 on), the number of
    baseline deviations for 'three_sigma' and of baseline means for 'dtw'. While a baseline is
    short, the last two keep their fixed warm-up rule: the threshold is then infinite or null.
    """
    always = F.lit(float("inf"))
    if model in ("one_sided", "two_sided"):
        s = F.col("pvalue_score")
        df, critical = scores, s if model == "one_sided" else F.greatest(s, 1 - s)
    elif model in ("three_sigma", "dtw"):
        column, warm_up = ("stability_score", 0.9) if model == "three_sigma" else ("dtw", 70.0)
        df, s = trailing_baseline(scores, column, baseline), F.col(column)
        size = F.abs(s - F.col("base_mean")) if model == "three_sigma" else F.abs(s)
        unit = F.col("base_std") if model == "three_sigma" else F.abs(F.col("base_mean"))
        ready = F.when(unit > 0, size / unit).when(size > 0, always)
        critical = F.when(F.col("base_n") >= baseline, ready).when(exceeds(s, warm_up), always)
    else:
        raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")
    return df.select(F.lit(model).alias("model"), *SESSION_KEYS, "step", critical.alias("critical"),
                     F.col("target_label").alias("actual"))


def threshold_sweep(scores: DataFrame, baseline: int = DEFAULT_BASELINE) -> DataFrame:
    """Counts, precision, recall and F1 of every detector at each threshold of its sweep.

    A step raises an alarm at all thresholds up to its critical one. So steps are counted
    once, by how many thresholds they pass, and running totals over those few counts give
    every threshold its alarms. ``false_alarms`` are alarms without a crash.
    """
    counted = None
    for model, (first, width, n, inclusive) in SWEEPS.items():
        c = F.col("critical")  # null if no threshold gives an alarm

        def passes(j, c=c, first=first, width=width, inclusive=inclusive):
            at = F.lit(first) + j * F.lit(width)
            return F.when(c >= at if inclusive else c > at, 1).otherwise(0)

        # The division may be off by one in its last bits; comparing with both neighbours settles it.
        near = F.floor((F.least(c, F.lit(first + width * n)) - F.lit(first)) / F.lit(width))
        passed = F.when(c.isNull(), 0).otherwise(F.greatest(F.least(near + passes(near) + passes(near + 1), F.lit(n)), F.lit(0)))
        steps = critical_thresholds(scores, model, baseline).withColumn("passed", passed.cast("int"))
        each = steps.groupBy("model", "passed").agg(
            F.count_if(F.col("actual") == 1).alias("crashes"), F.count_if(F.col("actual") != 1).alias("others"))
        grid = scores.sparkSession.range(n + 1).select(F.lit(model).alias("model"), F.col("id").cast("int").alias("passed"),
                                                       (F.lit(first) + (F.col("id") - 1) * F.lit(width)).alias("threshold"))
        rows = grid.join(each, ["model", "passed"], "left")
        counted = rows if counted is None else counted.unionByName(rows)
    down = Window.partitionBy("model").orderBy(F.desc("passed")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("model")
    totals = counted.select(
        "model", "passed", "threshold",
        *(F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{name}_{c}")
          for c in ("crashes", "others") for name, w in (("alarmed", down), ("all", whole))),
    ).filter(F.col("passed") > 0)
    tp, fp, positives = F.col("alarmed_crashes"), F.col("alarmed_others"), F.col("all_crashes")
    return totals.select(
        "model", "threshold", tp.alias("tp"), fp.alias("false_alarms"), (positives - tp).alias("missed"),
        (F.col("all_others") - fp).alias("tn"), F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, positives).alias("recall"), F.try_divide(2 * tp, tp + fp + positives).alias("f1"),
    )


def alarm_log(scores: DataFrame, bars: DataFrame, *, k: int = DEFAULT_K, first_alarms: int = 10,
              start_time: str | None = None, baseline: int = DEFAULT_BASELINE) -> DataFrame:
    """Every step's trace, plus both curves for the first ``first_alarms`` alarms of each
    model and session (recomputed for those steps only)."""
    traces = all_traces(scores, baseline)
    w = Window.partitionBy("model", *SESSION_KEYS).orderBy("step")
    ranked = traces.withColumn("alarm_rank", F.when(F.col("alarm"), F.sum(F.col("alarm").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0))))
    picked = ranked.filter(F.col("alarm_rank") <= first_alarms).select(*SESSION_KEYS, "step").distinct()
    curves = score_steps(bars, k=k, start_time=start_time, with_dtw=False, curves=True, only_steps=picked)
    curves = curves.select(*SESSION_KEYS, "step", "y", "yhat")
    out = ranked.join(curves, [*SESSION_KEYS, "step"], "left")
    show = F.col("alarm_rank") <= first_alarms
    return out.select(
        "model", *SESSION_KEYS, "step", "target_ts", "score", "alarm", "actual",
        F.when(show, F.col("y")).alias("y"), F.when(show, F.col("yhat")).alias("yhat"),
    )
