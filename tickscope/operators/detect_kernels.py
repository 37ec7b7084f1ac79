"""Numeric kernels of the walk-forward crash detector, applied to one block of steps.

These run inside Spark tasks (see :mod:`tickscope.operators.detect`) on numpy arrays of at
most a few thousand bars. Nothing here touches Spark.

Statistical references: Welch (1947) for the unequal-variance t test, Wilcoxon (1945)
for the rank-sum test, Salvador and Chan (2007) for FastDTW.
"""

from __future__ import annotations

import math

import numpy as np

# Prices nearer than this are equal: means of the same prices may differ in their last bits.
PRICE_TOLERANCE = 1e-9
# Bar columns used as regression features, in this order, followed by the window sign.
FEATURES = ("trade_price", "trade_volume", "ask_price", "bid_price", "ask_volume", "bid_volume",
            "mid_price", "up_range", "down_range")


# Signing and response ------------------------------------------------------------------

def direction(difference: np.ndarray) -> np.ndarray:
    """Sign of price differences, 0 where they are within PRICE_TOLERANCE."""
    return np.where(np.abs(difference) > PRICE_TOLERANCE, np.sign(difference), 0.0)


def window_signs(price: np.ndarray, mid: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    """Signs of the bars of each window, computed afresh inside the window.

    Row r of the result signs bars starts[r] .. starts[r] + k - 1: +1 above the bar's mid,
    -1 below; on a tie, the direction from the latest earlier bar of the same window with
    a different price, and 0 if there is none.
    """
    n = len(price)
    change = np.zeros(n)
    change[1:] = direction(price[1:] - price[:-1])
    moves = np.flatnonzero(change)                  # bars whose price is not that of their predecessor
    base = direction(price - mid)
    latest = np.searchsorted(moves, np.arange(n), "right") - 1
    tick = np.where(latest >= 0, change[moves[latest]], 0.0) if len(moves) else np.zeros(n)
    signs = np.lib.stride_tricks.sliding_window_view(np.where(base != 0, base, tick), k)[starts]
    # A tie takes its direction from a move within the window only.
    first_move = np.append(moves, n)[np.searchsorted(moves, starts, "right")]
    for row, start, end in zip(signs, starts, np.minimum(first_move, starts + k)):
        row[:end - start] = base[start:end]
    return signs


def window_response(signs: np.ndarray, mids: np.ndarray) -> np.ndarray:
    """Response curve y = [0, R(1), ..., R(k-1)] of each window (rows), via FFT.

    R(tau) = mean over t < k - tau of s[t] * (m[t + tau] - m[t]). Mids are centred per
    window first, which leaves R unchanged and keeps the FFT sums small.
    """
    s = np.asarray(signs, dtype="float64")
    m = np.asarray(mids, dtype="float64")
    m = m - m.mean(axis=1, keepdims=True)
    k = s.shape[1]
    size = 1 << int(math.ceil(math.log2(2 * k)))
    fs = np.fft.rfft(s, size, axis=1)
    fm = np.fft.rfft(m, size, axis=1)
    cross = np.fft.irfft(np.conj(fs) * fm, size, axis=1)[:, :k]      # sum_t s[t] m[t + tau]
    prefix = np.cumsum(s * m, axis=1)                                 # sum_{t <= j} s[t] m[t]
    taus = np.arange(k)
    own = prefix[:, k - 1 - taus]                                     # sum_{t < k - tau} s[t] m[t]
    return _settled((cross - own) / (k - taus)[None, :], mids)


def _settled(y: np.ndarray, mids: np.ndarray) -> np.ndarray:
    """Curves without the rounding noise of what is zero by definition: lag 0, and a mid that stands still."""
    y[:, 0] = 0.0
    y[(mids == mids[:, :1]).all(axis=1)] = 0.0
    return y


def sliding_response(signs: np.ndarray, mids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """:func:`window_response` of windows in order of their first bars ``starts``.

    A window that begins one bar after another differs from it by the pairs of one bar that
    left and one that came, so its sums follow from the other's.
    """
    k = signs.shape[1]
    counts = k - np.arange(k)
    y = np.empty(signs.shape)
    runs = np.flatnonzero(np.diff(starts, prepend=starts[0] - 2) != 1)
    y[runs] = window_response(signs[runs], mids[runs]) * counts
    for a, b in zip(runs, np.append(runs[1:], len(starts))):
        old, new, m = signs[a:b - 1], signs[a + 1:b], mids[a:b]
        np.multiply(new[:, ::-1], m[1:, -1:] - m[1:, ::-1], out=y[a + 1:b])
        y[a + 1:b] -= old[:, :1] * (m[:-1] - m[:-1, :1])
        # Ties whose direction came from a move that is no longer inside.
        for r, t in zip(*np.nonzero(old[:, 1:] != new[:, :-1])):
            y[a + 1 + r, :k - 1 - t] -= (old[r, t + 1] - new[r, t]) * (m[r, t + 1:] - m[r, t + 1])
        np.cumsum(y[a:b], axis=0, out=y[a:b])
    y /= counts
    return _settled(y, mids)


# Regression -------------------------------------------------------------------------------

def fit_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ordinary least squares with an intercept: [intercept, coefficients...].

    Columns are centred and the minimum-norm solution is taken, so collinear features
    (the mid is the mean of bid and ask) still give a unique answer.
    """
    xm = x.mean(axis=0)
    ym = y.mean()
    coef, *_ = np.linalg.lstsq(x - xm, y - ym, rcond=None)
    return np.concatenate([[ym - xm @ coef], coef])


def predict(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return beta[0] + x @ beta[1:]


# Tests and scores ---------------------------------------------------------------------------

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularized incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    """Lower-tail probability of Student's t with ``df`` degrees of freedom."""
    if math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0 if t < 0 else 1.0
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return tail if t < 0 else 1.0 - tail


def normal_cdf(z: float) -> float:
    if math.isnan(z):
        return float("nan")
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def welch_test(a: np.ndarray, b: np.ndarray) -> tuple[float, float, float]:
    """Welch t, degrees of freedom and lower-tail p (mean of a below mean of b)."""
    na, nb = len(a), len(b)
    va, vb = a.var(ddof=1) / na, b.var(ddof=1) / nb
    se2 = va + vb
    if not se2 > 0:
        return float("nan"), float("nan"), float("nan")
    t = (a.mean() - b.mean()) / math.sqrt(se2)
    df = se2 * se2 / (va * va / (na - 1) + vb * vb / (nb - 1))
    return t, df, t_cdf(t, df)


def average_ranks(x: np.ndarray) -> np.ndarray:
    """Ranks from 1, ties sharing their average rank."""
    order = np.argsort(x, kind="mergesort")
    sx = x[order]
    new = np.concatenate([[True], sx[1:] != sx[:-1]])
    starts = np.flatnonzero(new)
    ends = np.concatenate([starts[1:], [len(x)]])
    avg = (starts + ends + 1) / 2.0
    ranks = np.empty(len(x))
    ranks[order] = np.repeat(avg, ends - starts)
    return ranks


def rank_sum_test(a: np.ndarray, b: np.ndarray) -> tuple[float, float, float]:
    """Wilcoxon rank-sum of a, its z (no tie or continuity correction) and lower-tail p."""
    na, nb = len(a), len(b)
    ranks = average_ranks(np.concatenate([a, b]))
    s = ranks[:na].sum()
    z = (s - na * (na + nb + 1) / 2.0) / math.sqrt(na * nb * (na + nb + 1) / 12.0)
    return s, z, normal_cdf(z)


def pvalue_score(p_t: float, p_u: float) -> float:
    """(2 - p_t - p_u) / 2: near 1 when the prediction sits well below the actual curve."""
    return (2.0 - p_t - p_u) / 2.0


def coefficient_of_variation(x: np.ndarray) -> float:
    mean = x.mean()
    if mean == 0:
        return float("nan")
    return abs(x.std() / mean)


def stability_gap(pred: np.ndarray, true: np.ndarray) -> float:
    """Gap between the two curves' coefficients of variation, relative to the larger."""
    cv_t, cv_p = coefficient_of_variation(true), coefficient_of_variation(pred)
    hi = max(cv_t, cv_p)
    if not hi > 0:
        return float("nan")
    return abs(cv_t - cv_p) / hi


def stability_score(p_score: float, gap: float, weight_test: float = 0.5, weight_stability: float = 0.5) -> float:
    return p_score * weight_test + gap * weight_stability


def fit_least_squares_batch(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """:func:`fit_least_squares` for a stack of problems: x (R, k, p), y (R, k) -> (R, p + 1).

    A QR decomposition of x and y together leaves a triangle of p + 1 columns with the same
    singular values and solutions. The pseudo-inverse of that small part has the same cut-off
    on small singular values as a least-squares solver (machine epsilon times the larger
    dimension), so collinear features get the same minimum-norm solution.
    """
    r, k, p = x.shape
    both = np.concatenate([x.swapaxes(1, 2), y[:, None]], axis=1)
    means = both.mean(axis=2)
    both -= means[:, :, None]
    triangle = np.linalg.qr(both.swapaxes(1, 2), mode="r")
    inverse = np.linalg.pinv(triangle[:, :, :p], rcond=np.finfo("float64").eps * max(k, p))
    coef = np.einsum("rpk,rk->rp", inverse, triangle[:, :, p])
    return np.concatenate([means[:, p:] - np.einsum("rp,rp->r", means[:, :p], coef)[:, None], coef], axis=1)


def fit_windows(features: np.ndarray, signs: np.ndarray, y: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """:func:`fit_least_squares` of each window's curve on its bars' features and signs.

    ``features`` (p, bars) are those of all bars, ``starts`` the windows' first bars in order.
    The bars that all windows share are reduced to a triangle once; each window adds its few
    other bars to it. Windows that share too few bars, or sign the shared ones differently,
    are fitted each by itself. A curve of zeros has a fit of zeros.
    """
    moving = y.any(axis=1)
    if not moving.all():
        beta = np.zeros((len(y), len(features) + 2))
        if moving.any():
            beta[moving] = fit_windows(features, signs[moving], y[moving], starts[moving])
        return beta
    (r, k), p = y.shape, len(features) + 1
    first, last = int(starts[0]), int(starts[-1])
    shared, lead = first + k - last, last - starts
    beta = np.empty((r, p + 1))
    alone = np.ones(r, dtype=bool)
    if r > 1 and shared >= max(k // 2, 2 * p):
        own = np.lib.stride_tricks.sliding_window_view(signs, shared, axis=1)[np.arange(r), lead]
        alone = (own != own[-1]).any(axis=1)
    if not alone.all():
        rows = np.flatnonzero(~alone)
        core = np.concatenate([np.ones((1, shared)), features[:, last:first + k], signs[-1:, :shared]])
        centre = core.mean(axis=1, keepdims=True)
        centre[0] = 0
        q, triangle = np.linalg.qr((core - centre).T)
        both = np.empty((len(rows), p + 1 + k - shared, p + 2))
        both[:, :p + 1, :-1] = triangle
        both[:, p + 1:, 0] = 1
        for part, i in zip(both, rows):
            a, start = lead[i], starts[i]
            part[:p + 1, -1] = y[i, a:a + shared] @ q
            for to, at in ((part[p + 1:p + 1 + a], slice(0, a)), (part[p + 1 + a:], slice(a + shared, k))):
                to[:, 1:-2] = features[:, start + at.start:start + at.stop].T
                to[:, -2], to[:, -1] = signs[i, at], y[i, at]
        both[:, p + 1:, 1:-1] -= centre[1:, 0]
        whole = np.linalg.qr(both, mode="r")
        # The least solution, with the cut-off on small singular values of fit_least_squares.
        u, size, v = np.linalg.svd(whole[:, 1:p + 1, 1:-1])
        size[size <= np.finfo("float64").eps * max(k, p) * size[:, :1]] = np.inf
        coef = ((whole[:, 1:p + 1, -1:].swapaxes(1, 2) @ u / size[:, None]) @ v)[:, 0]
        level = (whole[:, 0, -1] - (whole[:, 0, 1:-1] * coef).sum(axis=1)) / whole[:, 0, 0]
        beta[rows] = np.concatenate([(level - coef @ centre[1:, 0])[:, None], coef], axis=1)
    if alone.any():
        windows = np.lib.stride_tricks.sliding_window_view(features, k, axis=1)[:, starts[alone]]
        x = np.concatenate([windows.swapaxes(0, 1), signs[alone][:, None]], axis=1)
        beta[alone] = fit_least_squares_batch(x.swapaxes(1, 2), y[alone])
    return beta


def predict_windows(features: np.ndarray, signs: np.ndarray, beta: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """:func:`predict` for each window, by its own row of ``beta``."""
    k, first = signs.shape[1], int(starts[0])
    yhat = signs * beta[:, -1:]
    lines = beta[:, 1:-1] @ features[:, first:int(starts[-1]) + k]
    lines += beta[:, :1]
    for row, line, start in zip(yhat, lines, starts - first):
        row += line[start:start + k]
    return yhat


def welch_test_batch(a: np.ndarray, b: np.ndarray):
    """Row-wise :func:`welch_test`: arrays of t, degrees of freedom and lower-tail p."""
    na, nb = a.shape[1], b.shape[1]
    va, vb = a.var(axis=1, ddof=1) / na, b.var(axis=1, ddof=1) / nb
    se2 = va + vb
    with np.errstate(invalid="ignore", divide="ignore"):
        t = np.where(se2 > 0, (a.mean(axis=1) - b.mean(axis=1)) / np.sqrt(se2), np.nan)
        df = np.where(se2 > 0, se2 * se2 / (va * va / (na - 1) + vb * vb / (nb - 1)), np.nan)
    p = np.array([t_cdf(float(ti), float(di)) for ti, di in zip(t, df)])
    return t, df, p


def rank_sum_test_batch(a: np.ndarray, b: np.ndarray):
    """Row-wise :func:`rank_sum_test`, from pair counts: the rank sum of a with midranks is
    n(n + 1)/2 plus the number of (a, b) pairs with a above b, ties counting one half."""
    na, nb = a.shape[1], b.shape[1]
    a, b = np.sort(a, axis=1), np.sort(b, axis=1)  # looking up in order is faster
    u = np.empty(a.shape[0])
    for r in range(a.shape[0]):
        below = np.searchsorted(b[r], a[r], "left")
        u[r] = below.sum()
        if (b[r, np.minimum(below, nb - 1)] == a[r]).any():
            u[r] += 0.5 * (np.searchsorted(b[r], a[r], "right") - below).sum()
    s = u + na * (na + 1) / 2.0
    z = (s - na * (na + nb + 1) / 2.0) / math.sqrt(na * nb * (na + nb + 1) / 12.0)
    return s, z, np.array([normal_cdf(float(v)) for v in z])


def coefficient_of_variation_batch(x: np.ndarray) -> np.ndarray:
    mean = x.mean(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(mean != 0, np.abs(x.std(axis=1) / mean), np.nan)


def stability_gap_batch(cv_p: np.ndarray, cv_t: np.ndarray) -> np.ndarray:
    """Row-wise :func:`stability_gap`, from the coefficients of variation."""
    hi = np.fmax(cv_t, cv_p)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where((hi > 0) & ~np.isnan(cv_t) & ~np.isnan(cv_p), np.abs(cv_t - cv_p) / hi, np.nan)


# Dynamic time warping --------------------------------------------------------------------

#: Diagonals whose places and values are looked up together, so that they stay in the cache.
DIAGONALS_AT_ONCE = 32


def _band_dtw(x: np.ndarray, y: np.ndarray, lo: np.ndarray, hi: np.ndarray, want_path: bool):
    """Constrained DTW of a batch of series pairs, row i limited to columns lo..hi.

    x: (n, B), y: (m, B), lo/hi: (n, B) inclusive column bounds that never fall. Cost is
    |x_i - y_j|. Returns the distances (B,) and, if asked, the first and last column (n, B)
    of each row on the best path. Cells are filled diagonal by diagonal, where a band is
    narrow even if its path runs along a row. Of each pair only the few rows and columns
    that meet the current diagonal are held: row i and column j in the places i and -j
    modulo the largest number of them, so none is moved until it leaves the band. At most
    one row enters, one leaves and one column enters on a diagonal.
    """
    (n, b), m = x.shape, len(y)
    diagonals = n + m - 1
    pairs, rows = np.arange(b), np.arange(n)[:, None]
    enters, leaves = _marks(rows + lo, diagonals), _marks(rows + hi + 1, diagonals)
    inside, most = np.zeros((2, b), dtype=np.intp)
    for new, old in zip(enters, leaves):
        inside += new
        inside -= old
        np.maximum(most, inside, out=most)
    w = int(most.max()) + 1
    row_place = np.arange(-1, n) % w * b  # of the row before each
    column_place = (w + -np.arange(m) % w) * b
    now_held = np.full((2 * w, b), np.inf)
    now_held[w:] = 0
    flat, xs, ys = now_held.ravel(), now_held[:w], now_held[w:]
    # The first line of a layer repeats its last, so that the row above is one line up.
    total = np.full((3, w + 1, b), np.inf)
    total[0, 0] = 0
    gap, best = np.empty((2, w, b))
    if want_path:
        from_left, from_both = np.empty((2, diagonals, w, b), dtype=bool)
    # Per diagonal, the first row inside the band and the row after the last.
    first, end = np.zeros((2, DIAGONALS_AT_ONCE + 1, b), dtype=np.intp)
    place = np.empty((DIAGONALS_AT_ONCE, 3, b), dtype=np.intp)
    value = np.full((DIAGONALS_AT_ONCE, 3, b), np.inf)
    places, values = place.reshape(-1, 3 * b), value.reshape(-1, 3 * b)
    for d in range(diagonals):
        at = d % DIAGONALS_AT_ONCE
        if not at:
            count = min(DIAGONALS_AT_ONCE, diagonals - d)
            first[0], end[0] = first[-1], end[-1]
            for i in range(count):
                np.add(first[i], leaves[d + i], out=first[i + 1])
                np.add(end[i], enters[d + i], out=end[i + 1])
            top, bottom = first[1:count + 1], end[1:count + 1]
            column = np.arange(d, d + count)[:, None] - top
            np.add(row_place[bottom], pairs, out=place[:count, 0])
            np.add(row_place[top], pairs, out=place[:count, 1])  # has left: infinitely far
            np.add(column_place[column], pairs, out=place[:count, 2])
            value[:count, 0] = x.take((bottom - 1) * b + pairs)
            value[:count, 2] = y.take(column * b + pairs)
        flat[places[at]] = values[at]
        turn = -d % w
        np.subtract(xs[:w - turn], ys[turn:], out=gap[:w - turn])
        if turn:
            np.subtract(xs[w - turn:], ys[:turn], out=gap[w - turn:])
        np.abs(gap, out=gap)
        before, last, now = total[d % 3], total[(d + 1) % 3], total[(d + 2) % 3]
        np.minimum(last[:-1], last[1:], out=best)
        if want_path:
            # On equal costs prefer up, then left, then the diagonal, as common FastDTW code does.
            np.less(last[1:], last[:-1], out=from_left[d])
            np.less(before[:-1], best, out=from_both[d])
        np.minimum(best, before[:-1], out=best)
        np.add(gap, best, out=now[1:])
        now[0] = now[w]
    distance = total[(diagonals + 1) % 3, 1 + (n - 1) % w].copy()
    return distance, _path_columns(from_left, from_both, n, m) if want_path else None


def _marks(when: np.ndarray, diagonals: int) -> np.ndarray:
    """1 on the diagonals (rows) named in each pair's column of ``when``, else 0."""
    b = when.shape[1]
    marks = np.zeros((diagonals + 1) * b, dtype=np.intp)
    marks[when * b + np.arange(b)] = 1
    return marks.reshape(-1, b)


def _path_columns(from_left: np.ndarray, from_both: np.ndarray, n: int, m: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last column of each row on the best paths, from where each cell was reached."""
    diagonals, w, b = from_left.shape
    from_left, from_both = from_left.ravel(), from_both.ravel()
    pairs, place = np.arange(b), np.arange(n) % w * b
    i, j = np.full(b, n - 1), np.full(b, m - 1)
    first, back = np.zeros((2, n * b), dtype=np.intp)  # back: whether the path left the row by a diagonal
    for _ in range(diagonals):
        at = (i + j) * (w * b) + place.take(i) + pairs
        left, both = from_left.take(at), from_both.take(at)
        row, goes_back = i * b + pairs, both | left
        first[row], back[row] = j, goes_back
        i, j = np.maximum(i - (both | ~left), 0), np.maximum(j - goes_back, 0)
        if not (i.any() or j.any()):
            break
    first, back = first.reshape(n, b), back.reshape(n, b)
    first[0] = 0
    last = np.full((n, b), m - 1)
    last[:-1] = first[1:] - back[1:]
    return first, last


def _coarsen(x: np.ndarray) -> np.ndarray:
    half = len(x) // 2
    return (x[0:2 * half:2] + x[1:2 * half:2]) / 2.0


def _project(first: np.ndarray, last: np.ndarray, n: int, m: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Column bounds per row at double resolution around low-resolution paths.

    Paths never turn back, so the lowest coarse row near a row gives its first column and
    the highest its last.
    """
    near, end = np.arange(n) // 2, len(first) - 1
    lo = np.clip(2 * (first[np.clip(near - radius, 0, end)] - radius), 0, m - 1)
    hi = np.clip(2 * (last[np.clip(near + radius, 0, end)] + radius) + 1, 0, m - 1)
    lo[0], hi[-1] = 0, m - 1
    return lo, hi


def _fast_dtw(x: np.ndarray, y: np.ndarray, radius: int, want_path: bool):
    n, m = len(x), len(y)
    if n < radius + 2 or m < radius + 2:
        lo = np.zeros(x.shape, dtype=np.int64)
        return _band_dtw(x, y, lo, lo + m - 1, want_path)
    _, path = _fast_dtw(_coarsen(x), _coarsen(y), radius, True)
    return _band_dtw(x, y, *_project(*path, n, m, radius), want_path)


def fast_dtw(x: np.ndarray, y: np.ndarray, radius: int = 1, want_path: bool = False, pairs: int = 512):
    """FastDTW distances of a batch of series pairs (rows of x and y), ``pairs`` at a time, and,
    if asked, the first and last column of each row on their paths.

    Coarsen both series by averaging neighbours, warp the coarse pair recursively,
    project the coarse path to the finer resolution, widen it by ``radius`` cells and run
    DTW inside that band (Salvador and Chan, 2007). Short series are warped exactly. Two
    series that both stand still at one value are at distance 0 whatever the path.
    """
    x = np.atleast_2d(np.asarray(x, dtype="float64"))
    y = np.atleast_2d(np.asarray(y, dtype="float64"))
    if not want_path:
        apart = (x != x[:, :1]).any(axis=1) | (y != x[:, :1]).any(axis=1)
        if not apart.all():
            distances = np.zeros(len(x))
            if apart.any():
                distances[apart] = fast_dtw(x[apart], y[apart], radius, pairs=pairs)[0]
            return distances, None
    columns = [[np.ascontiguousarray(s[a:a + pairs].T) for s in (x, y)] for a in range(0, max(len(x), 1), pairs)]
    distances, paths = zip(*(_fast_dtw(*c, radius, want_path) for c in columns))
    return np.concatenate(distances), tuple(np.concatenate(p, axis=1).T for p in zip(*paths)) if want_path else None


def exact_dtw(x: np.ndarray, y: np.ndarray, bound: np.ndarray | None = None, rows: int = 64) -> np.ndarray:
    """Exact DTW distances of a batch of series pairs, ``rows`` pairs at a time.

    Cells are filled diagonal by diagonal, since those of one diagonal depend only on the two
    before it. ``bound`` gives a distance that each pair is known to reach, such as its
    FastDTW distance: a cell that costs more lies on no best path, and the ends of a
    diagonal that all pairs have given up are skipped.
    """
    x = np.atleast_2d(np.asarray(x, dtype="float64"))
    y = np.atleast_2d(np.asarray(y, dtype="float64"))
    if bound is None:
        return np.concatenate([_diagonal_dtw(x[a:a + rows], y[a:a + rows], None) for a in range(0, len(x), rows)])
    limit = bound * (1 + 1e-9) + 1e-12  # sums of one path differ in their last bits
    parts = [_diagonal_dtw(x[a:a + rows], y[a:a + rows], limit[a:a + rows, None]) for a in range(0, len(x), rows)]
    return np.minimum(np.concatenate([np.empty(0), *parts]), bound)


def _diagonal_dtw(x: np.ndarray, y: np.ndarray, limit: np.ndarray | None) -> np.ndarray:
    n, m = x.shape[1], y.shape[1]
    backwards = y[:, ::-1]
    # Column i + 1 holds row i of a diagonal; a border of infinite cost surrounds what is filled.
    before, last = np.full((2, len(x), n + 3), np.inf)
    lo = hi = 0
    for d in range(n + m - 1):
        lo, hi = max(lo, d - m + 1), min(hi, n - 1)
        if lo > hi:
            return np.full(len(x), np.inf)
        cost = np.abs(x[:, lo:hi + 1] - backwards[:, m - 1 - d + lo:m - d + hi])
        if d:
            best = np.minimum(last[:, lo:hi + 1], last[:, lo + 1:hi + 2])
            cost += np.minimum(best, before[:, lo:hi + 1], out=best)
        before[:, lo], before[:, lo + 1:hi + 2], before[:, hi + 2] = np.inf, cost, np.inf
        before, last = last, before
        if limit is not None:
            alive = np.flatnonzero((cost <= limit).any(axis=0))
            if not len(alive):
                return np.full(len(x), np.inf)
            lo, hi = lo + alive[0], lo + alive[-1]
        hi += 1
    return last[:, n].copy()
