"""Reference SQL for the jobs, written for DuckDB over the raw tables.

Each constant states what one job returns as a plain single-machine query over the views
``tick_trades``, ``tick_quotes`` and ``archive_members``. They are independent of the
Spark code (plain windows over whole sessions, self-joins for lags) and serve as test
oracles; they are not meant for large data. Shared steps are common table expressions.
"""

from __future__ import annotations

# Trade and quote lines with ts (UTC), local wall clock and session date.
_LINES = """
trade_lines AS (
  SELECT DISTINCT ticker, file, seq, ts, CAST(loc AS DATE) AS session_date, trade_price, trade_volume
  FROM (
    SELECT ticker, file, seq, ts,
           timezone('America/New_York', timezone('UTC', ts)) AS loc,
           CASE WHEN isnan(trade_price) THEN NULL ELSE trade_price END AS trade_price, trade_volume
    FROM (SELECT *, make_timestamp(CAST((floor(xltime) - 25569) * 86400000000
                   + round((xltime - floor(xltime)) * 86400e6) AS BIGINT)) AS ts
          FROM tick_trades WHERE trade_stringflag = 'uncategorized')
  )
  WHERE epoch_us(loc) % 86400000000 BETWEEN 34200000000 AND 57600000000
),
quote_lines AS (
  SELECT ticker, file, seq, ts, CAST(loc AS DATE) AS session_date,
         bid_price, bid_volume, ask_price, ask_volume
  FROM (
    SELECT ticker, file, seq, ts,
           timezone('America/New_York', timezone('UTC', ts)) AS loc,
           CASE WHEN isnan(bid_price) THEN NULL ELSE bid_price END AS bid_price, bid_volume,
           CASE WHEN isnan(ask_price) THEN NULL ELSE ask_price END AS ask_price, ask_volume
    FROM (SELECT *, make_timestamp(CAST((floor(xltime) - 25569) * 86400000000
                   + round((xltime - floor(xltime)) * 86400e6) AS BIGINT)) AS ts
          FROM tick_quotes)
  )
  WHERE epoch_us(loc) % 86400000000 BETWEEN 34200000000 AND 57600000000
),
trades AS (
  SELECT ticker, session_date, ts,
         CAST(avg(CAST(trade_price AS DECIMAL(28,10))) AS DOUBLE) AS trade_price,
         sum(trade_volume)::BIGINT AS trade_volume
  FROM trade_lines GROUP BY ticker, session_date, ts
),
quotes AS (
  SELECT ticker, session_date, ts,
         last(bid_price ORDER BY file, seq) FILTER (WHERE bid_price IS NOT NULL) AS bid_price,
         last(bid_volume ORDER BY file, seq) FILTER (WHERE bid_volume IS NOT NULL) AS bid_volume,
         last(ask_price ORDER BY file, seq) FILTER (WHERE ask_price IS NOT NULL) AS ask_price,
         last(ask_volume ORDER BY file, seq) FILTER (WHERE ask_volume IS NOT NULL) AS ask_volume
  FROM quote_lines GROUP BY ticker, session_date, ts
),
events AS (
  SELECT coalesce(t.ticker, q.ticker) AS ticker, coalesce(t.session_date, q.session_date) AS session_date,
         coalesce(t.ts, q.ts) AS ts, t.trade_price, t.trade_volume,
         q.bid_price, q.bid_volume, q.ask_price, q.ask_volume
  FROM trades t FULL OUTER JOIN quotes q ON t.ticker = q.ticker AND t.ts = q.ts
)"""

# Events with forward-filled bid/ask, the mid, the previous row and the tick direction.
_SCANNED = _LINES + """,
scan1 AS (
  SELECT *,
    last_value(bid_price IGNORE NULLS) OVER w_past AS bid_f,
    last_value(ask_price IGNORE NULLS) OVER w_past AS ask_f,
    last_value(trade_price IGNORE NULLS) OVER w_before AS prev_trade_price,
    lag(trade_price) OVER w AS prev_trade
  FROM events
  WINDOW w AS (PARTITION BY ticker, session_date ORDER BY ts),
         w_past AS (PARTITION BY ticker, session_date ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_before AS (PARTITION BY ticker, session_date ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
scan2 AS (
  SELECT *, CAST((CAST(bid_f AS DECIMAL(28,10)) + CAST(ask_f AS DECIMAL(28,10))) * 0.5 AS DOUBLE) AS mid_price,
    CASE WHEN trade_price IS NOT NULL AND prev_trade_price IS NOT NULL
         THEN CAST(sign(trade_price - prev_trade_price) AS INTEGER) END AS tick
  FROM scan1
),
scan3 AS (
  SELECT *,
    lag(mid_price) OVER (PARTITION BY ticker, session_date ORDER BY ts) AS prev_mid,
    last_value(nullif(tick, 0) IGNORE NULLS) OVER (PARTITION BY ticker, session_date ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tick_dir
  FROM scan2
),
signed AS (
  SELECT ticker, session_date, ts, trade_price, trade_volume, bid_f AS bid_price, bid_volume,
         ask_f AS ask_price, ask_volume, mid_price,
         CAST(CASE WHEN trade_price > mid_price THEN 1 WHEN trade_price < mid_price THEN -1
              ELSE coalesce(tick_dir, 0) END AS INTEGER) AS sign
  FROM scan3 WHERE trade_price IS NOT NULL
),
lagged AS (
  SELECT ticker, session_date, ts, trade_price, trade_volume, bid_f AS bid_price, ask_f AS ask_price,
         mid_price, prev_mid, prev_trade,
         CAST(CASE WHEN trade_price > prev_mid THEN 1 WHEN trade_price < prev_mid THEN -1
                   WHEN trade_price > prev_trade THEN 1 ELSE -1 END AS INTEGER) AS sign
  FROM scan3 WHERE trade_price IS NOT NULL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, session_date ORDER BY ts) - 1 AS t FROM signed
)"""

# Trade rows with quotes filled forward then backward, and crash labels over 30 minutes.
_LABELLED = _LINES + """,
trade_rows AS (SELECT * FROM events WHERE trade_price IS NOT NULL),
filled AS (
  SELECT ticker, session_date, ts, trade_price, trade_volume,
    coalesce(last_value(bid_price IGNORE NULLS) OVER wp, first_value(bid_price IGNORE NULLS) OVER wa) AS bid_price,
    coalesce(last_value(bid_volume IGNORE NULLS) OVER wp, first_value(bid_volume IGNORE NULLS) OVER wa) AS bid_volume,
    coalesce(last_value(ask_price IGNORE NULLS) OVER wp, first_value(ask_price IGNORE NULLS) OVER wa) AS ask_price,
    coalesce(last_value(ask_volume IGNORE NULLS) OVER wp, first_value(ask_volume IGNORE NULLS) OVER wa) AS ask_volume
  FROM trade_rows
  WINDOW wp AS (PARTITION BY ticker, session_date ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wa AS (PARTITION BY ticker, session_date ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
filled_mid AS (SELECT *, CAST((CAST(bid_price AS DECIMAL(28,10)) + CAST(ask_price AS DECIMAL(28,10))) * 0.5 AS DOUBLE) AS mid_price FROM filled),
extremes AS (
  SELECT *, max(mid_price) OVER wr AS hi, min(mid_price) OVER wr AS lo
  FROM filled_mid WHERE mid_price IS NOT NULL
  WINDOW wr AS (PARTITION BY ticker, session_date ORDER BY ts
                RANGE BETWEEN INTERVAL 1799999999 MICROSECONDS PRECEDING AND CURRENT ROW)
),
labelled AS (
  SELECT ticker, session_date, ts, trade_price, trade_volume, bid_price, bid_volume, ask_price, ask_volume,
         mid_price, (hi - lo) / lo AS up_range, (lo - hi) / hi AS down_range,
         CAST(((lo - hi) / hi <= -0.05 AND (hi - lo) / lo >= 0.05) AS INTEGER) AS is_crash
  FROM extremes
),
bars AS (
  SELECT * FROM (
    SELECT ticker, CAST(timezone('America/New_York', timezone('UTC', date_trunc('second', ts))) AS DATE) AS session_date,
      date_trunc('second', ts) AS bar_ts,
      CAST(avg(CAST(trade_price AS DECIMAL(28,10))) AS DOUBLE) AS trade_price,
      sum(trade_volume)::BIGINT AS trade_volume,
      CAST(avg(CAST(ask_price AS DECIMAL(28,10))) AS DOUBLE) AS ask_price,
      CAST(avg(CAST(bid_price AS DECIMAL(28,10))) AS DOUBLE) AS bid_price,
      sum(ask_volume)::BIGINT AS ask_volume, sum(bid_volume)::BIGINT AS bid_volume,
      CAST(avg(CAST(mid_price AS DECIMAL(28,10))) AS DOUBLE) AS mid_price,
      max(up_range) AS up_range, min(down_range) AS down_range, max(is_crash) AS is_crash
    FROM labelled GROUP BY ticker, date_trunc('second', ts)
  )
  WHERE trade_price IS NOT NULL AND trade_volume IS NOT NULL AND ask_price IS NOT NULL AND bid_price IS NOT NULL
    AND ask_volume IS NOT NULL AND bid_volume IS NOT NULL AND mid_price IS NOT NULL AND up_range IS NOT NULL
    AND down_range IS NOT NULL AND is_crash IS NOT NULL
)"""


def _curve_pairs(tau_max: int, group: str = "ticker, session_date", source: str = "numbered") -> str:
    """Pairs (t, t + tau) for tau in 1..tau_max-1 within groups, with their value v."""
    return f"""
pairs AS (
  SELECT {', '.join('a.' + g.strip() for g in group.split(','))}, b.t - a.t AS tau,
         a.sign * (b.mid_price - a.mid_price) AS v
  FROM {source} a JOIN {source} b
    ON {' AND '.join(f'a.{g.strip()} = b.{g.strip()}' for g in group.split(','))}
   AND b.t BETWEEN a.t + 1 AND a.t + {tau_max - 1}
  WHERE a.mid_price IS NOT NULL AND b.mid_price IS NOT NULL
)"""


LOAD_TRADES_SQL = "WITH" + _LINES + "\nSELECT * FROM trades"
LOAD_QUOTES_SQL = "WITH" + _LINES + "\nSELECT * FROM quotes"
EVENTS_SQL = "WITH" + _LINES + "\nSELECT * FROM events"

PREVAILING_QUOTE_SQL = "WITH" + _SCANNED + """
SELECT ticker, session_date, ts, trade_price, trade_volume, bid_price, bid_volume, ask_price, ask_volume, mid_price
FROM signed"""

SIGNED_TRADES_SQL = "WITH" + _SCANNED + "\nSELECT * FROM signed"

LAGGED_QUOTE_SIGNS_SQL = "WITH" + _SCANNED + """
SELECT ticker, session_date, ts, trade_price, mid_price, prev_mid, prev_trade, sign FROM lagged"""

FILL_TRADE_QUOTES_SQL = "WITH" + _LABELLED + "\nSELECT * FROM filled_mid"

QUOTE_SPREAD_SQL = "WITH" + _LINES + "\nSELECT ticker, session_date, ts, ask_price - bid_price AS spread FROM events"

TRADE_COUNTS_SQL = "WITH" + _LINES + """,
b AS (SELECT ticker, session_date, epoch_us(ts) // 300000000 AS k, trade_volume FROM events),
span AS (SELECT ticker, session_date, min(k) AS lo, max(k) AS hi FROM b GROUP BY ALL),
spine AS (SELECT ticker, session_date, unnest(range(lo, hi + 1)) AS k FROM span),
c AS (SELECT ticker, session_date, k, count(trade_volume) AS n FROM b GROUP BY ALL)
SELECT s.ticker, s.session_date, make_timestamp(s.k * 300000000) AS bucket_start,
       coalesce(c.n, 0)::BIGINT AS trades
FROM spine s LEFT JOIN c USING (ticker, session_date, k)"""

COUNTS_BY_SIGN_SQL = "WITH" + _SCANNED + """
SELECT sign, count(trade_price) AS n_trade_price, count(trade_volume) AS n_trade_volume,
       count(bid_price) AS n_bid_price, count(ask_price) AS n_ask_price, count(mid_price) AS n_mid_price
FROM lagged GROUP BY sign"""

DESCRIBE_EVENTS_SQL = "WITH" + _LINES + """,
long AS (
  UNPIVOT (SELECT ticker, trade_price, CAST(trade_volume AS DOUBLE) AS trade_volume, bid_price,
                  CAST(bid_volume AS DOUBLE) AS bid_volume, ask_price, CAST(ask_volume AS DOUBLE) AS ask_volume
           FROM events)
  ON trade_price, trade_volume, bid_price, bid_volume, ask_price, ask_volume
  INTO NAME "column" VALUE x
),
present AS (SELECT DISTINCT ticker FROM events),
cols AS (SELECT * FROM present, (VALUES ('trade_price'), ('trade_volume'), ('bid_price'), ('bid_volume'),
                                        ('ask_price'), ('ask_volume')) v("column")),
n AS (SELECT ticker, count(*) AS rows FROM events GROUP BY ticker)
SELECT c.ticker, c."column", count(l.x) AS n, n.rows - count(l.x) AS missing,
       avg(l.x) AS mean, stddev_samp(l.x) AS std, min(l.x) AS min,
       quantile_cont(l.x, 0.25) AS q25, quantile_cont(l.x, 0.5) AS q50, quantile_cont(l.x, 0.75) AS q75,
       max(l.x) AS max
FROM cols c JOIN n USING (ticker) LEFT JOIN long l ON l.ticker = c.ticker AND l."column" = c."column"
GROUP BY c.ticker, c."column", n.rows"""

DISTINCT_GROUPS_SQL = "WITH" + _LINES + """
SELECT ticker, session_date,
       CAST(hour(timezone('America/New_York', timezone('UTC', ts))) AS INTEGER) AS hour,
       count(*) AS events, count(trade_price) AS trades
FROM events GROUP BY ALL"""

FIRST_EVENTS_SQL = "WITH" + _LINES + """
SELECT ticker, session_date, rank, ts, trade_price, trade_volume, bid_price, bid_volume, ask_price, ask_volume
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY ticker, session_date ORDER BY ts) AS INTEGER) AS rank
      FROM events) WHERE rank <= 5"""

FUTURE_MID_SQL = "WITH" + _SCANNED + """
SELECT a.ticker, a.session_date, a.ts, a.sign, a.mid_price, b.mid_price AS future_mid,
       b.mid_price - a.mid_price AS change, a.sign * (b.mid_price - a.mid_price) AS response
FROM numbered a LEFT JOIN numbered b
  ON a.ticker = b.ticker AND a.session_date = b.session_date AND b.t = a.t + 1"""

RESPONSE_CURVE_SQL = "WITH" + _SCANNED + "," + _curve_pairs(100) + """
SELECT ticker, session_date, CAST(tau AS INTEGER) AS tau, count(*) AS n, avg(v) AS r, stddev_pop(v) AS r_std
FROM pairs GROUP BY ALL"""

RESPONSE_BAND_SQL = "WITH" + _SCANNED + "," + _curve_pairs(1000) + """
SELECT ticker, session_date, CAST(tau AS INTEGER) AS tau, count(*) AS n, avg(v) AS r,
       stddev_samp(v) AS r_std, avg(v) - stddev_samp(v) AS lower, avg(v) + stddev_samp(v) AS upper
FROM pairs GROUP BY ALL"""

RESPONSE_AT_LAG_SQL = "WITH" + _SCANNED + "," + _curve_pairs(2) + """
SELECT ticker, session_date, CAST(tau AS INTEGER) AS tau, count(*) AS n, avg(v) AS r, stddev_samp(v) AS r_std
FROM pairs GROUP BY ALL"""

RESPONSE_CURVE_COMPLETE_ROWS_SQL = "WITH" + _SCANNED + """,
kept AS (SELECT *, row_number() OVER (PARTITION BY ticker, session_date ORDER BY ts) - 1 AS t
         FROM signed WHERE mid_price IS NOT NULL),""" + _curve_pairs(100, source="kept") + """
SELECT ticker, session_date, CAST(tau AS INTEGER) AS tau, count(*) AS n, avg(v) AS r FROM pairs GROUP BY ALL"""

RESPONSE_CURVE_FFT_SQL = "WITH" + _SCANNED + """,
kept AS (SELECT *, row_number() OVER (PARTITION BY ticker, session_date ORDER BY ts) - 1 AS t
         FROM signed
         WHERE trade_price IS NOT NULL AND trade_volume IS NOT NULL AND bid_price IS NOT NULL
           AND bid_volume IS NOT NULL AND ask_price IS NOT NULL AND ask_volume IS NOT NULL
           AND mid_price IS NOT NULL AND sign IS NOT NULL),""" + _curve_pairs(100, source="kept") + """
SELECT ticker, session_date, CAST(tau AS INTEGER) AS tau, count(*) AS n, avg(v) AS r FROM pairs GROUP BY ALL"""

RESPONSE_TREND_SQL = "WITH" + _SCANNED + "," + _curve_pairs(1000) + """,
curve AS (SELECT ticker, session_date, tau, avg(v) AS r FROM pairs GROUP BY ALL)
SELECT ticker, session_date, count(r) AS lags, regr_slope(r, tau - 1) AS slope,
       regr_intercept(r, tau - 1) AS intercept
FROM curve GROUP BY ALL HAVING count(r) >= 2"""

RESPONSE_CCDF_SQL = "WITH" + _SCANNED + "," + _curve_pairs(1000) + """,
curve AS (SELECT ticker, session_date, tau, avg(v) AS r FROM pairs GROUP BY ALL)
SELECT ticker, session_date, CAST(tau AS INTEGER) AS tau, r,
       1 - cume_dist() OVER (PARTITION BY ticker, session_date ORDER BY r) AS ccdf
FROM curve"""

RESPONSE_BY_SIDE_SQL = "WITH" + _SCANNED + """,
side AS (SELECT *, row_number() OVER (PARTITION BY ticker, session_date, sign ORDER BY ts) - 1 AS t FROM signed),
""" + _curve_pairs(1000, "ticker, session_date, sign", "side") + """
SELECT ticker, session_date, sign, CAST(tau AS INTEGER) AS tau, count(*) AS n, avg(v) AS r,
       stddev_pop(v) AS r_std
FROM pairs GROUP BY ALL"""

RESPONSE_BY_HOUR_SQL = "WITH" + _SCANNED + """,
hr AS (SELECT *, row_number() OVER (PARTITION BY ticker, session_date, hour ORDER BY ts) - 1 AS t
       FROM (SELECT *, CAST(hour(timezone('America/New_York', timezone('UTC', ts))) AS INTEGER) AS hour
             FROM signed)),
""" + _curve_pairs(1000, "ticker, session_date, hour", "hr") + """
SELECT ticker, session_date, hour, CAST(tau AS INTEGER) AS tau, count(*) AS n, avg(v) AS r,
       stddev_pop(v) AS r_std
FROM pairs GROUP BY ALL"""

CRASH_RESPONSE_CONTRAST_SQL = "WITH" + _SCANNED + """,
cuts AS (SELECT *, row_number() OVER (PARTITION BY ticker, session_date, split, part ORDER BY ts) - 1 AS t
         FROM (SELECT *, 'day' AS split, 'all' AS part FROM signed
               UNION ALL SELECT *, 'side', CAST(sign AS VARCHAR) FROM signed
               UNION ALL SELECT *, 'hour', CAST(hour(timezone('America/New_York', timezone('UTC', ts))) AS VARCHAR) FROM signed)
         WHERE mid_price IS NOT NULL),
""" + _curve_pairs(5000, "ticker, session_date, split, part", "cuts") + """
SELECT ticker, split, part, CAST(tau AS INTEGER) AS tau,
       count(*) FILTER (WHERE session_date = DATE '2010-05-06') AS crash_n,
       avg(v) FILTER (WHERE session_date = DATE '2010-05-06') AS crash_r,
       count(*) FILTER (WHERE session_date <> DATE '2010-05-06') AS normal_n,
       avg(v) FILTER (WHERE session_date <> DATE '2010-05-06') AS normal_r
FROM pairs GROUP BY ticker, split, part, tau"""

CROSS_RESPONSE_SQL = "WITH" + _SCANNED + """,
timed AS (SELECT ticker, session_date, ts, mid_price, trade_price, tick_dir,
                 epoch_us(timezone('America/New_York', timezone('UTC', ts))) % 86400000000 // 1000000 AS sec FROM scan3),
directions AS (
  SELECT t.ticker, t.session_date, t.sec, sign(sum(s.sign)) AS direction
  FROM timed t JOIN signed s USING (ticker, ts) GROUP BY t.ticker, t.session_date, t.sec HAVING sum(s.sign) <> 0),
prices AS (SELECT ticker, session_date, sec, arg_max(mid_price, ts) AS price FROM timed
           WHERE mid_price IS NOT NULL GROUP BY ALL),
cases AS (
  SELECT d.*, o.ticker AS other_ticker, lag, d.sec + lag AS later
  FROM directions d JOIN (SELECT DISTINCT ticker, session_date FROM prices) o USING (session_date), (VALUES (1), (10), (60), (300)) l(lag)
  WHERE d.sec + lag <= 57600),
before_lag AS (SELECT c.*, p.price AS price_now FROM cases c ASOF JOIN prices p
        ON c.other_ticker = p.ticker AND c.session_date = p.session_date AND c.sec >= p.sec),
after_lag AS (SELECT c.*, direction * sign(p.price - price_now) AS v FROM before_lag c ASOF JOIN prices p
         ON c.other_ticker = p.ticker AND c.session_date = p.session_date AND c.later >= p.sec)
SELECT ticker, other_ticker, CAST(lag AS INTEGER) AS lag,
       count(*) FILTER (WHERE session_date = DATE '2010-05-06') AS crash_n,
       avg(v) FILTER (WHERE session_date = DATE '2010-05-06') AS crash_follow,
       count(*) FILTER (WHERE session_date <> DATE '2010-05-06') AS normal_n,
       avg(v) FILTER (WHERE session_date <> DATE '2010-05-06') AS normal_follow
FROM after_lag GROUP BY ticker, other_ticker, lag"""

LIQUIDITY_TIMELINE_SQL = "WITH" + _LINES + """,
sessions AS (SELECT DISTINCT ticker, session_date,
                    timezone('UTC', timezone('America/New_York', session_date + INTERVAL 570 MINUTE)) AS opening FROM quotes),
steps AS (SELECT ticker, session_date, i, opening + i * INTERVAL 5 MINUTE AS lo, opening + (i + 1) * INTERVAL 5 MINUTE AS hi
          FROM sessions, range(78) t(i)),
filled AS (
  SELECT ticker, session_date, ts, lead(ts) OVER (PARTITION BY ticker, session_date ORDER BY ts) AS next_ts,
         last_value(bid_price IGNORE NULLS) OVER w AS bid, last_value(ask_price IGNORE NULLS) OVER w AS ask,
         last_value(bid_volume IGNORE NULLS) OVER w AS bid_volume, last_value(ask_volume IGNORE NULLS) OVER w AS ask_volume
  FROM quotes WINDOW w AS (PARTITION BY ticker, session_date ORDER BY ts ROWS UNBOUNDED PRECEDING)),
held AS (
  SELECT s.*, epoch_us(least(coalesce(f.next_ts, s.hi), s.hi)) - epoch_us(greatest(f.ts, s.lo)) AS held,
         CASE WHEN ask + bid > 0 THEN (ask - bid) / ((ask + bid) / 2) END AS spread, bid_volume, ask_volume
  FROM steps s LEFT JOIN filled f ON f.ticker = s.ticker AND f.session_date = s.session_date
    AND f.ts < s.hi AND (f.next_ts IS NULL OR f.next_ts > s.lo)),
means AS (
  SELECT ticker, session_date, i, lo,
         sum(held * spread) / nullif(sum(held) FILTER (WHERE spread IS NOT NULL), 0) AS spread,
         sum(held * bid_volume) / nullif(sum(held) FILTER (WHERE bid_volume IS NOT NULL), 0) AS bid_depth,
         sum(held * ask_volume) / nullif(sum(held) FILTER (WHERE ask_volume IS NOT NULL), 0) AS ask_depth
  FROM held GROUP BY ALL)
SELECT m.ticker, m.session_date, m.lo AS bucket_start, any_value(m.spread) AS spread, any_value(m.bid_depth) AS bid_depth,
       any_value(m.ask_depth) AS ask_depth, median(o.spread) AS normal_spread, median(o.bid_depth) AS normal_bid_depth,
       median(o.ask_depth) AS normal_ask_depth
FROM means m LEFT JOIN means o ON o.ticker = m.ticker AND o.i = m.i AND o.session_date <> m.session_date
GROUP BY m.ticker, m.session_date, m.lo"""

RESPONSE_BY_BUCKET_SQL = "WITH" + _SCANNED + """,
bk AS (SELECT *, row_number() OVER (PARTITION BY ticker, session_date, bucket_start ORDER BY ts) - 1 AS t
       FROM (SELECT *, make_timestamp(epoch_us(ts) // 900000000 * 900000000) AS bucket_start FROM signed)),
""" + _curve_pairs(1000, "ticker, session_date, bucket_start", "bk") + """
SELECT ticker, session_date, bucket_start, CAST(tau AS INTEGER) AS tau, count(*) AS n, avg(v) AS r,
       stddev_pop(v) AS r_std
FROM pairs GROUP BY ALL"""

RESPONSE_BY_VOLUME_SQL = "WITH" + _SCANNED + """,
vol AS (SELECT *, row_number() OVER (PARTITION BY ticker, session_date, trade_volume ORDER BY ts) - 1 AS t
        FROM signed WHERE trade_volume IS NOT NULL AND mid_price IS NOT NULL)
SELECT a.ticker, a.session_date, a.trade_volume, 1 AS tau, count(*) AS n,
       avg(a.sign * (b.mid_price - a.mid_price) * (b.mid_price - a.mid_price)) AS r
FROM vol a JOIN vol b ON a.ticker = b.ticker AND a.session_date = b.session_date
  AND a.trade_volume = b.trade_volume AND b.t = a.t + 1
GROUP BY ALL"""

SIGN_ACF_SQL = "WITH" + _SCANNED + """,
x AS (SELECT ticker, session_date, sign,
             row_number() OVER (PARTITION BY ticker, session_date ORDER BY ts) - 1 AS t,
             avg(sign) OVER (PARTITION BY ticker, session_date) AS m,
             count(*) OVER (PARTITION BY ticker, session_date) AS n
      FROM lagged),
y AS (SELECT ticker, session_date, t, sign - m AS y FROM x WHERE n >= 2),
s AS (SELECT a.ticker, a.session_date, b.t - a.t AS lag, sum(a.y * b.y) AS num
      FROM y a JOIN y b ON a.ticker = b.ticker AND a.session_date = b.session_date
       AND b.t BETWEEN a.t AND a.t + 100
      GROUP BY ALL),
d AS (SELECT ticker, session_date, sum(y * y) AS den FROM y GROUP BY ALL)
SELECT s.ticker, s.session_date, CAST(s.lag AS INTEGER) AS lag,
       CASE WHEN d.den > 0 THEN s.num / d.den END AS acf
FROM s JOIN d USING (ticker, session_date)"""

SIGN_ACF_BY_HOUR_SQL = "WITH" + _SCANNED + """,
h AS (SELECT *, CAST(hour(timezone('America/New_York', timezone('UTC', ts))) AS INTEGER) AS hour FROM lagged),
x AS (SELECT ticker, session_date, hour, sign,
             row_number() OVER (PARTITION BY ticker, session_date, hour ORDER BY ts) - 1 AS t,
             avg(sign) OVER (PARTITION BY ticker, session_date, hour) AS m,
             count(*) OVER (PARTITION BY ticker, session_date, hour) AS n
      FROM h),
y AS (SELECT ticker, session_date, hour, t, sign - m AS y FROM x WHERE n > 10),
s AS (SELECT a.ticker, a.session_date, a.hour, b.t - a.t AS lag, sum(a.y * b.y) AS num
      FROM y a JOIN y b ON a.ticker = b.ticker AND a.session_date = b.session_date AND a.hour = b.hour
       AND b.t BETWEEN a.t AND a.t + 100
      GROUP BY ALL),
d AS (SELECT ticker, session_date, hour, sum(y * y) AS den FROM y GROUP BY ALL)
SELECT s.ticker, s.session_date, s.hour, CAST(s.lag AS INTEGER) AS lag,
       CASE WHEN d.den > 0 THEN s.num / d.den END AS acf
FROM s JOIN d USING (ticker, session_date, hour)"""

CRASH_LABELS_SQL = "WITH" + _LABELLED + "\nSELECT * FROM labelled"

CRASH_DAYS_SQL = "WITH" + _LABELLED + """
SELECT ticker, session_date, count(*) FILTER (WHERE is_crash = 1) AS crash_trades, count(*) AS trades,
       min(ts) FILTER (WHERE is_crash = 1) AS first_crash_ts, max(ts) FILTER (WHERE is_crash = 1) AS last_crash_ts
FROM labelled GROUP BY ALL HAVING count(*) FILTER (WHERE is_crash = 1) > 0"""

TIME_BARS_SQL = "WITH" + _LABELLED + "\nSELECT * FROM bars"

LABEL_SHARES_SQL = "WITH" + _LABELLED + """,
lv AS (SELECT 'trades' AS level, ticker, is_crash FROM labelled
       UNION ALL SELECT 'bars' AS level, ticker, is_crash FROM bars),
c AS (SELECT level, ticker, is_crash, count(*) AS rows FROM lv GROUP BY ALL)
SELECT level, ticker, is_crash, rows, rows / sum(rows) OVER (PARTITION BY level, ticker) AS share FROM c"""

WALK_FORWARD_WINDOWS_SQL = "WITH" + _LABELLED + """,
nb AS (SELECT *, CAST(row_number() OVER w - 1 AS INTEGER) AS step,
              lag(bar_ts, 1000) OVER w AS window_start_ts,
              lead(bar_ts) OVER w AS target_ts, lead(is_crash) OVER w AS target_label,
              sum(is_crash) OVER (w ROWS BETWEEN 1000 PRECEDING AND 1 PRECEDING) AS labels
       FROM bars WINDOW w AS (PARTITION BY ticker, session_date ORDER BY bar_ts)),
st AS (SELECT *, coalesce(labels, 0) = 0 AS clean FROM nb WHERE step >= 1000 AND target_ts IS NOT NULL)
SELECT ticker, session_date, step, window_start_ts, target_ts, CAST(target_label AS INTEGER) AS target_label,
       clean, CAST(max(CASE WHEN clean THEN step END) OVER (PARTITION BY ticker, session_date ORDER BY step
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS fit_step
FROM st"""

TICK_FILE_CATALOG_SQL = """
WITH m AS (
  SELECT archive, member, regexp_extract(member, '([^/]*)$', 1) AS file,
         regexp_replace(regexp_extract(archive, '([^/]*)$', 1), '\\.tar$', '') AS ticker, member_size
  FROM archive_members WHERE member_type = 'file'
),
k AS (
  SELECT *, CASE WHEN file LIKE '%.csv.gz' AND file LIKE '%trade%' THEN 'trade'
                 WHEN file LIKE '%.csv.gz' AND file LIKE '%bbo%' THEN 'bbo' END AS kind,
         try_strptime(regexp_extract(file, '^(\\d{4}-\\d{2}-\\d{2})(-|$)', 1), '%Y-%m-%d')::DATE AS file_date
  FROM m
)
SELECT archive, member, file, ticker, kind, file_date, strftime(file_date, '%Y_%m') AS year_month, member_size
FROM k WHERE kind IS NOT NULL AND file_date BETWEEN DATE '2009-12-01' AND DATE '2012-01-01'"""

ARCHIVE_TYPE_COUNTS_SQL = """
WITH f AS (
  SELECT archive, regexp_extract(member, '([^/]*)$', 1) AS name FROM archive_members WHERE member_type = 'file'
),
e AS (SELECT archive, CASE WHEN name LIKE '%.%' THEN lower(regexp_extract(name, '\\.([^.]*)$', 1)) ELSE '' END AS ext
      FROM f)
SELECT ext, count(*) AS members, count(DISTINCT archive) AS archives FROM e GROUP BY ext
UNION ALL
SELECT NULL AS ext, (SELECT count(*) FROM f) AS members, count(DISTINCT archive) AS archives FROM archive_members"""

PARTITION_RAW_TICKS_SQL = """
WITH t AS (
  SELECT 'trade' AS kind, ticker, file, seq, xltime,
         (CASE WHEN isnan(trade_price) THEN NULL ELSE trade_price END IS NOT NULL)::INTEGER
         + (trade_volume IS NOT NULL)::INTEGER AS n_values
  FROM tick_trades
  UNION ALL
  SELECT 'bbo' AS kind, ticker, file, seq, xltime,
         (CASE WHEN isnan(bid_price) THEN NULL ELSE bid_price END IS NOT NULL)::INTEGER
         + (bid_volume IS NOT NULL)::INTEGER
         + (CASE WHEN isnan(ask_price) THEN NULL ELSE ask_price END IS NOT NULL)::INTEGER
         + (ask_volume IS NOT NULL)::INTEGER AS n_values
  FROM tick_quotes
),
s AS (
  SELECT *, make_timestamp(CAST((floor(xltime) - 25569) * 86400000000
            + round((xltime - floor(xltime)) * 86400e6) AS BIGINT)) AS ts FROM t
)
SELECT kind, ticker, strftime(CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE), '%Y_%m') AS year_month,
       file, seq, ts, CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) AS session_date,
       CAST(n_values AS INTEGER) AS n_values
FROM s"""

INTRADAY_SERIES_SQL = "WITH" + _LINES + """
SELECT ticker, ts, timezone('America/New_York', timezone('UTC', ts)) AS local_ts,
       trade_price, trade_volume, bid_price, bid_volume, ask_price, ask_volume
FROM events WHERE ticker = (SELECT min(ticker) FROM tick_trades)"""

_FIRST_SESSION = """(SELECT min(CAST(timezone('America/New_York', timezone('UTC', make_timestamp(CAST(
    (floor(xltime) - 25569) * 86400000000 + round((xltime - floor(xltime)) * 86400e6) AS BIGINT)))) AS DATE))
  FROM tick_trades)"""

RESPONSE_BY_DAY_SQL = "WITH" + _SCANNED + "," + _curve_pairs(1000) + f"""
SELECT ticker, session_date, CAST(tau AS INTEGER) AS tau, count(*) AS n, avg(v) AS r, stddev_pop(v) AS r_std
FROM pairs
WHERE session_date >= {_FIRST_SESSION} AND session_date < {_FIRST_SESSION} + INTERVAL 3 DAY
GROUP BY ALL"""

RESPONSE_HALF_HOUR_MARKS_SQL = "WITH" + _SCANNED + """,
bk AS (SELECT *, row_number() OVER (PARTITION BY ticker, session_date, bucket_start ORDER BY ts) - 1 AS t
       FROM (SELECT *, make_timestamp(epoch_us(ts) // 900000000 * 900000000) AS bucket_start FROM signed)),
""" + _curve_pairs(1000, "ticker, session_date, bucket_start", "bk") + f"""
SELECT ticker, session_date, bucket_start, CAST(tau AS INTEGER) AS tau, count(*) AS n, avg(v) AS r,
       stddev_pop(v) AS r_std
FROM pairs
WHERE session_date = {_FIRST_SESSION} AND epoch_us(bucket_start) % 3600000000 IN (0, 1800000000)
GROUP BY ALL"""

DELIVERY_AUDIT_SQL = """
WITH lines AS (
  SELECT 'trade' AS kind, file, seq, ticker, CASE WHEN NOT isnan(xltime) THEN xltime END AS xltime,
         CASE WHEN NOT isnan(trade_price) THEN trade_price END AS p1, trade_volume AS v1,
         NULL::DOUBLE AS p2, NULL::BIGINT AS v2
  FROM tick_trades
  UNION ALL
  SELECT 'bbo', file, seq, ticker, CASE WHEN NOT isnan(xltime) THEN xltime END,
         CASE WHEN NOT isnan(bid_price) THEN bid_price END, bid_volume,
         CASE WHEN NOT isnan(ask_price) THEN ask_price END, ask_volume
  FROM tick_quotes
),
marked AS (
  SELECT *,
    xltime < max(xltime) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late,
    row_number() OVER w > 1 AND lag(ticker) OVER w IS NOT DISTINCT FROM ticker
      AND lag(xltime) OVER w IS NOT DISTINCT FROM xltime AND lag(p1) OVER w IS NOT DISTINCT FROM p1
      AND lag(v1) OVER w IS NOT DISTINCT FROM v1 AND lag(p2) OVER w IS NOT DISTINCT FROM p2
      AND lag(v2) OVER w IS NOT DISTINCT FROM v2 AS repeated,
    min(file) OVER e <> max(file) OVER e AS resent
  FROM lines
  WINDOW w AS (PARTITION BY kind, file ORDER BY seq), e AS (PARTITION BY kind, ticker, xltime, p1, v1, p2, v2)
),
counted AS (
  SELECT kind, file, count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines,
         count(*) FILTER (WHERE repeated) AS repeated_lines, count(*) FILTER (WHERE resent) AS resent_lines,
         count(*) FILTER (WHERE p1 IS NULL OR (kind = 'bbo' AND p2 IS NULL)) AS unpriced_lines
  FROM marked GROUP BY kind, file
),
names AS (
  SELECT regexp_extract(member, '([^/]*)$', 1) AS file FROM archive_members WHERE member_type = 'file'
),
listed AS (
  SELECT CASE WHEN file LIKE '%trade%' THEN 'trade' ELSE 'bbo' END AS kind, file, count(*) AS members
  FROM names
  WHERE file LIKE '%.csv.gz' AND (file LIKE '%trade%' OR file LIKE '%bbo%')
    AND try_strptime(regexp_extract(file, '^(\\d{4}-\\d{2}-\\d{2})(-|$)', 1), '%Y-%m-%d') IS NOT NULL
  GROUP BY ALL
)
SELECT kind, file, coalesce(members, 0) AS members, coalesce(lines, 0) AS lines,
       CASE WHEN members IS NULL THEN 'unlisted' WHEN lines IS NULL THEN 'empty' ELSE 'ok' END AS status,
       coalesce(late_lines, 0) AS late_lines, coalesce(repeated_lines, 0) AS repeated_lines,
       coalesce(resent_lines, 0) AS resent_lines, coalesce(unpriced_lines, 0) AS unpriced_lines
FROM counted FULL JOIN listed USING (kind, file)"""

SESSION_REPORT_SQL = "WITH" + _SCANNED + """,
standing AS (
  SELECT ticker, session_date, ask_f - bid_f AS spread,
         epoch_us(lead(ts) OVER (PARTITION BY ticker, session_date ORDER BY ts)) - epoch_us(ts) AS us
  FROM scan3
),
spreads AS (
  SELECT ticker, session_date, sum(spread * us) / nullif(sum(us), 0) AS spread
  FROM standing WHERE spread IS NOT NULL GROUP BY ALL
),
closes AS (
  SELECT ticker, session_date, epoch_us(ts) // 300000000 AS bucket, arg_max(trade_price, ts) AS p
  FROM signed GROUP BY ALL
),
changes AS (
  SELECT ticker, session_date, p, lag(p) OVER (PARTITION BY ticker, session_date ORDER BY bucket) AS before FROM closes
),
volatilities AS (
  SELECT ticker, session_date,
         CASE WHEN min(p) > 0 THEN sqrt(coalesce(sum(CASE WHEN p > 0 AND before > 0 THEN ln(p / before) ^ 2 END), 0)) END AS volatility
  FROM changes GROUP BY ALL
),
tops AS (
  SELECT *, coalesce(trade_volume, 0) AS v, max(trade_price) OVER (PARTITION BY ticker, session_date ORDER BY ts) AS top
  FROM signed
),
days AS (
  SELECT ticker, session_date, arg_min(trade_price, ts) AS open, max(trade_price) AS high, min(trade_price) AS low,
         arg_max(trade_price, ts) AS close, count(*) AS trades, sum(v)::BIGINT AS volume,
         sum(trade_price * v) / nullif(sum(v), 0) AS vwap,
         sum(sign * v) / nullif(sum(v) FILTER (WHERE sign <> 0), 0) AS imbalance,
         CASE WHEN min(trade_price) > 0 THEN min(trade_price / top) - 1 END AS max_drop
  FROM tops GROUP BY ALL
)
SELECT ticker, session_date, open, high, low, close, trades, volume, vwap, imbalance, spread, volatility, max_drop
FROM days LEFT JOIN spreads USING (ticker, session_date) LEFT JOIN volatilities USING (ticker, session_date)"""

# Trades with a prevailing mid price, labelled over the 30 minutes before them.
_QUOTED_LABELS = _SCANNED + """,
quoted AS (
  SELECT *, max(mid_price) OVER wr AS hi, min(mid_price) OVER wr AS lo
  FROM scan3 WHERE trade_price IS NOT NULL AND mid_price IS NOT NULL
  WINDOW wr AS (PARTITION BY ticker, session_date ORDER BY ts
                RANGE BETWEEN INTERVAL 1799999999 MICROSECONDS PRECEDING AND CURRENT ROW)
),
quoted_labels AS (
  SELECT ticker, session_date, ts, trade_volume, mid_price,
         CAST(((lo - hi) / hi <= -0.05 AND (hi - lo) / lo >= 0.05) AS INTEGER) AS is_crash
  FROM quoted
)"""

CRASH_EPISODES_SQL = "WITH" + _QUOTED_LABELS + """,
begun AS (
  SELECT *, is_crash = 1 AND lag(is_crash, 1, 0) OVER w = 0 AS begins
  FROM quoted_labels WINDOW w AS (PARTITION BY ticker, session_date ORDER BY ts)
),
numbered_runs AS (
  SELECT *, (count(*) FILTER (WHERE begins) OVER (PARTITION BY ticker, session_date ORDER BY ts))::INTEGER AS episode
  FROM begun
),
episodes AS (
  SELECT ticker, session_date, episode, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS trades,
         coalesce(sum(trade_volume), 0)::BIGINT AS volume
  FROM numbered_runs WHERE is_crash = 1 GROUP BY ALL
),
swings AS (
  SELECT e.ticker, e.session_date, episode, first(mid_price ORDER BY mid_price DESC, ts) AS high_price,
         first(ts ORDER BY mid_price DESC, ts) AS high_ts, first(mid_price ORDER BY mid_price, ts) AS low_price,
         first(ts ORDER BY mid_price, ts) AS low_ts
  FROM episodes e JOIN quoted_labels q ON q.ticker = e.ticker AND q.session_date = e.session_date
    AND q.ts > e.start_ts - INTERVAL 30 MINUTES AND q.ts <= e.end_ts
  GROUP BY ALL
),
last_mids AS (SELECT ticker, session_date, arg_max(mid_price, ts) AS close_price FROM quoted_labels GROUP BY ALL)
SELECT ticker, session_date, episode, start_ts, end_ts, trades, volume, high_price, high_ts, low_price, low_ts,
       CASE WHEN high_ts < low_ts THEN 'fall' ELSE 'rise' END AS direction,
       (high_price - low_price) / high_price AS depth, close_price,
       (close_price - low_price) / (high_price - low_price) AS regained
FROM episodes JOIN swings USING (ticker, session_date, episode) JOIN last_mids USING (ticker, session_date)"""

MARKET_CRASH_TIMELINE_SQL = "WITH" + _QUOTED_LABELS + """,
spans AS (
  SELECT session_date, min(epoch_us(ts)) // 60000000 AS a, max(epoch_us(ts)) // 60000000 AS b
  FROM quoted_labels GROUP BY ALL
),
minutes AS (SELECT session_date, unnest(range(a, b + 1)) AS minute FROM spans),
states AS (
  SELECT m.session_date, minute, ticker, arg_max(is_crash, ts) AS is_crash,
         arg_max(mid_price, ts) / nullif(arg_min(mid_price, ts), 0) - 1 AS change
  FROM minutes m JOIN quoted_labels q ON q.session_date = m.session_date AND epoch_us(q.ts) // 60000000 <= minute
  GROUP BY ALL
)
SELECT session_date, make_timestamp(minute * 60000000) AS minute_start, count(*) AS tickers,
       sum(is_crash)::BIGINT AS in_crash, avg(is_crash) AS crash_share, median(change) AS median_change,
       min(change) AS worst_change, max(change) AS best_change
FROM states GROUP BY session_date, minute"""

CLEAN_TICK_TAPE_SQL = "WITH" + _LINES + """,
tape AS (
  SELECT ticker, session_date, ts, 'trade' AS kind, l.file, l.seq, l.trade_price, l.trade_volume,
         trade_stringflag, trade_rawflag, trade_exchange
  FROM trade_lines l JOIN tick_trades USING (ticker, file, seq)
  UNION ALL BY NAME
  SELECT ticker, session_date, ts, 'bbo' AS kind, l.file, l.seq, l.bid_price, l.bid_volume, l.ask_price, l.ask_volume,
         bid_count, ask_count, bid_exchange, ask_exchange
  FROM quote_lines l JOIN tick_quotes USING (ticker, file, seq)
)
SELECT *, row_number() OVER (PARTITION BY ticker, session_date ORDER BY ts, kind, file, seq) AS position FROM tape"""

QUERY_SQL = {
    "load_trades": LOAD_TRADES_SQL,
    "load_quotes": LOAD_QUOTES_SQL,
    "build_events": EVENTS_SQL,
    "event_table": EVENTS_SQL,
    "export_events_arrow": EVENTS_SQL,
    "prevailing_quote": PREVAILING_QUOTE_SQL,
    "signed_trades": SIGNED_TRADES_SQL,
    "lagged_quote_signs": LAGGED_QUOTE_SIGNS_SQL,
    "fill_trade_quotes": FILL_TRADE_QUOTES_SQL,
    "quote_spread": QUOTE_SPREAD_SQL,
    "trade_counts": TRADE_COUNTS_SQL,
    "counts_by_sign": COUNTS_BY_SIGN_SQL,
    "describe_events": DESCRIBE_EVENTS_SQL,
    "distinct_groups": DISTINCT_GROUPS_SQL,
    "first_events": FIRST_EVENTS_SQL,
    "future_mid": FUTURE_MID_SQL,
    "response_curve": RESPONSE_CURVE_SQL,
    "response_band": RESPONSE_BAND_SQL,
    "response_at_lag": RESPONSE_AT_LAG_SQL,
    "response_curve_complete_rows": RESPONSE_CURVE_COMPLETE_ROWS_SQL,
    "response_curve_fft": RESPONSE_CURVE_FFT_SQL,
    "response_trend": RESPONSE_TREND_SQL,
    "response_ccdf": RESPONSE_CCDF_SQL,
    "response_by_side": RESPONSE_BY_SIDE_SQL,
    "response_by_hour": RESPONSE_BY_HOUR_SQL,
    "response_by_bucket": RESPONSE_BY_BUCKET_SQL,
    "response_by_volume": RESPONSE_BY_VOLUME_SQL,
    "cross_response": CROSS_RESPONSE_SQL,
    "liquidity_timeline": LIQUIDITY_TIMELINE_SQL,
    "crash_response_contrast": CRASH_RESPONSE_CONTRAST_SQL,
    "sign_acf": SIGN_ACF_SQL,
    "sign_acf_by_hour": SIGN_ACF_BY_HOUR_SQL,
    "crash_labels": CRASH_LABELS_SQL,
    "crash_days": CRASH_DAYS_SQL,
    "time_bars": TIME_BARS_SQL,
    "label_shares": LABEL_SHARES_SQL,
    "walk_forward_windows": WALK_FORWARD_WINDOWS_SQL,
    "partition_raw_ticks": PARTITION_RAW_TICKS_SQL,
    "intraday_series": INTRADAY_SERIES_SQL,
    "response_by_day": RESPONSE_BY_DAY_SQL,
    "response_half_hour_marks": RESPONSE_HALF_HOUR_MARKS_SQL,
    "tick_file_catalog": TICK_FILE_CATALOG_SQL,
    "archive_type_counts": ARCHIVE_TYPE_COUNTS_SQL,
    "crash_episodes": CRASH_EPISODES_SQL,
    "market_crash_timeline": MARKET_CRASH_TIMELINE_SQL,
    "clean_tick_tape": CLEAN_TICK_TAPE_SQL,
    "delivery_audit": DELIVERY_AUDIT_SQL,
    "session_report": SESSION_REPORT_SQL,
}
