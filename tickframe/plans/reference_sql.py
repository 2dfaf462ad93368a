"""Reference SQL (DuckDB dialect) for the reports, used by the tests as oracles.

Each statement restates a report's definition in plain SQL over views named
after the tables (``trade_ticks``, ``quote_ticks``, ``staged_events``,
``csv_feed_lines``, ``json_feed_lines``, ``job_status_updates``), using
different formulations where possible (self-joins and ranking instead of the
bucketed windows of the Spark plans).
"""

from tickframe.plans.analytics import QUOTE_TRADE_ANALYTICS_SQL
from tickframe.plans.series import MOVING_AVERAGE_30M_SQL

# Trades and quotes reduced to one row per event key.
_T = """t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
      ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST) AS rn
    FROM trade_ticks) WHERE rn = 1)"""
_Q = """q AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
      ORDER BY arrival_tm DESC NULLS LAST, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
               ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) AS rn
    FROM quote_ticks) WHERE rn = 1)"""
# Distinct staged T and Q rows: the versions of each event key.
_V = """v AS (
  SELECT DISTINCT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
         trade_pr, bid_pr, bid_size, ask_pr, ask_size
  FROM staged_events WHERE partition IN ('T', 'Q'))"""
# Daily bars of the reduced trades.
_BARS = """bars AS (
  SELECT trade_dt, symbol, exchange,
         arg_min(trade_pr, (event_tm, event_seq_nb)) FILTER (WHERE event_tm IS NOT NULL) AS open_pr,
         max(trade_pr) AS high_pr, min(trade_pr) AS low_pr,
         arg_max(trade_pr, (event_tm, event_seq_nb)) FILTER (WHERE event_tm IS NOT NULL) AS close_pr,
         count(*) AS trades, count(event_tm) AS timed
  FROM t GROUP BY ALL)"""
# The white space stripped from symbols: Python's str.isspace() set.
_WS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}]")

DISTINCT_TRADE_DATES_SQL = """
SELECT rec_type, trade_dt, count(*) AS rows FROM staged_events
WHERE partition IN ('T', 'Q') AND trade_dt IS NOT NULL GROUP BY ALL
"""

CORRECTION_AUDIT_SQL = f"""
WITH {_V},
p AS (SELECT *, CASE WHEN rec_type = 'T' THEN trade_pr ELSE bid_pr END AS pr FROM v),
g AS (
  SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, count(*) AS versions,
         min(arrival_tm) AS first_arrival_tm, max(arrival_tm) AS last_arrival_tm
  FROM p GROUP BY ALL HAVING count(*) >= 2),
f AS (
  SELECT *, row_number() OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
                               ORDER BY arrival_tm ASC NULLS FIRST, pr ASC NULLS FIRST) AS k1,
            row_number() OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
                               ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST,
                                        bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
                                        ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) AS k2
  FROM p)
SELECT g.*, a.pr AS first_pr, b.pr AS final_pr, a.pr IS DISTINCT FROM b.pr AS price_changed
FROM g
JOIN f a ON a.k1 = 1 AND a.rec_type IS NOT DISTINCT FROM g.rec_type AND a.trade_dt IS NOT DISTINCT FROM g.trade_dt
  AND a.symbol IS NOT DISTINCT FROM g.symbol AND a.exchange IS NOT DISTINCT FROM g.exchange
  AND a.event_tm IS NOT DISTINCT FROM g.event_tm AND a.event_seq_nb IS NOT DISTINCT FROM g.event_seq_nb
JOIN f b ON b.k2 = 1 AND b.rec_type IS NOT DISTINCT FROM g.rec_type AND b.trade_dt IS NOT DISTINCT FROM g.trade_dt
  AND b.symbol IS NOT DISTINCT FROM g.symbol AND b.exchange IS NOT DISTINCT FROM g.exchange
  AND b.event_tm IS NOT DISTINCT FROM g.event_tm AND b.event_seq_nb IS NOT DISTINCT FROM g.event_seq_nb
"""

CORRECTION_RATE_BY_SYMBOL_SQL = f"""
WITH {_V},
k AS (SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, count(*) AS n FROM v GROUP BY ALL)
SELECT trade_dt, symbol, rec_type, count(*) AS events, count(*) FILTER (WHERE n >= 2) AS corrected,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS rate
FROM k WHERE trade_dt IS NOT NULL GROUP BY ALL
"""

AMBIGUOUS_CORRECTIONS_SQL = f"""
WITH {_V},
m AS (
  SELECT *, max(arrival_tm) OVER w AS top, count(*) OVER w AS versions, count(arrival_tm) OVER w AS timed
  FROM v WINDOW w AS (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb))
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, top AS arrival_tm,
       count(*) AS tied_versions, any_value(versions) AS versions
FROM m WHERE arrival_tm = top OR (timed = 0)
GROUP BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, top
HAVING count(*) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT rec_type, trade_dt, count(*) AS rows,
       count(*) FILTER (WHERE event_tm IS NOT NULL AND arrival_tm IS NOT NULL) AS timed,
       count(*) FILTER (WHERE CAST(arrival_tm AS DATE) > trade_dt) AS late_rows,
       max(floor(epoch_us(arrival_tm) / 1e6 - epoch_us(event_tm) / 1e6)::BIGINT)
         FILTER (WHERE event_tm IS NOT NULL AND arrival_tm IS NOT NULL) AS max_lag_seconds,
       count(*) FILTER (WHERE arrival_tm < event_tm) AS negative_lag_rows
FROM staged_events WHERE partition IN ('T', 'Q') AND trade_dt IS NOT NULL GROUP BY ALL
"""

APPROX_HEAVY_HITTER_SYMBOLS_SQL = """
WITH r AS (SELECT symbol FROM staged_events WHERE partition IN ('T', 'Q'))
SELECT symbol, count(*) AS approx_rows FROM r GROUP BY ALL
HAVING count(*) > 0.01 * (SELECT count(*) FROM r)
"""

DAILY_EVENT_COUNTS_SQL = f"""
WITH {_T}, {_Q},
raw AS (SELECT trade_dt, symbol, exchange FROM trade_ticks UNION ALL
        SELECT trade_dt, symbol, exchange FROM quote_ticks),
tc AS (SELECT trade_dt, symbol, exchange, count(*) AS n FROM t GROUP BY ALL),
qc AS (SELECT trade_dt, symbol, exchange, count(*) AS n FROM q GROUP BY ALL),
rc AS (SELECT trade_dt, symbol, exchange, count(*) AS n FROM raw GROUP BY ALL)
SELECT rc.trade_dt, rc.symbol, rc.exchange, coalesce(tc.n, 0) AS trades, coalesce(qc.n, 0) AS quotes,
       rc.n - coalesce(tc.n, 0) - coalesce(qc.n, 0) AS repeated_rows
FROM rc LEFT JOIN tc USING (trade_dt, symbol, exchange) LEFT JOIN qc USING (trade_dt, symbol, exchange)
"""

ZERO_PRICE_EVENTS_SQL = f"""
WITH {_T}, {_Q}
SELECT 'T' AS rec_type, trade_dt, symbol, exchange, count(*) AS events FROM t WHERE trade_pr = 0 GROUP BY ALL
UNION ALL
SELECT 'Q', trade_dt, symbol, exchange, count(*) FROM q WHERE bid_pr = 0 OR ask_pr = 0 GROUP BY ALL
"""

CROSSED_QUOTES_SQL = f"""
WITH {_Q}
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_pr, ask_pr,
       CASE WHEN bid_pr > ask_pr THEN 'crossed' ELSE 'locked' END AS state
FROM q WHERE bid_pr > 0 AND ask_pr > 0 AND bid_pr >= ask_pr
"""

QUOTE_SPREAD_SUMMARY_SQL = f"""
WITH {_Q}
SELECT trade_dt, symbol, exchange, count(*) AS quotes,
       CAST(min(ask_pr - bid_pr) AS DECIMAL(19,4)) AS min_spread,
       CAST(max(ask_pr - bid_pr) AS DECIMAL(19,4)) AS max_spread,
       avg(ask_pr - bid_pr)::DOUBLE AS avg_spread,
       avg(10000 * (ask_pr - bid_pr)::DOUBLE / ((ask_pr::DOUBLE + bid_pr::DOUBLE) / 2)) AS avg_spread_bps
FROM q WHERE bid_pr > 0 AND ask_pr > 0 AND ask_pr >= bid_pr GROUP BY ALL
"""

SEQUENCE_GAP_REPORT_SQL = """
WITH s AS (SELECT DISTINCT trade_dt, event_seq_nb FROM (
  SELECT trade_dt, event_seq_nb FROM trade_ticks UNION ALL SELECT trade_dt, event_seq_nb FROM quote_ticks))
SELECT trade_dt, min(event_seq_nb) AS min_seq, max(event_seq_nb) AS max_seq,
       count(event_seq_nb) AS distinct_seqs,
       max(event_seq_nb)::BIGINT - min(event_seq_nb) + 1 - count(event_seq_nb) AS missing
FROM s GROUP BY ALL
"""

TOP_SYMBOLS_BY_ACTIVITY_SQL = f"""
WITH {_T},
c AS (SELECT trade_dt, symbol, count(*) AS trades FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY trade_dt ORDER BY trades DESC, symbol ASC) AS rank FROM c)
SELECT trade_dt, rank::INTEGER AS rank, symbol, trades FROM r WHERE rank <= 10
"""

TRADE_BURST_SESSIONS_SQL = f"""
WITH {_T},
o AS (SELECT *, lag(event_tm) OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm) AS prev
      FROM t WHERE event_tm IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_tm) - epoch_us(prev) > 60000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT trade_dt, symbol, min(event_tm) AS session_start, max(event_tm) AS session_end,
       count(*) AS trades, max(trade_pr) AS high_pr, min(trade_pr) AS low_pr
FROM s GROUP BY trade_dt, symbol, sid
"""

DAILY_TRADE_BARS_SQL = f"""
WITH {_T}, {_BARS}
SELECT * FROM bars
"""

MINUTE_TRADE_BARS_SQL = f"""
WITH {_T}
SELECT trade_dt, symbol, date_trunc('minute', event_tm) AS minute,
       arg_min(trade_pr, (event_tm, event_seq_nb)) AS open_pr, max(trade_pr) AS high_pr,
       min(trade_pr) AS low_pr, arg_max(trade_pr, (event_tm, event_seq_nb)) AS close_pr,
       count(*) AS trades
FROM t WHERE event_tm IS NOT NULL GROUP BY ALL
"""

DAILY_CLOSE_RETURNS_SQL = f"""
WITH {_T}, {_BARS},
c AS (SELECT trade_dt, symbol, exchange, close_pr FROM bars WHERE close_pr IS NOT NULL),
p AS (
  SELECT a.trade_dt, a.symbol, a.exchange, a.close_pr, b.trade_dt AS prev_dt, b.close_pr AS prev_close_pr,
         row_number() OVER (PARTITION BY a.trade_dt, a.symbol, a.exchange ORDER BY b.trade_dt DESC) AS k
  FROM c a JOIN c b ON a.symbol = b.symbol AND a.exchange = b.exchange AND b.trade_dt < a.trade_dt)
SELECT trade_dt, symbol, exchange, prev_dt, close_pr, prev_close_pr,
       CASE WHEN prev_close_pr <> 0 THEN close_pr::DOUBLE / prev_close_pr::DOUBLE - 1 END AS ret
FROM p WHERE k = 1
"""

LAST_KNOWN_CLOSE_SQL = f"""
WITH {_T}, {_BARS},
c AS (SELECT trade_dt, symbol, exchange, close_pr FROM bars WHERE close_pr IS NOT NULL),
d AS (SELECT DISTINCT trade_dt, symbol, exchange FROM (
        SELECT trade_dt, symbol, exchange FROM trade_ticks UNION ALL
        SELECT trade_dt, symbol, exchange FROM quote_ticks)),
p AS (
  SELECT d.trade_dt, d.symbol, d.exchange, c.trade_dt AS close_dt, c.close_pr,
         row_number() OVER (PARTITION BY d.trade_dt, d.symbol, d.exchange ORDER BY c.trade_dt DESC) AS k
  FROM d JOIN c ON d.symbol = c.symbol AND d.exchange = c.exchange AND c.trade_dt < d.trade_dt)
SELECT trade_dt, symbol, exchange, close_dt, close_pr FROM p WHERE k = 1
"""

CROSS_VENUE_TRADE_DISPERSION_SQL = f"""
WITH {_T}
SELECT trade_dt, symbol, date_trunc('second', event_tm) AS second, count(DISTINCT exchange) AS exchanges,
       count(*) AS trades, CAST(max(trade_pr) - min(trade_pr) AS DECIMAL(19,4)) AS dispersion
FROM t WHERE event_tm IS NOT NULL GROUP BY ALL HAVING count(DISTINCT exchange) >= 2
"""

SYMBOL_SPELLING_VARIANTS_SQL = f"""
WITH s AS (SELECT symbol FROM trade_ticks UNION ALL SELECT symbol FROM quote_ticks),
c AS (SELECT symbol, upper(regexp_replace(symbol, '^{_WS}+|{_WS}+$', '', 'g')) AS canonical_symbol FROM s)
SELECT canonical_symbol, count(DISTINCT symbol) AS spellings, count(*) AS rows
FROM c GROUP BY ALL HAVING count(DISTINCT symbol) >= 2
"""

APPROX_DISTINCT_SYMBOLS_SQL = """
SELECT trade_dt, count(DISTINCT symbol) AS symbols_approx FROM (
  SELECT trade_dt, symbol FROM trade_ticks UNION ALL SELECT trade_dt, symbol FROM quote_ticks)
GROUP BY ALL
"""

PREVAILING_QUOTE_FOR_TRADES_SQL = f"""
WITH {_T}, {_Q},
m AS (
  SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, t.trade_pr,
         q.bid_pr, q.ask_pr, q.event_tm AS quote_event_tm, q.event_seq_nb AS quote_event_seq_nb,
         row_number() OVER (PARTITION BY t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb
                            ORDER BY q.event_tm DESC NULLS LAST, q.event_seq_nb DESC NULLS LAST) AS k
  FROM t LEFT JOIN q
    ON t.trade_dt = q.trade_dt AND t.symbol = q.symbol AND t.exchange = q.exchange
   AND (q.event_tm IS NULL AND (t.event_tm IS NOT NULL OR q.event_seq_nb < t.event_seq_nb)
        OR q.event_tm < t.event_tm
        OR (q.event_tm = t.event_tm AND q.event_seq_nb < t.event_seq_nb)))
SELECT * EXCLUDE (k) FROM m WHERE k = 1
"""

CONSOLIDATED_BEST_QUOTE_SQL = f"""
WITH {_Q},
pairs AS (
  SELECT a.trade_dt, a.symbol, a.exchange, a.event_tm, a.event_seq_nb, b.exchange AS venue,
         b.bid_pr, b.ask_pr,
         row_number() OVER (PARTITION BY a.trade_dt, a.symbol, a.exchange, a.event_tm, a.event_seq_nb, b.exchange
                            ORDER BY b.event_tm DESC NULLS LAST, b.event_seq_nb DESC) AS k
  FROM q a JOIN q b ON a.trade_dt = b.trade_dt AND a.symbol = b.symbol
   AND (b.event_tm IS NULL AND (a.event_tm IS NOT NULL OR b.event_seq_nb <= a.event_seq_nb)
        OR b.event_tm < a.event_tm
        OR (b.event_tm = a.event_tm AND b.event_seq_nb <= a.event_seq_nb))),
g AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb,
         max(bid_pr) FILTER (WHERE bid_pr > 0) AS best_bid_pr,
         min(ask_pr) FILTER (WHERE ask_pr > 0) AS best_ask_pr, count(*)::INTEGER AS exchanges
  FROM pairs WHERE k = 1 GROUP BY ALL)
SELECT *, best_bid_pr > best_ask_pr AS crossed FROM g
"""

JOB_STATUS_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT * FROM job_status_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY updated_time DESC,
        CASE status WHEN 'failed' THEN 3 WHEN 'success' THEN 2 WHEN 'running' THEN 1 ELSE 0 END DESC) AS k
      FROM d)
SELECT job_id, regexp_extract(job_id, '^(.*)_([^_]*)$', 1) AS job_name,
       TRY_CAST(regexp_extract(job_id, '^(.*)_([^_]*)$', 2) AS DATE) AS run_date, status, updated_time
FROM r WHERE k = 1
"""

JOB_RUN_HISTORY_SQL = f"""
WITH u AS ({JOB_STATUS_UPSERT_SQL}),
d AS (SELECT DISTINCT * FROM job_status_updates)
SELECT d.job_id, count(*) FILTER (WHERE d.status = 'running') AS attempts,
       count(*) FILTER (WHERE d.status = 'failed') AS failures, any_value(u.status) AS final_status,
       min(d.updated_time) FILTER (WHERE d.status = 'running') AS first_start,
       max(d.updated_time) AS last_update,
       floor((epoch_us(max(d.updated_time)) - epoch_us(min(d.updated_time) FILTER (WHERE d.status = 'running')))
             / 1e6)::BIGINT AS elapsed_seconds,
       any_value(u.status) = 'running' AS unfinished
FROM d JOIN u USING (job_id) GROUP BY d.job_id
"""

MERGED_TRADES_SQL = """
WITH u AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, 0 AS src FROM trade_ticks
  UNION ALL
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, 1 FROM staged_events
  WHERE partition = 'T'),
r AS (SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC NULLS LAST, src DESC, trade_pr DESC NULLS LAST) AS k FROM u)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM r WHERE k = 1
"""

MERGED_QUOTES_SQL = """
WITH u AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size,
         0 AS src FROM quote_ticks
  UNION ALL
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size, 1
  FROM staged_events WHERE partition = 'Q'),
r AS (SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
        ORDER BY arrival_tm DESC NULLS LAST, src DESC, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
                 ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) AS k FROM u)
SELECT * EXCLUDE (src, k) FROM r WHERE k = 1
"""

END_OF_DAY_TRADE_LOAD_SQL = """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
      ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST) AS k
  FROM staged_events WHERE partition = 'T') WHERE k = 1
"""

END_OF_DAY_QUOTE_LOAD_SQL = """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
      ORDER BY arrival_tm DESC NULLS LAST, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
               ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) AS k
  FROM staged_events WHERE partition = 'Q') WHERE k = 1
"""

DUPLICATE_FEED_LINES_SQL = """
SELECT source, value, count(*) AS copies, count(DISTINCT file_path) AS files, min(line_id) AS first_line_id
FROM (SELECT 'csv' AS source, * FROM csv_feed_lines UNION ALL SELECT 'json', * FROM json_feed_lines)
GROUP BY ALL HAVING count(*) >= 2
"""

# Both corrected tables of the end-of-day load as one table of published events.
PUBLISHED_FROM_STAGING_SQL = f"""
SELECT 'T' AS rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       NULL::DECIMAL(18,4) AS bid_pr, NULL::INTEGER AS bid_size, NULL::DECIMAL(18,4) AS ask_pr,
       NULL::INTEGER AS ask_size, trade_pr
FROM ({END_OF_DAY_TRADE_LOAD_SQL})
UNION ALL
SELECT 'Q', trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr,
       ask_size, NULL::DECIMAL(18,4)
FROM ({END_OF_DAY_QUOTE_LOAD_SQL})
"""


# The statements below build on the trailing-average and analytics statements.
_MA = MOVING_AVERAGE_30M_SQL.strip()
_ANALYTICS = QUOTE_TRADE_ANALYTICS_SQL.strip()

# Each trade's distance from its trailing average.
TRADE_DEVIATION_FROM_AVERAGE_SQL = f"""
WITH ma AS ({_MA})
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr, mov_avg_pr,
       CAST(trade_pr - mov_avg_pr AS DECIMAL(23,8)) AS deviation,
       CASE WHEN mov_avg_pr <> 0 THEN 10000 * (trade_pr - mov_avg_pr)::DOUBLE / mov_avg_pr::DOUBLE END
         AS deviation_bps
FROM ma
"""

# Completeness of the analytical rows per date.
ANALYTICS_COVERAGE_REPORT_SQL = f"""
WITH a AS ({_ANALYTICS})
SELECT trade_dt, count(*) AS quotes, count(*) FILTER (WHERE last_trade_pr IS NULL) AS no_trade,
       count(*) FILTER (WHERE close_pr IS NULL) AS no_close, count(DISTINCT symbol) AS symbols,
       avg(abs(bid_pr_mv))::DOUBLE AS avg_abs_bid_move
FROM a GROUP BY ALL
"""

# Trades with their own price and average, quotes with those of the as-of trade.
FORWARD_FILL_TRADE_STATE_SQL = f"""
WITH ma AS ({_MA}),
{_Q},
m AS (
  SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb,
         ma.trade_pr AS last_trade_pr, ma.mov_avg_pr AS last_mov_avg_pr,
         row_number() OVER (
           PARTITION BY q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb
           ORDER BY ma.event_tm DESC NULLS LAST, ma.event_seq_nb DESC NULLS LAST) AS k
  FROM q LEFT JOIN ma
    ON q.trade_dt = ma.trade_dt AND q.symbol = ma.symbol AND q.exchange = ma.exchange
   AND (ma.event_tm IS NULL AND (q.event_tm IS NOT NULL OR ma.event_seq_nb <= q.event_seq_nb)
        OR ma.event_tm < q.event_tm
        OR (ma.event_tm = q.event_tm AND ma.event_seq_nb <= q.event_seq_nb)))
SELECT 'T' AS rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr AS last_trade_pr,
       mov_avg_pr AS last_mov_avg_pr FROM ma
UNION ALL
SELECT 'Q', trade_dt, symbol, exchange, event_tm, event_seq_nb, last_trade_pr, last_mov_avg_pr
FROM m WHERE k = 1
"""

RESTATED_DAILY_BARS_SQL = """
WITH s AS (SELECT *, arrival_tm IS NULL OR arrival_tm < trade_dt + INTERVAL 1 DAY AS in_time
           FROM staged_events WHERE partition = 'T' AND trade_dt IS NOT NULL),
a AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
                                                 ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST) = 1),
b AS (SELECT * FROM s WHERE in_time QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
                                                               ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST) = 1),
bars AS (
  SELECT view, trade_dt, symbol, exchange, count(*) AS trades, max(trade_pr) AS high, min(trade_pr) AS low
  FROM (SELECT 'final' AS view, * FROM a UNION ALL SELECT 'first', * FROM b) GROUP BY ALL),
closes AS (
  SELECT view, trade_dt, symbol, exchange, trade_pr AS close
  FROM (SELECT 'final' AS view, * FROM a UNION ALL SELECT 'first', * FROM b) WHERE event_tm IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY view, trade_dt, symbol, exchange
                             ORDER BY event_tm DESC, event_seq_nb DESC NULLS LAST, trade_pr DESC NULLS LAST) = 1),
j AS (
  SELECT b.*, c.close FROM bars b LEFT JOIN closes c
    ON b.view = c.view AND b.trade_dt = c.trade_dt AND b.symbol IS NOT DISTINCT FROM c.symbol AND b.exchange IS NOT DISTINCT FROM c.exchange)
SELECT f.trade_dt, f.symbol, f.exchange, coalesce(o.trades, 0) AS first_trades, f.trades AS final_trades, o.high AS first_high_pr,
       f.high AS final_high_pr, o.low AS first_low_pr, f.low AS final_low_pr, o.close AS first_close_pr, f.close AS final_close_pr,
       coalesce(o.trades, 0) <> f.trades OR o.high IS DISTINCT FROM f.high OR o.low IS DISTINCT FROM f.low
       OR o.close IS DISTINCT FROM f.close AS restated
FROM (SELECT * FROM j WHERE view = 'final') f LEFT JOIN (SELECT * FROM j WHERE view = 'first') o
  ON f.trade_dt = o.trade_dt AND f.symbol IS NOT DISTINCT FROM o.symbol AND f.exchange IS NOT DISTINCT FROM o.exchange
"""
