"""Reports on trading venues: execution cost and time at the best price."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import venues
from tickframe.operators.dedup import latest_quotes, latest_trades
from tickframe.sources.tables import read_quotes, read_trades
from tickframe.sources.workspace import published_result, scratch_tables


def execution_cost_report(spark: SparkSession, root: str, later_seconds: int = 300) -> DataFrame:
    """Per date, symbol and venue: spread, effective spread, and the price move ``later_seconds`` after trades."""
    with scratch_tables(spark, "execution_cost_report") as keep:
        quotes = keep(latest_quotes(read_quotes(spark, root)).select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb",
                                                                     "bid_pr", "ask_pr"), "quotes")
        trades = keep(latest_trades(read_trades(spark, root)), "trades")
        return published_result(venues.execution_costs(trades, quotes, later_seconds), "execution_cost_report")


def venue_time_at_best(spark: SparkSession, root: str) -> DataFrame:
    """Per date, symbol and venue: how long it shows the best bid and the best ask."""
    with scratch_tables(spark, "venue_time_at_best") as keep:
        quotes = keep(latest_quotes(read_quotes(spark, root)), "quotes")
        return published_result(venues.time_at_best(quotes), "venue_time_at_best")


_REDUCED_QUOTES = """q AS (
  SELECT * FROM quote_ticks
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
                             ORDER BY arrival_tm DESC NULLS LAST, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
                                      ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) = 1)"""

# Reference SQL (DuckDB) for execution cost: both quotes by ranking every earlier one.
EXECUTION_COST_REPORT_SQL = f"""
WITH {_REDUCED_QUOTES},
t AS (
  SELECT * FROM trade_ticks
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
                             ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST) = 1),
p AS (
  SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, t.trade_pr, q.bid_pr, q.ask_pr
  FROM t JOIN q USING (trade_dt, symbol, exchange)
  WHERE t.event_tm IS NOT NULL AND t.trade_pr > 0
    AND (q.event_tm IS NULL OR q.event_tm < t.event_tm OR (q.event_tm = t.event_tm AND q.event_seq_nb < t.event_seq_nb))
  QUALIFY row_number() OVER (PARTITION BY t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb
                             ORDER BY q.event_tm DESC NULLS LAST, q.event_seq_nb DESC) = 1),
v AS (SELECT *, (bid_pr + ask_pr)::DOUBLE / 2 AS mid, sign(2 * trade_pr - bid_pr - ask_pr) AS side FROM p WHERE 0 < bid_pr AND bid_pr <= ask_pr),
l AS (
  SELECT v.*, CASE WHEN 0 < q.bid_pr AND q.bid_pr <= q.ask_pr THEN (q.bid_pr + q.ask_pr)::DOUBLE / 2 END AS later_mid
  FROM v JOIN q ON v.trade_dt = q.trade_dt AND v.symbol = q.symbol AND v.exchange = q.exchange
   AND (q.event_tm IS NULL OR q.event_tm <= v.event_tm + INTERVAL 300 SECOND)
  QUALIFY row_number() OVER (PARTITION BY v.trade_dt, v.symbol, v.exchange, v.event_tm, v.event_seq_nb
                             ORDER BY q.event_tm DESC NULLS LAST, q.event_seq_nb DESC) = 1)
SELECT trade_dt, symbol, exchange, count(*) AS trades, count(*) FILTER (side = 1) AS buys, count(*) FILTER (side = -1) AS sells,
       avg(10000 * (ask_pr - bid_pr)::DOUBLE / mid) AS quoted_bps, avg(20000 * abs(trade_pr::DOUBLE - mid) / mid) AS effective_bps,
       avg(20000 * side * (later_mid - mid) / mid) AS impact_bps
FROM l GROUP BY ALL
"""

# Reference SQL (DuckDB) for time at best: every venue's latest quote at every
# moment of the symbol, found by joining all earlier quotes.
VENUE_TIME_AT_BEST_SQL = f"""
WITH {_REDUCED_QUOTES},
m AS (
  SELECT trade_dt, symbol, event_tm AS moment, lead(event_tm, 1, event_tm) OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm) AS until
  FROM (SELECT DISTINCT trade_dt, symbol, event_tm FROM q WHERE event_tm IS NOT NULL)),
s AS (
  SELECT m.trade_dt, m.symbol, q.exchange, moment, epoch_us(until) - epoch_us(moment) AS lasts,
         CASE WHEN bid_pr > 0 THEN bid_pr END AS bid, CASE WHEN ask_pr > 0 THEN ask_pr END AS ask
  FROM m JOIN q ON m.trade_dt = q.trade_dt AND m.symbol = q.symbol AND q.event_tm <= moment
  QUALIFY row_number() OVER (PARTITION BY m.trade_dt, m.symbol, q.exchange, moment ORDER BY q.event_tm DESC, q.event_seq_nb DESC) = 1),
b AS (SELECT *, max(bid) OVER w AS best_bid, min(ask) OVER w AS best_ask FROM s WINDOW w AS (PARTITION BY trade_dt, symbol, moment)),
g AS (
  SELECT trade_dt, symbol, exchange, sum(lasts)::BIGINT AS quoted_us, coalesce(sum(lasts) FILTER (bid = best_bid), 0)::BIGINT AS best_bid_us,
         coalesce(sum(lasts) FILTER (ask = best_ask), 0)::BIGINT AS best_ask_us
  FROM b GROUP BY ALL)
SELECT *, CASE WHEN quoted_us > 0 THEN best_bid_us / quoted_us END AS best_bid_share,
       CASE WHEN quoted_us > 0 THEN best_ask_us / quoted_us END AS best_ask_share
FROM g
"""
