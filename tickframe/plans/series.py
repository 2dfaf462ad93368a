"""Per-series reports on the published tables: averages, closes, as-of matches."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickframe.operators.dedup import latest_quotes, latest_trades
from tickframe.operators.market import prior_day_close as closes_of_previous_day
from tickframe.operators.timeseries import asof_backward
from tickframe.plans.analytics import trades_with_average
from tickframe.schema import EVENT_KEY, SERIES_KEY
from tickframe.sources.tables import read_quotes, read_trades
from tickframe.sources.workspace import published_result, scratch_tables

# Reference SQL (DuckDB) for the trailing average: a self-join over the frame
# and the exact half-up mean in units of 1e-8.
MOVING_AVERAGE_30M_SQL = """
WITH t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
      ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST) AS rn
    FROM trade_ticks) WHERE rn = 1),
s AS (SELECT *, floor(epoch_us(event_tm) / 1000000)::BIGINT AS sec FROM t),
f AS (
  SELECT a.trade_dt, a.symbol, a.exchange, a.event_tm, a.event_seq_nb, a.trade_pr,
         (sum(b.trade_pr) * 10000)::HUGEINT AS su, count(b.trade_pr)::HUGEINT AS n
  FROM s a JOIN s b
    ON a.trade_dt = b.trade_dt AND a.symbol = b.symbol
   AND ((a.sec IS NULL AND b.sec IS NULL) OR (b.sec BETWEEN a.sec - 1800 AND a.sec))
  GROUP BY ALL)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
       CAST(CAST(sign(su) * ((2 * abs(su) * 10000 + n) // (2 * n)) AS DECIMAL(28,0))
            * CAST(0.00000001 AS DECIMAL(10,8)) AS DECIMAL(22,8)) AS mov_avg_pr
FROM f
"""

# Reference SQL (DuckDB) for the close of the previous calendar day.
PRIOR_DAY_CLOSE_SQL = """
WITH t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
      ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST) AS rn
    FROM trade_ticks) WHERE rn = 1),
l AS (
  SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol, exchange
      ORDER BY event_tm DESC NULLS LAST, event_seq_nb DESC) AS k FROM t)
SELECT CAST(trade_dt + INTERVAL 1 DAY AS DATE) AS trade_dt, symbol, exchange,
       trade_dt AS close_dt, trade_pr AS close_pr
FROM l WHERE k = 1
"""

# Reference SQL (DuckDB) for the backward as-of match of quotes to trades.
ASOF_JOIN_QUOTES_TRADES_SQL = """
WITH t AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
      ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST) AS rn
    FROM trade_ticks) WHERE rn = 1),
q AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
      ORDER BY arrival_tm DESC NULLS LAST, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
               ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) AS rn
    FROM quote_ticks) WHERE rn = 1),
m AS (
  SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb,
         t.event_tm AS trade_event_tm, t.event_seq_nb AS trade_event_seq_nb, t.trade_pr,
         row_number() OVER (
           PARTITION BY q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb
           ORDER BY t.event_tm DESC NULLS LAST, t.event_seq_nb DESC NULLS LAST) AS k
  FROM q LEFT JOIN t
    ON q.trade_dt = t.trade_dt AND q.symbol = t.symbol AND q.exchange = t.exchange
   AND (t.event_tm IS NULL AND (q.event_tm IS NOT NULL OR t.event_seq_nb <= q.event_seq_nb)
        OR t.event_tm < q.event_tm
        OR (t.event_tm = q.event_tm AND t.event_seq_nb <= q.event_seq_nb)))
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_event_tm, trade_event_seq_nb,
       trade_pr AS last_trade_pr
FROM m WHERE k = 1
"""


def moving_average_30m(spark: SparkSession, root: str) -> DataFrame:
    """Each corrected trade with the mean trade price of its symbol over the
    trailing 30 minutes (all venues, same date, whole seconds, both ends in)."""
    t = trades_with_average(latest_trades(read_trades(spark, root)))
    return t.select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr", "mov_avg_pr")


def prior_day_close(spark: SparkSession, root: str) -> DataFrame:
    """For each date, symbol and venue: the last trade price of the previous calendar day."""
    return closes_of_previous_day(latest_trades(read_trades(spark, root)))


def asof_join_quotes_trades(spark: SparkSession, root: str) -> DataFrame:
    """Each corrected quote with the latest trade at or before it on its date, symbol and venue."""
    with scratch_tables(spark, "asof_join_quotes_trades") as keep:
        t = keep(latest_trades(read_trades(spark, root)).select(*EVENT_KEY, "trade_pr"), "trades")
        q = keep(latest_quotes(read_quotes(spark, root)).select(*EVENT_KEY), "quotes")
        m = asof_backward(q, t, by=SERIES_KEY, order=["event_tm", "event_seq_nb"], values=["trade_pr"],
                          out="_trade", right_first_on_tie=True)
        return published_result(m.select(
            *EVENT_KEY, F.col("_trade.event_tm").alias("trade_event_tm"),
            F.col("_trade.event_seq_nb").alias("trade_event_seq_nb"),
            F.col("_trade.trade_pr").alias("last_trade_pr")), "asof_join_quotes_trades")


def forward_fill_trade_state(spark: SparkSession, root: str) -> DataFrame:
    """Trades and quotes on one timeline per series, each carrying the last
    trade price and that trade's 30-minute average (a trade carries its own)."""
    with scratch_tables(spark, "forward_fill_trade_state") as keep:
        t = keep(trades_with_average(keep(latest_trades(read_trades(spark, root)), "trades")), "averages")
        q = keep(latest_quotes(read_quotes(spark, root)).select(*EVENT_KEY), "quotes")
        m = asof_backward(q, t, by=SERIES_KEY, order=["event_tm", "event_seq_nb"],
                          values=["trade_pr", "mov_avg_pr"], out="_trade", right_first_on_tie=True)
        quotes_filled = m.select(F.lit("Q").alias("rec_type"), *EVENT_KEY,
                                 F.col("_trade.trade_pr").alias("last_trade_pr"),
                                 F.col("_trade.mov_avg_pr").alias("last_mov_avg_pr"))
        trades_filled = t.select(F.lit("T").alias("rec_type"), *EVENT_KEY,
                                 F.col("trade_pr").alias("last_trade_pr"),
                                 F.col("mov_avg_pr").alias("last_mov_avg_pr"))
        return published_result(trades_filled.unionByName(quotes_filled), "forward_fill_trade_state")
