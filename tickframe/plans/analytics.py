"""The quote analytics job: last trade, trailing average and prior-close moves per quote."""

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickframe.operators.dedup import latest_quotes, latest_trades
from tickframe.operators.market import prior_day_close, with_price_moves
from tickframe.operators.timeseries import asof_backward, moving_average
from tickframe.schema import ANALYTICAL_COLUMNS, ANALYTICAL_SCHEMA, SERIES_KEY
from tickframe.sources.sinks import write_by_date
from tickframe.sources.tables import read_partitioned, read_quotes, read_trades
from tickframe.sources.workspace import run_folder, scratch_tables

ANALYTICAL_TABLE = "quote-trade-analytical"


def trades_with_average(trades: DataFrame) -> DataFrame:
    """Trades (one row per event key) with their 30-minute average per symbol and date."""
    return moving_average(trades, by=("trade_dt", "symbol"), time="event_tm",
                          value="trade_pr", seconds=1800, out="mov_avg_pr")


def _in_plan(df: DataFrame, name: str) -> DataFrame:
    return df


def _keyed() -> Column:
    """Date, symbol and venue all present."""
    return F.col("trade_dt").isNotNull() & F.col("symbol").isNotNull() & F.col("exchange").isNotNull()


def enrich_latest(trades: DataFrame, quotes: DataFrame, closes: DataFrame) -> DataFrame:
    """Enrich corrected quotes from corrected, averaged trades and prior closes.

    ``trades`` carries ``mov_avg_pr``; ``closes`` is keyed by the quote's
    (trade_dt, symbol, exchange).  A quote sees the latest trade of its own
    date, symbol and venue ordered by (event_tm, event_seq_nb), NULL times
    first, a full tie counting as earlier.

    A NULL date, symbol or venue matches nothing, so such quotes come back
    unenriched.
    """
    matched = asof_backward(
        quotes, trades, by=SERIES_KEY, order=["event_tm", "event_seq_nb"],
        values=["trade_pr", "mov_avg_pr"], out="_trade", right_first_on_tie=True,
        series=closes.select(*SERIES_KEY, "close_pr"))
    quote_cols = [c for c in quotes.columns if c != "arrival_tm"]
    enriched = matched.select(
        *quote_cols,
        F.col("_trade.trade_pr").alias("last_trade_pr"),
        F.col("_trade.mov_avg_pr").alias("last_mov_avg_pr"),
        F.col("close_pr").cast("decimal(18,4)").alias("close_pr"))
    return with_price_moves(enriched).select(*ANALYTICAL_COLUMNS)


def enrich_quotes(trades: DataFrame, quotes: DataFrame,
                  keep: Callable[[DataFrame, str], DataFrame] = _in_plan) -> DataFrame:
    """The 14-column analytical rows for every quote of every date.

    ``trades`` and ``quotes`` are published tables that may still hold
    repeated or corrected versions; each is first reduced to its latest
    version per event key.  Every window and join is keyed by ``trade_dt``,
    so one run over many dates equals the union of single-date runs.

    The reduced tables and the averages are each needed more than once.
    ``keep(df, name)`` may write them (see ``scratch_tables``); by default
    they are part of the plan and worked out again for every use.
    """
    t = keep(latest_trades(trades).where(_keyed()).drop("arrival_tm"), "trades")
    averaged = keep(trades_with_average(t), "averages")
    return enrich_latest(averaged, keep(latest_quotes(quotes).drop("arrival_tm"), "quotes"), prior_day_close(t))


def enrich_corrected(trades: DataFrame, quotes: DataFrame,
                     keep: Callable[[DataFrame, str], DataFrame] = _in_plan) -> DataFrame:
    """As ``enrich_quotes`` for tables that already hold one row per event key.

    The published trade and quote tables are such tables; skipping the
    reduction saves a shuffle of each.
    """
    t = trades.where(_keyed()).drop("arrival_tm")
    return enrich_latest(keep(trades_with_average(t), "averages"), quotes, prior_day_close(t))


def _dated(days: Iterable[dt.date]) -> Column:
    return F.col("trade_dt").isin([F.lit(d) for d in sorted(set(days))])


def with_days_before(days: Iterable[dt.date]) -> list[dt.date]:
    """``days`` and the calendar days before them, whose trades set the closing prices."""
    return sorted({d - dt.timedelta(days=n) for d in days for n in (0, 1)})


def enrich_corrected_for_dates(trades: DataFrame, quotes: DataFrame, days: Sequence[dt.date],
                               keep: Callable[[DataFrame, str], DataFrame] = _in_plan) -> DataFrame:
    """As ``enrich_quotes_for_dates`` for tables that hold one row per event key on the dates it reads."""
    t = trades.where(_keyed()).drop("arrival_tm")
    averaged = keep(trades_with_average(t.where(_dated(days))), "averages")
    return enrich_latest(averaged, quotes.where(_dated(days)), prior_day_close(t.where(_dated(d - dt.timedelta(days=1) for d in days))))


def enrich_quotes_for_dates(trades: DataFrame, quotes: DataFrame, days: Sequence[dt.date],
                            keep: Callable[[DataFrame, str], DataFrame] = _in_plan) -> DataFrame:
    """The analytical rows of ``days`` from the trades of these dates and the calendar days before them.

    The date filters reach the Parquet scans, so no other dates are read.
    Where the day before has no trades the close and moves are NULL and the
    columns keep their types.  ``keep`` works as in ``enrich_quotes``.
    """
    t = keep(latest_trades(trades.where(_dated(with_days_before(days)))).where(_keyed()), "trades")
    return enrich_corrected_for_dates(t, keep(latest_quotes(quotes.where(_dated(days))), "quotes"), days, keep)


def enrich_quotes_for_date(trades: DataFrame, quotes: DataFrame, day: dt.date,
                           keep: Callable[[DataFrame, str], DataFrame] = _in_plan) -> DataFrame:
    """The analytical rows of date ``day`` from the trades of ``day`` and ``day - 1``."""
    return enrich_quotes_for_dates(trades, quotes, [day], keep)


def publish_analytics(spark: SparkSession, enriched: DataFrame, out_root: str, dates: Iterable[dt.date | None] = ()) -> DataFrame:
    """Write the analytical table by ``trade_dt`` and read it back.

    Replaces the dates present and those in ``dates``, which are left empty if they have no quotes.
    """
    path = f"{out_root.rstrip('/')}/{ANALYTICAL_TABLE}"
    write_by_date(enriched, path, dates=dates)
    return read_partitioned(spark, path, ANALYTICAL_SCHEMA)


def quote_trade_analytics(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Enrich every quote of every date and publish the analytical table.

    Reads ``trade_ticks`` and ``quote_ticks`` under ``root``; writes
    ``quote-trade-analytical/trade_dt=D`` under ``out_root`` (by default a
    new run folder of the shared workspace) and returns the published rows.
    """
    with scratch_tables(spark, "quote_trade_analytics") as keep:
        enriched = enrich_quotes(read_trades(spark, root), read_quotes(spark, root), keep)
        return publish_analytics(spark, enriched, out_root or run_folder(spark, "quote_trade_analytics"))


# Reference SQL (DuckDB) for the analytical table: corrected tables, the
# trailing average by self-join, the as-of match by ranking every earlier
# trade, and the close of the previous calendar day.
QUOTE_TRADE_ANALYTICS_SQL = """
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
s AS (SELECT *, floor(epoch_us(event_tm) / 1000000)::BIGINT AS sec FROM t),
f AS (
  SELECT a.trade_dt, a.symbol, a.exchange, a.event_tm, a.event_seq_nb, a.trade_pr,
         (sum(b.trade_pr) * 10000)::HUGEINT AS su, count(b.trade_pr)::HUGEINT AS n
  FROM s a JOIN s b
    ON a.trade_dt = b.trade_dt AND a.symbol = b.symbol
   AND ((a.sec IS NULL AND b.sec IS NULL) OR (b.sec BETWEEN a.sec - 1800 AND a.sec))
  GROUP BY ALL),
ta AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
         CAST(CAST(sign(su) * ((2 * abs(su) * 10000 + n) // (2 * n)) AS DECIMAL(28,0))
              * CAST(0.00000001 AS DECIMAL(10,8)) AS DECIMAL(22,8)) AS mov_avg_pr
  FROM f),
c AS (
  SELECT CAST(trade_dt + INTERVAL 1 DAY AS DATE) AS trade_dt, symbol, exchange, trade_pr AS close_pr
  FROM (SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol, exchange
          ORDER BY event_tm DESC NULLS LAST, event_seq_nb DESC) AS k FROM t) WHERE k = 1),
m AS (
  SELECT q.*, ta.trade_pr AS last_trade_pr, ta.mov_avg_pr AS last_mov_avg_pr,
         row_number() OVER (
           PARTITION BY q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb
           ORDER BY ta.event_tm DESC NULLS LAST, ta.event_seq_nb DESC NULLS LAST) AS k
  FROM q LEFT JOIN ta
    ON q.trade_dt = ta.trade_dt AND q.symbol = ta.symbol AND q.exchange = ta.exchange
   AND (ta.event_tm IS NULL AND (q.event_tm IS NOT NULL OR ta.event_seq_nb <= q.event_seq_nb)
        OR ta.event_tm < q.event_tm
        OR (ta.event_tm = q.event_tm AND ta.event_seq_nb <= q.event_seq_nb)))
SELECT m.symbol, m.exchange, m.trade_dt, m.event_tm, m.event_seq_nb, m.bid_pr, m.bid_size,
       m.ask_pr, m.ask_size, m.last_trade_pr, m.last_mov_avg_pr, c.close_pr,
       CAST(m.bid_pr - c.close_pr AS DECIMAL(19,4)) AS bid_pr_mv,
       CAST(m.ask_pr - c.close_pr AS DECIMAL(19,4)) AS ask_pr_mv
FROM m LEFT JOIN c ON m.trade_dt = c.trade_dt AND m.symbol = c.symbol AND m.exchange = c.exchange
WHERE m.k = 1
"""


def quote_trade_analytics_for_date(spark: SparkSession, root: str, day: dt.date | None = None,
                                   run_date: dt.date | None = None, out_root: str | None = None) -> DataFrame:
    """The scheduled daily analytics run for business date ``day``.

    ``day`` defaults to the day before ``run_date`` (today by default).  The
    run proceeds only when the run date's ``data_ingestion`` succeeded and
    ``analytical_etl`` is not running; it records ``running`` and then
    ``success`` or ``failed`` in the tracker log under ``out_root``, and
    publishes ``quote-trade-analytical/trade_dt=<day>``, replacing only that
    date.  Returns the published rows of ``day`` (none when gated).
    """
    from tickframe.operators import tracker
    from tickframe.plans.tracking import status_writes, today
    run_date = run_date or today()
    day = day or run_date - dt.timedelta(days=1)
    out_root = out_root or run_folder(spark, "quote_trade_analytics_for_date")
    log = f"{out_root}/job_status"
    writes = status_writes(spark, root).unionByName(tracker.read_log(spark, log))
    ing = tracker.job_id(tracker.INGESTION_JOB, run_date)
    ana = tracker.job_id(tracker.ANALYTICS_JOB, run_date)
    status = tracker.status_of(writes, [ing, ana])
    if status[ing] != tracker.SUCCESS or status[ana] == tracker.RUNNING:
        return spark.createDataFrame([], ANALYTICAL_SCHEMA)
    with tracker.tracked(spark, log, tracker.ANALYTICS_JOB, run_date), scratch_tables(spark, "analytics-for-date") as keep:
        enriched = enrich_quotes_for_date(read_trades(spark, root), read_quotes(spark, root), day, keep)
        published = publish_analytics(spark, enriched, out_root, [day])
    return published.where(F.col("trade_dt") == F.lit(day))
