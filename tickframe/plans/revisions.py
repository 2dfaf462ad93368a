"""Bringing published results up to date after corrections."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickframe.operators.dedup import QUOTE_VERSION_ORDER, TRADE_VERSION_ORDER, latest_quotes, latest_trades
from tickframe.operators.market import quotes_of, trades_of
from tickframe.plans.analytics import QUOTE_TRADE_ANALYTICS_SQL, enrich_corrected_for_dates, publish_analytics, with_days_before
from tickframe.plans.loads import QUOTE_TABLE, TRADE_TABLE, merged_batch, on_dates
from tickframe.schema import ANALYTICAL_SCHEMA, QUOTE_SCHEMA, STAGED_SCHEMA, TRADE_SCHEMA
from tickframe.sources.sinks import write_by_date
from tickframe.sources.tables import read_partitioned, read_quotes, read_table, read_trades
from tickframe.sources.workspace import run_folder, scratch_tables

PENDING_TABLE = "analytics-pending"
PENDING_SCHEMA = StructType().add("trade_dt", "date").add("pending", "boolean")
DAY = dt.timedelta(days=1)


def _complete(versions: DataFrame) -> DataFrame:
    """Versions without a missing value; only their times may be missing."""
    return versions.dropna(subset=[c for c in versions.columns if c not in ("event_tm", "arrival_tm")])


def refresh_analytics(spark: SparkSession, staged: DataFrame, out_root: str, start: dict[str, DataFrame] | None = None) -> DataFrame:
    """Merge ``staged`` versions into the tables under ``out_root`` and enrich again what they change.

    A date's quotes are enriched again when its trades or quotes change, or the
    trades of the calendar day before, which set its closing prices.  Only
    changed dates of the trade and quote tables and affected dates of the
    analytical table are replaced.  Returns the enriched quotes of the affected
    dates; merging a batch again changes nothing and returns no rows.

    ``start`` names the rows that a table without any begins with.  They are
    merged on the way into the table, so that each date is written once.

    The affected dates are noted before the first table changes and crossed
    off at the end, so a run after one that stopped on the way finishes its
    work.  Versions with a missing value other than a time are ignored.
    """
    tables = [(TRADE_TABLE, trades_of, TRADE_SCHEMA, TRADE_VERSION_ORDER), (QUOTE_TABLE, quotes_of, QUOTE_SCHEMA, QUOTE_VERSION_ORDER)]
    with scratch_tables(spark, "refresh-analytics") as keep:
        new, changes = {}, []
        for name, versions, schema, order in tables:
            table, first = read_partitioned(spark, f"{out_root}/{name}", schema), (start or {}).get(name)
            begins = first is not None and not table.limit(1).count()
            rows, changed = merged_batch(first if begins else table, _complete(versions(staged)), schema, order, keep, f"merged-{name}")
            if begins:
                rows = rows.unionByName(first.where(~on_dates(changed)).select(*schema.fieldNames()).hint("rebalance", "trade_dt"))
            if begins or changed:
                new[name] = rows
            changes.append(changed)
        trade_days, quote_days = changes
        pending_path = f"{out_root}/{PENDING_TABLE}"
        left_over = {r["trade_dt"] for r in read_partitioned(spark, pending_path, PENDING_SCHEMA).collect()}
        days = sorted(left_over | {*trade_days, *quote_days, *(d + DAY for d in trade_days)})
        if days:
            write_by_date(spark.createDataFrame([(d, True) for d in days], PENDING_SCHEMA), pending_path)
        for name, rows in new.items():
            write_by_date(rows, f"{out_root}/{name}", compact=False)
        if not days:
            return spark.createDataFrame([], ANALYTICAL_SCHEMA)

        def corrected(name: str, schema: StructType, latest: Callable[[DataFrame], DataFrame], merged: list[dt.date], read: list[dt.date]) -> DataFrame:
            """The published rows of the dates ``read``; those just merged have one row per event already."""
            table, rest = read_partitioned(spark, f"{out_root}/{name}", schema), set(read) - set(merged)
            rows = table.where(on_dates(set(read) - rest))
            return rows.unionByName(keep(latest(table.where(on_dates(rest))), f"latest-{name}")) if rest else rows

        trades = corrected(TRADE_TABLE, TRADE_SCHEMA, latest_trades, trade_days, with_days_before(days))
        quotes = corrected(QUOTE_TABLE, QUOTE_SCHEMA, latest_quotes, quote_days, days)
        published = publish_analytics(spark, enrich_corrected_for_dates(trades, quotes, days, keep), out_root, days)
    write_by_date(spark.createDataFrame([], PENDING_SCHEMA), pending_path, dates=days)
    return published.where(on_dates(days))


def refresh_analytics_after_corrections(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The enriched quotes of every date that newly staged corrections change.

    Tables that do not exist under ``out_root`` yet start as the published ticks.
    """
    return refresh_analytics(spark, read_table(spark, root, "staged_events", STAGED_SCHEMA),
                             out_root or run_folder(spark, "refresh_analytics_after_corrections"),
                             {TRADE_TABLE: read_trades(spark, root), QUOTE_TABLE: read_quotes(spark, root)})


# Reference SQL (DuckDB) for the refresh: both tables merged, enriched as a
# whole, and cut down to the dates with a merged row that was not there before.
REFRESHED_ANALYTICS_SQL = f"""
WITH ot AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM trade_ticks
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
                             ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST) = 1),
oq AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size FROM quote_ticks
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
                             ORDER BY arrival_tm DESC NULLS LAST, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
                                      ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) = 1),
st AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM staged_events
  WHERE partition = 'T' AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL AND event_seq_nb IS NOT NULL
    AND trade_pr IS NOT NULL),
sq AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size FROM staged_events
  WHERE partition = 'Q' AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL AND event_seq_nb IS NOT NULL
    AND bid_pr IS NOT NULL AND bid_size IS NOT NULL AND ask_pr IS NOT NULL AND ask_size IS NOT NULL),
mt AS (
  SELECT * EXCLUDE (src) FROM (SELECT *, 0 AS src FROM ot UNION ALL SELECT *, 1 FROM st)
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
                             ORDER BY arrival_tm DESC NULLS LAST, src DESC, trade_pr DESC NULLS LAST) = 1),
mq AS (
  SELECT * EXCLUDE (src) FROM (SELECT *, 0 AS src FROM oq UNION ALL SELECT *, 1 FROM sq)
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
                             ORDER BY arrival_tm DESC NULLS LAST, src DESC, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
                                      ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) = 1),
ct AS (SELECT DISTINCT trade_dt FROM (SELECT * FROM mt EXCEPT SELECT * FROM ot)),
cq AS (SELECT DISTINCT trade_dt FROM (SELECT * FROM mq EXCEPT SELECT * FROM oq)),
affected AS (SELECT trade_dt FROM ct UNION SELECT trade_dt FROM cq UNION SELECT CAST(trade_dt + INTERVAL 1 DAY AS DATE) FROM ct)
SELECT * FROM ({QUOTE_TRADE_ANALYTICS_SQL.replace("FROM trade_ticks)", "FROM mt)").replace("FROM quote_ticks)", "FROM mq)")})
WHERE trade_dt IN (SELECT trade_dt FROM affected)
"""
