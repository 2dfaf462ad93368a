"""Keep one version per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tickframe.schema import EVENT_KEY

TRADE_VERSION_ORDER = ["arrival_tm", "trade_pr"]
QUOTE_VERSION_ORDER = ["arrival_tm", "bid_pr", "bid_size", "ask_pr", "ask_size"]


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order``, each column NULLs last.

    NULL key parts group together.  Ordering on every remaining column makes
    the survivor deterministic, so a recomputed partition (after a lost
    executor) picks the same row and exact repeats collapse into one.

    Spark plans this as a rank-1 filter over a window, which it turns into a
    partial group limit before the shuffle and a final one after it.
    """
    spec = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (df.withColumn("_version_rank", F.row_number().over(spec))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def latest_trades(trades: DataFrame) -> DataFrame:
    """Trades reduced to one row per event key: latest arrival, then highest price."""
    return keep_latest(trades, EVENT_KEY, TRADE_VERSION_ORDER)


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes reduced to one row per event key: latest arrival, then prices and sizes."""
    return keep_latest(quotes, EVENT_KEY, QUOTE_VERSION_ORDER)
