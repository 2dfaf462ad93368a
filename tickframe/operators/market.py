"""Market-data operators over trade and quote tables."""

from pyspark.sql import DataFrame, Window, functions as F

from tickframe.functions.timecols import floor_to
from tickframe.schema import SERIES_KEY


def trades_of(events: DataFrame) -> DataFrame:
    """The seven trade columns of the ``T`` events."""
    return events.where(F.col("partition") == "T").select(
        "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "arrival_tm", "trade_pr")


def quotes_of(events: DataFrame) -> DataFrame:
    """The ten quote columns of the ``Q`` events."""
    return events.where(F.col("partition") == "Q").select(
        "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "arrival_tm",
        "bid_pr", "bid_size", "ask_pr", "ask_size")


def last_trade_of_day(trades: DataFrame) -> DataFrame:
    """Price of each series' last trade by (event_tm, event_seq_nb), NULL times lowest.

    A grouped max over a struct: Spark combines it partially before the
    shuffle, so a heavily traded symbol costs one row per task, not a sort of
    all its trades.
    """
    last = F.max(F.struct("event_tm", "event_seq_nb", "trade_pr")).alias("_last")
    return trades.groupBy(*SERIES_KEY).agg(last) \
        .select(*SERIES_KEY, F.col("_last.trade_pr").alias("close_pr"))


def prior_day_close(trades: DataFrame) -> DataFrame:
    """For each (date, symbol, exchange): the close of the previous calendar day.

    One row per series whose previous calendar day had trades; weekends and
    gaps are not bridged.  ``trades`` must hold one row per event key.
    """
    closes = last_trade_of_day(trades)
    return closes.select(
        F.date_add("trade_dt", 1).alias("trade_dt"), "symbol", "exchange",
        F.col("trade_dt").alias("close_dt"), "close_pr")


def with_price_moves(df: DataFrame) -> DataFrame:
    """Signed bid and ask moves against ``close_pr``; NULL without a close."""
    return df.withColumns({
        "bid_pr_mv": (F.col("bid_pr") - F.col("close_pr")).cast("decimal(19,4)"),
        "ask_pr_mv": (F.col("ask_pr") - F.col("close_pr")).cast("decimal(19,4)"),
    })


def daily_bars(trades: DataFrame) -> DataFrame:
    """Daily open, high, low, close and counts per series.

    Open and close come from the first and last timed trade by
    (event_tm, event_seq_nb); high and low cover every trade.
    """
    timed = F.col("event_tm").isNotNull()
    point = F.struct("event_tm", "event_seq_nb", "trade_pr")
    return trades.groupBy(*SERIES_KEY).agg(
        F.min(F.when(timed, point)).alias("_first"),
        F.max(F.when(timed, point)).alias("_last"),
        F.max("trade_pr").alias("high_pr"),
        F.min("trade_pr").alias("low_pr"),
        F.count(F.lit(1)).alias("trades"),
        F.count("event_tm").alias("timed"),
    ).select(*SERIES_KEY, F.col("_first.trade_pr").alias("open_pr"), "high_pr", "low_pr",
             F.col("_last.trade_pr").alias("close_pr"), "trades", "timed")


def minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute bars per symbol over all venues from corrected trades."""
    t = trades.where(F.col("event_tm").isNotNull()).withColumn("minute", floor_to(F.col("event_tm"), 60))
    point = F.struct("event_tm", "event_seq_nb", "trade_pr")
    return t.groupBy("trade_dt", "symbol", "minute").agg(
        F.min(point).alias("_o"), F.max(point).alias("_c"), F.max("trade_pr").alias("high_pr"),
        F.min("trade_pr").alias("low_pr"), F.count(F.lit(1)).alias("trades")).select(
        "trade_dt", "symbol", "minute", F.col("_o.trade_pr").alias("open_pr"), "high_pr", "low_pr",
        F.col("_c.trade_pr").alias("close_pr"), "trades")


def latest_earlier_close(closes: DataFrame, days: DataFrame) -> DataFrame:
    """For each row of ``days`` (series keys): the latest close on an earlier date.

    ``closes`` has SERIES_KEY plus ``close_pr`` (non-NULL).  Both inputs are
    one row per series and date, so the window runs over at most one row per
    calendar day of a symbol and venue.
    """
    marks = days.select(*SERIES_KEY).distinct() \
        .withColumn("_close", F.lit(None).cast("struct<dt:date,pr:decimal(18,4)>")) \
        .withColumn("_is_day", F.lit(True))
    points = closes.select(*SERIES_KEY, F.struct(F.col("trade_dt").alias("dt"),
                                                  F.col("close_pr").alias("pr")).alias("_close"),
                           F.lit(False).alias("_is_day"))
    both = marks.unionByName(points)
    # A day sorts before a close of the same date, so the frame that ends one
    # row back holds only closes of earlier dates.
    spec = Window.partitionBy("symbol", "exchange") \
        .orderBy("trade_dt", F.col("_is_day").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("_prev", F.last("_close", ignorenulls=True).over(spec)) \
        .where(F.col("_is_day") & F.col("_prev").isNotNull())
    return found.select(*SERIES_KEY, F.col("_prev.dt").alias("close_dt"),
                        F.col("_prev.pr").alias("close_pr"))
