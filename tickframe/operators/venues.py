"""Comparing trading venues: what trades cost and who shows the best prices."""

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickframe.functions.timecols import epoch_micros
from tickframe.operators.timeseries import asof_backward
from tickframe.schema import SERIES_KEY

EVENT_ORDER = ["event_tm", "event_seq_nb"]
LAST_SEQUENCE = 2 ** 31 - 1
MINUTE_US = 60_000_000


def _usable(bid: Column, ask: Column) -> Column:
    """A quote with a positive bid that does not exceed its ask."""
    return (bid > 0) & (bid <= ask)


def execution_costs(trades: DataFrame, quotes: DataFrame, later_seconds: int = 300) -> DataFrame:
    """Trading cost per date, symbol and venue from corrected trades and quotes.

    Each trade is compared with the last quote before it, and that quote's
    middle price with the one in force ``later_seconds`` after the trade.
    Trades without a time or a positive price, or whose quote is missing,
    crossed or not positive, are left out.  ``quoted_bps`` is the mean spread,
    ``effective_bps`` twice the mean distance of price and middle, and
    ``impact_bps`` twice the mean move of the middle in the trade's direction.
    """
    quotes = quotes.select(*SERIES_KEY, *EVENT_ORDER, "bid_pr", "ask_pr")
    timed = trades.where(F.col("event_tm").isNotNull() & (F.col("trade_pr") > 0)).select(*SERIES_KEY, *EVENT_ORDER, "trade_pr")
    priced = asof_backward(timed, quotes, SERIES_KEY, EVENT_ORDER, ["bid_pr", "ask_pr"], out="_quote", right_first_on_tie=False)
    # Twice the middle price and twice the trade price are compared, so the side is exact.
    both = F.col("_quote.bid_pr") + F.col("_quote.ask_pr")
    priced = priced.where(_usable(F.col("_quote.bid_pr"), F.col("_quote.ask_pr"))).select(
        *SERIES_KEY, F.timestamp_add("SECOND", F.lit(later_seconds), F.col("event_tm")).alias("event_tm"),
        F.lit(LAST_SEQUENCE).alias("event_seq_nb"), F.col("trade_pr").cast("double").alias("price"),
        (both.cast("double") / 2).alias("mid"), (F.col("_quote.ask_pr") - F.col("_quote.bid_pr")).cast("double").alias("spread"),
        F.signum((F.col("trade_pr") * 2 - both).cast("double")).cast("int").alias("side"))
    later = asof_backward(priced, quotes, SERIES_KEY, EVENT_ORDER, ["bid_pr", "ask_pr"], out="_later")
    bid, ask = F.col("_later.bid_pr"), F.col("_later.ask_pr")
    later_mid = F.when(_usable(bid, ask), (bid + ask).cast("double") / 2)
    mid = F.col("mid")
    return later.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("trades"), F.count_if(F.col("side") == 1).alias("buys"), F.count_if(F.col("side") == -1).alias("sells"),
        F.avg(F.col("spread") / mid * 10_000).alias("quoted_bps"), F.avg(F.abs(F.col("price") - mid) / mid * 20_000).alias("effective_bps"),
        F.avg(F.col("side") * (later_mid - mid) / mid * 20_000).alias("impact_bps"))


def time_at_best(quotes: DataFrame) -> DataFrame:
    """How long each venue shows a symbol's best bid and best ask on each date, from corrected quotes.

    From its own first quote on, a venue shows its latest quote until the
    symbol's last quote of the date on any venue.  Prices that are not positive
    are never the best; venues that tie all count.  Quotes without a time are
    left out, as are those without a date, symbol or venue.

    Time is cut into minutes.  One row per venue and minute carries the quote
    in force at the minute's start, so each minute of each symbol is worked out
    on its own and no task needs a whole date.
    """
    series, minute = ["trade_dt", "symbol"], ["trade_dt", "symbol", "minute"]
    us = epoch_micros(F.col("event_tm"))
    rows = quotes.dropna(subset=[*SERIES_KEY, "event_tm"]).select(
        *SERIES_KEY, us.alias("us"), F.floor(us / MINUTE_US).cast("long").alias("minute"), F.struct("event_seq_nb", "bid_pr", "ask_pr").alias("shown"))
    # What each venue shows after each moment at which it quotes.
    changes = rows.groupBy(*minute, "us", "exchange").agg(F.max("shown").alias("shown"))

    per_minute = changes.groupBy(*minute, "exchange").agg(F.max(F.struct("us", "shown")).alias("last"), F.min("us").alias("first"))
    minutes = per_minute.groupBy(*minute).agg(F.min("first").alias("from_us")) \
        .withColumn("next_us", F.lead("from_us").over(Window.partitionBy(*series).orderBy("minute"))).drop("from_us")
    venues = per_minute.groupBy(*series, "exchange").agg(F.min("minute").alias("since"))
    carried = F.last("last.shown", ignorenulls=True).over(
        Window.partitionBy(*series, "exchange").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    grid = (minutes.join(venues, series).where(F.col("since") <= F.col("minute"))
            .join(per_minute.select(*minute, "exchange", "last"), [*minute, "exchange"], "left")
            .select(*minute, "exchange", "next_us", carried.alias("carried")))

    moments = changes.groupBy(*minute, "us").agg(F.collect_list(F.struct("exchange", "shown")).alias("changes"))
    own = F.filter("changes", lambda change: change["exchange"] == F.col("exchange"))
    in_minute = Window.partitionBy(*minute, "exchange").orderBy("us")
    shown = (moments.join(grid, minute).withColumn("own", F.get(own, F.lit(0))["shown"])
             .select(*minute, "us", "exchange",
                     F.coalesce(F.last("own", ignorenulls=True).over(in_minute), F.col("carried")).alias("shown"),
                     (F.coalesce(F.lead("us").over(in_minute), F.col("next_us"), F.col("us")) - F.col("us")).alias("lasts")))
    bid, ask = (F.when(F.col(f"shown.{price}") > 0, F.col(f"shown.{price}")) for price in ("bid_pr", "ask_pr"))
    moment = Window.partitionBy(*minute, "us")
    at_best = shown.select(*SERIES_KEY, "shown", "lasts", (bid == F.max(bid).over(moment)).alias("best_bid"),
                           (ask == F.min(ask).over(moment)).alias("best_ask"))

    def lasting(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("lasts"))), F.lit(0))

    totals = at_best.groupBy(*SERIES_KEY).agg(
        lasting(F.col("shown").isNotNull()).alias("quoted_us"), lasting(F.col("best_bid")).alias("best_bid_us"),
        lasting(F.col("best_ask")).alias("best_ask_us"))
    for side in ("bid", "ask"):
        totals = totals.withColumn(f"best_{side}_share", F.when(F.col("quoted_us") > 0, F.col(f"best_{side}_us") / F.col("quoted_us")))
    return totals
