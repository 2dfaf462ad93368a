"""Trades whose price looks mistyped, such as one that is ten times too high."""

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickframe.operators.dedup import latest_trades
from tickframe.schema import EVENT_KEY
from tickframe.sources.tables import read_trades
from tickframe.sources.workspace import published_result, scratch_tables

#: Trades of a symbol on a date from which on their own median is trusted.
ENOUGH_TRADES = 10
#: The smallest spread assumed, as a share of the price: within a date, and between dates where a date has few trades.
LEAST_SPREAD, LEAST_DAILY_SPREAD = 0.002, 0.02
#: Size of the quantile sketches, which are merged across tasks.
ACCURACY = 1000


def price_levels(trades: DataFrame) -> DataFrame:
    """``trade_dt, symbol, centre, few``: the usual logarithm of each symbol's price on each date.

    That is the date's median, or with ``few`` trades the median of all dates,
    each by its number of trades.  Half of a date's prices would have to be
    wrong to move it.
    """
    log_price = F.ln(F.col("trade_pr").cast("double"))
    daily = trades.where(F.col("trade_pr") > 0).groupBy("trade_dt", "symbol").agg(
        F.percentile_approx(log_price, 0.5, ACCURACY).alias("median"), F.count("*").alias("n"))
    # One row per date, so the exact weighted median of a symbol is cheap.
    usual = daily.groupBy("symbol").agg(F.percentile("median", 0.5, F.col("n")).alias("usual"))
    few = F.col("n") < ENOUGH_TRADES
    return daily.join(usual, "symbol").select(
        "trade_dt", "symbol", F.when(few, F.col("usual")).otherwise(F.col("median")).alias("centre"), few.alias("few"))


def price_outliers(trades: DataFrame, levels: DataFrame, limit: float = 30.0) -> DataFrame:
    """Every trade with its expected price and how far it is from it.

    ``score`` counts the symbol's usual distances between prices and their
    level, which are longer on dates with few trades; from ``limit`` on a trade is ``mistyped``.  ``likely_pr`` is its
    price with the decimal point moved to where it fits best.  A price that is
    not positive is mistyped and has no score.  A trade without a date or symbol
    has neither an expected price nor a score.
    """
    priced = F.col("trade_pr") > 0
    off = F.when(priced, F.ln(F.when(priced, F.col("trade_pr").cast("double"))) - F.col("centre"))
    placed = trades.select(*EVENT_KEY, "trade_pr").join(levels, ["trade_dt", "symbol"], "left").withColumn("off", off)
    least = F.when(F.col("few"), LEAST_DAILY_SPREAD).otherwise(LEAST_SPREAD)
    spreads = placed.where("off is not null").groupBy("symbol", "few").agg(
        F.greatest(1.4826 * F.percentile_approx(F.abs("off"), 0.5, ACCURACY), least).alias("spread"))
    tens = F.round(F.col("off") / math.log(10))
    return placed.join(spreads, ["symbol", "few"], "left").withColumn("score", F.abs("off") / F.col("spread")).select(
        *EVENT_KEY, "trade_pr", F.exp("centre").alias("expected_pr"), "score",
        F.coalesce(F.col("score") >= limit, ~priced, F.lit(False)).alias("mistyped"),
        (F.col("trade_pr").cast("double") / F.pow(F.lit(10.0), tens)).cast("decimal(18,4)").alias("likely_pr"))


def trade_price_outlier_model(spark: SparkSession, root: str) -> DataFrame:
    """Every corrected trade scored against its symbol's normal price behaviour."""
    with scratch_tables(spark, "trade_price_outlier_model") as keep:
        trades = keep(latest_trades(read_trades(spark, root)).select(*EVENT_KEY, "trade_pr"), "trades")
        levels = keep(price_levels(trades), "levels")
        return published_result(price_outliers(trades, levels), "trade_price_outlier_model")
