"""Groups of symbols that behave alike."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickframe.operators.dedup import latest_quotes, latest_trades
from tickframe.sources.tables import read_quotes, read_trades
from tickframe.sources.workspace import published_result, scratch_tables

PROFILE = ["volatility", "day_range", "spread", "trades_a_day", "quotes_a_day"]


def symbol_profiles(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per symbol with trades and usable quotes: ``PROFILE`` as logarithms, from corrected ticks.

    ``volatility`` is the mean size of the change of the median price from one
    of the symbol's dates to the next, ``day_range`` that of its middle 80% of
    prices within a date, and ``spread`` the mean bid-ask spread, all relative to
    the price.  Medians and inner ranges keep single wrong prices from counting.
    """
    price = F.ln(F.col("trade_pr").cast("double"))
    days = trades.where(F.col("trade_pr") > 0).groupBy("symbol", "trade_dt").agg(
        F.percentile_approx(price, [0.1, 0.5, 0.9], 1000).alias("p"), F.count("*").alias("trades"))
    change = F.abs(F.col("p")[1] - F.lag(F.col("p")[1]).over(Window.partitionBy("symbol").orderBy("trade_dt")))
    traded = days.withColumn("change", change).groupBy("symbol").agg(
        F.avg("change").alias("volatility"), F.avg(F.col("p")[2] - F.col("p")[0]).alias("day_range"), F.avg("trades").alias("trades_a_day"))
    bid, ask = F.col("bid_pr").cast("double"), F.col("ask_pr").cast("double")
    quoted = quotes.where((bid > 0) & (bid <= ask)).groupBy("symbol").agg(
        F.avg(2 * (ask - bid) / (ask + bid)).alias("spread"), (F.count("*") / F.count_distinct("trade_dt")).alias("quotes_a_day"))
    smallest = {"volatility": 1e-5, "day_range": 1e-5, "spread": 1e-6, "trades_a_day": 0.0, "quotes_a_day": 0.0}
    return traded.join(quoted, "symbol").select(
        "symbol", *[F.ln(F.coalesce(F.col(c), F.lit(0.0)) + smallest[c]).alias(c) for c in PROFILE])


def cluster_symbols(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``profiles`` with ``cluster``, numbered from 0 by falling number of symbols, ties by the first symbol.

    With no more than ``k`` symbols each is a cluster of its own.
    """
    n = profiles.limit(k + 1).count()
    if n <= k:
        return profiles.withColumn("cluster", F.row_number().over(Window.orderBy("symbol")) - 1)
    stages = [VectorAssembler(inputCols=PROFILE, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
              KMeans(k=k, seed=seed, maxIter=50, predictionCol="found")]
    # The order of the rows decides where the search starts.
    ordered = profiles.orderBy("symbol")
    found = Pipeline(stages=stages).fit(ordered).transform(ordered).select("symbol", *PROFILE, "found")
    sizes = found.groupBy("found").agg(F.count("*").alias("symbols"), F.min("symbol").alias("first"))  # at most k rows
    numbers = sizes.select("found", (F.row_number().over(Window.orderBy(F.desc("symbols"), "first")) - 1).alias("cluster"))
    return found.join(numbers, "found").select("symbol", *PROFILE, "cluster")


def symbol_behaviour_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Each symbol's return, spread and activity profile and the cluster it falls into."""
    with scratch_tables(spark, "symbol_behaviour_clusters") as keep:
        profiles = keep(symbol_profiles(latest_trades(read_trades(spark, root)), latest_quotes(read_quotes(spark, root))), "profiles")
        return published_result(cluster_symbols(profiles, k), "symbol_behaviour_clusters")
