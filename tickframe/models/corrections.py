"""Which newly arrived trades will be corrected later.

Everything a model learns or sees about a trade was known when it arrived:
price levels and correction rates come from earlier arrival dates, and training
stops early enough for its trades' corrections to have arrived.
"""

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickframe.functions.timecols import epoch_seconds
from tickframe.operators.market import trades_of
from tickframe.schema import EVENT_KEY, STAGED_SCHEMA
from tickframe.sources.tables import read_table
from tickframe.sources.workspace import published_result, scratch_tables

FEATURES = ["distance", "unpriced", "new_symbol", "late_hours", "known_rate"]
#: Days that a correction may take to arrive; younger trades are not learned from.
PATIENCE = 3


def first_arrivals(versions: DataFrame) -> DataFrame:
    """Each event as it first arrived, with ``corrected_tm``, when another price followed (NULL: never).

    Versions without an arrival time are left out, as nobody can say what was known then.
    """
    prices = versions.where(F.col("arrival_tm").isNotNull()).groupBy(*EVENT_KEY, "trade_pr").agg(F.min("arrival_tm").alias("arrival_tm"))
    order = Window.partitionBy(*EVENT_KEY).orderBy("arrival_tm", "trade_pr")
    place = F.row_number().over(order)
    return prices.withColumns({"place": place, "corrected_tm": F.lead("arrival_tm").over(order)}).where("place = 1").drop("place")


def known_features(arrivals: DataFrame) -> DataFrame:
    """``arrivals`` with ``FEATURES`` from what had arrived before the trade's own arrival date.

    ``distance`` is that of the logarithm of its price from the symbol's median
    on the last date on which it had arrivals, ``known_rate`` the share of the
    symbol's earlier trades known to be corrected.
    """
    rows = arrivals.withColumn("arrival_dt", F.to_date("arrival_tm"))
    log_price = F.ln(F.when(F.col("trade_pr") > 0, F.col("trade_pr").cast("double")))
    arrived = rows.groupBy("symbol", F.col("arrival_dt").alias("dt")).agg(
        F.percentile_approx(log_price, 0.5, 1000).alias("median"), F.count("*").alias("trades"), F.lit(0).cast("long").alias("corrections"))
    corrected = rows.where("corrected_tm is not null").groupBy("symbol", F.to_date("corrected_tm").alias("dt")).agg(
        F.lit(None).cast("double").alias("median"), F.lit(0).cast("long").alias("trades"), F.count("*").alias("corrections"))
    # One row per symbol and date.
    days = arrived.unionByName(corrected).groupBy("symbol", "dt").agg(
        F.max("median").alias("median"), F.sum("trades").alias("trades"), F.sum("corrections").alias("corrections"))
    earlier = Window.partitionBy("symbol").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("symbol", F.col("dt").alias("arrival_dt"), F.last("median", ignorenulls=True).over(earlier).alias("level"),
                        ((F.coalesce(F.sum("corrections").over(earlier), F.lit(0)) + 1)
                         / (F.coalesce(F.sum("trades").over(earlier), F.lit(0)) + 30)).alias("known_rate"))
    late = (epoch_seconds(F.col("arrival_tm")) - epoch_seconds(F.col("event_tm"))) / 3600
    placed = rows.join(known.withColumnsRenamed({"symbol": "of", "arrival_dt": "on"}),
                       F.col("symbol").eqNullSafe(F.col("of")) & (F.col("arrival_dt") == F.col("on")))
    return placed.withColumns({
        "distance": F.coalesce(F.abs(log_price - F.col("level")), F.lit(0.0)), "unpriced": log_price.isNull().cast("double"),
        "new_symbol": F.col("level").isNull().cast("double"), "late_hours": F.coalesce(late, F.lit(0.0))}).drop("of", "on", "level")


def predict_corrections(known: DataFrame, start: dt.date, seed: int = 7) -> DataFrame:
    """Trades that arrived from ``start`` on, with the ``probability`` that another price follows.

    A random forest learns from trades that arrived ``PATIENCE`` days before
    ``start`` and earlier, and from corrections that arrived before ``start``.
    Without any such correction, every trade gets the probability 0.
    """
    corrected = F.coalesce(F.col("corrected_tm") < F.lit(start).cast("timestamp_ntz"), F.lit(False))
    past = known.where(F.col("arrival_dt") <= F.lit(start - dt.timedelta(days=PATIENCE))).select(*FEATURES, corrected.cast("double").alias("label"))
    new = known.where(F.col("arrival_dt") >= F.lit(start))
    if past.select("label").distinct().count() < 2:
        return new.withColumn("probability", F.lit(0.0))
    forest = RandomForestClassifier(numTrees=20, maxDepth=5, minInstancesPerNode=20, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(past)
    return model.transform(new).withColumn("probability", vector_to_array("probability")[1]).drop("features", "rawPrediction", "prediction")


def correction_prediction_model(spark: SparkSession, root: str, start: dt.date | None = None) -> DataFrame:
    """How likely each trade that arrived from ``start`` on is to be corrected, and whether it was.

    ``start`` is by default the date after two thirds of all arrival dates.
    """
    with scratch_tables(spark, "correction_prediction_model") as keep:
        staged = read_table(spark, root, "staged_events", STAGED_SCHEMA)
        known = keep(known_features(first_arrivals(trades_of(staged))), "known")
        dates = sorted(r["arrival_dt"] for r in known.select("arrival_dt").distinct().collect())  # one row per date
        start = start or (dates[2 * len(dates) // 3] if dates else dt.date.today())
        result = predict_corrections(known, start).select(*EVENT_KEY, "arrival_tm", "trade_pr", "probability",
                                                          F.col("corrected_tm").isNotNull().alias("corrected"))
        return published_result(result, "correction_prediction_model")
