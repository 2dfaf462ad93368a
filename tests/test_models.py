"""Models against planted cases and labels that arrived later.  Planted prices and symbols are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tickframe.models import clusters, corrections, outliers
from tickframe.operators.dedup import latest_trades
from tickframe.operators.market import trades_of
from tickframe.schema import EVENT_KEY, STAGED_SCHEMA, TRADE_SCHEMA
from tickframe.sources.tables import read_table, read_trades

DAY = dt.date(2024, 1, 2)


def scored(df):
    return {r["event_seq_nb"]: r for r in outliers.price_outliers(df, outliers.price_levels(df)).collect()}


def test_planted_tenfold_prices_are_found(spark):
    trades = latest_trades(read_trades(spark, scale_dir("sf0.01"))).where("trade_pr > 0").select(*EVENT_KEY, "trade_pr")
    planted = F.pmod(F.xxhash64(*EVENT_KEY), F.lit(50))
    wrong = F.when(planted == 0, F.col("trade_pr") * 10).when(planted == 1, F.col("trade_pr") / 10).otherwise(F.col("trade_pr"))
    changed = trades.withColumns({"trade_pr": wrong.cast("decimal(18,4)")})
    found = outliers.price_outliers(changed, outliers.price_levels(changed)).withColumn("planted", planted < 2)
    counts = {(r["planted"], r["mistyped"]): r["count"] for r in found.groupBy("planted", "mistyped").count().collect()}
    recall = counts[True, True] / (counts[True, True] + counts.get((True, False), 0))
    precision = counts[True, True] / (counts[True, True] + counts.get((False, True), 0))
    assert recall > 0.95 and precision > 0.95, (recall, precision)


def test_prices_that_were_fixed_tenfold_later_are_found(spark):
    first = corrections.first_arrivals(trades_of(read_table(spark, scale_dir("sf0.1"), "staged_events", STAGED_SCHEMA)))
    final = latest_trades(trades_of(read_table(spark, scale_dir("sf0.1"), "staged_events", STAGED_SCHEMA))).select(*EVENT_KEY, F.col("trade_pr").alias("final"))
    ratio = F.col("trade_pr") / F.col("final")
    known = first.where("trade_pr > 0").join(final, EVENT_KEY).where("final > 0").select(*EVENT_KEY, (ratio.between(8, 12)).alias("wrong"))
    found = outliers.price_outliers(first, outliers.price_levels(first)).join(known, EVENT_KEY)
    hits, wrong, flagged = found.agg(F.count_if(F.expr("wrong and mistyped")), F.count_if("wrong"), F.count_if("mistyped")).first()
    assert wrong > 300 and hits / wrong > 0.95 and hits / flagged > 0.8, (hits, wrong, flagged)


def test_odd_prices(spark):
    rows = [(DAY, "A", "X", None, i, None, Decimal(p)) for i, p in enumerate([10] * 12 + [0, 100, 11])] + [(DAY, "B", "X", None, 99, None, Decimal(5))]
    got = scored(spark.createDataFrame(rows, TRADE_SCHEMA))
    assert got[12]["mistyped"] and got[12]["score"] is None
    assert got[13]["mistyped"] and got[13]["likely_pr"] == 10 and not got[0]["mistyped"] and got[0]["likely_pr"] == 10
    assert not got[99]["mistyped"] and abs(got[99]["expected_pr"] - 5) < 1e-9
    assert scored(spark.createDataFrame([], TRADE_SCHEMA)) == {}


def test_predicted_corrections_beat_the_base_rate(spark):
    rows = corrections.correction_prediction_model(spark, scale_dir("sf0.1")).collect()
    base = sum(r["corrected"] for r in rows) / len(rows)
    ranked = sorted(rows, key=lambda r: (-r["probability"], r["event_seq_nb"]))
    top = ranked[:len(rows) // 100]
    assert len(rows) > 5000 and 0.01 < base < 0.1
    assert sum(r["corrected"] for r in top) / len(top) > 5 * base


def test_nothing_from_the_future_reaches_a_feature(spark):
    def trade(day, n, price, arrived):
        return (DAY, "A", "X", dt.datetime(2024, 1, 2, 10), n, dt.datetime(2024, 1, day, arrived), Decimal(price))
    early = [trade(3, 1, 10, 9), trade(3, 2, 10, 9), trade(4, 3, 11, 9)]
    late = [trade(4, 4, 99, 20), trade(5, 1, 20, 9), trade(6, 5, 50, 9)]

    def features(rows):
        known = corrections.known_features(corrections.first_arrivals(spark.createDataFrame(rows, TRADE_SCHEMA)))
        return {r["event_seq_nb"]: [r[c] for c in corrections.FEATURES] for r in known.collect()}
    before, after = features(early), features(early + late)
    assert all(after[n] == before[n] for n in before)
    assert after[5][4] == 2 / 34  # one of four earlier trades was corrected by then


def test_planted_groups_of_symbols_are_recovered(spark):
    rng, rows = random.Random(3), []
    for i in range(60):
        centre = [(-6, -5, -7, 1, 2), (-3, -2, -4, 1, 2), (-6, -5, -7, 6, 7)][i % 3]
        rows.append((f"S{i:02}", *[c + rng.gauss(0, 0.2) for c in centre]))
    profiles = spark.createDataFrame(rows, "symbol string, " + ", ".join(f"{c} double" for c in clusters.PROFILE))
    got = {r["symbol"]: r["cluster"] for r in clusters.cluster_symbols(profiles, 3).collect()}
    assert all(got[f"S{i:02}"] == i % 3 for i in range(60))
    assert {r["symbol"]: r["cluster"] for r in clusters.cluster_symbols(profiles.repartition(5), 3).collect()} == got
    assert [r["cluster"] for r in clusters.cluster_symbols(profiles.limit(2), 3).orderBy("symbol").collect()] == [0, 1]
    assert clusters.cluster_symbols(profiles.limit(0), 3).count() == 0


def test_clusters_cover_symbols_with_trades_and_quotes(spark):
    got = clusters.symbol_behaviour_clusters(spark, scale_dir("sf0.01")).collect()
    assert len({r["symbol"] for r in got}) == len(got) > 20 and {r["cluster"] for r in got} == {0, 1, 2, 3}
