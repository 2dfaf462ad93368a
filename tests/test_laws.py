"""Laws the jobs promise, checked on the provided tables and on hand-made rows."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tests.oracle import rows_of_spark
from tickframe.operators.market import trades_of
from tickframe.operators.timeseries import asof_backward
from tickframe.plans import loads, reports
from tickframe.schema import QUOTE_SCHEMA, TRADE_SCHEMA
from tickframe.sources.tables import read_partitioned

ROOT = "sf0.01"


def test_end_of_day_is_idempotent_and_splits_by_date(spark, tmp_path):
    root = scale_dir(ROOT)
    staged = loads._staged_events(spark, root)
    once = loads.corrected_trades(staged)
    again = loads.corrected_trades(once.withColumn("partition", F.lit("T")))
    assert rows_of_spark(once) == rows_of_spark(again)
    dates = [r[0] for r in staged.select("trade_dt").distinct().collect() if r[0] is not None][:3]
    split = None
    for d in dates:
        part = loads.corrected_trades(staged.where(F.col("trade_dt") == d))
        split = part if split is None else split.unionByName(part)
    whole = once.where(F.col("trade_dt").isin(dates))
    assert rows_of_spark(split) == rows_of_spark(whole)


def test_publish_replaces_only_present_dates(spark, tmp_path):
    root = scale_dir(ROOT)
    staged = loads._staged_events(spark, root)
    out = str(tmp_path / "pub")
    first = loads.publish_end_of_day(spark, staged, out)
    n = first.count()
    # Rerun: unchanged.  A run over one date leaves the others alone.
    assert loads.publish_end_of_day(spark, staged, out).count() == n
    day = staged.where(F.col("trade_dt").isNotNull()).select(F.min("trade_dt")).first()[0]
    loads.publish_end_of_day(spark, staged.where(F.col("trade_dt") == day), out)
    assert read_partitioned(spark, f"{out}/trade", TRADE_SCHEMA).count() + \
        read_partitioned(spark, f"{out}/quote", QUOTE_SCHEMA).count() == n


def test_resume_replaces_staged_dates_in_both_tables(spark, tmp_path):
    out, day, other = str(tmp_path), dt.date(2026, 2, 4), dt.date(2000, 1, 3)
    staged = loads._staged_events(spark, scale_dir("odd"))
    trades, quotes = loads.corrected_trades(staged), loads.corrected_quotes(staged)
    # A stopped run left some rows twice, and a date that staging does not hold.
    for table, rows in (("trade", trades), ("quote", quotes)):
        part = rows.where(F.hour("event_tm") < 12)
        for extra in (part, part, rows.limit(5).withColumn("trade_dt", F.lit(other))):
            extra.write.mode("append").partitionBy("trade_dt").parquet(f"{out}/{table}")
    # That day has quotes only, so its left-over trades must go too; so must those without a date.
    batch = staged.where((F.col("partition") == "Q") | ~F.coalesce(F.col("trade_dt") == day, F.lit(True)))
    for _ in range(2):
        found = loads.resume_end_of_day(spark, batch, out)
        expected = loads.published(loads.corrected_trades(batch), loads.corrected_quotes(batch))
        kept = found.where(~F.col("trade_dt").eqNullSafe(F.lit(other)))
        assert rows_of_spark(kept) == rows_of_spark(expected)
        assert found.where(F.col("trade_dt") == other).count() == 10


def test_merges_keep_rows_without_a_date_and_collapse_repeats(spark, tmp_path):
    root = scale_dir("odd")
    for merge, name in ((loads.merge_corrections_into_trades, "trade"), (loads.merge_corrections_into_quotes, "quote")):
        found = merge(spark, root, str(tmp_path))
        keys = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]
        events = loads._staged_events(spark, root).where(F.col("partition") == name[0].upper()).select(keys)
        either = spark.read.parquet(f"{root}/{name}_ticks.parquet").select(keys).unionByName(events).distinct()
        assert found.count() == either.count() == found.select(keys).distinct().count()
        assert found.where("trade_dt is null").count() == either.where("trade_dt is null").count()
        again = merge(spark, root, str(tmp_path))
        assert rows_of_spark(again) == rows_of_spark(found)


def test_merge_twice_changes_nothing(spark):
    root = scale_dir(ROOT)
    once = loads.merge_corrections_into_trades(spark, root)
    from tickframe.operators.merge import merge_versions
    staged = loads._staged_events(spark, root).where(F.col("partition") == "T")
    twice = merge_versions(once, trades_of(staged), ["arrival_tm", "trade_pr"])
    assert twice.where(F.col("_changed")).count() == 0


def test_as_of_tie_rules(spark):
    # Made-up ticks: equal times decided by sequence; a full tie puts the trade first.
    t0 = dt.datetime(2024, 1, 3, 9, 30)
    d = dt.date(2024, 1, 3)
    trades = spark.createDataFrame([
        (d, "A", "X", None, 1, 5.0), (d, "A", "X", t0, 3, 1.0), (d, "A", "X", t0, 5, 2.0),
        (d, "A", "X", t0 + dt.timedelta(minutes=3), 7, 3.0)],
        "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb int, trade_pr double")
    quotes = spark.createDataFrame([
        (d, "A", "X", None, 0), (d, "A", "X", None, 2), (d, "A", "X", t0, 4), (d, "A", "X", t0, 5),
        (d, "A", "X", t0 + dt.timedelta(minutes=2), 6), (d, "A", "X", t0 + dt.timedelta(minutes=3), 7)],
        "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb int")
    m = asof_backward(quotes, trades, ["trade_dt", "symbol", "exchange"], ["event_tm", "event_seq_nb"],
                      ["trade_pr"], out="_t", right_first_on_tie=True)
    got = {r["event_seq_nb"]: (r["_t"]["trade_pr"] if r["_t"] else None) for r in m.collect()}
    assert got == {0: None, 2: 5.0, 4: 1.0, 5: 2.0, 6: 2.0, 7: 3.0}
    strict = asof_backward(trades, quotes.withColumn("v", F.col("event_seq_nb")),
                           ["trade_dt", "symbol", "exchange"], ["event_tm", "event_seq_nb"], ["v"],
                           out="_q", right_first_on_tie=False)
    got = {r["event_seq_nb"]: (r["_q"]["v"] if r["_q"] else None) for r in strict.collect()}
    assert got == {1: 0, 3: 2, 5: 4, 7: 6}


def _rank_share_ok(values, q, got, tol=0.01):
    # With repeated values a value covers a range of ranks; one of them must be close to q.
    n = len(values)
    lo = sum(1 for v in values if v < got) / n
    hi = sum(1 for v in values if v <= got) / n
    return lo - tol - 1.0 / n <= q <= hi + tol


def test_quantile_sketches_meet_rank_bounds(spark):
    root = scale_dir(ROOT)
    got = {(r["trade_dt"], r["symbol"], r["exchange"]): r for r in reports.approx_spread_quantiles(spark, root).collect()}
    spreads = {}
    for r in reports._spread_quotes(spark, root).select("trade_dt", "symbol", "exchange", "spread").collect():
        spreads.setdefault((r[0], r[1], r[2]), []).append(float(r[3]))
    assert set(got) == set(spreads)
    for k, vals in spreads.items():
        for q, c in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert got[k][c] in vals and _rank_share_ok(vals, q, got[k][c]), (k, c)


def test_heavy_hitters_and_sample(spark):
    root = scale_dir(ROOT)
    staged = loads._staged_events(spark, root).where(F.col("partition").isin("T", "Q"))
    n = staged.count()
    exact = {r[0]: r[1] for r in staged.groupBy("symbol").count().collect()}
    hh = {r["symbol"]: r["approx_rows"] for r in reports.approx_heavy_hitter_symbols(spark, root).collect()}
    assert all(s in hh for s, c in exact.items() if c > 0.01 * n)
    assert all(exact[s] >= 0.005 * n and abs(c - exact[s]) <= 0.001 * n for s, c in hh.items())
    a = reports.sampled_quotes(spark, root)
    b = reports.sampled_quotes(spark, root)
    assert rows_of_spark(a) == rows_of_spark(b)
    total = reports._quotes(spark, root).count()
    k = a.count()
    assert abs(k - 0.01 * total) <= 4 * math.sqrt(total * 0.01 * 0.99)



def test_arrival_lag_quantiles_meet_rank_bounds(spark):
    root = scale_dir(ROOT)
    got = {(r["rec_type"], r["trade_dt"]): r for r in reports.approx_arrival_lag_quantiles(spark, root).collect()}
    lags = {}
    rows = loads._staged_events(spark, root).where(
        F.col("partition").isin("T", "Q") & F.col("event_tm").isNotNull() & F.col("arrival_tm").isNotNull())
    for r in rows.select("rec_type", "trade_dt", "event_tm", "arrival_tm").collect():
        lags.setdefault((r[0], r[1]), []).append((r[3] - r[2]).total_seconds())
    assert set(got) == set(lags)
    for k, vals in lags.items():
        for q, c in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            assert min(abs(got[k][c] - v) for v in vals) < 1e-6 and _rank_share_ok(vals, q, got[k][c]), (k, c)


def test_sample_keeps_symbol_shares(spark):
    root = scale_dir("sf0.1")
    quotes = reports._quotes(spark, root)
    n = quotes.count()
    sample = reports.sampled_quotes(spark, root)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    share = {r[0]: r[1] / n for r in quotes.groupBy("symbol").count().collect()}
    got = {r[0]: r[1] / k for r in sample.groupBy("symbol").count().collect()}
    for sym, s in share.items():
        assert abs(got.get(sym, 0.0) - s) <= 4 * math.sqrt(s * (1 - s) / (n * 0.01)), sym
