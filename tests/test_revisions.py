"""Refreshing published results after corrections.  All ticks are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import scale_dir
from tests.oracle import assert_same, rows_of_spark
from tickframe.plans import analytics, revisions
from tickframe.schema import ANALYTICAL_SCHEMA, QUOTE_SCHEMA, STAGED_SCHEMA, TRADE_SCHEMA
from tickframe.sources import versions
from tickframe.sources.tables import read_partitioned

DAYS = [dt.date(2024, 1, d) for d in range(1, 6)]


def at(day, hour, minute=0):
    return dt.datetime(day.year, day.month, day.day, hour, minute)


def trade(day, hour, n, price, arrival=0):
    return (day, "A", "X", at(day, hour), n, at(day, hour, arrival), Decimal(price))


def quote(day, hour, n, bid=9, arrival=0):
    return (day, "A", "X", at(day, hour), n, at(day, hour, arrival), Decimal(bid), 1, Decimal(bid + 1), 1)


def staged(spark, trades=(), quotes=()):
    t = [(d, "T", s, x, e, n, a, p, None, None, None, None, "T", None) for d, s, x, e, n, a, p in trades]
    q = [(d, "Q", s, x, e, n, a, None, bp, bs, ap, sz, "Q", None) for d, s, x, e, n, a, bp, bs, ap, sz in quotes]
    return spark.createDataFrame(t + q, STAGED_SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_matches_reference_sql(spark, folder):
    root = scale_dir(folder)
    assert_same(revisions.refresh_analytics_after_corrections(spark, root), root, revisions.REFRESHED_ANALYTICS_SQL)


def test_refresh_touches_only_affected_dates(spark, tmp_path):
    out = str(tmp_path)
    first = staged(spark, [trade(d, 10, 1, 5) for d in DAYS], [quote(d, 11, 2) for d in DAYS])
    assert revisions.refresh_analytics(spark, first, out).count() == 5
    assert revisions.refresh_analytics(spark, first, out).count() == 0
    # A later version with the same price, an older one with another price, and one with a missing price change nothing or little.
    old = staged(spark, [(*trade(DAYS[0], 10, 1, 7)[:5], at(DAYS[0], 9), Decimal(7)), (*trade(DAYS[0], 10, 1, 7)[:6], None)])
    assert revisions.refresh_analytics(spark, old, out).count() == 0
    # A corrected trade changes its own date and the closing price of the next one.
    got = revisions.refresh_analytics(spark, staged(spark, [trade(DAYS[1], 10, 1, 6, arrival=30)]), out).collect()
    assert {(r["trade_dt"], r["last_trade_pr"], r["close_pr"]) for r in got} == {(DAYS[1], 6, 5), (DAYS[2], 5, 6)}
    got = revisions.refresh_analytics(spark, staged(spark, quotes=[quote(DAYS[4], 12, 3)]), out)
    assert {r["trade_dt"] for r in got.collect()} == {DAYS[4]} and got.count() == 2
    # What was refreshed step by step equals one enrichment of the published tables.
    tables = [read_partitioned(spark, f"{out}/{n}", s) for n, s in (("trade", TRADE_SCHEMA), ("quote", QUOTE_SCHEMA))]
    whole = read_partitioned(spark, f"{out}/{analytics.ANALYTICAL_TABLE}", ANALYTICAL_SCHEMA)
    assert rows_of_spark(whole) == rows_of_spark(analytics.enrich_quotes(*tables))


def test_first_refresh_writes_each_date_once(spark, tmp_path):
    out, root = str(tmp_path / "out"), str(tmp_path / "in")
    # The trade and the quote of every date come in two versions each.
    ticks = {"trade_ticks": ([trade(d, 10, 1, price, arrival) for d in DAYS for price, arrival in ((4, 1), (5, 2))], TRADE_SCHEMA),
             "quote_ticks": ([quote(d, 11, 2, bid, arrival) for d in DAYS for bid, arrival in ((8, 1), (9, 2))], QUOTE_SCHEMA)}
    for name, (rows, schema) in ticks.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    staged(spark, [trade(DAYS[1], 10, 1, 6, arrival=30)]).write.parquet(f"{root}/staged_events.parquet")
    got = revisions.refresh_analytics_after_corrections(spark, root, out).collect()
    # The second of these dates was not merged, so its versions are still to be reduced.
    assert sorted((r["trade_dt"], r["bid_pr"], r["last_trade_pr"], r["close_pr"]) for r in got) == [(DAYS[1], 9, 6, 5), (DAYS[2], 9, 5, 6)]
    for name, schema in (("trade", TRADE_SCHEMA), ("quote", QUOTE_SCHEMA)):
        assert {r["trade_dt"] for r in read_partitioned(spark, f"{out}/{name}", schema).collect()} == set(DAYS)
        assert versions.unused(spark, f"{out}/{name}") == []
    assert revisions.refresh_analytics_after_corrections(spark, root, out).count() == 0


def test_a_run_after_a_stopped_one_finishes_its_work(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    revisions.refresh_analytics(spark, staged(spark, [trade(d, 10, 1, 5) for d in DAYS], [quote(d, 11, 2) for d in DAYS]), out)
    fix = staged(spark, [trade(DAYS[1], 10, 1, 6, arrival=30)])
    with monkeypatch.context() as patch:
        def stop(*_):
            raise RuntimeError("stopped")
        patch.setattr(revisions, "publish_analytics", stop)  # trades are merged by then, quotes not enriched yet
        with pytest.raises(RuntimeError):
            revisions.refresh_analytics(spark, fix, out)
    got = revisions.refresh_analytics(spark, fix, out).collect()
    assert {(r["trade_dt"], r["last_trade_pr"], r["close_pr"]) for r in got} == {(DAYS[1], 6, 5), (DAYS[2], 5, 6)}
    assert revisions.refresh_analytics(spark, fix, out).count() == 0
