"""Streamed tables change only in the hours that a batch affects.  All ticks are made up for the tests."""

import datetime as dt
from decimal import Decimal

from tickframe.operators.dedup import latest_trades
from tickframe.schema import TRADE_SCHEMA
from tickframe.sources.versions import current
from tickframe.streaming import hours

MON, TUE = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def hour(day, h):
    return (day, (dt.datetime(day.year, day.month, day.day, h) - dt.datetime(1970, 1, 1)) // dt.timedelta(hours=1))


def trades(spark, *rows):
    return spark.createDataFrame([(day, "A", "X", None if h is None else dt.datetime(day.year, day.month, day.day, h, 30), n, arrival, Decimal(price))
                                  for day, h, n, arrival, price in rows], TRADE_SCHEMA)


def test_versions_are_added_read_and_compacted(spark, tmp_path):
    path, late = str(tmp_path / "trade"), dt.datetime(2024, 1, 5)
    assert hours.add_versions(trades(spark, (MON, 10, 1, None, 1), (MON, None, 2, None, 2), (TUE, 10, 3, None, 3)), path) \
        == {hour(MON, 10), (MON, None), hour(TUE, 10)}
    before = current(spark, path)[1]
    for _ in range(2):  # a repeated batch
        hours.add_versions(trades(spark, (MON, 10, 1, late, 5)), path)

    def prices():
        return sorted(int(r["trade_pr"]) for r in latest_trades(hours.read_versions(spark, path, TRADE_SCHEMA)).collect())

    assert prices() == [2, 3, 5] and hours.read_versions(spark, path, TRADE_SCHEMA).count() == 5
    hours.compact_hours(spark, path, TRADE_SCHEMA, latest_trades)
    after = current(spark, path)[1]
    assert prices() == [2, 3, 5] and hours.read_versions(spark, path, TRADE_SCHEMA).count() == 3
    assert {folder for folder in before if before[folder] != after[folder]} == {f"trade_dt=2024-01-01/hour={hour(MON, 10)[1]}"}
    assert hours.read_versions(spark, path, TRADE_SCHEMA, {(MON, None)}).count() == 1
