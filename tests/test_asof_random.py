"""The bucketed as-of match against a brute-force search on random made-up ticks."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tickframe.operators.timeseries import asof_backward, ewma, latest_per_member

BY = ["trade_dt", "symbol", "exchange"]
ORDER = ["event_tm", "event_seq_nb"]


def _ticks(seed: int, n: int, untimed: float = 0.05, sequence: int = 30):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 3, 9, 30)
    rows = []
    for i in range(n):
        # Times cluster on a coarse grid so equal times and bucket edges are common.
        t = None if rnd.random() < untimed else base + dt.timedelta(seconds=rnd.choice([0, 59, 60, 61, 119, 120]) +
                                                                   60 * rnd.randint(0, 40))
        rows.append((dt.date(2024, 1, 3), rnd.choice(["HOT", "HOT", "HOT", "COLD"]), rnd.choice(["XA", "XB"]),
                     t, rnd.randint(-sequence, sequence), i))
    return rows


def _key(r):
    return (r[3] is not None, r[3] or dt.datetime.min, r[4])


@pytest.mark.parametrize(("seed", "untimed", "sequence"), [(1, 0.05, 30), (2, 0.7, 9000)])
@pytest.mark.parametrize("right_first", [True, False])
def test_asof_matches_brute_force(spark, seed, untimed, sequence, right_first):
    schema = "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb int, v int"
    left_rows, right_rows = (_ticks(s, 600, untimed, sequence) for s in (seed, seed + 100))
    # One row per event key on each side, as after correction.
    left_rows = list({(r[0], r[1], r[2], r[3], r[4]): r for r in left_rows}.values())
    right_rows = list({(r[0], r[1], r[2], r[3], r[4]): r for r in right_rows}.values())
    left, right = spark.createDataFrame(left_rows, schema), spark.createDataFrame(right_rows, schema)
    got = {(r["symbol"], r["exchange"], r["event_tm"], r["event_seq_nb"]): (r["_m"]["v"] if r["_m"] else None)
           for r in asof_backward(left, right, BY, ORDER, ["v"], out="_m", right_first_on_tie=right_first,
                                  bucket_seconds=60).collect()}
    for lr in left_rows:
        best = None
        for rr in right_rows:
            if rr[:3] != lr[:3]:
                continue
            earlier = _key(rr) < _key(lr) or (_key(rr) == _key(lr) and right_first)
            if earlier and (best is None or _key(rr) > _key(best)):
                best = rr
        assert got[(lr[1], lr[2], lr[3], lr[4])] == (best[5] if best else None), lr


def test_asof_attaches_series_without_joining_the_rows(spark):
    schema = "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb int, v int"
    left, right = (spark.createDataFrame(_ticks(seed, 300), schema) for seed in (11, 12))
    plan = asof_backward(left, right, BY, ORDER, ["v"])._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    series = left.where("symbol = 'HOT' AND exchange = 'XA'").select(*BY).distinct().withColumn("close", F.lit(7))
    got = asof_backward(left, right, BY, ORDER, ["v"], series=series, bucket_seconds=60).collect()
    assert len(got) == left.count()
    assert all(r["close"] == (7 if (r["symbol"], r["exchange"]) == ("HOT", "XA") else None) for r in got)


def test_latest_per_member_matches_brute_force(spark):
    schema = "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb int, v int"
    rows = list({(r[0], r[1], r[2], r[3], r[4]): r for r in _ticks(5, 800)}.values())
    df = spark.createDataFrame(rows, schema)
    out = latest_per_member(df, ["trade_dt", "symbol"], ORDER, "exchange", ["v"], bucket_seconds=60)
    got = {(r["symbol"], r["exchange"], r["event_tm"], r["event_seq_nb"], r["of"]): r["_latest"]["v"] for r in out.collect()}
    want = {}
    for q in rows:
        for venue in ("XA", "XB"):
            cands = [r for r in rows if r[1] == q[1] and r[2] == venue and _key(r) <= _key(q)]
            if cands:
                want[(q[1], q[2], q[3], q[4], venue)] = max(cands, key=_key)[5]
    assert got == want


@pytest.mark.parametrize("alpha", [0.1, 0.9])
def test_ewma_matches_the_recurrence(spark, alpha):
    schema = "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb int, v int"
    rows = list({r[:5]: r for r in _ticks(7, 9000, 0.3, 3000)}.values())
    got = {tuple(r)[:5]: r["ewma"] for r in ewma(spark.createDataFrame(rows, schema), BY, ORDER, "v", alpha).collect()}
    assert len(got) == len(rows)
    state = {}
    for r in sorted(rows, key=_key):
        state[r[:3]] = alpha * r[5] + (1 - alpha) * state[r[:3]] if r[:3] in state else float(r[5])
        assert got[r[:5]] == pytest.approx(state[r[:3]], rel=1e-9)
