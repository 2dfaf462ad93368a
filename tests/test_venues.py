"""Venue comparisons against sequential sweeps over random ticks.  All ticks are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tickframe.operators import venues
from tickframe.schema import QUOTE_SCHEMA, TRADE_SCHEMA

DAY, OPEN = dt.date(2024, 1, 3), dt.datetime(2024, 1, 3, 9, 30)


def random_ticks(seed, exchanges, seconds=900, n=400):
    """Quotes and trades with equal times, prices of 0, crossed quotes and missing times, each with its own key."""
    rng, seen = random.Random(seed), set()
    quotes, trades = [], []
    for seq in range(2 * n):
        tm = None if rng.random() < 0.02 else OPEN + dt.timedelta(seconds=rng.randrange(seconds), microseconds=rng.choice([0, 0, 250_000]))
        symbol, exchange, number = rng.choice("AAB"), rng.choice(exchanges), rng.choice([seq, rng.randrange(2 * n)])
        if (symbol, exchange, tm, number) in seen:
            continue
        seen.add((symbol, exchange, tm, number))
        bid = Decimal(rng.choice([0, 95, 96, 97, 98, 99]))
        if seq % 2:
            quotes.append((DAY, symbol, exchange, tm, number, tm, bid, 1, Decimal(rng.choice([0, 97, 98, 99, 100])), 1))
        else:
            trades.append((DAY, symbol, exchange, tm, number, tm, Decimal(rng.choice([0, 96, 97, 98]))))
    return quotes, trades


def order(tick):
    return (tick[3] is not None, tick[3] or OPEN, tick[4])


def swept_times(quotes):
    """Microseconds quoted, at the best bid and at the best ask, by stepping from quote to quote."""
    total = defaultdict(lambda: [0, 0, 0])
    for symbol in {q[1] for q in quotes}:
        timed = sorted((q for q in quotes if q[1] == symbol and q[3] is not None), key=order)
        shown = {}
        for i, q in enumerate(timed):
            shown[q[2]] = q
            lasts = (timed[min(i + 1, len(timed) - 1)][3] - q[3]) // dt.timedelta(microseconds=1)
            bid, ask = max(s[6] for s in shown.values()), min((s[8] for s in shown.values() if s[8] > 0), default=None)
            for exchange, s in shown.items():
                spent = total[symbol, exchange]
                spent[0] += lasts
                spent[1] += lasts * (s[6] == bid > 0)
                spent[2] += lasts * (s[8] == ask)
    return dict(total)


@pytest.mark.parametrize("seed,exchanges", [(1, "XYZ"), (2, "XYZUVW"), (3, "X")])
def test_time_at_best_matches_a_sweep(spark, seed, exchanges):
    quotes, _ = random_ticks(seed, exchanges)
    got = venues.time_at_best(spark.createDataFrame(quotes, QUOTE_SCHEMA)).collect()
    assert {(r["symbol"], r["exchange"]): [r["quoted_us"], r["best_bid_us"], r["best_ask_us"]] for r in got} == swept_times(quotes)


def test_a_single_venue_is_always_best(spark):
    quotes = [(DAY, "A", "X", OPEN + dt.timedelta(minutes=7 * i), i, None, Decimal(9 + i), 1, Decimal(20 - i), 1) for i in range(5)]
    quotes.append((DAY, "B", "X", OPEN, 9, None, Decimal(1), 1, Decimal(2), 1))
    got = {r["symbol"]: (r["best_bid_share"], r["best_ask_share"]) for r in
           venues.time_at_best(spark.createDataFrame(quotes, QUOTE_SCHEMA)).collect()}
    assert got == {"A": (1.0, 1.0), "B": (None, None)}


def test_execution_costs_match_a_search(spark):
    quotes, trades = random_ticks(5, "XY", seconds=1800)
    sums = defaultdict(list)
    for t in trades:
        own = [q for q in sorted(quotes, key=order) if q[1:3] == t[1:3]]
        before = [q for q in own if order(q) < order(t)]
        if t[3] is None or t[6] <= 0 or not before or not 0 < before[-1][6] <= before[-1][8]:
            continue
        bid, ask = before[-1][6], before[-1][8]
        later = [q for q in own if q[3] is None or q[3] <= t[3] + dt.timedelta(seconds=300)][-1]
        mid, side = (bid + ask) / 2, (2 * t[6] > bid + ask) - (2 * t[6] < bid + ask)
        moved = float(20000 * side * ((later[6] + later[8]) / 2 - mid) / mid) if 0 < later[6] <= later[8] else None
        sums[t[1:3]].append((side, float(10000 * (ask - bid) / mid), float(20000 * abs(t[6] - mid) / mid), moved))
    got = venues.execution_costs(spark.createDataFrame(trades, TRADE_SCHEMA), spark.createDataFrame(quotes, QUOTE_SCHEMA)).collect()
    assert {(r["symbol"], r["exchange"]) for r in got} == set(sums) and sum(r["trades"] for r in got) > 50
    for r in got:
        rows = sums[r["symbol"], r["exchange"]]
        moves = [m for *_, m in rows if m is not None]
        assert (r["trades"], r["buys"], r["sells"]) == (len(rows), sum(s == 1 for s, *_ in rows), sum(s == -1 for s, *_ in rows))
        assert r["quoted_bps"] == pytest.approx(sum(q for _, q, *_ in rows) / len(rows))
        assert r["effective_bps"] == pytest.approx(sum(e for *_, e, _ in rows) / len(rows))
        assert r["impact_bps"] == pytest.approx(sum(moves) / len(moves))
