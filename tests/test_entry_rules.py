import datetime as dt
import itertools
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from candlewright.operators.entry_rules import entry_rule_search
from candlewright.plans import trade_reports

GRID = {"edges": [0.0, 0.01, 0.02, 0.05], "times": [15, 30, 60], "prices": [0.04, 0.09, 0.5, 0.94]}
SCHEMA = ("strategy string, market_id string, opened_at timestamp, edge double, time_remaining int, "
          "yes_price double, pnl double")


def brute_search(rows, edges, times, prices):
    """Try every combination of bounds on every trade."""
    found = {}
    by_strategy = defaultdict(list)
    for r in rows:
        if None not in (r[3], r[4], r[5]):
            by_strategy[r[0]].append(r)
    for strategy, own in by_strategy.items():
        first = {}
        for r in own:
            first[r[1]] = min(r[2], first.get(r[1], r[2]))
        order = sorted(first, key=lambda m: (first[m], m))
        early = set(order[:len(order) * 4 // 5])
        best = None
        pairs = [itertools.combinations(axis, 2) for axis in (edges, times, prices)]
        for (e1, e2), (t1, t2), (p1, p2) in itertools.product(*pairs):
            inside = [r for r in own if e1 <= r[3] <= e2 and t1 <= r[4] <= t2 and p1 <= r[5] <= p2]
            parts = [[Decimal(repr(r[6])) for r in inside if (r[1] in early) == side] for side in (True, False)]
            if parts[0]:
                result = (-round(sum(parts[0]), 6), e1, e2, t1, t2, p1, p2, len(parts[0]), len(parts[1]),
                          float(round(sum(parts[1], Decimal(0)), 6)))
                best = min(best, result) if best else result
        if best:
            found[strategy] = (*best[1:8], float(-best[0]), *best[8:])
    return found


def searched(df):
    return {r.strategy: tuple(r)[1:] for r in df.collect()}


def test_search_matches_trying_every_box(spark):
    choose = random.Random(5)
    start = dt.datetime(2026, 3, 1)
    rows = [(choose.choice("abc"), f"m{choose.randrange(12)}", start + dt.timedelta(minutes=choose.randrange(9000)),
             choose.choice([None, -0.01, 0.0, 0.01, 0.015, 0.02, 0.03, 0.05, 0.06]),
             choose.choice([None, 10, 15, 20, 30, 45, 60, 61]),
             choose.choice([None, 0.03, 0.04, 0.07, 0.09, 0.3, 0.5, 0.94, 0.95]),
             choose.choice([-1.0, 0.1, 0.2, 0.3, 1 / 3, 2.2])) for _ in range(400)]
    rows += [("outside", "m1", start, 0.5, 30, 0.5, 9.0), ("one market", "m1", start, 0.01, 30, 0.5, 9.0)]
    got = searched(entry_rule_search(spark.createDataFrame(rows, SCHEMA), **GRID))
    want = brute_search(rows, GRID["edges"], GRID["times"], GRID["prices"])
    assert set(got) == set("abc") and got.keys() == want.keys()
    for strategy in want:
        assert got[strategy] == pytest.approx(want[strategy]), strategy


def test_full_grid_on_stored_trades(spark, odd_dir):
    """The chosen bounds hold on a recount, and a coarser search never earns more."""
    trades = trade_reports.settled_trades(spark, odd_dir).cache()
    rows = [tuple(r) for r in trades.select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()]
    got, coarse = searched(entry_rule_search(trades)), searched(entry_rule_search(trades, **GRID))
    assert got and coarse.keys() <= got.keys()
    for strategy, (e1, e2, t1, t2, p1, p2, n_early, early, n_late, late) in got.items():
        again = brute_search([r for r in rows if r[0] == strategy], [e1, e2], [t1, t2], [p1, p2])[strategy]
        assert again == pytest.approx((e1, e2, t1, t2, p1, p2, n_early, early, n_late, late))
        assert strategy not in coarse or early >= coarse[strategy][7] - 1e-9
    trades.unpersist()
