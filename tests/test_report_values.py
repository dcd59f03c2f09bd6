"""Reports over a few hand-made ticks, trades and bars, with the expected rows worked out by hand."""

import datetime as dt
import json
import statistics
from collections import defaultdict

import pytest

from candlewright.functions.columns import EXCHANGES
from candlewright.operators import bars as BR
from candlewright.operators import trade_analytics as TA
from candlewright.plans import backtests as BT
from candlewright.plans import raw_feeds as RF
from candlewright.plans import tick_reports as T

START = dt.datetime(2026, 3, 1)
EPOCH = int(START.replace(tzinfo=dt.timezone.utc).timestamp())
# market, second, Binance price, YES price, NO price, venue outcome
TICKS = [("a", 5, 100.0, 0.5, 0.5, True), ("a", 15, None, 0.6, 0.5, True), ("a", 70, 101.0, None, 0.4, True),
         ("a", 299, 102.04, 0.7, 0.3, True), ("b", 300, 200.0, 0.4, 0.6, False), ("b", 595, 197.92, 0.2, 0.9, False),
         ("c", 610, None, 0.5, 0.5, None)]
RULES = {"min_edge": 0.1, "max_edge": 0.2, "min_time": None, "max_time": None, "min_price": None, "max_price": None}


def at(second):
    return START + dt.timedelta(seconds=second)


def minute(n):
    return at(60 * n)


@pytest.fixture(scope="module")
def tiny(spark, small_dir, tmp_path_factory):
    """A data folder with three markets, in the stored layouts."""
    folder = str(tmp_path_factory.mktemp("tiny"))

    def write(name, rows):
        schema = spark.read.parquet(f"{small_dir}/{name}.parquet").schema
        data = [tuple(r.get(c) for c in schema.names) for r in rows]
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")

    write("candle_ticks", [{"market_id": m, "datetime": at(s), "btc_binance": spot, "yes_price": yes, "no_price": no,
                            "resolved_yes_gamma": outcome} for m, s, spot, yes, no, outcome in TICKS])
    write("legacy_ticks", [])
    write("resolutions", [{"market_id": m, "candle_ts": EPOCH + s, "interval_s": 300, "resolved_at": at(s + 400),
                           "series": "btc-updown-5m"} for m, s in (("a", 0), ("b", 300), ("c", 600))])
    write("strategy_configs", [
        {"config_id": name, "kind": kind, "algorithm": "", "features": features, "entry_rules": RULES,
         "params_json": json.dumps({"min_count": 2}), "retrain_every_n_candles": 1}
        for name, kind, features in (("plain", "ml", ["yes_price", "pct_change_binance"]),
                                     ("absent", "ml", ["spread", "moon"]), ("cells", "lookup", []))])
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def near(*values):
    return tuple(pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in values)


def test_valid_rows(spark, tiny):
    got = {r.config_id: tuple(r)[1:] for r in T.valid_rows(spark, tiny).collect()}
    assert got == {"plain": near(7, 5, 5 / 7, 2 / 7, []), "absent": near(7, 6, 6 / 7, 1 / 7, ["moon"]),
                   "cells": near(7, 7, 1.0, 0.0, [])}


def test_cumulative_valid_rows(spark, tiny):
    got = {(r.feature_set, r.minute): (r.valid, r.cum_valid) for r in T.cumulative_valid_rows(spark, tiny).collect()}
    valid = {"pct_change_binance,yes_price": [2, 0, 1, 1, 1, 0], "moon,spread": [2, 0, 1, 1, 1, 1],
             "": [2, 1, 1, 1, 1, 1]}
    assert got == {(name, minute(m)): (counts[i], sum(counts[:i + 1]))
                   for name, counts in valid.items() for i, m in enumerate([0, 1, 4, 5, 9, 10])}


def test_availability_timeline(spark, tiny):
    got = {(r.column, r.minute): (r.rows, r.share, r.first_minute) for r in T.availability_timeline(spark, tiny).collect()}
    count = {0: 2, 1: 1, 4: 1, 5: 1, 9: 1, 10: 1}
    share = {"yes_price": {1: 0.0}, "no_price": {}, "btc_binance": {0: 0.5, 10: 0.0},
             "btc_coinbase": dict.fromkeys(count, 0.0), "btc_kraken": dict.fromkeys(count, 0.0)}
    first = {"yes_price": minute(0), "no_price": minute(0), "btc_binance": minute(0)}
    assert got == {(c, minute(m)): (count.get(m, 0), share[c].get(m, 1.0) if m in count else None, first.get(c))
                   for c in share for m in range(11)}


def test_time_bucket_stats(spark, tiny):
    got = {(r.bucket, r.metric): tuple(r)[2:] for r in T.time_bucket_stats(spark, tiny).collect()}
    alone = {(290, "pct_change_binance"): 0.0, (290, "yes_price"): 0.6, (290, "no_price"): 0.5, (290, "spread"): 0.1,
             (230, "pct_change_binance"): 0.01, (230, "no_price"): 0.4}
    want = {k: near(1, v, None, v, v, v) for k, v in alone.items()}
    for metric, pair in {"pct_change_binance": (0.0204, -0.0104), "yes_price": (0.7, 0.2), "no_price": (0.3, 0.9),
                         "spread": (0.0, 0.1)}.items():
        mean = sum(pair) / 2
        want[0, metric] = near(2, mean, statistics.stdev(pair), mean, min(pair), max(pair))
    assert got == want


def test_candle_colors(spark, tiny):
    assert rows(T.candle_colors(spark, tiny)) == [near("green", 1, 0.5, 0.0204), near("red", 1, 0.5, -0.0104)]


def test_mispricing_by_move(spark, tiny):
    got = {r.bucket: tuple(r)[1:] for r in T.mispricing_by_move(spark, tiny, min_rows=1).collect()}
    assert got == {0: near(0.0005, 3, 0.5, 2 / 3, 2 / 3 - 0.5), 20: near(0.0205, 1, 0.7, 1.0, 0.3),
                   -11: near(-0.0105, 1, 0.2, 0.0, -0.2)}
    assert T.mispricing_by_move(spark, tiny).isEmpty()


def test_lookup_probability(spark, tiny):
    """Only the cell of the first ticks holds more than one; two of its three markets closed up."""
    got = {(r.market_id, r.datetime): tuple(r)[2:] for r in BT.lookup_probability(spark, tiny, min_count=2).collect()}
    assert got == {("a", at(5)): near(300, 0.0, 3, 2 / 3), ("b", at(300)): near(300, 0.0, 3, 2 / 3),
                   ("c", at(610)): near(300, 0.0, 3, 2 / 3), ("a", at(15)): near(290, 0.0, 1, None),
                   ("a", at(70)): near(235, 0.01, 1, None), ("a", at(299)): near(6, 0.0204, 1, None),
                   ("b", at(595)): near(5, -0.0104, 1, None)}


def test_entry_signals_and_trades(spark, tiny):
    """At 0.40 the edge is beyond the upper bound, so market b opens no trade."""
    edge = 2 / 3 - 0.5
    assert rows(BT.entry_signals(spark, tiny)) == [
        near("cells", m, at(s), 300, 0.5, 2 / 3, edge) for m, s in (("a", 5), ("c", 610))]
    first, again = BT.open_trades(spark, tiny).orderBy("market_id").collect(), BT.open_trades(spark, tiny)
    assert [tuple(r)[1:] for r in first] == [
        near(at(s), m, "cells", "YES", 1.0, 0.5, 0.5, 0.0, 2 / 3, edge, None, None, None, None, None)
        for m, s in (("a", 5), ("c", 610))]
    assert {r.trade_id for r in first} == {r.trade_id for r in again.collect()} and first[0][0] != first[1][0]


def trades(spark, data):
    return spark.createDataFrame(data, "strategy string, edge double, time_remaining int, pnl double")


def test_edge_realisation(spark):
    """Bins are 0.01 wide from 0 to 0.12; a strategy with one edge has one bin in the middle."""
    df = trades(spark, [("a", 0.0, 1, 1.0), ("a", 0.054, 1, -1.0), ("a", 0.056, 1, 0.5), ("a", 0.12, 1, 2.0),
                        ("a", None, 1, 9.0), ("b", 0.5, 1, 1.0)])
    got = {(r.strategy, r.bin): (r.n, r.mean_edge, r.mean_pnl) for r in TA.edge_realisation(df).collect()}
    single = [k for k in got if k[0] == "b"]
    assert len(single) == 1 and single[0][1] in (6, 7) and got.pop(single[0]) == (1, 0.5, 1.0)
    assert got == {("a", 1): (1, 0.0, 1.0), ("a", 6): near(2, 0.055, -0.25), ("a", 12): (1, 0.12, 2.0)}


def test_edge_time_matrix(spark):
    """Edges of exactly 0.01, above 0.15 or missing count nowhere, so no other time bucket appears."""
    df = trades(spark, [("a", 0.02, 45, 1.0), ("a", 0.03, 59, -1.0), ("a", 0.15, 30, -1.0), ("a", 0.01, 90, 1.0),
                        ("a", 0.2, 120, 1.0), ("a", None, 150, 1.0), ("a", 0.05, None, 1.0)])
    got = {(r.time_bucket, r.edge_lo, r.edge_hi): (r.n, r.win_rate, r.mean_pnl) for r in TA.edge_time_matrix(df).collect()}
    want = {(30, k / 100, (k + 2) / 100): (0, None, None) for k in range(1, 15, 2)}
    assert got == want | {(30, 0.01, 0.03): (2, 0.5, 0.0), (30, 0.13, 0.15): (1, 0.0, -1.0)}


def test_edge_histogram(spark):
    df = trades(spark, [("a", 0.0, 1, 1.0), ("a", 0.2, 1, 1.0), ("b", 0.055, 1, 1.0), ("b", None, 1, 1.0)])
    got = {(r.strategy, r.bin): tuple(r)[2:] for r in TA.edge_histogram(df).collect()}
    held = {("a", 1), ("a", 20), ("b", 6)}
    assert got == {(s, b): near((b - 1) / 100, b / 100, int((s, b) in held)) for s in "ab" for b in range(1, 21)}


def test_bar_direction_and_outcome(spark):
    bars = [("x", "i", n, o, o, o, c, 1.0) for n, (o, c) in enumerate([(100.0, 101.0), (100.0, 99.0), (5.0, 5.0), (0.0, 1.0)])]
    df = spark.createDataFrame(bars, "exchange string, instrument string, candle_ts long, open double, high double, "
                                     "low double, close double, volume double")
    assert [tuple(r)[3:] for r in BR.bar_direction(df).orderBy("candle_ts").collect()] == [
        (1.0, "green"), (-1.0, "red"), (0.0, "doji"), (None, None)]
    assert [r.resolved_yes_bar for r in BR.bar_resolution(df).orderBy("candle_ts").collect()] == [True, False, False, True]


@pytest.fixture(scope="module")
def series(spark, odd_dir):
    """Per bar series: (open, move, colour, averages of the bar before), walked through in time."""
    key = lambda r: (r.exchange, r.instrument, r.candle_ts)
    moves = {key(r): (r.move_pct, r.color) for r in RF.bar_direction(spark, odd_dir).collect()}
    averages = defaultdict(dict)
    for job in (RF.sma, RF.ema_full):
        for r in job(spark, odd_dir).collect():
            averages[key(r)] |= r.asDict()
    found = defaultdict(list)
    before = None
    for r in sorted(RF.decode_bars(spark, odd_dir).collect(), key=key):
        same = before and key(before)[:2] == key(r)[:2]
        found[r.exchange, r.instrument].append((r.open, *moves[key(r)], averages[key(before)] if same else {}))
        before = r
    return found


def test_ma_direction_stats(spark, odd_dir, series):
    groups = defaultdict(list)
    for name, bars in series.items():
        for open_, move, color, averages in bars:
            for average in ("sma9", "sma20", "ema9", "ema20"):
                value = averages.get(average)
                if None not in (open_, value) and open_ != value:
                    groups[(*name, average, "above" if open_ > value else "below")].append((move, color))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in RF.ma_direction_stats(spark, odd_dir).collect()}
    assert got.keys() == groups.keys() and got
    for key, found in groups.items():
        n, colors, moves = len(found), [c for _, c in found], [m for m, _ in found if m is not None]
        green, red = colors.count("green"), colors.count("red")
        assert got[key] == near(n, green, red, green / n, red / n, statistics.fmean(moves), statistics.median(moves),
                                statistics.stdev(moves) if len(moves) > 1 else None), key


def test_ema_regime_stats(spark, odd_dir, series):
    got = {tuple(r)[:5]: tuple(r)[5:] for r in RF.ema_regime_stats(spark, odd_dir).collect()}
    want = {}
    for name, bars in series.items():
        emas = [(o, m, [a.get(f"ema{s}") for s in (9, 20, 34)]) for o, m, _, a in bars]
        counted = [(tuple(o > e for e in prior), m) for o, m, prior in emas if None not in prior and m is not None]
        for flags in [(x, y, z) for x in (True, False) for y in (True, False) for z in (True, False)] if counted else []:
            moves = [m for f, m in counted if f == flags]
            want[(*name, *flags)] = near(len(moves), len(moves) / len(counted), statistics.fmean(moves) if moves else 0.0)
    assert got == want and got


def test_attached_opens(spark, odd_dir):
    opens = {(r.exchange, r.instrument, r.candle_ts): r.open for r in RF.decode_bars(spark, odd_dir).collect()}
    want = {}
    for m in RF.decode_markets(spark, odd_dir).collect():
        und = m.series.split("-updown")[0].upper()
        names = (f"{und}USDT", f"{und}-USD", f"X{'XBT' if und == 'BTC' else und}ZUSD")
        found = [opens.get((x, name, m.candle_ts)) for x, name in zip(EXCHANGES, names)]
        want[m.market_id] = (m.candle_ts, *found, found.count(None))
    assert {r.market_id: tuple(r)[1:] for r in RF.attach_opens_job(spark, odd_dir).collect()} == want
    assert any(None not in row for row in want.values())
