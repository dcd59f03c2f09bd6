"""Streams against their batch twins, including a restart from the checkpoint."""

import datetime as dt
import itertools
import os

import pandas as pd
import pytest
from candlewright.plans import backtests as BT
from candlewright.plans import raw_feeds as RF
from candlewright.plans import tick_reports as T
from candlewright.sources.tables import CANDLE_COLUMNS
from candlewright.streaming import ledger as LS
from candlewright.streaming import pipelines as SP
from candlewright.streaming import state_tables as ST
from tests.support import rows_of_spark


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def split_copy(spark, src_dir, dst_dir, names, parts=3):
    """Copy tables as folders of several files so a stream can take them one file per trigger."""
    for name in names:
        spark.read.parquet(os.path.join(src_dir, f"{name}.parquet")).repartition(parts).write.parquet(
            os.path.join(dst_dir, f"{name}.parquet"))
    for name in ["strategy_configs"]:
        spark.read.parquet(os.path.join(src_dir, f"{name}.parquet")).write.parquet(
            os.path.join(dst_dir, f"{name}.parquet"))


def same(a, b, columns):
    ra = sorted(rows_of_spark(a, columns), key=repr)
    rb = sorted(rows_of_spark(b, columns), key=repr)
    assert ra == rb


def test_latest_tick_stream_equals_batch(spark, tmp_path):
    d = folder("odd")
    got = ST.latest_tick_stream(spark, d, base=str(tmp_path))
    same(got, T.latest_tick(spark, d), ["market_id", "datetime", "yes_price", "no_price", "btc_binance",
                                         "btc_coinbase", "btc_kraken", "n_ticks"])


def test_resolution_stream_restart_equals_batch(spark, tmp_path):
    data = str(tmp_path / "data")
    split_copy(spark, folder("odd"), data, ["market_polls"])
    first = ST.resolution_stream(spark, data, base=str(tmp_path / "s"), max_files_per_trigger=1)
    again = ST.resolution_stream(spark, data, base=str(tmp_path / "s"), max_files_per_trigger=1)
    cols = ["market_id", "resolved_yes_gamma", "decided_at", "n_polls"]
    same(first, RF.venue_resolution(spark, data), cols)
    same(again, first, cols)


def expected_closures(spark, d):
    stops = {r["trade_id"]: r for r in BT.stop_loss_exits(spark, d).collect()}
    settled = {r["trade_id"]: r for r in BT.settle_trades(spark, d).collect() if r["exit_reason"] == "resolved"}
    want = {}
    for tid, r in settled.items():
        want[tid] = ("resolved", None, r["resolved_yes"], r["pnl"])
    for tid, r in stops.items():
        if tid in settled or tid in {x["trade_id"] for x in BT.settle_trades(spark, d).collect()}:
            want[tid] = ("stop_loss", r["exit_price"], None, r["pnl"])
    return want


TIME_COLUMN = {"trade_ledger": "opened_at", "candle_ticks": "datetime", "resolutions": "resolved_at"}


def write_time_chunks(spark, src_dir, dst_dir, chunks, start, stop):
    """Append chunks start..stop-1 of each table, cut at common time bounds, oldest first."""
    tables = {n: spark.read.parquet(os.path.join(src_dir, f"{n}.parquet")) for n in TIME_COLUMN}
    lo = min(t.agg({TIME_COLUMN[n]: "min"}).collect()[0][0] for n, t in tables.items())
    hi = max(t.agg({TIME_COLUMN[n]: "max"}).collect()[0][0] for n, t in tables.items())
    step = (hi - lo) / chunks
    for i in range(start, stop):
        a = lo + step * i
        b = hi + dt.timedelta(seconds=1) if i == chunks - 1 else lo + step * (i + 1)
        for n, t in tables.items():
            c = t[TIME_COLUMN[n]]
            t.where((c >= a) & (c < b)).coalesce(1).write.mode("append").parquet(
                os.path.join(dst_dir, f"{n}.parquet"))
    spark.read.parquet(os.path.join(src_dir, "strategy_configs.parquet")).write.mode("overwrite").parquet(
        os.path.join(dst_dir, "strategy_configs.parquet"))


def test_ledger_stream_restart_closes_each_trade_once(spark, tmp_path):
    src = folder("sf0.01")
    data = str(tmp_path / "data")
    base = str(tmp_path / "s")
    write_time_chunks(spark, src, data, chunks=3, start=0, stop=2)
    LS.ledger_stream(spark, data, base=base, max_files_per_trigger=1).collect()
    write_time_chunks(spark, src, data, chunks=3, start=2, stop=3)
    got = LS.ledger_stream(spark, data, base=base, max_files_per_trigger=1).collect()
    ids = [r["trade_id"] for r in got]
    assert len(ids) == len(set(ids))
    want = expected_closures(spark, src)
    have = {r["trade_id"]: (r["exit_reason"], r["exit_price"], r["resolved_yes"], r["pnl"]) for r in got}
    assert set(have) == set(want)
    for tid, w in want.items():
        h = have[tid]
        assert h[0] == w[0] and h[2] == w[2]
        assert h[3] == pytest.approx(w[3])


def test_ledger_stream_single_pass_equals_batch(spark, tmp_path):
    d = folder("odd")
    got = LS.ledger_stream(spark, d, base=str(tmp_path)).collect()
    want = expected_closures(spark, d)
    have = {r["trade_id"]: (r["exit_reason"], r["pnl"]) for r in got}
    assert len(got) == len(have)
    assert set(have) == set(want)
    for tid, w in want.items():
        assert have[tid][0] == w[0]
        assert have[tid][1] == pytest.approx(w[3])


class MarketState:
    """The part of Spark's group state that the ledger uses, held in memory."""

    def __init__(self):
        self.get, self.hasTimedOut, self.due = None, False, None

    @property
    def exists(self):
        return self.get is not None

    def update(self, value):
        self.get = value

    def remove(self):
        self.get = None

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, ms):
        self.due = ms


def ledger_events(*events):
    """Made-up events of one market: a 10:00 trade at 0.62 with stop delta 0.15, quotes, and a YES outcome."""
    names = [c.split()[0] for c in LS.ENVELOPE.split(", ")]
    kinds = {"trade": {"trade_id": "t1", "strategy_id": "s", "side": "YES", "yes_price": 0.62, "no_price": 0.38,
                       "stake": 1.0, "delta": 0.15}, "outcome": {"candle_ts": 1, "g": True, "b": None}, "tick": {}}
    rows = [{"market_id": "m", "kind": kind, "t": pd.Timestamp(at), **kinds[kind], **more} for kind, at, more in events]
    return pd.DataFrame(rows, columns=names)


TRADE = ("trade", "2024-01-01 10:00", {})
OUTCOME = ("outcome", "2024-01-01 11:00", {})
LATE_OUTCOME = ("outcome", "2024-01-02 12:00", {})
CALM = ("tick", "2024-01-01 10:10", {"yes_price": 0.5})
STOP = ("tick", "2024-01-01 10:20", {"yes_price": 0.47})
LOWER = ("tick", "2024-01-01 10:30", {"yes_price": 0.4})


def every_split(events):
    """The events in every order, cut into triggers at every place."""
    for order in itertools.permutations(events):
        for cuts in itertools.product([False, True], repeat=len(events) - 1):
            triggers = [[order[0]]]
            for event, cut in zip(order[1:], cuts):
                if cut:
                    triggers.append([])
                triggers[-1].append(event)
            yield triggers


@pytest.mark.parametrize("events, reason, pnl", [
    ([TRADE, OUTCOME], "resolved", 1 / 0.62 * 0.98 - 1),
    ([TRADE, CALM, OUTCOME, OUTCOME], "resolved", 1 / 0.62 * 0.98 - 1),
    ([TRADE, TRADE, LATE_OUTCOME, CALM], "resolved", 1 / 0.62 * 0.98 - 1),
    ([TRADE, LOWER, STOP, OUTCOME], "stop_loss", 0.47 / 0.62 - 1)])
def test_ledger_closes_a_trade_alike_for_every_order_and_split(events, reason, pnl):
    for triggers in every_split(events):
        state = MarketState()
        for batch in triggers:
            assert not list(LS.close_market(("m",), iter([ledger_events(*batch)]), state))
        assert state.due > pd.Timestamp("2024-01-01 11:00").value // 1_000_000
        state.hasTimedOut = True
        closed = pd.concat(LS.close_market(("m",), iter([]), state)).to_dict("records")
        assert [(r["trade_id"], r["exit_reason"]) for r in closed] == [("t1", reason)]
        assert closed[0]["pnl"] == pytest.approx(pnl)
        assert not state.exists


def test_ledger_stream_waits_for_ticks_that_come_after_the_outcome(spark, tmp_path):
    """Made-up market: its trade and outcome are read two triggers before the tick that stops the trade."""
    data = str(tmp_path / "data")
    at = lambda minute: dt.datetime(2024, 1, 1, 10, minute, tzinfo=dt.timezone.utc)
    stored = {n: spark.read.parquet(os.path.join(folder("sf0.001"), f"{n}.parquet")).schema for n in TIME_COLUMN}

    def add(table, **values):
        row = [values.get(c) for c in stored[table].names]
        spark.createDataFrame([row], stored[table]).coalesce(1).write.mode("append").parquet(f"{data}/{table}.parquet")

    spark.createDataFrame([("s", 0.15)], "config_id string, stop_loss_delta double").write.parquet(
        f"{data}/strategy_configs.parquet")
    add("trade_ledger", trade_id="t1", market_id="m", strategy_id="s", side="YES", opened_at=at(0), yes_price=0.62,
        no_price=0.38, stake=1.0)
    add("resolutions", market_id="m", candle_ts=1, resolved_yes_gamma=True, resolved_at=at(30))
    for minute, price in ((5, 0.6), (20, 0.4), (10, 0.47)):
        add("candle_ticks", market_id="m", datetime=at(minute), yes_price=price, no_price=1 - price)
    got = LS.ledger_stream(spark, data, base=str(tmp_path / "s"), max_files_per_trigger=1).collect()
    assert [(r["exit_reason"], r["exit_price"]) for r in got] == [("stop_loss", 0.47)]
    # Much later events of another market carry the watermark past the outcome: same result, no state.
    later = at(0) + dt.timedelta(days=1)
    add("candle_ticks", market_id="n", datetime=later, yes_price=0.5, no_price=0.5)
    add("trade_ledger", trade_id="t2", market_id="n", strategy_id="s", exit_reason="resolved", pnl=1.0, opened_at=later)
    add("resolutions", market_id="o", candle_ts=2, resolved_at=later)
    again = LS.ledger_stream(spark, data, base=str(tmp_path / "s"), max_files_per_trigger=1).collect()
    assert again == got
    (checkpoint,) = (tmp_path / "s").glob("*/checkpoint")
    assert "m" not in {r[0] for r in spark.read.format("statestore").load(str(checkpoint)).select(
        "key.market_id").collect()}


def test_candle_stream_before_any_outcome_is_empty(spark, tmp_path):
    """The polls of this table end before the first market has been closed for 290 s."""
    got = SP.candle_stream(spark, folder("sf0.001"), base=str(tmp_path))
    assert got.isEmpty() and got.columns == CANDLE_COLUMNS


def test_signal_stream_trades_pass_their_rules(spark, tmp_path):
    from candlewright.streaming import pipelines as P
    trades = P.signal_stream(spark, folder("sf0.01"), base=str(tmp_path)).collect()
    rules = {r["config_id"]: r["entry_rules"] for r in
             spark.read.parquet(os.path.join(folder("sf0.01"), "strategy_configs.parquet")).collect()}
    assert trades
    for t in trades:
        r = rules[t["strategy_id"]]
        assert r["min_edge"] <= t["edge"] <= r["max_edge"]
        assert r["min_price"] < t["yes_price"] < r["max_price"]
    assert len({t["trade_id"] for t in trades}) == len(trades)


def test_latest_tick_stream_matches_sql(spark, tmp_path):
    from tests.support import assert_same_rows, duck
    d = folder("sf0.01")
    assert_same_rows(ST.latest_tick_stream(spark, d, base=str(tmp_path)), duck(d), T.LATEST_TICK_SQL)
