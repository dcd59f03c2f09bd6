import datetime as dt
from collections import defaultdict

import pytest
from candlewright.operators import replays as RP
from candlewright.operators.ticks import earliest_resolution
from candlewright.plans import backtests as BT
from candlewright.plans import trade_reports as TR
from candlewright.sources.tables import resolutions, trade_ledger

T0 = dt.datetime(2026, 3, 1)
TRADES = ("trade_id string, strategy_id string, strategy string, market_id string, opened_at timestamp, side string, "
          "stake double, yes_price double, no_price double, resolved_yes boolean, resolved_at timestamp, "
          "exit_reason string, exit_price double, pnl double")
TICKS = "market_id string, datetime timestamp, yes_price double, no_price double"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def grouped_ticks(ticks):
    out = defaultdict(list)
    for t in ticks.collect():
        out[t.market_id].append(t)
    return out


def same(got, want, keys):
    found = {tuple(r[k] for k in keys): tuple(r) for r in got.collect()}
    assert found.keys() == want.keys()
    for key, row in want.items():
        for value, expected in zip(found[key], row):
            assert value == (pytest.approx(expected, abs=1e-6) if isinstance(expected, float) else expected), key


def payout(won, stake, price):
    return stake / price * 0.98 - stake if won else -stake


def brute_sweep(ledger, ticks, outcomes):
    """Try every later tick of every trade."""
    ticks, outcome = grouped_ticks(ticks), {r.market_id: r.settle_yes for r in outcomes.collect()}
    want = {}
    for t in ledger.collect():
        won = outcome.get(t.market_id)
        if (t.side or "").upper() != "YES" or t.stake is None or not (t.yes_price or 0) > 0 or won is None:
            continue
        later = sorted((q.datetime, q.yes_price) for q in ticks[t.market_id]
                       if q.datetime > t.opened_at and None not in (q.yes_price, q.no_price))
        strategy = t.strategy_id or "unknown"
        for delta in [*RP.STOP_DISTANCES, None]:
            row = want.setdefault((strategy, delta), [strategy, delta, 0, 0, 0, 0.0])
            hit = next((p for _, p in later if p <= t.yes_price - delta), None) if delta else None
            row[2] += 1
            row[3] += hit is not None
            row[4] += hit is not None and won
            row[5] += payout(won, t.stake, t.yes_price) if hit is None else t.stake * hit / t.yes_price - t.stake
    return want


def test_stop_sweep_matches_trying_every_tick(spark, odd_dir):
    got = BT.stop_loss_sweep(spark, odd_dir)
    want = brute_sweep(trade_ledger(spark, odd_dir), BT.quotes(spark, odd_dir), BT.market_outcomes(spark, odd_dir))
    assert sum(r[3] for r in want.values())
    same(got, want, ["strategy", "stop_loss_delta"])


def test_stop_is_found_in_any_later_block(spark):
    """Lows in the own five minutes, the same span, a later span and days later; none before the trade counts."""
    moments = {"own": 20, "span": 2000, "later": 40_000, "days": 500_000}
    ticks = [(m, at(s), p, 0.5) for m, hit in moments.items()
             for s, p in [(5, 0.1), (15, 0.6), (hit, 0.4), (hit, 0.39), (hit + 1, 0.2), (hit + 90_000, 0.1)]]
    ticks += [("never", at(15), 0.5, 0.5), ("never", at(700), 0.1, None)]
    orders = [(m, at(10), 0.45) for m in [*moments, "never", "unquoted"]]
    found = RP.first_ticks_at_stop(spark.createDataFrame(orders, "market_id string, opened_at timestamp, stop_at double"),
                                   spark.createDataFrame(ticks, TICKS)).collect()
    assert {r.market_id: (r.exit_at, r.exit_price) for r in found} == {m: (at(s), 0.39) for m, s in moments.items()}


def brute_delays(trades, ticks, windows):
    """Look for the next priced tick of every trade and delay."""
    ticks = grouped_ticks(ticks)
    closes = {r.market_id: dt.datetime.fromtimestamp(r.candle_ts + r.interval_s, dt.timezone.utc).replace(tzinfo=None)
              for r in windows.collect()}
    sums = {}
    for t in trades.collect():
        column = {"YES": "yes_price", "NO": "no_price"}.get((t.side or "").upper())
        stopped = t.exit_reason == "stop_loss"
        if not column or t.stake is None or not (t[column] or 0) > 0 or (
                t.exit_price if stopped else t.resolved_yes) is None:
            continue
        quotes = sorted((q.datetime, -q[column]) for q in ticks[t.market_id] if (q[column] or 0) > 0)
        for delay in RP.FILL_DELAYS_S:
            row = sums.setdefault((t.strategy, delay), [0, [], 0.0, 0.0])
            row[0] += 1
            fill = next((q for q in quotes if q[0] >= t.opened_at + dt.timedelta(seconds=delay)), None)
            limits = [closes.get(t.market_id)] + [t.resolved_at] * stopped
            if fill is None or None in limits or fill[0] >= min(limits):
                continue
            price = -fill[1]
            row[1].append(price - t[column])
            row[2] += (t.stake * t.exit_price / price - t.stake if stopped
                       else payout((column == "yes_price") == t.resolved_yes, t.stake, price))
            row[3] += t.pnl
    return {k: (*k, n, len(slips), sum(slips) / len(slips) if slips else None, pnl, booked)
            for k, (n, slips, pnl, booked) in sums.items()}


def test_delayed_fills_match_looking_at_every_tick(spark, odd_dir):
    want = brute_delays(TR.settled_trades(spark, odd_dir), BT.quotes(spark, odd_dir),
                        earliest_resolution(resolutions(spark, odd_dir)))
    assert sum(r[3] for r in want.values())
    same(BT.fill_delay_backtest(spark, odd_dir), want, ["strategy", "delay_s"])


def test_delayed_fill_by_hand(spark):
    """A YES order at 0.50 that finds 0.40 (the higher of two) after 2 s, and nothing inside the window after 30 s."""
    trade = ("t", "s", "s", "m", at(270), "yes", 1.0, 0.5, 0.5, True, at(300), "resolved", None, 0.96)
    ticks = [("m", at(270), 0.5, 0.5), ("m", at(272), 0.4, 0.6), ("m", at(272), 0.3, 0.6), ("m", at(273), 0.0, 0.6),
             ("m", at(301), 0.2, 0.8)]
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    got = RP.fill_delay_backtest(spark.createDataFrame([trade], TRADES), spark.createDataFrame(ticks, TICKS),
                                 spark.createDataFrame([("m", start, 300)], "market_id string, candle_ts long, interval_s int"))
    slow = ("s", None, 1, 0, None, 0.0, 0.0)
    want = {("s", 0): ("s", 0, 1, 1, 0.0, 0.96, 0.96)} | {
        ("s", d): ("s", d, 1, 1, -0.1, 1.45, 0.96) for d in (1, 2)} | {
        ("s", d): (slow[0], d, *slow[2:]) for d in (5, 10, 30)}
    same(got, want, ["strategy", "delay_s"])


def brute_risk(ledger):
    """Walk through every strategy's trades in time."""
    rows = ledger.collect()
    groups = {None: rows}
    for r in rows:
        groups.setdefault(r.strategy_id or "unknown", []).append(r)
    want = {}
    for strategy, own in groups.items():
        moves = defaultdict(list)
        for r in own:
            if r.pnl is not None and r.resolved_at is not None:
                moves[r.resolved_at].append(r.pnl)
        curve, total = [(None, 0.0)], 0.0
        for when in sorted(moves):
            total += sum(moves[when])
            curve.append((when, round(total, 6)))
        high, fall, trough, top = 0.0, 0.0, None, 0.0
        for when, value in curve:
            high = max(high, value)
            if round(high - value, 6) > fall:
                fall, trough, top = round(high - value, 6), when, high
        peak = max((w for w, v in curve[1:] if trough and w < trough and v == top), default=None)
        back = min((w for w, v in curve[1:] if trough and w > trough and v >= top), default=None)
        tied = {w: round(sum(r.stake or 0 for r in own if r.opened_at <= w and (r.resolved_at is None or w < r.resolved_at)), 6)
                for w in {r.opened_at for r in own}}
        most = max(tied.values())
        want[(strategy,)] = (strategy, curve[-1][1], fall, peak, trough, back, most,
                             min(w for w, s in tied.items() if s == most))
    return want


def test_risk_matches_walking_through_the_trades(spark, odd_dir):
    want = brute_risk(trade_ledger(spark, odd_dir))
    assert any(r[5] for r in want.values())
    same(TR.strategy_risk(spark, odd_dir), want, ["strategy"])


def test_risk_by_hand(spark):
    """Up 1, down 3, up 2 (back at the high), then an open trade; a strategy that only wins has no fall."""
    def trade(strategy, opened, resolved, pnl, stake=1.0):
        return ("", strategy, None, "m", at(opened), "YES", stake, 0.5, 0.5, None,
                None if resolved is None else at(resolved), None, None, pnl)

    rows = [trade("a", 0, 10, 1.0), trade("a", 5, 20, -3.0, 2.0), trade("a", 20, 7200, 3.0), trade("a", 9000, None, None),
            trade("b", 0, 10, 1.0), trade("b", 12, 12, None, 9.0), trade(None, 3, None, None, None)]
    got = RP.strategy_risk(spark.createDataFrame(rows, TRADES)).where("strategy is not null")
    same(got, {("a",): ("a", 1.0, 3.0, at(10), at(20), at(7200), 3.0, at(5)),
               ("b",): ("b", 1.0, 0.0, None, None, None, 1.0, at(0)),
               ("unknown",): ("unknown", 0.0, 0.0, None, None, None, 0.0, at(3))}, ["strategy"])
