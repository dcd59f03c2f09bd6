"""Held-price ages and differences between training and serving features."""

import datetime as dt
import os

import pytest
from candlewright.operators import ticks as TK
from candlewright.plans import tick_reports as T

START = dt.datetime(2026, 3, 1)


def stored_like(spark, folder, rows):
    """Ticks in the stored layout; columns that a row leaves out are null."""
    schema = T.distinct_ticks(spark, folder).schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def outcome(spark, folder, market, start):
    schema = T.resolutions(spark, folder).schema
    row = {"market_id": market, "candle_ts": int(start.replace(tzinfo=dt.timezone.utc).timestamp()), "interval_s": 300,
           "series": "btc-updown-5m", "resolved_at": start + dt.timedelta(seconds=400), "resolved_yes_gamma": True}
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names)], schema)


def test_feature_skew_by_hand(spark, small_dir):
    """Ticks 10 and 40 s in. Spot goes silent, the open is only on the first row, and no EMA is stored."""
    def tick(s, **values):
        return {"market_id": "m", "datetime": START + dt.timedelta(seconds=s), "yes_price": 0.5, "no_price": 0.6} | values

    rows = [tick(10, btc_binance=101.0, open_btc_binance=100.0, prev_green=True), tick(40),
            tick(50, no_price=None), tick(301)]
    ticks, outcomes = stored_like(spark, small_dir, rows), outcome(spark, small_dir, "m", START)
    got = {r.feature: tuple(r)[1:] for r in TK.feature_skew(ticks, outcomes).collect()}
    assert set(got) == set(TK.FEATURE_COLUMNS)
    # Served 290 and 260 s left, trained on 300 and 270.
    assert got["time_remaining"] == (2, 0, 2, 10.0, 10.0)
    assert got["spread"] == (2, 0, 0, 0.0, 0.0)
    # The second tick is served without a move, but trained on the held price.
    assert got["pct_change_binance"] == (2, 0, 1, pytest.approx(0.005), pytest.approx(0.01))
    assert got["prev_green"] == (2, 0, 1, 0.5, 1.0)
    assert got["ema9_value"] == got["pct_change_kraken"] == (2, 2, 0, None, None)
    empty = TK.feature_skew(ticks.limit(0), outcomes).collect()
    assert len(empty) == 22 and {tuple(r)[1:] for r in empty} == {(0, 0, 0, None, None)}


def test_training_rows_by_hand(spark, small_dir):
    """Ticks without a NO price or before the first spot price still count for the features, then go."""
    def tick(s, **values):
        return {"market_id": "m", "datetime": START + dt.timedelta(seconds=s), "yes_price": 0.5, "no_price": 0.6} | values

    rows = [tick(10), tick(20, btc_binance=100.0, no_price=None), tick(30), tick(40, btc_binance=102.0),
            tick(50, btc_binance=90.0, yes_price=None)]
    view = TK.feature_view(stored_like(spark, small_dir, rows), outcome(spark, small_dir, "m", START))
    for labels, want in [([("m", 1, "venue")], [(280, 0.0, 1), (270, 0.02, 1)]), ([("other", 1, "venue")], [])]:
        found = TK.training_rows(view, spark.createDataFrame(labels, "market_id string, label int, label_source string"))
        got = sorted((r.time_remaining, r.pct_change_binance, r.label) for r in found.collect())
        assert got == sorted((t, pytest.approx(p), y) for t, p, y in want)


def test_feature_skew_compares_each_tick_with_itself(spark, odd_dir):
    """Equal to comparing the two feature tables where a market has one tick at a time."""
    ticks = T.distinct_ticks(spark, odd_dir)
    single = ticks.groupBy("market_id", "datetime").count().where("count = 1").drop("count")
    ticks = ticks.join(single, ["market_id", "datetime"]).select(ticks.columns).cache()
    trained = {(r.market_id, r.datetime): r for r in TK.feature_view(ticks, T.resolutions(spark, odd_dir)).collect()}
    pairs = [(s, trained[s.market_id, s.datetime]) for s in TK.serving_features(ticks).collect()
             if (s.market_id, s.datetime) in trained]
    for r in TK.feature_skew(ticks, T.resolutions(spark, odd_dir)).collect():
        gaps = [abs(s[r.feature] - t[r.feature]) for s, t in pairs if t[r.feature] is not None]
        assert (r.ticks, r.missing, r.differing) == (len(pairs), len(pairs) - len(gaps), sum(g > 0.000001 for g in gaps))
        assert r.mean_abs_diff == (pytest.approx(sum(gaps) / len(gaps)) if gaps else None), r.feature
        assert r.max_abs_diff == (max(gaps) if gaps else None)
    ticks.unpersist()
