"""Scores of saved models against a plain evaluation of each model, and the ledger built on them."""

import datetime as dt
import math
import os

import pytest
from candlewright.plans import models as MP

SAVED = ("model_id string, config_id string, saved_at timestamp, feature_names array<string>, intercept double, "
         "coefficients array<double>, means array<double>, scales array<double>, nodes array<struct<tree int, node int, "
         "feature int, threshold double, left int, right int, value double>>, cells array<struct<time_bucket int, "
         "pct_index bigint, n bigint, prob_yes double>>")
T0 = dt.datetime(2026, 1, 1, 12, 0)


def at(minute):
    return T0 + dt.timedelta(minutes=minute)


def test_backtest_trades_rest_on_models_saved_before_them(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    trades = MP.strategy_backtest(spark, d).collect()
    saved = {r["model_id"]: r for r in spark.read.parquet(os.path.join(d, "saved_models.parquet")).collect()}
    assert len({t["strategy_id"] for t in trades}) > 2
    assert len({t["trade_id"] for t in trades}) == len(trades)
    for t in trades:
        model = saved[t["model_id"]]
        assert model["config_id"] == t["strategy_id"] and model["saved_at"] <= t["opened_at"]
        assert (t["pnl"] is None) == (t["exit_reason"] is None)
        if t["exit_reason"] == "resolved":
            assert t["pnl"] == pytest.approx(0.98 / t["yes_price"] - 1 if t["resolved_yes"] else -1.0)


def test_backtest_scores_its_ticks_once(spark):
    """The trades of a ledger are stored, so its plan holds no scoring step."""
    ledger = MP.strategy_backtest(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert "FlatMapCoGroupsInArrow" not in ledger._jdf.queryExecution().optimizedPlan().toString()
