import pytest

from candlewright.plans import trade_reports as R
from tests.support import assert_same_rows, duck

CASES = [
    (R.read_trades, R.READ_TRADES_SQL),
    (R.filter_trades, R.FILTER_TRADES_SQL),
    (R.trade_summary, R.TRADE_SUMMARY_SQL),
    (R.side_breakdown, R.SIDE_BREAKDOWN_SQL),
    (R.estimated_fees, R.ESTIMATED_FEES_SQL),
    (R.candle_pnl, R.CANDLE_PNL_SQL),
    (R.candle_summary, R.CANDLE_SUMMARY_SQL),
    (R.cumulative_pnl, R.CUMULATIVE_PNL_SQL),
    (R.pnl_by_bucket, R.PNL_BY_BUCKET_SQL),
    (R.calibration, R.CALIBRATION_SQL),
    (R.edge_sweep, R.EDGE_SWEEP_SQL),
    (R.prob_sweep, R.PROB_SWEEP_SQL),
    (R.best_thresholds, R.BEST_THRESHOLDS_SQL),
    (R.prob_floor_split, R.PROB_FLOOR_SPLIT_SQL),
    (R.breakeven_audit, R.BREAKEVEN_AUDIT_SQL),
    (R.no_side_opportunity, R.NO_SIDE_OPPORTUNITY_SQL),
    (R.concentration_trend, R.CONCENTRATION_TREND_SQL),
    (R.shared_markets, R.SHARED_MARKETS_SQL),
    (R.head_to_head, R.HEAD_TO_HEAD_SQL),
    (R.strategy_correlation, R.STRATEGY_CORRELATION_SQL),
    (R.ensemble_agreement, R.ENSEMBLE_AGREEMENT_SQL),
    (R.quantile_bounds, R.QUANTILE_BOUNDS_SQL),
    (R.settlement_summary, R.SETTLEMENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, folder):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_cumulative_pnl_candle_grain_ends_at_total(spark):
    import os
    from pyspark.sql import functions as F
    from candlewright.operators import trade_analytics as TA
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    trades = R.settled_trades(spark, d)
    totals = {r["strategy"]: r["p"] for r in trades.groupBy("strategy").agg(F.sum("pnl").alias("p")).collect()}
    by_candle = TA.cumulative_pnl_by(trades, grain="candle")
    last = {r["strategy"]: r["cum_pnl"] for r in by_candle.groupBy("strategy").agg(
        F.max_by("cum_pnl", "n").alias("cum_pnl")).collect()}
    assert last.keys() == totals.keys()
    for k in totals:
        assert last[k] == pytest.approx(totals[k])
    sides = TA.cumulative_pnl_by(trades, by_side=True)
    assert sides.count() == trades.count()


def test_assign_candle(spark):
    import datetime as dt
    from candlewright.operators.align import assign_candle
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 0, 7, 31),)], "datetime timestamp")
    r = assign_candle(df, prefix="btc-updown-5m").collect()[0]
    assert r["candle_ts"] % 300 == 0 and r["candle_end"] - r["candle_ts"] == 300
    assert r["slug"] == f"btc-updown-5m-{r['candle_ts']}"
