import os

import pytest

from candlewright.plans import tick_reports as T
from tests.support import assert_same_rows, duck

CASES = [
    (T.candle_opens, T.CANDLE_OPENS_SQL),
    (T.pct_change, T.PCT_CHANGE_SQL),
    (T.time_remaining, T.TIME_REMAINING_SQL),
    (T.latest_tick, T.LATEST_TICK_SQL),
    (T.null_runs, T.NULL_RUNS_SQL),
    (T.null_rate_by_position, T.NULL_RATE_BY_POSITION_SQL),
    (T.top_markets, T.TOP_MARKETS_SQL),
    (T.describe_columns, T.DESCRIBE_COLUMNS_SQL),
    (T.candle_completeness, T.CANDLE_COMPLETENESS_SQL),
    (T.dataset_overview, T.DATASET_OVERVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tick_report_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


RUNS = ["tick_history_load", "resolve_labels", "candle_constants", "serving_features", "next_candle_snapshot",
        "valid_rows", "candle_colors", "cumulative_valid_rows", "time_bucket_stats", "mispricing_by_move",
        "null_profile", "availability_timeline", "opening_profile", "approx_move_quantiles",
        "approx_daily_markets", "duplicate_audit", "training_feature_table"]


@pytest.mark.parametrize("name", RUNS)
def test_tick_job_runs(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(T, name)(spark, data_dir)
    assert df.count() >= 0


MORE = [
    (T.next_candle_snapshot, T.NEXT_CANDLE_SNAPSHOT_SQL),
    (T.candle_constants, T.CANDLE_CONSTANTS_SQL),
    (T.serving_features, T.SERVING_FEATURES_SQL),
    (T.opening_profile, T.OPENING_PROFILE_SQL),
    (T.null_profile, T.NULL_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_more_tick_reports_match_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_audit_matches_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(T.duplicate_audit(spark, data_dir), duck(data_dir), T.DUPLICATE_AUDIT_SQL)
