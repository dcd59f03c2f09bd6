import os

import pytest
from candlewright.plans import backtests as BT
from tests.support import assert_same_rows, duck

CASES = [
    (BT.build_lookup, BT.BUILD_LOOKUP_SQL),
    (BT.settle_trades, BT.SETTLE_TRADES_SQL),
    (BT.stop_loss_exits, BT.STOP_LOSS_EXITS_SQL),
    (BT.resolution_log_merge, BT.RESOLUTION_LOG_MERGE_SQL),
    (BT.trade_archive, BT.TRADE_ARCHIVE_SQL),
    (BT.open_positions, BT.OPEN_POSITIONS_SQL),
    (BT.lookup_holdout_backtest, BT.LOOKUP_HOLDOUT_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("name", ["lookup_probability", "entry_signals", "open_trades", "lookup_holdout_backtest"])
def test_backtest_job_runs(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = getattr(BT, name)(spark, data_dir).collect()
    assert rows is not None


def test_trade_archive_rerun_is_idempotent(spark, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    archive = BT.trade_archive(spark, d)
    out = str(tmp_path / "archive")
    BT.write_trade_archive(archive, out)
    BT.write_trade_archive(archive, out)
    back = spark.read.parquet(out)
    assert back.count() == archive.count()
    assert back.select("trade_id").distinct().count() == back.count()


def test_outcome_upsert_ignores_repeats_and_order(spark, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    records = spark.read.parquet(os.path.join(d, "resolutions.parquet"))
    first, second = records.randomSplit([0.5, 0.5], seed=7)
    a = str(tmp_path / "a")
    BT.upsert_outcomes(spark, first, a)
    BT.upsert_outcomes(spark, second, a)
    merged = BT.upsert_outcomes(spark, second, a)
    b = str(tmp_path / "b")
    once = BT.upsert_outcomes(spark, records, b)
    cols = ["market_id", "candle_ts", "resolved_yes_gamma", "resolved_yes_binance", "resolved_at", "settle_yes"]
    assert sorted(map(tuple, merged.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, once.select(*cols).collect()), key=repr)
    direct = BT.resolution_log_merge(spark, d).select(*cols)
    assert sorted(map(tuple, once.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, direct.collect()), key=repr)


def test_signals_have_the_documented_columns(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert BT.entry_signals(spark, d).columns == BT.SIGNAL_COLUMNS


def test_archive_and_outcome_jobs_leave_their_tables(spark, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for _ in range(2):
        archived = BT.trade_archive(spark, d, str(tmp_path / "archive"))
        merged = BT.resolution_log_merge(spark, d, str(tmp_path / "outcomes"))
    con = duck(d)
    assert_same_rows(archived, con, BT.TRADE_ARCHIVE_SQL)
    assert_same_rows(merged, con, BT.RESOLUTION_LOG_MERGE_SQL)
    assert (tmp_path / "archive" / "strategy_id=__HIVE_DEFAULT_PARTITION__").is_dir()


def test_feed_validation_writes_quarantine_and_counts(spark, tmp_path):
    from candlewright.plans import raw_feeds as RF
    checked = RF.feed_validation(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), str(tmp_path)).persist()
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    assert "payload" in bad.columns
    assert sorted(r[0] for r in bad.select("seq").collect()) == sorted(
        r[0] for r in checked.where("status = 'quarantine'").select("seq").collect())
    counts = spark.read.parquet(str(tmp_path / "counts"))
    assert counts.groupBy().sum("messages").collect()[0][0] == checked.count()
