"""Model jobs against independent NumPy solutions and hand-computed metrics."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from candlewright.plans import models as MP
from candlewright.sources import tables


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def newton_logistic(x, y, c):
    """Exact minimiser of sum(log-loss) + ||w||^2/(2C), intercept unpenalised, by Newton's method."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.eye(d + 1) / c
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + reg @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w[:-1], w[-1]


def test_training_split_shares_and_cap(spark):
    d = folder("sf0.01")
    split = MP.split_rows(spark, d)
    counts = {(r["config_id"], r["role"]): r["count"] for r in split.groupBy("config_id", "role").count().collect()}
    for cfg in MP._ml_configs(spark, d):
        n_train = counts.get((cfg["config_id"], "train"), 0)
        n_test = counts.get((cfg["config_id"], "test"), 0)
        n = n_train + n_test
        if n == 0:
            continue
        assert n >= (cfg["min_training_rows"] or 500)
        assert cfg["max_training_rows"] is None or n <= cfg["max_training_rows"]
        assert n_train == int(0.8 * n)


def test_repeats_in_large_tables_are_dropped_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    rows = spark.range(0, 2000, 1, 1).select((F.col("id") % 1500).alias("id"), F.lit(1.5).alias("price"))
    found = tables.drop_repeats(rows, ["id"])
    per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 1500 and len(per_task) > 15 and max(per_task) < 150


def test_fits_of_one_algorithm_leave_other_strategies_rows_alone(spark, monkeypatch):
    asked = []

    def no_rows(spark, data_dir, config_ids=None, markets=None):
        asked.append(config_ids)
        return spark.createDataFrame([], "config_id string, role string")

    monkeypatch.setattr(MP, "split_rows", no_rows)
    d = folder("sf0.01")
    assert not list(MP.fit_all(spark, d, MP.BOOSTED))
    assert asked == [[c["config_id"] for c in MP._ml_configs(spark, d, MP.BOOSTED)]]


def test_model_catalog_and_history(spark):
    d = folder("odd")
    catalog = {r["config_id"]: r for r in MP.model_catalog(spark, d).collect()}
    configs = {r["config_id"] for r in spark.read.parquet(os.path.join(d, "strategy_configs.parquet")).collect()}
    assert configs <= set(catalog)
    for cid, r in catalog.items():
        if r["n_runs"] == 0:
            assert r["usable"] is None and r["latest_model_id"] is None
    hist = MP.model_history(spark, d).collect()
    assert all(r["recency"] >= 1 for r in hist)


def test_fits_notice_changed_input_files(spark, tmp_path):
    """Also where the folder is named by a URI."""
    for data in (str(tmp_path), f"file://{tmp_path}"):
        before = MP._inputs_fingerprint(spark, data)
        assert before == MP._inputs_fingerprint(spark, data)
        spark.range(3).write.mode("append").parquet(f"{data}/candle_ticks.parquet")
        assert before != MP._inputs_fingerprint(spark, data)


def test_capped_fits_prepare_only_the_newest_markets(spark, tmp_path):
    """Ten markets of ten ticks; the newest one is stored five times over, so its repeats must not fill the cap."""
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    ticks = [(f"m{m}", start + dt.timedelta(seconds=300 * m + s), 0.5, 0.5)
             for m in range(10) for s in range(10) for _ in range(5 if m == 9 else 1)]
    known = spark.createDataFrame(ticks, "market_id string, datetime timestamp, yes_price double, no_price double")
    blank = spark.createDataFrame([], tables.TICK_SUPERSET_SCHEMA)
    current = blank.unionByName(known, allowMissingColumns=True)
    current.drop("btc_usd").write.parquet(f"{tmp_path}/candle_ticks.parquet")
    blank.write.parquet(f"{tmp_path}/legacy_ticks.parquet")
    spark.createDataFrame(
        [(f"m{m}", int(start.timestamp()) + 300 * m, 300, None, True, start, "five") for m in range(10)],
        "market_id string, candle_ts long, interval_s int, resolved_yes_gamma boolean, resolved_yes_binance boolean, "
        "resolved_at timestamp, series string").write.parquet(f"{tmp_path}/resolutions.parquet")
    spark.createDataFrame(
        [("capped", "ml", ["spread"], 25, 10), ("whole", "ml", ["time_remaining"], None, 10)],
        "config_id string, kind string, features array<string>, max_training_rows int, min_training_rows int"
    ).write.parquet(f"{tmp_path}/strategy_configs.parquet")

    starts = tables.resolutions(spark, str(tmp_path)).select("market_id", "candle_ts")
    rows = MP.newest_labelled_rows(spark, str(tmp_path), 25, starts)
    markets = {r.market_id: r.n for r in rows.groupBy("market_id").agg(F.count("*").alias("n")).collect()}
    assert markets == {f"m{m}": 10 for m in range(4, 10)}
    split = MP.split_rows(spark, str(tmp_path)).groupBy("config_id", "role").agg(
        F.count("*").alias("n"), F.min("market_id").alias("first"), F.max("market_id").alias("last")).collect()
    assert sorted(map(tuple, split)) == [("capped", "test", 5, "m9", "m9"), ("capped", "train", 20, "m7", "m9"),
                                         ("whole", "test", 20, "m8", "m9"), ("whole", "train", 80, "m0", "m7")]
