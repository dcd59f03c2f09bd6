"""Model jobs: split, fit, evaluate and record the ML strategies; score and backtest all strategies.

Training rows are the stateless serving features of every stored tick with a
quote, labelled with the market's training label and ordered by the market's
window start.  The same feature definition is used for fitting and scoring.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.functions.columns import round6
from candlewright.functions.ordered import running_totals
from candlewright.llm.staging import stored
from candlewright.operators import ledger as L
from candlewright.operators import models as M
from candlewright.operators.scoring import score_with_saved
from candlewright.operators.ticks import FEATURE_COLUMNS, earliest_resolution, quoted, resolve_labels, serving_features
from candlewright.plans.backtests import market_outcomes
from candlewright.plans.tick_reports import config_rows, tick_history_load
from candlewright.sources.stored import output_path, read_if_exists
from candlewright.sources.tables import (candle_ticks, distinct_ticks, drop_repeats, model_runs, resolutions,
                                         saved_models, strategy_configs, table_path)

LOG = logging.getLogger(__name__)
LOGISTIC = "logistic_regression"
BOOSTED = "boosted_trees"
MODEL_COLUMNS = ["model_id", "config_id", "algorithm", "trained_at", "feature_names", "training_rows", "test_rows",
                 "metrics", "feature_importance", "model_config"]
RUN_SCHEMA = ("model_id string, config_id string, algorithm string, trained_at timestamp, feature_names array<string>, "
              "training_rows bigint, test_rows bigint, metrics map<string,double>, "
              "feature_importance map<string,double>, model_config string")


def labelled_feature_rows(ticks: DataFrame, history: DataFrame, starts: DataFrame) -> DataFrame:
    """Serving features of quoted ticks of labelled markets that have an outcome record.

    ``history`` gives the labels and ``starts`` the markets with their candle_ts.
    """
    labels = resolve_labels(history).select("market_id", "label")
    # One row per market is hashed, so the many ticks need no sorting.
    return serving_features(ticks).join(labels.join(starts.hint("shuffle_hash"), "market_id").hint("shuffle_hash"),
                                        "market_id")


def newest_labelled_rows(spark: SparkSession, data_dir: str, least: int, starts: DataFrame) -> DataFrame:
    """The labelled rows of the newest markets that together have ``least`` rows, or of all markets.

    A count of ticks per market tells which these are, so no other market's ticks are prepared.  Repeated
    ticks count there; where too few rows are left without them, older markets are taken in.
    """
    counts = quoted(candle_ticks(spark, data_dir)).groupBy("market_id").agg(F.count(F.lit(1)).alias("_ticks")).join(
        starts.hint("shuffle_hash"), "market_id")
    sizes = stored(running_totals(counts, [], ["candle_ts", "market_id"], {"_upto": F.col("_ticks")},
                                  block_width=M.DAY_S), "sizes")
    total, wanted = sizes.agg(F.sum("_ticks")).collect()[0][0] or 0, max(least, 1)
    while True:
        newest = stored(sizes.where(total - F.col("_upto") < wanted).select("market_id", "candle_ts"), "newest")
        ticks, history = (t.join(newest, "market_id", "left_semi") for t in (
            candle_ticks(spark, data_dir), tick_history_load(spark, data_dir)))
        rows = stored(labelled_feature_rows(drop_repeats(ticks, ["market_id", "datetime"]), history, newest), "recent")
        if wanted >= total or rows.count() >= least:
            return rows
        wanted *= 2


def split_rows(spark: SparkSession, data_dir: str, config_ids: list[str] | None = None,
               markets: DataFrame | None = None) -> DataFrame:
    """Labelled rows with config_id, role ('train'/'test') and the config's features, for every ML config.

    Name ``config_ids`` or ``markets`` (market_id) to take only those.  Configs with a cap on their
    training rows read the newest markets only.
    """
    starts = earliest_resolution(resolutions(spark, data_dir)).select("market_id", "candle_ts")
    if markets is not None:
        starts = starts.join(markets.hint("shuffle_hash"), "market_id", "left_semi")
    wanted = [c for c in _ml_configs(spark, data_dir) if config_ids is None or c["config_id"] in config_ids]
    capped = [c for c in wanted if c["max_training_rows"] is not None]
    whole = [c for c in wanted if c["max_training_rows"] is None]

    def split(rows: DataFrame, own: list) -> DataFrame:
        features = [f for f in FEATURE_COLUMNS if any(f in (c["features"] or []) for c in own)]
        columns = dict.fromkeys(["market_id", "datetime", "candle_ts", "yes_price", "no_price", "label", *features])
        configs = strategy_configs(spark, data_dir).where(F.col("config_id").isin([c["config_id"] for c in own]))
        return M.training_split(rows.select(*columns), configs, features)

    parts = []
    if capped:
        most = int(max(c["max_training_rows"] for c in capped))
        parts.append(split(newest_labelled_rows(spark, data_dir, most, starts), capped))
    if whole or not capped:
        parts.append(split(labelled_feature_rows(distinct_ticks(spark, data_dir), tick_history_load(spark, data_dir),
                                                 starts), whole))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("config_id", "market_id", "datetime", "role")


def _ml_configs(spark: SparkSession, data_dir: str, algorithm: str | None = None) -> list:
    return [c for c in config_rows(spark, data_dir)
            if c["kind"] == "ml" and (algorithm is None or c["algorithm"] == algorithm)]


def _fit(cfg, train: DataFrame) -> dict:
    params = M.params_of(cfg["params_json"])
    features = list(cfg["features"])
    if cfg["algorithm"] == LOGISTIC:
        return M.fit_logistic(train, features, c=float(params.get("C", 1.0)),
                              max_iter=int(params.get("max_iter", 1000)))
    return M.fit_boosted(train, features, n_estimators=int(params.get("n_estimators", 100)),
                         learning_rate=float(params.get("learning_rate", 0.1)),
                         max_depth=int(params.get("max_depth", 6)))


def _score(cfg, fit: dict, rows: DataFrame) -> DataFrame:
    features = list(cfg["features"])
    if cfg["algorithm"] == LOGISTIC:
        return M.score_logistic(rows, fit, features)
    return M.score_pipeline(rows, fit["model"], features)


# Fitted models of this process, reused while the session and the input files are unchanged.
_FIT_CACHE: dict = {}
_INPUT_TABLES = ["candle_ticks", "legacy_ticks", "resolutions", "strategy_configs"]


def _inputs_fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """Session id plus size and modification time of every input file, on any storage (a listing, no data read)."""
    stamp = []
    for name in _INPUT_TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        storage = path.getFileSystem(spark._jsc.hadoopConfiguration())
        files = storage.listFiles(path, True) if storage.exists(path) else None
        while files is not None and files.hasNext():
            file = files.next()
            stamp.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return spark.sparkContext.applicationId, data_dir, tuple(sorted(stamp))


def fit_all(spark: SparkSession, data_dir: str, algorithm: str | None = None, config_ids: list[str] | None = None,
            markets: DataFrame | None = None):
    """Fit every accepted ML config on its training rows; yields (config, fit, split rows of the config).

    Fits are cached per session, config and input-file fingerprint, so the
    scoring, backtest and training-run jobs of one session fit each strategy once.
    Fits on named ``markets`` are not cached.
    """
    wanted = [c for c in _ml_configs(spark, data_dir, algorithm) if config_ids is None or c["config_id"] in config_ids]
    # Fits read few columns of these rows, but often.
    split = stored(split_rows(spark, data_dir, [c["config_id"] for c in wanted], markets), "split")
    accepted = {r[0] for r in split.select("config_id").distinct().collect()}
    fingerprint = _inputs_fingerprint(spark, data_dir)
    for cfg in wanted:
        if cfg["config_id"] not in accepted:
            continue
        rows = split.where(F.col("config_id") == cfg["config_id"])
        key = (fingerprint, cfg["config_id"], cfg["params_json"], tuple(cfg["features"]))
        fit = _FIT_CACHE.get(key) if markets is None else None
        if fit is None:
            try:
                fit = _fit(cfg, rows.where(F.col("role") == "train"))
            except Exception:  # one failed fit must not stop the other strategies
                LOG.exception("The fit of strategy %s failed; it gives no model", cfg["config_id"])
                continue
            if markets is None:
                _FIT_CACHE[key] = fit
        yield cfg, fit, rows


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised coefficients and intercept of every accepted logistic config."""
    out = []
    for cfg, fit, _ in fit_all(spark, data_dir, LOGISTIC):
        out += [(cfg["config_id"], f, float(w), fit["intercept"]) for f, w in zip(cfg["features"], fit["coefficients"])]
    return spark.createDataFrame(out, "config_id string, feature string, coefficient double, intercept double")


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances and test metrics of every accepted boosted-tree config."""
    out = []
    for cfg, fit, rows in fit_all(spark, data_dir, BOOSTED):
        params = M.params_of(cfg["params_json"])
        metrics = M.evaluate(_score(cfg, fit, rows.where(F.col("role") == "test"))).collect()
        m = metrics[0] if metrics else None
        for f, imp in zip(cfg["features"], fit["importances"]):
            out.append((cfg["config_id"], f, float(imp), int(params.get("n_estimators", 100)),
                        float(params.get("learning_rate", 0.1)), int(params.get("max_depth", 6)), fit["rows"],
                        None if m is None else m["auc"], None if m is None else m["brier"],
                        None if m is None else m["accuracy"]))
    return spark.createDataFrame(out, "config_id string, feature string, importance double, trees int, "
                                      "learning_rate double, max_depth int, training_rows bigint, auc double, "
                                      "brier double, accuracy double")


def model_training_run(spark: SparkSession, data_dir: str, path: str | None = None,
                       algorithm: str | None = None, config_ids: list[str] | None = None,
                       markets: DataFrame | None = None) -> DataFrame:
    """Fit every ML strategy, evaluate it on its holdout, save the models and append their run records.

    Each fitted pipeline is saved as ``path/models/<model_id>`` and its record appended to the run
    table ``path/runs``; the records of this run are returned. ``trained_at`` is the latest tick
    time of the training rows, so a rerun over the same data gives the same models and adds no
    record. Name an ``algorithm`` or ``config_ids`` to train those strategies only, and ``markets``
    to train on theirs.
    """
    path = path or output_path(spark, "training", data_dir)
    records = []
    for cfg, fit, rows in fit_all(spark, data_dir, algorithm, config_ids, markets):
        train = rows.where(F.col("role") == "train")
        test = rows.where(F.col("role") == "test")
        trained_at = train.agg(F.max("datetime")).collect()[0][0] or dt.datetime(1970, 1, 1)
        m = M.evaluate(_score(cfg, fit, test)).collect()
        metrics = {}
        if m:
            metrics = {k: m[0][k] for k in ("auc", "brier", "accuracy") if m[0][k] is not None}
        if cfg["algorithm"] == LOGISTIC:
            importance = {f: round(float(w), 6) for f, w in zip(cfg["features"], fit["coefficients"])}
        else:
            importance = {f: float(v) for f, v in zip(cfg["features"], fit["importances"])}
        model_config = json.dumps({"id": cfg["config_id"], "algorithm": cfg["algorithm"],
                                   "features": list(cfg["features"]), "params": M.params_of(cfg["params_json"])},
                                  sort_keys=True)
        model_id = f"{cfg['config_id']}_{trained_at:%Y%m%d_%H%M%S_%f}"
        fit["model"].write().overwrite().save(f"{path}/models/{model_id}")
        records.append((model_id, cfg["config_id"], cfg["algorithm"],
                        trained_at, list(cfg["features"]), fit["rows"], test.count(), metrics, importance,
                        model_config))
    runs = spark.createDataFrame(records, RUN_SCHEMA)
    append_model_runs(runs, f"{path}/runs")
    return runs


def append_model_runs(runs: DataFrame, path: str) -> None:
    """Append new run records to the run table, skipping model ids it already holds."""
    existing = read_if_exists(runs.sparkSession, path)
    new = runs if existing is None else runs.join(existing.select("model_id"), "model_id", "left_anti")
    new.select(*MODEL_COLUMNS).write.mode("append").parquet(path)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.feature_importance(model_runs(spark, data_dir))


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.model_catalog(model_runs(spark, data_dir), strategy_configs(spark, data_dir))


def model_history(spark: SparkSession, data_dir: str, config_id: str | None = None) -> DataFrame:
    """Training history newest first; of every config unless one is named."""
    return M.model_history(model_runs(spark, data_dir), config_id)


def score_rows(spark: SparkSession, data_dir: str, ticks: DataFrame) -> DataFrame:
    """Score given candle ticks with the saved models; see :func:`score_ticks`."""
    scored = score_with_saved(serving_features(ticks), saved_models(spark, data_dir),
                              strategy_configs(spark, data_dir), FEATURE_COLUMNS)
    return (scored.withColumn("yes_price", round6("yes_price")).withColumn("no_price", round6("no_price"))
            .withColumn("market_prob", F.col("yes_price"))
            .withColumn("edge", F.col("predicted_prob") - F.col("yes_price")))


def score_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(YES), market probability and edge of every quoted tick under every trained strategy.

    A tick is scored by the model version that the strategy had in use at that time, named in
    ``model_id``.
    """
    return score_rows(spark, data_dir, distinct_ticks(spark, data_dir))


def trades_of_scores(scored: DataFrame, configs: DataFrame) -> DataFrame:
    """One YES trade per scored tick that passes its strategy's entry rules.

    Ticks of one market and time that agree in prices and score are one opportunity and give one trade.
    """
    rules = configs.select("config_id", "entry_rules", "stop_loss_delta")
    gated = scored.join(rules, "config_id").where(
        L.passes_entry_rules(F.col("edge"), F.col("time_remaining"), F.col("yes_price"), F.col("entry_rules")))
    return gated.select(
        L.trade_id(*[F.col(c) for c in ("config_id", "market_id", "datetime", "yes_price", "no_price",
                                        "predicted_prob")]).alias("trade_id"),
        F.col("datetime").alias("opened_at"), "market_id", F.col("config_id").alias("strategy_id"), "model_id",
        F.lit("YES").alias("side"), F.lit(1.0).alias("stake"), "yes_price", "no_price",
        (F.col("yes_price") + F.col("no_price") - F.lit(1.0)).alias("spread"), "predicted_prob", "edge",
        "time_remaining", "pct_change_binance", "stop_loss_delta").dropDuplicates(["trade_id"])


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored ticks through entry gates, trades, stop-loss exits and settlement: one 20-column ledger.

    Each trade rests on a model saved before it.
    """
    return ledger_of_scores(score_ticks(spark, data_dir), strategy_configs(spark, data_dir),
                            distinct_ticks(spark, data_dir), market_outcomes(spark, data_dir))


def ledger_of_scores(scored: DataFrame, configs: DataFrame, ticks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The 20-column ledger of the trades that scored ticks give.

    A stop at a tick before settlement takes precedence; trades of markets without a decided
    outcome and no stop stay open.
    """
    # Trades are used twice, for stops and for outcomes; their ticks are scored once.
    trades = stored(trades_of_scores(scored, configs), "trades")
    quoted = ticks.select("market_id", "datetime", round6("yes_price").alias("yes_price"),
                          round6("no_price").alias("no_price"))
    stops = L.stop_loss_exits(trades, quoted).select(
        "trade_id", F.col("exit_at").alias("_stop_at"), F.col("exit_price").alias("_stop_px"),
        F.col("pnl").alias("_stop_pnl"))
    settled = L.settle_trades(trades, outcomes).join(stops, "trade_id", "left")
    stopped = F.col("_stop_at").isNotNull() & (F.col("resolved_at").isNull() | (F.col("_stop_at") <= F.col("resolved_at")))
    spot = (ticks.groupBy("market_id", F.col("datetime").alias("opened_at"))
                 .agg(F.max("btc_binance").alias("btc_usd")))
    out = settled.join(spot, ["market_id", "opened_at"], "left")
    return out.select(
        "trade_id", "opened_at", "market_id", "yes_price", "no_price", "btc_usd", "pct_change_binance",
        F.col("time_remaining").cast("int").alias("time_remaining"), "spread", "side", "predicted_prob", "edge",
        "model_id", "strategy_id", "stake",
        F.when(stopped, F.lit(None).cast("boolean")).otherwise(F.col("resolved_yes")).alias("resolved_yes"),
        F.when(stopped, F.col("_stop_at")).otherwise(F.col("resolved_at")).alias("resolved_at"),
        F.when(stopped, F.col("_stop_pnl")).otherwise(F.col("pnl")).alias("pnl"),
        F.when(stopped, F.lit("stop_loss")).otherwise(F.col("exit_reason")).alias("exit_reason"),
        F.when(stopped, F.col("_stop_px")).otherwise(F.lit(None).cast("double")).alias("exit_price"))


# --- Reference SQL over the stored tables ------------------------------------------------

FEATURE_IMPORTANCE_SQL = """WITH e AS (
    SELECT model_id, config_id, algorithm, unnest(map_keys(feature_importance)) AS feature,
           unnest(map_values(feature_importance)) AS importance
    FROM model_runs)
SELECT model_id, config_id, algorithm, feature, importance,
       row_number() OVER (PARTITION BY model_id ORDER BY abs(importance) DESC, feature ASC)::INT AS rank
FROM e"""

MODEL_CATALOG_SQL = """WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY config_id ORDER BY trained_at DESC, model_id DESC) AS rn,
           count(*) OVER (PARTITION BY config_id) AS n_runs FROM model_runs),
latest AS (SELECT * FROM r WHERE rn = 1),
ids AS (SELECT config_id FROM strategy_configs UNION SELECT config_id FROM model_runs)
SELECT ids.config_id, latest.model_id AS latest_model_id, latest.trained_at AS latest_trained_at,
  CASE WHEN latest.model_id IS NULL THEN NULL WHEN c.config_id IS NULL THEN false
       ELSE latest.feature_names = c.features END AS usable,
  coalesce(latest.n_runs, 0) AS n_runs, latest.metrics['auc'] AS latest_auc
FROM ids LEFT JOIN latest USING (config_id) LEFT JOIN strategy_configs c USING (config_id)"""

MODEL_HISTORY_SQL = """SELECT model_id, trained_at, training_rows, test_rows, metrics['auc'] AS auc,
  metrics['brier'] AS brier, metrics['accuracy'] AS accuracy,
  row_number() OVER (PARTITION BY config_id ORDER BY trained_at DESC, model_id DESC)::INT AS recency
FROM model_runs"""
