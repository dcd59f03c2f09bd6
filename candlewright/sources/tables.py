"""Load the stored tables of a data folder with the types the jobs expect.

Every table is one Parquet dataset ``{data_dir}/{name}.parquet``.  Float
columns are widened to double and NaN becomes NULL on load, so downstream
ordering and comparisons never see NaN.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candlewright.functions.columns import clean_doubles

TICK_FLOAT_COLUMNS = [
    "yes_price", "no_price", "btc_binance", "btc_coinbase", "btc_kraken",
    "open_btc_binance", "open_btc_coinbase", "open_btc_kraken",
    "ema9_value", "ema20_value", "ema34_value", "prev_body_pct", "prev_wick_ratio", "prev_rel_volume",
]
TICK_BOOL_COLUMNS = [
    "resolved_yes_gamma", "resolved_yes_binance", "above_ema9", "above_ema20", "above_ema34",
    "above_all_emas", "below_all_emas", "prev_green",
]
# The 24 columns of a stored candle file, in file order.
CANDLE_COLUMNS = [
    "market_id", "datetime", "yes_price", "no_price", "btc_binance", "btc_coinbase", "btc_kraken",
    "open_btc_binance", "open_btc_coinbase", "open_btc_kraken", "resolved_yes_gamma",
    "resolved_yes_binance", "above_ema9", "above_ema20", "above_ema34", "above_all_emas",
    "below_all_emas", "ema9_value", "ema20_value", "ema34_value", "prev_body_pct",
    "prev_wick_ratio", "prev_rel_volume", "prev_green",
]
# The 20 columns of the trade ledger, in ledger order.
LEDGER_COLUMNS = [
    "trade_id", "opened_at", "market_id", "yes_price", "no_price", "btc_usd", "pct_change_binance",
    "time_remaining", "spread", "side", "predicted_prob", "edge", "model_id", "strategy_id", "stake",
    "resolved_yes", "resolved_at", "pnl", "exit_reason", "exit_price",
]

# Rows that one task compares when repeats are dropped, and the number of tasks from which it matters.
ROWS_PER_TASK = 250_000
SPREAD_FROM_TASKS = 8

# Superset schema of current and legacy tick files: reading with it gives NULL for
# columns a file lacks and widens FLOAT and DOUBLE files alike.
TICK_SUPERSET_SCHEMA = T.StructType(
    [T.StructField("market_id", T.StringType()), T.StructField("datetime", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in
       ["yes_price", "no_price", "btc_binance", "btc_usd", "btc_coinbase", "btc_kraken",
        "open_btc_binance", "open_btc_coinbase", "open_btc_kraken"]]
    + [T.StructField(c, T.BooleanType()) for c in ["resolved_yes_gamma", "resolved_yes_binance",
                                                    "above_ema9", "above_ema20", "above_ema34",
                                                    "above_all_emas", "below_all_emas"]]
    + [T.StructField(c, T.DoubleType()) for c in ["ema9_value", "ema20_value", "ema34_value",
                                                  "prev_body_pct", "prev_wick_ratio", "prev_rel_volume"]]
    + [T.StructField("prev_green", T.BooleanType())]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, clean: bool = True, where=None) -> DataFrame:
    """Read one stored table; with ``clean`` float columns become NaN-free doubles.

    ``where`` is applied to the stored values before cleaning, so it reaches the
    Parquet scan as a pushed filter; callers still filter the cleaned values.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if where is not None:
        df = df.where(where)
    return clean_doubles(df) if clean else df


def candle_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored candle-tick rows (24 columns), doubles with NaN as NULL, repeats kept."""
    return read_table(spark, data_dir, "candle_ticks")


def distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored candle ticks with exact repeated rows kept once (NaN compared as NULL)."""
    return drop_repeats(candle_ticks(spark, data_dir), ["market_id", "datetime"])


def drop_repeats(rows: DataFrame, spread_by: list[str]) -> DataFrame:
    """Keep exact repeated rows once, comparing about ``ROWS_PER_TASK`` rows per task.

    A file scan puts millions of well-compressed rows into one task, and Spark would look for repeats
    there first.  Large tables are therefore spread by some of their columns before.
    """
    tasks = -(-rows.count() // ROWS_PER_TASK)
    return (rows.repartition(tasks, *spread_by) if tasks > SPREAD_FROM_TASKS else rows).dropDuplicates()


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived trade ledger, one row per trade id (rows sharing an id are copies)."""
    return read_table(spark, data_dir, "trade_ledger").dropDuplicates(["trade_id"])


def resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "resolutions")


def strategy_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "strategy_configs")


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model versions, one row per model id."""
    return read_table(spark, data_dir, "saved_models").dropDuplicates(["model_id"])
