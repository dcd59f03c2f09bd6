"""Continuously maintained per-market tables: newest tick and venue outcome.

Both are streaming aggregations keyed by market, written in complete mode
through ``foreachBatch`` (each batch replaces the result table, so a replayed
batch writes the same table).  State lives in the checkpoint; on a cluster
the RocksDB state store keeps large keyed state on local disk instead of the
JVM heap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.functions.columns import clean_doubles
from candlewright.sources import decode as D
from candlewright.streaming.common import job_folder, run_to_completion, stream_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Prefer the RocksDB state store unless the session already names a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(key, ROCKSDB)
        except Exception:  # the provider cannot change once a query has run in this session
            pass


def _overwrite_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def latest_tick_stream(spark: SparkSession, data_dir: str, base: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Newest tick per market maintained from the tick stream, with the market's distinct tick count.

    Exact repeats are dropped by streaming deduplication, so the final table
    equals the batch newest-tick table whatever the arrival order.
    """
    use_rocksdb_state(spark)
    folder = job_folder(spark, "latest_tick_stream", data_dir, base)
    out = os.path.join(folder, "table")
    ticks = clean_doubles(stream_table(spark, data_dir, "candle_ticks", max_files_per_trigger)).dropDuplicates()
    latest = ticks.groupBy("market_id").agg(
        F.max(F.struct("datetime", "yes_price", "btc_binance", "no_price", "btc_coinbase", "btc_kraken")).alias("r"),
        F.count(F.lit(1)).alias("n_ticks"))
    query = (latest.writeStream.outputMode("complete").foreachBatch(_overwrite_to(out))
             .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())
    run_to_completion(query)
    return spark.read.parquet(out).select("market_id", "r.datetime", "r.yes_price", "r.no_price", "r.btc_binance",
                                          "r.btc_coinbase", "r.btc_kraken", "n_ticks")


def resolution_stream(spark: SparkSession, data_dir: str, base: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Venue outcome per market from the outcome-poll stream; the earliest decisive poll wins."""
    use_rocksdb_state(spark)
    folder = job_folder(spark, "resolution_stream", data_dir, base)
    out = os.path.join(folder, "table")
    polls = stream_table(spark, data_dir, "market_polls", max_files_per_trigger)
    decided = D.venue_resolution(polls).select("market_id", "n_polls", "resolved_yes_gamma", "decided_at")
    query = (decided.writeStream.outputMode("complete").foreachBatch(_overwrite_to(out))
             .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())
    run_to_completion(query)
    return spark.read.parquet(out).select("market_id", "resolved_yes_gamma", "decided_at", "n_polls")
