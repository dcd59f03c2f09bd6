"""Micro-batch pipelines: tick sampling, candle release, signal generation and retraining.

Each job reads stored tables as file streams and does its work in
``foreachBatch`` with the batch operators of the library, so a stream and its
batch twin share one definition.  Outputs are written per batch id
(``batch=<id>`` folders, overwritten on replay), which makes every batch
idempotent across restarts; small bookkeeping tables (what was emitted or
released) live next to the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from candlewright.functions.columns import attach_scalars, clean_doubles, epoch_seconds
from candlewright.functions.ordered import HOUR_S
from candlewright.operators import align as AL
from candlewright.operators import lookup as LK
from candlewright.sources import decode as D
from candlewright.sources.stored import read_if_exists
from candlewright.sources.tables import drop_repeats, read_table, strategy_configs
from candlewright.streaming.common import job_folder, run_to_completion, stream_table

BAR_FALLBACK_S = 290


def _read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    found = read_if_exists(spark, path)
    return spark.createDataFrame([], schema) if found is None else found


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def _hour(ts: str) -> Column:
    return F.floor(epoch_seconds(ts) / HOUR_S).cast("int")


def _with_ints(schema: StructType, *names: str) -> StructType:
    return StructType(schema.fields + [StructField(n, IntegerType()) for n in names])


def _since_hour(events: DataFrame, last_of_hour: DataFrame, hour: int) -> DataFrame:
    """Events from ``hour`` on, and of earlier hours only the last one per price series."""
    columns = [c for c in events.columns if c not in ("batch", "hour")]
    return (events.where(F.col("hour") >= hour).select(columns)
            .unionByName(last_of_hour.where(F.col("hour") < hour).select(columns)))


def tick_stream(spark: SparkSession, data_dir: str, base: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Sampled one-second ticks from the captured message stream, whatever the order of arrival.

    Each batch stores its decoded prices by hour, and the last price per series and hour.  It then
    samples again only the hours that it can change: from its earliest message, from the end of the
    previous capture (prices are held through silent seconds), or from the window start of a market
    quoted for the first time.  Prices from before those hours come from the last ones per hour, so
    a batch reads no older history.  The newest sample of an hour counts.
    """
    folder = job_folder(spark, "tick_stream", data_dir, base)
    markets = D.decode_markets(read_table(spark, data_dir, "market_polls")).persist()
    windows = AL.market_windows(markets).select("market_id", "candle_ts", "interval_s")
    series = {"quotes": ["market_id", "side"], "spot": ["exchange", "instrument"]}
    out, captured = os.path.join(folder, "ticks"), os.path.join(folder, "captured")

    def store(events: DataFrame, name: str, batch_id: int) -> None:
        path = _batch_path(os.path.join(folder, name), batch_id)
        events.withColumn("hour", _hour("recv_ts")).write.mode("overwrite").partitionBy("hour").parquet(path)
        order = F.struct("recv_ts", "seq", *(["pos"] if "pos" in events.columns else []))
        rows = F.struct(*[c for c in events.columns])
        last = (spark.read.schema(_with_ints(events.schema, "hour")).parquet(path)
                .groupBy(*series[name], "hour").agg(F.max_by(rows, order).alias("r")).select("r.*", "hour"))
        last.write.mode("overwrite").parquet(_batch_path(os.path.join(folder, f"last_{name}"), batch_id))

    def stored_events(name: str, schema, hour: int) -> DataFrame:
        full = _with_ints(schema, "batch", "hour")
        return _since_hour(spark.read.schema(full).parquet(os.path.join(folder, name)),
                           spark.read.schema(full).parquet(os.path.join(folder, f"last_{name}")), hour)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        span = batch.agg(F.min("recv_ts").alias("first_ts"), F.max("recv_ts").alias("recv_ts"))
        span.write.mode("overwrite").parquet(_batch_path(captured, batch_id))
        t = epoch_seconds("recv_ts")
        quotes = D.decode_quotes(batch, markets)
        in_window = quotes.join(windows, "market_id").where(
            (t >= F.col("candle_ts")) & (t < F.col("candle_ts") + F.col("interval_s"))).select(quotes.columns)
        spot = D.decode_spot(batch)
        store(in_window, "quotes", batch_id)
        store(spot, "spot", batch_id)

        capture = spark.read.parquet(captured).where(F.col("batch") <= batch_id)
        quoted = spark.read.schema("market_id string, batch int").parquet(os.path.join(folder, "last_quotes"))
        new_markets = (quoted.groupBy("market_id").agg(F.min("batch").alias("_b")).where(F.col("_b") == batch_id)
                       .join(windows, "market_id").agg(F.min("candle_ts")).collect()[0][0])
        first, held = capture.agg(
            F.min(F.when(F.col("batch") == batch_id, epoch_seconds("first_ts"))),
            F.max(F.when(F.col("batch") < batch_id, epoch_seconds("recv_ts")))).collect()[0]
        starts = [x for x in (first, held, new_markets) if x is not None]
        if not starts:
            return
        hour = int(min(starts) // HOUR_S)
        live = markets.join(windows.where(F.col("candle_ts") + F.col("interval_s") > hour * HOUR_S), "market_id",
                            "left_semi")
        ticks = AL.sample_ticks(live, stored_events("quotes", quotes.schema, hour),
                                stored_events("spot", spot.schema, hour), capture, since=hour * HOUR_S)
        (ticks.withColumn("hour", _hour("datetime")).write.mode("overwrite").partitionBy("hour")
         .parquet(_batch_path(out, batch_id)))

    feed = stream_table(spark, data_dir, "feed_messages", max_files_per_trigger)
    query = (feed.writeStream.foreachBatch(on_batch).option("checkpointLocation", os.path.join(folder, "checkpoint"))
             .trigger(availableNow=True).start())
    run_to_completion(query)
    markets.unpersist()
    return sampled_ticks(spark, out)


def sampled_ticks(spark: SparkSession, path: str, first_hour: int | None = None,
                  last_hour: int | None = None) -> DataFrame:
    """The newest sample of every hour that the tick stream wrote, or only of a range of hours."""
    columns = ("market_id string, datetime timestamp, yes_price double, no_price double, btc_binance double, "
               "btc_coinbase double, btc_kraken double")
    ticks = spark.read.schema(f"{columns}, batch int, hour int").parquet(path)
    if first_hour is not None:
        ticks = ticks.where(F.col("hour").between(first_hour, last_hour))
    newest = ticks.groupBy("hour").agg(F.max("batch").alias("batch"))
    return ticks.join(newest, ["hour", "batch"]).drop("hour", "batch")


def candle_stream(spark: SparkSession, data_dir: str, base: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Release each market's candle rows once its outcome is known, in the 24-column layout.

    The venue outcome releases a market as soon as a decisive poll arrives;
    without one, the bar outcome releases it once polls are seen 290 s past the
    window close.  A market is released once.

    Prices come from a tick stream of its own.  A batch of polls reads the sampled ticks of the hours
    in which the markets that it releases were open, and no others.
    """
    from candlewright.plans import candles as C

    folder = job_folder(spark, "candle_stream", data_dir, base)
    tick_stream(spark, data_dir, folder, max_files_per_trigger)
    ticks = os.path.join(job_folder(spark, "tick_stream", data_dir, folder), "ticks")
    clock, out = os.path.join(folder, "clock"), os.path.join(folder, "candles")
    released_path, constants_path = os.path.join(folder, "released"), os.path.join(folder, "constants")
    windows = AL.market_windows(D.decode_markets(read_table(spark, data_dir, "market_polls")))
    constants = C.market_constants(spark, data_dir).join(windows.select("market_id", "interval_s"), "market_id")
    constants.write.mode("overwrite").parquet(constants_path)
    known = spark.read.schema(constants.schema).parquet(constants_path)
    closes = F.col("candle_ts") + F.col("interval_s")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.max("polled_at").alias("polled_at")).write.mode("overwrite").parquet(_batch_path(clock, batch_id))
        now = spark.read.parquet(clock).where(F.col("batch") <= batch_id).agg(F.max("polled_at").alias("_now"))
        venue = D.venue_resolution(batch).where(F.col("resolved_yes_gamma").isNotNull()).select("market_id")
        late = attach_scalars(known.where(F.col("resolved_yes_binance").isNotNull()), now).where(
            epoch_seconds("_now") >= closes + BAR_FALLBACK_S).select("market_id")
        done = _read_or_empty(spark, released_path, "market_id string, batch int").where(F.col("batch") < batch_id)
        new = (known.join(venue.unionByName(late), "market_id", "left_semi")
               .join(done, "market_id", "left_anti").persist())
        first, last = new.agg(F.min("candle_ts"), F.max(closes)).collect()[0]
        if first is not None:
            open_ticks = sampled_ticks(spark, ticks, first // HOUR_S, last // HOUR_S)
            C.candle_rows(open_ticks, new).write.mode("overwrite").parquet(_batch_path(out, batch_id))
            new.select("market_id").write.mode("overwrite").parquet(_batch_path(released_path, batch_id))
        new.unpersist()

    polls_stream = stream_table(spark, data_dir, "market_polls", max_files_per_trigger)
    query = (polls_stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())
    run_to_completion(query)
    return _read_or_empty(spark, out, C.candle_rows(sampled_ticks(spark, ticks), known).schema).drop("batch")


def signal_stream(spark: SparkSession, data_dir: str, base: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Score new ticks with every strategy's saved models, gate them by its entry rules, open trades.

    Each batch reads the table of saved models anew, so new versions count without a restart.
    """
    from candlewright.plans import models as MP

    folder = job_folder(spark, "signal_stream", data_dir, base)
    out = os.path.join(folder, "trades")
    configs = strategy_configs(spark, data_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        scored = MP.score_rows(spark, data_dir, drop_repeats(batch, ["market_id", "datetime"]))
        MP.trades_of_scores(scored, configs).write.mode("overwrite").parquet(_batch_path(out, batch_id))

    ticks = stream_table(spark, data_dir, "candle_ticks", max_files_per_trigger)
    query = (clean_doubles(ticks).writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())
    run_to_completion(query)
    # A repeated tick may come in a later batch; it is the same trade.
    return _read_or_empty(spark, out, "trade_id string").drop("batch").dropDuplicates(["trade_id"])


def retrain_stream(spark: SparkSession, data_dir: str, base: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """On newly resolved markets, refresh the lookup table and retrain the strategies that are due.

    A strategy is due once as many markets have resolved since its last fit as its
    ``retrain_every_n_candles`` says; only those are fitted, on the markets resolved so far.  The lookup
    keeps the tick and YES counts of its cells per batch, so a batch reads the ticks of its new markets
    only.  Lookup tables are written as numbered versions.  Returns the run records.
    """
    from candlewright.plans import models as MP
    from candlewright.plans.tick_reports import tick_history_load

    folder = job_folder(spark, "retrain_stream", data_dir, base)
    staged, runs_path = os.path.join(folder, "resolved"), os.path.join(folder, "model_runs")
    counts_path, lookup_path = os.path.join(folder, "cell_counts"), os.path.join(folder, "lookup")
    every = {c["config_id"]: c["retrain_every_n_candles"] or 1 for c in MP._ml_configs(spark, data_dir)}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        before = _read_or_empty(spark, staged, "market_id string, batch int").where(F.col("batch") < batch_id)
        (batch.select("market_id").distinct().join(before, "market_id", "left_anti")
         .write.mode("overwrite").parquet(_batch_path(staged, batch_id)))
        seen = spark.read.parquet(staged).where(F.col("batch") <= batch_id)

        history = tick_history_load(spark, data_dir).join(seen.where(F.col("batch") == batch_id), "market_id", "left_semi")
        cells = LK.with_cells(LK.lookup_training_rows(history), "time_remaining", "pct_change")
        (cells.groupBy("time_bucket", "pct_index").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("yes"))
         .write.mode("overwrite").parquet(_batch_path(counts_path, batch_id)))
        (spark.read.parquet(counts_path).where(F.col("batch") <= batch_id).groupBy("time_bucket", "pct_index")
         .agg(F.sum("n").alias("n"), (F.sum("yes") / F.sum("n")).alias("prob_yes"))
         .write.mode("overwrite").parquet(os.path.join(lookup_path, f"version={batch_id}")))

        runs = _read_or_empty(spark, runs_path, "config_id string, batch int").where(F.col("batch") < batch_id)
        last = dict(runs.groupBy("config_id").agg(F.max("batch")).collect())
        if not every:
            return
        waiting = seen.agg(*[F.count_if(F.col("batch") > last.get(c, -1)) for c in every]).collect()[0]
        due = [c for c, n in zip(every, waiting) if n >= every[c]]
        if due:
            records = MP.model_training_run(spark, data_dir, os.path.join(folder, "training"), config_ids=due,
                                            markets=seen.select("market_id"))
            records.write.mode("overwrite").parquet(_batch_path(runs_path, batch_id))

    resolved = stream_table(spark, data_dir, "resolutions", max_files_per_trigger)
    query = (resolved.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())
    run_to_completion(query)
    return _read_or_empty(spark, runs_path, MP.RUN_SCHEMA).drop("batch")
