"""Streaming exits: stop-losses and settlement of open trades as ticks and outcomes arrive.

Trades, ticks and outcome records are read as three streams, put into one envelope and grouped by
market into ``applyInPandasWithState``.  The state of a market holds its open trades, its quoted
ticks, its outcome records and what these make of the trades so far.  The three streams share a
watermark, the time up to which all of them have arrived.  Once it passes a market's outcome,
nothing can change its trades any more: they are written as closed and the state is removed.  So
the result depends on the events alone, not on how they were split into triggers.

Closed trades go to a Parquet file sink, which commits each micro-batch exactly once.  Trades of
markets that still wait for the watermark when the input ends are read from the stored state.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlewright.functions.columns import FEE, clean_doubles, round6
from candlewright.sources.tables import strategy_configs
from candlewright.streaming.common import job_folder, run_to_completion, stream_table
from candlewright.streaming.state_tables import use_rocksdb_state

ENVELOPE = ("market_id string, kind string, t timestamp, trade_id string, strategy_id string, side string, "
            "yes_price double, no_price double, stake double, delta double, candle_ts long, "
            "g boolean, b boolean")
OUTPUT = ("trade_id string, market_id string, strategy_id string, exit_reason string, exit_price double, "
          "resolved_yes boolean, resolved_at timestamp, pnl double")
#: ``exits`` lists the trades that close by the events so far, in the fields of EXIT.
STATE = "tick_times binary, tick_prices binary, doc string, exits string"
EXIT = ("trade_id string, strategy_id string, exit_reason string, exit_price double, resolved_yes boolean, "
        "resolved_us long, pnl double")
#: How much later than newer events of its own stream an event may arrive.
LATENESS = "1 hour"


def _envelope(trades: DataFrame, ticks: DataFrame, outcomes: DataFrame) -> DataFrame:
    none = {"double": F.lit(None).cast("double"), "string": F.lit(None).cast("string"),
            "long": F.lit(None).cast("long"), "boolean": F.lit(None).cast("boolean")}
    t = trades.select("market_id", F.lit("trade").alias("kind"), F.col("opened_at").alias("t"), "trade_id",
                      "strategy_id", "side", "yes_price", "no_price", "stake", F.col("stop_loss_delta").alias("delta"),
                      none["long"].alias("candle_ts"), none["boolean"].alias("g"), none["boolean"].alias("b"))
    q = ticks.select("market_id", F.lit("tick").alias("kind"), F.col("datetime").alias("t"),
                     none["string"].alias("trade_id"), none["string"].alias("strategy_id"),
                     none["string"].alias("side"), "yes_price", "no_price", none["double"].alias("stake"),
                     none["double"].alias("delta"), none["long"].alias("candle_ts"), none["boolean"].alias("g"),
                     none["boolean"].alias("b"))
    o = outcomes.select("market_id", F.lit("outcome").alias("kind"), F.col("resolved_at").alias("t"),
                        none["string"].alias("trade_id"), none["string"].alias("strategy_id"),
                        none["string"].alias("side"), none["double"].alias("yes_price"),
                        none["double"].alias("no_price"), none["double"].alias("stake"), none["double"].alias("delta"),
                        "candle_ts", F.col("resolved_yes_gamma").alias("g"), F.col("resolved_yes_binance").alias("b"))
    return t.unionByName(q).unionByName(o)


def _single(values: list) -> bool | None:
    distinct = {v for v in values if v is not None}
    return distinct.pop() if len(distinct) == 1 else None


def merged_outcome(records: list[dict]) -> tuple[bool | None, str | None]:
    """(settle_yes, resolved_at) from outcome records: earliest record wins, tied records combined."""
    if not records:
        return None, None
    by_key: dict = {}
    for r in records:
        by_key.setdefault(r["candle_ts"], []).append(r)
    best = None
    for recs in by_key.values():
        t0 = min(r["t"] for r in recs)
        tied = [r for r in recs if r["t"] == t0]
        g, b = _single([r["g"] for r in tied]), _single([r["b"] for r in tied])
        cand = (t0, recs[0]["candle_ts"], g if g is not None else b)
        if best is None or cand[:2] < best[:2]:
            best = cand
    return best[2], best[0]


def _stop_exit(trade: dict, times: np.ndarray, prices: np.ndarray) -> tuple[int, float] | None:
    """Time and price of the first later tick that stops the trade, ties by the lower price."""
    if None in (trade["t"], trade["delta"], trade["yes_price"]) or trade["yes_price"] <= 0:
        return None
    hit = (times > trade["t"]) & (prices <= trade["yes_price"] - trade["delta"])
    if not hit.any():
        return None
    at = times[hit].min()
    return int(at), float(prices[hit & (times == at)].min())


def _records(rows: pd.DataFrame) -> list[dict]:
    """Rows as dictionaries with None for missing values and times in microseconds."""
    out = []
    for row in rows.to_dict("records"):
        row = {k: None if pd.isna(v) else v for k, v in row.items()}
        row["t"] = None if row["t"] is None else pd.Timestamp(row["t"]).value // 1000
        out.append(row)
    return out


def exits(doc: dict, times: np.ndarray, prices: np.ndarray) -> list[dict]:
    """Exit of every trade that closes by the events so far; a stop takes precedence over settlement."""
    settle_yes, resolved_at = merged_outcome(doc["outcomes"])
    out = []
    for trade_id, tr in doc["trades"].items():
        stop, stake = _stop_exit(tr, times, prices), tr["stake"]
        if stop is not None:
            at, price = stop
            pnl = None if stake is None else stake * (price / tr["yes_price"]) - stake
            end = {"exit_reason": "stop_loss", "exit_price": price, "resolved_yes": None, "resolved_us": at}
        elif settle_yes is not None:
            side_yes = (tr["side"] or "").upper() == "YES"
            price = tr["yes_price"] if side_yes else tr["no_price"]
            if stake is None:
                pnl = None
            elif settle_yes == side_yes:
                pnl = stake * (1.0 / price) * (1.0 - FEE) - stake if price else None
            else:
                pnl = -stake
            end = {"exit_reason": "resolved", "exit_price": None, "resolved_yes": settle_yes,
                   "resolved_us": resolved_at}
        else:
            continue
        out.append({"trade_id": trade_id, "strategy_id": tr["strategy_id"], **end, "pnl": pnl})
    return out


def close_market(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Collect one market's events; once the watermark has passed its outcome, emit the closed trades.

    Repeated events have no effect.  A market without a decided outcome stays in state.
    """
    (market_id,) = key
    if state.hasTimedOut:
        found = json.loads(state.get[3])
        state.remove()
        if found:
            frame = pd.DataFrame(found).assign(market_id=market_id)
            frame["resolved_at"] = pd.to_datetime(frame["resolved_us"], unit="us", utc=True)
            yield frame[[c.split()[0] for c in OUTPUT.split(", ")]]
        return
    kept = state.get if state.exists else (b"", b"", '{"trades": {}, "outcomes": []}', "[]")
    times, prices, doc = [np.frombuffer(kept[0], np.int64)], [np.frombuffer(kept[1])], json.loads(kept[2])
    for pdf in batches:
        ticks = pdf[(pdf["kind"] == "tick") & pdf["t"].notna()]
        times.append(ticks["t"].to_numpy("datetime64[us]").astype(np.int64))
        prices.append(ticks["yes_price"].to_numpy(np.float64))
        for r in _records(pdf[pdf["kind"] == "trade"]):
            doc["trades"].setdefault(r["trade_id"], {
                k: r[k] for k in ("t", "strategy_id", "side", "yes_price", "no_price", "stake", "delta")})
        for r in _records(pdf[pdf["kind"] == "outcome"]):
            record = {"t": r["t"], "candle_ts": r["candle_ts"] and int(r["candle_ts"]),
                      "g": r["g"] if r["g"] is None else bool(r["g"]), "b": r["b"] if r["b"] is None else bool(r["b"])}
            if None not in (record["t"], record["candle_ts"]) and record not in doc["outcomes"]:
                doc["outcomes"].append(record)
    times, prices = np.concatenate(times), np.concatenate(prices)
    state.update((times.tobytes(), prices.tobytes(), json.dumps(doc), json.dumps(exits(doc, times, prices))))
    settle_yes, resolved_at = merged_outcome(doc["outcomes"])
    if settle_yes is not None:
        state.setTimeoutTimestamp(max(resolved_at // 1000, state.getCurrentWatermarkMs()) + 1)


def waiting_exits(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Closed trades of the markets that are still in the stream's state, by the events so far."""
    held = spark.read.format("statestore").load(checkpoint)
    rows = held.select(F.col("key.market_id").alias("market_id"),
                       F.inline(F.from_json("value.groupState.exits", f"array<struct<{EXIT}>>")))
    return rows.withColumn("resolved_at", F.timestamp_micros("resolved_us"))


def ledger_stream(spark: SparkSession, data_dir: str, base: str | None = None,
                  max_files_per_trigger: int | None = None, lateness: str = LATENESS) -> DataFrame:
    """Closed trades (stopped or settled) of the open ledger trades, one row each.

    Within a stream, events may arrive ``lateness`` after newer ones; later than that, events of
    markets that all streams have passed are ignored.
    """
    use_rocksdb_state(spark)
    folder = job_folder(spark, "ledger_stream", data_dir, base)
    out_path, checkpoint = os.path.join(folder, "closed"), os.path.join(folder, "checkpoint")
    deltas = strategy_configs(spark, data_dir).select(F.col("config_id").alias("strategy_id"), "stop_loss_delta")

    def arriving(table: str, time: str) -> DataFrame:
        return stream_table(spark, data_dir, table, max_files_per_trigger).withWatermark(time, lateness)

    # Closed trades count for the watermark too; a filter that reads the time column stays above it.
    still_open = F.when(F.col("opened_at").isNotNull(), F.col("exit_reason").isNull() & F.col("pnl").isNull())
    trades = clean_doubles(arriving("trade_ledger", "opened_at")).where(still_open).join(deltas, "strategy_id", "left")
    ticks = (clean_doubles(arriving("candle_ticks", "datetime"))
             .where(F.col("yes_price").isNotNull() & F.col("no_price").isNotNull())
             .select("market_id", "datetime", round6("yes_price").alias("yes_price"),
                     round6("no_price").alias("no_price")))
    closed = _envelope(trades, ticks, arriving("resolutions", "resolved_at")).groupBy(
        "market_id").applyInPandasWithState(close_market, OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    query = (closed.writeStream.format("parquet").option("path", out_path)
             .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    run_to_completion(query)
    written = spark.read.schema(OUTPUT).parquet(out_path)
    return written.unionByName(waiting_exits(spark, checkpoint).select(*written.columns))
