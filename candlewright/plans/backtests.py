"""Lookup-strategy and ledger jobs: fit, score, gate, open, stop, settle, archive.

The flagship :func:`lookup_holdout_backtest` asks whether the empirical lookup
strategy makes money on markets it has not seen: it fits cell rates on the
earliest 80% of resolved markets and paper-trades the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.functions.columns import (FEE, STAKE, attach_scalars, epoch_seconds, floor_epoch_seconds, round6,
                                             safe_div, win_payout)
from candlewright.functions.ordered import HOUR_S, forward_fill, running_totals
from candlewright.operators import ledger as L
from candlewright.operators import lookup as LK
from candlewright.operators import replays as RP
from candlewright.operators.ticks import TICK_ORDER, earliest_resolution
from candlewright.plans.tick_reports import HISTORY_CTE, TICKS_CTE, tick_history_load
from candlewright.plans.trade_reports import settled_trades
from candlewright.sources.stored import newest, output_path, read_if_exists
from candlewright.sources.tables import candle_ticks, distinct_ticks, resolutions, strategy_configs, trade_ledger

PRICE_FIELDS = ["yes_price", "no_price", "btc_binance", "btc_coinbase", "btc_kraken",
                "open_btc_binance", "open_btc_coinbase", "open_btc_kraken"]

SIGNAL_COLUMNS = ["config_id", "market_id", "datetime", "time_remaining", "yes_price", "prob", "edge"]


def lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick of the current and legacy files with the lookup's own time left, move and label."""
    return LK.with_cells(LK.lookup_training_rows(tick_history_load(spark, data_dir)), "time_remaining",
                         "pct_change")


def build_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick count and YES rate per (30 s time-left bucket, 0.001 move index) cell."""
    return LK.fit_lookup(lookup_rows(spark, data_dir))


def lookup_probability(spark: SparkSession, data_dir: str, min_count: int = LK.MIN_COUNT) -> DataFrame:
    """Each tick's cell count and YES rate (the rate only when the cell has enough ticks)."""
    rows = lookup_rows(spark, data_dir)
    scored = LK.apply_lookup(rows, LK.fit_lookup(rows), min_count)
    return scored.select("market_id", "datetime", "time_remaining", "pct_change", "n", "prob")


def priced_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks where a lookup strategy's edge, time left and price pass its entry rules.

    Each lookup config (a fixed dimension table, broadcast) is joined to every
    scored tick; its ``min_count`` comes from its parameters (10 by default).
    """
    rows = lookup_rows(spark, data_dir)
    scored = LK.apply_lookup(rows, LK.fit_lookup(rows), 0)
    min_count_udf = F.coalesce(F.get_json_object("params_json", "$.min_count").cast("int"), F.lit(LK.MIN_COUNT))
    configs = (strategy_configs(spark, data_dir).where(F.col("kind") == "lookup")
               .select("config_id", "entry_rules", min_count_udf.alias("_min_count"), F.lit("lookup").alias("_kind")))
    ticks = scored.withColumn("_kind", F.lit("lookup"))
    joined = ticks.join(F.broadcast(configs), "_kind")
    prob = F.when(F.col("n") >= F.col("_min_count"), F.col("prob_yes"))
    priced = (joined.withColumn("prob", prob).withColumn("yes_price", round6("yes_price"))
                    .withColumn("no_price", round6("no_price"))
                    .where(F.col("prob").isNotNull() & F.col("yes_price").isNotNull())
                    .withColumn("edge", F.col("prob") - F.col("yes_price")))
    passed = priced.where(L.passes_entry_rules(F.col("edge"), F.col("time_remaining"), F.col("yes_price"),
                                               F.col("entry_rules")))
    return passed.select(*SIGNAL_COLUMNS, "no_price")


def entry_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks at which a lookup strategy's entry rules pass, one row per strategy and tick."""
    return priced_signals(spark, data_dir).select(*SIGNAL_COLUMNS)


def open_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """One YES trade of stake 1 per entry signal, with a deterministic id and empty outcome."""
    return L.open_trades(priced_signals(spark, data_dir))


def holdout_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ticks of resolved markets inside their window, with label, time left and Binance move."""
    ticks = distinct_ticks(spark, data_dir)
    for c in PRICE_FIELDS:
        ticks = ticks.withColumn(c, round6(c))
    first = earliest_resolution(resolutions(spark, data_dir))
    t = epoch_seconds("datetime")
    inside = (ticks.join(first, "market_id")
                   .where((t >= F.col("candle_ts")) & (t < F.col("candle_ts") + F.col("interval_s")))
                   .withColumn("label", F.coalesce("res_gamma", "res_binance").cast("int"))
                   .where(F.col("label").isNotNull()))
    opens = inside.groupBy("market_id").agg(F.coalesce(
        F.min(F.when(F.col("open_btc_binance").isNotNull(), F.struct("datetime", "open_btc_binance")))
        ["open_btc_binance"],
        F.min(F.when(F.col("btc_binance").isNotNull(), F.struct("datetime", "btc_binance")))["btc_binance"])
        .alias("_open"))
    filled = forward_fill(inside, ["market_id"], TICK_ORDER, {"_spot": "btc_binance"},
                          block_width=HOUR_S).join(opens, "market_id")
    t_rem = (F.col("interval_s") - (floor_epoch_seconds("datetime") - F.col("candle_ts"))).cast("int")
    return filled.select("market_id", "datetime", "candle_ts", "yes_price", "no_price", "label",
                         t_rem.alias("time_remaining"),
                         safe_div(F.col("_spot") - F.col("_open"), F.col("_open")).alias("pct_change"))


def holdout_split(ticks: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Tag markets: the earliest floor(share*k) by (candle_ts, market_id) train, the rest test."""
    markets = ticks.select("market_id", "candle_ts").distinct()
    ranked = running_totals(markets, [], ["candle_ts", "market_id"], position="_rank", block_width=24 * HOUR_S)
    total = markets.agg(F.count(F.lit(1)).alias("_k"))
    tagged = attach_scalars(ranked, total).withColumn(
        "is_train", F.col("_rank") <= F.floor(F.col("_k") * F.lit(train_share)))
    return ticks.join(tagged.select("market_id", "is_train"), "market_id")


def lookup_holdout_trades(spark: SparkSession, data_dir: str, min_count: int = LK.MIN_COUNT,
                          min_edge: float = 0.01, max_edge: float = 0.15, min_time: int = 100,
                          max_time: int = 285, min_price: float = 0.40, max_price: float = 0.97,
                          fee: float = FEE) -> DataFrame:
    """Paper trades of the lookup fitted on training markets, on the held-out markets."""
    rows = LK.with_cells(holdout_split(holdout_ticks(spark, data_dir)), "time_remaining", "pct_change")
    train = rows.where(F.col("is_train") & F.col("pct_change").isNotNull() & F.col("yes_price").isNotNull())
    table = LK.fit_lookup(train)
    test = rows.where(~F.col("is_train"))
    scored = LK.apply_lookup(test, table, min_count)
    edge = F.col("prob") - F.col("yes_price")
    gate = (F.col("prob").isNotNull() & edge.between(min_edge, max_edge)
            & F.col("time_remaining").between(min_time, max_time)
            & (F.col("yes_price") >= min_price) & (F.col("yes_price") < max_price)
            & (F.col("pct_change") != 0))
    trades = scored.where(F.coalesce(gate, F.lit(False))).withColumn("edge", edge)
    pnl = F.when(F.col("label") == 1, win_payout(F.col("yes_price"), F.lit(STAKE), fee)).otherwise(F.lit(-STAKE))
    return trades.withColumn("pnl", pnl)


def lookup_holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: trades, markets traded, wins, P&L and ROI of the lookup on held-out markets."""
    trades = lookup_holdout_trades(spark, data_dir)
    return trades.agg(
        F.count(F.lit(1)).alias("trades"), F.count_distinct("market_id").alias("markets"),
        F.count_if(F.col("pnl") > 0).alias("wins"), F.coalesce(F.sum("pnl"), F.lit(0.0)).alias("pnl"),
        F.try_divide(F.lit(100.0) * F.sum("pnl"), F.count(F.lit(1))).alias("roi"))


def stop_loss_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stop-losses of ledger trades whose strategy has a stop delta."""
    ledger = trade_ledger(spark, data_dir)
    deltas = strategy_configs(spark, data_dir).select(F.col("config_id").alias("strategy_id"), "stop_loss_delta")
    trades = ledger.join(F.broadcast(deltas), "strategy_id")
    return L.stop_loss_exits(trades, quotes(spark, data_dir))


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market, time and both prices of every stored tick, rounded to 6 decimals; repeated rows stay."""
    return candle_ticks(spark, data_dir).select("market_id", "datetime", round6("yes_price").alias("yes_price"),
                                                round6("no_price").alias("no_price"))


def stop_loss_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stop-loss distance, and none, would have made of every strategy's YES trades."""
    return RP.stop_loss_sweep(trade_ledger(spark, data_dir), quotes(spark, data_dir), market_outcomes(spark, data_dir))


def fill_delay_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each strategy would have earned with its orders filled some seconds later."""
    return RP.fill_delay_backtest(settled_trades(spark, data_dir), quotes(spark, data_dir),
                                  earliest_resolution(resolutions(spark, data_dir)))


def resolution_log_merge(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Fold the outcome log into the outcome table; one merged outcome per (market_id, candle_ts).

    Name ``table_path`` to keep one table over several sessions.
    """
    path = table_path or output_path(spark, "outcomes", data_dir)
    return upsert_outcomes(spark, resolutions(spark, data_dir), path)


def market_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One settling outcome per market (the earliest merged record if a market has several)."""
    merged = L.merge_outcome_records(resolutions(spark, data_dir))
    one = merged.groupBy("market_id").agg(F.min(F.struct("resolved_at", "candle_ts", "settle_yes")).alias("r"))
    return one.select("market_id", F.col("r.settle_yes").alias("settle_yes"), F.col("r.resolved_at").alias("resolved_at"))


def settle_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the ledger's open trades against merged outcomes; stopped trades are never touched."""
    ledger = trade_ledger(spark, data_dir)
    still_open = ledger.where(F.col("exit_reason").isNull() & F.col("pnl").isNull())
    settled = L.settle_trades(still_open, market_outcomes(spark, data_dir))
    return settled.select("trade_id", "market_id", "side", "resolved_yes", "resolved_at", "pnl", "exit_reason")


def trade_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write closed trades of resolved markets to the archive under ``path`` and return what was archived."""
    archive = L.archivable_trades(trade_ledger(spark, data_dir), resolutions(spark, data_dir))
    path = path or output_path(spark, "trade-archive", data_dir)
    write_trade_archive(archive, path)
    return spark.read.schema(archive.schema).parquet(path).select(archive.columns)


def write_trade_archive(archive: DataFrame, path: str) -> None:
    """Write archived trades partitioned by strategy_id and date, replacing only the partitions written.

    Dynamic partition overwrite swaps whole partitions through the output
    committer, so rerunning over the same input gives the same archive with no
    row twice; a NULL strategy_id goes to its own default partition.  A day is
    split by hour over several tasks and files.
    """
    (archive.repartition("strategy_id", "date", F.hour("opened_at")).sortWithinPartitions("strategy_id", "date", "opened_at")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("strategy_id", "date").parquet(path))


def upsert_outcomes(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Merge a batch of outcome records into the outcome table under ``table_path``; return merged outcomes.

    Each upsert writes a new numbered version of the record log (a table is
    never overwritten while it is read) and returns one outcome per
    (market_id, candle_ts) from it.
    """
    table = read_if_exists(spark, table_path)
    version = newest(table, "version")
    existing = None if version is None else table.where(F.col("version") == version)
    target = f"{table_path}/version={0 if version is None else version + 1}"
    L.outcome_log_upsert(existing, batch).write.mode("error").parquet(target)
    return L.merge_outcome_records(spark.read.parquet(target), copies="copies")


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked against expected result of every trade in the ledger."""
    return L.audit_trades(trade_ledger(spark, data_dir), market_outcomes(spark, data_dir))


def open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades still open at the ledger's latest trade time, per strategy and market."""
    return L.open_positions(trade_ledger(spark, data_dir))


# --- Reference SQL over the stored tables ------------------------------------------------

SETTLE_TRADES_SQL = """WITH r AS (
    SELECT market_id, candle_ts, min(resolved_at) AS t0 FROM resolutions GROUP BY market_id, candle_ts),
tied AS (SELECT x.* FROM resolutions x JOIN r ON x.market_id = r.market_id AND x.candle_ts = r.candle_ts
         AND x.resolved_at = r.t0),
m AS (SELECT market_id, candle_ts, min(resolved_at) AS resolved_at,
        CASE WHEN min(resolved_yes_gamma::INT) = max(resolved_yes_gamma::INT) THEN min(resolved_yes_gamma::INT) = 1 END AS g,
        CASE WHEN min(resolved_yes_binance::INT) = max(resolved_yes_binance::INT) THEN min(resolved_yes_binance::INT) = 1 END AS b
      FROM tied GROUP BY market_id, candle_ts),
o AS (SELECT market_id, arg_min(coalesce(g, b), resolved_at) AS settle_yes, min(resolved_at) AS resolved_at
      FROM m GROUP BY market_id),
t AS (SELECT * FROM (SELECT DISTINCT * FROM trade_ledger) WHERE exit_reason IS NULL AND pnl IS NULL)
SELECT t.trade_id, t.market_id, t.side,
  o.settle_yes AS resolved_yes, CASE WHEN o.settle_yes IS NOT NULL THEN o.resolved_at END AS resolved_at,
  CASE WHEN o.settle_yes IS NULL THEN NULL
       WHEN (upper(t.side) = 'YES') = o.settle_yes
       THEN t.stake * (1 / CASE WHEN upper(t.side) = 'YES' THEN t.yes_price ELSE t.no_price END) * (1 - 0.02) - t.stake
       ELSE -t.stake END AS pnl,
  CASE WHEN o.settle_yes IS NOT NULL THEN 'resolved' END AS exit_reason
FROM t LEFT JOIN o USING (market_id)"""

STOP_LOSS_EXITS_SQL = """WITH t AS (
    SELECT l.*, c.stop_loss_delta AS d FROM (SELECT DISTINCT * FROM trade_ledger) l
    JOIN strategy_configs c ON c.config_id = l.strategy_id
    WHERE c.stop_loss_delta IS NOT NULL AND l.yes_price > 0),
q AS (SELECT DISTINCT market_id, datetime, round(yes_price::DOUBLE, 6) AS px, round(no_price::DOUBLE, 6) AS npx
      FROM candle_ticks WHERE yes_price IS NOT NULL AND no_price IS NOT NULL
        AND NOT isnan(yes_price) AND NOT isnan(no_price)),
h AS (SELECT t.trade_id, t.strategy_id, t.market_id, t.yes_price AS entry, t.stake, q.datetime, q.px,
             row_number() OVER (PARTITION BY t.trade_id ORDER BY q.datetime, q.px) AS rn
      FROM t JOIN q ON q.market_id = t.market_id AND q.datetime > t.opened_at AND q.px <= t.yes_price - t.d)
SELECT trade_id, strategy_id, market_id, datetime AS exit_at, px AS exit_price, stake * (px / entry) - stake AS pnl
FROM h WHERE rn = 1"""

RESOLUTION_LOG_MERGE_SQL = """WITH r AS (
    SELECT market_id, candle_ts, min(resolved_at) AS t0, count(*) AS n_records FROM resolutions
    GROUP BY market_id, candle_ts),
tied AS (SELECT x.*, r.n_records FROM resolutions x JOIN r ON x.market_id = r.market_id
         AND x.candle_ts = r.candle_ts AND x.resolved_at = r.t0)
SELECT market_id, candle_ts,
  CASE WHEN min(resolved_yes_gamma::INT) = max(resolved_yes_gamma::INT) THEN min(resolved_yes_gamma::INT) = 1 END
    AS resolved_yes_gamma,
  CASE WHEN min(resolved_yes_binance::INT) = max(resolved_yes_binance::INT) THEN min(resolved_yes_binance::INT) = 1 END
    AS resolved_yes_binance,
  min(resolved_at) AS resolved_at, min(series) AS series, min(interval_s) AS interval_s,
  coalesce(CASE WHEN min(resolved_yes_gamma::INT) = max(resolved_yes_gamma::INT) THEN min(resolved_yes_gamma::INT) = 1 END,
           CASE WHEN min(resolved_yes_binance::INT) = max(resolved_yes_binance::INT)
                THEN min(resolved_yes_binance::INT) = 1 END) AS settle_yes,
  min(n_records) AS n_records
FROM tied GROUP BY market_id, candle_ts"""

TRADE_ARCHIVE_SQL = """SELECT l.*, CAST(opened_at AS DATE) AS date FROM (SELECT DISTINCT * FROM trade_ledger) l
WHERE (exit_reason IN ('resolved', 'stop_loss') OR pnl IS NOT NULL)
  AND market_id IN (SELECT market_id FROM resolutions)"""

OPEN_POSITIONS_SQL = """WITH l AS (SELECT DISTINCT * FROM trade_ledger),
a AS (SELECT max(opened_at) AS as_of FROM l)
SELECT coalesce(strategy_id, 'unknown') AS strategy, market_id, count(*) AS n_open, sum(stake) AS stake_open,
       min(opened_at) AS first_opened_at
FROM l, a WHERE opened_at <= a.as_of AND (resolved_at IS NULL OR resolved_at > a.as_of)
GROUP BY 1, 2"""

BUILD_LOOKUP_SQL = f"""WITH {HISTORY_CTE},
m AS (SELECT market_id, min(datetime) AS first_t,
        min({{'o': datetime, 'v': btc_binance}}) FILTER (WHERE btc_binance IS NOT NULL).v AS open_spot,
        max({{'o': datetime, 'v': btc_binance}}) FILTER (WHERE btc_binance IS NOT NULL).v AS close_spot,
        max({{'o': datetime, 'v': yes_price}}) FILTER (WHERE yes_price IS NOT NULL).v AS last_yes
      FROM h GROUP BY market_id),
ml AS (SELECT *, CASE WHEN open_spot IS NOT NULL THEN (close_spot > open_spot)::INT
                      ELSE (last_yes >= 0.5)::INT END AS label FROM m),
f AS (SELECT h.market_id, h.datetime, ml.first_t, ml.open_spot, ml.label,
        last(h.btc_binance IGNORE NULLS) OVER (PARTITION BY h.market_id ORDER BY h.datetime,
          h.yes_price NULLS FIRST, h.no_price NULLS FIRST, h.btc_binance NULLS FIRST, h.btc_coinbase NULLS FIRST,
          h.btc_kraken NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff
      FROM h JOIN ml USING (market_id) WHERE ml.label IS NOT NULL),
c AS (SELECT label,
        (floor(greatest(0, trunc(300 - (epoch_us(datetime) - epoch_us(first_t)) / 1e6)) / 30) * 30)::INT AS time_bucket,
        round_even(coalesce(CASE WHEN open_spot <> 0 THEN (ff - open_spot) / open_spot END, 0.0) / 0.001, 0)::BIGINT
          AS pct_index
      FROM f)
SELECT time_bucket, pct_index, count(*) AS n, avg(label) AS prob_yes FROM c GROUP BY time_bucket, pct_index"""

LOOKUP_HOLDOUT_BACKTEST_SQL = f"""WITH {TICKS_CTE},
r AS (SELECT market_id, min({{'a': resolved_at, 'c': candle_ts, 'i': interval_s,
                              'y': coalesce(resolved_yes_gamma, resolved_yes_binance)}}) AS e
      FROM resolutions GROUP BY market_id),
k AS (SELECT t.market_id, t.datetime, e.c AS candle_ts, e.i AS interval_s, e.y::INT AS label,
             round(t.yes_price, 6) AS yes_price, round(t.btc_binance, 6) AS spot, round(t.no_price, 6) AS no_price,
             round(t.btc_coinbase, 6) AS bc, round(t.btc_kraken, 6) AS bk,
             round(t.open_btc_binance, 6) AS ob
      FROM t JOIN r USING (market_id)
      WHERE epoch_us(t.datetime) / 1e6 >= e.c AND epoch_us(t.datetime) / 1e6 < e.c + e.i AND e.y IS NOT NULL),
o AS (SELECT market_id, coalesce(min({{'d': datetime, 'v': ob}}) FILTER (WHERE ob IS NOT NULL).v,
                                 min({{'d': datetime, 'v': spot}}) FILTER (WHERE spot IS NOT NULL).v) AS open
      FROM k GROUP BY market_id),
f AS (SELECT k.*, o.open,
        last(spot IGNORE NULLS) OVER (PARTITION BY k.market_id ORDER BY datetime, yes_price NULLS FIRST,
          no_price NULLS FIRST, spot NULLS FIRST, bc NULLS FIRST, bk NULLS FIRST
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff
      FROM k JOIN o USING (market_id)),
x AS (SELECT market_id, yes_price, label,
        (interval_s - (floor(epoch_us(datetime) / 1e6)::BIGINT - candle_ts))::INT AS t_rem,
        CASE WHEN open <> 0 THEN (ff - open) / open END AS pct
      FROM f),
mk AS (SELECT market_id, row_number() OVER (ORDER BY candle_ts, market_id) AS rk, count(*) OVER () AS n
       FROM (SELECT DISTINCT market_id, candle_ts FROM k)),
y AS (SELECT x.*, (floor(t_rem / 30) * 30)::INT AS tb, round_even(pct / 0.001, 0)::BIGINT AS pi,
             mk.rk <= floor(0.8 * mk.n) AS is_train
      FROM x JOIN mk USING (market_id)),
lk AS (SELECT tb, pi, count(*) AS n, avg(label) AS rate FROM y
       WHERE is_train AND pct IS NOT NULL AND yes_price IS NOT NULL GROUP BY tb, pi),
tr AS (SELECT y.*, lk.rate - y.yes_price AS edge FROM y JOIN lk USING (tb, pi)
       WHERE NOT y.is_train AND lk.n >= 10 AND lk.rate - y.yes_price BETWEEN 0.01 AND 0.15
         AND y.t_rem BETWEEN 100 AND 285 AND y.yes_price >= 0.40 AND y.yes_price < 0.97 AND y.pct <> 0)
SELECT count(*) AS trades, count(DISTINCT market_id) AS markets,
       count(*) FILTER (WHERE label = 1 AND (1 / yes_price) * (1 - 0.02) - 1 > 0) AS wins,
       coalesce(sum(CASE WHEN label = 1 THEN (1 / yes_price) * (1 - 0.02) - 1 ELSE -1 END), 0.0) AS pnl,
       100 * sum(CASE WHEN label = 1 THEN (1 / yes_price) * (1 - 0.02) - 1 ELSE -1 END) / nullif(count(*), 0) AS roi
FROM tr"""
