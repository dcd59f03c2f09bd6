"""What the recorded trades would have earned under other conditions, and how much was at risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewright.functions.columns import round6, strategy_tag, win_payout
from candlewright.functions.ordered import HOUR_S, forward_fill, running_max, running_totals
from candlewright.operators.ledger import first_ticks_at_stop, sold_pnl
from candlewright.session import ensure_checkpoint_dir

# Stop-loss distances 0.05, 0.10, ..., 0.50.
STOP_DISTANCES = [5 * k / 100 for k in range(1, 11)]
FILL_DELAYS_S = [0, 1, 2, 5, 10, 30]


def stop_loss_sweep(ledger: DataFrame, ticks: DataFrame, outcomes: DataFrame,
                    distances: Sequence[float] = STOP_DISTANCES) -> DataFrame:
    """Replay every YES trade of a decided market with each stop-loss distance and with none.

    A trade leaves at the first later tick at or below its entry less the distance, else it is
    settled under the market's outcome.  One row per strategy and distance (null: no stop), with the
    trades stopped, those of them that would have won, and the P&L.
    """
    settled = F.when(F.col("settle_yes"), win_payout("yes_price", "stake")).otherwise(-F.col("stake"))
    trades = (ledger.where((F.upper("side") == "YES") & F.col("stake").isNotNull() & (F.col("yes_price") > 0))
              .join(outcomes.where(F.col("settle_yes").isNotNull()).select("market_id", "settle_yes"), "market_id")
              .select("trade_id", strategy_tag().alias("strategy"), "market_id", "opened_at", "yes_price", "stake",
                      "settle_yes", settled.alias("settled")))
    steps = F.array(*[F.lit(float(d)) for d in distances])
    orders = (trades.withColumn("stop_loss_delta", F.explode(steps))
              .withColumn("stop_at", F.col("yes_price") - F.col("stop_loss_delta")))
    # A stop replaces the settled P&L, so only stopped trades are added up per distance.
    stops = (first_ticks_at_stop(orders, ticks).groupBy("strategy", "stop_loss_delta")
             .agg(F.count(F.lit(1)).alias("stopped"), F.count_if("settle_yes").alias("stopped_winners"),
                  F.sum(sold_pnl("stake", "yes_price", "exit_price") - F.col("settled")).alias("gain")))
    rows = (trades.groupBy("strategy").agg(F.count(F.lit(1)).alias("trades"), F.sum("settled").alias("settled"))
            .withColumn("stop_loss_delta", F.explode(F.array_append(steps, F.lit(None).cast("double")))))
    none = F.lit(0).cast("long")
    return rows.join(stops, ["strategy", "stop_loss_delta"], "left").select(
        "strategy", "stop_loss_delta", "trades", F.coalesce("stopped", none).alias("stopped"),
        F.coalesce("stopped_winners", none).alias("stopped_winners"),
        (F.col("settled") + F.coalesce("gain", F.lit(0.0))).alias("pnl"))


def next_quotes(orders: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add next_yes and next_no: time and price of the first tick at or after ``wanted_at`` with that price.

    Prices of 0 or less don't count; of several at one time the highest does.  Orders and ticks are
    scanned together from the latest to the earliest, so each order takes over the price before it.
    """
    def price(side: str):
        return F.max(F.when(round6(f"{side}_price") > 0, round6(f"{side}_price"))).alias(side)

    def quote(side: str):
        return F.when(F.col(side).isNotNull(), F.struct(F.col("datetime").alias("at"), F.col(side).alias("price")))

    quotes = ticks.groupBy("market_id", "datetime").agg(price("yes"), price("no")).select(
        "market_id", (-F.unix_micros("datetime")).alias("_back"), F.lit(0).alias("_wanted"),
        quote("yes").alias("_yes"), quote("no").alias("_no"))
    wanted = orders.select("market_id", (-F.unix_micros("wanted_at")).alias("_back"), F.lit(1).alias("_wanted"),
                           F.struct(*orders.columns).alias("_order"))
    scanned = forward_fill(quotes.unionByName(wanted, allowMissingColumns=True), ["market_id"], ["_back", "_wanted"],
                           {"next_yes": "_yes", "next_no": "_no"}, block_width=HOUR_S * 1_000_000)
    return scanned.where("_wanted = 1").select("_order.*", "next_yes", "next_no")


def fill_delay_backtest(trades: DataFrame, ticks: DataFrame, windows: DataFrame,
                        delays_s: Sequence[int] = FILL_DELAYS_S) -> DataFrame:
    """P&L of each strategy had its orders been filled some seconds later, at the price quoted then.

    ``trades`` are settled trades, ``windows`` the market windows.  An order is filled only inside its
    market's window and, if its trade was stopped, before that stop; stopped trades keep their exit
    price.  One row per strategy and delay.
    """
    is_yes, stopped = F.upper("side") == "YES", F.coalesce(F.col("exit_reason") == "stop_loss", F.lit(False))
    closes = F.timestamp_seconds(F.col("candle_ts") + F.col("interval_s"))
    until = F.when(~F.col("stopped"), closes).when(F.col("resolved_at") < closes, F.col("resolved_at")).when(
        F.col("resolved_at").isNotNull(), closes)
    known = (trades.where(F.upper("side").isin("YES", "NO") & F.col("stake").isNotNull())
             .withColumns({"is_yes": is_yes, "stopped": stopped,
                           "price": F.when(is_yes, F.col("yes_price")).otherwise(F.col("no_price"))})
             .where((F.col("price") > 0) & F.when(F.col("stopped"), F.col("exit_price").isNotNull())
                    .otherwise(F.col("resolved_yes").isNotNull())))
    orders = (known.join(windows.select("market_id", "candle_ts", "interval_s"), "market_id", "left")
              .select("strategy", "market_id", "opened_at", "is_yes", "stopped", "price", "stake", "exit_price", "pnl",
                      (F.col("is_yes") == F.col("resolved_yes")).alias("won"), until.alias("until"),
                      F.explode(F.array(*[F.lit(int(d)) for d in delays_s])).alias("delay_s"))
              .withColumn("wanted_at", F.timestamp_micros(
                  F.unix_micros("opened_at") + F.col("delay_s").cast("long") * 1_000_000)))
    found = next_quotes(orders, ticks).withColumn(
        "fill", F.when(F.col("is_yes"), F.col("next_yes")).otherwise(F.col("next_no")))
    filled = found.withColumn("fill", F.when(F.col("fill.at") < F.col("until"), F.col("fill.price")))
    earned = (F.when(F.col("stopped"), sold_pnl("stake", "fill", "exit_price"))
              .when(F.col("won"), win_payout("fill", "stake")).otherwise(-F.col("stake")))
    has_fill = F.col("fill").isNotNull()
    return filled.groupBy("strategy", "delay_s").agg(
        F.count(F.lit(1)).alias("trades"), F.count("fill").alias("filled"),
        F.avg(F.col("fill") - F.col("price")).alias("mean_slip"),
        F.coalesce(F.sum(F.when(has_fill, earned)), F.lit(0.0)).alias("pnl"),
        F.coalesce(F.sum(F.when(has_fill, F.col("pnl"))), F.lit(0.0)).alias("booked_pnl"))


def strategy_risk(ledger: DataFrame) -> DataFrame:
    """Worst fall of the running P&L and the most stake tied up at once, per strategy and overall.

    The overall row has no strategy.  The running P&L starts at 0 and moves when trades resolve; a
    stake is tied up from opened_at until just before resolved_at.  peak_at is the last time at the
    high before the fall (null if that is only the start), trough_at the first time at its bottom,
    recovered_at the first time back at the high.  Sums are compared after rounding to 6 decimals.
    """
    at, stake = F.col("resolved_at"), F.coalesce("stake", F.lit(0.0))
    held = at.isNull() | (at > F.col("opened_at"))
    nothing = F.lit(None).cast("double")
    changes = ledger.select(strategy_tag().alias("strategy"), F.explode(F.array(
        F.struct(F.col("opened_at").alias("at"), nothing.alias("pnl"), F.when(held, stake).alias("stake")),
        F.struct(at.alias("at"), F.col("pnl").alias("pnl"), F.when(held, -stake).alias("stake")))).alias("c"))
    own = (changes.where("c.at is not null").groupBy("strategy", "c.at")
           .agg(F.sum("c.pnl").alias("pnl"), F.sum("c.stake").alias("stake")))
    # "=name" is a strategy, the empty key all of them together.
    keyed = own.withColumn("key", F.explode(F.array(F.concat(F.lit("="), "strategy"), F.lit("")))).groupBy(
        "key", "at").agg(F.sum("pnl").alias("pnl"), F.sum("stake").alias("stake"))
    sums = running_totals(keyed, ["key"], ["at"], {"_total": F.col("pnl"), "_risk": F.col("stake")}, block_width=HOUR_S)
    # Read three times below.
    ensure_checkpoint_dir(ledger.sparkSession)
    curve = sums.select("key", "at", F.col("pnl").isNotNull().alias("moves"), round6("_total").alias("total"),
                        round6("_risk").alias("risk")).checkpoint()
    highs = running_max(curve, ["key"], ["at"], {"high": "total"}, block_width=HOUR_S).withColumn(
        "high", F.greatest("high", F.lit(0.0)))
    earliest = (-F.unix_micros("at")).alias("before")
    worst = highs.groupBy("key").agg(
        F.max_by("total", "at").alias("pnl"),
        F.max(F.struct(round6(F.col("high") - F.col("total")).alias("fall"), earliest, "high")).alias("w"),
        F.max(F.struct(F.col("risk"), earliest)).alias("r"))
    worst = worst.select("key", "pnl", F.col("w.fall").alias("max_drawdown"), F.col("w.high").alias("high"),
                         F.when(F.col("w.fall") > 0, F.timestamp_micros(-F.col("w.before"))).alias("trough_at"),
                         F.col("r.risk").alias("max_at_risk"), F.timestamp_micros(-F.col("r.before")).alias("at_risk_at"))
    around = (curve.where("moves").join(worst.select("key", "high", "trough_at"), "key").groupBy("key").agg(
        F.max(F.when((F.col("at") < F.col("trough_at")) & (F.col("total") == F.col("high")), F.col("at"))).alias("peak_at"),
        F.min(F.when((F.col("at") > F.col("trough_at")) & (F.col("total") >= F.col("high")), F.col("at")))
        .alias("recovered_at")))
    return worst.join(around, "key", "left").select(
        F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).alias("strategy"), "pnl", "max_drawdown", "peak_at",
        "trough_at", "recovered_at", "max_at_risk", "at_risk_at")
