"""Trade analytics: per-strategy reports over a settled trade ledger.

Each function takes a DataFrame of settled trades (see :func:`read_trades`) and
returns a report DataFrame.  Reports group by ``strategy`` (the strategy id, or
'unknown' for legacy rows); a win is ``pnl > 0`` unless stated otherwise.
Thresholds, bucket edges and strategy grids are small literal tables, so every
report is one scan and one or two aggregations of the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewright.functions import buckets as B
from candlewright.functions.columns import FEE, attach_scalars, roi, strategy_tag, win_payout
from candlewright.functions.ordered import HOUR_S, exact_quantiles, running_totals

# Sweep thresholds: edge t = k/100 for k = 0..29; probability t = 5k/100 for k = 0..18.
EDGE_SWEEP_THRESHOLDS = [k / 100 for k in range(0, 30)]
PROB_SWEEP_THRESHOLDS = [(5 * k) / 100 for k in range(0, 19)]
# Right-closed edge bucket preset 0.01, 0.02, ..., 0.15.
EDGE_BUCKET_EDGES = B.decimal_edges(1, 15, 1)
# Probability bucket preset 0.40, 0.45, ..., 0.95.
PROB_BUCKET_EDGES = B.decimal_edges(40, 95, 5)
# Edge buckets of the time-by-edge grid: 0.01, 0.03, ..., 0.15.
GRID_EDGE_EDGES = B.decimal_edges(1, 15, 2)


def is_win(pnl: str = "pnl") -> Column:
    return F.col(pnl) > 0


def read_trades(ledger: DataFrame, settled_by: str = "pnl") -> DataFrame:
    """Settled trades with a strategy tag and a won flag.

    ``settled_by='pnl'`` keeps rows with a P&L (stopped trades included);
    ``'outcome'`` keeps rows with a market outcome.  ``won`` is whether the side
    bought matches the outcome (NULL without an outcome).
    """
    if settled_by == "pnl":
        kept = ledger.where(F.col("pnl").isNotNull())
    elif settled_by == "outcome":
        kept = ledger.where(F.col("resolved_yes").isNotNull())
    else:
        raise ValueError(f"settled_by must be 'pnl' or 'outcome', not {settled_by!r}")
    # Rows sharing a trade id are copies, so deduplicating after the filters gives the same rows
    # while letting the filters reach the Parquet scan.
    kept = kept.dropDuplicates(["trade_id"])
    won = F.when(F.col("resolved_yes").isNull(), F.lit(None).cast("boolean")).otherwise(
        (F.upper(F.col("side")) == "YES") == F.col("resolved_yes"))
    return kept.withColumn("strategy", strategy_tag()).withColumn("won", won)


def filter_trades(trades: DataFrame, min_edge: float = 0.01, max_edge: float = 0.15,
                  min_time: int = 100, max_time: int = 285, min_price: float = 0.40,
                  max_price: float = 0.97, side: str | None = None, cutoff=None,
                  require_move: bool = True) -> DataFrame:
    """Trades inside inclusive edge, time and price ranges; a NULL tested value fails.

    Works on raw ledger rows as well as on settled trades, so it can run before
    deduplication and be pushed down to the scan.
    """
    return trades.where(trade_filter(min_edge, max_edge, min_time, max_time, min_price, max_price, side, cutoff,
                                     require_move))


def trade_filter(min_edge: float = 0.01, max_edge: float = 0.15, min_time: int = 100, max_time: int = 285,
                 min_price: float = 0.40, max_price: float = 0.97, side: str | None = None, cutoff=None,
                 require_move: bool = True) -> Column:
    """The preset trade filter as a column predicate (NULL tested values fail)."""
    cond = (F.col("edge").between(min_edge, max_edge)
            & F.col("time_remaining").between(min_time, max_time)
            & F.col("yes_price").between(min_price, max_price))
    if require_move:
        cond = cond & F.col("pct_change_binance").isNotNull() & (F.col("pct_change_binance") != 0)
    if side is not None:
        cond = cond & (F.col("side") == side)
    if cutoff is not None:
        cond = cond & (F.col("opened_at") >= F.lit(cutoff).cast("timestamp"))
    # A plain conjunction: WHERE drops rows where it is NULL, and Parquet can take it as pushed filters.
    return cond


def trade_summary(trades: DataFrame, by: str = "strategy") -> DataFrame:
    return trades.groupBy(by).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_distinct("market_id").alias("markets"),
        F.count_if(is_win()).alias("wins"),
        (F.count_if(is_win()) / F.count(F.lit(1))).alias("win_rate"),
        F.sum("pnl").alias("pnl"),
        roi(F.sum("pnl"), F.sum("stake")).alias("roi"),
        F.avg("edge").alias("mean_edge"),
        F.avg("yes_price").alias("mean_price"),
        F.avg("predicted_prob").alias("mean_prob"),
        F.min("opened_at").alias("first_trade"),
        F.max("opened_at").alias("last_trade"))


def side_breakdown(trades: DataFrame) -> DataFrame:
    """Summary per strategy for YES, NO and ALL sides, with each side's share of trades."""
    side_u = F.upper(F.col("side"))
    sides = F.filter(F.array(F.when(side_u.isin("YES", "NO"), side_u), F.lit("ALL")),
                     lambda s: s.isNotNull())
    exploded = trades.select("strategy", "pnl", "stake", "edge", F.explode(sides).alias("side"))
    agg = exploded.groupBy("strategy", "side").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(is_win()).alias("wins"),
        F.sum("pnl").alias("pnl"),
        F.sum("stake").alias("_stake"),
        F.avg("edge").alias("mean_edge"))
    all_w = Window.partitionBy("strategy")
    return agg.select(
        "strategy", "side", "trades", "wins",
        (F.col("wins") / F.col("trades")).alias("win_rate"), "pnl",
        roi("pnl", "_stake").alias("roi"), "mean_edge",
        (F.col("trades") / F.max(F.when(F.col("side") == "ALL", F.col("trades"))).over(all_w))
        .alias("share"))


def estimated_fees(trades: DataFrame, fee: float = FEE) -> DataFrame:
    return trades.groupBy("strategy").agg(
        F.count_if(is_win()).alias("winning_trades"),
        F.coalesce(F.sum(F.when(is_win() & (F.col("yes_price") > 0), F.lit(fee) / F.col("yes_price"))),
                   F.lit(0.0)).alias("est_fees"))


def candle_pnl(trades: DataFrame) -> DataFrame:
    """Per strategy and market: P&L, trade counts by side, win share, agreed outcome and means."""
    side_u = F.upper(F.col("side"))
    return trades.groupBy("strategy", "market_id").agg(
        F.sum("pnl").alias("pnl"),
        F.count(F.lit(1)).alias("trades"),
        F.count_if(side_u == "YES").alias("yes_trades"),
        F.count_if(side_u == "NO").alias("no_trades"),
        (F.count_if(is_win()) / F.count(F.lit(1))).alias("win_share"),
        F.when(F.bool_and("resolved_yes") == F.bool_or("resolved_yes"), F.bool_and("resolved_yes"))
        .alias("outcome"),
        F.avg("edge").alias("mean_edge"),
        F.avg("yes_price").alias("mean_price"),
        F.avg("time_remaining").alias("mean_time"),
        F.min("opened_at").alias("first_trade"))


def candle_summary(candles: DataFrame) -> DataFrame:
    """Distribution of per-market P&L per strategy; worst_pnl is the worst single market."""
    stats = candles.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("candles"),
        (F.count_if(F.col("pnl") > 0) / F.count(F.lit(1))).alias("profitable_share"),
        F.sum("pnl").alias("total_pnl"),
        F.avg("pnl").alias("mean_pnl"),
        F.min("pnl").alias("worst_pnl"),
        F.max("pnl").alias("best_pnl"),
        F.avg("trades").alias("mean_trades"))
    median = exact_quantiles(candles, ["strategy"], "pnl", {"median_pnl": 0.5}).drop("_n")
    return stats.join(median, "strategy", "left").select(
        "strategy", "candles", "profitable_share", "total_pnl", "mean_pnl", "median_pnl",
        "worst_pnl", "best_pnl", "mean_trades")


def cumulative_pnl_by(trades: DataFrame, grain: str = "trade", by_side: bool = False) -> DataFrame:
    """Running P&L per strategy (and side) per trade, or per market in order of its first trade.

    With ``grain='candle'`` trades are first summed per market, then the
    markets are accumulated in (first_trade, market_id) order.
    """
    keys = ["strategy"] + (["side_u"] if by_side else [])
    rows = trades.withColumn("side_u", F.upper("side")) if by_side else trades
    if grain == "trade":
        base = rows.select(*keys, "trade_id", "opened_at", "pnl")
        order = ["opened_at", "trade_id"]
    elif grain == "candle":
        base = rows.groupBy(*keys, "market_id").agg(F.min("opened_at").alias("opened_at"), F.sum("pnl").alias("pnl"))
        order = ["opened_at", "market_id"]
    else:
        raise ValueError("grain must be 'trade' or 'candle'")
    return running_totals(base, keys, order, sums={"cum_pnl": F.col("pnl")}, position="n", block_width=HOUR_S,
                          null_safe_keys=by_side)


def cumulative_pnl(trades: DataFrame) -> DataFrame:
    """Running P&L per strategy in (opened_at, trade_id) order, with the 1-based trade number."""
    base = trades.select("strategy", "trade_id", "opened_at", "pnl")
    out = running_totals(base, ["strategy"], ["opened_at", "trade_id"],
                         sums={"cum_pnl": F.col("pnl")}, position="n", block_width=HOUR_S)
    return out.select("strategy", "trade_id", "opened_at", "pnl", "n", "cum_pnl")


def pnl_by_bucket(trades: DataFrame, value: str = "edge", edges: Sequence[float] = EDGE_BUCKET_EDGES,
                  by: str = "strategy") -> DataFrame:
    """Count, P&L, win rate and mean value per non-empty right-closed bucket (lo, hi]."""
    arr = B.edge_array(edges)
    idx = B.right_closed_index(F.col(value), arr)
    tagged = trades.withColumn("_b", idx).where(F.col("_b").isNotNull())
    return tagged.groupBy(by, "_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("pnl").alias("pnl"),
        (F.count_if(is_win()) / F.count(F.lit(1))).alias("win_rate"),
        F.avg(value).alias(f"mean_{value}")).select(
        by, F.try_element_at(arr, F.col("_b")).alias("lo"), F.try_element_at(arr, F.col("_b") + 1).alias("hi"),
        "n", "pnl", "win_rate", f"mean_{value}")


def calibration(ledger: DataFrame, edges: Sequence[float] = PROB_BUCKET_EDGES) -> DataFrame:
    """Mean predicted probability against realised YES rate per probability bucket.

    Rows without a forecast or an outcome are left out of every figure.
    """
    arr = B.edge_array(edges)
    rows = (ledger.where(F.col("predicted_prob").isNotNull() & F.col("resolved_yes").isNotNull())
                  .withColumn("strategy", strategy_tag())
                  .withColumn("_b", B.right_closed_index(F.col("predicted_prob"), arr))
                  .where(F.col("_b").isNotNull()))
    return rows.groupBy("strategy", "_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("predicted_prob").alias("mean_prob"),
        F.avg(F.col("resolved_yes").cast("double")).alias("realised")).select(
        "strategy", F.try_element_at(arr, F.col("_b")).alias("lo"),
        F.try_element_at(arr, F.col("_b") + 1).alias("hi"), "n", "mean_prob", "realised")


def edge_realisation(trades: DataFrame, bins: int = 12) -> DataFrame:
    """Mean edge against mean P&L in equal-width right-closed edge bins per strategy."""
    rows = trades.where(F.col("edge").isNotNull())
    ranges = rows.groupBy("strategy").agg(F.min("edge").alias("_lo"), F.max("edge").alias("_hi"))
    ranges = ranges.withColumn("_edges", B.equal_width_edges(F.col("_lo"), F.col("_hi"), bins))
    tagged = (rows.join(ranges, "strategy")
                  .withColumn("bin", B.right_closed_index(F.col("edge"), F.col("_edges")))
                  .where(F.col("bin").isNotNull()))
    return tagged.groupBy("strategy", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("edge").alias("mean_edge"), F.avg("pnl").alias("mean_pnl"))


def edge_time_matrix(trades: DataFrame, time_step: int = 30,
                     edges: Sequence[float] = GRID_EDGE_EDGES) -> DataFrame:
    """Time-left bucket by edge bucket grid of win rate and mean P&L; empty cells NULL."""
    arr = B.edge_array(edges)
    kept = (trades.withColumn("time_bucket",
                              (F.floor(F.col("time_remaining") / time_step) * time_step).cast("int"))
                  .withColumn("_b", B.right_closed_index(F.col("edge"), arr))
                  .where(F.col("_b").isNotNull() & F.col("time_bucket").isNotNull()))
    cells = kept.groupBy("strategy", "time_bucket", "_b").agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_if(is_win()) / F.count(F.lit(1))).alias("win_rate"),
        F.avg("pnl").alias("mean_pnl"))
    grid = (kept.select("strategy", "time_bucket").distinct()
                .withColumn("_b", F.explode(F.sequence(F.lit(1), F.lit(len(edges) - 1)))))
    return grid.join(cells, ["strategy", "time_bucket", "_b"], "left").select(
        "strategy", "time_bucket", F.try_element_at(arr, F.col("_b")).alias("edge_lo"),
        F.try_element_at(arr, F.col("_b") + 1).alias("edge_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "win_rate", "mean_pnl")


def threshold_sweep(trades: DataFrame, value: str, thresholds: Sequence[float]) -> DataFrame:
    """Count, wins, win rate, P&L and ROI of trades with ``value >= t`` for every threshold.

    One pass: each trade is aggregated under the highest threshold it reaches,
    then a reverse running sum over the (strategy x threshold) grid gives the
    counts for every threshold.  Empty thresholds keep a row with zeros.
    """
    idx = B.highest_threshold_index(F.col(value), thresholds)
    per_level = (trades.withColumn("_k", idx).where(F.col("_k") >= 0)
                       .groupBy("strategy", "_k").agg(
                           F.count(F.lit(1)).alias("_n"), F.count_if(is_win()).alias("_w"),
                           F.sum("pnl").alias("_p"), F.sum("stake").alias("_s")))
    grid = (trades.select("strategy").distinct()
                  .withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(len(thresholds) - 1)))))
    arr = B.edge_array(thresholds)
    down = Window.partitionBy("strategy").orderBy(F.col("_k").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = grid.join(per_level, ["strategy", "_k"], "left").select(
        "strategy", "_k",
        F.sum(F.coalesce("_n", F.lit(0))).over(down).alias("n"),
        F.sum(F.coalesce("_w", F.lit(0))).over(down).alias("wins"),
        F.sum(F.coalesce("_p", F.lit(0.0))).over(down).alias("pnl"),
        F.sum(F.coalesce("_s", F.lit(0.0))).over(down).alias("_stake"))
    return swept.select(
        "strategy", F.try_element_at(arr, F.col("_k") + 1).alias("threshold"),
        F.col("n").cast("long").alias("n"), F.col("wins").cast("long").alias("wins"),
        F.try_divide(F.col("wins"), F.col("n")).alias("win_rate"), "pnl",
        F.when(F.col("n") > 0, roi("pnl", "_stake")).alias("roi"))


def edge_sweep(trades: DataFrame, thresholds: Sequence[float] = EDGE_SWEEP_THRESHOLDS) -> DataFrame:
    return threshold_sweep(trades, "edge", thresholds)


def prob_sweep(trades: DataFrame, thresholds: Sequence[float] = PROB_SWEEP_THRESHOLDS,
               min_edge: float = 0.02) -> DataFrame:
    return threshold_sweep(trades.where(F.col("edge") >= min_edge), "predicted_prob", thresholds)


def best_thresholds(sweep: DataFrame, k: int = 5) -> DataFrame:
    """Top-k thresholds per strategy by P&L, ties by the lower threshold."""
    w = Window.partitionBy("strategy").orderBy(F.col("pnl").desc(), F.col("threshold").asc())
    return (sweep.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                 .select("strategy", "rank", "threshold", "n", "pnl", "roi"))


def prob_floor_split(trades: DataFrame, floor: float = 0.7, min_edge: float = 0.02) -> DataFrame:
    """Results below and at-or-above a probability floor, and overall, for edge >= min_edge."""
    rows = trades.where((F.col("edge") >= min_edge) & F.col("predicted_prob").isNotNull())
    grp = F.when(F.col("predicted_prob") < floor, F.lit("below")).otherwise(F.lit("above"))
    exploded = rows.select("strategy", "pnl", "stake", F.explode(F.array(grp, F.lit("all"))).alias("grp"))
    return exploded.groupBy("strategy", "grp").agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_if(is_win()) / F.count(F.lit(1))).alias("win_rate"),
        F.sum("pnl").alias("pnl"),
        roi(F.sum("pnl"), F.sum("stake")).alias("roi"))


def breakeven_audit(trades: DataFrame, fee: float = FEE, min_edge: float = 0.02,
                    min_prob: float = 0.7) -> DataFrame:
    """Confident high-edge trades and how many fail ``prob > yes_price/(1-fee)``."""
    cand = (F.col("edge") >= min_edge) & (F.col("predicted_prob") >= min_prob)
    passes = F.col("predicted_prob") > F.col("yes_price") / (F.lit(1.0) - F.lit(fee))
    return trades.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(cand).alias("n_candidates"),
        (F.count_if(cand) / F.count(F.lit(1))).alias("share"),
        F.count_if(cand & ~F.coalesce(passes, F.lit(False))).alias("n_fail"))


def no_side_opportunity(ledger: DataFrame, fee: float = FEE, min_prob: float = 0.7,
                        min_edge: float = 0.02) -> DataFrame:
    """What buying NO would have earned where 1-p was high and beat the NO price."""
    p_no = F.lit(1.0) - F.col("predicted_prob")
    rows = (ledger.where(F.col("predicted_prob").isNotNull() & (F.col("no_price") > 0)
                         & F.col("resolved_yes").isNotNull())
                  .withColumn("strategy", strategy_tag())
                  .where((p_no >= min_prob) & ((p_no - F.col("no_price")) >= min_edge)))
    no_wins = ~F.col("resolved_yes")
    pnl = F.when(no_wins, win_payout(F.col("no_price"), F.col("stake"), fee)).otherwise(-F.col("stake"))
    return rows.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_if(no_wins) / F.count(F.lit(1))).alias("win_rate"),
        F.sum(pnl).alias("pnl"))


def concentration_trend(candles: DataFrame) -> DataFrame:
    """Least-squares line of per-market P&L on trades per market, per strategy."""
    ok = (F.count(F.lit(1)) >= 2) & (F.var_pop("trades") > 0)
    return candles.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(ok, F.regr_slope("pnl", "trades")).alias("slope"),
        F.when(ok, F.regr_intercept("pnl", "trades")).alias("intercept"))


def shared_market_ids(trades: DataFrame) -> DataFrame:
    """Markets traded by every strategy present in ``trades`` (k = number of strategies)."""
    k = trades.agg(F.count_distinct("strategy").alias("_k"))
    per_market = (trades.select("market_id", "strategy").distinct()
                        .groupBy("market_id").agg(F.count(F.lit(1)).alias("_ns")))
    return attach_scalars(per_market, k).where(F.col("_ns") == F.col("_k")).select("market_id")


def shared_markets(trades: DataFrame) -> DataFrame:
    shared = shared_market_ids(trades)
    n_shared = shared.agg(F.count(F.lit(1)).alias("n_shared"))
    stats = (trades.join(shared, "market_id", "left_semi").groupBy("strategy").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("pnl").alias("pnl"),
        (F.count_if(is_win()) / F.count(F.lit(1))).alias("win_rate")))
    strategies = trades.select("strategy").distinct()
    out = attach_scalars(strategies.join(stats, "strategy", "left"), n_shared)
    return out.select("strategy", "n_shared", F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
                      F.coalesce("pnl", F.lit(0.0)).alias("pnl"), "win_rate")


def _market_pairs(candles: DataFrame) -> DataFrame:
    """P&L a and b of every two strategies a < b on each market that both traded.

    Each market's results come together once; a market has at most one per strategy.
    """
    results = candles.where(F.col("pnl").isNotNull()).groupBy("market_id").agg(
        F.sort_array(F.collect_list(F.struct("strategy", "pnl"))).alias("_all"))
    first = results.select("_all", F.posexplode("_all").alias("_i", "_a"))
    both = first.select("_a", F.explode(F.slice("_all", F.col("_i") + 2, F.size("_all"))).alias("_b"))
    return both.select(F.col("_a.strategy").alias("strategy_a"), F.col("_b.strategy").alias("strategy_b"),
                       F.col("_a.pnl").alias("a"), F.col("_b.pnl").alias("b"))


def _pair_corr() -> Column:
    return F.when(F.count(F.lit(1)) >= 2,
                  F.try_divide(F.covar_samp("a", "b"), F.stddev_samp("a") * F.stddev_samp("b")))


def head_to_head(candles: DataFrame) -> DataFrame:
    """Pairwise comparison of strategies a < b on markets both traded."""
    a, b = F.col("a"), F.col("b")
    return _market_pairs(candles).groupBy("strategy_a", "strategy_b").agg(
        F.count(F.lit(1)).alias("n"), _pair_corr().alias("corr"),
        F.count_if((a > 0) & (b > 0)).alias("both_win"), F.count_if((a < 0) & (b < 0)).alias("both_lose"),
        F.count_if(a > b).alias("a_better"), F.count_if(b > a).alias("b_better"))


def strategy_correlation(candles: DataFrame) -> DataFrame:
    """Pearson matrix of per-market P&L over the markets every strategy traded (diagonal 1)."""
    names = candles.agg(F.collect_set("strategy").alias("_names"))
    traded = candles.where(F.col("pnl").isNotNull()).groupBy("market_id").agg(F.count(F.lit(1)).alias("_n"))
    everywhere = attach_scalars(traded, names).where(F.col("_n") == F.size("_names")).select("market_id")
    shared = candles.join(everywhere, "market_id", "left_semi")
    own = shared.groupBy(F.col("strategy").alias("_low"), F.col("strategy").alias("_high")).agg(
        F.when(F.stddev_samp("pnl") > 0, F.lit(1.0)).alias("corr"))
    pairs = _market_pairs(shared).groupBy(F.col("strategy_a").alias("_low"), F.col("strategy_b").alias("_high")).agg(
        _pair_corr().alias("corr"))
    matrix = names.select("_names", F.explode("_names").alias("strategy_a")).select(
        "strategy_a", F.explode("_names").alias("strategy_b"))
    return (matrix.withColumn("_low", F.least("strategy_a", "strategy_b"))
            .withColumn("_high", F.greatest("strategy_a", "strategy_b"))
            .join(own.unionByName(pairs), ["_low", "_high"], "left").select("strategy_a", "strategy_b", "corr"))


def ensemble_agreement(candles: DataFrame) -> DataFrame:
    """Vote counts of winning strategies on shared markets, with summed P&L per vote count."""
    shared = shared_market_ids(candles)
    k = candles.agg(F.count_distinct("strategy").cast("int").alias("_k"))
    per_market = (candles.join(shared, "market_id", "left_semi").groupBy("market_id").agg(
        F.count_if(F.col("pnl") > 0).cast("int").alias("votes"), F.sum("pnl").alias("market_pnl")))
    by_votes = per_market.groupBy("votes").agg(F.count(F.lit(1)).alias("_m"), F.sum("market_pnl").alias("_p"))
    grid = k.select("_k", F.explode(F.sequence(F.lit(0), F.col("_k"))).alias("votes"))
    out = grid.join(by_votes, "votes", "left")
    grp = (F.when(F.col("votes") == 0, F.lit("all_lose"))
           .when(F.col("votes") == F.col("_k"), F.lit("all_win")).otherwise(F.lit("mixed")))
    return out.select(F.col("votes").cast("int").alias("votes"), grp.alias("grp"),
                      F.coalesce("_m", F.lit(0)).cast("long").alias("markets"),
                      F.coalesce("_p", F.lit(0.0)).alias("pnl"))


def edge_histogram(trades: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of edges in equal-width [a, b) bins over the range shared by all strategies."""
    rows = trades.where(F.col("edge").isNotNull())
    rng = rows.agg(F.min("edge").alias("_lo"), F.max("edge").alias("_hi"))
    tagged = attach_scalars(rows.select("strategy", "edge"), rng).withColumn(
        "bin", B.histogram_bin(F.col("edge"), F.col("_lo"), F.col("_hi"), bins))
    counts = tagged.groupBy("strategy", "bin").agg(F.count(F.lit(1)).alias("_c"))
    grid = attach_scalars(rows.select("strategy").distinct(), rng).withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("_hi")).otherwise(i.cast("double") * width + F.col("_lo"))

    return grid.join(counts, ["strategy", "bin"], "left").select(
        "strategy", F.col("bin").cast("int").alias("bin"), edge(F.col("bin") - 1).alias("bin_lo"),
        edge(F.col("bin")).alias("bin_hi"), F.coalesce("_c", F.lit(0)).cast("long").alias("count"))


def quantile_bounds(trades: DataFrame, value: str = "edge") -> DataFrame:
    """Exact 1st and 99th percentiles per strategy, rounded outward to 0.001."""
    q = exact_quantiles(trades, ["strategy"], value, {"p01": 0.01, "p99": 0.99})
    return q.select("strategy", F.col("_n").cast("long").alias("n"), "p01", "p99",
                    (F.floor(F.col("p01") * 1000) / 1000).alias("lo"),
                    (F.ceil(F.col("p99") * 1000) / 1000).alias("hi"))


def evaluate_forecasts(ledger: DataFrame) -> DataFrame:
    """ROC AUC, Brier score and accuracy of recorded forecasts per strategy.

    AUC is the exact rank statistic: forecasts are grouped by score, and each
    positive is compared with the negatives of lower score (ties count one
    half) through a running count of negatives in score order.
    """
    rows = (ledger.where(F.col("predicted_prob").isNotNull() & F.col("resolved_yes").isNotNull())
                  .withColumn("strategy", strategy_tag())
                  .withColumn("_y", F.col("resolved_yes").cast("int")))
    return binary_metrics(rows, ["strategy"], "predicted_prob", "_y")


def binary_metrics(rows: DataFrame, keys: Sequence[str], score: str, label: str) -> DataFrame:
    """n, exact ROC AUC (NULL with one class), Brier score and accuracy at p > 0.5, to 4 places."""
    keys = list(keys)
    basic = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(score) - F.col(label)) ** 2).alias("_brier"),
        F.avg(((F.col(score) > 0.5).cast("int") == F.col(label)).cast("double")).alias("_acc"))
    by_score = rows.groupBy(*keys, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    ranked = running_totals(by_score, keys, [score], sums={"_neg_upto": F.col("_neg")})
    # Negatives strictly below this score plus half of the tied ones.
    wins = (F.col("_neg_upto") - F.col("_neg")) + F.col("_neg") * 0.5
    auc = ranked.groupBy(*keys).agg(
        F.sum(F.col("_pos") * wins).alias("_pairs_won"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_q"))
    auc = auc.select(*keys, F.when((F.col("_p") > 0) & (F.col("_q") > 0),
                                   F.col("_pairs_won") / (F.col("_p") * F.col("_q"))).alias("_auc"))
    joined = basic.join(auc, keys, "left") if keys else attach_scalars(basic, auc)
    return joined.select(
        *keys, "n", F.round("_auc", 4).alias("auc"), F.round("_brier", 4).alias("brier"),
        F.round("_acc", 4).alias("accuracy"))
