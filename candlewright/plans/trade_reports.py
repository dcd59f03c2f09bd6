"""Trade-ledger report jobs: each reads a data folder and returns a report DataFrame.

The ``*_SQL`` constants state the same reports in plain SQL over the stored
tables (as DuckDB views named after the tables); the test-suite runs them
against the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.operators import entry_rules, replays
from candlewright.operators import trade_analytics as TA
from candlewright.sources.tables import LEDGER_COLUMNS, read_table, trade_ledger


def settled_trades(spark: SparkSession, data_dir: str, settled_by: str = "pnl") -> DataFrame:
    """Settled trades of the stored ledger, filtered at the scan and deduplicated by trade id."""
    needed = F.col("pnl").isNotNull() if settled_by == "pnl" else F.col("resolved_yes").isNotNull()
    return TA.read_trades(read_table(spark, data_dir, "trade_ledger", where=needed), settled_by)


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived ledgers as settled trades (non-null P&L) with strategy tag and won flag."""
    return settled_trades(spark, data_dir).select(*LEDGER_COLUMNS, "strategy", "won")


def filter_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled trades inside the preset edge, time and price ranges with a non-zero spot move."""
    preset = TA.trade_filter() & F.col("pnl").isNotNull()
    raw = TA.filter_trades(read_table(spark, data_dir, "trade_ledger", where=preset))
    return TA.read_trades(raw).select(
        "trade_id", "strategy", "market_id", "opened_at", "side", "edge", "time_remaining", "yes_price", "pnl")


def trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.trade_summary(settled_trades(spark, data_dir))


def entry_rule_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry bounds that earned most on each strategy's earlier markets, tested on its later ones."""
    return entry_rules.entry_rule_search(settled_trades(spark, data_dir))


def strategy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst drawdown and most stake tied up, per strategy and for all together."""
    return replays.strategy_risk(trade_ledger(spark, data_dir))


def side_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.side_breakdown(settled_trades(spark, data_dir))


def estimated_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.estimated_fees(settled_trades(spark, data_dir))


def candle_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.candle_pnl(settled_trades(spark, data_dir))


def candle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.candle_summary(candle_pnl(spark, data_dir))


def cumulative_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.cumulative_pnl(settled_trades(spark, data_dir))


def pnl_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.pnl_by_bucket(settled_trades(spark, data_dir))


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.calibration(trade_ledger(spark, data_dir))


def edge_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.edge_realisation(settled_trades(spark, data_dir))


def edge_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.edge_time_matrix(settled_trades(spark, data_dir))


def edge_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.edge_sweep(settled_trades(spark, data_dir))


def prob_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.prob_sweep(settled_trades(spark, data_dir))


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.best_thresholds(edge_sweep(spark, data_dir))


def prob_floor_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.prob_floor_split(settled_trades(spark, data_dir))


def breakeven_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.breakeven_audit(settled_trades(spark, data_dir))


def no_side_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.no_side_opportunity(trade_ledger(spark, data_dir))


def concentration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.concentration_trend(candle_pnl(spark, data_dir))


def shared_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.shared_markets(settled_trades(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.head_to_head(candle_pnl(spark, data_dir))


def strategy_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.strategy_correlation(candle_pnl(spark, data_dir))


def ensemble_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.ensemble_agreement(candle_pnl(spark, data_dir))


def edge_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.edge_histogram(settled_trades(spark, data_dir))


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.quantile_bounds(settled_trades(spark, data_dir))


def evaluate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TA.evaluate_forecasts(trade_ledger(spark, data_dir))


def settlement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, wins, P&L and ROI per market and strategy, plus one grand-total row."""
    from candlewright.operators.ledger import settlement_summary as summarise
    return summarise(trade_ledger(spark, data_dir).where(F.col("pnl").isNotNull()))


# --- Reference SQL over the stored tables ------------------------------------------------

_SETTLED = """settled AS (
    SELECT *, coalesce(strategy_id, 'unknown') AS strategy
    FROM (SELECT DISTINCT * FROM trade_ledger) WHERE pnl IS NOT NULL
)"""

READ_TRADES_SQL = f"""WITH {_SETTLED}
SELECT trade_id, opened_at, market_id, yes_price, no_price, btc_usd, pct_change_binance, time_remaining,
       spread, side, predicted_prob, edge, model_id, strategy_id, stake, resolved_yes, resolved_at, pnl,
       exit_reason, exit_price, strategy,
       CASE WHEN resolved_yes IS NULL THEN NULL ELSE (upper(side) = 'YES') = resolved_yes END AS won
FROM settled"""

FILTER_TRADES_SQL = f"""WITH {_SETTLED}
SELECT trade_id, strategy, market_id, opened_at, side, edge, time_remaining, yes_price, pnl
FROM settled
WHERE edge BETWEEN 0.01 AND 0.15 AND time_remaining BETWEEN 100 AND 285
  AND yes_price BETWEEN CAST(0.40 AS DOUBLE) AND CAST(0.97 AS DOUBLE)
  AND pct_change_binance IS NOT NULL AND pct_change_binance <> 0"""

TRADE_SUMMARY_SQL = f"""WITH {_SETTLED}
SELECT strategy, count(*) AS trades, count(DISTINCT market_id) AS markets,
       count(*) FILTER (WHERE pnl > 0) AS wins,
       (count(*) FILTER (WHERE pnl > 0))::DOUBLE / count(*) AS win_rate,
       sum(pnl) AS pnl, 100 * sum(pnl) / nullif(sum(stake), 0) AS roi,
       avg(edge) AS mean_edge, avg(yes_price) AS mean_price, avg(predicted_prob) AS mean_prob,
       min(opened_at) AS first_trade, max(opened_at) AS last_trade
FROM settled GROUP BY strategy"""

SIDE_BREAKDOWN_SQL = f"""WITH {_SETTLED},
sided AS (
    SELECT strategy, pnl, stake, edge, upper(side) AS side FROM settled WHERE upper(side) IN ('YES', 'NO')
    UNION ALL
    SELECT strategy, pnl, stake, edge, 'ALL' AS side FROM settled
),
agg AS (
    SELECT strategy, side, count(*) AS trades, count(*) FILTER (WHERE pnl > 0) AS wins,
           sum(pnl) AS pnl, sum(stake) AS stake, avg(edge) AS mean_edge
    FROM sided GROUP BY strategy, side
)
SELECT a.strategy, a.side, a.trades, a.wins, a.wins::DOUBLE / a.trades AS win_rate, a.pnl,
       100 * a.pnl / nullif(a.stake, 0) AS roi, a.mean_edge,
       a.trades::DOUBLE / t.trades AS share
FROM agg a JOIN agg t ON t.strategy = a.strategy AND t.side = 'ALL'"""

ESTIMATED_FEES_SQL = f"""WITH {_SETTLED}
SELECT strategy, count(*) FILTER (WHERE pnl > 0) AS winning_trades,
       coalesce(sum(0.02 / yes_price) FILTER (WHERE pnl > 0 AND yes_price > 0), 0.0) AS est_fees
FROM settled GROUP BY strategy"""

_CANDLES = """candles AS (
    SELECT strategy, market_id, sum(pnl) AS pnl, count(*) AS trades,
           count(*) FILTER (WHERE upper(side) = 'YES') AS yes_trades,
           count(*) FILTER (WHERE upper(side) = 'NO') AS no_trades,
           (count(*) FILTER (WHERE pnl > 0))::DOUBLE / count(*) AS win_share,
           CASE WHEN bool_and(resolved_yes) = bool_or(resolved_yes) THEN bool_and(resolved_yes) END AS outcome,
           avg(edge) AS mean_edge, avg(yes_price) AS mean_price, avg(time_remaining) AS mean_time,
           min(opened_at) AS first_trade
    FROM settled GROUP BY strategy, market_id
)"""

CANDLE_PNL_SQL = f"""WITH {_SETTLED}, {_CANDLES}
SELECT * FROM candles"""

CANDLE_SUMMARY_SQL = f"""WITH {_SETTLED}, {_CANDLES}
SELECT strategy, count(*) AS candles, (count(*) FILTER (WHERE pnl > 0))::DOUBLE / count(*) AS profitable_share,
       sum(pnl) AS total_pnl, avg(pnl) AS mean_pnl, quantile_cont(pnl, 0.5) AS median_pnl,
       min(pnl) AS worst_pnl, max(pnl) AS best_pnl, avg(trades) AS mean_trades
FROM candles GROUP BY strategy"""

CUMULATIVE_PNL_SQL = f"""WITH {_SETTLED}
SELECT strategy, trade_id, opened_at, pnl,
       row_number() OVER w AS n, sum(pnl) OVER w AS cum_pnl
FROM settled
WINDOW w AS (PARTITION BY strategy ORDER BY opened_at, trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

PNL_BY_BUCKET_SQL = f"""WITH {_SETTLED},
edges AS (SELECT k / 100.0 AS lo, (k + 1) / 100.0 AS hi FROM range(1, 15) t(k)),
b AS (SELECT s.*, e.lo, e.hi FROM settled s JOIN edges e ON s.edge > e.lo AND s.edge <= e.hi)
SELECT strategy, lo, hi, count(*) AS n, sum(pnl) AS pnl,
       (count(*) FILTER (WHERE pnl > 0))::DOUBLE / count(*) AS win_rate, avg(edge) AS mean_edge
FROM b GROUP BY strategy, lo, hi"""

CALIBRATION_SQL = """WITH rows AS (
    SELECT *, coalesce(strategy_id, 'unknown') AS strategy FROM (SELECT DISTINCT * FROM trade_ledger)
    WHERE predicted_prob IS NOT NULL AND resolved_yes IS NOT NULL
),
edges AS (SELECT k / 100.0 AS lo, (k + 5) / 100.0 AS hi FROM range(40, 95, 5) t(k)),
b AS (SELECT r.*, e.lo, e.hi FROM rows r JOIN edges e ON r.predicted_prob > e.lo AND r.predicted_prob <= e.hi)
SELECT strategy, lo, hi, count(*) AS n, avg(predicted_prob) AS mean_prob, avg(resolved_yes::INT) AS realised
FROM b GROUP BY strategy, lo, hi"""

EDGE_SWEEP_SQL = f"""WITH {_SETTLED},
strategies AS (SELECT DISTINCT strategy FROM settled),
t AS (SELECT k / 100 AS threshold FROM range(0, 30) r(k)),
grid AS (SELECT s.strategy, t.threshold FROM strategies s, t)
SELECT g.strategy, g.threshold, count(x.trade_id) AS n,
       count(x.trade_id) FILTER (WHERE x.pnl > 0) AS wins,
       (count(x.trade_id) FILTER (WHERE x.pnl > 0))::DOUBLE / nullif(count(x.trade_id), 0) AS win_rate,
       coalesce(sum(x.pnl), 0.0) AS pnl, 100 * sum(x.pnl) / nullif(sum(x.stake), 0) AS roi
FROM grid g LEFT JOIN settled x ON x.strategy = g.strategy AND x.edge >= g.threshold
GROUP BY g.strategy, g.threshold"""

PROB_SWEEP_SQL = f"""WITH {_SETTLED},
e AS (SELECT * FROM settled WHERE edge >= 0.02),
strategies AS (SELECT DISTINCT strategy FROM e),
t AS (SELECT (5 * k) / 100 AS threshold FROM range(0, 19) r(k)),
grid AS (SELECT s.strategy, t.threshold FROM strategies s, t)
SELECT g.strategy, g.threshold, count(x.trade_id) AS n,
       count(x.trade_id) FILTER (WHERE x.pnl > 0) AS wins,
       (count(x.trade_id) FILTER (WHERE x.pnl > 0))::DOUBLE / nullif(count(x.trade_id), 0) AS win_rate,
       coalesce(sum(x.pnl), 0.0) AS pnl, 100 * sum(x.pnl) / nullif(sum(x.stake), 0) AS roi
FROM grid g LEFT JOIN e x ON x.strategy = g.strategy AND x.predicted_prob >= g.threshold
GROUP BY g.strategy, g.threshold"""

BEST_THRESHOLDS_SQL = f"""WITH sweep AS ({EDGE_SWEEP_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY strategy ORDER BY pnl DESC, threshold ASC) AS rank FROM sweep)
SELECT strategy, rank, threshold, n, pnl, roi FROM ranked WHERE rank <= 5"""

PROB_FLOOR_SPLIT_SQL = f"""WITH {_SETTLED},
e AS (SELECT * FROM settled WHERE edge >= 0.02 AND predicted_prob IS NOT NULL),
g AS (SELECT strategy, pnl, stake, CASE WHEN predicted_prob < 0.7 THEN 'below' ELSE 'above' END AS grp FROM e
      UNION ALL SELECT strategy, pnl, stake, 'all' AS grp FROM e)
SELECT strategy, grp, count(*) AS n, (count(*) FILTER (WHERE pnl > 0))::DOUBLE / count(*) AS win_rate,
       sum(pnl) AS pnl, 100 * sum(pnl) / nullif(sum(stake), 0) AS roi
FROM g GROUP BY strategy, grp"""

BREAKEVEN_AUDIT_SQL = f"""WITH {_SETTLED}
SELECT strategy, count(*) AS n_all,
       count(*) FILTER (WHERE edge >= 0.02 AND predicted_prob >= 0.7) AS n_candidates,
       (count(*) FILTER (WHERE edge >= 0.02 AND predicted_prob >= 0.7))::DOUBLE / count(*) AS share,
       count(*) FILTER (WHERE edge >= 0.02 AND predicted_prob >= 0.7
                        AND NOT coalesce(predicted_prob > yes_price / (1.0 - 0.02), false)) AS n_fail
FROM settled GROUP BY strategy"""

NO_SIDE_OPPORTUNITY_SQL = """WITH rows AS (
    SELECT *, coalesce(strategy_id, 'unknown') AS strategy FROM (SELECT DISTINCT * FROM trade_ledger)
    WHERE predicted_prob IS NOT NULL AND no_price > 0 AND resolved_yes IS NOT NULL
      AND 1 - predicted_prob >= 0.7 AND (1 - predicted_prob) - no_price >= 0.02
)
SELECT strategy, count(*) AS n, (count(*) FILTER (WHERE NOT resolved_yes))::DOUBLE / count(*) AS win_rate,
       sum(CASE WHEN NOT resolved_yes THEN stake * (1 / no_price) * (1 - 0.02) - stake ELSE -stake END) AS pnl
FROM rows GROUP BY strategy"""

CONCENTRATION_TREND_SQL = f"""WITH {_SETTLED}, {_CANDLES}
SELECT strategy, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(trades) > 0 THEN regr_slope(pnl, trades) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(trades) > 0 THEN regr_intercept(pnl, trades) END AS intercept
FROM candles GROUP BY strategy"""

_SHARED = """k AS (SELECT count(DISTINCT strategy) AS k FROM settled),
shared AS (SELECT market_id FROM settled GROUP BY market_id
           HAVING count(DISTINCT strategy) = (SELECT k FROM k))"""

SHARED_MARKETS_SQL = f"""WITH {_SETTLED}, {_SHARED},
stats AS (SELECT strategy, count(*) AS trades, sum(pnl) AS pnl,
                 (count(*) FILTER (WHERE pnl > 0))::DOUBLE / count(*) AS win_rate
          FROM settled WHERE market_id IN (SELECT market_id FROM shared) GROUP BY strategy)
SELECT s.strategy, (SELECT count(*) FROM shared) AS n_shared, coalesce(t.trades, 0) AS trades,
       coalesce(t.pnl, 0.0) AS pnl, t.win_rate
FROM (SELECT DISTINCT strategy FROM settled) s LEFT JOIN stats t USING (strategy)"""

HEAD_TO_HEAD_SQL = f"""WITH {_SETTLED}, {_CANDLES},
p AS (SELECT a.strategy AS strategy_a, b.strategy AS strategy_b, a.pnl AS x, b.pnl AS y
      FROM candles a JOIN candles b ON a.market_id = b.market_id AND a.strategy < b.strategy)
SELECT strategy_a, strategy_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS corr,
       count(*) FILTER (WHERE x > 0 AND y > 0) AS both_win,
       count(*) FILTER (WHERE x < 0 AND y < 0) AS both_lose,
       count(*) FILTER (WHERE x > y) AS a_better, count(*) FILTER (WHERE y > x) AS b_better
FROM p GROUP BY strategy_a, strategy_b"""

STRATEGY_CORRELATION_SQL = f"""WITH {_SETTLED}, {_CANDLES}, {_SHARED},
c AS (SELECT * FROM candles WHERE market_id IN (SELECT market_id FROM shared)),
st AS (SELECT DISTINCT strategy FROM settled),
pairs AS (SELECT a.strategy AS strategy_a, b.strategy AS strategy_b FROM st a, st b),
p AS (SELECT a.strategy AS strategy_a, b.strategy AS strategy_b, a.pnl AS x, b.pnl AS y
      FROM c a JOIN c b ON a.market_id = b.market_id),
agg AS (SELECT strategy_a, strategy_b, count(*) AS n, stddev_samp(x) AS sx, stddev_samp(y) AS sy,
               covar_samp(x, y) AS cxy FROM p GROUP BY strategy_a, strategy_b)
SELECT pairs.strategy_a, pairs.strategy_b,
       CASE WHEN agg.n >= 2 AND agg.sx > 0 AND agg.sy > 0 THEN
            CASE WHEN pairs.strategy_a = pairs.strategy_b THEN 1.0 ELSE agg.cxy / (agg.sx * agg.sy) END END AS corr
FROM pairs LEFT JOIN agg USING (strategy_a, strategy_b)"""

ENSEMBLE_AGREEMENT_SQL = f"""WITH {_SETTLED}, {_CANDLES}, {_SHARED},
m AS (SELECT market_id, count(*) FILTER (WHERE pnl > 0) AS votes, sum(pnl) AS market_pnl
      FROM candles WHERE market_id IN (SELECT market_id FROM shared) GROUP BY market_id),
v AS (SELECT votes, count(*) AS markets, sum(market_pnl) AS pnl FROM m GROUP BY votes),
g AS (SELECT r.v AS votes FROM range(0, (SELECT k FROM k) + 1) r(v))
SELECT g.votes::INT AS votes,
       CASE WHEN g.votes = 0 THEN 'all_lose' WHEN g.votes = (SELECT k FROM k) THEN 'all_win' ELSE 'mixed' END AS grp,
       coalesce(v.markets, 0) AS markets, coalesce(v.pnl, 0.0) AS pnl
FROM g LEFT JOIN v USING (votes)"""

QUANTILE_BOUNDS_SQL = f"""WITH {_SETTLED},
q AS (SELECT strategy, count(edge) AS n, quantile_cont(edge, 0.01) AS p01, quantile_cont(edge, 0.99) AS p99
      FROM settled WHERE edge IS NOT NULL GROUP BY strategy)
SELECT strategy, n, p01, p99, floor(p01 * 1000) / 1000 AS lo, ceil(p99 * 1000) / 1000 AS hi FROM q"""

SETTLEMENT_SUMMARY_SQL = """WITH rows AS (
    SELECT *, coalesce(strategy_id, 'unknown') AS strategy FROM (SELECT DISTINCT * FROM trade_ledger)
    WHERE pnl IS NOT NULL
)
SELECT 'market' AS level, market_id, strategy, count(*) AS trades, count(*) FILTER (WHERE pnl > 0) AS wins,
       sum(pnl) AS pnl, 100 * sum(pnl) / nullif(sum(stake), 0) AS roi
FROM rows GROUP BY market_id, strategy
UNION ALL
SELECT 'total' AS level, NULL AS market_id, NULL AS strategy, count(*) AS trades,
       count(*) FILTER (WHERE pnl > 0) AS wins, sum(pnl) AS pnl, 100 * sum(pnl) / nullif(sum(stake), 0) AS roi
FROM rows"""

EVALUATE_FORECASTS_SQL = """WITH r AS (
    SELECT coalesce(strategy_id, 'unknown') AS strategy, predicted_prob AS p, resolved_yes::INT AS y
    FROM (SELECT DISTINCT * FROM trade_ledger) WHERE predicted_prob IS NOT NULL AND resolved_yes IS NOT NULL),
g AS (SELECT strategy, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
      FROM r GROUP BY strategy, p),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY strategy ORDER BY p
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g),
a AS (SELECT strategy, sum(pos * (below + 0.5 * neg)) AS won, sum(pos) AS npos, sum(neg) AS nneg
      FROM c GROUP BY strategy),
basic AS (SELECT strategy, count(*) AS n, avg((p - y) * (p - y)) AS brier,
                 avg(CASE WHEN (p > 0.5)::INT = y THEN 1.0 ELSE 0.0 END) AS accuracy FROM r GROUP BY strategy)
SELECT basic.strategy, n,
       round(CASE WHEN npos > 0 AND nneg > 0 THEN won / (npos * nneg) END, 4) AS auc,
       round(brier, 4) AS brier, round(accuracy, 4) AS accuracy
FROM basic JOIN a USING (strategy)"""
