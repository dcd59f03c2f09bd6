"""Tick-table jobs: history load, per-market constants, features and data-quality reports.

Each job takes (spark, data_dir) and returns a DataFrame.  The ``*_SQL``
constants restate the exact reports in SQL over the stored tables (DuckDB
views named after the tables) and are run against the jobs by the test-suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.functions.columns import attach_scalars
from candlewright.functions.ordered import HOUR_S, running_totals
from candlewright.operators import quality as Q
from candlewright.operators import ticks as TK
from candlewright.sources.tables import (CANDLE_COLUMNS, candle_ticks, distinct_ticks, read_table, resolutions,
                                         strategy_configs)

# Largest strategy-config table read onto the driver to build per-config expressions.
MAX_CONFIGS = 1000


def tick_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and legacy tick files as one table in the current layout, with ``is_legacy``."""
    return TK.tick_history_from_dir(spark, data_dir)


def resolve_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.resolve_labels(tick_history_load(spark, data_dir))


def candle_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.candle_opens(distinct_ticks(spark, data_dir))


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.pct_change(distinct_ticks(spark, data_dir)).select(
        "market_id", "datetime", "pct_change_binance", "pct_change_coinbase", "pct_change_kraken")


def time_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    windows = TK.earliest_resolution(resolutions(spark, data_dir))
    return TK.time_remaining(distinct_ticks(spark, data_dir), windows).select(
        "market_id", "datetime", "tr_first_tick", "tr_boundary", "tr_clock")


def candle_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.candle_constants(distinct_ticks(spark, data_dir))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.serving_features(distinct_ticks(spark, data_dir))


def feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where live scoring sees other feature values than training did for the same tick."""
    return TK.feature_skew(distinct_ticks(spark, data_dir), resolutions(spark, data_dir))


def latest_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.latest_tick(distinct_ticks(spark, data_dir))


def next_candle_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return TK.next_candle_snapshot(distinct_ticks(spark, data_dir))


def feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tick features of markets with an outcome record (time left from the first tick)."""
    return TK.feature_view(distinct_ticks(spark, data_dir), resolutions(spark, data_dir))


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tick table of the 22 features plus label for every labelled, resolved market.

    Features come from the stored ticks of markets with an outcome record; the
    label is the market's training label (venue, else bar, else spot, else
    price).  Every tick counts for the features; only then do ticks without both
    prices or a Binance move go.  Each strategy drops rows with NULLs in its
    other features when it is fitted.
    """
    return TK.training_rows(feature_view(spark, data_dir), resolve_labels(spark, data_dir))


def config_rows(spark: SparkSession, data_dir: str) -> list:
    """The strategy-config table (a fixed, small table) on the driver, size-checked."""
    rows = strategy_configs(spark, data_dir).limit(MAX_CONFIGS + 1).collect()
    if len(rows) > MAX_CONFIGS:
        raise ValueError(f"more than {MAX_CONFIGS} strategy configs")
    return rows


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per strategy config: rows with all its features present, shares kept and dropped, absent features."""
    view = feature_view(spark, data_dir)
    configs = config_rows(spark, data_dir)
    present = TK.FEATURE_COLUMNS
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, cfg in enumerate(configs):
        aggs.append(F.count_if(TK.usable(cfg["features"] or [], present)).alias(f"v{i}"))
    one = view.agg(*aggs)
    entries = F.array(*[F.struct(
        F.lit(cfg["config_id"]).alias("config_id"), F.col(f"v{i}").alias("valid"),
        F.array(*[F.lit(f) for f in (cfg["features"] or []) if f not in present]).cast("array<string>").alias("absent"))
        for i, cfg in enumerate(configs)])
    out = one.select("_rows", F.explode(entries).alias("e"))
    kept = F.try_divide(F.col("e.valid"), F.col("_rows"))
    return out.select(F.col("e.config_id").alias("config_id"), F.col("_rows").alias("rows"),
                      F.col("e.valid").alias("valid"), kept.alias("kept_share"),
                      (F.lit(1.0) - kept).alias("dropped_share"), F.col("e.absent").alias("absent"))


def candle_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of markets that closed green, red or flat, judged at the tick with the least time left."""
    view = feature_view(spark, data_dir)
    last = view.groupBy("market_id").agg(F.min(F.struct(
        F.col("time_remaining").alias("t"), (-F.unix_micros("datetime")).alias("d"),
        F.col("pct_change_binance").alias("move"))).alias("r"))
    moves = last.select(F.col("r.move").alias("move")).where(F.col("move").isNotNull())
    color = F.when(F.col("move") > 0, "green").when(F.col("move") < 0, "red").otherwise("doji")
    counted = moves.groupBy(color.alias("color")).agg(F.count(F.lit(1)).alias("markets"),
                                                     F.avg("move").alias("mean_move"))
    total = moves.agg(F.count(F.lit(1)).alias("_all"))
    return attach_scalars(counted, total).select(
        "color", "markets", (F.col("markets") / F.col("_all")).alias("share"), "mean_move")


def cumulative_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count over minutes of rows usable for each distinct feature set of the strategies."""
    view = feature_view(spark, data_dir)
    sets = sorted({",".join(sorted(cfg["features"] or [])) for cfg in config_rows(spark, data_dir)})
    minute = F.date_trunc("minute", "datetime").alias("minute")
    per_minute = view.groupBy(minute).agg(*[
        F.count_if(TK.usable(s.split(",") if s else [], TK.FEATURE_COLUMNS)).alias(f"v{i}")
        for i, s in enumerate(sets)])
    entries = F.array(*[F.struct(F.lit(s).alias("feature_set"), F.col(f"v{i}").alias("valid"))
                        for i, s in enumerate(sets)])
    long_df = per_minute.select("minute", F.explode(entries).alias("e")).select(
        F.col("e.feature_set").alias("feature_set"), "minute", F.col("e.valid").alias("valid"))
    out = running_totals(long_df, ["feature_set"], ["minute"], sums={"cum_valid": F.col("valid")},
                         block_width=24 * HOUR_S)
    return out.select("feature_set", "minute", "valid", F.col("cum_valid").cast("long").alias("cum_valid"))


def time_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move, price and spread statistics per 10-second bucket of time left (5-minute markets)."""
    view = feature_view(spark, data_dir).where(F.col("interval_s") == 300)
    rows = view.where((F.col("time_remaining") >= 0) & (F.col("time_remaining") < 300)).withColumn(
        "bucket", (F.floor(F.col("time_remaining") / 10) * 10).cast("int"))
    long_df = Q._long_form(rows, ["pct_change_binance", "yes_price", "no_price", "spread"], ids=["bucket"],
                           name="metric")
    stats = Q.describe_long(long_df, ["bucket", "metric"], quantiles={"median": 0.5})
    return stats.select("bucket", "metric", F.col("count").alias("n"), "mean", "std", "median", "min", "max")


def mispricing_by_move(spark: SparkSession, data_dir: str, size: float = 0.001, min_rows: int = 30) -> DataFrame:
    """Per spot-move bucket with enough rows: mean YES price against realised YES rate."""
    moves = TK.pct_change(distinct_ticks(spark, data_dir)).where(
        F.col("pct_change_binance").isNotNull() & F.col("yes_price").isNotNull())
    labels = resolve_labels(spark, data_dir)
    rows = moves.join(labels, "market_id").withColumn(
        "bucket", F.floor(F.col("pct_change_binance") / F.lit(size)).cast("long"))
    agg = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.avg("yes_price").alias("mean_yes"),
                                     F.avg(F.col("label").cast("double")).alias("yes_rate"))
    return agg.where(F.col("n") >= min_rows).select(
        "bucket", ((F.col("bucket") + 0.5) * F.lit(size)).alias("midpoint"), "n", "mean_yes", "yes_rate",
        (F.col("yes_rate") - F.col("mean_yes")).alias("gap"))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dataset_overview(read_table(spark, data_dir, "candle_ticks", clean=False))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.describe_columns(distinct_ticks(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.null_profile(read_table(spark, data_dir, "candle_ticks", clean=False), CANDLE_COLUMNS)


def availability_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.availability_timeline(distinct_ticks(spark, data_dir))


def candle_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.candle_completeness(distinct_ticks(spark, data_dir))


def null_rate_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.null_rate_by_position(distinct_ticks(spark, data_dir))


def null_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.null_runs(distinct_ticks(spark, data_dir))


def top_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.top_markets(distinct_ticks(spark, data_dir))


def opening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.opening_profile(candle_ticks(spark, data_dir))


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the per-tick Binance spot move, for dashboards at scale."""
    moves = TK.pct_change(distinct_ticks(spark, data_dir))
    return Q.approx_quantiles(moves, "pct_change_binance", [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])


def approx_daily_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC date: exact tick rows and approximately counted distinct markets."""
    return Q.daily_markets(candle_ticks(spark, data_dir))


# Natural keys of the stored tables audited for repeats.
AUDIT_KEYS = [
    ("candle_ticks", ["market_id", "datetime"]),
    ("legacy_ticks", ["market_id", "datetime"]),
    ("feed_messages", ["seq"]),
    ("resolutions", ["market_id", "candle_ts"]),
    ("trade_ledger", ["trade_id"]),
]


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: exact repeated rows and keys that repeat with differing values."""
    parts = [Q.duplicate_audit(name, read_table(spark, data_dir, name, clean=False), key)
             for name, key in AUDIT_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- Reference SQL over the stored tables ------------------------------------------------

def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c}::DOUBLE END AS {c}"


_FLOATS = ["yes_price", "no_price", "btc_binance", "btc_coinbase", "btc_kraken", "open_btc_binance",
           "open_btc_coinbase", "open_btc_kraken", "ema9_value", "ema20_value", "ema34_value", "prev_body_pct",
           "prev_wick_ratio", "prev_rel_volume"]
_BOOLS = ["resolved_yes_gamma", "resolved_yes_binance", "above_ema9", "above_ema20", "above_ema34",
          "above_all_emas", "below_all_emas", "prev_green"]
TICKS_CTE = ("t AS (SELECT DISTINCT market_id, datetime, " + ", ".join(_clean(c) for c in _FLOATS) + ", "
             + ", ".join(_BOOLS) + " FROM candle_ticks)")

CANDLE_OPENS_SQL = f"""WITH {TICKS_CTE}
SELECT market_id,
  coalesce(min({{'o': datetime, 'v': open_btc_binance}}) FILTER (WHERE open_btc_binance IS NOT NULL).v,
           min({{'o': datetime, 'v': btc_binance}}) FILTER (WHERE btc_binance IS NOT NULL).v) AS open_binance,
  coalesce(min({{'o': datetime, 'v': open_btc_coinbase}}) FILTER (WHERE open_btc_coinbase IS NOT NULL).v,
           min({{'o': datetime, 'v': btc_coinbase}}) FILTER (WHERE btc_coinbase IS NOT NULL).v) AS open_coinbase,
  coalesce(min({{'o': datetime, 'v': open_btc_kraken}}) FILTER (WHERE open_btc_kraken IS NOT NULL).v,
           min({{'o': datetime, 'v': btc_kraken}}) FILTER (WHERE btc_kraken IS NOT NULL).v) AS open_kraken
FROM t GROUP BY market_id"""

PCT_CHANGE_SQL = f"""WITH {TICKS_CTE}, o AS ({CANDLE_OPENS_SQL.split(chr(10), 1)[1]}),
f AS (
  SELECT market_id, datetime,
    last(btc_binance IGNORE NULLS) OVER w AS fb, last(btc_coinbase IGNORE NULLS) OVER w AS fc,
    last(btc_kraken IGNORE NULLS) OVER w AS fk
  FROM t
  WINDOW w AS (PARTITION BY market_id ORDER BY datetime, yes_price NULLS FIRST, no_price NULLS FIRST,
               btc_binance NULLS FIRST, btc_coinbase NULLS FIRST, btc_kraken NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT f.market_id, f.datetime,
  CASE WHEN o.open_binance <> 0 THEN (fb - o.open_binance) / o.open_binance END AS pct_change_binance,
  CASE WHEN o.open_coinbase <> 0 THEN (fc - o.open_coinbase) / o.open_coinbase END AS pct_change_coinbase,
  CASE WHEN o.open_kraken <> 0 THEN (fk - o.open_kraken) / o.open_kraken END AS pct_change_kraken
FROM f LEFT JOIN o USING (market_id)"""

TIME_REMAINING_SQL = f"""WITH {TICKS_CTE},
r AS (SELECT market_id, arg_min(candle_ts, resolved_at) AS candle_ts, arg_min(interval_s, resolved_at) AS interval_s
      FROM resolutions GROUP BY market_id),
i AS (SELECT t.market_id, t.datetime, r.candle_ts, r.interval_s,
             epoch_us(t.datetime) / 1e6 - r.candle_ts AS s
      FROM t JOIN r USING (market_id)
      WHERE epoch_us(t.datetime) / 1e6 >= r.candle_ts AND epoch_us(t.datetime) / 1e6 < r.candle_ts + r.interval_s),
j AS (SELECT *, epoch_us(datetime) / 1e6 - min(epoch_us(datetime) / 1e6) OVER (PARTITION BY market_id) AS f FROM i)
SELECT market_id, datetime,
  greatest(0, trunc(interval_s - f))::INT AS tr_first_tick,
  greatest(0, trunc(interval_s - s))::INT AS tr_boundary,
  (interval_s - (floor(s)::BIGINT % interval_s))::INT AS tr_clock
FROM j"""

LATEST_TICK_SQL = f"""WITH {TICKS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY datetime DESC, yes_price DESC NULLS LAST,
        btc_binance DESC NULLS LAST, no_price DESC NULLS LAST, btc_coinbase DESC NULLS LAST,
        btc_kraken DESC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY market_id) AS n_ticks FROM t)
SELECT market_id, datetime, yes_price, no_price, btc_binance, btc_coinbase, btc_kraken, n_ticks FROM r WHERE rn = 1"""

NULL_RUNS_SQL = f"""WITH {TICKS_CTE},
o AS (SELECT *, sum(CASE WHEN yes_price IS NOT NULL THEN 1 ELSE 0 END) OVER (
        PARTITION BY market_id ORDER BY datetime, yes_price NULLS FIRST, no_price NULLS FIRST,
        btc_binance NULLS FIRST, btc_coinbase NULLS FIRST, btc_kraken NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen FROM t)
SELECT market_id, min(datetime) AS run_start, count(*) AS length
FROM o WHERE yes_price IS NULL GROUP BY market_id, seen"""

NULL_RATE_BY_POSITION_SQL = f"""WITH {TICKS_CTE},
p AS (SELECT *, (row_number() OVER (PARTITION BY market_id ORDER BY datetime, yes_price NULLS FIRST,
        no_price NULLS FIRST, btc_binance NULLS FIRST, btc_coinbase NULLS FIRST, btc_kraken NULLS FIRST) - 1)::INT
        AS position FROM t)
SELECT position, count(*) AS rows, avg(CASE WHEN yes_price IS NULL THEN 1.0 ELSE 0.0 END) AS null_rate
FROM p GROUP BY position"""

TOP_MARKETS_SQL = f"""WITH {TICKS_CTE},
m AS (SELECT market_id, count(*) AS ticks, avg(CASE WHEN yes_price IS NULL THEN 1.0 ELSE 0.0 END) AS null_rate
      FROM t GROUP BY market_id),
r AS (SELECT *, row_number() OVER (ORDER BY ticks DESC, market_id ASC)::INT AS rank FROM m)
SELECT rank, market_id, ticks, null_rate, (SELECT count(*) FROM m WHERE null_rate > 0.2) AS n_over_20
FROM r WHERE rank <= 10"""

DESCRIBE_COLUMNS_SQL = f"""WITH {TICKS_CTE},
l AS (UNPIVOT (SELECT yes_price, no_price, btc_binance, btc_coinbase, btc_kraken FROM t)
      ON yes_price, no_price, btc_binance, btc_coinbase, btc_kraken INTO NAME "column" VALUE value)
SELECT "column", count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM l GROUP BY 1"""

CANDLE_COMPLETENESS_SQL = f"""WITH {TICKS_CTE},
m AS (SELECT market_id, round_even(100.0 * count(*) FILTER (WHERE yes_price IS NOT NULL AND no_price IS NOT NULL
                                                            AND btc_binance IS NOT NULL) / count(*), 1) AS v
      FROM t GROUP BY market_id),
b AS (SELECT CASE WHEN v < 1 THEN '[0,1)' WHEN v < 50 THEN '[1,50)' WHEN v < 99 THEN '[50,99)'
                  WHEN v < 100 THEN '[99,100)' ELSE '100' END AS band FROM m),
g AS (SELECT * FROM (VALUES ('[0,1)', 1), ('[1,50)', 2), ('[50,99)', 3), ('[99,100)', 4), ('100', 5)) v(band, ord))
SELECT g.band, g.ord, count(b.band) AS markets, count(b.band)::DOUBLE / (SELECT count(*) FROM m) AS share
FROM g LEFT JOIN b USING (band) GROUP BY g.band, g.ord"""

DATASET_OVERVIEW_SQL = """SELECT count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM candle_ticks)) AS distinct_rows,
  count(DISTINCT market_id) AS markets, min(datetime) AS first_tick, max(datetime) AS last_tick,
  (epoch_us(max(datetime)) - epoch_us(min(datetime))) / 1e6 AS duration_s
FROM candle_ticks"""

_HISTORY_COLS = ["market_id", "datetime"] + [f"CASE WHEN isnan({c}) THEN NULL ELSE {c}::DOUBLE END AS {c}"
                                             for c in _FLOATS] + _BOOLS
HISTORY_CTE = ("u AS (SELECT *, false AS is_legacy FROM candle_ticks UNION ALL BY NAME "
               "SELECT * EXCLUDE (btc_usd), btc_usd AS btc_binance, true AS is_legacy FROM legacy_ticks), "
               "h AS (SELECT DISTINCT " + ", ".join(_HISTORY_COLS) + ", is_legacy FROM u)")

NEXT_CANDLE_SNAPSHOT_SQL = f"""WITH {TICKS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY datetime DESC, yes_price DESC NULLS LAST,
        btc_binance DESC NULLS LAST, no_price DESC NULLS LAST, btc_coinbase DESC NULLS LAST,
        btc_kraken DESC NULLS LAST) AS rn FROM t),
s AS (SELECT market_id, max({{'o': datetime, 'v': btc_binance}}) FILTER (WHERE btc_binance IS NOT NULL).v AS spot
      FROM t GROUP BY market_id)
SELECT r.market_id, r.datetime, coalesce(r.yes_price, 0.5) AS yes_price, coalesce(r.no_price, 0.5) AS no_price,
       coalesce(s.spot, 0.0) AS btc_binance, 300 AS time_remaining, 0.0 AS pct_change_binance, 0.0 AS ema9_dist,
       0.0 AS ema20_dist, 0.0 AS ema34_dist, 0.0 AS prev_body_pct, 1.0 AS prev_rel_volume
FROM r JOIN s USING (market_id) WHERE rn = 1"""

CANDLE_CONSTANTS_SQL = f"""WITH {TICKS_CTE}, o AS ({CANDLE_OPENS_SQL.split(chr(10), 1)[1]}),
c AS (SELECT market_id,
  min({{'o': datetime, 'v': above_ema9::INT}}) FILTER (WHERE above_ema9 IS NOT NULL).v::DOUBLE AS above_ema9,
  min({{'o': datetime, 'v': above_ema20::INT}}) FILTER (WHERE above_ema20 IS NOT NULL).v::DOUBLE AS above_ema20,
  min({{'o': datetime, 'v': above_ema34::INT}}) FILTER (WHERE above_ema34 IS NOT NULL).v::DOUBLE AS above_ema34,
  min({{'o': datetime, 'v': above_all_emas::INT}}) FILTER (WHERE above_all_emas IS NOT NULL).v::DOUBLE AS above_all_emas,
  min({{'o': datetime, 'v': below_all_emas::INT}}) FILTER (WHERE below_all_emas IS NOT NULL).v::DOUBLE AS below_all_emas,
  min({{'o': datetime, 'v': prev_green::INT}}) FILTER (WHERE prev_green IS NOT NULL).v::DOUBLE AS prev_green,
  min({{'o': datetime, 'v': ema9_value}}) FILTER (WHERE ema9_value IS NOT NULL).v AS ema9_value,
  min({{'o': datetime, 'v': ema20_value}}) FILTER (WHERE ema20_value IS NOT NULL).v AS ema20_value,
  min({{'o': datetime, 'v': ema34_value}}) FILTER (WHERE ema34_value IS NOT NULL).v AS ema34_value,
  min({{'o': datetime, 'v': prev_body_pct}}) FILTER (WHERE prev_body_pct IS NOT NULL).v AS prev_body_pct,
  min({{'o': datetime, 'v': prev_wick_ratio}}) FILTER (WHERE prev_wick_ratio IS NOT NULL).v AS prev_wick_ratio,
  min({{'o': datetime, 'v': prev_rel_volume}}) FILTER (WHERE prev_rel_volume IS NOT NULL).v AS prev_rel_volume
  FROM t GROUP BY market_id)
SELECT c.*,
  CASE WHEN o.open_binance <> 0 THEN (o.open_binance - c.ema9_value) / o.open_binance END AS ema9_dist,
  CASE WHEN o.open_binance <> 0 THEN (o.open_binance - c.ema20_value) / o.open_binance END AS ema20_dist,
  CASE WHEN o.open_binance <> 0 THEN (o.open_binance - c.ema34_value) / o.open_binance END AS ema34_dist
FROM c LEFT JOIN o USING (market_id)"""


def _z(expr: str) -> str:
    return f"coalesce(CASE WHEN isnan(({expr})::DOUBLE) OR isinf(({expr})::DOUBLE) THEN NULL ELSE ({expr})::DOUBLE END, 0.0)"


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} <> 0 THEN ({num}) / {den} END"


SERVING_FEATURES_SQL = f"""WITH {TICKS_CTE}
SELECT market_id, datetime, (300 - (floor(epoch_us(datetime) / 1e6)::BIGINT % 300))::INT AS time_remaining,
  {_z('yes_price')} AS yes_price, {_z('no_price')} AS no_price, {_z('yes_price + no_price - 1')} AS spread,
  {_z(_ratio('btc_binance - open_btc_binance', 'open_btc_binance'))} AS pct_change_binance,
  {_z(_ratio('btc_coinbase - open_btc_coinbase', 'open_btc_coinbase'))} AS pct_change_coinbase,
  {_z(_ratio('btc_kraken - open_btc_kraken', 'open_btc_kraken'))} AS pct_change_kraken,
  {_z('above_ema9::INT')} AS above_ema9, {_z('above_ema20::INT')} AS above_ema20,
  {_z('above_ema34::INT')} AS above_ema34, {_z('above_all_emas::INT')} AS above_all_emas,
  {_z('below_all_emas::INT')} AS below_all_emas,
  {_z('ema9_value')} AS ema9_value, {_z('ema20_value')} AS ema20_value, {_z('ema34_value')} AS ema34_value,
  {_z(_ratio('open_btc_binance - ema9_value', 'open_btc_binance'))} AS ema9_dist,
  {_z(_ratio('open_btc_binance - ema20_value', 'open_btc_binance'))} AS ema20_dist,
  {_z(_ratio('open_btc_binance - ema34_value', 'open_btc_binance'))} AS ema34_dist,
  {_z('prev_body_pct')} AS prev_body_pct, {_z('prev_wick_ratio')} AS prev_wick_ratio,
  coalesce(prev_rel_volume, 1.0) AS prev_rel_volume, {_z('prev_green::INT')} AS prev_green
FROM t WHERE yes_price IS NOT NULL AND no_price IS NOT NULL"""

OPENING_PROFILE_SQL = f"""WITH {TICKS_CTE},
p AS (SELECT *, yes_price + no_price - 1 AS spread,
        (row_number() OVER (PARTITION BY market_id ORDER BY datetime, yes_price NULLS FIRST, no_price NULLS FIRST,
          btc_binance NULLS FIRST, btc_coinbase NULLS FIRST, btc_kraken NULLS FIRST) - 1)::INT AS position FROM t)
SELECT position, count(*) AS rows, avg(yes_price) AS yes_mean,
  CASE WHEN count(yes_price) >= 2 THEN stddev_samp(yes_price) END AS yes_std,
  quantile_cont(yes_price, 0.5) AS yes_median, quantile_cont(yes_price, 0.25) AS yes_q25,
  quantile_cont(yes_price, 0.75) AS yes_q75, avg(no_price) AS no_mean, avg(spread) AS spread_mean,
  CASE WHEN count(spread) >= 2 THEN stddev_samp(spread) END AS spread_std,
  avg(CASE WHEN yes_price IS NOT NULL THEN 1.0 ELSE 0.0 END) AS availability
FROM p WHERE position < 20 GROUP BY position"""

NULL_PROFILE_SQL = """WITH c AS (SELECT count(*) AS n,
""" + ",\n".join(
    [f"  count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS \"{c}\"" for c in _FLOATS]
    + [f"  count(*) FILTER (WHERE {c} IS NULL) AS \"{c}\"" for c in ["market_id", "datetime"] + _BOOLS]) + """
  FROM candle_ticks),
l AS (UNPIVOT c ON COLUMNS(* EXCLUDE (n)) INTO NAME "column" VALUE nulls)
SELECT "column", nulls, n - nulls AS non_null, 100.0 * nulls / n AS null_pct, 100.0 - 100.0 * nulls / n AS non_null_pct
FROM l"""

TICK_HISTORY_LOAD_SQL = f"""WITH {HISTORY_CTE}
SELECT * FROM h"""

RESOLVE_LABELS_SQL = f"""WITH {HISTORY_CTE},
lg AS (SELECT * FROM h WHERE is_legacy),
f AS (SELECT market_id, min(datetime) FILTER (WHERE btc_binance IS NOT NULL) AS t0,
        min({{'o': datetime, 'v': btc_binance}}) FILTER (WHERE btc_binance IS NOT NULL).v AS s0,
        max({{'o': datetime, 'v': btc_binance}}) FILTER (WHERE btc_binance IS NOT NULL).v AS s1
      FROM lg GROUP BY market_id),
sp AS (SELECT f.market_id, CASE WHEN count(*) >= 2 THEN any_value(f.s1) > any_value(f.s0) END AS spot
       FROM f JOIN lg ON lg.market_id = f.market_id AND lg.datetime >= f.t0 GROUP BY f.market_id),
m AS (SELECT market_id,
        min({{'o': datetime, 'v': resolved_yes_gamma}}) FILTER (WHERE resolved_yes_gamma IS NOT NULL).v AS venue,
        min({{'o': datetime, 'v': resolved_yes_binance}}) FILTER (WHERE resolved_yes_binance IS NOT NULL).v AS bar,
        max({{'o': datetime, 'v': yes_price}}) FILTER (WHERE yes_price IS NOT NULL).v AS last_yes
      FROM h GROUP BY market_id)
SELECT market_id, coalesce(venue, bar, spot, last_yes >= 0.5)::INT AS label,
  CASE WHEN venue IS NOT NULL THEN 'venue' WHEN bar IS NOT NULL THEN 'bar' WHEN spot IS NOT NULL THEN 'spot'
       WHEN last_yes IS NOT NULL THEN 'price' END AS label_source
FROM m LEFT JOIN sp USING (market_id) WHERE coalesce(venue, bar, spot, last_yes >= 0.5) IS NOT NULL"""


def _audit_sql(table: str, key: list[str]) -> str:
    k = ", ".join(key)
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {table})) AS keys,
  (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {k} HAVING count(*) > 1))
    AS conflicting_keys"""


DUPLICATE_AUDIT_SQL = "\nUNION ALL\n".join(_audit_sql(name, key) for name, key in AUDIT_KEYS)
