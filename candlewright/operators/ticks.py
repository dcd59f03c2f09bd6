"""Tick tables: loading both file layouts, per-market constants, labels and features.

Per-market values (opens, labels, constants, first tick time) are plain
``groupBy(market_id)`` aggregations with partial aggregation, so a long-running
market never lands in one task.  The only ordered scan, the forward fill of
spot prices, uses the two-level scan of :mod:`candlewright.functions.ordered`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.functions.columns import (EXCHANGES, PRICE_COLUMNS, clean_doubles, epoch_seconds, safe_div)
from candlewright.functions.ordered import HOUR_S, forward_fill
from candlewright.sources.tables import CANDLE_COLUMNS, TICK_SUPERSET_SCHEMA, table_path

CONSTANT_FLAGS = ["above_ema9", "above_ema20", "above_ema34", "above_all_emas", "below_all_emas", "prev_green"]
CONSTANT_VALUES = ["ema9_value", "ema20_value", "ema34_value", "prev_body_pct", "prev_wick_ratio",
                   "prev_rel_volume"]
EMA_SPANS = [9, 20, 34]
# Tie-break order inside a market when two rows share a timestamp.
TICK_ORDER = ["datetime", "yes_price", "no_price", "btc_binance", "btc_coinbase", "btc_kraken"]


def read_tick_files(spark: SparkSession, path: str) -> DataFrame:
    """Read tick files of either layout with one superset schema, skipping unreadable files."""
    return (spark.read.schema(TICK_SUPERSET_SCHEMA).option("ignoreCorruptFiles", "true").parquet(path))


def normalize_ticks(raw: DataFrame, is_legacy: bool) -> DataFrame:
    """Current layout plus ``is_legacy``; legacy ``btc_usd`` becomes ``btc_binance``."""
    df = clean_doubles(raw)
    if is_legacy:
        df = df.withColumn("btc_binance", F.coalesce(F.col("btc_binance"), F.col("btc_usd")))
    return df.select(*CANDLE_COLUMNS, F.lit(is_legacy).alias("is_legacy"))


def tick_history(spark: SparkSession, current_path: str, legacy_path: str | None) -> DataFrame:
    """Current and legacy ticks in one table, exact repeats once, floats widened, NaN as NULL."""
    current = normalize_ticks(read_tick_files(spark, current_path), is_legacy=False)
    if legacy_path is None:
        return current.dropDuplicates()
    legacy = normalize_ticks(read_tick_files(spark, legacy_path), is_legacy=True)
    return current.unionByName(legacy).dropDuplicates()


def tick_history_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_history(spark, table_path(data_dir, "candle_ticks"), table_path(data_dir, "legacy_ticks"))


def _first_non_null(value: str, order: str = "datetime") -> Column:
    """First non-null value by ``order``; equal times take the smaller value first."""
    v = F.col(value)
    return F.min(F.when(v.isNotNull(), F.struct(F.col(order).alias("o"), v.alias("v"))))["v"]


def _last_non_null(value: str, order: str = "datetime") -> Column:
    """Last non-null value by ``order``; equal times take the larger value last."""
    v = F.col(value)
    return F.max(F.when(v.isNotNull(), F.struct(F.col(order).alias("o"), v.alias("v"))))["v"]


def resolve_labels(history: DataFrame) -> DataFrame:
    """Training label per market: venue, else bar, else legacy spot move, else last YES price.

    'spot' uses legacy rows only and needs at least two rows from the first
    non-null spot on.  Markets with none of the four have no row.
    """
    legacy = history.where(F.col("is_legacy"))
    first_spot = legacy.groupBy("market_id").agg(
        F.min(F.when(F.col("btc_binance").isNotNull(), F.col("datetime"))).alias("_t0"),
        _first_non_null("btc_binance").alias("_s0"), _last_non_null("btc_binance").alias("_s1"))
    # Tables of markets are dealt like the ticks; they grow too large to go to every task.
    spot_rows = (legacy.select("market_id", "datetime").join(first_spot.hint("shuffle_hash"), "market_id")
                 .where(F.col("datetime") >= F.col("_t0"))
                 .groupBy("market_id").agg(F.count(F.lit(1)).alias("_n"),
                                           F.first("_s0").alias("_s0"), F.first("_s1").alias("_s1")))
    spot = spot_rows.select("market_id", F.when(F.col("_n") >= 2, F.col("_s1") > F.col("_s0")).alias("_spot"))
    per_market = history.groupBy("market_id").agg(
        _first_non_null("resolved_yes_gamma").alias("_venue"),
        _first_non_null("resolved_yes_binance").alias("_bar"),
        _last_non_null("yes_price").alias("_last_yes"))
    joined = per_market.join(spot.hint("shuffle_hash"), "market_id", "left")
    source = (F.when(F.col("_venue").isNotNull(), F.lit("venue"))
              .when(F.col("_bar").isNotNull(), F.lit("bar"))
              .when(F.col("_spot").isNotNull(), F.lit("spot"))
              .when(F.col("_last_yes").isNotNull(), F.lit("price")))
    label = F.coalesce(F.col("_venue"), F.col("_bar"), F.col("_spot"), F.col("_last_yes") >= 0.5)
    return joined.select("market_id", label.cast("int").alias("label"), source.alias("label_source")).where(
        F.col("label").isNotNull())


def candle_opens(ticks: DataFrame) -> DataFrame:
    """Open per exchange and market: first stored open, else the first tick price."""
    return ticks.groupBy("market_id").agg(*[
        F.coalesce(_first_non_null(f"open_btc_{x}"), _first_non_null(f"btc_{x}")).alias(f"open_{x}")
        for x in EXCHANGES])


def pct_change(ticks: DataFrame, opens: DataFrame | None = None) -> DataFrame:
    """Per tick: forward-filled spot of each exchange relative to the market open, as a fraction.

    Adds ``pct_change_{binance,coinbase,kraken}`` to ``ticks`` (distinct rows).
    NULL before the first price, with a NULL open, or when the open is 0.
    """
    opens = candle_opens(ticks) if opens is None else opens
    filled = forward_fill(ticks, ["market_id"], TICK_ORDER, {f"_ff_{x}": f"btc_{x}" for x in EXCHANGES},
                          block_width=HOUR_S)
    out = filled.join(opens, "market_id", "left")
    for x in EXCHANGES:
        out = out.withColumn(f"pct_change_{x}",
                             safe_div(F.col(f"_ff_{x}") - F.col(f"open_{x}"), F.col(f"open_{x}")))
    return out.drop(*[f"_ff_{x}" for x in EXCHANGES])


def earliest_resolution(resolutions: DataFrame) -> DataFrame:
    """The earliest outcome record of each market (by resolved_at)."""
    first = resolutions.groupBy("market_id").agg(F.min(F.struct(
        "resolved_at", "candle_ts", "interval_s", "resolved_yes_gamma", "resolved_yes_binance", "series")).alias("r"))
    return first.select("market_id", F.col("r.candle_ts").alias("candle_ts"),
                        F.col("r.interval_s").alias("interval_s"), F.col("r.resolved_at").alias("resolved_at"),
                        F.col("r.resolved_yes_gamma").alias("res_gamma"),
                        F.col("r.resolved_yes_binance").alias("res_binance"), F.col("r.series").alias("series"))


def time_remaining(ticks: DataFrame, windows: DataFrame) -> DataFrame:
    """Seconds left per tick under three anchors, for ticks inside their market's window.

    ``windows`` has market_id, candle_ts and interval_s.  Adds tr_first_tick,
    tr_boundary and tr_clock (ints).
    """
    w = windows.select("market_id", "candle_ts", "interval_s")
    t = epoch_seconds("datetime")
    inside = ticks.join(w, "market_id").where(
        (t >= F.col("candle_ts")) & (t < F.col("candle_ts") + F.col("interval_s")))
    first = inside.groupBy("market_id").agg(F.min("datetime").alias("_first"))
    out = inside.join(first, "market_id")
    s = t - F.col("candle_ts")
    f = t - epoch_seconds("_first")
    interval = F.col("interval_s")
    return out.select(
        "*",
        F.greatest(F.lit(0), (interval - f).cast("long")).cast("int").alias("tr_first_tick"),
        F.greatest(F.lit(0), (interval - s).cast("long")).cast("int").alias("tr_boundary"),
        (interval - F.pmod(F.floor(s).cast("long"), interval.cast("long"))).cast("int").alias("tr_clock"),
    ).drop("_first")


def candle_constants(ticks: DataFrame, opens: DataFrame | None = None) -> DataFrame:
    """Per market: first non-null indicator constants as numbers, and EMA distances from the open."""
    opens = candle_opens(ticks) if opens is None else opens
    consts = ticks.groupBy("market_id").agg(
        *[_first_non_null(c).cast("double").alias(c) for c in CONSTANT_FLAGS],
        *[_first_non_null(c).alias(c) for c in CONSTANT_VALUES])
    out = consts.join(opens.select("market_id", "open_binance"), "market_id", "left")
    for n in EMA_SPANS:
        out = out.withColumn(f"ema{n}_dist", safe_div(F.col("open_binance") - F.col(f"ema{n}_value"),
                                                      F.col("open_binance")))
    return out.select("market_id", *CONSTANT_FLAGS, *CONSTANT_VALUES, *[f"ema{n}_dist" for n in EMA_SPANS])


FEATURE_COLUMNS = [
    "time_remaining", "yes_price", "no_price", "spread", "pct_change_binance", "pct_change_coinbase",
    "pct_change_kraken", "above_ema9", "above_ema20", "above_ema34", "above_all_emas", "below_all_emas",
    "ema9_value", "ema20_value", "ema34_value", "ema9_dist", "ema20_dist", "ema34_dist", "prev_body_pct",
    "prev_wick_ratio", "prev_rel_volume", "prev_green",
]


def feature_view(ticks: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Per-tick training features of resolved markets (time left counted from the first tick).

    One row per distinct tick inside its market's window, with market_id,
    datetime, candle_ts, interval_s, the 22 feature columns and the market's
    earliest outcome record (res_gamma, res_binance).
    """
    opens = candle_opens(ticks)
    with_pct = pct_change(ticks, opens)
    timed = time_remaining(with_pct, earliest_resolution(resolutions))
    consts = candle_constants(ticks, opens)
    out = (timed.withColumn("time_remaining", F.col("tr_first_tick"))
                .withColumn("spread", F.col("yes_price") + F.col("no_price") - F.lit(1.0))
                .select("market_id", "datetime", "candle_ts", "interval_s", "time_remaining", "tr_clock",
                        "yes_price", "no_price", "spread", "pct_change_binance", "pct_change_coinbase",
                        "pct_change_kraken"))
    return out.join(consts, "market_id", "left")


def training_rows(view: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled rows of :func:`feature_view` that have both prices and a Binance move."""
    return quoted(view).where(F.col("pct_change_binance").isNotNull()).join(labels, "market_id").select(
        "market_id", "datetime", "candle_ts", "interval_s", *FEATURE_COLUMNS, "label", "label_source")


def serving_features(ticks: DataFrame, interval_s: int = 300) -> DataFrame:
    """Stateless 22-feature vector per quoted tick, as used for live scoring.

    Uses only the row itself: time left from the clock, moves from the stored
    opens.  Any NULL, NaN or zero-divisor result becomes 0, except
    ``prev_rel_volume``, which becomes 1.
    """
    return quoted(ticks).select("market_id", "datetime", *serving_columns(interval_s))


def quoted(ticks: DataFrame) -> DataFrame:
    """Ticks with both prices."""
    return ticks.where(F.col("yes_price").isNotNull() & F.col("no_price").isNotNull())


def serving_columns(interval_s: int = 300) -> list[Column]:
    """The features of :func:`serving_features` as expressions over a tick's own columns."""
    def z(c: Column) -> Column:
        return F.coalesce(c.cast("double"), F.lit(0.0))

    secs = F.floor(epoch_seconds("datetime")).cast("long")
    cols = [
        (F.lit(interval_s) - F.pmod(secs, F.lit(interval_s))).cast("int").alias("time_remaining"),
        z(F.col("yes_price")).alias("yes_price"), z(F.col("no_price")).alias("no_price"),
        z(F.col("yes_price") + F.col("no_price") - F.lit(1.0)).alias("spread"),
    ]
    cols += [z(safe_div(F.col(f"btc_{x}") - F.col(f"open_btc_{x}"), F.col(f"open_btc_{x}"))).alias(f"pct_change_{x}")
             for x in EXCHANGES]
    cols += [z(F.col(c)).alias(c) for c in CONSTANT_FLAGS[:5]]
    cols += [z(F.col(f"ema{n}_value")).alias(f"ema{n}_value") for n in EMA_SPANS]
    cols += [z(safe_div(F.col("open_btc_binance") - F.col(f"ema{n}_value"), F.col("open_btc_binance")))
             .alias(f"ema{n}_dist") for n in EMA_SPANS]
    cols += [z(F.col("prev_body_pct")).alias("prev_body_pct"), z(F.col("prev_wick_ratio")).alias("prev_wick_ratio"),
             F.coalesce(F.col("prev_rel_volume").cast("double"), F.lit(1.0)).alias("prev_rel_volume"),
             z(F.col("prev_green")).alias("prev_green")]
    return cols


def feature_skew(ticks: DataFrame, resolutions: DataFrame, tolerance: float = 0.000001) -> DataFrame:
    """How far live scoring and training differ on the same tick, one row per feature.

    Counts the quoted ticks inside their market's window, those without a training value
    (``missing``) and those whose two values differ by more than ``tolerance``; the mean and the
    largest difference are over all ticks with a training value.
    """
    opens = candle_opens(ticks)
    moved = pct_change(ticks, opens).withColumnsRenamed({f"pct_change_{x}": f"_t_pct_change_{x}" for x in EXCHANGES})
    constants = candle_constants(ticks, opens)
    rows = quoted(time_remaining(moved, earliest_resolution(resolutions))).join(
        constants.withColumnsRenamed({c: f"_t_{c}" for c in constants.columns if c != "market_id"}), "market_id")
    own = {"time_remaining": F.col("tr_first_tick"), "yes_price": F.col("yes_price"), "no_price": F.col("no_price"),
           "spread": F.col("yes_price") + F.col("no_price") - F.lit(1.0)}
    # Both values side by side, then one pass over the ticks for all features.
    trained = rows.select(*[c.alias(f"_t_{name}") for name, c in own.items()],
                          *[c for c in rows.columns if c.startswith("_t_")], *serving_columns())
    gaps = trained.select(*[F.abs(F.col(f"_t_{c}") - F.col(c)).alias(c) for c in FEATURE_COLUMNS])
    found = gaps.agg(F.array(*[F.struct(
        F.lit(c).alias("feature"), F.count(F.lit(1)).alias("ticks"), F.count_if(F.col(c).isNull()).alias("missing"),
        F.count_if(F.col(c) > tolerance).alias("differing"), F.avg(c).alias("mean_abs_diff"),
        F.max(c).cast("double").alias("max_abs_diff")) for c in FEATURE_COLUMNS]).alias("features"))
    return found.select(F.inline("features"))


def latest_rows(ticks: DataFrame) -> DataFrame:
    """Per market the newest row; equal times take the greatest (yes_price, btc_binance), NULLs lowest."""
    newest = ticks.groupBy("market_id").agg(
        F.max(F.struct("datetime", "yes_price", "btc_binance", "no_price", "btc_coinbase", "btc_kraken")).alias("r"),
        F.count(F.lit(1)).alias("n_ticks"),
        _last_non_null("btc_binance").alias("last_spot"))
    return newest.select("market_id", "r.datetime", "r.yes_price", "r.no_price", "r.btc_binance", "r.btc_coinbase",
                         "r.btc_kraken", "n_ticks", "last_spot")


def latest_tick(ticks: DataFrame) -> DataFrame:
    """Newest distinct tick of each market with the market's distinct tick count."""
    return latest_rows(ticks).drop("last_spot")


def next_candle_snapshot(ticks: DataFrame, interval_s: int = 300) -> DataFrame:
    """Serving snapshot from each market's last row, with defaults for missing values."""
    last = latest_rows(ticks)
    return last.select(
        "market_id", "datetime",
        F.coalesce("yes_price", F.lit(0.5)).alias("yes_price"), F.coalesce("no_price", F.lit(0.5)).alias("no_price"),
        F.coalesce("last_spot", F.lit(0.0)).alias("btc_binance"), F.lit(interval_s).alias("time_remaining"),
        *[F.lit(0.0).alias(c) for c in ["pct_change_binance", "ema9_dist", "ema20_dist", "ema34_dist",
                                        "prev_body_pct"]],
        F.lit(1.0).alias("prev_rel_volume"))


def usable(columns: Sequence[str], present: Sequence[str]) -> Column:
    """True when every listed feature that the table has is non-null."""
    cond = F.lit(True)
    for c in columns:
        if c in present:
            cond = cond & F.col(c).isNotNull()
    return cond


PRICE_COLS = PRICE_COLUMNS
