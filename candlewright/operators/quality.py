"""Data-quality and market-exploration reports over tick and bar tables.

Ranks within a market and runs of missing quotes use the two-level ordered scan
(:func:`running_totals`), and medians/quartiles use :func:`exact_quantiles`, so
none of these reports sends a whole market or a whole column to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewright.functions.columns import PRICE_COLUMNS, attach_scalars
from candlewright.functions.ordered import HOUR_S, exact_quantiles, running_totals
from candlewright.operators.ticks import TICK_ORDER

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Completeness bands of the share of fully valid ticks per market (label, lower bound, upper bound).
COMPLETENESS_BANDS = [("[0,1)", 0.0, 1.0), ("[1,50)", 1.0, 50.0), ("[50,99)", 50.0, 99.0),
                      ("[99,100)", 99.0, 100.0), ("100", 100.0, None)]


def _long_form(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (), name: str = "column",
               value: str = "value") -> DataFrame:
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(ids), list(columns), name, value)


def describe_long(long_df: DataFrame, keys: Sequence[str], value: str = "value",
                  quantiles: dict | None = None) -> DataFrame:
    """count, mean, sample std (NULL below 2), min, max and exact quantiles per key."""
    keys = list(keys)
    rows = long_df.where(F.col(value).isNotNull())
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.avg(value).alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp(value)).alias("std"),
        F.min(value).alias("min"), F.max(value).alias("max"))
    q = exact_quantiles(rows, keys, value, quantiles or QUARTILES).drop("_n")
    return stats.join(q, keys, "left")


def dataset_overview(ticks: DataFrame) -> DataFrame:
    stored = ticks.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("market_id").alias("markets"),
        F.min("datetime").alias("first_tick"), F.max("datetime").alias("last_tick"))
    distinct = ticks.dropDuplicates().agg(F.count(F.lit(1)).alias("distinct_rows"))
    out = attach_scalars(stored, distinct)
    return out.select("rows", "distinct_rows", "markets", "first_tick", "last_tick",
                      ((F.unix_micros("last_tick") - F.unix_micros("first_tick")) / 1e6).alias("duration_s"))


def describe_columns(ticks: DataFrame, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    stats = describe_long(_long_form(ticks, columns), ["column"])
    return stats.select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def null_profile(ticks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null and non-null counts and shares per column (NaN counts as NULL)."""
    def is_null(c: str) -> Column:
        dtype = dict(ticks.dtypes)[c]
        if dtype in ("float", "double"):
            return F.col(c).isNull() | F.isnan(F.col(c))
        return F.col(c).isNull()

    one = ticks.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(is_null(c)).alias(f"n_{i}")
                                                         for i, c in enumerate(columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n_{i}").alias("nulls"))
                        for i, c in enumerate(columns)])
    long_df = one.select("_rows", F.explode(entries).alias("e"))
    null_pct = F.lit(100.0) * F.col("e.nulls") / F.col("_rows")
    return long_df.select(F.col("e.column").alias("column"), F.col("e.nulls").alias("nulls"),
                          (F.col("_rows") - F.col("e.nulls")).alias("non_null"), null_pct.alias("null_pct"),
                          (F.lit(100.0) - null_pct).alias("non_null_pct"))


def availability_timeline(ticks: DataFrame, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Non-null share per column and minute over a complete minute grid; empty minutes NULL."""
    minute = F.date_trunc("minute", F.col("datetime"))
    per_minute = ticks.groupBy(minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_nn_{i}") for i, c in enumerate(columns)])
    span = ticks.agg(F.min(minute).alias("_a"), F.max(minute).alias("_b"))
    grid = span.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MINUTE"))).alias("minute"))
    full = grid.join(per_minute, "minute", "left")
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_nn_{i}").alias("nn"))
                        for i, c in enumerate(columns)])
    long_df = full.select("minute", F.coalesce("_rows", F.lit(0)).cast("long").alias("rows"),
                          F.explode(entries).alias("e")).select(
        F.col("e.column").alias("column"), "minute", "rows",
        F.try_divide(F.col("e.nn"), F.col("rows")).alias("share"))
    first = long_df.where(F.col("share") > 0).groupBy("column").agg(F.min("minute").alias("first_minute"))
    return long_df.join(first, "column", "left")


def candle_completeness(ticks: DataFrame) -> DataFrame:
    """Markets per band of the share of ticks with YES, NO and Binance spot all present."""
    valid = F.col("yes_price").isNotNull() & F.col("no_price").isNotNull() & F.col("btc_binance").isNotNull()
    per_market = ticks.groupBy("market_id").agg(
        F.bround(F.lit(100.0) * F.count_if(valid) / F.count(F.lit(1)), 1).alias("valid_pct"))
    band = None
    for label, lo, hi in COMPLETENESS_BANDS:
        cond = (F.col("valid_pct") >= lo) if hi is None else (F.col("valid_pct") >= lo) & (F.col("valid_pct") < hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    counts = per_market.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("_m"))
    total = per_market.agg(F.count(F.lit(1)).alias("_all"))
    grid = ticks.sparkSession.createDataFrame([(label, i + 1) for i, (label, _, _) in enumerate(COMPLETENESS_BANDS)],
                                              "band string, ord int")
    out = attach_scalars(grid.join(counts, "band", "left"), total)
    return out.select("band", "ord", F.coalesce("_m", F.lit(0)).cast("long").alias("markets"),
                      F.try_divide(F.coalesce("_m", F.lit(0)), F.col("_all")).alias("share"))


def with_position(ticks: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """0-based position of each row within its market in time order (two-level scan)."""
    ranked = running_totals(ticks, ["market_id"], list(order), position="_pos1", block_width=HOUR_S)
    return ranked.withColumn("position", (F.col("_pos1") - 1).cast("int")).drop("_pos1")


def null_rate_by_position(ticks: DataFrame) -> DataFrame:
    return with_position(ticks).groupBy("position").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("yes_price").isNull().cast("double")).alias("null_rate"))


def null_runs(ticks: DataFrame, column: str = "yes_price") -> DataFrame:
    """Maximal runs of consecutive rows with a NULL ``column`` per market (gaps and islands).

    A NULL row belongs to the run identified by the count of non-null rows
    before it in the market; that count comes from a two-level running sum.
    """
    counted = running_totals(ticks, ["market_id"], TICK_ORDER,
                             sums={"_seen": F.when(F.col(column).isNotNull(), F.lit(1)).otherwise(F.lit(0))},
                             block_width=HOUR_S)
    nulls = counted.where(F.col(column).isNull())
    return nulls.groupBy("market_id", "_seen").agg(
        F.min("datetime").alias("run_start"), F.count(F.lit(1)).alias("length")).drop("_seen")


def top_markets(ticks: DataFrame, k: int = 10, null_threshold: float = 0.2) -> DataFrame:
    """Top-k markets by tick count with their YES null rate, plus markets above the null threshold."""
    per_market = ticks.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("ticks"), F.avg(F.col("yes_price").isNull().cast("double")).alias("null_rate"))
    over = per_market.agg(F.count_if(F.col("null_rate") > null_threshold).alias("n_over_20"))
    top = per_market.orderBy(F.col("ticks").desc(), F.col("market_id").asc()).limit(k)
    # The window sees only the k rows left after the top-k.
    ranked = top.select("*", F.row_number().over(
        Window.orderBy(F.col("ticks").desc(), F.col("market_id").asc())).cast("int").alias("rank"))
    return attach_scalars(ranked, over).select("rank", "market_id", "ticks", "null_rate", "n_over_20")


def first_ticks(ticks: DataFrame, n: int, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """The first ``n`` distinct rows of every market with their 0-based position.

    Repeated rows share a dense rank, so every task can cut its markets to ``n`` ranks before the
    shuffle, and only what is left is compared for repeats.
    """
    full_order = [*order, *[c for c in ticks.columns if c not in (*order, "market_id")]]
    market = Window.partitionBy("market_id")
    few = (ticks.withColumn("position", F.dense_rank().over(market.orderBy(*full_order)))
           .where(F.col("position") <= n).dropDuplicates())
    return few.withColumn("position", F.col("position") - 1)


def opening_profile(ticks: DataFrame, n: int = 20) -> DataFrame:
    """Price behaviour by position over the first ``n`` distinct ticks of every market."""
    first = first_ticks(ticks, n).withColumn(
        "spread", F.col("yes_price") + F.col("no_price") - F.lit(1.0))
    stats = first.groupBy("position").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("yes_price").alias("yes_mean"),
        F.when(F.count("yes_price") >= 2, F.stddev_samp("yes_price")).alias("yes_std"),
        F.avg("no_price").alias("no_mean"), F.avg("spread").alias("spread_mean"),
        F.when(F.count("spread") >= 2, F.stddev_samp("spread")).alias("spread_std"),
        F.avg(F.col("yes_price").isNotNull().cast("double")).alias("availability"))
    q = exact_quantiles(first, ["position"], "yes_price",
                        {"yes_median": 0.5, "yes_q25": 0.25, "yes_q75": 0.75}).drop("_n")
    return stats.join(q, "position", "left").select(
        "position", "rows", "yes_mean", "yes_std", "yes_median", "yes_q25", "yes_q75", "no_mean", "spread_mean",
        "spread_std", "availability")


def duplicate_audit(table_name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Exact repeats and keys with conflicting rows of one table (NaN equals NaN, NULL equals NULL)."""
    distinct = df.dropDuplicates()
    stored = df.agg(F.count(F.lit(1)).alias("rows"))
    per_key = distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("_c"))
    keyed = per_key.agg(F.sum("_c").alias("distinct_rows"), F.count(F.lit(1)).alias("keys"),
                        F.count_if(F.col("_c") > 1).alias("conflicting_keys"))
    out = attach_scalars(stored, keyed)
    return out.select(F.lit(table_name).alias("table_name"), "rows",
                      F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
                      (F.col("rows") - F.coalesce("distinct_rows", F.lit(0))).cast("long").alias("repeated_rows"),
                      "keys", "conflicting_keys")


def approx_quantiles(values: DataFrame, column: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error at most n/accuracy) with the exact count of values."""
    rows = values.where(F.col(column).isNotNull())
    one = rows.agg(F.percentile_approx(column, list(probs), accuracy).alias("_v"), F.count(F.lit(1)).alias("n"))
    return one.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"),
                                             F.col("_v").alias("value"))).alias("z"), "n").select(
        F.col("z.q").alias("q"), F.col("z.value").alias("value"), "n")


def daily_markets(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date: exact tick rows and an approximate count of distinct markets."""
    return ticks.groupBy(F.to_date("datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("market_id", rsd).alias("markets"))
