"""Jobs over the raw period: decoded markets, quotes, spot prices, bars and bar indicators.

Each job takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewright.functions.columns import EXCHANGES
from candlewright.functions.ordered import exact_quantiles
from candlewright.operators import bars as BR
from candlewright.sources import decode as D
from candlewright.sources.stored import output_path
from candlewright.sources.tables import read_table

# Quarantine reasons reported by feed validation, in the order they are tested.
QUARANTINE_REASONS = ["pong", "bad_json", "no_price", "unknown_token"]


def _polls(spark, data_dir):
    return read_table(spark, data_dir, "market_polls")


def _feed(spark, data_dir):
    return read_table(spark, data_dir, "feed_messages")


def decode_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per market with its YES and NO token ids, from market polls."""
    return D.decode_markets(_polls(spark, data_dir))


def rejected_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that yield no market, counted by reason."""
    return D.rejected_poll_counts(_polls(spark, data_dir))


def venue_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.venue_resolution(_polls(spark, data_dir))


def decode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.decode_quotes(_feed(spark, data_dir), decode_markets(spark, data_dir))


def decode_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.decode_spot(_feed(spark, data_dir))


def feed_validation(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Status and quarantine reason of every distinct feed message.

    Also writes the quarantined messages with their payload to ``path``/quarantine, and the number
    of messages per source, status and reason to ``path``/counts.
    """
    path = path or output_path(spark, "feed-validation", data_dir)
    checked = D.feed_validation(_feed(spark, data_dir), decode_markets(spark, data_dir))
    checked.where(F.col("status") == "quarantine").write.mode("overwrite").parquet(f"{path}/quarantine")
    result = checked.drop("payload")
    (result.groupBy("source", "status", "reason").agg(F.count(F.lit(1)).alias("messages"))
           .write.mode("overwrite").parquet(f"{path}/counts"))
    return result


def decode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.decode_bars(read_table(spark, data_dir, "bar_payloads"))


def bar_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.bar_direction(decode_bars(spark, data_dir))


def bar_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.bar_resolution(decode_bars(spark, data_dir))


def ema_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.ema_prior(decode_bars(spark, data_dir)).select(*BR.SERIES, "candle_ts", "ema9", "ema20", "ema34")


def ema_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.ema_full(decode_bars(spark, data_dir)).select(*BR.SERIES, "candle_ts", "ema9", "ema20", "ema34")


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.sma(decode_bars(spark, data_dir)).select(*BR.SERIES, "candle_ts", "sma9", "sma20")


def ema_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.ema_flags(BR.ema_prior(decode_bars(spark, data_dir)))


def prev_bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return BR.prev_bar_features(decode_bars(spark, data_dir))


def _averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with move, colour, SMA 9/20 and whole-history EMA 9/20/34, and their previous-bar values."""
    return BR.indicator_table(decode_bars(spark, data_dir))


def ma_direction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar outcomes when the open is above or below the previous bar's SMA/EMA 9 and 20."""
    rows = _averages(spark, data_dir)
    entries = F.array(*[F.struct(F.lit(a).alias("average"), F.col(f"prev_{a}").alias("v"))
                        for a in ["sma9", "sma20", "ema9", "ema20"]])
    long_df = rows.select(*BR.SERIES, "open", "move_pct", "color", F.explode(entries).alias("e"))
    grp = F.when(F.col("open") > F.col("e.v"), "above").when(F.col("open") < F.col("e.v"), "below")
    tagged = long_df.select(*BR.SERIES, F.col("e.average").alias("average"), grp.alias("grp"), "move_pct",
                            "color").where(F.col("grp").isNotNull())
    keys = [*BR.SERIES, "average", "grp"]
    stats = tagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("color") == "green").alias("green"),
        F.count_if(F.col("color") == "red").alias("red"), F.avg("move_pct").alias("mean_move"),
        F.when(F.count("move_pct") >= 2, F.stddev_samp("move_pct")).alias("std_move"))
    med = exact_quantiles(tagged, keys, "move_pct", {"median_move": 0.5}).drop("_n")
    return stats.join(med, keys, "left").select(
        *keys, "n", "green", "red", (F.col("green") / F.col("n")).alias("green_share"),
        (F.col("red") / F.col("n")).alias("red_share"), "mean_move", "median_move", "std_move")


def ema_regime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar results in all eight regimes of the open against the previous EMA 9, 20 and 34."""
    rows = _averages(spark, data_dir).where(
        F.col("move_pct").isNotNull() & F.col("prev_ema9").isNotNull() & F.col("prev_ema20").isNotNull()
        & F.col("prev_ema34").isNotNull())
    flags = rows.select(*BR.SERIES, "move_pct", *[
        F.coalesce(F.col("open") > F.col(f"prev_ema{s}"), F.lit(False)).alias(f"above{s}") for s in (9, 20, 34)])
    keys = [*BR.SERIES, "above9", "above20", "above34"]
    counts = flags.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.avg("move_pct").alias("_m"))
    totals = flags.groupBy(*BR.SERIES).agg(F.count(F.lit(1)).alias("_all"))
    combos = F.array(*[F.struct(F.lit(a).alias("above9"), F.lit(b).alias("above20"), F.lit(c).alias("above34"))
                       for a in (False, True) for b in (False, True) for c in (False, True)])
    grid = totals.select(*BR.SERIES, "_all", F.explode(combos).alias("c")).select(
        *BR.SERIES, "_all", "c.above9", "c.above20", "c.above34")
    out = grid.join(counts, keys, "left")
    return out.select(*keys, F.coalesce("_n", F.lit(0)).cast("long").alias("n"),
                      (F.coalesce("_n", F.lit(0)) / F.col("_all")).alias("share"),
                      F.coalesce("_m", F.lit(0.0)).alias("mean_move"))


def kraken_instrument(underlying):
    """Kraken pair code of an underlying: X<UND>ZUSD, with XBT for BTC."""
    code = F.when(underlying == "BTC", F.lit("XBT")).otherwise(underlying)
    return F.concat(F.lit("X"), code, F.lit("ZUSD"))


def attach_opens(markets: DataFrame, bars: DataFrame) -> DataFrame:
    """Each exchange's open of the bar at the market's exact window start; NULL without such a bar."""
    und = D.series_underlying(F.col("series"))
    instruments = F.array(
        F.struct(F.lit("binance").alias("exchange"), F.concat(und, F.lit("USDT")).alias("instrument")),
        F.struct(F.lit("coinbase").alias("exchange"), F.concat(und, F.lit("-USD")).alias("instrument")),
        F.struct(F.lit("kraken").alias("exchange"), kraken_instrument(und).alias("instrument")))
    wanted = markets.select("market_id", "candle_ts", F.explode(instruments).alias("i")).select(
        "market_id", "candle_ts", "i.exchange", "i.instrument")
    joined = wanted.join(bars.select("exchange", "instrument", "candle_ts", "open"),
                         ["exchange", "instrument", "candle_ts"], "left")
    per_market = joined.groupBy("market_id", "candle_ts").agg(*[
        F.max(F.when(F.col("exchange") == x, F.col("open"))).alias(f"open_btc_{x}") for x in EXCHANGES])
    missing = sum((F.col(f"open_btc_{x}").isNull().cast("int") for x in EXCHANGES[1:]),
                  F.col(f"open_btc_{EXCHANGES[0]}").isNull().cast("int"))
    return per_market.withColumn("missing_opens", missing.cast("int"))


def attach_opens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decoded market: the three exchange opens of its window start and how many are missing."""
    return attach_opens(decode_markets(spark, data_dir), decode_bars(spark, data_dir))
