"""Time alignment: as-of sampling of quotes and spot prices onto a one-second grid per market.

Spark has no as-of join, so sampling is expressed as reduce-then-fill:

1. each event is assigned to the first grid second at or after it, and only the
   last event per (key, second) is kept (a partial aggregation);
2. those per-second rows are unioned with the grid rows and forward-filled in
   time order with the two-level scan of :func:`forward_fill`, which keeps a
   long-running market or a busy instrument from landing in one task;
3. only grid rows are kept.

Quotes are filled per market from the window start; spot prices are filled per
exchange instrument across markets, once per distinct (underlying, second),
and joined back to the markets that share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewright.functions.columns import EXCHANGES, PRICE_COLUMNS, attach_scalars, epoch_seconds
from candlewright.functions.ordered import HOUR_S, forward_fill
from candlewright.sources.decode import series_interval, series_underlying

QUOTE_START_CAP_S = 30


def spot_instrument(exchange: str, underlying: Column) -> Column:
    """Spot instrument of an underlying on an exchange (BTCUSDT, BTC-USD, BTC/USD style)."""
    suffix = {"binance": "USDT", "coinbase": "-USD", "kraken": "/USD"}[exchange]
    return F.concat(underlying, F.lit(suffix))


def assign_candle(df: DataFrame, ts: str = "datetime", interval_s: int = 300, prefix: str | None = None) -> DataFrame:
    """Window start ``t - t % interval`` (epoch seconds) of each row, its end, and the slug ``{prefix}-{start}``."""
    secs = F.floor(epoch_seconds(ts)).cast("long")
    start = secs - F.pmod(secs, F.lit(interval_s))
    out = df.withColumn("candle_ts", start).withColumn("candle_end", start + F.lit(interval_s))
    if prefix is not None:
        out = out.withColumn("slug", F.concat_ws("-", F.lit(prefix), F.col("candle_ts").cast("string")))
    return out


def market_windows(markets: DataFrame) -> DataFrame:
    """Markets with their underlying and window [candle_ts, candle_ts + interval_s)."""
    return markets.select("market_id", "series", "candle_ts", series_interval(F.col("series")).alias("interval_s"),
                          series_underlying(F.col("series")).alias("underlying"))


def sample_grid(windows: DataFrame, quotes: DataFrame, last_recv: DataFrame, since: int | None = None) -> DataFrame:
    """Grid seconds k of each market: from min(30, first quote) while inside the window and the capture.

    ``last_recv`` is a one-row frame with ``_last`` (the latest receive time of
    the capture).  With ``since`` (epoch seconds) the grid has no earlier second.
    """
    t = epoch_seconds("recv_ts")
    in_window = quotes.join(windows, "market_id").where(
        (t >= F.col("candle_ts")) & (t < F.col("candle_ts") + F.col("interval_s")))
    first = in_window.groupBy("market_id").agg(F.min(t - F.col("candle_ts")).alias("_first"))
    w = attach_scalars(windows.join(first, "market_id"), last_recv)
    k0 = F.least(F.lit(QUOTE_START_CAP_S).cast("long"), F.ceil("_first").cast("long"))
    if since is not None:
        k0 = F.greatest(k0, F.lit(since) - F.col("candle_ts"))
    k_end = F.least(F.col("interval_s").cast("long") - 1,
                    F.floor(epoch_seconds("_last") - F.col("candle_ts")).cast("long"))
    return (w.where(k_end >= k0)
             .select("market_id", "candle_ts", "underlying", F.explode(F.sequence(k0, k_end)).alias("k"))
             .withColumn("g", F.col("candle_ts") + F.col("k")))


def _quote_fill(grid: DataFrame, quotes: DataFrame, windows: DataFrame) -> DataFrame:
    t = epoch_seconds("recv_ts")
    q = quotes.join(windows.select("market_id", "candle_ts", "interval_s"), "market_id").where(
        (t >= F.col("candle_ts")) & (t < F.col("candle_ts") + F.col("interval_s")))
    order = F.struct("recv_ts", "seq", "pos")
    per_sec = (q.withColumn("k", F.ceil(t - F.col("candle_ts")).cast("long"))
                .groupBy("market_id", "k").agg(
                    F.max_by("price", F.when(F.col("side") == "yes", order)).alias("_yes"),
                    F.max_by("price", F.when(F.col("side") == "no", order)).alias("_no")))
    rows = (grid.select("market_id", "k", F.lit(1).alias("_grid"))
                .unionByName(per_sec.select("market_id", "k", F.lit(0).alias("_grid"), "_yes", "_no"),
                             allowMissingColumns=True))
    filled = forward_fill(rows, ["market_id"], ["k", "_grid"], {"yes_price": "_yes", "no_price": "_no"},
                          block_width=HOUR_S)
    return filled.where(F.col("_grid") == 1).select("market_id", "k", "yes_price", "no_price")


def _spot_fill(grid: DataFrame, spot: DataFrame) -> DataFrame:
    seconds = grid.select("underlying", "g").distinct()
    wanted = seconds.select("underlying", "g", F.explode(F.array(*[
        F.struct(F.lit(x).alias("exchange"), spot_instrument(x, F.col("underlying")).alias("instrument"))
        for x in EXCHANGES])).alias("i")).select("underlying", "g", "i.exchange", "i.instrument")
    per_sec = (spot.where(F.col("exchange").isin(*EXCHANGES))
                   .withColumn("g", F.ceil(epoch_seconds("recv_ts")).cast("long"))
                   .groupBy("exchange", "instrument", "g").agg(
                       F.max_by("price", F.struct("recv_ts", "seq")).alias("_px")))
    rows = (wanted.select("exchange", "instrument", "g", "underlying", F.lit(1).alias("_grid"))
                  .unionByName(per_sec.select("exchange", "instrument", "g", F.lit(0).alias("_grid"), "_px"),
                               allowMissingColumns=True))
    filled = forward_fill(rows, ["exchange", "instrument"], ["g", "_grid"], {"spot": "_px"}, block_width=HOUR_S)
    at_grid = filled.where(F.col("_grid") == 1)
    return at_grid.groupBy("underlying", "g").agg(*[
        F.max(F.when(F.col("exchange") == x, F.col("spot"))).alias(f"btc_{x}") for x in EXCHANGES])


def sample_ticks(markets: DataFrame, quotes: DataFrame, spot: DataFrame, feed: DataFrame,
                 since: int | None = None) -> DataFrame:
    """As-of join of quote and spot events onto each market's one-second grid.

    ``quotes`` come from :func:`decode_quotes`, ``spot`` from
    :func:`decode_spot`, ``feed`` bounds the grid by its latest receive time, ``since``
    (epoch seconds) by its first second.
    """
    windows = market_windows(markets)
    last_recv = feed.agg(F.max("recv_ts").alias("_last"))
    grid = sample_grid(windows, quotes, last_recv, since)
    yes_no = _quote_fill(grid, quotes, windows)
    spots = _spot_fill(grid, spot)
    out = (grid.join(yes_no, ["market_id", "k"], "left").join(spots, ["underlying", "g"], "left"))
    return out.select("market_id", F.timestamp_seconds("g").alias("datetime"), "yes_price", "no_price",
                      *[f"btc_{x}" for x in EXCHANGES])


def price_staleness(markets: DataFrame, quotes: DataFrame, spot: DataFrame, feed: DataFrame) -> DataFrame:
    """Mean and greatest age of the prices that sampled ticks hold, per market and price column.

    The same sampling as :func:`sample_ticks`, holding the receive time of each price instead of the
    price.  ``stalest_at`` is the earliest tick with the greatest age.
    """
    received = {"price": F.col("recv_ts")}
    held = sample_ticks(markets, quotes.withColumns(received), spot.withColumns(received), feed)
    ages = held.unpivot(["market_id", "datetime"], PRICE_COLUMNS, "price_column", "_since").where(
        F.col("_since").isNotNull()).withColumn("_age", F.unix_micros("datetime") - F.unix_micros("_since"))
    stalest = F.max(F.struct(F.col("_age").alias("age"), (-F.unix_micros("datetime")).alias("before")))
    return (ages.groupBy("market_id", "price_column")
            .agg(F.count(F.lit(1)).alias("ticks"), F.avg("_age").alias("_mean"), stalest.alias("_worst"))
            .select("market_id", "price_column", "ticks", (F.col("_mean") / 1e6).alias("mean_age"),
                    (F.col("_worst.age") / 1e6).alias("max_age"),
                    F.timestamp_micros(-F.col("_worst.before")).alias("stalest_at")))
