"""Decode captured venue messages, exchange ticks, market polls and kline downloads.

All decoding is done with Spark's JSON functions (``from_json``,
``get_json_object``, ``try_cast``) inside the JVM, so malformed payloads become
NULLs that are filtered out instead of exceptions, and no Python runs per row.
Repeated captures of a message share a ``seq`` and are decoded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Venue quote events that carry a price, and the field holding it.
QUOTE_PRICE_FIELD = {"best_bid_ask": "best_ask", "last_trade_price": "price", "price_change": "price"}
# Outcome labels (compared after lower-casing) that mark the YES and the NO token.
YES_LABELS = ["yes", "up"]
NO_LABELS = ["no", "down"]
# Window length by series suffix.
SERIES_INTERVAL_S = {"5m": 300, "15m": 900, "1h": 3600, "7d": 604800}

_EVENT = "array<struct<event_type:string,asset_id:string,price:string,best_ask:string,market:string>>"
_POLL = "struct<conditionId:string,slug:string,outcomes:string,clobTokenIds:string,outcomePrices:string>"


def finite_double(text: Column) -> Column:
    """The text as a double when it parses to a finite number, else NULL."""
    d = text.try_cast("double")
    return F.when(d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def is_json(text: Column) -> Column:
    return F.get_json_object(text, "$").isNotNull()


def unique_messages(feed: DataFrame) -> DataFrame:
    """One row per capture sequence number (rows sharing a seq are copies)."""
    return feed.dropDuplicates(["seq"])


def parse_polls(polls: DataFrame) -> DataFrame:
    """Status-200 polls with a JSON payload, with market id, outcome labels, tokens and prices."""
    ok = polls.where((F.col("http_status") == 200) & F.col("payload").isNotNull() & is_json(F.col("payload")))
    p = F.from_json("payload", _POLL)
    parsed = ok.select("polled_at", F.col("slug").alias("poll_slug"), "payload", p.alias("p"))
    return parsed.select(
        "polled_at", "payload", "poll_slug",
        F.coalesce(F.col("p.conditionId"), F.col("p.slug")).alias("market_id"),
        F.coalesce(F.col("p.slug"), F.col("poll_slug")).alias("slug"),
        F.from_json("p.outcomes", "array<string>").alias("labels"),
        F.from_json("p.clobTokenIds", "array<string>").alias("tokens"),
        F.from_json("p.outcomePrices", "array<string>").alias("prices"))


def _token_for(labels: list[str]) -> Column:
    """Token of the last position whose lower-cased label is in ``labels``."""
    pairs = F.arrays_zip(F.col("labels").alias("l"), F.col("tokens").alias("t"))
    hits = F.filter(pairs, lambda x: F.lower(x["l"]).isin(*labels) & x["t"].isNotNull())
    return F.try_element_at(hits, F.lit(-1))["t"]


def split_slug(slug: Column) -> tuple[Column, Column]:
    """(series, window start) from a slug ``{series}-{start}``, split at its last '-'."""
    series = F.regexp_extract(slug, r"^(.*)-[^-]*$", 1)
    start = F.regexp_extract(slug, r"-([^-]*)$", 1).try_cast("long")
    return F.when(series != "", series), start


def accepted_market_polls(polls: DataFrame) -> DataFrame:
    """Parsed polls with YES and NO token ids; ``accepted`` is false when a side is missing."""
    parsed = parse_polls(polls)
    yes, no = _token_for(YES_LABELS), _token_for(NO_LABELS)
    series, start = split_slug(F.col("slug"))
    return parsed.select("polled_at", "payload", "market_id", "slug", series.alias("series"),
                         start.alias("candle_ts"), yes.alias("yes_token_id"), no.alias("no_token_id"),
                         (yes.isNotNull() & no.isNotNull() & F.col("market_id").isNotNull()).alias("accepted"))


def decode_markets(polls: DataFrame) -> DataFrame:
    """One row per market with its YES and NO token ids, from its earliest accepted poll."""
    ok = accepted_market_polls(polls).where("accepted")
    first = ok.groupBy("market_id").agg(F.min(F.struct(
        "polled_at", "payload", "slug", "series", "candle_ts", "yes_token_id", "no_token_id")).alias("r"))
    return first.select("market_id", "r.slug", "r.series", "r.candle_ts", "r.yes_token_id", "r.no_token_id")


def rejected_poll_counts(polls: DataFrame) -> DataFrame:
    """Polls that yield no market, counted by reason."""
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(F.col("payload").isNull() | ~is_json(F.col("payload")), F.lit("bad_json")))
    first = polls.withColumn("reason", reason)
    failed = first.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("polls"))
    missing = (accepted_market_polls(polls).where(~F.col("accepted"))
               .agg(F.count(F.lit(1)).alias("polls")).withColumn("reason", F.lit("missing_side")))
    return failed.unionByName(missing)


def venue_resolution(polls: DataFrame) -> DataFrame:
    """Venue outcome per market from outcome polls: the earliest decisive poll wins.

    The price is the one at the first position whose lower-cased label is
    yes/up; >= 0.99 decides YES, <= 0.01 decides NO.
    """
    parsed = parse_polls(polls).where(F.col("market_id").isNotNull())
    triples = F.arrays_zip(F.col("labels").alias("l"), F.col("prices").alias("p"))
    first_yes = F.try_element_at(F.filter(triples, lambda x: F.lower(x["l"]).isin(*YES_LABELS)), F.lit(1))["p"]
    price = finite_double(first_yes)
    decided = F.when(price >= 0.99, F.lit(True)).when(price <= 0.01, F.lit(False))
    rows = parsed.select("market_id", "polled_at", decided.alias("_d"))
    per_market = rows.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.min(F.when(F.col("_d").isNotNull(), F.struct("polled_at", "_d"))).alias("_first"))
    return per_market.select("market_id", F.col("_first._d").alias("resolved_yes_gamma"),
                             F.col("_first.polled_at").alias("decided_at"), "n_polls")


def market_tokens(markets: DataFrame) -> DataFrame:
    """One row per outcome token: (asset_id, market_id, side)."""
    return markets.select("market_id", F.explode(F.array(
        F.struct(F.col("yes_token_id").alias("asset_id"), F.lit("yes").alias("side")),
        F.struct(F.col("no_token_id").alias("asset_id"), F.lit("no").alias("side")))).alias("t")).select(
        F.col("t.asset_id").alias("asset_id"), "market_id", F.col("t.side").alias("side"))


def venue_events(feed: DataFrame) -> DataFrame:
    """Venue messages exploded into (seq, pos, recv_ts, event_type, asset_id, price text)."""
    venue = unique_messages(feed.where(F.col("source") == "venue"))
    events = venue.select("seq", "recv_ts", F.posexplode(F.from_json("payload", _EVENT)).alias("pos", "e"))
    price_text = (F.when(F.col("e.event_type") == "best_bid_ask", F.col("e.best_ask"))
                  .when(F.col("e.event_type").isin("last_trade_price", "price_change"), F.col("e.price")))
    return events.select("seq", F.col("pos").cast("int").alias("pos"), "recv_ts",
                         F.col("e.event_type").alias("event_type"), F.col("e.asset_id").alias("asset_id"),
                         price_text.alias("price_text"), F.col("e.price").alias("raw_price"))


def decode_quotes(feed: DataFrame, markets: DataFrame) -> DataFrame:
    """Priced quote events for the YES and NO tokens of known markets."""
    ev = venue_events(feed).withColumn("price", finite_double(F.col("price_text"))).where(
        F.col("price").isNotNull() & F.col("event_type").isin(*QUOTE_PRICE_FIELD))
    joined = ev.join(market_tokens(markets), "asset_id")
    return joined.select("seq", "pos", "recv_ts", "market_id", "side", "event_type", "price")


def decode_spot(feed: DataFrame) -> DataFrame:
    """One spot price per exchange or oracle message; heartbeats and junk give no row."""
    msgs = unique_messages(feed)
    j = F.get_json_object
    src = F.col("source")
    venue_type = F.coalesce(j("payload", "$.event_type"), j("payload", "$[0].event_type"))
    venue_asset = F.coalesce(j("payload", "$.asset_id"), j("payload", "$[0].asset_id"))
    venue_price = F.coalesce(j("payload", "$.price"), j("payload", "$[0].price"))
    exchange = (F.when(src == "binance", F.lit("binance"))
                .when((src == "coinbase") & (j("payload", "$.type") == "ticker"), F.lit("coinbase"))
                .when((src == "kraken") & (j("payload", "$.channel") == "ticker"), F.lit("kraken"))
                .when((src == "venue") & (venue_type == "crypto_price") & F.lower(venue_asset).contains("btc"),
                      F.lit("oracle")))
    instrument = (F.when(src == "binance", j("payload", "$.s"))
                  .when(src == "coinbase", j("payload", "$.product_id"))
                  .when(src == "kraken", j("payload", "$.data[0].symbol"))
                  .when(src == "venue", venue_asset))
    price = (F.when(src == "binance", j("payload", "$.p"))
             .when(src == "coinbase", j("payload", "$.price"))
             .when(src == "kraken", j("payload", "$.data[0].last"))
             .when(src == "venue", venue_price))
    out = msgs.select("seq", "recv_ts", exchange.alias("exchange"), instrument.alias("instrument"),
                      finite_double(price).alias("price"))
    return out.where(F.col("exchange").isNotNull() & F.col("price").isNotNull())


def _bar_rows(exchange: str) -> Column:
    if exchange == "kraken":
        result = F.from_json("payload", "struct<result:map<string,string>>")["result"]
        return F.from_json(F.try_element_at(result, F.col("instrument")), "array<array<string>>")
    return F.from_json("payload", "array<array<string>>")


def decode_bars(downloads: DataFrame) -> DataFrame:
    """One bar per (exchange, instrument, candle_ts) from three kline layouts.

    binance ``[open_ms, o, h, l, c, v, ...]``, coinbase ``[s, l, h, o, c, v]``,
    kraken ``result[instrument] = [[s, o, h, l, c, vwap, v, count]]``.  When
    downloads overlap, the latest download wins (ties by the larger close).
    """
    parts = []
    layouts = {
        # exchange: (time index, open, high, low, close, volume), 1-based positions
        "binance": (1, 2, 3, 4, 5, 6),
        "coinbase": (1, 4, 3, 2, 5, 6),
        "kraken": (1, 2, 3, 4, 5, 7),
    }
    for exchange, (ti, oi, hi, li, ci, vi) in layouts.items():
        rows = downloads.where(F.col("exchange") == exchange).select(
            "fetched_at", "exchange", "instrument", F.explode(_bar_rows(exchange)).alias("r"))

        def at(i: int) -> Column:
            return finite_double(F.try_element_at(F.col("r"), F.lit(i)))

        t = at(ti)
        candle_ts = (F.floor(t / 1000) if exchange == "binance" else F.floor(t)).cast("long")
        parts.append(rows.select("fetched_at", "exchange", "instrument", candle_ts.alias("candle_ts"),
                                 at(oi).alias("open"), at(hi).alias("high"), at(li).alias("low"),
                                 at(ci).alias("close"), at(vi).alias("volume")))
    bars = parts[0]
    for p in parts[1:]:
        bars = bars.unionByName(p)
    valid = bars.where(F.col("candle_ts").isNotNull() & F.col("open").isNotNull() & F.col("high").isNotNull()
                       & F.col("low").isNotNull() & F.col("close").isNotNull() & F.col("volume").isNotNull())
    latest = valid.groupBy("exchange", "instrument", "candle_ts").agg(
        F.max(F.struct("fetched_at", "close", "open", "high", "low", "volume")).alias("b"))
    return latest.select("exchange", "instrument", "candle_ts", "b.open", "b.high", "b.low", "b.close", "b.volume",
                         "b.fetched_at")


def series_interval(series: Column) -> Column:
    """Window length in seconds from the series suffix (5m, 15m, 1h, 7d)."""
    suffix = F.regexp_extract(series, r"-([^-]*)$", 1)
    expr = None
    for key, secs in SERIES_INTERVAL_S.items():
        expr = F.when(suffix == key, F.lit(secs)) if expr is None else expr.when(suffix == key, F.lit(secs))
    return expr


def series_underlying(series: Column) -> Column:
    """Underlying asset of a series, upper-cased: the text before '-updown'."""
    return F.upper(F.regexp_extract(series, r"^(.*?)-updown", 1))


def feed_validation(feed: DataFrame, markets: DataFrame) -> DataFrame:
    """Status per distinct message: 'ok' when it yields a price, else 'quarantine' with a reason.

    Reasons, first that applies: 'pong', 'bad_json', 'no_price', 'unknown_token'.
    """
    msgs = unique_messages(feed)
    spot_ok = decode_spot(feed).select("seq").distinct().withColumn("_spot", F.lit(True))
    ev = venue_events(feed)
    tokens = market_tokens(markets).select("asset_id", F.lit(True).alias("_known"))
    priced = ev.withColumn("_priced", F.col("event_type").isin(*QUOTE_PRICE_FIELD)
                           & finite_double(F.col("price_text")).isNotNull())
    oracle = (F.col("event_type") == "crypto_price") & finite_double(F.col("raw_price")).isNotNull()
    per_msg = (priced.join(tokens, "asset_id", "left")
                     .groupBy("seq").agg(
                         F.max((F.col("_priced") & F.coalesce("_known", F.lit(False))) | oracle).alias("_quote_ok"),
                         F.max(F.col("_priced")).alias("_any_priced")))
    joined = msgs.join(per_msg, "seq", "left").join(spot_ok, "seq", "left")
    ok = F.coalesce(F.col("_quote_ok"), F.lit(False)) | F.coalesce(F.col("_spot"), F.lit(False))
    reason = (F.when(ok, F.lit(None).cast("string"))
              .when(F.col("payload") == "PONG", F.lit("pong"))
              .when(~is_json(F.col("payload")), F.lit("bad_json"))
              .when(F.coalesce(F.col("_any_priced"), F.lit(False)), F.lit("unknown_token"))
              .otherwise(F.lit("no_price")))
    return joined.select("seq", "recv_ts", "source", "payload",
                         F.when(ok, F.lit("ok")).otherwise(F.lit("quarantine")).alias("status"),
                         reason.alias("reason"))
