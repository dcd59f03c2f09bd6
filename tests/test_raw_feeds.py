"""Raw-feed decoders and bar indicators against brute-force Python and pandas versions."""

import json
import math
import os

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewright.functions.ordered import bounded_frames
from candlewright.operators import bars as BR
from candlewright.plans import raw_feeds as RF
from candlewright.sources import decode as D

FOLDERS = ["sf0.01", "odd"]


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def finite(text):
    if text is None:
        return None
    try:
        v = float(text)
    except (TypeError, ValueError):
        return None
    return v if math.isfinite(v) else None


def bars_df(spark, rows):
    return spark.createDataFrame(rows, "exchange string, instrument string, candle_ts bigint, open double, "
                                       "high double, low double, close double, volume double")


def test_ema_prior_hand_case(spark):
    rows = [("x", "i", t, 1.0, 1.0, 1.0, c, 1.0) for t, c in [(1, 10.0), (2, 11.0), (3, 12.0), (4, 13.0)]]
    out = {r["candle_ts"]: r for r in BR.ema_prior(bars_df(spark, rows), spans=[3, 4]).collect()}
    assert out[4]["ema3"] == pytest.approx(11.25)
    assert out[4]["ema4"] is None
    assert out[1]["ema3"] is None


def test_prev_bar_features_hand_case(spark):
    rows = [("x", "i", 1, 50.0, 50.0, 50.0, 50.0, 1.0), ("x", "i", 2, 100.0, 103.0, 99.0, 102.0, 3.0),
            ("x", "i", 3, 102.0, 102.0, 102.0, 102.0, 5.0)]
    out = {r["candle_ts"]: r for r in BR.prev_bar_features(bars_df(spark, rows)).collect()}
    r = out[3]
    assert r["prev_body_pct"] == pytest.approx(0.02)
    assert r["prev_wick_ratio"] == pytest.approx(0.04)
    assert r["prev_green"] is True
    assert r["prev_rel_volume"] == pytest.approx(1.5)
    assert out[1]["prev_body_pct"] is None


def test_ema_flags_tie_counts_below(spark):
    df = spark.createDataFrame([("x", "i", 1, 5.0, 5.0, 5.0, 5.0)],
                               "exchange string, instrument string, candle_ts bigint, open double, ema9 double, "
                               "ema20 double, ema34 double")
    r = BR.ema_flags(df).collect()[0]
    assert r["above_ema9"] is False and r["above_all_emas"] is False and r["below_all_emas"] is True


def test_bounded_frames_match_unbounded_window(spark):
    pdf = pd.DataFrame({"k": ["a"] * 40 + ["b"] * 9, "t": list(range(40)) + list(range(9)),
                        "v": [float((i * 37) % 11) for i in range(49)]})
    df = spark.createDataFrame(pdf)
    framed = bounded_frames(df, ["k"], ["t"], lookback=3, block_rows=7, num_blocks=3)
    w = Window.partitionBy("k", "_fb").orderBy("_pos")
    got = (framed.select("*", F.sum("v").over(w.rowsBetween(-3, 0)).alias("s"), F.lag("v", 1).over(w).alias("p"))
           .where("_core").toPandas().sort_values(["k", "t"]).reset_index(drop=True))
    want = pdf.sort_values(["k", "t"]).reset_index(drop=True)
    want["s"] = want.groupby("k")["v"].transform(lambda s: s.rolling(4, min_periods=1).sum())
    want["p"] = want.groupby("k")["v"].shift(1)
    assert got["s"].tolist() == pytest.approx(want["s"].tolist())
    assert [None if pd.isna(x) else x for x in got["p"]] == [None if pd.isna(x) else x for x in want["p"]]


@pytest.mark.parametrize("name", FOLDERS)
def test_ema_full_and_sma_match_pandas(spark, name):
    bars = RF.decode_bars(spark, folder(name))
    pdf = bars.toPandas().sort_values(["exchange", "instrument", "candle_ts"])
    got = BR.indicator_table(bars).toPandas().sort_values(["exchange", "instrument", "candle_ts"])
    g = pdf.groupby(["exchange", "instrument"])["close"]
    for span in (9, 20, 34):
        want = g.transform(lambda s: s.ewm(span=span, adjust=False).mean())
        assert got[f"ema{span}"].to_numpy() == pytest.approx(want.to_numpy(), rel=1e-12)
    for n in (9, 20):
        want = g.transform(lambda s: s.rolling(n).mean())
        a, b = got[f"sma{n}"].to_numpy(), want.to_numpy()
        assert [pd.isna(x) for x in a] == [pd.isna(x) for x in b]
        assert [x for x in a if not pd.isna(x)] == pytest.approx([x for x in b if not pd.isna(x)])


def test_ema_full_carries_over_blocks_of_a_long_series(spark):
    closes = [100 + (i * 37 % 101) / 7 for i in range(3456)]
    bars = spark.createDataFrame([("x", "y", 300 * i, c) for i, c in enumerate(closes)],
                                 "exchange string, instrument string, candle_ts long, close double")
    got = BR.ema_full(bars).orderBy("candle_ts").toPandas()
    for span in (9, 20, 34):
        want, a = [closes[0]], 2 / (span + 1)
        for c in closes[1:]:
            want.append(a * c + (1 - a) * want[-1])
        assert got[f"ema{span}"].tolist() == pytest.approx(want, rel=1e-12)


def python_bars(rows):
    """Brute-force decode of kline downloads (one dict per bar, latest download wins)."""
    best = {}
    for fetched_at, exchange, instrument, payload in rows:
        try:
            doc = json.loads(payload)
        except ValueError:
            continue
        if exchange == "kraken":
            arr = (doc.get("result") or {}).get(instrument) if isinstance(doc, dict) else None
            idx = (0, 1, 2, 3, 4, 6)
        elif exchange == "coinbase":
            arr, idx = doc, (0, 3, 2, 1, 4, 5)
        else:
            arr, idx = doc, (0, 1, 2, 3, 4, 5)
        for bar in arr or []:
            vals = [finite(str(bar[i])) if i < len(bar) and bar[i] is not None else None for i in idx]
            if any(v is None for v in vals):
                continue
            ts = math.floor(vals[0] / 1000) if exchange == "binance" else math.floor(vals[0])
            key = (exchange, instrument, ts)
            cand = (fetched_at, vals[4], vals[1], vals[2], vals[3], vals[5])
            if key not in best or cand > best[key]:
                best[key] = cand
    return best


@pytest.mark.parametrize("name", FOLDERS)
def test_decode_bars_matches_python(spark, name):
    raw = spark.read.parquet(os.path.join(folder(name), "bar_payloads.parquet")).collect()
    want = python_bars([(r["fetched_at"], r["exchange"], r["instrument"], r["payload"]) for r in raw])
    got = {(r["exchange"], r["instrument"], r["candle_ts"]): r for r in RF.decode_bars(spark, folder(name)).collect()}
    assert set(got) == set(want)
    for key, (fetched, close, o, h, low, v) in want.items():
        r = got[key]
        assert (r["open"], r["high"], r["low"], r["close"], r["volume"]) == pytest.approx((o, h, low, close, v))


def python_spot(rows):
    out = {}
    for seq, source, payload in rows:
        try:
            doc = json.loads(payload)
        except ValueError:
            continue
        price = inst = exch = None
        if isinstance(doc, list):
            doc = doc[0] if doc and isinstance(doc[0], dict) else {}
        if not isinstance(doc, dict):
            continue
        if source == "binance":
            exch, inst, price = "binance", doc.get("s"), doc.get("p")
        elif source == "coinbase" and doc.get("type") == "ticker":
            exch, inst, price = "coinbase", doc.get("product_id"), doc.get("price")
        elif source == "kraken" and doc.get("channel") == "ticker":
            data = doc.get("data") or [{}]
            exch, inst, price = "kraken", data[0].get("symbol"), data[0].get("last")
        elif source == "venue" and doc.get("event_type") == "crypto_price" and "btc" in str(doc.get("asset_id")).lower():
            exch, inst, price = "oracle", doc.get("asset_id"), doc.get("price")
        p = finite(None if price is None else str(price))
        if exch and p is not None:
            out[seq] = (exch, inst, p)
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_decode_spot_matches_python(spark, name):
    raw = spark.read.parquet(os.path.join(folder(name), "feed_messages.parquet")).dropDuplicates(["seq"]).collect()
    want = python_spot([(r["seq"], r["source"], r["payload"]) for r in raw])
    got = {r["seq"]: (r["exchange"], r["instrument"], r["price"]) for r in RF.decode_spot(spark, folder(name)).collect()}
    assert got == want


def python_markets(rows):
    """Earliest accepted poll per market id, with its YES and NO tokens."""
    best = {}
    for polled_at, slug, status, payload in rows:
        if status != 200 or payload is None:
            continue
        try:
            doc = json.loads(payload)
            labels = json.loads(doc.get("outcomes"))
            tokens = json.loads(doc.get("clobTokenIds"))
        except (ValueError, TypeError, AttributeError):
            continue
        yes = no = None
        for lab, tok in zip(labels, tokens):
            if lab is None or tok is None:
                continue
            if lab.lower() in ("yes", "up"):
                yes = tok
            elif lab.lower() in ("no", "down"):
                no = tok
        mid = doc.get("conditionId") or doc.get("slug")
        if yes is None or no is None or mid is None:
            continue
        cand = (polled_at, payload, yes, no)
        if mid not in best or cand < best[mid]:
            best[mid] = cand
    return {k: (v[2], v[3]) for k, v in best.items()}


@pytest.mark.parametrize("name", FOLDERS)
def test_decode_markets_and_quotes_match_python(spark, name):
    polls = spark.read.parquet(os.path.join(folder(name), "market_polls.parquet")).collect()
    want = python_markets([(r["polled_at"], r["slug"], r["http_status"], r["payload"]) for r in polls])
    got = {r["market_id"]: (r["yes_token_id"], r["no_token_id"]) for r in RF.decode_markets(spark, folder(name)).collect()}
    assert got == want
    tokens = {}
    for mid, (y, n) in want.items():
        tokens[y], tokens[n] = (mid, "yes"), (mid, "no")
    feed = spark.read.parquet(os.path.join(folder(name), "feed_messages.parquet")).dropDuplicates(["seq"]).collect()
    expected = {}
    for r in feed:
        if r["source"] != "venue":
            continue
        try:
            doc = json.loads(r["payload"])
        except ValueError:
            continue
        events = doc if isinstance(doc, list) else [doc]
        for pos, e in enumerate(events):
            if not isinstance(e, dict):
                continue
            field = {"best_bid_ask": "best_ask", "last_trade_price": "price", "price_change": "price"}.get(
                e.get("event_type"))
            p = finite(e.get(field)) if field else None
            if p is not None and e.get("asset_id") in tokens:
                expected[(r["seq"], pos)] = (*tokens[e["asset_id"]], p)
    quotes = RF.decode_quotes(spark, folder(name)).collect()
    assert {(q["seq"], q["pos"]): (q["market_id"], q["side"], q["price"]) for q in quotes} == expected


@pytest.mark.parametrize("name", FOLDERS)
def test_venue_resolution_matches_python(spark, name):
    polls = spark.read.parquet(os.path.join(folder(name), "market_polls.parquet")).collect()
    want = {}
    for r in polls:
        if r["http_status"] != 200 or r["payload"] is None:
            continue
        try:
            doc = json.loads(r["payload"])
        except ValueError:
            continue
        mid = doc.get("conditionId") or doc.get("slug")
        if mid is None:
            continue
        n, first = want.get(mid, (0, None))
        try:
            labels = json.loads(doc.get("outcomes"))
            prices = json.loads(doc.get("outcomePrices"))
        except (ValueError, TypeError):
            labels, prices = [], []
        decided = None
        for lab, p in zip(labels, prices):
            if lab is not None and lab.lower() in ("yes", "up"):
                v = finite(p)
                decided = None if v is None else (True if v >= 0.99 else False if v <= 0.01 else None)
                break
        if decided is not None and (first is None or r["polled_at"] < first[0]):
            first = (r["polled_at"], decided)
        want[mid] = (n + 1, first)
    got = {r["market_id"]: r for r in RF.venue_resolution(spark, folder(name)).collect()}
    assert set(got) == set(want)
    for mid, (n, first) in want.items():
        assert got[mid]["n_polls"] == n
        assert got[mid]["resolved_yes_gamma"] == (None if first is None else first[1])


def test_feed_validation_reasons(spark):
    # Made-up messages for the test: one of each quarantine reason and two good ones.
    feed = spark.createDataFrame([
        (1, "venue", "PONG"), (2, "venue", '{"event_type":'), (3, "coinbase", '{"type":"heartbeat"}'),
        (4, "venue", '{"event_type":"best_bid_ask","asset_id":"zz","best_ask":"0.5"}'),
        (5, "binance", '{"s":"BTCUSDT","p":"100.5"}'),
        (6, "venue", '{"event_type":"best_bid_ask","asset_id":"t1","best_ask":"0.61"}'),
        (6, "venue", '{"event_type":"best_bid_ask","asset_id":"t1","best_ask":"0.61"}'),
    ], "seq long, source string, payload string").withColumn("recv_ts", F.current_timestamp())
    markets = spark.createDataFrame([("m1", "t1", "t2")], "market_id string, yes_token_id string, no_token_id string")
    got = {r["seq"]: (r["status"], r["reason"]) for r in D.feed_validation(feed, markets).collect()}
    assert got == {1: ("quarantine", "pong"), 2: ("quarantine", "bad_json"), 3: ("quarantine", "no_price"),
                   4: ("quarantine", "unknown_token"), 5: ("ok", None), 6: ("ok", None)}


@pytest.mark.parametrize("name", ["ma_direction_stats", "ema_regime_stats", "attach_opens_job", "ema_flags",
                                  "sma", "ema_prior", "bar_direction", "bar_resolution", "feed_validation",
                                  "rejected_polls"])
def test_raw_jobs_run(spark, name):
    assert getattr(RF, name)(spark, folder("odd")).count() >= 0
