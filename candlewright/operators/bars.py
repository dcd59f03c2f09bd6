"""Indicators over exchange bar series: EMAs, SMAs, EMA flags, previous-bar features.

A series is one (exchange, instrument), ordered by ``candle_ts``.  Windows
run over :func:`bounded_frames` blocks, so a long series is split into
independent blocks that overlap by the longest look-back, instead of sending
the whole series to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewright.functions.columns import safe_div
from candlewright.functions.ordered import WEEK_S, bounded_frames, running_totals

SERIES = ["exchange", "instrument"]
EMA_SPANS = [9, 20, 34]
SMA_WINDOWS = [9, 20]
PRIOR_LOOKBACK = 200
REL_VOLUME_ROWS = 20
# Weights of a block's bars span (1 - 2/10)**-1000 = 1e97 at most, well inside the range of doubles.
EMA_BLOCK_ROWS = 1000


def ema_fold(closes: Column, span: int) -> Column:
    """EMA of an ordered array of closes seeded with the first: e = a*c + (1-a)*e, a = 2/(span+1)."""
    alpha = 2.0 / (span + 1)
    return F.aggregate(F.slice(closes, F.lit(2), F.size(closes)), F.try_element_at(closes, F.lit(1)),
                       lambda acc, x: F.lit(alpha) * x + F.lit(1.0 - alpha) * acc)


def _framed(bars: DataFrame, lookback: int) -> tuple[DataFrame, Window]:
    framed = bounded_frames(bars, SERIES, ["candle_ts"], lookback, block_width=WEEK_S)
    return framed, Window.partitionBy(*SERIES, "_fb").orderBy("_pos")


def _core(df: DataFrame) -> DataFrame:
    return df.where("_core").drop("_core", "_fb", "_pos")


def ema_prior(bars: DataFrame, spans=EMA_SPANS, lookback: int = PRIOR_LOOKBACK) -> DataFrame:
    """EMA of up to ``lookback`` previous closes (not the bar's own), NULL with fewer than span of them."""
    framed, w = _framed(bars, lookback)
    prev = F.collect_list("close").over(w.rowsBetween(-lookback, -1))
    out = framed.withColumn("_prev", prev)
    for span in spans:
        out = out.withColumn(f"ema{span}", F.when(F.size("_prev") >= span, ema_fold(F.col("_prev"), span)))
    return _core(out.drop("_prev"))


def _carried(span: int):
    """Step that takes the EMA at the end of one block to the end of the next."""
    keep = F.lit(1.0 - 2.0 / (span + 1))
    return lambda ema, block: ema * F.pow(keep, block["_n"]) + block[f"_own{span}"]


def ema_full(bars: DataFrame, spans=EMA_SPANS) -> DataFrame:
    """Whole-history EMA including the current close, seeded with the series' first close.

    The recurrence e = a*c + (1-a)*e_previous is linear, so each block of EMA_BLOCK_ROWS bars is
    summed by itself as if nothing came before it, and then gets the decayed EMA at the end of the
    block before.  Those ends are one small row per block, folded in order.  A NULL close leaves
    the EMA as it was.
    """
    ranked = running_totals(bars, SERIES, ["candle_ts"], sums={"_k": F.col("close").isNotNull().cast("int")},
                            position="_pos", block_width=WEEK_S)
    blocks = ranked.withColumn("_eb", F.floor((F.col("_pos") - 1) / EMA_BLOCK_ROWS).cast("long"))
    w = Window.partitionBy(*SERIES, "_eb").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = blocks.withColumn("_n", F.count("close").over(w))
    for span in spans:
        alpha = 2.0 / (span + 1)
        keep = F.lit(1.0 - alpha)
        weight = F.when(F.col("_k") == 1, F.lit(1.0)).otherwise(F.lit(alpha))
        local = local.withColumn(f"_own{span}", F.coalesce(
            F.sum(weight * F.col("close") * F.pow(keep, -F.col("_n"))).over(w), F.lit(0.0)) * F.pow(keep, F.col("_n")))
    own = F.struct("_n", *[f"_own{s}" for s in spans])
    ends = local.groupBy(*SERIES, "_eb").agg(F.max_by(own, "_pos").alias("_end"))
    before = F.collect_list("_end").over(
        Window.partitionBy(*SERIES).orderBy("_eb").rowsBetween(Window.unboundedPreceding, -1))
    carry = ends.select(*SERIES, "_eb", before.alias("_before"))
    for span in spans:
        carry = carry.withColumn(f"_in{span}", F.aggregate("_before", F.lit(0.0), _carried(span)))
    out = local.join(carry.drop("_before"), [*SERIES, "_eb"])
    return out.select(*bars.columns, *[
        F.when(F.col("_k") > 0, F.col(f"_own{s}") + F.col(f"_in{s}") * F.pow(F.lit(1.0 - 2.0 / (s + 1)), F.col("_n")))
        .alias(f"ema{s}") for s in spans])


def sma(bars: DataFrame, windows=SMA_WINDOWS) -> DataFrame:
    """Mean of the last n closes including the current bar; NULL until the series has n bars."""
    framed, w = _framed(bars, max(windows))
    out = framed
    for n in windows:
        frame = w.rowsBetween(-(n - 1), 0)
        out = out.withColumn(f"sma{n}", F.when(F.count("close").over(frame) >= n, F.avg("close").over(frame)))
    return _core(out)


def ema_flags(bars_with_prior: DataFrame) -> DataFrame:
    """Open against the prior EMAs; all flags and EMA values NULL unless open and all three exist."""
    complete = F.col("open").isNotNull()
    for span in EMA_SPANS:
        complete = complete & F.col(f"ema{span}").isNotNull()
    above = {s: F.col("open") > F.col(f"ema{s}") for s in EMA_SPANS}
    cols = [F.when(complete, F.col(f"ema{s}")).alias(f"ema{s}_value") for s in EMA_SPANS]
    cols += [F.when(complete, above[s]).alias(f"above_ema{s}") for s in EMA_SPANS]
    all_above = above[9] & above[20] & above[34]
    none_above = ~above[9] & ~above[20] & ~above[34]
    cols += [F.when(complete, all_above).alias("above_all_emas"), F.when(complete, none_above).alias("below_all_emas")]
    return bars_with_prior.select(*SERIES, "candle_ts", *cols)


def prev_bar_features(bars: DataFrame) -> DataFrame:
    """Body, wick ratio, green flag and relative volume of the previous bar of the series."""
    framed, w = _framed(bars, REL_VOLUME_ROWS)
    prev = {c: F.lag(c, 1).over(w) for c in ["open", "high", "low", "close", "volume"]}
    mean_vol = F.avg("volume").over(w.rowsBetween(-REL_VOLUME_ROWS, -1))
    out = framed.select(
        "*",
        safe_div(prev["close"] - prev["open"], prev["open"]).alias("prev_body_pct"),
        safe_div(prev["high"] - prev["low"], prev["open"]).alias("prev_wick_ratio"),
        (prev["close"] > prev["open"]).alias("prev_green"),
        safe_div(prev["volume"], mean_vol).alias("prev_rel_volume"))
    return _core(out).select(*SERIES, "candle_ts", "prev_body_pct", "prev_wick_ratio", "prev_green",
                             "prev_rel_volume")


def bar_direction(bars: DataFrame) -> DataFrame:
    """Percentage move of each bar and its colour (green, red or doji)."""
    move = safe_div(F.lit(100.0) * (F.col("close") - F.col("open")), F.col("open"))
    color = F.when(move > 0, "green").when(move < 0, "red").when(move == 0, "doji")
    return bars.select(*SERIES, "candle_ts", move.alias("move_pct"), color.alias("color"))


def bar_resolution(bars: DataFrame) -> DataFrame:
    """Bar outcome: close above open is YES; a tie is NO."""
    return bars.select(*SERIES, "candle_ts", (F.col("close") > F.col("open")).alias("resolved_yes_bar"))


def with_previous(df: DataFrame, columns: list[str], lookback: int = 1) -> DataFrame:
    """Add ``prev_<c>`` = value at the previous bar of the series."""
    framed, w = _framed(df, lookback)
    out = framed
    for c in columns:
        out = out.withColumn(f"prev_{c}", F.lag(c, 1).over(w))
    return _core(out)


def indicator_table(bars: DataFrame) -> DataFrame:
    """Every bar with its whole-history EMAs, SMAs, move and colour, and the averages at the previous bar."""
    averages = [f"ema{s}" for s in EMA_SPANS] + [f"sma{n}" for n in SMA_WINDOWS]
    table = with_previous(sma(ema_full(bars)), averages)
    return table.join(bar_direction(bars), [*SERIES, "candle_ts"])
