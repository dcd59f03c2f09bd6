"""Ordered scans that stay distributed when one key holds a large share of the rows.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task.
Market data is skewed (a long-running market can hold a tenth of all ticks, a
strategy a third of all trades), so ordered scans here run in two levels:

1. cut the leading order column into ranges at approximate quantiles (computed
   once, a literal array of at most ``num_blocks - 1`` bounds) and tag each row
   with its range, its *block*; a hot key is split over many blocks;
2. scan each (block, key) slice locally, aggregate one small row per slice,
   carry the slice totals forward over the blocks of the key (a tiny table),
   and join the carry back.

The block is a deterministic function of the row, so both branches of the plan
and any recomputed task agree on it; the bounds only affect balance, never the
result.  Every step is a built-in DataFrame operation; no group is collected
into one task or onto the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewright.session import ensure_checkpoint_dir

BLOCK = "_blk"
# Fixed block widths (seconds) for time-ordered scans whose rows per step are bounded.
HOUR_S = 3600
WEEK_S = 7 * 24 * 3600


def _num_blocks(df: DataFrame, num_blocks: int | None) -> int:
    if num_blocks:
        return int(num_blocks)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _numeric(c: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.unix_micros(c) / F.lit(1_000_000.0)
    if dtype == "date":
        return F.unix_date(c).cast("double")
    return c.cast("double")


def with_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                num_blocks: int | None = None, width: float | None = None) -> DataFrame:
    """Tag each row with the range of its leading order value (a deterministic block id).

    The leading order column must be numeric, a date or a timestamp (seconds).
    With ``width`` the ranges are fixed steps of that size, which needs no pass
    over the data (for time-ordered series whose rows per step are bounded, such
    as one market's ticks per hour); otherwise they are cut at approximate
    quantiles computed once.
    """
    lead = order[0]
    lead_col = F.col(lead) if isinstance(lead, str) else lead
    dtype = df.select(lead_col.alias("_lead")).schema.fields[0].dataType.simpleString()
    value = _numeric(lead_col, dtype)
    if width:
        return df.withColumn(BLOCK, F.coalesce(F.floor(value / F.lit(float(width))), F.lit(0)).cast("long"))
    n = _num_blocks(df, num_blocks)
    if n > 1:
        # Callers pass aggregated tables here; checkpointing them to the shared checkpoint folder lets
        # the bounds pass and the scan read one materialised copy instead of recomputing the input.
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
        value = _numeric(F.col(lead) if isinstance(lead, str) else lead, dtype)
    if n <= 1:
        return df.withColumn(BLOCK, F.lit(0))
    probs = [i / n for i in range(1, n)]
    found = df.select(value.alias("_o")).agg(F.percentile_approx("_o", probs, 10000).alias("_b")).collect()
    bounds = sorted({float(b) for b in (found[0]["_b"] or []) if b is not None}) if found else []
    if not bounds:
        return df.withColumn(BLOCK, F.lit(0))
    # Binary search of the bounds in the JVM; NULL leading values sort first, into block 0.
    splits = [float("-inf")] + bounds + [float("inf")]
    staged = df.withColumn("_lead_v", F.coalesce(value, F.lit(float("-inf"))))
    blocked = Bucketizer(splits=splits, inputCol="_lead_v", outputCol="_lead_b").transform(staged)
    return blocked.withColumn(BLOCK, F.col("_lead_b").cast("int")).drop("_lead_v", "_lead_b")


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Inner join on keys and the block id; with ``null_safe`` NULL keys match each other.

    ``left`` is already dealt by these columns, so ``right`` is dealt alike instead of going to every task.
    """
    if not null_safe:
        return left.join(right.hint("shuffle_hash"), on=[*keys, BLOCK], how="inner")
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in [*keys, BLOCK]],
                           *[c for c in right.columns if c not in (*keys, BLOCK)]).hint("shuffle_hash")
    cond = None
    for k in [*keys, BLOCK]:
        term = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "inner").drop(*[f"_rk_{k}" for k in [*keys, BLOCK]])


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   sums: Mapping[str, Column] | None = None, position: str | None = None,
                   num_blocks: int | None = None, block_width: float | None = None,
                   null_safe_keys: bool = False) -> DataFrame:
    """Add running sums (and a 1-based position) within each key in the given order.

    ``sums`` maps output names to value expressions; NULL values count as 0.
    ``order`` must be a total order within a key (add tie-breakers) for the
    result to be deterministic.  Keys must be non-null unless ``null_safe_keys``
    is set, which makes a NULL key a key of its own (at the cost of a null-safe join).
    """
    sums = dict(sums or {})
    if position:
        sums[position] = F.lit(1)
    staged = df
    for name, expr in sums.items():
        staged = staged.withColumn(f"_v_{name}", F.coalesce(expr.cast("double") if name != position
                                                            else expr.cast("long"), F.lit(0)))
    blocks = with_blocks(staged, keys, order, num_blocks, block_width)
    local_w = (Window.partitionBy(BLOCK, *keys).orderBy(*_as_cols(order))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = blocks.select("*", *[F.sum(f"_v_{n}").over(local_w).alias(f"_loc_{n}") for n in sums])
    totals = blocks.groupBy(*keys, BLOCK).agg(*[F.sum(f"_v_{n}").alias(f"_tot_{n}") for n in sums])
    carry_w = (Window.partitionBy(*keys).orderBy(BLOCK)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, BLOCK, *[
        F.coalesce(F.sum(f"_tot_{n}").over(carry_w), F.lit(0)).alias(f"_off_{n}") for n in sums])
    out = _join_on_keys(local, offsets, keys, null_safe_keys)
    for n in sums:
        out = out.withColumn(n, F.col(f"_loc_{n}") + F.col(f"_off_{n}"))
    drop = [BLOCK] + [f"_{p}_{n}" for n in sums for p in ("v", "loc", "off")]
    return out.drop(*drop)


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Mapping[str, str],
                 num_blocks: int | None = None, block_width: float | None = None) -> DataFrame:
    """Add ``out = last non-null source value at or before the row`` within each key.

    ``columns`` maps output names to source columns.  ``order`` is a list of
    column names forming a total order within a key.
    """
    blocks = with_blocks(df, keys, order, num_blocks, block_width)
    local_w = (Window.partitionBy(BLOCK, *keys).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = blocks.select("*", *[F.last(src, ignorenulls=True).over(local_w).alias(f"_loc_{out}")
                                 for out, src in columns.items()])
    ordering = F.struct(*[F.col(o) for o in order])
    block_last = blocks.groupBy(*keys, BLOCK).agg(*[
        F.max_by(F.col(src), F.when(F.col(src).isNotNull(), ordering)).alias(f"_bl_{out}")
        for out, src in columns.items()])
    carry_w = (Window.partitionBy(*keys).orderBy(BLOCK)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = block_last.select(*keys, BLOCK, *[
        F.last(f"_bl_{out}", ignorenulls=True).over(carry_w).alias(f"_in_{out}") for out in columns])
    out_df = _join_on_keys(local, carry, keys)
    for out in columns:
        out_df = out_df.withColumn(out, F.coalesce(F.col(f"_loc_{out}"), F.col(f"_in_{out}")))
    return out_df.drop(BLOCK, *[f"_loc_{o}" for o in columns], *[f"_in_{o}" for o in columns])


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Mapping[str, str],
                num_blocks: int | None = None, block_width: float | None = None) -> DataFrame:
    """Add ``out = largest source value at or before the row`` within each key (NULLs are passed over)."""
    blocks = with_blocks(df, keys, order, num_blocks, block_width)
    local_w = (Window.partitionBy(BLOCK, *keys).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = blocks.select("*", *[F.max(src).over(local_w).alias(f"_loc_{out}") for out, src in columns.items()])
    highs = blocks.groupBy(*keys, BLOCK).agg(*[F.max(src).alias(f"_in_{out}") for out, src in columns.items()])
    carry_w = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = highs.select(*keys, BLOCK, *[F.max(f"_in_{out}").over(carry_w).alias(f"_in_{out}") for out in columns])
    joined = _join_on_keys(local, carry, keys)
    return joined.select(*df.columns, *[F.greatest(f"_loc_{out}", f"_in_{out}").alias(out) for out in columns])


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float],
                    num_blocks: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation (position q*(n-1) of the sorted values).

    Returns one row per key with one column per entry of ``probs`` plus ``_n``
    (the count of non-null values).  Values are first reduced to (value, count)
    pairs, then ranked with a two-level running count, so a hot key never lands
    in a single task and no group is held in memory.
    """
    keys = list(keys)
    counted = (df.where(F.col(value).isNotNull())
                 .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")))
    blocks = with_blocks(counted, keys, [value], num_blocks)
    local_w = (Window.partitionBy(BLOCK, *keys).orderBy(value)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = blocks.withColumn("_cum", F.sum("_c").over(local_w))
    totals = blocks.groupBy(*keys, BLOCK).agg(F.sum("_c").alias("_bc"))
    carry_w = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, BLOCK,
                            F.coalesce(F.sum("_bc").over(carry_w), F.lit(0)).alias("_off"),
                            F.sum("_bc").over(Window.partitionBy(*keys)).alias("_n"))
    ranked = (local.join(offsets, on=[*keys, BLOCK])
                   .withColumn("_start", F.col("_off") + F.col("_cum") - F.col("_c"))
                   .withColumn("_end", F.col("_off") + F.col("_cum")))
    targets = F.array(*[
        F.struct(F.lit(name).alias("name"),
                 (F.lit(float(p)) * (F.col("_n") - 1)).alias("pos"))
        for name, p in probs.items()])

    def _contains(rank: Column) -> Column:
        return (rank >= F.col("_start")) & (rank < F.col("_end"))

    hits = ranked.select(*keys, value, "_n", "_start", "_end", F.explode(F.filter(
        targets, lambda t: _contains(F.floor(t["pos"])) | _contains(F.ceil(t["pos"])))).alias("_t"))
    lo_rank = F.floor(F.col("_t.pos"))
    hi_rank = F.ceil(F.col("_t.pos"))
    per_target = hits.groupBy(*keys, F.col("_t.name").alias("_name")).agg(
        F.first("_n").alias("_n"),
        F.first(F.col("_t.pos")).alias("_pos"),
        F.max(F.when(_contains(lo_rank), F.col(value))).alias("_vlo"),
        F.max(F.when(_contains(hi_rank), F.col(value))).alias("_vhi"))
    per_target = per_target.withColumn(
        "_qv", F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_pos") - F.floor("_pos")))
    wide = per_target.groupBy(*keys).agg(
        F.first("_n").alias("_n"),
        *[F.max(F.when(F.col("_name") == name, F.col("_qv"))).alias(name) for name in probs])
    return wide


def bounded_frames(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], lookback: int,
                   block_rows: int = 50_000, num_blocks: int | None = None,
                   block_width: float | None = None) -> DataFrame:
    """Prepare a long series for windows that look back at most ``lookback`` rows.

    Adds ``_pos`` (1-based position within the key), ``_fb`` (frame block) and
    ``_core``.  Each block of ``block_rows`` rows also carries a copy of the last
    ``lookback`` rows of the block before it (``_core`` false), so a window
    ``partitionBy(*keys, "_fb").orderBy("_pos")`` sees every row it needs while
    holding at most ``block_rows + lookback`` rows.  Keep only ``_core`` rows
    after the window.
    """
    if lookback > block_rows:
        raise ValueError("lookback must not exceed block_rows")
    ranked = running_totals(df, keys, order, position="_pos", num_blocks=num_blocks, block_width=block_width)
    block = F.floor((F.col("_pos") - 1) / F.lit(block_rows)).cast("long")
    core = ranked.withColumn("_fb", block).withColumn("_core", F.lit(True))
    if lookback == 0:
        return core
    in_tail = F.pmod(F.col("_pos") - 1, F.lit(block_rows)) >= F.lit(block_rows - lookback)
    halo = ranked.where(in_tail).withColumn("_fb", block + 1).withColumn("_core", F.lit(False))
    return core.unionByName(halo)


def grouped_positions(df: DataFrame, group: str, group_order: Sequence[str], within_order: Sequence[str],
                      name: str = "_pos", group_width: float | None = 24 * HOUR_S,
                      within_width: float | None = HOUR_S) -> DataFrame:
    """1-based global position in the order (group_order..., group, within_order...).

    ``group_order`` columns are constant within a group (for example a market's
    window start).  Groups are ranked on their own small table and rows within
    each group with the two-level scan, so neither a long global order nor a
    group holding a large share of the rows is scanned by one task.
    """
    sizes = df.groupBy(*group_order, group).agg(F.count(F.lit(1)).alias("_gsize"))
    offsets = running_totals(sizes, [], [*group_order, group], sums={"_gcum": F.col("_gsize")},
                             block_width=group_width)
    offsets = offsets.select(group, (F.col("_gcum") - F.col("_gsize")).cast("long").alias("_goff"))
    within = running_totals(df, [group], list(within_order), position="_wpos", block_width=within_width)
    return (within.join(offsets, group).withColumn(name, F.col("_goff") + F.col("_wpos"))
                  .drop("_goff", "_wpos"))
