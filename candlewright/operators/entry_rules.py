"""Search for entry bounds that would have earned most, tested on later markets.

Every box of bounds on edge, time left and price is tried. Boxes have their corners on a grid, so
trades are first summed per grid cell, which leaves a fixed number of cells per strategy however
many trades there are. Three-dimensional prefix sums over the cells then give the sum inside any
box from eight lookups.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewright.functions.ordered import HOUR_S, running_totals

EARLY_SHARE = (4, 5)
# Bounds to choose from: edge 0.00 to 0.20, seconds left 15 to 285, price 0.04 to 0.94.
EDGES = [k / 100 for k in range(0, 21)]
TIMES = list(range(15, 286, 15))
PRICES = [k / 100 for k in range(4, 95, 5)]

RESULT = ("strategy string, min_edge double, max_edge double, min_time int, max_time int, min_price double, "
          "max_price double, early_trades long, early_pnl double, late_trades long, late_pnl double")
# Sums of P&L are whole numbers of 1e-15, held as multiples of this and a remainder: exact in any order.
_LIMB = 10**12


def grid_cell(value: Column, bounds: list) -> Column:
    """2i at the i-th bound, 2i + 1 between it and the next, null outside of all bounds."""
    grid = F.array(*[F.lit(float(b)) for b in bounds])
    at_most = F.size(F.filter(grid, lambda b: b <= value))
    on_bound = F.array_contains(grid, value)
    return F.when(value.between(float(bounds[0]), float(bounds[-1])),
                  2 * (at_most - 1) + F.when(on_bound, 0).otherwise(1))


def early_markets(trades: DataFrame) -> DataFrame:
    """strategy, market_id and whether it is among the strategy's earliest four fifths of markets."""
    markets = trades.groupBy("strategy", "market_id").agg(F.min("opened_at").alias("first_trade"))
    ranked = running_totals(markets, ["strategy"], ["first_trade", "market_id"], position="place",
                            block_width=24 * HOUR_S)
    counts = markets.groupBy("strategy").agg(F.count("*").alias("markets"))
    share, whole = EARLY_SHARE
    return ranked.join(counts, "strategy").select(
        "strategy", "market_id", (F.col("place") <= F.floor(share * F.col("markets") / whole)).alias("early"))


@lru_cache(maxsize=8)
def bound_pairs(count: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs lower < upper of ``count`` bounds, in order."""
    return np.triu_indices(count, 1)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums over all cells below a corner, with a border of zeros."""
    return np.pad(values.cumsum(0).cumsum(1).cumsum(2), ((1, 0),) * 3)


def box_sums(sums: np.ndarray, edge: tuple[int, int], times: tuple, prices: tuple) -> np.ndarray:
    """Sums inside one pair of edge bounds and every pair of time and price bounds; cells count both ends."""
    slab = sums[2 * edge[1] + 1] - sums[2 * edge[0]]
    rows = slab[2 * times[1] + 1] - slab[2 * times[0]]
    return rows[:, 2 * prices[1] + 1] - rows[:, 2 * prices[0]]


def best_box(cells: pd.DataFrame, bounds: tuple[list, list, list]) -> tuple | None:
    """Indexes of the bounds with the greatest early P&L, and trades and P&L inside, early and late."""
    shape = tuple(2 * len(b) - 1 for b in bounds)
    at = tuple(cells[c].to_numpy() for c in ("edge_cell", "time_cell", "price_cell"))
    sums = {}
    for early in (True, False):
        part = (cells["early"] == early).to_numpy()
        for name in ("trades", "high", "low"):
            grid = np.zeros(shape, np.int64)
            np.add.at(grid, tuple(a[part] for a in at), cells[name].to_numpy()[part])
            sums[early, name] = prefix_sums(grid)
    times, prices = bound_pairs(len(bounds[1])), bound_pairs(len(bounds[2]))
    best, chosen = None, None
    for edge in zip(*bound_pairs(len(bounds[0]))):
        trades, high, low = (box_sums(sums[True, n], edge, times, prices) for n in ("trades", "high", "low"))
        # In millionths, which decide; the remainder adds what it rounds to.
        earned = np.where(trades > 0, high * 1000 + (low + 5 * 10**8) // 10**9, np.iinfo(np.int64).min)
        place = int(earned.argmax())
        if trades.flat[place] and (best is None or earned.flat[place] > best):
            best, chosen = earned.flat[place], (edge, *divmod(place, len(prices[0])))
    if chosen is None:
        return None
    edge, t, p = chosen
    corners = [edge, (times[0][t], times[1][t]), (prices[0][p], prices[1][p])]
    picked = []
    for early in (True, False):
        trades, high, low = (int(box_sums(sums[early, n], edge, times, prices)[t, p]) for n in ("trades", "high", "low"))
        picked += [trades, round((high * _LIMB + low) / 1e15, 6)]
    return (*[bounds[d][i] for d, pair in enumerate(corners) for i in pair], *picked)


def entry_rule_search(trades: DataFrame, edges: list = EDGES, times: list = TIMES, prices: list = PRICES) -> DataFrame:
    """Per strategy, the entry bounds with the greatest P&L on its earlier markets, and their result on later ones.

    ``trades`` are settled trades with a strategy; those without edge, time left or price are left out.
    The earliest four fifths of a strategy's markets, by first trade, choose the bounds: of all boxes with
    an early trade inside, the one with the greatest sum of P&L, rounded to 6 decimals; of equal ones the
    one with the smallest bounds in the order of the columns. Bounds are inclusive. The later markets only
    test the choice. Strategies without an early trade inside any box have no row.
    """
    whole = trades.where(F.col("edge").isNotNull() & F.col("time_remaining").isNotNull()
                         & F.col("yes_price").isNotNull())
    units = F.sum(F.col("pnl").cast("decimal(28,15)"))
    cells = (whole.withColumn("edge_cell", grid_cell(F.col("edge"), edges))
             .withColumn("time_cell", grid_cell(F.col("time_remaining").cast("double"), times))
             .withColumn("price_cell", grid_cell(F.col("yes_price"), prices))
             .where("edge_cell is not null and time_cell is not null and price_cell is not null")
             .join(early_markets(whole), ["strategy", "market_id"])
             .groupBy("strategy", "early", "edge_cell", "time_cell", "price_cell")
             .agg(F.count("*").alias("trades"), units.alias("pnl"))
             # 1e-15 * 10**12 is 0.001: the high part counts thousandths.
             .withColumn("high", F.floor(F.col("pnl") * 1000).cast("long"))
             .withColumn("low", ((F.col("pnl") - F.col("high").cast("decimal(20,0)") / 1000)
                                 .cast("decimal(28,15)") * F.lit(10**15).cast("decimal(16,0)")).cast("long"))
             .drop("pnl"))

    def search(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        found = best_box(part, (edges, times, prices))
        names = [field.split()[0] for field in RESULT.split(", ")]
        return pd.DataFrame([(key[0], *found)] if found else [], columns=names)

    return cells.groupBy("strategy").applyInPandas(search, RESULT)
