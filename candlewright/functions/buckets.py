"""Bucketing expressions: explicit right-closed edges, equal-width bins and thresholds.

Edges are passed as literal arrays so Spark and any cross-check use the very
same doubles; membership is decided by comparisons with those edges, never by
dividing and casting (which drifts at bucket boundaries).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_edges(start_hundredths: int, stop_hundredths: int, step_hundredths: int) -> list[float]:
    """Edges written as two-place decimals, e.g. (40, 95, 5) -> 0.40, 0.45, ..., 0.95."""
    return [k / 100 for k in range(start_hundredths, stop_hundredths + 1, step_hundredths)]


def edge_array(edges: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(e)) for e in edges])


def right_closed_index(value: Column, edges: Column) -> Column:
    """1-based bucket i with edges[i-1] < value <= edges[i]; NULL outside or for NULL values.

    ``edges`` is an ascending array column; the count of edges below the value
    is the bucket index.
    """
    below = F.size(F.filter(edges, lambda e: e < value))
    return F.when(value.isNotNull() & (below >= 1) & (below <= F.size(edges) - 1), below)


def left_closed_index(value: Column, edges: Column) -> Column:
    """1-based bucket i with edges[i-1] <= value < edges[i]; NULL outside or for NULL values."""
    at_or_below = F.size(F.filter(edges, lambda e: e <= value))
    return F.when(value.isNotNull() & (at_or_below >= 1) & (at_or_below <= F.size(edges) - 1),
                  at_or_below)


def highest_threshold_index(value: Column, thresholds: Sequence[float]) -> Column:
    """0-based index of the highest threshold t with value >= t; -1 when none (or NULL)."""
    arr = edge_array(thresholds)
    return F.when(value.isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(arr, lambda t: t <= value)) - 1)


def equal_width_edges(lo: Column, hi: Column, nbins: int, lower_first_edge: bool = True) -> Column:
    """Edges of ``nbins`` equal-width right-closed bins over [lo, hi].

    ``e_i = lo + i*(hi-lo)/nbins``, the last edge equal to ``hi``.  The first edge
    is lowered by 0.1% of the range so that ``lo`` falls in bin 1.  A constant
    range (lo = hi) is first widened by 0.1% of |lo| each way (0.001 when lo is
    0), and then no edge is lowered.
    """
    const = lo == hi
    pad = F.when(lo == 0, F.lit(0.001)).otherwise(F.abs(lo) * 0.001)
    mn = F.when(const, lo - pad).otherwise(lo)
    mx = F.when(const, hi + pad).otherwise(hi)
    step = (mx - mn) / F.lit(float(nbins))
    adj = F.when(const | F.lit(not lower_first_edge), F.lit(0.0)).otherwise((mx - mn) * 0.001)
    return F.transform(
        F.sequence(F.lit(0), F.lit(nbins)),
        lambda i: F.when(i == 0, mn - adj).when(i == nbins, mx).otherwise(i.cast("double") * step + mn))


def histogram_bin(value: Column, lo: Column, hi: Column, nbins: int) -> Column:
    """1-based bin of ``value`` in ``nbins`` equal-width bins [a, b) over [lo, hi], last bin closed.

    Edges are ``lo + i*width`` with the last equal to ``hi``; the index is found
    by scaling and then corrected by comparing with the edges themselves.  All
    values fall in bin 1 when lo = hi.
    """
    width = (hi - lo) / F.lit(float(nbins))
    raw = F.floor((value - lo) * (F.lit(float(nbins)) / (hi - lo))).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(nbins - 1))

    def edge(i: Column) -> Column:
        return F.when(i >= nbins, hi).otherwise(i.cast("double") * width + lo)

    idx = F.when(value < edge(idx), idx - 1).otherwise(idx)
    idx = F.when((value >= edge(idx + 1)) & (idx != nbins - 1), idx + 1).otherwise(idx)
    return F.when(value.isNull(), F.lit(None)).when(hi == lo, F.lit(1)).otherwise(idx + 1)
