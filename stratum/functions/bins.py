"""Bin numbers as Column expressions.

Edge bins are comparisons against literal edges, never arithmetic: with
``floor(v / 0.2)`` the value 0.6 would land one bin too low. Equal-width bins
are the integer part of a double quotient, so 0.3 / 0.1 = 2.999... is bin 2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven-bin edges: below 0.0, four half-open steps of 0.2, [0.8, 1.0] closed, above 1.0.
EDGES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)


def edge_bin(value: Column, edges: Sequence[float] = EDGES) -> Column:
    """Bin 0 below the first edge, half-open bins between edges, the last inner bin
    closed at the top edge, and one bin above it: ``len(edges) + 1`` bins in all.

    The value must not be NaN; callers drop NaN before binning.
    """
    expr = F.when(value < F.lit(float(edges[0])), F.lit(0))
    for i, edge in enumerate(edges[1:-1], start=1):
        expr = expr.when(value < F.lit(float(edge)), F.lit(i))
    top = len(edges) - 1
    return expr.when(value <= F.lit(float(edges[-1])), F.lit(top)).otherwise(F.lit(top + 1))


def width_bin(value: Column, lo: float = 0.0, hi: float = 1.0, bins: int = 10,
              close_top: bool = False) -> Column:
    """Equal-width bin of ``value`` on ``[lo, hi]`` with clamping.

    Values below ``lo`` go to bin 0 and values above ``hi`` to bin ``bins - 1``.
    A value exactly equal to ``hi`` escapes the clamp and becomes bin ``bins``
    unless ``close_top`` folds it into the last bin.
    """
    width = (float(hi) - float(lo)) / bins
    expr = F.when(value < F.lit(float(lo)), F.lit(0)).when(value > F.lit(float(hi)), F.lit(bins - 1))
    if close_top:
        expr = expr.when(value == F.lit(float(hi)), F.lit(bins - 1))
    quotient = (value - F.lit(float(lo))) / F.lit(width)
    return expr.otherwise(F.floor(quotient).cast("int"))
