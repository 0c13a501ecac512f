"""Vector arithmetic unrolled into per-dimension Column expressions.

Spelling a distance out dimension by dimension keeps it inside whole-stage
code generation, where higher-order array functions would be interpreted. The
expression is written as one SQL text and parsed once on the JVM side, which
costs a single call instead of one call per term when the centroids change
every round.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dimension_columns(d: int, prefix: str = "x") -> list[str]:
    return [f"{prefix}{i}" for i in range(d)]


def double_literal(x: float) -> str:
    """An exact SQL double literal: the shortest round-trip digits with a D suffix."""
    x = float(x)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return f"CAST('{'-' if x < 0 else ''}Infinity' AS DOUBLE)"
    return f"({x!r}D)"


def squared_distance_sql(columns: Sequence[str], centre: Sequence[float]) -> str:
    """SQL for the sum of squared differences, added in dimension order."""
    terms = []
    for name, c in zip(columns, centre):
        diff = f"(`{name}` - {double_literal(c)})"
        terms.append(f"{diff} * {diff}")
    total = terms[0]
    for term in terms[1:]:
        total = f"({total}) + ({term})"
    return total


def nearest(columns: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Struct (dist_sq, cluster) of the nearest centre; ties go to the lowest cluster.

    Structs compare field by field, so the least (distance, number) pair is the
    nearest centre with the lowest number among equals.
    """
    pairs = [f"named_struct('dist_sq', {squared_distance_sql(columns, c)}, 'cluster', {j})"
             for j, c in enumerate(centres)]
    return F.expr(pairs[0] if len(pairs) == 1 else f"least({', '.join(pairs)})")
