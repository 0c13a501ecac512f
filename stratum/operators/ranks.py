"""Exact ranks of values within groups, without sorting a large group in one task.

The range of all values is cut into slices that hold about equally many rows. In a large group, a row's
rank is its rank within its slice plus the sizes of the slices below; a group no larger than a slice is
ranked whole. Where the cuts lie and which groups count as large changes how the work is spread, not the
result, so estimates are enough. Equal values are counted together first, so a value that a third of all
rows share is one row for each group by the time it is ranked.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.stats import valid_values

SLICES = 500


def cuts(df: DataFrame, value: str = "value", slices: int = SLICES) -> list[float]:
    """Where to cut the range of a column so that about equally many rows lie between two cuts."""
    found = df.approxQuantile(value, [i / slices for i in range(1, slices)], 0.5 / slices)
    # Slices begin at their cut, and -0.0 comes before 0.0 there. A cut at -0.0 keeps the two together.
    return sorted({cut or -0.0 for cut in found if abs(cut) != float("inf")}) or [-0.0]


def sliced(df: DataFrame, inner: list[float], value: str = "value") -> DataFrame:
    """Add ``slice``, a number that never falls as ``value`` rises. Values must not be null or NaN."""
    splits = [float("-inf"), *inner, float("inf")]
    return Bucketizer(splits=splits, inputCol=value, outputCol="slice").transform(df)


def slice_sizes(rows: DataFrame, slices: int = SLICES) -> DataFrame:
    """``grp, slice, size`` of the groups that may hold more than one in ``slices`` of the rows.

    Few groups can be that large, however many rows there are: at most ``slices`` are named. All other rows
    are counted together, without a group.
    """
    large = rows.where(F.col("grp").isNotNull()).freqItems(["grp"], max(1 / slices, 1e-4)).first()[0]
    return rows.groupBy(F.when(F.col("grp").isin(large), F.col("grp")).alias("grp"), "slice").agg(F.count(F.lit(1)).alias("size"))


def with_ranks(counts: DataFrame, keys: list[str], sizes: DataFrame, value: str = "value") -> DataFrame:
    """Add ``below``, ``up_to`` and ``total`` to rows of ``keys, slice, n`` and a value that ``n`` rows have.

    These are the numbers of the group's rows with a lower value, with this value or a lower one, and of all.
    Groups in ``sizes`` (``keys, slice, size``) are ranked slice by slice, and the others in one piece.
    """
    group = Window.partitionBy(*keys)
    offsets = sizes.select(*keys, "slice", (F.sum("size").over(group.orderBy("slice")) - F.col("size")).alias("before"),
                           F.sum("size").over(group).alias("all"))
    ranked = (counts.join(F.broadcast(offsets), [*keys, "slice"], "left")
              .withColumn("piece", F.when(F.col("all").isNotNull(), F.col("slice"))))
    # As a column, the piece lets all windows share one shuffle. They share its order too, so it is sorted once.
    piece = Window.partitionBy(*keys, "piece").orderBy(value)
    whole = piece.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce("before", F.lit(0))
    ranked = ranked.withColumns({"up_to": before + F.sum("n").over(piece), "total": F.coalesce("all", F.sum("n").over(whole))})
    # Equal values have the same up_to. The greatest one that a higher one followed so far belongs to the next lower value.
    ranked = ranked.withColumn("last", F.lag("up_to").over(piece))
    lower = F.max(F.when(F.col("last") < F.col("up_to"), F.col("last"))).over(piece)
    return ranked.withColumn("below", F.coalesce(lower, before)).drop("before", "all", "piece", "last")


def outlying_readings(readings: DataFrame, reach: float = 1.5, slices: int = SLICES) -> DataFrame:
    """``id, grp, value, low, high`` of each reading outside the usual range of its group.

    The range goes from the lower quartile less ``reach`` times the quartiles' distance to the upper quartile
    plus as much; its ends belong to it. The quartiles are values of the group, at ranks n/4 and 3n/4 rounded
    up. Rows without a group and null, NaN and infinite values are left out. A repeated reading counts, and
    is returned, each time.
    """
    usable = valid_values(readings).where(F.col("grp").isNotNull() & (F.abs("value") < float("inf"))).select("id", "grp", "value")
    inner = cuts(usable, slices=slices)
    counts = sliced(usable.groupBy("grp", "value").agg(F.count(F.lit(1)).alias("n")), inner)
    sizes = slice_sizes(sliced(usable, inner), slices).where(F.col("grp").isNotNull())

    def quartile(i: int):
        rank = F.ceil(F.col("total") * i / 4)
        return F.min(F.when(F.col("up_to") >= rank, F.col("value")))

    ranges = with_ranks(counts, ["grp"], sizes).groupBy("grp").agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
    margin = F.lit(float(reach)) * (F.col("q3") - F.col("q1"))
    ranges = ranges.select("grp", (F.col("q1") - margin).alias("low"), (F.col("q3") + margin).alias("high"))
    return (usable.join(ranges, "grp").where((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))
            .select("id", "grp", "value", "low", "high"))


def group_deviation(readings: DataFrame, slices: int = SLICES) -> DataFrame:
    """``grp, n, distance``: how far each group's values are distributed differently from all values.

    ``distance`` is the greatest difference, over all numbers x, between the share of values up to x in the
    group and in the whole table (the Kolmogorov-Smirnov statistic). Readings without a group count in the
    whole table only. Null and NaN values are ignored.
    """
    usable = valid_values(readings).select("grp", "value")
    inner = cuts(usable, slices=slices)
    counts = sliced(usable.groupBy("grp", "value").agg(F.count(F.lit(1)).alias("n")), inner)
    sizes = slice_sizes(sliced(usable, inner), slices)
    # The rank among all values orders a group's values too, so the values themselves are no longer needed.
    everyone = with_ranks(counts, [], sizes.groupBy("slice").agg(F.sum("size").alias("size"))).where(F.col("grp").isNotNull()).select(
        "grp", "slice", "n", F.col("below").alias("all_below"), F.col("up_to").alias("all_up_to"), F.col("total").alias("all_total"))
    groups = with_ranks(everyone, ["grp"], sizes.where(F.col("grp").isNotNull()), "all_below")
    # Between two of a group's values its own share is constant, so the difference is greatest at a value or just below one.
    apart = F.greatest(F.abs(F.col("below") / F.col("total") - F.col("all_below") / F.col("all_total")),
                       F.abs(F.col("up_to") / F.col("total") - F.col("all_up_to") / F.col("all_total")))
    return groups.groupBy("grp").agg(F.first("total").alias("n"), F.max(apart).alias("distance"))
