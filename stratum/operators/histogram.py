"""Histograms, the cumulative histogram and the histogram-based median."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.bins import EDGES, edge_bin, width_bin
from stratum.operators.stats import STAT_COLUMNS, profile, valid_values


def edge_histogram(df: DataFrame, value: str = "value", edges: Sequence[float] = EDGES) -> DataFrame:
    """Rows per non-empty edge bin: ``bin, n``."""
    rows = valid_values(df, value)
    return rows.groupBy(edge_bin(F.col(value), edges).alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def with_edge_bins(df: DataFrame, value: str = "value", edges: Sequence[float] = EDGES) -> DataFrame:
    """Valid rows with their edge bin in column ``bin``."""
    return valid_values(df, value).withColumn("bin", edge_bin(F.col(value), edges))


def with_width_bins(df: DataFrame, value: str = "value", lo: float = 0.0, hi: float = 1.0,
                    bins: int = 10, close_top: bool = False) -> DataFrame:
    """Valid rows with their equal-width bin in column ``bin``."""
    return valid_values(df, value).withColumn("bin", width_bin(F.col(value), lo, hi, bins, close_top))


def width_histogram(df: DataFrame, value: str = "value", lo: float = 0.0, hi: float = 1.0,
                    bins: int = 10, close_top: bool = False) -> DataFrame:
    """Counts of the non-empty equal-width bins in ascending bin order."""
    rows = with_width_bins(df, value, lo, hi, bins, close_top)
    return rows.groupBy("bin").agg(F.count(F.lit(1)).alias("n")).orderBy("bin")


def width_bin_moments(df: DataFrame, value: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """Summaries of each non-empty equal-width bin on [0, 1], beside those of all its group's values.

    Returns the ``by`` columns, ``bin, n, total, total_sq, min_value, max_value`` and ``n_all, mean_all,
    std_all, min_all, max_all``. Values are read once: the group's moments are merged from its few bins by
    their means and squared deviations, which stays right where values are nearly equal.
    """
    v = F.col(value)
    per_bin = with_width_bins(df, value).groupBy(*by, "bin").agg(
        F.count(v).alias("n"), F.sum(v).alias("total"), F.sum(v * v).alias("total_sq"), F.min(v).alias("min_value"), F.max(v).alias("max_value"),
        F.avg(v).alias("_mean"), (F.var_pop(v) * F.count(v)).alias("_m2"))
    group = Window.partitionBy(*by)
    n_all = F.sum("n").over(group)
    staged = per_bin.select("*", n_all.alias("n_all"), (F.sum(F.col("n") * F.col("_mean")).over(group) / n_all).alias("mean_all"))
    off = F.col("_mean") - F.col("mean_all")
    m2_all = F.sum(F.col("_m2") + F.col("n") * off * off).over(group)
    return staged.select(
        *by, "bin", "n", "total", "total_sq", "min_value", "max_value", "n_all", "mean_all",
        F.when(F.col("n_all") >= 2, F.sqrt(m2_all / (F.col("n_all") - 1))).alias("std_all"),
        F.min("min_value").over(group).alias("min_all"), F.max("max_value").over(group).alias("max_all"))


def cumulative_histogram(histogram: DataFrame) -> DataFrame:
    """Running count in bin order beside the grand total, from a ``bin, n`` table.

    The window has no partition key because the input holds one row per bin,
    a handful of rows whatever the size of the data.
    """
    ordered = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    return histogram.select(
        "bin", "n",
        F.sum("n").over(ordered).cast("bigint").alias("cum"),
        F.sum("n").over(whole).cast("bigint").alias("total"),
    )


def median_from_bins(bins: Sequence[Column], lo: float = 0.0, width: float = 0.2,
                     count_underflow: bool = False) -> tuple[Column, Column]:
    """Median bin and interpolated median from the counts of the seven edge bins.

    ``h`` is half the total, rounded down. Bins 1 to 5 are walked in order,
    skipping empty ones, with a running count ``cum`` of bins 1 up to the
    current one (bin 0 included only with ``count_underflow``). The first bin
    whose ``cum`` reaches ``h`` holds the median; inside it the rank is
    interpolated linearly. When no bin qualifies both results are null, and
    with ``count_underflow`` also when bin 0 alone reaches ``h``.
    """
    counts = list(bins)
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    half = F.floor(total / F.lit(2)).cast("bigint")
    cum = counts[0] if count_underflow else F.lit(0).cast("bigint")
    chosen_bin = None
    chosen_median = None
    for b in range(1, len(counts) - 1):
        cum = cum + counts[b]
        n_b = counts[b]
        cond = (n_b > 0) & (cum >= half)
        lower = F.lit(lo) + F.lit(width) * F.lit(b - 1)
        med = lower + F.lit(width) * (half - (cum - n_b)) / n_b
        if chosen_bin is None:
            chosen_bin = F.when(cond, F.lit(b))
            chosen_median = F.when(cond, med)
        else:
            chosen_bin = chosen_bin.when(cond, F.lit(b))
            chosen_median = chosen_median.when(cond, med)
    if count_underflow:
        blocked = counts[0] >= half
        chosen_bin = F.when(~blocked, chosen_bin)
        chosen_median = F.when(~blocked, chosen_median)
    return chosen_bin, chosen_median


def histogram_median(profile_row: DataFrame, lo: float = 0.0, width: float = 0.2,
                     count_underflow: bool = False, by: Sequence[str] | None = None) -> DataFrame:
    """Median estimate from a profile's bin0..bin6 counts.

    Returns ``median_bin, lower, upper, median`` (after any ``by`` columns), and
    no row where the walk never reaches the middle rank.
    """
    counts = [F.col(f"bin{i}") for i in range(7)]
    b, med = median_from_bins(counts, lo, width, count_underflow)
    lower = F.lit(lo) + F.lit(width) * (F.col("median_bin") - 1)
    keys = list(by or [])
    return (profile_row.select(*keys, b.alias("median_bin"), med.alias("median"))
            .where(F.col("median_bin").isNotNull())
            .select(*keys, "median_bin", lower.alias("lower"), (lower + F.lit(width)).alias("upper"),
                    "median"))


def median_of_groups(readings: DataFrame, group_lists: Sequence[str], group: str = "grp") -> DataFrame:
    """Statistics and histogram median for each of several lists of groups, from one pass over the readings.

    A list is a text such as ``'3,7,11'``; its groups are pooled, and the empty text keeps every reading.
    Lists may overlap. Returns ``groups, n, mean, std, min_value, max_value, median_bin, median``, one row
    per list, also where no reading belongs to it.
    """
    lists = {text: [int(number) for number in text.split(",") if number.strip()] for text in group_lists}
    belongs = [F.when(F.col(group).isin(numbers) if numbers else F.lit(True), F.lit(text)) for text, numbers in lists.items()]
    pooled = readings.select("value", F.explode(F.array_compact(F.array(*belongs))).alias("groups"))
    names = readings.sparkSession.createDataFrame([(text,) for text in lists], "groups STRING")
    found = names.join(profile(pooled, by=["groups"]), "groups", "left").fillna(0, ["n", *[f"bin{i}" for i in range(7)]])
    median_bin, median = median_from_bins([F.col(f"bin{i}") for i in range(7)])
    return found.select("groups", *STAT_COLUMNS, median_bin.alias("median_bin"), median.alias("median"))
