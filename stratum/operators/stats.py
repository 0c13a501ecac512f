"""Summary statistics, the one-pass profile and mergeable summaries.

All of these run as a single aggregate: partial aggregation on each task,
one small exchange, final aggregation. Null and NaN values are excluded
before aggregating; repeated rows count every time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.bins import EDGES, edge_bin, width_bin

STAT_COLUMNS = ["n", "mean", "std", "min_value", "max_value"]


def valid_values(df: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose value is neither null nor NaN."""
    v = F.col(value)
    return df.where(v.isNotNull() & ~F.isnan(v))


def filter_groups(df: DataFrame, groups: Sequence[int] | None, group: str = "grp") -> DataFrame:
    """Rows whose group is listed; an empty list (or None) keeps every row.

    A null group never matches a listed one. The listed groups are pooled.
    The condition reaches the Parquet scan as a pushed ``In`` filter.
    """
    if not groups:
        return df
    return df.where(F.col(group).isin([int(g) for g in groups]))


def stat_aggregates(value: str = "value") -> list[Column]:
    """Count, mean, sample standard deviation (null below two values), min and max."""
    v = F.col(value)
    return [
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    ]


def summary_stats(df: DataFrame, value: str = "value") -> DataFrame:
    """One row: n, mean, std, min_value, max_value of the valid values."""
    return valid_values(df, value).agg(*stat_aggregates(value))


def _bin_counts(bin_col: str, n_bins: int) -> list[Column]:
    b = F.col(bin_col)
    return [F.count_if(b == i).alias(f"bin{i}") for i in range(n_bins)]


def profile(df: DataFrame, value: str = "value", group: str = "grp",
            groups: Sequence[int] | None = None, edges: Sequence[float] = EDGES,
            by: Sequence[str] | None = None) -> DataFrame:
    """Statistics and the edge histogram in one scan and one aggregate.

    Returns n, mean, std, min_value, max_value and bin0..bin{len(edges)}, with 0
    for an empty bin. With ``by`` the profile is computed per group of those
    columns instead of pooled. On empty input the pooled profile is one row with
    n = 0, zero bins and null statistics.
    """
    rows = valid_values(filter_groups(df, groups, group), value)
    rows = rows.withColumn("_bin", edge_bin(F.col(value), edges))
    aggs = stat_aggregates(value) + _bin_counts("_bin", len(edges) + 1)
    if by:
        return rows.groupBy(*by).agg(*aggs)
    return rows.agg(*aggs)


def value_quality_counts(df: DataFrame, id_col: str = "id", group: str = "grp",
                         value: str = "value") -> DataFrame:
    """Counts of null groups, null values, NaN, out-of-range values and repeated rows.

    Every condition is a function of the full row, so one aggregate over the
    distinct rows (with their multiplicities) gives all counts and the number of
    repeats in a single shuffle. Nulls compare equal and NaN equals NaN.
    """
    c = F.col("_c")
    v = F.col(value)
    per_row = df.groupBy(id_col, group, value).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.agg(
        F.sum(c).alias("n_rows"),
        F.sum(F.when(F.col(group).isNull(), c).otherwise(0)).alias("n_null_grp"),
        F.sum(F.when(v.isNull(), c).otherwise(0)).alias("n_null_value"),
        F.sum(F.when(F.isnan(v), c).otherwise(0)).alias("n_nan"),
        F.sum(F.when(v < 0, c).otherwise(0)).alias("n_below"),
        F.sum(F.when((v > 1) & ~F.isnan(v), c).otherwise(0)).alias("n_above"),
        (F.sum(c) - F.count(F.lit(1))).alias("n_repeated"),
    ).select(*[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in
               ["n_rows", "n_null_grp", "n_null_value", "n_nan", "n_below", "n_above", "n_repeated"]])


def group_row_counts(df: DataFrame, group: str = "grp") -> DataFrame:
    """Rows per non-null group, null and NaN values included, to show skew."""
    return df.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"))


def partial_summaries(df: DataFrame, by: str | Sequence[str], value: str = "value") -> DataFrame:
    """Mergeable summary per group: n, total, total_sq, min_value, max_value."""
    v = F.col(value)
    by = [by] if isinstance(by, str) else list(by)
    return valid_values(df, value).groupBy(*by).agg(
        F.count(v).alias("n"),
        F.sum(v).alias("total"),
        F.sum(v * v).alias("total_sq"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )


def bin_summaries(df: DataFrame, value: str = "value", lo: float = 0.0, hi: float = 1.0,
                  bins: int = 10, close_top: bool = False) -> DataFrame:
    """Mergeable summary per equal-width bin; clamped values keep their true value."""
    binned = df.withColumn("bin", width_bin(F.col(value), lo, hi, bins, close_top))
    return partial_summaries(binned, "bin", value)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Fold partial summaries into n, mean, std, min_value, max_value without the rows.

    The variance comes from raw sums, ``(sum_sq - sum^2 / n) / (n - 1)``, clamped
    at 0 because cancellation can push it just below. That form loses precision
    when the mean is large against the spread; use ``summary_stats`` when the
    rows are at hand.
    """
    parts = summaries.where(F.col("n") > 0)
    merged = parts.agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.sum("total_sq").alias("total_sq"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    variance = (F.col("total_sq") - F.col("total") * F.col("total") / n) / (n - 1)
    return merged.select(
        n.alias("n"),
        F.try_divide(F.col("total"), n).alias("mean"),
        F.when(n >= 2, F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("std"),
        "min_value",
        "max_value",
    )
