"""Operators over tables of delivered lines: re-delivery and per-file quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions import grammar as G
from stratum.operators.stats import stat_aggregates
from stratum.sources.lines import flag_measurements


def dedupe_redelivered_lines(lines: DataFrame, file_col: str = "file", line_no_col: str = "line_no",
                             arrived_col: str = "arrived_at", id_col: str = "line_id") -> DataFrame:
    """One row per ``(file, line_no)``: the earliest arrival, then the smallest line id.

    A min over a struct ordered (arrival, id, ...) picks the copy in one
    aggregate with partial aggregation, with no sort of whole groups.
    """
    others = [c for c in lines.columns if c not in (file_col, line_no_col, arrived_col, id_col)]
    pick = F.min(F.struct(arrived_col, id_col, *others)).alias("_first")
    picked = lines.groupBy(file_col, line_no_col).agg(pick)
    return picked.select(
        *[F.col(f"_first.{c}").alias(c) if c not in (file_col, line_no_col) else F.col(c)
          for c in lines.columns])


def file_line_quality(lines: DataFrame, file_col: str = "file", line_col: str = "line",
                      arrived_col: str = "arrived_at") -> DataFrame:
    """Per file: lines, lines passing the three-field layout, failing ones, first and last arrival.

    The form alone decides: an integer too long for 64 bits is still an integer.
    """
    good = F.col(line_col).rlike(G.THREE_FIELDS)
    return lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(good).alias("n_good"),
        F.min(arrived_col).alias("first_arrival"),
        F.max(arrived_col).alias("last_arrival"),
    ).select(file_col, "n_lines", "n_good", (F.col("n_lines") - F.col("n_good")).alias("n_bad"),
             "first_arrival", "last_arrival")


def daily_readings(lines: DataFrame) -> DataFrame:
    """``day, n_lines, n_rejected`` and the statistics of the values, per day of arrival.

    Of a line delivered more than once only the first delivery counts. Lines that are not three
    well-formed fields are rejected; NaN values are counted as lines but enter no statistic. Lines are
    parsed first, so that only their numbers are shuffled.
    """
    parsed = flag_measurements(lines, "three_fields", keep=["file", "line_no", "arrived_at", "line_id"]).drop("id", "grp")
    once = dedupe_redelivered_lines(parsed.withColumn("value", F.when(F.col("well_formed") & ~F.isnan("value"), F.col("value"))))
    return once.groupBy(F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(~F.col("well_formed")).alias("n_rejected"), *stat_aggregates())
