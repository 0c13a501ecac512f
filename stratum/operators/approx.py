"""One-pass sketches: quantiles, distinct counts and heavy keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.stats import valid_values

DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def approx_quantiles(df: DataFrame, value: str = "value", probabilities: Sequence[float] = DECILES,
                     accuracy: int = 10_000) -> DataFrame:
    """``p, value`` for each probability, from one Greenwald-Khanna sketch per task.

    The rank error is at most ``N / accuracy``; each value returned is present
    in the data.
    """
    probs = [float(p) for p in probabilities]
    sketch = F.percentile_approx(F.col(value), probs, accuracy)
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), sketch.alias("value"))
    return valid_values(df, value).select(F.inline(pairs)).select(
        F.col("p").cast("double").alias("p"), F.col("value").cast("double").alias("value"))


def approx_median_per_group(df: DataFrame, group: str = "grp", value: str = "value",
                            accuracy: int = 1000) -> DataFrame:
    """``grp, median`` per non-null group, within a rank error of ``n / accuracy``."""
    rows = valid_values(df, value).where(F.col(group).isNotNull())
    return rows.groupBy(group).agg(F.percentile_approx(F.col(value), 0.5, accuracy).alias("median"))


def approx_distinct_keys(df: DataFrame, key: str = "key", lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of the distinct non-null keys beside the exact row count.

    Each task builds one DataSketches HLL sketch of ``2 ** lg_config_k``
    registers, held in a single binary buffer, and the sketches are merged
    after one small exchange. With the default 16 the relative standard error
    is about 0.4%, so a 2% error bound lies nearly five standard errors away.
    """
    # The sketch skips empty strings, so every key gets a constant first letter.
    sketch = F.hll_sketch_agg(F.concat(F.lit("k"), F.col(key)), lg_config_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias("n_keys_estimate"),
                  F.count(F.lit(1)).alias("n_rows"))


def approx_heavy_keys(df: DataFrame, key: str = "key", share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their estimated count.

    Each task keeps a frequent-items sketch of ``100 / share`` keys, and only the
    sketches are exchanged. An estimate is never too low, and too high by at most
    a twentieth of ``share`` of all rows, so no heavy key is missed.
    """
    sketch = F.expr(f"approx_top_k(`{key}`, {math.ceil(2 / share)}, {math.ceil(100 / share)})")
    found = df.agg(F.count(F.lit(1)).alias("total"), sketch.alias("top")).select("total", F.inline("top"))
    return found.where(F.col("item").isNotNull() & (F.col("count") >= F.lit(share) * F.col("total"))).select(
        F.col("item").alias(key), F.col("count").cast("double").alias("n_estimate"))
