"""Reproducible synthetic tables built on the executors.

Every random number is a function of the seed, a stream name and the row id:
the first 13 hex digits of ``md5("<seed>:<stream>:<id>")`` divided by 2^52
give a uniform on [0, 1). The same rows come out whatever the number of
partitions or executors, and a lost task recomputes exactly what it had.
Rows come from ``spark.range``, so a table of any size is generated in
parallel without passing through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TWO_TO_52 = float(2 ** 52)


def uniform(seed: int, stream: str, row_id: Column) -> Column:
    """A uniform double on [0, 1) determined by the seed, the stream name and the row id."""
    text = F.concat(F.lit(f"{int(seed)}:{stream}:"), row_id.cast("string"))
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("double") / F.lit(TWO_TO_52)


def uniform_int(seed: int, stream: str, row_id: Column, low: int, high: int) -> Column:
    """A uniform integer on [low, high], both ends included."""
    span = int(high) - int(low) + 1
    return (F.lit(int(low)) + F.floor(uniform(seed, stream, row_id) * F.lit(span))).cast("bigint")


def normal(seed: int, stream: str, row_id: Column) -> Column:
    """A standard normal from two uniforms by the Box-Muller transform."""
    u1 = F.lit(1.0) - uniform(seed, f"{stream}:a", row_id)
    u2 = uniform(seed, f"{stream}:b", row_id)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def generate_measurements(spark: SparkSession, n: int = 1000, seed: int = 0,
                          num_partitions: int | None = None) -> DataFrame:
    """``id, grp, value`` rows: id uniform on 0..n, group on 0..max(10, n // 100), value on [0, 1)."""
    rows = spark.range(0, n, 1, num_partitions)
    rid = F.col("id")
    max_group = max(10, n // 100)
    return rows.select(
        uniform_int(seed, "id", rid, 0, n).alias("id"),
        uniform_int(seed, "grp", rid, 0, max_group).alias("grp"),
        uniform(seed, "value", rid).alias("value"),
    )


def generate_key_values(spark: SparkSession, n: int = 10_000_000, max_key: int = 1_000_000, seed: int = 0,
                        num_partitions: int | None = None) -> DataFrame:
    """``key, value`` rows: key uniform on 0..max_key padded to ten digits, value ``value_for_<key>``."""
    rows = spark.range(0, n, 1, num_partitions)
    key = F.format_string("%010d", uniform_int(seed, "key", F.col("id"), 0, max_key))
    return rows.select(key.alias("key")).select("key", F.concat(F.lit("value_for_"), F.col("key")).alias("value"))


def generate_blobs(spark: SparkSession, n: int, dims: int = 2, centers: int | Sequence[Sequence[float]] = 3,
                   std: float = 1.7, seed: int = 2122, box: tuple[float, float] = (-10.0, 10.0),
                   num_partitions: int | None = None) -> DataFrame:
    """``id, label, features``: Gaussian blobs around random or given centres.

    Row ``i`` belongs to blob ``i mod k``, so the rows come unshuffled by
    blob, and the true label is kept beside the features. Random centres are
    uniform in ``box`` in every dimension.
    """
    if isinstance(centers, int):
        k = centers
        lo, hi = box
        centre_of = [[F.lit(lo) + F.lit(hi - lo) * uniform(seed, f"centre:{j}:{d}", F.lit(0))
                      for d in range(dims)] for j in range(k)]
    else:
        k = len(centers)
        centre_of = [[F.lit(float(x)) for x in c] for c in centers]
    rows = spark.range(0, n, 1, num_partitions)
    rid = F.col("id")
    label = (rid % F.lit(k)).cast("int")
    coords = []
    for d in range(dims):
        centre = F.lit(None).cast("double")
        for j in range(k):
            centre = F.when(label == j, centre_of[j][d]).otherwise(centre)
        coords.append(centre + F.lit(float(std)) * normal(seed, f"x{d}", rid))
    return rows.select(rid.alias("id"), label.alias("label"), F.array(*coords).alias("features"))
