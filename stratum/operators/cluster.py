"""Lloyd's k-means over a table of points with array features.

The points are validated once, expanded into one double column per dimension
and persisted. In every round the centroids are broadcast as one array and Arrow
batches of points are matched with NumPy; each batch yields a count, squared
distances and sums per cluster, which one small aggregate adds up. Only O(k * d)
numbers cross to the driver, and labels stay on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.vectors import dimension_columns

DIMENSIONS = 16


def invalid_reason(features: Column, dims: int = DIMENSIONS) -> Column:
    """Why a feature vector cannot be clustered, or null when it can."""
    bad_element = F.exists(features, lambda x: x.isNull() | F.isnan(x))
    return (F.when(features.isNull(), F.lit("null_vector"))
            .when(F.size(features) != dims, F.lit("wrong_length"))
            .when(bad_element, F.lit("null_element")))


def valid_points(points: DataFrame, dims: int = DIMENSIONS, features: str = "features") -> DataFrame:
    """Points with a non-null vector of exactly ``dims`` elements, none null or NaN."""
    return points.where(invalid_reason(F.col(features), dims).isNull())


def invalid_points(points: DataFrame, dims: int = DIMENSIONS, id_col: str = "id",
                   features: str = "features") -> DataFrame:
    """``id, reason`` for each point that must be rejected."""
    reason = invalid_reason(F.col(features), dims)
    return points.select(id_col, reason.alias("reason")).where(F.col("reason").isNotNull())


def expand_points(points: DataFrame, dims: int = DIMENSIONS, id_col: str = "id",
                  features: str = "features") -> DataFrame:
    """Valid points as ``id, x0 .. x{dims-1}`` double columns."""
    f = F.col(features)
    return valid_points(points, dims, features).select(
        F.col(id_col).alias("id"), *[f[i].cast("double").alias(c)
                                     for i, c in enumerate(dimension_columns(dims))])


def centroid_list(init_centroids: DataFrame, run: str | None = None) -> list[list[float]]:
    """Centroids of one named run, ordered by cluster number, as Python lists.

    The table of starting centroids is small by nature (k rows of d numbers).
    """
    df = init_centroids if run is None else init_centroids.where(F.col("run") == run)
    rows = df.select("cluster", "centroid").distinct().orderBy("cluster").collect()
    numbers = [r["cluster"] for r in rows]
    if numbers != list(range(len(rows))):
        raise ValueError(f"centroid numbers of run {run!r} must be 0..k-1, got {numbers}")
    return [[float(x) for x in r["centroid"]] for r in rows]


# The broadcast centroid array is held whole by every executor: at most this
# many numbers (256 MiB of doubles).
BROADCAST_LIMIT = 32 * 1024 * 1024


def batch_nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre and squared distance for each row of ``x``; ties go to the lowest number.

    Squared differences are added in dimension order.
    """
    best = np.full(len(x), np.inf)
    label = np.zeros(len(x), dtype=np.int32)
    for j, centre in enumerate(centres):
        diff = x - centre
        sq = diff * diff
        d = sq[:, 0].copy()
        for i in range(1, sq.shape[1]):
            d += sq[:, i]
        closer = d < best
        best = np.where(closer, d, best)
        label = np.where(closer, j, label)
    return label, best


Centroids = Sequence[Sequence[float]]


def _broadcast(expanded: DataFrame, sets: Sequence[Centroids]):
    size = sum(len(centroids) * len(centroids[0]) for centroids in sets)
    if size > BROADCAST_LIMIT:
        raise ValueError(f"{size} centroid numbers exceed the broadcast limit of {BROADCAST_LIMIT}")
    return expanded.sparkSession.sparkContext.broadcast([np.asarray(centroids, dtype=float) for centroids in sets])


def assign_expanded(expanded: DataFrame, centroids: Sequence[Sequence[float]]) -> DataFrame:
    """``id, cluster, dist_sq`` of each expanded point against the centroids."""
    names = [c for c in expanded.columns if c != "id"]
    shared = _broadcast(expanded, [centroids])

    def assign(batches):
        [centres] = shared.value
        for pdf in batches:
            label, best = batch_nearest(pdf[names].to_numpy(dtype=float), centres)
            yield pd.DataFrame({"id": pdf["id"], "cluster": label, "dist_sq": best})

    return expanded.mapInPandas(assign, f"id {expanded.schema['id'].dataType.simpleString()}, cluster INT, dist_sq DOUBLE")


def assign_clusters(points: DataFrame, centroids: Sequence[Sequence[float]],
                    dims: int = DIMENSIONS) -> DataFrame:
    """``id, cluster, distance``: nearest centroid by Euclidean distance, ties to the lowest number."""
    assigned = assign_expanded(expand_points(points, dims), centroids)
    return assigned.select("id", "cluster", F.sqrt("dist_sq").alias("distance"))


def cluster_stats(assigned: DataFrame) -> DataFrame:
    """``cluster, n, variation`` from an assignment with ``dist_sq``."""
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                           F.sum("dist_sq").alias("variation"))


def _round_table(expanded: DataFrame, shared) -> DataFrame:
    """``run, cluster, n, variation, x0..`` (the mean of each dimension) per non-empty cluster of each broadcast set."""
    dims = [c for c in expanded.columns if c != "id"]

    def partial_sums(batches):
        for pdf in batches:
            x = pdf[dims].to_numpy(dtype=float)
            for run, centres in enumerate(shared.value):
                k = len(centres)
                label, best = batch_nearest(x, centres)
                n = np.bincount(label, minlength=k)
                variation = np.bincount(label, weights=best, minlength=k)
                sums = np.stack([np.bincount(label, weights=column, minlength=k) for column in x.T], axis=1)
                found = n > 0
                out = {"run": np.full(found.sum(), run, np.int32), "cluster": np.arange(k, dtype=np.int32)[found],
                       "n": n[found], "variation": variation[found]}
                out.update({c: sums[found, i] for i, c in enumerate(dims)})
                yield pd.DataFrame(out)

    schema = "run INT, cluster INT, n BIGINT, variation DOUBLE, " + ", ".join(f"{c} DOUBLE" for c in dims)
    partials = expanded.mapInPandas(partial_sums, schema)
    return partials.groupBy("run", "cluster").agg(
        F.sum("n").alias("n"), F.sum("variation").alias("variation"),
        *[(F.sum(c) / F.sum("n")).alias(c) for c in dims])


def _round_aggregate(expanded: DataFrame, sets: Sequence[Centroids]) -> list[list]:
    """The rows of one round for each centroid set, from one pass over the points."""
    shared = _broadcast(expanded, sets)
    try:
        rows = _round_table(expanded, shared).collect()
    finally:
        shared.destroy()
    return [[r for r in rows if r["run"] == run] for run in range(len(sets))]


def _updated(centroids: Sequence[Sequence[float]], rows: list, dims: list[str]) -> list[list[float]]:
    new = [list(c) for c in centroids]
    for r in rows:
        if r["n"] > 0:
            new[r["cluster"]] = [float(r[c]) for c in dims]
    return new


def update_centroids(points: DataFrame, centroids: Sequence[Sequence[float]],
                     dims: int = DIMENSIONS) -> DataFrame:
    """One update: ``cluster, centroid, n``; an empty cluster keeps its centroid."""
    names = dimension_columns(dims)
    expanded = expand_points(points, dims)
    means = _round_table(expanded, _broadcast(expanded, [centroids])).select(
        "cluster", "n", F.array(*[F.col(c) for c in names]).alias("centroid"))
    spark = points.sparkSession
    start = spark.createDataFrame([(j, [float(x) for x in c]) for j, c in enumerate(centroids)],
                                  "cluster INT, start ARRAY<DOUBLE>")
    return start.join(means, "cluster", "left").select(
        "cluster", F.coalesce(F.col("centroid"), F.col("start")).alias("centroid"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


@dataclass
class KMeansResult:
    """What a k-means run delivers.

    ``assignments`` holds ``id, cluster, dist_sq`` from the last round's
    assignment, made against ``assigned_against`` before the last update;
    ``centroids`` are the positions after that update; ``history`` holds one
    ``(iteration, variation, sizes)`` entry per round.
    """

    assignments: DataFrame
    centroids: list[list[float]]
    assigned_against: list[list[float]]
    history: list[tuple[int, float, list[int]]] = field(default_factory=list)
    n_invalid: int = 0

    def trace(self, spark: SparkSession) -> DataFrame:
        """``iteration, variation, change`` with the change from the previous round."""
        return convergence_trace(spark.createDataFrame(
            [(i, float(v)) for i, v, _ in self.history], "iteration INT, variation DOUBLE"))

    def centroid_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(j, c) for j, c in enumerate(self.centroids)],
                                     "cluster INT, centroid ARRAY<DOUBLE>")


def convergence_trace(history: DataFrame) -> DataFrame:
    """Variation per iteration and its change; the first change equals the first variation."""
    w = Window.orderBy("iteration")
    return history.select("iteration", "variation",
                          (F.col("variation") - F.lag("variation", 1, 0.0).over(w)).alias("change"))


def _lloyd(expanded: DataFrame, starts: Sequence[Centroids], iterations: int, tolerance: float | None = None):
    """Rounds of Lloyd's method for several centroid sets at once.

    Returns the centroids, those before the last update, and the history of each set.
    """
    names = [c for c in expanded.columns if c != "id"]
    current = previous = [[list(c) for c in start] for start in starts]
    histories: list[list[tuple[int, float, list[int]]]] = [[] for _ in starts]
    for it in range(iterations):
        found = _round_aggregate(expanded, current)
        for centroids, rows, history in zip(current, found, histories):
            sizes = [0] * len(centroids)
            for r in rows:
                sizes[r["cluster"]] = int(r["n"])
            history.append((it, sum(float(r["variation"] or 0.0) for r in rows), sizes))
        previous, current = current, [_updated(centroids, rows, names) for centroids, rows in zip(current, found)]
        if tolerance is not None:
            if max(abs(a - b) for p, c in zip(previous, current) for q, d in zip(p, c) for a, b in zip(q, d)) <= tolerance:
                break
    return current, previous, histories


def _checked_start(centroids: Centroids, dims: int | None) -> list[list[float]]:
    start = [[float(x) for x in c] for c in centroids]
    if not start:
        raise ValueError("at least one centroid is needed")
    if any(len(c) != (dims or len(start[0])) for c in start):
        raise ValueError("every centroid needs the same number of dimensions")
    return start


def _prepared(points: DataFrame, dims: int, partitions: int | None) -> DataFrame:
    expanded = expand_points(points, dims)
    return (expanded.repartition(partitions) if partitions else expanded).persist(StorageLevel.MEMORY_AND_DISK)


def kmeans(points: DataFrame, centroids: Sequence[Sequence[float]], iterations: int = 100,
           dims: int | None = None, tolerance: float | None = None,
           count_invalid: bool = True, partitions: int | None = None) -> KMeansResult:
    """Lloyd's k-means from the given starting centroids.

    Runs exactly ``iterations`` rounds of assignment then update, unless
    ``tolerance`` is set, in which case it stops after the first round whose
    update moves no centroid by more than ``tolerance`` in any coordinate.
    Points that are null, ragged or hold null or NaN elements are left out and
    counted. A cluster that receives no point keeps its centroid. ``partitions``
    spreads the points once before the rounds, for input that comes in fewer
    pieces than there are cores.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    start = _checked_start(centroids, dims)
    dims = len(start[0])
    expanded = _prepared(points, dims, partitions)
    try:
        n_invalid = invalid_points(points, dims).count() if count_invalid else 0
        [current], [previous], [history] = _lloyd(expanded, [start], iterations, tolerance)
    finally:
        expanded.unpersist()
    assignments = assign_expanded(expand_points(points, dims), previous)
    return KMeansResult(assignments, current, previous, history, n_invalid)


def kmeans_variations(points: DataFrame, starts: Mapping[str, Centroids], iterations: int,
                      partitions: int | None = None) -> dict[str, tuple[float, list[int]]]:
    """The total variation and cluster sizes of the last round from each of several starting sets.

    The points are prepared once, and each round reads them once for all sets.
    """
    sets = {run: _checked_start(centroids, None) for run, centroids in starts.items()}
    expanded = _prepared(points, len(next(iter(sets.values()))[0]), partitions)
    try:
        _, _, histories = _lloyd(expanded, list(sets.values()), iterations)
    finally:
        expanded.unpersist()
    return {run: history[-1][1:] for run, history in zip(sets, histories)}


def kmeans_silhouettes(points: DataFrame, starts: Mapping[str, Centroids], iterations: int,
                       partitions: int | None = None) -> dict[str, float | None]:
    """The mean silhouette of the last round's clusters from each of several starting sets.

    A point's silhouette compares the mean squared distance to its own cluster's other points, a, with the
    least such mean over the other clusters, b: (b - a) / max(a, b), or 0 for a point that is alone. The mean
    squared distance to a cluster is that to its centre plus the cluster's own spread, so points are never
    paired. None where fewer than two clusters have points.
    """
    sets = {run: _checked_start(centroids, None) for run, centroids in starts.items()}
    expanded = _prepared(points, len(next(iter(sets.values()))[0]), partitions)
    names = [c for c in expanded.columns if c != "id"]
    try:
        centres, previous, histories = _lloyd(expanded, list(sets.values()), iterations)
        found = [np.flatnonzero(history[-1][2]) for history in histories]
        sizes = [np.asarray(history[-1][2], dtype=float)[some] for history, some in zip(histories, found)]
        # Without its empty clusters, each set labels every point as before.
        labelling = [np.asarray(c, dtype=float)[some] for c, some in zip(previous, found)]
        means = [np.asarray(c, dtype=float)[some] for c, some in zip(centres, found)]

        def totals(measure) -> list[np.ndarray]:
            def run(batches):
                for pdf in batches:
                    x = pdf[names].to_numpy(dtype=float)
                    for i, (near, mean) in enumerate(zip(labelling, means)):
                        if len(near):
                            label, _ = batch_nearest(x, near)
                            apart = np.stack([((x - centre) ** 2).sum(axis=1) for centre in mean], axis=1)
                            sums = np.bincount(label, weights=measure(i, label, apart), minlength=len(near))
                            yield pd.DataFrame({"run": i, "cluster": np.arange(len(near)), "total": sums})

            rows = expanded.mapInPandas(run, "run INT, cluster INT, total DOUBLE").groupBy("run", "cluster").agg(F.sum("total").alias("total")).collect()
            result = [np.zeros(len(near)) for near in labelling]
            for r in rows:
                result[r["run"]][r["cluster"]] = r["total"]
            return result

        spreads = [total / n for total, n in zip(totals(lambda i, label, apart: apart[np.arange(len(label)), label]), sizes)]

        def silhouettes(i, label, apart):
            if len(sizes[i]) < 2:
                return np.zeros(len(label))
            rows, n = np.arange(len(label)), sizes[i][label]
            distance = apart + spreads[i]
            own = distance[rows, label] * n / np.maximum(n - 1, 1)
            distance[rows, label] = np.inf
            other = distance.min(axis=1)
            most = np.maximum(own, other)
            return np.where((n > 1) & (most > 0), (other - own) / np.where(most > 0, most, 1), 0)

        scores = totals(silhouettes)
    finally:
        expanded.unpersist()
    return {run: float(score.sum() / n.sum()) if len(n) > 1 else None for run, score, n in zip(sets, scores, sizes)}


def label_agreement(points: DataFrame, centroids: Centroids, label: str = "label") -> DataFrame:
    """``n, n_matching, accuracy`` of the clusters of given centroids against known labels.

    A valid point matches when its label is the most frequent one of its cluster. Points without a label
    don't count, and which of several equally frequent labels is taken makes no difference. ``accuracy`` is
    null where no point has a label.
    """
    expanded = expand_points(points, len(centroids[0]), id_col=label)
    counts = assign_expanded(expanded, centroids).where("id IS NOT NULL").groupBy("cluster", "id").agg(F.count(F.lit(1)).alias("n"))
    per_cluster = counts.groupBy("cluster").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    n, matching = (F.coalesce(F.sum(c), F.lit(0).cast("bigint")) for c in ("n", "most"))
    return per_cluster.agg(n.alias("n"), matching.alias("n_matching"), F.try_divide(F.sum("most"), F.sum("n")).alias("accuracy"))


def sample_centroids(points: DataFrame, k: int, seed: int = 777, dims: int = DIMENSIONS) -> DataFrame:
    """``cluster, id, features`` of exactly ``k`` distinct valid points drawn with a seed.

    Points are ranked by a 64-bit hash of the seed and their id, a random
    permutation that does not depend on partitioning or row order, and the first
    ``k`` are taken (a top-k per task, then a merge of at most k rows per task).
    Raises when there are fewer than ``k`` valid points.
    """
    order = [F.xxhash64(F.lit(int(seed)), F.col("id")), F.col("id")]
    top = valid_points(points, dims).select("id", "features", *[o.alias(f"_o{i}") for i, o in enumerate(order)]) \
        .orderBy("_o0", "_o1").limit(k)
    rank = F.row_number().over(Window.orderBy("_o0", "_o1")) - 1
    if top.count() < k:
        raise ValueError(f"fewer than {k} valid points to sample")
    return top.select(rank.cast("int").alias("cluster"), "id", "features")
