"""K-means queries over ``points`` and the starting centroid sets in ``init_centroids``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import cluster as K
from stratum.sources.tables import read_table

MAIN_RUN = "k6"
MAIN_ROUNDS = 10
DEMO_RUN = "k3"
DEMO_ROUNDS = 20
ASSIGN_RUN = "k8"
SAMPLE_K = 6
SAMPLE_SEED = 777


def _points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "points")


def _centroids(spark: SparkSession, root: str, run: str) -> list[list[float]]:
    return K.centroid_list(read_table(spark, root, "init_centroids"), run)


def _run(spark: SparkSession, root: str, run: str = MAIN_RUN, rounds: int = MAIN_ROUNDS) -> K.KMeansResult:
    return K.kmeans(_points(spark, root), _centroids(spark, root, run), rounds, count_invalid=False)


def kmeans_job(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of each valid point after ten rounds from the k6 centroids."""
    return _run(spark, root).assignments.select("id", "cluster")


def kmeans_final_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Centroids after the tenth update of the k6 run."""
    return _run(spark, root).centroid_table(spark)


def convergence_trace(spark: SparkSession, root: str) -> DataFrame:
    """Variation of each round of the k6 run and its change."""
    return _run(spark, root).trace(spark)


def kmeans_k3(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of each valid point after twenty rounds from the k3 centroids."""
    return _run(spark, root, DEMO_RUN, DEMO_ROUNDS).assignments.select("id", "cluster")


def _all_centroids(spark: SparkSession, root: str) -> dict[str, list[list[float]]]:
    starts = read_table(spark, root, "init_centroids")
    runs = [r["run"] for r in starts.select("run").distinct().orderBy("run").collect()]
    return {run: K.centroid_list(starts, run) for run in runs}


def kmeans_elbow(spark: SparkSession, root: str) -> DataFrame:
    """Final variation and empty clusters of a ten-round run from each centroid set."""
    found = K.kmeans_variations(_points(spark, root), _all_centroids(spark, root), MAIN_ROUNDS)
    rows = [(run, len(sizes), float(variation), sizes.count(0)) for run, (variation, sizes) in found.items()]
    return spark.createDataFrame(rows, "run STRING, k INT, variation DOUBLE, n_empty INT")


def kmeans_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """How well a ten-round run from each centroid set separates its clusters."""
    starts = _all_centroids(spark, root)
    found = K.kmeans_silhouettes(_points(spark, root), starts, MAIN_ROUNDS)
    return spark.createDataFrame([(run, len(starts[run]), score) for run, score in found.items()], "run STRING, k INT, silhouette DOUBLE")


def kmeans_cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, variation, mean and greatest distance per non-empty cluster of the k6 run."""
    assigned = _run(spark, root).assignments
    dist = F.sqrt("dist_sq")
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dist_sq").alias("variation"),
        F.avg(dist).alias("mean_distance"), F.max(dist).alias("max_distance"))


def sample_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Six distinct valid points drawn with seed 777."""
    return K.sample_centroids(_points(spark, root), SAMPLE_K, SAMPLE_SEED)


def kmeans_sampled_start(spark: SparkSession, root: str) -> DataFrame:
    """Ten-round k-means with k = 6 started from six seeded random points."""
    points = _points(spark, root)
    drawn = K.sample_centroids(points, SAMPLE_K, SAMPLE_SEED).orderBy("cluster").collect()
    if len(drawn) < SAMPLE_K:
        raise ValueError(f"fewer than {SAMPLE_K} valid points to sample")
    start = [[float(x) for x in r["features"]] for r in drawn]
    return K.kmeans(points, start, MAIN_ROUNDS, count_invalid=False).assignments.select("id", "cluster")


def kmeans_any_start(spark: SparkSession, root: str) -> DataFrame:
    """Six clusters of low variation: Lloyd's rounds from k6 until no centroid moves.

    Lloyd's rounds never raise the within-cluster variation, so running to
    convergence is at least as good as any fixed number of rounds.
    """
    res = K.kmeans(_points(spark, root), _centroids(spark, root, MAIN_RUN), 100, tolerance=0.0,
                   count_invalid=False)
    return res.assignments.select("id", "cluster")


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Nearest k8 centroid and distance for each valid point."""
    return K.assign_clusters(_points(spark, root), _centroids(spark, root, ASSIGN_RUN))


def cluster_stats(spark: SparkSession, root: str) -> DataFrame:
    """Points and squared distances per cluster of one k8 assignment."""
    assigned = K.assign_expanded(K.expand_points(_points(spark, root)), _centroids(spark, root, ASSIGN_RUN))
    return K.cluster_stats(assigned)


def update_centroids(spark: SparkSession, root: str) -> DataFrame:
    """One update of the k8 centroids; empty clusters stay put."""
    return K.update_centroids(_points(spark, root), _centroids(spark, root, ASSIGN_RUN))


def invalid_points(spark: SparkSession, root: str) -> DataFrame:
    """Points k-means rejects, with the reason."""
    return K.invalid_points(_points(spark, root))


def kmeans_blobs_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How well the k6 run on labelled points finds their true kinds."""
    points = read_table(spark, root, "labelled_points")
    run = K.kmeans(points, _centroids(spark, root, MAIN_RUN), MAIN_ROUNDS, count_invalid=False)
    return K.label_agreement(points, run.assigned_against)


# DuckDB SQL: Lloyd's rounds unrolled into common table expressions.

def _kmeans_ctes(run: str, rounds: int, dims: int = K.DIMENSIONS, prefix: str = "") -> list[str]:
    dist = " + ".join(f"(p.features[{i}] - c.centroid[{i}]) * (p.features[{i}] - c.centroid[{i}])"
                      for i in range(1, dims + 1))
    means = ", ".join(f"avg(p.features[{i}])" for i in range(1, dims + 1))
    ctes = [f"{prefix}c0 AS (SELECT cluster, centroid FROM init_centroids WHERE run = '{run}')"]
    for r in range(rounds):
        ctes.append(
            f"{prefix}a{r} AS (SELECT id, cluster, d FROM (SELECT p.id, c.cluster, {dist} AS d "
            f"FROM pts p CROSS JOIN {prefix}c{r} c) q QUALIFY row_number() OVER (PARTITION BY id ORDER BY d, cluster) = 1)")
        ctes.append(
            f"{prefix}c{r + 1} AS (SELECT c.cluster, coalesce(m.centroid, c.centroid) AS centroid, "
            f"coalesce(m.n, 0)::BIGINT AS n FROM {prefix}c{r} c LEFT JOIN (SELECT a.cluster, [{means}] AS centroid, "
            f"count(*) AS n FROM {prefix}a{r} a JOIN pts p USING (id) GROUP BY a.cluster) m USING (cluster))")
    return ctes


VALID_POINTS_SQL = f"""SELECT id, features FROM points WHERE features IS NOT NULL AND len(features) = {K.DIMENSIONS}
 AND len(list_filter(features, lambda x: x IS NOT NULL AND NOT isnan(x))) = {K.DIMENSIONS}"""


def _with(ctes: list[str], tail: str) -> str:
    return "WITH pts AS (" + VALID_POINTS_SQL + "),\n" + ",\n".join(ctes) + "\n" + tail


KMEANS_JOB_SQL = _with(_kmeans_ctes(MAIN_RUN, MAIN_ROUNDS), f"SELECT id, cluster FROM a{MAIN_ROUNDS - 1}")
KMEANS_FINAL_CENTROIDS_SQL = _with(_kmeans_ctes(MAIN_RUN, MAIN_ROUNDS),
                                   f"SELECT cluster, centroid FROM c{MAIN_ROUNDS}")
CONVERGENCE_TRACE_SQL = _with(
    _kmeans_ctes(MAIN_RUN, MAIN_ROUNDS),
    "SELECT iteration, variation, variation - coalesce(lag(variation) OVER (ORDER BY iteration), 0.0) AS change FROM ("
    + " UNION ALL ".join(f"SELECT {r}::INTEGER AS iteration, sum(d) AS variation FROM a{r}"
                         for r in range(MAIN_ROUNDS)) + ")")
KMEANS_K3_SQL = _with(_kmeans_ctes(DEMO_RUN, DEMO_ROUNDS), f"SELECT id, cluster FROM a{DEMO_ROUNDS - 1}")
KMEANS_CLUSTER_SUMMARY_SQL = _with(
    _kmeans_ctes(MAIN_RUN, MAIN_ROUNDS),
    f"""SELECT cluster, count(*)::BIGINT AS n, sum(d) AS variation, avg(sqrt(d)) AS mean_distance,
 max(sqrt(d)) AS max_distance FROM a{MAIN_ROUNDS - 1} GROUP BY cluster""")
KMEANS_ELBOW_SQL = _with(
    [c for run in ("k3", "k6", "k8") for c in _kmeans_ctes(run, MAIN_ROUNDS, prefix=f"{run}_")],
    " UNION ALL ".join(
        f"""SELECT '{run}' AS run, (SELECT count(*) FROM {run}_c0)::INTEGER AS k,
 (SELECT sum(d) FROM {run}_a{MAIN_ROUNDS - 1}) AS variation,
 ((SELECT count(*) FROM {run}_c0) - (SELECT count(DISTINCT cluster) FROM {run}_a{MAIN_ROUNDS - 1}))::INTEGER AS n_empty"""
        for run in ("k3", "k6", "k8")))
KMEANS_SILHOUETTE_SQL = _with(
    [c for run in ("k3", "k6", "k8") for c in _kmeans_ctes(run, MAIN_ROUNDS, prefix=f"{run}_")]
    + ["labels AS (" + " UNION ALL ".join(f"SELECT '{run}' AS run, id, cluster FROM {run}_a{MAIN_ROUNDS - 1}" for run in ("k3", "k6", "k8")) + ")",
       "apart AS (SELECT p.id AS p, q.id AS q, list_distance(p.features, q.features) ** 2 AS d FROM pts p JOIN pts q ON p.id <> q.id)",
       """means AS (SELECT a.run, p, a.cluster = b.cluster AS own, avg(d) AS d FROM apart JOIN labels a ON a.id = p JOIN labels b ON b.id = q AND b.run = a.run
  GROUP BY a.run, p, a.cluster, b.cluster)""",
       """scores AS (SELECT run, p, min(d) FILTER (WHERE own) AS a, min(d) FILTER (WHERE NOT own) AS b FROM means GROUP BY run, p)"""],
    """SELECT run, k, silhouette FROM (SELECT run, count(DISTINCT cluster)::INTEGER AS k FROM init_centroids GROUP BY run)
 LEFT JOIN (SELECT run, CASE WHEN count(b) > 0 THEN avg(CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) END AS silhouette
  FROM scores GROUP BY run) USING (run)""")
ASSIGN_CLUSTERS_SQL = _with(_kmeans_ctes(ASSIGN_RUN, 1), "SELECT id, cluster, sqrt(d) AS distance FROM a0")
CLUSTER_STATS_SQL = _with(_kmeans_ctes(ASSIGN_RUN, 1),
                          "SELECT cluster, count(*)::BIGINT AS n, sum(d) AS variation FROM a0 GROUP BY cluster")
UPDATE_CENTROIDS_SQL = _with(_kmeans_ctes(ASSIGN_RUN, 1), "SELECT cluster, centroid, n FROM c1")
INVALID_POINTS_SQL = f"""SELECT id, CASE WHEN features IS NULL THEN 'null_vector'
 WHEN len(features) <> {K.DIMENSIONS} THEN 'wrong_length' ELSE 'null_element' END AS reason
 FROM points WHERE id NOT IN (SELECT id FROM ({VALID_POINTS_SQL}))"""
KMEANS_BLOBS_ACCURACY_SQL = _with(
    _kmeans_ctes(MAIN_RUN, MAIN_ROUNDS),
    f"""SELECT coalesce(sum(n), 0)::BIGINT AS n, coalesce(sum(most), 0)::BIGINT AS n_matching, (sum(most) / sum(n))::DOUBLE AS accuracy
 FROM (SELECT cluster, sum(n) AS n, max(n) AS most FROM (SELECT cluster, label, count(*) AS n FROM a{MAIN_ROUNDS - 1}
  JOIN labelled_points USING (id) WHERE label IS NOT NULL GROUP BY cluster, label) GROUP BY cluster)""").replace("FROM points", "FROM labelled_points")
