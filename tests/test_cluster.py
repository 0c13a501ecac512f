"""K-means against a plain NumPy Lloyd's loop, and its edge cases."""

import numpy as np
import pytest

from stratum.operators import cluster as K


def brute_kmeans(x, start, rounds):
    """Lloyd's rounds in NumPy: labels of the last assignment, centroids after the last update."""
    c = np.array(start, dtype=float)
    history = []
    labels = None
    for _ in range(rounds):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        labels = d.argmin(axis=1)
        history.append(d[np.arange(len(x)), labels].sum())
        new = c.copy()
        for j in range(len(c)):
            members = x[labels == j]
            if len(members):
                new[j] = members.mean(axis=0)
        c = new
    return labels, c, history


def blobs(n, dims, seed):
    rng = np.random.default_rng(seed)
    centres = rng.uniform(-10, 10, size=(3, dims))
    x = np.vstack([centres[i % 3] + rng.normal(0, 1.7, size=dims) for i in range(n)])
    return x


def points_df(spark, x):
    return spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                                 "id BIGINT, features ARRAY<DOUBLE>")


@pytest.mark.parametrize("dims,k", [(2, 3), (5, 4)])
def test_kmeans_matches_numpy(spark, dims, k):
    x = blobs(300, dims, seed=dims)
    start = x[[3, 50, 101, 200][:k]].tolist()
    res = K.kmeans(points_df(spark, x).repartition(4), start, iterations=6)
    labels, centroids, history = brute_kmeans(x, start, 6)
    got = {r["id"]: r["cluster"] for r in res.assignments.collect()}
    assert [got[i] for i in range(len(x))] == labels.tolist()
    assert np.allclose(np.array(res.centroids), centroids)
    assert np.allclose([v for _, v, _ in res.history], history)


def test_variation_never_rises(spark):
    x = blobs(400, 3, seed=11)
    res = K.kmeans(points_df(spark, x), x[:5].tolist(), iterations=8)
    variation = [v for _, v, _ in res.history]
    assert all(b <= a + 1e-9 for a, b in zip(variation, variation[1:]))
    trace = [tuple(r) for r in res.trace(spark).orderBy("iteration").collect()]
    assert trace[0][2] == pytest.approx(trace[0][1])
    assert trace[1][2] == pytest.approx(trace[1][1] - trace[0][1])


def test_empty_cluster_keeps_its_centroid_and_ties_go_low(spark):
    x = np.array([[0.0, 0.0], [1.0, 0.0], [0.5, 0.0]])
    # Centroid 2 is far away and gets no point; (0.5, 0) is equally far from 0 and 1.
    start = [[0.0, 0.0], [1.0, 0.0], [100.0, 100.0]]
    assigned = {r["id"]: r["cluster"] for r in K.assign_expanded(K.expand_points(points_df(spark, x), 2),
                                                                start).collect()}
    assert assigned == {0: 0, 1: 1, 2: 0}
    res = K.kmeans(points_df(spark, x), start, iterations=1)
    assert res.centroids[2] == [100.0, 100.0]
    assert res.centroids[0] == [0.25, 0.0]


def test_invalid_points_are_rejected_with_a_reason(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0])]
    df = spark.createDataFrame(rows, "id BIGINT, features ARRAY<DOUBLE>")
    got = {r["id"]: r["reason"] for r in K.invalid_points(df, dims=2).collect()}
    assert got == {2: "wrong_length", 3: "null_vector", 4: "null_element", 5: "null_element"}
    assert [r["id"] for r in K.valid_points(df, dims=2).collect()] == [1]


def test_sampled_centroids_are_exact_and_independent_of_partitioning(spark):
    x = blobs(200, 2, seed=3)
    one = K.sample_centroids(points_df(spark, x).repartition(1), 5, seed=777, dims=2).orderBy("cluster").collect()
    many = K.sample_centroids(points_df(spark, x).repartition(7), 5, seed=777, dims=2).orderBy("cluster").collect()
    assert [r["id"] for r in one] == [r["id"] for r in many]
    assert len({r["id"] for r in one}) == 5
    other = K.sample_centroids(points_df(spark, x), 5, seed=778, dims=2).collect()
    assert {r["id"] for r in other} != {r["id"] for r in one}


def test_sampling_more_points_than_exist_fails(spark):
    x = blobs(3, 2, seed=1)
    with pytest.raises(ValueError, match="fewer than 4"):
        K.sample_centroids(points_df(spark, x), 4, dims=2).collect()


def test_update_centroids_reports_sizes(spark):
    x = np.array([[0.0, 0.0], [2.0, 0.0], [10.0, 10.0]])
    got = {r["cluster"]: (r["centroid"], r["n"]) for r in
           K.update_centroids(points_df(spark, x), [[0.0, 0.0], [10.0, 10.0], [50.0, 50.0]], dims=2).collect()}
    assert got == {0: ([1.0, 0.0], 2), 1: ([10.0, 10.0], 1), 2: ([50.0, 50.0], 0)}


def test_batch_path_for_large_centroid_sets_matches_numpy(spark):
    x = blobs(300, 4, seed=9)
    start = x[[1, 60, 120, 250]].tolist() + [[500.0] * 4]
    res = K.kmeans(points_df(spark, x).repartition(3), start, iterations=5)
    labels, centroids, history = brute_kmeans(x, start, 5)
    got = {r["id"]: r["cluster"] for r in res.assignments.collect()}
    assert [got[i] for i in range(len(x))] == labels.tolist()
    assert np.allclose(np.array(res.centroids), centroids)
    assert np.allclose([v for _, v, _ in res.history], history)
    assert res.centroids[4] == [500.0] * 4
    upd = {r["cluster"]: r["n"] for r in K.update_centroids(points_df(spark, x), start, dims=4).collect()}
    assert upd[4] == 0 and sum(upd.values()) == len(x)


def test_centroid_sets_beyond_the_broadcast_limit_are_refused(spark, monkeypatch):
    monkeypatch.setattr(K, "BROADCAST_LIMIT", 5)
    x = blobs(20, 2, seed=4)
    with pytest.raises(ValueError, match="broadcast limit"):
        K.kmeans(points_df(spark, x), x[:3].tolist(), iterations=1)


def test_silhouettes_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(at, 1, (n, 2)) for at, n in ((0, 30), (6, 20), (9, 10))] + [[[500.0, 500.0]]])
    points = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)] + [(99, None)], "id BIGINT, features ARRAY<DOUBLE>")
    starts = {"four": [[0.0, 0.0], [6.0, 6.0], [9.0, 9.0], [400.0, 400.0]], "empty": [[0.0, 0.0], [-900.0, 0.0], [300.0, 300.0]],
              "one": [[1.0, 1.0]], "idle": [[0.0, 0.0], [9e9, 9e9]]}
    got = K.kmeans_silhouettes(points, starts, 3)
    apart = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    for run in ("four", "empty"):
        label = np.array([r["cluster"] for r in K.kmeans(points, starts[run], 3).assignments.orderBy("id").collect()])
        scores = []
        for i in range(len(x)):
            others = (label == label[i]) & (np.arange(len(x)) != i)
            a = apart[i, others].mean() if others.any() else None
            b = min(apart[i, label == c].mean() for c in set(label) - {label[i]})
            scores.append(0 if a is None else (b - a) / max(a, b))
        assert got[run] == pytest.approx(np.mean(scores), abs=1e-9)
    assert got["one"] is None and got["idle"] is None
