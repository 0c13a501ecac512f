"""Synthetic tables: independent of partitioning, with the promised ranges and shapes."""

import numpy as np
import pytest

from stratum.operators import cluster as K
from stratum.sources import generate


def test_measurements_do_not_depend_on_partitions(spark):
    a = generate.generate_measurements(spark, 2000, seed=5, num_partitions=1).collect()
    b = generate.generate_measurements(spark, 2000, seed=5, num_partitions=7).collect()
    assert a == b
    c = generate.generate_measurements(spark, 2000, seed=6).collect()
    assert a != c


def test_measurement_ranges(spark):
    rows = generate.generate_measurements(spark, 5000, seed=1).collect()
    ids = np.array([r["id"] for r in rows])
    grps = np.array([r["grp"] for r in rows])
    values = np.array([r["value"] for r in rows])
    assert ids.min() >= 0 and ids.max() <= 5000
    assert grps.min() >= 0 and grps.max() <= 50 and len(set(grps)) == 51
    assert values.min() >= 0.0 and values.max() < 1.0
    assert abs(values.mean() - 0.5) < 0.02


def test_key_values_are_padded_and_repeat(spark):
    df = generate.generate_key_values(spark, 3000, max_key=500, seed=2)
    rows = df.collect()
    assert all(len(r["key"]) == 10 and r["key"].isdigit() and r["value"] == "value_for_" + r["key"] for r in rows)
    assert 0 <= min(int(r["key"]) for r in rows) and max(int(r["key"]) for r in rows) <= 500
    assert df.select("key").distinct().count() < 3000


def test_blobs_spread_and_cluster(spark):
    df = generate.generate_blobs(spark, 3000, dims=2, centers=[[0.0, 0.0], [20.0, 0.0], [0.0, 20.0]], std=1.7)
    rows = df.collect()
    x = np.array([r["features"] for r in rows])
    labels = np.array([r["label"] for r in rows])
    assert labels.tolist()[:6] == [0, 1, 2, 0, 1, 2]
    assert x[labels == 1].mean(axis=0) == pytest.approx([20.0, 0.0], abs=0.2)
    assert x[labels == 0].std(axis=0) == pytest.approx([1.7, 1.7], rel=0.08)
    res = K.kmeans(df, [[1.0, 1.0], [19.0, 1.0], [1.0, 19.0]], iterations=5)
    got = {r["id"]: r["cluster"] for r in res.assignments.collect()}
    agree = sum(got[i] == labels[i] for i in range(len(labels))) / len(labels)
    assert agree > 0.99
