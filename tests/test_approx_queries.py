"""Queries without an exact answer, checked against brute force over the real tables."""

import bisect
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stratum.operators import cluster as K
from stratum.plans import clustering, measurements
from stratum.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


def _valid_values(spark, root):
    rows = read_table(spark, root, "measurements").select("grp", "value").collect()
    return [(g, v) for g, v in rows if v is not None and not math.isnan(v)]


def _rank_ok(ordered, value, target, tol):
    """Whether some position of ``value`` in the sorted list lies within ``tol`` of ``target``."""
    first = bisect.bisect_left(ordered, value) + 1
    last = bisect.bisect_right(ordered, value)
    return last >= first and first <= target + tol and last >= target - tol


@pytest.mark.parametrize("scale", SCALES)
def test_deciles_lie_within_the_rank_error(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    ordered = sorted(v for _, v in _valid_values(spark, root))
    n = len(ordered)
    got = sorted((r["p"], r["value"]) for r in measurements.approx_quantiles(spark, root).collect())
    assert [p for p, _ in got] == pytest.approx([0.1 * i for i in range(1, 10)])
    assert all(a[1] <= b[1] for a, b in zip(got, got[1:]))
    for p, value in got:
        assert _rank_ok(ordered, value, math.ceil(p * n), 0.001 * n), (p, value)


@pytest.mark.parametrize("scale", SCALES)
def test_group_medians_lie_within_the_rank_error(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    per_group = defaultdict(list)
    for g, v in _valid_values(spark, root):
        if g is not None:
            per_group[g].append(v)
    got = {r["grp"]: r["median"] for r in measurements.approx_median_per_group(spark, root).collect()}
    assert set(got) == set(per_group)
    for g, values in per_group.items():
        ordered = sorted(values)
        n = len(ordered)
        assert _rank_ok(ordered, got[g], math.ceil(n / 2), max(1, 0.01 * n)), g


def _variation(points, labels):
    """Sum of squared distances of points to the mean of their own cluster."""
    members = defaultdict(list)
    for pid, c in labels.items():
        members[c].append(points[pid])
    total = 0.0
    for rows in members.values():
        mean = [sum(col) / len(rows) for col in zip(*rows)]
        total += sum(sum((a - b) ** 2 for a, b in zip(r, mean)) for r in rows)
    return total


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_any_start_is_at_least_as_good_as_ten_rounds(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    valid = K.valid_points(read_table(spark, root, "points")).collect()
    points = {r["id"]: list(r["features"]) for r in valid}
    best = {r["id"]: r["cluster"] for r in clustering.kmeans_any_start(spark, root).collect()}
    ten = {r["id"]: r["cluster"] for r in clustering.kmeans_job(spark, root).collect()}
    assert set(best) == set(points) and set(best.values()) <= set(range(6))
    assert _variation(points, best) <= 1.05 * _variation(points, ten)


def test_sampled_centroids_ignore_partitioning_and_row_order(spark, data_dir):
    points = read_table(spark, os.path.join(data_dir, "sf0.01"), "points")
    a = K.sample_centroids(points, 6, 777).orderBy("cluster").collect()
    b = K.sample_centroids(points.repartition(5).orderBy(F.rand(3)), 6, 777).orderBy("cluster").collect()
    assert [(r["cluster"], r["id"]) for r in a] == [(r["cluster"], r["id"]) for r in b]
    assert [r["cluster"] for r in a] == list(range(6)) and len({r["id"] for r in a}) == 6
    valid = {r["id"] for r in K.valid_points(points).select("id").collect()}
    assert {r["id"] for r in a} <= valid


def test_heavy_keys_of_a_small_table(spark):
    from stratum.operators.approx import approx_heavy_keys

    keys = ["a"] * 50 + [""] * 30 + [None] * 40 + [f"k{i}" for i in range(880)]
    got = approx_heavy_keys(spark.createDataFrame([(k,) for k in keys], "key STRING"), share=0.02)
    assert sorted(tuple(r) for r in got.collect()) == [("", 30.0), ("a", 50.0)]


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_keys_follow_the_share_rules(spark, data_dir, scale):
    from collections import Counter

    from stratum.plans import keys

    root = os.path.join(data_dir, scale)
    counts = Counter(r["key"] for r in read_table(spark, root, "keyed_records").select("key").collect())
    n = sum(counts.values())
    got = {r["key"]: r["n_estimate"] for r in keys.approx_heavy_keys(spark, root).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(est - counts[k]) <= 0.001 * n for k, est in got.items())
