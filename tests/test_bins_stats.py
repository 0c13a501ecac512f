"""Bins, statistics, the profile, the histogram median and mergeable summaries."""

import math

import pytest
from pyspark.sql import functions as F

from stratum.functions.bins import edge_bin, width_bin
from stratum.operators import histogram, stats

NAN = float("nan")
SCHEMA = "id BIGINT, grp BIGINT, value DOUBLE"


def readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_edge_bins_are_comparisons_with_closed_top(spark):
    values = [-0.5, 0.0, 0.19999, 0.2, 0.6, 0.79, 0.8, 1.0, 1.0000001, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    got = [r[0] for r in df.select(edge_bin(F.col("v"))).collect()]
    # 0.6 sits on an edge: bin 4, where floor(0.6 / 0.2) + 1 would give 3; 1.0 stays in bin 5.
    assert got == [0, 1, 1, 2, 4, 4, 5, 5, 6, 6]


def test_width_bins_use_float_division_and_clamp(spark):
    values = [-3.0, 0.0, 0.3, 0.6, 0.7, 0.99, 1.0, 2.5]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    open_top = [r[0] for r in df.select(width_bin(F.col("v"))).collect()]
    closed = [r[0] for r in df.select(width_bin(F.col("v"), close_top=True)).collect()]
    # 0.3 / 0.1 is 2.999..., so bin 2; exactly 1.0 escapes the clamp into bin 10 unless closed.
    assert open_top == [0, 0, 2, 5, 6, 9, 10, 9]
    assert closed == [0, 0, 2, 5, 6, 9, 9, 9]


def test_summary_stats_sample_std_and_excludes_null_and_nan(spark):
    df = readings(spark, [(1, 1, 1.0), (2, 1, 2.0), (3, 1, 3.0), (4, 1, None), (5, 1, NAN), (3, 1, 3.0)])
    r = stats.summary_stats(df).first()
    assert r["n"] == 4
    assert r["mean"] == pytest.approx(2.25)
    assert r["std"] == pytest.approx(math.sqrt(((1.25 ** 2) + (0.25 ** 2) + 2 * (0.75 ** 2)) / 3))
    assert (r["min_value"], r["max_value"]) == (1.0, 3.0)


def test_one_value_has_null_std_and_empty_input_gives_n_zero(spark):
    one = stats.summary_stats(readings(spark, [(1, 1, 0.5)])).first()
    assert one["n"] == 1 and one["std"] is None
    empty = stats.profile(readings(spark, [])).collect()
    assert len(empty) == 1
    assert empty[0]["n"] == 0 and empty[0]["mean"] is None
    assert [empty[0][f"bin{i}"] for i in range(7)] == [0] * 7


def test_profile_filters_groups_and_pools_them(spark):
    rows = [(1, 2, 0.1), (2, 2, 0.5), (3, 3, 0.9), (4, 4, 1.0), (5, None, 0.3), (6, 2, -1.0)]
    df = readings(spark, rows)
    pooled = stats.profile(df, groups=[2, 3]).first()
    assert pooled["n"] == 4
    assert [pooled[f"bin{i}"] for i in range(7)] == [1, 1, 0, 1, 0, 1, 0]
    everything = stats.profile(df, groups=[]).first()
    assert everything["n"] == 6


def test_profile_per_group(spark):
    df = readings(spark, [(1, 1, 0.1), (2, 1, 0.3), (3, 2, 0.5)])
    got = {r["grp"]: r["n"] for r in stats.profile(df, by=["grp"]).collect()}
    assert got == {1: 2, 2: 1}


def brute_median(values, count_underflow=False):
    """The bin walk spelled out in plain Python over the seven edge-bin counts."""
    def b(v):
        if v < 0:
            return 0
        for i, e in enumerate([0.2, 0.4, 0.6, 0.8], start=1):
            if v < e:
                return i
        return 5 if v <= 1.0 else 6
    counts = [0] * 7
    for v in values:
        counts[b(v)] += 1
    half = sum(counts) // 2
    cum = counts[0] if count_underflow else 0
    if count_underflow and counts[0] >= half:
        return None
    for i in range(1, 6):
        cum += counts[i]
        if counts[i] > 0 and cum >= half:
            return i, 0.2 * (i - 1) + 0.2 * (half - (cum - counts[i])) / counts[i]
    return None


@pytest.mark.parametrize("values", [
    [0.1, 0.15, 0.3, 0.45, 0.5, 0.9, 0.95],
    [-0.5, -0.4, -0.3, 0.1, 0.7, 0.75],
    [0.5],
    [1.5, 2.5, 3.5, 0.05],
    [-1.0, -2.0, 0.9],
])
@pytest.mark.parametrize("underflow", [False, True])
def test_histogram_median_matches_the_walk(spark, values, underflow):
    df = readings(spark, [(i, 1, v) for i, v in enumerate(values)])
    got = histogram.histogram_median(stats.profile(df), count_underflow=underflow).collect()
    want = brute_median(values, underflow)
    if want is None:
        assert got == []
    else:
        assert got[0]["median_bin"] == want[0]
        assert got[0]["median"] == pytest.approx(want[1])
        assert got[0]["lower"] == pytest.approx(0.2 * (want[0] - 1))


def test_cumulative_histogram(spark):
    h = spark.createDataFrame([(1, 3), (2, 0), (4, 5), (0, 2)], "bin INT, n BIGINT")
    got = [tuple(r) for r in histogram.cumulative_histogram(h).orderBy("bin").collect()]
    assert got == [(0, 2, 2, 10), (1, 3, 5, 10), (2, 0, 5, 10), (4, 5, 10, 10)]


def test_merged_bin_summaries_equal_direct_statistics(spark):
    rows = [(i, i % 5, ((i * 37) % 101) / 80.0 - 0.1) for i in range(500)] + [(900, 1, NAN), (901, 1, None)]
    df = readings(spark, rows)
    merged = stats.merge_summaries(stats.bin_summaries(df)).first()
    direct = stats.summary_stats(df).first()
    assert merged["n"] == direct["n"] == 500
    for c in ["mean", "std", "min_value", "max_value"]:
        assert merged[c] == pytest.approx(direct[c], rel=1e-9)


def test_bin_summaries_keep_true_values_of_clamped_rows(spark):
    df = readings(spark, [(1, 1, -2.0), (2, 1, 0.05), (3, 1, 5.0)])
    got = {r["bin"]: (r["n"], r["total"], r["min_value"]) for r in stats.bin_summaries(df).collect()}
    assert got == {0: (2, -1.95, -2.0), 9: (1, 5.0, 5.0)}


def test_merge_of_nothing_and_of_one_row(spark):
    empty = spark.createDataFrame([], "n BIGINT, total DOUBLE, total_sq DOUBLE, min_value DOUBLE, max_value DOUBLE")
    r = stats.merge_summaries(empty).first()
    assert r["n"] == 0 and r["mean"] is None and r["std"] is None
    one = spark.createDataFrame([(1, 0.5, 0.25, 0.5, 0.5)], empty.schema)
    r = stats.merge_summaries(one).first()
    assert r["n"] == 1 and r["mean"] == 0.5 and r["std"] is None


def test_value_quality_counts_on_odd_rows(spark):
    rows = [(1, 1, 0.5), (1, 1, 0.5), (2, None, 0.1), (3, 1, None), (4, 1, NAN), (5, 1, -0.1), (6, 1, 1.5)]
    r = stats.value_quality_counts(readings(spark, rows)).first().asDict()
    assert r == {"n_rows": 7, "n_null_grp": 1, "n_null_value": 1, "n_nan": 1, "n_below": 1,
                 "n_above": 1, "n_repeated": 1}


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(i, i % 7, ((i * 7919) % 1000) / 999.0) for i in range(2000)]
    a = stats.profile(readings(spark, rows).repartition(1)).first()
    b = stats.profile(readings(spark, rows).repartition(13)).first()
    assert a["n"] == b["n"] and [a[f"bin{i}"] for i in range(7)] == [b[f"bin{i}"] for i in range(7)]
    assert a["mean"] == pytest.approx(b["mean"]) and a["std"] == pytest.approx(b["std"])
