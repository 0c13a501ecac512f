"""Ranks within groups: outlying readings and how far a group departs from all."""

import math
import random

import pytest

from stratum.operators.ranks import cuts, group_deviation, outlying_readings, slice_sizes, sliced

SCHEMA = "id BIGINT, grp BIGINT, value DOUBLE"
NAN, INF = float("nan"), float("inf")


def made_rows():
    rng = random.Random(4)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([0.0, 0.5, rng.gauss(0, 1), rng.gauss(0, 9)])) for i in range(900)]
    return rows + [(1, 4, 2.0)] * 3 + [(2, 5, -0.0), (3, 5, 0.0), (4, 1, None), (5, 1, NAN), (6, 6, None), (7, 2, INF), (8, 2, -INF)] + rows[:5]


def test_outlying_readings_by_hand(spark):
    rows = [(i, 1, float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 14, 15, -4, -5])]
    rows += [(20, 1, 100.0), (20, 1, 100.0), (21, None, 1e9), (22, 2, 5.0), (23, 2, 5.0)]
    got = sorted(map(tuple, outlying_readings(spark.createDataFrame(rows, SCHEMA)).collect()))
    # Sorted: -5 -4 1 2 3 4 5 6 7 8 14 15 100 100. The quartiles, at ranks 4 and 11, are 2 and 14.
    assert got == [(20, 1, 100.0, -16.0, 32.0)] * 2


@pytest.mark.parametrize("slices", [2, 7, 500])
def test_outlying_readings_equal_sorted_groups(spark, slices):
    rows = made_rows()
    want = []
    for grp in range(1, 7):
        mine = sorted((v, i) for i, g, v in rows if g == grp and v is not None and math.isfinite(v))
        if mine:
            q1, q3 = (mine[math.ceil(len(mine) * part / 4) - 1][0] for part in (1, 3))
            low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            want += [(i, grp, v, low, high) for v, i in mine if v < low or v > high]
    assert want
    assert sorted(map(tuple, outlying_readings(spark.createDataFrame(rows, SCHEMA), slices=slices).collect())) == sorted(want)


@pytest.mark.parametrize("slices", [2, 500])
def test_group_deviation_equals_every_number_tried(spark, slices):
    rows = [(g, v) for _, g, v in made_rows() if v is not None and not math.isnan(v)]
    values = [v for _, v in rows]
    got = {r.grp: (r.n, r.distance) for r in group_deviation(spark.createDataFrame(made_rows(), SCHEMA), slices=slices).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    for grp, (n, distance) in got.items():
        mine = [v for g, v in rows if g == grp]
        most = max(abs(sum(v <= x for v in mine) / len(mine) - sum(v <= x for v in values) / len(values)) for x in set(values))
        assert n == len(mine) and distance == pytest.approx(most, abs=1e-12)


def test_a_group_with_all_values_departs_by_nothing(spark):
    assert [tuple(r) for r in group_deviation(spark.createDataFrame([(1, 1, 0.5), (2, 1, 7.0)], SCHEMA)).collect()] == [(1, 2, 0.0)]


def test_zeros_of_either_sign_are_one_value(spark):
    rows = [(i, i % 2, 0.0 if i % 2 else -0.0) for i in range(20)]
    assert sorted(map(tuple, group_deviation(spark.createDataFrame(rows, SCHEMA)).collect())) == [(0, 10, 0.0), (1, 10, 0.0)]


def test_large_groups_are_cut_and_few(spark):
    rows = [(i, 7 if i % 3 else i, i / 900) for i in range(900)] + [(1, None, 0.5)] * 9
    readings = spark.createDataFrame(rows, SCHEMA)
    sizes = slice_sizes(sliced(readings, cuts(readings, slices=10)), 10).where("grp is not null").collect()
    assert sum(r["size"] for r in sizes if r.grp == 7) == 600
    assert len({r.slice for r in sizes if r.grp == 7}) > 5 and len({r.grp for r in sizes}) <= 10


def test_ranks_are_found_without_joining_two_shuffled_tables(spark):
    readings = spark.createDataFrame(made_rows(), SCHEMA)
    plan = group_deviation(readings)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_no_readings_give_no_rows(spark):
    empty = spark.createDataFrame([(1, 1, None)], SCHEMA)
    assert outlying_readings(empty).count() == 0
    assert group_deviation(empty).count() == 0
