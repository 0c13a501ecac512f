"""Physical plan checks: pushdown, pruning, one exchange, no Python, no Cartesian product."""

import os

import pytest

from stratum.operators import cluster as K
from stratum.operators import graph, keys, stats
from stratum.plans import lines
from stratum.plans import graph as graph_plans
from stratum.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_profile_is_one_pruned_scan_and_one_small_exchange(spark, root):
    df = stats.profile(read_table(spark, root, "measurements"), groups=[3, 7])
    plan = plan_text(df)
    assert plan.count("FileScan parquet") == 1
    assert "In(grp" in plan
    assert "ReadSchema: struct<grp:bigint,value:double>" in plan
    assert plan.count("Exchange") == 1 and "SinglePartition" in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_summary_reads_only_the_value_column(spark, root):
    plan = plan_text(stats.summary_stats(read_table(spark, root, "measurements")))
    assert "ReadSchema: struct<value:double>" in plan


def test_key_counts_aggregate_partially_before_the_exchange(spark, root):
    plan = plan_text(keys.key_counts(read_table(spark, root, "keyed_records")))
    assert "partial_count" in plan
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<key:string>" in plan


def test_most_frequent_key_is_a_top_one_not_a_global_sort(spark, root):
    plan = plan_text(keys.most_frequent_key(read_table(spark, root, "keyed_records")))
    assert "TakeOrderedAndProject" in plan


def test_graph_joins_are_equi_joins(spark, root):
    for fn in (graph.hosted_events, lambda g: graph.event_durations(g, "clock"), graph.host_rooms):
        plan = plan_text(fn(read_table(spark, root, "triples")))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert not any(n in plan for n in PYTHON_NODES)


def test_kmeans_round_keeps_points_in_place(spark, root):
    expanded = K.expand_points(read_table(spark, root, "points"))
    centroids = K.centroid_list(read_table(spark, root, "init_centroids"), "k6")
    assigned = K.assign_expanded(expanded, centroids)
    plan = plan_text(assigned)
    assert "Exchange" not in plan and "Join" not in plan
    stats_plan = plan_text(K.cluster_stats(assigned))
    assert stats_plan.count("Exchange") == 1 and "partial_sum" in stats_plan


def test_no_python_evaluation_in_the_named_queries(spark, root):
    for df in (lines.filtered_profile_report(spark, root), lines.ingest_measure_lines(spark, root),
               graph_plans.events_between(spark, root)):
        assert not any(n in plan_text(df) for n in PYTHON_NODES)


def test_time_range_is_applied_at_the_starts_scan(spark, root):
    plan = graph_plans.events_between(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.split("\n") if "Filter" in line]
    assert any("= starts" in f and "timestamp_ntz" in f.lower() for f in filters)
