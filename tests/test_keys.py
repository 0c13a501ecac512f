"""Key counts, duplicates, the most frequent key and the multiplicity summary."""

import pytest

from stratum.operators import approx, keys

SCHEMA = "key STRING, value STRING"


def records(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_key_counts_keep_keys_exactly_and_skip_null(spark):
    rows = [("0000000886", "a"), ("886", "b"), ("0000000886", "c"), ("", "d"), (None, "e"), (" 886", "f")]
    got = {r["key"]: r["n"] for r in keys.key_counts(records(spark, rows)).collect()}
    assert got == {"0000000886": 2, "886": 1, "": 1, " 886": 1}


def test_duplicate_keys_report_full_counts(spark):
    rows = [("a", "1"), ("a", "1"), ("a", "2"), ("b", "1"), ("c", "1"), ("c", "9")]
    got = sorted(tuple(r) for r in keys.duplicate_keys(records(spark, rows)).collect())
    assert got == [("a", 3), ("c", 2)]


def test_most_frequent_key_tie_goes_to_greatest_key(spark):
    rows = [("0000000886", "x")] * 5 + [("0000000307", "y")] * 5 + [("0000000999", "z")] * 4
    got = [tuple(r) for r in keys.most_frequent_key(records(spark, rows)).collect()]
    assert got == [(5, "0000000886")]


def test_most_frequent_key_of_unique_keys_and_of_nothing(spark):
    got = keys.most_frequent_key(records(spark, [("a", "1"), ("b", "2")])).collect()
    assert [tuple(r) for r in got] == [(1, "b")]
    assert keys.most_frequent_key(records(spark, [])).collect() == []


def test_top_keys_ranks_in_most_frequent_order(spark):
    rows = [(k, "v") for k, n in [("a", 3), ("b", 3), ("c", 1), ("d", 2)] for _ in range(n)]
    got = [tuple(r) for r in keys.top_keys(records(spark, rows), k=3).orderBy("rank").collect()]
    assert got == [(1, "b", 3), (2, "a", 3), (3, "d", 2)]


def test_multiplicity_summary_and_conflicts(spark):
    rows = [("a", "1"), ("a", "1"), ("b", "1"), ("b", "2"), ("b", None), ("c", "1")]
    df = records(spark, rows)
    summary = sorted(tuple(r) for r in keys.key_multiplicity_summary(df).collect())
    assert summary == [(1, 1, 1), (2, 1, 2), (3, 1, 3)]
    conflicts = [tuple(r) for r in keys.conflicting_key_values(df).collect()]
    assert conflicts == [("b", 2, 3)]
    assert keys.distinct_records(df).count() == 5


def test_heavy_keys_are_exact_counts_above_the_share(spark):
    rows = [("hot", "v")] * 40 + [(f"k{i}", "v") for i in range(60)]
    got = [tuple(r) for r in approx.approx_heavy_keys(records(spark, rows), share=0.1).collect()]
    assert got == [("hot", 40.0)]


def test_distinct_key_estimate_is_close(spark):
    rows = [(f"{i % 3000:010d}", "v") for i in range(9000)]
    r = approx.approx_distinct_keys(records(spark, rows)).first()
    assert r["n_rows"] == 9000
    assert r["n_keys_estimate"] == pytest.approx(3000, rel=0.02)


def test_delivery_changes_by_hand(spark):
    lines = spark.createDataFrame([(1, "a", "old"), (5, "a", "x"), (2, "b", ""), (3, "c", "y"), (4, "4521", "v"), (6, "", "e"), (7, "n", "")],
                                  "line_id BIGINT, key STRING, value STRING")
    records = spark.createDataFrame([("a", "x"), ("a", "z"), ("a", "x"), ("b", " "), ("b", None), ("0000004521", "v"), ("", "e"), ("n", None), ("gone", "g")],
                                    "key STRING, value STRING")
    got = {r.key: tuple(r)[1:] for r in keys.delivery_changes(lines, records).collect()}
    assert got == {"a": ("x", 5, 3, "same"), "b": ("", 2, 2, "changed"), "c": ("y", 3, 0, "new"), "4521": ("v", 4, 0, "new"),
                   "": ("e", 6, 1, "same"), "n": ("", 7, 1, "changed")}
    loaded = records.union(keys.delivery_changes(lines, records).select("key", "value"))
    assert {r.change for r in keys.delivery_changes(lines, loaded).collect()} == {"same"}
