"""Reports and tables with hand-computed rows, read back from what the jobs write."""

import glob
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.functions.json import json_value
from stratum.operators import cluster, histogram
from stratum.operators.lines import daily_readings
from stratum.plans import jobs, lines
from stratum.sources.latest import load_latest, read_latest
from stratum.sources.tables import read_table
from stratum.sources.writers import write_grouped_lines


def test_one_several_and_repeated_loads_give_the_same_table(spark, scratch):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "A", "", "4521", "0000004521"]), rng.choice(["x", "", "y"])) for i in range(200)]
    want = {}
    for i, key, value in rows:
        want[key] = (value, i, want.get(key, ("", 0, 0))[2] + 1)

    def load(path, parts):
        for part in parts:
            load_latest(spark.createDataFrame(part, "line_id BIGINT, key STRING, value STRING"), path)
        return {r.key: (r.value, r.line_id, r.n) for r in read_latest(spark, path).collect()}

    shuffled = rng.sample(rows, len(rows))
    assert read_latest(spark, f"{scratch}/none").count() == 0
    assert load(f"{scratch}/one", [rows + rows[:7]]) == want
    assert load(f"{scratch}/many", [shuffled[:90], shuffled[60:], [], rows[:50]]) == want


def test_a_failed_load_changes_nothing(spark, scratch):
    schema = "line_id BIGINT, key STRING, value STRING"
    load_latest(spark.createDataFrame([(1, "a", "x")], schema), scratch)
    broken = spark.createDataFrame([(2, "a", "y")], schema).withColumn("value", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        load_latest(broken, scratch)
    assert [tuple(r) for r in read_latest(spark, scratch).collect()] == [("a", "x", 1, 1)]
    assert load_latest(spark.createDataFrame([(2, "a", "y")], schema), scratch) == 2
    assert [tuple(r) for r in read_latest(spark, scratch).collect()] == [("a", "y", 2, 2)]


def report(spark, out):
    return {json.loads(k): json.loads(v) for k, v in (r["value"].split("\t") for r in spark.read.text(out).collect())}


def test_median_of_text_files_with_any_line_end(spark, scratch):
    with open(f"{scratch}/lines.txt", "wb") as file:
        file.write(b"1 7 0.1\n2\t7\t0.5\r\n3 +7 0.7\r4 3 0.9\n5 99999999999999999999 0.3\njunk\n\n6 7 nan\n7 3 0,5\n8 11 1.5")
    rows = jobs.median_text_files(spark, f"{scratch}/lines.txt", f"{scratch}/out", ["", "7", "3,7,11", "12"])
    assert {g: (r["n"], r["min_value"], r["max_value"], r["median_bin"]) for g, r in rows.items()} == {
        "": (6, 0.1, 1.5, 3), "7": (3, 0.1, 0.7, 1), "3,7,11": (5, 0.1, 1.5, 3), "12": (0, None, None, None)}
    assert rows["7"]["mean"] == pytest.approx(1.3 / 3) and rows["7"]["median"] == pytest.approx(0.2)
    assert rows[""]["median"] == pytest.approx(0.6) and rows["12"]["std"] is None
    for groups, row in rows.items():
        assert report(spark, f"{scratch}/out/{groups or 'all'}") == row


def test_bin_moments_stay_right_for_nearly_equal_values(spark):
    values = [0.95 + i * 1e-12 for i in range(50)] + [1e6 + i * 1e-5 for i in range(50)]
    df = spark.createDataFrame([(1 if v < 2 else 2, v) for v in values] + [(3, 0.5), (4, math.nan), (5, None)], "grp BIGINT, value DOUBLE")
    rows = {(r.grp, r.bin): r for r in histogram.width_bin_moments(df, by=["grp"]).collect()}
    assert sorted(rows) == [(1, 9), (2, 9), (3, 5)]
    assert rows[1, 9].std_all == pytest.approx(np.std(values[:50], ddof=1), rel=1e-3)
    assert rows[2, 9].std_all == pytest.approx(np.std(values[50:], ddof=1), rel=1e-4)
    assert (rows[3, 5].n_all, rows[3, 5].std_all, rows[3, 5].mean_all) == (1, None, 0.5)


def test_daily_readings_count_first_deliveries(spark):
    rows = [(1, "f", 1, "1 7 0.5", "2024-01-01 23:59:59"), (2, "f", 1, "1 7 0.5", "2024-01-02 00:00:00"), (3, "f", 2, "x", "2024-01-01 08:00:00"),
            (4, "F", 1, "1 7 1.5", "2024-01-01 00:00:00"), (5, "f", 3, "1 7 nan", "2024-01-03 00:00:00"), (7, "g", 1, "1 7 9", "2024-01-04 00:00:00"),
            (6, "g", 1, "1 7 8", "2024-01-04 00:00:00"), (8, "g", 2, "1 99999999999999999999 2", "2024-01-04 00:00:00")]
    df = spark.createDataFrame(rows, "line_id BIGINT, file STRING, line_no INT, line STRING, at STRING").withColumn("arrived_at", F.col("at").cast("timestamp_ntz"))
    got = {r.day.day: (r.n_lines, r.n_rejected, r.n, r["mean"], r.min_value, r.max_value) for r in daily_readings(df).collect()}
    assert got == {1: (3, 1, 2, 1.0, 0.5, 1.5), 3: (1, 0, 0, None, None, None), 4: (2, 0, 2, 5.0, 2.0, 8.0)}


def test_grouped_report_keeps_each_group_together_in_order(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    jobs.profile_per_group_report(spark, root, f"{scratch}/p")
    written = []
    for name in sorted(glob.glob(f"{scratch}/p/part-*")):
        with open(name, encoding="utf-8") as file:
            written += [tuple(map(json.loads, line.rstrip("\n").split("\t"))) for line in file]
    rows = {(r.grp, r.position): r for r in lines.profile_per_group_report(spark, root).collect()}
    assert [key for key, _ in written] == [[rows[at].grp, rows[at]["name"]] for at in sorted(rows)]
    assert [value for _, value in written] == [rows[at].value for at in sorted(rows)]
    pooled = lines.filtered_profile_report(spark, root, groups=[7]).first()
    assert [rows[7, i].value for i in range(1, 13)] == pytest.approx(list(pooled))


def test_groups_are_written_by_several_tasks(spark, scratch):
    df = spark.range(4000).selectExpr("id % 400 AS g", "id AS i", "concat(id % 400, ' ', id) AS line")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_grouped_lines(df, scratch + "/g", "g", "i")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    names = sorted(glob.glob(f"{scratch}/g/part-*"))
    found = []
    for name in names:
        with open(name, encoding="utf-8") as file:
            found += [tuple(map(int, line.split())) for line in file]
    assert len(names) > 1 and found == sorted((i % 400, i) for i in range(4000))


def test_bins_per_group_are_written_in_order(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    jobs.width_bin_report_per_group(spark, root, f"{scratch}/b")
    found = [line["value"].split("\t") for line in spark.read.text(f"{scratch}/b").collect()]
    want = {(r.grp, r.bin): r.n for r in lines.width_bin_report_per_group(spark, root).collect()}
    assert {tuple(json.loads(key)): int(n) for key, n in found} == want


@pytest.mark.parametrize("value", [2e23, 0.1, 1e-4, 1 / 3, 1.7976931348623157e308, 9007199254740993.0, -2e23, 123456789.12345678])
def test_json_numbers_are_shortest(spark, value):
    text = spark.range(1).select(json_value(F.lit(value)).alias("v")).first().v
    assert float(text) == value
    digits = [part.lower().split("e")[0].replace(".", "").strip("-0") for part in (text, repr(value))]
    assert len(digits[0]) <= len(digits[1])


def test_label_agreement_with_ties_and_missing_labels(spark):
    rows = [([0.0], "a"), ([0.1], "b"), ([0.2], None), ([9.0], "a"), ([9.1], "a"), ([9.2], "b"), (None, "a"), ([1.0, 2.0], "a"), ([50.0], None)]
    df = spark.createDataFrame([(i, f, label) for i, (f, label) in enumerate(rows)], "id BIGINT, features ARRAY<DOUBLE>, label STRING")
    assert tuple(cluster.label_agreement(df, [[0.0], [9.0], [50.0]]).first()) == (5, 3, 0.6)
    assert tuple(cluster.label_agreement(df.where("label IS NULL"), [[0.0]]).first()) == (0, 0, None)


def test_several_starts_give_what_each_gives_alone(spark, data_dir):
    points = read_table(spark, f"{data_dir}/sf0.001", "points")
    starts = {run: cluster.centroid_list(read_table(spark, f"{data_dir}/sf0.001", "init_centroids"), run) for run in ("k3", "k8")}
    found = cluster.kmeans_variations(points, starts, 4)
    for run, start in starts.items():
        _, variation, sizes = cluster.kmeans(points, start, 4).history[-1]
        assert found[run][0] == pytest.approx(variation) and found[run][1] == sizes
