"""Jobs write what their queries compute: reports, exports and tables, read back here."""

import glob
import json
import os

import pytest

from stratum.plans import clustering, graph, jobs, keys, lines
from stratum.sources.lines import split_measurements
from stratum.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def read_report(spark, out):
    assert len(glob.glob(f"{out}/part-*")) == 1
    pairs = [r["value"].split("\t") for r in spark.read.text(out).collect()]
    return {json.loads(k): json.loads(v) for k, v in pairs}


def test_filtered_profile_report_counts_malformed_lines(spark, root, scratch):
    got = jobs.filtered_profile_report(spark, root, f"{scratch}/r", [7])
    want = lines.filtered_profile_report(spark, root).first().asDict()
    for k, v in want.items():
        assert got[k] == pytest.approx(v) if isinstance(v, float) else got[k] == v
    _, bad = split_measurements(read_table(spark, root, "measure_lines"), "last_two_tokens")
    assert got["malformed"] == bad.count()
    report = read_report(spark, f"{scratch}/r")
    assert set(report) == {"n", "mean", "std", "min", "max", *[f"bin{i}" for i in range(7)], "malformed"}
    assert report["n"] == want["n"] and report["max"] == want["max_value"]


def test_empty_group_list_keeps_every_line(spark, root, scratch):
    got = jobs.filtered_profile_report(spark, root, f"{scratch}/all", [])
    pooled = lines.filtered_profile_report(spark, root, groups=[]).first()
    assert got["n"] == pooled["n"] and got["n"] > jobs.filtered_profile_report(spark, root, f"{scratch}/g7")["n"]


def test_other_reports(spark, root, scratch):
    jobs.full_profile_report(spark, root, f"{scratch}/f")
    assert read_report(spark, f"{scratch}/f")["n"] == lines.full_profile_report(spark, root).first()["n"]
    jobs.median_report(spark, root, f"{scratch}/m")
    assert read_report(spark, f"{scratch}/m")["median_bin"] == lines.median_report(spark, root).first()["median_bin"]
    jobs.summary_stats_report(spark, root, f"{scratch}/s")
    assert read_report(spark, f"{scratch}/s")["n"] == lines.summary_stats_report(spark, root).first()["n"]
    jobs.profile_report_lines(spark, root, f"{scratch}/p")
    assert len(read_report(spark, f"{scratch}/p")) == 12


def test_reports_of_bins_and_of_chosen_groups(spark, scratch):
    # Made-up lines of two groups.
    rows = [(i, f"{i}\t{g}\t{v}") for i, (g, v) in enumerate([(1, 0.05), (1, 0.95), (2, 0.55), (2, 0.58), (2, 0.07)])]
    spark.createDataFrame(rows, "line_id BIGINT, line STRING").selectExpr(
        "line_id", "'f' AS file", "1 AS line_no", "line", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS arrived_at").write.parquet(f"{scratch}/t/measure_lines.parquet")
    jobs.width_bin_report(spark, f"{scratch}/t", f"{scratch}/w")
    assert [r["value"] for r in spark.read.text(f"{scratch}/w").collect()] == ["0\t2", "5\t2", "9\t1"]
    assert [jobs.median_report(spark, f"{scratch}/t", f"{scratch}/mg", groups)["n"] for groups in ([1], [2], [])] == [2, 3, 5]


def test_key_reports(spark, root, scratch):
    jobs.most_frequent_key_report(spark, root, f"{scratch}/top")
    [line] = [r["value"] for r in spark.read.text(f"{scratch}/top").collect()]
    n, key = (json.loads(x) for x in line.split("\t"))
    assert (n, key) == tuple(keys.most_frequent_key_report(spark, root).first())
    jobs.duplicate_keys_report(spark, root, f"{scratch}/dups")
    written = {json.loads(k): json.loads(v) for k, v in
               (r["value"].split("\t") for r in spark.read.text(f"{scratch}/dups").collect())}
    assert written == {r["key"]: r["n"] for r in keys.duplicate_keys_report(spark, root).collect()}


def test_exports_and_tables(spark, root, scratch):
    jobs.export_measurement_lines(spark, root, f"{scratch}/em")
    assert spark.read.text(f"{scratch}/em").count() == read_table(spark, root, "measurements").count()
    jobs.export_key_value_lines(spark, root, f"{scratch}/ek")
    assert spark.read.text(f"{scratch}/ek").count() == read_table(spark, root, "keyed_records").count()
    jobs.hosted_events_typed(spark, root, f"{scratch}/he")
    typed = spark.read.parquet(f"{scratch}/he")
    assert typed.schema == graph.hosted_events_typed(spark, root).schema
    assert typed.count() == graph.hosted_events_typed(spark, root).count()
    jobs.load_triples(spark, root, f"{scratch}/g")
    stored = spark.read.schema("subject STRING, predicate STRING, object STRING").parquet(f"{scratch}/g")
    assert stored.count() == graph.load_triples(spark, root).count()


def test_kmeans_job_reports_rejects_and_delivers_everything(spark, root, scratch):
    got = jobs.kmeans_job(spark, root, f"{scratch}/k")
    assert got["invalid_points"] == clustering.invalid_points(spark, root).count()
    labels = {r["id"]: r["cluster"] for r in spark.read.parquet(f"{scratch}/k/assignments").collect()}
    assert labels == {r["id"]: r["cluster"] for r in clustering.kmeans_job(spark, root).collect()}
    assert spark.read.parquet(f"{scratch}/k/centroids").count() == 6
    assert spark.read.parquet(f"{scratch}/k/trace").count() == 10


def test_ingest_jobs_resume_without_doubling(spark, root, scratch):
    for _ in range(2):
        jobs.ingest_measure_lines(spark, root, f"{scratch}/im")
        jobs.ingest_kv_lines(spark, root, f"{scratch}/ik")
    for out, table in ((f"{scratch}/im", "measure_lines"), (f"{scratch}/ik", "kv_lines")):
        ids = [r["line_id"] for r in spark.read.parquet(f"{out}/rows").where("batch_id >= 0").collect()]
        ids += [r["line_id"] for r in spark.read.parquet(f"{out}/quarantine").where("batch_id >= 0").collect()]
        assert sorted(ids) == sorted(r["line_id"] for r in read_table(spark, root, table).collect())
