"""Streaming jobs give the batch answer and do not count twice when run again."""

import os

from stratum.operators import keys, stats
from stratum.sources.lines import parse_key_values, split_measurements
from stratum.streaming import jobs


def _make_root(spark, scratch):
    root = f"{scratch}/tables"
    os.makedirs(root)
    # Made-up delivered lines in three files, two of them malformed.
    kv = spark.createDataFrame(
        [(i, f"f{i % 3}", i, f"k{i % 4},v{i}") for i in range(40)] + [(100, "f0", 100, "bad"), (101, "f1", 101, "a,b,c")],
        "line_id BIGINT, file STRING, line_no INT, line STRING")
    kv.repartition(3).write.parquet(f"{root}/kv_lines.parquet")
    readings = spark.createDataFrame([(i, i % 9, (i % 17) / 16.0) for i in range(300)],
                                     "id BIGINT, grp BIGINT, value DOUBLE")
    readings.repartition(4).write.parquet(f"{root}/measurements.parquet")
    ml = spark.createDataFrame([(i, "f", i, f"{i}\t{i % 5}\t0.{i}", None) for i in range(30)] + [(99, "f", 99, "x", None)],
                               "line_id BIGINT, file STRING, line_no INT, line STRING, arrived_at TIMESTAMP_NTZ")
    ml.repartition(2).write.parquet(f"{root}/measure_lines.parquet")
    return root


def test_key_counts_stream_is_exactly_once(spark, scratch):
    root = _make_root(spark, scratch)
    out, ckpt = f"{scratch}/kc/out", f"{scratch}/kc/ckpt"
    jobs.key_counts_stream(spark, root, out, ckpt, max_files_per_trigger=1)
    jobs.key_counts_stream(spark, root, out, ckpt, max_files_per_trigger=1)
    got = {r["key"]: r["n"] for r in jobs.latest_rows(spark, out, ["key"]).collect()}
    batch = parse_key_values(spark.read.parquet(f"{root}/kv_lines.parquet"))
    want = {r["key"]: r["n"] for r in keys.key_counts(batch).collect()}
    assert got == want == {"k0": 10, "k1": 10, "k2": 10, "k3": 10}


def test_profile_stream_equals_batch_profile(spark, scratch):
    root = _make_root(spark, scratch)
    out, ckpt = f"{scratch}/pr/out", f"{scratch}/pr/ckpt"
    jobs.profile_stream(spark, root, out, ckpt, groups=[1, 2], max_files_per_trigger=1)
    got = jobs.latest_rows(spark, out).first().asDict()
    want = stats.profile(spark.read.parquet(f"{root}/measurements.parquet"), groups=[1, 2]).first().asDict()
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9 if isinstance(v, float) else got[k] == v


def test_ingest_stream_splits_rows_and_quarantine(spark, scratch):
    root = _make_root(spark, scratch)
    out, ckpt = f"{scratch}/in/out", f"{scratch}/in/ckpt"
    jobs.ingest_measure_lines_stream(spark, root, out, ckpt)
    jobs.ingest_measure_lines_stream(spark, root, out, ckpt)
    rows = jobs.read_folder_rows(spark, out, "rows")
    bad = jobs.read_folder_rows(spark, out, "quarantine")
    good, _ = split_measurements(spark.read.parquet(f"{root}/measure_lines.parquet"), "three_fields",
                                 keep=["line_id", "file", "line_no"])
    assert rows.count() == good.count() == 30
    assert [tuple(r) for r in bad.select("line_id", "reason").collect()] == [(99, "wrong_field_count")]


def test_statement_stream_appends_each_statement_once(spark, scratch):
    root = f"{scratch}/tables"
    os.makedirs(root)
    # Made-up statements in three files, with repeats inside and across files.
    rows = [(f"event/{i % 7}", "topic", f"t{i % 5}") for i in range(60)]
    spark.createDataFrame(rows, "subject STRING, predicate STRING, object STRING") \
        .repartition(3).write.parquet(f"{root}/triples.parquet")
    out, ckpt = f"{scratch}/g/out", f"{scratch}/g/ckpt"
    jobs.load_triples_stream(spark, root, out, ckpt, max_files_per_trigger=1)
    jobs.load_triples_stream(spark, root, out, ckpt, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(set(rows))


def test_readers_start_from_the_last_snapshot(spark, scratch):
    rows = spark.createDataFrame([(i, f"k{i % 5}") for i in range(36)], "i INT, key STRING").repartitionByRange(9, "i")
    rows.write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("i INT, key STRING").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    out = f"{scratch}/out"
    jobs.changelog(stream.groupBy("key").count(), out, f"{scratch}/ckpt", keys=["key"], snapshot_every=4)
    got = jobs.latest_rows(spark, out, ["key"])
    assert {r["key"]: r["count"] for r in got.collect()} == {"k0": 8, "k1": 7, "k2": 7, "k3": 7, "k4": 7}
    read = {int(path.split("batch_id=")[1].split("/")[0]) for path in got.inputFiles() if "batch_id=" in path}
    scanned = got._jdf.queryExecution().executedPlan().toString()
    assert max(read) == 8 and "batch_id#" in scanned and "> 7" in scanned
