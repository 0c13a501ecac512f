"""Raw-line parsers, their quarantine, the text sinks and round trips through files."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stratum.operators import lines as line_ops
from stratum.sources import lines as parse
from stratum.sources import writers
from stratum.sources.lines import read_text_lines

# Made-up delivered lines, some malformed on purpose.
ODD_LINES = [
    (1, "7\t3\t0.25"),
    (2, "  8 4   0.5  "),
    (3, "9\t5\tnan"),
    (4, "10\t6\t-inf"),
    (5, "11\t7\t0,25"),
    (6, "12\t8"),
    (7, ""),
    (8, "x\t9\t0.1"),
    (9, "13\t2\t1e-3\textra"),
    (10, "99999999999999999999\t1\t0.1"),
    (11, "14\t 2 \t 0.75 "),
    (12, "15\t3\t+1.5E2"),
]


def lines_df(spark, rows=ODD_LINES):
    return spark.createDataFrame(rows, "line_id BIGINT, line STRING")


def parsed(spark, layout):
    return {r["line_id"]: r for r in parse.parse_measurements(lines_df(spark), layout, keep=["line_id"]).collect()}


def test_three_fields_layout(spark):
    got = parsed(spark, "three_fields")
    assert sorted(got) == [1, 2, 3, 4, 10, 11, 12]
    assert (got[1]["id"], got[1]["grp"], got[1]["value"]) == (7, 3, 0.25)
    assert math.isnan(got[3]["value"])
    assert got[4]["value"] == float("-inf")
    assert got[12]["value"] == 150.0


def test_last_token_and_last_two_tokens(spark):
    last = parsed(spark, "last_token")
    assert 9 not in last and 5 not in last and 7 not in last
    assert last[6]["value"] == 8.0
    two = parsed(spark, "last_two_tokens")
    assert (two[6]["grp"], two[6]["value"]) == (12, 8.0)
    assert (two[8]["grp"], two[8]["value"]) == (9, 0.1)


def test_long_integers_keep_their_form(spark):
    # Made-up lines: an integer beyond 64 bits, and a value followed by a character that ends no token.
    rows = [(1, "99999999999999999999\t1\t0.1", "f", 1), (2, "1\t99999999999999999999\t0.2", "f", 2), (3, "1\t2\t0.5\u0085", "f", 3)]
    df = spark.createDataFrame(rows, "line_id BIGINT, line STRING, file STRING, arrived_at INT")
    got = {r["line_id"]: (r["grp"], r["value"]) for r in parse.parse_measurements(df, "last_two_tokens", keep=["line_id"]).collect()}
    assert got == {1: (1, 0.1), 2: (None, 0.2)}
    assert tuple(line_ops.file_line_quality(df).first()) == ("f", 3, 2, 1, 1, 3)


def test_third_tab_field_trims_blanks(spark):
    got = parsed(spark, "third_tab_field")
    assert got[11]["value"] == 0.75
    assert got[9]["value"] == 0.001
    assert 2 not in got and 6 not in got


def test_quarantine_gives_reasons(spark):
    good, bad = parse.split_measurements(lines_df(spark), "three_fields", keep=["line_id"])
    reasons = {r["line_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {5: "bad_value", 6: "wrong_field_count", 7: "empty", 8: "bad_id",
                       9: "wrong_field_count"}
    # An integer beyond 64 bits is well-formed, and loads as null.
    assert [r["id"] for r in good.where("line_id = 10").collect()] == [None]
    assert good.count() + bad.count() == len(ODD_LINES)


def test_fail_mode_raises_on_a_malformed_line(spark):
    with pytest.raises(PySparkException):
        parse.parse_measurements(lines_df(spark), "three_fields", on_error="fail").collect()
    clean = lines_df(spark, [(1, "1\t2\t0.5")])
    assert parse.parse_measurements(clean, "three_fields", on_error="fail").count() == 1


def test_key_value_lines(spark):
    rows = [(1, "0000000886,value_for_0000000886"), (2, "a,"), (3, ",b"), (4, "nocomma"), (5, "a,b,c"),
            (6, " k , v ")]
    df = lines_df(spark, rows)
    good, bad = parse.split_key_values(df, keep=["line_id"])
    assert {r["line_id"]: (r["key"], r["value"]) for r in good.collect()} == {
        1: ("0000000886", "value_for_0000000886"), 2: ("a", ""), 3: ("", "b"), 6: (" k ", " v ")}
    assert {r["line_id"]: r["reason"] for r in bad.collect()} == {4: "no_comma", 5: "too_many_fields"}


def test_measurement_lines_round_trip_through_files(spark, scratch):
    rows = [(1, 2, 0.123456), (2, 3, 1.0), (3, 4, -0.5), (4, 5, float("nan"))]
    df = spark.createDataFrame(rows, "id BIGINT, grp BIGINT, value DOUBLE")
    writers.write_lines(writers.format_measurement_lines(df), f"{scratch}/m")
    back = parse.parse_measurements(read_text_lines(spark, f"{scratch}/m"), "three_fields")
    got = {r["id"]: (r["grp"], r["value"]) for r in back.collect()}
    assert {k: v for k, v in got.items() if k != 4} == {1: (2, 0.123456), 2: (3, 1.0), 3: (4, -0.5)}
    assert math.isnan(got[4][1])


def test_key_value_lines_round_trip_through_files(spark, scratch):
    rows = [("0000000001", "value_for_0000000001"), ("x", ""), ("", "y")]
    df = spark.createDataFrame(rows, "key STRING, value STRING")
    writers.write_lines(writers.format_key_value_lines(df), f"{scratch}/kv")
    back = parse.parse_key_values(read_text_lines(spark, f"{scratch}/kv"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_report_lines_are_json_key_tab_json_value(spark):
    row = spark.createDataFrame([(5, 0.25, None, "0000000886")], "n BIGINT, std DOUBLE, mean DOUBLE, key STRING")
    got = [r["line"] for r in writers.report_lines(row).collect()]
    assert got == ['"n"\t5', '"std"\t0.25', '"mean"\tnull', '"key"\t"0000000886"']


def test_redelivered_lines_keep_the_first_arrival(spark):
    rows = [(1, "f", 1, "a", "2024-01-01 00:00:05"), (2, "f", 1, "a", "2024-01-01 00:00:01"),
            (3, "f", 2, "b", "2024-01-01 00:00:01"), (4, "f", 2, "b", "2024-01-01 00:00:01"),
            (5, "g", 1, "c", None)]
    df = spark.createDataFrame(rows, "line_id BIGINT, file STRING, line_no INT, line STRING, arrived STRING") \
        .withColumn("arrived_at", F.col("arrived").cast("timestamp_ntz")).drop("arrived")
    got = sorted(r["line_id"] for r in line_ops.dedupe_redelivered_lines(df).collect())
    assert got == [2, 3, 5]


def test_number_spellings(spark):
    from stratum.functions import grammar as G

    tokens = ["-nan", "+NaN", "nan", "-Infinity", "+inf", "1e3", "-0.25", "7"]
    df = spark.createDataFrame([(t,) for t in tokens], "t STRING")
    got = [r[0] for r in df.select(G.to_double(F.col("t"))).collect()]
    assert all(math.isnan(v) for v in got[:3])
    assert got[3:] == [float("-inf"), float("inf"), 1000.0, -0.25, 7.0]
    assert [r[0] for r in df.select(G.is_number(F.col("t"))).collect()] == [True] * len(tokens)


def test_null_lines_go_to_the_quarantine(spark):
    df = lines_df(spark, [(1, None), (2, "1\t2\t0.5")])
    for layout in ("three_fields", "last_two_tokens", "last_token", "third_tab_field"):
        good, bad = parse.split_measurements(df, layout, keep=["line_id"])
        assert [r["line_id"] for r in good.collect()] == [2]
        assert [tuple(r) for r in bad.select("line_id", "reason").collect()] == [(1, "null_line")]
    good, bad = parse.split_key_values(lines_df(spark, [(1, None), (2, "a,b")]), keep=["line_id"])
    assert [r["line_id"] for r in good.collect()] == [2]
    assert [tuple(r) for r in bad.select("line_id", "reason").collect()] == [(1, "null_line")]


def test_file_readers_and_writers(spark, scratch):
    from stratum import sources
    from stratum.operators import stats

    readings = spark.createDataFrame([(1, 2, 0.5), (2, 2, 0.25), (3, 4, 1.0)], "id BIGINT, grp BIGINT, value DOUBLE")
    sources.write_records(readings, f"{scratch}/m")
    back = sources.read_measurements(spark, f"{scratch}/m")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in readings.collect())
    records = spark.createDataFrame([("0000000007", "value_for_0000000007")], "key STRING, value STRING")
    sources.write_records(records, f"{scratch}/kv", layout="key_values")
    assert [tuple(r) for r in sources.read_key_values(spark, f"{scratch}/kv").collect()] == \
        [("0000000007", "value_for_0000000007")]
    sources.write_report(stats.summary_stats(readings), f"{scratch}/report")
    lines = sorted(r["value"] for r in spark.read.text(f"{scratch}/report").collect())
    assert '"n"\t3' in lines and '"max_value"\t1.0' in lines
    # A made-up malformed line: the default is to fail, 'drop' skips it.
    spark.createDataFrame([("1\t2\t0.5",), ("oops",)], "value STRING").write.text(f"{scratch}/bad")
    with pytest.raises(PySparkException):
        sources.read_measurements(spark, f"{scratch}/bad").collect()
    assert sources.read_measurements(spark, f"{scratch}/bad", on_error="drop").count() == 1


def test_quarantine_of_plain_text_files(spark, scratch):
    # Made-up lines, one malformed.
    spark.createDataFrame([("1\t2\t0.5",), ("x",)], "value STRING").coalesce(1).write.text(f"{scratch}/t")
    good, bad = parse.split_measurements(read_text_lines(spark, f"{scratch}/t"), "three_fields")
    assert [tuple(r) for r in good.collect()] == [(1, 2, 0.5)]
    assert [tuple(r) for r in bad.collect()] == [("x", "wrong_field_count")]
    good, bad = parse.split_key_values(read_text_lines(spark, f"{scratch}/t"))
    assert good.count() == 0 and bad.count() == 2
