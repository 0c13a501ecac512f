"""Loaded lines and the quarantine partition the delivered lines exactly."""

import os

import pytest

from stratum.plans import keys, lines
from stratum.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_measure_lines_are_loaded_or_quarantined_once(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    good = {r["line_id"] for r in lines.ingest_measure_lines(spark, root).collect()}
    bad = lines.measure_line_quarantine(spark, root).collect()
    bad_ids = [r["line_id"] for r in bad]
    every = [r["line_id"] for r in read_table(spark, root, "measure_lines").collect()]
    assert len(bad_ids) == len(set(bad_ids)) and not good & set(bad_ids)
    assert sorted(list(good) + bad_ids) == sorted(every)
    assert {r["reason"] for r in bad} <= {"empty", "wrong_field_count", "bad_id", "bad_group", "bad_value", "null_line"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_kv_lines_are_loaded_or_quarantined_once(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    good = [r["line_id"] for r in keys.ingest_kv_lines(spark, root).collect()]
    bad = [r["line_id"] for r in keys.kv_line_quarantine(spark, root).collect()]
    every = [r["line_id"] for r in read_table(spark, root, "kv_lines").collect()]
    assert sorted(good + bad) == sorted(every)
