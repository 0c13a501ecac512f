"""Intermediate tables leave nothing behind but their own files."""

import time

from pyspark.sql import functions as F

from stratum.sources.stored import SHUFFLE_CLEANUP, stored


def shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for path in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in path}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    found = stored(spark.range(10_000).groupBy((F.col("id") % 7).alias("key")).count(), "counts")
    deadline = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before and spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert found.count() == 7 and found.agg(F.sum("count")).first()[0] == 10_000
