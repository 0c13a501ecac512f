"""A key/value table that holds the value loaded last for each key, brought up to date by loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.keys import latest_values, merge_latest
from stratum.sources.versions import commit, committed, new_folder

LATEST = "key STRING, value STRING, line_id BIGINT, n BIGINT"


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """``key, value, line_id, n`` of the newest version; no rows before the first load."""
    versions = committed(spark, path)
    if not versions:
        return spark.createDataFrame([], LATEST)
    return spark.read.schema(LATEST).parquet(f"{versions[-1][1]}/keys")


def load_latest(records: DataFrame, path: str) -> int:
    """Bring the table at ``path`` up to date from ``line_id, key, value`` records, and return its version.

    Records may come in any order and more than once: the greatest ``line_id`` decides, and lines loaded
    before are left out. A load writes the new lines' ids and the merged table, whose size is the number of
    keys. Run one load at a time. The table is unchanged until a load has written everything.
    """
    spark = records.sparkSession
    versions = committed(spark, path)
    if versions:
        low, high = records.agg(F.min("line_id"), F.max("line_id")).first()
        # Ids are stored in order, so that only files within the new lines' range are read.
        seen = spark.read.schema("line_id BIGINT").parquet(*[f"{folder}/lines" for _, folder in versions])
        records = records.join(seen.where(F.col("line_id").between(low, high)), "line_id", "left_anti")
    folder = new_folder(path)
    records.select("line_id").distinct().repartitionByRange("line_id").sortWithinPartitions("line_id").write.parquet(f"{folder}/lines")
    merge_latest(read_latest(spark, path).union(latest_values(records))).write.parquet(f"{folder}/keys")
    version = versions[-1][0] + 1 if versions else 1
    commit(spark, path, version, folder)
    return version
