"""Tables kept as a row of committed versions, so that a load that fails half way changes nothing.

A version's data go to a fresh folder first. A line in ``commits`` then makes it count. Readers follow
the commits alone, so folders of failed loads are never seen.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

COMMITS = "version BIGINT, folder STRING"


def new_folder(path: str) -> str:
    """A fresh folder for the data of one version."""
    return f"{path}/data/{uuid.uuid4().hex}"


def commit(spark: SparkSession, path: str, version: int, folder: str) -> None:
    """Make a written folder the given version."""
    spark.createDataFrame([(version, folder)], COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def committed(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """``(version, folder)`` of every commit, oldest first; none where nothing was ever committed."""
    try:
        rows = spark.read.schema(COMMITS).parquet(f"{path}/commits").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(map(tuple, rows))
