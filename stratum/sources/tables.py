"""Declared schemas of the tables the queries read, and their readers.

Schemas are never inferred: inference would turn the key 0000000886 into the
number 886. A table is a Parquet file or folder named ``<name>.parquet`` (or
just ``<name>``) under a data root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "measurements": "id BIGINT, grp BIGINT, value DOUBLE",
    "measure_lines": "line_id BIGINT, file STRING, line_no INT, line STRING, arrived_at TIMESTAMP_NTZ",
    "keyed_records": "key STRING, value STRING",
    "kv_lines": "line_id BIGINT, file STRING, line_no INT, line STRING",
    "points": "id BIGINT, features ARRAY<DOUBLE>",
    "labelled_points": "id BIGINT, features ARRAY<DOUBLE>, label STRING",
    "init_centroids": "run STRING, cluster INT, centroid ARRAY<DOUBLE>",
    "triples": "subject STRING, predicate STRING, object STRING",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    root = root.rstrip("/")
    plain = f"{root}/{name}"
    if "://" not in root and not os.path.exists(f"{plain}.parquet") and os.path.exists(plain):
        return plain
    return f"{plain}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table's Parquet files with its declared schema.

    A folder is watched as it is; a single file is read by watching its parent
    folder with a file-name filter, as the file source requires a folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, file_name = os.path.split(path)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
