"""Streaming queries: each runs its checkpointed job over the table, then reads the result.

Each call starts from nothing in a folder of its own, so it answers for the table as it is now. To
resume after a stop, call the jobs of ``stratum.streaming`` with an output and checkpoint of your own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import job_folder
from stratum.sources.tables import table_path
from stratum.streaming import jobs


def _folders(spark: SparkSession, job: str, root: str, table: str) -> tuple[str, str]:
    base = f"{job_folder(spark, job, table_path(root, table))}/{uuid.uuid4().hex}"
    return f"{base}/out", f"{base}/checkpoint"


def stream_ingest_measure_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings loaded from the line stream, exactly once."""
    out, ckpt = _folders(spark, "ingest_measure_lines", root, "measure_lines")
    jobs.ingest_measure_lines_stream(spark, root, out, ckpt)
    return jobs.read_folder_rows(spark, out, "rows")


def stream_load_triples(spark: SparkSession, root: str) -> DataFrame:
    """The statement set maintained from the triple stream."""
    out, ckpt = _folders(spark, "load_triples", root, "triples")
    jobs.load_triples_stream(spark, root, out, ckpt)
    return spark.read.parquet(out)


def _key_counts(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _folders(spark, "key_counts", root, "kv_lines")
    jobs.key_counts_stream(spark, root, out, ckpt)
    return jobs.latest_rows(spark, out, ["key"])


def stream_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count per key of well-formed key,value lines."""
    return _key_counts(spark, root)


def stream_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys seen on two or more lines so far."""
    return _key_counts(spark, root).where(F.col("n") > 1)


def stream_most_frequent_key(spark: SparkSession, root: str) -> DataFrame:
    """The greatest (n, key) pair of the running counts."""
    counts = _key_counts(spark, root)
    return counts.orderBy(F.col("n").desc(), F.col("key").desc()).limit(1).select("n", "key")


def stream_profile(spark: SparkSession, root: str) -> DataFrame:
    """The pooled profile of group 7 maintained from the reading stream."""
    out, ckpt = _folders(spark, "profile_g7", root, "measurements")
    jobs.profile_stream(spark, root, out, ckpt, groups=[7])
    return jobs.latest_rows(spark, out)


def stream_bin_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Per-bin summaries maintained from the reading stream."""
    out, ckpt = _folders(spark, "bin_summaries", root, "measurements")
    jobs.bin_summaries_stream(spark, root, out, ckpt)
    return jobs.latest_rows(spark, out, ["bin"])

