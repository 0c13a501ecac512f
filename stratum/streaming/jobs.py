"""Checkpointed streaming jobs and readers of their outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.operators.stats import bin_summaries, profile
from stratum.sources.lines import parse_key_values, split_key_values, split_measurements
from stratum.sources.tables import read_table_stream
from stratum.sources.versions import commit, committed, new_folder

BATCH_COLUMN = "batch_id"


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id}"


def _seed_output(spark: SparkSession, path: str, schema: StructType) -> None:
    """An empty placeholder batch so that the output can be read before any data."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(_batch_path(path, -1))


def _start(stream: DataFrame, checkpoint: str, mode: str, handler: Callable[[DataFrame, int], None],
           available_now: bool, trigger_seconds: int | None):
    writer = (stream.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def changelog(stream: DataFrame, out: str, checkpoint: str, mode: str = "update",
              available_now: bool = True, trigger_seconds: int | None = None,
              keys: Sequence[str] = (), snapshot_every: int = 100):
    """Write each micro-batch of ``stream`` to ``out/batch_id=<n>``, replacing any earlier try.

    A batch replayed after a failure has the same id and the same input, so it
    overwrites its own folder and nothing is counted twice. Where rows belong to
    ``keys``, the newest row of each key is written as a snapshot after every
    ``snapshot_every`` batches, and readers start from there.
    """
    spark = stream.sparkSession
    _seed_output(spark, out, stream.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out, batch_id))
        if keys and (batch_id + 1) % snapshot_every == 0:
            write_snapshot(spark, out, keys, batch_id)

    return _start(stream, checkpoint, mode, handle, available_now, trigger_seconds)


def write_snapshot(spark: SparkSession, out: str, keys: Sequence[str], batch_id: int) -> None:
    """Store the newest row of each key of a changelog whose last batch is ``batch_id``."""
    folder = new_folder(f"{out}/_snapshots")
    latest_rows(spark, out, keys).write.parquet(folder)
    commit(spark, f"{out}/_snapshots", batch_id, folder)


def latest_rows(spark: SparkSession, out: str, keys: Sequence[str] = ()) -> DataFrame:
    """The newest row per key of a changelog (the newest row overall without keys).

    With keys, this reads the last snapshot, if there is one, and the batches after it.
    """
    log = spark.read.parquet(out).where(F.col(BATCH_COLUMN) >= 0)
    values = [c for c in log.columns if c != BATCH_COLUMN and c not in keys]
    if keys:
        snapshots = committed(spark, f"{out}/_snapshots")
        if snapshots:
            batch_id, folder = snapshots[-1]
            older = spark.read.schema(log.drop(BATCH_COLUMN).schema).parquet(folder)
            log = log.where(F.col(BATCH_COLUMN) > batch_id).unionByName(older.withColumn(BATCH_COLUMN, F.lit(batch_id)))
        latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
        return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    newest = log.select(F.max(BATCH_COLUMN)).scalar()
    return log.where(F.col(BATCH_COLUMN) == newest).select(*values)


def _split_to_folders(out: str, checkpoint: str, stream: DataFrame,
                      split: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
                      available_now: bool, trigger_seconds: int | None):
    spark = stream.sparkSession
    good_schema, bad_schema = (d.schema for d in split(stream))
    _seed_output(spark, f"{out}/rows", good_schema)
    _seed_output(spark, f"{out}/quarantine", bad_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good, bad = split(batch)
            good.write.mode("overwrite").parquet(_batch_path(f"{out}/rows", batch_id))
            bad.write.mode("overwrite").parquet(_batch_path(f"{out}/quarantine", batch_id))
        finally:
            batch.unpersist()

    return _start(stream, checkpoint, "append", handle, available_now, trigger_seconds)


def read_folder_rows(spark: SparkSession, out: str, part: str = "rows") -> DataFrame:
    """Rows written by a split job (``part='rows'``) or its quarantine (``'quarantine'``)."""
    log = spark.read.parquet(f"{out}/{part}")
    return log.where(F.col(BATCH_COLUMN) >= 0).drop(BATCH_COLUMN)


MEASURE_KEEP = ["line_id", "file", "line_no"]


def ingest_measure_lines_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                                available_now: bool = True, trigger_seconds: int | None = None,
                                max_files_per_trigger: int | None = None):
    """Load delivered measurement lines into typed readings and a quarantine.

    Writes ``out/rows`` (``line_id, file, line_no, id, grp, value``) and
    ``out/quarantine`` (``line_id, line, reason``). Late lines need no
    watermark: the load keeps no state, and a re-delivered file's lines, which
    carry new line ids, are loaded again as new rows.
    """
    stream = read_table_stream(spark, root, "measure_lines", max_files_per_trigger)
    return _split_to_folders(out, checkpoint, stream,
                             lambda df: split_measurements(df, "three_fields", keep=MEASURE_KEEP),
                             available_now, trigger_seconds)


def ingest_kv_lines_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                           available_now: bool = True, trigger_seconds: int | None = None,
                           max_files_per_trigger: int | None = None):
    """Load delivered key,value lines into ``out/rows`` (``line_id, key, value``) and a quarantine."""
    stream = read_table_stream(spark, root, "kv_lines", max_files_per_trigger)
    return _split_to_folders(out, checkpoint, stream,
                             lambda df: split_key_values(df, keep=["line_id"]),
                             available_now, trigger_seconds)


def load_triples_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                        available_now: bool = True, trigger_seconds: int | None = None,
                        max_files_per_trigger: int | None = None):
    """Append each statement to the graph table the first time it is seen.

    The set of statements seen so far lives in the streaming state (use the
    RocksDB state store provider for large graphs); the file sink's commit log
    keeps appends exactly-once across restarts.
    """
    stream = read_table_stream(spark, root, "triples", max_files_per_trigger)
    fresh = stream.select("subject", "predicate", "object").dropDuplicates()
    writer = (fresh.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    query = writer.start(out)
    if available_now:
        query.awaitTermination()
    return query


def key_counts_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                      available_now: bool = True, trigger_seconds: int | None = None,
                      max_files_per_trigger: int | None = None):
    """Running count per key of well-formed key,value lines, as a changelog of updated keys."""
    stream = read_table_stream(spark, root, "kv_lines", max_files_per_trigger)
    counts = parse_key_values(stream).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return changelog(counts, out, checkpoint, "update", available_now, trigger_seconds, ["key"])


def profile_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                   groups: Sequence[int] = (7,), available_now: bool = True,
                   trigger_seconds: int | None = None, max_files_per_trigger: int | None = None):
    """The pooled profile of ``groups`` kept up to date from a stream of readings."""
    stream = read_table_stream(spark, root, "measurements", max_files_per_trigger)
    return changelog(profile(stream, groups=list(groups)), out, checkpoint, "update",
                     available_now, trigger_seconds)


def bin_summaries_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                         available_now: bool = True, trigger_seconds: int | None = None,
                         max_files_per_trigger: int | None = None):
    """Per-bin mergeable summaries kept up to date from a stream of readings."""
    stream = read_table_stream(spark, root, "measurements", max_files_per_trigger)
    return changelog(bin_summaries(stream), out, checkpoint, "update", available_now, trigger_seconds, ["bin"])
