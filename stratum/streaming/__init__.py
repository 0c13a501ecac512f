"""Structured Streaming versions of the loads and running aggregates.

Every job reads its table as a stream with the declared schema, keeps its
progress (and any aggregation state) in a checkpoint folder, and writes in a
way that a replayed micro-batch cannot duplicate: either Spark's file sink,
whose commit log makes appends exactly-once, or ``foreachBatch`` writes that
overwrite one folder per batch id. Run with ``available_now=True`` a job
processes what is there and stops; started again over the same checkpoint it
resumes where it stopped.
"""

from stratum.streaming.jobs import (
    ingest_kv_lines_stream,
    ingest_measure_lines_stream,
    key_counts_stream,
    latest_rows,
    load_triples_stream,
    profile_stream,
    bin_summaries_stream,
)

__all__ = [
    "bin_summaries_stream",
    "ingest_kv_lines_stream",
    "ingest_measure_lines_stream",
    "key_counts_stream",
    "latest_rows",
    "load_triples_stream",
    "profile_stream",
]
