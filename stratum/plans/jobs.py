"""Jobs that run a query over the tables and write what it delivers.

Reports are written as lines of JSON key, tab, JSON value into one text
folder; exports as text files; typed results as Parquet tables. Each job
returns a small dict describing what it wrote. Loads of delivered lines are
the streaming jobs run until the input is exhausted: they keep progress in a
checkpoint, so a job stopped half way resumes without losing or doubling rows.

Run from the command line as
``python -m stratum.plans.jobs <job> <data_root> <output_folder> [group ...]``.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.bins import edge_bin
from stratum.operators import graph as graph_ops
from stratum.operators import cluster as K
from stratum.operators.histogram import median_of_groups
from stratum.plans import clustering, graph, keys, lines, measurements
from stratum.sources.lines import flag_measurements, parse_key_values, parse_measurements, read_text_lines
from stratum.sources.tables import read_table
from stratum.sources.latest import load_latest
from stratum.sources.writers import PROFILE_REPORT_KEYS, pair_lines, report_lines, write_grouped_lines, write_lines, write_records
from stratum.streaming import jobs as streams

REPORT_KEYS = PROFILE_REPORT_KEYS


def _write_row(spark: SparkSession, row: dict, out: str, names: dict[str, str], schema) -> dict:
    """Write a one-row result, already collected, as report lines in one text folder."""
    df = spark.createDataFrame([tuple(row[c] for c in schema.fieldNames())], schema)
    write_lines(report_lines(df, names).coalesce(1), out)
    return row


def _report(spark: SparkSession, result: DataFrame, out: str, names: dict[str, str] | None = None) -> dict:
    """Compute a one-row result once, write it as report lines and return its values."""
    rows = result.take(2)
    if len(rows) != 1:
        raise ValueError(f"a report needs exactly one row, got {'none' if not rows else 'more'}")
    names = names or {c: c for c in result.columns}
    return _write_row(spark, rows[0].asDict(), out, names, result.schema)


def filtered_profile_report(spark: SparkSession, root: str, out: str,
                            groups: Sequence[int] | None = (7,)) -> dict:
    """Profile of the listed groups from raw lines, with the count of malformed lines.

    Lines are read as (..., group, value) from their last two tokens. An empty
    group list keeps every line. One scan: a single aggregate both profiles the
    kept values and counts the lines that do not fit the layout.
    """
    flagged = flag_measurements(read_table(spark, root, "measure_lines"), "last_two_tokens")
    ok = F.col("well_formed")
    kept = ok & F.col("grp").isin([int(g) for g in groups]) if groups else ok
    v = F.when(kept & ~F.isnan("value"), F.col("value"))
    b = edge_bin(v)
    result = flagged.agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"),
        *[F.count_if(v.isNotNull() & (b == i)).alias(f"bin{i}") for i in range(7)],
        F.count_if(~ok).alias("malformed"))
    return _report(spark, result, out, {**REPORT_KEYS, "malformed": "malformed"})


def full_profile_report(spark: SparkSession, root: str, out: str) -> dict:
    """Deviation, extremes and edge histogram of the last token of every line, as a report."""
    names = {k: v for k, v in REPORT_KEYS.items() if k != "mean"}
    return _report(spark, lines.full_profile_report(spark, root), out, names)


def summary_stats_report(spark: SparkSession, root: str, out: str) -> dict:
    """Statistics of the third tab field of every line, as a report."""
    return _report(spark, lines.summary_stats_report(spark, root), out)


def median_report(spark: SparkSession, root: str, out: str, groups: Sequence[int] | None = (7,)) -> dict:
    """Statistics and histogram median of the listed groups from raw lines, as a report.

    An empty group list keeps every line.
    """
    return _report(spark, lines.median_report(spark, root, groups or None), out)


def width_bin_report(spark: SparkSession, root: str, out: str) -> dict:
    """The ten equal-width bins of the last token and their counts, one line per bin in ascending order."""
    write_lines(pair_lines(lines.width_bin_report(spark, root), "bin", "n").coalesce(1), out)
    return {"out": out}


def median_text_files(spark: SparkSession, path: str, out: str, group_lists: Sequence[str] = ("",)) -> dict:
    """Statistics and histogram median of lists of groups from the text files at ``path``, as one report per list.

    Lines end in a line feed, a carriage return or both. A list such as ``3,7,11`` is pooled; an empty one
    keeps every group. All lists are answered in one pass. The report of each is in ``out`` under the list's
    own text, or ``all``.
    """
    result = median_of_groups(parse_measurements(read_text_lines(spark, path), "last_two_tokens"), group_lists)
    rows = {row["groups"]: row.asDict() for row in result.collect()}
    for groups, row in rows.items():
        _write_row(spark, row, f"{out}/{groups or 'all'}", {c: c for c in result.columns}, result.schema)
    return rows


def width_bin_report_per_group(spark: SparkSession, root: str, out: str) -> dict:
    """Each group's equal-width bins as lines of JSON group and bin, tab, JSON count, by group and bin."""
    bins = lines.width_bin_report_per_group(spark, root)
    line = F.concat(F.lit("["), F.col("grp").cast("string"), F.lit(", "), F.col("bin").cast("string"), F.lit("]\t"), F.col("n").cast("string"))
    write_grouped_lines(bins.select("grp", "bin", line.alias("line")), out, "grp", "bin")
    return {"out": out}


def profile_per_group_report(spark: SparkSession, root: str, out: str) -> dict:
    """The profile of every group as report lines, each group's twelve lines together and in order."""
    write_grouped_lines(lines.profile_per_group_report(spark, root), out, "grp", "position")
    return {"out": out}


def profile_report_lines(spark: SparkSession, root: str, out: str) -> dict:
    """The pooled profile of group 7 as report lines in one text folder."""
    return _report(spark, measurements.profile(spark, root), out, REPORT_KEYS)


def duplicate_keys_report(spark: SparkSession, root: str, out: str) -> dict:
    """Every key on two or more well-formed key,value lines, one report line per key.

    The lines are written by the executors in parallel, however many keys repeat.
    """
    write_lines(pair_lines(keys.duplicate_keys_report(spark, root), "key", "n"), out)
    return {"out": out}


def most_frequent_key_report(spark: SparkSession, root: str, out: str) -> dict:
    """The most frequent key as one line: JSON count, tab, JSON key."""
    top = keys.most_frequent_key_report(spark, root)
    write_lines(pair_lines(top, "n", "key").coalesce(1), out)
    return {"out": out}


def export_measurement_lines(spark: SparkSession, root: str, out: str) -> dict:
    """Readings as tab-separated text files with six decimals."""
    write_records(read_table(spark, root, "measurements"), out, "measurements")
    return {"out": out}


def export_key_value_lines(spark: SparkSession, root: str, out: str) -> dict:
    """Keyed records as ``key,value`` text files."""
    write_records(read_table(spark, root, "keyed_records"), out, "key_values")
    return {"out": out}


def export_graph_ntriples(spark: SparkSession, root: str, out: str) -> dict:
    """The event graph as N-Triples text files."""
    write_lines(graph.export_graph_ntriples(spark, root), out)
    return {"out": out}


def hosted_events_typed(spark: SparkSession, root: str, out: str) -> dict:
    """Named hosts, topics and parsed start times as a Parquet table."""
    graph.hosted_events_typed(spark, root).write.mode("overwrite").parquet(out)
    return {"out": out}


def event_table(spark: SparkSession, root: str, out: str) -> dict:
    """One row per event with all that is known about it, as a Parquet table."""
    graph.event_table(spark, root).write.mode("overwrite").parquet(out)
    return {"out": out}


def latest_key_values(spark: SparkSession, root: str, out: str) -> dict:
    """Bring the key/value table at ``out`` up to date from the key,value lines under ``root``.

    Lines loaded before change nothing. ``sources.latest.read_latest`` reads the table.
    """
    records = parse_key_values(read_table(spark, root, "kv_lines"), keep=["line_id"])
    return {"out": out, "version": load_latest(records, out)}


def load_triples(spark: SparkSession, root: str, out: str) -> dict:
    """The statement set stored partitioned by predicate for the pattern queries."""
    graph_ops.write_graph(graph.load_triples(spark, root), out)
    return {"out": out}


def kmeans_job(spark: SparkSession, root: str, out: str) -> dict:
    """Ten rounds from the k6 centroids: labels, final centroids, trace and rejected points.

    Writes ``out/assignments``, ``out/centroids`` and ``out/trace`` as Parquet
    tables and returns the number of rejected points.
    """
    points = read_table(spark, root, "points")
    start = K.centroid_list(read_table(spark, root, "init_centroids"), clustering.MAIN_RUN)
    res = K.kmeans(points, start, clustering.MAIN_ROUNDS)
    res.assignments.select("id", "cluster").write.mode("overwrite").parquet(f"{out}/assignments")
    res.centroid_table(spark).write.mode("overwrite").parquet(f"{out}/centroids")
    res.trace(spark).write.mode("overwrite").parquet(f"{out}/trace")
    return {"out": out, "invalid_points": res.n_invalid, "final_variation": res.history[-1][1]}


def ingest_measure_lines(spark: SparkSession, root: str, out: str) -> dict:
    """Typed readings in ``out/rows`` and malformed lines with a reason in ``out/quarantine``.

    The checkpoint lies in ``out`` too, so a later session loads only what is new.
    """
    streams.ingest_measure_lines_stream(spark, root, out, f"{out}/_checkpoint")
    return {"out": out}


def ingest_kv_lines(spark: SparkSession, root: str, out: str) -> dict:
    """Key,value records in ``out/rows`` and malformed lines with a reason in ``out/quarantine``.

    The checkpoint lies in ``out`` too, so a later session loads only what is new.
    """
    streams.ingest_kv_lines_stream(spark, root, out, f"{out}/_checkpoint")
    return {"out": out}


JOBS = {
    "filtered_profile_report": filtered_profile_report,
    "full_profile_report": full_profile_report,
    "summary_stats_report": summary_stats_report,
    "median_report": median_report,
    "width_bin_report": width_bin_report,
    "width_bin_report_per_group": width_bin_report_per_group,
    "profile_per_group_report": profile_per_group_report,
    "median_text_files": median_text_files,
    "profile_report_lines": profile_report_lines,
    "duplicate_keys_report": duplicate_keys_report,
    "most_frequent_key_report": most_frequent_key_report,
    "export_measurement_lines": export_measurement_lines,
    "export_key_value_lines": export_key_value_lines,
    "export_graph_ntriples": export_graph_ntriples,
    "hosted_events_typed": hosted_events_typed,
    "event_table": event_table,
    "latest_key_values": latest_key_values,
    "load_triples": load_triples,
    "kmeans_job": kmeans_job,
    "ingest_measure_lines": ingest_measure_lines,
    "ingest_kv_lines": ingest_kv_lines,
}


def main(argv: Sequence[str]) -> None:
    if len(argv) < 3 or argv[0] not in JOBS:
        raise SystemExit(f"usage: python -m stratum.plans.jobs <{'|'.join(JOBS)}> <data_root> <out> [group ...]")
    from stratum.session import build_session

    spark = build_session(f"stratum-{argv[0]}")
    name, root, out, *rest = argv
    if name in ("filtered_profile_report", "median_report"):
        print(JOBS[name](spark, root, out, [int(g) for g in rest]))
    elif name == "median_text_files":
        print(median_text_files(spark, root, out, rest or [""]))
    else:
        print(JOBS[name](spark, root, out))


if __name__ == "__main__":
    main(sys.argv[1:])
