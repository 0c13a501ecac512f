"""Queries over delivered raw measurement lines (``measure_lines``).

These are the jobs that start from text: parse in one of the layouts, set
malformed lines aside, then profile, summarise or bin the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import histogram, lines, stats
from stratum.plans import sqlparts as Q
from stratum.sources.lines import parse_measurements, split_measurements
from stratum.sources.tables import read_table
from stratum.sources.writers import group_report_lines

REPORT_GROUPS = [7]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "measure_lines")


def ingest_measure_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings from every well-formed three-field line."""
    return parse_measurements(_lines(spark, root), "three_fields", keep=["line_id", "file", "line_no"])


INGEST_MEASURE_LINES_SQL = f"""SELECT line_id, file, line_no,
 TRY_CAST(regexp_extract(line, '{Q.THREE_FIELDS}', 1) AS BIGINT) AS id,
 TRY_CAST(regexp_extract(line, '{Q.THREE_FIELDS}', 2) AS BIGINT) AS grp,
 {Q.to_double(f"regexp_extract(line, '{Q.THREE_FIELDS}', 3)")} AS value
 FROM measure_lines WHERE regexp_matches(line, '{Q.THREE_FIELDS}')"""


def measure_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, line, reason`` of every line that is not three well-formed fields.

    The complement of ``ingest_measure_lines``: together they hold every
    delivered line exactly once, so rejected lines can be inspected and
    repaired instead of silently lost.
    """
    return split_measurements(_lines(spark, root), "three_fields", keep=["line_id"])[1]


def read_measurements_last_token(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, value`` where the value is the last token."""
    return parse_measurements(_lines(spark, root), "last_token", keep=["line_id"])


_LAST = f"regexp_extract(line, '{Q.LAST_TOKEN}', 1)"
READ_MEASUREMENTS_LAST_TOKEN_SQL = f"""SELECT line_id, {Q.to_double(_LAST)} AS value
 FROM measure_lines WHERE regexp_matches(line, '{Q.LAST_TOKEN}')"""


def read_measurements_last_two_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, grp, value`` where group and value are the last two tokens."""
    return parse_measurements(_lines(spark, root), "last_two_tokens", keep=["line_id"])


_TWO = f"regexp_extract(line, '{Q.LAST_TWO_TOKENS}', 2)"
READ_MEASUREMENTS_LAST_TWO_TOKENS_SQL = f"""SELECT line_id,
 TRY_CAST(regexp_extract(line, '{Q.LAST_TWO_TOKENS}', 1) AS BIGINT) AS grp, {Q.to_double(_TWO)} AS value
 FROM measure_lines WHERE regexp_matches(line, '{Q.LAST_TWO_TOKENS}')"""


def read_measurements_third_tab_field(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, value`` where the value is the third tab-separated field."""
    return parse_measurements(_lines(spark, root), "third_tab_field", keep=["line_id"])


_THIRD = f"regexp_extract(line, '{Q.THIRD_TAB_FIELD}', 1)"
READ_MEASUREMENTS_THIRD_TAB_FIELD_SQL = f"""SELECT line_id, {Q.to_double(_THIRD)} AS value
 FROM measure_lines WHERE regexp_matches(line, '{Q.THIRD_TAB_FIELD}')"""


def filtered_profile_report(spark: SparkSession, root: str, groups: list[int] | None = None) -> DataFrame:
    """The flagship: profile of group 7 from raw lines read as (…, group, value)."""
    readings = parse_measurements(_lines(spark, root), "last_two_tokens")
    return stats.profile(readings, groups=REPORT_GROUPS if groups is None else groups)


_TWO_ROWS = f"""(SELECT TRY_CAST(regexp_extract(line, '{Q.LAST_TWO_TOKENS}', 1) AS BIGINT) AS grp,
 {Q.to_double(_TWO)} AS value FROM measure_lines WHERE regexp_matches(line, '{Q.LAST_TWO_TOKENS}'))"""
_TWO_BINNED = f"(SELECT grp, value, {Q.EDGE_BIN} AS bin FROM {_TWO_ROWS} WHERE {Q.VALID})"
FILTERED_PROFILE_REPORT_SQL = f"SELECT {Q.PROFILE_COLUMNS} FROM {_TWO_BINNED} WHERE grp IN (7)"


def full_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Standard deviation, extremes and edge histogram of the last token of every line."""
    readings = parse_measurements(_lines(spark, root), "last_token")
    return stats.profile(readings).drop("mean")


_LAST_BINNED = f"""(SELECT value, {Q.EDGE_BIN} AS bin FROM (SELECT {Q.to_double(_LAST)} AS value FROM measure_lines
 WHERE regexp_matches(line, '{Q.LAST_TOKEN}')) WHERE {Q.VALID})"""
FULL_PROFILE_REPORT_SQL = f"""SELECT n, std, min_value, max_value, bin0, bin1, bin2, bin3, bin4, bin5, bin6
 FROM (SELECT {Q.PROFILE_COLUMNS} FROM {_LAST_BINNED})"""


def summary_stats_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample standard deviation and extremes of the third tab field of every line."""
    return stats.summary_stats(parse_measurements(_lines(spark, root), "third_tab_field"))


SUMMARY_STATS_REPORT_SQL = f"""SELECT count(value)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS std,
 min(value) AS min_value, max(value) AS max_value FROM (SELECT {Q.to_double(_THIRD)} AS value FROM measure_lines
 WHERE regexp_matches(line, '{Q.THIRD_TAB_FIELD}')) WHERE {Q.VALID}"""


def median_report(spark: SparkSession, root: str, groups: Sequence[int] | None = REPORT_GROUPS) -> DataFrame:
    """Statistics and histogram median of the listed groups (group 7 by default) from raw lines."""
    readings = parse_measurements(_lines(spark, root), "last_two_tokens")
    prof = stats.profile(readings, groups=groups)
    b, med = histogram.median_from_bins([F.col(f"bin{i}") for i in range(7)])
    return prof.select(*stats.STAT_COLUMNS, b.alias("median_bin"), med.alias("median"))


MEDIAN_REPORT_SQL = f"""WITH p AS (SELECT {Q.PROFILE_COLUMNS} FROM {_TWO_BINNED} WHERE grp IN (7)),
u AS (SELECT *, n // 2 AS h, bin1 AS c1, bin1 + bin2 AS c2, bin1 + bin2 + bin3 AS c3,
 bin1 + bin2 + bin3 + bin4 AS c4, bin1 + bin2 + bin3 + bin4 + bin5 AS c5 FROM p),
b AS (SELECT *, CASE WHEN bin1 > 0 AND c1 >= h THEN 1 WHEN bin2 > 0 AND c2 >= h THEN 2
 WHEN bin3 > 0 AND c3 >= h THEN 3 WHEN bin4 > 0 AND c4 >= h THEN 4 WHEN bin5 > 0 AND c5 >= h THEN 5 END AS mb FROM u)
SELECT n, mean, std, min_value, max_value, mb AS median_bin,
 0.2::DOUBLE * (mb - 1) + 0.2::DOUBLE * (h - (list_extract([c1, c2, c3, c4, c5], mb)
   - list_extract([bin1, bin2, bin3, bin4, bin5], mb))) / list_extract([bin1, bin2, bin3, bin4, bin5], mb) AS median
FROM b"""


def width_bin_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-bin counts of ten equal-width bins of the last token, with overall moments."""
    binned = histogram.width_bin_moments(parse_measurements(_lines(spark, root), "last_token"))
    return binned.select("bin", "n", "n_all", "mean_all", "std_all", "min_all", "max_all").orderBy("bin")


WIDTH_BIN_REPORT_SQL = f"""WITH v AS (SELECT value, {Q.WIDTH_BIN} AS bin FROM (SELECT {Q.to_double(_LAST)} AS value
 FROM measure_lines WHERE regexp_matches(line, '{Q.LAST_TOKEN}')) WHERE {Q.VALID}),
s AS (SELECT count(value)::BIGINT AS n_all, avg(value) AS mean_all, stddev_samp(value) AS std_all,
 min(value) AS min_all, max(value) AS max_all FROM v)
SELECT bin, count(*)::BIGINT AS n, any_value(n_all) AS n_all, any_value(mean_all) AS mean_all,
 any_value(std_all) AS std_all, any_value(min_all) AS min_all, any_value(max_all) AS max_all
 FROM v CROSS JOIN s GROUP BY bin ORDER BY bin"""


def _grouped_readings(spark: SparkSession, root: str) -> DataFrame:
    return parse_measurements(_lines(spark, root), "last_two_tokens").where("grp IS NOT NULL")


def width_bin_report_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Mergeable summaries of ten equal-width bins for every group of raw lines, beside the group's statistics."""
    return histogram.width_bin_moments(_grouped_readings(spark, root), by=["grp"])


WIDTH_BIN_REPORT_PER_GROUP_SQL = f"""WITH v AS (SELECT grp, value, {Q.WIDTH_BIN} AS bin FROM {_TWO_ROWS} WHERE {Q.VALID} AND grp IS NOT NULL),
s AS (SELECT grp, count(*)::BIGINT AS n_all, avg(value) AS mean_all, stddev_samp(value) AS std_all, min(value) AS min_all,
  max(value) AS max_all FROM v GROUP BY grp),
b AS (SELECT grp, bin, count(*)::BIGINT AS n, sum(value) AS total, sum(value * value) AS total_sq, min(value) AS min_value,
  max(value) AS max_value FROM v GROUP BY grp, bin)
SELECT b.*, n_all, mean_all, std_all, min_all, max_all FROM b JOIN s USING (grp)"""


def profile_per_group_report(spark: SparkSession, root: str) -> DataFrame:
    """The profile of every group of raw lines as twelve report lines per group."""
    return group_report_lines(stats.profile(_grouped_readings(spark, root), by=["grp"]))


def daily_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines, rejects and value statistics per day of arrival, each delivered line counted once."""
    return lines.daily_readings(_lines(spark, root))


_IS_READING = f"regexp_matches(line, '{Q.THREE_FIELDS}')"
DAILY_READINGS_REPORT_SQL = f"""WITH once AS ({{}}),
v AS (SELECT CAST(arrived_at AS DATE) AS day, {_IS_READING} AS good,
  CASE WHEN {_IS_READING} THEN {Q.to_double(f"regexp_extract(line, '{Q.THREE_FIELDS}', 3)")} END AS value FROM once)
SELECT day, count(*)::BIGINT AS n_lines, count_if(NOT good)::BIGINT AS n_rejected, count(value) FILTER (WHERE NOT isnan(value))::BIGINT AS n,
 avg(value) FILTER (WHERE NOT isnan(value)) AS mean, stddev_samp(value) FILTER (WHERE NOT isnan(value)) AS std,
 min(value) FILTER (WHERE NOT isnan(value)) AS min_value, max(value) FILTER (WHERE NOT isnan(value)) AS max_value FROM v GROUP BY day"""


def dedupe_redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """One copy of each (file, line_no): the earliest arrival, then the smallest line id."""
    return lines.dedupe_redelivered_lines(_lines(spark, root))


DEDUPE_REDELIVERED_LINES_SQL = """SELECT line_id, file, line_no, line, arrived_at FROM measure_lines
 QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY arrived_at, line_id) = 1"""


def file_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines, well-formed three-field lines, malformed lines, arrival span."""
    return lines.file_line_quality(_lines(spark, root))


FILE_LINE_QUALITY_SQL = f"""SELECT file, count(*)::BIGINT AS n_lines,
 count_if(regexp_matches(line, '{Q.THREE_FIELDS}'))::BIGINT AS n_good,
 (count(*) - count_if(regexp_matches(line, '{Q.THREE_FIELDS}')))::BIGINT AS n_bad,
 min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival FROM measure_lines GROUP BY file"""

DAILY_READINGS_REPORT_SQL = DAILY_READINGS_REPORT_SQL.format(DEDUPE_REDELIVERED_LINES_SQL)
