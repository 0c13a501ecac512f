"""Queries over the typed readings table ``measurements`` (id, grp, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import approx, histogram, ranks, stats
from stratum.plans import sqlparts as Q
from stratum.sources.tables import read_table
from stratum.sources.writers import PROFILE_REPORT_KEYS, format_measurement_lines, report_lines

PROFILE_GROUPS = [7]
FILTER_GROUPS = [3, 7, 11]


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "measurements")


def filter_groups(spark: SparkSession, root: str) -> DataFrame:
    """Readings of groups 3, 7 and 11, pooled."""
    return stats.filter_groups(_readings(spark, root), FILTER_GROUPS).select("id", "grp", "value")


FILTER_GROUPS_SQL = "SELECT id, grp, value FROM measurements WHERE grp IN (3, 7, 11)"


def edge_bin(spark: SparkSession, root: str) -> DataFrame:
    """Each valid reading with its seven-bin edge bin."""
    return histogram.with_edge_bins(_readings(spark, root)).select("id", "grp", "value", "bin")


EDGE_BIN_SQL = f"SELECT id, grp, value, {Q.EDGE_BIN} AS bin FROM measurements WHERE {Q.VALID}"


def width_bin(spark: SparkSession, root: str) -> DataFrame:
    """Each valid reading with its equal-width bin on [0, 1]; 1.0 is bin 10."""
    return histogram.with_width_bins(_readings(spark, root)).select("id", "grp", "value", "bin")


WIDTH_BIN_SQL = f"SELECT id, grp, value, {Q.WIDTH_BIN} AS bin FROM measurements WHERE {Q.VALID}"


def width_bin_closed_top(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width bins where 1.0 joins bin 9."""
    return histogram.with_width_bins(_readings(spark, root), close_top=True) \
        .select("id", "grp", "value", "bin")


WIDTH_BIN_CLOSED_TOP_SQL = f"""SELECT id, grp, value,
 CASE WHEN value = 1.0::DOUBLE THEN 9 ELSE {Q.WIDTH_BIN} END AS bin FROM measurements WHERE {Q.VALID}"""


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of all valid values."""
    return stats.summary_stats(_readings(spark, root))


SUMMARY_STATS_SQL = f"""SELECT count(value)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS std,
 min(value) AS min_value, max(value) AS max_value FROM measurements WHERE {Q.VALID}"""


def edge_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Readings per non-empty edge bin."""
    return histogram.edge_histogram(_readings(spark, root))


EDGE_HISTOGRAM_SQL = f"""SELECT {Q.EDGE_BIN} AS bin, count(*)::BIGINT AS n FROM measurements
 WHERE {Q.VALID} GROUP BY 1"""


def profile(spark: SparkSession, root: str) -> DataFrame:
    """The pooled one-pass profile of group 7."""
    return stats.profile(_readings(spark, root), groups=PROFILE_GROUPS)


_BINNED = f"(SELECT value, grp, {Q.EDGE_BIN} AS bin FROM measurements WHERE {Q.VALID})"
PROFILE_SQL = f"SELECT {Q.PROFILE_COLUMNS} FROM {_BINNED} WHERE grp IN (7)"


def profile_all_groups(spark: SparkSession, root: str) -> DataFrame:
    """The one-pass profile over every reading."""
    return stats.profile(_readings(spark, root), groups=[])


PROFILE_ALL_GROUPS_SQL = f"SELECT {Q.PROFILE_COLUMNS} FROM {_BINNED}"


def profile_per_group(spark: SparkSession, root: str) -> DataFrame:
    """The one-pass profile of every non-null group."""
    rows = _readings(spark, root).where(F.col("grp").isNotNull())
    return stats.profile(rows, by=["grp"])


PROFILE_PER_GROUP_SQL = f"SELECT grp, {Q.PROFILE_COLUMNS} FROM {_BINNED} WHERE grp IS NOT NULL GROUP BY grp"


def histogram_median(spark: SparkSession, root: str) -> DataFrame:
    """Median estimated from the edge histogram of all valid readings."""
    return histogram.histogram_median(stats.profile(_readings(spark, root)))


def histogram_median_with_underflow(spark: SparkSession, root: str) -> DataFrame:
    """Histogram median where values below zero count towards the running rank."""
    return histogram.histogram_median(stats.profile(_readings(spark, root)), count_underflow=True)


def _median_sql(underflow: bool, by_group: bool) -> str:
    """DuckDB SQL for the histogram median, over all rows or per group."""
    key = "grp, " if by_group else ""
    valid = f"{Q.VALID} AND grp IS NOT NULL" if by_group else Q.VALID
    part = "PARTITION BY grp " if by_group else ""
    join_t = "JOIN t USING (grp)" if by_group else "CROSS JOIN t"
    under = "coalesce((SELECT sum(n) FROM h h0 WHERE h0.bin = 0{}), 0)".format(
        " AND h0.grp = w.grp" if by_group else "")
    base = under if underflow else "0"
    blocked = f"AND {under} < t.total // 2" if underflow else ""
    if by_group:
        tail = "SELECT grp, bin AS median_bin, median FROM m QUALIFY row_number() OVER (PARTITION BY grp ORDER BY bin) = 1"
    else:
        tail = ("SELECT bin AS median_bin, 0.2::DOUBLE * (bin - 1) AS lower, "
                "0.2::DOUBLE * (bin - 1) + 0.2::DOUBLE AS upper, median FROM m ORDER BY bin LIMIT 1")
    return f"""WITH v AS (SELECT {key}{Q.EDGE_BIN} AS bin FROM measurements WHERE {valid}),
h AS (SELECT {key}bin, count(*) AS n FROM v GROUP BY ALL),
t AS (SELECT {key}sum(n) AS total FROM h GROUP BY ALL),
w AS (SELECT {key}bin, n, sum(n) OVER ({part}ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM h WHERE bin BETWEEN 1 AND 5),
c AS (SELECT w.*, w.cum + {base} AS walked, t.total FROM w {join_t}
      WHERE w.cum + {base} >= t.total // 2 {blocked}),
m AS (SELECT *, 0.2::DOUBLE * (bin - 1) + 0.2::DOUBLE * ((total // 2) - (walked - n)) / n AS median FROM c)
{tail}"""


HISTOGRAM_MEDIAN_SQL = _median_sql(False, False)
HISTOGRAM_MEDIAN_WITH_UNDERFLOW_SQL = _median_sql(True, False)


def median_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Histogram median of every non-null group, from one grouped profile."""
    rows = _readings(spark, root).where(F.col("grp").isNotNull())
    med = histogram.histogram_median(stats.profile(rows, by=["grp"]), by=["grp"])
    return med.select("grp", "median_bin", "median")


MEDIAN_PER_GROUP_SQL = _median_sql(False, True)


def bin_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Mergeable summaries per equal-width bin."""
    return stats.bin_summaries(_readings(spark, root))


BIN_SUMMARIES_SQL = f"""SELECT {Q.WIDTH_BIN} AS bin, count(*)::BIGINT AS n, sum(value) AS total,
 sum(value * value) AS total_sq, min(value) AS min_value, max(value) AS max_value
 FROM measurements WHERE {Q.VALID} GROUP BY 1"""


def merge_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Overall statistics folded from per-group partial summaries."""
    return stats.merge_summaries(stats.partial_summaries(_readings(spark, root), "grp"))


MERGE_SUMMARIES_SQL = f"""WITH p AS (SELECT grp, count(*) AS n, sum(value) AS total, sum(value * value) AS total_sq,
 min(value) AS mn, max(value) AS mx FROM measurements WHERE {Q.VALID} GROUP BY grp),
m AS (SELECT sum(n)::BIGINT AS n, sum(total) AS total, sum(total_sq) AS total_sq, min(mn) AS mn, max(mx) AS mx FROM p)
SELECT coalesce(n, 0)::BIGINT AS n, total / n AS mean,
 CASE WHEN n >= 2 THEN sqrt(greatest((total_sq - total * total / n) / (n - 1), 0.0::DOUBLE)) END AS std,
 mn AS min_value, mx AS max_value FROM m"""


def cumulative_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Running count of the edge histogram beside the grand total."""
    return histogram.cumulative_histogram(histogram.edge_histogram(_readings(spark, root)))


CUMULATIVE_HISTOGRAM_SQL = f"""WITH h AS ({EDGE_HISTOGRAM_SQL})
SELECT bin, n, (sum(n) OVER (ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cum,
 (sum(n) OVER ())::BIGINT AS total FROM h"""


def width_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the non-empty equal-width bins in bin order."""
    return histogram.width_histogram(_readings(spark, root))


WIDTH_HISTOGRAM_SQL = f"""SELECT {Q.WIDTH_BIN} AS bin, count(*)::BIGINT AS n FROM measurements
 WHERE {Q.VALID} GROUP BY 1 ORDER BY 1"""


def value_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Null groups, null values, NaN, out-of-range values and repeated rows."""
    return stats.value_quality_counts(_readings(spark, root))


VALUE_QUALITY_COUNTS_SQL = """SELECT count(*)::BIGINT AS n_rows, count_if(grp IS NULL)::BIGINT AS n_null_grp,
 count_if(value IS NULL)::BIGINT AS n_null_value, count_if(isnan(value))::BIGINT AS n_nan,
 count_if(value < 0)::BIGINT AS n_below, count_if(value > 1 AND NOT isnan(value))::BIGINT AS n_above,
 (count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, grp, value FROM measurements)))::BIGINT AS n_repeated
 FROM measurements"""


def group_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per non-null group."""
    return stats.group_row_counts(_readings(spark, root))


GROUP_ROW_COUNTS_SQL = "SELECT grp, count(*)::BIGINT AS n FROM measurements WHERE grp IS NOT NULL GROUP BY grp"


def approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Deciles of all valid values within a rank error of N / 10000."""
    return approx.approx_quantiles(_readings(spark, root))


def approx_median_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Median of each group's values within a small rank error."""
    return approx.approx_median_per_group(_readings(spark, root))


def export_measurement_lines(spark: SparkSession, root: str) -> DataFrame:
    """Readings as headerless tab-separated lines with six decimals."""
    return format_measurement_lines(_readings(spark, root))


EXPORT_MEASUREMENT_LINES_SQL = """SELECT coalesce(CAST(id AS VARCHAR), '') || chr(9) || coalesce(CAST(grp AS VARCHAR), '')
 || chr(9) || coalesce(CASE WHEN isnan(value) THEN 'nan' ELSE printf('%.6f', value) END, '') AS line
 FROM measurements"""


def profile_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The pooled profile of group 7 as lines of JSON key, tab, JSON value."""
    return report_lines(profile(spark, root), PROFILE_REPORT_KEYS)


def outlying_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings far outside the usual range of their own group."""
    return ranks.outlying_readings(_readings(spark, root))


OUTLYING_READINGS_SQL = f"""WITH r AS (SELECT id, grp, value FROM measurements WHERE grp IS NOT NULL AND {Q.VALID} AND NOT isinf(value)),
ranked AS (SELECT grp, value, row_number() OVER (PARTITION BY grp ORDER BY value) AS rank, count(*) OVER (PARTITION BY grp) AS n FROM r),
q AS (SELECT grp, max(value) FILTER (WHERE rank = (n + 3) // 4) AS q1, max(value) FILTER (WHERE rank = (3 * n + 3) // 4) AS q3 FROM ranked GROUP BY grp),
bounds AS (SELECT grp, q1 - 1.5::DOUBLE * (q3 - q1) AS low, q3 + 1.5::DOUBLE * (q3 - q1) AS high FROM q)
SELECT id, grp, value, low, high FROM r JOIN bounds USING (grp) WHERE value < low OR value > high"""


def group_deviation(spark: SparkSession, root: str) -> DataFrame:
    """How far the distribution of each group's readings departs from that of all."""
    return ranks.group_deviation(_readings(spark, root))


GROUP_DEVIATION_SQL = f"""WITH v AS (SELECT grp, value FROM measurements WHERE {Q.VALID}),
f AS (SELECT DISTINCT value, cume_dist() OVER (ORDER BY value) AS up_to, (rank() OVER (ORDER BY value) - 1) / (SELECT count(*) FROM v) AS below FROM v),
g AS (SELECT DISTINCT grp, value, count(*) OVER (PARTITION BY grp) AS n, cume_dist() OVER (PARTITION BY grp ORDER BY value) AS up_to,
 (rank() OVER (PARTITION BY grp ORDER BY value) - 1) / count(*) OVER (PARTITION BY grp) AS below FROM v WHERE grp IS NOT NULL)
SELECT grp, any_value(n)::BIGINT AS n, max(greatest(abs(g.up_to - f.up_to), abs(g.below - f.below))) AS distance FROM g JOIN f USING (value) GROUP BY grp"""
