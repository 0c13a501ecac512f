"""Queries over key/value records: the typed table and the raw ``key,value`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import approx, graph, keys
from stratum.sources.lines import parse_key_values, split_key_values
from stratum.sources.tables import read_table
from stratum.sources.writers import format_key_value_lines

SPLIT = "string_split(line, ',')"
KV_ROWS = (f"(SELECT line_id, {SPLIT}[1] AS key, {SPLIT}[2] AS value FROM kv_lines "
           f"WHERE len({SPLIT}) = 2)")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "keyed_records")


def _kv(spark: SparkSession, root: str) -> DataFrame:
    return parse_key_values(read_table(spark, root, "kv_lines"), keep=["line_id"])


def key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per key."""
    return keys.key_counts(_records(spark, root))


KEY_COUNTS_SQL = "SELECT key, count(*)::BIGINT AS n FROM keyed_records GROUP BY key"


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys on two or more rows, with their full count."""
    return keys.duplicate_keys(_records(spark, root))


DUPLICATE_KEYS_SQL = "SELECT key, count(*)::BIGINT AS n FROM keyed_records GROUP BY key HAVING count(*) > 1"


def most_frequent_key(spark: SparkSession, root: str) -> DataFrame:
    """The greatest (n, key) pair."""
    return keys.most_frequent_key(_records(spark, root))


MOST_FREQUENT_KEY_SQL = """SELECT count(*)::BIGINT AS n, key FROM keyed_records GROUP BY key
 ORDER BY n DESC, key DESC LIMIT 1"""


def top_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ten keys with the most rows, ranked."""
    return keys.top_keys(_records(spark, root))


TOP_KEYS_SQL = """SELECT CAST(row_number() OVER (ORDER BY n DESC, key DESC) AS INTEGER) AS rank, key, n
 FROM (SELECT key, count(*)::BIGINT AS n FROM keyed_records GROUP BY key) ORDER BY n DESC, key DESC LIMIT 10"""


def key_multiplicity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Keys and rows by number of occurrences."""
    return keys.key_multiplicity_summary(_records(spark, root))


KEY_MULTIPLICITY_SUMMARY_SQL = """SELECT n AS occurrences, count(*)::BIGINT AS n_keys, (n * count(*))::BIGINT AS n_rows
 FROM (SELECT key, count(*)::BIGINT AS n FROM keyed_records GROUP BY key) GROUP BY n"""


def conflicting_key_values(spark: SparkSession, root: str) -> DataFrame:
    """Keys carrying two or more distinct non-null values."""
    return keys.conflicting_key_values(_records(spark, root))


CONFLICTING_KEY_VALUES_SQL = """SELECT key, count(DISTINCT value)::BIGINT AS n_values, count(*)::BIGINT AS n
 FROM keyed_records GROUP BY key HAVING count(DISTINCT value) >= 2"""


def distinct_records(spark: SparkSession, root: str) -> DataFrame:
    """Records with exact repeats removed."""
    return keys.distinct_records(_records(spark, root))


DISTINCT_RECORDS_SQL = "SELECT DISTINCT key, value FROM keyed_records"


def to_triples(spark: SparkSession, root: str) -> DataFrame:
    """Statements (key, 'value', value) for every non-null value, as a set."""
    return graph.to_triples(_records(spark, root), "key", ["value"])


TO_TRIPLES_SQL = """SELECT DISTINCT CAST(key AS VARCHAR) AS subject, 'value' AS predicate,
 CAST(value AS VARCHAR) AS object FROM keyed_records WHERE value IS NOT NULL"""


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of the distinct keys and the exact row count."""
    return approx.approx_distinct_keys(_records(spark, root))


def approx_heavy_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys holding at least 1% of all rows."""
    return approx.approx_heavy_keys(_records(spark, root))


def export_key_value_lines(spark: SparkSession, root: str) -> DataFrame:
    """Records as ``key,value`` lines."""
    return format_key_value_lines(_records(spark, root))


EXPORT_KEY_VALUE_LINES_SQL = "SELECT key || ',' || coalesce(value, '') AS line FROM keyed_records"


def ingest_kv_lines(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, key, value`` of every well-formed two-field line."""
    return _kv(spark, root)


INGEST_KV_LINES_SQL = f"SELECT line_id, key, value FROM {KV_ROWS}"


def kv_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """``line_id, line, reason`` of every line that is not exactly two comma-separated fields.

    The complement of ``ingest_kv_lines``; together they hold every line once.
    """
    return split_key_values(read_table(spark, root, "kv_lines"), keep=["line_id"])[1]


def duplicate_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys on two or more well-formed lines, with their count."""
    return keys.duplicate_keys(_kv(spark, root))


DUPLICATE_KEYS_REPORT_SQL = f"SELECT key, count(*)::BIGINT AS n FROM {KV_ROWS} GROUP BY key HAVING count(*) > 1"


def most_frequent_key_report(spark: SparkSession, root: str) -> DataFrame:
    """The greatest (n, key) pair among well-formed lines."""
    return keys.most_frequent_key(_kv(spark, root))


MOST_FREQUENT_KEY_REPORT_SQL = f"""SELECT count(*)::BIGINT AS n, key FROM {KV_ROWS} GROUP BY key
 ORDER BY n DESC, key DESC LIMIT 1"""

KV_KEY_COUNTS_SQL = f"SELECT key, count(*)::BIGINT AS n FROM {KV_ROWS} GROUP BY key"


def latest_key_values(spark: SparkSession, root: str) -> DataFrame:
    """The value loaded last for each key of the key,value lines, and the key's number of lines."""
    return keys.latest_values(_kv(spark, root))


LATEST_KEY_VALUES_SQL = f"""SELECT key, arg_max(value, line_id) AS value, max(line_id) AS line_id, count(DISTINCT line_id)::BIGINT AS n
 FROM {KV_ROWS} GROUP BY key"""


def delivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which keys of the delivered lines are new to the records, bring another value or change nothing."""
    return keys.delivery_changes(_kv(spark, root), _records(spark, root))


DELIVERY_CHANGES_SQL = f"""WITH newest AS (SELECT key, arg_max(value, line_id) AS value, max(line_id) AS line_id FROM {KV_ROWS} GROUP BY key)
SELECT n.key, n.value, n.line_id, count(r.key)::BIGINT AS n_records,
 CASE WHEN count(r.key) = 0 THEN 'new' WHEN count_if(r.value = n.value) > 0 THEN 'same' ELSE 'changed' END AS change
 FROM newest n LEFT JOIN keyed_records r ON r.key = n.key GROUP BY n.key, n.value, n.line_id"""
