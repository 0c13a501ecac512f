"""Key counts, duplicates and the most frequent key.

Keys compare exactly as strings (binary order, which is Unicode code point
order): case, blanks and padding matter and the empty string is a key. Every
count is a partial-then-final aggregate, so a hot key is combined on each task
before the exchange and cannot pile up in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def key_counts(df: DataFrame, key: str = "key") -> DataFrame:
    """``key, n``: rows per key, values ignored. Null keys are not counted."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def duplicate_keys(df: DataFrame, key: str = "key") -> DataFrame:
    """Keys seen on two or more rows, with their full count. Nothing is removed."""
    return key_counts(df, key).where(F.col("n") > 1)


def _rank_order(key: str):
    return [F.col("n").desc(), F.col(key).desc()]


def most_frequent_key(df: DataFrame, key: str = "key") -> DataFrame:
    """The greatest ``(n, key)`` pair: the top count, ties to the greatest key.

    Planned as a top-1 per task followed by a merge of one row per task.
    No row for empty input.
    """
    return key_counts(df, key).orderBy(*_rank_order(key)).limit(1).select("n", key)


def top_keys(df: DataFrame, key: str = "key", k: int = 10) -> DataFrame:
    """The first ``k`` keys in most-frequent order with their rank from 1."""
    top = key_counts(df, key).orderBy(*_rank_order(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(*_rank_order(key)))
    return top.select(rank.cast("int").alias("rank"), key, "n")


def key_multiplicity_summary(df: DataFrame, key: str = "key") -> DataFrame:
    """How many keys occur exactly c times, and the rows they hold."""
    counts = key_counts(df, key)
    return counts.groupBy(F.col("n").alias("occurrences")).agg(
        F.count(F.lit(1)).alias("n_keys")).select(
        "occurrences", "n_keys", (F.col("occurrences") * F.col("n_keys")).alias("n_rows"))


def conflicting_key_values(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Keys with two or more distinct non-null values; ``n`` counts all the key's rows.

    Spark plans the distinct count as a two-level aggregate on (key, value)
    first, so a hot key is still combined per task.
    """
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count_distinct(F.col(value)).alias("n_values"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n_values") >= 2))


def distinct_records(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """One row per distinct ``(key, value)`` pair; nulls compare equal."""
    return df.select(key, value).distinct()


def latest_values(records: DataFrame) -> DataFrame:
    """``key, value, line_id, n``: the value of each key's greatest ``line_id``, and its number of lines.

    A line that comes more than once counts once.
    """
    lines = records.select("key", "value", "line_id").dropDuplicates(["key", "line_id"])
    return merge_latest(lines.withColumn("n", F.lit(1).cast("bigint")))


def merge_latest(parts: DataFrame) -> DataFrame:
    """One row per key from several tables of :func:`latest_values` over different lines."""
    newest = F.max_by(F.struct("value", "line_id"), "line_id")
    return parts.groupBy("key").agg(newest.alias("newest"), F.sum("n").alias("n")).select("key", "newest.value", "newest.line_id", "n")


def delivery_changes(delivered: DataFrame, records: DataFrame) -> DataFrame:
    """``key, value, line_id, n_records, change``: what loading delivered lines would do to a record table.

    A key's value is that of its greatest ``line_id``. ``change`` is ``new`` for a key that ``records`` lacks,
    ``same`` where one of its records holds the value already, and ``changed`` otherwise. ``n_records`` counts
    the key's records. Each join has one row per key or record on both sides, so no key is hot.
    """
    newest = F.max_by(F.struct("value", "line_id"), "line_id")
    lines = delivered.groupBy("key").agg(newest.alias("newest")).select("key", "newest.value", "newest.line_id")
    held = records.select("key", "value", F.lit(True).alias("held")).distinct()
    found = lines.join(key_counts(records), "key", "left").join(held, ["key", "value"], "left")
    change = F.when(F.col("n").isNull(), "new").when(F.col("held"), "same").otherwise("changed")
    return found.select("key", "value", "line_id", F.coalesce("n", F.lit(0).cast("bigint")).alias("n_records"), change.alias("change"))
