"""Text sinks: measurement and key,value lines, and JSON report lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.json import json_value
from stratum.functions.times import parse_datetime


def _six_decimals(value: Column) -> Column:
    return (F.when(value.isNull(), F.lit(""))
            .when(F.isnan(value), F.lit("nan"))
            .when(value == F.lit(float("inf")), F.lit("inf"))
            .when(value == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(F.format_string("%.6f", value)))


def format_measurement_lines(readings: DataFrame, id_col: str = "id", group_col: str = "grp",
                             value_col: str = "value") -> DataFrame:
    """Headerless ``id<TAB>grp<TAB>value`` lines with six decimals; a null is an empty field."""
    cells = [
        F.coalesce(F.col(id_col).cast("string"), F.lit("")),
        F.coalesce(F.col(group_col).cast("string"), F.lit("")),
        F.coalesce(_six_decimals(F.col(value_col)), F.lit("")),
    ]
    return readings.select(F.concat_ws("\t", *cells).alias("line"))


def format_key_value_lines(records: DataFrame, key_col: str = "key", value_col: str = "value") -> DataFrame:
    """``key,value`` lines with no quoting; a null value leaves the line ending in the comma."""
    line = F.concat(F.coalesce(F.col(key_col), F.lit("")), F.lit(","),
                    F.coalesce(F.col(value_col), F.lit("")))
    return records.select(line.alias("line"))


RESOURCE = "http://example.com/resource#"
DATETIME_TYPE = "http://www.w3.org/2001/XMLSchema#dateTime"
# What an IRI may not hold: control characters, the blank and these marks. The per cent sign introduces escapes.
NOT_IN_IRI = r"""[\x00-\x20<>"{}|^`\\%]"""


def _iri(name: Column, base: str) -> Column:
    def escape(c: Column) -> Column:
        return F.when(c.rlike(NOT_IN_IRI), F.concat(F.lit("%"), F.lpad(F.hex(F.ascii(c).cast("long")), 2, "0"))).otherwise(c)

    escaped = F.array_join(F.transform(F.split(name, ""), escape), "")
    return F.concat(F.lit(f"<{base}"), F.when(name.rlike(NOT_IN_IRI), escaped).otherwise(name), F.lit(">"))


def format_ntriples(statements: DataFrame, links: Sequence[str] = ("hosts",), times: Sequence[str] = ("starts", "ends"),
                    base: str = RESOURCE) -> DataFrame:
    """One N-Triples ``line`` per row of ``subject, predicate, object``.

    Subjects, predicates and the objects of ``links`` are resources below ``base``; characters that an IRI may not
    hold are percent-encoded. Other objects are literals, typed as date-times where a predicate in ``times`` has
    a valid one.
    """
    text = F.col("object")
    for plain, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    timed = F.col("predicate").isin(*times) & parse_datetime(F.col("object")).isNotNull()
    literal = F.concat(F.lit('"'), text, F.lit('"'), F.when(timed, f"^^<{DATETIME_TYPE}>").otherwise(""))
    target = F.when(F.col("predicate").isin(*links), _iri(F.col("object"), base)).otherwise(literal)
    return statements.select(F.concat_ws(" ", _iri(F.col("subject"), base), _iri(F.col("predicate"), base), target, F.lit(".")).alias("line"))


def report_lines(row: DataFrame, names: dict[str, str] | Sequence[str] | None = None) -> DataFrame:
    """One line per column of a one-row (or few-row) result: JSON key, tab, JSON value.

    ``names`` maps column names to the keys written; by default the column
    names are the keys. Values of any type are rendered through a variant, so
    counts stay integers and doubles keep their shortest round-trip digits.
    """
    if names is None:
        names = {c: c for c in row.columns}
    elif not isinstance(names, dict):
        names = {c: c for c in names}
    entries = [F.struct(F.lit(key).alias("k"), F.col(col).cast("variant").alias("v"))
               for col, key in names.items()]
    exploded = row.select(F.explode(F.array(*entries)).alias("e"))
    line = F.concat(json_value(F.col("e.k")), F.lit("\t"), json_value(F.col("e.v")))
    return exploded.select(line.alias("line"))


# The names under which reports give a profile's columns, in their order.
PROFILE_REPORT_KEYS = {"n": "n", "mean": "mean", "std": "std", "min_value": "min", "max_value": "max", **{f"bin{i}": f"bin{i}" for i in range(7)}}


def group_report_lines(profiles: DataFrame, group: str = "grp") -> DataFrame:
    """``grp, position, name, value, line`` of each statistic of each group's profile.

    ``line`` is the JSON array of group and name, a tab, and the statistic as JSON.
    """
    entries = [F.struct(F.lit(i).alias("position"), F.lit(key).alias("name"), F.col(col).cast("double").alias("value"), json_value(F.col(col)).alias("_json"))
               for i, (col, key) in enumerate(PROFILE_REPORT_KEYS.items(), start=1)]
    rows = profiles.select(group, F.inline(F.array(*entries)))
    head = F.concat(F.lit("["), F.col(group).cast("string"), F.lit(', "'), F.col("name"), F.lit('"]\t'))
    return rows.select(group, "position", "name", "value", F.concat(head, "_json").alias("line"))


def write_grouped_lines(lines: DataFrame, path: str, group: str, order: str, mode: str = "overwrite") -> None:
    """Write a ``line`` column as text, each group's lines together and in ascending ``order``.

    Files hold ranges of groups, so tasks write in parallel and the files in order of their names are sorted.
    """
    lines.repartitionByRange(group).sortWithinPartitions(group, order).select("line").write.mode(mode).text(path)


def pair_lines(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """One line per row: JSON of ``key_col``, tab, JSON of ``value_col``."""
    line = F.concat(json_value(F.col(key_col)), F.lit("\t"), json_value(F.col(value_col)))
    return df.select(line.alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a ``line`` column as text files into the folder ``path``."""
    lines.select("line").write.mode(mode).text(path)


def write_records(df: DataFrame, path: str, layout: str = "measurements", mode: str = "overwrite") -> None:
    """Write readings as ``id<TAB>grp<TAB>value`` lines, or records as ``key,value`` lines.

    ``layout`` is ``'measurements'`` or ``'key_values'``.
    """
    if layout == "measurements":
        write_lines(format_measurement_lines(df), path, mode)
    elif layout == "key_values":
        write_lines(format_key_value_lines(df), path, mode)
    else:
        raise ValueError("layout must be 'measurements' or 'key_values'")


def write_report(row: DataFrame, path: str, names: dict[str, str] | Sequence[str] | None = None,
                 mode: str = "overwrite") -> None:
    """Write a small result as lines of JSON key, tab, JSON value (see ``report_lines``)."""
    write_lines(report_lines(row, names), path, mode)
