"""Column expressions shared by the operators."""

from stratum.functions.bins import EDGES, edge_bin, width_bin
from stratum.functions.grammar import (
    INTEGER,
    NUMBER,
    WHITESPACE,
    is_number,
    to_double,
)
from stratum.functions.json import json_value
from stratum.functions.times import DATETIME_PATTERN, parse_datetime

__all__ = [
    "DATETIME_PATTERN",
    "EDGES",
    "INTEGER",
    "NUMBER",
    "WHITESPACE",
    "edge_bin",
    "is_number",
    "json_value",
    "parse_datetime",
    "to_double",
    "width_bin",
]
