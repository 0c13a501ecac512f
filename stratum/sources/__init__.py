"""Table readers with declared schemas, raw-line parsers and text sinks."""

from stratum.sources.lines import (
    LAYOUTS,
    parse_key_values,
    parse_measurements,
    read_key_values,
    read_measurements,
    read_text_lines,
    split_key_values,
    split_measurements,
)
from stratum.sources.tables import SCHEMAS, read_table, read_table_stream, table_path
from stratum.sources.writers import (
    format_key_value_lines,
    format_measurement_lines,
    report_lines,
    write_lines,
    write_records,
    write_report,
)

__all__ = [
    "LAYOUTS",
    "SCHEMAS",
    "format_key_value_lines",
    "format_measurement_lines",
    "parse_key_values",
    "parse_measurements",
    "read_key_values",
    "read_measurements",
    "read_table",
    "read_table_stream",
    "read_text_lines",
    "report_lines",
    "split_key_values",
    "split_measurements",
    "table_path",
    "write_lines",
    "write_records",
    "write_report",
]
