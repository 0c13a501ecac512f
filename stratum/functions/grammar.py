"""The token grammar of raw measurement lines, as Java regular expressions.

A token is a maximal run of characters that are not whitespace. An integer is
an optional sign and ASCII digits. A number is an optional sign and digits with
an optional fraction and exponent, or nan, inf or infinity in any letter case.
The same patterns are valid RE2 syntax, so SQL over DuckDB can use them too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace between tokens: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]"
# The same set without the tab, for trimming one tab-separated field.
WHITESPACE_NO_TAB = r"[ \n\x0B\f\r]"
INTEGER = r"[+-]?[0-9]+"
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|(?i:infinity|inf|nan))"

# Exactly three tokens: id, group, value.
THREE_FIELDS = rf"^{WHITESPACE}*({INTEGER}){WHITESPACE}+({INTEGER}){WHITESPACE}+({NUMBER}){WHITESPACE}*\z"
# The last two tokens are a group and a value.
LAST_TWO_TOKENS = rf"(?:^|{WHITESPACE})({INTEGER}){WHITESPACE}+({NUMBER}){WHITESPACE}*\z"
# The last token is a value.
LAST_TOKEN = rf"(?:^|{WHITESPACE})({NUMBER}){WHITESPACE}*\z"
# The third tab-separated field, blanks around it removed, is a value.
THIRD_TAB_FIELD = rf"^[^\t]*\t[^\t]*\t{WHITESPACE_NO_TAB}*({NUMBER}){WHITESPACE_NO_TAB}*(?:\t|\z)"


def is_number(token: Column) -> Column:
    """True when the whole token is a number of the grammar."""
    return token.rlike(rf"^{NUMBER}\z")


def to_double(token: Column) -> Column:
    """Convert a token already known to match NUMBER; nan gives NaN, inf gives infinity.

    A token that is no number gives null.
    """
    return F.when(token.rlike(r"^[+-]?(?i:nan)\z"), F.lit(float("nan"))).otherwise(token.try_cast("double"))


def to_long(token: Column) -> Column:
    """Convert an integer token; a token too long for 64 bits gives null."""
    return token.try_cast("bigint")


def extract(line: Column, pattern: str, group: int) -> Column:
    """Group ``group`` of the first match of ``pattern``, or null when nothing matches."""
    found = F.regexp_extract(line, pattern, group)
    return F.when(line.rlike(pattern), found)
