"""SQL fragments (DuckDB dialect) shared by the DuckDB SQL that states what each query returns."""

from stratum.functions import grammar as G
from stratum.functions.times import DATETIME_PATTERN

VALID = "value IS NOT NULL AND NOT isnan(value)"

# Seven edge bins over the literal edges 0.0, 0.2, 0.4, 0.6, 0.8 and 1.0.
EDGE_BIN = """CAST(CASE WHEN value < 0.0::DOUBLE THEN 0 WHEN value < 0.2::DOUBLE THEN 1
 WHEN value < 0.4::DOUBLE THEN 2 WHEN value < 0.6::DOUBLE THEN 3 WHEN value < 0.8::DOUBLE THEN 4
 WHEN value <= 1.0::DOUBLE THEN 5 ELSE 6 END AS INTEGER)"""

# Ten bins of width 0.1 on [0, 1]; 1.0 itself becomes bin 10.
WIDTH_BIN = """CAST(CASE WHEN value < 0.0::DOUBLE THEN 0 WHEN value > 1.0::DOUBLE THEN 9
 ELSE floor((value - 0.0::DOUBLE) / 0.1::DOUBLE) END AS INTEGER)"""

PROFILE_COLUMNS = """count(value)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS std,
 min(value) AS min_value, max(value) AS max_value,
 count_if(bin = 0)::BIGINT AS bin0, count_if(bin = 1)::BIGINT AS bin1, count_if(bin = 2)::BIGINT AS bin2,
 count_if(bin = 3)::BIGINT AS bin3, count_if(bin = 4)::BIGINT AS bin4, count_if(bin = 5)::BIGINT AS bin5,
 count_if(bin = 6)::BIGINT AS bin6"""


def to_double(token: str) -> str:
    """SQL for a token known to match the number grammar."""
    return (f"CASE WHEN regexp_matches(lower({token}), '^[+-]?nan$') THEN 'nan'::DOUBLE "
            f"ELSE TRY_CAST({token} AS DOUBLE) END")


THREE_FIELDS = G.THREE_FIELDS
LAST_TWO_TOKENS = G.LAST_TWO_TOKENS
LAST_TOKEN = G.LAST_TOKEN
THIRD_TAB_FIELD = G.THIRD_TAB_FIELD


def parse_time(text: str) -> str:
    """SQL for a strict date-time parse: null unless the text names a real date and time."""
    return (f"CASE WHEN regexp_matches({text}, '{DATETIME_PATTERN}') "
            f"THEN TRY_CAST(regexp_replace({text}, 'Z$', '') AS TIMESTAMP) END")


GRAPH = "(SELECT DISTINCT subject, predicate, object FROM triples)"
