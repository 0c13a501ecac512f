"""Each named query against the DuckDB SQL beside it, run over the same tables.

A query function ``f`` in a plans module is paired with the constant
``F_SQL`` beside it. The streaming queries are paired with the SQL of the
batch answer they must reach.
"""

import inspect
import os

import pytest

from stratum.plans import clustering, graph, keys, lines, measurements, streams
from tests.helpers import compare, duck

SCALES = ["sf0.001", "odd"]


def _pairs():
    out = []
    for module in (measurements, lines, keys, graph, clustering):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and not name.startswith("_") and sql:
                out.append((name, fn, sql))
    out += [
        ("stream_ingest_measure_lines", streams.stream_ingest_measure_lines, lines.INGEST_MEASURE_LINES_SQL),
        ("stream_load_triples", streams.stream_load_triples, graph.LOAD_TRIPLES_SQL),
        ("stream_key_counts", streams.stream_key_counts, keys.KV_KEY_COUNTS_SQL),
        ("stream_duplicate_keys", streams.stream_duplicate_keys, keys.DUPLICATE_KEYS_REPORT_SQL),
        ("stream_most_frequent_key", streams.stream_most_frequent_key, keys.MOST_FREQUENT_KEY_REPORT_SQL),
        ("stream_profile", streams.stream_profile, measurements.PROFILE_SQL),
        ("stream_bin_summaries", streams.stream_bin_summaries, measurements.BIN_SUMMARIES_SQL),
    ]
    return out


PAIRS = _pairs()


def test_every_exact_query_has_sql():
    assert len(PAIRS) >= 70


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck(root)


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, scale, name, fn, sql):
    root, con = scale
    got = fn(spark, root).collect()
    want = con.execute(sql).fetchall()
    assert compare(got, want) is None, name
