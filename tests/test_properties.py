"""Properties over random readings, odd values included."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratum.operators import histogram, stats
from stratum.sources import writers
from stratum.sources.lines import parse_measurements

VALUES = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([0.0, 0.2, 0.4, 0.6, 0.8, 1.0]),
    st.floats(min_value=-2.0, max_value=3.0, allow_nan=False),
)
ROWS = st.lists(st.tuples(st.integers(0, 50), st.one_of(st.none(), st.integers(0, 4)), VALUES),
                min_size=0, max_size=40)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def readings(spark, rows):
    return spark.createDataFrame(rows, "id BIGINT, grp BIGINT, value DOUBLE")


@SLOW
@given(rows=ROWS)
def test_profile_bins_sum_to_n_and_merge_matches(spark, rows):
    df = readings(spark, rows)
    p = stats.profile(df).first()
    valid = [v for _, _, v in rows if v is not None and not math.isnan(v)]
    assert p["n"] == len(valid) == sum(p[f"bin{i}"] for i in range(7))
    merged = stats.merge_summaries(stats.bin_summaries(df)).first()
    assert merged["n"] == len(valid)
    if valid:
        assert math.isclose(merged["mean"], sum(valid) / len(valid), rel_tol=1e-9, abs_tol=1e-12)
        assert (merged["min_value"], merged["max_value"]) == (min(valid), max(valid))
    widths = stats.bin_summaries(df).groupBy().sum("n").first()[0]
    assert (widths or 0) == len(valid)
    cum = histogram.cumulative_histogram(histogram.edge_histogram(df)).orderBy("bin").collect()
    if cum:
        assert cum[-1]["cum"] == cum[-1]["total"] == len(valid)


@SLOW
@given(rows=ROWS)
def test_measurement_lines_round_trip(spark, rows):
    df = readings(spark, [r for r in rows if r[1] is not None and r[2] is not None])
    lines = writers.format_measurement_lines(df)
    back = parse_measurements(lines, "three_fields").collect()
    want = sorted((i, g, v) for i, g, v in df.collect() if not math.isnan(v))
    got = sorted((r["id"], r["grp"], r["value"]) for r in back if not math.isnan(r["value"]))
    assert [(i, g) for i, g, _ in got] == [(i, g) for i, g, _ in want]
    # Six decimals are written, so each value comes back within half a unit of the sixth.
    assert all(abs(a[2] - b[2]) <= 5.000001e-7 for a, b in zip(got, want))
    assert len(back) == df.count()
