"""Graph patterns over statements: bag results, strict ranges, durations and bad times."""

import pytest

from stratum.operators import graph

# A made-up event graph.
STATEMENTS = [
    ("p1", "name", "Ada"), ("p2", "name", "Bo"), ("p3", "hosts", "e3"),
    ("p1", "hosts", "e1"), ("p2", "hosts", "e1"), ("p1", "hosts", "e2"),
    ("e1", "topic", "Automata theory"), ("e1", "starts", "2024-03-01T23:00:00"),
    ("e1", "ends", "2024-03-02T01:30:00"),
    ("e2", "topic", "Cooking"), ("e2", "starts", "2024-03-05T10:15:00"), ("e2", "ends", "not a time"),
    ("e3", "topic", "Sailing"), ("e3", "starts", "2024-03-03T09:00:00"),
    ("e1", "topic", "Automata theory"),
]


@pytest.fixture()
def g(spark):
    return graph.load_triples(spark.createDataFrame(STATEMENTS, "subject STRING, predicate STRING, object STRING"))


def test_statement_set_drops_repeats(g):
    assert g.count() == len(STATEMENTS) - 1


def test_event_with_two_named_hosts_appears_twice(g):
    got = sorted(tuple(r) for r in graph.hosted_events(g).collect())
    assert got == [("Ada", "Automata theory", "2024-03-01T23:00:00"), ("Ada", "Cooking", "2024-03-05T10:15:00"),
                   ("Bo", "Automata theory", "2024-03-01T23:00:00")]


def test_between_is_strict_on_both_ends(g):
    got = [r["topic"] for r in graph.events_between(g, "2024-03-01T23:00:00", "2024-03-06T00:00:00").collect()]
    assert got == ["Cooking"]


def test_topic_search_lower_cases_the_topic_only(g):
    got = sorted(r["topic"] for r in graph.events_matching(g, "auto").collect())
    assert got == ["Automata theory", "Automata theory"]
    assert graph.events_matching(g, "Auto").count() == 0


def test_durations_clock_and_elapsed(g):
    clock = {r["topic"]: r["duration_in_hours"] for r in graph.event_durations(g, "clock").collect()}
    elapsed = {r["topic"]: r["duration_in_hours"] for r in graph.event_durations(g, "elapsed").collect()}
    assert clock["Automata theory"] == pytest.approx(-21.5)
    assert elapsed["Automata theory"] == pytest.approx(2.5)
    assert clock["Cooking"] is None


def test_unparsable_times_and_unnamed_hosts(g):
    assert [r["object"] for r in graph.unparsable_times(g).collect()] == ["not a time"]
    assert [tuple(r) for r in graph.unnamed_hosts(g).collect()] == [("p3", 1)]


def test_events_per_day_counts_events_once(g):
    got = sorted((str(r["day"]), r["n_events"]) for r in graph.events_per_day(g).collect())
    assert got == [("2024-03-01", 1), ("2024-03-05", 1)]


def test_disconnected_pattern_is_rejected(g):
    with pytest.raises(ValueError):
        graph.match_patterns(g, [("?a", "name", "?n"), ("?e", "topic", "?t")])


def test_to_triples_from_a_table(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "y", 3.5), (1, "x", None)], "id INT, a STRING, b DOUBLE")
    got = sorted(tuple(r) for r in graph.to_triples(df, "id", ["a", "b"]).collect())
    assert got == [("1", "a", "x"), ("2", "a", "y"), ("2", "b", "3.5")]


def test_graph_stored_by_predicate_prunes_scans_and_gives_the_same_answer(spark, scratch, g):
    graph.write_graph(g, f"{scratch}/graph")
    stored = spark.read.schema(
        "subject STRING, predicate STRING, object STRING").parquet(f"{scratch}/graph")
    got = sorted(tuple(r) for r in graph.hosted_events(stored).collect())
    want = sorted(tuple(r) for r in graph.hosted_events(g).collect())
    assert got == want
    plan = graph.hosted_events(stored)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(predicate" in plan and "(predicate#" in plan


def test_hot_host_join_is_split_by_adaptive_execution(spark):
    # A made-up graph where person/1 hosts seven events in ten.
    rows = []
    for e in range(4000):
        host = 1 if e % 10 < 7 else 2 + e % 97
        rows += [(f"person/{host}", "hosts", f"event/{e}"), (f"event/{e}", "topic", f"t{e}"),
                 (f"event/{e}", "starts", "2024-03-01T10:00:00")]
    rows += [(f"person/{p}", "name", f"n{p}") for p in range(1, 100)]
    g = graph.load_triples(spark.createDataFrame(rows, "subject STRING, predicate STRING, object STRING"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        df = graph.hosted_events(g)
        assert df.count() == 4000
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hosted_events_shuffle_each_event_pattern_once(spark):
    """Without broadcasts, three event patterns take one exchange each, and the join on the person three more."""
    rows = [("p", "hosts", "e"), ("p", "name", "Ann"), ("e", "topic", "t"), ("e", "starts", "s")] * 2
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = graph.hosted_events(spark.createDataFrame(rows, "subject STRING, predicate STRING, object STRING"))
        assert df._jdf.queryExecution().executedPlan().toString().count("Exchange ") <= 6
        assert [tuple(r) for r in df.collect()] == [("Ann", "t", "s")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
