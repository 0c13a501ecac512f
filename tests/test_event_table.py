"""The event table and the hosts' workload on hand-made statements."""

import random

import pytest
from pyspark.sql import functions as F

from stratum.operators.graph import event_table
from stratum.operators.workload import host_workload, overlaps

SCHEMA = "subject STRING, predicate STRING, object STRING"


def test_event_table_keeps_events_that_lack_facts(spark):
    rows = [("p1", "hosts", "e1"), ("p2", "hosts", "e1"), ("p2", "hosts", "e1"), ("p1", "name", "Ann"), ("p2", "name", "Ann"), ("p2", "name", "Éva"),
            ("p3", "hosts", "e2"), ("e1", "topic", "b"), ("e1", "topic", "B"), ("e1", "topic", ""), ("e3", "room", " r "), ("e3", "capacity", "30"),
            ("e4", "ends", "unknown"), ("e5", "starts", "TBD"), ("e6", "other", "x"), ("p4", "name", "Nobody")]
    got = {r.event: tuple(r)[1:] for r in event_table(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        "e1": (["p1", "p2"], ["Ann", "Éva"], ["", "B", "b"], [], [], [], []),
        "e2": (["p3"], [], [], [], [], [], []),
        "e3": ([], [], [], [], [], [" r "], ["30"]),
        "e4": ([], [], [], [], ["unknown"], [], []),
        "e5": ([], [], [], ["TBD"], [], [], []),
    }


def test_event_facts_are_shuffled_once(spark):
    """Apart from the join of hosts with their names, the plan has one exchange."""
    plan = event_table(spark.createDataFrame([("a", "topic", "b")], SCHEMA).persist())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(event") == 1
    assert plan.count("Exchange hashpartitioning") <= 3


def at(hour, day=1):
    return f"2024-05-{day:02}T{hour:02}:00:00"


def test_host_workload_by_hand(spark):
    times = {"e1": (at(9), at(11)), "e2": (at(10), at(12)), "e3": (at(11), at(13)), "e4": (at(9, 3), at(9, 6)), "e5": (at(8), at(8)),
             "e6": (at(20), at(10)), "e7": ("TBD", at(10)), "e8": (at(23), at(1, 2))}
    rows = [(e, "starts", s) for e, (s, _) in times.items()] + [(e, "ends", t) for e, (_, t) in times.items()]
    rows += [("e8", "starts", at(22) + ".5Z"), ("e8", "ends", at(0))]
    rows += [("busy", "hosts", e) for e in times] + [("busy", "hosts", "e1"), ("calm", "hosts", "e2"), ("none", "hosts", "e5"), ("none", "hosts", "gone")]
    got = {r.person: (r.n_events, r.busy_hours, r.most_at_once, r.busiest_from.isoformat()) for r in host_workload(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"busy": (5, 4 + 72 + 3 - 0.5 / 3600, 2, at(10)), "calm": (1, 2.0, 1, at(10))}


@pytest.mark.parametrize("slice_hours", [1, 24, 24 * 365])
def test_overlaps_equal_a_minute_by_minute_count(spark, slice_hours):
    rng = random.Random(3)
    rows = [(rng.choice("aab"), start, start + rng.choice([1, 20, 300, 4000])) for start in (rng.randrange(12_000) for _ in range(150))]
    df = spark.createDataFrame(rows, "owner STRING, s INT, e INT").selectExpr(
        "owner", "TIMESTAMP_NTZ '1969-12-30 00:00:00' + make_dt_interval(0, 0, s) AS start", "TIMESTAMP_NTZ '1969-12-30 00:00:00' + make_dt_interval(0, 0, e) AS end")
    got = {r.owner: (r.n_intervals, round(r.busy_hours * 60), r.most_at_once, r.since) for r in overlaps(df, "owner", slice_hours).withColumn(
        "since", F.expr("timestampdiff(MINUTE, TIMESTAMP_NTZ '1969-12-30 00:00:00', busiest_from)")).collect()}
    want = {}
    for owner in "ab":
        mine = [(s, e) for o, s, e in rows if o == owner]
        running = [sum(s <= t < e for s, e in mine) for t in range(17_000)]
        want[owner] = (len(mine), sum(n > 0 for n in running), max(running), running.index(max(running)))
    assert got == want
