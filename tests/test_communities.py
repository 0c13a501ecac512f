"""Communities of hosts, on chains, hubs and names that also occur as events."""

import random

from stratum.operators.components import host_communities

SCHEMA = "subject STRING, predicate STRING, object STRING"


def found(spark, pairs):
    df = spark.createDataFrame([(p, "hosts", e) for p, e in pairs] + [("x", "name", "e1"), ("e1", "topic", "a")], SCHEMA)
    return {r.person: (r.community, r.n_persons, r.n_events) for r in host_communities(df).collect()}


def test_communities_by_hand(spark):
    pairs = [("b", "e1"), ("c", "e1"), ("c", "e2"), ("d", "e2"), ("d", "e2"), ("z", "e9"), ("e9", "e10"), ("Ä", "e11"), ("Z", "e11"), ("z", "e12")]
    assert found(spark, pairs) == {
        "b": ("b", 3, 2), "c": ("b", 3, 2), "d": ("b", 3, 2), "z": ("z", 1, 2), "e9": ("e9", 1, 1), "Ä": ("Z", 2, 1), "Z": ("Z", 2, 1)}


def test_a_long_chain_and_a_hub(spark):
    chain = [(f"p{i:03}", f"c{i + d}") for i in range(60) for d in (0, 1)]
    random.Random(1).shuffle(chain)
    hub = [(f"q{i:03}", "big") for i in range(80)] + [("q000", f"own{i}") for i in range(50)]
    got = found(spark, chain + hub)
    assert {v for k, v in got.items() if k[0] == "p"} == {("p000", 60, 61)}
    assert {v for k, v in got.items() if k[0] == "q"} == {("q000", 80, 51)}


def test_no_hosts_give_no_communities(spark):
    assert found(spark, []) == {}
