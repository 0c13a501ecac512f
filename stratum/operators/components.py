"""Connected components of a table of links, and the communities of people who host events together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.sources.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``src``, ``dst``: rows ``id``, ``component`` (the smallest id).

    Alternates two steps that point neighbours at the smallest id seen, until nothing changes.
    Both are a minimum per node and a join, so a node with very many neighbours is
    pre-aggregated and its join can be split. Ids without an edge are not returned.
    """
    pairs = stored(edges.where("src <> dst").distinct(), "edges")
    state = None
    while True:
        both = pairs.union(pairs.select("dst", "src"))
        low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        large = both.join(low, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        low = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(low, "src")
        small = (small.select("src", "low").union(small.select("dst", "low"))
                 .where("src <> low").distinct().toDF("src", "dst"))
        pairs = stored(small, "edges")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            members = pairs.toDF("id", "component")
            return members.union(members.select("component", "component").distinct())
        state = now


def host_communities(triples: DataFrame) -> DataFrame:
    """``person, community, n_persons, n_events`` of everyone who hosts an event.

    People who host the same event belong together, and so does everyone joined by a chain of such pairs.
    ``community`` is its least person. ``n_events`` counts the distinct events that its persons host.
    Each event links its hosts to the least of them, so an event with many hosts needs no pairs.
    """
    hosts = triples.where(F.col("predicate") == "hosts").select(F.col("subject").alias("person"), F.col("object").alias("event"))
    leads = hosts.groupBy("event").agg(F.min("person").alias("lead"))
    joined = components(hosts.join(leads, "event").select(F.col("person").alias("src"), F.col("lead").alias("dst")))
    # An event is counted with its least host, which puts it into exactly one community.
    persons = (hosts.select("person", F.lit(0).alias("n")).distinct().union(leads.select("lead", F.lit(1)))
               .groupBy("person").agg(F.sum("n").alias("n_led")))
    members = persons.join(joined.withColumnRenamed("id", "person"), "person", "left").select(
        "person", F.coalesce("component", "person").alias("community"), "n_led")
    sizes = members.groupBy("community").agg(F.count(F.lit(1)).alias("n_persons"), F.sum("n_led").alias("n_events"))
    return members.join(sizes, "community").select("person", "community", "n_persons", "n_events")
