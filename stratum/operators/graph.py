"""Graph-pattern queries over a table of (subject, predicate, object) statements.

A basic graph pattern is a list of triple patterns whose parts are constants or
variables written ``?name``. Each pattern becomes a filtered, projected scan of
the statement table, and the patterns are inner-joined on their shared
variables in the order given. Results are bags: no distinct is applied beyond
the statement set itself, so an event with two named hosts appears twice.

At scale the statement table is best stored partitioned by predicate (see
``write_graph``) so that each pattern reads only its own partition. Hot
subjects (one person hosting a tenth of all events) are left to adaptive
execution, which splits skewed join partitions or switches to a broadcast join
when a side turns out small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.times import clock_hours, elapsed_hours, parse_datetime

Pattern = tuple[str, str, str]
TRIPLE_COLUMNS = ("subject", "predicate", "object")


def _is_var(term: str) -> bool:
    return term.startswith("?")


def to_triples(df: DataFrame, subject: str, predicates: Sequence[str]) -> DataFrame:
    """Statements from an ordinary table: one per non-null cell of the listed columns.

    The subject is the ``subject`` column cast to string, the predicate the
    column name and the object the cell cast to string. Repeats are removed.
    """
    cells = [F.struct(F.lit(p).alias("predicate"), F.col(p).cast("string").alias("object"))
             for p in predicates]
    exploded = df.select(F.col(subject).cast("string").alias("subject"), F.inline(F.array(*cells)))
    return exploded.where(F.col("object").isNotNull()).select(*TRIPLE_COLUMNS).distinct()


def load_triples(triples: DataFrame) -> DataFrame:
    """The statement set: repeated rows removed, every value kept exactly as stored."""
    return triples.select(*TRIPLE_COLUMNS).distinct()


def write_graph(graph: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a statement set partitioned by predicate for pruned pattern scans.

    The object is part of the key, so that a subject with very many statements is spread over tasks.
    """
    graph.repartition("predicate", "subject", "object").write.mode(mode).partitionBy("predicate").parquet(path)


def triple_pattern(graph: DataFrame, pattern: Pattern) -> DataFrame:
    """Bindings of one pattern: constants become filters, variables become columns."""
    df = graph
    seen: dict[str, str] = {}
    for column, term in zip(TRIPLE_COLUMNS, pattern):
        if _is_var(term):
            name = term[1:]
            if name in seen:
                df = df.where(F.col(seen[name]) == F.col(column))
            else:
                seen[name] = column
        else:
            df = df.where(F.col(column) == F.lit(term))
    return df.select(*[F.col(col).alias(name) for name, col in seen.items()])


def match_patterns(graph: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Inner equi-join of the patterns on shared variables, in the order given.

    Repeated statements count once. Patterns joined on the same variables as the first two are shuffled by
    them once, which serves both for removing repeats and for the join. A later join on other variables
    leaves its shuffle to Spark, which can then split a hot value.

    A pattern sharing no variable with the ones before it would make a
    Cartesian product, so it is rejected.
    """
    if not patterns:
        raise ValueError("at least one pattern is needed")
    result, *others = [triple_pattern(graph, pattern) for pattern in patterns]
    first = [c for c in result.columns if others and c in others[0].columns]
    result = (result.repartition(*first) if first else result).distinct()
    for pattern, right in zip(patterns[1:], others):
        shared = [c for c in right.columns if c in result.columns]
        if not shared:
            raise ValueError(f"pattern {pattern} shares no variable with the patterns before it")
        right = right.repartition(*shared) if shared == first else right
        result = result.join(right.distinct(), on=shared, how="inner")
    return result


# Event-side patterns come first: they all join on ?event, so those joins share
# one partitioning, and the join on ?person (where hosts are skewed) comes last.
HOSTED_EVENT_PATTERNS: list[Pattern] = [
    ("?event", "topic", "?topic"),
    ("?event", "starts", "?time"),
    ("?person", "hosts", "?event"),
    ("?person", "name", "?person_name"),
]


def hosted_events(graph: DataFrame) -> DataFrame:
    """``person_name, topic, time`` of every named host, topic and start, as stored."""
    return match_patterns(graph, HOSTED_EVENT_PATTERNS).select("person_name", "topic", "time")


def hosted_events_typed(graph: DataFrame) -> DataFrame:
    """Hosted events with person and event ids and the start parsed (null when invalid)."""
    m = match_patterns(graph, HOSTED_EVENT_PATTERNS)
    return m.select("person", "event", "person_name", "topic",
                    parse_datetime(F.col("time")).alias("start_time"))


def events_between(graph: DataFrame, lo: str, hi: str) -> DataFrame:
    """``topic, time`` of hosted events starting strictly between ``lo`` and ``hi``.

    Starts that do not parse drop the row, like an expression error in a filter.
    """
    m = match_patterns(graph, HOSTED_EVENT_PATTERNS)
    t = parse_datetime(F.col("time"))
    lo_t = F.lit(lo).cast("timestamp_ntz")
    hi_t = F.lit(hi).cast("timestamp_ntz")
    return m.select("topic", t.alias("time")).where((F.col("time") > lo_t) & (F.col("time") < hi_t))


def events_matching(graph: DataFrame, pattern: str = "auto") -> DataFrame:
    """Topics of hosted events whose lower-cased topic matches ``pattern`` anywhere."""
    m = match_patterns(graph, [("?event", "topic", "?topic"), ("?person", "hosts", "?event"),
                               ("?person", "name", "?person_name")])
    return m.where(F.lower(F.col("topic")).rlike(pattern)).select("topic")


def event_durations(graph: DataFrame, mode: str = "clock") -> DataFrame:
    """``topic, duration_in_hours`` of hosted events with a start and an end.

    ``mode='clock'`` uses hour and minute fields only, so 23:00 to 01:30 gives
    -21.5; ``mode='elapsed'`` gives the true elapsed time, 2.5. A start or end
    that does not parse leaves the row with a null duration.
    """
    m = match_patterns(graph, [("?event", "topic", "?topic"), ("?event", "starts", "?starts"),
                               ("?event", "ends", "?ends"), ("?person", "hosts", "?event"),
                               ("?person", "name", "?person_name")])
    s = parse_datetime(F.col("starts"))
    e = parse_datetime(F.col("ends"))
    if mode == "clock":
        hours = clock_hours(s, e)
    elif mode == "elapsed":
        hours = elapsed_hours(s, e)
    else:
        raise ValueError("mode must be 'clock' or 'elapsed'")
    return m.select("topic", hours.cast("double").alias("duration_in_hours"))


def host_rooms(graph: DataFrame) -> DataFrame:
    """``person, name, event, room`` for named hosts and the rooms of their events."""
    m = match_patterns(graph, [("?event", "room", "?room"), ("?person", "hosts", "?event"),
                               ("?person", "name", "?name")])
    return m.select("person", "name", "event", "room")


def _hosted_counts(graph: DataFrame) -> DataFrame:
    hosts = triple_pattern(graph, ("?person", "hosts", "?event"))
    return hosts.groupBy("person").agg(F.count_distinct("event").alias("n_events"))


def _named_persons(graph: DataFrame) -> DataFrame:
    return triple_pattern(graph, ("?person", "name", "?name")).select("person").distinct()


def events_per_host(graph: DataFrame) -> DataFrame:
    """``person, n_events, named`` for every subject of a hosts statement."""
    named = _named_persons(graph).withColumn("named", F.lit(True))
    return (_hosted_counts(graph).join(named, "person", "left")
            .select("person", "n_events", F.coalesce(F.col("named"), F.lit(False)).alias("named")))


def top_hosts(graph: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` persons hosting the most distinct events, ties to the greatest person."""
    order = [F.col("n_events").desc(), F.col("person").desc()]
    top = _hosted_counts(graph).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "person", "n_events")


def unnamed_hosts(graph: DataFrame) -> DataFrame:
    """Persons who host events but have no name statement."""
    return _hosted_counts(graph).join(_named_persons(graph), "person", "left_anti")


def unparsable_times(graph: DataFrame) -> DataFrame:
    """Distinct starts and ends statements whose literal is not a valid date-time."""
    times = graph.where(F.col("predicate").isin("starts", "ends"))
    return times.where(parse_datetime(F.col("object")).isNull()).select(*TRIPLE_COLUMNS).distinct()


def events_per_day(graph: DataFrame) -> DataFrame:
    """Distinct events with a named host starting on each calendar day.

    Semi-joins keep this a count of events, not of host combinations: an event
    with two named hosts counts once, one with starts on two days on both.
    """
    hosted = triple_pattern(graph, ("?person", "hosts", "?event"))
    # Repeated names are harmless here, and without removing them a hot host's join can be split.
    names = triple_pattern(graph, ("?person", "name", "?name"))
    named_events = hosted.join(names, "person", "left_semi").select("event")
    starts = triple_pattern(graph, ("?event", "starts", "?time"))
    days = starts.select("event", F.to_date(parse_datetime(F.col("time"))).alias("day")) \
        .where(F.col("day").isNotNull())
    kept = days.join(named_events, "event", "left_semi")
    return kept.groupBy("day").agg(F.count_distinct("event").alias("n_events"))


# The facts of an event and the list of the event table that each goes to.
EVENT_LISTS = {"hosts": "hosts", "name": "host_names", "topic": "topics", "starts": "starts", "ends": "ends",
               "room": "rooms", "capacity": "capacities"}


def event_table(triples: DataFrame) -> DataFrame:
    """One row per event with the sorted distinct values of all its statements.

    Columns are ``event`` and a list each of ``hosts, host_names, topics, starts, ends, rooms`` and
    ``capacities``; a list with nothing in it is empty. An event is whatever is hosted or has a topic,
    start, end, room or capacity. All facts are gathered in one aggregate, so they are shuffled once.
    """
    facts = triples.where(F.col("predicate").isin("topic", "starts", "ends", "room", "capacity")).select(
        F.col("subject").alias("event"), "predicate", F.col("object").alias("value"))
    hosts = triple_pattern(triples, ("?person", "hosts", "?event"))
    names = triple_pattern(triples, ("?person", "name", "?value"))
    facts = (facts.union(hosts.select("event", F.lit("hosts"), "person"))
             .union(hosts.join(names, "person").select("event", F.lit("name"), "value")))
    return facts.groupBy("event").agg(*[
        F.array_sort(F.collect_set(F.when(F.col("predicate") == predicate, F.col("value")))).alias(name)
        for predicate, name in EVENT_LISTS.items()])
