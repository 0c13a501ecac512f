"""Queries over the event graph stored as statements (``triples``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import components, graph, workload
from stratum.plans import sqlparts as Q
from stratum.sources.tables import read_table
from stratum.sources.writers import format_ntriples

BETWEEN = ("2024-03-01T00:00:00", "2024-04-01T00:00:00")
TOPIC_PATTERN = "auto"


def _graph(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "triples")


def load_triples(spark: SparkSession, root: str) -> DataFrame:
    """The statement set with repeats removed."""
    return graph.load_triples(_graph(spark, root))


LOAD_TRIPLES_SQL = f"SELECT * FROM {Q.GRAPH}"

_HOSTED = f"""FROM {Q.GRAPH} n JOIN {Q.GRAPH} h ON h.subject = n.subject AND n.predicate = 'name' AND h.predicate = 'hosts'
 JOIN {Q.GRAPH} t ON t.subject = h.object AND t.predicate = 'topic'"""
_STARTS = f" JOIN {Q.GRAPH} s ON s.subject = h.object AND s.predicate = 'starts'"
_ENDS = f" JOIN {Q.GRAPH} e ON e.subject = h.object AND e.predicate = 'ends'"


def hosted_events(spark: SparkSession, root: str) -> DataFrame:
    """Named hosts with the topics and start texts of their events."""
    return graph.hosted_events(_graph(spark, root))


HOSTED_EVENTS_SQL = f"SELECT n.object AS person_name, t.object AS topic, s.object AS time {_HOSTED}{_STARTS}"


def hosted_events_typed(spark: SparkSession, root: str) -> DataFrame:
    """Hosted events with ids and parsed start times."""
    return graph.hosted_events_typed(_graph(spark, root))


HOSTED_EVENTS_TYPED_SQL = f"""SELECT n.subject AS person, h.object AS event, n.object AS person_name, t.object AS topic,
 {Q.parse_time("s.object")} AS start_time {_HOSTED}{_STARTS}"""


def events_between(spark: SparkSession, root: str) -> DataFrame:
    """Hosted events starting strictly inside March 2024."""
    return graph.events_between(_graph(spark, root), *BETWEEN)


EVENTS_BETWEEN_SQL = f"""SELECT topic, time FROM (SELECT t.object AS topic, {Q.parse_time("s.object")} AS time
 {_HOSTED}{_STARTS}) WHERE time > TIMESTAMP '{BETWEEN[0]}' AND time < TIMESTAMP '{BETWEEN[1]}'"""


def events_matching(spark: SparkSession, root: str) -> DataFrame:
    """Topics of hosted events containing 'auto' in any letter case."""
    return graph.events_matching(_graph(spark, root), TOPIC_PATTERN)


EVENTS_MATCHING_SQL = f"SELECT t.object AS topic {_HOSTED} WHERE regexp_matches(lower(t.object), '{TOPIC_PATTERN}')"


def event_durations(spark: SparkSession, root: str) -> DataFrame:
    """Clock-hour lengths of hosted events."""
    return graph.event_durations(_graph(spark, root), "clock")


_S = Q.parse_time("s.object")
_E = Q.parse_time("e.object")
EVENT_DURATIONS_SQL = f"""SELECT t.object AS topic,
 CAST((hour({_E}) - hour({_S})) + (minute({_E}) - minute({_S})) / 60.0::DOUBLE AS DOUBLE) AS duration_in_hours
 {_HOSTED}{_STARTS}{_ENDS}"""


def event_durations_elapsed(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed lengths in hours of hosted events."""
    return graph.event_durations(_graph(spark, root), "elapsed")


EVENT_DURATIONS_ELAPSED_SQL = f"""SELECT t.object AS topic,
 (epoch_us({_E}) - epoch_us({_S})) / 3600000000.0::DOUBLE AS duration_in_hours
 {_HOSTED}{_STARTS}{_ENDS}"""


def host_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Named hosts, their events and the events' rooms."""
    return graph.host_rooms(_graph(spark, root))


HOST_ROOMS_SQL = f"""SELECT n.subject AS person, n.object AS name, h.object AS event, r.object AS room
 FROM {Q.GRAPH} n JOIN {Q.GRAPH} h ON h.subject = n.subject AND n.predicate = 'name' AND h.predicate = 'hosts'
 JOIN {Q.GRAPH} r ON r.subject = h.object AND r.predicate = 'room'"""


def events_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per hosting person and whether the person has a name."""
    return graph.events_per_host(_graph(spark, root))


_HOST_COUNTS = "SELECT subject AS person, count(DISTINCT object)::BIGINT AS n_events FROM triples WHERE predicate = 'hosts' GROUP BY subject"
EVENTS_PER_HOST_SQL = f"""SELECT person, n_events,
 person IN (SELECT subject FROM triples WHERE predicate = 'name') AS named FROM ({_HOST_COUNTS})"""


def top_hosts(spark: SparkSession, root: str) -> DataFrame:
    """The ten persons hosting the most distinct events."""
    return graph.top_hosts(_graph(spark, root))


TOP_HOSTS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY n_events DESC, person DESC) AS INTEGER) AS rank, person, n_events
 FROM ({_HOST_COUNTS}) ORDER BY n_events DESC, person DESC LIMIT 10"""


def unnamed_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Hosting persons without a name."""
    return graph.unnamed_hosts(_graph(spark, root))


UNNAMED_HOSTS_SQL = f"""SELECT person, n_events FROM ({_HOST_COUNTS})
 WHERE person NOT IN (SELECT subject FROM triples WHERE predicate = 'name')"""


def unparsable_times(spark: SparkSession, root: str) -> DataFrame:
    """Start and end statements whose text is not a valid date-time."""
    return graph.unparsable_times(_graph(spark, root))


UNPARSABLE_TIMES_SQL = f"""SELECT DISTINCT subject, predicate, object FROM triples
 WHERE predicate IN ('starts', 'ends') AND {Q.parse_time("object")} IS NULL"""


def events_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events with a named host starting on each day."""
    return graph.events_per_day(_graph(spark, root))


EVENTS_PER_DAY_SQL = f"""WITH named_events AS (SELECT DISTINCT h.object AS event FROM triples h
   WHERE h.predicate = 'hosts' AND h.subject IN (SELECT subject FROM triples WHERE predicate = 'name')),
 starts AS (SELECT subject AS event, CAST({Q.parse_time("object")} AS DATE) AS day FROM triples WHERE predicate = 'starts')
SELECT day, count(DISTINCT event)::BIGINT AS n_events FROM starts
 WHERE day IS NOT NULL AND event IN (SELECT event FROM named_events) GROUP BY day"""


def event_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per event with lists of all that is known about it."""
    return graph.event_table(_graph(spark, root))


def _values(predicate: str) -> str:
    return f"coalesce(list_sort(list(DISTINCT value) FILTER (WHERE predicate = '{predicate}')), [])"


EVENT_TABLE_SQL = f"""WITH facts AS (SELECT subject AS event, predicate, object AS value FROM triples
  WHERE predicate IN ('topic', 'starts', 'ends', 'room', 'capacity')
 UNION ALL SELECT object, 'hosts', subject FROM triples WHERE predicate = 'hosts'
 UNION ALL SELECT h.object, 'name', n.object FROM triples h JOIN triples n ON n.subject = h.subject
  WHERE h.predicate = 'hosts' AND n.predicate = 'name')
SELECT event, {_values("hosts")} AS hosts, {_values("name")} AS host_names, {_values("topic")} AS topics, {_values("starts")} AS starts,
 {_values("ends")} AS ends, {_values("room")} AS rooms, {_values("capacity")} AS capacities FROM facts GROUP BY event"""


def host_workload(spark: SparkSession, root: str) -> DataFrame:
    """Events, hours booked and most events at once for each host."""
    return workload.host_workload(_graph(spark, root))


HOST_WORKLOAD_SQL = f"""WITH times AS (SELECT subject AS event, predicate, {Q.parse_time("object")} AS t FROM triples
  WHERE predicate IN ('starts', 'ends')),
spans AS (SELECT event, min(t) FILTER (WHERE predicate = 'starts') AS s, max(t) FILTER (WHERE predicate = 'ends') AS e
  FROM times GROUP BY event HAVING e > s),
booked AS (SELECT DISTINCT h.subject AS person, event, s, e FROM triples h JOIN spans ON h.object = event WHERE h.predicate = 'hosts'),
levels AS (SELECT a.person, a.s, count(*) AS level FROM (SELECT DISTINCT person, s FROM booked) a
  JOIN booked b ON b.person = a.person AND b.s <= a.s AND a.s < b.e GROUP BY a.person, a.s),
most AS (SELECT person, level, s FROM levels QUALIFY row_number() OVER (PARTITION BY person ORDER BY level DESC, s) = 1),
fresh AS (SELECT person, greatest(0, epoch_us(e) - greatest(epoch_us(s), coalesce(max(epoch_us(e)) OVER
  (PARTITION BY person ORDER BY s, e, event ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), epoch_us(s)))) AS us FROM booked)
SELECT person, n_events, busy_hours, level AS most_at_once, s AS busiest_from FROM most
 JOIN (SELECT person, count(*)::BIGINT AS n_events, (sum(us) / 3600000000.0)::DOUBLE AS busy_hours FROM fresh GROUP BY person) USING (person)"""


def host_communities(spark: SparkSession, root: str) -> DataFrame:
    """The community of each host: people connected by events they host together."""
    return components.host_communities(_graph(spark, root))


HOST_COMMUNITIES_SQL = """WITH RECURSIVE hosts AS (SELECT DISTINCT subject AS person, object AS event FROM triples WHERE predicate = 'hosts'),
links AS (SELECT DISTINCT a.person AS a, b.person AS b FROM hosts a JOIN hosts b USING (event)),
reached AS (SELECT DISTINCT person, person AS least FROM hosts
 UNION SELECT l.b, r.least FROM reached r JOIN links l ON l.a = r.person WHERE r.least < l.b),
labels AS (SELECT person, min(least) AS community FROM reached GROUP BY person)
SELECT person, community, n_persons, n_events FROM labels JOIN (SELECT community, count(DISTINCT person)::BIGINT AS n_persons,
 count(DISTINCT event)::BIGINT AS n_events FROM labels JOIN hosts USING (person) GROUP BY community) USING (community)"""


def export_graph_ntriples(spark: SparkSession, root: str) -> DataFrame:
    """The statement set as N-Triples lines, for any triple store."""
    return format_ntriples(graph.load_triples(_graph(spark, root)))


def _resource(name: str) -> str:
    codes = [*range(33), *map(ord, '<>"{}|^`' + chr(92))]
    escaped = f"replace({name}, '%', '%25')"
    for code in codes:
        escaped = f"replace({escaped}, chr({code}), '%{code:02X}')"
    return f"'<http://example.com/resource#' || {escaped} || '>'"


_LITERAL = """'"' || replace(replace(replace(replace(object, '\\', '\\\\'), '"', '\\"'), chr(10), '\\n'), chr(13), '\\r') || '"'"""
EXPORT_GRAPH_NTRIPLES_SQL = f"""SELECT {_resource("subject")} || ' ' || {_resource("predicate")} || ' ' || CASE WHEN predicate = 'hosts' THEN {_resource("object")}
 WHEN predicate IN ('starts', 'ends') AND {Q.parse_time("object")} IS NOT NULL THEN {_LITERAL} || '^^<http://www.w3.org/2001/XMLSchema#dateTime>'
 ELSE {_LITERAL} END || ' .' AS line FROM {Q.GRAPH}"""
