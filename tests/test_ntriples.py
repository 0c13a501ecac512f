"""The event graph as N-Triples: exact lines, and a round trip through files."""

import re
from urllib.parse import unquote

from stratum.sources.writers import format_ntriples, write_lines

SCHEMA = "subject STRING, predicate STRING, object STRING"
BASE = "<http://example.com/resource#"


def test_lines_by_hand(spark):
    rows = [("person/1", "hosts", "event/a b%"), ("event/1", "topic", 'say "hi" \\ now\r\n'), ("event/1", "starts", "2024-02-29T10:00:00.5Z"),
            ("event/1", "ends", "2024-02-30T10:00:00"), ("event/1", "room", "2024-02-29T10:00:00"), ("é😀\t<", "name", "")]
    assert [r.line for r in format_ntriples(spark.createDataFrame(rows, SCHEMA)).collect()] == [
        f"{BASE}person/1> {BASE}hosts> {BASE}event/a%20b%25> .",
        BASE + "event/1> " + BASE + 'topic> "say \\"hi\\" \\\\ now\\r\\n" .',
        BASE + "event/1> " + BASE + 'starts> "2024-02-29T10:00:00.5Z"^^<http://www.w3.org/2001/XMLSchema#dateTime> .',
        BASE + "event/1> " + BASE + 'ends> "2024-02-30T10:00:00" .',
        BASE + "event/1> " + BASE + 'room> "2024-02-29T10:00:00" .',
        BASE + "é😀%09%3C> " + BASE + 'name> "" .',
    ]


def test_files_read_back_as_the_same_statements(spark, scratch):
    rows = {("a\nb", "topic", "x\\n\n\"y\" ."), ("a\\", "hosts", "`e|{1}^"), ("\x00\x1f", "name", "\\\\r\r"), ("p%20", "starts", "2024-01-01T00:00:00")}
    write_lines(format_ntriples(spark.createDataFrame(sorted(rows), SCHEMA)), f"{scratch}/graph")
    shape = re.compile(r'<[^#]*#([^> ]*)> <[^#]*#([^> ]*)> (?:<[^#]*#([^> ]*)>|"((?:[^"\\]|\\.)*)"(?:\^\^<[^>]*>)?) \.')
    plain = {"n": "\n", "r": "\r"}
    back = set()
    for line in spark.read.text(f"{scratch}/graph").collect():
        subject, predicate, link, text = shape.fullmatch(line.value).groups()
        back.add((unquote(subject), unquote(predicate), unquote(link) if text is None else re.sub(r"\\(.)", lambda m: plain.get(m[1], m[1]), text)))
    assert back == rows
