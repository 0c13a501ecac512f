"""Secret scan with a trigram index.

Each rule's regular expression yields a Boolean query: alternatives, each a set of trigrams that a
match must contain. The index lists, for every trigram that some query names, the documents that
hold it. Intersecting those lists leaves the candidates on which a rule's expression then runs. A
rule without a mandatory trigram runs on every text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.bloom import bloom_filter, possible


class Rule(NamedTuple):
    """A pattern, and the least length of one of its groups (0: the whole match)."""

    pattern: str
    group: int = 0
    least: int = 1


RULES = {
    "assign": Rule(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": Rule(r"AKIA[A-Z0-9]{12,}"),
    "hex": Rule(r"[0-9a-f]{32,}"),
    "pem": Rule(r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    "jwt": Rule(r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
}


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of lower-case trigrams: a match contains all trigrams of at least one.

    An alternative without trigrams means that the pattern has none that is mandatory.
    """

    def runs(parsed, found):
        # Each alternative is a list of literal runs; the last one may still grow.
        for kind, value in parsed:
            kind = str(kind)
            if kind == "LITERAL":
                found = [[*r[:-1], r[-1] + chr(value)] for r in found]
            elif kind == "SUBPATTERN":
                found = runs(value[-1], found)
            elif kind == "BRANCH":
                found = [r for branch in value[1] for r in runs(branch, found)]
            elif kind.endswith("REPEAT") and value[0] > 0:
                found = [[*r, ""] for r in runs(value[2], found)]
            elif kind != "AT":
                found = [[*r, ""] for r in found]
        return found

    return [{run.lower()[i:i + 3] for run in alternative for i in range(len(run) - 2)}
            for alternative in runs(re._parser.parse(pattern), [[""]])]


def candidates(docs: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """Rows ``key`` (a ``doc_id``) and ``kinds``: the rules whose trigram query the document meets."""
    queries = {kind: trigram_query(rule.pattern) for kind, rule in rules.items()}
    clauses = [(kind, no, sorted(clause)) for kind, query in queries.items() if all(query) for no, clause in enumerate(query)]
    trigrams = sorted({t for *_, clause in clauses for t in clause})
    lowered = docs.select(F.col("doc_id").alias("key"), F.lower("text").alias("lowered"))
    postings = lowered.select("key", F.explode(F.array_compact(F.array(
        *[F.when(F.col("lowered").contains(t), F.lit(t)) for t in trigrams]))).alias("trigram"))
    # Each trigram of a clause is one bit; a document meets the clause when all its bits are set.
    terms = docs.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("trigram"), F.lit(kind).alias("kind"), F.lit(no).alias("clause"),
                 F.lit(1 << i).cast("long").alias("bit"), F.lit((1 << len(clause)) - 1).cast("long").alias("all"))
        for kind, no, clause in clauses for i, t in enumerate(clause)])))
    met = (postings.join(F.broadcast(terms), "trigram").groupBy("key", "kind", "clause", "all")
           .agg(F.bit_or("bit").alias("bits")).where("bits = all"))
    return met.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, kind: str, order: int, rule: Rule) -> Column:
    """The rule's matches, leftmost first and without overlap, as (start, order, end, kind)."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.split(text, rule.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>").alias("spans"))

    def step(state, pair):
        begin = state["at"] + F.length(pair["gaps"])
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"))
        good = F.length(F.regexp_extract(pair["found"], rule.pattern, rule.group)) >= rule.least
        return F.struct(end.alias("at"), F.when(good, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(gaps) - 1).alias("gaps"), found.alias("found"))
    return F.aggregate(pairs, start, step, lambda state: state["spans"])


def find_secrets(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The columns of ``docs`` in a struct ``row``, and ``spans``: all matches by start, then rule.

    A span has ``start``, ``order`` (the rule's place in ``rules``), ``end`` (exclusive) and ``kind``;
    positions count characters from 0. A null text has none. Rows may repeat, and ``doc_id`` may be null
    or shared: it only decides which rules run on a text, never what they find.
    """
    indexed = candidates(docs, rules)
    # Few documents are candidates. The filter leaves most other texts where they are, instead of in the join's shuffle.
    listed = possible(F.col("doc_id"), bloom_filter(indexed.select(F.col("key").alias("entry"))).scalar())
    row = F.struct("*").alias("row")
    joined = docs.where(listed).select(row).join(indexed, F.col("row.doc_id").eqNullSafe(F.col("key")), "left").select("row", "kinds")
    joined = joined.union(docs.where(~listed).select(row, F.lit(None).cast("array<string>")))
    text = F.coalesce(F.col("row.text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = []
    for order, (kind, rule) in enumerate(rules.items()):
        scanned = F.array_contains("kinds", kind) if all(trigram_query(rule.pattern)) else text.rlike(rule.pattern)
        found.append(F.when(scanned, _spans(text, kind, order, rule)).otherwise(none))
    return joined.select("row", F.sort_array(F.concat(*found)).alias("spans"))


def redact(docs: DataFrame, rules: dict[str, Rule] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones become one mark."""
    state = "struct(0 as at, '' as text)"
    cleaned = F.expr(f"""if(size(spans) = 0, row.text, aggregate(spans, {state}, (s, x) -> struct(greatest(s.at, x.end) as at,
        if(x.start >= s.at, s.text || substr(row.text, s.at + 1, x.start - s.at) || '{mark}', s.text) as text),
        s -> s.text || substr(row.text, s.at + 1)))""")
    return find_secrets(docs, rules).select(*[
        cleaned.alias("text") if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns])
