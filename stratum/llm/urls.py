"""URL filter: a blocked Bloom filter passes possible hits to an exact join with the list.

A listed entry is a canonical URL, ``host`` or ``host/path``. It covers its host, every subdomain,
and each path that starts with its own. The longest entry that covers a URL decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.bloom import bloom_filter, possible


def listed(spark: SparkSession, rules: list[tuple[str, str]], sites: list[str]) -> DataFrame:
    """A list as a table: ``rules`` are (verdict, entry), ``sites`` are blocked where no rule decides."""
    rows = [F.struct(F.lit(e).alias("entry"), F.lit(v).alias("verdict"), F.lit(True).alias("named")) for v, e in rules]
    rows += [F.struct(F.lit(e).alias("entry"), F.lit("block").alias("verdict"), F.lit(False).alias("named")) for e in sites]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge(pages: DataFrame, entries: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Rows ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` for each row of ``pages``.

    ``entries`` has ``entry``, ``verdict`` and ``named`` (see :func:`listed`). ``rule`` is the named
    entry that decided, or null. Entries that are not named decide only where no named one does,
    and ``otherwise`` holds where none does. A null URL, or one without ``://``, has an empty host
    and path and meets no entry.
    """
    rest = F.expr("substr(url, locate('://', url) + 3)")
    known = F.coalesce(F.col("url").contains("://"), F.lit(False))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parsed = pages.select(
        "page_id", F.when(known, F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), upper, lower)).otherwise("").alias("host"),
        F.when(known, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)).otherwise("").alias("path"))

    lengths = entries.select((F.length("entry") - F.length(F.substring_index("entry", "/", 1))).alias("n")).distinct()
    # Distinct lengths of listed paths: no more than the longest path has characters.
    sizes = F.array(*[F.lit(row.n) for row in lengths.collect()]).cast("array<int>")
    urls = parsed.select("host", "path").where("host <> ''").distinct().withColumn("sizes", sizes)
    covering = urls.select("host", "path", F.explode(F.expr("""flatten(transform(sequence(1, size(split(host, '[.]'))),
        k -> transform(filter(sizes, n -> n <= length(path)), n -> substring_index(host, '.', -k) || left(path, n))))""")).alias("entry"))
    hits = covering.where(possible(F.col("entry"), bloom_filter(entries).scalar()))
    best = F.struct("named", F.length("entry").alias("size"), "entry", "verdict")
    decided = hits.join(entries, "entry").groupBy("host", "path").agg(F.max(best).alias("best"))
    return parsed.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.when(F.col("best.named"), F.col("best.entry")).alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
