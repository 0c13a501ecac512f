"""Exact similarity self-join of documents on word n-grams, by a grouped prefix filter.

Two sets of size n with a Jaccard similarity of t share an element among the first
n - ceil(t * n) + 1 of each, in any order common to both. With the rarest shingles first, most
documents have a prefix that nobody else holds, and drop out before any comparison. Documents whose
prefix and size are equal form one group; only groups with a common prefix element are compared, and
their members are then verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.bloom import bloom_filter, possible
from stratum.llm.similar import cells, links
from stratum.llm.words import Shingler, fingerprint
from stratum.operators.components import components
from stratum.sources.stored import stored

# The share of hash values whose shingles are counted over the corpus, to find documents that are
# surely alone: one in four.
COUNTED = 4


def _prefix(n: str, percent: int):
    """Length of the prefix in which two linked sets must share an element."""
    return F.expr(f"{n} - ceil({percent} * {n} / 100) + 1")


def shingle_sets(docs: DataFrame, width: int = 3, whole: bool = True) -> DataFrame:
    """Rows ``doc_id``, ``text_key``, ``n``, ``id`` and ``tokens`` for each document.

    ``text_key`` is a hash of the text. ``id`` is a 64-bit fingerprint of the set and null for an empty one. ``tokens`` holds the whole
    set, or the shingles that are counted over the corpus where ``whole`` is false.
    """

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                sets = [shingler.shingles(text or "") for text in part["text"].to_pylist()]
                held = sets if whole else [s[s % np.uint64(COUNTED) == 0] for s in sets]
                ends = np.cumsum([0, *map(len, held)]).astype(np.int32)
                tokens = np.concatenate(held).view(np.int64) if held else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].cast(pa.int64()), part["text_key"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([fingerprint(s) if len(s) else None for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens))], ["doc_id", "text_key", "n", "id", "tokens"])

    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
            .mapInArrow(shingled, "doc_id long, text_key long, n long, id long, tokens array<long>"))


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The result of :func:`ngram_components`, with ``text_key`` and ``component``.

    ``component`` names the group also where none of its texts has a ``doc_id``; it is null for a
    text without words.
    """
    counted = stored(shingle_sets(docs, width, whole=False), "shingle-sample")
    owners = counted.select("doc_id", "text_key", "n", "id")
    classes = (owners.where("id is not null").groupBy("id", "n")
               .agg(F.min("doc_id").alias("first_doc"), F.min("text_key").alias("text_key")))

    alone = (counted.select("id", F.explode("tokens").alias("token")).groupBy("token")
             .agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
             .groupBy("id").agg(F.count("*").alias("alone")))
    open_sets = stored(classes.join(alone, "id", "left").where(F.coalesce("alone", F.lit(0)) < _prefix("n", percent))
                       .select(F.col("id").alias("expected"), F.coalesce("first_doc", "text_key").alias("place")), "open-sets")
    # A text is fetched by its doc_id, or by its hash where it has none. The filter keeps most texts
    # out of the shuffle that the join may need.
    wanted = open_sets.select("place").distinct()
    place = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    texts = (docs.select("doc_id", "text", place.alias("place")).where(possible(place, bloom_filter(wanted.toDF("entry")).scalar()))
             .join(wanted, "place", "left_semi"))
    sets = stored(shingle_sets(texts, width).withColumn("place", F.coalesce("doc_id", "text_key"))
                  .join(open_sets, "place").where("id = expected")
                  .dropDuplicates(["id"]).select("id", "n", "tokens"), "shingle-sets")

    held = sets.select("id", F.explode("tokens").alias("token"))
    often = held.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    ordered = (held.join(often, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("common"))
               .join(sets.select("id", "n"), "id"))
    left = (_prefix("n", percent) - (F.col("n") - F.size("common"))).cast("int")
    prefixes = ordered.where(left > 0).select("id", "n", F.slice("common", F.lit(1), left).alias("prefix"))

    prefixes = stored(prefixes.withColumn("group", F.xxhash64("n", "prefix")), "prefixes")
    groups = prefixes.groupBy("group").agg(F.first("prefix").alias("prefix"), F.count("*").alias("members"))
    postings = groups.select(F.col("group").alias("id"), F.posexplode("prefix").alias("rank", "at")).select("id", "rank", F.col("at.token").alias("key"))
    met = cells(postings).union(groups.where("members > 1").select("group", "group")).toDF("group", "cell")
    met = met.join(prefixes.select("id", "group"), "group").select("id", "cell").distinct()

    joined = components(links(sets, stored(met, "cells"), percent))
    named = (classes.drop("text_key").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id")))
    lowest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = named.join(lowest, "component").select("id", "component", "component_id")
    return (owners.join(named, "id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                    "text_key", "component"))


def ngram_components(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Rows ``doc_id``, ``n_shingles``, ``component_id`` for each row of ``docs``.

    Documents are linked when 100 * common shingles >= ``percent`` * all shingles of both.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included.
    A null or empty text has no shingles and no link. A repeated row is returned as often as it is
    given. A group in which no text has a ``doc_id`` has a null ``component_id``.
    """
    return _grouped(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def keep_one(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """``docs`` with one row of each group of linked documents: the one with the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text together, so different texts that share a
    ``doc_id`` or have none all stay. Texts without words are linked with nothing; one stays for
    each ``doc_id``.
    """
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = (_grouped(docs, width, percent).groupBy(F.coalesce("component", F.xxhash64("doc_id"))).agg(F.min(place).alias("first"))
             .select(F.xxhash64("first.doc_id", "first.text_key").alias("row_key")))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row_key"))
    return rows.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
