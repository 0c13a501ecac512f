"""Passages that documents share, found by MinHash banding over paragraphs.

Paragraphs that agree in a band of their MinHash signature meet, and their exact similarity decides.
Linked paragraphs form components; the first copy of each stays and the others are to be removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.bloom import bloom_filter, possible
from stratum.llm.similar import cells, links
from stratum.llm.words import Shingler, fingerprint, split
from stratum.operators.components import components
from stratum.sources.stored import stored

SHINGLE_WORDS, PERCENT, LEAST_WORDS = 5, 80, 8
# Repeated paragraphs count from this many words in a row, with at most GAP characters in between.
PASSAGE_WORDS, GAP = 30, 120
ROWS = 2
RECALL = 0.995
# Paragraphs that a task remembers, to give the band keys of copies once.
KNOWN = 300_000
# A stretch without marks stays whole below LONG_WORDS. In a longer one, one word in CHOSEN ends a piece.
LONG_WORDS, CHOSEN = 64, 4
# Up to the first mark that closes eight words or more, or else the rest of the line. Both are named
# "long" where no mark closes fewer than LONG_WORDS.
PARAGRAPH = re.compile(rf"(?:\S++[^\S\n]++){{{LEAST_WORDS - 1},{LONG_WORDS - 2}}}?\S*[.!?,](?!\S)"
                       rf"|(?P<long>(?:\S++[^\S\n]++){{{LONG_WORDS - 1},}}?\S*[.!?,](?!\S)|\S[^\n]*)")
WORD = re.compile(r"\S+", re.ASCII)


def bands(percent: int, rows: int = ROWS, recall: float = RECALL) -> int:
    """The fewest bands that let paragraphs of this similarity meet with probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - (percent / 100) ** rows)))


def paragraphs(text: str) -> Iterator[tuple[int, int]]:
    """Character ranges of the paragraphs of a text.

    A paragraph is a line, cut further where a sentence or clause ends, and after chosen words where
    none ends for long. The cuts depend only on the few words before them, so a passage is soon cut
    alike wherever it stands.
    """
    for found in PARAGRAPH.finditer(text):
        if found.lastgroup:
            yield from _pieces(text, *found.span())
        else:
            yield found.span()


def _pieces(text: str, low: int, high: int) -> Iterator[tuple[int, int]]:
    """A stretch without marks, cut after words that their own hash chooses if it is long."""
    found = split(text[low:high])
    if len(found) >= LONG_WORDS:
        first, last = 0, len(found) - LEAST_WORDS
        for at, (word, place) in enumerate(zip(found, WORD.finditer(text, low, high)), 1):
            if at - 1 == first:
                low = place.start()
            if at - first >= LEAST_WORDS and at <= last and crc32(word) % CHOSEN == 0:
                yield low, place.end()
                first = at
    yield low, high


def _cut(docs: DataFrame, whole: bool) -> DataFrame:
    """A row per paragraph, with its band keys in ``keys``.

    Copies have equal keys, so most copies that one task meets again have an empty list instead. If ``whole``, only paragraphs at the character ranges in column ``ranges``, with their shingles.
    """
    count_bands = bands(PERCENT)
    seeds = np.random.default_rng(5).integers(1, 1 << 62, ROWS * count_bands, dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(SHINGLE_WORDS)
        known: set[int] = set()
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                rows, held = [], []
                texts = [text or "" for text in part["text"].to_pylist()]
                places = part["ranges"].to_pylist() if whole else map(paragraphs, texts)
                for doc, text, ranges in zip(part["doc_id"].to_pylist(), texts, places):
                    key = crc32(text.encode("utf-8", "replace"))
                    for low, high in ranges:
                        found = split(text[low:high])
                        if len(found) >= LEAST_WORDS:
                            rows.append((doc, key, low, high, len(found)))
                            held.append(found)
                # The shingles of all paragraphs, one after the other, without those that cross an end.
                sizes = np.array([len(found) for found in held], np.int64)
                counts = sizes - SHINGLE_WORDS + 1
                starts = np.cumsum(counts) - counts
                tokens = shingler.of_words(shingler.hashed([word for found in held for word in found]))
                tokens = tokens[np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - starts, counts)]
                ids = [fingerprint(tokens[low:low + count]) for low, count in zip(starts.tolist(), counts.tolist())]
                if whole:
                    owner = np.repeat(np.arange(len(rows)), counts)
                    order = np.lexsort((tokens, owner))
                    tokens, owner = tokens[order], owner[order]
                    new = np.r_[True, (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])][:len(tokens)]
                    keys, lengths = tokens[new], np.bincount(owner[new], minlength=len(rows))
                else:
                    if len(known) > KNOWN:
                        known.clear()
                    first = np.zeros(len(rows), bool)
                    for place, name in enumerate(ids):
                        if name not in known:
                            known.add(name)
                            first[place] = True
                    tokens, counts = tokens[np.repeat(first, counts)], counts[first]
                    starts = np.cumsum(counts) - counts
                    least = np.zeros((len(counts), ROWS * count_bands), np.uint64)
                    for k, seed in enumerate(seeds if len(counts) else ()):
                        mixed = tokens * seed
                        least[:, k] = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(29)), starts)
                    keys = (least[:, ::2] * np.uint64(0x9E3779B97F4A7C15) + least[:, 1::2] + np.arange(count_bands, dtype=np.uint64)).ravel()
                    lengths = first * count_bands
                columns = [*(list(zip(*rows)) or [[]] * 5), ids]
                ends = pa.array(np.cumsum([0, *lengths]), pa.int32())
                flat = pa.array(keys.view(np.int64))
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.ListArray.from_arrays(ends, flat)],
                                                 ["doc_id", "text_key", "start", "end", "n_words", "id", "keys"])

    return docs.mapInArrow(run, "doc_id long, text_key long, start long, end long, n_words long, id long, keys array<long>")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per paragraph that several documents share, within passages of 30 such words or more.

    Columns: ``doc_id``, ``start`` and ``end`` (characters, end exclusive), ``n_words``, ``passage_id`` (equal for
    copies), ``copies`` and ``removed`` (false for the copy with the smallest ``doc_id`` and start).
    Copies have 80 % of their five-word shingles in common, or are linked by others that do. Null and
    short texts have no such paragraph. Documents differ in ``doc_id`` or text, so neither a repeated
    row nor a line that one text repeats is shared by that alone; of copies that tie, all stay. Paragraphs without a ``doc_id`` are returned, and are kept only where all copies lack one.
    """
    docs = docs.select("doc_id", "text")
    cut = stored(_cut(docs, whole=False), "paragraphs")
    # In the order of their ids, the holders of a key that differ stand side by side somewhere. One
    # shuffle thus finds the shared keys and keeps their holders.
    holders = Window.partitionBy("key").orderBy("id")
    postings = (cut.select("id", F.explode("keys").alias("key"))
                .withColumns({"previous": F.lag("id").over(holders), "next": F.lead("id").over(holders)})
                .where("previous <> id or next <> id"))
    postings = stored(postings.select("id", F.lit(0).alias("rank"), "key").distinct(), "bands")
    met = stored(cells(postings), "cells")

    # One place to read each of these paragraphs from, listed by document: by its doc_id, or by the hash
    # of its text where it has none.
    wanted = (cut.withColumn("owner", F.coalesce("doc_id", "text_key")).join(met.select("id").distinct(), "id")
              .groupBy("id").agg(F.min(F.struct(F.col("doc_id").isNull(), "owner", "text_key", "start", "end")).alias("at"))
              .groupBy("at.owner", "at.text_key").agg(F.collect_list(F.array("at.start", "at.end")).alias("ranges")))
    wanted = stored(wanted, "places")
    # The filter keeps most texts out of the shuffle that the join may need.
    entries = wanted.select(F.col("owner").alias("entry"))
    text_key = F.crc32(F.col("text").cast("binary"))
    owner = F.coalesce(F.col("doc_id").cast("long"), text_key)
    texts = (docs.where(possible(owner, bloom_filter(entries).scalar()))
             .withColumns({"owner": owner, "text_key": text_key}).join(wanted, ["owner", "text_key"]))
    sets = stored(_cut(texts, whole=True).dropDuplicates(["id"]).select("id", F.col("keys").alias("tokens")), "paragraph-sets")
    # Read from tables, this and the classes below leave their joins free to split a hot paragraph.
    joined = stored(components(links(sets, met, PERCENT)), "components")

    # Copies are summed up by id first. Most paragraphs are neither shared nor linked, and go no further than this.
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "start")
    owner = F.struct("doc_id", "text_key")
    ids = (cut.groupBy("id")
           .agg(F.count("*").alias("copies"), F.min(place).alias("first"), F.min(owner).alias("low"), F.max(owner).alias("high"))
           .join(joined, "id", "left").where(F.col("component").isNotNull() | (F.col("low") < F.col("high")))
           .withColumn("passage_id", F.coalesce("component", "id")))
    ids = stored(ids, "shared-paragraphs")
    classes = (ids.groupBy("passage_id")
               .agg(F.sum("copies").alias("copies"), F.min("first").alias("first"), (F.min("low") < F.max("high")).alias("shared"))
               .where("shared").drop("shared"))
    classes = stored(ids.select("id", "passage_id").join(classes, "passage_id"), "passages")
    found = cut.drop("keys").join(classes, "id").withColumn("removed", place != F.col("first"))
    # A document's repeated paragraphs that follow each other make one passage.
    order = Window.partitionBy("doc_id", "text_key").orderBy("start")
    found = found.withColumn("opens", (F.col("start") - F.lag("end", 1, -GAP - 1).over(order) > GAP).cast("int"))
    found = found.withColumn("run", F.sum("opens").over(order))
    found = found.withColumn("run_words", F.sum("n_words").over(Window.partitionBy("doc_id", "text_key", "run")))
    return found.where(F.col("run_words") >= PASSAGE_WORDS).select(
        "doc_id", "start", "end", "n_words", "passage_id", "copies", "removed")
