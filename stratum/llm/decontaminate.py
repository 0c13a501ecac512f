"""Benchmark text in documents, found by Wu-Manber search for many patterns at once.

Texts and patterns are reduced to lower-case words with single spaces. A table over blocks of
characters says how far the search may jump where no pattern can end. Where it may not, the block
selects a bucket of patterns, and comparing them with the text decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.sources.stored import stored

WINDOW = 13
BLOCK = 8
# Characters of benchmark text searched for in one pass. Larger sets take several passes.
PASS_CHARS = 2_000_000

# Lower-cases A to Z and blanks every other ASCII character but digits and letters.
CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, letters and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(CLEAN).split()


class Search:
    """Wu-Manber tables for patterns of at least ``least`` bytes."""

    def __init__(self, patterns: dict[bytes, set[str]]):
        self.patterns = patterns
        self.least = min(map(len, patterns))
        self.block = min(BLOCK, self.least)
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[bytes]] = {}
        for pattern in patterns:
            for end in range(self.block, self.least + 1):
                block = pattern[end - self.block:end]
                self.shifts[block] = min(self.shifts.get(block, self.least), self.least - end)
            self.buckets.setdefault(pattern[self.least - self.block:self.least], []).append(pattern)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every occurrence, as its start and pattern, by start."""
        shift, block, least = self.shifts.get, self.block, self.least
        free, end, n = least - block + 1, least, len(text)
        while end <= n:
            last = text[end - block:end]
            jump = shift(last, free)
            if jump:
                end += jump
                continue
            for pattern in self.buckets.get(last, ()):
                if text.startswith(pattern, end - least):
                    yield end - least, pattern
            end += 1


def searches(items: list[tuple[str, str | None]]) -> list[Search]:
    """Search tables for the windows of all items: full windows, and items too short for one."""
    full: dict[bytes, set[str]] = {}
    short: dict[bytes, set[str]] = {}
    for name, text in items:
        found = words(text)
        for i in range(max(len(found) - WINDOW + 1, min(len(found), 1))):
            window = found[i:i + WINDOW]
            held = full if len(window) == WINDOW else short
            held.setdefault(b" " + b" ".join(window) + b" ", set()).add(name)
    return [Search(patterns) for patterns in (full, short) if patterns]


def _scan(found: list[bytes], tables: list[Search]) -> tuple[list[tuple[int, int]], set[str]]:
    """Word ranges that windows cover, merged, and the items they come from."""
    text = b" " + b" ".join(found) + b" "
    ranges, items = [], set()
    for table in tables:
        seen = word = 0
        for start, pattern in table.find(text):
            word += text.count(b" ", seen, start)
            seen = start
            ranges.append((word, word + pattern.count(b" ") - 1))
            items |= table.patterns[pattern]
    return merge(ranges), items


def merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open ranges, in order."""
    out: list[tuple[int, int]] = []
    for low, high in sorted(ranges):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (ranges of words covered by benchmark windows) and ``items``.

    A window is 13 consecutive words of an item; an item with fewer, but not none, is one window.
    Repeated rows are searched as often as they occur. A null text has no words, and an item with
    no words is never found. An item without an id is named by the empty string.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(chars / PASS_CHARS))
    out = docs.withColumns({"n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<array<int>>"), "items": F.array().cast("array<string>")})
    schema = out.schema
    for k in range(passes):
        # One pass holds about PASS_CHARS characters of items, which bounds what is collected and sent out.
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        held = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in own])

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            tables = searches(held.value)
            for batch in batches:
                names = batch.schema.names
                counts, hits, named = [], [], []
                for text, old, known in zip(batch["text"], batch["hits"].to_pylist(), batch["items"].to_pylist()):
                    found = words(text.as_py())
                    ranges, items = _scan(found, tables)
                    counts.append(len(found))
                    hits.append(merge([*map(tuple, old), *ranges]))
                    named.append(sorted({*known, *items}))
                new = {"n_words": pa.array(counts, pa.int64()), "hits": pa.array([[list(r) for r in x] for x in hits], pa.list_(pa.list_(pa.int32()))),
                       "items": pa.array(named, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays([new.get(name, batch.column(i)) for i, name in enumerate(names)], names)

        out = out.mapInArrow(search, schema)
        if k + 1 < passes:
            out = stored(out, "searched")
    return out


def judge(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The columns of ``docs`` in a struct ``row``, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    A text is contaminated when benchmark windows cover a twentieth of its words or more.
    """
    found = find_benchmark(docs.select(F.struct("*").alias("row"), F.col("text")), benchmark)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0])
    return (found.withColumn("n_hit", hit)
            .select("row", "n_words", "n_hit", "items", ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def digest(items):
    """SHA-256 of item names, sorted and joined by commas."""
    return F.sha2(F.array_join(F.sort_array(items), ","), 256)
