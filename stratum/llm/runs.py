"""Stretches of text that repeat the same words over and over, found exactly.

A run is a longest stretch whose words come again after ``period`` words, at least twice in all. For
one of the two directions of any word order, a run holds a Lyndon word of its period that is the
longest one starting there. So the longest Lyndon word at each place, under both directions, names
every run: matching it as far as it goes to the left and right gives the run's ends. These words come
out of the first phase of a suffix sorter, which groups suffixes by them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RUNS = "array<struct<start: long, length: long, period: long>>"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place of a word sequence.

    Suffixes start in one group per first word. The groups are taken from the greatest down. Each
    suffix of a group is appended to the nearest one on its left that is still in a lower group, whose
    own Lyndon word grows by it. Suffixes that grew alike leave their group for a new one just above.
    """
    size = max(ranks, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(size)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    group = list(ranks)
    lower, upper = list(range(-1, size - 1)), [*range(1, size), -1]
    length = [1] * len(ranks)
    left = [-2] * len(ranks)  # the suffix that each one was appended to; -2 while it waits
    current = size - 1
    while current >= 0:
        grown: dict[int, int] = {}
        for i in members[current]:
            if group[i] == current:
                j = i - 1
                while j >= 0 and left[j] != -2:
                    j = left[j]
                left[i] = j
                if j >= 0:
                    length[j] += length[i]
                    grown[j] = grown.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in grown.items():
            moved.setdefault((times, group[j]), []).append(j)
        # A suffix that took more copies is greater, and each new group goes right above the old one.
        for times, old in sorted(moved, reverse=True):
            new, above = len(members), upper[old]
            members.append(moved[times, old])
            for j in members[new]:
                group[j] = new
            lower.append(old)
            upper.append(above)
            lower[above], upper[old] = new, new
        members[current] = []
        current = lower[current]
    return length


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many first items two arrays have in common."""
    size, at, step = min(len(a), len(b)), 0, 16
    while at < size:
        differ = a[at:min(at + step, size)] != b[at:min(at + step, size)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return size


def runs_of(codes: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """All runs of at least ``least`` items as sorted ``(start, length, period)``."""
    found = set()
    ranks = np.unique(codes, return_inverse=True)[1]
    items, size = ranks.tolist(), len(codes)
    for order in (items, (ranks.max(initial=0) - ranks).tolist()):
        reached: dict[int, int] = {}  # where the last run of each period ended
        for i, period in enumerate(lyndon_lengths(order)):
            j = i + period
            if j <= reached.get(period, 0) or not (j < size and items[i] == items[j] or i and items[i - 1] == items[j - 1]):
                continue
            start = i - _matching(ranks[:i][::-1], ranks[:j][::-1])
            end = j + _matching(ranks[i:], ranks[j:])
            if end - start >= 2 * period:
                reached[period] = end
                if end - start >= least:
                    found.add((start, end - start, period))
    return sorted((start, length, period) for start, length, period in found)


def repeated_stretches(codes: np.ndarray, width: int) -> list[tuple[int, int]]:
    """The stretches that ``width``-grams occurring twice or more cover, as ``(start, end)``.

    Equal hashes of different grams only make a stretch longer.
    """
    count = len(codes) - width + 1
    if count < 2:
        return []
    grams = np.zeros(count, np.uint64)
    for i in range(width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + count]
    order = np.argsort(grams)
    same = np.diff(grams[order]) == 0
    edges = np.zeros(len(codes) + 1, np.int64)
    twice = np.zeros(count, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges[:count] += twice
    edges[width:width + count] -= twice
    covered = np.cumsum(edges) > 0
    bounds = np.flatnonzero(np.diff(covered, prepend=False))
    return list(zip(bounds[::2].tolist(), bounds[1::2].tolist()))


def text_runs(words: list[bytes], least: int) -> list[tuple[int, int, int]]:
    """All runs of a text's words.

    Each word of a run of ``least`` words lies in some gram of ``least / 2`` words that comes again one
    period away. Only stretches of such grams are searched, and a run never reaches beyond one.
    """
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.uint64, len(words))
    return [(low + start, length, period) for low, high in repeated_stretches(codes, min(8, max(1, least // 2))) if high - low >= least
            for start, length, period in runs_of(codes[low:high], least)]


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for each row of ``docs``.

    Words are separated by ASCII white space and compared exactly. ``runs`` lists every run of at least
    ``least`` words by start, then period, with places counted in words from 0. ``collapsed`` is the
    text with each run cut to its first period, its words joined by single spaces. A null, empty or
    blank text has no words, no runs and an empty ``collapsed``. Repeated rows each give a row.
    """
    if least < 2:
        raise ValueError("a run has at least two words")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                rows, counts, texts = [], [], []
                for text in part["text"].to_pylist():
                    words = (text or "").encode().split()
                    runs = text_runs(words, least)
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period:start + length] = False
                    counts.append(len(words))
                    rows.append([{"start": start, "length": length, "period": period} for start, length, period in runs])
                    texts.append(b" ".join([words[i] for i in np.flatnonzero(kept)] if runs else words).decode())
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].cast(pa.int64()), pa.array(counts, pa.int64()),
                    pa.array(rows, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                    pa.array(texts, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(searched, f"doc_id long, n_words long, runs {RUNS}, collapsed string")
