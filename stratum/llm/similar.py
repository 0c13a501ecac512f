"""Exact similarity links between token sets that share a key.

Sets that share a key may be similar. Emitting each pair would grow with the square of a group of
copies, so sets meet in cells instead: all keys of one group of copies lead to the same cell, each
set is sent there once, and a cell's task compares its members with one matrix product. It returns
a spanning forest of the links, which has fewer rows than the cell has members. Large cells are
cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_MEMBERS = 1000
BLOCK_TOKENS = 2_000_000
COLUMNS = 2048


def cells(postings: DataFrame) -> DataFrame:
    """Cells in which sets that share a key meet.

    ``postings`` has ``id``, ``key`` (long) and ``rank`` (the order in which an id prefers its
    keys; lower first). A key leads to the best first key among the ids that hold it. Two ids with
    a common key therefore always share a cell, whatever the ranks are; the ranks only keep the
    number of cells per id small. Keys of a single id are left out.
    """
    first = postings.groupBy("id").agg(F.min(F.struct("rank", "key")).alias("first"))
    led = (postings.join(first, "id").groupBy("key")
           .agg(F.min("first").alias("first"), F.min("id").alias("low"), F.max("id").alias("high"))
           .where("low < high").select("key", F.col("first.key").alias("cell")))
    return postings.select("id", "key").join(led, "key").select("id", "cell").distinct()


def _spanning_forest(sizes: np.ndarray, members: np.ndarray, tokens: np.ndarray, percent: int) -> np.ndarray:
    """Smallest linked position for each set. ``members[i]`` holds ``tokens[i]``; links are exact."""
    n = len(sizes)
    _, column, count = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column, members = column[shared], members[shared]
    order = np.argsort(column, kind="stable")
    column, members = column[order], members[order]
    if len(column):
        column = np.cumsum(np.r_[0, column[1:] != column[:-1]])
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (low, low + COLUMNS))
        holds = np.zeros((n, min(COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        holds[members[a:b], column[a:b] - low] = 1
        common += holds @ holds.T
    linked = (100 + percent) * common.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(linked, True)
    label = np.arange(n)
    while True:
        lower = np.where(linked, label[None, :], n).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def links(sets: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """Edges ``src``, ``dst`` that connect all sets linked at ``percent`` Jaccard similarity or more.

    ``sets`` has ``id`` (long, unique) and ``tokens`` (array of distinct longs); ``met`` comes from
    :func:`cells`. Similarity is exact: 100 * common >= percent * union, in whole numbers.
    """
    sized = met.join(sets.select("id", F.size("tokens").alias("n")), "id")
    blocks = sized.groupBy("cell").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum("n") / BLOCK_TOKENS)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = (met.join(blocks, "cell").select("id", "cell", block.alias("own"), other.alias("other"))
             .select("id", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        held = table["tokens"].combine_chunks()
        held = held.chunk(0) if isinstance(held, pa.ChunkedArray) else held
        sizes = held.value_lengths().to_numpy().astype(np.int64)
        label = _spanning_forest(sizes, np.repeat(np.arange(len(ids)), sizes), held.flatten().to_numpy(), percent)
        moved = label != np.arange(len(ids))
        return pa.table({"src": pa.array(ids[moved], pa.int64()), "dst": pa.array(ids[label[moved]], pa.int64())})

    return (tasks.join(sets.select("id", "tokens"), "id").groupBy("cell", "low", "high")
            .applyInArrow(compare, "src long, dst long"))
