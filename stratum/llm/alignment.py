"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers cut the same bytes. Where tokens of both end at one byte, a group ends: the smallest
stretch that both write in whole tokens. The token-by-byte incidence matrix of one, times that of the
other transposed, gives the overlapping tokens and with them the groups. The token-by-group matrices,
multiplied in the same way, give the links: how often two ids share a group.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.bpe import byte_letters
from stratum.llm.vocab import Remembered, pieces

# Neither tokenizer reads across these places: a single space after a character that is none, before one that is no white space.
CUT = re.compile(r"(?<=[^ ▁])(?= [\S\x1c-\x1f])")
IRREGULAR = re.compile(r" (?:\s|\Z)|▁")
# Links whose counts are sent to every executor, at about 40 bytes each. A larger table is joined by shuffling.
BROADCAST_LINKS = 4_000_000


class Matrix(NamedTuple):
    """A sparse matrix by rows: row ``i`` has its entries at ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def matrix(rows: np.ndarray, columns: np.ndarray, height: int) -> Matrix:
    """A matrix that counts equal ``(row, column)`` pairs."""
    width = int(columns.max(initial=0)) + 1
    keys, counts = np.unique(rows * width + columns, return_counts=True)
    return Matrix(np.searchsorted(keys // width, np.arange(height + 1)), keys % width, counts)


def product(left: Matrix, right: Matrix) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of ``left`` times ``right``, sorted.

    As Gustavson's method has it, each entry of a left row adds one scaled row of ``right`` to the result.
    """
    first = right.starts[left.columns]
    sizes = right.starts[left.columns + 1] - first
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    at = np.arange(len(rows)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    width = int(right.columns.max(initial=0)) + 1
    keys, where = np.unique(rows * width + right.columns[at], return_inverse=True)
    values = np.bincount(where, np.repeat(left.values, sizes) * right.values[at], len(keys))
    return keys // width, keys % width, values.astype(np.int64)


def token_groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from the byte lengths of two tokenizations of the same bytes."""
    size = int(a.sum())
    every, ones = np.arange(size + 1), np.ones(size, np.int64)
    tokens, others, _ = product(Matrix(np.cumsum([0, *a]), every[:-1], ones), Matrix(every, np.repeat(np.arange(len(b)), b), ones))
    # Overlaps run down the two token rows; where both move on at once, both tokens before ended at one byte.
    group = np.cumsum((np.diff(tokens, prepend=0) > 0) & (np.diff(others, prepend=0) > 0))
    return group[np.searchsorted(tokens, np.arange(len(a)))], group[np.searchsorted(others, np.arange(len(b)))]


class Word(NamedTuple):
    """The alignment of one word, which stands between two places of :data:`CUT`."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str  # each group ends with a semicolon
    links: bytes  # a's id times 2^32 plus b's, as 64-bit numbers
    times: bytes  # how often each link occurs, as 64-bit numbers


class Aligner:
    """Aligns a byte-level tokenizer (a), given a space before the text, with a sentencepiece model (b) that adds one."""

    def __init__(self, spec: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(spec)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        letters = byte_letters()
        vocabulary = json.loads(spec)["model"]["vocab"]
        self.bytes_a = {i: bytes(map(letters.__getitem__, token)) for token, i in vocabulary.items()}
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        self.sizes_a = np.array([len(self.bytes_a.get(i, b"")) for i in range(max(self.bytes_a) + 1)])
        self.sizes_b = np.array(list(map(len, self.bytes_b)))
        self.words = Remembered(self._aligned, cost=500)

    def _aligned(self, words: list[str]) -> Iterable[Word | None]:
        """The alignment of each word with a space before it; None where the tokens don't spell it."""
        all_a = self._encoded_a(words)
        all_b = self.b.encode(words, num_threads=1)
        good = list(range(len(words)))
        if not self._spelled("".join([f" {word}" for word in words]), chain.from_iterable(all_a), chain.from_iterable(all_b)):
            good = [i for i in good if self._spelled(f" {words[i]}", all_a[i], all_b[i])]
        aligned: list[Word | None] = [None] * len(words)
        if good:
            for i, word in zip(good, self._grouped([all_a[i] for i in good], [all_b[i] for i in good])):
                aligned[i] = word
        return aligned

    def _encoded_a(self, words: list[str]) -> list[list[int]]:
        plain = [word.isalpha() for word in words]
        letters = iter(pieces(self.a, [f" {word}" for word, simple in zip(words, plain) if simple]))
        others = iter(self.a.encode_batch([f" {word}" for word, simple in zip(words, plain) if not simple], add_special_tokens=False))
        return [next(letters) if simple else next(others).ids for simple in plain]

    def _spelled(self, text: str, a: Iterable[int], b: Iterable[int]) -> bool:
        return b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == text.encode()

    def _grouped(self, all_a: list[list[int]], all_b: list[list[int]]) -> Iterator[Word]:
        a, b = (np.fromiter(chain.from_iterable(found), np.int64) for found in (all_a, all_b))
        ends_a, ends_b = (np.cumsum([0, *map(len, found)]) for found in (all_a, all_b))
        group_a, group_b = token_groups(self.sizes_a[a], self.sizes_b[b])
        # A row for each id of a in each word; columns are groups, and after the product, ids of b.
        word = np.repeat(np.arange(len(all_a)), np.diff(ends_a))
        keys, rows = np.unique(word << 32 | a, return_inverse=True)
        row, other, times = product(matrix(rows, group_a, len(keys)), matrix(group_b, b, int(group_b[-1]) + 1))
        links = ((keys[row] & 0xFFFFFFFF) << 32 | other).tobytes()
        ends = (8 * np.searchsorted(keys[row] >> 32, np.arange(len(all_a) + 1))).tolist()
        # Tokens in the order in which groups list them, each with the mark that follows it.
        side = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(side, kind="stable")
        marks = np.where(np.diff(side[order], append=-1) == 0, 0, 1 + side[order] % 2)
        listed = [f"{i}{',|;'[mark]}" for i, mark in zip(np.concatenate([a, b])[order].tolist(), marks.tolist())]
        times, at = times.tobytes(), (ends_a + ends_b).tolist()
        groups = np.diff([*group_a[ends_a[:-1]], group_a[-1] + 1]).tolist()
        for i, (ids_a, ids_b) in enumerate(zip(all_a, all_b)):
            low, high = ends[i], ends[i + 1]
            yield Word(len(ids_a), len(ids_b), groups[i], "".join(listed[at[i]:at[i + 1]]), links[low:high], times[low:high])

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """Token counts, the number of groups, the groups, and the distinct links of each text with their number."""
        nothing = (0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))
        cut = [[] if not text else [part[1:] for part in CUT.split(f" {text}")] if IRREGULAR.search(f" {text}") else text.split(" ") for text in texts]
        known = self.words.of(cut)
        out = []
        for words in cut:
            found = [known[word] for word in words]
            if not found or None in found:
                out.append(nothing)
                continue
            n_a, n_b, n_groups, groups, links, times = zip(*found)
            distinct, where = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True)
            number = np.bincount(where, np.frombuffer(b"".join(times), np.int64)).astype(np.int64)
            out.append((sum(n_a), sum(n_b), sum(n_groups), "".join(groups)[:-1], distinct, number))
        return out


def align(docs: DataFrame, spec: str, model: bytes) -> DataFrame:
    """The token groups of each document under two tokenizers.

    ``spec`` is the text of a byte-level tokenizer file (a), ``model`` a sentencepiece model with byte
    fallback (b). Special tokens in a text are plain text. Each row of ``docs`` gives one with ``doc_id``,
    ``place`` (a number of its own), ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``. ``groups``
    lists ids as ``a1,a2|b1;a3|b2,b3``. ``links`` has a ``pair`` of ids, a's times 2^32 plus b's, and how
    many ``times`` they share a group. A text that is null, empty or not spelled by the tokens of both has
    no tokens: zeros, an empty text and an empty list.
    """
    held = docs.sparkSession.sparkContext.broadcast((spec, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*held.value)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                n_a, n_b, n_groups, groups, links, times = zip(*aligner.align(part["text"].to_pylist()))
                ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(links)), pa.array(np.concatenate(times))], ["pair", "times"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), part["place"], *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)),
                     pa.array(groups, pa.string()), pa.ListArray.from_arrays(ends, pairs)],
                    ["doc_id", "place", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("place")).mapInArrow(
        run, "doc_id long, place long, n_a long, n_b long, n_groups long, groups string, links array<struct<pair: long, times: long>>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``documents`` (how many have it) and ``best`` (whether no other pair of a's id has more)."""
    counts = aligned.select(F.inline("links")).groupBy("pair").agg(F.count("*").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "documents", (F.col("documents") == most).alias("best"))


def rate(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``place``, ``n_links``, ``n_best`` and ``count_sum`` of each document with links, by the counts of :func:`link_counts`.

    Both tables are read more than once, so pass stored ones.
    """
    if counts.count() <= BROADCAST_LINKS:
        counts = F.broadcast(counts)
    times = F.col("times")
    return aligned.select("place", F.inline("links")).join(counts, "pair").groupBy("place").agg(
        F.sum(times).alias("n_links"), F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"), F.sum(times * F.col("documents")).alias("count_sum"))
