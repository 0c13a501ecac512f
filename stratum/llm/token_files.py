"""Token ids in compact binary files, written and read as a Spark data source.

The ids of a file form one sequence, cut into blocks of 1,024. A block holds its smallest id, the rest
of each id above it in as many bits as nearly all of them need, and a list of exceptions with the upper
bits of the others. An index of block starts lets a reader fetch any stretch of ids alone.

A file consists of the blocks, an Arrow table with ``doc_id`` and ``n_tokens`` of each document, the
block starts as 64-bit numbers, and a trailer. All numbers are little-endian. ``index.json`` beside the
files lists them in order, each with the number of ids before it.
"""

from __future__ import annotations

import json
import struct
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

BLOCK = 1024
# The share of a block's ids, in percent, that its width has room for.
PACKED = 98
HEAD = "<IHH"  # smallest id, width in bits, number of exceptions
TRAILER = "<8sQQQ"  # mark, number of ids, where the documents and the block starts begin
MARK = b"TOKENS01"
# Ids that a reader unpacks at once, unless one document has more.
READ = 1 << 20


def pack(ids: np.ndarray) -> bytes:
    """One block of 1 to 1,024 ids."""
    least = ids.min()
    rest = np.zeros(BLOCK, "<u4")
    rest[:len(ids)] = ids - least
    at = (len(ids) - 1) * PACKED // 100
    width = int(np.partition(rest[:len(ids)], at)[at]).bit_length()
    bits = np.unpackbits(rest.view(np.uint8).reshape(BLOCK, 4), axis=1, bitorder="little")[:, :width]
    upper = rest.astype(np.uint64) >> np.uint64(width)
    places = np.flatnonzero(upper)
    return (struct.pack(HEAD, least, width, len(places)) + np.packbits(bits, bitorder="little").tobytes()
            + places.astype("<u2").tobytes() + upper[places].astype("<u4").tobytes())


def unpack(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block at a place in ``data``; a short block is filled up to 1,024 ids."""
    least, width, exceptions = struct.unpack_from(HEAD, data, at)
    at += struct.calcsize(HEAD)
    size = BLOCK * width // 8
    bits = np.zeros((BLOCK, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8, size, at), bitorder="little").reshape(BLOCK, width)
    rest = np.packbits(bits, bitorder="little").view("<u4")
    places = np.frombuffer(data, "<u2", exceptions, at + size)
    rest[places] |= np.frombuffer(data, "<u4", exceptions, at + size + 2 * exceptions) << np.uint32(width)
    return rest + np.uint32(least)


class TokenFile:
    """One open file of token ids."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        mark, self.n_tokens, documents, starts = struct.unpack(TRAILER, self._bytes(size - struct.calcsize(TRAILER), size))
        if mark != MARK:
            raise ValueError(f"{path} is no file of token ids")
        self.starts = np.frombuffer(self._bytes(starts, size - struct.calcsize(TRAILER)), "<u8")
        self.documents = (documents, starts)

    def _bytes(self, low: int, high: int) -> bytes:
        return self.file.read_at(high - low, low)

    def docs(self) -> pa.Table:
        """``doc_id`` and ``n_tokens`` of each document."""
        return pa.ipc.open_stream(self._bytes(*self.documents)).read_all()

    def ids(self, low: int, high: int) -> np.ndarray:
        """The ids at places ``low`` to ``high``, from their blocks alone."""
        if low >= high:
            return np.zeros(0, np.int32)
        first, last = low // BLOCK, (high - 1) // BLOCK
        start = int(self.starts[first])
        data = self._bytes(start, int(self.starts[last + 1]))
        blocks = [unpack(data, int(self.starts[i]) - start) for i in range(first, last + 1)]
        return np.concatenate(blocks)[low - first * BLOCK:high - first * BLOCK].astype(np.int32)


@dataclass
class Written(WriterCommitMessage):
    """What one task wrote."""

    partition: int
    name: str
    n_tokens: int


@dataclass
class FilePart(InputPartition):
    """One file to read, and the number of ids in the files before it."""

    path: str
    start: int


class Writer(DataSourceArrowWriter):
    """Writes one file per task. Only files of tasks that Spark commits enter the index."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        name = f"{uuid.uuid4().hex}.tokens"
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(folder)
        docs, starts, waiting, n_tokens = [], [0], np.zeros(0, np.int32), 0
        with system.open_output_stream(f"{folder}/{name}") as out:
            def write_blocks(ids: np.ndarray) -> None:
                for low in range(0, len(ids), BLOCK):
                    block = pack(ids[low:low + BLOCK])
                    out.write(block)
                    starts.append(starts[-1] + len(block))

            for batch in iterator:
                tokens = batch["tokens"].fill_null([])
                docs.append(pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), tokens.value_lengths().cast(pa.int64())], ["doc_id", "n_tokens"]))
                new = tokens.flatten().to_numpy(zero_copy_only=False)
                n_tokens += len(new)
                waiting = np.concatenate([waiting, new])
                whole = len(waiting) // BLOCK * BLOCK
                write_blocks(waiting[:whole])
                waiting = waiting[whole:].copy()
            write_blocks(waiting)
            table = pa.BufferOutputStream()
            schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
            with pa.ipc.new_stream(table, schema) as stream:
                for batch in docs:
                    stream.write_batch(batch)
            listed = table.getvalue().to_pybytes()
            out.write(listed + np.array(starts, "<u8").tobytes() + struct.pack(TRAILER, MARK, n_tokens, starts[-1], starts[-1] + len(listed)))
        return Written(TaskContext.get().partitionId(), name, n_tokens)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = fs.FileSystem.from_uri(self.path)
        files, start = [], 0
        for done in sorted((m for m in messages if m), key=lambda m: m.partition):
            files.append({"name": done.name, "start": start, "n_tokens": done.n_tokens})
            start += done.n_tokens
        with system.open_output_stream(f"{folder}/index.json") as out:
            out.write(json.dumps(files).encode())


def _files(path: str) -> list[dict]:
    system, folder = fs.FileSystem.from_uri(path)
    with system.open_input_stream(f"{folder}/index.json") as file:
        return json.loads(file.read())


class Reader(DataSourceReader):
    """Reads each file in a task of its own."""

    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[FilePart]:
        return [FilePart(f"{self.path}/{file['name']}", file["start"]) for file in _files(self.path)]

    def read(self, partition: FilePart) -> Iterator[pa.RecordBatch]:
        file = TokenFile(partition.path)
        docs = file.docs().combine_chunks()
        ends = np.concatenate([[0], np.cumsum(docs["n_tokens"].to_numpy())]).astype(np.int64)
        low = 0
        while low < len(docs):
            high = max(low + 1, min(low + 10_000, int(np.searchsorted(ends, ends[low] + READ, "right")) - 1))
            tokens = pa.ListArray.from_arrays(pa.array(ends[low:high + 1] - ends[low], pa.int32()), pa.array(file.ids(int(ends[low]), int(ends[high]))))
            yield pa.RecordBatch.from_arrays([docs["doc_id"].slice(low, high - low).combine_chunks(), pa.array(partition.start + ends[low:high]), tokens],
                                             ["doc_id", "start", "tokens"])
            low = high


class TokenFiles(DataSource):
    """The format ``token_files``: rows of ``doc_id``, ``start`` and ``tokens`` in one folder."""

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return "doc_id long, start long, tokens array<int>"

    def reader(self, schema) -> Reader:
        return Reader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> Writer:
        return Writer(self.options["path"])


def write_tokens(encoded: DataFrame, path: str) -> None:
    """Write the ``doc_id`` and ``tokens`` of each row to a new folder, in the order of the rows.

    ``path`` is a URI, such as ``file:///data/tokens`` or one of HDFS or S3, that every executor reaches. Null tokens
    are an empty list.
    """
    encoded.sparkSession.dataSource.register(TokenFiles)
    encoded.select("doc_id", "tokens").write.format("token_files").mode("append").save(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (the number of ids before the document's first) and ``tokens`` of every document in a folder."""
    spark.dataSource.register(TokenFiles)
    return spark.read.format("token_files").load(path)


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each row of :func:`read_tokens`.

    The checksum covers the ids as little-endian unsigned 32-bit numbers.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["tokens"].value_lengths()
            ids, ends = memoryview(batch["tokens"].flatten().to_numpy().astype("<i4").tobytes()), np.cumsum([0, *lengths.to_pylist()]) * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], lengths.cast(pa.int64()),
                                              pa.array([crc32(ids[low:high]) for low, high in zip(ends[:-1], ends[1:])], pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "tokens").mapInArrow(summed, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_span(path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from place ``start`` of all ids in a folder, or fewer at its end, wherever documents begin."""
    files = _files(path)
    at = max(0, bisect_right([file["start"] for file in files], start) - 1)
    found = [np.zeros(0, np.int32)]
    for file in files[at:]:
        if file["start"] >= start + count:
            break
        low, high = max(0, start - file["start"]), min(file["n_tokens"], start + count - file["start"])
        if low < high:
            found.append(TokenFile(f"{path}/{file['name']}").ids(low, high))
    return np.concatenate(found)


def in_order(docs: DataFrame) -> DataFrame:
    """The rows in ascending order of ``doc_id``, nulls first, spread over tasks by ranges.

    Rows of one doc_id are ordered by their text, and further by where they stood, so that they need not
    meet in one task.
    """
    order = ["doc_id", "text_key", "place"]
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.monotonically_increasing_id().alias("place"))
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop("text_key", "place")
