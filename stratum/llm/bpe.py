"""Byte-pair encoding over a prefix trie, and decoding.

A token sequence is the encoding of its bytes exactly when each pair of neighbours encodes to
itself. Every prefix of a word therefore has one last token, which the last tokens of its shorter
prefixes decide. Distinct words are put in a trie and visited depth first, so that this state is
worked out once for each prefix that words share.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# How byte-level tokenizers cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 400_000
TRIE_WORDS = 20_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes and decodes with a byte-level vocabulary given as the text of a tokenizer file."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        letters = byte_letters()
        raw = {token: bytes(map(letters.__getitem__, token)) for token in parsed["model"]["vocab"]}
        self.ids = {raw[token]: i for token, i in parsed["model"]["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
        self.ranks = {(raw[a], raw[b]): rank for rank, (a, b) in enumerate(pairs)}
        # When each token was merged, and from which parts; single bytes are there from the start.
        self.parts = {bytes([b]): (-1, b"", b"") for b in range(256)}
        for (a, b), rank in self.ranks.items():
            self.parts.setdefault(a + b, (rank, a, b))
        self.longest = max(map(len, self.ids))
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special = {text: i.to_bytes(4, "little") for text, i in special.items()}
        self.bytes_of = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in special.items()}
        self.ids = {token: i for token, i in self.ids.items() if token in self.parts}  # others never come out of merging
        self.words = regex.compile(WORDS)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.stable: dict[tuple[bytes, bytes], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: bytes) -> list[bytes]:
        """Plain merging by rank, to find tokens that don't encode to themselves."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stays(self, left: bytes, right: bytes) -> bool:
        """Whether two neighbouring tokens encode to themselves; ``left`` may be empty.

        Merges run by rank, and each token was merged after its parts. Going back in time, the pieces that
        touch at the border are looked at: none of these pairs may have been merged before its pieces were
        used up on their own sides. Of equal merges the left one comes first.
        """
        if not left:
            return self.merged(right) == [right]
        ranks, parts = self.ranks, self.parts
        until_left = until_right = 1 << 60
        while True:
            rank = ranks.get((left, right), 1 << 60)
            if rank < until_left and rank <= until_right:
                return False
            (made_left, _, end), (made_right, start, _) = parts[left], parts[right]
            if made_left > made_right:
                until_left, left = made_left, end
            elif made_right >= 0:
                until_right, right = made_right, start
            else:
                return True

    def learn(self, words: list[str]) -> None:
        """Encode words through a trie and remember their ids.

        Sorted words are the depth-first order of their trie: each keeps the states of the prefix that it
        shares with the one before.
        """
        ids, longest, stable = self.ids, self.longest, self.stable
        if len(stable) > CACHED_WORDS:
            stable.clear()
        last, before = [b""], b""
        for word in sorted(words):
            text, depth = word.encode(), 0
            for byte, other in zip(text, before):
                if byte != other:
                    break
                depth += 1
            del last[depth + 1:]
            for end in range(depth + 1, len(text) + 1):
                for start in range(max(0, end - longest), end):
                    token = text[start:end]
                    if token in ids:
                        pair = last[start], token
                        stays = stable.get(pair)
                        if stays is None:
                            stays = stable[pair] = self.stays(*pair)
                        if stays:
                            last.append(token)
                            break
            found, at, before = [], len(text), text
            while at:
                found.append(ids[last[at]])
                at -= len(last[at])
            self.known[word] = array("I", reversed(found)).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        # Special tokens stand at the odd places of a split text.
        pieces = [self.marks.split(text) if self.marks else [text] for text in texts]
        words = [[self.words.findall(piece) for piece in parts[::2]] for parts in pieces]
        new = list({word for parts in words for piece in parts for word in piece if word not in self.known})
        for low in range(0, len(new), TRIE_WORDS):
            self.learn(new[low:low + TRIE_WORDS])
        out = []
        for parts, cut in zip(pieces, words):
            ids = [b"".join(map(self.known.__getitem__, piece)) for piece in cut]
            marks = [self.special[mark] for mark in parts[1::2]]
            out.append(b"".join(x for pair in zip(ids, [*marks, b""]) for x in pair))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def vocabulary(path: str) -> str:
    """The text of a tokenizer file. It is a few MB at most, and goes to the workers whole."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _batched(docs: DataFrame, spec: str, schema: str, build) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(held.value)
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                yield build(encoder, part, encoder.encode([text or "" for text in part["text"].to_pylist()]))

    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id`` and ``tokens`` (array of ids) for each row of ``docs``; a null text is empty."""

    def build(encoder, part, ids):
        flat = pa.Array.from_buffers(pa.int32(), sum(map(len, ids)) // 4, [None, pa.py_buffer(b"".join(ids))])
        ends = [0]
        for i in ids:
            ends.append(ends[-1] + len(i) // 4)
        return pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                                          ["doc_id", "tokens"])

    return _batched(docs.select("doc_id", "text"), spec, "doc_id long, tokens array<int>", build)


def decode(df: DataFrame, spec: str) -> DataFrame:
    """``doc_id`` and ``text`` for each row of ``df``, from its ``tokens``; null tokens give a null text."""
    held = df.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(held.value)
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                texts = [None if ids is None else encoder.decode(array("i", ids).tobytes()) for ids in part["tokens"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(texts, pa.string())], ["doc_id", "text"])

    return df.select("doc_id", "tokens").mapInArrow(run, "doc_id long, text string")


def digests(docs: DataFrame, spec: str) -> DataFrame:
    """Encode and decode each text: ``doc_id``, ``n_tokens`` and SHA-256 of the ids and the decoded text."""
    from hashlib import sha256

    def build(encoder, part, ids):
        return pa.RecordBatch.from_arrays([
            part["doc_id"].cast(pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()),
            pa.array([sha256(i).hexdigest() for i in ids], pa.string()),
            pa.array([sha256(encoder.decode(i).encode()).hexdigest() for i in ids], pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _batched(docs.select("doc_id", "text"), spec, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", build)
