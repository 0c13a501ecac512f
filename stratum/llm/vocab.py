"""Encoding with public tokenizers, one distinct word at a time."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stratum.llm.bpe import byte_letters

# Bytes that remembered words and their results may take, about.
HELD = 150_000_000
# A mark right after a letter or digit begins a new token, as if white space stood before it.
MARKS = r"([\pL\pN])([.,;:!?*$%&#])"
# The letter that stands for each byte in a byte-level vocabulary.
BYTE_LETTERS = {byte: letter for letter, byte in byte_letters().items()}


class Remembered:
    """Results of ``compute`` for words seen before, at ``cost`` bytes a word; it gets each list of new words once."""

    def __init__(self, compute: Callable[[list[str]], Iterable], cost: int = 200):
        self.compute = compute
        self.cost = cost
        self.known: dict = {}
        self.held = 0

    def of(self, texts: list[list[str]]) -> dict:
        """A table that holds the result of every word in ``texts``."""
        return self.of_distinct(set().union(*texts))

    def of_distinct(self, words: Iterable[str]) -> dict:
        """A table that holds the result of every word in ``words``, none of which is repeated."""
        if self.held > HELD:
            self.known, self.held = {}, 0
        new = [word for word in words if word not in self.known]
        self.known.update(zip(new, self.compute(new)))
        self.held += sum(map(len, new)) + self.cost * len(new)
        return self.known


def pieces(tokenizer, words: list[str]) -> list[list[int]]:
    """The ids of each word, given without white space and as the tokenizer's normalizer leaves it.

    Each word is one token before merging. The tokenizer's model then does the whole work, which takes a
    third of the time of its full encoding.
    """
    tokenize = tokenizer.model.tokenize
    return [[token.id for token in tokenize(word.encode().decode("latin-1").translate(BYTE_LETTERS))] for word in words]


class WordTokenizer:
    """Encodes with a lower-casing byte-level tokenizer that drops white space, and never joins words or words and marks."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = Remembered(self._encoded)
        whole = self.tokenizer.encode("Éa \n b.", add_special_tokens=False).ids
        if b"".join(self._encoded(["Éa", "b", "."])) != array("i", whole).tobytes():
            raise ValueError("this tokenizer joins words, white space or marks, or keeps capitals")

    def _encoded(self, words: list[str]) -> list[bytes]:
        # Latin letters, but for one that lower-casing splits, stay one word and need no other normalizing.
        plain = [word.isalpha() and max(word) < "\u0250" and "İ" not in word for word in words]
        latin = iter(pieces(self.tokenizer, [word.lower() for word, simple in zip(words, plain) if simple]))
        others = iter(self.tokenizer.encode_batch([word for word, simple in zip(words, plain) if not simple], add_special_tokens=False))
        return [array("i", next(latin) if simple else next(others).ids).tobytes() for simple in plain]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text. Arrow cuts the texts and finds their distinct words, so only those are seen here."""
        spaced = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), MARKS, r"\1 \2")
        cut = pc.split_pattern(spaced.cast(pa.large_string()), " ")
        coded = cut.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.words.of_distinct(words)
        found = lists(list(map(known.__getitem__, words))).take(coded.indices)
        ends = found.offsets.to_numpy()[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(ends), found.values)


def lists(ids: list[bytes]) -> pa.ListArray:
    """An array of lists of 32-bit numbers from the bytes of each list."""
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode_words(docs: DataFrame, spec: str, end: int | None = None) -> DataFrame:
    """``doc_id`` and ``tokens`` (array of ids) for each row of ``docs``, in the same order.

    ``spec`` is the text of a tokenizer file for :class:`WordTokenizer`. A null text is empty. ``end`` is
    an id that follows each text.
    """
    held = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(held.value)
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                ids = tokenizer.encode(part["text"].fill_null(""))
                if end is not None:
                    ends = ids.offsets.to_numpy()
                    flat = np.insert(ids.values.to_numpy(), ends[1:], end)
                    ids = pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends), dtype=np.int32)), pa.array(flat))
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), ids], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens array<int>")
