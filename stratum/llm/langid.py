"""Language identification by cross-parsing.

Each language has a suffix automaton over labelled text. A new text is cut into the longest phrases
that occur there; the language that needs the fewest phrases for its length wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.samples import sampled_texts

# The reference text of each language, in characters. Its table takes up to 12 MB.
REFERENCE_CHARS = 15_000
# Texts learnt from in each language, and the characters read of each.
SAMPLE_DOCS, SAMPLE_CHARS = 60, 2000
# Letter codes: one for what stands between words, one to fill up, some that rarer letters share by their number.
LETTERS, SHARED = 100, 23
PIECE = 512


def automaton(text: np.ndarray, letters: int) -> np.ndarray:
    """Transitions of the suffix automaton of a coded text: a row per state, -1 where none leads on."""
    step, link, length, last = [{}], [-1], [0], 0
    for code in text.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in step[at]:
            step[at][code] = new
            at = link[at]
        if at >= 0:
            to = step[at][code]
            if length[at] + 1 != length[to]:
                copy = len(step)
                step.append(dict(step[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and step[at].get(code) == to:
                    step[at][code] = copy
                    at = link[at]
                link[to] = to = copy
            link[new] = to
        last = new
    table = np.full((len(step), letters), -1, np.int32)
    for state, steps in enumerate(step):
        table[state, list(steps)] = list(steps.values())
    return table


class Model:
    """Reference automata of all languages in one transition table."""

    def __init__(self, labelled: dict[str, list[str]]):
        self.languages = sorted(labelled)
        counts = Counter(c for texts in labelled.values() for text in texts for c in text.lower() if c.isalpha())
        self.letters = [c for c, _ in counts.most_common(LETTERS - SHARED - 2)]
        tables, self.roots, low = [], [], 0
        for language in self.languages:
            coded = self.coded(" ".join(labelled[language]))[:REFERENCE_CHARS]
            table = automaton(coded, LETTERS)
            # Where no longer phrase exists the next one starts; the sign bit marks that.
            start = np.where(table[0] < 0, 0, table[0])
            tables.append(np.where(table < 0, (start + low) | np.int32(-1 << 31), table + low))
            tables[-1][:, LETTERS - 1] = np.arange(low, low + len(table))
            self.roots.append(low)
            low += len(table)
        self.table = np.concatenate(tables).astype(np.int32).ravel() if tables else np.zeros(0, np.int32)

    def coded(self, text: str) -> np.ndarray:
        """Letter codes of a text: 0 for anything between words, the first few others for rarer letters."""
        if not hasattr(self, "code"):
            self.code = np.zeros(0x110000, np.uint8)
            for i in range(97, 0x2FFFF):
                if chr(i).isalpha():
                    self.code[i] = 1 + i % SHARED
            for i, letter in enumerate(self.letters):
                self.code[ord(letter)] = i + 1 + SHARED
        codes = self.code[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
        return codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]] if len(codes) else codes

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text takes in each language, and the texts' coded lengths.

        A text is parsed in pieces of fixed length, side by side.
        """
        coded = [self.coded(text) for text in texts]
        lengths = np.array([len(c) for c in coded])
        pieces = -(-lengths // PIECE)
        lanes = np.full((int(pieces.sum()), PIECE), LETTERS - 1, np.uint8)
        flat, at = lanes.ravel(), 0
        for codes, count in zip(coded, pieces):
            flat[at:at + len(codes)] = codes
            at += int(count) * PIECE
        columns = np.ascontiguousarray(lanes.T)
        out = np.zeros((len(texts), len(self.languages)))
        owner = np.repeat(np.arange(len(texts)), pieces)
        for k, root in enumerate(self.roots):
            state = np.full(len(lanes), root, np.int32)
            breaks = np.zeros(len(lanes), np.int32)
            for codes in columns:
                to = self.table.take(state * LETTERS + codes)
                breaks -= to >> 31
                state = to & 0x7FFFFFFF
            out[:, k] = np.bincount(owner, breaks, len(texts))
        return out + 1, lengths


def fit(docs: DataFrame) -> Model:
    """Learn the languages named by ``lang`` from a bounded sample of each one's distinct texts.

    Without labelled texts the model knows no language, and finds every text ``und``.
    """
    labelled: dict[str, list[str]] = {}
    for lang, text in sampled_texts(docs, docs.select("doc_id", F.col("lang").alias("label")), SAMPLE_DOCS, "length(text) > 100"):
        labelled.setdefault(lang, []).append(text[:SAMPLE_CHARS])
    return Model(labelled)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``.

    ``score`` says how many phrases the winner saves against the next language, as a share of 0 to
    1. A null text or one without a letter is ``und`` with score 0.
    """
    if not model.languages:
        return docs.select(F.col("doc_id").cast("long"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    held = docs.sparkSession.sparkContext.broadcast({k: v for k, v in model.__dict__.items() if k != "code"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model.__new__(Model)
        model.__dict__.update(held.value)
        for batch in batches:
            for low in range(0, len(batch), 400):
                part = batch.slice(low, 400)
                texts = [text or "" for text in part["text"].to_pylist()]
                phrases, _ = model.phrases(texts)
                order = np.sort(phrases, axis=1)
                lead = 1 - order[:, 0] / order[:, min(1, order.shape[1] - 1)]
                lettered = [next(filter(str.isalpha, text), None) is not None for text in texts]
                best = phrases.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].cast(pa.int64()),
                    pa.array([model.languages[b] if ok else "und" for b, ok in zip(best, lettered)], pa.string()),
                    pa.array(np.where(lettered, lead, 0.0), pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
