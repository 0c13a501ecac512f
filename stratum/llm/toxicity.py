"""Toxicity score from a small bidirectional gated recurrent network with attention pooling.

A word enters as the sum of a vector for the word and one for its characters, taken from its
hashed beginnings. Each text is scored over all overlapping windows and gets the score of its worst one. The
network is trained in NumPy on a bounded sample of labelled rows; a toxic text teaches by its worst
window, since its label does not say where the toxic words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.decontaminate import words
from stratum.llm.samples import sampled_texts

WINDOW, STRIDE = 32, 16
HIDDEN, SIZE, HASHES = 8, 12, 1 << 14
# Lengths in bytes of the word beginnings that are hashed, the mark of the start included.
STARTS = (4, 5, 6, 7, 8)
# Labelled rows learnt from, for each label, and the longest text among them.
SAMPLE_DOCS, SAMPLE_CHARS = 1500, 4000
ROUNDS = 8
CACHED_WORDS = 150_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _grams(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed beginnings of words with marked ends, and the word each belongs to."""
    text = np.frombuffer(b"".join(b"<%b>" % w for w in found), np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(found)), [len(w) + 2 for w in found])
    hashes, owners = [], []
    for n in STARTS:
        count = max(0, len(text) - n + 1)
        h = np.full(count, n, np.int64)
        for i in range(n):
            h = (h * 1_000_003 + text[i:i + count]) & 0xFFFFFFFFFFFF
        inside = (owner[:count] == owner[len(text) - count:]) & (text[:count] == ord("<"))
        hashes.append(((h ^ (h >> 17) ^ len(hashes)) % HASHES)[inside])
        owners.append(owner[:count][inside])
    return np.concatenate(hashes), np.concatenate(owners)


def windows(count: int) -> list[int]:
    """Starts of overlapping windows that cover ``count`` words."""
    return [0, *range(STRIDE, count - WINDOW + STRIDE, STRIDE)]


class Network:
    """The network's weights, its scores and its training step."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)

        def drawn(*shape):
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        self.p = {"word": drawn(HASHES, SIZE) * 10, "char": drawn(HASHES, SIZE) * 10, "att": drawn(2 * HIDDEN), "out": drawn(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"w{side}": drawn(SIZE, 3 * HIDDEN), f"u{side}": drawn(HIDDEN, 3 * HIDDEN), f"c{side}": np.zeros(3 * HIDDEN, np.float32)}
        self.squares = {k: np.full_like(v, 1e-6) for k, v in self.p.items()}

    def vectors(self, found: list[bytes]) -> tuple[np.ndarray, tuple]:
        """A vector for each word, and what the training step needs to go back."""
        ids = np.array([crc32(w) % HASHES for w in found])
        grams, owner = _grams(found)
        share = 1 / np.maximum(np.bincount(owner, minlength=len(found)), 1).astype(np.float32)
        sums = np.stack([np.bincount(owner, self.p["char"][grams, k], len(found)) for k in range(SIZE)], 1)
        return (self.p["word"][ids] + sums * share[:, None]).astype(np.float32), (ids, grams, owner, share)

    def _run(self, side: str, inputs: np.ndarray, index: np.ndarray, keep: list | None) -> np.ndarray:
        """Hidden states of one direction; ``inputs`` has a projected row per word."""
        h = np.zeros((index.shape[1], HIDDEN), np.float32)
        states = np.empty((len(index), *h.shape), np.float32)
        for t in range(len(index)) if side == "f" else reversed(range(len(index))):
            x, g = inputs[index[t]], h @ self.p["u" + side]
            gates = _sigmoid(x[:, :2 * HIDDEN] + g[:, :2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + r * g[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, z, r, new, g[:, 2 * HIDDEN:]))
            h = new + z * (h - new)
            states[t] = h
        return states

    def project(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """The part of the gates that depends on the word alone. The last row stands for no word."""
        padded = np.vstack([vectors, np.zeros((1, SIZE), np.float32)])
        return {side: padded @ self.p["w" + side] + self.p["c" + side] for side in "fb"}

    def logits(self, inputs: dict[str, np.ndarray], index: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """A score for each column of ``index`` (words by window; -1 where a window has ended)."""
        sides = [self._run(side, inputs[side], index, None if keep is None else keep.setdefault(side, [])) for side in "fb"]
        states = np.concatenate(sides, 2)
        weight = np.where(index >= 0, states @ self.p["att"], -1e9)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep |= {"states": states, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"]

    def learn(self, found: list[bytes], index: np.ndarray, labels: np.ndarray, rate: float = 0.05) -> None:
        """One step of gradient descent with a rate per weight."""
        vectors, (ids, grams, owner, share) = self.vectors(found)
        keep: dict = {}
        p, grad = self.p, {}
        d = ((_sigmoid(self.logits(self.project(vectors), index, keep)) - labels) / len(labels)).astype(np.float32)
        states, weight = keep["states"], keep["weight"]
        grad["out"], grad["bias"] = keep["pooled"].T @ d, d.sum(keepdims=True)
        d_pooled = d[:, None] * p["out"]
        d_weight = np.einsum("tbh,bh->tb", states, d_pooled)
        d_att = weight * (d_weight - (weight * d_weight).sum(0))
        grad["att"] = np.einsum("tb,tbh->h", d_att, states)
        d_states = weight[:, :, None] * d_pooled + d_att[:, :, None] * p["att"]
        d_vectors = np.zeros((len(found) + 1, SIZE), np.float32)
        for k, side in enumerate("fb"):
            d_x, d_h = np.zeros((*index.shape, 3 * HIDDEN), np.float32), np.zeros((index.shape[1], HIDDEN), np.float32)
            grad["u" + side] = np.zeros_like(p["u" + side])
            for t, h, z, r, new, g in reversed(keep[side]):
                d_h = d_h + d_states[t, :, k * HIDDEN:(k + 1) * HIDDEN]
                d_new = d_h * (1 - z) * (1 - new * new)
                d_gates = np.concatenate([d_h * (h - new) * z * (1 - z), d_new * g * r * (1 - r)], 1)
                d_x[t] = np.concatenate([d_gates, d_new], 1)
                back = np.concatenate([d_gates, d_new * r], 1)
                grad["u" + side] += h.T @ back
                d_h = d_h * z + back @ p["u" + side].T
            rows = d_x.reshape(-1, 3 * HIDDEN)
            grad["c" + side] = rows.sum(0)
            by_word = np.stack([np.bincount(index.ravel() % (len(found) + 1), rows[:, j], len(found) + 1) for j in range(3 * HIDDEN)], 1)
            grad["w" + side] = vectors.T @ by_word[:-1]
            d_vectors += by_word @ p["w" + side].T
        d_vectors = d_vectors[:-1]
        spread = (d_vectors * share[:, None])[owner]
        for name, at, value in (("word", ids, d_vectors), ("char", grams, spread)):
            grad[name] = np.stack([np.bincount(at, value[:, j], HASHES) for j in range(SIZE)], 1)
        for name, g in grad.items():
            self.squares[name] += g * g
            p[name] -= (rate * g / np.sqrt(self.squares[name])).astype(np.float32)


def _indexed(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of texts given as word numbers: one column each, and the text each comes from."""
    flat = np.concatenate([np.array([*t, *[-1] * WINDOW], np.int64) for t in texts])
    starts, owner, low = [], [], 0
    for i, text in enumerate(texts):
        own = windows(len(text))
        starts += [low + s for s in own]
        owner += [i] * len(own)
        low += len(text) + WINDOW
    return flat[np.array(starts) + np.arange(WINDOW)[:, None]], np.array(owner)


def train(texts: list[str], labels: list[int]) -> Network:
    """Fit a network to labelled texts. The same input in the same order gives the same network."""
    network, rng = Network(), np.random.default_rng(11)
    known: dict[bytes, int] = {}
    index, owner = _indexed([[known.setdefault(w, len(known)) for w in words(text)] for text in texts])
    vocabulary, truth = list(known), np.array(labels, np.float32)
    for turn in range(ROUNDS):
        score = rng.random(len(owner))
        if turn > 1:
            inputs = network.project(network.vectors(vocabulary)[0])
            score = np.concatenate([network.logits(inputs, index[:, low:low + 8192]) for low in range(0, len(owner), 8192)])
        order = np.lexsort((-score, owner))
        worst = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
        # The first rounds and every clean text also learn from windows drawn at random.
        drawn = rng.permutation(len(owner))[:len(texts)]
        chosen = np.concatenate([worst, drawn if turn < 2 else drawn[truth[owner[drawn]] == 0]])
        for batch in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 96)):
            used, local = np.unique(index[:, batch], return_inverse=True)
            gap = int(len(used) > 0 and used[0] < 0)
            network.learn([vocabulary[i] for i in used[gap:]], local.reshape(WINDOW, -1) - gap, truth[owner[batch]])
    return network


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on a bounded sample of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``, 0 or 1) covers.

    Copies of a text are learnt once. Without any labelled text the network stays untrained, and its scores
    say nothing.
    """
    sample = sampled_texts(docs, labels.select("doc_id", F.col("toxic").alias("label")), SAMPLE_DOCS, f"length(text) between 1 and {SAMPLE_CHARS}")
    return train([text for _, text in sample], [toxic for toxic, _ in sample]) if sample else Network()


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row of ``docs``; a text without words scores 0."""
    held = docs.sparkSession.sparkContext.broadcast({k: v for k, v in network.p.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network()
        network.p = held.value
        known: dict[bytes, int] = {}
        inputs = network.project(np.zeros((0, SIZE), np.float32))
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                found = [words(text) for text in part["text"].to_pylist()]
                if len(known) > CACHED_WORDS:
                    known, inputs = {}, network.project(np.zeros((0, SIZE), np.float32))
                new = list({w for text in found for w in text if w not in known})
                if new:
                    known |= {w: len(known) + i for i, w in enumerate(new)}
                    more = network.project(network.vectors(new)[0])
                    inputs = {side: np.vstack([inputs[side][:-1], more[side]]) for side in "fb"}
                index, owner = _indexed([list(map(known.__getitem__, text)) for text in found])
                worst = np.full(len(found), -np.inf)
                for at in range(0, len(owner), 4096):
                    np.maximum.at(worst, owner[at:at + 4096], network.logits(inputs, index[:, at:at + 4096]))
                scores = np.where([len(text) > 0 for text in found], _sigmoid(worst), 0.0)
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
