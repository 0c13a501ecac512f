"""Shingle sets of texts as arrays of 64-bit hashes."""

from __future__ import annotations

import hashlib

import numpy as np

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz  ")
CACHED_WORDS = 300_000


def split(text: str) -> list[bytes]:
    """The words of a text, with A to Z in lower case."""
    return text.encode("utf-8", "replace").translate(LOWER).split()


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; equal input gives equal output."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Shingler:
    """Hashes every run of ``width`` words of a text, lower-casing A to Z.

    Words are split at ASCII white space. A text with fewer words, but not none, has its whole
    word sequence as one shingle.
    """

    def __init__(self, width: int):
        self.width = width
        self.known: dict[bytes, int] = {}

    def words(self, text: str) -> np.ndarray:
        """One hash per word of a text."""
        return self.hashed(split(text))

    def hashed(self, found: list[bytes]) -> np.ndarray:
        """One hash per given word."""
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(found).difference(known):
            known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return np.fromiter(map(known.__getitem__, found), np.uint64, len(found))

    def of_words(self, words: np.ndarray) -> np.ndarray:
        """One hash per shingle, in order of the text."""
        width = min(self.width, len(words))
        if not width:
            return words
        count = len(words) - width + 1
        h = np.full(count, width, np.uint64)
        for i in range(width):
            h = _mixed(h + words[i:i + count])
        return h

    def shingles(self, text: str) -> np.ndarray:
        """The distinct shingle hashes, sorted."""
        return np.unique(self.of_words(self.words(text)))


def fingerprint(shingles: np.ndarray) -> int:
    """A signed 64-bit number for a set of shingles."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
