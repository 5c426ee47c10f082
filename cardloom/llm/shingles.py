"""Word shingles of texts as sets of 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased."""

from __future__ import annotations

import numpy as np
import xxhash

KEPT_WORDS = 300_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(32)


def words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split()


class WordHashes(dict):
    """64-bit hashes of distinct words, each computed once while the table is kept."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, sequence: list[bytes]) -> np.ndarray:
        if len(self) > KEPT_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, sequence), np.uint64, len(sequence))


def mix(values: np.ndarray) -> np.ndarray:
    values = values * FACTOR
    return (values ^ (values >> SHIFT)) * FACTOR


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words, in text order."""
    n = len(hashes) - length + 1
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out = mix(out ^ hashes[k:k + n])
    return out


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, no words are none."""
    if not len(hashes):
        return hashes
    return np.unique(sequences(hashes, min(length, len(hashes))))
