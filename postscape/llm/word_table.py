"""Numbers per word, computed once and remembered, so that long texts cost one lookup a word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import xxhash

CHUNK_CHARS = 1 << 20


def text_chunks(texts: list[str | None], max_chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``max_chars`` characters; null becomes empty."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text or "")
        size += len(chunk[-1])
        if size >= max_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


class WordTable:
    """Rows of numbers for words; ``compute`` makes those of new words in one call.

    The first ``limit`` words stay, which in running text are the frequent ones; later
    words are forgotten after the call that needed them, so memory stays bounded.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 600_000):
        self.compute, self.limit = compute, limit
        self.at: dict[str, int] = {}
        self.rows = compute([])

    def look_up(self, texts_words: list[list[str]]) -> np.ndarray:
        """The rows of all words of all texts, one after another."""
        known, new = self.at.get, {}
        places = []
        for words in texts_words:
            found = list(map(known, words))
            if None in found:
                first = len(self.at)
                found = [new.setdefault(w, first + len(new)) if i is None else i for w, i in zip(words, found)]
            places.append(np.array(found, dtype=np.int64))
        if new:
            self.rows = np.concatenate([self.rows, self.compute(list(new))])
        out = self.rows[np.concatenate(places)] if places else self.rows[:0]
        self.at.update(islice(new.items(), self.limit - len(self.at)))
        self.rows = self.rows[:len(self.at)]
        return out


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), dtype=np.uint64, count=len(words))


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of a well-known generator), by seed."""
    with np.errstate(over="ignore"):
        x = values + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & (2**64 - 1))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))
