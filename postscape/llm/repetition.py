"""Find stretches of a text that repeat a few words over and over, and collapse them.

A run is a stretch of words in which words ``period`` apart are identical, at least
``MIN_REPEATS`` periods long and as long as it can be. Every run of period q covers four
places of a grid of step q, so places where the grid shows the same word four times in a
row are the only candidates. How far each one reaches is answered by a grammar of the
text, built level by level: equal neighbours become blocks, then chosen neighbours become
pairs. Equal stretches get equal symbols on every level, but for a bounded number at their
ends, so two places are compared by climbing to large symbols and down again.

Many documents are handled as one sequence, with a different separator after each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscape.llm.word_table import mixed

MIN_REPEATS = 4
MIN_WORDS = 6
CHUNK_BYTES = 4 << 20
CANDIDATES_PER_CALL = 1 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"


def numbered(*columns: np.ndarray) -> np.ndarray:
    """The same number for equal rows of non-negative integers."""
    if len(columns) == 1:
        return np.unique(columns[0], return_inverse=True)[1]
    first, second = columns
    return np.unique(first * (second.max(initial=0) + 1) + second, return_inverse=True)[1]


class Grammar:
    """A sequence of symbols compressed in levels, which tells how far two places agree.

    ``symbols[h]`` is the sequence on level h and ``firsts[h]`` the place on level h - 1
    where each of its symbols starts. Odd levels hold blocks, even ones pairs. The first
    and the last symbol must occur only once.
    """

    def __init__(self, sequence: np.ndarray):
        self.symbols, self.firsts, self.owners = [sequence], [np.arange(len(sequence) + 1)], []
        while True:
            sequence = self.symbols[-1]
            if len(self.symbols) % 2:
                starts = np.flatnonzero(np.diff(sequence, prepend=-1))
                names = numbered(sequence[starts], np.diff(starts, append=len(sequence)))
            else:
                # A symbol is a left or a right one by a hash; a left one pairs with a right one after it.
                side = mixed(sequence.astype(np.uint64), len(self.symbols)) & np.uint64(1)
                second = np.flatnonzero((side[:-1] == 0) & (side[1:] == 1)) + 1
                single = np.ones(len(sequence), dtype=bool)
                single[second] = False
                starts = np.flatnonzero(single)
                follower = np.zeros(len(sequence), dtype=np.int64)
                follower[second - 1] = sequence[second] + 1
                names = numbered(sequence[starts], follower[starts])
                if np.bincount(names).max() == 1:
                    return  # all symbols differ, so larger ones would match nowhere either
            self.owners.append(np.repeat(np.arange(len(starts) + 1), np.diff(starts, append=[len(sequence), len(sequence) + 1])))
            self.symbols.append(names)
            self.firsts.append(np.append(starts, len(sequence)))

    def agree(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from the places a and b on, forwards (step 1) or backwards (-1).

        A place lies between two symbols: place p is before symbol p.
        """
        origin, a, b = a, a.copy(), b.copy()
        stopped = np.zeros(len(a), dtype=np.int64)
        moving = np.arange(len(a))
        top = len(self.symbols) - 1
        for level in range(top):
            x, y = a[moving], b[moving]
            owner, firsts = self.owners[level], self.firsts[level + 1]
            aligned = (firsts[owner[x]] == x) & (firsts[owner[y]] == y)
            loose = np.flatnonzero(~aligned)
            moved = self._advance(level, x[loose], y[loose], step)
            x[loose] += step * moved
            y[loose] += step * moved
            a[moving], b[moving] = x, y
            goes_up = aligned
            goes_up[loose] = (moved > 0) & (firsts[owner[x[loose]]] == x[loose]) & (firsts[owner[y[loose]]] == y[loose])
            stopped[moving[~goes_up]] = level
            moving = moving[goes_up]
            a[moving], b[moving] = owner[a[moving]], owner[b[moving]]
        stopped[moving] = top
        going = moving
        while len(going):
            moved = self._advance(top, a[going], b[going], step)
            a[going] += step * moved
            b[going] += step * moved
            going = going[moved > 0]
        for level in range(top, 0, -1):
            here = np.flatnonzero(stopped == level)
            x, y = self.firsts[level][a[here]], self.firsts[level][b[here]]
            moved = self._advance(level - 1, x, y, step)
            a[here], b[here] = x + step * moved, y + step * moved
            stopped[here] = level - 1
        return (a - origin) * step

    def _advance(self, level: int, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree at once: none, one, or as many as both blocks have left."""
        symbols = self.symbols[level]
        back = (step < 0) * 1
        equal = symbols[a - back] == symbols[b - back]
        if level % 2 or level == len(self.symbols) - 1:
            return equal.astype(np.int64)
        owner, firsts = self.owners[level], self.firsts[level + 1]
        left = [np.abs(firsts[owner[p - back] + 1 - back] - p) for p in (a, b)]
        return np.where(equal, np.minimum(*left), 0)


def grid_candidates(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which the grid of that period shows one word ``MIN_REPEATS`` times in a row."""
    places, periods, held = [], [], 0
    for period in range(1, longest // MIN_REPEATS + 1):
        grid = words[::period]
        if len(grid) < MIN_REPEATS:
            break
        same = grid[1:] == grid[:-1]
        if period < 64 or same.any():
            found = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * period
            if len(found):
                places.append(found)
                periods.append(np.full(len(found), period))
                held += len(found)
        if held >= CANDIDATES_PER_CALL:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, end, period) of a sequence whose first and last symbols are unique, in order.

    ``longest`` is the length of the longest stretch that can be a run.
    """
    grammar, found = None, [np.zeros((0, 3), dtype=np.int64)]
    for at, period in grid_candidates(words, longest):
        grammar = grammar or Grammar(words)
        start = at - grammar.agree(at, at + period, -1)
        end = at + period + grammar.agree(at, at + period, 1)
        long = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        found.append(np.unique(np.stack([start, end, period], axis=1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # One stretch found with several periods has the smallest; the others are its multiples.
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]


def _sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word numbers of all texts with separators, the place of each separator, and the words."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    words, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy()
    real = pc.not_equal(words, "")
    owner = np.repeat(np.arange(len(texts)), sizes)[real.to_numpy(zero_copy_only=False)]
    words = words.filter(real)
    coded = words.dictionary_encode()
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    separators = np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])
    sequence = np.empty(len(words) + len(separators), dtype=np.int64)
    inside = np.ones(len(sequence), dtype=bool)
    inside[separators] = False
    sequence[inside] = coded.indices.to_numpy()
    sequence[separators] = len(coded.dictionary) + np.arange(len(separators))
    return sequence, separators, words


def _collapsed(words: pa.Array, separators: np.ndarray, runs: np.ndarray, size: int) -> pa.Array:
    """Each text with one space between its words, without the repeats inside runs."""
    cover = np.zeros(size + 1, dtype=np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 1], -1)
    kept = np.cumsum(cover[:-1]) == 0
    kept[separators] = False
    before = np.cumsum(kept)
    inside = np.ones(size, dtype=bool)
    inside[separators] = False
    lists = pa.LargeListArray.from_arrays(pa.array(before[separators]), words.filter(pa.array(kept[inside])))
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, in slices of about CHUNK_BYTES."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for first, end in zip(edges, edges[1:]):
        if end > first:
            yield texts.slice(first, end - first)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in _slices(batch.column(1).fill_null("")):
            sequence, separators, words = _sequence(texts)
            runs = find_runs(sequence, int(np.diff(separators).max(initial=1)) - 1)
            doc = np.searchsorted(separators, runs[:, 0]) - 1
            fields = [runs[:, 0] - separators[doc] - 1, runs[:, 1] - runs[:, 0], runs[:, 2]]
            rows = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields],
                                              names=["start", "length", "period"])
            edges = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(pa.array(edges), rows),
                 _collapsed(words, separators, runs, len(sequence))], names=["doc_id", "runs", "collapsed"])
            at += len(texts)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every document (doc_id, text).

    ``runs`` lists all runs by start and period, counted in words from 0; words are what
    ASCII white space separates. ``collapsed`` is the text, its words joined by one space,
    with only the first period of every run. Null and empty texts have no runs and an
    empty text; repeated rows each give a row; an empty table gives no rows; other columns
    are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_find, f"doc_id long, runs {RUNS}, collapsed string")
