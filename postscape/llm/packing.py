"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are cut into pieces of at most ``capacity`` tokens. The plan works on the
histogram of piece lengths, which has at most ``capacity`` rows however many documents
there are: the longest piece opens a sequence, and a single length, a pair or a triple
that fills the gap exactly is looked up among the lengths still available; where there
is none, the best fit goes in. One pattern serves as many sequences as its lengths allow.
Pieces then find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postscape.functions.distributed import cut_lineage

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
CHUNK_BYTES = 1 << 20
WORDS_PER_CALL = 10_000
RANK_BITS = 40


class WordTokens:
    """Token ids of words between spaces and line breaks; the first ``limit`` words are remembered.

    The tokenizer lower-cases, and splits at white space and between letters and marks
    before it merges, so a text's ids are those of its words in order, and marks at the
    end of a word are words of their own. Later words are tokenized anew in every chunk
    that has them.
    """

    def __init__(self, tokenizer_file: str, limit: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.limit = limit
        self.at: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _places(self, words: list[str]) -> np.ndarray:
        """The place of each of these different words; new ones are tokenized in one call."""
        known = self.at.get
        places = np.fromiter((known(w, -1) for w in words), np.int64, len(words))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new, first = [words[i] for i in missing], len(self.at)
            ids = [c.ids for i in range(0, len(new), WORDS_PER_CALL) for c in
                   self.tokenizer.encode_batch_fast(new[i:i + WORDS_PER_CALL], add_special_tokens=False)]
            ends = self.starts[-1] + np.cumsum([len(i) for i in ids], dtype=np.int64)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)])
            self.starts = np.concatenate([self.starts, ends])
            places[missing] = np.arange(first, first + len(new))
            self.at.update(zip(new[:self.limit - first], range(first, self.limit)))
        return places

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each text."""
        lines = pc.replace_substring(texts.cast(pa.large_string()), "\n", " ")
        # Control tokens count only as they are spelled, so texts that may have some keep their case.
        lower = pc.if_else(pc.match_substring(lines, "<|"), lines, pc.ascii_lower(lines))
        words = pc.split_pattern(pc.replace_substring_regex(lower, "([a-z])([.,;:!?]) ", r"\1 \2 "), " ")
        coded = words.flatten().dictionary_encode()
        place = self._places(coded.dictionary.to_pylist())
        first, size = self.starts[place], self.starts[place + 1] - self.starts[place]
        word = coded.indices.to_numpy()
        n = size[word]
        ends = np.cumsum(n)
        ids = self.ids[np.repeat(first[word] - ends + n, n) + np.arange(n.sum())]
        self.starts = self.starts[:len(self.at) + 1]
        self.ids = self.ids[:self.starts[-1]]
        last_word = np.cumsum(pc.list_value_length(words).to_numpy())
        return np.split(ids, ends[last_word[:-1] - 1])


_WORDS: dict[str, WordTokens] = {}


def _chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, in slices of about CHUNK_BYTES."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for first, end in zip(edges, edges[1:]):
        if end > first:
            yield texts.slice(first, end - first)


def _cut(tokenizer_file: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused, so later tasks start with the words of earlier ones.
        words = _WORDS.setdefault(tokenizer_file, None) or WordTokens(tokenizer_file)
        _WORDS[tokenizer_file] = words
        for batch in batches:
            rows, doc = [], 0
            for texts in _chunks(batch.column(1).fill_null("")):
                for ids in words.encode(texts):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for i, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        rows.append((doc, i, start, len(part), zlib.crc32(part.tobytes())))
                    doc += 1
            table = np.array(rows, dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1], pa.int32()),
                 *[pa.array(table[:, i]) for i in (2, 3, 4)]],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def cut_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize (doc_id, text), end each document with ``end_id`` and cut it into pieces."""
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_cut(tokenizer_file, capacity, end_id), PIECE))


class SumIndex:
    """How many pieces of each length are left, and for every sum the combination that makes it.

    Lengths only run out, so a pair or triple that has failed a sum never serves it again: the
    index keeps for each sum where its next combination is to be looked for.
    """

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.next_pair = np.maximum(1, np.arange(len(counts)) - len(counts) + 1)
        self.next_triple = np.arange(len(counts)) - 2

    def single(self, gap: int) -> tuple[int, ...]:
        return (gap,) if gap < len(self.left) and self.left[gap] > 0 else ()

    def _smaller_half(self, gap: int) -> int:
        """The smaller length of the first pair that makes ``gap``, beyond half of it if there is none."""
        a = np.arange(self.next_pair[gap], gap // 2 + 1)
        fits = (self.left[a] > 0) & (self.left[gap - a] > (a == gap - a))
        return int(a[fits.argmax()]) if fits.any() else gap // 2 + 1

    def pair(self, gap: int) -> tuple[int, ...]:
        a = self.next_pair[gap] = self._smaller_half(gap)
        return (gap - a, a) if 2 * a <= gap else ()

    def triple(self, gap: int) -> tuple[int, ...]:
        while 3 * (c := int(self.next_triple[gap])) >= gap > 2:
            if self.left[c] > 0:
                self.left[c] -= 1
                a = self._smaller_half(gap - c)
                self.left[c] += 1
                if 2 * a <= gap - c:
                    return c, gap - c - a, a
            self.next_triple[gap] -= 1
        return ()

    def best_fit(self, gap: int) -> tuple[int, ...]:
        fits = np.flatnonzero(self.left[:gap + 1] > 0)
        return (int(fits[-1]),) if len(fits) else ()


def plan_patterns(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths, each with the number of sequences it fills.

    ``counts[n]`` is the number of pieces of length n. Every pattern uses up at least one
    length (but for a remainder), so their number is bounded by the capacity.
    """
    lengths, patterns = SumIndex(counts), []
    left = lengths.left
    longest = capacity
    while True:
        while longest > 0 and left[longest] == 0:
            longest -= 1
        if longest == 0:
            return patterns
        parts, gap = [longest], capacity - longest
        left[longest] -= 1
        while gap > 0:
            fill = ()
            if gap <= 3 * longest:
                fill = lengths.single(gap) or lengths.pair(gap) or lengths.triple(gap)
            fill = fill or lengths.best_fit(gap)
            if not fill:
                break
            for n in fill:
                left[n] -= 1
                parts.append(n)
                gap -= n
        uses = np.bincount(parts, minlength=len(left))
        more = int(np.min(left[uses > 0] // uses[uses > 0]))
        left -= more * uses
        patterns.append((tuple(parts), more + 1))


def _intervals(patterns: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Where the pieces go: from ``key`` (length and first rank) on, one sequence after another."""
    used: dict[int, int] = {}
    rows, first = [], 0
    for parts, n in patterns:
        offset = 0
        for length in parts:
            rank = used.get(length, 0)
            rows.append(((length << RANK_BITS) + rank, first, offset))
            used[length] = rank + n
            offset += length
        first += n
    return pd.DataFrame(rows, columns=["key", "sequence_id", "offset"], dtype="int64").sort_values("key")


def rank_within_length(pieces: DataFrame, rows_per_chunk: int = 50_000) -> DataFrame:
    """Number the pieces of each length from 0, in chunks so that a common length spreads out."""
    n_chunks = 1 + pieces.count() // rows_per_chunk
    keyed = pieces.withColumn("_chunk", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(n_chunks)))
    before = Window.partitionBy("length").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (keyed.groupBy("length", "_chunk").count()
              .select("length", "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    inside = Window.partitionBy("length", "_chunk").orderBy("doc_id", "piece")
    return (keyed.withColumn("_row", F.row_number().over(inside)).join(firsts, ["length", "_chunk"])
            .withColumn("rank", F.col("_first") + F.col("_row") - 1).drop("_chunk", "_row", "_first"))


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096,
                   end_id: int = 1) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. Only documents
    longer than a sequence are cut. Null and empty texts have the end token alone; repeated
    rows are packed each on their own; an empty table gives no rows; other columns are
    ignored. The tokenizer file defaults to a word BPE in the folder TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_lineage(cut_pieces(documents, tokenizer_file, capacity, end_id))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = _intervals(plan_patterns(counts, capacity))
    keys, sequences, offsets = (plan[c].to_numpy() for c in plan.columns)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key = (batch["length"].to_numpy() << RANK_BITS) + batch["rank"].to_numpy()
            i = np.searchsorted(keys, key, side="right") - 1
            yield batch.drop(columns="rank").assign(sequence_id=sequences[i] + key - keys[i], offset=offsets[i])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = rank_within_length(pieces).select(F.col("doc_id").cast("string").alias("doc_id"), *columns[1:], "rank")
    placed = ranked.mapInPandas(place, PIECE.replace("doc_id long", "doc_id string") + ", sequence_id long, offset long")
    return placed.withColumn("doc_id", F.col("doc_id").cast("long"))
