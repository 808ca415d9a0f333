"""Encode texts with a byte-level BPE vocabulary, and decode them again.

Merging pair by pair is slow, and its result can be guessed: the longest token that a
word starts with, then the longest that the rest starts with, and so on. A guess is right
exactly when no merge would have joined two neighbours across their boundary, which
depends on those two tokens alone. So all pairs of neighbours of a chunk of words are
tested together with array operations, and only words with a failing pair are merged
step by step.

Token ids are kept as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

Part = str | tuple[str] | int

CHUNK_CHARS = 1 << 20
HEAD = 4
LONG_WORD = 64
NEVER = np.iinfo(np.int64).max
WORD_START = re.compile(r" (?=\S)")
OTHER_SPACE = re.compile(r" (?!\S)")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_spec(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


class Vocabulary:
    """Tokens and merge rules of a tokenizer file, as arrays over token ids."""

    def __init__(self, path: str):
        spec = read_spec(path)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.marks = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("only plain control tokens are supported")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        size = 1 + max(self.ids.values())
        # Per token: the rank of the merge that makes it (-1 for single bytes) and its two parts.
        self.made, self.left, self.right = (np.full(size, -1, np.int64) for _ in range(3))
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}  # a pair's rank and result
        for rank, (a, b) in enumerate(merges):
            pair, token = (self.ids[a], self.ids[b]), self.ids[a + b]
            self.merges[pair] = rank, token
            self.made[token], self.left[token], self.right[token] = rank, *pair
        keys = np.array([(a << 32) + b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([rank for rank, _ in self.merges.values()], dtype=np.int64)[order]
        self.results = np.full(len(merges), -1, np.int64)
        for rank, token in self.merges.values():
            self.results[rank] = token
        self.guesses = self._reachable()
        self.longest: dict[str, int] = {}  # of the tokens that start with these letters
        for text in self.guesses:
            self.longest[text[:HEAD]] = max(self.longest.get(text[:HEAD], 0), len(text))

    def _reachable(self) -> dict[str, int]:
        """The tokens that merging gives for their own text; the others never occur in a result."""
        merged = np.flatnonzero(self.made >= 0)
        a, b, made = self.left[merged], self.right[merged], self.made[merged]
        if np.any((self.made[a] >= made) | (self.made[b] >= made)):
            raise ValueError("merges must come after those that make their parts")
        good = np.ones(len(self.made), dtype=bool)
        good[merged] = self.compatible(a, b, made)
        for token in merged[np.argsort(made)]:
            good[token] &= good[self.left[token]] and good[self.right[token]]
        return {text: i for text, i in self.ids.items() if good[i] and (self.made[i] >= 0 or len(text) == 1)}

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = (a << 32) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether each pair of neighbours stays apart in all merges ranked lower than ``before``.

        The merges are undone from the last to the first. At every moment the two parts
        that touch the boundary must have no merge that would have come earlier than the
        ones that took them away from it; of equal merges the left one comes first.
        """
        good = np.ones(len(a), dtype=bool)
        if not len(self.pair_keys):
            return good
        rows, a, b = np.arange(len(a)), a.copy(), b.copy()
        gone_a = np.broadcast_to(before, a.shape).copy()
        gone_b = gone_a.copy()
        while len(rows):
            rank = self._rank(a, b)
            joined = (rank < gone_a) & (rank <= gone_b) & (rank < NEVER)
            good[rows[joined]] = False
            made_a, made_b = self.made[a], self.made[b]
            go_on = ~joined & ((made_a >= 0) | (made_b >= 0))
            undo_a = made_a > made_b
            gone_a, gone_b = np.where(undo_a, made_a, gone_a)[go_on], np.where(undo_a, gone_b, made_b)[go_on]
            a, b = np.where(undo_a, self.right[a], a)[go_on], np.where(undo_a, b, self.left[b])[go_on]
            rows = rows[go_on]
        return good

    def guess(self, word: str) -> list[int]:
        """The longest token at each place, from left to right."""
        known, longest = self.guesses, self.longest
        out, at, n = [], 0, len(word)
        while at < n:
            size = longest.get(word[at:at + HEAD], HEAD - 1)
            while (token := known.get(word[at:at + size])) is None:
                size -= 1
                if not size:
                    raise ValueError("the vocabulary lacks a token for a byte")
            out.append(token)
            at += min(size, n - at)
        return out

    def merge(self, word: str) -> list[int]:
        """The exact result for a word: the lowest-ranked pair is joined first, of equal ones the leftmost."""
        parts = [self.ids[c] for c in word]
        n, merges = len(parts), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(merges[p], i, p) for i, p in enumerate(pairwise(parts)) if p in merges]
        heapq.heapify(queue)
        while queue:
            (_, token), i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= n or (parts[i], parts[j]) != pair:
                continue  # one of the two has been joined to another since
            parts[i], parts[j] = token, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < n and (pair := (parts[left], parts[right])) in merges:
                    heapq.heappush(queue, (merges[pair], left, pair))
        return [p for p in parts if p >= 0]

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """The same for many short words: every round joins one pair in each."""
        parts = np.fromiter(map(self.ids.__getitem__, chain.from_iterable(words)), np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])

        def ranks(at: np.ndarray) -> np.ndarray:
            """The ranks of the pairs that start at these places."""
            after = np.minimum(at + 1, len(parts) - 1)
            inside = (owner[at] == owner[after]) & (after > at)
            return np.where(inside, self._rank(parts[at], parts[after]), NEVER)

        rank = ranks(np.arange(len(parts)))
        while True:
            sizes = np.bincount(owner, minlength=len(words))
            best = np.minimum.reduceat(rank, np.cumsum(sizes) - sizes)
            joined = np.flatnonzero((rank < NEVER) & (rank == best[owner]))
            if not len(joined):
                return [p.tolist() for p in np.split(parts, np.cumsum(sizes)[:-1])]
            joined = joined[np.diff(owner[joined], prepend=-1) > 0]
            parts[joined] = self.results[rank[joined]]
            parts, owner, rank = (np.delete(x, joined + 1) for x in (parts, owner, rank))
            joined -= np.arange(len(joined))
            changed = np.concatenate([joined, joined[joined > 0] - 1])
            rank[changed] = ranks(changed)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The tokens of words written in byte letters: guessed, tested, and merged where wrong."""
        guesses = [self.guess(w) for w in words]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        tokens = np.fromiter(chain.from_iterable(guesses), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = ~self.compatible(tokens[inside], tokens[inside + 1])
        failed = np.unique(owner[inside[wrong]]).tolist()
        short = [i for i in failed if len(words[i]) <= LONG_WORD]
        for i, merged in zip(short, self.merge_all([words[i] for i in short]) if short else ()):
            guesses[i] = merged
        for i in failed:
            if len(words[i]) > LONG_WORD:
                guesses[i] = self.merge(words[i])
        return guesses


class Coder:
    """Encodes chunks of texts, remembering the tokens of ``limit`` words.

    A space before a visible character always starts a word, whatever stands around it,
    so a text's tokens are those of its parts between such spaces. Parts at the start of
    a text lack the space and are remembered as tuples of one, control tokens by their id.
    """

    def __init__(self, path: str, limit: int = 600_000):
        self.vocabulary = Vocabulary(path)
        self.split_word = ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
        marks = sorted(self.vocabulary.marks, key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(map(re.escape, marks))})") if marks else None
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.limit = limit
        self.at: dict[Part, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _words(self, parts: list[Part]) -> list[list[str]]:
        """The words of each part in byte letters. Parts that need a closer look are split in one call."""
        mixed = [f" {p}" for p in parts if isinstance(p, str) and not p.isalpha()]
        words = self.split_word("".join(mixed))
        starts = np.fromiter((at for _, (at, _) in words), np.int64, len(words))
        ends = np.searchsorted(starts, np.cumsum([len(p) for p in mixed])).tolist()
        inner = ([w for w, _ in words[a:b]] for a, b in pairwise([0, *ends]))

        def split(part: Part) -> list[str]:
            if isinstance(part, int):
                return []
            if isinstance(part, tuple):
                return [w for w, _ in self.split_word(part[0])]
            return [f" {part}".encode().decode("latin-1").translate(self.letters)] if part.isalpha() else next(inner)

        return [split(p) for p in parts]

    def _remember(self, new: list[Part]) -> None:
        """Append the tokens of new parts to the table."""
        split = self._words(new)
        words = list(dict.fromkeys(chain.from_iterable(split)))
        tokens = dict(zip(words, self.vocabulary.encode_words(words)))
        ids = [[p] if isinstance(p, int) else [t for w in part for t in tokens[w]] for p, part in zip(new, split)]
        ends = self.starts[-1] + np.cumsum([len(i) for i in ids], dtype=np.int64)
        self.starts = np.concatenate([self.starts, ends])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32)])

    def _parts(self, text: str) -> list[Part]:
        parts = []
        for i, piece in enumerate(self.marks.split(text) if self.marks else [text]):
            if i % 2:
                parts.append(self.vocabulary.marks[piece])
            elif piece:
                first, *rest = WORD_START.split(piece) if OTHER_SPACE.search(piece) else piece.split(" ")
                parts += [(first,), *rest]
        return parts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, one after another, and the number of each text."""
        first, new, places = len(self.at), {}, []
        for text in texts:
            parts = self._parts(text)
            found = list(map(self.at.get, parts))
            if None in found:
                found = [new.setdefault(p, first + len(new)) if i is None else i for p, i in zip(parts, found)]
            places.append(np.array(found, dtype=np.int64))
        if new:
            self._remember(list(new))
        place = np.concatenate(places)
        start, n = self.starts[place], self.starts[place + 1] - self.starts[place]
        ends = np.cumsum(n)
        ids = self.ids[np.repeat(start - ends + n, n) + np.arange(n.sum())]
        last_part = np.cumsum([len(p) for p in places])
        counts = np.diff(np.concatenate([[0], ends])[last_part], prepend=0)
        self._forget(new)
        return ids, counts

    def _forget(self, new: dict[Part, int]) -> None:
        """Keep the first ``limit`` parts, which in running text are the frequent ones."""
        for part, place in new.items():
            if place >= self.limit:
                break
            self.at[part] = place
        self.starts = self.starts[:len(self.at) + 1]
        self.ids = self.ids[:self.starts[-1]]


class Decoder:
    """Turns token ids back into bytes."""

    def __init__(self, path: str):
        spec, letters = read_spec(path), byte_letters()
        tokens = {i: bytes(letters[c] for c in text) for text, i in spec["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.fromiter(map(len, table), np.int64)
        self.ends = np.cumsum(self.sizes)
        self.data = np.frombuffer(b"".join(table), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for, one after another."""
        ids = ids.astype(np.int64)
        n = self.sizes[ids]
        ends = np.cumsum(n)
        return self.data[np.repeat(self.ends[ids] - ends, n) + np.arange(n.sum())].tobytes()


_LOADED: dict[tuple[type, str], Coder | Decoder] = {}


def _loaded(kind: type, path: str):
    """The coder of a file; workers are reused, so later tasks start with the words of earlier ones."""
    if (kind, path) not in _LOADED:
        _LOADED[kind, path] = kind(path)
    return _LOADED[kind, path]


def _slices(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """The text in slices of about ``size`` characters, cut where a word starts."""
    at = 0
    while cut := WORD_START.search(text, at + size):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def encode_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of every document (doc_id, text), each text encoded whole.

    ``ids`` holds little-endian unsigned 32-bit integers. Control tokens written out in a
    text become those tokens. Null and empty texts have no tokens; repeated rows each give
    a row; an empty table gives no rows; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _loaded(Coder, tokenizer_file)
        for batch in batches:
            at = 0
            for texts in _chunks(batch.column(1).fill_null("").to_pylist()):
                if len(texts) == 1 and len(texts[0]) > 2 * CHUNK_CHARS:
                    parts = [coder.encode([s])[0] for s in _slices(texts[0])]
                    ids, counts = np.concatenate(parts), np.array([sum(map(len, parts))])
                else:
                    ids, counts = coder.encode(texts)
                ends = np.concatenate([[0], 4 * np.cumsum(counts)]).astype(np.int32)
                coded = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [
                    None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)),
                                                  pa.array(counts, pa.int64()), coded],
                                                 names=["doc_id", "n_tokens", "ids"])
                at += len(texts)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_texts(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows of ``encoded`` (doc_id, n_tokens, ids) with ``text``, what the ids stand for.

    Bytes that are no valid UTF-8 become replacement characters. Null ids give an empty text.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _loaded(Decoder, tokenizer_file)
        for batch in batches:
            texts = [decoder.decode(np.frombuffer(ids.as_buffer() or b"", dtype="<u4")).decode("utf-8", "replace")
                     for ids in batch.column(2).fill_null(b"")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=["doc_id", "n_tokens", "ids", "text"])
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        decode, "doc_id long, n_tokens long, ids binary, text string")


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
