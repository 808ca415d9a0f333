"""Identify languages with unigram piece models that sum over all segmentations.

A public sub-word vocabulary is fixed; each language gets its own probability for every
piece. The probability of a word is the sum over all ways to cut it into pieces, found
by a forward pass over the positions of the word, and expectation maximisation with the
matching backward pass learns the piece probabilities from word counts of the whole
training text. A text is scored by all of its words.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscape.functions.distributed import cut_lineage
from postscape.llm.word_table import WordTable, text_chunks

UNKNOWN = "und"
WORD_START = "▁"
# Longer runs without white space are scored in parts of this many characters.
MAX_WORD = 32
SENTENCE_MARKS = ".,;:!?"
WORDS_PER_PASS = 10_000
FLUSH_WORDS = 300_000
# What a character outside the vocabulary costs in every language; never learned, since
# a piece that fits any character would draw probability from all others.
UNKNOWN_CHARACTER = 1e-7


@dataclass(frozen=True)
class LanguageModel:
    """``pieces[language, piece]``: probabilities; the last piece stands for any single character."""

    languages: list[str]
    pieces: np.ndarray
    vocabulary_file: str


def text_words(text: str) -> list[str]:
    """Lower-cased runs without white space and sentence marks, long ones in parts."""
    text = text.lower()
    for mark in SENTENCE_MARKS:
        text = text.replace(mark, " ")
    words = text.split()
    if max(map(len, words), default=0) <= MAX_WORD:
        return words
    return [w[i:i + MAX_WORD] for w in words for i in range(0, len(w), MAX_WORD)]


class Vocabulary:
    """The pieces of a vocabulary file by the hash of their characters; built once a process."""

    SEED, FACTOR = 0xCBF29CE484222325, 0x9E3779B97F4A7C15
    _loaded: dict[str, Vocabulary] = {}

    @classmethod
    def load(cls, file: str) -> Vocabulary:
        if file not in cls._loaded:
            from sentencepiece import SentencePieceProcessor
            model = SentencePieceProcessor(model_file=file)
            cls._loaded[file] = cls({model.id_to_piece(i).lower() for i in range(model.get_piece_size())
                                     if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))})
        return cls._loaded[file]

    def __init__(self, pieces: set[str]):
        pieces = sorted(p for p in pieces if len(p) <= MAX_WORD + 1)
        self.longest = max(map(len, pieces))
        keys = np.array([self._key(p) for p in pieces], dtype=np.uint64)
        self.number = np.argsort(keys)
        self.keys = keys[self.number]
        # Most stretches of text are no piece; their first 20 bits tell so at once.
        self.possible = np.zeros(1 << 20, dtype=bool)
        self.possible[self.keys >> np.uint64(44)] = True

    def _key(self, piece: str) -> int:
        key = self.SEED
        for character in piece:
            key = (key ^ ord(character)) * self.FACTOR % 2**64
        return key

    def find(self, text: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, starts, piece numbers) of all pieces in the code points of a text, by size."""
        key = np.full(len(text), self.SEED, dtype=np.uint64)
        for size in range(1, min(self.longest, len(text)) + 1):
            key = (key[:len(text) - size + 1] ^ text[size - 1:]) * np.uint64(self.FACTOR)
            start = np.flatnonzero(self.possible[key >> np.uint64(44)])
            piece = np.minimum(np.searchsorted(self.keys, key[start]), len(self.keys) - 1)
            found = self.keys[piece] == key[start]
            yield size, start[found], self.number[piece[found]]


class Lattice:
    """Every piece at every place of a list of words, for sums over all segmentations."""

    def __init__(self, words: list[str], vocabulary_file: str):
        vocabulary = Vocabulary.load(vocabulary_file)
        text = "\n".join(WORD_START + w for w in words).encode("utf-32-le", "surrogatepass")
        text = np.frombuffer(text, dtype=np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
        self.first = np.cumsum(sizes + 1) - sizes - 1
        self.last = self.first + sizes
        # Any single character may also be an unknown piece, so every word has a segmentation.
        anywhere = np.flatnonzero(text != ord("\n"))
        found = [(0, anywhere, np.full(len(anywhere), len(vocabulary.keys))), *vocabulary.find(text)]
        self.kind = np.repeat([size for size, _, _ in found], [len(start) for _, start, _ in found])
        self.start = np.concatenate([start for _, start, _ in found])
        self.piece = np.concatenate([piece for _, _, piece in found])
        self.end = self.start + np.maximum(self.kind, 1)
        self.word = np.repeat(np.arange(len(words)), sizes + 1)[self.start]
        self.size = len(text) + 1

    def _sweep(self, weight: np.ndarray, source: np.ndarray, target: np.ndarray, depth: np.ndarray,
               seeds: np.ndarray) -> np.ndarray:
        """Sum path weights from the seeds along all pieces, nearest targets first.

        Pieces of one kind and depth all have different targets, so they are added at once.
        """
        total = np.zeros((self.size, weight.shape[1]))
        total[seeds] = 1.0
        step = (depth * (MAX_WORD + 2) + self.kind).astype(np.uint16)
        order = np.argsort(step, kind="stable")
        weight, source, target = weight[order], source[order], target[order]
        cuts = np.flatnonzero(np.diff(step[order].astype(np.int64), prepend=-1))
        for i, j in zip(cuts, [*cuts[1:], len(order)]):
            total[target[i:j]] += total[source[i:j]] * weight[i:j]
        return total

    def forward(self, weight: np.ndarray) -> np.ndarray:
        return self._sweep(weight, self.start, self.end, self.end - self.first[self.word], self.first)

    def backward(self, weight: np.ndarray) -> np.ndarray:
        return self._sweep(weight, self.end, self.start, self.last[self.word] - self.start, self.last)


def score_words(words: list[str], model: LanguageModel) -> np.ndarray:
    """Log probability of each word in each language, summed over all segmentations."""
    out, weights = [np.zeros((0, len(model.languages)))], np.ascontiguousarray(model.pieces.T)
    for i in range(0, len(words), WORDS_PER_PASS):
        lattice = Lattice(words[i:i + WORDS_PER_PASS], model.vocabulary_file)
        out.append(np.log(lattice.forward(weights[lattice.piece])[lattice.last]))
    return np.concatenate(out)


def word_counts(documents: DataFrame) -> DataFrame:
    """(lang, word, n) over all texts; counts are summed per task before they are shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def flush():
            rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in
                                               enumerate((pa.string(), pa.string(), pa.int64()))],
                                              names=["lang", "word", "n"])
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts.setdefault(lang, Counter()).update(text_words(text))
                if sum(map(len, counts.values())) > FLUSH_WORDS:
                    yield flush()
        yield flush()

    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    return (known.mapInArrow(count, "lang string, word string, n long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def _expected(model: LanguageModel):
    """Expected uses of every piece in every language, given the present probabilities."""
    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = {lang: i for i, lang in enumerate(model.languages)}
        n_pieces = model.pieces.shape[1]
        total = np.zeros(model.pieces.size)
        for batch in batches:
            for i in range(0, len(batch), WORDS_PER_PASS):
                part = batch.iloc[i:i + WORDS_PER_PASS]
                lattice = Lattice(part["word"].tolist(), model.vocabulary_file)
                cell = part["lang"].map(index).to_numpy()[lattice.word] * n_pieces + lattice.piece
                weight = model.pieces.ravel()[cell][:, None]
                before, after = lattice.forward(weight), lattice.backward(weight)
                share = (before[lattice.start] * weight * after[lattice.end])[:, 0] / before[lattice.last, 0][lattice.word]
                total += np.bincount(cell, share * part["n"].to_numpy()[lattice.word], minlength=len(total))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"cell": used, "n": total[used]})
    return expect


def train_languages(documents: DataFrame, vocabulary_file: str | None = None, rounds: int = 3,
                    smoothing: float = 0.1) -> LanguageModel:
    """Learn piece probabilities for every non-null ``lang`` from all texts of ``documents``.

    Rows without text or language are left out; without any, the model has no language. The
    vocabulary file defaults to a sub-word model in the folder TOKENIZER_DIR names. The
    driver holds one number per language and piece.
    """
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = cut_lineage(word_counts(documents))
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    n_pieces = len(Vocabulary.load(vocabulary_file).keys) + 1
    pieces = np.full((len(languages), n_pieces), 1.0 / n_pieces)
    pieces[:, -1] = UNKNOWN_CHARACTER
    for _ in range(rounds if languages else 0):
        model = LanguageModel(languages, pieces, vocabulary_file)
        sums = (counts.mapInPandas(_expected(model), "cell long, n double")
                .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
        uses = np.full(pieces.size, smoothing)
        uses[sums["cell"].to_numpy(dtype=np.int64)] += sums["n"].to_numpy()
        uses = uses.reshape(pieces.shape)
        pieces = uses / uses[:, :-1].sum(axis=1, keepdims=True)
        pieces[:, -1] = UNKNOWN_CHARACTER
    return LanguageModel(languages, pieces, vocabulary_file)


def identify_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior among the languages) to every row.

    Texts that are null or have no letter, and all texts when the model knows no language,
    get ``und`` with score 0. Equal scores go to the first language by name. Existing
    columns with these names are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = sent.value
        table = WordTable(lambda words: score_words(words, model))
        for batch in batches:
            rows = []
            for texts in text_chunks(batch.tolist()):
                lettered = [bool(model.languages) and any(map(str.isalpha, t)) for t in texts]
                words = [text_words(t) for t, ok in zip(texts, lettered) if ok]
                scores = table.look_up(words)
                ends = np.cumsum([len(w) for w in words], dtype=np.int64)
                sums = iter(np.add.reduceat(scores, np.concatenate([[0], ends[:-1]]), axis=0) if words else ())
                for ok in lettered:
                    if not ok:
                        rows.append((UNKNOWN, 0.0))
                        continue
                    total = next(sums)
                    best = int(np.argmax(total))
                    rows.append((model.languages[best], float(1.0 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    return documents.withColumn("_found", identify(F.col(text_col))).select(*kept, "_found.*")
