"""A quality classifier trained on weak labels.

Overlapping heuristic labellers vote on a bounded sample of documents, and each may be
wrong. Most are rules about the text. One looks for words that mark other labelled
documents as bad, never for words taken from the document itself. A label that was given
counts as one more labeller. Expectation maximisation (Dawid and Skene, 1979) estimates
how accurate each labeller is and from that the probability that a document is bad. These
posteriors train a linear scorer over hashed features, which then judges every whole text.
There are two targets with labellers of their own: junk (no prose) and toxic language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscape.llm.word_table import WordTable, text_chunks, word_hashes

TARGETS = ("junk", "toxic")
BUCKETS = 1 << 20
# Most labelled documents that the fit looks at.
FIT_DOCUMENTS = 12_000
PUNCTUATION = ".,;:!?\"'()[]"
# Parts of the labelled documents; telling words of all other parts judge the documents of one.
PARTS = 10
# Words that tell English text; only there do the next two lists vote.
ENGLISH = ("the", "and")
# What toxic English text calls people, and how it describes them.
INSULTS = ("idiot", "moron", "loser", "scum", "trash", "clown", "bastard", "asshole", "bitch", "retard", "imbecile", "vermin")
CONTEMPT = ("stupid", "worthless", "pathetic", "disgusting", "dumb", "filthy", "ugly", "useless", "brainless", "repulsive")
# Character classes: 1 upper case, 2 other letters, 3 symbols that prose hardly uses, 0 the rest.
CLASSES = np.zeros(256, dtype=np.uint8)
CLASSES[[*range(65, 91), *range(192, 223)]] = 1
CLASSES[[*range(97, 123), *range(223, 256)]] = 2
CLASSES[[ord(c) for c in "#$%&*+/<=>@\\^_`{|}~"]] = 3
STATISTICS = ("repeated", "upper", "symbols", "same_ending")


def word_features(words: list[str]) -> np.ndarray:
    """Hash buckets of each word without punctuation, of its first four letters and of its ending."""
    bare = [w.strip(PUNCTUATION) for w in words]
    parts = [word_hashes(p) for p in (bare, [f"^{w[:4]}" for w in bare], [f"{w[-2:]}$" for w in words])]
    return (np.stack(parts, axis=1) % np.uint64(BUCKETS)).astype(np.int32)


def text_features(texts: list[str | None], table: WordTable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(shares named by STATISTICS, distinct buckets) of each text.

    The shares are: words equal to the one before, upper-case letters, symbols among
    characters, and words that end like the one before. They are features as well, in steps.
    """
    for chunk in text_chunks(texts):
        words = [t.lower().split() for t in chunk]
        rows, at = table.look_up(words), 0
        for text, w in zip(chunk, words):
            own = rows[at:at + len(w)]
            at += len(w)
            kinds = np.bincount(CLASSES[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)], minlength=4)
            pairs = max(len(own) - 1, 1)
            shares = np.array([(own[1:, 0] == own[:-1, 0]).sum() / pairs, kinds[1] / max(kinds[1] + kinds[2], 1),
                               kinds[3] / max(len(text), 1), (own[1:, 2] == own[:-1, 2]).sum() / pairs])
            steps = np.minimum(shares * 20, 19).astype(np.int32) + 20 * np.arange(len(shares), dtype=np.int32)
            yield shares, np.unique(np.concatenate([own.ravel(), steps]))


def accuracies(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The posterior of the bad class per row of votes (1 bad, 0 good, -1 abstains).

    Each labeller has its own rate of votes for bad and good rows; the rates and the
    posteriors are estimated in turn. Equal rows of votes are handled once.
    """
    patterns, row, n = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    cast = patterns >= 0
    bad = np.where(cast, patterns, 0).sum(axis=1) / np.maximum(cast.sum(axis=1), 1)
    posterior = np.clip(np.where(patterns.max(axis=1, initial=-1) == 1, np.maximum(bad, 0.6), bad), 0.01, 0.99)
    for _ in range(rounds):
        logs = []
        for share in (posterior, 1.0 - posterior):
            weight = share * n
            said = (weight[:, None] * (patterns == 1)).sum(axis=0) + 0.1
            rate = said / ((weight[:, None] * cast).sum(axis=0) + 0.2)
            logs.append(np.log(weight.sum() + 0.1)
                        + np.where(patterns == 1, np.log(rate), np.where(cast, np.log1p(-rate), 0.0)).sum(axis=1))
        posterior = 1.0 / (1.0 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return posterior[row.ravel()]


class _Sample:
    """The features of the fitted documents as one long list of buckets."""

    def __init__(self, buckets: list[np.ndarray]):
        self.sizes = np.array([len(b) for b in buckets], dtype=np.int64)
        self.doc = np.repeat(np.arange(len(buckets), dtype=np.int32), self.sizes)
        self.bucket = np.concatenate([*buckets, np.zeros(0, np.int32)])

    def has_any(self, chosen: np.ndarray) -> np.ndarray:
        return np.bincount(self.doc[chosen[self.bucket]], minlength=len(self.sizes)) > 0

    def telling(self, known: np.ndarray, least: int = 3, precision: float = 0.9) -> np.ndarray:
        """Buckets found in several documents known to be bad and hardly in others."""
        bad = np.bincount(self.bucket[known[self.doc] == 1], minlength=BUCKETS)
        good = np.bincount(self.bucket[known[self.doc] == 0], minlength=BUCKETS)
        return (bad >= least) & (bad >= precision * (bad + good))

    def significant(self, target: np.ndarray, least: int = 3, deviations: float = 3.0) -> np.ndarray:
        """Buckets whose share of bad documents is further from the mean than chance explains."""
        n, mean = np.bincount(self.bucket, minlength=BUCKETS), target.mean()
        bad = np.bincount(self.bucket, target[self.doc], minlength=BUCKETS)
        return (n >= least) & (np.abs(bad - n * mean) >= deviations * np.sqrt(n * mean * (1 - mean)))

    def train(self, target: np.ndarray, steps: int = 400, batch: int = 256, rate: float = 0.3,
              penalty: float = 1e-6) -> np.ndarray:
        """Logistic regression with a step size per weight; the last weight is the bias.

        Only significant buckets get weights, as the many rare words would be learned by heart.
        Takes at least ``steps`` steps, so that small samples are learned as well as large ones.
        """
        weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-4)
        chosen = self.significant(target)[self.bucket]
        buckets, sizes = self.bucket[chosen], np.bincount(self.doc[chosen], minlength=len(self.sizes))
        first = np.concatenate([[0], np.cumsum(sizes)])
        rng = np.random.default_rng(0)
        batches = -(-len(self.sizes) // batch)
        for _ in range(max(8, -(-steps // batches))):
            order = rng.permutation(len(self.sizes))
            for i in range(0, len(order), batch):
                docs = order[i:i + batch]
                n = sizes[docs]
                at = np.repeat(first[docs] - np.cumsum(n) + n, n) + np.arange(n.sum())
                bucket, row = buckets[at], np.repeat(np.arange(len(docs)), n)
                score = np.bincount(row, weights[bucket], minlength=len(docs)) + weights[-1]
                error = 1.0 / (1.0 + np.exp(-np.clip(score, -50, 50))) - target[docs]
                step = np.bincount(bucket, error[row], minlength=BUCKETS + 1)
                step[-1] = error.sum()
                step = step / len(docs) + penalty * weights
                squares += step**2
                weights -= rate * step / np.sqrt(squares)
        return weights


@dataclass(frozen=True)
class QualityModel:
    """``weights[target]`` over all buckets, the bias last."""

    weights: np.ndarray


def _votes(sample: _Sample, shares: np.ndarray, known: np.ndarray, target: str) -> np.ndarray:
    """What each labeller says about each document; the last one is the given label."""
    if target == "junk":
        votes = [shares[:, i] > least for i, least in enumerate((0.1, 0.4, 0.04, 0.25))]
    else:
        english, *found = [sample.has_any(np.isin(np.arange(BUCKETS), word_features(list(words))[:, 0]))
                           for words in (ENGLISH, INSULTS, CONTEMPT)]
        votes = [np.where(english | hit, hit, -1) for hit in found]
    part = np.arange(len(known)) % PARTS
    found = [sample.has_any(sample.telling(np.where(part == i, -1, known))) for i in range(PARTS)]
    votes.append(np.choose(part, found))
    return np.column_stack([*votes, known]).astype(np.int8)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = WordTable(word_features)
    for batch in batches:
        rows = list(text_features(batch.column("text").to_pylist(), table))
        yield pa.RecordBatch.from_arrays(
            [batch.column("junk"), batch.column("toxic"), pa.array([s.tolist() for s, _ in rows], pa.list_(pa.float64())),
             pa.array([b.tobytes() for _, b in rows], pa.binary())], names=["junk", "toxic", "shares", "buckets"])


def train_quality(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> QualityModel:
    """Fit on at most about ``fit_documents`` of the documents in ``labels`` (doc_id, quality, toxic).

    quality 0 means junk, toxic 1 toxic; null means not known, and the labellers decide.
    Several labels of one document count as the worst, and repeated rows of a document each
    count. Without any labelled document, or any document at all, the model rejects nothing.
    """
    worst = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        (1 - F.min("quality")).cast("int").alias("junk"), F.max("toxic").cast("int").alias("toxic"))
    n = worst.count()
    if n > fit_documents:
        worst = worst.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < fit_documents)
    rows = (documents.select("doc_id", "text").join(F.broadcast(worst), "doc_id").select("text", "junk", "toxic")
            .mapInArrow(_describe, "junk int, toxic int, shares array<double>, buckets binary").toPandas())
    weights = np.zeros((len(TARGETS), BUCKETS + 1))
    weights[:, -1] = -5.0
    if len(rows):
        sample = _Sample([np.frombuffer(b, np.int32) for b in rows["buckets"]])
        shares = np.stack(rows["shares"])
        for i, target in enumerate(TARGETS):
            known = rows[target].fillna(-1).to_numpy(dtype=np.int8)
            weights[i] = sample.train(accuracies(_votes(sample, shares, known, target)))
    return QualityModel(weights.astype(np.float32))


def judge_quality(documents: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``junk`` and ``toxic`` (probabilities) and ``keep`` (both below one half) to every row.

    Null texts count as empty; a text without words is kept unless its statistics speak
    against it. Existing columns with these names are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("junk double, toxic double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, table = sent.value.weights, WordTable(word_features)
        for batch in batches:
            scores = [weights[:, b].sum(axis=1) + weights[:, -1] for _, b in text_features(batch.tolist(), table)]
            odds = np.clip(np.array(scores, dtype=np.float64).reshape(-1, len(TARGETS)), -50, 50)
            yield pd.DataFrame(1.0 / (1.0 + np.exp(-odds)), columns=list(TARGETS))

    kept = [c for c in documents.columns if c not in (*TARGETS, "keep")]
    judged = documents.withColumn("_judged", judge(F.col(text_col))).select(*kept, "_judged.*")
    return judged.withColumn("keep", (F.col("junk") < 0.5) & (F.col("toxic") < 0.5))
