"""Compare how sources write: which terms set a source apart, and how far sources are from each other.

Every partition folds whole documents into stripes: per language and term the number of
documents and the count in each source. Stripes are handed on when a partition holds many,
and merged by term. From the merged stripes alone come the probability of each term in
each source and its contribution to the divergence (the triangular discrimination
``(p - q)^2 / (p + q)``) between two sources or a source and its language. All numbers are
integers, so results don't depend on how the work was divided.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postscape.functions.distributed import cut_lineage, join_small

SCALE = 10**9
SMOOTHING = 2
COUNTS = "array<struct<source: string, n: long>>"
COUNTS_HELD = 1_000_000
COUNTS_PER_BLOCK = 200_000
CELLS = 1 << 21
PIECE_BYTES = 1 << 20

# ASCII letters lower-cased and everything else in ASCII as a space; bytes of other characters stay.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _term_counts(text: str) -> dict[bytes, int]:
    """How often each term occurs in a text, read in pieces that end between terms."""
    data, counts, at = text.encode().translate(TERM_BYTES), defaultdict(int), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        for term in data[at:end].split():
            counts[term] += 1
        at = end
    return counts


class Stripes:
    """Counts of terms by source; the source None counts documents."""

    def __init__(self):
        self.by_lang: dict[str, dict[bytes, dict[str | None, int]]] = defaultdict(dict)
        self.held = 0

    def add(self, lang: str, source: str, counts: dict[bytes, int]) -> None:
        stripes = self.by_lang[lang]
        for term, n in counts.items():
            stripe = stripes.get(term)
            if stripe is None:
                stripes[term] = {None: 1, source: n}
                self.held += 2
                continue
            stripe[None] += 1
            if source in stripe:
                stripe[source] += n
            else:
                stripe[source] = n
                self.held += 1

    def batches(self) -> Iterator[pa.RecordBatch]:
        for lang, stripes in self.by_lang.items():
            entries = [(source, n) for stripe in stripes.values() for source, n in stripe.items()]
            ends = np.cumsum([0, *map(len, stripes.values())]).astype(np.int32)
            counts = pa.StructArray.from_arrays(
                [pa.array([s for s, _ in entries], pa.string()), pa.array([n for _, n in entries], pa.int64())],
                names=["source", "n"])
            terms = pa.array([t.decode() for t in stripes], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(stripes), pa.string()), terms,
                                              pa.ListArray.from_arrays(pa.array(ends), counts)],
                                             names=["lang", "term", "counts"])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stripes = Stripes()
    for batch in batches:
        for lang, source, text in zip(*(c.fill_null("").to_pylist() for c in batch.columns)):
            # The empty term marks that the source occurs, even where its documents have no terms.
            stripes.add(lang, source, _term_counts(text) | {b"": 0})
            if stripes.held >= COUNTS_HELD:
                yield from stripes.batches()
                stripes = Stripes()
    yield from stripes.batches()


def term_stripes(documents: DataFrame) -> DataFrame:
    """(lang, term, documents, counts) merged over all documents (text, lang, source).

    ``documents`` is the number of documents with the term, ``counts`` lists (source, n).
    The term '' has a zero count for every source that occurs.
    """
    texts = documents.select(*[F.col(c).cast("string").alias(c) for c in ("lang", "source", "text")])
    stripes = texts.mapInArrow(_fold, f"lang string, term string, counts {COUNTS}")
    # Whole stripes move once; both steps of the merge find all counts of a term in one place.
    summed = (stripes.repartition("lang", "term").select("lang", "term", F.inline("counts"))
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n")))
    in_source = F.col("source").isNotNull()
    return summed.groupBy("lang", "term").agg(
        F.max(F.when(~in_source, F.col("n"))).alias("documents"),
        F.collect_list(F.when(in_source, F.struct("source", "n"))).alias("counts"))


def probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * counts / totals) for counts up to totals, by long division within 64 bits."""
    whole, rest = np.divmod(counts, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(top_terms: int):
    """Divergences of a share of a language's sources over one block of its terms."""

    def compare(key: tuple, stripes: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        lang, _, share, n_shares = key
        n_terms = int(sources["n_terms"].iloc[0])
        sources = sources.sort_values("source")
        names = sources["source"].to_numpy(dtype=object)
        smoothed = sources["total"].to_numpy() + SMOOTHING * n_terms
        all_smoothed = sources["total"].sum() + SMOOTHING * n_terms
        mine = range(share, len(names), n_shares)
        terms, row = np.unique(stripes["term"].to_numpy(dtype=object), return_inverse=True)
        order = np.argsort(row, kind="stable")
        row, n = row[order], stripes["n"].to_numpy()[order]
        column = np.searchsorted(names, stripes["source"].to_numpy(dtype=object)[order])
        pairs = np.zeros((len(mine), len(names)), dtype=np.int64)
        rows = []
        step = max(1, CELLS // len(names))
        for first in range(0, len(terms), step):
            here = slice(*np.searchsorted(row, [first, first + step]))
            counts = np.zeros((min(step, len(terms) - first), len(names)), dtype=np.int64)
            counts[row[here] - first, column[here]] = n[here]
            p = probabilities(counts + SMOOTHING, smoothed)
            q = probabilities(counts.sum(axis=1) + SMOOTHING, all_smoothed)
            for i, source in enumerate(mine):
                pairs[i] += discrimination(p[:, [source]], p).sum(axis=0)
                apart = np.flatnonzero((counts[:, source] > 0) & (p[:, source] > q))
                value = discrimination(p[apart, source], q[apart])
                top = np.lexsort([apart, -value])[:top_terms]  # terms are in order, so ties go to the first
                rows += [(lang, names[source], "term", terms[first + apart[t]], value[t]) for t in top]
        rows += [(lang, names[source], "pair", names[other], pairs[i, other])
                 for i, source in enumerate(mine) for other in range(len(names)) if other != source]
        return pd.DataFrame(rows, columns=["lang", "source", "part", "item", "value"])
    return compare


def source_divergences(documents: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Counted are the terms in at least ``min_documents`` documents of a language. Part
    ``pair`` has each other source of the language with its summed divergence, part
    ``term`` up to ``top_terms`` terms that the source uses more than its language does.
    Ranks go by falling value, then by item. Null text, language and source read as empty;
    repeated rows count each; documents without terms still make their source occur; an
    empty table gives no rows; other columns are ignored.
    """
    stripes = cut_lineage(term_stripes(documents).where((F.col("documents") >= min_documents) | (F.col("term") == "")))
    counts = stripes.where(F.col("term") != "").select("lang", "term", F.inline("counts"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (stripes.where(F.col("term") == "").select("lang", F.inline("counts")).drop("n")
               .join(totals, ["lang", "source"], "left"))
    sizes = (sources.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources"))
             .join(counts.groupBy("lang").agg(F.count(F.lit(1)).alias("n_counts")), "lang", "left")
             .join(stripes.where(F.col("term") != "").groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms")), "lang", "left")
             .na.fill(0)
             .select("lang", "n_terms", (F.floor(F.col("n_counts") / COUNTS_PER_BLOCK) + 1).alias("n_blocks"),
                     (F.floor(F.col("n_sources") * F.col("n_sources") / CELLS) + 1).alias("n_shares")))
    shares = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_shares") - 1)).alias("share")
    key = ["lang", "block", "share", "n_shares"]
    sizes = cut_lineage(sizes)
    some_terms = (join_small(counts, sizes, "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("n_blocks")))
                  .select("lang", "block", shares, "n_shares", "term", "source", "n"))
    all_sources = (sources.na.fill(0).join(sizes, "lang")
                   .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
                   .select("lang", "block", shares, "n_shares", "source", "total", "n_terms"))
    renamed = all_sources.toDF(*all_sources.columns)  # both sides come from the same tables
    parts = some_terms.groupBy(*key).cogroup(renamed.groupBy(*key)).applyInPandas(
        _compare(top_terms), "lang string, source string, part string, item string, value long")
    summed = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


SOURCE_DIVERGENCES_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  regexp_extract_all(coalesce(text, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
t AS (SELECT doc, lang, source,
             translate(unnest(terms), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM d),
kept AS (SELECT lang, term FROM t GROUP BY lang, term HAVING count(DISTINCT doc) >= 10),
v AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS n FROM t SEMI JOIN kept USING (lang, term) GROUP BY ALL),
every AS (SELECT g.lang, g.source, kept.term, coalesce(c.n, 0) AS n
          FROM g JOIN kept USING (lang) LEFT JOIN c USING (lang, source, term)),
p AS (SELECT lang, source, term, n, 1 + (CAST(1000000000 AS HUGEINT) * (n + 2))
             // (sum(n) OVER (PARTITION BY lang, source) + 2 * v) AS p FROM every JOIN v USING (lang)),
l AS (SELECT lang, term, sum(n) AS n FROM c GROUP BY ALL),
q AS (SELECT lang, term, 1 + (CAST(1000000000 AS HUGEINT) * (n + 2))
             // (sum(n) OVER (PARTITION BY lang) + 2 * v) AS q FROM l JOIN v USING (lang)),
f AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
      FROM p a JOIN p b USING (lang, term) GROUP BY ALL),
r AS (SELECT g.lang, g.source, 'pair' AS part, h.source AS item, coalesce(f.value, 0) AS value
      FROM g JOIN g h ON g.lang = h.lang AND g.source <> h.source
      LEFT JOIN f ON f.lang = g.lang AND f.source = g.source AND f.item = h.source
      UNION ALL
      SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p JOIN q USING (lang, term)
      WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM r QUALIFY part = 'pair' OR rank <= 10
"""
