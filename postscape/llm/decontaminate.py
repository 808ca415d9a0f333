"""Find benchmark passages inside documents with a prefix-filtered containment join.

Every run of ``window`` consecutive words of a benchmark item (or the whole item, when
it is shorter) is a set that must be contained completely, in order, in a document. A
containment of 1.0 needs a prefix of only one token: the words of each window are
ordered by their rarity in the whole corpus, and documents are joined to windows on
the rarest word alone. Its position fixes where the window would start, so windows
that would begin before the document or end after it are dropped by arithmetic, and
what remains is compared word by word. All of this is built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postscape.functions.distributed import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters that are neither digits nor lower-case letters part words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Most windows sent to every executor at once; a larger benchmark is joined in blocks.
BLOCK_WINDOWS = 200_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; pure ASCII text takes the faster built-in path."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def text_words(text: Column) -> Column:
    """The words of a text in order: runs of a-z, 0-9 and non-ASCII characters."""
    return F.filter(F.split(ascii_lower(text), SEPARATORS), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, window: int = 13) -> DataFrame:
    """(window_id, part, size, items): each distinct window with the ids of its items."""
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), text_words(F.col("text")).alias("w"))
             .where(F.size("w") > 0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    parts = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("part"))
    return (parts.groupBy("part").agg(F.collect_set("item_id").alias("items"))
            .select(F.xxhash64("part").alias("window_id"), "part", F.size("part").alias("size"), "items"))


def _anchored(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Give each window its rarest word in the corpus and that word's first place in it.

    Windows with a word that no document has cannot occur and are left out.
    """
    vocabulary = windows.select(F.explode("part").alias("word")).distinct()
    seen = documents.select(F.explode(text_words(F.col("text"))).alias("word"))
    counts = (seen.join(F.broadcast(vocabulary), "word", "left_semi")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    ranked = (windows.select("window_id", F.explode("part").alias("word"))
              .join(counts, "word", "left")
              .groupBy("window_id").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("rarest"))
              .where("rarest.n > 0"))
    return (windows.join(ranked, "window_id")
            .select("part", "size", "items", F.col("rarest.word").alias("anchor"),
                    F.array_position("part", F.col("rarest.word")).cast("int").alias("place")))


def window_occurrences(documents: DataFrame, benchmark: DataFrame, window: int = 13,
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """(doc_id, text_key, start, size, items) for every place where a window occurs.

    ``start`` counts words from 1; ``text_key`` tells texts under one doc_id apart.
    A block of windows has a bounded number of rows, so it can go to every executor;
    larger benchmarks take several passes over the documents.
    """
    windows = cut_lineage(benchmark_windows(benchmark, window))
    blocks = max(1, math.ceil(windows.count() / block_windows))
    found = None
    for block in range(blocks):
        part = windows if blocks == 1 else windows.where(F.pmod("window_id", F.lit(blocks)) == block)
        anchored = cut_lineage(_anchored(part, documents))
        places = (documents.select("doc_id", F.xxhash64("text").alias("text_key"),
                                   text_words(F.col("text")).alias("words"))
                  .select("doc_id", "text_key", "words", F.posexplode("words").alias("at", "anchor")))
        start = F.col("at") - F.col("place") + 2
        hits = (places.join(F.broadcast(anchored), "anchor")
                .where((start >= 1) & (start + F.col("size") - 1 <= F.size("words")))
                .where(F.slice("words", F.greatest(start, F.lit(1)), F.col("size")) == F.col("part"))
                .select("doc_id", "text_key", start.alias("start"), "size", "items"))
        found = hits if found is None else found.unionByName(hits)
    return found


def _covered(spans: Column) -> Column:
    """Number of positions inside any of the sorted (start, size) spans."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def add(acc, s):
        last = s["start"] + s["size"] - 1
        fresh = F.greatest(last - F.greatest(acc["end"], s["start"] - 1), F.lit(0))
        return F.struct((acc["n"] + fresh).alias("n"), F.greatest(acc["end"], last).alias("end"))

    return F.aggregate(F.array_sort(spans), zero, add, lambda acc: acc["n"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13,
                       min_percent: int = 5) -> DataFrame:
    """Judge each document by the share of its words that lie in benchmark windows.

    Returns one row per row of ``documents`` (doc_id, text): doc_id, n_words, n_hit
    (words inside any window occurrence), n_items, items (their ids as sorted strings),
    items_sha256 (of the ids joined with commas), text_key (a hash of the text) and
    contaminated: some words are hit, and at least ``min_percent`` of all. Null and empty texts have no words
    and are clean; repeated rows each get their own result; an empty benchmark finds
    nothing; items without an id still mark words but are not listed; other columns
    of the inputs are ignored.
    """
    documents = documents.select("doc_id", "text")
    per_text = (window_occurrences(documents, benchmark, window)
                .groupBy("doc_id", "text_key")
                .agg(F.collect_set(F.struct("start", "size")).alias("spans"),
                     F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
                .select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"),
                        _covered(F.col("spans")).alias("n_hit"), "items"))
    base = documents.select("doc_id", F.xxhash64("text").alias("text_key"),
                            F.coalesce(F.regexp_count("text", F.lit(WORD_ANY_CASE)), F.lit(0))
                            .cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (base.join(per_text, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")),
                      "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated"),
                    items.alias("items"), "text_key"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5) -> DataFrame:
    """The documents that ``find_contamination`` calls clean, with all their columns."""
    bad = (find_contamination(documents, benchmark, window, min_percent).where("contaminated")
           .select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text"))
    return documents.join(bad, same, "left_anti")
