"""Near-duplicate detection on cleaned word sets.

``jaccard_pairs`` is an exact similarity self-join: identical word sets are first
collapsed to one representative, representatives are joined on signatures of word
segments (Arasu, Ganti and Kaushik, VLDB 2006) and every candidate is verified
exactly. ``greedy_survivors`` turns an edge table into the first maximal
independent set in input order, in rounds of joins. ``near_dedup_approx`` replaces
the segments with MinHash bands and star edges: posts are compared with the first
of their bucket, and only those unlike it with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postscape.functions.distributed import cut_lineage
from postscape.functions.text import word_set

DEFAULT_THRESHOLD = 0.9


def _word_sets(posts: DataFrame, text_col: str) -> DataFrame:
    """(seq, words, n, wkey): sorted distinct words; wkey identifies the set."""
    return (posts.select("seq", word_set(text_col).alias("words"))
            .withColumn("n", F.size("words"))
            .withColumn("wkey", F.array_join("words", " ")))


def _representatives(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse identical non-empty word sets to their lowest seq.

    Returns (reps: seq, words, n) and (members: seq, rep) for every non-empty post.
    """
    nonempty = sets.where(F.col("n") > 0)
    firsts = nonempty.groupBy("wkey").agg(F.min("seq").alias("rep"))
    members = nonempty.select("seq", "wkey").join(firsts, "wkey").select("seq", "rep")
    reps = (nonempty.join(firsts.withColumnRenamed("rep", "seq"), ["wkey", "seq"], "left_semi")
            .select("seq", "words", "n"))
    return reps, members


def _verify(cands: DataFrame, reps: DataFrame, threshold: float) -> DataFrame:
    """Exact Jaccard for candidate pairs (a, b); keeps those at or above the threshold."""
    ra = reps.select(F.col("seq").alias("a"), F.col("words").alias("wa"))
    rb = reps.select(F.col("seq").alias("b"), F.col("words").alias("wb"))
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size(F.array_union("wa", "wb"))
    return (cands.join(ra, "a").join(rb, "b")
            .select("a", "b", (inter / union).alias("score"))
            .where(F.col("score") >= threshold))


def _size_classes(largest: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The largest set size of each class, and the number of segments for sets of it or the class before.

    Sets as similar as ``threshold`` are in one class or two neighbouring ones, and differ in
    fewer words than there are segments.
    """
    upper = [1]
    while len(upper) < 3 or upper[-3] < largest:
        upper.append(int((upper[-1] + 1) / threshold + 1e-9))
    bounds = np.array(upper)
    return bounds, (2 * bounds * (1 - threshold) / (1 + threshold) + 1e-9).astype(np.int64) + 1


def segment_signatures(sets: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """(key, seq, n): keys of which any two sets (seq, words, n) as similar as ``threshold`` share one.

    Hashing deals a set's words to segments, and each segment's words together make a key. Two
    sets that differ in d words differ in at most d segments, so with d + 1 segments one is the
    same. No single word is a key, however common it is.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seq, n = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.int64)
            words = batch.column(2).flatten().to_numpy().view(np.uint64)
            bounds, segments = _size_classes(n.max(initial=0), threshold)
            for size_class in (np.searchsorted(bounds, n), np.searchsorted(bounds, n) + 1):
                m = segments[size_class]
                first = np.cumsum(m) - m
                segment = (words >> np.uint64(32)).astype(np.int64) % np.repeat(m, n)
                sums = np.zeros(m.sum(), dtype=np.uint64)
                np.add.at(sums, np.repeat(first, n) + segment, words)
                place = np.arange(len(sums)) - np.repeat(first, m) + (np.repeat(size_class, m) << 32)
                keys = sums ^ (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.repeat(seq, m)),
                                                  pa.array(np.repeat(n, m).astype(np.int32))], names=["key", "seq", "n"])

    hashed = sets.where("n > 0").select("seq", "n", F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    return hashed.mapInArrow(sign, "key long, seq long, n int")


def similar_sizes(a: F.Column, b: F.Column, threshold: float) -> F.Column:
    """Whether sets of these sizes can reach the threshold."""
    return F.least(a, b) >= F.lit(threshold) * F.greatest(a, b) - F.lit(1e-9)


def segment_candidates(reps: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a < b) of sets that share a segment."""
    keys = cut_lineage(segment_signatures(reps, threshold))
    left = keys.select("key", F.col("seq").alias("a"), F.col("n").alias("na"))
    right = keys.select("key", F.col("seq").alias("b"), F.col("n").alias("nb"))
    return left.join(right, "key").where((F.col("a") < F.col("b")) & similar_sizes(F.col("na"), F.col("nb"), threshold)
                                         ).select("a", "b").distinct()


def representative_pairs(posts: DataFrame, text_col: str = "cleaned_text",
                         threshold: float = DEFAULT_THRESHOLD):
    """Similar pairs among representatives, plus the tables needed to expand them.

    Word sets are computed once and stored, so the text is read a single time.
    Returns (edges, reps, members, sets).
    """
    sets = cut_lineage(_word_sets(posts, text_col))
    reps, members = _representatives(sets)
    reps, members = cut_lineage(reps), cut_lineage(members)
    edges = _verify(segment_candidates(reps, threshold), reps, threshold)
    return edges, reps, members, sets


def jaccard_pairs(posts: DataFrame, text_col: str = "cleaned_text",
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """All pairs a < b of posts whose word sets have Jaccard >= threshold.

    Output-sensitive: pairs between different word sets come from verified
    representative pairs expanded to their members; posts with identical word sets
    pair with each other at score 1.
    """
    edges, _, members, _ = representative_pairs(posts, text_col, threshold)
    ma = members.select(F.col("seq").alias("x"), F.col("rep").alias("a"))
    mb = members.select(F.col("seq").alias("y"), F.col("rep").alias("b"))
    across = (edges.join(ma, "a").join(mb, "b")
              .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "score"))
    same = (members.alias("l").join(members.alias("r"), "rep")
            .where(F.col("l.seq") < F.col("r.seq"))
            .select(F.col("l.seq").alias("a"), F.col("r.seq").alias("b"), F.lit(1.0).alias("score")))
    return across.unionByName(same)


def greedy_survivors(edges: DataFrame) -> DataFrame:
    """Nodes dropped by the greedy pass over ``edges`` (a < b means a comes first).

    Walking nodes in order, a node is dropped when an earlier surviving node links to
    it. Each round keeps every live node without a live incoming edge, drops its
    targets and removes the edges that touch a dropped node; rounds stop when no
    edge is left. Returns (seq, dropped_by) for dropped nodes only, dropped_by being
    the lowest surviving node that links to it.
    """
    all_edges = cut_lineage(edges.select("a", "b"))
    if all_edges.isEmpty():
        return edges.sparkSession.createDataFrame([], "seq bigint, dropped_by bigint")
    live = all_edges
    parts = []
    # Edges run from earlier to later nodes, so while any edge is left the earliest
    # live node is free and the round drops something.
    while not live.isEmpty():
        targets = live.select(F.col("b").alias("a")).distinct()
        free = live.select("a").distinct().join(targets, "a", "left_anti")
        newly = live.join(free, "a", "left_semi").select(F.col("b").alias("seq")).distinct()
        newly.persist(StorageLevel.MEMORY_AND_DISK)
        parts.append(newly)
        live = cut_lineage(
            live.join(newly.withColumnRenamed("seq", "a"), "a", "left_anti")
                .join(newly.withColumnRenamed("seq", "b"), "b", "left_anti"))
    dropped = parts[0]
    for part in parts[1:]:
        dropped = dropped.unionByName(part)
    dropped = cut_lineage(dropped)
    for part in parts:
        part.unpersist()
    by = (all_edges.join(dropped.withColumnRenamed("seq", "a"), "a", "left_anti")
          .join(dropped.withColumnRenamed("seq", "b"), "b", "left_semi")
          .groupBy(F.col("b").alias("seq")).agg(F.min("a").alias("dropped_by")))
    return by


def _expand_to_members(sets: DataFrame, members: DataFrame, rep_dropped: DataFrame) -> DataFrame:
    """Per post: survives and dropped_by, from the result over representatives.

    A later copy of a word set is dropped by its representative when that survives,
    else by whatever dropped the representative.
    """
    status = members.join(rep_dropped.withColumnRenamed("seq", "rep"), "rep", "left")
    out = status.select(
        "seq",
        ((F.col("seq") == F.col("rep")) & F.col("dropped_by").isNull()).alias("survives"),
        F.when(F.col("seq") == F.col("rep"), F.col("dropped_by"))
         .otherwise(F.coalesce(F.col("dropped_by"), F.col("rep"))).alias("dropped_by"))
    alone = sets.where(F.col("n") == 0).select(
        "seq", F.lit(True).alias("survives"), F.lit(None).cast("bigint").alias("dropped_by"))
    return out.unionByName(alone)


def dedup_near(posts: DataFrame, text_col: str = "cleaned_text",
               threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Greedy near-duplicate removal in seq order: (seq, survives, dropped_by) per post."""
    edges, _, members, sets = representative_pairs(posts, text_col, threshold)
    rep_dropped = greedy_survivors(edges)
    return _expand_to_members(sets, members, rep_dropped)


def _minhash_bands(reps: DataFrame, bands: int, rows: int) -> DataFrame:
    """(band, bucket, seq): one bucket key per band from ``rows`` min-hashes each."""
    n_hashes = bands * rows
    mins = F.transform(F.sequence(F.lit(0), F.lit(n_hashes - 1)),
                       lambda i: F.array_min(F.transform("words", lambda w: F.xxhash64(w, i))))
    sig = reps.select("seq", mins.alias("sig"))
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                       lambda b: F.struct(b.alias("band"),
                                          F.xxhash64(b, F.slice("sig", b * rows + 1, rows)).alias("bucket")))
    return sig.select("seq", F.explode(keys).alias("k")).select("k.band", "k.bucket", "seq")


def _leader_links(buckets: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """Links inside whole buckets (bucket, seq, words as hashes), sorted by bucket and seq.

    In each bucket the lowest seq takes the posts alike to it, then the next of the rest, to
    the end. All buckets take each step together.
    """
    bucket, seq = buckets["bucket"].to_numpy(), buckets["seq"].to_numpy()
    words = buckets["words"].combine_chunks()
    n = words.value_lengths().to_numpy().astype(np.int64)
    # A word counts apart in each bucket, so one table of marks serves them all.
    place = np.repeat(np.cumsum(np.diff(bucket, prepend=bucket[:1]) != 0), n)
    word, different = pd.factorize(words.flatten().to_numpy())
    word, kinds = pd.factorize(place * len(different) + word)
    marked = np.zeros(len(kinds), dtype=bool)
    while len(seq):
        starts = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1]) != 0)
        leader = np.repeat(starts, np.diff(starts, append=len(seq)))
        leads = leader == np.arange(len(seq))
        marks = word[np.repeat(leads, n)]
        marked[marks] = True
        shared = np.add.reduceat(marked[word].astype(np.int64), np.cumsum(n) - n)
        marked[marks] = False
        alike = shared / (n + n[leader] - shared) >= threshold
        linked = alike & ~leads
        if linked.any():
            yield pa.RecordBatch.from_arrays([pa.array(seq[leader[linked]]), pa.array(seq[linked])], names=["a", "b"])
        rest = ~(alike | leads)
        word = word[np.repeat(rest, n)]
        bucket, seq, n = bucket[rest], seq[rest], n[rest]


def _bucket_links(threshold: float):
    """Links of all buckets of a sorted partition; a bucket that spans batches is held until it ends."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column("bucket").to_numpy()
            if held and keys[-1] == held[-1].column("bucket")[-1].as_py():
                held.append(batch)
                continue
            last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
            if held or last:
                yield from _leader_links(pa.Table.from_batches([*held, batch.slice(0, last)]), threshold)
            held = [batch.slice(last)]
        if held:
            yield from _leader_links(pa.Table.from_batches(held), threshold)
    return link


def near_dedup_approx(posts: DataFrame, text_col: str = "cleaned_text",
                      threshold: float = DEFAULT_THRESHOLD, bands: int = 12, rows: int = 4) -> DataFrame:
    """Approximate greedy near-dedup: MinHash band buckets, star edges, exact verification.

    Each bucket links its lowest seq to every other member, so candidate edges grow
    with the number of posts times ``bands``. Edges are verified exactly before the
    greedy pass. Members unlike their lowest seq then choose new leaders among
    themselves, until no two survivors of a bucket are alike; only posts that are
    unlike each other cost a comparison per pair. Deterministic for a given input.
    """
    sets = cut_lineage(_word_sets(posts, text_col))
    reps, members = _representatives(sets)
    reps, members = cut_lineage(reps), cut_lineage(members)
    buckets = cut_lineage(_minhash_bands(reps, bands, rows))
    anchors = buckets.groupBy("band", "bucket").agg(F.min("seq").alias("a"))
    cands = (buckets.join(anchors, ["band", "bucket"])
             .where(F.col("seq") > F.col("a"))
             .select("a", F.col("seq").alias("b")).distinct())
    edges = _verify(cands, reps, threshold)
    rep_dropped = greedy_survivors(edges)
    # The lowest seq of a bucket has been compared with all others of it.
    rest = (buckets.join(anchors.withColumnRenamed("a", "seq"), ["band", "bucket", "seq"], "left_anti")
            .join(rep_dropped, "seq", "left_anti"))
    hashed = reps.select("seq", F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    while True:
        several = rest.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        rest = cut_lineage(rest.join(several.drop("size"), ["band", "bucket"], "left_semi"))
        links = (rest.join(hashed, "seq").select("bucket", "seq", "words")
                 .repartition("bucket").sortWithinPartitions("bucket", "seq")
                 .mapInArrow(_bucket_links(threshold), "a long, b long").distinct())
        more = cut_lineage(greedy_survivors(links))
        if more.isEmpty():
            return _expand_to_members(sets, members, rep_dropped).select("seq", "survives")
        rep_dropped = rep_dropped.unionByName(more)
        rest = rest.join(more, "seq", "left_anti")


def pairs_sql(src: str) -> str:
    """DuckDB CTEs ``posts`` and ``pairs`` over a CTE ``src(seq, c)`` of cleaned texts."""
    return f"""
posts AS (
  SELECT seq, list_distinct(string_split(c, ' ')) AS w FROM {src} WHERE c <> ''),
pairs AS (
  SELECT x.seq AS a, y.seq AS b,
         len(list_intersect(x.w, y.w)) / len(list_distinct(list_concat(x.w, y.w))) AS score
  FROM posts x JOIN posts y
    ON x.seq < y.seq AND len(y.w) >= 0.9 * len(x.w) - 1e-9 AND len(x.w) >= 0.9 * len(y.w) - 1e-9)"""


# Dropped posts are the fixed point of: targets of edges whose source is not dropped.
GREEDY_SQL = """
edges AS (SELECT a, b FROM pairs WHERE score >= 0.9),
it(step, dropped) AS (
  SELECT 0, CAST([] AS BIGINT[])
  UNION ALL
  SELECT step + 1, (SELECT coalesce(list(DISTINCT edges.b), CAST([] AS BIGINT[]))
                    FROM edges WHERE NOT list_contains(it.dropped, edges.a))
  FROM it WHERE step < 64),
dropped AS (SELECT unnest(dropped) AS seq FROM it WHERE step = 64),
droppers AS (SELECT e.b AS seq, min(e.a) AS dropped_by FROM edges e
             WHERE e.a NOT IN (SELECT seq FROM dropped) GROUP BY e.b)"""


def _cleaned_src() -> str:
    from postscape.operators.sql_pieces import d_clean
    return f"src AS (SELECT seq, {d_clean('text')} AS c FROM raw_posts WHERE text IS NOT NULL)"


JACCARD_PAIRS_SQL = f"""
WITH {_cleaned_src()}, {pairs_sql('src')}
SELECT a, b, score FROM pairs WHERE score >= 0.9
"""

DEDUP_NEAR_SQL = f"""
WITH RECURSIVE {_cleaned_src()}, {pairs_sql('src')}, {GREEDY_SQL}
SELECT r.seq, r.seq NOT IN (SELECT seq FROM dropped) AS survives,
       CASE WHEN r.seq IN (SELECT seq FROM dropped) THEN droppers.dropped_by END AS dropped_by
FROM raw_posts r LEFT JOIN droppers ON r.seq = droppers.seq
WHERE r.text IS NOT NULL
"""
