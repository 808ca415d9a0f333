"""Near-duplicate classes of documents: a chosen-path similarity join on word shingles.

A document is its set of five-word shingles, embedded as min-hash values. Sets are split
recursively on sampled tokens (a coordinate and its value): similar sets share tokens, so
some path keeps them together, while unrelated sets part at once. Small buckets are
compared in full. Independent runs repeat this until a pair at the threshold is found
with the target recall. The candidates form families; exact Jaccard similarity is then
computed inside each family on the whole shingle sets.

Equal sets are one node from the start, and no step lists all pairs of a group: buckets
and families pass on spanning stars and link counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscape.functions.distributed import cut_lineage
from postscape.llm.word_table import WordTable, mixed, text_chunks, word_hashes

SHINGLE_WORDS = 5
HASHES = 64
# Buckets and family blocks of up to this many sets are compared in one task.
BUCKET_SETS = 512
BLOCK_SETS = 1024
MAX_DEPTH = 3
# Sketch similarity may fall this far below the threshold (about four standard errors).
SKETCH_SLACK = 0.2
_words = re.compile(r"\w+").findall


def shingle_sets(texts: list[str | None], table: WordTable, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for chunk in text_chunks(texts):
        words = [_words(t.lower()) for t in chunk]
        hashes = table.look_up(words)
        at = 0
        for w in words:
            h = hashes[at:at + len(w)]
            at += len(w)
            n = min(size, len(h))
            out = np.zeros(len(h) - n + 1 if n else 0, dtype=np.uint64)
            for i in range(n):
                out = mixed(out ^ h[i:len(h) - n + 1 + i], i)
            yield np.unique(out)


def min_hashes(shingles: np.ndarray, n: int = HASHES) -> np.ndarray:
    """``n`` min-hash values of a set, 32 bits each."""
    return np.array([mixed(shingles, 100 + i).min() >> np.uint64(32) for i in range(n)], dtype=np.uint32).view(np.int32)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and sketch of each text's set; one byte of each min-hash is enough to compare sketches."""
    table = WordTable(word_hashes)
    for batch in batches:
        ids, sketches = [], []
        for s in shingle_sets(batch.column("text").to_pylist(), table):
            ids.append(xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 if len(s) else None)
            sketches.append(min_hashes(s).tobytes() if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(ids, pa.int64()),
             pa.array(sketches, pa.binary()), pa.array([s and s[::4] for s in sketches], pa.binary())],
            names=["doc_id", "text_key", "set_id", "sketch", "short_sketch"])


def runs_needed(recall: float, depth: int = MAX_DEPTH) -> int:
    """Runs until a pair at the threshold stays together in one of them with this probability.

    The shared paths of such a pair are a branching process with one child on average.
    """
    apart = 0.0
    for _ in range(depth):
        apart = math.exp(apart - 1.0)
    return math.ceil(math.log(1.0 - recall) / math.log(apart))


def sorted_groups(key: str, work: Callable[[pd.DataFrame], pd.DataFrame | None]):
    """Apply ``work`` to each run of equal keys in sorted batches; a group never spans calls."""
    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch[key].to_numpy()
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            found = [work(batch.iloc[i:j]) for i, j in zip([0, *cuts[:-1]], cuts)]
            rest = batch.iloc[cuts[-1] if len(cuts) else 0:]
            if found := [f for f in found if f is not None]:
                yield pd.concat(found, ignore_index=True)
        if rest is not None and len(rest) and (last := work(rest)) is not None:
            yield last
    return stream


def _roots(similar: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the smallest id of its connected component."""
    roots = ids.copy()
    while True:
        lowest = np.where(similar, roots[None, :], np.iinfo(np.int64).max).min(axis=1)
        lowest = np.minimum(roots, lowest)
        if (lowest == roots).all():
            return roots
        roots = lowest


def _agreement(sketches: np.ndarray) -> np.ndarray:
    """The share of equal bytes for each pair of sketches (one a row, up to 255 bytes)."""
    n, width = sketches.shape
    if n < width:
        return np.stack([(sketches == row).mean(axis=1) for row in sketches])
    same = np.zeros((n, n), dtype=np.uint8)
    for place in np.ascontiguousarray(sketches.T):
        same += place[:, None] == place
    return same / np.float32(width)


def _bucket_stars(min_similarity: float):
    """Compare all sketches of a bucket and link each set to the root of its component."""
    def work(group: pd.DataFrame) -> pd.DataFrame | None:
        if len(group) < 2:
            return None
        ids = group["set_id"].to_numpy()
        low = np.frombuffer(b"".join(group["sketch"]), dtype=np.uint8).reshape(len(ids), -1)
        similar = _agreement(low) >= min_similarity
        alike = np.flatnonzero(similar.sum(axis=1) > 1)
        if not len(alike):
            return None
        ids = ids[alike]
        roots = _roots(similar[np.ix_(alike, alike)], ids)
        linked = roots != ids
        return pd.DataFrame({"a": roots[linked], "b": ids[linked]}) if linked.any() else None
    return sorted_groups("bucket", work)


def _child_buckets(threshold: float, n_runs: int | None = None):
    """Keys of the tokens sampled for a set: per run at the root, else below its bucket.

    All sets of a node sample the same coordinates, each with probability
    1 / (threshold * HASHES), so a set has 1 / threshold children on average.
    """
    odds = int(2**32 / (threshold * HASHES))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coordinates = np.arange(HASHES, dtype=np.uint64)
        runs = mixed(np.arange(n_runs or 0, dtype=np.uint64), 7)
        root_runs, root_at = np.nonzero((mixed(runs[:, None] ^ coordinates) & np.uint64(2**32 - 1)) < odds)
        for batch in batches:
            if not len(batch):
                continue
            values = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, HASHES)
            if n_runs:
                rows = np.repeat(np.arange(len(values)), len(root_at))
                at, node = np.tile(root_at, len(values)), np.tile(runs[root_runs], len(values))
            else:
                nodes = batch.column("bucket").to_numpy().view(np.uint64)
                rows, at = np.nonzero((mixed(nodes[:, None] ^ coordinates) & np.uint64(2**32 - 1)) < odds)
                node = nodes[rows]
            child = mixed(mixed(node, 11) ^ (values[rows, at].astype(np.uint64) + (at.astype(np.uint64) << np.uint64(32))))
            yield pa.RecordBatch.from_arrays([pa.array(child.view(np.int64)),
                                              batch.column("set_id").take(pa.array(rows))], names=["bucket", "set_id"])
    return split


def _unconnected_blocks(crowded: DataFrame, stars: DataFrame) -> DataFrame:
    """(set_id, bucket): blocks in which the members of crowded buckets meet that ``stars`` leave apart.

    Members outside the largest component of their bucket are its strangers. Blocks are the
    cells of a grid: a stranger is in all cells of its row and every member in all cells of its
    column, so each stranger meets the whole bucket. A bucket that is connected has no blocks.
    """
    roots = connected_components(stars).withColumnRenamed("node", "set_id")
    placed = cut_lineage(crowded.join(roots, "set_id", "left")
                         .select("bucket", "set_id", F.coalesce("root", "set_id").alias("root")))
    grids = (placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("core"), F.sum("n").alias("n"))
             .where("n > core.n")
             .select("bucket", F.col("core.root").alias("core"),
                     F.ceil((F.col("n") - F.col("core.n")) / BLOCK_SETS).cast("int").alias("rows"),
                     F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("columns")))
    row = F.pmod(F.xxhash64("set_id", F.lit("row")), "rows").cast("int")
    column = F.pmod(F.xxhash64("set_id"), "columns").cast("int")
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: F.struct(r.alias("row"), column.alias("column")))
    across = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: F.struct(row.alias("row"), c.alias("column")))
    cells = F.when(F.col("root") == F.col("core"), down).otherwise(F.array_union(down, across))
    return (placed.join(grids, "bucket").select("set_id", "bucket", F.explode(cells).alias("cell"))
            .select("set_id", F.xxhash64("bucket", "cell.row", "cell.column").alias("bucket")))


def candidate_stars(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """(a, b): links that connect all sets found together in a bucket and alike by sketch.

    Buckets above BUCKET_SETS are split again on further tokens. Where no token parts them,
    the bucket is dealt into parts that share a few members, which connects near copies of
    one text at little cost. Members that this leaves apart are then compared with the whole bucket.
    """
    short = sets.select("set_id", F.col("short_sketch").alias("sketch"))

    def linked(buckets: DataFrame) -> DataFrame:
        return (buckets.join(short, "set_id").repartition("bucket").sortWithinPartitions("bucket")
                .mapInPandas(_bucket_stars(threshold - SKETCH_SLACK), "a long, b long").distinct())

    members = (sets.select("set_id", "sketch")
               .mapInArrow(_child_buckets(threshold, runs_needed(recall)), "bucket long, set_id long"))
    leaves = crowded = None
    for depth in range(1, MAX_DEPTH + 1):
        members = cut_lineage(members)
        sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sized = members.join(sizes, "bucket")
        large = F.col("n") > BUCKET_SETS
        if depth == MAX_DEPTH:
            crowded = sized.where(large).select("bucket", "set_id")
            parts = F.ceil(F.col("n") / BUCKET_SETS).cast("int")
            shared = F.xxhash64("bucket", "set_id") % F.greatest(F.col("n") / 8, F.lit(1)).cast("long") == 0
            part = F.when(large & shared, F.sequence(F.lit(0), parts - 1)).otherwise(
                F.array(F.pmod(F.xxhash64("set_id"), parts).cast("int")))
            found = sized.select("set_id", "bucket", F.explode(part).alias("part")).select(
                "set_id", F.xxhash64("bucket", "part").alias("bucket"))
        else:
            found = sized.where(~large).select("set_id", "bucket")
        leaves = found if leaves is None else leaves.unionByName(found)
        if depth == MAX_DEPTH or sizes.where(large).isEmpty():
            break
        members = (sized.where(large).select("set_id", "bucket").join(sets.select("set_id", "sketch"), "set_id")
                   .mapInArrow(_child_buckets(threshold), "bucket long, set_id long"))
    if crowded is None or sizes.where(large).isEmpty():
        return linked(leaves)
    stars = cut_lineage(linked(leaves))
    return stars.unionByName(linked(_unconnected_blocks(crowded, stars)))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the (a, b) edges; root is the smallest node it reaches.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which are joins on
    per-node minima, until the edges are stars around the roots.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct())
    while True:
        roles = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(0).alias("under")),
                                               F.struct(F.col("b").alias("node"), F.lit(1).alias("under")))).alias("r"))
        inner = (roles.groupBy("r.node").agg(F.sum("r.under").alias("roots"), F.min("r.under").alias("leaf"))
                 .where("roots > 1 OR (roots = 1 AND leaf = 0)"))
        if inner.isEmpty():
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
                edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("m").alias("a"), "b").where("a <> b").distinct()
        lowest = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(lowest, "b").select(F.col("m").alias("x"), F.explode(F.array("a", "b")).alias("b"))
        edges = cut_lineage(small.where("x <> b").select(F.col("x").alias("a"), "b").distinct())


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from the shingles that some but not all sets have."""
    n = len(sets)
    rows = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.full((n, n), np.sum(count == n), dtype=np.float32)
    some = (count > 1) & (count < n)
    number = np.cumsum(some) - 1
    kept = some[column]
    rows, column = rows[kept], number[column[kept]]
    for start in range(0, int(some.sum()), 4096):
        inside = (column >= start) & (column < start + 4096)
        matrix = np.zeros((n, 4096), dtype=np.float32)
        matrix[rows[inside], column[inside] - start] = 1.0
        shared += matrix @ matrix.T
    return shared


def _exact_links(threshold: float):
    """Exact similarity inside a group: linked texts per set, and the root each set connects to."""
    def work(group: pd.DataFrame) -> pd.DataFrame | None:
        group = group.drop_duplicates("set_id")
        if len(group) < 2:
            return None
        ids, part = group["set_id"].to_numpy(), group["part"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets], dtype=np.float64)
        shared = _intersections(sets).astype(np.float64)
        linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
        np.fill_diagonal(linked, False)
        if part.min() != part.max():  # two blocks of a large family: only links between them are new
            linked &= part[:, None] != part[None, :]
        n = linked @ group["texts"].to_numpy()
        found = n > 0
        return pd.DataFrame({"set_id": ids[found], "root": _roots(linked, ids)[found], "n_links": n[found]})
    return sorted_groups("block", work)


def _text_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = WordTable(word_hashes)
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch.column("text").to_pylist(), table)]
        yield pa.RecordBatch.from_arrays([batch.column("set_id"), batch.column("family"), batch.column("texts"),
                                          pa.array(sets, pa.binary())], names=["set_id", "family", "texts", "shingles"])


def _family_links(documents: DataFrame, one_each: DataFrame, families: DataFrame, threshold: float) -> DataFrame:
    """(set_id, root, n_links) from exact comparisons; large families are dealt in block pairs."""
    chosen = (families.select(F.col("node").alias("set_id"), F.col("root").alias("family"))
              .join(one_each, "set_id").select("set_id", "family", "texts", "of.doc_key", "of.text_key"))
    sets = (documents.join(chosen, ["doc_key", "text_key"]).select("set_id", "family", "texts", "text")
            .mapInArrow(_text_shingles, "set_id long, family long, texts long, shingles binary"))
    sizes = families.groupBy(F.col("root").alias("family")).agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (sets.join(sizes, "family").withColumn("part", part).withColumn("other", other)
             .select("set_id", "part", "texts", "shingles",
                     F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other")).alias("block")))
    return (dealt.repartition("block").sortWithinPartitions("block")
            .mapInPandas(_exact_links(threshold), "set_id long, root long, n_links long"))


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with its class of near duplicates.

    Returns doc_id, text_key (a hash of the text), class_id, n_links and keeper. Documents are
    linked when their shingle sets have Jaccard similarity of at least ``threshold``; classes
    are connected by links and named by their smallest doc_id. ``n_links`` counts the different
    texts a document is linked to, also those that differ only in case, punctuation or repeated
    lines; copies of one text share a class and their links. ``keeper``
    is true for the rows that hold the class's smallest (doc_id, text_key). Null texts and
    texts without words are alone (class_id is their doc_id). Repeated rows are kept.
    """
    texts = documents.select("doc_id", F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_key"),
                             F.xxhash64("text").alias("text_key"), "text")
    keys = cut_lineage(texts.select("doc_id", "text_key", "text").mapInArrow(
        _sketch, "doc_id long, text_key long, set_id long, sketch binary, short_sketch binary"))
    sets = keys.where("set_id IS NOT NULL").select("set_id", "sketch", "short_sketch").dropDuplicates(["set_id"])
    families = connected_components(candidate_stars(sets, threshold, recall))
    keyed = keys.select("doc_id", F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_key"), "text_key", "set_id")
    # Several texts can have one shingle set; each counts for the others and for every linked set.
    one_each = keyed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min(F.struct("doc_key", "text_key")).alias("of"), F.count_distinct("text_key").alias("texts"))
    links = cut_lineage(_family_links(texts, one_each, families, threshold))
    roots = connected_components(links.select(F.col("root").alias("a"), F.col("set_id").alias("b")))
    variants = one_each.where("texts > 1").select("set_id", (F.col("texts") - 1).alias("n_links"))
    counts = links.select("set_id", "n_links").unionByName(variants).groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    labelled = (keyed.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
                .join(counts, "set_id", "left").withColumn("label", F.coalesce("root", "set_id")))
    first = (labelled.where("label IS NOT NULL").groupBy("label")
             .agg(F.min(F.struct("doc_key", "text_key", "doc_id")).alias("first")))
    alone = F.col("label").isNull()
    own = F.struct("doc_key", "text_key")
    return (labelled.join(first, "label", "left")
            .select("doc_id", "text_key", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    (alone | (own == F.struct("first.doc_key", "first.text_key"))).alias("keeper")))


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Keep one document of each class, with all its columns; texts without words all stay."""
    classes = near_duplicate_classes(documents, threshold, recall)
    kept = (classes.where("keeper").groupBy(F.coalesce("doc_id", F.lit(-(2**63))).alias("_doc"),
                                            F.col("text_key").alias("_text")).agg(F.count(F.lit(1)).alias("_rows")))
    keyed = documents.withColumn("_doc", F.coalesce("doc_id", F.lit(-(2**63)))).withColumn("_text", F.xxhash64("text"))
    staying = keyed.join(kept, ["_doc", "_text"])
    # Only rows repeated as a whole need a second look; texts without words are no copies.
    repeated = (F.col("_rows") > 1) & F.coalesce(F.col("text").rlike(r"(?U)\w"), F.lit(False))
    return (staying.where(~repeated).unionByName(staying.where(repeated).dropDuplicates(["_doc", "_text"]))
            .select(*documents.columns))
