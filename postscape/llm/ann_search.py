"""Approximate nearest neighbours from balanced posting lists.

Vectors are grouped in lists around centroids. The centroids come from a k-means that
splits every part that is still too large, so lists are of similar size. Neighbouring lists
form a region, which is stored and searched together; a vector near a border is stored in
several. The centroids near a vector are found in a graph that links each centroid to its
nearest others. A query searches the regions whose distance is within a ratio of the
nearest one's. That ratio is measured: a sample of queries is compared with every vector,
and the search is made wide enough to find their true neighbours again.
Nearness is the largest inner product: vectors get one more coordinate that makes them
equally long, after which the nearest by distance is the largest by product.

Only the centroids are fitted on a bounded sample; every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postscape.functions.distributed import cut_lineage

# The fit sees at most about this many vectors, and makes a list for every few of them at most.
FIT_VECTORS = 131_072
FIT_VECTORS_PER_LIST = 8
LIST_VECTORS = 256
REGION_LISTS = 16
# Queries compared with every vector to measure how wide the search has to be.
MEASURED_QUERIES = 500
# Vectors that every query is compared with first; what scores below the best of these isn't passed on.
FLOOR_VECTORS = 16_384
# Vectors or queries of one region that one task compares at once; larger regions are dealt out.
PART_ROWS = 8192
BATCH = 1024
# Links of each centroid, and centroids from which a query goes on at once.
LINKS = 12
STEPS = 4
# Nearest centroids kept while a vector is stored, and while a query is searched at first.
STORE_BEAM = 12
SEARCH_BEAM = 64
# Distances below this count as this one, so that their ratios stay finite.
NO_DISTANCE = 1e-6


def lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """Indexed vectors in units of the longest one's length, with the coordinate that makes all that long."""
    vectors = vectors / length
    rest = np.maximum(1.0 - (vectors**2).sum(axis=1), 0.0)
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


@dataclass(frozen=True)
class Centroids:
    """Centroids in an order that keeps near ones together; ``length`` is that of the longest vector."""

    points: np.ndarray
    length: float
    links: np.ndarray

    def aimed(self, queries: np.ndarray) -> np.ndarray:
        """Queries scaled to the same length; this leaves the order of products as it is."""
        queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        return np.hstack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((len(queries), 1))])

    def nearest(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The centroids near each point and their distances, as found along the links.

        Each point starts at the best of a few centroids spread over all and keeps the ``beam``
        nearest it has met. It goes on from those until all of them have been followed.
        """
        points, n = points.astype(np.float32), len(self.points)
        entries = np.linspace(0, n - 1, max(1, int(n**0.5))).astype(np.int64)
        found = np.broadcast_to(entries, (len(points), len(entries)))
        away = ((points**2).sum(axis=1)[:, None] - 2 * points @ self.points[entries].T + (self.points[entries]**2).sum(axis=1))
        followed = np.zeros(found.shape, dtype=bool)
        active = np.arange(len(points))
        ids, best = np.full((len(points), beam), -1), np.full((len(points), beam), np.inf, dtype=np.float32)
        while len(active):
            keep = np.argsort(away, axis=1, kind="stable")[:, :beam]
            found, away, followed = (np.take_along_axis(x, keep, axis=1) for x in (found, away, followed))
            going = ~np.all(followed | np.isinf(away), axis=1)
            ids[active[~going], :found.shape[1]], best[active[~going], :found.shape[1]] = found[~going], away[~going]
            active, found, away, followed = active[going], found[going], away[going], followed[going]
            if not len(active):
                break
            chosen = np.argsort(np.where(followed, np.inf, away), axis=1, kind="stable")[:, :STEPS]
            np.put_along_axis(followed, chosen, True, axis=1)
            new = np.sort(self.links[np.take_along_axis(found, chosen, axis=1)].reshape(len(active), -1), axis=1)
            known = (new[:, :, None] == found[:, None, :]).any(axis=2)
            known[:, 1:] |= new[:, 1:] == new[:, :-1]
            gap = self.points[new] - points[active][:, None]
            new_away = np.where(known, np.inf, np.einsum("ijk,ijk->ij", gap, gap))
            found, away = np.hstack([found, new]), np.hstack([away, new_away])
            followed = np.hstack([followed, known])
        return ids, np.sqrt(np.maximum(best, 0))

    def regions(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Distance from each query to every region, that of its nearest centroid; infinite where none was met."""
        near, away = self.nearest(self.aimed(queries), beam)
        out = np.full((len(queries), -(-len(self.points) // REGION_LISTS)), np.inf)
        row = np.broadcast_to(np.arange(len(queries))[:, None], near.shape)
        met = near >= 0
        np.minimum.at(out, (row[met], near[met] // REGION_LISTS), np.maximum(away[met], NO_DISTANCE))
        return out


def linked(points: np.ndarray) -> np.ndarray:
    """The nearest other centroids of each one, and its neighbours in order, so that all are connected."""
    n, links = len(points), []
    square = (points**2).sum(axis=1)
    for first in range(0, n, BATCH):
        away = square - 2 * points[first:first + BATCH] @ points.T
        away[np.arange(len(away)), np.arange(first, first + len(away))] = np.inf
        links.append(np.argpartition(away, min(LINKS, n) - 1, axis=1)[:, :LINKS])
    place = np.arange(n)[:, None]
    return np.hstack([np.vstack(links), np.maximum(place - 1, 0), np.minimum(place + 1, n - 1)])


def _split(points: np.ndarray, rng: np.random.Generator, ways: int) -> np.ndarray:
    """A few rounds of k-means; the part of each point."""
    centers = points[rng.choice(len(points), ways, replace=False)]
    for _ in range(8):
        part = np.argmin((centers**2).sum(axis=1)[None] - 2 * points @ centers.T, axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, part, points)
        count = np.bincount(part, minlength=ways)[:, None]
        centers = np.where(count > 0, sums / np.maximum(count, 1), centers)
    return part


def balanced_centroids(points: np.ndarray, n_lists: int, seed: int = 0) -> np.ndarray:
    """Split parts until each has at most its share of the points; the mean of every part.

    Parts of one split follow each other, so centroids near in the result are near in space.
    """
    rng = np.random.default_rng(seed)
    share, todo, means = max(1.0, len(points) / n_lists), [points], []
    while todo:
        part = todo.pop()
        ways = min(16, int(np.ceil(len(part) / share)), len(part))
        label = _split(part, rng, ways) if ways > 1 else np.zeros(len(part), np.int64)
        if label.min() == label.max():
            means.append(part.mean(axis=0))
        else:
            todo += [part[label == i] for i in np.unique(label)]
    return np.array(means)


def fit_centroids(sample: np.ndarray, length: float, n_lists: int) -> Centroids:
    points = balanced_centroids(lifted(sample, length), n_lists).astype(np.float32)
    return Centroids(points, length, linked(points))


def _stored_regions(centroids, copies: int, ratio: float):
    """The regions of each vector: those of its nearest lists within ``ratio`` of the nearest one's distance."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index: Centroids = centroids.value
        for batch in batches:
            for i in range(0, len(batch), BATCH):
                part = batch.iloc[i:i + BATCH]
                near, away = index.nearest(lifted(np.stack(part["vector"]).astype(np.float64), index.length), STORE_BEAM)
                near, away = near[:, :copies], away[:, :copies]
                rows, at = np.nonzero((away <= ratio * away[:, :1] + 1e-6) & (near >= 0))
                rows, region = np.unique(np.stack([rows, near[rows, at] // REGION_LISTS]), axis=1)
                yield pd.DataFrame({"region": region, "id": part["id"].to_numpy()[rows],
                                    "vector": part["vector"].to_numpy()[rows]})
    return assign


def _floors(queries: np.ndarray, some: np.ndarray, k: int) -> np.ndarray:
    """A score that each query's ``k`` best vectors reach: the ``k``-th largest product with ``some`` of them."""
    if len(some) < k:
        return np.full(len(queries), -np.inf)
    scores = np.partition(queries @ some.T, len(some) - k, axis=1)[:, len(some) - k]
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(some, axis=1).max()
    return scores - slack


def _best_of_some(some, k: int):
    """The ``k`` largest products of each query with the vectors that give its floor, so that it always finds as many."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors = some.value
        for batch in batches:
            for i in range(0, len(batch), BATCH):
                part = batch.iloc[i:i + BATCH]
                row, near, score = largest(np.stack(part["vector"]).astype(np.float64) @ vectors.T, ids, k)
                yield pd.DataFrame({"query": part["id"].to_numpy()[row], "id": near, "score": score})
    return search


def _searched_regions(centroids, some, sizes: np.ndarray, beam: int, ratio: float, copies: int, k: int):
    """The regions within ``ratio`` of each query's nearest one, and further ones until they hold ``k`` vectors.

    A vector is stored at most ``copies`` times, so ``copies * k`` rows hold that many.
    """
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index: Centroids = centroids.value
        for batch in batches:
            for i in range(0, len(batch), BATCH):
                part = batch.iloc[i:i + BATCH]
                queries = np.stack(part["vector"]).astype(np.float64)
                away = index.regions(queries, beam)
                near = np.argsort(away, axis=1, kind="stable")
                away = np.take_along_axis(away, near, axis=1)
                before = np.cumsum(sizes[near], axis=1) - sizes[near]
                rows, at = np.nonzero((away <= ratio * away[:, :1]) & np.isfinite(away) | (before < copies * k))
                yield pd.DataFrame({"region": near[rows, at], "id": part["id"].to_numpy()[rows],
                                    "vector": part["vector"].to_numpy()[rows],
                                    "floor": _floors(queries, some.value[1], k)[rows]})
    return assign


def largest(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, id and score of the ``k`` largest scores of each row; of equal scores the smaller ids."""
    if scores.shape[1] > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
        row, column = np.nonzero(scores >= least)
    else:
        row, column = (x.ravel() for x in np.indices(scores.shape))
    found, name = scores[row, column], ids[column]
    order = np.lexsort([name, -found, row])
    row, name, found = row[order], name[order], found[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], name[kept], found[kept]


def _best_of_region(k: int):
    """The ``k`` largest products of each query within one part of a region that reach its floor, in double precision."""
    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or asked.empty:
            return pd.DataFrame({"query": [], "id": [], "score": []})
        vectors = np.stack(stored["vector"]).astype(np.float64)
        ids, found = stored["id"].to_numpy(), []
        for i in range(0, len(asked), BATCH):
            part = asked.iloc[i:i + BATCH]
            scores = np.stack(part["vector"]).astype(np.float64) @ vectors.T
            row, near, score = largest(scores, ids, k)
            high = score >= part["floor"].to_numpy()[row]
            row, near, score = row[high], near[high], score[high]
            found.append(pd.DataFrame({"query": part["id"].to_numpy()[row], "id": near, "score": score}))
        return pd.concat(found, ignore_index=True)
    return search


def _best_of_all(asked, k: int):
    """The ``k`` largest products of each of a few queries among all vectors of a partition."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, queries = asked.value
        ids, scores = np.zeros((len(names), 0), np.int64), np.zeros((len(names), 0))
        for batch in batches:
            if batch.empty:
                continue
            found = queries @ np.stack(batch["vector"]).astype(np.float64).T
            scores = np.hstack([scores, found])
            ids = np.hstack([ids, np.broadcast_to(batch["id"].to_numpy(), found.shape)])
            top = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
            ids, scores = np.take_along_axis(ids, top, axis=1), np.take_along_axis(scores, top, axis=1)
        yield pd.DataFrame({"query": np.repeat(names, ids.shape[1]), "id": ids.ravel(), "score": scores.ravel()})
    return search


def _width_for(recall: float, stored: DataFrame, regions: DataFrame, asked: DataFrame, index: Centroids,
               k: int) -> tuple[int, float]:
    """The beam and the distance ratio with which queries find this share of their ``k`` true neighbours."""
    sample = asked.orderBy(F.xxhash64("id"), "id").limit(MEASURED_QUERIES).toPandas()
    if sample.empty:
        return SEARCH_BEAM, 1.0
    queries = np.stack(sample["vector"]).astype(np.float64)
    shared = stored.sparkSession.sparkContext.broadcast((sample["id"].to_numpy(), queries))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    true = (stored.select("id", "vector").mapInPandas(_best_of_all(shared, k + 1), "query long, id long, score double")
            .where("query <> id").withColumn("place", F.row_number().over(best)).where(F.col("place") <= k))
    held = regions.select("id", "region").join(true.select("query", "id"), "id").toPandas()
    if held.empty:
        return SEARCH_BEAM, 1.0
    row = pd.Series(np.arange(len(sample)), index=sample["id"])[held["query"]].to_numpy()
    beam = SEARCH_BEAM
    while True:
        away = index.regions(queries, beam)
        ratio = away[row, held["region"]] / away.min(axis=1)[row]
        needed = held.assign(ratio=ratio).groupby(["query", "id"])["ratio"].min().to_numpy()
        enough = float(np.quantile(needed, recall, method="higher"))
        if np.isfinite(enough) or beam >= len(index.points):
            return beam, enough
        beam *= 2


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of non-zero vectors of the usual length with finite components only."""
    v = F.col("vector")
    known = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        "id IS NOT NULL AND size(vector) > 0")
    size = known.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return known.where((F.size(v) == (size["n"] if size else 0)) & finite & F.exists(v, lambda x: x != 0))


def _distinct_vectors(usable: DataFrame, k: int) -> DataFrame:
    """(id, vector, ids): each different vector once, with its ``k`` smallest ids.

    No result needs more of them, since equal vectors are ranked by id. A salt spreads a
    very common vector over several tasks first.
    """
    salted = usable.distinct().withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(32)))
    for keys in (["vector", "salt"], ["vector"]):
        order = Window.partitionBy(*keys).orderBy("id")
        salted = salted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return (salted.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
            .select(F.col("ids")[0].alias("id"), "vector", "ids"))


def search_nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                   vector_col: str = "embedding", recall: float = 0.98, copies: int = 3,
                   copy_ratio: float = 1.05) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, its own id left out.

    Returns query_id, rank (from 1), the id and score; equal scores go to the smaller id.
    ``queries`` has the columns of ``vectors``. A query searches the regions within a ratio of
    the nearest one's distance, as wide as a sample of the queries needs to find the share
    ``recall`` of its true neighbours in this table, and more where those hold fewer than ``k``
    vectors. A vector is stored in the
    regions of up to ``copies`` lists within ``copy_ratio`` of the nearest one's distance. Null, zero
    and non-finite vectors, vectors of an unusual length and null ids take no part; rows repeated
    as a whole count once; an empty table gives no rows; other columns are ignored.
    """
    stored = cut_lineage(_distinct_vectors(usable_vectors(vectors, id_col, vector_col), k + 1))
    asked = usable_vectors(queries, id_col, vector_col).distinct()
    n, largest = stored.agg(F.count(F.lit(1)), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))))).first()
    result = f"query_id long, rank int, {id_col} long, score double"
    if not n:
        return vectors.sparkSession.createDataFrame([], result)
    size = F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.pow(x / F.lit(largest), F.lit(2.0)))
    longest = largest * stored.agg(F.sqrt(F.max(size))).first()[0]
    sample = stored if n <= FIT_VECTORS else stored.where(F.pmod(F.xxhash64("id"), F.lit(n)) < FIT_VECTORS)
    sample = sample.select("id", "vector").toPandas()
    points = np.stack(sample["vector"]).astype(np.float64)
    index = fit_centroids(points, longest, 1 + min(n // LIST_VECTORS, FIT_VECTORS // FIT_VECTORS_PER_LIST))
    centroids = vectors.sparkSession.sparkContext.broadcast(index)

    one_each = asked.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")
    schema = f"region long, id long, vector {dict(stored.dtypes)['vector']}"
    regions = cut_lineage(stored.select("id", "vector").mapInPandas(_stored_regions(centroids, copies, copy_ratio), schema))
    sizes = np.zeros(-(-len(index.points) // REGION_LISTS), np.int64)
    for region, rows in regions.groupBy("region").count().collect():
        sizes[region] = rows
    beam, ratio = _width_for(recall, stored, regions, one_each, index, k)
    some = vectors.sparkSession.sparkContext.broadcast((sample["id"].to_numpy()[:FLOOR_VECTORS], points[:FLOOR_VECTORS]))
    wanted = cut_lineage(one_each.mapInPandas(
        _searched_regions(centroids, some, sizes, beam, ratio, copies, k + 1), f"{schema}, floor double"))

    def parts(df, name):
        return df.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias(name))

    counts = parts(regions, "vs").join(parts(wanted, "qs"), "region")

    def dealt(df, own, other, *more):
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return (df.join(counts, "region").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
                .select("region", "id", "vector", *more, own, every))

    keys, found = ["region", "vs", "qs"], "query long, id long, score double"
    near = (dealt(regions, "vs", "qs").groupBy(*keys).cogroup(dealt(wanted, "qs", "vs", "floor").groupBy(*keys))
            .applyInPandas(_best_of_region(k + 1), found)
            .unionByName(one_each.mapInPandas(_best_of_some(some, k + 1), found))
            .groupBy("query", "id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    named = best.join(stored.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("id"))
    ranked = (named.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
              .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("found")))
    answers = one_each.select(F.col("id").alias("query"), "vector").join(ranked, "query").select("vector", "found")
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("id").alias("query_id"), "vector").join(answers, "vector")
            .select("query_id", F.posexplode(others).alias("at", "f"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("f.id").alias(id_col), "f.score"))
