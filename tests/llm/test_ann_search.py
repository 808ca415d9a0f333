"""Nearest neighbours: recall against brute force, and exact results where lists hold everything."""

import numpy as np
import pytest

from postscape.llm import ann_search
from postscape.llm.ann_search import search_nearest


def brute_force(rows, queries, k):
    rows = [(i, np.array(v, dtype=np.float64)) for i, v in rows]
    out = {}
    for q, vector in queries:
        scored = sorted((-float(np.dot(np.array(vector, np.float64), v)), i) for i, v in rows if i != q)
        out[q] = scored[:k]
    return out


def search(spark, rows, is_query, **options):
    df = spark.createDataFrame([(i, [float(x) for x in v], "extra") for i, v in rows],
                               "vec_id long, embedding array<float>, score string")
    found = {}
    for r in search_nearest(df, df.where(is_query), **options).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found.setdefault(r["query_id"], [])) + 1
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    return found


@pytest.mark.parametrize("scaled", [False, True])
def test_recall_and_scores(spark, small_dir, scaled):
    """Also with lengths that vary, where the largest product is not the smallest angle."""
    table = spark.read.parquet(f"{small_dir}/../sf0.1/embeddings.parquet").select("vec_id", "embedding")
    rng = np.random.default_rng(0)
    rows = [(r[0], np.float32(np.array(r[1]) * (rng.uniform(0.5, 1.5) if scaled else 1))) for r in table.collect()]
    queries = [r for r in rows if r[0] % 20 == 0]
    want, got = brute_force(rows, queries, 20), search(spark, rows, "vec_id % 20 = 0")
    vectors = {i: v.astype(np.float64) for i, v in rows}
    hits = 0
    for q, best in want.items():
        assert len(got[q]) == 20
        hits += len({i for _, i in best} & {i for i, _ in got[q]})
        for i, score in got[q]:
            assert abs(score - float(vectors[q] @ vectors[i])) < 1e-12
    print("recall", hits / (20 * len(want)))
    assert hits / (20 * len(want)) >= 0.93


def test_ties_odd_vectors_and_few_candidates(spark):
    same, other = [1.0, 0.0], [0.5, 0.5]
    rows = [(i, same) for i in range(60)] + [(100, other), (101, [0.0, 0.0]), (102, [float("nan"), 1.0]),
                                            (103, [float("inf"), 1.0]), (104, [1.0]), (105, [-1.0, 0.0])]
    got = search(spark, rows, "vec_id IN (0, 7, 59, 100, 101, 102, 104)", k=5)
    assert set(got) == {0, 7, 59, 100}
    assert [i for i, _ in got[0]] == [1, 2, 3, 4, 5]
    assert [i for i, _ in got[7]] == [i for i, _ in got[59]] == [0, 1, 2, 3, 4]
    assert [i for i, _ in got[100]] == [0, 1, 2, 3, 4]
    few = search(spark, rows[60:], "vec_id = 100", k=5)
    assert few == {100: [(105, -0.5)]}
    assert search(spark, [], "true") == {}


def test_recall_holds_with_several_hundred_lists(spark, monkeypatch):
    monkeypatch.setattr(ann_search, "LIST_VECTORS", 8)
    rng = np.random.default_rng(4)
    rows = list(enumerate(rng.normal(size=(6000, 24)).astype(np.float32)))
    want = brute_force(rows, rows[::40], 20)
    got = search(spark, rows, "vec_id % 40 = 0")
    hits = sum(len({i for _, i in best} & {i for i, _ in got[q]}) for q, best in want.items())
    assert hits / (20 * len(want)) >= 0.93


def test_recall_with_rare_queries_and_any_scale(spark, monkeypatch):
    """One query in twenty-five is of another kind; also with values whose squares overflow single precision."""
    monkeypatch.setattr(ann_search, "LIST_VECTORS", 8)
    rng = np.random.default_rng(7)
    groups = rng.normal(size=(60, 16))
    vectors = groups[rng.integers(0, 60, 6000)] + 0.05 * rng.normal(size=(6000, 16))
    vectors[::500] = rng.normal(size=(12, 16))
    for scale in (1.0, 1e25):
        rows = list(enumerate((vectors * scale).astype(np.float32)))
        want, got = brute_force(rows, rows[::20], 20), search(spark, rows, "vec_id % 20 = 0")
        assert all(len(got[q]) == 20 for q in want)
        found = np.array([len({i for _, i in best} & {i for i, _ in got[q]}) / 20 for q, best in want.items()])
        assert found.mean() >= 0.97


def test_a_query_in_a_tiny_list_still_gets_all_its_rows(spark, monkeypatch):
    monkeypatch.setattr(ann_search, "LIST_VECTORS", 8)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:, 0] = -np.abs(vectors[:, 0])
    vectors[0] = np.eye(8)[0]
    got = search(spark, list(enumerate(vectors.astype(np.float32))), "vec_id = 0", recall=0.0)
    assert len(got[0]) == 20


def test_equal_scores_of_different_vectors_go_to_the_smaller_id(spark):
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [1.0, float(i % 7), float(i)]) for i in range(1, 61)]
    got = search(spark, rows, "vec_id = 0", k=20)
    assert [i for i, _ in got[0]] == list(range(1, 21))


def test_the_graph_finds_the_nearest_of_thousands_of_centroids():
    rng = np.random.default_rng(6)
    groups = rng.normal(size=(40, 16)) * 5
    sample = groups[rng.integers(0, 40, 30_000)] + rng.normal(size=(30_000, 16))
    index = ann_search.fit_centroids(sample, float(np.linalg.norm(sample, axis=1).max()), 4000)
    assert len(index.points) > 3000
    points = ann_search.lifted(sample[:500], index.length)
    near, away = index.nearest(points, 32)
    exact = np.linalg.norm(points[:, None] - index.points[None].astype(np.float64), axis=2)
    assert np.mean(near[:, 0] == exact.argmin(axis=1)) >= 0.97
    assert np.allclose(away[:, 0], exact[np.arange(500), near[:, 0]], atol=1e-2)
