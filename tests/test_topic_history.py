"""Topic trends, carried ids, reposts, map tiles and vector checks on small made-up rows."""

from datetime import datetime

import numpy as np
import pytest
from conftest import duck_for

from postscape.operators.map_tiles import MAP_TILES_SQL, map_tiles
from postscape.plans.jobs import map_tiles_job


def test_tiles_add_up_between_zooms(spark):
    rng = np.random.default_rng(1)
    points = [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 300), rng.uniform(-180, 180, 300))]
    points += [(0.0, 0.0), (90.0, 180.0), (-90.0, -180.0), (None, 5.0)]
    posts = spark.createDataFrame([(f"t{i % 3}", f"p{i % 7}", *p) for i, p in enumerate(points)],
                                  "cluster_label string, location_name string, lat double, lon double")
    tiles = {(r.zoom, r.x, r.y): r for r in map_tiles(posts).collect()}
    assert {z for z, _, _ in tiles} == set(range(9))
    for zoom in range(9):
        assert sum(r.n_posts for (z, _, _), r in tiles.items() if z == zoom) == 303
        assert all(0 <= x < 2**zoom and 0 <= y < 2**zoom for z, x, y in tiles if z == zoom)
    for (z, x, y), r in tiles.items():
        if z < 8:
            below = [tiles.get((z + 1, 2 * x + i, 2 * y + j)) for i in (0, 1) for j in (0, 1)]
            assert r.n_posts == sum(b.n_posts for b in below if b)
    assert (tiles[0, 0, 0].n_places, tiles[0, 0, 0].top_label, tiles[0, 0, 0].top_posts) == (7, "t0", 101)
    assert (8, 255, 0) in tiles and (8, 0, 255) in tiles


def test_tiles_equal_sql(spark, small_dir):
    rows = sorted(map(tuple, map_tiles_job(spark, small_dir).collect()))
    want = sorted(duck_for(small_dir).execute(MAP_TILES_SQL).fetchall())
    assert [r[:5] + r[7:] for r in rows] == [r[:5] + r[7:] for r in want]
    assert np.allclose([r[5:7] for r in rows], [r[5:7] for r in want])


@pytest.fixture(scope="module")
def labelled(spark):
    """Two groups of posts around two directions; a few carry the other group's label or none."""
    rng = np.random.default_rng(8)
    side = np.arange(80) % 2
    mat = np.eye(4)[side] * 5 + rng.normal(size=(80, 4)) * 0.1
    mat[79] = 0
    labels = np.array(["North", "South"], dtype=object)[side]
    labels[[0, 1]] = "South", "North"
    labels[[10, 11, 79, 78]] = "Miscellaneous"
    posts = spark.createDataFrame([(i, 100 - i, str(x)) for i, x in enumerate(labels)], "seq long, ord long, cluster_label string")
    vectors = [(i, [float(x * (i + 1)) for x in row]) for i, row in enumerate(mat) if i != 78]
    return posts, spark.createDataFrame(vectors + vectors[:5], "seq long, embedding array<float>")
