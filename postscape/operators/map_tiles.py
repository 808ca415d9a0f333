"""Counts of mapped posts per Web Mercator tile, for maps that can't load every point."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscape.operators.places import GEOLOCATE_POSTS_SQL, only_geocoded

MAX_ZOOM = 8


def _tile(share: F.Column, zoom: int) -> F.Column:
    """The tile that holds a share (0 to 1) of the map's width or height."""
    tiles = 1 << zoom
    return F.greatest(F.lit(0), F.least(F.lit(tiles - 1), F.floor(share * tiles))).cast("int")


def map_tiles(posts: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """(zoom, x, y, n_posts, n_places, lat, lon, top_label, top_posts) of all tiles with posts.

    ``posts`` has (cluster_label, location_name, lat, lon). Posts are counted once, per tile of
    the deepest zoom, label and place. A tile of a lower zoom adds up the counts below it,
    since halving a tile's numbers gives its parent.
    """
    slope = F.tan(F.radians("lat"))
    height = (1 - F.signum(slope) * F.asinh(F.abs(slope)) / math.pi) / 2
    cells = only_geocoded(posts).groupBy(
        _tile((F.col("lon") + 180) / 360, max_zoom).alias("x"), _tile(height, max_zoom).alias("y"),
        "cluster_label", "location_name").agg(F.count(F.lit(1)).alias("n"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"))
    zoomed = (cells.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
              .withColumns({c: F.expr(f"shiftright({c}, {max_zoom} - zoom)") for c in ("x", "y")}))
    tile = ["zoom", "x", "y"]
    by_label = zoomed.groupBy(*tile, "cluster_label").agg(
        F.sum("n").alias("n"), F.sum("lat").alias("lat"), F.sum("lon").alias("lon"))
    ranked = by_label.groupBy(*tile).agg(
        F.sum("n").alias("n_posts"), (F.sum("lat") / F.sum("n")).alias("lat"), (F.sum("lon") / F.sum("n")).alias("lon"),
        F.min(F.struct(-F.col("n"), F.col("cluster_label"))).alias("top"))
    places = zoomed.groupBy(*tile).agg(F.count_distinct("location_name").alias("n_places"))
    return ranked.join(places, tile).select(*tile, "n_posts", "n_places", "lat", "lon",
                                            F.col("top.cluster_label").alias("top_label"), (-F.col("top.col1")).alias("top_posts"))


MAP_TILES_SQL = f"""
WITH g AS ({GEOLOCATE_POSTS_SQL}),
p AS (SELECT cluster_label, location_name, lat, lon, z AS zoom, 1 << z AS tiles
      FROM post_topics JOIN g USING (seq) CROSS JOIN range({MAX_ZOOM + 1}) AS r(z) WHERE lat IS NOT NULL AND lon IS NOT NULL),
t AS (SELECT *, CAST(greatest(0, least(tiles - 1, floor((lon + 180) / 360 * tiles))) AS INTEGER) AS x,
             CAST(greatest(0, least(tiles - 1, floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * tiles))) AS INTEGER) AS y FROM p),
l AS (SELECT zoom, x, y, cluster_label, count(*) AS n FROM t GROUP BY zoom, x, y, cluster_label
      QUALIFY row_number() OVER (PARTITION BY zoom, x, y ORDER BY n DESC, cluster_label) = 1)
SELECT CAST(t.zoom AS INTEGER) AS zoom, t.x, t.y, count(*) AS n_posts, count(DISTINCT location_name) AS n_places,
       avg(lat) AS lat, avg(lon) AS lon, any_value(l.cluster_label) AS top_label, any_value(l.n) AS top_posts
FROM t JOIN l ON (t.zoom, t.x, t.y) = (l.zoom, l.x, l.y) GROUP BY t.zoom, t.x, t.y
"""
