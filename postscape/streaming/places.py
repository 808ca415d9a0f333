"""Geolocate posts and keep map features current as posts stream in.

A post's place depends only on its own text and the static gazetteer, so every
micro-batch runs the batch operators alone. Gazetteer names and their resolved
points are computed once per stream and stored, so a name resolves to the same
point in every micro-batch, and the lookups are joins against those small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postscape.functions.distributed import cut_lineage
from postscape.operators import cleaning as C
from postscape.operators import places as P
from postscape.streaming.batch_tables import BatchTable

GEOLOCATED = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("cleaned_text", T.StringType()),
    T.StructField("location_name", T.StringType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

MAP_FEATURES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    T.StructField("cluster_label", T.StringType()), T.StructField("ctfidf_keywords", T.StringType()),
    T.StructField("cluster_title", T.StringType()), T.StructField("location_name", T.StringType()),
    T.StructField("umap_x", T.DoubleType()), T.StructField("umap_y", T.DoubleType()),
    T.StructField("feature_json", T.StringType()),
])


class GeolocateStream:
    """Appends (seq, cleaned_text, location_name, lat, lon) per post with text."""

    def __init__(self, spark: SparkSession, out_dir: str, gazetteer: DataFrame):
        self.table = BatchTable(spark, f"{out_dir.rstrip('/')}/geolocated", GEOLOCATED)
        self.gazetteer = cut_lineage(gazetteer.select("place_id", "name", "lat", "lon", "importance"))

    def locate(self, batch: DataFrame) -> DataFrame:
        posts = C.add_cleaned_text(batch.where(F.col("text").isNotNull())).select("seq", "cleaned_text")
        return P.geolocate(posts, self.gazetteer)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(self.locate(batch), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class MapFeatureStream:
    """Appends map features of geocoded posts that belong to an already labelled cluster.

    ``clusters`` has (seq, ord, cluster_label, ctfidf_keywords, cluster_title) for
    the labelled posts; ``layout`` has (seq, umap_x, umap_y).
    """

    def __init__(self, spark: SparkSession, out_dir: str, gazetteer: DataFrame, clusters: DataFrame,
                 layout: DataFrame):
        self.table = BatchTable(spark, f"{out_dir.rstrip('/')}/features", MAP_FEATURES)
        self.locator = GeolocateStream(spark, out_dir, gazetteer)
        self.clusters = cut_lineage(clusters.select("seq", "ord", "cluster_label", "ctfidf_keywords", "cluster_title"))
        self.layout = layout.select("seq", "umap_x", "umap_y")

    def features(self, batch: DataFrame) -> DataFrame:
        from postscape.plans.stages import map_features
        posts = batch.join(self.clusters, "seq")
        located = self.locator.locate(posts).select("seq", "location_name", "lat", "lon")
        rows = (posts.join(P.only_geocoded(located), "seq").join(self.layout, "seq", "left"))
        return map_features(rows)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(self.features(batch), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def _start(posts: DataFrame, sink, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = posts.writeStream.foreachBatch(sink.process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_geolocate_stream(posts: DataFrame, gazetteer: DataFrame, out_dir: str, checkpoint_dir: str,
                           available_now: bool = True) -> tuple[StreamingQuery, GeolocateStream]:
    sink = GeolocateStream(posts.sparkSession, out_dir, gazetteer)
    return _start(posts, sink, checkpoint_dir, available_now), sink


def start_map_feature_stream(posts: DataFrame, gazetteer: DataFrame, clusters: DataFrame, layout: DataFrame,
                             out_dir: str, checkpoint_dir: str,
                             available_now: bool = True) -> tuple[StreamingQuery, MapFeatureStream]:
    sink = MapFeatureStream(posts.sparkSession, out_dir, gazetteer, clusters, layout)
    return _start(posts, sink, checkpoint_dir, available_now), sink
