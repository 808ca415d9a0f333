"""Streaming cleaning and geolocation end with the batch tables, across a restart."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from postscape.operators.cleaning import add_cleaned_text
from postscape.operators.places import geolocate
from postscape.sources.tables import RAW_POSTS, Tables
from postscape.streaming.labels import start_label_stream
from postscape.streaming.places import start_geolocate_stream


def land(raw, folder, lo, hi, stamp):
    part = raw.where((F.col("seq") >= lo) & (F.col("seq") < hi)).orderBy("seq").coalesce(1)
    part.write.mode("overwrite").parquet(folder)
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (stamp, stamp))


def test_geolocate_stream_equals_batch(spark, small_dir):
    t = Tables(spark, small_dir)
    top = t.raw_posts.agg(F.max("seq")).first()[0] + 1
    root = tempfile.mkdtemp(prefix="stream-geo-")
    land(t.raw_posts, f"{root}/in/c0", 0, top // 3, 1_700_000_000)
    land(t.raw_posts, f"{root}/in/c1", top // 3, top, 1_700_000_001)
    posts = spark.readStream.schema(RAW_POSTS).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/c*")
    query, sink = start_geolocate_stream(posts, t.gazetteer, f"{root}/out", f"{root}/ckpt")
    query.awaitTermination()
    batch = geolocate(add_cleaned_text(t.raw_posts.where("text IS NOT NULL")).select("seq", "cleaned_text"), t.gazetteer)
    cols = ["seq", "cleaned_text", "location_name", "lat", "lon"]
    assert sorted(tuple(r) for r in sink.result().select(cols).collect()) == sorted(
        tuple(r) for r in batch.select(cols).collect())


def test_label_stream_drops_repeats_across_a_restart(spark):
    # Made-up replies and topics.
    topics = spark.createDataFrame([(5, "Heavy Rain City"), (2, "City Rain News"), (9, "Miscellaneous"), (1, "Football Cup")],
                                   "ord long, cluster_label string")
    names = ["heavy rain city", "Rain City Alert", "cup", "Cup Football Final", "", "Unknown Thing"]
    replies = spark.createDataFrame([(7, json.dumps([{"id": i, "cluster": n} for i, n in enumerate(names)]))],
                                    "batch_id long, reply string")
    root = tempfile.mkdtemp(prefix="stream-labels-")
    rows = [(7, i, 100 + i) for i in range(6)] + [(8, 0, 200)]
    for part, arrived in enumerate([rows[:4] + rows[:2], rows[3:], rows]):
        posts = spark.createDataFrame(arrived, "batch_id long, slot int, seq long")
        posts.write.parquet(f"{root}/in/part{part}")
        start_label_stream(spark.readStream.schema(posts.schema).parquet(f"{root}/in/part*"), replies, topics,
                           f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").select("batch_id", "slot", "seq", "cluster_label").collect())
    labels = ["Heavy Rain City", "City Rain News", "Miscellaneous", "Football Cup", "Miscellaneous", "Miscellaneous", "Miscellaneous"]
    assert got == [(*row, label) for row, label in zip(rows, labels)]
