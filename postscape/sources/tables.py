"""Declared schemas of the input tables. Readers take the declared type of every known column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_POSTS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

POST_VECTORS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

POST_TOPICS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("ord", T.LongType(), False),
    T.StructField("cluster_label", T.StringType(), False),
])

TOPIC_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("slot", T.IntegerType(), False),
    T.StructField("seq", T.LongType(), False),
])

TOPIC_REPLIES = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("reply", T.StringType()),
])

THEME_REPLIES = T.StructType([
    T.StructField("chunk_id", T.LongType(), False),
    T.StructField("reply", T.StringType()),
])

POST_LAYOUT = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("umap_x", T.DoubleType()),
    T.StructField("umap_y", T.DoubleType()),
])

GAZETTEER = T.StructType([
    T.StructField("place_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("importance", T.IntegerType(), False),
    T.StructField("kind", T.StringType()),
])

RAW_LABELS = T.StructType([
    T.StructField("label_no", T.LongType(), False),
    T.StructField("label", T.StringType(), False),
])

CHUNK_REPLIES = T.StructType([
    T.StructField("first_label_no", T.LongType(), False),
    T.StructField("reply", T.StringType()),
])

FINAL_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType(), False),
    T.StructField("reply", T.StringType()),
])

LANG_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType(), False),
    T.StructField("lang", T.StringType(), False),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "raw_posts": RAW_POSTS,
    "post_vectors": POST_VECTORS,
    "post_topics": POST_TOPICS,
    "topic_batches": TOPIC_BATCHES,
    "topic_replies": TOPIC_REPLIES,
    "theme_replies": THEME_REPLIES,
    "post_layout": POST_LAYOUT,
    "gazetteer": GAZETTEER,
    "lang_samples": LANG_SAMPLES,
    "new_batches": TOPIC_BATCHES,
    "new_replies": TOPIC_REPLIES,
    "raw_labels": RAW_LABELS,
    "chunk_replies": CHUNK_REPLIES,
    "final_replies": FINAL_REPLIES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_small: bool = True) -> DataFrame:
    """Read one Parquet table with its declared types.

    A declared column that the file lacks stays missing, so that callers can tell it from one
    full of nulls; columns that aren't declared follow the others unchanged.
    A table stored in fewer splits than there are task slots is spread round-robin
    so that per-row text work still uses every core.
    """
    path = table_path(tables_dir, name)
    stored = {field.name: field for field in spark.read.parquet(path).schema}
    known = [field for field in SCHEMAS[name] if stored.pop(field.name, None)]
    df = spark.read.schema(T.StructType([*known, *stored.values()])).parquet(path)
    if spread_small and name == "raw_posts":
        from postscape.functions.distributed import spread
        df = spread(df)
    return df


class Tables:
    """Lazy accessors for the tables of one folder: ``Tables(spark, d).raw_posts``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
