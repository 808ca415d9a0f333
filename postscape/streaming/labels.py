"""Label posts as they arrive, with topics that an earlier run has found.

The topics are fixed, so what a model's name stands for is settled before the stream
starts: the topic of that name, or the first topic with two of its words. An index from
pairs of words to the first topic that has both answers that for all names by one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postscape.functions.distributed import cut_lineage
from postscape.operators.topics import FALLBACK_LABEL, extract_assignments, normalize_label, word_pairs


def match_topics(names: DataFrame, topics: DataFrame) -> DataFrame:
    """(label, cluster_label): the topic for each name ``label``; ``topics`` has (cluster_label, first_ord)."""
    index = topics.select("cluster_label", "first_ord", F.explode(word_pairs("cluster_label")).alias("pair")).groupBy("pair").agg(
        F.min(F.struct("first_ord", "cluster_label")).alias("topic"))
    similar = (names.select("label", F.explode(word_pairs("label")).alias("pair")).join(index, "pair")
               .groupBy("label").agg(F.min("topic").alias("topic")))
    same = topics.select(F.col("cluster_label").alias("label"), F.lit(True).alias("same"))
    return names.join(same, "label", "left").join(similar, "label", "left").select(
        "label", F.when(F.col("same"), F.col("label")).otherwise(F.coalesce("topic.cluster_label", F.lit(FALLBACK_LABEL)))
        .alias("cluster_label"))


def start_label_stream(posts: DataFrame, replies: DataFrame, topics: DataFrame, out_dir: str,
                       checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append (batch_id, slot, seq, cluster_label) of arriving posts (batch_id, slot, seq) under ``out_dir``.

    ``replies`` holds the model's reply to each batch, ``topics`` the labelled posts (ord,
    cluster_label). Posts delivered again are dropped; the keys seen are the stream's state.
    """
    known = topics.groupBy("cluster_label").agg(F.min("ord").alias("first_ord"))
    named = cut_lineage(extract_assignments(replies).select(
        "batch_id", F.col("slot").try_cast("int").alias("slot"), normalize_label(F.col("name")).alias("label")))
    labels = cut_lineage(named.join(match_topics(named.select("label").distinct(), known), "label")
                         .select("batch_id", "slot", "cluster_label"))
    labelled = posts.dropDuplicates(["batch_id", "slot"]).join(labels, ["batch_id", "slot"], "left").select(
        "batch_id", "slot", "seq", F.coalesce("cluster_label", F.lit(FALLBACK_LABEL)).alias("cluster_label"))
    writer = labelled.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
