"""Topic labels: reply extraction, normalization, merging, themes, ids and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postscape.functions.distributed import gapless_rank, join_small
from postscape.functions.replies import read_named_slots, read_text_members
from postscape.functions.text import PUNCT_CLASS, WS, strip_ws, title_case_runs
from postscape.operators.dedup import greedy_survivors

FALLBACK_LABEL = "Miscellaneous"
BATCH_SIZE = 15
MAX_LABEL_LEN = 80


def normalize_label(c) -> F.Column:
    """Canonical label: strip, drop ASCII punctuation, single spaces, title-case runs, 80 chars."""
    t = F.regexp_replace(strip_ws(c), rf"[{PUNCT_CLASS}]", "")
    t = strip_ws(F.regexp_replace(t, rf"[{WS}]+", " "))
    t = F.substring(title_case_runs(t), 1, MAX_LABEL_LEN)
    return F.when(F.coalesce(t, F.lit("")) == "", F.lit(FALLBACK_LABEL)).otherwise(t)


def clean_title(raw, label) -> F.Column:
    """Strip white space, then double quotes, then single quotes, then white space; fall back to the label."""
    t = strip_ws(raw)
    t = F.regexp_replace(t, r'^"+|"+\z', "")
    t = F.regexp_replace(t, r"^'+|'+\z", "")
    t = strip_ws(t)
    return F.when(F.coalesce(t, F.lit("")) == "", label).otherwise(t)


def extract_assignments(replies: DataFrame) -> DataFrame:
    """(batch_id, slot, name, tier) from raw replies.

    Tier 1 reads the whole reply as a JSON array, tier 2 its outermost brackets, and tier 3
    picks single pairs out of broken text. The first tier with a pair counts, and the last
    name of a repeated slot.
    """
    return (replies.select("batch_id", F.explode(read_named_slots("reply")).alias("p"))
            .select("batch_id", "p.slot", "p.name", "p.tier"))


def attach_assignments(batches: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each batched post takes its slot's normalized name, else the fallback label."""
    a = assignments.select("batch_id", F.col("slot").try_cast("int").alias("slot"), "name")
    joined = batches.join(a, ["batch_id", "slot"], "left")
    return joined.select("seq", "batch_id", "slot", normalize_label(F.col("name")).alias("label"))


def label_first_ord(assigned: DataFrame, topics: DataFrame) -> DataFrame:
    """(label, first_ord): the lowest ord of any post carrying the label."""
    return (assigned.join(topics.select("seq", "ord"), "seq")
            .groupBy("label").agg(F.min("ord").alias("first_ord")))


def label_words(c) -> F.Column:
    words = F.array_distinct(F.split(F.lower(c), " "))
    return F.filter(words, lambda w: F.length(w) >= 3)


def word_pairs(label: str) -> F.Column:
    """Every two different words of 3 or more characters of a label, each pair in alphabetical order."""
    words = F.array_sort(label_words(F.col(label)))
    return F.flatten(F.transform(words, lambda a: F.transform(
        F.filter(words, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b")))))


def merge_similar_labels(labels: DataFrame) -> DataFrame:
    """(label, merged, survives) for labels (label, first_ord) walked in first_ord order.

    A label maps to the earliest surviving label sharing two words of 3 or more
    characters; otherwise it survives. This is the greedy pass of near-deduplication
    over a graph of labels that have a pair of words in common; a single common word
    brings no labels together.
    """
    pairs = labels.select("first_ord", F.explode(word_pairs("label")).alias("pair"))
    left = pairs.select("pair", F.col("first_ord").alias("a"))
    right = pairs.select("pair", F.col("first_ord").alias("b"))
    edges = left.join(right, "pair").where(F.col("a") < F.col("b")).select("a", "b").distinct()
    dropped = greedy_survivors(edges)
    by_ord = labels.select(F.col("first_ord").alias("dropped_by"), F.col("label").alias("merged"))
    status = (labels.join(dropped.withColumnRenamed("seq", "first_ord"), "first_ord", "left")
              .join(by_ord, "dropped_by", "left"))
    return status.select("label", F.coalesce("merged", "label").alias("merged"),
                         F.col("dropped_by").isNull().alias("survives"))


def extract_label_map(replies: DataFrame) -> DataFrame:
    """(chunk_id, label, theme) from raw consolidation replies."""
    return replies.select("chunk_id", F.explode(read_text_members("reply")).alias("label", "theme"))


def combined_label_map(label_map: DataFrame) -> DataFrame:
    """One theme per label across chunks: the highest chunk_id wins."""
    return label_map.groupBy("label").agg(F.max_by("theme", "chunk_id").alias("theme"))


def apply_label_map(posts: DataFrame, mapping: DataFrame, label_col: str = "cluster_label") -> DataFrame:
    """Add ``theme``: the mapped value of the exact label, one hop; unmapped labels stay."""
    m = mapping.select(F.col("label").alias(label_col), F.col("theme").alias("_theme"))
    return (join_small(posts, m, label_col, "left")
            .withColumn("theme", F.coalesce("_theme", label_col)).drop("_theme"))


def theme_sizes(themed: DataFrame, label_col: str = "cluster_label") -> DataFrame:
    """Posts per theme, with distinct labels before and themes after (repeated on every row)."""
    totals = themed.agg(F.count_distinct(label_col).alias("labels_before"),
                        F.count_distinct("theme").alias("themes_after"))
    return themed.groupBy("theme").agg(F.count(F.lit(1)).alias("n_posts")).crossJoin(F.broadcast(totals))


def distinct_labels(topics: DataFrame, label_col: str = "cluster_label") -> DataFrame:
    return topics.groupBy(label_col).agg(F.min("ord").alias("first_ord"), F.count(F.lit(1)).alias("n_posts"))


def dense_cluster_ids(topics: DataFrame, label_col: str = "cluster_label") -> DataFrame:
    """cluster_id from 0 by each label's first ord; the label table is small and ranked alone."""
    firsts = topics.groupBy(label_col).agg(F.min("ord").alias("first_ord"))
    ids = firsts.select(label_col, (F.row_number().over(Window.orderBy("first_ord")) - 1).cast("int").alias("cluster_id"))
    return join_small(topics, ids, label_col, "left")


def assign_batches(topics: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Consecutive batches of ``size`` posts in ord order: batch_no and slot."""
    ranked = gapless_rank(topics.select("seq", "ord"), "ord", "r")
    return ranked.select("seq", (F.col("r") / size).cast("long").alias("batch_no"),
                         (F.col("r") % size).cast("int").alias("slot"))


def known_labels(topics: DataFrame, label_col: str = "cluster_label") -> DataFrame:
    """One row: the distinct labels ordered by first appearance."""
    firsts = topics.groupBy(label_col).agg(F.min("ord").alias("first_ord"))
    return firsts.agg(F.transform(F.array_sort(F.collect_list(F.struct("first_ord", label_col))),
                                  lambda x: x[label_col]).alias("known_labels"))


PROMPT_RULES = (
    "Give every post a topic name of 2 to 5 words. Reuse a known label whenever a post fits it; "
    "invent a new name only for a new topic. Reply with only a JSON array of objects "
    '{"id": <post number>, "cluster": "<name>"}, one per post.'
)
NO_LABELS = "(none yet)"


def batch_requests(batches: DataFrame, texts: DataFrame) -> DataFrame:
    """(batch_id, n_posts, posts, opening, closing): each batch's request without the known labels.

    The list of known labels belongs between ``opening`` and ``closing``.
    """
    posts = batches.join(texts.select("seq", "cleaned_text"), "seq", "left")
    per = posts.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct("slot", F.coalesce("cleaned_text", F.lit("")).alias("t")))).alias("ps"))
    lines = F.transform("ps", lambda p: F.concat(p["slot"].cast("string"), F.lit(": "), p["t"]))
    return per.select(
        "batch_id", F.size("ps").cast("int").alias("n_posts"), F.transform("ps", lambda p: p["t"]).alias("posts"),
        F.concat(F.lit("Label a batch of "), F.size("ps").cast("string"),
                 F.lit(" social media posts.\n\nKnown labels:\n")).alias("opening"),
        F.concat(F.lit("\n\n" + PROMPT_RULES + "\n\nPosts:\n"), F.array_join(lines, "\n")).alias("closing"))


def batch_prompts(batches: DataFrame, texts: DataFrame, known: DataFrame) -> DataFrame:
    """One labelling request per batch: its numbered posts and the known labels."""
    out = batch_requests(batches, texts).crossJoin(F.broadcast(known))
    labels_text = F.when(F.size("known_labels") > 0,
                         F.array_join(F.transform("known_labels", lambda x: F.concat(F.lit("- "), x)), "\n")
                         ).otherwise(F.lit(NO_LABELS))
    return out.select("batch_id", "n_posts", "posts", "known_labels",
                      F.concat("opening", labels_text, "closing").alias("prompt"))


DISTINCT_LABELS_SQL = """
SELECT cluster_label, min(ord) AS first_ord, count(*) AS n_posts FROM post_topics GROUP BY cluster_label
"""

DENSE_CLUSTER_IDS_SQL = """
WITH firsts AS (SELECT cluster_label, min(ord) AS first_ord FROM post_topics GROUP BY cluster_label),
ids AS (SELECT cluster_label, CAST(row_number() OVER (ORDER BY first_ord) - 1 AS INTEGER) AS cluster_id FROM firsts)
SELECT t.seq, t.cluster_label, ids.cluster_id FROM post_topics t JOIN ids USING (cluster_label)
"""

ASSIGN_BATCHES_SQL = """
WITH r AS (SELECT seq, row_number() OVER (ORDER BY ord) - 1 AS r FROM post_topics)
SELECT seq, CAST(r // 15 AS BIGINT) AS batch_no, CAST(r % 15 AS INTEGER) AS slot FROM r
"""
