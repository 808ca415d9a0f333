"""Requests to models and what becomes of their replies: prompts, titles, themes and vectors of small made-up posts."""

import json
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from postscape.operators import topics as TP
from postscape.plans.stages import label_clusters, name_clusters

# The models below run in Python workers, which cannot import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POSTS = [(1, 10, "Storms", "storm rain flood"), (2, 11, "Storms", "storm rain"), (3, 12, "Food", "pizza pasta"),
         (4, 13, "Empty", "")]


def titles_from_requests(requests):
    """Quotes what the request holds, so that a test can read it back; no title without keywords."""
    titles = []
    for row in requests.itertuples():
        words = [] if row.keywords is None else list(row.keywords)
        titles.append(f' "{" ".join(words)} {len(row.samples)}" ' if words else ' "" ')
    return pd.Series(titles)


def first_label_wins(requests):
    return pd.Series([json.dumps({label: labels[0] for label in labels}) for labels in requests["labels"]])


def lists_held(requests):
    """Names each post after the number of label lists in memory and checks that the prompt has every label."""
    held = len({id(labels) for labels in requests["known_labels"]})
    complete = all(f"- {label}\n" in prompt for labels, prompt in zip(requests["known_labels"], requests["prompt"])
                   for label in labels)
    return pd.Series([json.dumps([{"id": 0, "cluster": f"held {held} complete {complete} batch {b}"}])
                      for b in requests["batch_id"]])


def count_words(texts):
    return [np.array([len(t.split()), 1.0], dtype=np.float32) for t in texts]


def test_prompts_list_posts_by_slot_and_known_labels_by_first_post(spark):
    batches = spark.createDataFrame([(7, 1, 11), (7, 0, 10), (8, 0, 99)], "batch_id bigint, slot int, seq bigint")
    texts = spark.createDataFrame([(10, "rain again"), (11, None), (12, "not sent")], "seq bigint, cleaned_text string")
    topics = spark.createDataFrame([("Food", 5), ("Storms", 2), ("Food", 1), ("Art", 9)], "cluster_label string, ord bigint")
    got = {r.batch_id: r for r in TP.batch_prompts(batches, texts, TP.known_labels(topics)).collect()}
    assert {k: (r.n_posts, r.posts, r.known_labels) for k, r in got.items()} == {
        7: (2, ["rain again", ""], ["Food", "Storms", "Art"]), 8: (1, [""], ["Food", "Storms", "Art"])}
    lines = got[7].prompt.split("\n")
    assert lines[-2:] == ["0: rain again", "1: "] and "- Food" in lines and "not sent" not in got[7].prompt
    none = TP.batch_prompts(batches, texts, TP.known_labels(topics.limit(0))).collect()
    assert [r.known_labels for r in none] == [[], []]


def test_theme_sizes_repeat_both_label_counts(spark):
    themed = spark.createDataFrame([("A", "X"), ("B", "X"), ("A", "X"), ("C", "C")], "cluster_label string, theme string")
    got = {(r.theme, r.n_posts, r.labels_before, r.themes_after) for r in TP.theme_sizes(themed).collect()}
    assert got == {("X", 3, 3, 2), ("C", 1, 3, 2)}


def test_titles_and_keywords_reach_every_post(spark):
    posts = spark.createDataFrame(POSTS, "seq bigint, ord bigint, cluster_label string, cleaned_text string")
    got = {r.seq: (r.ctfidf_keywords, r.cluster_title) for r in label_clusters(posts, titles_from_requests).collect()}
    storms = ("storm | rain | flood", "storm rain flood 2")
    assert got == {1: storms, 2: storms, 3: ("pizza | pasta", "pizza pasta 1"), 4: ("", "Empty")}
    offline = {r.cluster_label: r.cluster_title for r in name_clusters(posts).collect()}
    assert offline == {"Storms": "Storm Rain Flood", "Food": "Pizza Pasta", "Empty": "Empty"}
