"""Reply parsing, label tables, taxonomy waves and consolidation with scripted models."""

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from postscape.operators import topics as TP

# The scripted models below run in Python workers, which cannot import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_assignment_tiers(spark):
    # Replies below are made up for the test, shaped like malformed model output.
    cases = [
        ('[{"id": 0, "cluster": " A "}, {"id": "1", "cluster": 2}, 5]', {(0, "A", 1), (1, "2", 1)}),
        ('Sure!\n```json\n[{"id": 3, "cluster": "B"}, {"id": 3, "cluster": "C"}]\n```', {(3, "C", 2)}),
        ('[{"id": 0, "cluster": "Rain"},\n{"id": 1, "cluster": "Sun"},\n{"id": 2, "clus',
         {(0, "Rain", 3), (1, "Sun", 3)}),
        ('[{"id": 4, "cluster": "D"}] thanks', {(4, "D", 2)}),
        ('[{"id": 5, "id": 6, "cluster": "E"}, {"id": true, "cluster": "F"}, {"id": 7, "cluster": null}]', {(6, "E", 1)}),
        ('[{"id": 99999999999, "cluster": "G"}]', {(99999999999, "G", 1)}),
        ('[{"id": 0, "cluster": NaN},\n{"id": 1, "cluster": "H"}]', {(1, "H", 3)}),
        ('[{"id": "1_0", "cluster": "I"}, {"id": " 2 ", "cluster": "J"}, {"id": 3.0, "cluster": "K"}]',
         {(2, "J", 1), (3, "K", 1)}),
        ('[{"id": "1e9", "cluster": "L"}, {"id": "١", "cluster": "M"}]', set()),
        ("I cannot help with that.", set()), (None, set()), ("[{'id': 0, 'cluster': 'single quotes'}]", set()),
    ]
    replies = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(cases)], "batch_id bigint, reply string")
    found = {(r.batch_id, r.slot, r.name, r.tier) for r in TP.extract_assignments(replies).collect()}
    assert found == {(i, *pair) for i, (_, pairs) in enumerate(cases) for pair in pairs}


def test_label_map_parsing(spark):
    # Made-up consolidation replies.
    replies = ['{"a": "X", "a": "Y", "n": 3, "z": null, "o": {"b": "c"}}', 'Here: {"b": "T"} done', '["not", "an", "object"]',
               None, "{broken"]
    df = spark.createDataFrame(list(enumerate(replies)), "chunk_id bigint, reply string")
    assert {tuple(r) for r in TP.extract_label_map(df).collect()} == {(0, "a", "Y"), (1, "b", "T")}


def test_far_slot_is_ignored_and_inner_quotes_go(spark):
    batches = spark.createDataFrame([(0, 0, 10)], "batch_id bigint, slot int, seq bigint")
    far = spark.createDataFrame([(0, 99999999999, "x", 1)], "batch_id bigint, slot bigint, name string, tier int")
    assert [r.label for r in TP.attach_assignments(batches, far).collect()] == [TP.FALLBACK_LABEL]


def test_attach_assignments_falls_back(spark):
    batches = spark.createDataFrame([(0, 0, 10), (0, 1, 11), (1, 0, 12)], "batch_id bigint, slot int, seq bigint")
    found = spark.createDataFrame([(0, 0, "rain news!", 1), (0, 7, "ignored", 1)],
                                  "batch_id bigint, slot bigint, name string, tier int")
    got = {r.seq: r.label for r in TP.attach_assignments(batches, found).collect()}
    assert got == {10: "Rain News", 11: "Miscellaneous", 12: "Miscellaneous"}


def test_merge_keeps_earliest_survivor(spark):
    labels = spark.createDataFrame([("Delhi Rain Alerts", 0), ("Rain Alerts Today", 1), ("Today Sports News", 2),
                                    ("Rain Alerts Delhi Traffic", 3), ("Ok", 4)], "label string, first_ord bigint")
    got = {r.label: (r.merged, r.survives) for r in TP.merge_similar_labels(labels).collect()}
    assert got["Rain Alerts Today"] == ("Delhi Rain Alerts", False)
    assert got["Rain Alerts Delhi Traffic"] == ("Delhi Rain Alerts", False)
    assert got["Today Sports News"] == ("Today Sports News", True)
    assert got["Ok"] == ("Ok", True)


def test_apply_label_map_one_hop(spark):
    posts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "seq bigint, cluster_label string")
    mapping = spark.createDataFrame([(0, "a", "b"), (0, "b", "T"), (1, "b", "U")], "chunk_id bigint, label string, theme string")
    got = {r.seq: r.theme for r in TP.apply_label_map(posts, TP.combined_label_map(mapping)).collect()}
    assert got == {1: "b", 2: "U", 3: "c"}


def scripted_namer(requests: pd.DataFrame) -> pd.Series:
    """Names each post after its first word, reusing a known label that starts with it."""
    replies = []
    for posts, known in zip(requests["posts"], requests["known_labels"]):
        items = []
        for i, p in enumerate(posts):
            first = p.split()[0]
            reuse = [k for k in known if k.lower().startswith(first)]
            items.append({"id": i, "cluster": reuse[0] if reuse else f"{first} matters"})
        replies.append(json.dumps(items))
    return pd.Series(replies)


def themed_by_first_letter(requests: pd.DataFrame) -> pd.Series:
    return pd.Series([json.dumps({lab: f"Theme {lab[0]}" for lab in labels}) for labels in requests["labels"]])
