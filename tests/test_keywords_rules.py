"""Class-based TF-IDF on hand-made clusters."""

import math

from pyspark.sql import functions as F

from postscape.operators.keywords import cluster_keywords, sample_per_cluster

SCHEMA = "seq bigint, ord bigint, cluster_label string, cleaned_text string"


def test_score_formula_and_empty_cluster(spark):
    posts = spark.createDataFrame([(1, 0, "A", "traffic jam traffic city"), (2, 1, "B", "rain rain"),
                                   (3, 2, "C", "an ok")], SCHEMA)
    counts, scores, top, lists = cluster_keywords(posts)
    got = {(r.cluster_label, r.term): r.score for r in scores.collect()}
    assert abs(got[("A", "traffic")] - 0.5 * (math.log(1 + 3 / 1) + 1)) < 1e-9
    assert round(got[("A", "traffic")], 6) == 1.193147
    kw = {r.cluster_label: r.ctfidf_keywords for r in lists.collect()}
    assert kw == {"A": "traffic | jam | city", "B": "rain", "C": ""}


def test_ties_go_to_first_occurrence_not_alphabet(spark):
    posts = spark.createDataFrame([(1, 5, "A", "zulu alpha"), (2, 1, "A", "mike")], SCHEMA)
    top = cluster_keywords(posts)[2]
    assert [r.term for r in top.orderBy("rank").collect()] == ["mike", "zulu", "alpha"]


def test_samples_are_bounded_and_repeatable(spark):
    posts = spark.createDataFrame([(i, i, "A" if i < 10 else "B", f"text {i}") for i in range(12)], SCHEMA)
    a = sorted(tuple(r) for r in sample_per_cluster(posts).collect())
    b = sorted(tuple(r) for r in sample_per_cluster(posts.repartition(5)).collect())
    assert a == b
    sizes = {r.cluster_label: r.n for r in sample_per_cluster(posts).groupBy("cluster_label")
             .agg(F.count("*").alias("n")).collect()}
    assert sizes == {"A": 3, "B": 2}
