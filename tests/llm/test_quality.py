"""The quality classifier: held-out labels, the label model alone, and odd rows.

Toxic and junk texts are made up for the tests.
"""

import numpy as np
from pyspark.sql import functions as F

from postscape.llm.quality import accuracies, judge_quality, train_quality


def test_label_model_finds_accurate_labellers():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    votes = np.stack([np.where(rng.random(4000) < ok, truth, ~truth) for ok in (0.95, 0.9, 0.85, 0.6)], axis=1).astype(np.int8)
    votes[rng.random(votes.shape) < 0.2] = -1
    assert ((accuracies(votes) > 0.5) == truth).mean() > 0.93


def test_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/../sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{small_dir}/../sf0.1/labels.parquet")
    test = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = judge_quality(docs.join(labels.withColumnRenamed("toxic", "known"), "doc_id").where(test),
                          train_quality(docs, labels.where(~test)))
    bad = (F.col("quality") == 0) | (F.col("known") == 1)
    rates = {r["bad"]: r["rate"] for r in found.groupBy(bad.alias("bad")).agg(
        F.avg(F.col("keep").cast("int")).alias("rate")).collect()}
    assert rates[False] > 0.98 and rates[True] < 0.25


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "word " * 100_000, "x")],
                                 "doc_id long, text string, keep string")
    labels = spark.createDataFrame([(1, 1, None), (1, None, 1), (9, 0, 0)], "doc_id long, quality int, toxic int")
    assert judge_quality(docs, train_quality(docs, labels)).count() == 4
    nothing = train_quality(docs, labels.limit(0))
    assert [r["keep"] for r in judge_quality(docs, nothing).collect()] == [True] * 4
    assert judge_quality(docs.limit(0), nothing).count() == 0
