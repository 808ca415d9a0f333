"""Properties: results do not depend on partitioning, and normalized text is plain and stable."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postscape.functions.text import normalize_text
from postscape.operators import dedup as D
from test_dedup_rules import frame, make_texts

ALPHABET = st.sampled_from(list("abcXYZ019 .@#/:-_'\"\t\n") + ["www.", "http://", ".com", ".io", "é", "ß", "न",
                                                              "　", " ", "\U0001F600", "Ω"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=25).map("".join), min_size=1, max_size=30)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_normalized_text_is_plain_and_stable(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq bigint, text string")
    once = df.select(normalize_text("text").alias("c"))
    for r in once.select("c", normalize_text("c").alias("again")).collect():
        assert re.fullmatch(r"(?:[a-z0-9]+(?: [a-z0-9]+)*)?", r.c) and r.again == r.c


def test_normalized_examples(spark):
    wanted = {"Rain in  PARIS!": "rain in paris", "see www.site.org/x now": "see now", "hi @some_one, ok": "hi ok",
              "caf\u00e9 \u3000 bar": "caf bar", "go to shop.com today": "go to today", "#Tag it's": "tag its", "\n": ""}
    df = spark.createDataFrame([(t,) for t in wanted], "text string")
    assert {r.text: r.c for r in df.select("text", normalize_text("text").alias("c")).collect()} == wanted


def test_dedup_does_not_depend_on_partitioning(spark):
    texts = make_texts(seed=5, n=150)
    base = frame(spark, texts)
    runs = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        runs.append(sorted(tuple(r) for r in D.dedup_near(base.repartition(int(parts))).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert runs[0] == runs[1]
