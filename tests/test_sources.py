"""Tables that lack columns or have more, and labels consolidated from stored replies."""

import json

import pytest
from pyspark.sql import functions as F
from postscape.plans import jobs
from postscape.sources.tables import Tables


@pytest.fixture
def posts_without(spark, small_dir, tmp_path):
    def store(*missing, **extra):
        posts = Tables(spark, small_dir).raw_posts.drop(*missing).withColumns(extra)
        posts.write.parquet(f"{tmp_path}/raw_posts.parquet")
        return str(tmp_path)
    return store


@pytest.mark.parametrize("job", [jobs.load_posts_job, jobs.clean_posts_job])
def test_text_is_required(spark, posts_without, job):
    with pytest.raises(ValueError, match="text"):
        job(spark, posts_without("text"))


def test_defaults_and_extra_columns(spark, small_dir, posts_without):
    folder = posts_without("id", "created_at", likes=F.col("seq") * 2)
    loaded = jobs.load_posts_job(spark, folder)
    assert loaded.columns == ["seq", "id", "text", "created_at", "author", "lang", "captured_at", "likes"]
    rows = loaded.orderBy("seq").collect()
    assert [r.id for r in rows] == [str(i) for i in range(len(rows))]
    assert {r.created_at for r in rows} == {""} and all(r.likes == 2 * r.seq for r in rows)
    assert len(rows) == Tables(spark, small_dir).raw_posts.count()
