"""The corpus pipeline: every stage keeps the documents' columns and takes effect."""

import corpus_pipeline


def test_stages_shrink_the_corpus_and_pack_the_rest(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_run_on_odd_rows(spark, odd_dir):
    """Null texts and ids, repeated rows and repeated keys pass all stages."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, odd_dir).cache()
    known, kept = ({r.doc_id for r in df.select("doc_id").distinct().collect()} for df in (docs, packed))
    assert kept and kept <= known
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty()


def test_stages_take_empty_tables(spark, small_dir):
    none = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, small_dir).count() == 0, name
