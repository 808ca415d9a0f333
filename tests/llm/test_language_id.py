"""Language identification: segmentation sums by enumeration, and accuracy on held-out documents."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from postscape.llm.language_id import Lattice, LanguageModel, identify_languages, score_words, train_languages

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def enumerate_sum(text, weights, unknown):
    """Sum of the products of piece weights over every segmentation, by recursion."""
    if not text:
        return 1.0
    return unknown * enumerate_sum(text[1:], weights, unknown) + sum(
        w * enumerate_sum(text[len(p):], weights, unknown) for p, w in weights.items() if text.startswith(p))


def test_forward_sums_all_segmentations():
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=FILE)
    pieces = sorted({model.id_to_piece(i).lower() for i in range(model.get_piece_size())
                     if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))})
    rng = np.random.default_rng(3)
    table = rng.random((2, len(pieces) + 1))
    words = ["thing", "a", "ß漢x", "", "thing"]
    got = score_words(words, LanguageModel(["x", "y"], table, FILE))
    for lang in range(2):
        for i, word in enumerate(words):
            weights = {p: table[lang, j] for j, p in enumerate(pieces) if p in "▁" + word}
            assert math.isclose(got[i, lang], math.log(enumerate_sum("▁" + word, weights, table[lang, -1])), rel_tol=1e-9)


def test_backward_agrees_with_forward():
    lattice = Lattice(["some", "words", "here"], FILE)
    weight = np.random.default_rng(1).random((len(lattice.piece), 1))
    forward, backward = lattice.forward(weight), lattice.backward(weight)
    assert np.allclose(forward[lattice.last], backward[lattice.first])


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/../sf0.01/documents.parquet").select("doc_id", "text", "lang")
    model = train_languages(docs.where("doc_id % 3 <> 0"))
    found = identify_languages(docs.where("doc_id % 3 = 0"), model)
    assert found.where("score < 0 OR score > 1").count() == 0
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_odd_rows_and_no_training_text(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 !? 34", "en"), (4, "the " * 50_000, None), (5, "x" * 100_000, "zz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    model = train_languages(spark.createDataFrame([("the cat is here", "en"), ("el gato es de la", "es"), (None, "fr"),
                                                   ("no language", None)], "text string, lang string"))
    assert model.languages == ["en", "es"]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4][0] == "en" and got[5][0] in ("en", "es")
    nothing = train_languages(docs.limit(0))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}
