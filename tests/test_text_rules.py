"""Cleaning filters and text normalization on small hand-built rows, odd rows included."""

from pyspark.sql import functions as F

from postscape.operators import cleaning as C
from postscape.operators.keywords import tokenize
from postscape.operators.topics import clean_title, normalize_label

SCHEMA = "seq bigint, text string, lang string"


def rows(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], SCHEMA)


def kept(df):
    return sorted(r.seq for r in df.select("seq").collect())


def test_blank_uses_unicode_white_space(spark):
    df = rows(spark, [None, "", "   ", "　\t\n", " x", "ok"])
    assert kept(C.drop_blank(df)) == [4, 5]


def test_retweets_are_case_sensitive(spark):
    df = rows(spark, ["RT @a hello", "  RT @b x", "rt @c lower", "RT@d nospace", None])
    assert kept(C.drop_retweets(df)) == [2, 3]


def test_replies_need_a_word_character(spark):
    df = rows(spark, ["@alice hi", " \t@bob hi", "@ x not a reply", "hi @carol", "@_x under"])
    assert kept(C.drop_replies(df)) == [2, 3]


def test_hashtag_limit_is_inclusive(spark):
    eight = " ".join(f"#t{i}" for i in range(8))
    nine = eight + " #t8"
    df = rows(spark, [eight, nine, "#a#b #a #ü"])
    out = {r.seq: r.n_hashtags for r in C.drop_hashtag_spam(df).collect()}
    assert out == {0: 8, 2: 4}


def test_length_counts_code_points_after_strip(spark):
    df = rows(spark, ["x" * 19, "  " + "x" * 20 + "  ", "\U0001F44D\U0001F3FD" * 10, "\U0001F600" * 19])
    out = {r.seq: r.n_chars for r in C.drop_short(df).collect()}
    assert out == {1: 20, 2: 20}


def test_languages_keep_unknown(spark):
    df = spark.createDataFrame([(0, "en"), (1, "hi"), (2, None), (3, "und"), (4, "EN"), (5, "fr")],
                               "seq bigint, lang string")
    assert kept(C.keep_languages(df)) == [0, 1, 2, 3]


def test_normalize_text(spark):
    cases = {
        "Visit https://x.co/a?b=1 now": "visit now",
        "see example.com/path today": "see path today",
        "mail me@host.org please": "mail please",
        "a well-known fact": "a wellknown fact",
        "Café &amp; más @user #Tag": "caf amp ms tag",
        "stuck.In here": "here",
        "  MULTI　space\n\nlines ": "multi space lines",
    }
    df = rows(spark, list(cases))
    got = {r.seq: r.cleaned_text for r in C.add_cleaned_text(df).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_dedup_exact_keeps_lowest_seq_and_counts(spark):
    df = spark.createDataFrame([(5, "a"), (2, "a"), (3, "a "), (9, "A"), (7, "a")], "seq bigint, text string")
    out = sorted(tuple(r) for r in C.dedup_exact(df).collect())
    assert out == [(2, "a", 3), (3, "a ", 1), (9, "A", 1)]


def test_tokenize_positions_and_stop_words(spark):
    df = spark.createDataFrame([(1, "the traffic 42 in delhi ab traffic...")], "seq bigint, cleaned_text string")
    toks = [(r.pos, r.token) for r in tokenize(df).orderBy("pos").collect()]
    assert toks == [(1, "traffic"), (4, "delhi"), (6, "traffic")]


def test_label_normalization(spark):
    df = spark.createDataFrame([("web3news",), ("AI/ML news",), ("  !!!  ",), (None,), ("x" * 90,)], "raw string")
    got = [r.label for r in df.select(normalize_label(F.col("raw")).alias("label")).collect()]
    assert got == ["Web3News", "Aiml News", "Miscellaneous", "Miscellaneous", "X" + "x" * 79]


def test_title_cleaning(spark):
    df = spark.createDataFrame([('  "Quoted"  ', "L"), ("'It''s'", "L"), ("  ", "Fallback"), (None, "Nul")],
                               "raw string, label string")
    got = [r.t for r in df.select(clean_title(F.col("raw"), F.col("label")).alias("t")).collect()]
    assert got == ["Quoted", "It''s", "Fallback", "Nul"]


def test_long_unspaced_texts_take_linear_time(spark):
    import time
    texts = ["a" * 1_000_000, "ab." * 300_000, " " * 1_000_000 + "x", "x" * 500_000 + ".com/path"]
    df = C.add_cleaned_text(C.drop_blank(rows(spark, texts))).select("seq", F.length("cleaned_text").alias("n"))
    df.count()
    start = time.monotonic()
    assert sorted((r.seq, r.n) for r in df.collect()) == [(0, 1_000_000), (1, 600_000), (2, 1), (3, 4)]
    assert time.monotonic() - start < 10
