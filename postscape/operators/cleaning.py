"""Post filters, exact deduplication and text normalization.

Every filter keeps the text unchanged and only drops rows. Texts are stripped of
Unicode white space before the prefix and length tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscape.functions.text import hashtag_count, is_reply, is_retweet, normalize_text, strip_ws
from postscape.operators.sql_pieces import d_clean, d_hashtags, d_strip

DEFAULT_LANGUAGES = ("en", "hi")
UNKNOWN_LANGUAGES = ("und",)


def drop_blank(df: DataFrame, col: str = "text") -> DataFrame:
    """Drop rows whose text is null or only white space."""
    return df.where(F.col(col).isNotNull() & (F.length(strip_ws(col)) > 0))


def drop_retweets(df: DataFrame, col: str = "text") -> DataFrame:
    """Drop retweets: stripped text starting with exactly 'RT @'."""
    return df.where(F.col(col).isNotNull() & ~is_retweet(strip_ws(col)))


def drop_replies(df: DataFrame, col: str = "text") -> DataFrame:
    """Drop replies: stripped text starting with '@' and a word character."""
    return df.where(F.col(col).isNotNull() & ~is_reply(strip_ws(col)))


def drop_hashtag_spam(df: DataFrame, col: str = "text", max_tags: int = 8) -> DataFrame:
    """Keep posts with at most ``max_tags`` hashtags; adds ``n_hashtags``."""
    return (df.where(F.col(col).isNotNull())
            .withColumn("n_hashtags", hashtag_count(col))
            .where(F.col("n_hashtags") <= max_tags))


def drop_short(df: DataFrame, col: str = "text", min_len: int = 20) -> DataFrame:
    """Keep posts whose stripped ``col`` has at least ``min_len`` code points; adds ``n_chars``."""
    return (df.where(F.col(col).isNotNull())
            .withColumn("n_chars", F.length(strip_ws(col)).cast("int"))
            .where(F.col("n_chars") >= min_len))


def language_ok(lang_col: str = "lang", langs=DEFAULT_LANGUAGES, unknown=UNKNOWN_LANGUAGES):
    c = F.col(lang_col)
    return c.isNull() | c.isin(*langs, *unknown)


def keep_languages(df: DataFrame, col: str = "lang", langs=DEFAULT_LANGUAGES,
                   unknown=UNKNOWN_LANGUAGES) -> DataFrame:
    """Keep the given languages and posts whose language is unknown (null or 'und')."""
    return df.where(language_ok(col, langs, unknown))


def add_cleaned_text(df: DataFrame, col: str = "text", out: str = "cleaned_text") -> DataFrame:
    """Add the normalized text; a null text gives null."""
    return df.withColumn(out, normalize_text(col))


def dedup_exact(df: DataFrame, col: str = "text", order_col: str = "seq") -> DataFrame:
    """Keep the first row (lowest ``order_col``) per exact text, with ``n_copies``.

    One hash-partitioned aggregation; partial aggregation folds a hot text within
    each map task before the shuffle.
    """
    others = [c for c in df.columns if c not in (col, order_col)]
    first = F.min(F.struct(order_col, *others)).alias("_first")
    out = (df.where(F.col(col).isNotNull())
           .groupBy(col).agg(first, F.count(F.lit(1)).alias("n_copies")))
    return out.select(*[F.col(f"_first.{c}").alias(c) if c != col else F.col(c) for c in df.columns],
                      "n_copies")


def select_post_columns(df: DataFrame) -> DataFrame:
    """Narrow cleaned posts to the columns later stages read."""
    return df.select("seq", "id", "text", "cleaned_text", "created_at")


DROP_BLANK_SQL = f"""
SELECT seq, text FROM raw_posts
WHERE text IS NOT NULL AND length({d_strip('text')}) > 0
"""

DROP_RETWEETS_SQL = f"""
SELECT seq, text FROM raw_posts
WHERE text IS NOT NULL AND NOT starts_with({d_strip('text')}, 'RT @')
"""

DROP_REPLIES_SQL = f"""
SELECT seq, text FROM raw_posts
WHERE text IS NOT NULL AND NOT regexp_matches({d_strip('text')}, '^@[\\p{{L}}\\p{{N}}_]')
"""

DROP_HASHTAG_SPAM_SQL = f"""
SELECT seq, CAST({d_hashtags('text')} AS INTEGER) AS n_hashtags FROM raw_posts
WHERE text IS NOT NULL AND {d_hashtags('text')} <= 8
"""

DROP_SHORT_SQL = f"""
SELECT seq, CAST(length({d_strip('text')}) AS INTEGER) AS n_chars FROM raw_posts
WHERE text IS NOT NULL AND length({d_strip('text')}) >= 20
"""

KEEP_LANGUAGES_SQL = """
SELECT seq, lang FROM raw_posts
WHERE lang IS NULL OR lang IN ('en', 'hi', 'und')
"""

NORMALIZE_TEXT_SQL = f"""
SELECT seq, {d_clean('text')} AS cleaned_text FROM raw_posts WHERE text IS NOT NULL
"""

DEDUP_EXACT_SQL = """
SELECT min(seq) AS seq, text, count(*) AS n_copies FROM raw_posts
WHERE text IS NOT NULL GROUP BY text
"""
