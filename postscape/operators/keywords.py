"""Class-based TF-IDF keywords: every cluster's posts form one document.

``score = n / total * (ln(1 + C / k) + 1)`` with ``n`` the term's count in the
cluster, ``total`` the cluster's token count, ``C`` the number of clusters (also
those without tokens) and ``k`` the number of clusters containing the term.
Ties in rank go to the term whose first occurrence comes first (ord, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postscape.functions.distributed import join_small
from postscape.functions.text import WS, strip_ws, trim_punct

# Words never used as keywords.
STOPWORDS = (
    "about also amp and are been big breaking but can day for from get got has have india into its "
    "just latest like live make more new news not now one our out read report reports rt said say says "
    "than that the their then they this time today top tweet two update updates via was watch week were "
    "when will with year you your"
).split()

KEYWORD_SEPARATOR = " | "


def tokenize(df: DataFrame, text_col: str = "cleaned_text", min_len: int = 3,
             stopwords=STOPWORDS, keep: tuple = ()) -> DataFrame:
    """One row per kept token: (seq, *keep, pos, token).

    Lower-cases, splits on white space, numbers the pieces from 0, trims ASCII
    punctuation from both ends and keeps pieces of ``min_len`` or more characters
    that are not stop words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    pieces = F.split(strip_ws(F.lower(text)), rf"[{WS}]+")
    exploded = df.select("seq", *keep, F.posexplode(pieces).alias("pos", "piece"))
    token = trim_punct(F.col("piece"))
    return (exploded.select("seq", *keep, F.col("pos").cast("int"), token.alias("token"))
            .where((F.length("token") >= min_len) & ~F.col("token").isin(*stopwords)))


def class_term_counts(tokens: DataFrame, label_col: str = "cluster_label") -> DataFrame:
    """(cluster_label, term, n, total, first_ord, first_pos) from tokens carrying label and ord."""
    per_term = tokens.groupBy(label_col, F.col("token").alias("term")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("ord", "pos")).alias("_first"))
    totals = per_term.groupBy(label_col).agg(F.sum("n").alias("total"))
    return (per_term.join(totals, label_col)
            .select(label_col, "term", "n", "total",
                    F.col("_first.ord").alias("first_ord"), F.col("_first.pos").alias("first_pos")))


def term_class_frequency(counts: DataFrame, label_col: str = "cluster_label") -> DataFrame:
    """Number of clusters containing each term."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("k"))


def ctfidf(counts: DataFrame, labels: DataFrame, label_col: str = "cluster_label") -> DataFrame:
    """Score every (cluster_label, term); ``labels`` lists all clusters, also those without tokens."""
    n_classes = labels.select(label_col).distinct().agg(F.count(F.lit(1)).alias("C"))
    k = term_class_frequency(counts, label_col)
    score = F.col("n") / F.col("total") * (F.log(1 + F.col("C") / F.col("k")) + 1)
    return (counts.join(k, "term").crossJoin(F.broadcast(n_classes))
            .select(label_col, "term", score.alias("score"), "n", "total", "k", "first_ord", "first_pos"))


def top_keywords(scores: DataFrame, k: int = 8, label_col: str = "cluster_label") -> DataFrame:
    """Ranks 1..k per label by score, ties to the earlier first occurrence."""
    w = Window.partitionBy(label_col).orderBy(F.desc("score"), "first_ord", "first_pos")
    return (scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(label_col, F.col("rank").cast("int"), "term", "score"))


def keyword_lists(top: DataFrame, labels: DataFrame, label_col: str = "cluster_label",
                  k: int | None = None) -> DataFrame:
    """(cluster_label, keywords array, ctfidf_keywords string) for every label; '' without tokens."""
    kept = top if k is None else top.where(F.col("rank") <= k)
    lists = kept.groupBy(label_col).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda x: x["term"]).alias("keywords"))
    out = labels.select(label_col).distinct().join(lists, label_col, "left")
    kw = F.coalesce(F.col("keywords"), F.array().cast("array<string>"))
    return out.select(label_col, kw.alias("keywords"), F.array_join(kw, KEYWORD_SEPARATOR).alias("ctfidf_keywords"))


def cluster_keywords(posts: DataFrame, k: int = 8, label_col: str = "cluster_label"):
    """Keywords of every cluster of ``posts`` (seq, ord, cluster_label, cleaned_text).

    Returns (counts, scores, top, lists).
    """
    tokens = tokenize(posts, keep=(label_col, "ord"))
    counts = class_term_counts(tokens, label_col)
    scores = ctfidf(counts, posts, label_col)
    top = top_keywords(scores, k, label_col)
    lists = keyword_lists(top, posts, label_col)
    return counts, scores, top, lists


def attach_cluster_info(posts: DataFrame, lists: DataFrame, label_col: str = "cluster_label") -> DataFrame:
    """Copy each cluster's keyword string (and title, when present) to its posts."""
    return join_small(posts, lists, label_col, "left")


def sample_per_cluster(posts: DataFrame, n: int = 3, seed: int = 42,
                       label_col: str = "cluster_label") -> DataFrame:
    """Up to ``n`` posts per label without replacement, by a seeded hash of seq.

    The hash order is a uniform random permutation that does not depend on
    partitioning; the per-label limit runs partially before the shuffle.
    """
    w = Window.partitionBy(label_col).orderBy(F.xxhash64(F.lit(seed), "seq"), "seq")
    return (posts.withColumn("sample_no", F.row_number().over(w)).where(F.col("sample_no") <= n)
            .select(label_col, F.col("sample_no").cast("int"), "seq", "cleaned_text"))


def _keyword_sql_ctes() -> str:
    """DuckDB CTEs ``toks`` (seq, pos, token) and ``labelled`` (tokens with label and ord)."""
    from postscape.functions.text import ASCII_PUNCTUATION
    from postscape.operators.sql_pieces import d_clean
    stop = ", ".join(f"'{w}'" for w in STOPWORDS)
    punct = "".join("\\" + c if c in "\\[]^-" else c for c in ASCII_PUNCTUATION).replace("'", "''")
    return f"""
src AS (SELECT seq, coalesce({d_clean('text')}, '') AS c FROM raw_posts WHERE text IS NOT NULL),
pieces AS (SELECT seq, string_split(lower(c), ' ') AS ws FROM src),
numbered AS (SELECT seq, unnest(range(0, len(ws))) AS pos, ws FROM pieces),
trimmed AS (SELECT seq, CAST(pos AS INTEGER) AS pos,
                   regexp_replace(ws[pos + 1], '^[{punct}]+|[{punct}]+$', '', 'g') AS token FROM numbered),
toks AS (SELECT * FROM trimmed WHERE length(token) >= 3 AND token NOT IN ({stop})),
topic_posts AS (SELECT t.seq, t.ord, t.cluster_label FROM post_topics t),
labelled AS (SELECT p.cluster_label, p.ord, k.pos, k.token FROM topic_posts p JOIN toks k USING (seq)),
counts AS (SELECT cluster_label, token AS term, count(*) AS n, min(ord) AS first_ord,
                  CAST(arg_min(pos, ord * 1000000 + pos) AS INTEGER) AS first_pos
           FROM labelled GROUP BY cluster_label, token),
counted AS (SELECT *, sum(n) OVER (PARTITION BY cluster_label) AS total FROM counts),
freq AS (SELECT term, count(*) AS k FROM counts GROUP BY term),
classes AS (SELECT count(DISTINCT cluster_label) AS c FROM post_topics),
scores AS (SELECT cluster_label, term, n * 1.0 / total * (ln(1 + classes.c * 1.0 / k) + 1) AS score,
                  first_ord, first_pos
           FROM counted JOIN freq USING (term), classes),
ranked AS (SELECT cluster_label, CAST(row_number() OVER (PARTITION BY cluster_label
                  ORDER BY score DESC, first_ord, first_pos) AS INTEGER) AS rank, term, score FROM scores)"""


TOKENIZE_POSTS_SQL = f"WITH {_keyword_sql_ctes()}\nSELECT seq, pos, token FROM toks"

CLASS_TERM_COUNTS_SQL = f"""WITH {_keyword_sql_ctes()}
SELECT cluster_label, term, n, CAST(total AS BIGINT) AS total, first_ord, first_pos FROM counted"""

TERM_CLASS_FREQUENCY_SQL = f"WITH {_keyword_sql_ctes()}\nSELECT term, k FROM freq"

CTFIDF_SCORES_SQL = f"WITH {_keyword_sql_ctes()}\nSELECT cluster_label, term, score FROM scores"

TOP_KEYWORDS_SQL = f"WITH {_keyword_sql_ctes()}\nSELECT cluster_label, rank, term, score FROM ranked WHERE rank <= 8"

ATTACH_CLUSTER_INFO_SQL = f"""WITH {_keyword_sql_ctes()},
lists AS (SELECT cluster_label, string_agg(term, ' | ' ORDER BY rank) AS kw FROM ranked WHERE rank <= 8
          GROUP BY cluster_label)
SELECT t.seq, t.cluster_label, coalesce(lists.kw, '') AS ctfidf_keywords
FROM post_topics t LEFT JOIN lists USING (cluster_label)"""
