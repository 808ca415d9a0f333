"""The pipeline stages as DataFrame compositions.

Order matters: the text-only filters commute with exact deduplication, but the
language filter and the near-duplicate pass do not, so the steps run in the
documented order and the funnel counts each step once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscape.functions.distributed import cut_lineage, gapless_rank
from postscape.functions.text import hashtag_count, is_reply, is_retweet, normalize_text, strip_ws
from postscape.operators import cleaning as C
from postscape.operators import dedup as D
from postscape.operators.language import detect_language
from postscape.sources.tables import RAW_POSTS

log = logging.getLogger(__name__)

FUNNEL_STEPS = [
    "load", "drop_blank", "dedup_exact", "drop_retweets", "drop_replies",
    "drop_hashtag_spam", "drop_short", "keep_languages", "drop_short", "dedup_near",
]


def conform_posts(df: DataFrame) -> DataFrame:
    """Check the required text column and supply missing optional columns.

    A missing ``id`` becomes the 0-based position in seq order, given before any row
    is dropped; a missing ``created_at`` becomes the empty string.
    """
    if "text" not in df.columns:
        raise ValueError("posts need a 'text' column")
    if "id" not in df.columns:
        df = gapless_rank(df, "seq", "_pos").withColumn("id", F.col("_pos").cast("string")).drop("_pos")
    if "created_at" not in df.columns:
        df = df.withColumn("created_at", F.lit(""))
    declared = [c for c in RAW_POSTS.fieldNames() if c in df.columns]
    return df.select(*declared, *[c for c in df.columns if c not in declared])


def tag_failures(firsts: DataFrame, max_tags: int = 8, min_len: int = 20, langs=C.DEFAULT_LANGUAGES,
                 unknown=C.UNKNOWN_LANGUAGES) -> DataFrame:
    """Add ``cleaned_text`` and ``fail_step``: the number of the first filter a post fails, else null.

    Steps 3 to 8: retweet, reply, hashtag spam, short raw text, language, short
    cleaned text.
    """
    stripped = strip_ws("text")
    cleaned = normalize_text("text")
    fail = (F.when(is_retweet(stripped), 3)
             .when(is_reply(stripped), 4)
             .when(hashtag_count("text") > max_tags, 5)
             .when(F.length(stripped) < min_len, 6)
             .when(~C.language_ok("lang", langs, unknown), 7)
             .when(F.length(F.col("cleaned_text")) < min_len, 8))
    return firsts.withColumn("cleaned_text", cleaned).withColumn("fail_step", fail)


@dataclass
class CleanResult:
    posts: DataFrame
    funnel: DataFrame
    tagged: DataFrame


def clean_posts(raw: DataFrame, threshold: float = D.DEFAULT_THRESHOLD, max_tags: int = 8,
                min_len: int = 20, langs=C.DEFAULT_LANGUAGES, unknown=C.UNKNOWN_LANGUAGES,
                profiles: DataFrame | None = None) -> CleanResult:
    """Filter, exact- and near-deduplicate raw posts and add ``cleaned_text``.

    Blank texts go first; the first capture of each exact text is kept; then each
    distinct text is tagged with the first filter it fails; the rest are
    near-deduplicated in seq order. Posts without a ``lang`` column get one, told from their
    text by language ``profiles``.
    """
    posts = conform_posts(raw)
    firsts = C.dedup_exact(C.drop_blank(posts))
    columns = posts.columns
    if "lang" not in columns:
        if profiles is None:
            raise ValueError("posts without a 'lang' column need language profiles")
        firsts = cut_lineage(firsts)
        detected = detect_language(firsts, profiles).withColumnRenamed("detected", "lang")
        firsts, columns = firsts.join(detected, "seq"), [*columns, "lang"]
    tagged = cut_lineage(tag_failures(firsts, max_tags, min_len, langs, unknown))
    candidates = tagged.where(F.col("fail_step").isNull())
    near = D.dedup_near(candidates.select("seq", "cleaned_text"), threshold=threshold)
    kept = near.where("survives").select("seq")
    survivors = candidates.join(kept, "seq", "left_semi").select(*columns, "cleaned_text")
    funnel = cleaning_funnel(posts, tagged, near)
    return CleanResult(survivors, funnel, tagged)


def cleaning_funnel(posts: DataFrame, tagged: DataFrame, near: DataFrame) -> DataFrame:
    """Rows left after load and after each of the nine steps, with the share retained."""
    fail = F.col("fail_step")
    counts = tagged.agg(
        F.coalesce(F.sum("n_copies"), F.lit(0)).alias("s1"),
        F.count(F.lit(1)).alias("s2"),
        *[F.count_if(fail.isNull() | (fail > k)).alias(f"s{k}") for k in range(3, 9)])
    loaded = posts.agg(F.count(F.lit(1)).alias("s0"))
    final = near.agg(F.count_if("survives").alias("s9"))
    wide = loaded.crossJoin(counts).crossJoin(final)
    stack = ", ".join(f"{i}, '{name}', CAST(s{i} AS BIGINT)" for i, name in enumerate(FUNNEL_STEPS))
    long = wide.selectExpr("s0 AS total", f"stack({len(FUNNEL_STEPS)}, {stack}) AS (step_no, step, posts)")
    return long.select(
        F.col("step_no").cast("int"), "step", "posts",
        F.when(F.col("total") > 0, F.col("posts") * 100.0 / F.col("total")).otherwise(F.lit(0.0)).alias("pct_retained"))


def report_funnel(funnel: DataFrame) -> list[tuple]:
    """Log the (ten-row) funnel and return it."""
    rows = [tuple(r) for r in funnel.orderBy("step_no").collect()]
    for step_no, step, n, pct in rows:
        log.info("cleaning step %d %-20s %8d posts (%.1f%%)", step_no, step, n, pct)
    return rows


def _clean_sql_ctes() -> str:
    from postscape.operators.dedup import GREEDY_SQL, pairs_sql
    from postscape.operators.sql_pieces import d_clean, d_hashtags, d_strip
    st = d_strip("text")
    return f"""
nb AS (SELECT * FROM raw_posts WHERE text IS NOT NULL AND length({st}) > 0),
firsts AS (SELECT nb.*, g.n_copies FROM nb JOIN
           (SELECT min(seq) AS seq, count(*) AS n_copies FROM nb GROUP BY text) g USING (seq)),
tagged AS (SELECT *, {d_clean('text')} AS cleaned_text,
  CASE WHEN starts_with({st}, 'RT @') THEN 3
       WHEN regexp_matches({st}, '^@[\\p{{L}}\\p{{N}}_]') THEN 4
       WHEN {d_hashtags('text')} > 8 THEN 5
       WHEN length({st}) < 20 THEN 6
       WHEN NOT (lang IS NULL OR lang IN ('en', 'hi', 'und')) THEN 7
       WHEN length({d_clean('text')}) < 20 THEN 8 END AS fail_step
  FROM firsts),
cand AS (SELECT * FROM tagged WHERE fail_step IS NULL),
src AS (SELECT seq, cleaned_text AS c FROM cand),
{pairs_sql('src')},
{GREEDY_SQL},
survivors AS (SELECT * FROM cand WHERE seq NOT IN (SELECT seq FROM dropped))"""


CLEAN_POSTS_SQL = f"""
WITH RECURSIVE {_clean_sql_ctes()}
SELECT seq, id, text, created_at, author, lang, captured_at, cleaned_text FROM survivors
"""

SELECT_POST_COLUMNS_SQL = f"""
WITH RECURSIVE {_clean_sql_ctes()}
SELECT seq, id, text, cleaned_text, created_at FROM survivors
"""

CLEANING_FUNNEL_SQL = f"""
WITH RECURSIVE {_clean_sql_ctes()},
counts AS (
  SELECT 0 AS step_no, 'load' AS step, (SELECT count(*) FROM raw_posts) AS posts
  UNION ALL SELECT 1, 'drop_blank', (SELECT count(*) FROM nb)
  UNION ALL SELECT 2, 'dedup_exact', (SELECT count(*) FROM tagged)
  UNION ALL SELECT 3, 'drop_retweets', (SELECT count(*) FROM tagged WHERE fail_step IS NULL OR fail_step > 3)
  UNION ALL SELECT 4, 'drop_replies', (SELECT count(*) FROM tagged WHERE fail_step IS NULL OR fail_step > 4)
  UNION ALL SELECT 5, 'drop_hashtag_spam', (SELECT count(*) FROM tagged WHERE fail_step IS NULL OR fail_step > 5)
  UNION ALL SELECT 6, 'drop_short', (SELECT count(*) FROM tagged WHERE fail_step IS NULL OR fail_step > 6)
  UNION ALL SELECT 7, 'keep_languages', (SELECT count(*) FROM tagged WHERE fail_step IS NULL OR fail_step > 7)
  UNION ALL SELECT 8, 'drop_short', (SELECT count(*) FROM tagged WHERE fail_step IS NULL)
  UNION ALL SELECT 9, 'dedup_near', (SELECT count(*) FROM survivors))
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(posts AS BIGINT) AS posts,
       CASE WHEN (SELECT count(*) FROM raw_posts) > 0
            THEN 100.0 * posts / (SELECT count(*) FROM raw_posts) ELSE 0.0 END AS pct_retained
FROM counts
"""


# ---- labelling -----------------------------------------------------------------

def name_clusters(posts: DataFrame, top: DataFrame | None = None, model=None,
                  n_keywords: int = 5, n_samples: int = 3, seed: int = 42) -> DataFrame:
    """(cluster_label, cluster_title): a short title per cluster from keywords and samples.

    ``model`` takes a pandas frame with cluster_label, keywords, samples and prompt
    and returns raw titles; without one, titles come from the top keywords.
    """
    from postscape.operators.keywords import cluster_keywords, keyword_lists, sample_per_cluster
    from postscape.operators.models import apply_model, keyword_titles
    from postscape.operators.topics import clean_title
    if top is None:
        top = cluster_keywords(posts)[2]
    kw = keyword_lists(top, posts, k=n_keywords).select("cluster_label", "keywords")
    samples = (sample_per_cluster(posts, n_samples, seed).groupBy("cluster_label")
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("sample_no", "cleaned_text"))),
                                lambda s: s["cleaned_text"]).alias("samples")))
    requests = kw.join(samples, "cluster_label", "left")
    if model is None:
        titled = keyword_titles(requests)
    else:
        prompt = F.concat(
            F.lit("Top keywords of a group of social media posts: "), F.array_join("keywords", ", "),
            F.lit("\nSample posts:\n"), F.array_join(F.transform("samples", lambda s: F.concat(F.lit("- "), s)), "\n"),
            F.lit("\nReply with only a 3 to 6 word name for the group, without final punctuation."))
        titled = apply_model(requests.withColumn("prompt", prompt), model, "raw_title", keep=("cluster_label",))
    return titled.select("cluster_label", clean_title(F.col("raw_title"), F.col("cluster_label")).alias("cluster_title"))


def label_clusters(posts: DataFrame, title_model=None, k: int = 8) -> DataFrame:
    """Every post with its cluster's keyword string and title.

    ``posts`` has seq, ord, cluster_label and cleaned_text.
    """
    from postscape.functions.distributed import join_small
    from postscape.operators.keywords import cluster_keywords
    _, _, top, lists = cluster_keywords(posts, k)
    titles = name_clusters(posts, top, title_model)
    info = lists.select("cluster_label", "ctfidf_keywords").join(titles, "cluster_label", "left")
    return join_small(posts, info, "cluster_label", "left")


# ---- places and export ---------------------------------------------------------

def report_coverage(located: DataFrame) -> dict:
    """Log and return the one-row geocoding coverage."""
    from postscape.operators.places import geo_coverage
    row = geo_coverage(located).first().asDict()
    log.info("geocoding coverage: %s", row)
    return row


SUMMARY_FIELDS = ["cluster_label", "cluster_title", "ctfidf_keywords", "total_posts", "geocoded_posts"]


def _summary_element():
    from pyspark.sql import types as T
    return T.StructType([T.StructField(c, T.LongType() if c.endswith("_posts") else T.StringType())
                         for c in SUMMARY_FIELDS])


SUMMARY_ELEMENT = _summary_element()

FEATURE_PROPERTIES = ["id", "text", "created_at", "cluster_label", "cluster_title", "ctfidf_keywords", "location_name"]


def _feature_properties_schema():
    from pyspark.sql import types as T
    return T.StructType([T.StructField(p, T.StringType()) for p in FEATURE_PROPERTIES]
                        + [T.StructField("umap_x", T.DoubleType()), T.StructField("umap_y", T.DoubleType())])


FEATURE_PROPERTIES_SCHEMA = _feature_properties_schema()


def write_summary(summary: DataFrame, path: str) -> str:
    """Write the ranked cluster summary as one JSON array, largest cluster first."""
    from postscape.sources.geojson import write_json_array
    return write_json_array(summary, path, ["rank"], SUMMARY_FIELDS)


@dataclass
class ExportResult:
    features: DataFrame
    documents: DataFrame
    summary: DataFrame
    geojson_path: str
    summary_path: str


def map_features(posts: DataFrame) -> DataFrame:
    """Feature rows for posts with both coordinates (the exported columns plus ord)."""
    from postscape.operators.export import point_features
    from postscape.operators.places import only_geocoded
    feats = point_features(only_geocoded(posts), FEATURE_PROPERTIES)
    return feats.select("seq", "ord", "geometry_type", "coordinates",
                        F.coalesce("id", F.lit("")).alias("id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("created_at", F.lit("")).alias("created_at"),
                        "cluster_label", "cluster_title", "ctfidf_keywords", "location_name",
                        "umap_x", "umap_y", "feature_json")


def export_map(posts: DataFrame, out_dir: str) -> ExportResult:
    """Write the GeoJSON features (in ord order) and the ranked cluster summary.

    ``posts`` carries ord, id, text, created_at, cluster_label, cluster_title,
    ctfidf_keywords, location_name, lat, lon and optional umap_x, umap_y.
    """
    from postscape.operators.export import cluster_summary
    from postscape.sources.geojson import write_geojson
    if "umap_x" not in posts.columns:
        posts = posts.withColumn("umap_x", F.lit(None).cast("double")).withColumn("umap_y", F.lit(None).cast("double"))
    posts = cut_lineage(posts)
    feats = cut_lineage(map_features(posts))
    geojson_path = f"{out_dir}/map.geojson"
    documents = cut_lineage(write_geojson(feats, geojson_path))
    summary = cut_lineage(cluster_summary(posts))
    summary_path = write_summary(summary, f"{out_dir}/clusters.json")
    written = documents.first()["n_features"]
    total = posts.count()
    log.info("map export: %d features written, %d posts left off the map", written, total - written)
    return ExportResult(feats.drop("ord"), documents, summary, geojson_path, summary_path)


def topic_map_summary(cleaned: DataFrame, topics: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per existing cluster: keywords, cleaned posts, mappable posts and the most named place.

    Keyword scores are computed over the cleaned posts that carry a label.
    """
    from postscape.operators.export import rank_clusters
    from postscape.operators.keywords import cluster_keywords
    from postscape.operators.places import geolocate
    from pyspark.sql import Window
    posts = cleaned.select("seq", "cleaned_text").join(topics.select("seq", "ord", "cluster_label"), "seq")
    posts = cut_lineage(posts)
    lists = cluster_keywords(posts)[3].select("cluster_label", "ctfidf_keywords")
    located = geolocate(posts, gazetteer)
    has_point = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    sizes = located.groupBy("cluster_label").agg(F.count(F.lit(1)).alias("total_posts"),
                                                 F.count_if(has_point).alias("geocoded_posts"))
    places = (located.where(F.col("location_name").isNotNull())
              .groupBy("cluster_label", "location_name").agg(F.count(F.lit(1)).alias("top_place_posts")))
    w = Window.partitionBy("cluster_label").orderBy(F.desc("top_place_posts"), "location_name")
    top_place = (places.withColumn("_r", F.row_number().over(w)).where("_r = 1")
                 .select("cluster_label", F.col("location_name").alias("top_place"), "top_place_posts"))
    out = rank_clusters(sizes).join(lists, "cluster_label", "left").join(top_place, "cluster_label", "left")
    return out.select("rank", "cluster_label", F.coalesce("ctfidf_keywords", F.lit("")).alias("ctfidf_keywords"),
                      "total_posts", "geocoded_posts", "top_place", "top_place_posts")
