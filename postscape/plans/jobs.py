"""Named jobs over a folder of Parquet tables: each takes (spark, tables_dir).

Every job reads whole tables and returns a DataFrame; jobs that store results
write them under a fresh folder of the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscape.operators import cleaning as C
from postscape.operators import dedup as D
from postscape.sources.tables import Tables


def _raw_nonnull(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).raw_posts.where(F.col("text").isNotNull())


def drop_blank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_blank(Tables(spark, tables_dir).raw_posts).select("seq", "text")


def drop_retweets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_retweets(Tables(spark, tables_dir).raw_posts).select("seq", "text")


def drop_replies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_replies(Tables(spark, tables_dir).raw_posts).select("seq", "text")


def drop_hashtag_spam_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_hashtag_spam(Tables(spark, tables_dir).raw_posts).select("seq", "n_hashtags")


def drop_short_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.drop_short(Tables(spark, tables_dir).raw_posts).select("seq", "n_chars")


def keep_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.keep_languages(Tables(spark, tables_dir).raw_posts).select("seq", "lang")


def normalize_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.add_cleaned_text(_raw_nonnull(spark, tables_dir)).select("seq", "cleaned_text")


def dedup_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dedup_exact(Tables(spark, tables_dir).raw_posts.select("seq", "text"))


def jaccard_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = C.add_cleaned_text(_raw_nonnull(spark, tables_dir)).select("seq", "cleaned_text")
    return D.jaccard_pairs(posts)


def dedup_near_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = C.add_cleaned_text(_raw_nonnull(spark, tables_dir)).select("seq", "cleaned_text")
    return D.dedup_near(posts)


def near_dedup_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = C.add_cleaned_text(_raw_nonnull(spark, tables_dir)).select("seq", "cleaned_text")
    return D.near_dedup_approx(posts)


def load_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.plans.stages import conform_posts
    return conform_posts(Tables(spark, tables_dir).raw_posts)


def _store_cleaned(spark: SparkSession, result, label: str) -> DataFrame:
    """Store a cleaned table and its funnel, report the funnel, and return the stored table."""
    from postscape.plans.stages import report_funnel
    from postscape.session import new_run_dir
    from postscape.sources.stage_store import read_stage, write_stage
    out = new_run_dir(spark, label)
    write_stage(result.posts, f"{out}/cleaned")
    write_stage(result.funnel, f"{out}/funnel")
    report_funnel(read_stage(spark, f"{out}/funnel"))
    return read_stage(spark, f"{out}/cleaned")


def clean_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw posts, store the cleaned table and its funnel, return the stored table."""
    from postscape.plans.stages import clean_posts
    return _store_cleaned(spark, clean_posts(Tables(spark, tables_dir).raw_posts), "clean_posts")


def clean_untagged_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts of which only the text is known; their language is told from the text."""
    from postscape.operators.language import train_language_profiles
    from postscape.plans.stages import clean_posts
    t = Tables(spark, tables_dir)
    result = clean_posts(t.raw_posts.select("seq", "text"), profiles=train_language_profiles(t.lang_samples))
    return _store_cleaned(spark, result, "clean_untagged_posts").select(
        "seq", "id", "text", "created_at", "cleaned_text", F.col("lang").alias("detected"))


def cleaning_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.plans.stages import clean_posts
    return clean_posts(Tables(spark, tables_dir).raw_posts).funnel


def select_post_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.plans.stages import clean_posts
    return C.select_post_columns(clean_posts(Tables(spark, tables_dir).raw_posts).posts)


def store_stage_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.session import new_run_dir
    from postscape.sources.stage_store import read_stage, write_stage
    from postscape.sources.tables import RAW_POSTS
    raw = Tables(spark, tables_dir).raw_posts
    path = f"{new_run_dir(spark, 'store_stage_table')}/raw_posts"
    write_stage(raw, path)
    write_stage(raw, path)
    return read_stage(spark, path, RAW_POSTS)


def store_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.session import new_run_dir
    from postscape.sources.stage_store import read_vectors, write_vectors
    path = f"{new_run_dir(spark, 'store_vectors')}/vectors"
    write_vectors(Tables(spark, tables_dir).post_vectors, path)
    return read_vectors(spark, path).withColumn("dim", F.size("embedding").cast("int"))


# ---- keywords ------------------------------------------------------------------

def _topic_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """post_topics joined to raw_posts on seq, with cleaned_text ('' for null text)."""
    from postscape.functions.distributed import cut_lineage
    t = Tables(spark, tables_dir)
    posts = t.post_topics.join(t.raw_posts, "seq", "left")
    return cut_lineage(posts.withColumn("cleaned_text", F.coalesce(C.normalize_text("text"), F.lit(""))))


def tokenize_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.keywords import tokenize
    return tokenize(C.add_cleaned_text(_raw_nonnull(spark, tables_dir)))


def _keywords(spark, tables_dir):
    from postscape.operators.keywords import cluster_keywords
    return cluster_keywords(_topic_posts(spark, tables_dir).select("seq", "ord", "cluster_label", "cleaned_text"))


def class_term_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keywords(spark, tables_dir)[0]


def term_class_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.keywords import term_class_frequency
    return term_class_frequency(_keywords(spark, tables_dir)[0])


def ctfidf_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keywords(spark, tables_dir)[1].select("cluster_label", "term", "score")


def top_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keywords(spark, tables_dir)[2]


def attach_cluster_info_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.keywords import attach_cluster_info
    lists = _keywords(spark, tables_dir)[3].select("cluster_label", "ctfidf_keywords")
    topics = Tables(spark, tables_dir).post_topics.select("seq", "cluster_label")
    return attach_cluster_info(topics, lists).select("seq", "cluster_label", "ctfidf_keywords")


def sample_per_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.keywords import sample_per_cluster
    return sample_per_cluster(_topic_posts(spark, tables_dir))


def name_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.plans.stages import name_clusters
    posts = _topic_posts(spark, tables_dir).select("seq", "ord", "cluster_label", "cleaned_text")
    return name_clusters(posts)


def label_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.plans.stages import label_clusters
    from postscape.session import new_run_dir
    from postscape.sources.stage_store import read_stage, write_stage
    posts = _topic_posts(spark, tables_dir).select("seq", "ord", "cluster_label", "cleaned_text")
    path = f"{new_run_dir(spark, 'label_clusters')}/labelled"
    write_stage(label_clusters(posts), path)
    return read_stage(spark, path).select("seq", "cluster_label", "ctfidf_keywords", "cluster_title")


# ---- places --------------------------------------------------------------------

def _cleaned_raw(spark, tables_dir):
    """Posts with text and their cleaned_text, stored once for the jobs that read them twice."""
    from postscape.functions.distributed import cut_lineage
    return cut_lineage(C.add_cleaned_text(_raw_nonnull(spark, tables_dir)))


def extract_places_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.places import extract_places
    return extract_places(_cleaned_raw(spark, tables_dir), Tables(spark, tables_dir).gazetteer)


def geocode_places_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.places import extract_places, geocode_places
    gaz = Tables(spark, tables_dir).gazetteer
    return geocode_places(extract_places(_cleaned_raw(spark, tables_dir), gaz), gaz)


def _geolocated(spark, tables_dir):
    from postscape.operators.places import geolocate
    return geolocate(_cleaned_raw(spark, tables_dir).select("seq", "cleaned_text"),
                     Tables(spark, tables_dir).gazetteer)


def geolocate_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geolocate every post, store the table, log the coverage, return the stored table."""
    from postscape.plans.stages import report_coverage
    from postscape.session import new_run_dir
    from postscape.sources.stage_store import read_stage, write_stage
    path = f"{new_run_dir(spark, 'geolocate_posts')}/geolocated"
    write_stage(_geolocated(spark, tables_dir).select("seq", "cleaned_text", "location_name", "lat", "lon"), path)
    stored = read_stage(spark, path)
    report_coverage(stored)
    return stored


def geo_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.places import geo_coverage
    return geo_coverage(_geolocated(spark, tables_dir))


def only_geocoded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.places import only_geocoded
    return only_geocoded(_geolocated(spark, tables_dir)).select("seq", "location_name", "lat", "lon")


def place_mentions_by_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.places import place_mentions_by_cluster
    located = Tables(spark, tables_dir).post_topics.join(_geolocated(spark, tables_dir), "seq")
    return place_mentions_by_cluster(located)


# ---- topics --------------------------------------------------------------------

def distinct_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.topics import distinct_labels
    return distinct_labels(Tables(spark, tables_dir).post_topics)


def dense_cluster_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.topics import dense_cluster_ids
    return dense_cluster_ids(Tables(spark, tables_dir).post_topics).select("seq", "cluster_label", "cluster_id")


def assign_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.topics import assign_batches
    return assign_batches(Tables(spark, tables_dir).post_topics)


def extract_assignments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.topics import extract_assignments
    return extract_assignments(Tables(spark, tables_dir).topic_replies)


def normalize_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.topics import extract_assignments, normalize_label
    names = extract_assignments(Tables(spark, tables_dir).topic_replies).select(F.col("name").alias("raw_label")).distinct()
    return names.select("raw_label", normalize_label(F.col("raw_label")).alias("label"))


def clean_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.topics import clean_title, extract_assignments, normalize_label
    names = extract_assignments(Tables(spark, tables_dir).topic_replies).select(F.col("name").alias("raw_title"))
    pairs = names.select("raw_title", normalize_label(F.col("raw_title")).alias("label")).distinct()
    return pairs.select("raw_title", "label", clean_title(F.col("raw_title"), F.col("label")).alias("title"))


def _attached(spark, tables_dir):
    from postscape.operators.topics import attach_assignments, extract_assignments
    t = Tables(spark, tables_dir)
    return attach_assignments(t.topic_batches, extract_assignments(t.topic_replies))


def attach_assignments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _attached(spark, tables_dir)


def merge_similar_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.topics import label_first_ord, merge_similar_labels
    labels = label_first_ord(_attached(spark, tables_dir), Tables(spark, tables_dir).post_topics)
    return merge_similar_labels(labels)


def extract_label_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.topics import extract_label_map
    return extract_label_map(Tables(spark, tables_dir).theme_replies)


def _themed(spark, tables_dir):
    from postscape.operators.topics import apply_label_map, combined_label_map, extract_label_map
    t = Tables(spark, tables_dir)
    return apply_label_map(t.post_topics, combined_label_map(extract_label_map(t.theme_replies)))


def apply_label_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _themed(spark, tables_dir).select("seq", "cluster_label", "theme")


def cluster_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.topics import theme_sizes
    return theme_sizes(_themed(spark, tables_dir))


def batch_prompts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.topics import batch_prompts, known_labels
    t = Tables(spark, tables_dir)
    texts = C.add_cleaned_text(t.raw_posts).select("seq", "cleaned_text")
    return batch_prompts(t.topic_batches, texts, known_labels(t.post_topics))


# ---- export --------------------------------------------------------------------

def rank_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.export import cluster_sizes, rank_clusters
    return rank_clusters(cluster_sizes(Tables(spark, tables_dir).post_topics)).select("cluster_label", "total_posts", "rank")


def point_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.export import point_features
    from postscape.operators.places import only_geocoded
    t = Tables(spark, tables_dir)
    located = only_geocoded(_geolocated(spark, tables_dir)).select("seq", "location_name", "lat", "lon")
    posts = (located.join(t.raw_posts.select("seq", "id", "text", "created_at"), "seq")
             .join(t.post_layout, "seq", "left"))
    feats = point_features(posts, ["id", "text", "created_at", "location_name"])
    return feats.select("seq", "coordinates", F.coalesce("id", F.lit("")).alias("id"),
                        F.coalesce("created_at", F.lit("")).alias("created_at"),
                        "location_name", "umap_x", "umap_y", "feature_json")


def _labelled_geolocated(spark, tables_dir):
    """post_topics posts with keywords, title, place and point."""
    from postscape.operators.places import geolocate
    from postscape.plans.stages import label_clusters
    t = Tables(spark, tables_dir)
    posts = _topic_posts(spark, tables_dir)
    labelled = label_clusters(posts.select("seq", "ord", "cluster_label", "cleaned_text")).drop("cluster_label", "ord", "cleaned_text")
    located = geolocate(posts, t.gazetteer)
    return located.join(labelled, "seq")


def _exported(spark, tables_dir, label):
    """The map and summary of all labelled posts with their layout, written to a fresh folder."""
    from postscape.plans.stages import export_map
    from postscape.session import new_run_dir
    posts = _labelled_geolocated(spark, tables_dir).join(Tables(spark, tables_dir).post_layout, "seq", "left")
    return export_map(posts, new_run_dir(spark, label))


def cluster_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.export import cluster_summary
    return cluster_summary(_labelled_geolocated(spark, tables_dir))


def write_cluster_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.plans.stages import SUMMARY_ELEMENT, write_summary
    from postscape.session import new_run_dir
    from postscape.sources.geojson import read_json_array
    from postscape.operators.export import cluster_summary
    path = f"{new_run_dir(spark, 'cluster_summary')}/clusters.json"
    write_summary(cluster_summary(_labelled_geolocated(spark, tables_dir)), path)
    return read_json_array(spark, path, SUMMARY_ELEMENT)


def export_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _exported(spark, tables_dir, "export_map").features


def write_geojson_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _exported(spark, tables_dir, "write_geojson").documents


def topic_map_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.plans.stages import clean_posts, topic_map_summary
    t = Tables(spark, tables_dir)
    cleaned = clean_posts(t.raw_posts).posts
    return topic_map_summary(cleaned, t.post_topics, t.gazetteer)


# ---- vectors and language ------------------------------------------------------

def l2_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.vectors import l2_normalize
    return l2_normalize(Tables(spark, tables_dir).post_vectors)


def attach_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.vectors import attach_by_key
    from postscape.sources.stage_store import distinct_vectors
    t = Tables(spark, tables_dir)
    posts = t.post_topics.select("seq", "cluster_label")
    return attach_by_key(attach_by_key(posts, distinct_vectors(t.post_vectors)), t.post_layout)


def cosine_neighbors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.vectors import cosine_neighbors
    return cosine_neighbors(Tables(spark, tables_dir).post_vectors)


def cosine_neighbors_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.vector_tree import cosine_neighbors_approx
    return cosine_neighbors_approx(Tables(spark, tables_dir).post_vectors)


def similar_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An order of all posts with a vector in which similar posts are near each other."""
    from postscape.operators.vector_tree import similar_order
    return similar_order(Tables(spark, tables_dir).post_vectors)


def batch_similar_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of 15 similar posts, ready to be labelled together."""
    from postscape.operators.vector_tree import batch_similar_posts
    return batch_similar_posts(Tables(spark, tables_dir).post_vectors)


def train_language_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.language import train_language_profiles
    return train_language_profiles(Tables(spark, tables_dir).lang_samples)


def detect_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.language import detect_language, train_language_profiles
    t = Tables(spark, tables_dir)
    return detect_language(t.raw_posts, train_language_profiles(t.lang_samples))


# ---- embeddings and topics -----------------------------------------------------

def _cleaned_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned post table, stored once for the stages that read it several times."""
    from postscape.functions.distributed import cut_lineage
    from postscape.plans.stages import clean_posts
    return cut_lineage(clean_posts(Tables(spark, tables_dir).raw_posts).posts)


def embed_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.embedding import embed_texts
    return embed_texts(_cleaned_raw(spark, tables_dir).select("seq", "cleaned_text"))


def embed_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed every cleaned post, store the vectors keyed by seq and return them."""
    from postscape.plans.topic_stages import embed_posts
    from postscape.session import new_run_dir
    from postscape.sources.stage_store import read_vectors, write_vectors
    path = f"{new_run_dir(spark, 'embed_posts')}/vectors"
    write_vectors(embed_posts(_cleaned_posts(spark, tables_dir)), path)
    return read_vectors(spark, path).withColumn("dim", F.size("embedding").cast("int"))


def assign_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.taxonomy import assign_topics
    t = Tables(spark, tables_dir)
    texts = C.add_cleaned_text(t.raw_posts).select("seq", "cleaned_text")
    return assign_topics(t.topic_batches, texts)


def _topic_labels(spark, tables_dir):
    from postscape.operators.topics import distinct_labels
    return distinct_labels(Tables(spark, tables_dir).post_topics).select(
        F.col("cluster_label").alias("label"), "first_ord", "n_posts")


def consolidate_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators import models as M
    from postscape.operators.taxonomy import consolidate_labels, model_replies
    labels = _topic_labels(spark, tables_dir)
    mapping = consolidate_labels(labels, model_replies(M.shared_word_consolidator))
    return labels.join(mapping, "label").select(F.col("label").alias("cluster_label"), "theme", "first_ord", "n_posts")


def consolidate_in_chunks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Themes of all raw labels from the stored replies to two levels of requests."""
    from postscape.operators.taxonomy import themes_from_replies
    t = Tables(spark, tables_dir)
    return themes_from_replies(t.raw_labels, t.chunk_replies, t.final_replies)


def cluster_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the cleaned posts that have a stored vector, store the table and return it."""
    from postscape.plans.topic_stages import cluster_posts
    from postscape.session import new_run_dir
    from postscape.sources.stage_store import read_stage, write_stage
    cleaned = _cleaned_posts(spark, tables_dir)
    result = cluster_posts(cleaned.select("seq", "cleaned_text"), Tables(spark, tables_dir).post_vectors)
    path = f"{new_run_dir(spark, 'cluster_posts')}/clustered"
    write_stage(result.posts, path)
    return read_stage(spark, path)


# ---- layout --------------------------------------------------------------------

def project_2d_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from postscape.operators.layout import project_2d
    return project_2d(Tables(spark, tables_dir).post_vectors)


def layout_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay out every post with a vector, store the layout table and return it."""
    from postscape.operators.layout import project_2d
    from postscape.operators.vectors import attach_by_key
    from postscape.session import new_run_dir
    from postscape.sources.stage_store import distinct_vectors, read_stage, write_stage
    vectors = Tables(spark, tables_dir).post_vectors
    posts = distinct_vectors(vectors).select("seq")
    path = f"{new_run_dir(spark, 'layout_posts')}/layout"
    write_stage(attach_by_key(posts, project_2d(vectors)), path)
    return read_stage(spark, path)


# ---- whole pipeline ------------------------------------------------------------

def run_all_stages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stage from raw posts with the offline models; return the ranked summary."""
    from postscape.plans.pipeline import run_pipeline
    from postscape.session import new_run_dir
    t = Tables(spark, tables_dir)
    run = run_pipeline(spark, new_run_dir(spark, "pipeline"), t.raw_posts, t.gazetteer)
    return run.table("summary")


def labelled_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """post_topics with each cluster's keywords and title, computed once over the whole table."""
    from postscape.plans.stages import label_clusters
    posts = _topic_posts(spark, tables_dir).select("seq", "ord", "cluster_label", "cleaned_text")
    return label_clusters(posts).select("seq", "ord", "cluster_label", "ctfidf_keywords", "cluster_title")


def cluster_coherence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tightly each topic's posts sit around their centroid in vector space."""
    from postscape.operators.vectors import cluster_coherence
    t = Tables(spark, tables_dir)
    return cluster_coherence(t.post_topics, t.post_vectors)


# ---- topics in time, in space and against their vectors ---------------------------

def topic_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per topic and day, with this week against the week before."""
    from postscape.operators.topic_history import topic_trends
    t = Tables(spark, tables_dir)
    return topic_trends(t.post_topics.join(t.raw_posts.select("seq", "captured_at"), "seq"))


def carry_cluster_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for the topics of a new labelling run that continue those of the stored one."""
    from postscape.functions.distributed import cut_lineage
    from postscape.operators.topic_history import carry_cluster_ids
    from postscape.operators.topics import dense_cluster_ids, label_first_ord, merge_similar_labels
    topics = Tables(spark, tables_dir).post_topics
    named = cut_lineage(_attached(spark, tables_dir).select("seq", "label"))
    merged = merge_similar_labels(label_first_ord(named, topics)).select("label", "merged")
    new = named.join(merged, "label").select("seq", F.col("merged").alias("label"))
    return carry_cluster_ids(dense_cluster_ids(topics), new)


def repost_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, by how many authors and for how long each distinct text was posted."""
    from postscape.operators.topic_history import repost_spread
    return repost_spread(_raw_nonnull(spark, tables_dir), dedup_near_job(spark, tables_dir))


def rescue_miscellaneous_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic that each post without one resembles most."""
    from postscape.operators.topic_vectors import rescue_miscellaneous
    t = Tables(spark, tables_dir)
    return rescue_miscellaneous(t.post_topics, t.post_vectors)


def suspect_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose neighbours mostly carry one other label."""
    from postscape.operators.topic_vectors import suspect_labels
    t = Tables(spark, tables_dir)
    return suspect_labels(t.post_topics, t.post_vectors)


def map_tiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count mapped posts per tile and zoom level, store the tile table and return it."""
    from postscape.operators.map_tiles import map_tiles
    from postscape.session import new_run_dir
    from postscape.sources.stage_store import read_stage, write_stage
    located = _geolocated(spark, tables_dir).select("seq", "location_name", "lat", "lon")
    path = f"{new_run_dir(spark, 'map_tiles')}/tiles"
    write_stage(map_tiles(Tables(spark, tables_dir).post_topics.join(located, "seq")), path)
    return read_stage(spark, path)
