"""Place mentions and their points, from a gazetteer table.

A mention is a run of whole words of ``cleaned_text`` equal to a gazetteer name.
The first mention counts: the one starting at the earliest word, the longest of
those. Each distinct name resolves once, to its most important row (ties to the
lowest place_id); a name whose row has no point stays, with null coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postscape.functions.distributed import join_small


def gazetteer_names(gazetteer: DataFrame) -> DataFrame:
    """Distinct names with their word counts."""
    return (gazetteer.select("name").distinct()
            .withColumn("n_words", F.size(F.split("name", " "))))


def _grams(words, n: int):
    size = F.size(words)
    grams = F.transform(F.sequence(F.lit(0), F.greatest(size - n, F.lit(0))),
                        lambda i: F.struct(i.alias("pos"), F.lit(n).alias("len"),
                                           F.array_join(F.slice(words, i + 1, n), " ").alias("gram")))
    return F.when(size >= n, grams).otherwise(F.array())


def extract_places(posts: DataFrame, gazetteer: DataFrame, text_col: str = "cleaned_text") -> DataFrame:
    """(seq, location_name, word_pos) for posts that mention a gazetteer name.

    Word n-grams up to the longest name are probed against the name table (a
    broadcast once its size is checked); only matches are shuffled to pick the
    first mention per post.
    """
    names = gazetteer_names(gazetteer)
    max_words = names.agg(F.max("n_words")).first()[0] or 0
    if max_words == 0:
        return posts.sparkSession.createDataFrame([], "seq bigint, location_name string, word_pos int")
    # Split once into a column, so the n-gram lambdas read the array instead of re-splitting.
    split = posts.where(F.col(text_col).isNotNull() & (F.col(text_col) != "")).select(
        "seq", F.split(F.col(text_col), " ").alias("_words"))
    arrays = [_grams(F.col("_words"), n) for n in range(1, max_words + 1)]
    grams = split.select("seq", F.explode(F.concat(*arrays) if len(arrays) > 1 else arrays[0]).alias("g"))
    hits = join_small(grams.select("seq", "g.pos", "g.len", F.col("g.gram").alias("name")),
                      names.select("name"), "name")
    best = hits.groupBy("seq").agg(F.min_by(F.struct("name", "pos"), F.struct("pos", -F.col("len"))).alias("m"))
    return best.select("seq", F.col("m.name").alias("location_name"), F.col("m.pos").cast("int").alias("word_pos"))


def resolve_names(gazetteer: DataFrame) -> DataFrame:
    """One row per gazetteer name: the highest importance, ties to the lowest place_id."""
    best = gazetteer.groupBy("name").agg(
        F.min_by(F.struct("place_id", "lat", "lon"), F.struct(-F.col("importance"), F.col("place_id"))).alias("b"))
    return best.select(F.col("name").alias("location_name"), "b.place_id", "b.lat", "b.lon")


def geocode_places(mentions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(location_name, place_id, lat, lon, n_posts) per distinct mentioned name."""
    counts = mentions.groupBy("location_name").agg(F.count(F.lit(1)).alias("n_posts"))
    return join_small(counts, resolve_names(gazetteer), "location_name", "left").select(
        "location_name", "place_id", "lat", "lon", "n_posts")


def geolocate(posts: DataFrame, gazetteer: DataFrame, text_col: str = "cleaned_text") -> DataFrame:
    """Add location_name, lat and lon to every post (null when nothing was found)."""
    mentions = extract_places(posts, gazetteer, text_col).select("seq", "location_name")
    located = posts.join(mentions, "seq", "left")
    return join_small(located, resolve_names(gazetteer).drop("place_id"), "location_name", "left")


def only_geocoded(df: DataFrame) -> DataFrame:
    """Rows with both coordinates; 0.0 is a valid coordinate."""
    return df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def geo_coverage(located: DataFrame) -> DataFrame:
    """One row: total, with_place, geocoded, distinct_places, lookups_saved, off_map."""
    has_point = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    agg = located.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("location_name").alias("with_place"),
        F.count_if(has_point).alias("geocoded"),
        F.count_distinct("location_name").alias("distinct_places"))
    return agg.select(
        "total", "with_place", "geocoded", "distinct_places",
        (F.col("with_place") - F.col("distinct_places")).alias("lookups_saved"),
        (F.col("total") - F.col("geocoded")).alias("off_map"))


def place_mentions_by_cluster(located: DataFrame, label_col: str = "cluster_label") -> DataFrame:
    """(cluster_label, location_name, n_posts, geocoded, share) for posts naming a place."""
    named = located.where(F.col("location_name").isNotNull())
    per = named.groupBy(label_col, "location_name").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.max(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("geocoded"))
    totals = per.groupBy(label_col).agg(F.sum("n_posts").alias("_named"))
    return (per.join(totals, label_col)
            .select(label_col, "location_name", "n_posts", "geocoded",
                    (F.col("n_posts") / F.col("_named")).alias("share")))


def _places_sql_ctes() -> str:
    """DuckDB CTEs ``located`` (seq, cleaned_text, location_name, place_id, lat, lon) and helpers."""
    from postscape.operators.sql_pieces import d_clean
    return f"""
src AS (SELECT seq, {d_clean('text')} AS cleaned_text FROM raw_posts WHERE text IS NOT NULL),
w AS (SELECT seq, string_split(cleaned_text, ' ') AS ws FROM src WHERE cleaned_text <> ''),
names AS (SELECT DISTINCT name, len(string_split(name, ' ')) AS k FROM gazetteer),
ks AS (SELECT DISTINCT k FROM names),
g AS (SELECT seq, k, unnest(range(0, greatest(len(ws) - k + 1, 0))) AS pos, ws FROM w CROSS JOIN ks),
grams AS (SELECT seq, k, pos, array_to_string(ws[pos + 1:pos + k], ' ') AS gram FROM g),
hits AS (SELECT grams.* FROM grams JOIN names ON grams.gram = names.name AND grams.k = names.k),
mentions AS (SELECT seq, arg_min(gram, pos * 1000 - k) AS location_name,
                    CAST(min(pos) AS INTEGER) AS word_pos FROM hits GROUP BY seq),
resolved AS (SELECT name AS location_name, place_id, lat, lon FROM (
               SELECT *, row_number() OVER (PARTITION BY name ORDER BY importance DESC, place_id) AS r
               FROM gazetteer) WHERE r = 1),
located AS (SELECT src.seq, src.cleaned_text, m.location_name, r.place_id, r.lat, r.lon
            FROM src LEFT JOIN mentions m USING (seq) LEFT JOIN resolved r USING (location_name))"""


EXTRACT_PLACES_SQL = f"WITH {_places_sql_ctes()}\nSELECT seq, location_name, word_pos FROM mentions"

GEOCODE_PLACES_SQL = f"""WITH {_places_sql_ctes()}
SELECT location_name, any_value(place_id) AS place_id, any_value(lat) AS lat, any_value(lon) AS lon,
       count(*) AS n_posts
FROM located WHERE location_name IS NOT NULL GROUP BY location_name"""

GEOLOCATE_POSTS_SQL = f"WITH {_places_sql_ctes()}\nSELECT seq, cleaned_text, location_name, lat, lon FROM located"

GEO_COVERAGE_SQL = f"""WITH {_places_sql_ctes()}
SELECT count(*) AS total, count(location_name) AS with_place,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS geocoded,
       count(DISTINCT location_name) AS distinct_places,
       count(location_name) - count(DISTINCT location_name) AS lookups_saved,
       count(*) - count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS off_map
FROM located"""

ONLY_GEOCODED_SQL = f"""WITH {_places_sql_ctes()}
SELECT seq, location_name, lat, lon FROM located WHERE lat IS NOT NULL AND lon IS NOT NULL"""

PLACE_MENTIONS_BY_CLUSTER_SQL = f"""WITH {_places_sql_ctes()},
per AS (SELECT t.cluster_label, l.location_name, count(*) AS n_posts,
               bool_or(l.lat IS NOT NULL AND l.lon IS NOT NULL) AS geocoded
        FROM post_topics t JOIN located l USING (seq) WHERE l.location_name IS NOT NULL
        GROUP BY t.cluster_label, l.location_name)
SELECT cluster_label, location_name, n_posts, geocoded,
       n_posts * 1.0 / sum(n_posts) OVER (PARTITION BY cluster_label) AS share FROM per"""
