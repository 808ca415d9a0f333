"""The operators applied to whole tables of a folder, one function per job.

The folder holds Parquet tables: documents (doc_id, text, lang, source), labels (doc_id,
quality, toxic), benchmark (item_id, text), pages (page_id, url, html) and embeddings
(vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscape.llm.ann_search import search_nearest
from postscape.llm.bpe import decode_texts, default_vocabulary, encode_texts
from postscape.llm.decontaminate import find_contamination
from postscape.llm.divergence import source_divergences
from postscape.llm.language_id import identify_languages, train_languages
from postscape.llm.packing import pack_documents
from postscape.llm.quality import judge_quality, train_quality
from postscape.llm.secret_scan import BASE_RULES, scan_history, spans_text
from postscape.llm.similarity_join import near_duplicate_classes
from postscape.llm.url_filter import SiteRule, judge_urls
from postscape.llm.warc import read_archives, write_archives
from postscape.session import new_run_dir

SITE_RULES = (
    SiteRule("com", "/", "allow"),
    SiteRule("example.com", "/en/", "block"),
    SiteRule("www.example.com", "/en/", "allow"),
    SiteRule("net", "/es/", "block"),
    SiteRule("net", "/fr/", "block"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC with revisits for repeated payloads, and read them back."""
    out = new_run_dir(spark, "warc")
    write_archives(table(spark, tables_dir, "pages"), out)
    return read_archives(spark, out).drop("payload")


def judge_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES).drop("url")


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"))


def scan_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find credentials in every document, starting from an empty ledger."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_history(documents, new_run_dir(spark, "secret-ledger"))
    base = tuple(r.kind for r in BASE_RULES)

    def count(kind):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in base],
                        F.sha2(spans_text(F.col("findings"), base), 256).alias("base_sha256"),
                        spans_text(F.col("findings")).alias("spans"))


def decontaminate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of every document's words that come from benchmark items."""
    return find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop(
        "items", "text_key")


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is never learned from."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "fold", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3)
    model = train_languages(documents.where("fold <> 1"))
    held_out = F.coalesce(F.col("fold") == 1, F.lit(False)).alias("held_out")
    return identify_languages(documents.select("doc_id", "text", held_out), model).drop("text")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicate_classes(table(spark, tables_dir, "documents")).drop("text_key")


def judge_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of junk and of toxic language for every document, and whether to keep it."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality(documents, table(spark, tables_dir, "labels"))
    return judge_quality(documents, model).drop("text")


def search_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return search_nearest(vectors, vectors.where("vec_id % 20 = 0"))


def source_divergences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each source."""
    return source_divergences(table(spark, tables_dir, "documents"))


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    encoded = encode_texts(table(spark, tables_dir, "documents"), default_vocabulary())
    decoded = decode_texts(encoded, default_vocabulary())
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    runs = found.withColumn("longest", longest).select(
        "*", (-F.col("longest.col2")).alias("start"), F.col("longest.length"), (-F.col("longest.col3")).alias("period"))
    return runs.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
