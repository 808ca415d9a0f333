"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, and its decisions take
effect: bad and repeated documents and those with benchmark passages go, secrets are
masked, and the rest is packed into training sequences. ``run`` writes each stage's
result as Parquet in a new run folder and reads it back for the next.

Stages take null ids and texts, repeated rows, extra columns and empty tables. Null and
empty texts count as texts without words: no stage takes them for copies or benchmark text,
and they are packed as one end token. Rows repeated as a whole are copies of each other.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postscape.llm.decontaminate import drop_contaminated
from postscape.llm.packing import pack_documents
from postscape.llm.quality import judge_quality, train_quality
from postscape.llm.secret_scan import redact_secrets
from postscape.llm.similarity_join import drop_near_duplicates
from postscape.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop junk and toxic documents, judged by a classifier fitted on the labelled ones."""
    model = train_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judge_quality(docs, model).where("keep").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a notable share of benchmark text."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials inside texts; no document goes."""
    masked = redact_secrets(docs, new_run_dir(spark, "secret-ledger"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all remaining text in sequences of 4,096 tokens."""
    return pack_documents(docs)


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each), ("decontamination", keep_clean),
          ("secrets", mask_secrets), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    out = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
