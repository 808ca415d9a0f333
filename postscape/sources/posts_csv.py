"""Posts from CSV files: quoted newlines, doubled quotes, every column as text.

A CSV file with quoted newlines cannot be split, so each file is read whole by one
task and a table gets its parallelism from having many files. ``seq``, the input
order, is the row's position in the files taken in path order: a file's rows are
numbered from the per-partition row ids, and files are offset by the sizes of the
files before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postscape.functions.distributed import cut_lineage, gapless_rank, join_small

# Cell values read as missing, as common CSV tools write them.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A")

_CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header of the files (the first line; every value is text)."""
    first = spark.read.options(**_CSV_READ).csv(path).columns
    return list(first)


def read_posts(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read post CSV files at ``path`` with every column as a string, plus ``seq``.

    Null tokens become SQL NULL. ``columns`` names the expected header; by default it
    is taken from the files. Nothing is inferred but the names.
    """
    names = columns or _header(spark, path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
    raw = (spark.read.schema(schema).options(**_CSV_READ).csv(path)
           .withColumn("_file", F.input_file_name())
           .withColumn("_row", F.monotonically_increasing_id()))
    # Row ids are fixed once by storing the parsed rows; every later step reads them back.
    nulled = cut_lineage(raw.select(
        *[F.when(F.col(f"`{c}`").isin(*NULL_TOKENS), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in names],
        "_file", "_row"))
    # One row per file: its first row id and its number in path order (files are few).
    files = nulled.groupBy("_file").agg(F.min("_row").alias("_start"))
    files = files.withColumn("_file_no", (F.row_number().over(Window.orderBy("_file")) - 1).cast("long"))
    keyed = join_small(nulled, files, "_file")
    keyed = keyed.withColumn("_key", F.col("_file_no") * F.lit(1 << 33) + (F.col("_row") - F.col("_start")))
    return gapless_rank(keyed, "_key", "seq").select("seq", *names)
