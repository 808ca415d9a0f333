"""Stage tables and keyed vector tables on shared storage.

Every stage writes its table so that a later stage can start from it alone.
Parquet keeps types, nulls, empty strings and white space exactly; CSV is
available for interchange and is written with options that keep the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# An empty string is written as a quoted "" so that it reads back apart from a null,
# which is written as nothing.
_CSV_WRITE = {**_CSV_OPTIONS, "emptyValue": '""'}
# On reading, a quoted "" becomes this mark (a value no post consists of) and then "".
_EMPTY_MARK = "\u0000"
_CSV_READ = {**_CSV_OPTIONS, "emptyValue": _EMPTY_MARK}


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a stage table, replacing an earlier table at ``path``."""
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**_CSV_WRITE).csv(path)
    else:
        raise ValueError(f"unsupported stage format: {fmt}")
    return path


def read_stage(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a stored stage table; CSV needs its declared ``schema``."""
    if fmt == "parquet":
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    if fmt == "csv":
        if schema is None:
            raise ValueError("a CSV stage table needs its declared schema")
        df = spark.read.schema(schema).options(**_CSV_READ).csv(path)
        return df.select(*[F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                           if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])
    raise ValueError(f"unsupported stage format: {fmt}")


VECTOR_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row per seq; rows written twice for one seq are identical copies."""
    return vectors.groupBy("seq").agg(F.first("embedding").alias("embedding"))


def write_vectors(vectors: DataFrame, path: str) -> str:
    """Store embeddings keyed by post (seq), once per post, float32 unchanged."""
    distinct_vectors(vectors).select(
        F.col("seq").cast("long"), F.col("embedding").cast("array<float>")
    ).write.mode("overwrite").parquet(path)
    return path


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VECTOR_SCHEMA).parquet(path)
