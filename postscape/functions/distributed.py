"""Small distributed helpers: checked broadcasts, gapless ranks and lineage cuts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup side, in rows, that a join may broadcast after counting it.
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` only once a count proves it fits.

    Above the bound the join is left to the planner (shuffle hash or sort-merge).
    """
    n = small.count()
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def gapless_rank(df: DataFrame, order_col: str, out_col: str = "rank0",
                 n_buckets: int | None = None) -> DataFrame:
    """Add a 0-based position by ``order_col`` (unique values) without a global sort.

    Range buckets come from approximate quantiles; each bucket is ranked by its own
    window and shifted by the sizes of the buckets before it.
    """
    spark = df.sparkSession
    if n_buckets is None:
        n_buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if probs else []
    bucket = F.lit(0)
    for cut in cuts:
        bucket = bucket + (F.col(order_col) > F.lit(cut)).cast("int")
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").count()
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("count").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("count")
    w = Window.partitionBy("_bucket").orderBy(order_col)
    return (keyed.join(F.broadcast(offsets), "_bucket")
            .withColumn(out_col, (F.col("_offset") + F.row_number().over(w) - 1).cast("long"))
            .drop("_bucket", "_offset"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and continue from there.

    The frame is persisted first so that the checkpoint writes what the first pass
    computed instead of computing it again; files in the shared checkpoint folder
    survive the loss of executors.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        from postscape.session import ensure_checkpoint_dir
        ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a frame that arrived in fewer partitions than there are task slots.

    Large inputs arrive in many splits and are returned unchanged.
    """
    if min_partitions is None:
        min_partitions = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df
