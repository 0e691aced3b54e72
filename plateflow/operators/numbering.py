"""Dense, gap-free row numbers in a declared order, without a global window.

A ``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned on the sort key (plus a unique
tie-breaker, so even a block of identical rows is split evenly), sorted within
each partition and given their position there; a table with one count per
partition, bounded by the partition count, turns positions into global
numbers. The ranged rows are stored first so that the counts and the numbering
see exactly the same partitions, even if an executor is lost and a stage
recomputed: as a staged table where the caller names one, which the next run
replaces, else as a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.sources.staging import stage_table, staging_path

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's ``spark.checkpoint.dir``; only when the session has
    none, fall back to a folder beside the staged tables."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or staging_path(spark, "_checkpoints"))


def dense_number(df: DataFrame, order: list[Column], id_col: str = "record_id",
                 partitions: int | None = None, stored_as: str | None = None) -> DataFrame:
    """Add ``id_col`` = 1-based position of each row in ``order``.

    Rows tied on every ``order`` column are interchangeable and get distinct
    consecutive numbers. The result does not depend on the input partitioning.
    ``stored_as`` names the staged table for the ranged rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.col("_tie").asc()
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(n, *order, tie)
              .sortWithinPartitions(*order, tie)
              .withColumn("_pos", F.monotonically_increasing_id())
              .drop("_tie"))
    if stored_as:
        ranged = stage_table(ranged, stored_as)
    else:
        ensure_checkpoint_dir(spark)
        ranged = ranged.checkpoint(eager=True)
    part = F.shiftright("_pos", _PART_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(part, _PART_BITS)
    numbered = (ranged.join(F.broadcast(offsets), part == F.col("_part"))
                .withColumn(id_col, (F.col("_offset") + local + 1).cast("bigint")))
    return numbered.drop("_pos", "_part", "_offset")
