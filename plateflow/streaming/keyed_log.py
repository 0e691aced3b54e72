"""A keyed change log written by ``foreachBatch`` and read as current state.

Each micro-batch writes its rows (at most one per key) into its own folder
``batch_id=N``, replacing that folder if the batch is replayed after a
failure, so a replay never duplicates anything. Reading takes, per key, the
row of the highest batch: an upsert table merged on read. The read is a
hash aggregate (``max_by``), so one hot key costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from plateflow.streaming.sources import read_or_empty


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``order_col``."""
    values = [c for c in df.columns if c not in keys and c != order_col]
    best = F.max_by(F.struct(*values), F.col(order_col)).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_current(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Current rows of a keyed log: per key, the row of the latest batch."""
    logged = StructType(schema.fields + [StructField("batch_id", LongType())])
    rows = read_or_empty(spark, path, logged)
    return latest_per_key(rows, keys, "batch_id").select(*schema.fieldNames())
