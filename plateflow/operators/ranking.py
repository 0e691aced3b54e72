"""Top-k and ranking written so that one hot key never lands in one task.

A per-group "pick the best row" is an aggregate (``max`` of a struct whose
fields are the ordering keys), not a window: the partial aggregate runs on
the map side, so even a key holding a third of all rows reaches the shuffle
as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: list[Column], k: int = 1) -> DataFrame:
    """Global top ``k`` rows by ``order`` (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def best_per_group(df: DataFrame, keys: list[str], rank_by: list[Column], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``rank_by`` tuple.

    ``rank_by`` are ascending-comparable columns; negate a numeric column to
    prefer its smallest value. Returns ``keys`` plus ``payload`` columns.
    Implemented as a hash aggregate of ``max(struct(rank_by..., payload...))``.
    """
    fields = [c.alias(f"_r{i}") for i, c in enumerate(rank_by)] + [F.col(p).alias(p) for p in payload]
    best = F.max(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def count_smaller(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact global ranks of the distinct ``value`` (a bigint) within ``keys``.

    Returns ``keys``, ``value``, ``smaller`` (rows with a strictly smaller
    value) and ``total`` (rows of the keys). Rows are counted per value first.
    Running sums then go over blocks of 65,536 neighbouring values and within
    each block, so no task sorts more than one block's values, however many
    rows there are. Null values are left out.
    """
    block = F.shiftright(F.col(value), 16).alias("_block")
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).select("*", block)
    blocks = counted.groupBy(*keys, "_block").agg(F.sum("_n").alias("_in_block"))
    every = Window.partitionBy(*keys)
    earlier = every.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(*keys, "_block", F.coalesce(F.sum("_in_block").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_in_block").over(every).alias("total"))
    within = Window.partitionBy(*keys, "_block").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (counted.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0)))
            .join(starts, [*keys, "_block"])
            .select(*keys, value, (F.col("_before") + F.col("_within")).alias("smaller"), "total"))
