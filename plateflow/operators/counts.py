"""Counted rows: collapse identical rows into (row, n) and expand them back.

Fact tables here treat identical rows as separate units, so a job that only
needs to pick dates or rank within a customer can work on one row per
distinct value with a count, which a map-side partial aggregate produces and
whose size per key is bounded by the distinct values, not by the raw rows.
Jobs that must return every unit expand the counts again at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, keys: list[str], count_col: str = "n") -> DataFrame:
    """One row per distinct ``keys`` with the number of input rows in ``count_col``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def expand_counts(df: DataFrame, count_col: str = "n", chunk: int = 4096) -> DataFrame:
    """One output row per unit of ``count_col`` (which is dropped).

    A count is split into chunks of ``chunk`` units and each chunk is
    exploded in turn, so no intermediate array holds more than about
    max(chunk, n / chunk) elements even for a very hot row.
    """
    n = F.col(count_col)
    full = F.floor(n / F.lit(chunk)).cast("int")
    rest = (n % F.lit(chunk)).cast("int")
    sizes = F.concat(F.array_repeat(F.lit(chunk), full),
                     F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))
    chunks = df.withColumn("_chunk", F.explode(sizes))
    units = chunks.withColumn("_unit", F.explode(F.array_repeat(F.lit(0), F.col("_chunk"))))
    return units.drop("_chunk", "_unit", count_col)
