"""Approximate distinct counts from one mergeable sketch for each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's registers: an error of about 1%, far less in small groups.
SKETCH_BITS = 14


def approx_distinct_by(df: DataFrame, keys: list[Column], value: str, name: str) -> DataFrame:
    """Distinct non-null ``value`` per ``keys`` (key columns must be aliased)."""
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(SKETCH_BITS))).alias(name))
