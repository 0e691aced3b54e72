"""Data-quality rules: flag the rules each row breaks, and count failures.

Parquet does not enforce NOT NULL, CHECK or key constraints, so they run as
jobs: a rule is a name and a boolean Column that is true when a row fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_rules(df: DataFrame, rules: dict[str, Column], col: str = "broken_rules") -> DataFrame:
    """Add ``col``: array of the names of the rules the row fails (empty if none)."""
    names = [F.when(F.coalesce(fail, F.lit(False)), F.lit(name)) for name, fail in rules.items()]
    return df.withColumn(col, F.filter(F.array(*names), lambda x: x.isNotNull()))


def count_rule_failures(df: DataFrame, rules: dict[str, Column], table_name: str) -> DataFrame:
    """One row per rule: (table_name, check_name, failing_rows), 0 when none.

    All rules are counted in a single aggregate pass and then unpivoted.
    """
    counts = df.agg(*[F.count_if(F.coalesce(fail, F.lit(False))).alias(name) for name, fail in rules.items()])
    return counts.unpivot([], list(rules), "check_name", "failing_rows").select(
        F.lit(table_name).alias("table_name"), "check_name", F.col("failing_rows").cast("bigint"))
