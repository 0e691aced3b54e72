"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

# DuckDB type names that match each Spark type.
SPARK_TO_DUCK = {
    "string": {"VARCHAR"}, "bigint": {"BIGINT"}, "int": {"INTEGER"}, "tinyint": {"TINYINT"},
    "double": {"DOUBLE"}, "date": {"DATE"}, "timestamp_ntz": {"TIMESTAMP"},
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return rel.columns, [str(t) for t in rel.types], [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_matches_sql(df, con, sql, check_types: bool = True):
    cols, types, expected = rows_of_duck(con, sql)
    assert df.columns == cols, (df.columns, cols)
    if check_types:
        for field, duck_type in zip(df.schema.fields, types):
            allowed = SPARK_TO_DUCK.get(field.dataType.simpleString(), {duck_type})
            assert duck_type in allowed, (field.name, field.dataType.simpleString(), duck_type)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
