"""Operators checked against brute force on small rows built here."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plateflow.operators import best_per_group, count_rows, expand_counts
from plateflow.sources.staging import require_shared


def test_count_then_expand_is_an_exact_round_trip(spark):
    # Repeated rows, a null key, and counts below, equal to and above the chunk size.
    rows = ([("a", 1)] * 7 + [("a", 2)] * 3 + [("b", None)] * 6 + [(None, 5)] * 2 + [("c", 9)])
    df = spark.createDataFrame(rows, "k string, v int")
    counted = count_rows(df, ["k", "v"])
    assert {(r.k, r.v): r.n for r in counted.collect()} == dict(Counter(rows))
    back = expand_counts(counted, "n", chunk=3)
    assert back.columns == ["k", "v"]
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


def test_expand_zero_count_gives_no_rows(spark):
    df = spark.createDataFrame([("x", 0), ("y", 4096), ("z", 4097)], "k string, n bigint")
    got = Counter(r.k for r in expand_counts(df).collect())
    assert got == {"y": 4096, "z": 4097}


def test_best_per_group_matches_brute_force(spark):
    rows = [("a", 3, 10), ("a", 3, 7), ("a", 1, 1), ("b", 2, 5), ("b", 2, 5), ("c", None, 4), ("c", 0, 9)]
    df = spark.createDataFrame(rows, "k string, score int, id int")
    got = {r.k: (r.score, r.id) for r in best_per_group(
        df, ["k"], [F.col("score"), F.negative("id")], ["score", "id"]).collect()}
    expected = {}
    for k, score, i in rows:
        # Spark orders nulls first, so a null score never beats a present one.
        rank = (score is not None, score if score is not None else 0, -i)
        if k not in expected or rank > expected[k][0]:
            expected[k] = (rank, (score, i))
    assert got == {k: v for k, (_, v) in expected.items()}


def test_quantities_of_any_size_and_exact_rounding(spark):
    from plateflow.functions import DISTANCE_UNITS, parse_quantity, round_half_up_ratio
    raw = spark.createDataFrame([("12345678901km",), ("1234567890123456789012",), ("16.734999999 km",), ("3.2 mi",)], "raw string")
    parsed = raw.select(parse_quantity("raw", DISTANCE_UNITS).alias("km"))
    assert [r.km for r in parsed.collect()] == [12345678901.0, 1234567890123456789012.0, 16.734999999, None]
    mean = parsed.where("km < 20").select(round_half_up_ratio(F.sum(F.col("km").cast("decimal(27,9)")), F.count("km")))
    assert mean.collect()[0][0] == 16.73


def test_default_warehouse_is_refused_on_a_cluster():
    default = f"file:{os.getcwd()}/spark-warehouse"
    assert require_shared(default, "local[8]") == default
    assert require_shared("hdfs://shared/warehouse", "yarn") == "hdfs://shared/warehouse"
    with pytest.raises(ValueError, match="all machines share"):
        require_shared(default, "yarn")


def test_default_warehouse_gives_way_to_the_checkpoint_folder():
    default = f"file:{os.getcwd()}/spark-warehouse"
    assert require_shared(default, "local-cluster[3,4,10240]", "hdfs://shared") == "hdfs://shared"
    assert require_shared("file:/start/spark-warehouse", "yarn", "hdfs://shared", "/start") == "hdfs://shared"
    assert require_shared("file:/set/warehouse", "yarn", "hdfs://shared", "/start") == "file:/set/warehouse"


def test_sketches_count_small_and_large_groups(spark):
    from plateflow.operators import approx_distinct_by
    sizes = [1, 2, 5, 20, 500, 20_000]
    rows = spark.createDataFrame([(n,) for n in sizes], "n int").select("n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("value"))
    counted = approx_distinct_by(rows.unionByName(rows), [F.col("n")], "value", "distinct").collect()
    assert len(counted) == len(sizes) and all(abs(r.distinct - r.n) <= 0.05 * r.n for r in counted)
