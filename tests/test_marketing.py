"""Dish pairs, recommendations and customer segments: SQL statements, worked rows and laws."""

import datetime as dt
import random
from bisect import bisect_left
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from plateflow.operators import count_smaller
from plateflow.plans import marketing, marketing_sql
from plateflow.sources import SCHEMAS
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    ("dish_pairs", marketing.run_dish_pairs, marketing_sql.DISH_PAIRS_SQL),
    ("customer_segments", marketing.run_customer_segments, marketing_sql.CUSTOMER_SEGMENTS_SQL),
    ("dish_recommendations", marketing.run_dish_recommendations, marketing_sql.DISH_RECOMMENDATIONS_SQL),
]
D1, D2, D3 = (dt.date(2021, 1, d) for d in (1, 2, 3))


@pytest.fixture(scope="module")
def menu(spark):
    rows = [(1, "soup", 5), (2, "rice", 3), (3, "tea", None), (4, "soup", 9), (5, "cake", 4)]
    return spark.createDataFrame(rows, SCHEMAS["menu"])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_cache, folder, name, job, sql):
    base = data_dir(folder)
    assert_matches_sql(job(spark, base), duck_cache(base), sql)


def test_pairs_of_worked_visits(spark, menu):
    # Two soups under different ids are one dish; repeats, unknown dishes and missing dates don't count.
    rows = [("a", D1, 1), ("a", D1, 4), ("a", D1, 2), ("a", D1, 2), ("a", D2, 1), ("b", D1, 2), ("b", D1, 3),
            ("b", D1, 1), ("c", D1, 99), ("c", None, 1), ("c", None, 2), ("c", D3, 5)]
    got = {(r.dish_a, r.dish_b): tuple(r)[2:] for r in marketing.dish_pairs(spark.createDataFrame(rows, SCHEMAS["purchases"]), menu).collect()}
    # Visits: {rice soup}, {soup}, {rice soup tea}, {cake}.
    assert got == {("rice", "soup"): (2, 2 / 4, 2 / 2, 2 / 3, 2 * 4 / (2 * 3)), ("rice", "tea"): (1, 1 / 4, 1 / 2, 1.0, 1 * 4 / (2 * 1)),
                   ("soup", "tea"): (1, 1 / 4, 1 / 3, 1.0, 1 * 4 / (3 * 1))}


def test_pairs_match_a_count_in_python(spark, menu):
    draw = random.Random(4)
    rows = [(f"c{draw.randrange(9)}", dt.date(2021, 1, 1 + draw.randrange(9)), draw.randrange(1, 7)) for _ in range(400)]
    names = {1: "soup", 2: "rice", 3: "tea", 4: "soup", 5: "cake"}
    visits = {}
    for c, d, p in rows:
        if p in names:
            visits.setdefault((c, d), set()).add(names[p])
    expected = {}
    for dishes in visits.values():
        for pair in combinations(sorted(dishes), 2):
            expected[pair] = expected.get(pair, 0) + 1
    got = marketing.dish_pairs(spark.createDataFrame(rows, SCHEMAS["purchases"]), menu).collect()
    assert {(r.dish_a, r.dish_b): r.visits for r in got} == expected


def test_scores_keep_their_laws(spark):
    rows = marketing.run_customer_segments(spark, data_dir("sf0.01")).collect()
    for value, score in ((1, 4), (2, 5), (3, 6)):
        pairs = sorted({(r[value], r[score]) for r in rows})
        assert len({v for v, _ in pairs}) == len(pairs), "equal values share a score"
        assert [s for _, s in pairs] == sorted(s for _, s in pairs) and pairs[0][1] == 1


def test_smaller_values_are_counted_across_blocks(spark):
    draw = random.Random(1)
    values = [draw.choice([-5, 0, 7, 65_535, 65_536, 1 << 40, draw.randrange(1 << 20)]) for _ in range(500)]
    df = spark.createDataFrame([("k", v) for v in values] + [("k", None), ("other", 3)], "key string, v bigint")
    got = count_smaller(df, ["key"], "v").where(F.col("key") == "k").collect()
    ordered = sorted(values)
    assert {r.v: (r.smaller, r.total) for r in got} == {v: (bisect_left(ordered, v), 500) for v in values}


def test_nothing_to_pair(spark, menu):
    none = spark.createDataFrame([], SCHEMAS["purchases"])
    assert not marketing.dish_pairs(none, menu).collect() and not marketing.customer_segments(none, menu).collect()
    assert not marketing.dish_recommendations(none, menu).collect()
