"""Cleaning and staging jobs of the kitchen feeds."""

import pytest
from pyspark.sql import functions as F

from plateflow.plans import kitchen, kitchen_sql
from plateflow.sources import SCHEMAS
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    ("clean_order_lines", kitchen.run_clean_order_lines, kitchen_sql.CLEAN_ORDER_LINES_SQL),
    ("clean_deliveries", kitchen.run_clean_deliveries, kitchen_sql.CLEAN_DELIVERIES_SQL),
    ("recipe_items", kitchen.run_recipe_items, kitchen_sql.RECIPE_ITEMS_SQL),
    ("recipe_items_named", kitchen.run_recipe_items_named, kitchen_sql.RECIPE_ITEMS_NAMED_SQL),
    ("number_order_lines", kitchen.run_number_order_lines, kitchen_sql.NUMBER_ORDER_LINES_SQL),
    ("line_extras", kitchen.run_line_extras, kitchen_sql.LINE_EXTRAS_SQL),
    ("line_exclusions", kitchen.run_line_exclusions, kitchen_sql.LINE_EXCLUSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_cache, folder, name, job, sql):
    base = data_dir(folder)
    assert_matches_sql(job(spark, base), duck_cache(base), sql)


def test_cleaning_is_idempotent(spark):
    lines = kitchen.Feeds(spark, data_dir("odd")).order_lines
    once = kitchen.clean_order_lines(lines)
    twice = kitchen.clean_order_lines(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_record_ids_do_not_depend_on_partitioning(spark):
    lines = kitchen.Feeds(spark, data_dir("odd")).order_lines
    a = kitchen.number_order_lines(lines)
    b = kitchen.number_order_lines(lines.repartition(5, "customer_id"))
    assert a.count() == lines.count()
    assert a.agg(F.min("record_id"), F.max("record_id"), F.count_distinct("record_id")).first() == (
        1, lines.count(), lines.count())
    assert a.exceptAll(b).count() == 0


def test_delivery_parsing_edge_cases(spark):
    # Made-up raw delivery rows covering each spelling the feed uses.
    rows = [(1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
            (2, 1, "2020-02-30 18:61:00", "13.4 km", "20 mins", "null"),
            (3, 2, "tbc", "3 mi", "9 min", "Customer Cancellation"),
            (4, 2, " 2020-01-01 18:15:34 ", " 8km ", "25mins", " NaN "),
            (5, None, None, "NaN", "0", None),
            (6, 3, "", "5.5KM", "12 Minutes", "restaurant cancellation"),
            (7, 3, "null", "7d", "", "NULL")]
    raw = spark.createDataFrame(rows, SCHEMAS["deliveries"])
    got = {r.order_id: r for r in kitchen.clean_deliveries(raw).collect()}
    assert got[1].distance == 20.0 and got[1].duration == 32.0 and got[1].cancellation is None
    assert got[2].pickup_time is None and got[2].distance == 13.4
    assert got[3].distance is None and got[3].duration is None
    assert got[4].distance == 8.0 and got[4].cancellation is None and got[4].pickup_time is not None
    assert got[5].distance is None and got[5].duration == 0.0
    assert got[6].distance == 5.5 and got[6].duration == 12.0 and got[6].cancellation == "restaurant cancellation"
    assert got[7].distance is None and got[7].duration is None and got[7].cancellation is None
