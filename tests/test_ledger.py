"""The order ledger and the kitchen's tickets: SQL statements, worked orders and laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plateflow.plans import ingredients, ingredients_sql, ledger, ledger_sql, pricing
from plateflow.sources import SCHEMAS
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    ("order_ledger", ledger.run_order_ledger, ledger_sql.ORDER_LEDGER_SQL),
    ("order_tickets", ingredients.run_order_tickets, ingredients_sql.ORDER_TICKETS_SQL),
]
T1, T2 = dt.datetime(2021, 1, 1, 12), dt.datetime(2021, 1, 1, 13)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_cache, folder, name, job, sql):
    base = data_dir(folder)
    assert_matches_sql(job(spark, base), duck_cache(base), sql)


def test_ledger_adds_up_to_revenue(spark):
    base = data_dir("odd")
    done = ledger.run_order_ledger(spark, base).where(F.col("status") == "delivered")
    items, extras = done.agg(F.sum("items_amount"), F.sum("extras_amount")).first()
    assert items == pricing.run_revenue(spark, base).first()[0]
    assert items + extras == pricing.run_revenue_with_extras(spark, base).first()[0]


def test_own_prices_and_fees(spark):
    lines = [(1, None, 1, None, "4, 4, 9, x", T2), (1, 5, 2, "null", "4", T1), (1, 5, None, None, "4", T2), (2, None, 3, None, None, T1),
             (3, 7, 1, None, "", T1), (4, 8, 1, None, None, T1)]
    rows = [(1, 70, "x", "10 km", "5", ""), (3, 71, "x", "3", "5", "Customer Cancellation"), (4, 72, "x", "3000000000000000000", "5", None)]
    prices = spark.createDataFrame([(1, 20), (2, None)], "product_id bigint, price int")
    fees = spark.createDataFrame([(4, 3), (5, 100)], "ingredient_id bigint, fee int")
    got = ledger.order_ledger(spark.createDataFrame(lines, SCHEMAS["order_lines"]), spark.createDataFrame(rows, SCHEMAS["deliveries"]), prices, fees)
    # Extras of a product without a price are free; an unreadable distance of 19 digits still gives a pay.
    assert sorted(map(tuple, got.collect())) == [
        (1, 5, 70, T1, "delivered", 2, 20, 6, 3.0, 23.0), (2, None, None, T1, "open", 1, 0, 0, None, None),
        (3, 7, 71, T1, "cancelled", 1, 20, 0, None, None), (4, 8, 72, T1, "delivered", 1, 20, 0, 9e17, 20 - 9e17)]


def test_tickets_mark_every_multiple_and_join_like_dishes(spark):
    lines = [(1, 5, 1, None, "2,2", T1), (1, 5, 1, "", " 2 , 2 ", T1), (1, 5, 1, "1,2", None, T1), (1, 5, 9, None, None, T1), (2, 5, 1, "2", "1", T1)]
    frame = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in {
        "order_lines": lines, "products": [(1, "Pie")], "recipes": [(1, "1, 2")], "ingredients": [(1, "egg"), (2, "Ham")]}.items()}
    got = ingredients.order_tickets(*frame.values()).collect()
    assert sorted(map(tuple, got)) == [(1, "Pie: egg, 3xHam", 2), (2, "Pie: 2xegg", 1)]


def test_tickets_hold_every_listed_line(spark):
    base = data_dir("sf0.01")
    copies = ingredients.run_order_tickets(spark, base).agg(F.sum("copies")).first()[0]
    assert copies == ingredients.run_line_ingredients(spark, base).count()


def test_lines_without_extras_are_dealt_to_many_tasks(spark):
    lines = spark.range(4000).selectExpr("id AS order_id", "CASE WHEN id % 2 = 0 THEN '4' END AS extras")
    fees = spark.createDataFrame([("4", 3)], "priced_extras string, fees bigint")
    priced = ledger.with_fees(lines, fees, 16)
    sizes = [r["count"] for r in priced.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 1500
    assert priced.agg(F.count("fees"), F.sum("fees")).first() == (2000, 6000)
