"""Jobs that stage tables run in sessions that name only a checkpoint folder."""

import datetime as dt
import os
import tempfile

import pytest

from plateflow.plans import couriers, estimates, ingredients, kitchen, ledger, loyalty, pricing, quality, ratings
from plateflow.sources import SCHEMAS, table_of
from plateflow.sources.staging import STAGING_CONF, staging_root
from plateflow.streaming import jobs as streams

ROWS = {
    "purchases": [("A", dt.date(2021, 1, 1), 1), ("A", dt.date(2021, 2, 1), 1)],
    "menu": [(1, "Pie", 10)],
    "members": [("A", dt.date(2021, 1, 15))],
    "order_lines": [(1, 5, 1, "1", "2", dt.datetime(2021, 9, 30, 12)), (2, 5, 1, None, None, dt.datetime(2021, 10, 2, 12))],
    "deliveries": [(1, 7, "2021-09-30 12:20:00", "5km", "20 minutes", None), (2, 7, "2021-10-02 12:15:00", "4km", "15 minutes", None)],
    "ratings": [(1, 1, 7, 5, 5, "good")],
    "couriers": [(7, dt.date(2021, 1, 1))],
    "products": [(1, "Pie")],
    "recipes": [(1, "1, 3")],
    "ingredients": [(1, "Ham"), (2, "Egg"), (3, "Leek")],
}
#: Jobs that stage tables, and the rows they return for ROWS.
STAGING_JOBS = [
    (kitchen.run_clean_deliveries, 2),
    (quality.run_courier_scorecard, 1),
    (kitchen.run_clean_order_lines, 2),
    (couriers.run_courier_payroll, 2),
    (loyalty.run_customer_loyalty_summary, 1),
    (pricing.run_delivery_report, 1),
    (couriers.run_courier_shifts, 2),
    (estimates.run_delivery_time_estimates, 1),
    (estimates.run_demand_forecast, 1),
    (pricing.run_extend_catalogue, 2),
    (kitchen.run_line_exclusions, 1),
    (ingredients.run_line_ingredients, 2),
    (kitchen.run_line_extras, 1),
    (ingredients.run_line_labels, 2),
    (ratings.run_load_ratings, 1),
    (loyalty.run_membership_ledger, 2),
    (kitchen.run_number_order_lines, 2),
    (quality.run_order_data_quality, 13),
    (kitchen.run_recipe_items_named, 2),
    (ledger.run_order_ledger, 2),
    (ratings.run_reconciled_ratings, 1),
    (streams.stream_clean_order_lines, 2),
    (streams.stream_courier_deliveries, 1),
    (streams.stream_daily_dish_sales, 2),
]


@pytest.fixture(scope="module")
def feeds(spark):
    base = tempfile.mkdtemp(prefix="plateflow-feeds-")  # a new name, as streams go on where they stopped
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.fixture
def cluster(spark, monkeypatch):
    """The session as one of a cluster that keeps Spark's default warehouse, a folder of each machine."""
    staging = spark.conf.get(STAGING_CONF)
    monkeypatch.chdir(os.path.dirname(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")))
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    spark.conf.set(STAGING_CONF, "")
    yield spark
    spark.conf.set(STAGING_CONF, staging)


@pytest.mark.parametrize("job, rows", STAGING_JOBS)
def test_job_stages_beside_the_checkpoints(cluster, feeds, job, rows):
    checkpoints = os.path.dirname(cluster.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert staging_root(cluster).removeprefix("file:").startswith(checkpoints)
    assert job(cluster, feeds).count() == rows


#: Jobs and the table, or stream, that each stores.
STORED = [
    (quality.run_courier_scorecard, "courier_scorecard"),
    (kitchen.run_clean_order_lines, "clean_order_lines"),
    (couriers.run_courier_payroll, "unpaid_deliveries"),
    (loyalty.run_customer_loyalty_summary, "customer_loyalty_summary"),
    (pricing.run_delivery_report, "delivery_report"),
    (couriers.run_courier_shifts, "courier_pickups"),
    (estimates.run_delivery_time_estimates, "delivery_time_model"),
    (estimates.run_demand_forecast, "demand_model"),
    (pricing.run_extend_catalogue, "products"),
    (kitchen.run_line_exclusions, "line_exclusions"),
    (ingredients.run_line_ingredients, "line_ingredients_ranged"),
    (kitchen.run_line_extras, "line_extras"),
    (ingredients.run_line_labels, "line_labels_ranged"),
    (ratings.run_load_ratings, "ratings"),
    (loyalty.run_membership_ledger, "membership_ledger"),
    (kitchen.run_number_order_lines, "number_order_lines"),
    (quality.run_order_data_quality, "order_data_quality"),
    (kitchen.run_recipe_items_named, "recipe_items_named"),
    (ledger.run_order_ledger, "order_ledger"),
    (ratings.run_reconciled_ratings, "ratings_set_aside"),
    (streams.stream_clean_order_lines, "stream_clean_order_lines"),
    (streams.stream_courier_deliveries, "stream_courier_deliveries"),
    (streams.stream_daily_dish_sales, "stream_daily_dish_sales"),
]


@pytest.fixture
def shared(spark, monkeypatch, tmp_path):
    """The checkpoint folder of a session with several executors on one machine that keeps Spark's default warehouse."""
    context, staging = spark.sparkContext, spark.conf.get(STAGING_CONF)
    named = context.getConf().set("spark.checkpoint.dir", str(tmp_path))
    monkeypatch.chdir(os.path.dirname(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")))
    monkeypatch.setattr(context, "master", "local-cluster[3,4,10240]")
    monkeypatch.setattr(context, "getConf", lambda: named)
    spark.conf.set(STAGING_CONF, "")
    yield tmp_path
    spark.conf.set(STAGING_CONF, staging)


@pytest.mark.parametrize("job, table", STORED)
def test_job_stores_nothing_in_the_default_warehouse(spark, shared, feeds, job, table):
    assert job(spark, feeds).count() > 0
    stored = f"streams/{table}" if table.startswith("stream_") else table_of(feeds, table)
    assert (shared / "plateflow" / stored).is_dir()
