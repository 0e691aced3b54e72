"""Approximate jobs stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from plateflow.plans import delivery, loyalty, volume
from plateflow.plans.kitchen import clean_deliveries, delivered
from plateflow.sources import Feeds
from tests.conftest import data_dir


def test_orders_by_weekday_within_5_percent(spark):
    base = data_dir("sf0.01")
    approx = {r.day_of_week: r.orders for r in volume.run_approx_orders_by_weekday(spark, base).collect()}
    exact = {r.day_of_week: r.orders for r in volume.run_volume_by_weekday(spark, base).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_customers_per_day_within_5_percent(spark):
    base = data_dir("sf0.01")
    purchases = Feeds(spark, base).purchases
    exact = (purchases.where(F.col("order_date").isNotNull()).groupBy("order_date")
             .agg(F.count_distinct("customer_id").alias("exact")))
    got = loyalty.run_approx_distinct_customers_per_day(spark, base).join(exact, "order_date", "full")
    assert got.where(F.col("customers").isNull() | F.col("exact").isNull()).count() == 0
    assert got.where(F.abs(F.col("customers") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_duration_quantile_ranks(spark):
    base = data_dir("odd")
    got = {r.courier_id: r for r in delivery.run_approx_duration_quantiles(spark, base).collect()}
    values = (delivered(clean_deliveries(Feeds(spark, base).deliveries)).where(F.col("duration").isNotNull())
              .groupBy("courier_id").agg(F.sort_array(F.collect_list("duration")).alias("v")).collect())
    assert {r.courier_id for r in values} == set(got)
    for r in values:
        n, row = len(r.v), got[r.courier_id]
        assert row.n == n
        for value, q in ((row.median_duration, 0.5), (row.p90_duration, 0.9)):
            ranks = [i + 1 for i, v in enumerate(r.v) if v == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
