"""Estimates stay within their allowed error and never use what comes after the split."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plateflow.plans import estimates
from plateflow.sources import SCHEMAS, Feeds, is_staged, table_of
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_delivery_times_are_as_close_as_a_line(spark, folder):
    base = data_dir(folder)
    rows = estimates.usable_deliveries(Feeds(spark, base).deliveries).toPandas()
    past, later = rows[rows.pickup_time < "2021-10-01"], rows[rows.pickup_time >= "2021-10-01"].set_index("order_id")
    slope = past.distance.cov(past.duration) / past.distance.var()
    line = past.duration.mean() + slope * (later.distance - past.distance.mean())
    got = estimates.run_delivery_time_estimates(spark, base).toPandas().set_index("order_id")
    assert len(got) == len(later) and got.estimate.notna().all() and (got.duration == later.duration.reindex(got.index)).all()
    assert (got.estimate - got.duration).abs().mean() <= 1.02 * (line - later.duration).abs().mean()
    assert is_staged(spark, table_of(base, "delivery_time_model"))


def test_later_durations_change_no_estimate(spark, tmp_path):
    base = data_dir("odd")
    feed = Feeds(spark, base).deliveries
    later = F.trim("pickup_time") >= "2021-10-01"
    feed.withColumn("duration", F.when(later & (F.trim("duration") != "0"), F.lit("999")).otherwise(F.col("duration"))).write.parquet(str(tmp_path / "deliveries.parquet"))
    before = {r.order_id: r.estimate for r in estimates.run_delivery_time_estimates(spark, base).collect()}
    after = {r.order_id: r.estimate for r in estimates.run_delivery_time_estimates(spark, str(tmp_path)).collect()}
    assert all(after[k] == pytest.approx(v) for k, v in before.items())


def test_estimates_without_a_past_and_with_absurd_distances(spark):
    past = spark.createDataFrame([], "courier_id bigint, distance double, duration double")
    new = spark.createDataFrame([(1, 7, 2.0), (2, None, 1e18)], "order_id bigint, courier_id bigint, distance double")
    got = {r.order_id: r.estimate for r in estimates.estimate_delivery_times(new, estimates.fit_delivery_times(past)).collect()}
    assert got == {1: 5.0 + 1.5 * 2, 2: 5.0 + 1.5 * 200}
    same = spark.createDataFrame([(7, 3.0, 10.0), (7, 3.0, 20.0)], past.schema)
    got = {r.order_id: r.estimate for r in estimates.estimate_delivery_times(new, estimates.fit_delivery_times(same)).collect()}
    assert got == {1: 15.0, 2: 15.0}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_demand_is_as_close_as_the_weekday_mean(spark, duck_cache, folder):
    base = data_dir(folder)
    got = estimates.run_demand_forecast(spark, base).toPandas()
    plain = duck_cache(base).sql("""
        WITH l AS (SELECT product_id, CAST(order_time AS DATE) AS d FROM order_lines),
         days AS (SELECT DISTINCT d FROM l), past AS (SELECT dayofweek(d) AS w, COUNT(*) AS n FROM days WHERE d < '2021-10-01' GROUP BY 1)
        SELECT t.d AS order_day, p.product_id, (SELECT COUNT(*) FROM l WHERE l.d = t.d AND l.product_id = p.product_id) AS units,
               (SELECT COUNT(*) FROM l WHERE l.d < '2021-10-01' AND dayofweek(l.d) = dayofweek(t.d) AND l.product_id = p.product_id) / past.n AS expected
        FROM days t, products p, past WHERE t.d >= '2021-10-01' AND past.w = dayofweek(t.d)""").df()
    assert len(got) == len(plain) and got.units.sum() == plain.units.sum()
    assert got.expected.min() >= 0 and ((got.expected - got.units) ** 2).mean() <= 1.02 * ((plain.expected - plain.units) ** 2).mean()


def test_demand_of_worked_days(spark):
    # Two Mondays (one without tea) and a Tuesday.
    days = [dt.datetime(2021, 3, 1, 9), dt.datetime(2021, 3, 1, 9), dt.datetime(2021, 3, 8, 9), dt.datetime(2021, 3, 2, 9)]
    lines = spark.createDataFrame(list(zip([1, 1, 2, 1], days, strict=True)), "product_id bigint, order_time timestamp_ntz")
    model = estimates.fit_demand(lines, spark.createDataFrame([(1, "tea"), (2, "pie")], SCHEMAS["products"]))
    got = {(r.product_id, r.weekday): r.expected for r in model.collect()}
    assert got[1, 2] == 1.0 and got[2, 2] == 0.5 and got[1, 3] == 1.0 and got[2, 3] == 0.0 and len(got) == 14
