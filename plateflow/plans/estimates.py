"""Delivery times and demand learned from the past, stored for later use.

A model is a small staged table. Fitting reads the past once and keeps only
sums, so learning from billions of rows costs one aggregate; estimating joins
the model and learns nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.plans.kitchen import clean_deliveries, delivered
from plateflow.sources import Feeds, read_staged, stage_table, table_of

SPLIT = dt.date(2021, 10, 1)
#: Kilometres beyond which a distance is taken for a broken reading and counts as this much.
FARTHEST_KM = 200.0
#: Deliveries that a courier needs for half of their own pace to count.
OWN_PACE_FROM = 50
#: Minutes for the road to the door and for each kilometre, where nothing can be learned.
MINUTES_TO_START, MINUTES_PER_KM = 5.0, 1.5
DELIVERY_TIME_MODEL = "courier_id bigint, base_minutes double, minutes_per_km double"
DEMAND_MODEL = "product_id bigint, weekday int, expected double"


def usable_deliveries(deliveries: DataFrame) -> DataFrame:
    """Delivered rows with a pickup time, a distance and a duration above 0."""
    return delivered(clean_deliveries(deliveries)).where(
        F.col("pickup_time").isNotNull() & F.col("distance").isNotNull() & (F.col("duration") > 0))


def fit_delivery_times(past: DataFrame) -> DataFrame:
    """Minutes of a delivery by distance, with each courier's own pace.

    A least-squares line over all usable deliveries; a courier's mean distance
    from it moves their line up or down, the more the more deliveries they have.
    One row per courier and one with a null courier for all others.
    """
    km, minutes = F.least("distance", F.lit(FARTHEST_KM)), F.col("duration")
    sane = past.where(F.col("distance") <= FARTHEST_KM)
    sums = sane.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(km).alias("km"), F.sum(minutes).alias("minutes"),
        F.sum(km * km).alias("km_km"), F.sum(km * minutes).alias("km_minutes"))
    n, x, y, xx, xy = (F.sum(c) for c in ("n", "km", "minutes", "km_km", "km_minutes"))
    spread = n * xx - x * x
    slope = F.coalesce(F.try_divide(n * xy - x * y, F.when(spread > 1e-9 * n * xx, spread)), F.when(n > 0, 0.0), F.lit(MINUTES_PER_KM))
    line = sums.agg(slope.alias("slope"), F.coalesce(F.try_divide(y - slope * x, n), F.lit(MINUTES_TO_START)).alias("base"))
    fitted = line.select(F.struct("slope", "base")).scalar()
    own = (F.col("minutes") - F.col("line.base") * F.col("n") - F.col("line.slope") * F.col("km")) / (F.col("n") + OWN_PACE_FROM)
    couriers = sums.where(F.col("courier_id").isNotNull()).withColumn("line", fitted).select(
        "courier_id", (F.col("line.base") + own).alias("base_minutes"), F.col("line.slope").alias("minutes_per_km"))
    return couriers.unionByName(line.select(
        F.lit(None).cast("bigint").alias("courier_id"), F.col("base").alias("base_minutes"), F.col("slope").alias("minutes_per_km")))


def estimate_delivery_times(deliveries: DataFrame, model: DataFrame) -> DataFrame:
    """``deliveries`` (courier_id, distance, ...) with ``estimate``, the minutes until they arrive."""
    anyone = model.where(F.col("courier_id").isNull()).select(F.struct("base_minutes", "minutes_per_km")).scalar()
    known = model.where(F.col("courier_id").isNotNull())
    rows = deliveries.join(known, "courier_id", "left").withColumn("anyone", anyone)
    base, slope = F.coalesce("base_minutes", "anyone.base_minutes"), F.coalesce("minutes_per_km", "anyone.minutes_per_km")
    return rows.withColumn("estimate", F.greatest(F.lit(1.0), base + slope * F.least("distance", F.lit(FARTHEST_KM)))).drop(
        "anyone", "base_minutes", "minutes_per_km")


def fit_demand(past: DataFrame, products: DataFrame) -> DataFrame:
    """Expected units of each product by weekday (1 is Sunday), from order lines.

    The mean over the days of that weekday with any order.
    """
    day = F.to_date("order_time")
    per_day = past.groupBy(day.alias("day"), "product_id").agg(F.count(F.lit(1)).alias("units"))
    days = per_day.select("day").distinct().groupBy(F.dayofweek("day").alias("weekday")).agg(F.count(F.lit(1)).alias("days"))
    sold = per_day.groupBy("product_id", F.dayofweek("day").alias("weekday")).agg(F.sum("units").alias("units"))
    weekdays = F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday")
    return (products.select("product_id", weekdays).join(days, "weekday", "left").join(sold, ["product_id", "weekday"], "left")
            .select("product_id", "weekday", F.coalesce(F.col("units") / F.col("days"), F.lit(0.0)).alias("expected")))


def forecast_demand(days: DataFrame, model: DataFrame) -> DataFrame:
    """Expected units of every product on each of ``days`` (order_day)."""
    return days.withColumn("weekday", F.dayofweek("order_day")).join(model, "weekday").drop("weekday")


def run_delivery_time_estimates(spark: SparkSession, base: str, split: dt.date = SPLIT) -> DataFrame:
    """Learns from deliveries before ``split``, stores the model, and estimates the later ones with it."""
    usable = usable_deliveries(Feeds(spark, base).deliveries)
    later = F.to_date("pickup_time") >= F.lit(split)
    stage_table(fit_delivery_times(usable.where(~later)), table_of(base, "delivery_time_model"))
    model = read_staged(spark, table_of(base, "delivery_time_model"), DELIVERY_TIME_MODEL)
    return estimate_delivery_times(usable.where(later), model).select("order_id", "duration", "estimate")


def run_demand_forecast(spark: SparkSession, base: str, split: dt.date = SPLIT) -> DataFrame:
    """Learns from orders before ``split``, stores the model, and sets its forecasts beside what was ordered later."""
    t = Feeds(spark, base)
    lines = t.order_lines.select("product_id", "order_time")
    later = F.to_date("order_time") >= F.lit(split)
    stage_table(fit_demand(lines.where(~later), t.products), table_of(base, "demand_model"))
    model = read_staged(spark, table_of(base, "demand_model"), DEMAND_MODEL)
    ordered = lines.where(later).groupBy(F.to_date("order_time").alias("order_day"), "product_id").agg(F.count(F.lit(1)).alias("units"))
    forecast = forecast_demand(ordered.select("order_day").distinct(), model)
    return forecast.join(ordered, ["order_day", "product_id"], "left").select(
        "order_day", "product_id", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), "expected")
