"""Courier and delivery performance: sign-ups, pickup delay, distance and speed.

Line-weighted metrics (pickup_delay, customer_distance) join lines to the
cleaned delivery of their order on order_id; order-level metrics first reduce
lines to one row per order (a partial aggregate), then join. Distances and
speeds are rounded half away from zero on exact decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.functions import minutes_crossed, period_number, round_half_up_ratio, truncated_mean
from plateflow.functions import QUANTITY_TYPE
from plateflow.functions.numeric import int_div
from plateflow.plans.kitchen import clean_deliveries, delivered
from plateflow.sources import Feeds

SIGNUP_ORIGIN = dt.date(2021, 1, 1)


# Sums and quotients up to here are rounded on exact decimals. Only unreadable
# feed values lie beyond; they still count, on doubles.
LARGEST_EXACT = 1e15


def exact(col: str):
    """Exact decimal of a cleaned distance or duration; null from 10**18 on."""
    return F.col(col).try_cast(QUANTITY_TYPE)


def speed_fits(distance: str, duration: str):
    """Whether a speed can be worked out on exact decimals."""
    rough = F.try_divide(F.col(distance) * 60, F.col(duration))
    return (rough < LARGEST_EXACT / 100) & (F.col(distance) < LARGEST_EXACT) & F.col(duration).between(1e-6, LARGEST_EXACT)


def speed_kmh(distance: str, duration: str):
    """distance x 60 / duration rounded to 2 places, null for 0 or missing duration."""
    fits = speed_fits(distance, duration)
    ratio = round_half_up_ratio(F.when(fits, exact(distance)) * F.lit(60), F.when(fits, exact(duration)), 2)
    return F.coalesce(ratio, F.round(F.try_divide(F.col(distance) * 60, F.col(duration)), 2))


def signup_cohorts(couriers: DataFrame, origin: dt.date = SIGNUP_ORIGIN, days: int = 7) -> DataFrame:
    """Distinct couriers per sign-up period counted from ``origin``."""
    week = period_number("registration_date", origin, days).alias("signup_week")
    return couriers.groupBy(week).agg(F.count_distinct("courier_id").alias("couriers"))


def _delivered_with_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    done = delivered(clean_deliveries(deliveries)).select("order_id", "courier_id", "pickup_time", "distance")
    return lines.select("order_id", "customer_id", "product_id", "order_time").join(done, "order_id")


def pickup_delay(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Truncated mean of minutes to pickup per courier, over delivered lines."""
    m = minutes_crossed("order_time", "pickup_time")
    return (_delivered_with_lines(lines, deliveries).groupBy("courier_id")
            .agg(truncated_mean(F.sum(m), F.count(m)).alias("avg_time")))


def _delivered_orders(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per delivered order with at least one line: its order time,
    lines with a product, courier and pickup time."""
    per_order = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"),
                                              F.count("product_id").alias("units"))
    done = delivered(clean_deliveries(deliveries)).select("order_id", "courier_id", "pickup_time")
    return per_order.join(done, "order_id")


def pickup_delay_per_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Truncated mean of minutes to pickup per courier, one value per delivered order."""
    m = minutes_crossed("order_time", "pickup_time")
    return (_delivered_orders(lines, deliveries).groupBy("courier_id")
            .agg(truncated_mean(F.sum(m), F.count(m)).alias("avg_time")))


def prep_time_per_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Size and minutes to pickup of each delivered order."""
    return _delivered_orders(lines, deliveries).select(
        "order_id", "units", minutes_crossed("order_time", "pickup_time").alias("time_prepare"))


def prep_time_by_size(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Truncated mean minutes to pickup by order size, sorted by size."""
    per_order = prep_time_per_order(lines, deliveries)
    return (per_order.groupBy("units")
            .agg(truncated_mean(F.sum("time_prepare"), F.count("time_prepare")).alias("avg_time_prepare"))
            .orderBy("units"))


def customer_distance(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean distance per customer over delivered lines, exact, 2 places half-up."""
    rows = _delivered_with_lines(lines, deliveries)
    totals = rows.groupBy("customer_id").agg(
        F.sum(exact("distance")).alias("km"), F.sum("distance").alias("rough"), F.count("distance").alias("n"))
    mean = round_half_up_ratio(F.when(F.col("rough") < LARGEST_EXACT, F.col("km")), "n", 2)
    return totals.select("customer_id", F.coalesce(mean, F.round(F.try_divide("rough", "n"), 2)).alias("avg_distance"))


def duration_spread(deliveries: DataFrame) -> DataFrame:
    """Longest minus shortest cleaned duration over all deliveries."""
    clean = clean_deliveries(deliveries)
    return clean.agg((F.max("duration") - F.min("duration")).alias("delivery_time_diff"))


def delivery_speed(deliveries: DataFrame) -> DataFrame:
    """km/h of each delivered order, 2 places half-up; null for a 0 or missing duration."""
    done = delivered(clean_deliveries(deliveries))
    return done.select("courier_id", "order_id", "distance",
                       speed_kmh("distance", "duration").alias("avg_speed"))


def delivery_time_of_day(deliveries: DataFrame) -> DataFrame:
    """Delivered orders per hour of pickup with the mean duration (minutes) and
    mean speed (km/h); a zero duration counts as a duration but has no speed."""
    done = delivered(clean_deliveries(deliveries)).where(F.col("pickup_time").isNotNull())
    speed = F.when(F.col("duration") > 0, F.col("distance") * 60 / F.col("duration"))
    return done.groupBy(F.hour("pickup_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.avg("duration").alias("avg_duration"), F.avg(speed).alias("avg_speed"))


def _percent(part, whole):
    return int_div(part * 100, whole)


def courier_success_rate(deliveries: DataFrame) -> DataFrame:
    """Whole percent of a courier's orders with a recorded distance."""
    return clean_deliveries(deliveries).groupBy("courier_id").agg(
        _percent(F.count("distance"), F.count(F.lit(1))).alias("success_percentage"))


def courier_completion_rate(deliveries: DataFrame) -> DataFrame:
    """Whole percent of a courier's orders that were not cancelled."""
    return clean_deliveries(deliveries).groupBy("courier_id").agg(
        _percent(F.count_if(F.col("cancellation").isNull()), F.count(F.lit(1))).alias("completion_percentage"))


def courier_hourly_load(deliveries: DataFrame) -> DataFrame:
    """Delivered orders per courier and hour of day of pickup, for planning
    shifts around the meal peaks. An unreadable pickup time gives a null hour
    and a missing courier a null courier, so each courier's rows add up to
    its deliveries_per_courier figure."""
    done = delivered(clean_deliveries(deliveries))
    return (done.groupBy("courier_id", F.hour("pickup_time").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("orders")))


def courier_idle_gaps(deliveries: DataFrame) -> DataFrame:
    """Per courier: days with a delivered pickup, the first and last of them,
    and the longest gap in days between consecutive such days (null below two
    days), to find couriers who drift away.

    Deliveries are first reduced to distinct (courier, day) rows, at most one
    per calendar day per courier, so the window that compares consecutive days
    stays small even for a courier carrying a large share of all orders.
    Delivered orders without a readable pickup time have no day.
    """
    done = delivered(clean_deliveries(deliveries)).where(F.col("pickup_time").isNotNull())
    days = done.select("courier_id", F.to_date("pickup_time").alias("day")).distinct()
    previous = F.lag("day").over(Window.partitionBy("courier_id").orderBy("day"))
    gaps = days.withColumn("gap", F.datediff(F.col("day"), previous))
    return gaps.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("active_days"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.max("gap").alias("longest_gap_days"))


def run_signup_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return signup_cohorts(Feeds(spark, base).couriers)


def run_pickup_delay(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return pickup_delay(t.order_lines, t.deliveries)


def run_pickup_delay_per_order(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return pickup_delay_per_order(t.order_lines, t.deliveries)


def run_prep_time_per_order(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return prep_time_per_order(t.order_lines, t.deliveries)


def run_prep_time_by_size(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return prep_time_by_size(t.order_lines, t.deliveries)


def run_customer_distance(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return customer_distance(t.order_lines, t.deliveries)


def run_duration_spread(spark: SparkSession, base: str) -> DataFrame:
    return duration_spread(Feeds(spark, base).deliveries)


def run_delivery_speed(spark: SparkSession, base: str) -> DataFrame:
    return delivery_speed(Feeds(spark, base).deliveries)


def run_courier_success_rate(spark: SparkSession, base: str) -> DataFrame:
    return courier_success_rate(Feeds(spark, base).deliveries)


def run_courier_completion_rate(spark: SparkSession, base: str) -> DataFrame:
    return courier_completion_rate(Feeds(spark, base).deliveries)


def approx_duration_quantiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivered durations per
    courier (Greenwald-Khanna sketch; rank error about n / accuracy), with the
    exact count of durations."""
    done = delivered(clean_deliveries(deliveries)).where(F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return done.groupBy("courier_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "courier_id", "n", F.col("q")[0].alias("median_duration"), F.col("q")[1].alias("p90_duration"))


def run_approx_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_duration_quantiles(Feeds(spark, base).deliveries)


def run_courier_hourly_load(spark: SparkSession, base: str) -> DataFrame:
    return courier_hourly_load(Feeds(spark, base).deliveries)


def run_courier_idle_gaps(spark: SparkSession, base: str) -> DataFrame:
    return courier_idle_gaps(Feeds(spark, base).deliveries)


def run_delivery_time_of_day(spark: SparkSession, base: str) -> DataFrame:
    return delivery_time_of_day(Feeds(spark, base).deliveries)
