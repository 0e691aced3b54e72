"""Order volume: units, orders, delivered units and time profiles.

Every job is a scan plus one aggregate; joins to deliveries are semi joins on
order_id (a line is never multiplied), and the product catalogue is joined
after aggregation, so it meets one row per product instead of every line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.functions import period_number, round_half_up_ratio, weekday_name
from plateflow.operators import approx_distinct_by
from plateflow.plans.kitchen import clean_deliveries, clean_order_lines, delivered, delivered_lines
from plateflow.sources import Feeds

PRODUCT_COLUMNS = tuple(range(1, 9))
TRADING_ORIGIN = dt.date(2020, 1, 1)
REPEAT_DAYS = 30
#: Parts of a customer's orders that are searched separately.
ORDER_SHARES = 64


def units_ordered(lines: DataFrame) -> DataFrame:
    """Number of order lines, cancelled orders included."""
    return lines.agg(F.count(F.lit(1)).alias("units"))


def orders_placed(lines: DataFrame) -> DataFrame:
    """Distinct order ids in the raw feed."""
    return lines.agg(F.count_distinct("order_id").alias("total_orders"))


def deliveries_per_courier(deliveries: DataFrame) -> DataFrame:
    """Delivered orders per courier (a null courier is its own row)."""
    return (delivered(clean_deliveries(deliveries)).groupBy("courier_id")
            .agg(F.count(F.lit(1)).alias("orders")))


def delivered_per_product(lines: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered units per catalogue product."""
    counts = delivered_lines(lines, deliveries).groupBy("product_id").agg(F.count(F.lit(1)).alias("units"))
    return counts.join(products, "product_id").select("product_id", "product_name", "units")


def customer_product_mix(lines: DataFrame, product_ids=PRODUCT_COLUMNS) -> DataFrame:
    """Units per customer of each product id, one zero-filled ``units_N`` column each."""
    cols = [F.count_if(F.col("product_id") == n).alias(f"units_{n}") for n in product_ids]
    return lines.groupBy("customer_id").agg(*cols)


def largest_delivery(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The delivered order with the most lines with a product (ties to the lowest id)."""
    per_order = delivered_lines(lines, deliveries).groupBy("order_id").agg(F.count("product_id").alias("units"))
    return per_order.orderBy(F.desc("units"), F.asc("order_id")).limit(1)


def customisation_split(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per customer, delivered units without and with any modifier."""
    clean = clean_order_lines(delivered_lines(lines, deliveries))
    plain = F.col("exclusions").isNull() & F.col("extras").isNull()
    return clean.groupBy("customer_id").agg(
        F.count_if(plain).alias("unchanged"), F.count_if(~plain).alias("changed"))


def fully_customised(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered units carrying both exclusions and extras (null with no delivered line)."""
    clean = clean_order_lines(delivered_lines(lines, deliveries))
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return clean.agg(F.sum(F.when(both, 1).otherwise(0)).cast("bigint").alias("units"))


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Lines with a product per hour of the day, for hours that have any line."""
    return lines.groupBy(F.hour("order_time").alias("hour_of_day")).agg(F.count("product_id").alias("units"))


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Distinct orders per day name, sorted by the name."""
    return (lines.groupBy(weekday_name("order_time").alias("day_of_week"))
            .agg(F.count_distinct("order_id").alias("orders")).orderBy("day_of_week"))


def weekly_volume(lines: DataFrame, origin: dt.date = TRADING_ORIGIN, days: int = 7) -> DataFrame:
    """Orders and units per seven-day period counted from ``origin``."""
    week = period_number(F.to_date("order_time"), origin, days).alias("week")
    return lines.groupBy(week).agg(F.count_distinct("order_id").alias("orders"),
                                   F.count(F.lit(1)).alias("units"))


def approx_orders_by_weekday(lines: DataFrame) -> DataFrame:
    """Approximate distinct orders per day name, by one sketch for each; sorted by the name."""
    days = approx_distinct_by(lines, [weekday_name("order_time").alias("day_of_week")], "order_id", "orders")
    return days.orderBy("day_of_week")


def repeat_order_rate(lines: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """Per calendar month of a customer's first order: customers, those who
    placed another order within ``days`` days of it (a second distinct order
    timed no later than the first order's time plus ``days`` days), and their
    share in percent, rounded half up to two places.

    Only a customer's two earliest orders matter. They are found per customer
    and share of the orders first, so the orders of a customer with a large
    part of all orders are never in one task. Lines without a customer are
    left out.
    """
    orders = (lines.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id", "order_id").agg(F.min("order_time").alias("order_time"))
              .withColumn("share", F.pmod(F.xxhash64("order_id"), F.lit(ORDER_SHARES))))
    place = F.row_number().over(Window.partitionBy("customer_id", "share").orderBy(F.col("order_time").asc_nulls_last()))
    earliest = orders.withColumn("place", place).where("place <= 2")
    per_customer = earliest.groupBy("customer_id").agg(F.array_sort(F.collect_list("order_time")).alias("times")).select(
        F.get("times", F.lit(0)).alias("first_time"), F.get("times", F.lit(1)).alias("second_time"))
    repeat = F.col("second_time") <= F.timestamp_add("DAY", F.lit(days), F.col("first_time"))
    return (per_customer.groupBy(F.trunc(F.to_date("first_time"), "month").alias("first_order_month"))
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(repeat).cast("bigint").alias("repeat_customers"))
            .withColumn("repeat_percentage",
                        round_half_up_ratio(F.col("repeat_customers") * 100, F.col("customers"), 2)))


def run_units_ordered(spark: SparkSession, base: str) -> DataFrame:
    return units_ordered(Feeds(spark, base).order_lines)


def run_orders_placed(spark: SparkSession, base: str) -> DataFrame:
    return orders_placed(Feeds(spark, base).order_lines)


def run_deliveries_per_courier(spark: SparkSession, base: str) -> DataFrame:
    return deliveries_per_courier(Feeds(spark, base).deliveries)


def run_delivered_per_product(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return delivered_per_product(t.order_lines, t.deliveries, t.products)


def run_customer_product_mix(spark: SparkSession, base: str) -> DataFrame:
    return customer_product_mix(Feeds(spark, base).order_lines)


def run_largest_delivery(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return largest_delivery(t.order_lines, t.deliveries)


def run_customisation_split(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return customisation_split(t.order_lines, t.deliveries)


def run_fully_customised(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return fully_customised(t.order_lines, t.deliveries)


def run_volume_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return volume_by_hour(Feeds(spark, base).order_lines)


def run_volume_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    return volume_by_weekday(Feeds(spark, base).order_lines)


def run_weekly_volume(spark: SparkSession, base: str) -> DataFrame:
    return weekly_volume(Feeds(spark, base).order_lines)


def run_approx_orders_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    return approx_orders_by_weekday(Feeds(spark, base).order_lines)


def run_repeat_order_rate(spark: SparkSession, base: str) -> DataFrame:
    return repeat_order_rate(Feeds(spark, base).order_lines)
