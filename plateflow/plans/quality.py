"""Cross-feed data-quality report and the courier scorecard.

The report counts, per feed and check, the rows that fail; every check is
always present (0 when nothing fails). Row-level checks of one feed are
counted together in one aggregate pass; the ingredient check first reduces
order lines to their distinct modifier texts with a count, so only those
(few) texts are split and looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions import is_placeholder, parse_id_list
from plateflow.functions.cleaning import bad_tokens, long_id_tokens
from plateflow.functions.numeric import int_div
from plateflow.operators import count_rule_failures
from plateflow.plans.delivery import exact, speed_fits
from plateflow.plans.kitchen import clean_deliveries
from plateflow.plans.ratings import courier_rating_summary, is_valid_rating
from plateflow.sources import Feeds, stage_table, table_of


def _flag_membership(df: DataFrame, key: str, catalogue: DataFrame, catalogue_key: str, flag: str) -> DataFrame:
    known = catalogue.select(F.col(catalogue_key).alias(key)).distinct().withColumn(flag, F.lit(True))
    return df.join(known, key, "left")


def order_line_checks(lines: DataFrame, products: DataFrame, ingredients: DataFrame) -> DataFrame:
    rows = _flag_membership(lines, "product_id", products, "product_id", "_known_product")
    counted = count_rule_failures(rows, {
        "null_customer": F.col("customer_id").isNull(),
        "unknown_product": F.col("_known_product").isNull(),
        "bad_token": (bad_tokens("exclusions") > 0) | (bad_tokens("extras") > 0),
    }, "order_lines")
    combos = lines.groupBy("exclusions", "extras").agg(F.count(F.lit(1)).alias("n"))
    # An id too long for the column is in no catalogue; null stands for it.
    too_long = F.array_repeat(F.lit(None).cast("bigint"), long_id_tokens("exclusions") + long_id_tokens("extras"))
    ids = combos.select("exclusions", "extras", "n", F.explode(
        F.concat(parse_id_list("exclusions"), parse_id_list("extras"), too_long)).alias("ingredient_id"))
    flagged = (_flag_membership(ids, "ingredient_id", ingredients, "ingredient_id", "_known")
               .groupBy("exclusions", "extras")
               .agg(F.max("n").alias("n"), F.count_if(F.col("_known").isNull()).alias("unknown")))
    failing = flagged.where(F.col("unknown") > 0).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failing_rows"))
    return counted.unionByName(failing.select(
        F.lit("order_lines").alias("table_name"), F.lit("unknown_ingredient").alias("check_name"),
        F.col("failing_rows").cast("bigint")))


def delivery_checks(deliveries: DataFrame, lines: DataFrame, couriers: DataFrame) -> DataFrame:
    raw = {"raw_pickup": F.col("pickup_time"), "raw_distance": F.col("distance"), "raw_duration": F.col("duration")}
    rows = clean_deliveries(deliveries.withColumns(raw), keep=tuple(raw))
    rows = _flag_membership(rows, "courier_id", couriers, "courier_id", "_known_courier")
    rows = _flag_membership(rows, "order_id", lines, "order_id", "_has_lines")

    def bad(raw_col: str, clean_col: str):
        return ~is_placeholder(raw_col) & F.col(clean_col).isNull()

    return count_rule_failures(rows, {
        "null_courier": F.col("courier_id").isNull(),
        "unknown_courier": F.col("courier_id").isNotNull() & F.col("_known_courier").isNull(),
        "bad_pickup_time": bad("raw_pickup", "pickup_time"),
        "bad_distance": bad("raw_distance", "distance"),
        "bad_duration": bad("raw_duration", "duration"),
        "zero_duration": F.col("duration") == 0,
        "orphan_order": F.col("_has_lines").isNull(),
    }, "deliveries")


def rating_checks(ratings: DataFrame) -> DataFrame:
    per_order = ratings.groupBy("order_id").agg(
        F.count_if(~F.coalesce(is_valid_rating(), F.lit(False))).alias("invalid"), F.count(F.lit(1)).alias("n"))
    repeated = F.when(F.col("order_id").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)
    totals = per_order.agg(F.coalesce(F.sum("invalid"), F.lit(0)).alias("invalid"), F.coalesce(F.sum(repeated), F.lit(0)).alias("repeat_order"))
    return totals.select(F.lit("ratings").alias("table_name"), F.explode(F.create_map(
        F.lit("invalid"), "invalid", F.lit("repeat_order"), "repeat_order")).alias("check_name", "failing_rows"))


def order_data_quality(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame, products: DataFrame,
                       ingredients: DataFrame, couriers: DataFrame) -> DataFrame:
    """Failing row counts per (table_name, check_name) over the three feeds."""
    return (order_line_checks(lines, products, ingredients)
            .unionByName(delivery_checks(deliveries, lines, couriers))
            .unionByName(rating_checks(ratings)))


def courier_scorecard(couriers: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per registered courier: delivered orders, success and completion
    percentages, mean speed (exact, 2 places half-up) and mean rating."""
    clean = clean_deliveries(deliveries)
    done = F.col("cancellation").isNull()
    moving = done & F.col("distance").isNotNull() & (F.col("duration") > 0)
    speed = F.when(moving & speed_fits("distance", "duration"), exact("distance") * 60 / exact("duration"))
    rough = F.when(moving, F.col("distance") * 60 / F.col("duration"))
    stats = clean.groupBy("courier_id").agg(
        F.count_if(done).alias("delivered_orders"),
        int_div(F.count("distance") * 100, F.count(F.lit(1))).alias("success_percentage"),
        int_div(F.count_if(done) * 100, F.count(F.lit(1))).alias("completion_percentage"),
        # One unreadable speed takes the whole mean to doubles.
        F.when(F.count(speed) == F.count(rough), F.round(F.avg(speed), 2).cast("double")).otherwise(F.round(F.avg(rough), 2)).alias("avg_speed"))
    rated = courier_rating_summary(ratings).select("courier_id", "avg_rating")
    return (couriers.join(stats, "courier_id", "left").join(rated, "courier_id", "left")
            .select("courier_id", "registration_date",
                    F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"),
                    "success_percentage", "completion_percentage", "avg_speed", "avg_rating"))


def run_order_data_quality(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    report = order_data_quality(t.order_lines, t.deliveries, t.ratings, t.products, t.ingredients, t.couriers)
    return stage_table(report, table_of(base, "order_data_quality"))


def run_courier_scorecard(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return stage_table(courier_scorecard(t.couriers, t.deliveries, t.ratings), table_of(base, "courier_scorecard"))
