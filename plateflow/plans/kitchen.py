"""Cleaning and staging of the delivery kitchen feeds.

Raw ``order_lines`` carry modifier lists as free text with several spellings
of "missing"; raw ``deliveries`` carry times, distances and durations as text
with units. Everything downstream reads the cleaned forms defined here. All
cleaning is row-local projection (no shuffle); only the dense record numbers
need a range shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions import (
    DISTANCE_UNITS, DURATION_UNITS, null_if_placeholder, parse_id_list, parse_quantity, parse_timestamp,
)
from plateflow.operators import dense_number
from plateflow.sources import Feeds, stage_table, table_of

LINE_COLUMNS = ["order_id", "customer_id", "product_id", "exclusions", "extras", "order_time"]
# Order that defines record numbers: time, then every raw column, nulls first.
RECORD_ORDER = ["order_time", "order_id", "customer_id", "product_id", "exclusions", "extras"]


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Placeholder modifier text becomes null; every other value is kept as is."""
    return lines.select("order_id", "customer_id", "product_id",
                        null_if_placeholder("exclusions").alias("exclusions"),
                        null_if_placeholder("extras").alias("extras"), "order_time")


def clean_deliveries(deliveries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed pickup time, distance (km), duration (minutes) and cancellation;
    ``keep`` names extra input columns to carry along."""
    return deliveries.select(
        "order_id", "courier_id",
        parse_timestamp("pickup_time").alias("pickup_time"),
        parse_quantity("distance", DISTANCE_UNITS).alias("distance"),
        parse_quantity("duration", DURATION_UNITS).alias("duration"),
        null_if_placeholder("cancellation").alias("cancellation"), *keep)


def delivered(deliveries_clean: DataFrame) -> DataFrame:
    """Cleaned deliveries that were not cancelled."""
    return deliveries_clean.where(F.col("cancellation").isNull())


def delivered_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines of orders that have a delivery row with no cancellation (a semi
    join on order_id: lines are never multiplied)."""
    done = delivered(clean_deliveries(deliveries)).select("order_id")
    return lines.join(done, "order_id", "left_semi")


def recipe_items(recipes: DataFrame) -> DataFrame:
    """One row per numeric entry of each recipe's topping list (repeats kept)."""
    return recipes.select("product_id", F.explode(parse_id_list("toppings")).alias("ingredient_id"))


def recipe_items_named(recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Recipe entries with ingredient names; ids missing from the catalogue are dropped."""
    return recipe_items(recipes).join(ingredients, "ingredient_id").select(
        "product_id", "ingredient_id", "ingredient_name")


def number_order_lines(lines: DataFrame, stored_as: str | None = None) -> DataFrame:
    """Cleaned lines with a dense 1-based ``record_id`` in the order of
    ``RECORD_ORDER`` (raw values, nulls first), so identical lines get
    distinct consecutive ids whatever the input partitioning. ``stored_as`` names a
    staged table for the step between, which each run replaces."""
    order = [F.col(c).asc_nulls_first() for c in RECORD_ORDER]
    numbered = dense_number(lines.select(*LINE_COLUMNS), order, "record_id", stored_as=stored_as)
    return numbered.select(
        "record_id", "order_id", "customer_id", "product_id",
        null_if_placeholder("exclusions").alias("exclusions"),
        null_if_placeholder("extras").alias("extras"), "order_time")


def line_extras(numbered: DataFrame) -> DataFrame:
    """One row per extra id on each numbered line; a double portion gives two rows."""
    return numbered.select("record_id", F.explode(parse_id_list("extras")).alias("extra_id"))


def line_exclusions(numbered: DataFrame) -> DataFrame:
    """One row per excluded id on each numbered line."""
    return numbered.select("record_id", F.explode(parse_id_list("exclusions")).alias("exclusion_id"))


# Jobs over a folder of feeds; each stages its result as a table.

def run_clean_order_lines(spark: SparkSession, base: str) -> DataFrame:
    return stage_table(clean_order_lines(Feeds(spark, base).order_lines), table_of(base, "clean_order_lines"))


def run_clean_deliveries(spark: SparkSession, base: str) -> DataFrame:
    return stage_table(clean_deliveries(Feeds(spark, base).deliveries), table_of(base, "clean_deliveries"))


def run_recipe_items(spark: SparkSession, base: str) -> DataFrame:
    return recipe_items(Feeds(spark, base).recipes)


def run_recipe_items_named(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return stage_table(recipe_items_named(t.recipes, t.ingredients), table_of(base, "recipe_items_named"))


def run_number_order_lines(spark: SparkSession, base: str) -> DataFrame:
    return stage_table(number_order_lines(Feeds(spark, base).order_lines, table_of(base, "number_order_lines_ranged")), table_of(base, "number_order_lines"))


def run_line_extras(spark: SparkSession, base: str) -> DataFrame:
    numbered = number_order_lines(Feeds(spark, base).order_lines, table_of(base, "line_extras_ranged"))
    return stage_table(line_extras(numbered), table_of(base, "line_extras"))


def run_line_exclusions(spark: SparkSession, base: str) -> DataFrame:
    numbered = number_order_lines(Feeds(spark, base).order_lines, table_of(base, "line_exclusions_ranged"))
    return stage_table(line_exclusions(numbered), table_of(base, "line_exclusions"))
