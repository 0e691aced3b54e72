"""Declared schemas of the loyalty and delivery feeds, and a lazy reader.

Each feed is one Parquet table ``<folder>/<name>.parquet``. Reading with the
declared schema (instead of inferring it) keeps jobs stable when a file
arrives with a column missing, and lets the scan prune to just the columns a
job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw feeds, as Spark DDL.
SCHEMAS = {
    "purchases": "customer_id string, order_date date, product_id bigint",
    "menu": "product_id bigint, product_name string, price int",
    "members": "customer_id string, join_date date",
    "order_lines": ("order_id bigint, customer_id bigint, product_id bigint, "
                    "exclusions string, extras string, order_time timestamp_ntz"),
    "deliveries": ("order_id bigint, courier_id bigint, pickup_time string, "
                   "distance string, duration string, cancellation string"),
    "ratings": ("rating_id bigint, order_id bigint, courier_id bigint, customer_id bigint, "
                "rating tinyint, comments string"),
    "couriers": "courier_id bigint, registration_date date",
    "products": "product_id bigint, product_name string",
    "recipes": "product_id bigint, toppings string",
    "ingredients": "ingredient_id bigint, ingredient_name string",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Feeds:
    """Lazily opened feeds of one folder: ``Feeds(spark, path).purchases``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
