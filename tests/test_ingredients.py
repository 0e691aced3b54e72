"""Ingredient jobs against their DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from plateflow.plans import ingredients, ingredients_sql
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    ("standard_ingredients", ingredients.run_standard_ingredients, ingredients_sql.STANDARD_INGREDIENTS_SQL),
    ("top_extra", ingredients.run_top_extra, ingredients_sql.TOP_EXTRA_SQL),
    ("top_exclusion", ingredients.run_top_exclusion, ingredients_sql.TOP_EXCLUSION_SQL),
    ("line_labels", ingredients.run_line_labels, ingredients_sql.LINE_LABELS_SQL),
    ("line_ingredients", ingredients.run_line_ingredients, ingredients_sql.LINE_INGREDIENTS_SQL),
    ("ingredient_usage", ingredients.run_ingredient_usage, ingredients_sql.INGREDIENT_USAGE_SQL),
    ("ingredient_usage_delivered", ingredients.run_ingredient_usage_delivered,
     ingredients_sql.INGREDIENT_USAGE_DELIVERED_SQL),
    ("weekly_ingredient_usage", ingredients.run_weekly_ingredient_usage,
     ingredients_sql.WEEKLY_INGREDIENT_USAGE_SQL),
    ("top_extra_per_product", ingredients.run_top_extra_per_product, ingredients_sql.TOP_EXTRA_PER_PRODUCT_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_cache, folder, name, job, sql):
    base = data_dir(folder)
    assert_matches_sql(job(spark, base), duck_cache(base), sql)


def test_lines_of_one_common_dish_are_dealt_to_many_tasks(spark):
    lines = spark.range(4000).selectExpr("id AS order_id", "1L AS product_id", "CAST(null AS string) AS exclusions", "CAST(null AS string) AS extras")
    lists = spark.createDataFrame([(1, None, None, "Pie: Ham")], "product_id bigint, exclusions string, extras string, item string")
    named = ingredients.dish_lines(lines, lists, 16)
    sizes = [r["count"] for r in named.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 2000
