"""Pricing, ratings and data-quality jobs against their DuckDB statements."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plateflow.plans import delivery, pricing, pricing_sql, quality, ratings
from plateflow.sources import append_table, Feeds, SCHEMAS, staging_path, table_of
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    ("revenue", pricing.run_revenue, pricing_sql.REVENUE_SQL),
    ("revenue_with_extras", pricing.run_revenue_with_extras, pricing_sql.REVENUE_WITH_EXTRAS_SQL),
    ("product_attach_rate", pricing.run_product_attach_rate, pricing_sql.PRODUCT_ATTACH_RATE_SQL),
    ("net_margin", pricing.run_net_margin, pricing_sql.NET_MARGIN_SQL),
    ("daily_revenue", pricing.run_daily_revenue, pricing_sql.DAILY_REVENUE_SQL),
    ("customer_order_summary", pricing.run_customer_order_summary, pricing_sql.CUSTOMER_ORDER_SUMMARY_SQL),
    ("delivery_report", pricing.run_delivery_report, pricing_sql.DELIVERY_REPORT_SQL),
    ("extend_catalogue", pricing.run_extend_catalogue, pricing_sql.EXTEND_CATALOGUE_SQL),
    ("load_ratings", ratings.run_load_ratings, pricing_sql.LOAD_RATINGS_SQL),
    ("courier_rating_summary", ratings.run_courier_rating_summary, pricing_sql.COURIER_RATING_SUMMARY_SQL),
    ("courier_rating_trend", ratings.run_courier_rating_trend, pricing_sql.COURIER_RATING_TREND_SQL),
    ("courier_scorecard", quality.run_courier_scorecard, pricing_sql.COURIER_SCORECARD_SQL),
    ("order_data_quality", quality.run_order_data_quality, pricing_sql.ORDER_DATA_QUALITY_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_cache, folder, name, job, sql):
    base = data_dir(folder)
    assert_matches_sql(job(spark, base), duck_cache(base), sql)


def test_extras_never_lower_revenue(spark):
    base = data_dir("odd")
    plain = pricing.run_revenue(spark, base).first().total_sales
    extra = pricing.run_revenue_with_extras(spark, base).first().total_sales
    assert extra >= plain


def test_catalogue_rerun_adds_once(spark):
    base = data_dir("odd")
    first = pricing.run_extend_catalogue(spark, base).collect()
    second = pricing.run_extend_catalogue(spark, base).collect()
    assert sorted(first) == sorted(second)
    # A made-up product that someone appended in between stays.
    products = Feeds(spark, base).products
    append_table(spark.createDataFrame([(900, "Seasonal")], products.schema), table_of(base, "products"))
    third = pricing.run_extend_catalogue(spark, base).collect()
    assert [r.product_name for r in third if r.product_id == 900] == ["Seasonal"] and len(third) == len(second) + 1
    assert sum(1 for r in second if r.product_name == "Supreme") == 1


def test_quarantine_names_broken_rules(spark):
    # Made-up ratings: one valid, one breaking three rules.
    rows = [(1, 10, 7, 4242, 5, "fine"), (2, None, 7, None, 6, "x" * 256), (3, 11, 7, 42, None, None)]
    df = spark.createDataFrame(rows, SCHEMAS["ratings"])
    loaded = ratings.load_ratings(df)
    assert sorted(r.rating_id for r in loaded.collect()) == [1, 3]
    bad = spark.read.parquet(staging_path(spark, table_of("", "ratings_quarantine"))).collect()
    assert len(bad) == 1 and set(bad[0].broken_rules) == {
        "order_id_not_null", "customer_id_not_null", "rating_between_1_and_5", "comments_at_most_255_chars"}


def test_catalogue_follows_its_feed(spark, tmp_path):
    base = str(tmp_path)

    def feed(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{base}/{name}.parquet")

    def stored():
        return sorted(map(tuple, pricing.run_extend_catalogue(spark, base).collect()))

    feed(products=[(1, "Pie")], recipes=[(1, "4")], ingredients=[(4, "egg"), (5, "ham")])
    assert stored() == [(1, "Pie", "4"), (2, "Supreme", "4, 5")]
    # Made-up later rows: a new dish, and one under the id that the added product got.
    feed(products=[(3, "Cake"), (2, "Clash")], recipes=[(3, "5"), (2, "5")])
    expected = [(1, "Pie", "4"), (2, "Supreme", "4, 5"), (3, "Cake", "5")]
    assert stored() == expected and stored() == expected
    assert [r.product_name for r in spark.read.parquet(staging_path(spark, table_of(base, "products_conflicting"))).collect()] == ["Clash"]


@pytest.mark.parametrize("absurd", ["500000000000000000km", "2000000000000000000", "9" * 40])
def test_one_absurd_distance_leaves_the_reports_standing(spark, absurd):
    km = float(absurd.removesuffix("km"))
    time = dt.datetime(2021, 1, 1, 12)
    lines = spark.createDataFrame([(i, 5, 1, None, None, time) for i in (1, 2, 3)], SCHEMAS["order_lines"])
    rows = [(1, 7, "2021-01-01 12:10:00", absurd, "30", None), (2, 7, "2021-01-01 12:10:00", "10", "30 mins", None), (3, 7, None, None, "0", None)]
    deliveries = spark.createDataFrame(rows, SCHEMAS["deliveries"])
    speeds = {r.order_id: r.avg_speed for r in delivery.delivery_speed(deliveries).collect()}
    assert speeds == {1: pytest.approx(2 * km), 2: 20.0, 3: None}
    assert delivery.customer_distance(lines, deliveries).first().avg_distance == pytest.approx((km + 10) / 2)
    products = spark.createDataFrame([(1, "Pie")], SCHEMAS["products"])
    margin = pricing.net_margin(lines, deliveries, products).first()
    assert margin.total_revenue == 36 and margin.courier_cost == pytest.approx(0.3 * km) and margin.left_over == pytest.approx(-0.3 * km)
    rated = spark.createDataFrame([(1, 1, 7, 5, 5, None)], SCHEMAS["ratings"])
    assert pricing.delivery_report(rated, lines, deliveries).first().avg_speed == pytest.approx(2 * km)
    card = quality.courier_scorecard(spark.createDataFrame([(7, None)], SCHEMAS["couriers"]), deliveries, rated).first()
    assert card.avg_speed == pytest.approx((2 * km + 20) / 2) and card.delivered_orders == 3


def test_sales_take_the_price_of_their_day(spark):
    day = [dt.date(2021, 1, d) for d in range(1, 8)]
    menu = spark.createDataFrame([(1, "soup", 1), (2, "soup", 1), (3, "tea", 1), (4, "pie", 1)], SCHEMAS["menu"])
    # Two prices for one date (the higher holds), a gap before the first price, one without an amount and one without a date.
    prices = spark.createDataFrame([("soup", day[2], 5), ("soup", day[2], 6), ("soup", day[4], None), ("soup", None, 9), ("tea", day[0], 2), ("cake", day[0], 3)],
                                   "product_name string, valid_from date, price int")
    rows = [("a", day[1], 1), ("a", day[2], 1), ("a", day[3], 2), ("b", day[3], 2), ("b", day[4], 1), ("b", day[6], 3), ("b", day[6], 4), ("b", None, 1), ("b", day[6], 9)]
    got = pricing.sales_at_day_price(spark.createDataFrame(rows, SCHEMAS["purchases"]), menu, prices)
    assert {(r.product_name, r.valid_from): tuple(r)[2:] for r in got.collect()} == {
        ("soup", None): (None, 1, None), ("soup", day[2]): (6, 3, 18), ("soup", day[4]): (None, 1, None), ("tea", day[0]): (2, 1, 2), ("pie", None): (None, 1, None)}
