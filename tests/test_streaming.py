"""Streaming jobs end in the same state as their batch counterparts, and a
rerun over the same source neither loses nor repeats rows."""

import datetime as dt
import os

import pytest

from plateflow.plans import kitchen, loyalty, ratings, volume
from plateflow.sources import SCHEMAS, Feeds
from plateflow.streaming import jobs, jobs_sql
from plateflow.streaming.sources import stream_location
from tests.compare import assert_matches_sql
from tests.conftest import data_dir


def same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_clean_order_lines(spark, odd):
    first = jobs.stream_clean_order_lines(spark, odd)
    assert same_bag(first, kitchen.clean_order_lines(Feeds(spark, odd).order_lines))
    again = jobs.stream_clean_order_lines(spark, odd)
    assert again.count() == first.count()


def test_upsert_deliveries(spark, odd):
    first = jobs.stream_upsert_deliveries(spark, odd)
    assert same_bag(first, kitchen.clean_deliveries(Feeds(spark, odd).deliveries))
    assert same_bag(jobs.stream_upsert_deliveries(spark, odd), first)


def test_hourly_units(spark, odd):
    got = jobs.stream_hourly_units(spark, odd)
    assert same_bag(got, jobs.hourly_units(Feeds(spark, odd).order_lines))
    assert same_bag(jobs.stream_hourly_units(spark, odd), got)


def test_hourly_units_watermarked_counts_every_line_of_one_batch(spark, odd):
    got = jobs.stream_hourly_units_watermarked(spark, odd)
    assert same_bag(got, jobs.hourly_units(Feeds(spark, odd).order_lines))


def test_courier_deliveries(spark, odd):
    got = jobs.stream_courier_deliveries(spark, odd)
    assert same_bag(got, volume.deliveries_per_courier(Feeds(spark, odd).deliveries))


def test_loyalty_points(spark, odd):
    t = Feeds(spark, odd)
    got = jobs.stream_loyalty_points(spark, odd)
    assert same_bag(got, loyalty.loyalty_points(t.purchases, t.menu, t.members))


def test_ratings_validation(spark, odd):
    got = jobs.stream_ratings_validation(spark, odd)
    assert same_bag(got, ratings.valid_ratings(Feeds(spark, odd).ratings))
    assert jobs.stream_ratings_validation(spark, odd).count() == got.count()


def test_hourly_units_matches_sql(spark, duck_cache, odd):
    from plateflow.streaming import jobs_sql
    from tests.compare import assert_matches_sql
    assert_matches_sql(jobs.stream_hourly_units(spark, odd), duck_cache(odd), jobs_sql.HOURLY_UNITS_SQL)


def test_later_files_replace_deliveries_in_one_batch_and_after_a_restart(spark, tmp_path):
    def arrive(*rows):
        made = [(order, courier, "2020-01-02 12:10:00", "10km", "30", None) for order, courier in rows]
        spark.createDataFrame(made, SCHEMAS["deliveries"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/deliveries.parquet")

    def current():
        return sorted((r.order_id, r.courier_id) for r in jobs.stream_upsert_deliveries(spark, str(tmp_path)).collect())

    arrive((1, 10), (2, 10))
    arrive((1, 11), (1, 12))
    assert current() == [(1, 12), (2, 10)]
    arrive((2, 13), (3, 13))
    assert current() == [(1, 12), (2, 13), (3, 13)]


def arrive(spark, folder, name, rows):
    """Adds a file with ``rows`` to the feed ``name`` of ``folder``."""
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_unclaimed_orders(spark, duck_cache, odd):
    got = jobs.stream_unclaimed_orders(spark, odd)
    assert_matches_sql(got, duck_cache(odd), jobs_sql.UNCLAIMED_ORDERS_SQL)
    assert_matches_sql(jobs.unclaimed_orders(spark, odd), duck_cache(odd), jobs_sql.UNCLAIMED_ORDERS_SQL)


def test_late_deliveries_withdraw_a_report(spark, tmp_path):
    base, noon = str(tmp_path), dt.datetime(2021, 6, 1, 12)
    hours = [noon + dt.timedelta(hours=h) for h in range(5)]
    for name in ("order_lines", "deliveries", "products", "ingredients"):
        arrive(spark, base, name, [])
    arrive(spark, base, "order_lines", [(1, None, 3, None, None, hours[0]), (2, 5, None, None, None, hours[1]), (3, 5, 1, None, None, hours[2])])
    assert [tuple(r) for r in jobs.stream_unclaimed_orders(spark, base).collect()] == [(1, None, hours[0], 1)]
    # A delivery before its order, an earlier line of a known order, and a cancelled delivery.
    arrive(spark, base, "deliveries", [(4, 7, "x", None, None, None), (1, None, None, None, None, "Customer Cancellation")])
    arrive(spark, base, "order_lines", [(4, 5, 1, None, None, hours[0]), (2, 6, 1, None, None, hours[0]), (2, 6, 1, None, None, hours[0])])
    got = jobs.stream_unclaimed_orders(spark, base, files_per_batch=1)
    assert [tuple(r) for r in got.collect()] == [(2, 6, hours[0], 2)]
    arrive(spark, base, "order_lines", [(5, 5, 1, None, None, hours[4])])
    assert sorted(r.order_id for r in jobs.stream_unclaimed_orders(spark, base).collect()) == [2, 3]
    arrive(spark, base, "deliveries", [(2, 7, "x", None, None, None), (3, 7, "x", None, None, None)])
    assert jobs.stream_unclaimed_orders(spark, base).collect() == []


def test_daily_dish_sales(spark, duck_cache, odd):
    got = jobs.stream_daily_dish_sales(spark, odd)
    assert_matches_sql(got, duck_cache(odd), jobs_sql.DAILY_DISH_SALES_SQL)
    assert_matches_sql(jobs.stream_daily_dish_sales(spark, odd), duck_cache(odd), jobs_sql.DAILY_DISH_SALES_SQL)


def test_late_purchases_rewrite_only_their_days(spark, tmp_path):
    base, days = str(tmp_path), [dt.date(2021, 6, d) for d in (1, 2, 3)]
    arrive(spark, base, "menu", [(1, "soup", 5), (2, "soup", 7), (3, "tea", None)])
    arrive(spark, base, "purchases", [("a", days[0], 1), ("a", days[0], 1), ("b", days[1], 3), ("b", None, 3), ("b", days[1], 9)])
    jobs.stream_daily_dish_sales(spark, base)
    arrive(spark, base, "purchases", [("c", days[0], 2), ("c", days[2], 3)])
    got = jobs.stream_daily_dish_sales(spark, base)
    assert sorted(map(tuple, got.collect())) == [(days[0], "soup", 3, 17), (days[1], "tea", 1, 0), (days[2], "tea", 1, 0)]
    assert same_bag(got, jobs.daily_dish_sales(Feeds(spark, base).purchases, Feeds(spark, base).menu))
    written = spark.read.parquet(stream_location(spark, "stream_daily_dish_sales", base).data)
    assert {(r.batch_id, r.order_date) for r in written.collect()} == {(0, days[0]), (0, days[1]), (1, days[0]), (1, days[2])}


def test_a_repeated_batch_counts_once(spark, tmp_path):
    base, day = str(tmp_path), dt.date(2021, 6, 1)
    arrive(spark, base, "menu", [(1, "soup", 5)])
    for _ in range(2):
        arrive(spark, base, "purchases", [("a", day, 1)])
        jobs.stream_daily_dish_sales(spark, base)
    # As if the job had stopped after writing its last batch but before noting it as done.
    commits = stream_location(spark, "stream_daily_dish_sales", base).checkpoint.removeprefix("file:") + "/commits"
    for name in ("1", ".1.crc"):
        os.remove(f"{commits}/{name}")
    assert [tuple(r) for r in jobs.stream_daily_dish_sales(spark, base).collect()] == [(day, "soup", 2, 10)]
