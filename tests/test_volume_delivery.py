"""Order-volume and delivery jobs against their DuckDB statements."""

import pytest

from plateflow.plans import delivery, delivery_sql, volume, volume_sql
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    ("units_ordered", volume.run_units_ordered, volume_sql.UNITS_ORDERED_SQL),
    ("orders_placed", volume.run_orders_placed, volume_sql.ORDERS_PLACED_SQL),
    ("deliveries_per_courier", volume.run_deliveries_per_courier, volume_sql.DELIVERIES_PER_COURIER_SQL),
    ("delivered_per_product", volume.run_delivered_per_product, volume_sql.DELIVERED_PER_PRODUCT_SQL),
    ("customer_product_mix", volume.run_customer_product_mix, volume_sql.CUSTOMER_PRODUCT_MIX_SQL),
    ("largest_delivery", volume.run_largest_delivery, volume_sql.LARGEST_DELIVERY_SQL),
    ("customisation_split", volume.run_customisation_split, volume_sql.CUSTOMISATION_SPLIT_SQL),
    ("fully_customised", volume.run_fully_customised, volume_sql.FULLY_CUSTOMISED_SQL),
    ("volume_by_hour", volume.run_volume_by_hour, volume_sql.VOLUME_BY_HOUR_SQL),
    ("volume_by_weekday", volume.run_volume_by_weekday, volume_sql.VOLUME_BY_WEEKDAY_SQL),
    ("weekly_volume", volume.run_weekly_volume, volume_sql.WEEKLY_VOLUME_SQL),
    ("repeat_order_rate", volume.run_repeat_order_rate, volume_sql.REPEAT_ORDER_RATE_SQL),
    ("signup_cohorts", delivery.run_signup_cohorts, delivery_sql.SIGNUP_COHORTS_SQL),
    ("pickup_delay", delivery.run_pickup_delay, delivery_sql.PICKUP_DELAY_SQL),
    ("pickup_delay_per_order", delivery.run_pickup_delay_per_order, delivery_sql.PICKUP_DELAY_PER_ORDER_SQL),
    ("prep_time_per_order", delivery.run_prep_time_per_order, delivery_sql.PREP_TIME_PER_ORDER_SQL),
    ("prep_time_by_size", delivery.run_prep_time_by_size, delivery_sql.PREP_TIME_BY_SIZE_SQL),
    ("customer_distance", delivery.run_customer_distance, delivery_sql.CUSTOMER_DISTANCE_SQL),
    ("duration_spread", delivery.run_duration_spread, delivery_sql.DURATION_SPREAD_SQL),
    ("delivery_speed", delivery.run_delivery_speed, delivery_sql.DELIVERY_SPEED_SQL),
    ("courier_success_rate", delivery.run_courier_success_rate, delivery_sql.COURIER_SUCCESS_RATE_SQL),
    ("courier_completion_rate", delivery.run_courier_completion_rate, delivery_sql.COURIER_COMPLETION_RATE_SQL),
    ("courier_hourly_load", delivery.run_courier_hourly_load, delivery_sql.COURIER_HOURLY_LOAD_SQL),
    ("courier_idle_gaps", delivery.run_courier_idle_gaps, delivery_sql.COURIER_IDLE_GAPS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_cache, folder, name, job, sql):
    base = data_dir(folder)
    assert_matches_sql(job(spark, base), duck_cache(base), sql)


def test_sorted_outputs(spark):
    base = data_dir("sf0.01")
    days = [r.day_of_week for r in volume.run_volume_by_weekday(spark, base).collect()]
    assert days == sorted(days)
    sizes = [r.units for r in delivery.run_prep_time_by_size(spark, base).collect()]
    assert sizes == sorted(sizes)
