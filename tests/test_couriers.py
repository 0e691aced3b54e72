"""Courier planning and pay: SQL statements, a sweep in plain Python and worked rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from plateflow.plans import couriers, couriers_sql, volume
from plateflow.plans.kitchen import clean_deliveries, delivered
from plateflow.sources import SCHEMAS, Feeds, staging_path, table_of
from tests.compare import assert_matches_sql
from tests.conftest import data_dir

CASES = [
    ("deliveries_under_way", couriers.run_deliveries_under_way, couriers_sql.DELIVERIES_UNDER_WAY_SQL),
    ("courier_payroll", couriers.run_courier_payroll, couriers_sql.COURIER_PAYROLL_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck_cache, folder, name, job, sql):
    base = data_dir(folder)
    assert_matches_sql(job(spark, base), duck_cache(base), sql)


def feed(spark, rows):
    """Deliveries from (courier, pickup time, duration, distance)."""
    return spark.createDataFrame([(i, c, p, km, m, None) for i, (c, p, m, km) in enumerate(rows)], SCHEMAS["deliveries"])


def at(text):
    return dt.datetime.fromisoformat(text)


def test_deliveries_over_midnight_and_for_days_count(spark):
    rows = [(1, "2021-03-01 23:50:00", "20", "1"), (2, "2021-03-02 00:05:00", "5 mins", "1"), (2, "2021-03-02 00:10:00", "30", "1"),
            (3, "2021-03-02 12:00:00", "5000", "1"), (None, "2021-03-05 09:00:00", "0.5", "1"), (3, "2021-03-05 09:00:30", "1", "1"),
            (3, "2021-03-05 10:00:00", "0", "1"), (3, "tbc", "9", "1"), (9, "2021-03-08 09:00:00", "9" * 30, "1"), (9, "2021-03-09 08:00:00", "1", "1")]
    got = {r.delivery_day.isoformat(): (r.deliveries, r.peak, r.peak_time) for r in couriers.deliveries_under_way(feed(spark, rows)).collect()}
    # The first delivery ends at 00:10:00, when another one starts.
    assert got == {"2021-03-01": (1, 1, at("2021-03-01 23:50:00")), "2021-03-02": (3, 2, at("2021-03-02 00:05:00")),
                   "2021-03-05": (2, 2, at("2021-03-05 09:00:00")), "2021-03-08": (1, 1, at("2021-03-08 09:00:00")), "2021-03-09": (1, 2, at("2021-03-09 08:00:00"))}


def test_shifts_match_a_walk_in_python(spark):
    draw = random.Random(2)
    rows = []
    for _ in range(600):
        pickup = dt.datetime(2021, 5, 1) + dt.timedelta(seconds=draw.randrange(9 * 86_400))
        rows.append((draw.choice([7, 7, 7, 8, 9, None]), str(pickup), draw.choice(["30", "45.5", "", "0", "600", None]), "1"))
    expected = []
    for courier in (7, 8, 9):
        trips = sorted((at(p), at(p) + dt.timedelta(minutes=float(m or 0))) for c, p, m, _ in rows if c == courier)
        shift, latest = None, None
        for start, end in trips:
            if latest is None or start >= latest + dt.timedelta(hours=3):
                shift = [courier, start, end, 0, 0.0]
                expected.append(shift)
                latest = start
            shift[2], shift[3] = max(shift[2], end), shift[3] + 1
            shift[4] += max(0.0, (end - max(start, latest)).total_seconds() / 60)
            latest = max(latest, end)
    got = sorted(map(tuple, couriers.courier_shifts(couriers.courier_pickups(feed(spark, rows))).collect()))
    assert [g[:4] for g in got] == [tuple(e[:4]) for e in sorted(expected)]
    assert [round(g[4], 6) for g in got] == [round(e[4], 6) for e in sorted(expected)]


def test_shifts_hold_every_counted_delivery(spark):
    base = data_dir("sf0.01")
    shifts = couriers.run_courier_shifts(spark, base)
    wrong = shifts.where(F.col("road_minutes") > F.timestamp_diff("SECOND", "shift_start", "shift_end") / 60 + 1e-6)
    counted = delivered(clean_deliveries(Feeds(spark, base).deliveries)).where("courier_id is not null and pickup_time is not null").count()
    assert shifts.agg(F.sum("deliveries")).first()[0] == counted and wrong.count() == 0


def test_every_delivered_row_is_paid_or_set_aside(spark):
    base = data_dir("odd")
    paid = couriers.run_courier_payroll(spark, base).agg(F.sum("deliveries")).first()[0]
    aside = spark.read.parquet(staging_path(spark, table_of(base, "unpaid_deliveries")))
    delivered_rows = volume.run_deliveries_per_courier(spark, base).agg(F.sum("orders")).first()[0]
    assert paid + aside.count() == delivered_rows and aside.where(F.size("reasons") == 0).count() == 0


def test_pay_is_rounded_once(spark):
    rows = [(7, "2021-05-31 23:59:59", "1", "0.05"), (7, "2021-05-01 00:00:00", "1", "0.1"), (7, "2021-06-01 00:00:00", "1", "2000000000000000000km"),
            (8, "2021-05-01 00:00:00", "1", "5"), (7, None, "1", None), (None, "2021-05-01 00:00:00", None, "3")]
    flagged = couriers.flagged_pay(feed(spark, rows), spark.createDataFrame([(7, None)], SCHEMAS["couriers"]))
    got = {r.pay_month.month: (r.deliveries, r.total_km, r.pay) for r in couriers.courier_payroll(flagged).collect()}
    # 0.15 km at 0.30 are 0.045, which rounds up.
    assert got == {5: (2, 0.15, 0.05), 6: (1, 2e18, 6e17)}
    assert sorted(tuple(r.reasons) for r in flagged.collect() if r.reasons) == [
        ("courier_missing_or_unknown",), ("courier_missing_or_unknown",), ("no_pickup_time", "no_distance")]
