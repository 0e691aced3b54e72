"""Courier planning and pay: deliveries under way at once, working shifts and
monthly pay.

Questions about what overlaps in time need all earlier deliveries, which one
task can't sort. So deliveries are first reduced to one row per second (and
courier), which no day has more than 86,400 of; each day is then worked through
by itself, on top of what the days before it carry over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.functions import QUANTITY_TYPE
from plateflow.functions.timing import epoch_seconds, wall_clock_of
from plateflow.operators import flag_rules
from plateflow.plans.kitchen import clean_deliveries, delivered
from plateflow.sources import Feeds, stage_table, table_of

DAY = 86_400
BREAK_HOURS = 3
PAY_PER_KM = "0.3"
#: 9999-12-31 23:59:59: deliveries with absurd durations end then.
LAST_SECOND = 253_402_300_799


def _wall_clock(seconds: Column) -> Column:
    return wall_clock_of(F.timestamp_seconds(seconds))


def _day(seconds: Column) -> Column:
    return F.floor(seconds / DAY)


def _earlier(*keys: str, order: str):
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def deliveries_under_way(deliveries: DataFrame) -> DataFrame:
    """Most deliveries under way at the same time on each day of pickup, and when.

    A delivery counts from its pickup until its duration has passed. Each adds
    one at its start and takes one away at its end; the running sum is the
    number under way. It starts each day with what earlier days left open, so
    deliveries that run over midnight or for many days count. Only the daily
    totals are summed over the whole calendar.
    """
    done = delivered(clean_deliveries(deliveries)).where(F.col("pickup_time").isNotNull() & (F.col("duration") > 0))
    start = epoch_seconds("pickup_time")
    # Pickups are whole seconds, so an end within a second can wait for the next one.
    end = F.least(start + F.ceil(F.least(F.col("duration") * 60, F.lit(float(LAST_SECOND)))), F.lit(LAST_SECOND + 1))
    changes = done.select(F.explode(F.array(
        F.struct(start.alias("second"), F.lit(1).alias("change"), F.lit(1).alias("pickups")),
        F.struct(end.alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("pickups")))).alias("c")).select("c.*")
    seconds = changes.groupBy("second").agg(F.sum("change").alias("change"), F.sum("pickups").alias("pickups")).withColumn("day", _day(F.col("second")))
    days = seconds.groupBy("day").agg(F.sum("change").alias("net"))
    carried = days.select("day", F.coalesce(F.sum("net").over(_earlier(order="day")), F.lit(0)).alias("carried"))
    running = F.sum("change").over(Window.partitionBy("day").orderBy("second").rowsBetween(Window.unboundedPreceding, 0))
    under_way = seconds.withColumn("running", running).where(F.col("pickups") > 0).join(carried, "day").select(
        "day", "second", "pickups", (F.col("carried") + F.col("running")).alias("open"))
    busiest = F.max(F.struct("open", F.negative("second").alias("early"))).alias("busiest")
    return under_way.groupBy("day").agg(F.sum("pickups").alias("deliveries"), busiest).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("delivery_day"), "deliveries",
        F.col("busiest.open").alias("peak"), _wall_clock(F.negative("busiest.early")).alias("peak_time"))


def courier_pickups(deliveries: DataFrame) -> DataFrame:
    """Delivered orders per courier and second of pickup, with the latest end;
    times are seconds since 1970. A missing duration counts as none."""
    done = delivered(clean_deliveries(deliveries)).where(F.col("courier_id").isNotNull() & F.col("pickup_time").isNotNull())
    start = epoch_seconds("pickup_time")
    end = F.least(start + F.coalesce("duration", F.lit(0.0)) * 60, F.lit(float(LAST_SECOND)))
    return done.groupBy("courier_id", start.alias("start")).agg(F.max(end).alias("end"), F.count(F.lit(1)).alias("n")).withColumn("day", _day(F.col("start")))


def courier_shifts(pickups: DataFrame, break_hours: float = BREAK_HOURS) -> DataFrame:
    """Working shifts of each courier with the minutes spent on the road, from ``courier_pickups``.

    A delivery picked up ``break_hours`` or more after the latest end of all
    earlier ones starts a new shift. Time during which several deliveries last
    counts once.
    """
    days = pickups.groupBy("courier_id", "day").agg(F.max("end").alias("last_end"))
    before = days.select("courier_id", "day", F.max("last_end").over(_earlier("courier_id", order="day")).alias("carried"))
    # greatest() ignores nulls, so only a courier's very first pickup has no earlier end.
    earlier_end = F.greatest("carried", F.max("end").over(_earlier("courier_id", "day", order="start")))
    marked = (pickups.join(before, ["courier_id", "day"]).withColumn("earlier_end", earlier_end)
              .withColumn("opens", F.when(F.col("start") < F.col("earlier_end") + break_hours * 3600, 0).otherwise(1)))
    opened = marked.groupBy("courier_id", "day").agg(F.sum("opens").alias("opened"))
    numbers = opened.select("courier_id", "day", F.coalesce(F.sum("opened").over(_earlier("courier_id", order="day")), F.lit(0)).alias("shifts_before"))
    within = F.sum("opens").over(Window.partitionBy("courier_id", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, 0))
    on_road = F.greatest(F.lit(0.0), F.col("end") - F.greatest(F.col("start").cast("double"), F.col("earlier_end")))
    return (marked.withColumn("within", within).join(numbers, ["courier_id", "day"])
            .groupBy("courier_id", (F.col("shifts_before") + F.col("within")).alias("shift"))
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("deliveries"), F.sum(on_road).alias("on_road"))
            .select("courier_id", _wall_clock(F.col("start")).alias("shift_start"),
                    F.timestamp_add("MICROSECOND", F.round((F.col("end") - F.floor("end")) * 1_000_000).cast("bigint"), _wall_clock(F.floor("end"))).alias("shift_end"),
                    "deliveries", (F.col("on_road") / 60).alias("road_minutes")))


def flagged_pay(deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Delivered rows with the reasons for which they can't be paid yet (none if they can)."""
    known = couriers.select("courier_id", F.lit(True).alias("known")).distinct()
    rows = delivered(clean_deliveries(deliveries)).join(known, "courier_id", "left")
    return flag_rules(rows, {
        "courier_missing_or_unknown": F.col("known").isNull(),
        "no_pickup_time": F.col("pickup_time").isNull(),
        "no_distance": F.col("distance").isNull(),
    }, "reasons").drop("known")


def courier_payroll(flagged: DataFrame, pay_per_km: str = PAY_PER_KM) -> DataFrame:
    """Pay per courier and month of pickup, of the rows of ``flagged_pay`` without a reason.

    Kilometres are summed and paid on exact decimals and rounded once, halves
    up. Sums from 10^15 km on, which only a broken feed has, are paid on doubles.
    """
    payable = flagged.where(F.size("reasons") == 0)
    rate = F.lit(pay_per_km).cast("decimal(10,4)")
    totals = payable.groupBy("courier_id", F.trunc(F.to_date("pickup_time"), "month").alias("pay_month")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("distance").alias("rough"), F.sum(F.col("distance").try_cast(QUANTITY_TYPE)).alias("exact"))
    fits = F.col("rough") < 1e15
    return totals.select(
        "courier_id", "pay_month", "deliveries", F.when(fits, F.col("exact").cast("double")).otherwise(F.col("rough")).alias("total_km"),
        F.when(fits, F.round(F.when(fits, F.col("exact")).cast("decimal(25,9)") * rate, 2).cast("double"))
        .otherwise(F.round(F.col("rough") * float(pay_per_km), 2)).alias("pay"))


def run_deliveries_under_way(spark: SparkSession, base: str) -> DataFrame:
    return deliveries_under_way(Feeds(spark, base).deliveries)


def run_courier_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Shifts of a feed folder; the pickups are staged, as they are read several times."""
    return courier_shifts(stage_table(courier_pickups(Feeds(spark, base).deliveries), table_of(base, "courier_pickups")))


def run_courier_payroll(spark: SparkSession, base: str) -> DataFrame:
    """Monthly pay; deliveries that can't be paid go to the table ``unpaid_deliveries`` with their reasons."""
    t = Feeds(spark, base)
    flagged = stage_table(flagged_pay(t.deliveries, t.couriers), table_of(base, "payroll_flagged"))
    stage_table(flagged.where(F.size("reasons") > 0), table_of(base, "unpaid_deliveries"))
    return courier_payroll(flagged)
