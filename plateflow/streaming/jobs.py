"""Streaming feed jobs.

Each job reads a feed as a stream in arrival order, applies the same
DataFrame functions as its batch counterpart and records its progress in a
checkpoint, so a stop and restart neither loses nor repeats rows. By default
a job processes everything available and stops (``availableNow``); pass
another trigger, e.g. ``{"processingTime": "1 minute"}`` with ``wait=False``,
to keep it running. A micro-batch takes all files that have arrived, or at
most ``files_per_batch``.

Keyed results (upserts, running counts) are written per micro-batch into a
keyed change log and read back as the latest row per key; aggregations run in
update mode, so a batch writes only the keys it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from plateflow.functions.timing import instant_of, wall_clock_of
from plateflow.operators import flag_rules
from plateflow.plans.kitchen import clean_deliveries, clean_order_lines, delivered
from plateflow.plans.loyalty import loyalty_points_all_customers, member_join_dates
from plateflow.plans.ratings import RATING_COLUMNS, rating_rules
from plateflow.sources import Feeds
from plateflow.streaming.keyed_log import latest_per_key, read_current, write_batch
from plateflow.streaming.sources import feed_stream, read_or_empty, stream_location

AVAILABLE_NOW = {"availableNow": True}
LATE_LINES_AFTER = "4 days"


def _run(writer, trigger: dict | None, wait: bool) -> None:
    query = writer.trigger(**(trigger or AVAILABLE_NOW)).start()
    if wait:
        query.awaitTermination()


def _keyed(stream: DataFrame, spark: SparkSession, job: str, base: str, keys: list[str],
           trigger: dict | None, wait: bool) -> DataFrame:
    """Run an update-mode aggregate into a keyed log; return the current rows."""
    loc = stream_location(spark, job, base)
    writer = (stream.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, loc.data, batch_id))
              .option("checkpointLocation", loc.checkpoint))
    _run(writer, trigger, wait)
    return read_current(spark, loc.data, stream.schema, keys)


def stream_clean_order_lines(spark: SparkSession, base: str, trigger: dict | None = None,
                             wait: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Clean arriving order lines and append them to a Parquet table, exactly
    once through the file sink's commit log."""
    loc = stream_location(spark, "stream_clean_order_lines", base)
    cleaned = clean_order_lines(feed_stream(spark, base, "order_lines", files_per_batch))
    _run(cleaned.writeStream.format("parquet").option("path", loc.data)
         .option("checkpointLocation", loc.checkpoint), trigger, wait)
    return read_or_empty(spark, loc.data, cleaned.schema)


def stream_upsert_deliveries(spark: SparkSession, base: str, trigger: dict | None = None,
                             wait: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Upsert cleaned delivery records on order_id: a later arrival (later
    batch, later file of a batch, or later row of a file) replaces an earlier one."""
    loc = stream_location(spark, "stream_upsert_deliveries", base)
    raw = feed_stream(spark, base, "deliveries", files_per_batch).withColumn("_seq", F.struct(
        "_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index"))
    arriving = clean_deliveries(raw, keep=("_seq",))
    target = StructType([f for f in arriving.schema.fields if f.name != "_seq"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_per_key(batch, ["order_id"], "_seq"), loc.data, batch_id)

    _run(arriving.writeStream.foreachBatch(merge).option("checkpointLocation", loc.checkpoint), trigger, wait)
    return read_current(spark, loc.data, target, ["order_id"])


def hourly_units(lines: DataFrame) -> DataFrame:
    """Lines per one-hour event-time window of order_time."""
    w = F.window("order_time", "1 hour")
    return lines.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("units")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "units")


def stream_hourly_units(spark: SparkSession, base: str, trigger: dict | None = None,
                        wait: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Hourly units kept current as lines stream in; late lines update their
    window however late they are (state holds every window)."""
    counts = hourly_units(feed_stream(spark, base, "order_lines", files_per_batch))
    return _keyed(counts, spark, "stream_hourly_units", base, ["window_start"], trigger, wait)


def stream_hourly_units_watermarked(spark: SparkSession, base: str, late_after: str = LATE_LINES_AFTER,
                                    trigger: dict | None = None, wait: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Hourly units with a watermark: windows more than ``late_after`` behind
    the latest event time are closed and evicted from state, and lines that
    arrive for them afterwards are dropped. Watermarks need an instant, so
    the zone-free order time is read as UTC for the event clock."""
    lines = (feed_stream(spark, base, "order_lines", files_per_batch).withColumn("event_time", instant_of("order_time"))
             .withWatermark("event_time", late_after))
    w = F.window("event_time", "1 hour")
    counts = lines.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("units")).select(
        wall_clock_of("w.start").alias("window_start"), wall_clock_of("w.end").alias("window_end"), "units")
    return _keyed(counts, spark, "stream_hourly_units_watermarked", base, ["window_start"], trigger, wait)


def stream_courier_deliveries(spark: SparkSession, base: str, trigger: dict | None = None,
                              wait: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Running count of delivered orders per courier."""
    done = delivered(clean_deliveries(feed_stream(spark, base, "deliveries", files_per_batch)))
    counts = done.groupBy("courier_id").agg(F.count(F.lit(1)).alias("orders"))
    return _keyed(counts, spark, "stream_courier_deliveries", base, ["courier_id"], trigger, wait)


def stream_loyalty_points(spark: SparkSession, base: str, trigger: dict | None = None,
                          wait: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Member points kept current as purchases stream in. Points are kept for all
    customers and members are picked when the result is read, so no micro-batch
    joins purchases to members, and who enrols later has all points."""
    t = Feeds(spark, base)
    purchases = feed_stream(spark, base, "purchases", files_per_batch)
    points = loyalty_points_all_customers(purchases, t.menu)
    current = _keyed(points, spark, "stream_loyalty_points", base, ["customer_id"], trigger, wait)
    return current.join(member_join_dates(t.members), "customer_id", "left_semi")


CLAIM_HOURS = 2


def order_events(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows of both feeds in one shape, so that one aggregate per order joins them
    whatever order they arrive in."""
    return lines.select("order_id", "customer_id", "order_time", "product_id", F.lit(0).alias("taken")).unionByName(
        deliveries.select("order_id", F.lit(None).cast("bigint").alias("customer_id"), F.lit(None).cast("timestamp_ntz").alias("order_time"),
                          F.lit(None).cast("bigint").alias("product_id"), F.lit(1).alias("taken")))


def order_states(events: DataFrame) -> DataFrame:
    """What is known of each order: customer, first and last time of its lines, units, and whether a courier has taken it."""
    return events.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"), F.max("order_time").alias("last_time"),
        F.count("product_id").alias("units"), F.max("taken").alias("taken"))


def unclaimed(states: DataFrame, hours: int = CLAIM_HOURS) -> DataFrame:
    """Orders without a delivery ``hours`` or more before the latest order time seen."""
    latest = states.select(F.max("last_time")).scalar()
    due = F.timestamp_add("HOUR", F.lit(hours), "order_time") <= latest
    return states.where((F.col("taken") == 0) & due).select("order_id", "customer_id", "order_time", "units")


def unclaimed_orders(spark: SparkSession, base: str, hours: int = CLAIM_HOURS) -> DataFrame:
    """The present report of ``stream_unclaimed_orders``, also while it runs."""
    loc = stream_location(spark, "stream_unclaimed_orders", base)
    t = Feeds(spark, base)
    schema = order_states(order_events(t.order_lines, t.deliveries)).schema
    return unclaimed(read_current(spark, loc.data, schema, ["order_id"]), hours)


def stream_unclaimed_orders(spark: SparkSession, base: str, trigger: dict | None = None, wait: bool = True,
                            files_per_batch: int | None = None, hours: int = CLAIM_HOURS) -> DataFrame:
    """Orders that no courier has taken in time, while orders and deliveries stream in.

    Both streams feed one state per order, which is kept: a line or delivery
    counts however late it comes, and an order already reported leaves the
    report when its delivery arrives. ``unclaimed_orders`` reads the report at any time.
    """
    events = order_events(feed_stream(spark, base, "order_lines", files_per_batch), feed_stream(spark, base, "deliveries", files_per_batch))
    return unclaimed(_keyed(order_states(events), spark, "stream_unclaimed_orders", base, ["order_id"], trigger, wait), hours)


DISH_DAY = ["order_date", "product_name"]


def daily_dish_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units and sales of each dish per day, of dated purchases on the menu."""
    counted = purchases.where(F.col("order_date").isNotNull()).groupBy("order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("n") * F.coalesce("price", F.lit(0))
    return counted.join(menu, "product_id").groupBy(*DISH_DAY).agg(
        F.sum("n").alias("units"), F.sum(value).cast("bigint").alias("sales"))


def stream_daily_dish_sales(spark: SparkSession, base: str, trigger: dict | None = None,
                            wait: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Daily sales per dish, kept current while purchases arrive, many of them weeks late.

    The result is stored by day. A batch adds up what it brings, reads the days
    it touches and writes only those anew, into a folder of its own; a day
    counts as its latest batch has it. A batch that is repeated after a failure
    starts from the batches before it, so nothing counts twice.
    """
    loc = stream_location(spark, "stream_daily_dish_sales", base)
    t = Feeds(spark, base)
    result = daily_dish_sales(t.purchases, t.menu).schema
    logged = StructType(result.fields + [StructField("batch_id", LongType())])

    def add(batch: DataFrame, batch_id: int) -> None:
        new = daily_dish_sales(batch, t.menu).persist()
        days = [r.order_date for r in new.select("order_date").distinct().collect()]  # calendar days
        before = read_or_empty(spark, loc.data, logged).where(F.col("order_date").isin(days) & (F.col("batch_id") < batch_id))
        merged = latest_per_key(before, DISH_DAY, "batch_id").unionByName(new).groupBy(*DISH_DAY).agg(
            F.sum("units").alias("units"), F.sum("sales").alias("sales"))
        merged.repartition("order_date").write.mode("overwrite").partitionBy("order_date").parquet(f"{loc.data}/batch_id={batch_id}")
        new.unpersist()

    purchases = feed_stream(spark, base, "purchases", files_per_batch)
    _run(purchases.writeStream.foreachBatch(add).option("checkpointLocation", loc.checkpoint), trigger, wait)
    return latest_per_key(read_or_empty(spark, loc.data, logged), DISH_DAY, "batch_id").select(*result.fieldNames())


def stream_ratings_validation(spark: SparkSession, base: str, trigger: dict | None = None,
                              wait: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Validate ratings as they arrive: valid rows go to the loaded table,
    the others to a quarantine table with the rules they break."""
    loc = stream_location(spark, "stream_ratings_validation", base)
    valid_path, quarantine_path = f"{loc.data}/valid", f"{loc.data}/quarantine"
    flagged = flag_rules(feed_stream(spark, base, "ratings", files_per_batch).select(*RATING_COLUMNS), rating_rules())

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.size("broken_rules") == 0).select(*RATING_COLUMNS), valid_path, batch_id)
        write_batch(batch.where(F.size("broken_rules") > 0), quarantine_path, batch_id)
        batch.unpersist()

    _run(flagged.writeStream.foreachBatch(route).option("checkpointLocation", loc.checkpoint), trigger, wait)
    loaded = StructType(flagged.select(*RATING_COLUMNS).schema.fields + [StructField("batch_id", LongType())])
    return read_or_empty(spark, valid_path, loaded).select(*RATING_COLUMNS)
