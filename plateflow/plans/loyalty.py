"""Restaurant loyalty programme: spend, visits, favourites, enrolment and points.

Inputs are ``purchases`` (one row per dish sold; identical rows are separate
units), ``menu`` (fixed catalogue, one row per product id) and ``members``
(enrolments; a customer may be listed twice or without a date).

Scale notes. ``purchases`` is the only large table and one customer may hold
a large share of it, so per-customer picks are aggregates of structs (partial
aggregation on the map side) rather than windows over raw rows; windows only
run over rows already reduced to one per (customer, date). ``menu`` is tiny
and is joined after aggregating where the grouping allows it; Spark
broadcasts it by its measured size and falls back to a shuffle join if it
ever grew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.functions import round_half_up_ratio
from plateflow.operators import approx_distinct_by, best_per_group, count_rows, expand_counts
from plateflow.sources import Feeds, stage_table, table_of

RATE = 10
MULTIPLIER = 2
BONUS_PRODUCT = "tempura"
PROMO_CUTOFF = dt.date(2021, 1, 31)
PROMO_DAYS = 7
LAPSE_DAYS = 90
# Favourite-dish candidate compared as a whole: known dish first, then count,
# then the lower product id, carrying the name.
PICK_TYPE = "struct<known:boolean,count:bigint,low:bigint,name:string>"


def menu_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases of menu products, with name and price (unknown or null ids dropped)."""
    return purchases.join(menu, "product_id").select(
        "customer_id", "order_date", "product_id", "product_name", "price")


def member_join_dates(members: DataFrame) -> DataFrame:
    """One row per member: the earliest non-null join date (customer_id is a
    required column; stating it lets every use share one members scan)."""
    return (members.where(F.col("customer_id").isNotNull() & F.col("join_date").isNotNull())
            .groupBy("customer_id").agg(F.min("join_date").alias("join_date")))


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total list price of each customer's menu purchases."""
    return (menu_purchases(purchases, menu).groupBy("customer_id")
            .agg(F.sum(F.col("price").cast("bigint")).alias("total_amount")))


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase days per customer (0 when every date is null)."""
    per_day = purchases.select("customer_id", "order_date").distinct()
    return per_day.groupBy("customer_id").agg(F.count("order_date").alias("number_of_days"))


def opening_day_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every menu purchase made on the earliest date of the whole table."""
    first_day = purchases.select(F.min("order_date")).scalar()
    return (menu_purchases(purchases.where(F.col("order_date") == first_day), menu)
            .select("customer_id", "product_name"))


def item_counts(purchases: DataFrame) -> DataFrame:
    """Purchases counted per (customer, date, product) as ``n``. customer_id is
    a required column, so rows without one are not customers' purchases."""
    return count_rows(purchases.where(F.col("customer_id").isNotNull()),
                      ["customer_id", "order_date", "product_id"])


def _spread(counted: DataFrame) -> DataFrame:
    """Counted rows dealt out by customer, date and product, so that expanding a
    very frequent customer's rows is the work of many tasks."""
    return counted.repartition("customer_id", "order_date", "product_id")


def _on_customer_date(items: DataFrame, pick) -> DataFrame:
    """Counted rows on the date ``pick`` (min or max of order_date) selects per
    customer. The window runs over counted rows, at most days x products per
    customer however hot the customer is."""
    chosen = pick("order_date").over(Window.partitionBy("customer_id"))
    return items.withColumn("_day", chosen).where(F.col("order_date") == F.col("_day")).drop("_day")


def opening_day_items_per_customer(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every menu purchase each customer made on their own first purchase date."""
    first = _on_customer_date(item_counts(purchases), F.min)
    return expand_counts(_spread(first).join(menu, "product_id").select("customer_id", "order_date", "product_name", "n"))


def first_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's first dated menu purchase; same-day ties to the lowest product id."""
    dated = menu_purchases(purchases, menu).where(F.col("order_date").isNotNull())
    return best_per_group(dated, ["customer_id"],
                          [F.negative(F.unix_date("order_date")), F.negative("product_id")],
                          ["order_date", "product_name"])


def best_seller(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The most purchased menu product id (ties to the lowest id), with its count."""
    counts = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("times"))
    named = counts.join(menu, "product_id").select("product_id", "product_name", "times")
    return named.orderBy(F.desc("times"), F.asc("product_id")).limit(k)


def _favourite_from_counts(per_id: DataFrame, menu: DataFrame) -> DataFrame:
    per_name = (per_id.join(menu, "product_id")
                .groupBy("customer_id", "product_name")
                .agg(F.sum("n").alias("order_count"), F.min("product_id").alias("low_id")))
    return best_per_group(per_name, ["customer_id"],
                          [F.col("order_count"), F.negative("low_id")],
                          ["product_name", "order_count"])


def favourite_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought dish by name; ties to the name with the smallest
    product id among that customer's purchases of it."""
    per_id = purchases.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return _favourite_from_counts(per_id, menu)


def first_after_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """All menu purchases on each member's first purchase date on or after enrolment."""
    after = (item_counts(purchases).join(member_join_dates(members), "customer_id")
             .where(F.col("order_date") >= F.col("join_date")))
    first = _on_customer_date(after, F.min)
    return expand_counts(_spread(first).join(menu, "product_id").select("customer_id", "order_date", "product_name", "n"))


def last_before_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One purchase from each member's last date before enrolment: the highest product id."""
    before = (item_counts(purchases).join(member_join_dates(members), "customer_id")
              .where(F.col("order_date") < F.col("join_date")))
    on_last = _on_customer_date(before, F.max).join(menu, "product_id")
    return best_per_group(on_last, ["customer_id"], [F.col("product_id")],
                          ["order_date", "product_name"])


def spend_before_joining(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items and amount of each member's menu purchases strictly before enrolment."""
    before = (item_counts(purchases).join(menu, "product_id").join(member_join_dates(members), "customer_id")
              .where(F.col("order_date") < F.col("join_date")))
    return before.groupBy("customer_id").agg(
        F.sum("n").alias("total_items"), F.sum(F.col("price").cast("bigint") * F.col("n")).alias("amount"))


def _points(price, name, rate: int, multiplier: int, bonus_product: str, doubled=None):
    base = price.cast("bigint") * rate
    double = name == F.lit(bonus_product)
    if doubled is not None:
        double = doubled | double
    return F.when(double, base * multiplier).otherwise(base)


def loyalty_points_all_customers(purchases: DataFrame, menu: DataFrame, rate: int = RATE,
                                 multiplier: int = MULTIPLIER, bonus_product: str = BONUS_PRODUCT) -> DataFrame:
    """Points every customer would have: price x rate, times multiplier for the bonus dish."""
    mp = menu_purchases(purchases, menu)
    pts = _points(F.col("price"), F.col("product_name"), rate, multiplier, bonus_product)
    return mp.groupBy("customer_id").agg(F.sum(pts).alias("total_points"))


def loyalty_points(purchases: DataFrame, menu: DataFrame, members: DataFrame, rate: int = RATE,
                   multiplier: int = MULTIPLIER, bonus_product: str = BONUS_PRODUCT) -> DataFrame:
    """Points of members only, on all their menu purchases whatever the date."""
    points = loyalty_points_all_customers(purchases, menu, rate, multiplier, bonus_product)
    return points.join(member_join_dates(members), "customer_id", "left_semi")


def promo_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                 cutoff: dt.date = PROMO_CUTOFF, promo_days: int = PROMO_DAYS, rate: int = RATE,
                 multiplier: int = MULTIPLIER, bonus_product: str = BONUS_PRODUCT) -> DataFrame:
    """Member points up to ``cutoff`` (inclusive); everything doubles on enrolment
    days 0 .. promo_days-1, the bonus dish doubles otherwise; no stacking."""
    rows = (item_counts(purchases.where(F.col("order_date") <= F.lit(cutoff))).join(menu, "product_id")
            .join(member_join_dates(members), "customer_id"))
    in_promo = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", promo_days - 1))
    pts = _points(F.col("price"), F.col("product_name"), rate, multiplier, bonus_product, in_promo)
    return rows.groupBy("customer_id").agg(F.sum(pts * F.col("n")).alias("total_points"))


def membership_ledger(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every menu purchase with price and 'Y' from the customer's enrolment date on, else 'N'."""
    rows = item_counts(purchases).join(member_join_dates(members), "customer_id", "left")
    member = F.when(F.col("order_date") >= F.col("join_date"), "Y").otherwise("N")
    return expand_counts(_spread(rows).join(menu, "product_id").select(
        "customer_id", "order_date", "product_name", "price", member.alias("member"), "n"))


def member_ranking(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The ledger plus ``ranking``: rank by date among the customer's 'Y' rows, null for 'N'.

    The rank of a 'Y' row is 1 plus the customer's 'Y' units on earlier dates,
    a running sum over counted rows per customer (bounded by days x products).
    Counted rows are then spread by (customer, date, product) before being
    expanded, so a hot customer's units are written by many tasks.
    """
    rows = (item_counts(purchases).join(menu, "product_id")
            .join(member_join_dates(members), "customer_id", "left"))
    is_member = F.col("order_date") >= F.col("join_date")
    earlier = (Window.partitionBy("customer_id").orderBy(F.unix_date("order_date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum(F.when(is_member, F.col("n"))).over(earlier), F.lit(0))
    ranked = rows.select(
        "customer_id", "order_date", "product_id", "product_name", "price",
        F.when(is_member, "Y").otherwise("N").alias("member"),
        F.when(is_member, before + 1).cast("int").alias("ranking"), "n")
    return expand_counts(_spread(ranked).select("customer_id", "order_date", "product_name", "price", "member",
                                       "ranking", "n"))


def customer_loyalty_summary(purchases: DataFrame, menu: DataFrame, members: DataFrame, rate: int = RATE,
                             multiplier: int = MULTIPLIER, bonus_product: str = BONUS_PRODUCT) -> DataFrame:
    """One profile row per purchasing customer: spend, visits, favourite dish,
    enrolment date and member points (null for non-members).

    Two aggregates of purchases at their own grain, (customer, date) for
    visits and (customer, dish name) for spend, points and the favourite,
    each with a map-side partial aggregate so a hot customer reaches the
    shuffle as one row per key and map task. Their rows are stacked and
    reduced by one aggregate per customer (no joins between the figures), and
    only the members' join dates are joined on at the end.
    """
    # customer_id is a required column of purchases; rows without one are not
    # a customer's purchases.
    bought = purchases.where(F.col("customer_id").isNotNull())
    days = (bought.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
            .select("customer_id", F.col("order_date").isNotNull().cast("bigint").alias("day")))
    pts = _points(F.col("price"), F.col("product_name"), rate, multiplier, bonus_product)
    dishes = (bought.join(menu, "product_id", "left")
              .groupBy("customer_id", "product_name")
              .agg(F.count(F.lit(1)).alias("order_count"), F.min("product_id").alias("low_id"),
                   F.sum(F.col("price").cast("bigint")).alias("amount"), F.sum(pts).alias("points")))
    # Unknown products form a null-name group that ranks below every dish, so
    # a customer with no menu purchase gets a null favourite.
    pick = F.struct(F.col("product_name").isNotNull(), F.col("order_count"), F.negative("low_id"),
                    F.col("product_name"))
    no = F.lit(None)
    per_customer = days.select(
        "customer_id", "day", no.cast("bigint").alias("amount"), no.cast("bigint").alias("points"),
        no.cast(PICK_TYPE).alias("pick"),
    ).unionByName(dishes.select(
        "customer_id", no.cast("bigint").alias("day"), "amount", "points", pick.cast(PICK_TYPE).alias("pick")))
    totals = per_customer.groupBy("customer_id").agg(
        F.sum("day").alias("number_of_days"), F.sum("amount").alias("total_amount"),
        F.sum("points").alias("points"), F.max("pick").alias("pick"))
    return (totals.join(member_join_dates(members), "customer_id", "left")
            .select("customer_id", "total_amount", "number_of_days",
                    F.col("pick.name").alias("favourite_item"), "join_date",
                    F.when(F.col("join_date").isNotNull(), F.col("points")).alias("total_points")))


def member_enrolment_check(members: DataFrame) -> DataFrame:
    """Members listed more than once or without a join date."""
    stats = members.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("member_rows"),
        F.count_distinct("join_date").alias("distinct_dates"),
        F.count_if(F.col("join_date").isNull()).cast("bigint").alias("null_dates"),
        F.min("join_date").alias("earliest_join"))
    return stats.where((F.col("member_rows") > 1) | (F.col("null_dates") > 0))


def approx_distinct_customers_per_day(purchases: DataFrame) -> DataFrame:
    """Approximate distinct customers per purchase day, by one sketch for each day."""
    dated = purchases.where(F.col("order_date").isNotNull())
    return approx_distinct_by(dated, [F.col("order_date")], "customer_id", "customers")


def member_visit_frequency(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: visit days before and on or after enrolment, and the mean
    number of days between consecutive visits within each period.

    A visit is a distinct (customer, date) with a purchase. The mean gap of a
    period is (last visit - first visit) / (visits - 1), which equals the mean
    of the consecutive gaps inside it, so no window over a customer's history
    is needed; the gap that spans enrolment belongs to neither period. Means
    are rounded half away from zero to two places and are null below two
    visits. Every member with a join date appears, with zero visits if none.
    """
    visits = purchases.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    rows = member_join_dates(members).join(visits, "customer_id", "left")
    day, joined = F.col("order_date"), F.col("join_date")
    before, after = day < joined, day >= joined
    per_member = rows.groupBy("customer_id", "join_date").agg(
        F.count_if(before).alias("visits_before"),
        F.datediff(F.max(F.when(before, day)), F.min(F.when(before, day))).alias("_span_before"),
        F.count_if(after).alias("visits_after"),
        F.datediff(F.max(F.when(after, day)), F.min(F.when(after, day))).alias("_span_after"))
    return per_member.select(
        "customer_id", "join_date", "visits_before",
        round_half_up_ratio("_span_before", F.col("visits_before") - 1).alias("avg_days_between_before"),
        "visits_after",
        round_half_up_ratio("_span_after", F.col("visits_after") - 1).alias("avg_days_between_after"))


def lapsed_members(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                   quiet_days: int = LAPSE_DAYS) -> DataFrame:
    """Members to win back: no dated purchase in the ``quiet_days`` days up to
    and including the latest purchase date of the whole table, or none at all.

    Returns the join date, the last visit, the days from it to the latest date
    and the lifetime list price of the member's menu purchases. Purchases are
    reduced to one row per customer by a partial aggregate before the members
    are joined; the latest date is a one-column scalar subquery.
    """
    latest = purchases.select(F.max("order_date")).scalar()
    per_customer = (purchases.join(menu.select("product_id", "price"), "product_id", "left")
                    .groupBy("customer_id")
                    .agg(F.max("order_date").alias("last_visit"),
                         F.sum(F.col("price").cast("bigint")).alias("lifetime_spend")))
    since = F.datediff(latest, F.col("last_visit"))
    return (member_join_dates(members).join(per_customer, "customer_id", "left")
            .where(F.col("last_visit").isNull() | (since >= quiet_days))
            .select("customer_id", "join_date", "last_visit", since.alias("days_since_last_visit"),
                    "lifetime_spend"))


# Jobs over a folder of feeds.

def member_visit_spend(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: visits (distinct purchase days) and mean spend per visit
    before enrolment and from that day on; null spend for a period without visits.

    Purchases are summed per customer and day before members are joined, so a
    customer with very many purchases is one row a day there."""
    per_day = (menu_purchases(purchases, menu).where(F.col("order_date").isNotNull()).groupBy("customer_id", "order_date")
               .agg(F.coalesce(F.sum(F.col("price").cast("bigint")), F.lit(0)).alias("spend")))
    before = F.col("order_date") < F.col("join_date")
    return per_day.join(member_join_dates(members), "customer_id").groupBy("customer_id").agg(
        F.count_if(before).alias("visits_before"), F.count_if(~before).alias("visits_after"),
        F.avg(F.when(before, F.col("spend"))).alias("spend_before"), F.avg(F.when(~before, F.col("spend"))).alias("spend_after"))


def run_customer_spend(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return customer_spend(t.purchases, t.menu)


def run_visit_days(spark: SparkSession, base: str) -> DataFrame:
    return visit_days(Feeds(spark, base).purchases)


def run_opening_day_items(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return opening_day_items(t.purchases, t.menu)


def run_opening_day_items_per_customer(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return opening_day_items_per_customer(t.purchases, t.menu)


def run_first_item(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return first_item(t.purchases, t.menu)


def run_best_seller(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return best_seller(t.purchases, t.menu)


def run_favourite_item(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return favourite_item(t.purchases, t.menu)


def run_first_after_joining(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return first_after_joining(t.purchases, t.menu, t.members)


def run_last_before_joining(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return last_before_joining(t.purchases, t.menu, t.members)


def run_spend_before_joining(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return spend_before_joining(t.purchases, t.menu, t.members)


def run_loyalty_points(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return loyalty_points(t.purchases, t.menu, t.members)


def run_loyalty_points_all_customers(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return loyalty_points_all_customers(t.purchases, t.menu)


def run_promo_points(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return promo_points(t.purchases, t.menu, t.members)


def run_membership_ledger(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return stage_table(membership_ledger(t.purchases, t.menu, t.members), table_of(base, "membership_ledger"))


def run_member_ranking(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return member_ranking(t.purchases, t.menu, t.members)


def run_customer_loyalty_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return stage_table(customer_loyalty_summary(t.purchases, t.menu, t.members), table_of(base, "customer_loyalty_summary"))


def run_member_enrolment_check(spark: SparkSession, base: str) -> DataFrame:
    return member_enrolment_check(Feeds(spark, base).members)


def run_approx_distinct_customers_per_day(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_customers_per_day(Feeds(spark, base).purchases)


def run_member_visit_frequency(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return member_visit_frequency(t.purchases, t.members)


def run_lapsed_members(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return lapsed_members(t.purchases, t.menu, t.members)


def run_member_visit_spend(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return member_visit_spend(t.purchases, t.menu, t.members)
