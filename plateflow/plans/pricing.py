"""Pricing: delivered revenue, extra-ingredient fees, courier pay and margin,
daily revenue, per-customer order summaries, the rated-delivery report and
catalogue extension.

Revenue is summed over delivered lines of known products at fixed prices.
Totals that combine different sources (revenue from lines, kilometres from
deliveries) are computed by one aggregate over a union of both inputs, so no
plan pairs rows with a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.functions import minutes_crossed, parse_id_list, round_half_up_ratio
from plateflow.plans.delivery import LARGEST_EXACT, exact, speed_kmh
from plateflow.plans.kitchen import clean_deliveries, delivered, delivered_lines
from plateflow.plans.ratings import valid_ratings
from plateflow.sources import Feeds, append_table, is_staged, read_staged, stage_table, table_of

PREMIUM_PRODUCT = 1
PREMIUM_PRICE = 12
DEFAULT_PRICE = 10
EXTRA_FEE = 1
COST_PER_KM = "0.30"
NEW_PRODUCT_NAME = "Supreme"


def unit_price(product_id: Column, premium_product: int = PREMIUM_PRODUCT, premium_price: int = PREMIUM_PRICE,
               default_price: int = DEFAULT_PRICE) -> Column:
    return F.when(product_id == premium_product, F.lit(premium_price)).otherwise(F.lit(default_price))


def priced_delivered_lines(lines: DataFrame, deliveries: DataFrame, products: DataFrame,
                           prices: DataFrame | None = None) -> DataFrame:
    """Delivered lines of catalogue products with their unit price.

    ``prices`` (product_id, price; one row per product) overrides the default
    price of the products it names."""
    known = delivered_lines(lines, deliveries).join(products.select("product_id"), "product_id", "left_semi")
    if prices is None:
        return known.withColumn("price", unit_price(F.col("product_id")))
    listed = prices.select("product_id", F.col("price").alias("listed_price"))
    return (known.join(listed, "product_id", "left")
            .withColumn("price", F.coalesce("listed_price", unit_price(F.col("product_id")))).drop("listed_price"))


def revenue(lines: DataFrame, deliveries: DataFrame, products: DataFrame,
            prices: DataFrame | None = None) -> DataFrame:
    """Delivered revenue (null when no line counts)."""
    return priced_delivered_lines(lines, deliveries, products, prices).agg(
        F.sum("price").cast("bigint").alias("total_sales"))


def revenue_with_extras(lines: DataFrame, deliveries: DataFrame, products: DataFrame,
                        ingredients: DataFrame, fee: int = EXTRA_FEE, prices: DataFrame | None = None,
                        fees: DataFrame | None = None) -> DataFrame:
    """Delivered revenue plus a fee per known extra occurrence.

    The fee is ``fee``, or what ``fees`` (ingredient_id, fee; one row per
    ingredient) says of an ingredient. Lines are counted per price and extras
    text first, and only those combinations are exploded into their extras
    (keeping those without any); the price is counted on the first exploded
    row only.
    """
    priced = (priced_delivered_lines(lines, deliveries, products, prices)
              .groupBy("price", "extras").agg(F.count(F.lit(1)).alias("n")))
    exploded = priced.select("price", "n", F.posexplode_outer(parse_id_list("extras")).alias("pos", "ingredient_id"))
    known = ingredients.select("ingredient_id", F.lit(fee).alias("fee"))
    if fees is not None:
        known = known.join(fees.select("ingredient_id", F.col("fee").alias("own_fee")), "ingredient_id", "left").select(
            "ingredient_id", F.coalesce("own_fee", "fee").alias("fee"))
    rows = exploded.join(known, "ingredient_id", "left")
    value = (F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, F.col("price")).otherwise(0)
             + F.coalesce("fee", F.lit(0)))
    return rows.agg(F.sum(value * F.col("n")).cast("bigint").alias("total_sales"))


def net_margin(lines: DataFrame, deliveries: DataFrame, products: DataFrame,
               cost_per_km: str = COST_PER_KM) -> DataFrame:
    """Delivered revenue, courier pay of ``cost_per_km`` per delivered km
    (exact, 2 places half-up) and what is left over."""
    income = priced_delivered_lines(lines, deliveries, products).select(
        F.col("price").cast("bigint").alias("price"), F.lit(None).cast("double").alias("km"))
    km = delivered(clean_deliveries(deliveries)).select(
        F.lit(None).cast("bigint").alias("price"), F.col("distance").alias("km"))
    totals = income.unionByName(km).agg(
        F.sum("price").alias("total_revenue"), F.sum(exact("km")).alias("total_km"), F.sum("km").alias("rough_km"))
    fits = F.col("rough_km") < LARGEST_EXACT
    cost = F.round(F.when(fits, F.col("total_km")).cast("decimal(25,9)") * F.lit(cost_per_km).cast("decimal(10,4)"), 2)
    rough = F.round(F.col("rough_km") * float(cost_per_km), 2)
    return totals.select(
        "total_revenue", F.coalesce(cost.cast("double"), rough).alias("courier_cost"),
        F.coalesce((F.col("total_revenue") - cost).cast("double"), F.col("total_revenue") - rough).alias("left_over"))


def daily_revenue(lines: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered units, orders and fixed-price revenue per calendar day."""
    priced = priced_delivered_lines(lines, deliveries, products)
    return priced.groupBy(F.to_date("order_time").alias("order_day")).agg(
        F.count(F.lit(1)).alias("units"), F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("bigint").alias("revenue"))


def customer_order_summary(lines: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer: orders, units, delivered units, revenue, first and last order time."""
    done = delivered(clean_deliveries(deliveries)).select("order_id", F.lit(True).alias("is_delivered"))
    known = products.select("product_id", F.lit(True).alias("is_known"))
    rows = lines.join(done, "order_id", "left").join(known, "product_id", "left")
    paid = F.col("is_delivered") & F.col("is_known")
    return rows.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.coalesce(F.col("is_delivered"), F.lit(False))).alias("delivered_units"),
        F.sum(F.when(paid, unit_price(F.col("product_id"))).otherwise(0)).cast("bigint").alias("revenue"),
        F.min("order_time").alias("first_order_time"), F.max("order_time").alias("last_order_time"))


def delivery_report(ratings: DataFrame, lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per valid rating of an order that has lines and a delivery row."""
    per_order = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"),
                                              F.count("product_id").alias("units"))
    clean = clean_deliveries(deliveries).select("order_id", "pickup_time", "distance", "duration")
    rows = valid_ratings(ratings).join(per_order, "order_id").join(clean, "order_id")
    return rows.select(
        "rating_id", "customer_id", "order_id", "courier_id", "rating", "order_time", "pickup_time",
        minutes_crossed("order_time", "pickup_time").alias("pickup_minutes"), "duration",
        speed_kmh("distance", "duration").alias("avg_speed"), "units")


def extend_catalogue(products: DataFrame, recipes: DataFrame, ingredients: DataFrame,
                     name: str = NEW_PRODUCT_NAME) -> tuple[DataFrame, DataFrame]:
    """Products and recipes with a new product using every ingredient.

    The new id is one above the largest existing id and its toppings are all
    ingredient ids ascending, joined by ', '. Nothing is added when a product
    of that name exists. Returns (products, recipes).
    """
    facts = (products.select("product_id", "product_name", F.lit(None).cast("bigint").alias("ingredient_id"))
             .unionByName(ingredients.select(F.lit(None).cast("bigint").alias("product_id"),
                                             F.lit(None).cast("string").alias("product_name"),
                                             "ingredient_id")))
    new = (facts.agg(F.max("product_id").alias("top"),
                     F.count_if(F.col("product_name") == name).alias("named"),
                     F.array_sort(F.collect_list("ingredient_id")).alias("ids"))
           .where(F.col("named") == 0)
           .select((F.coalesce(F.col("top"), F.lit(0)) + 1).alias("product_id"),
                   F.lit(name).alias("product_name"),
                   F.array_join(F.transform("ids", lambda i: i.cast("string")), ", ").alias("toppings")))
    return (products.unionByName(new.select("product_id", "product_name")),
            recipes.unionByName(new.select("product_id", "toppings")))


def catalogue_view(products: DataFrame, recipes: DataFrame) -> DataFrame:
    """Each product with its recipe text (null without a recipe row)."""
    return products.join(recipes, "product_id", "left").select("product_id", "product_name", "toppings")


def cancellation_losses(lines: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Cancelled orders per month of the order and reason, their share of all
    orders of that month, and the sales lost at list prices."""
    known = products.select("product_id", F.lit(True).alias("known")).distinct()
    price = F.when(F.col("known"), unit_price(F.col("product_id"))).otherwise(0)
    orders = (lines.where(F.col("order_id").isNotNull()).join(known, "product_id", "left").groupBy("order_id")
              .agg(F.trunc(F.to_date(F.min("order_time")), "month").alias("order_month"), F.sum(price).alias("sales")))
    per_month = orders.groupBy(F.col("order_month").alias("month")).agg(F.count(F.lit(1)).alias("all_orders"))
    reason = F.lower(F.regexp_replace("cancellation", r"^\s+|\s+$", ""))
    cancelled = clean_deliveries(deliveries).where(F.col("cancellation").isNotNull()).select("order_id", reason.alias("reason")).distinct()
    lost = orders.join(cancelled, "order_id").groupBy("order_month", "reason").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sales").cast("bigint").alias("lost_sales"))
    return lost.join(per_month, F.col("order_month").eqNullSafe(F.col("month"))).select(
        "order_month", "reason", "orders", (F.col("orders") / F.col("all_orders")).alias("order_share"), "lost_sales")


def price_periods(price_list: DataFrame) -> DataFrame:
    """When each price holds: from ``valid_from`` until before ``valid_to``, the
    dish's next date, or without end (null).

    ``price_list`` has product_name, valid_from and price. Of several prices for
    one dish and date the highest holds; rows without a date or dish are left out.
    """
    dated = price_list.where(F.col("valid_from").isNotNull() & F.col("product_name").isNotNull())
    prices = dated.groupBy("product_name", "valid_from").agg(F.max("price").alias("price"))
    following = F.lead("valid_from").over(Window.partitionBy("product_name").orderBy("valid_from"))
    return prices.withColumn("valid_to", following)


def sales_at_day_price(purchases: DataFrame, menu: DataFrame, price_list: DataFrame) -> DataFrame:
    """Units and revenue of each dish per price period, at the price of the day of sale.

    Purchases are counted per dish and day first, so the as-of join compares at
    most one row per dish and day with the dish's periods. Sales before a
    dish's first price form a row without date, price and revenue.
    """
    sold = (purchases.where(F.col("order_date").isNotNull()).groupBy("product_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
            .join(menu.select("product_id", "product_name"), "product_id")
            .groupBy("product_name", "order_date").agg(F.sum("n").alias("n")))
    periods = price_periods(price_list).withColumnRenamed("product_name", "dish")
    in_force = ((F.col("product_name") == F.col("dish")) & (F.col("order_date") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("order_date") < F.col("valid_to"))))
    return (sold.join(periods, in_force, "left").groupBy("product_name", "valid_from", "price").agg(F.sum("n").alias("units"))
            .select("product_name", "valid_from", "price", "units", (F.col("units") * F.col("price")).alias("revenue")))


def run_revenue(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return revenue(t.order_lines, t.deliveries, t.products)


def product_attach_rate(lines: DataFrame, deliveries: DataFrame, products: DataFrame,
                        ingredients: DataFrame) -> DataFrame:
    """Per catalogue product: delivered units, units carrying at least one
    known extra, their share in percent and known extras per unit (both
    rounded half up to two places), to price add-ons. A repeated extra id
    counts twice; ids missing from the ingredient catalogue do not count.

    Delivered lines are counted per (product, extras) first, a partial
    aggregate over few distinct values, and only those rows are exploded and
    named against the catalogue.
    """
    combos = (delivered_lines(lines, deliveries).groupBy("product_id", "extras")
              .agg(F.count(F.lit(1)).alias("lines")))
    exploded = combos.select("product_id", "extras", "lines",
                             F.explode_outer(parse_id_list("extras")).alias("ingredient_id"))
    known = (exploded.join(ingredients, "ingredient_id", "left")
             .groupBy("product_id", "extras", "lines")
             .agg(F.count("ingredient_name").alias("known")))
    per_product = known.groupBy("product_id").agg(
        F.sum("lines").alias("units"),
        F.sum(F.when(F.col("known") > 0, F.col("lines")).otherwise(0)).alias("units_with_extras"),
        F.sum(F.col("known") * F.col("lines")).alias("extras"))
    return per_product.join(products, "product_id").select(
        "product_id", "product_name", "units", "units_with_extras",
        round_half_up_ratio(F.col("units_with_extras") * 100, "units", 2).alias("attach_percentage"),
        round_half_up_ratio("extras", "units", 2).alias("extras_per_unit"))


def run_revenue_with_extras(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return revenue_with_extras(t.order_lines, t.deliveries, t.products, t.ingredients)


def run_net_margin(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return net_margin(t.order_lines, t.deliveries, t.products)


def run_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return daily_revenue(t.order_lines, t.deliveries, t.products)


def run_customer_order_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return customer_order_summary(t.order_lines, t.deliveries, t.products)


def run_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return stage_table(delivery_report(t.ratings, t.order_lines, t.deliveries), table_of(base, "delivery_report"))


def run_extend_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Append the new product to the stored ``products`` and ``recipes`` tables.

    The tables of a feed folder are created from its feeds once. Each run first
    appends what the feeds have gained since, then the new product, unless one
    of that name is there. So products appended earlier stay. A stored id is
    never given away: feed rows that name another product under it go to the
    table ``products_conflicting``.
    """
    t = Feeds(spark, base)
    products_name, recipes_name = table_of(base, "products"), table_of(base, "recipes")
    for feed, name in ((t.products, products_name), (t.recipes, recipes_name)):
        if not is_staged(spark, name):
            stage_table(feed, name)
    stored = read_staged(spark, products_name, t.products.schema)
    named = stored.select("product_id", F.col("product_name").alias("stored_name"))
    conflicting = stage_table(
        t.products.join(named, "product_id").where("product_name <> stored_name"), table_of(base, "products_conflicting"))
    recipes = read_staged(spark, recipes_name, t.recipes.schema)
    for feed, kept, name in ((t.recipes, recipes, recipes_name), (t.products, stored, products_name)):
        gained = feed.join(kept, "product_id", "left_anti").join(conflicting, "product_id", "left_anti")
        if gained.head(1):
            append_table(gained.select(*feed.columns), name)
    stored = read_staged(spark, products_name, t.products.schema)
    recipes = read_staged(spark, recipes_name, t.recipes.schema)
    extended, extended_recipes = extend_catalogue(stored, recipes, t.ingredients)
    added = extended.join(stored, "product_id", "left_anti").collect()
    if added:  # one row at most
        ids = [r.product_id for r in added]
        if not recipes.where(F.col("product_id").isin(ids)).head(1):  # else an earlier run stopped half-way
            texts = extended_recipes.where(F.col("product_id").isin(ids)).collect()
            append_table(spark.createDataFrame(texts, t.recipes.schema), recipes_name)
        append_table(spark.createDataFrame(added, t.products.schema), products_name)
    return catalogue_view(read_staged(spark, products_name, t.products.schema), read_staged(spark, recipes_name, t.recipes.schema))


def run_product_attach_rate(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return product_attach_rate(t.order_lines, t.deliveries, t.products, t.ingredients)


def run_cancellation_losses(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return cancellation_losses(t.order_lines, t.deliveries, t.products)
