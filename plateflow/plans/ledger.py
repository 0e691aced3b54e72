"""The order ledger: one priced row per order, stored for other reports.

Revenue, cost and service questions then read one small table instead of
joining lines, deliveries and catalogues again. Prices and fees come from
tables that a caller can replace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions import QUANTITY_TYPE, parse_id_list
from plateflow.plans.ingredients import LINES_PER_TASK
from plateflow.plans.kitchen import clean_deliveries, clean_order_lines
from plateflow.plans.pricing import EXTRA_FEE, unit_price
from plateflow.sources import Feeds, stage_table, table_of

PAY_PER_KM = "0.3"


def default_prices(products: DataFrame) -> DataFrame:
    """The price list of the catalogue: product_id, price."""
    return products.select("product_id", unit_price(F.col("product_id")).alias("price"))


def default_fees(ingredients: DataFrame) -> DataFrame:
    """The same fee for every ingredient: ingredient_id, fee."""
    return ingredients.select("ingredient_id", F.lit(EXTRA_FEE).alias("fee"))


def _extras_fees(lines: DataFrame, fees: DataFrame) -> DataFrame:
    """What each distinct extras text costs; repeated extras each count."""
    texts = lines.where(F.col("extras").isNotNull()).select("extras").distinct()
    each = texts.select(F.col("extras").alias("priced_extras"), F.explode(parse_id_list("extras")).alias("ingredient_id"))
    return each.join(fees.select("ingredient_id", "fee"), "ingredient_id").groupBy("priced_extras").agg(F.sum("fee").alias("fees"))


def with_fees(lines: DataFrame, text_fees: DataFrame, parts: int) -> DataFrame:
    """``lines`` with the ``fees`` of their extras, dealt into ``parts`` by extras.
    Most lines have one extra or none: these are dealt on by order, and the fees
    of single extras, whose number the catalogue bounds, go to every share."""
    few = F.coalesce(F.length("extras"), F.lit(0)) <= 2
    share = F.when(few, F.pmod(F.xxhash64("order_id"), F.lit(parts))).otherwise(0)
    shares = F.when(F.length("priced_extras") <= 2, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    dealt = lines.withColumn("share", share.cast("int")).repartition(parts, "extras", "share")
    side = text_fees.select("priced_extras", F.explode(shares).alias("priced_share"), "fees").repartition(parts, "priced_extras", "priced_share")
    on = (F.col("extras") == F.col("priced_extras")) & (F.col("share") == F.col("priced_share"))
    return dealt.join(side, on, "left").drop("share", "priced_extras", "priced_share")


def _paid(distance: Column, rate: str) -> Column:
    """Exact pay for a distance; null beyond 18 digits, which only a broken feed has."""
    return distance.try_cast(QUANTITY_TYPE) * F.lit(rate).cast("decimal(10,4)")


def order_ledger(lines: DataFrame, deliveries: DataFrame, prices: DataFrame, fees: DataFrame,
                 pay_per_km: str = PAY_PER_KM) -> DataFrame:
    """One row per order with its status, sales, extras, courier pay and margin.

    ``prices`` has one row per product (product_id, price), ``fees`` one per
    ingredient (ingredient_id, fee). What has no price or fee adds 0, and extras
    of a product without a price are free. An order without a delivery row is
    open. Pay and margin are null unless it was delivered over a known distance.
    The number of tasks grows with the lines, so that the memory of one does not.
    """
    cleaned = clean_order_lines(lines)
    parts = max(1, -(-cleaned.count() // LINES_PER_TASK))
    priced = with_fees(cleaned.join(prices.select("product_id", "price"), "product_id", "left"), _extras_fees(cleaned, fees), parts)
    extras = F.when(F.col("price").isNotNull(), F.coalesce("fees", F.lit(0))).otherwise(0)
    orders = priced.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"), F.count("product_id").alias("units"),
        F.sum(F.coalesce("price", F.lit(0))).cast("bigint").alias("items_amount"), F.sum(extras).cast("bigint").alias("extras_amount"))
    carried = clean_deliveries(deliveries).select("order_id", "courier_id", "distance", "cancellation", F.lit(True).alias("handed_over"))
    status = (F.when(F.col("handed_over").isNull(), "open").when(F.col("cancellation").isNotNull(), "cancelled").otherwise("delivered"))
    distance = F.when(status == "delivered", F.col("distance"))
    pay, sales = _paid(distance, pay_per_km), F.col("items_amount") + F.col("extras_amount")
    rough = distance * float(pay_per_km)
    return orders.join(carried, "order_id", "left").select(
        "order_id", "customer_id", "courier_id", "order_time", status.alias("status"), "units", "items_amount", "extras_amount",
        F.coalesce(pay.cast("double"), rough).alias("courier_pay"),
        F.coalesce((sales.cast("decimal(19,0)") - pay).cast("double"), sales - rough).alias("margin"))


def run_order_ledger(spark: SparkSession, base: str, prices: DataFrame | None = None, fees: DataFrame | None = None) -> DataFrame:
    """Writes the ledger as the staged table ``order_ledger``, replacing the one before."""
    t = Feeds(spark, base)
    ledger = order_ledger(t.order_lines, t.deliveries, prices or default_prices(t.products), fees or default_fees(t.ingredients))
    return stage_table(ledger, table_of(base, "order_ledger"))
