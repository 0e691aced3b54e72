"""What to offer to whom: dishes that sell together, dishes to recommend, and
groups of alike customers.

Purchases are reduced to one row per visit or per customer before anything is
compared, and equal visits or tastes are counted once more before pairs are
expanded. So the pairing work grows with the number of different combinations,
not with the number of purchases, and a very frequent customer is one row per
visit like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators import count_smaller
from plateflow.plans.loyalty import menu_purchases
from plateflow.sources import Feeds

SCORES = 5
DISHES_PER_CUSTOMER = 3


def _count_pairs(sets: DataFrame) -> DataFrame:
    """(a, b, n): how many of the sets (dishes, n) hold both, a before or equal
    to b. Pairs of a dish with itself count the sets that hold it."""
    a = sets.select("dishes", "n", F.explode("dishes").alias("a"))
    pairs = a.select("a", F.explode(F.filter("dishes", lambda b: b >= F.col("a"))).alias("b"), "n")
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))


def dish_pairs(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of dishes bought on the same visit, with support, confidence both
    ways and lift, for set menus and offers.

    A visit is a customer's day, a dish a name on the menu. Visits with the
    same dishes are counted first; only the different combinations are
    expanded into pairs.
    """
    dated = menu_purchases(purchases, menu).where(F.col("order_date").isNotNull())
    visits = dated.groupBy("customer_id", "order_date").agg(F.sort_array(F.collect_set("product_name")).alias("dishes"))
    sets = visits.groupBy("dishes").agg(F.count(F.lit(1)).alias("n"))
    counts = _count_pairs(sets)
    single = counts.where(F.col("a") == F.col("b"))
    total = sets.select(F.sum("n")).scalar().cast("double")
    both = (counts.where(F.col("a") != F.col("b")).withColumnRenamed("n", "visits")
            .join(single.select("a", F.col("n").cast("double").alias("with_a")), "a")
            .join(single.select("b", F.col("n").cast("double").alias("with_b")), "b"))
    return both.select(
        F.col("a").alias("dish_a"), F.col("b").alias("dish_b"), "visits",
        (F.col("visits") / total).alias("support"),
        (F.col("visits") / F.col("with_a")).alias("confidence_a_to_b"),
        (F.col("visits") / F.col("with_b")).alias("confidence_b_to_a"),
        (F.col("visits") * total / (F.col("with_a") * F.col("with_b"))).alias("lift"))


def customer_profiles(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Last visit, number of visit days and spend of each customer's dated menu purchases."""
    dated = menu_purchases(purchases, menu).where(F.col("order_date").isNotNull())
    days = dated.groupBy("customer_id", "order_date").agg(F.sum(F.col("price").cast("bigint")).alias("spend"))
    return days.groupBy("customer_id").agg(
        F.max("order_date").alias("last_visit"), F.count(F.lit(1)).alias("visits"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("bigint").alias("spend"))


def customer_segments(purchases: DataFrame, menu: DataFrame, scores: int = SCORES) -> DataFrame:
    """Customers scored from 1 to ``scores`` by recency, frequency and spend.

    A score tells how many customers have a strictly smaller value: 1 plus
    ``scores`` times their share, rounded down. As scores rise with the value,
    each one is fully described by the smallest value that earns it. So the
    exact ranks are worked out on distinct values, and what the customers are
    compared with is one row of at most three times ``scores`` limits.
    """
    profiles = customer_profiles(purchases, menu)
    measures = {"recency": F.unix_date("last_visit").cast("bigint"), "frequency": F.col("visits"), "spend": F.col("spend")}
    stacked = profiles.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])).alias("m")).select("m.*")
    ranked = count_smaller(stacked, ["measure"], "value")
    score = (1 + F.floor(F.col("smaller") * scores / F.col("total"))).cast("int")
    limits = ranked.groupBy("measure", score.alias("score")).agg(F.min("value").alias("starts_at"))
    table = limits.select(F.collect_list(F.struct("measure", "score", "starts_at"))).scalar()

    def score_of(name: str):
        reached = F.filter(F.col("limits"), lambda x: (x["measure"] == name) & (x["starts_at"] <= measures[name]))
        return F.array_max(F.transform(reached, lambda x: x["score"])).alias(f"{name}_score")

    return profiles.withColumn("limits", table).select(
        "customer_id", "last_visit", "visits", "spend", *[score_of(name) for name in measures])


def dish_recommendations(purchases: DataFrame, menu: DataFrame, per_customer: int = DISHES_PER_CUSTOMER) -> DataFrame:
    """Up to ``per_customer`` dishes that a customer hasn't tried but that
    customers of like taste buy.

    affinity(a, b) is the share of those who tried a who also tried b; a dish's
    score is its mean affinity to the dishes the customer has tried. Scores
    depend only on the set of dishes tried, so they are worked out once for
    each different set and then given to its customers.
    """
    tried = menu_purchases(purchases, menu).groupBy("customer_id").agg(F.sort_array(F.collect_set("product_name")).alias("dishes"))
    sets = tried.groupBy("dishes").agg(F.count(F.lit(1)).alias("n"))
    counts = _count_pairs(sets)
    single = counts.where(F.col("a") == F.col("b")).select(F.col("a").alias("dish"), F.col("n").alias("with_dish"))
    both_ways = counts.where(F.col("a") != F.col("b")).select(F.explode(F.array(
        F.struct(F.col("a").alias("dish"), F.col("b").alias("other"), "n"), F.struct(F.col("b").alias("dish"), F.col("a").alias("other"), "n"))).alias("p")).select("p.*")
    affinity = both_ways.join(single, "dish").select("dish", "other", (F.col("n") / F.col("with_dish")).alias("affinity"))
    scored = (sets.select("dishes", F.explode("dishes").alias("dish")).join(affinity, "dish")
              .where(~F.array_contains("dishes", F.col("other")))
              .groupBy("dishes", "other").agg((F.sum("affinity") / F.size("dishes")).alias("score")))
    ordered = F.array_sort(F.collect_list(F.struct(
        F.negative(F.round("score", 9)).alias("order"), F.col("other").alias("product_name"), "score")))
    best = scored.groupBy("dishes").agg(F.slice(ordered, 1, per_customer).alias("best"))
    return tried.join(best, "dishes").select("customer_id", F.posexplode("best").alias("place", "dish")).select(
        "customer_id", (F.col("place") + 1).alias("rank"), "dish.product_name", "dish.score")


def run_dish_pairs(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return dish_pairs(t.purchases, t.menu)


def run_customer_segments(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return customer_segments(t.purchases, t.menu)


def run_dish_recommendations(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return dish_recommendations(t.purchases, t.menu)
