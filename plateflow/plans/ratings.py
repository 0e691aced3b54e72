"""Ratings: validation and loading, quarantine of bad rows, courier summaries.

The feed is required to carry order, courier and customer ids, a rating of
1 to 5 (or none) and at most 255 characters of comment. Parquet does not
enforce such rules, so validation is a job: each row gets the list of rules
it breaks; valid rows are loaded as the ratings table and the others are
written to a quarantine table with their broken rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions import period_number
from plateflow.operators import flag_rules
from plateflow.plans.kitchen import clean_deliveries
from plateflow.plans.volume import TRADING_ORIGIN
from plateflow.sources import Feeds, stage_table, table_of

MAX_COMMENT_CHARS = 255
RATING_COLUMNS = ["rating_id", "order_id", "courier_id", "customer_id", "rating", "comments"]


def rating_rules() -> dict[str, Column]:
    """Rule name -> Column that is true when a row breaks the rule."""
    return {
        "order_id_not_null": F.col("order_id").isNull(),
        "courier_id_not_null": F.col("courier_id").isNull(),
        "customer_id_not_null": F.col("customer_id").isNull(),
        "rating_between_1_and_5": F.col("rating").isNotNull() & ~F.col("rating").between(1, 5),
        "comments_at_most_255_chars": F.col("comments").isNotNull()
        & (F.char_length("comments") > MAX_COMMENT_CHARS),
    }


def is_valid_rating() -> Column:
    broken = [F.coalesce(c, F.lit(False)) for c in rating_rules().values()]
    any_broken = broken[0]
    for c in broken[1:]:
        any_broken = any_broken | c
    return ~any_broken


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that satisfy every rating rule, columns unchanged."""
    return ratings.where(is_valid_rating()).select(*RATING_COLUMNS)


def flagged_ratings(ratings: DataFrame) -> DataFrame:
    """Every rating row with ``broken_rules``: names of the rules it breaks."""
    return flag_rules(ratings.select(*RATING_COLUMNS), rating_rules())


def load_ratings(ratings: DataFrame, folder: str = "") -> DataFrame:
    """Validate, write the quarantine and the loaded ratings tables, return the loaded rows.

    Rows are flagged once and staged; both tables are then filtered from that
    staged copy, so the feed is read a single time. The tables belong to the
    feed folder ``folder``.
    """
    flagged = stage_table(flagged_ratings(ratings), table_of(folder, "ratings_flagged"))
    stage_table(flagged.where(F.size("broken_rules") > 0), table_of(folder, "ratings_quarantine"))
    return stage_table(flagged.where(F.size("broken_rules") == 0).select(*RATING_COLUMNS), table_of(folder, "ratings"))


def courier_rating_summary(ratings: DataFrame) -> DataFrame:
    """Number and mean of valid ratings per courier, and distinct rated orders."""
    return valid_ratings(ratings).groupBy("courier_id").agg(
        F.count("rating").alias("ratings"), F.avg("rating").alias("avg_rating"),
        F.count_distinct("order_id").alias("rated_orders"))


def courier_rating_trend(ratings: DataFrame, deliveries: DataFrame, origin: dt.date = TRADING_ORIGIN,
                         days: int = 7) -> DataFrame:
    """Number and mean of valid ratings per courier and seven-day period of the
    rated order's pickup (numbered from ``origin`` like ``weekly_volume``), to
    spot couriers whose service slips. Ratings of orders without a readable
    pickup time form a null period. A rating counts for the courier it names."""
    pickups = clean_deliveries(deliveries).select(
        "order_id", period_number(F.to_date("pickup_time"), origin, days).alias("week"))
    rated = valid_ratings(ratings).join(pickups, "order_id", "left")
    return rated.groupBy("courier_id", "week").agg(
        F.count("rating").alias("ratings"), F.avg("rating").alias("avg_rating"))


# A word starts at a letter or decimal digit and runs on through combining marks.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


def comment_words(ratings: DataFrame) -> DataFrame:
    """Words of rating comments, in how many comments each occurs and the mean
    rating given there. Words are lower-cased and otherwise compared exactly; a
    word counts once per comment. Each comment becomes its distinct words
    before the shuffle, and frequent words are added up on the map side."""
    said = valid_ratings(ratings).where(F.col("rating").isNotNull() & F.col("comments").isNotNull())
    words = F.array_distinct(F.regexp_extract_all(F.lower("comments"), F.lit(WORD), F.lit(0)))
    return said.select(F.explode(words).alias("word"), "rating").groupBy("word").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))


def judged_ratings(ratings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every rating with the courier who carried its order and, unless it is the
    one that counts for the order, the reason why it is set aside."""
    carried = clean_deliveries(deliveries).select(
        "order_id", F.col("courier_id").alias("carried_by"), F.col("cancellation").isNotNull().alias("cancelled"))
    rows = ratings.select(*RATING_COLUMNS).withColumn("valid", is_valid_rating()).join(carried, "order_id", "left")
    reason = (F.when(~F.col("valid"), "invalid").when(F.col("rating").isNull(), "no rating given")
              .when(F.col("cancelled").isNull(), "order unknown").when(F.col("cancelled"), "order cancelled"))
    rows = rows.withColumn("reason", reason).drop("valid", "cancelled")
    last = rows.where(F.col("reason").isNull()).groupBy("order_id").agg(F.max("rating_id").alias("last_id"))
    replaced = F.when(F.col("reason").isNull() & (F.col("rating_id") < F.col("last_id")), "replaced by a later one")
    return rows.join(last, "order_id", "left").withColumn("reason", F.coalesce("reason", replaced)).drop("last_id")


def reconciled_ratings(judged: DataFrame) -> DataFrame:
    """The one rating that counts for each delivered order, credited to the courier who carried it."""
    return judged.where(F.col("reason").isNull()).select(
        "order_id", "rating_id", F.col("carried_by").alias("courier_id"), "rating",
        (~F.col("courier_id").eqNullSafe(F.col("carried_by"))).alias("corrected"))


def run_load_ratings(spark: SparkSession, base: str) -> DataFrame:
    return load_ratings(Feeds(spark, base).ratings, base)


def run_courier_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    return courier_rating_summary(Feeds(spark, base).ratings)


def run_courier_rating_trend(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return courier_rating_trend(t.ratings, t.deliveries)


def run_comment_words(spark: SparkSession, base: str) -> DataFrame:
    return comment_words(Feeds(spark, base).ratings)


def run_reconciled_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Ratings that count; all others go to the table ``ratings_set_aside`` with the reason."""
    t = Feeds(spark, base)
    judged = stage_table(judged_ratings(t.ratings, t.deliveries), table_of(base, "ratings_judged"))
    stage_table(judged.where(F.col("reason").isNotNull()), table_of(base, "ratings_set_aside"))
    return reconciled_ratings(judged)
