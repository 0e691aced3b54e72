"""Ingredient optimisation: recipes as text, modifier popularity, kitchen
tickets, per-line ingredient lists and ingredient consumption.

Names are resolved by joining exploded ids to the small ingredient catalogue
(broadcast by Spark when its measured size allows) and gathered back per
product or per distinct modifier combination with ``collect_list``; each such
group is bounded by a recipe or a modifier list, never by the data size.
Per-line text (ticket labels, ingredient lists) depends only on the line's
(product, exclusions, extras), so it is built once per distinct combination
and attached to the lines by one join, instead of exploding every line. Lists are sorted on
(lower-cased name, name) so 'Bacon' precedes 'BBQ Sauce'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions import parse_id_list, period_number
from plateflow.operators import best_per_group
from plateflow.plans.kitchen import (
    clean_order_lines, delivered_lines, number_order_lines, recipe_items_named,
)
from plateflow.plans.volume import TRADING_ORIGIN
from plateflow.sources import Feeds, table_of

NUMBERED_COLUMNS = ["record_id", "order_id", "customer_id", "product_id", "exclusions", "extras", "order_time"]


def _entry(id_col: Column, name_col: Column) -> Column:
    return F.struct(F.lower(name_col).alias("key"), name_col.alias("name"), id_col.alias("id"))


def _joined_names(entries: Column) -> Column:
    """Names of an array of entries, sorted by (lower-cased name, name), joined by ', '."""
    return F.array_join(F.transform(F.array_sort(entries), lambda e: e["name"]), ", ")


def recipe_lists(recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """One row per product with its named recipe entries as an array."""
    named = recipe_items_named(recipes, ingredients)
    return named.groupBy("product_id").agg(
        F.collect_list(_entry(F.col("ingredient_id"), F.col("ingredient_name"))).alias("recipe"))


def standard_ingredients(products: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Each product's recipe as sorted ingredient names joined by ', '."""
    lists = recipe_lists(recipes, ingredients)
    return lists.join(products, "product_id").select(
        "product_id", "product_name", _joined_names(F.col("recipe")).alias("ingredients"))


def _modifier_counts(lines: DataFrame, column: str, id_name: str, ingredients: DataFrame) -> DataFrame:
    texts = lines.groupBy(column).agg(F.count(F.lit(1)).alias("lines"))
    ids = texts.select(F.explode(parse_id_list(column)).alias(id_name), "lines")
    counts = ids.groupBy(id_name).agg(F.sum("lines").alias("times"))
    return counts.join(ingredients, counts[id_name] == ingredients["ingredient_id"]).select(
        id_name, "ingredient_name", "times")


def top_extra(lines: DataFrame, ingredients: DataFrame) -> DataFrame:
    """The catalogue ingredient added most often (double portions count twice)."""
    counts = _modifier_counts(lines, "extras", "extra_id", ingredients)
    return counts.orderBy(F.desc("times"), F.asc("extra_id")).limit(1)


def top_exclusion(lines: DataFrame, ingredients: DataFrame) -> DataFrame:
    """The catalogue ingredient left out most often."""
    counts = _modifier_counts(lines, "exclusions", "exclusion_id", ingredients)
    return counts.orderBy(F.desc("times"), F.asc("exclusion_id")).limit(1)


COMBINATION = ["product_id", "exclusions", "extras"]
#: Order lines that one task joins or counts.
LINES_PER_TASK = 250_000


def _combinations(numbered: DataFrame) -> DataFrame:
    """Distinct (product, exclusions, extras) of the lines: what a ticket label
    or ingredient list depends on. A partial aggregate keeps it small."""
    return numbered.select(*COMBINATION).distinct()


def _attach(numbered: DataFrame, described: DataFrame, column: str) -> DataFrame:
    """Numbered lines with ``column`` of their combination (null-safe keys, as
    modifiers are often null). Lines whose combination has no row drop out.
    The described side is one row per combination; Spark broadcasts it when
    its measured size allows and otherwise shuffles, splitting the hot
    unmodified combination with adaptive skew handling."""
    side = described.select(*[F.col(c).alias(f"_{c}") for c in COMBINATION], column)
    on = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in COMBINATION]
    return numbered.join(side, on).select(*NUMBERED_COLUMNS, column)


def line_modifiers(combos: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Per combination, its known exclusions ('x') and extras ('e') with names
    (an empty list when none is known). Every combination keeps its row:
    ids are exploded with ``explode_outer`` and named with a left join, and
    ``collect_list`` skips the unnamed ones."""
    tagged = F.concat(
        F.transform(parse_id_list("exclusions"), lambda i: F.struct(F.lit("x").alias("kind"), i.alias("id"))),
        F.transform(parse_id_list("extras"), lambda i: F.struct(F.lit("e").alias("kind"), i.alias("id"))))
    exploded = combos.select(*COMBINATION, F.explode_outer(tagged).alias("m")).select(
        *COMBINATION, "m.kind", F.col("m.id").alias("ingredient_id"))
    entry = _entry(F.col("ingredient_id"), F.col("ingredient_name")).alias("entry")
    named = exploded.join(ingredients, "ingredient_id", "left")
    mod = F.when(F.col("ingredient_name").isNotNull(), F.struct("kind", entry))
    return named.groupBy(*COMBINATION).agg(F.collect_list(mod).alias("mods"))


def _of_kind(mods: Column, kind: str) -> Column:
    return F.transform(F.filter(mods, lambda m: m["kind"] == kind), lambda m: m["entry"])


def _empty_if_null(arr: Column, like: Column) -> Column:
    """``arr``, or an empty array of the same type when it is null."""
    return F.coalesce(arr, F.filter(like, lambda _: F.lit(False)))


def line_labels(numbered: DataFrame, products: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Kitchen ticket text: 'Name - Exclude a, b - Extra c'; null when a
    non-null modifier names no known ingredient. Labels are built once per
    distinct modifier combination and attached to the lines."""
    combos = line_modifiers(_combinations(numbered), ingredients).join(products, "product_id")

    def part(column: str, kind: str, prefix: str) -> Column:
        names = F.array_sort(_of_kind(F.col("mods"), kind))
        listed = F.when(F.size(names) > 0, _joined_names(names))
        return F.when(F.col(column).isNull(), F.lit("")).otherwise(F.concat(F.lit(prefix), listed))

    label = F.concat(F.col("product_name"), part("exclusions", "x", " - Exclude "),
                     part("extras", "e", " - Extra "))
    return _attach(numbered, combos.select(*COMBINATION, label.alias("order_item")), "order_item")


def _bag(recipe: Column, mods: Column, exclusions: Column) -> Column:
    """Recipe entries whose id is not excluded, plus one entry per known extra."""
    excluded = parse_id_list(exclusions)
    kept = F.filter(recipe, lambda r: ~F.array_contains(excluded, r["id"]))
    extras = _of_kind(mods, "e")
    return F.concat(_empty_if_null(kept, extras), _empty_if_null(extras, kept))


def _render_bag(bag: Column, every_multiple: bool = False) -> Column:
    """Sorted distinct names, '2x' before a name that occurs exactly twice, or,
    with ``every_multiple``, its number before each one that occurs more than once."""
    names = F.array_sort(F.array_distinct(F.transform(bag, lambda b: F.struct(b["key"], b["name"]))))

    def item(name: Column) -> Column:
        times = F.size(F.filter(bag, lambda b: b["name"] == name))
        marked = times > 1 if every_multiple else times == 2
        return F.when(marked, F.concat(times.cast("string"), F.lit("x"), name)).otherwise(name)

    return F.array_join(F.transform(names, lambda n: item(n["name"])), ", ")


def combination_lists(lines: DataFrame, products: DataFrame, recipes: DataFrame, ingredients: DataFrame,
                      column: str, every_multiple: bool = False) -> DataFrame:
    """Ingredient list ``column`` of each distinct modifier combination of cleaned
    lines; those with an empty bag have no row."""
    combos = (line_modifiers(_combinations(lines), ingredients).join(products, "product_id")
              .join(recipe_lists(recipes, ingredients), "product_id", "left")
              .withColumn("bag", _bag(F.col("recipe"), F.col("mods"), F.col("exclusions")))
              .where(F.size("bag") > 0))
    listed = F.concat(F.col("product_name"), F.lit(": "), _render_bag(F.col("bag"), every_multiple))
    return combos.select(*COMBINATION, listed.alias(column))


def line_ingredients(numbered: DataFrame, products: DataFrame, recipes: DataFrame,
                     ingredients: DataFrame) -> DataFrame:
    """Full ingredient list of each line: 'Name: 2xBacon, Beef, ...'. Lists
    are built once per distinct modifier combination and attached to the
    lines; a line whose bag is empty has no row."""
    return _attach(numbered, combination_lists(numbered, products, recipes, ingredients, "ingredient_list"), "ingredient_list")


def dish_lines(lines: DataFrame, lists: DataFrame, parts: int) -> DataFrame:
    """order_id and ``item`` of each cleaned line whose combination has a list,
    dealt into ``parts`` by combination. Most lines have one modifier or none,
    and a few such combinations hold a large part of them: these are dealt on by
    order, and their lists, whose number the catalogue bounds, go to every share."""
    common = F.length(F.concat_ws("", "exclusions", "extras")) <= 2
    dish = F.struct(*COMBINATION).alias("dish")
    share = F.when(common, F.pmod(F.xxhash64("order_id"), F.lit(parts))).otherwise(0)
    shares = F.when(common, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    dealt = lines.select("order_id", dish, share.cast("int").alias("share")).repartition(parts, "dish", "share")
    side = lists.select(dish, F.explode(shares).alias("share"), "item").repartition(parts, "dish", "share")
    return dealt.join(side, ["dish", "share"]).select("order_id", "item")


def order_tickets(lines: DataFrame, products: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """What the kitchen works from: each order's dishes with their full
    ingredient lists, every multiple portion marked, and how many copies of
    each. Lines that differ only in how their modifiers are written are the
    same dish. The number of tasks grows with the lines, so that the memory of
    one does not."""
    cleaned = clean_order_lines(lines)
    parts = max(1, -(-cleaned.count() // LINES_PER_TASK))
    lists = combination_lists(cleaned, products, recipes, ingredients, "item", every_multiple=True)
    named = dish_lines(cleaned, lists, parts).repartition(parts, "order_id")
    return named.groupBy("order_id", "item").agg(F.count(F.lit(1)).alias("copies"))


def ingredient_usage(lines: DataFrame, recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Recipe-entry score summed over all lines: 2 if the entry is
    also an extra, else 0 if excluded, else 1; sorted by total descending."""
    combos = clean_order_lines(lines).groupBy(*COMBINATION).agg(F.count(F.lit(1)).alias("lines"))
    entries = combos.join(recipe_lists(recipes, ingredients), "product_id").select(
        parse_id_list("exclusions").alias("x"), parse_id_list("extras").alias("e"), "lines", F.explode("recipe").alias("r"))
    score = (F.when(F.array_contains("e", F.col("r.id")), 2)
             .when(F.array_contains("x", F.col("r.id")), 0).otherwise(1))
    return (entries.groupBy(F.col("r.name").alias("ingredient_name"))
            .agg(F.sum(score * F.col("lines")).cast("bigint").alias("total_times")).orderBy(F.desc("total_times")))


def _delivered_bag(keyed: DataFrame, carry: list[str], recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Ingredient entries in the bags of cleaned delivered lines, weighted.

    Lines are first counted per (``carry``, product, exclusions, extras): the
    number of distinct modifier combinations is tiny next to the number of
    lines, so bags are built once per combination rather than once per line,
    and the partial count runs on the map side. A bag is the recipe's ids
    minus excluded ones followed by every extra id (a repeated id counts
    twice); one explode and one join to the small catalogue name them, so the
    lines are read in a single pass. Ids missing from the catalogue drop out.
    Returns ``carry``, ``lines`` (the weight) and ``ingredient_name``.
    """
    combos = keyed.groupBy(*carry, "product_id", "exclusions", "extras").agg(F.count(F.lit(1)).alias("lines"))
    recipe_ids = recipe_lists(recipes, ingredients).select(
        "product_id", F.transform("recipe", lambda r: r["id"]).alias("recipe_ids"))
    no_ids = F.array().cast("array<bigint>")
    kept = F.filter(F.coalesce(F.col("recipe_ids"), no_ids),
                    lambda i: ~F.array_contains(parse_id_list("exclusions"), i))
    ids = F.concat(kept, parse_id_list("extras"))
    entries = (combos.join(recipe_ids, "product_id", "left")
               .select(*carry, "lines", F.explode(ids).alias("ingredient_id")))
    return entries.join(ingredients, "ingredient_id").select(*carry, "lines", "ingredient_name")


def _known_delivered_lines(lines: DataFrame, deliveries: DataFrame, products: DataFrame) -> DataFrame:
    return clean_order_lines(delivered_lines(lines, deliveries)).join(products.select("product_id"), "product_id")


def ingredient_usage_delivered(lines: DataFrame, deliveries: DataFrame, products: DataFrame,
                               recipes: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Exact quantity of each ingredient in the bags of delivered lines."""
    bag = _delivered_bag(_known_delivered_lines(lines, deliveries, products), [], recipes, ingredients)
    return bag.groupBy("ingredient_name").agg(F.sum("lines").alias("total_times"))


def weekly_ingredient_usage(lines: DataFrame, deliveries: DataFrame, products: DataFrame, recipes: DataFrame,
                            ingredients: DataFrame, origin: dt.date = TRADING_ORIGIN, days: int = 7) -> DataFrame:
    """Exact ingredient quantities of delivered lines per seven-day trading
    period (numbered from ``origin`` like ``weekly_volume``), the figures a
    purchasing plan starts from. Lines without an order time form a null week."""
    week = period_number(F.to_date("order_time"), origin, days).alias("week")
    keyed = _known_delivered_lines(lines, deliveries, products).select(
        week, "product_id", "exclusions", "extras")
    bag = _delivered_bag(keyed, ["week"], recipes, ingredients)
    return bag.groupBy("week", "ingredient_name").agg(F.sum("lines").alias("quantity"))


def top_extra_per_product(lines: DataFrame, products: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Per product, the known extra added most often (ties to the lowest id)."""
    extras = clean_order_lines(lines).select("product_id", F.explode(parse_id_list("extras")).alias("extra_id"))
    counts = extras.groupBy("product_id", "extra_id").agg(F.count(F.lit(1)).alias("times"))
    named = (counts.join(products, "product_id")
             .join(ingredients, counts["extra_id"] == ingredients["ingredient_id"]))
    return best_per_group(named, ["product_id"], [F.col("times"), F.negative("extra_id")],
                          ["product_name", "extra_id", "ingredient_name", "times"])


def run_standard_ingredients(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return standard_ingredients(t.products, t.recipes, t.ingredients)


def run_top_extra(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return top_extra(t.order_lines, t.ingredients)


def run_top_exclusion(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return top_exclusion(t.order_lines, t.ingredients)


def run_line_labels(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return line_labels(number_order_lines(t.order_lines, table_of(base, "line_labels_ranged")), t.products, t.ingredients)


def run_line_ingredients(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return line_ingredients(number_order_lines(t.order_lines, table_of(base, "line_ingredients_ranged")), t.products, t.recipes, t.ingredients)


def run_order_tickets(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return order_tickets(t.order_lines, t.products, t.recipes, t.ingredients)


def run_ingredient_usage(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return ingredient_usage(t.order_lines, t.recipes, t.ingredients)


def run_ingredient_usage_delivered(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return ingredient_usage_delivered(t.order_lines, t.deliveries, t.products, t.recipes, t.ingredients)


def run_top_extra_per_product(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return top_extra_per_product(t.order_lines, t.products, t.ingredients)


def run_weekly_ingredient_usage(spark: SparkSession, base: str) -> DataFrame:
    t = Feeds(spark, base)
    return weekly_ingredient_usage(t.order_lines, t.deliveries, t.products, t.recipes, t.ingredients)
