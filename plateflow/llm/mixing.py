"""Mixes the sources of a corpus to target weights.

Each document gets an exponential key, scaled by its quality weight, and each
source reads its documents by ascending key until the words it owes are met;
better documents tend to come first. A source that owes more words than it has
is read whole as often as that goes, and only the rest is selected by key. A
source never takes more than `most` times its size; what it can't take goes to
the others by weight.

Everything is DataFrame operations. Words are summed in two steps, by ranges of
the key and within a range, so that a source with a third of all documents is
never sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.llm.components import keep_lineage_short

MOST = 3
#: Ranges of the key that a source's documents are dealt to.
RANGES = 1024
#: Sources whose table of ends is broadcast; of more sources it is shuffled.
FEW_SOURCES = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: int = 3, most: int = MOST) -> DataFrame:
    """`sizes` (source, source_size) with target, the words to take of each source.

    Sources by code point, null last, weigh 1, 2, ..., `weights`, repeating.
    Ordered by the share at which a source reaches its limit, those at their
    limit come first. So the common share follows from running sums: the first
    source that stays below its limit sets it. There is one row for each
    source, which one task orders.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", place % weights + 1).withColumn("limit_at", F.col("source_size") * F.lit(float(most)) / F.col("weight"))
    order = Window.orderBy("limit_at", F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    shared = weighed.withColumn("share", left / F.sum("weight").over(after))
    common = F.max(F.when(F.col("limit_at") > F.col("share"), F.col("share"))).over(every)
    return shared.withColumn("common", common).select(
        "source", "source_size",
        F.when(F.col("common").isNull() | (F.col("limit_at") <= F.col("common")), F.col("source_size") * F.lit(float(most)))
        .otherwise(F.col("common") * F.col("weight")).alias("target"),
    )


def _keyed(docs: DataFrame, quality: DataFrame, seed: int, keep: list[str]) -> DataFrame:
    """Rows with their size, a random draw and the exponential key that follows from it and the quality."""
    judged = quality.groupBy(F.col("doc_id").alias("judged_id")).agg(F.max("quality").alias("judged_as")).filter("judged_id is not null")
    words = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("source"),
        count_words(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    weight = F.when(F.col("judged_as") == 1, 2.0).when(F.col("judged_as") == 0, 0.5).otherwise(1.0)
    # The upper 52 bits as a number between 0 and 1, both excluded.
    uniform = (F.shiftrightunsigned("draw", 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return words.join(judged, F.col("id") == F.col("judged_id"), "left").select("row", "source", "size", "draw", (-F.log(uniform) / weight).alias("key"))


def source_cuts(keyed: DataFrame) -> DataFrame:
    """Up to where each source is read, of rows with source, size, draw and key.

    One row for each source: its size and target, epochs (how often it is read
    whole), and the key and draw of the last row that is read, with the number
    of its words that count. Words are summed by ranges of the key first; only
    the range in which a source ends is sorted.
    """
    placed = keyed.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES).cast("int"))
    ranges = placed.groupBy("source", "range").agg(F.sum("size").alias("in_range"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("in_range").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    owed = targets.withColumn("epochs", epochs).withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.withColumn("before", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)))
    ends = sums.join(owed.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of"))).filter(
        "before < rest and rest <= before + in_range").select("of", F.col("range").alias("at"), (F.col("rest") - F.col("before")).alias("needed"))
    same = placed.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at"))).groupBy(
        "source", "needed", "key", "draw", "size").agg(F.count("*").alias("copies"))
    within = Window.partitionBy("source").orderBy("key", "draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    last = same.withColumn("read", F.coalesce(F.sum(F.col("size") * F.col("copies")).over(within), F.lit(0))).filter(
        "read < needed and needed <= read + size * copies").select(
        F.col("source").alias("of"), F.col("key").alias("last_key"), F.col("draw").alias("last_draw"), F.expr("(needed - read) div copies").alias("last_words"))
    return owed.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "epochs", "last_key", "last_draw", "last_words")


def mix_sources(docs: DataFrame, quality: DataFrame, seed: int = 1, keep: list[str] | None = None) -> DataFrame:
    """What a mix takes of each row of `docs` (doc_id, text, source, ...).

    `quality` has doc_id and quality. A document labelled 1 weighs 2, one
    labelled 0 weighs 0.5, any other 1. Returns row (the input row as a struct,
    or only its columns `keep`), size (its words), source_size, target and
    taken: the words that the mix takes, counting repeats. The last document of
    a source is read in part, so a source takes its target to the word; where
    that one is repeated, its copies share the words evenly. Keys depend on the
    row and the seed only, so reruns agree. A null text has no words; null is a
    source of its own.

    Where each source ends is worked out on rows without their texts. After
    that a row needs only its own key, so texts are not sorted or moved again.
    """
    slim = _keyed(docs.select("doc_id", "text", "source"), quality, seed, ["doc_id"]).select("source", "size", "draw", "key")
    cuts = keep_lineage_short(source_cuts(slim))
    cuts = F.broadcast(cuts) if cuts.count() <= FEW_SOURCES else cuts
    part = F.when(F.col("draw") == F.col("last_draw"), F.col("last_words")).when(F.col("key") < F.col("last_key"), F.col("size")).otherwise(0)
    return _keyed(docs, quality, seed, keep or docs.columns).join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "size", "source_size", "target", (F.col("epochs") * F.col("size") + part).cast("long").alias("taken"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources, weighing 1, 2, 3 in turn, takes of each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    mixed = mix_sources(docs, spark.read.parquet(f"{folder}/labels.parquet"), keep=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")
