"""Finds benchmark items in documents, also slightly changed ones.

Windows of an item's size are taken from the documents, and each has a 64-bit
SimHash of its word shingles. Hashes of items and windows are cut into one block
more than the bits that may differ, so any two within that distance agree on a
block, and an equality join on blocks finds them all. The shingles themselves
then decide. Only windows that hold a shingle of some item, where the item has
it, are hashed, and they meet that item alone: without a shared shingle there is
no similarity.

Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
SIMILARITY = 0.8
#: Bits in which similar windows may differ. Two windows at a similarity of
#: 0.8 differ in 10 of 64 bits on average, and in over 20 once in 5,000 times.
RADIUS = 20
#: Most 64-bit hashes of items that are sent to every task; more are joined by shuffling.
BROADCAST_HASHES = 2_000_000
#: Tasks that share the copies of one text when findings go back to the rows.
SHARES = 16


def with_shingles(texts: DataFrame, *keep: str) -> DataFrame:
    """Columns `keep` of `texts`, and shingles: hashes of each run of SHINGLE words of text.

    Words are runs of letters and digits in lower case. The words' own hashes
    are a step by themselves, so that they are computed once for each text.
    A text of fewer words has none. Explode shingles with the outer functions:
    the inner ones make Spark compute them once more, to skip empty arrays.
    """
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    hashed = texts.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))
    runs = F.transform(
        F.sequence(F.lit(0), F.size("hashes") - SHINGLE),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(SHINGLE)]))
    short = F.coalesce(F.size("hashes"), F.lit(0)) < SHINGLE
    none = F.array().cast("array<bigint>")
    return hashed.select(*keep, F.coalesce(F.when(short, none).otherwise(runs), none).alias("shingles"))


def simhash(shingles: Column) -> Column:
    """Bit k is set when most shingles, counting repeats, have it set.

    Never null: Spark would add a check for that below, and so compute it twice.
    """
    def bit(k: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, h: n + _bit_of(h, k))
        return F.when(2 * ones > F.size(shingles), _power(k)).otherwise(F.lit(0).cast("long"))

    return F.coalesce(F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda value, k: value.bitwiseOR(bit(k))), F.lit(0).cast("long"))


def _bit_of(value: Column, k: Column) -> Column:
    return F.call_function("shiftright", value, k).bitwiseAND(F.lit(1).cast("long")).cast("int")


def _power(k: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), k)


def blocks_of(value: Column) -> Column:
    """A hash as RADIUS + 1 numbered blocks of bits."""
    edges = [round(i * 64 / (RADIUS + 1)) for i in range(RADIUS + 2)]
    return F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).cast("int").alias("bits"))
        for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
    ])


def shared_weight(a: Column, b: Column) -> Column:
    """Weight of the shingles in both arrays, each weighing as often as it occurs."""
    def times(x: Column, among: Column) -> Column:
        return F.size(F.filter(among, lambda y: y == x))

    return F.coalesce(F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(x, a), times(x, b))), F.lit(0))


def _small(df: DataFrame, hashes: int) -> DataFrame:
    """`df` as a broadcast side if the number of hashes in it allows that."""
    return F.broadcast(df) if hashes <= BROADCAST_HASHES else df


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where `docs` (doc_id, text) holds items of `benchmark` (item_id, text).

    Returns one row for each text and item: owner (a hash of the text; join it
    to xxhash64(text)), item_id, start (the first word of the best window,
    from 0), n_words and similarity, at least SIMILARITY. Null and empty texts
    hold nothing; items of fewer than SHINGLE words are too short to be found.
    Equal texts have one row between them: map tasks reduce copies to one text
    before the shuffle, and all later steps keep its partitioning.
    """
    items = with_shingles(benchmark, "item_id").select("item_id", F.size("shingles").alias("length"), F.col("shingles").alias("item"), F.xxhash64("shingles").alias("key"))
    places = items.select("key", "length", F.posexplode_outer("item").alias("offset", "shingle")).filter("shingle is not null").distinct()
    n_hashes = items.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]

    texts = docs.groupBy(F.xxhash64("text").alias("owner")).agg(F.first("text").alias("text"))
    held = with_shingles(texts, "owner").select("owner", F.posexplode_outer("shingles").alias("at", "shingle"))
    starts = (
        held.join(_small(places, n_hashes), "shingle")
        .select("owner", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "length", "key")
        .groupBy("owner").agg(F.collect_set(F.struct("start", "length", "key")).alias("windows"))
    )
    windows = (
        with_shingles(texts.join(starts, "owner"), "owner", "windows").select("owner", "shingles", F.explode_outer("windows").alias("w"))
        .select("owner", "w.*", F.slice("shingles", F.col("w.start") + 1, F.col("w.length")).alias("held")).distinct()
        .withColumn("hash", simhash(F.col("held")))
    )
    indexed = items.withColumn("item_hash", simhash(F.col("item"))).withColumn("b", F.explode_outer(blocks_of(F.col("item_hash"))))
    indexed = indexed.select("item_id", "key", "item", "item_hash", "b.block", "b.bits")
    found = (
        windows.withColumn("b", F.explode_outer(blocks_of(F.col("hash")))).select("owner", "start", "length", "key", "held", "hash", "b.block", "b.bits")
        .join(_small(indexed, n_hashes * (RADIUS + 1)), ["key", "block", "bits"])
        .filter(F.bit_count(F.col("hash").bitwiseXOR(F.col("item_hash"))) <= RADIUS)
        .withColumn("shared", shared_weight(F.col("held"), F.col("item")))
        .withColumn("similarity", F.col("shared") / (F.size("held") + F.size("item") - F.col("shared"))).filter(F.col("similarity") >= SIMILARITY)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), "length")).alias("best")
    return found.groupBy("owner", "item_id").agg(best).select(
        "owner", "item_id", (-F.col("best.start")).alias("start"), (F.col("best.length") + SHINGLE - 1).alias("n_words"), "best.similarity")


def _shared_out(leaks: DataFrame) -> DataFrame:
    """`leaks` once for each share of a text's copies."""
    return leaks.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))


def _share(docs: DataFrame) -> Column:
    return F.pmod(F.xxhash64(docs["doc_id"]), F.lit(SHARES)).cast("int")


def list_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id of each row of `docs` that holds an item, with the columns of find_benchmark_items()."""
    leaks = _shared_out(find_benchmark_items(docs.select("doc_id", "text"), benchmark))
    rows = docs.select("doc_id", F.xxhash64("text").alias("owner"), _share(docs).alias("share"))
    return rows.join(leaks, ["owner", "share"]).drop("owner", "share")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no item of `benchmark`, unchanged."""
    leaks = _shared_out(find_benchmark_items(docs.select("doc_id", "text"), benchmark).select("owner").distinct())
    return docs.join(leaks, (F.xxhash64(docs["text"]) == leaks["owner"]) & (_share(docs) == leaks["share"]), "left_anti")


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return list_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
