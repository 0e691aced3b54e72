"""Shards of near equal bytes, by a fixed set of slots and a stored map.

A document's id decides its slot, for good. A small table maps slots to shards.
Rebalancing, also for another number of shards, edits that table: it takes as
few slots as it can from full shards and gives them to empty ones, so most
documents stay where they are. Each edit is stored as a version of its own, which
tells where any earlier output has its documents.
"""

from __future__ import annotations

import heapq
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.llm.components import keep_lineage_short, shared_folder

SLOTS = 8192
SHARDS = 24
#: Bytes that a document takes besides its text.
OVERHEAD = 8


def text_bytes(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def text_checksum(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def slot_of(doc_id: Column, text: Column) -> Column:
    """The slot of a document by its id; one without an id goes by its text."""
    return F.pmod(F.xxhash64(F.coalesce(doc_id.cast("long"), text_checksum(text))), F.lit(SLOTS)).cast("int")


def even_map(shards: int = SHARDS) -> np.ndarray:
    """The shard of each slot before any sizes are known."""
    return np.arange(SLOTS) % shards


def rebalance(owners: np.ndarray, sizes: np.ndarray, shards: int = SHARDS) -> np.ndarray:
    """`owners` edited so that `shards` shards hold near equal sizes.

    A shard keeps its slots, large ones first, as long as they fit into an even
    share. What is left over goes to the emptiest shard each time, large ones
    first. So the sizes differ by no more than a slot that had to move, unless
    a single slot exceeds an even share.
    """
    owners, even = owners.copy(), sizes.sum() / shards
    loads, moving = [0.0] * shards, []
    for slot in np.argsort(-sizes, kind="stable").tolist():
        owner, size = int(owners[slot]), float(sizes[slot])
        if owner < shards and (loads[owner] + size <= even or not loads[owner]):
            loads[owner] += size
        else:
            moving.append((slot, size))
    emptiest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(emptiest)
    for slot, size in moving:
        load, shard = emptiest[0]
        owners[slot] = shard
        heapq.heapreplace(emptiest, (load + size, shard))
    return owners


def store_map(spark: SparkSession, place: str, version: int, owners: np.ndarray) -> None:
    """Writes a version of the map; one that exists is never overwritten."""
    spark.createDataFrame(list(enumerate(owners.tolist())), "virtual_slot int, shard int").coalesce(1).write.parquet(f"{place}/version={version}")


def load_map(spark: SparkSession, place: str, version: int) -> np.ndarray:
    rows = spark.read.parquet(f"{place}/version={version}").orderBy("virtual_slot").collect()  # SLOTS rows
    return np.array([r.shard for r in rows])


def sizes_of(placed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows of each slot, of a table with virtual_slot and size."""
    sizes, rows = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
    for r in placed.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect():  # at most SLOTS rows
        sizes[r.virtual_slot], rows[r.virtual_slot] = r.bytes, r.n
    return sizes, rows


def with_shards(docs: DataFrame, owners: np.ndarray) -> DataFrame:
    """row (a document as a struct), virtual_slot and shard, without a shuffle.

    `docs` has doc_id and text. To write the shards:
    `.select("shard", "row.*").write.partitionBy("shard")`.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    table = docs.sparkSession.createDataFrame(list(enumerate(owners.tolist())), "virtual_slot int, shard int")
    return docs.select(row, slot_of(F.col("doc_id"), F.col("text")).alias("virtual_slot")).join(F.broadcast(table), "virtual_slot")  # SLOTS rows


def place_documents(docs: DataFrame, place: str, shards: int = SHARDS) -> DataFrame:
    """Where each row of `docs` (doc_id, text) goes: shard, and slot, its place there.

    Writes two versions of the map below the folder `place`: slots dealt out
    evenly, and that map edited by the bytes of each slot. A shard's rows are
    numbered from 0 by virtual slot, then doc_id; repeated rows have places of
    their own, in any order. A null text has no bytes. Also returns size,
    text_crc32 and virtual_slot.
    """
    spark, text = docs.sparkSession, F.col("text")
    slim = keep_lineage_short(docs.select(
        "doc_id", text_bytes(text).alias("size"), text_checksum(text).alias("text_crc32"), slot_of(F.col("doc_id"), text).alias("virtual_slot")))
    sizes, rows = sizes_of(slim)
    store_map(spark, place, 1, even_map(shards))
    store_map(spark, place, 2, rebalance(load_map(spark, place, 1), sizes, shards))
    owners = load_map(spark, place, 2)
    before, starts = [0] * shards, []
    for slot, shard in enumerate(owners.tolist()):
        starts.append((slot, shard, before[shard]))
        before[shard] += int(rows[slot])
    table = spark.createDataFrame(starts, "virtual_slot int, shard int, start long")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return slim.withColumn("within", within).join(F.broadcast(table), "virtual_slot").select(  # SLOTS rows
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot"), "virtual_slot")


def run_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there; shards have near equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    placed = place_documents(docs, f"{shared_folder(spark)}/shard-map-{uuid.uuid4().hex}")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
