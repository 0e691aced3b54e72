"""Joins texts whose sets of word n-grams are alike, with trees over count vectors.

A text's shingles are hashed into groups, and the number in each group makes it
a point. For two texts, the sum over groups of the smaller count bounds the
number of shingles they share. A tree of boxes over such points is searched
with the same bound, and what survives is verified on the shingles themselves.

Texts are dealt to the trees by neighbourhood. Each text files several short
keys, each made of the smallest of its shingles under some hash functions; texts
as alike as asked share one of them but for less than one pair in a thousand
million. Texts that share keys, directly or through others, form a family, and
only families go to trees. Equal sets count as one text throughout. A large
family is cut into parts, and each pair of parts is searched on its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.components import connected_components, keep_lineage_short
from plateflow.llm.words import Words, mix, window_hashes

GROUPS = 64
LEAF = 16
#: Distinct texts of one family that one search takes on each side.
PART = 256
#: Shingles that make up a key. More of them tell texts apart better.
KEY_SHINGLES = 4
#: Share of links that may go unseen.
UNSEEN = 1e-9

_UPPER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingles(text: bytes | None, length: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `length` words; of all words if there are fewer."""
    words = Words((text or b"").translate(_UPPER)).hashes()
    return np.unique(window_hashes(words, min(length, len(words)))) if len(words) else words


def key_count(similarity: float) -> int:
    """Keys for each text so that the share of unseen links stays below UNSEEN."""
    return math.ceil(math.log(UNSEEN) / math.log(1 - similarity**KEY_SHINGLES))


def neighbourhood_keys(found: np.ndarray, keys: int) -> np.ndarray:
    """Each key is a hash of the set's smallest members under KEY_SHINGLES hash functions."""
    seeds = mix(np.arange(1, keys * KEY_SHINGLES + 1, dtype=np.uint64))
    smallest = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        part = found[start : start + 4096, None] * (seeds | np.uint64(1)) ^ (found[start : start + 4096, None] >> np.uint64(29))
        smallest = np.minimum(smallest, part.min(axis=0))
    return mix(window_of(smallest.reshape(keys, KEY_SHINGLES)) + np.arange(keys, dtype=np.uint64))


def window_of(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of hashes."""
    out = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out


class CountTree:
    """A tree of boxes over count vectors, searched by a bound on the shared number."""

    def __init__(self, points: np.ndarray):
        # Packed by size, then by the group where the points differ most.
        sizes = points.sum(axis=1)
        widest = points[:, points.std(axis=0).argmax()] if len(points) else sizes
        self.order = np.lexsort((widest, sizes))
        self.points = points[self.order]
        self.sizes = sizes[self.order]
        self.starts = np.arange(0, len(points), LEAF)
        self.tops = np.maximum.reduceat(self.points, self.starts) if len(points) else points
        self.least = self.sizes[self.starts] if len(points) else sizes

    def search(self, point: np.ndarray, similarity: float) -> np.ndarray:
        """Positions of the points that may be as similar as asked."""
        size, share = int(point.sum()), similarity / (1 + similarity) - 1e-9
        leaves = np.flatnonzero(np.minimum(self.tops, point).sum(axis=1) >= share * (self.least + size))
        if not len(leaves):
            return leaves
        rows = (self.starts[leaves][:, None] + np.arange(LEAF)).ravel()
        rows = rows[rows < len(self.points)]
        shared = np.minimum(self.points[rows], point).sum(axis=1)
        return self.order[rows[shared >= share * (self.sizes[rows] + size)]]


def link_sets(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that tie together all sets with at least `percent` similarity.

    Positions in `right` follow those in `left`; without `right`, `left` is
    searched in itself. Pairs that other links tie already are passed over.
    """
    sets = left + (right or [])
    points = np.array([np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets], np.int32)
    first = len(left) if right is not None else 0
    tree = CountTree(points[first:])
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i in range(len(left)):
        for j in (first + tree.search(points[i], percent / 100)).tolist():
            if (right is not None or j > i) and root(i) != root(j):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    parent[root(j)] = root(i)
                    links.append((i, j))
    return links


def _describe(length: int, keys: int) -> Callable:
    """For each text: its number of shingles, a hash of the set, and its keys."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, wholes, filed = [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py(), length)
                numbers.append(len(found))
                if len(found):
                    at = np.arange(len(found), dtype=np.uint64)
                    whole = np.uint64(len(found)) + mix(found ^ mix(at + np.uint64(1))).sum(dtype=np.uint64)
                    wholes.append(int(mix(np.array([whole]))[0].view(np.int64)))
                    filed.append(neighbourhood_keys(found, keys).view(np.int64))
                else:
                    wholes.append(None)
                    filed.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["owner"], pa.array(numbers, pa.int64()), pa.array(wholes, pa.int64()), pa.array(filed, pa.list_(pa.int64()))],
                ["doc_id", "owner", "n_shingles", "whole", "keys"],
            )

    return describe


def _search_parts(length: int, percent: int) -> Callable:
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [rows[rows["side"] == side].sort_values("whole") for side in (0, 1)]
        sets = [[shingles(x, length) for x in side["text"]] for side in sides]
        names = [x for side in sides for x in side["whole"]]
        links = link_sets(sets[0], sets[1] if len(sets[1]) else None, percent)
        return pd.DataFrame([(names[i], names[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    return search


def join_similar(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that links of at least `percent` Jaccard similarity tie together.

    `docs` has doc_id and text. Sets are the distinct runs of `length` words,
    A-Z in lower case; a shorter text is one run. Returns one row for each row
    of `docs`: doc_id, owner (a hash of the text), n_shingles, component (equal
    within a group; null for texts without words, which link with nothing) and
    component_id, the group's smallest doc_id (a text without words: its own).
    """
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("owner"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    described = keep_lineage_short(source.select("doc_id", "owner", "text").mapInArrow(
        _describe(length, key_count(percent / 100)), f"doc_id {doc_type}, owner long, n_shingles long, whole long, keys array<bigint>"))
    filed = described.filter("whole is not null").select("whole", F.explode("keys").alias("key")).distinct()
    shared = filed.groupBy("key").agg(F.min("whole").alias("low"), F.max("whole").alias("high")).filter("low <> high")
    families = connected_components(filed.join(shared, "key").select(F.col("whole").alias("a"), F.col("low").alias("b")))

    parts = families.groupBy("component").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    members = (
        described.filter("whole is not null").groupBy("whole").agg(F.min("owner").alias("owner"))
        .join(families, F.col("whole") == F.col("node")).join(parts, "component")
        .select("whole", "owner", F.col("component").alias("family"), "parts", part.alias("part"))
    )
    texts = source.select("owner", "text").join(members, "owner").groupBy("whole", "family", "parts", "part").agg(F.first("text").alias("text"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("one"), F.greatest("part", other).alias("two"), (F.col("part") > other).cast("int").alias("side")))
    links = (
        texts.select("whole", "family", "text", F.explode(pairs).alias("at")).select("whole", "family", "text", "at.*")
        .groupBy("family", "one", "two").applyInPandas(_search_parts(length, percent), "a long, b long")
    )
    groups = connected_components(links)
    labelled = described.drop("keys").join(groups, F.col("whole") == F.col("node"), "left").select(
        "doc_id", "owner", "n_shingles", F.coalesce("component", "whole").alias("component"))
    smallest = labelled.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("low"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "owner", "n_shingles", "component", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("low")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row of each group that join_similar() finds.

    It is the one with the smallest doc_id, of equal ids that with the smallest
    hash of its text. Texts without words form no group. Of repeated rows with
    one id and text, one stays.
    """
    found = keep_lineage_short(join_similar(docs, length, percent).filter("component is not null"))
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "owner")
    chosen = found.groupBy("component").agg(F.min(rank).alias("best")).select(F.xxhash64("best.doc_id", "best.owner").alias("key"))
    gone = found.select(F.xxhash64("doc_id", "owner").alias("key")).distinct().join(chosen, "key", "left_anti")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("doc_id", F.xxhash64("text")).alias("key"))
    return whole.join(gone, "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs are at least 90% alike."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return join_similar(docs, 3, 90).select("doc_id", "n_shingles", "component_id")
