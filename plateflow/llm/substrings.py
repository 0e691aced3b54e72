"""Removes passages that occur more than once in a corpus.

A passage is repeated when a window of `window` consecutive words also starts
anywhere else, in another text or in the same one. Windows are found level by
level. At each level a window is represented by the smallest hash among its
runs of some length; a window whose run occurs once only can't be repeated and
goes. What is left is extended to runs of twice that length, until runs are as
long as the window itself and the answer is exact.

No level groups the holders of a run. A run that occurs once has one owner, so
one aggregate finds both the run and the text to tell, and a passage that a
third of all texts share reaches the shuffle as one row for each map task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.words import Words, mix, sliding, window_hashes

WINDOW = 35
FIRST = 9

RUNS = "run long, proof int, times long, owner long, runs int"
_SCHEMA = pa.schema([("run", pa.int64()), ("proof", pa.int32()), ("times", pa.int64()), ("owner", pa.int64()), ("runs", pa.int32())])


def run_lengths(window: int, first: int) -> list[int]:
    """The run length of each level: doubled from `first` up to the window."""
    lengths = [min(first, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def _smallest_runs(words: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `length` words, and of each window's smallest one."""
    runs = window_hashes(words, length)
    return runs, sliding(np.minimum, runs, window - length + 1)


def _alive(words: np.ndarray, lengths: list[int], window: int, single: list | None) -> np.ndarray:
    """Which windows may still be repeated after the levels `lengths`."""
    alive = np.ones(len(words) - window + 1, bool)
    for length, found in zip(lengths, single or [None] * len(lengths), strict=True):
        if found is None:
            continue
        if found["every"]:
            alive[:] = False
            break
        if len(found["run"]) and alive.any():
            _, smallest = _smallest_runs(words, length, window)
            alive &= ~np.isin(smallest.view(np.int64), found["run"])
    return alive


def _level_rows(words: np.ndarray, alive: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs that represent a live window: hash, second hash, number."""
    runs, smallest = _smallest_runs(words, length, window)
    picked = np.zeros(len(runs) + window - length, np.uint64)
    picked[window - length : window - length + len(alive)] = np.where(alive, smallest, np.uint64(0))
    chosen = np.flatnonzero(sliding(np.maximum, picked, window - length + 1)[: len(runs)] == runs)
    values, at, times = np.unique(runs[chosen], return_index=True, return_counts=True)
    if length < window:
        return values, np.zeros(len(values), np.int32), times
    proofs = window_hashes(mix(words + np.uint64(1)), length)[chosen[at]] >> np.uint64(33)
    return values, proofs.astype(np.int32), times


def _found(value, depth: int) -> list:
    """The levels' findings of one text, ordered by level; None where it has none."""
    out = [None] * depth
    for x in value or ():
        out[x["level"]] = {"every": x["every"], "run": np.asarray(x["run"], np.int64)}
    return out


def _count_level(lengths: list[int], length: int, window: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[] for _ in _SCHEMA.names]
            found = batch["found"] if lengths else None
            for i, (owner, text) in enumerate(zip(batch["owner"].to_pylist(), batch["text"], strict=True)):
                words = Words(text.as_py())
                if len(words) < window:
                    continue
                hashes = words.hashes()
                alive = _alive(hashes, lengths, window, _found(found[i].as_py(), len(lengths)) if lengths else None)
                if not alive.any():
                    continue
                runs, proofs, times = _level_rows(hashes, alive, length, window)
                n = len(runs)
                for column, x in zip(columns, (runs.view(np.int64), proofs, times, np.full(n, owner), np.full(n, n, np.int32)), strict=True):
                    column.append(x)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t) for c, t in zip(columns, _SCHEMA.types, strict=True)], schema=_SCHEMA)

    return count


def _half() -> Column:
    """A second grouping key that follows from the owner.

    The join that comes next then shuffles both its sides itself, and adaptive
    execution may split a text that has very many copies.
    """
    return F.pmod("owner", F.lit(2)).alias("half")


def _single_runs(counted: DataFrame, level: int) -> DataFrame:
    """Per text, the runs that occur once in the corpus; only a mark where all do."""
    single = (
        counted.groupBy("run", "proof")
        .agg(F.sum("times").alias("times"), F.min("owner").alias("owner"), F.min("runs").alias("runs"))
        .filter("times = 1")
    )
    per_text = single.groupBy("owner", _half()).agg(F.collect_list("run").alias("run"), F.min("runs").alias("runs"))
    every = F.size("run") == F.col("runs")
    return per_text.select(
        "owner",
        F.array(F.struct(
            F.lit(level).alias("level"), every.alias("every"),
            F.when(every, F.array().cast("array<bigint>")).otherwise(F.col("run")).alias("run"),
        )).alias("found"),
    )


def _keep_unrepeated(lengths: list[int], window: int) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept, digests = [], [], [], []
            for text, found in zip(batch["text"], batch["found"], strict=True):
                raw = text.as_py()
                words = (raw or b"").split()
                gone = np.zeros(len(words), bool)
                if len(words) >= window:
                    alive = _alive(Words(raw).hashes(), lengths, window, _found(found.as_py(), len(lengths)))
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[: len(alive)] += alive
                    edges[window : window + len(alive)] -= alive
                    gone = np.cumsum(edges[:-1]) > 0
                n = int(gone.sum())
                left = b" ".join(words) if not n else b" ".join([words[i] for i in np.flatnonzero(~gone)])
                totals.append(len(words))
                removed.append(n)
                kept.append(left if n else raw)
                digests.append(hashlib.sha256(left).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()), pa.array(digests, pa.string())],
                ["row", "n_words", "n_removed", "kept", "kept_sha256"],
            )

    return keep


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW, first: int = FIRST) -> DataFrame:
    """Each row of `docs` with what is left of its text.

    Returns row (the whole input row as a struct, so no column name can
    clash), n_words, n_removed, kept (the text; unchanged where nothing goes,
    else the words left, joined by one space) and kept_sha256 (of the words
    left, joined by one space). A null or short text loses nothing; a null one
    stays null. Repeated rows and equal texts repeat each other.
    """
    lengths = run_lengths(window, first)
    source = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(text).cast("binary").alias("text"),
        F.xxhash64(F.col(text)).alias("owner"),
    )
    found = None
    for level, length in enumerate(lengths):
        judged = source if found is None else source.join(found, "owner", "left").select(source["*"], "found")
        counted = judged.mapInArrow(_count_level(lengths[:level], length, window), RUNS)
        single = _single_runs(counted, level)
        if found is not None:
            single = single.unionByName(known).groupBy("owner", _half()).agg(F.flatten(F.collect_list("found")).alias("found")).drop("half")
        known = found = single
    fields = docs.schema.simpleString()
    return (
        source.join(found, "owner", "left").select(source["*"], "found")
        .mapInArrow(_keep_unrepeated(lengths, window), f"row {fields}, n_words long, n_removed long, kept binary, kept_sha256 string")
        .withColumn("kept", F.col("kept").cast("string"))
    )


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to passages of 35 words or more that occur elsewhere."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", "kept_sha256")
