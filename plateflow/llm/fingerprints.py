"""Document fingerprints from prefix polynomial hashes.

A text's prefix hashes, modulo a prime, give the hash of any span in constant
time. From them come the equality of two spans, the longest common extension
of two positions by binary search, and a fingerprint: the smallest hashes among
all spans of a fixed length. The share of common smallest hashes estimates how
much of their text two documents share, wherever it stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.words import mix

#: Two primes near 2^31 and a base for each; a span's hash has both remainders.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1597334677)
SPAN = 12
KEPT = 48
#: Text that a task compares, at most, unless equal ids hold more.
PART_BYTES = 64 << 20
_HEX = 8


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    out, step = np.ones(1, np.uint64), np.uint64(base)
    while len(out) < n:
        out = np.concatenate([out, out * step % np.uint64(prime)])
        step = step * step % np.uint64(prime)
    return out


class PrefixHashes:
    """Prefix hashes of a text's code points.

    The hash of text[i:j] is the difference of two prefixes, divided by the
    power its start stands for, so equal spans have equal hashes anywhere.
    """

    _known: dict[int, np.ndarray] = {}

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(points)
        self.prefixes = []
        for base, prime in zip(BASES, PRIMES, strict=True):
            sums = np.zeros(self.n + 1, np.uint64)
            np.cumsum(points * self._power(base, prime) % np.uint64(prime), out=sums[1:])
            self.prefixes.append(sums % np.uint64(prime))

    def _power(self, base: int, prime: int) -> np.ndarray:
        """base ** i for each position i of this text."""
        if len(self._known.get(base, ())) <= self.n:
            self._known[base] = _powers(base, prime, max(1 << 15, self.n + 1))
        return self._known[base][: self.n]

    def spans(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hashes of text[i : i + length] for each start i."""
        value = np.zeros(len(starts), np.uint64)
        for base, prime, prefix in zip(BASES, PRIMES, self.prefixes, strict=True):
            p = np.uint64(prime)
            difference = prefix[starts + length] + p - prefix[starts]
            value = (value << np.uint64(32)) | (difference % p * self._power(pow(base, -1, prime), prime)[starts] % p)
        return value

    def span(self, start: int, stop: int) -> int:
        return int(self.spans(np.array([start]), stop - start)[0])


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """Length of the longest common run of a's text from i and b's from j."""
    low, high = 0, min(a.n - i, b.n - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def fingerprint(hashes: PrefixHashes, span: int = SPAN, kept: int = KEPT) -> str:
    """The `kept` smallest distinct span hashes, as hexadecimal text.

    A text shorter than a span has one hash, of the whole; an empty one none.
    """
    if not hashes.n:
        return ""
    length = min(span, hashes.n)
    values = mix(hashes.spans(np.arange(hashes.n - length + 1), length)) >> np.uint64(64 - 4 * _HEX)
    smallest = np.partition(values, 4 * kept)[: 4 * kept] if len(values) > 4 * kept else values
    distinct = np.unique(smallest)
    if len(distinct) < kept:  # the text repeats itself
        distinct = np.unique(values)
    return "".join(f"{x:0{_HEX}x}" for x in distinct[:kept].tolist())


def likeness(a: str, b: str, kept: int = KEPT) -> float:
    """Estimated share of their text that two documents have in common, 0 to 1."""
    if a == b:
        return 1.0
    x, y = ({s[i : i + _HEX] for i in range(0, len(s), _HEX)} for s in (a, b))
    smallest = sorted(x | y)[:kept]
    if not x or not y:
        return 0.0
    shared = sum(s in x and s in y for s in smallest) / len(smallest)
    return 2 * shared / (1 + shared)


def edit_tail(text: str, following: str) -> str:
    """The last quarter of a text replaced by as many first characters of another."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


OUTPUT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, shared_prefix long"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document against the one after it; rows are sorted, a part's heads last."""
    schema = pa.schema([(name, {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}[kind]) for name, kind in (x.split() for x in OUTPUT.split(", "))])
    last = None
    for batch in batches:
        out = []
        for part, head, doc_id, text in zip(*(batch[x].to_pylist() for x in ("part", "head", "doc_id")), batch["text"], strict=True):
            if head and (last is None or last[0] != part):
                continue
            text = text.as_py() or ""
            hashes = PrefixHashes(text)
            mark = fingerprint(hashes)
            if last is not None and last[0] == part:
                _, before, old, old_hashes, old_mark = last
                edited = edit_tail(old, text)
                edited_hashes = PrefixHashes(edited)
                edited_mark = fingerprint(edited_hashes)
                out.append((
                    before, len(old), hashlib.sha256(edited.encode()).hexdigest(), old_mark, edited_mark,
                    likeness(old_mark, edited_mark), likeness(old_mark, mark), common_extension(old_hashes, 0, edited_hashes, 0),
                ))
            last = None if head else (part, doc_id, text, hashes, mark)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)


def _part_of(doc_id: Column, cuts: list[int]) -> Column:
    """How many of the sorted `cuts` are below an id, found by halving; 0 for null."""
    if not cuts:
        return F.lit(0)
    table = F.lit(cuts).cast("array<long>")
    steps = F.lit([1 << k for k in range(len(cuts).bit_length() - 1, -1, -1)])
    return F.when(doc_id.isNull(), 0).otherwise(F.aggregate(
        steps, F.lit(0), lambda found, step: F.when(F.get(table, found + step - 1) < doc_id, found + step).otherwise(found)))


def compare_with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprints of each text and of its edit with the next text's beginning.

    `docs` has doc_id and text. Documents are ordered by doc_id (null first,
    equal ids by text), and the first follows the last; a single one follows
    itself. They are dealt into ranges of ids, and each range also gets the
    first document of the next one, so no task needs more than its own range.
    There are as many ranges as shuffle partitions, or more where a range would
    exceed PART_BYTES of text. A null text counts as empty. Returns the columns
    of OUTPUT; shared_prefix is the longest common extension of both texts'
    beginnings.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if parts is None:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts + 1)], 100 * parts)).first()[0] or []
    placed = docs.withColumn("part", _part_of(F.col("doc_id"), sorted(set(cuts))[:-1]))
    heads = placed.groupBy("part").agg(F.count_if(F.col("doc_id").isNull()).alias("nulls"), F.min("doc_id").alias("id")).orderBy("part").collect()
    goes_to = [(None if head.nulls else head.id, before.part) for before, head in zip([*heads[-1:], *heads[:-1]], heads, strict=True)]
    table = F.broadcast(spark.createDataFrame(goes_to, "head_id long, goes_to int"))  # a row for each part
    both = F.array(F.struct("part", F.lit(False).alias("head")), F.struct(F.col("goes_to").alias("part"), F.lit(True).alias("head")))
    return (
        placed.join(table, F.col("doc_id").eqNullSafe(F.col("head_id")), "left")
        .select("doc_id", "text", F.explode(both).alias("to")).select("to.*", "doc_id", "text").filter("part is not null")
        .repartition(parts, "part").sortWithinPartitions("part", "head", "doc_id", "text")
        .mapInArrow(_compare, OUTPUT)
    )


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, and how alike they and the next document are."""
    return compare_with_next(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
