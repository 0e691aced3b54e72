"""Manifest, shards and whitening against plain Python on small invented rows, odd ones included."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plateflow.llm import merkle, sharding, whitening

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, row int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def documents(sizes):
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i * 7919 % 100_003, f"s{i % 3}" if i % 5 else None, lang, i if i % 4 else None, "é" * (i % 9) if i % 6 else None, "clash", i))
    return rows


def brute_tree(nodes):
    """Root of the nodes, and the siblings of each on the way."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, k in zip(paths, at, strict=True):
            path += nodes[k ^ 1 : (k ^ 1) + 1]
        at, nodes = [k // 2 for k in at], [sha("".join(nodes[k : k + 2])) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def leaves_of(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), merkle.leaf_digest(*map(F.col, FIELDS)).alias("leaf"), "row")


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "de": 2}, {"en": 65, "": 64, None: 3, "zz": 1}, {"en": 4200, "é": 129}, {f"l{i:03}": 2 for i in range(70)}])
def test_proofs_match_a_tree_built_in_python(spark, sizes):
    rows = documents(sizes)
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append((r[0], leaf_of(r)))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [brute_tree([leaf for _, leaf in sorted(groups[x])]) for x in names]
    root, above = brute_tree([t[0] for t in trees])
    expected = {}
    for name, (subroot, paths), top in zip(names, trees, above, strict=True):
        for (key, leaf), path in zip(sorted(groups[name]), paths, strict=True):
            expected[key] = (leaf, subroot, root, sha("".join(path + top)))
    proved = merkle.prove(leaves_of(spark, rows))
    got = proved.withColumn("proof", merkle.proof_digest(F.col("siblings"))).withColumn("folded", merkle.root_from(F.col("leaf"), F.col("siblings"))).collect()
    assert {r.key: (r.leaf, r.subroot, r.root, r.proof) for r in got} == expected and len(got) == len(rows)
    assert all(r.folded == root for r in got) and sorted(r.row for r in got) == sorted(r[6] for r in rows)
    assert merkle.fold(sha("another leaf"), got[0].siblings) != root


def test_repeated_rows_and_missing_ids_are_leaves_of_their_own(spark):
    row = (5, "s", "en", 1, "text", "clash", 1)
    got = merkle.prove(leaves_of(spark, [row, row, (None, None, None, None, None, None, None), (None, None, "en", 2, "", None, 3)])).collect()
    assert len(got) == 4 and all(merkle.fold(r.leaf, r.siblings) == r.root for r in got)
    assert merkle.prove(leaves_of(spark, [])).collect() == []


def test_shards_are_even_and_places_have_no_gaps(spark, tmp_path):
    rows = [(i, "é" * (i * i % 997)) for i in range(3000)] + [(7, "again"), (7, "again"), (None, None), (None, ""), (None, "x"), (9001, "long " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.place_documents(docs, str(tmp_path / "map"), 8).collect()
    expected = [(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows]
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(expected)
    places, load = defaultdict(list), Counter()
    for r in got:
        places[r.shard].append(r.slot)
        load[r.shard] += r["size"]
    assert len(places) == 8 and all(sorted(x) == list(range(len(x))) for x in places.values())
    assert max(load.values()) < 1.01 * min(load.values())
    owners = sharding.load_map(spark, str(tmp_path / "map"), 2)
    clashing = docs.select("doc_id", "text", F.lit(1).alias("shard"), F.lit(2).alias("row"))
    placed = sharding.with_shards(clashing, owners).select("row.doc_id", "shard", "row.shard").collect()
    assert Counter((r[0], r[1]) for r in placed) == Counter((r.doc_id, r.shard) for r in got)
    assert sharding.place_documents(docs.limit(0), str(tmp_path / "none")).collect() == []


def test_rebalancing_moves_little():
    sizes = np.random.default_rng(3).integers(900, 1100, sharding.SLOTS)
    before = sharding.rebalance(sharding.even_map(10), sizes, 10)
    after = sharding.rebalance(before, sizes, 11)
    loads = np.bincount(after, sizes, 11)
    assert loads.max() < 1.001 * loads.min()
    moved = before != after
    # One byte in eleven is due to the new shard.
    assert sizes[moved].sum() < 1.02 / 11 * sizes.sum() and (after[moved] == 10).mean() > 0.98
    assert (sharding.rebalance(after, sizes, 3) < 3).all()


@pytest.mark.parametrize("n", [1, 2, 3, 4, 7, 60])
def test_components_match_numpy(n):
    half = np.random.default_rng(n).standard_normal((n, n))
    matrix = half @ half.T
    values, vectors = whitening.leading_components(matrix)
    exact, columns = np.linalg.eigh(matrix)
    assert np.allclose(values, exact[::-1][:4], rtol=1e-10)
    assert np.allclose(np.abs(np.sum(vectors * columns[:, ::-1][:, :4], axis=0)), 1, atol=1e-9)


def test_equal_and_missing_components():
    for matrix, found in ((np.diag([3.0, 1, 3, 3, 3, 0]), 4), (np.ones((5, 5)), 1), (np.zeros((3, 3)), 0)):
        values, vectors = whitening.leading_components(matrix)
        assert len(values) == found and np.allclose(matrix @ vectors, vectors * values) and np.allclose(vectors.T @ vectors, np.eye(found))


def test_whitening_matches_numpy(spark):
    draw = np.random.default_rng(5).standard_normal((300, 6)) * [5, 3, 2, 1.5, 1, 0.5]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    vectors = [*draw.tolist(), *[draw[0].tolist()] * 50, [0.25], [], *odd]
    rows = spark.createDataFrame(list(enumerate(vectors)), "whitened long, vector array<double>")
    fit = whitening.fit_whitening(rows.select("vector"))
    got = {r.whitened: r.x for r in rows.withColumn("x", whitening.whitened(F.col("vector"), fit)).collect()}
    x = np.array([np.floor(256 * np.array(v + [0.0] * (6 - len(v)))) for v in vectors[:-4]]).astype(int)
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(0)
    values, columns = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - total / n) @ columns[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([got[i].whitened for i in range(len(x))])
    assert fit.n == n and fit.sums == total.tolist() and fit.identity_error < 1e-9
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-8) and np.allclose(np.abs((found * expected).sum(0)), (expected**2).sum(0))
    assert [got[i].deviation for i in range(len(x))] == ((n * x - total) ** 2).sum(1).tolist()
    assert all(got[i] is None for i in range(len(x), len(vectors)))


def test_huge_entries_and_tables_without_vectors(spark):
    rows = spark.createDataFrame([([1e30, 1.0],), ([-1e30, 2.0],), ([0.0, 0.0],)], "vector array<double>")
    fit = whitening.fit_whitening(rows)
    got = [r.x for r in rows.select(whitening.whitened(F.col("vector"), fit).alias("x")).collect()]
    assert fit.n == 3 and got[0].deviation is None and len(got[0].whitened) >= 1
    assert whitening.fit_whitening(rows.limit(0)) is None and whitening.fit_whitening(rows.select(F.lit(None).cast("array<double>"))) is None
