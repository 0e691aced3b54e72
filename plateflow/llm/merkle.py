"""A Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf, the SHA-256 of its fields. The leaves of one group, such as
a language, form a tree of pairs; the roots of all groups form another one above
them. A leaf's proof lists its siblings on the way to the root, so a single row
can be checked against a published root without the rest of the dataset.

The trees are cut into slices of six levels, whose runs of at most 64 nodes are
hashed by one task each. That gives every node the siblings up to its ancestor
one slice above. Proofs then grow by pointer jumping: in each round a node takes
over the segment and the pointer of the ancestor it points to, which doubles
the distance, until all nodes point past the root.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.components import keep_lineage_short
from plateflow.operators import dense_number

#: Levels that one task climbs at once, and the nodes that meet there.
LEVELS = 6
RUN = 1 << LEVELS
#: Groups whose table of sizes is broadcast; of more groups it is shuffled.
FEW_GROUPS = 10_000
#: Copies of an ancestor in a jump, so that its many descendants don't meet in one task.
COPIES = 64
#: The fields of a document that its leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in lower-case hex: each its byte count, a colon and the value, or `-` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(digests: list[str], of: int) -> tuple[str, list[str]]:
    """The node above a run of nodes, and each one's siblings on the way to it.

    `of` is the number of nodes on this level of the whole tree; where the run
    isn't the whole level, it climbs a full slice. A sibling on the left is
    written `<` and its digest, one on the right `>` and its digest, none `.`.
    """
    paths, nodes = [""] * len(digests), list(digests)
    for level in range(LEVELS if of > RUN else (of - 1).bit_length()):
        beside = []
        for i in range(len(nodes)):
            j = i ^ 1
            beside.append("." if j >= len(nodes) else ("<" if j < i else ">") + nodes[j])
        for i in range(len(paths)):
            paths[i] += beside[i >> level]
        nodes = [_sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def fold(leaf: str, siblings: str) -> str:
    """The root that follows from a leaf and its siblings."""
    at = 0
    while at < len(siblings):
        side, other = siblings[at], siblings[at + 1 : at + 65]
        if side == ".":
            leaf, at = _sha(leaf), at + 1
        else:
            leaf, at = _sha(other + leaf if side == "<" else leaf + other), at + 65
    return leaf


def _climb_all(digests: pd.Series, of: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([climb(list(d), int(n)) for d, n in zip(digests, of, strict=True)], columns=["top", "paths"])


def _fold_all(leaf: pd.Series, siblings: pd.Series) -> pd.Series:
    return pd.Series([fold(a, b) for a, b in zip(leaf, siblings, strict=True)], dtype=object)


def root_from(leaf: Column, siblings: Column) -> Column:
    """`fold` of each row, to check a leaf against a published root."""
    return F.pandas_udf(_fold_all, "string")(leaf, siblings)


def _runs(nodes: DataFrame, *carried: str) -> DataFrame:
    """Nodes (tree, at, of, digest) of one level, joined in runs and climbed."""
    members = F.sort_array(F.collect_list(F.struct("at", "digest", *carried))).alias("members")
    runs = nodes.groupBy("tree", "of", F.floor(F.col("at") / RUN).alias("run")).agg(members)
    return runs.withColumn("climbed", F.pandas_udf(_climb_all, "top string, paths array<string>")(F.col("members.digest"), F.col("of")))


def _above(runs: DataFrame) -> DataFrame:
    return runs.select("tree", F.col("run").alias("at"), F.ceil(F.col("of") / RUN).alias("of"), F.col("climbed.top").alias("digest"))


def _node(height: int, tree: Column, at: Column) -> Column:
    return F.struct(F.lit(height).alias("height"), tree.alias("tree"), at.alias("at"))


def _links(runs: DataFrame, height: int) -> DataFrame:
    """Each node of the runs with the siblings up to the node above its run."""
    each = runs.select("tree", "run", F.explode(F.arrays_zip(F.col("members.at").alias("at"), F.col("climbed.paths").alias("path"))).alias("x"))
    return each.select(
        _node(height, F.col("tree"), F.col("x.at")).alias("node"), _node(height + 1, F.col("tree"), F.col("run")).alias("up"),
        F.col("x.path").alias("siblings"), F.lit(None).cast("string").alias("subroot"))


def _jump(links: DataFrame, distance: int) -> DataFrame:
    """Every node takes over the segment and the pointer of the ancestor it points to."""
    spread = F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy")
    ancestors = links.filter(F.col("node.height") > distance).select(
        F.col("node").alias("ancestor"), spread, F.col("up").alias("next"), F.col("siblings").alias("more"), F.col("subroot").alias("above"))
    low = links.filter("up is not null").withColumn("own", F.pmod("node.at", F.lit(COPIES)))
    further = low.join(ancestors, (F.col("up") == F.col("ancestor")) & (F.col("own") == F.col("copy"))).select(
        "node", F.col("next").alias("up"), F.concat("siblings", "more").alias("siblings"), F.coalesce("subroot", "above").alias("subroot"))
    return links.filter("up is null").unionByName(further)


def prove(leaves: DataFrame) -> DataFrame:
    """Every row of `leaves` with its proof.

    `leaves` has group (a string), key and leaf (a digest); other columns stay.
    Within a group, leaves ascend by key, equal keys by leaf; groups ascend by
    UTF-8 bytes; null comes first in both. Repeated rows are leaves of their
    own. Adds subroot (the group's root), root and siblings, as `climb` writes
    them. An empty table gives an empty result.
    """
    others = [c for c in leaves.columns if c != "leaf"]
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf")]
    numbered = dense_number(keep_lineage_short(leaves), order, "number")
    groups = keep_lineage_short(numbered.groupBy(F.col("group").alias("of_group")).agg(F.min("number").alias("tree"), F.count("*").alias("of")))
    count, largest = groups.agg(F.count("*"), F.max("of")).first()
    placed = numbered.join(F.broadcast(groups) if count <= FEW_GROUPS else groups, F.col("group").eqNullSafe(F.col("of_group")))
    placed = placed.select("tree", (F.col("number") - F.col("tree")).alias("at"), "of", F.col("leaf").alias("digest"), F.struct(*others).alias("row"))
    bottom = keep_lineage_short(_runs(placed, "row"))

    # Slices of the groups' trees above the leaves. Where a group has one node left, that is its root.
    nodes, height, links, subroots = _above(bottom), 1, [], []
    while True:
        subroots.append(nodes.filter("of = 1").select(F.lit(height).alias("height"), "tree", "digest"))
        largest = -(-(largest or 1) // RUN)
        if largest == 1:
            break
        runs = keep_lineage_short(_runs(nodes.filter("of > 1")))
        links.append(_links(runs, height))
        nodes, height = _above(runs), height + 1

    # The tree of all groups' roots stands above the highest of them.
    tops = subroots[0]
    for more in subroots[1:]:
        tops = tops.unionByName(more)
    tops = dense_number(tops, [F.col("tree")], "number").select(
        F.lit(0).cast("long").alias("tree"), (F.col("number") - 1).alias("at"), F.lit(count).alias("of"), "digest",
        F.struct("height", F.col("tree").alias("group")).alias("row"))
    height += 1
    runs = keep_lineage_short(_runs(tops, "row"))
    each = runs.select("tree", "run", F.explode(F.arrays_zip(F.col("members").alias("member"), F.col("climbed.paths").alias("path"))).alias("x"))
    links.append(each.select(
        F.struct("x.member.row.height", F.col("x.member.row.group").alias("tree"), F.lit(0).cast("long").alias("at")).alias("node"),
        _node(height + 1, F.col("tree"), F.col("run")).alias("up"), F.col("x.path").alias("siblings"), F.col("x.member.digest").alias("subroot")))
    height, left = height + 1, -(-count // RUN)
    while left > 1:
        runs = keep_lineage_short(_runs(_above(runs)))
        links.append(_links(runs, height))
        height, left = height + 1, -(-left // RUN)
    root = runs.select("climbed.top").first()

    every = links[0]
    for more in links[1:]:
        every = every.unionByName(more)
    last = F.col("up.height") == height
    every = keep_lineage_short(every.withColumn("up", F.when(~last, F.col("up"))))
    distance = 1
    while distance < height:
        every = keep_lineage_short(_jump(every, distance))
        distance *= 2

    upper = every.select(F.col("node.height").alias("height"), F.col("node.tree").alias("in_tree"), F.col("node.at").alias("in_run"), "siblings", "subroot")
    joined = bottom.join(upper.filter("height = 1"), (F.col("tree") == F.col("in_tree")) & (F.col("run") == F.col("in_run")))
    rows = joined.select("subroot", "siblings", F.explode(F.arrays_zip(F.col("members").alias("member"), F.col("climbed.paths").alias("path"))).alias("x"))
    return rows.select(
        *[F.col(f"x.member.row.`{c}`").alias(c) for c in others], F.col("x.member.digest").alias("leaf"),
        "subroot", F.lit(root.top if root else None).cast("string").alias("root"), F.concat("x.path", "siblings").alias("siblings"))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of a proof's sibling digests, from the leaf to the root."""
    return F.sha2(F.translate(siblings, "<>.", ""), 256)
