"""Connected components of a graph of links, as Spark joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder of spark.checkpoint.dir, which all machines of a cluster share.

    Only where that setting and the context name none is it one beside the warehouse.
    """
    context = spark.sparkContext
    return (context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints").rstrip("/")


def keep_lineage_short(df: DataFrame) -> DataFrame:
    """`df` stored in the shared folder and read from there."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has written itself in this run."""
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Ties a node's neighbours, or only the larger ones, to the smallest of its neighbourhood. Links may repeat."""
    near = _both_ways(links) if larger_only else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    tied = near.join(smallest, near.a == smallest.node)
    if larger_only:
        tied = tied.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(smallest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return tied.filter("a <> b")


def _are_stars(links: DataFrame) -> bool:
    """Whether each node is either tied to one smaller node or has others tied to it."""
    ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))
    nodes = links.select(F.explode(ends).alias("x")).groupBy("x.node").agg(F.sum("x.up").alias("up"), F.min("x.up").alias("least"))
    return nodes.filter("up > 1 or (up = 1 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that `links` (a, b) ties to another one.

    The component is its smallest node. Links move towards the smallest node
    in turns, first those to larger neighbours, then those to smaller ones, so
    a chain of n nodes takes a number of rounds that grows as log(n), and no
    node's neighbours are ever gathered in one place. Each round is a table in
    the shared folder, so a lost executor costs one round at most; the table of
    the round before goes.
    """
    spark = links.sparkSession
    place, number = f"{shared_folder(spark)}/links-{uuid.uuid4().hex}", 0
    links.select("a", "b").filter("a <> b").write.parquet(f"{place}/0")
    while True:
        links = spark.read.schema("a long, b long").parquet(f"{place}/{number}")
        if number:
            remove_own(spark, f"{place}/{number - 1}")
            if _are_stars(links):
                break
        number += 1
        _to_smallest(_to_smallest(links, True), False).distinct().write.parquet(f"{place}/{number}")
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
