"""Cleans and mixes a corpus: each stage reads what the one before it has kept.

    run(spark, "/data/feeds").write.parquet("/data/mix")
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import decontamination, jaccard, mixing, substrings, toxicity
from plateflow.llm.components import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier accepts by the threshold of their language."""
    judged = toxicity.judge(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.lit(True), [F.col(f"`{c}`") for c in docs.columns])
    return judged.filter(~F.coalesce("toxic", F.lit(False))).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is at least 80% alike in runs of five words."""
    return jaccard.keep_one_of_each(docs, 5, 80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere; those with no word left go."""
    cut = substrings.remove_repeated_passages(docs).filter("n_removed = 0 or n_removed < n_words")
    fields = {"text": F.col("kept"), "n_chars": F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("row.n_chars"))}
    return cut.select(*[fields.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the mix of sources takes, with the number of words it takes of each.

    To apply the mix, read a document times_in_full times, and then its first
    words_in_part words.
    """
    mixed = mixing.mix_sources(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    new = {"words_taken": F.col("taken"), "times_in_full": F.expr("taken div size"), "words_in_part": F.expr("taken % size")}
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c.lower() not in new]  # those of an earlier mix are replaced
    return mixed.filter("taken > 0").select(*kept, *[value.alias(name) for name, value in new.items()])


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_leaked),
    ("mixing sources", mix_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of `folder`, each stored in the cluster's shared folder."""
    docs, place = spark.read.parquet(f"{folder}/documents.parquet"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
