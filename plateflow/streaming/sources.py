"""Streaming reads of the feeds and per-source sink locations."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from plateflow.sources.staging import staging_path
from plateflow.sources.tables import SCHEMAS


def feed_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream feed ``name`` from ``base_dir`` in arrival order with its
    declared schema; a micro-batch takes all new files, or at most
    ``files_per_batch``.

    The feed is matched by a glob on its file name with ``basePath`` set to
    the folder, so both a single Parquet file and a folder of arriving files
    stream the same way.
    """
    base = base_dir.rstrip("/")
    pattern = f"{base}/{name}.parque[t]"
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", base)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


@dataclass(frozen=True)
class StreamLocation:
    data: str
    checkpoint: str


def stream_location(spark: SparkSession, job: str, source: str) -> StreamLocation:
    """Sink and checkpoint folders of ``job`` reading ``source``; keyed by the
    source so that two sources never share progress or results."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    root = staging_path(spark, f"streams/{job}/{digest}")
    return StreamLocation(f"{root}/data", f"{root}/checkpoint")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a sink folder; an empty result when no batch has written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
