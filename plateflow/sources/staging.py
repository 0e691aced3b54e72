"""Staged tables: job results written as Parquet and read back.

A staged table lives at ``<staging root>/<table name>``. The root is the
session setting ``plateflow.staging.dir`` when present; otherwise a
``plateflow`` folder under ``spark.sql.warehouse.dir``, which on a cluster is
the shared warehouse. Spark's default warehouse lies in the folder where the
session was started, which may be read-only or a folder of each machine's own
disk. So a session that keeps it stages under its checkpoint folder, which all
machines share. Where it names none, a session on one machine uses the default
warehouse, and one on a cluster stops.
Writing in overwrite mode replaces only that table's own folder, so a rerun is
idempotent and never touches anything else.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

STAGING_CONF = "plateflow.staging.dir"


def require_shared(folder: str, master: str, checkpoints: str | None = None, started_in: str | None = None) -> str:
    """``folder``, unless it is the default warehouse of the working directory or of
    the one the session was ``started_in``; then ``checkpoints``, the session's
    checkpoint folder. Without one, only a session on one machine keeps ``folder``."""
    defaults = {os.path.join(home, "spark-warehouse") for home in (os.getcwd(), started_in) if home}
    if re.sub("^file:/*", "/", folder).rstrip("/") not in defaults:
        return folder
    if not checkpoints and not master.startswith("local"):
        raise ValueError(f"Set {STAGING_CONF}, spark.sql.warehouse.dir or spark.checkpoint.dir to a folder that all machines share; {folder} is local to each.")
    return checkpoints or folder


def staging_root(spark: SparkSession) -> str:
    root = spark.conf.get(STAGING_CONF, None)
    if not root:
        context = spark.sparkContext
        checkpoints = context.getConf().get("spark.checkpoint.dir", None)
        if not checkpoints and not context.master.startswith("local"):
            checkpoints = context.getCheckpointDir()  # named anew in each session
        started_in = spark._jvm.System.getProperty("user.dir")
        root = require_shared(spark.conf.get("spark.sql.warehouse.dir"), context.master, checkpoints, started_in).rstrip("/") + "/plateflow"
    return root.rstrip("/")


def staging_path(spark: SparkSession, name: str) -> str:
    return f"{staging_root(spark)}/{name}"


def table_of(folder: str, name: str) -> str:
    """Name of a staged table that belongs to one feed folder."""
    return f"{name}_{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"


def is_staged(spark: SparkSession, name: str) -> bool:
    """Whether staged table ``name`` has been written completely."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{staging_path(spark, name)}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as staged table ``name`` (replacing a previous run) and
    return a DataFrame reading it back, which also cuts the lineage."""
    spark = df.sparkSession
    path = staging_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to staged table ``name``."""
    df.write.mode("append").parquet(staging_path(df.sparkSession, name))


def read_staged(spark: SparkSession, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(staging_path(spark, name))
