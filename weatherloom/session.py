"""Spark session defaults and the shared working folder of a job.

Published tables, stream checkpoints and lineage cuts live under the folder
that the cluster names in ``spark.checkpoint.dir``, which every executor can
reach.  Only a local session without that setting gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SPLIT = "16MB"


def build_session(master: str | None = None, app_name: str = "weatherloom", **conf: str) -> SparkSession:
    """Session with the job's defaults; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only for local sessions."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="weatherloom-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the working folder."""
    return f"{work_root(spark)}/weatherloom/{job}-{uuid.uuid4().hex[:12]}"


def read_small_splits(spark: SparkSession) -> None:
    """Let a task read at most ``SPLIT`` of a file, unless the session has a setting of its own.

    Landed rows repeat so much that a file is many times smaller than its rows in memory: a task that sorts the rows
    of Spark's usual 128 MB needs several GB.
    """
    if spark.conf.get("spark.sql.files.maxPartitionBytes") in ("134217728b", "128MB"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", SPLIT)


def shuffle_small_parts(spark: SparkSession) -> None:
    """Let a task read about ``SPLIT`` of a shuffle, for the same reason, unless the session has a setting of its own."""
    if spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") in ("67108864b", "64MB"):
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", SPLIT)


def pack_small_files(spark: SparkSession) -> None:
    """Let a task read up to 32 small files, unless the session has a setting of its own.

    Spark reckons 4 MB for opening a file, so it would give a task of ``SPLIT`` only four.
    """
    if spark.conf.get("spark.sql.files.openCostInBytes") in ("4194304b", "4194304", "4MB"):
        spark.conf.set("spark.sql.files.openCostInBytes", "512KB")


def python_workers_can_import(spark: SparkSession) -> None:
    """Let a local session's Python workers import this package (and its siblings).

    Workers of a local session start from the session's environment, which
    need not list the folder this package lives in.  Clusters ship the package
    with ``--py-files`` or an installed wheel instead, so nothing changes there.
    """
    if not spark.sparkContext.master.startswith("local"):
        return
    root = str(Path(__file__).resolve().parent.parent)
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])
