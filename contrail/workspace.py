"""Shared working folders for checkpoints, staged tables and job outputs.

On a cluster the session names a shared folder in ``spark.checkpoint.dir``;
iterative jobs cut their lineage there and batch jobs stage tables under
it. Only a local session without that setting gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Parquet options that store sorted numbers as the gaps between them.
SORTED_NUMBERS = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false"}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
            )
        # A local session only: the folder is on this machine, like its executors.
        root = tempfile.mkdtemp(prefix="contrail-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file-system path of a folder URI, or None when it is remote."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove shuffle files as soon as the query that wrote them ends.

    Otherwise they stay until the driver's garbage collection, and those of
    all steps of a job add up. Holds for writes, and for other actions on
    tables that were derived within.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def side_by_side(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Results of independent steps that run small Spark jobs at the same time, which hides the delay of starting each."""
    # Set once around all of them, since the steps would restore each other's setting.
    with brief_shuffles(spark), ThreadPoolExecutor(len(steps)) as pool:
        return [step.result() for step in [pool.submit(step) for step in steps]]


def write_stage(frame: DataFrame, purpose: str, options: Mapping[str, str] | None = None) -> tuple[DataFrame, str]:
    """Write an intermediate table to the shared folder, with the given writer options, and read it back.

    The result no longer depends on the executors that computed it. Returns
    the table and its folder, which `drop_stage` removes once superseded.
    """
    spark = frame.sparkSession
    path = fresh_folder(spark, purpose)
    with brief_shuffles(spark):
        frame.write.options(**(options or {})).parquet(path)
    return spark.read.schema(frame.schema).parquet(path), path


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that a path names, and the path as its object."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def drop_stage(spark: SparkSession, path: str) -> None:
    """Remove a folder that was made in this run, such as one of `write_stage`."""
    fs, target = file_system(spark, path)
    fs.delete(target, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, target = file_system(spark, path)
    return fs.exists(target)
