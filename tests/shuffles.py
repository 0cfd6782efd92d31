"""Shuffle files that Spark still keeps on disk."""

from __future__ import annotations

import time


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(i).getName() for i in range(files.size())]
    return {name for name in names if name.startswith("shuffle_") and name.endswith(".data")}


def left_since(spark, before: set[str], allowed: int = 0) -> set[str]:
    """Files that are new since `before`; waits a while for their removal, which Spark does in the background."""
    until = time.time() + 20
    while len(left := shuffle_files(spark) - before) > allowed and time.time() < until:
        time.sleep(0.2)
    return left
