"""Tables that readers see change all at once: data in folders of its own, named by the latest manifest.

A manifest is a small numbered file. It appears under its name only when it is
complete, so a reader finds either the old state or the new one. One job at a
time may publish to a root.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from contrail.workspace import file_system, path_exists


def _latest(spark: SparkSession, root: str) -> int:
    folder = f"{root}/manifest"
    if not path_exists(spark, folder):
        return -1
    fs, path = file_system(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return max((int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()), default=-1)


def published(spark: SparkSession, root: str) -> dict | None:
    """What the latest manifest of `root` says, or None if there is none."""
    number = _latest(spark, root)
    if number < 0:
        return None
    fs, path = file_system(spark, f"{root}/manifest/{number:012d}.json")
    stream = fs.open(path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, root: str, content: dict) -> str:
    """Make `content` the latest manifest of `root`; returns its file."""
    name = f"{root}/manifest/{_latest(spark, root) + 1:012d}.json"
    fs, unfinished = file_system(spark, f"{name}.unfinished")
    stream = fs.create(unfinished, True)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    if not fs.rename(unfinished, file_system(spark, name)[1]):
        raise RuntimeError(f"{name} exists: another job writes to the same place")
    return name
