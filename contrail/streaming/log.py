"""A log of streamed rows that stays small: batches are merged while new ones arrive.

Each batch is a folder of its own, and the latest manifest names the folders
that make up the log. When `MERGED_AT_ONCE` folders of one size class exist,
they are merged into one of the next class. So a row is rewritten a number of
times that grows with the logarithm of the log, as does the number of folders.

A merged folder counts from the moment that its manifest appears; the folders
it replaces are removed one merge later, when readers that found them in the
manifest before are done. A batch that is replayed after a stop is known by its
number and not added again. Folders that a stop left behind are in no manifest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from contrail.manifest import publish, published
from contrail.streaming.io import LEGS_SCHEMA, run
from contrail.workspace import drop_stage, file_system

MERGED_AT_ONCE = 4
FILE_BYTES = 128 << 20


class CompactLog:
    """The log under `root`, as written by one run of a stream."""

    def __init__(self, spark: SparkSession, root: str, schema: str = LEGS_SCHEMA):
        self.spark, self.root, self.schema = spark, root, schema
        self._made: set[str] = set()
        self._replaced: list[str] = []
        self._manifests: list[str] = []

    def _state(self) -> dict:
        return published(self.spark, self.root) or {"last_batch": -1, "parts": []}

    def _publish(self, state: dict) -> None:
        self._manifests.append(publish(self.spark, self.root, state))
        # A reader may still hold the one before.
        while len(self._manifests) > 2:
            drop_stage(self.spark, self._manifests.pop(0))

    def _write(self, rows: DataFrame, size_class: int) -> dict:
        path = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        self._made.add(path)
        return {"path": path, "class": size_class}

    def read(self) -> DataFrame:
        """All rows logged so far, each once."""
        paths = [part["path"] for part in self._state()["parts"]]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Log a batch, unless it is known, and merge what is due."""
        state = self._state()
        if batch_id > state["last_batch"]:
            self._publish({"last_batch": batch_id, "parts": state["parts"] + [self._write(batch, 0)]})
        self.merge()

    def merge(self) -> None:
        """Merge folders of one size class until no class has enough of them."""
        while True:
            state = self._state()
            by_class: dict[int, list[str]] = {}
            for part in state["parts"]:
                by_class.setdefault(part["class"], []).append(part["path"])
            due = min((c for c, paths in by_class.items() if len(paths) >= MERGED_AT_ONCE), default=None)
            if due is None:
                return
            old = by_class[due]
            size = sum(fs.getContentSummary(path).getLength() for fs, path in (file_system(self.spark, p) for p in old))
            rows = self.spark.read.schema(self.schema).parquet(*old).coalesce(1 + size // FILE_BYTES)
            new = self._write(rows, due + 1)
            self._publish({**state, "parts": [part for part in state["parts"] if part["path"] not in old] + [new]})
            for path in self._replaced:
                drop_stage(self.spark, path)
            # Only what this run made is its to remove.
            self._replaced = [path for path in old if path in self._made]


def start_leg_log(legs: DataFrame, work_dir: str, until_caught_up: bool = True) -> StreamingQuery:
    """Log a leg stream under `work_dir`; a restart goes on where the last run stopped."""
    log = CompactLog(legs.sparkSession, f"{work_dir}/log")
    return run(legs.writeStream.foreachBatch(log.add), f"{work_dir}/checkpoint", until_caught_up)


def logged_legs(spark: SparkSession, work_dir: str) -> DataFrame:
    """The leg rows logged so far."""
    return CompactLog(spark, f"{work_dir}/log").read()
