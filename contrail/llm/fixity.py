"""Fixity audit of replicated web archives with hash trees.

Each replica lists its records: archive, byte offset and content. Records are
hashed and combined, in the order of their offsets, into one tree per archive
in which every node covers a range of offsets of fixed width. Equal roots
prove two copies of an archive equal. Where they differ, only the children of
differing nodes are compared, level by level, down to the records that are
corrupt, missing or surplus.

Node ranges depend on offsets alone, so a damaged record does not shift its
neighbours into other nodes. NULL content counts as empty; records without an
archive form one archive, and those without an offset stand before offset 0.
Records listed twice at one offset are hashed together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.workspace import write_stage

# Bytes that a lowest node covers, and nodes that make one of the next level.
RANGE_BYTES = 1 << 16
FAN_OUT = 16


def warc_record(url: Column, content: Column) -> Column:
    """A response record in WARC 1.1 form, without a date so that replicas agree."""
    body = F.coalesce(content, F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"),
    )


def _combined(order: Column) -> Column:
    """One hash of a group's hashes in order."""
    parts = F.array_sort(F.collect_list(F.struct(order, "hash")))
    return F.unhex(F.sha2(F.array_join(F.transform(parts["hash"], F.hex), ""), 256))


def _record_hashes(records: DataFrame, replica: int) -> DataFrame:
    hashes = F.array_sort(F.collect_list(F.sha2(F.coalesce("content", F.lit("")), 256)))
    return records.groupBy(
        F.coalesce("archive", F.lit("")).alias("archive"), F.coalesce("offset", F.lit(-1)).cast("long").alias("node")
    ).agg(F.unhex(F.sha2(F.array_join(hashes, ""), 256)).alias("hash")).withColumn("replica", F.lit(replica))


def _hash_trees(records: DataFrame) -> list[DataFrame]:
    """The nodes of both replicas' trees, a table for each level from the records to the roots.

    No node has more children than FAN_OUT, or than records in its range.
    """
    levels = [records]
    last = records.agg(F.max("node")).first()[0] or 0
    width = RANGE_BYTES
    while last > 0 or len(levels) == 1:
        above = levels[-1].groupBy("replica", "archive", F.floor(F.col("node") / width).alias("node")).agg(
            _combined(levels[-1]["node"]).alias("hash")
        )
        levels.append(above)
        last, width = last // width, FAN_OUT
    return levels


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs from the original.

    Both tables have archive, offset and content. Columns: archive, offset
    and finding: `corrupt`, `missing` (only in the original) or `surplus`.
    """
    stored, _ = write_stage(_record_hashes(original, 0).unionByName(_record_hashes(replica, 1)), "record-hashes")
    levels = _hash_trees(stored)
    suspects = None
    for height in range(len(levels) - 1, -1, -1):
        nodes = levels[height]
        if suspects is not None:
            width = RANGE_BYTES if height == 0 else FAN_OUT
            parents = suspects.select("archive", F.col("node").alias("parent"))
            nodes = nodes.withColumn("parent", F.floor(F.col("node") / width)).join(
                parents, ["archive", "parent"], "left_semi"
            )
        # Both copies of a node meet here; equal ones end the descent.
        suspects = nodes.groupBy("archive", "node").agg(
            F.max(F.when(F.col("replica") == 0, F.col("hash"))).alias("was"),
            F.max(F.when(F.col("replica") == 1, F.col("hash"))).alias("now"),
        ).where(~F.col("was").eqNullSafe(F.col("now")))
    finding = F.when(F.col("now").isNull(), "missing").when(F.col("was").isNull(), "surplus").otherwise("corrupt")
    return suspects.select("archive", F.nullif("node", F.lit(-1)).alias("offset"), finding.alias("finding"))
