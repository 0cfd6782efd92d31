"""Joins that send a small side to every executor only after its size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.workspace import write_stage

# Rows of a few narrow columns that a broadcast may hold, some tens of MB.
BROADCAST_ROWS = 1_000_000


def is_small(keys: DataFrame, limit: int = BROADCAST_ROWS) -> bool:
    """Whether a table has at most `limit` rows; reads no more than that."""
    return keys.limit(limit + 1).count() <= limit


def sized(keys: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """The table, marked for broadcast if it is small; a join then shuffles it otherwise."""
    return F.broadcast(keys) if is_small(keys, limit) else keys


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose key is not in `dropped`; rows without a key stay."""
    keys, _ = write_stage(dropped.select(key).distinct(), "dropped-keys")
    return docs.join(sized(keys), key, "left_anti").select(docs.columns)
