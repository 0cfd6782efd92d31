"""Exact duplicates found by progressive refinement, without moving any text.

Documents are grouped by length and a hash of their first characters, which
are cheap to take and narrow to shuffle. Only texts that share both with
another text are hashed whole, and only equal whole hashes make a group.

Texts are equal when identical after lower-casing A-Z; NULL counts as empty,
and empty texts equal each other. The row with the largest id stays. Rows
that repeat an id share its fate: all stay or all go. Rows without an id are
compared too, but stay only if no row of their group has one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.sizes import is_small
from contrail.workspace import write_stage

# Characters that the cheap hash reads.
START_CHARS = 256


def folded(text: str = "text") -> Column:
    """The text as it is compared: A-Z in lower case, NULL as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(
    docs: DataFrame, carry: list[str] | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Columns: the key, the `carry` columns, keep_id (the document of the group
    that stays), group_size and kept. An empty table gives an empty result.
    """
    carried = [c for c in carry or [] if c != key]
    whole = folded(text)
    cheap = [F.octet_length(whole).alias("_length"), F.xxhash64(F.substring(whole, 1, START_CHARS)).alias("_start")]
    starts, _ = write_stage(docs.select(*cheap), "text-starts")
    shared = starts.groupBy("_length", "_start").count().where("count > 1").select(
        "_length", "_start", F.lit(True).alias("_shared")
    )

    rows = docs.select(key, *carried, F.col(text).alias("_text"), *cheap)
    if is_small(shared):
        rows = rows.join(F.broadcast(shared), ["_length", "_start"], "left")
    else:
        # Hashing every text is cheaper than moving texts to a large table of starts.
        rows = rows.withColumn("_shared", F.lit(True))
    # Texts hashed no further get a value of their own, which also spreads them in the join.
    full = F.when(F.col("_shared"), F.unhex(F.sha2(folded("_text"), 256))).otherwise(
        F.unhex(F.hex(F.xxhash64(key, "_length", "_start")))
    )
    rows = rows.select(key, *carried, full.alias("_full"))
    groups = (
        rows.groupBy("_full").agg(F.max(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        # A second join key: Spark then shuffles both sides for the join and can split a hot group.
        .withColumn("_seal", F.xxhash64("_full"))
    )
    keep = F.coalesce("keep_id", key)
    return (
        rows.withColumn("_seal", F.xxhash64("_full"))
        .join(groups, ["_full", "_seal"], "left")
        .select(
            key, *carried, keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
            keep.eqNullSafe(F.col(key)).alias("kept"),
        )
    )
