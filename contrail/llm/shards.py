"""A corpus in random order, in shards of equal row counts.

The shuffle has two passes and never holds more than one bucket in memory.
The first scatters rows over buckets by a seeded hash; the second puts each
bucket in random order (Fisher-Yates) and writes it. Buckets one after another
are the corpus in random order, and equal stretches of that are the shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.sizes import sized
from contrail.workspace import write_stage

SHARDS = 40
SEED = 20240229
# Bytes of text that a bucket holds, about.
BUCKET_BYTES = 1 << 25
# What a row counts besides its text.
ROW_BYTES = 16


def text_size(text: Column) -> Column:
    """Bytes that a row with this text counts; NULL has none of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _bucketed(docs: DataFrame, key: str, text: str, seed: int, bucket_bytes: int) -> DataFrame:
    """The rows (as a struct) with their bucket and the hash that orders them in it."""
    total = docs.agg(F.sum(text_size(F.col(text)))).first()[0] or 0
    buckets = -(-total // bucket_bytes) or 1
    order = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    bucket = F.pmod(F.xxhash64(order), F.lit(buckets))
    # Copies of one row share a hash. Where they alone would fill a bucket, they are dealt out by place in the table.
    copied = docs.groupBy(order.alias("order")).agg(F.count(F.lit(1)).alias("copies"), F.sum(text_size(F.col(text))).alias("bytes"))
    crowds = copied.where((F.col("copies") > 1) & (F.col("bytes") > bucket_bytes)).select(
        "order", F.ceil(F.col("bytes") / bucket_bytes).alias("parts")
    )
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), order.alias("order"), bucket.alias("bucket"),
        F.monotonically_increasing_id().alias("place"),
    )
    return rows.join(sized(crowds), "order", "left").select(
        "bucket", F.pmod("place", F.coalesce("parts", F.lit(1))).alias("part"), "order", "row"
    )


def shuffle_into_shards(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS, seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """All rows with their shard (from 0) and their slot in it (from 0, without gaps).

    Row counts of shards differ by one at most. The same rows and seed give
    the same order. Rows with a NULL key or text and repeated rows are rows
    like any other; columns named shard or slot are replaced. With fewer rows
    than shards some shards stay empty.
    """
    docs = docs.drop("shard", "slot")

    def shuffle(bucket: tuple, rows: pa.Table) -> pa.Table:
        number, part = (scalar.as_py() for scalar in bucket)
        by_hash = np.argsort(rows.column("order").to_numpy(), kind="stable")
        mixed = by_hash[np.random.default_rng([seed, number, part]).permutation(len(by_hash))]
        return rows.drop_columns("order").take(mixed).append_column("place", pa.array(np.arange(len(mixed))))

    bucketed = _bucketed(docs, key, text, seed, bucket_bytes)
    columns = T.StructType([field for field in bucketed.schema if field.name != "order"]).add("place", "long")
    shuffled, _ = write_stage(bucketed.groupBy("bucket", "part").applyInArrow(shuffle, columns), "shuffled-buckets")
    # One narrow row a bucket.
    counts = shuffled.groupBy("bucket", "part").count()
    before = Window.orderBy("bucket", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "bucket", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
        F.sum("count").over(Window.partitionBy()).alias("rows"),
    )
    placed = shuffled.join(sized(starts), ["bucket", "part"]).withColumn("place", F.col("start") + F.col("place"))
    numbered = placed.withColumn("shard", F.expr(f"place * {shards} div rows"))
    return numbered.select(
        "row.*", F.col("shard").cast("int").alias("shard"),
        F.expr(f"place - (shard * rows + {shards - 1}) div {shards}").alias("slot"),
    )
