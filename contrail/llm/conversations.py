"""Chat logs rendered as training text, each conversation once.

Chat services log a conversation again after every turn, so most logged
conversations are the beginning of a longer one. Every turn gets a rolling
hash of the conversation up to it; a conversation whose last hash is an
inner hash of another one is such a snapshot and is left out. Of equal
conversations the smallest id stays.

Turns are ordered by turn number, then role and text; a turn logged twice
with the same content counts once. NULL roles and texts render as empty, and
rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN = ["turn", "role", "text"]


def _rolling_hashes(turns: DataFrame) -> DataFrame:
    """Turns with their place and two 64-bit hashes of the conversation up to there."""
    order = Window.partitionBy("conv_id").orderBy(*TURN)
    repeated = F.lit(True)
    for name in TURN:
        repeated = repeated & F.col(name).eqNullSafe(F.lag(name).over(order))
    first = F.row_number().over(order) == 1
    placed = (
        turns.select("conv_id", *TURN).withColumn("_repeated", repeated & ~first)
        .where(~F.col("_repeated")).withColumn("place", F.row_number().over(order))
    )
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    for name, seed in (("h1", 1), ("h2", 2)):
        # Each turn is hashed with its place, so the running XOR depends on the order.
        placed = placed.withColumn(name, F.bit_xor(F.xxhash64(F.lit(seed), "place", *said)).over(order))
    return placed


def _markup_free(value: Column) -> Column:
    """Text that cannot close its turn or open another one."""
    return F.replace(F.coalesce(value, F.lit("")), F.lit("<|"), F.lit("< |"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """Maximal conversations as text, one turn after the other.

    `turns` has conv_id, turn, role and text. Columns: conv_id, n_turns,
    rendered, and n_logged, how often exactly this conversation was logged.
    """
    hashed = _rolling_hashes(turns)
    by_place = F.struct("place", "h1", "h2")
    ends = hashed.groupBy("conv_id").agg(F.max(by_place).alias("end")).select("conv_id", "end.*")
    distinct = ends.groupBy("place", "h1", "h2").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logged")
    )
    following = hashed.withColumn("_last", F.max("place").over(Window.partitionBy("conv_id")))
    inner = following.where("place < _last").select("place", "h1", "h2").distinct()
    maximal = distinct.join(inner, ["place", "h1", "h2"], "left_anti").select(
        F.col("conv_id").alias("_id"), "n_logged"
    )
    line = F.concat(
        F.lit("<|im_start|>"), _markup_free(F.col("role")), F.lit("\n"),
        _markup_free(F.col("text")), F.lit("<|im_end|>\n"),
    )
    return (
        hashed.join(maximal, F.col("conv_id").eqNullSafe(F.col("_id")))
        .groupBy("conv_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"),
            F.first("n_logged").alias("n_logged"),
        )
        .select(
            "conv_id", F.size("lines").cast("long").alias("n_turns"),
            F.array_join("lines.line", "").alias("rendered"), "n_logged",
        )
    )
