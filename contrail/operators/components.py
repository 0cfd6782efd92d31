"""Connected components of an edge table, for graphs with very busy nodes.

Alternating star contraction: each round hangs every node's larger
neighbours on its smallest neighbour, then the node itself and its smaller
neighbours on the smallest. The edges end as one star per component around
its smallest node, after a number of rounds that grows with the logarithm of
the graph's size. A round holds one row per edge and never a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.workspace import drop_stage, write_stage


def _with_smallest(neighbours: DataFrame) -> DataFrame:
    """Each (u, v) row with m, the smallest of u and its neighbours.

    The second join key makes Spark shuffle both sides for the join itself;
    adaptive execution can then split the rows of a node with very many
    neighbours over several tasks.
    """
    keyed = neighbours.withColumn("k", F.xxhash64("u"))
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.xxhash64("u").alias("k"), F.least("u", "m").alias("m")
    )
    return keyed.join(smallest, ["u", "k"]).select("u", "v", "m")


def _stars(edges: DataFrame) -> DataFrame:
    """One round of contraction over edges (u, v) with u > v."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (
        _with_smallest(both).where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    )
    small = _with_smallest(large)
    return (
        small.select("u", F.col("m").alias("v"))
        .unionByName(small.select(F.col("v").alias("u"), F.col("m").alias("v")))
        .where(F.col("u") > F.col("v"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component.

    `edges` has two columns of one orderable type, in any direction, with
    repeats; rows with a NULL end or equal ends link nothing. Columns: node,
    component. Nodes without a link do not appear.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    current, folder = write_stage(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        "edges",
    )
    seal = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))]
    seen = current.agg(*seal).first()
    while seen[0]:
        following, next_folder = write_stage(_stars(current), "edges")
        drop_stage(spark, folder)
        current, folder = following, next_folder
        now = current.agg(*seal).first()
        if now == seen:
            break
        seen = now
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return leaves.unionByName(roots)
