"""Helpers that several corpus operators use: checkpoints, gapless ranks, connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.session import checkpoint_root

# A partition's rows are ranked in blocks of two to this power, so a hot key
# is never sorted by one task.
RANK_BLOCK_BITS = 16


def checkpointed(df: DataFrame) -> DataFrame:
    """df, computed once and cut from its lineage in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def with_rank(df: DataFrame, key: str, rank: str) -> DataFrame:
    """df with a gapless number from 0 for the rows of each key.

    df must give the same rows in the same partitions each time it is read,
    which a checkpoint does. Each block of rows is ranked by itself; the ranks
    are then shifted by the number of rows that the key has in earlier blocks.
    """
    placed = df.withColumn("_at", F.monotonically_increasing_id()).withColumn(
        "_block", F.shiftright("_at", RANK_BLOCK_BITS)
    )
    within = Window.partitionBy(key, "_block").orderBy("_at")
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        placed.groupBy(key, "_block")
        .agg(F.count("*").alias("_rows"))
        .select(key, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_shift"))
    )
    return (
        placed.withColumn("_within", F.row_number().over(within) - 1)
        .join(shifts, [key, "_block"])
        .withColumn(rank, F.col("_within") + F.col("_shift"))
        .drop("_at", "_block", "_within", "_shift")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b), both bigint.

    The component is its smallest node. Each pass first hangs the larger
    neighbours of a node on the smallest one it knows, then the smaller ones,
    until nothing changes; the number of passes grows with the logarithm of
    the graph. Nodes with very many links only take part in a minimum and a
    join, both of which Spark splits over tasks.
    """
    smallest = F.min("b").alias("m")
    edges = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        if not now[0]:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outer = (
            both.where("b > a").join(hubs, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        hubs = outer.groupBy("a").agg(smallest)
        inner = outer.join(hubs, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpointed(inner.unionByName(hubs.select("a", F.col("m").alias("b"))).distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
