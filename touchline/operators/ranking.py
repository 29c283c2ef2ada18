"""Competition ranking (SQL rank()) that does not funnel a partition through one task.

rank() over (partition by P order by K desc) equals one plus the number of rows
of the same partition whose key is greater. The rows are first counted per
distinct (P, K) value, a set bounded by the value range of the keys (points
and goal differences) rather than by the row count; the running sum over
those counts gives each key its rank, and a join on (P, K) hands it back to
the rows. A global ranking or one large league therefore never sorts all of
its rows in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition on equal columns where NULL matches NULL."""
    conds = [left[c].eqNullSafe(right[c]) for c in columns]
    return reduce(lambda a, b: a & b, conds)


def rank_desc(
    df: DataFrame,
    order_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    name: str = "league_position",
) -> DataFrame:
    """Add rank() by order_cols descending within partition_cols, ties sharing a rank.

    NULL partition values form one partition; order values are expected to be
    non-NULL (the staging views fill them).
    """
    keys = list(partition_cols) + list(order_cols)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    window = Window.partitionBy(*partition_cols).orderBy(*[F.desc(c) for c in order_cols])
    ahead = F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(
        *[F.col(c).alias(f"_k_{c}") for c in keys],
        (F.lit(1) + F.coalesce(ahead, F.lit(0))).cast("bigint").alias(name),
    )
    cond = reduce(
        lambda a, b: a & b, [df[c].eqNullSafe(ranks[f"_k_{c}"]) for c in keys]
    )
    return df.join(ranks, cond, "inner").drop(*[f"_k_{c}" for c in keys])


def sequence_number(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """row_number() over (partition by P order by O) that splits large partitions.

    The rows are range-partitioned on (P, O), so one huge group spreads over
    many tasks by its ordering columns, and sorted within each task. A row's
    number is its place inside its task's run of the group plus the sizes of
    the same group's runs in earlier tasks; those run sizes form a small table
    (at most one row per task and group). The sorted rows are checkpointed so
    that the run sizes and the numbering read the same rows in the same order.
    The ordering must be total within a group, as it is for row_number.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [*[F.col(c).asc_nulls_first() for c in partition_cols], *order]
    ranged = df.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_task"),
        F.monotonically_increasing_id().alias("_pos"),
    ).checkpoint(eager=True)
    keys = [*partition_cols, "_task"]
    runs = tagged.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*partition_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    runs = runs.select(*[F.col(c).alias(f"_r_{c}") for c in keys], "_first", "_offset")
    cond = reduce(lambda a, b: a & b, [tagged[c].eqNullSafe(runs[f"_r_{c}"]) for c in keys])
    numbered = tagged.join(runs, cond, "inner").withColumn(
        name, (F.col("_pos") - F.col("_first") + F.col("_offset") + 1).cast("bigint")
    )
    return numbered.drop("_task", "_pos", "_first", "_offset", *[f"_r_{c}" for c in keys])
