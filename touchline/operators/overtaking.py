"""Count, for each row of a group, the rows that are later by one column and earlier by another.

Groups of bounded size are counted by one task each. A larger group is cut into
blocks of equal size twice, along either column, so that a row's overtakers fall
into three sorts: those of its own block by the first column, the others of its
own block by the second, and those that differ in both. The last are
counted between blocks instead of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ranking import sequence_number

# Rows that one task counts among each other.
BLOCK = 65_536


def overtakers(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each place, the summed weights of the places with greater x and smaller y.

    The places are sorted by x and split by y, one binary digit of its rank at
    a time: where the ranks of two places first differ, the one with the
    smaller rank is an overtaker if it comes later.
    """
    by_x = np.lexsort((y, x))
    rank = np.empty(len(x), np.int64)
    rank[np.lexsort((x[by_x], y[by_x]))] = np.arange(len(x))  # of equal y, the later x isn't smaller
    weights, found = weights[by_x], np.zeros(len(x), np.int64)
    for digit in range(len(x).bit_length()):
        family = rank >> (digit + 1)
        order = np.argsort(family, kind="stable")
        family, greater = family[order], (rank[order] >> digit & 1).astype(bool)
        smaller = np.cumsum(np.where(greater, 0, weights[order]))
        last = np.searchsorted(family, family, side="right") - 1
        found[order] += np.where(greater, smaller[last] - smaller, 0)
    result = np.empty(len(x), np.int64)
    result[by_x] = found
    return result


def _count(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows that have overtakers, with their number as n."""
    found = overtakers(rows["x"].to_numpy(), rows["y"].to_numpy(), rows["n"].to_numpy())
    return rows.assign(n=found)[found > 0]


def _micros(column: str) -> Column:
    """A zoneless timestamp as a number, whatever the session's time zone."""
    return F.unix_micros(F.concat(F.col(column).cast("string"), F.lit("Z")).cast("timestamp"))


def count_overtakers(
    rows: DataFrame, group: Sequence[str], id_col: str, x: str, y: str, name: str, block: int = BLOCK
) -> DataFrame:
    """The rows that have overtakers, with their number.

    An overtaker of a row has a greater x and a smaller y in the same group;
    equal values don't count. x and y are zoneless timestamps; neither they,
    the group nor id_col, which is unique, may be NULL.
    """
    group, none = list(group), F.lit(0).cast("bigint")
    members = rows.select(
        *group, F.col(id_col).alias("id"), _micros(x).alias("x"), _micros(y).alias("y"), F.lit(1).cast("bigint").alias("n")
    )
    large = members.groupBy(*group).count().where(F.col("count") > block).select(*group).checkpoint()
    divided = not large.isEmpty()
    whole = members.join(large, group, "left_anti") if divided else members
    whole = whole.select("*", none.alias("x_block"), none.alias("y_block"))
    found = whole.groupBy(*group).applyInPandas(_count, whole.schema).select("id", "n")
    if divided:
        # Ties are ordered so that no row comes both after and before another one that doesn't overtake it.
        split = members.join(large, group, "left_semi")
        for first, second in (("x", "y"), ("y", "x")):
            split = sequence_number(split, group, [F.col(c) for c in (first, second, "id")], "_place")
            split = split.withColumn(f"{first}_block", F.floor((F.col("_place") - 1) / block)).drop("_place")
        split = split.select(whole.columns).checkpoint()
        same_x = split.groupBy(*group, "x_block").applyInPandas(_count, whole.schema)
        # From here on only rows of other x blocks count.
        same_y = split.withColumn("x", F.col("x_block")).groupBy(*group, "y_block").applyInPandas(_count, whole.schema)
        place = [*group, "x_block", "y_block"]
        cells = split.groupBy(*place).agg(
            F.min("id").alias("id"), F.min("x_block").alias("x"), F.min("y_block").alias("y"), F.count("*").alias("n")
        )
        between = cells.select(whole.columns).groupBy(*group).applyInPandas(_count, whole.schema).select(*place, "n")
        between = split.select(*place, "id").join(between, place)
        for part in (same_x, same_y, between):
            found = found.unionByName(part.select("id", "n"))
    numbers = found.groupBy(F.col("id").alias("_id")).agg(F.sum("n").alias(name))
    return rows.join(numbers, F.col(id_col) == F.col("_id")).drop("_id")
