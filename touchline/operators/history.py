"""Versions of the league table rows that landed snapshots show over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline import schemas

COUNTERS = [f.name for f in schemas.STANDING_COLUMNS if f.name not in schemas.STANDING_KEY]
SNAPSHOT_ORDER = ("fetched_at", "response_id")


def _changes(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows whose counters differ from those of the row before them within `by`, and the first ones."""
    before = F.lag("counters").over(Window.partitionBy(*by).orderBy(*SNAPSHOT_ORDER))
    # A struct is NULL only where there is no row before; NULL counters within it are compared.
    changed = before.isNull() | ~F.col("counters").eqNullSafe(before)
    return rows.withColumn("_changed", changed).where("_changed").drop("_changed")


def standings_history(standing_rows: DataFrame) -> DataFrame:
    """Every version of each team's standings, numbered from 1, with the time it held.

    Changes are first sought within each day, so that a team polled very often is
    spread over tasks by its days; what remains, one row per day and change, is
    compared again in order. Copies of a response are equal to the row before
    them and drop out.
    """
    key = list(schemas.STANDING_KEY)
    rows = standing_rows.select(*key, *SNAPSHOT_ORDER, F.struct(*COUNTERS).alias("counters"))
    daily = _changes(rows.withColumn("_day", F.col("fetched_at").cast("date")), [*key, "_day"])
    versions = _changes(daily, key)
    in_order = Window.partitionBy(*key).orderBy(*SNAPSHOT_ORDER)
    return versions.select(
        *key,
        F.row_number().over(in_order).cast("bigint").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"),
        "counters.*",
    )
