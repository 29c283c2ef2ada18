"""Days on which a sync brought nothing loadable, found from the days on which it did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEED = ["competition_code", "endpoint"]


def missed_syncs(verdicts: DataFrame) -> DataFrame:
    """Longest runs of days without a loadable response, per competition and endpoint.

    verdicts are landed rows with their load_reason, NULL if the response loads.
    The calendar of a feed starts with its first response of any kind and ends
    with the last day on which any feed was fetched. Responses are first reduced
    to one row per feed and day, so that a window holds as many rows as there are
    days, however often a competition is polled.
    """
    responses = verdicts.groupBy(*FEED, F.col("fetched_at").cast("date").alias("day"), "response_id").agg(
        F.bool_or(F.col("load_reason").isNull()).alias("loads")
    )
    days = responses.groupBy(*FEED, "day").agg(
        F.bool_or("loads").alias("synced"), F.count_if(~F.col("loads")).alias("failed")
    ).checkpoint()
    last_day = days.agg(F.max("day")).scalar()
    # A synced day before the first and one after the last close the outer runs.
    edges = days.groupBy(*FEED).agg(F.min("day").alias("first")).select(
        *FEED,
        F.explode(F.array(F.date_sub("first", 1), F.date_add(last_day, 1))).alias("day"),
        F.lit(True).alias("synced"),
        F.lit(0).cast("bigint").alias("failed"),
    )
    by_day = Window.partitionBy(*FEED).orderBy("day")
    failed_so_far = F.sum(F.when(~F.col("synced"), F.col("failed")).otherwise(0)).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    synced = days.unionByName(edges).withColumn("failed_so_far", failed_so_far).where("synced")
    runs = synced.select(
        *FEED,
        F.date_add(F.lag("day").over(by_day), 1).alias("first_day"),
        F.date_sub("day", 1).alias("last_day"),
        (F.col("failed_so_far") - F.lag("failed_so_far").over(by_day)).alias("failed_responses"),
    )
    missed = F.date_diff("last_day", "first_day") + 1
    return runs.where(missed > 0).select(
        *FEED, "first_day", "last_day", missed.cast("bigint").alias("missed_days"), "failed_responses"
    )
