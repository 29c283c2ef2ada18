"""Loads of the three feeds from landed responses into the warehouse's raw tables.

Each load is: verdict per response (row-local), flatten the loadable ones,
choose one row per key (one hash aggregation), merge with the stored keys
(one join), write. The per-key plan is materialized once with a reliable
checkpoint, so its counts and its write read the same rows and a lost
executor cannot make them disagree.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import flatten as fl
from touchline.operators import merge
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SNAPSHOTS = {
    "standings": ("raw_standings", schemas.STANDING_KEY, merge.STANDING_VALUES, fl.standing_rows),
    "scorers": ("raw_scorers", schemas.SCORER_KEY, merge.SCORER_VALUES, fl.scorer_rows),
}


@dataclass
class LoadReport:
    """What one load did.

    rejected lists the responses it refused, with reasons, and written the rows
    it wrote, with their action. competitions, given by loads that update matches,
    are those whose stored matches may have changed.
    """

    endpoint: str
    inserted: int
    skipped: int
    updated: int
    rejected: DataFrame
    written: DataFrame
    competitions: DataFrame | None = None

    def rejected_count(self) -> int:
        return self.rejected.count()

    def logged(self) -> LoadReport:
        """This report, after its counts went to the log, as a warning if responses were rejected."""
        rejected = self.rejected_count()
        log.log(
            logging.WARNING if rejected else logging.INFO,
            "%s: %d inserted, %d skipped, %d updated records; %d responses rejected",
            self.endpoint, self.inserted, self.skipped, self.updated, rejected,
        )
        return self


def materialized_verdicts(feed: DataFrame, endpoint: str) -> DataFrame:
    """The endpoint's verdicts and typed items, computed once and checkpointed.

    Judging a response and typing its elements are array functions over the
    parsed body; evaluated lazily, a filter on the verdict would make Spark
    evaluate them again for the rows it keeps. Materializing them once in the
    checkpoint folder lets every later step of a load (counts, rejections,
    the merge) read compact typed rows instead of parsing bodies again.

    Landed files compress so well that one of their splits can hold millions of
    elements. REBALANCE deals the typed rows over tasks of bounded size, the polls of a
    competition together, so that no later task has to sort that many.
    """
    return fl.load_verdicts(feed, endpoint).hint("rebalance", "competition_code").checkpoint(eager=True)


def _loadable(feed_or_verdicts: DataFrame, endpoint: str) -> DataFrame:
    verdicts = (
        feed_or_verdicts
        if "load_reason" in feed_or_verdicts.columns
        else materialized_verdicts(feed_or_verdicts, endpoint)
    )
    return verdicts.where(F.col("load_reason").isNull())


def match_batch(feed: DataFrame) -> DataFrame:
    """Match rows of every loadable matches response (copies of a file included).

    feed is the landing table or its materialized verdicts.
    """
    return fl.match_rows(_loadable(feed, "matches"))


def snapshot_batch(feed: DataFrame, endpoint: str) -> DataFrame:
    """Snapshot rows of every loadable standings or scorers response."""
    return SNAPSHOTS[endpoint][3](_loadable(feed, endpoint))


def sightings_with_id(verdicts: DataFrame) -> DataFrame:
    """Per distinct loadable matches response, how many elements carry a match id."""
    rows = verdicts.where(F.col("load_reason").isNull()).select(
        "response_id",
        F.size(F.filter("items", lambda x: x["match_id"].isNotNull())).alias("n"),
    )
    return rows.dropDuplicates(["response_id"])


def match_insert_plan(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """First sighting per batch match id, joined to the stored row of that id.

    feed is the landing table or its materialized verdicts. action is
    'insert' for an id not stored, 'correct' when the stored row was loaded
    from a later fetch than this sighting (a file that landed late carried an
    earlier sighting), else 'skip'. Rows loaded elsewhere carry no lineage
    and are never corrected.
    """
    first = merge.first_sightings(match_batch(feed))
    target = merge.with_lineage(stored).select(
        F.col("match_id").alias("_s_match_id"),
        F.col("id").alias("stored_id"),
        F.col("season").alias("stored_season"),
        F.col("source_fetched_at").alias("_s_fetched"),
        F.col("source_response_id").alias("_s_response"),
    )
    joined = first.join(target, first["match_id"] == target["_s_match_id"], "left")
    earlier = F.struct("fetched_at", "response_id") < F.struct(
        F.col("_s_fetched").alias("fetched_at"), F.col("_s_response").alias("response_id")
    )
    action = (
        F.when(F.col("stored_id").isNull(), F.lit("insert"))
        .when(F.col("_s_fetched").isNotNull() & earlier, F.lit("correct"))
        .otherwise(F.lit("skip"))
    )
    return joined.select(*first.columns, "stored_id", "stored_season", action.alias("action"))


def _as_stored(rows: DataFrame, loaded_at: Column | None) -> DataFrame:
    rows = merge.stamped(rows, loaded_at)
    return rows.withColumn("source_fetched_at", F.col("fetched_at")).withColumn(
        "source_response_id", F.col("response_id")
    )


def _correct_matches(plan: DataFrame, warehouse: Warehouse, loaded_at: Column | None) -> None:
    fixes = plan.where(F.col("action") == "correct").withColumn("id", F.col("stored_id"))
    warehouse.replace_matching("raw_matches", _as_stored(fixes, loaded_at), "match_id")


def load_matches(
    feed: DataFrame,
    warehouse: Warehouse,
    on_conflict: str = "skip",
    loaded_at: Column | None = None,
    correct_late: bool = False,
) -> LoadReport:
    """Load matches: insert unseen match ids (default) or, with on_conflict='update',
    let stored matches take their latest landed state.

    With correct_late, a file that lands late with an earlier sighting of a match
    replaces the row that this system loaded from a later one; a stream needs
    that to end up with what one load of all files gives.
    """
    stored = warehouse.read("raw_matches")
    verdicts = materialized_verdicts(feed, "matches")
    rejected = fl.rejections_of(verdicts)
    sightings = sightings_with_id(verdicts).agg(F.sum("n")).first()[0] or 0
    if on_conflict == "skip":
        plan = match_insert_plan(verdicts, stored).checkpoint(eager=True)
        counts = plan.agg(
            F.count_if(F.col("action") == "insert").alias("inserted"),
            F.count_if(F.col("action") == "correct").alias("corrected"),
        ).first()
        corrected = counts["corrected"] if correct_late else 0
        if corrected:
            _correct_matches(plan, warehouse, loaded_at)
        fresh = plan.where(F.col("action") == "insert")
        if counts["inserted"]:
            current = warehouse.read("raw_matches")
            warehouse.append("raw_matches", _as_stored(merge.with_new_ids(fresh, current), loaded_at))
        inserted = counts["inserted"]
        return LoadReport("matches", inserted, sightings - inserted, corrected, rejected, fresh).logged()
    if on_conflict != "update":
        raise ValueError(f"on_conflict must be 'skip' or 'update', not {on_conflict!r}")
    latest = merge.latest_sightings(match_batch(verdicts))
    applied = merge.match_update_plan(latest, stored).checkpoint(eager=True)
    counts = applied.agg(
        F.count_if(F.col("stored_id").isNull()).alias("inserted"),
        F.count_if(F.col("stored_id").isNotNull()).alias("updated"),
    ).first()
    if counts["inserted"] + counts["updated"]:
        merged = merge.updated_matches(applied, stored, loaded_at)
        warehouse.overwrite_seasons("raw_matches", merged, merge.touched_seasons(applied))
    skipped = sightings - counts["inserted"] - counts["updated"]
    action = F.when(F.col("stored_id").isNull(), "insert").otherwise("update")
    written = applied.withColumn("action", action)
    before = applied.where(F.col("stored_id").isNotNull()).select(F.col("stored_competition").alias("competition"))
    competitions = applied.select("competition").unionByName(before).distinct()
    report = LoadReport("matches", counts["inserted"], skipped, counts["updated"], rejected, written, competitions)
    return report.logged()


def snapshot_upsert_plan(feed: DataFrame, endpoint: str, stored: DataFrame) -> DataFrame:
    """The batch's latest row per key with its action against the stored table."""
    _, key, values, _ = SNAPSHOTS[endpoint]
    return merge.snapshot_plan(snapshot_batch(feed, endpoint), stored, key, values)


def load_snapshot(
    feed: DataFrame, warehouse: Warehouse, endpoint: str, loaded_at: Column | None = None
) -> LoadReport:
    """Upsert standings or scorers; rewrites only the seasons present in the batch.

    An empty batch (no loadable records) writes nothing.
    """
    table, key, values, _ = SNAPSHOTS[endpoint]
    stored = warehouse.read(table)
    verdicts = materialized_verdicts(feed, endpoint)
    rejected = fl.rejections_of(verdicts)
    latest = merge.latest_snapshot(snapshot_batch(verdicts, endpoint), key, values).checkpoint(eager=True)
    # A stream loads many small batches, none of which should shuffle the whole table.
    few = latest.count() <= merge.BROADCAST_KEYS
    concerned = merge.with_keys_of(stored, latest, key) if few else stored
    plan = merge.stored_snapshot_plan(latest, concerned, key).checkpoint(eager=True)
    counts = plan.where("applies").agg(
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.count_if(F.col("action") == "update").alias("updated"),
    ).first()
    if counts["inserted"] + counts["updated"] > 0:
        merged = merge.merged_snapshot(plan, stored, key, values, loaded_at, few)
        warehouse.overwrite_seasons(table, merged)
    report = LoadReport(endpoint, counts["inserted"], 0, counts["updated"], rejected, plan.where("applies"))
    return report.logged()


def load_standings(feed: DataFrame, warehouse: Warehouse, loaded_at: Column | None = None) -> LoadReport:
    return load_snapshot(feed, warehouse, "standings", loaded_at)


def load_scorers(feed: DataFrame, warehouse: Warehouse, loaded_at: Column | None = None) -> LoadReport:
    return load_snapshot(feed, warehouse, "scorers", loaded_at)


def load_counts(
    feed: DataFrame,
    stored_matches: DataFrame,
    stored_standings: DataFrame,
    stored_scorers: DataFrame,
) -> DataFrame:
    """Per endpoint: records a load over all landed responses inserts, skips, updates, rejects.

    Computed without writing; each figure is an aggregate (scalar subquery)
    over the same batches the loads use.
    """

    verdicts = {e: materialized_verdicts(feed, e) for e in ("matches", "standings", "scorers")}

    def rejected(endpoint: str) -> Column:
        return fl.rejections_of(verdicts[endpoint]).agg(F.count(F.lit(1))).scalar()

    fresh = merge.new_matches(merge.first_sightings(match_batch(verdicts["matches"])), stored_matches)
    inserted = fresh.agg(F.count(F.lit(1))).scalar()
    sightings = sightings_with_id(verdicts["matches"]).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    )
    matches = sightings.select(
        F.lit("matches").alias("endpoint"),
        inserted.alias("inserted"),
        (F.col(sightings.columns[0]) - inserted).alias("skipped"),
        F.lit(0).cast("bigint").alias("updated"),
        rejected("matches").alias("rejected"),
    )
    parts = [matches]
    for endpoint, stored in (("standings", stored_standings), ("scorers", stored_scorers)):
        plan = snapshot_upsert_plan(verdicts[endpoint], endpoint, stored).where("applies")
        parts.append(
            plan.agg(
                F.count_if(F.col("action") == "insert").alias("inserted"),
                F.count_if(F.col("action") == "update").alias("updated"),
            ).select(
                F.lit(endpoint).alias("endpoint"),
                "inserted",
                F.lit(0).cast("bigint").alias("skipped"),
                "updated",
                rejected(endpoint).alias("rejected"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
