"""Idempotent merges of landed records into the raw tables.

Matches are insert-if-absent on match_id: the first sighting wins (earliest
fetch, then lowest response id, then array position). Snapshots are upserts
on (competition, season, name): the latest fetch wins and overwrites every
value, NULLs included; nothing is ever deleted. Both pick their row with
min_by / max_by inside one hash aggregation per key, so repeated sightings of
a key (and identical copies of one landed file) collapse map-side before the
shuffle, and the choice never depends on row order.

A NULL key part never matches a row that another system stored. Among rows that
these loads wrote themselves, which carry the response they came from, NULL
matches NULL, so that loads one after another end up with what one load gives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas

SIGHTING_ORDER = ("fetched_at", "response_id", "position")
MATCH_VALUES = [f.name for f in schemas.MATCH_COLUMNS]
STANDING_VALUES = [f.name for f in schemas.STANDING_COLUMNS]
SCORER_VALUES = [f.name for f in schemas.SCORER_COLUMNS]
# Keys of a batch that may be broadcast, at most about 50 MB.
BROADCAST_KEYS = 250_000


def _pick(rows: DataFrame, key: Sequence[str], values: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    chooser = F.max_by if latest else F.min_by
    carried = [c for c in (*values, *order) if c not in key]
    picked = rows.groupBy(*key).agg(
        chooser(F.struct(*carried), F.struct(*order)).alias("_row")
    )
    return picked.select(*key, *[F.col("_row")[c].alias(c) for c in carried])


def first_sightings(match_rows: DataFrame) -> DataFrame:
    """One row per non-NULL match id: its first sighting, with the sighting's order columns."""
    rows = match_rows.where(F.col("match_id").isNotNull())
    return _pick(rows, ["match_id"], MATCH_VALUES, SIGHTING_ORDER, latest=False)


def latest_sightings(match_rows: DataFrame) -> DataFrame:
    """One row per non-NULL match id: its latest sighting."""
    rows = match_rows.where(F.col("match_id").isNotNull())
    return _pick(rows, ["match_id"], MATCH_VALUES, SIGHTING_ORDER, latest=True)


def first_and_latest_sightings(match_rows: DataFrame) -> DataFrame:
    """One row per non-NULL match id with its first and latest sighting as structs, chosen in one aggregation."""
    carried = F.struct(*[c for c in (*MATCH_VALUES, *SIGHTING_ORDER) if c != "match_id"])
    order = F.struct(*SIGHTING_ORDER)
    rows = match_rows.where(F.col("match_id").isNotNull())
    return rows.groupBy("match_id").agg(F.min_by(carried, order).alias("first"), F.max_by(carried, order).alias("latest"))


def latest_snapshot(rows: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key (NULL parts grouped together): the values of the latest fetch."""
    return _pick(rows, key, values, ("fetched_at", "response_id"), latest=True)


def with_lineage(stored: DataFrame) -> DataFrame:
    """The stored table with lineage columns; rows loaded elsewhere carry none (NULL)."""
    for field in schemas.LINEAGE.fields:
        if field.name not in stored.columns:
            stored = stored.withColumn(field.name, F.lit(None).cast(field.dataType))
    return stored


def _replaceable(key: Sequence[str]) -> Column:
    """Whether a stored row can be matched by key: it has the whole key, or these loads wrote it."""
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    return whole | F.col("source_response_id").isNotNull()


def new_matches(first: DataFrame, stored: DataFrame) -> DataFrame:
    """First sightings whose match id is not stored yet."""
    return first.join(stored.select("match_id"), "match_id", "left_anti")


def with_new_ids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Give rows surrogate ids above every stored id, unique without a global sort.

    The stored maximum is a scalar subquery; monotonically_increasing_id is
    unique across partitions, so no single task numbers the whole batch.
    """
    top = stored.agg(F.max("id")).scalar()
    return rows.withColumn(
        "id", F.coalesce(top, F.lit(0)) + F.lit(1) + F.monotonically_increasing_id()
    )


def stamped(rows: DataFrame, loaded_at: Column | None) -> DataFrame:
    """inserted_at = the load time if given, else the fetch time of the row's source."""
    return rows.withColumn("inserted_at", loaded_at if loaded_at is not None else F.col("fetched_at"))


def snapshot_plan(
    batch: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """The batch's latest row per key, joined to the stored row it would replace.

    Returns batch rows with stored_id, the stored lineage, action
    ('insert' or 'update') and applies: False when the stored row already
    holds a newer fetch (an incremental load must not roll it back).
    """
    return stored_snapshot_plan(latest_snapshot(batch, key, values), stored, key)


def _same_key(key: Sequence[str], prefix: str) -> Column:
    """Whether a stored row has the key whose columns are named with the prefix; NULL equals NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in key])


def with_keys_of(stored: DataFrame, few: DataFrame, key: Sequence[str]) -> DataFrame:
    """The stored rows that share a key with a few rows, found without a shuffle of the stored table."""
    keys = few.select(*[F.col(c).alias(f"_f_{c}") for c in key])
    return stored.join(F.broadcast(keys), _same_key(key, "_f_"), "left_semi")


def stored_snapshot_plan(latest: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """As snapshot_plan, for a batch that has one row per key already."""
    # Should a key be stored twice, the upsert leaves one row of it.
    source = F.struct("source_fetched_at", "source_response_id", "id")
    target = (
        with_lineage(stored)
        .where(_replaceable(key))
        .groupBy(*[F.col(c).alias(f"_s_{c}") for c in key])
        .agg(F.max(source).alias("_s"))
        .select(
            *[f"_s_{c}" for c in key],
            F.col("_s.id").alias("stored_id"),
            F.col("_s.source_fetched_at").alias("_s_fetched"),
            F.col("_s.source_response_id").alias("_s_response"),
        )
    )
    cond = reduce(lambda a, b: a & b, [latest[c].eqNullSafe(target[f"_s_{c}"]) for c in key])
    joined = latest.join(target, cond, "left").drop(*[f"_s_{c}" for c in key])
    newer_or_same = F.struct("fetched_at", "response_id") >= F.struct(
        F.col("_s_fetched").alias("fetched_at"), F.col("_s_response").alias("response_id")
    )
    applies = F.col("stored_id").isNull() | F.col("_s_fetched").isNull() | newer_or_same
    return joined.select(
        *latest.columns,
        "stored_id",
        F.when(F.col("stored_id").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("action"),
        applies.alias("applies"),
    )


def merged_snapshot(
    plan: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    loaded_at: Column | None = None,
    few: bool = False,
) -> DataFrame:
    """The affected seasons of the snapshot table after the upsert, in warehouse columns.

    Stored rows of those seasons that no applied batch row replaces are kept
    as they are; applied rows keep the stored id on update and get a new id
    on insert. With few, the plan's keys are broadcast, so that a small batch
    doesn't shuffle the stored rows to find those it replaces.
    """
    stored = with_lineage(stored)
    applied = plan.where("applies")
    seasons = applied.select("season").distinct()
    keys = applied.select(*[F.col(c).alias(f"_a_{c}") for c in key])
    if few:
        seasons, keys = F.broadcast(seasons), F.broadcast(keys)
    affected = stored.join(seasons, stored["season"].eqNullSafe(seasons["season"]), "left_semi")
    kept = affected.join(keys, _same_key(key, "_a_") & _replaceable(key), "left_anti")
    inserts = with_new_ids(applied.where(F.col("stored_id").isNull()), stored)
    updates = applied.where(F.col("stored_id").isNotNull()).withColumn("id", F.col("stored_id"))
    written = stamped(inserts.unionByName(updates), loaded_at).select(
        "id",
        *values,
        "inserted_at",
        F.col("fetched_at").alias("source_fetched_at"),
        F.col("response_id").alias("source_response_id"),
    )
    return kept.select(*written.columns).unionByName(written)


def match_update_plan(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """The latest sightings that a load with update-on-conflict applies, joined to the stored match.

    stored_id is NULL for a new match. A sighting older than the one that the
    stored row holds is left out.
    """
    target = with_lineage(stored).select(
        F.col("match_id").alias("_s_match_id"),
        F.col("id").alias("stored_id"),
        F.col("season").alias("stored_season"),
        F.col("competition").alias("stored_competition"),
        F.col("source_fetched_at").alias("_s_fetched"),
        F.col("source_response_id").alias("_s_response"),
    )
    joined = latest.join(target, latest["match_id"] == target["_s_match_id"], "left")
    newer_or_same = F.struct("fetched_at", "response_id") >= F.struct(
        F.col("_s_fetched").alias("fetched_at"), F.col("_s_response").alias("response_id")
    )
    return joined.where(F.col("stored_id").isNull() | F.col("_s_fetched").isNull() | newer_or_same)


def touched_seasons(applied: DataFrame) -> DataFrame:
    """Seasons of both the stored and the new versions, since a match can move between seasons."""
    before = applied.where(F.col("stored_id").isNotNull()).select(F.col("stored_season").alias("season"))
    return applied.select("season").unionByName(before).distinct()


def updated_matches(applied: DataFrame, stored: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """The touched seasons after an update-on-conflict load of the applied sightings.

    A stored match takes its latest sighting, NULLs included; a new match is inserted.
    """
    stored, seasons = with_lineage(stored), touched_seasons(applied)
    affected = stored.join(seasons, stored["season"].eqNullSafe(seasons["season"]), "left_semi")
    kept = affected.join(applied.select("match_id"), "match_id", "left_anti")
    inserts = with_new_ids(applied.where(F.col("stored_id").isNull()), stored)
    updates = applied.where(F.col("stored_id").isNotNull()).withColumn("id", F.col("stored_id"))
    written = stamped(inserts.unionByName(updates, allowMissingColumns=True), loaded_at).select(
        "id",
        *MATCH_VALUES,
        "inserted_at",
        F.col("fetched_at").alias("source_fetched_at"),
        F.col("response_id").alias("source_response_id"),
    )
    return kept.select(*written.columns).unionByName(written)


def stale_fixtures(match_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored matches not FINISHED whose latest landed sighting is FINISHED."""
    latest = latest_sightings(match_rows).where(F.col("status") == "FINISHED")
    frozen = stored.where(~F.col("status").eqNullSafe(F.lit("FINISHED")))
    joined = frozen.alias("s").join(latest.alias("l"), "match_id")
    return joined.select(
        "match_id",
        F.col("s.competition").alias("competition"),
        F.col("s.season").alias("season"),
        F.col("s.status").alias("stored_status"),
        F.col("l.status").alias("latest_status"),
        F.col("l.home_score").alias("latest_home_score"),
        F.col("l.away_score").alias("latest_away_score"),
        F.col("l.fetched_at").alias("latest_fetched_at"),
    )
