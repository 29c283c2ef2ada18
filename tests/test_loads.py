"""Loads into a warehouse, in batch and as a stream (all inputs made up here)."""

import os

from feeds import envelope, feed, match, row, scorer, standing
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import merge
from touchline.plans import ingest
from touchline.sources.warehouse import Warehouse


def _matches(*elements, **env):
    return {**envelope(**env), "matches": list(elements)}


def _table(*rows, **env):
    return {**envelope(**env), "standings": [{"type": "TOTAL", "table": list(rows)}]}


def _warehouse(spark, scratch, name="wh"):
    wh = Warehouse(spark, os.path.join(scratch, name))
    wh.create_tables()
    return wh


def _sorted(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_match_load_is_insert_if_absent_and_idempotent(spark, scratch):
    first = row(1, "matches", _matches(
        match(1001, "A", "B", 2, 1, "2024-08-17T14:00:00Z"),
        match(1002, "C", "D", None, None, "2024-08-24T14:00:00Z", status="SCHEDULED"),
    ), "2024-08-18T00:00:00")
    later = row(2, "matches", _matches(
        match(1002, "C", "D", 1, 1, "2024-08-24T14:00:00Z"),
        match(1003, "E", "F", 0, 0, "2024-08-31T14:00:00Z"),
    ), "2024-09-01T00:00:00")
    wh = _warehouse(spark, scratch)
    report = ingest.load_matches(feed(spark, [first, later]), wh)
    assert (report.inserted, report.skipped) == (3, 1)
    again = ingest.load_matches(feed(spark, [first, later]), wh)
    assert (again.inserted, again.skipped) == (0, 4)
    got = _sorted(wh.raw("raw_matches"), "match_id", "status", "home_score")
    assert got == [(1001, "FINISHED", 2), (1002, "SCHEDULED", None), (1003, "FINISHED", 0)]
    ids = [r.id for r in wh.raw("raw_matches").collect()]
    assert len(set(ids)) == 3


def test_update_on_conflict_gives_fixtures_their_result(spark, scratch):
    first = row(1, "matches", _matches(match(1002, "C", "D", None, None, "2024-08-24T14:00:00Z", status="SCHEDULED")), "2024-08-18T00:00:00")
    later = row(2, "matches", _matches(match(1002, "C", "D", 1, 1, "2024-08-24T14:00:00Z")), "2024-09-01T00:00:00")
    wh = _warehouse(spark, scratch)
    ingest.load_matches(feed(spark, [first]), wh)
    report = ingest.load_matches(feed(spark, [first, later]), wh, on_conflict="update")
    assert report.updated == 1
    assert _sorted(wh.raw("raw_matches"), "match_id", "status", "home_score") == [(1002, "FINISHED", 1)]


def test_standings_upsert_replaces_known_teams_and_keeps_the_rest(spark, scratch):
    before = [
        standing("Norvik", 1, 2, 2, 0, 0, 5, 1, 6),
        standing("Halden", 2, 2, 1, 0, 1, 3, 3, 3),
        standing("Tolm", 3, 2, 0, 0, 2, 1, 5, 0),
    ]
    after = [
        standing("Tolm", 3, 3, 1, 0, 2, 4, 5, 3),
        standing("Brask", 4, 1, 0, 1, 0, 2, 2, 1),
        standing("Ulvik", 5, 1, 0, 0, 1, 0, 1, 0),
    ]
    wh = _warehouse(spark, scratch)
    ingest.load_standings(feed(spark, [row(1, "standings", _table(*before), "2024-10-01T00:00:00")]), wh)
    report = ingest.load_standings(feed(spark, [row(2, "standings", _table(*after), "2024-10-09T00:00:00")]), wh)
    assert (report.inserted, report.updated) == (2, 1)
    got = _sorted(wh.raw("raw_standings"), "team", "played", "points", "goal_difference")
    assert got == [("Brask", 1, 1, 0), ("Halden", 2, 3, 0), ("Norvik", 2, 6, 4), ("Tolm", 3, 3, -1), ("Ulvik", 1, 0, -1)]
    next_season = _table(standing("Tolm", 1, 1, 1, 0, 0, 2, 0, 3), season="2025")
    ingest.load_standings(feed(spark, [row(3, "standings", next_season, "2025-09-10T00:00:00")]), wh)
    assert _sorted(wh.raw("raw_standings").where("team = 'Tolm'"), "season", "points") == [("2024", 3), ("2025", 3)]


def test_match_that_leaves_a_season_of_its_own_is_stored_once(spark, scratch):
    fixture = match(71, "Norvik", "Tolm", None, None, "2024-09-07T13:00:00Z", status="TIMED")
    moved = match(71, "Norvik", "Tolm", 1, 0, "2025-09-07T13:00:00Z")
    wh = _warehouse(spark, scratch)
    ingest.load_matches(feed(spark, [row(1, "matches", _matches(fixture), "2024-09-01T00:00:00")]), wh)
    later = feed(spark, [row(2, "matches", _matches(moved, season="2025"), "2025-09-08T00:00:00")])
    ingest.load_matches(later, wh, on_conflict="update")
    assert _sorted(wh.raw("raw_matches"), "match_id", "season", "home_score") == [(71, "2025", 1)]


def test_batch_load_never_changes_a_stored_match(spark, scratch):
    played = match(72, "Brask", "Halden", 3, 1, "2024-09-07T13:00:00Z")
    before = match(72, "Brask", "Halden", None, None, "2024-09-07T13:00:00Z", status="TIMED")
    wh = _warehouse(spark, scratch)
    ingest.load_matches(feed(spark, [row(2, "matches", _matches(played), "2024-09-08T00:00:00")]), wh)
    ingest.load_matches(feed(spark, [row(1, "matches", _matches(before), "2024-09-01T00:00:00")]), wh)
    assert _sorted(wh.raw("raw_matches"), "match_id", "status") == [(72, "FINISHED")]


def test_snapshot_without_a_competition_is_loaded_once(spark, scratch):
    table = _table(standing("Ulvik", 1, 1, 1, 0, 0, 2, 0, 3), name=None)
    landed = feed(spark, [row(1, "standings", table, "2024-09-08T00:00:00")])
    wh = _warehouse(spark, scratch)
    for _ in range(2):
        ingest.load_standings(landed, wh)
    assert _sorted(wh.raw("raw_standings"), "competition", "team") == [(None, "Ulvik")]


def test_interrupted_first_write_is_done_again(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    os.makedirs(os.path.join(scratch, "wh", "raw_matches", "_temporary"))  # what a stopped write leaves
    seed = spark.createDataFrame(
        [(1, 5, "Test League", "2024", 1, "FINISHED", "A", "B", 1, 0, None, None)], schemas.RAW_MATCHES
    )
    wh.create_tables({"raw_matches": seed})
    assert wh.raw("raw_matches").count() == 1


def test_snapshot_nulls_overwrite_empty_is_noop_duplicates_reject(spark, scratch):
    wh = _warehouse(spark, scratch)
    first = {**envelope(), "scorers": [scorer("Ivar Lund", "Norvik", 4, 2, 0)]}
    ingest.load_scorers(feed(spark, [row(1, "scorers", first, "2024-09-01T00:00:00")]), wh)
    reload = {**envelope(), "scorers": [scorer("Ivar Lund", "Norvik", 5, keep_optional=False)]}
    empty = {**envelope(), "scorers": []}
    twice = {**envelope(), "scorers": [scorer("X", "A", 1), scorer("X", "A", 2)]}
    report = ingest.load_scorers(feed(spark, [
        row(2, "scorers", reload, "2024-09-08T00:00:00"),
        row(3, "scorers", empty, "2024-09-09T00:00:00"),
        row(4, "scorers", twice, "2024-09-10T00:00:00"),
    ]), wh)
    assert report.rejected_count() == 1
    got = _sorted(wh.raw("raw_scorers"), "player_name", "goals", "assists", "penalties")
    assert got == [("Ivar Lund", 5, None, None)]


def _land(spark, landing, name, rows):
    feed(spark, rows).coalesce(1).write.parquet(os.path.join(landing, name))


def test_second_load_of_the_same_responses_inserts_nothing(spark, scratch):
    landed = feed(spark, [
        row(1, "matches", _matches(match(81, "Tolm", "Ulvik", 1, 1, "2024-09-07T13:00:00Z")), "2024-09-08T00:00:00"),
        row(2, "standings", _table(standing("Tolm", 1, 1, 0, 1, 0, 1, 1, 1)), "2024-09-08T00:00:00"),
    ])
    wh = _warehouse(spark, scratch)
    loads = (ingest.load_matches, ingest.load_standings, ingest.load_scorers)
    assert [load(landed, wh).inserted for load in loads] == [1, 1, 0]
    assert [load(landed, wh).inserted for load in loads] == [0, 0, 0]


def test_elements_of_one_landed_file_are_dealt_over_several_tasks(spark):
    seasons = [{**envelope(), "matches": [match(i, "A", "B", 1, 0, None)] * 50} for i in range(40)]
    rows = [row(i, "matches", body, "2024-08-20T00:00:00", code=f"C{i}") for i, body in enumerate(seasons)]
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    least = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(size)
    spark.conf.set(size, "1k")
    spark.conf.set(least, "1k")
    try:
        verdicts = ingest.materialized_verdicts(feed(spark, rows).coalesce(1), "matches")
        assert verdicts.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set(size, before)
        spark.conf.unset(least)


def test_a_late_file_rewrites_only_the_load_that_it_corrects(spark, scratch):
    wh = _warehouse(spark, scratch)

    def load(response, mid, score, fetched):
        body = _matches(match(mid, "A", "B", score, 0, None))
        ingest.load_matches(feed(spark, [row(response, "matches", body, fetched)]), wh, correct_late=True)
        return set(wh._folders("raw_matches"))

    first = load(2, 1, 2, "2024-08-22T00:00:00")
    both = load(3, 2, 3, "2024-08-23T00:00:00")
    corrected = load(1, 1, 1, "2024-08-21T00:00:00")
    assert both - first <= corrected and not first & corrected
    assert _sorted(wh.raw("raw_matches"), "match_id", "home_score") == [(1, 1), (2, 3)]


def test_a_small_snapshot_batch_does_not_shuffle_the_stored_table(spark, scratch):
    wh = _warehouse(spark, scratch)
    goals = {**envelope(), "scorers": [scorer("Ivar Lund", "Norvik", 4), scorer("Odd Berg", "Tolm", 2)]}
    ingest.load_scorers(feed(spark, [row(1, "scorers", goals, "2024-09-01T00:00:00")]), wh)
    _, key, values, _ = ingest.SNAPSHOTS["scorers"]
    stored = wh.read("raw_scorers")
    latest = stored.where("player_name = 'Odd Berg'").withColumns({"fetched_at": F.col("source_fetched_at"), "response_id": F.lit(2)})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to broadcast
    try:
        concerned = merge.with_keys_of(stored, latest, key)
        plan = merge.stored_snapshot_plan(latest, concerned, key).checkpoint()
        merged = merge.merged_snapshot(plan, stored, key, values, few=True)
        for rows in (concerned, merged):
            assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert _sorted(concerned, "player_name") == [("Odd Berg",)]
    assert _sorted(merged, "player_name", "source_response_id") == [("Ivar Lund", 1), ("Odd Berg", 2)]
