"""Jobs over a small folder of tables, worked out by hand (all rows made up here)."""

import os
import tempfile
from datetime import datetime

import pytest

from feeds import envelope, feed, match, row, scorer, standing
from touchline import schemas
from touchline.plans import jobs

KICK_OFF = "2024-08-24T14:00:00Z"


@pytest.fixture(scope="module")
def folder(spark):
    """Match 1 is stored unplayed and has landed finished, 2 is only stored, 3 has only landed."""
    path, day = tempfile.mkdtemp(prefix="touchline-test-"), datetime(2024, 8, 24, 14)
    table = [standing("A", 1, 2, 2, 0, 0, 3, 0, 6), standing("B", 2, 2, 0, 0, 2, 0, 3, 0)]
    landed = [
        row(1, "matches", {**envelope(), "matches": [match(1, "A", "B", None, None, KICK_OFF, "TIMED")]}, "2024-08-20T00:00:00"),
        row(2, "matches", {**envelope(), "matches": [match(1, "A", "B", 2, 0, KICK_OFF), match(3, "B", "A", 0, 1, KICK_OFF)]}, "2024-08-25T00:00:00"),
        row(2, "matches", {**envelope(), "matches": [match(1, "A", "B", 2, 0, KICK_OFF), match(3, "B", "A", 0, 1, KICK_OFF)]}, "2024-08-25T00:00:00"),
        row(3, "standings", {**envelope(), "standings": [{"type": "TOTAL", "table": table}, {"type": "HOME", "table": []}]}, "2024-08-25T00:00:00"),
        row(4, "scorers", {**envelope(), "scorers": [scorer("P", "A", 2, 1, 0)]}, "2024-08-25T00:00:00"),
        row(5, "scorers", '{"message": "limit"}', "2024-08-26T00:00:00", status=429),
    ]
    stored = {
        "raw_matches": [
            (1, 1, "Test League", "2024", 1, "TIMED", "A", "B", None, None, day, day),
            (2, 2, "Test League", "2024", 1, "TIMED", "B", "C", None, None, day, day),
        ],
        "raw_standings": [(1, "Test League", "2024", "A", 1, 1, 1, 0, 0, 2, 0, 2, 3, day)],
        "raw_scorers": [],
    }
    feed(spark, landed).write.parquet(os.path.join(path, "feed_responses.parquet"))
    for name, rows in stored.items():
        spark.createDataFrame(rows, schemas.RAW_TABLES[name]).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_scans_keep_one_row_per_response(spark, folder):
    matches = jobs.scan_matches(spark, folder).collect()
    assert sorted((r.response_id, r.competition, [m.id for m in r.matches]) for r in matches) == [
        (1, "Test League", [1]), (2, "Test League", [1, 3]),
    ]
    (standings,) = jobs.scan_standings(spark, folder).collect()
    assert [(t.type, [s.team for s in t.table]) for t in standings.standings] == [("TOTAL", ["A", "B"]), ("HOME", [])]
    (scorers,) = jobs.scan_scorers(spark, folder).collect()
    assert [tuple(s) for s in scorers.scorers] == [("P", "A", 2, 1, 0)]


def test_match_jobs(spark, folder):
    assert rows_of(jobs.append_matches(spark, folder), "match_id", "status") == [(3, "FINISHED")]
    assert rows_of(jobs.replay_matches_from_landing(spark, folder), "match_id", "status") == [(1, "TIMED"), (3, "FINISHED")]
    assert rows_of(jobs.stale_fixtures(spark, folder), "match_id", "stored_status", "latest_home_score") == [(1, "TIMED", 2)]
    assert rows_of(jobs.append_matches_update(spark, folder), "match_id", "status") == [
        (1, "FINISHED"), (2, "TIMED"), (3, "FINISHED"),
    ]


def test_snapshot_jobs_mark_inserts_and_updates(spark, folder):
    assert rows_of(jobs.upsert_standings(spark, folder), "team", "points", "action") == [("A", 6, "update"), ("B", 0, "insert")]
    assert rows_of(jobs.upsert_scorers(spark, folder), "player_name", "goals", "action") == [("P", 2, "insert")]


def test_counts_computed_and_observed_agree(spark, folder):
    columns = ("endpoint", "inserted", "updated", "rejected")
    observed = rows_of(jobs.ingest_report(spark, folder), *columns)
    assert observed == [("matches", 1, 0, 0), ("scorers", 1, 0, 1), ("standings", 1, 1, 0)]
    assert rows_of(jobs.load_counts(spark, folder), *columns) == observed


def test_forecast_uses_landed_results(spark, folder):
    found = {r.team: r for r in jobs.season_forecast(spark, folder).collect()}
    assert {team: (r.points, r.open_matches) for team, r in found.items()} == {"A": (6, 0), "B": (0, 1), "C": (0, 1)}
    assert found["A"].title_chance == 1


def test_refresh_by_competition_reports_every_check(spark, folder):
    report = jobs.refresh_by_competition(spark, folder)
    assert report.count() == 23 and report.where("failures > 0").count() == 0
