"""A compacted landing rebuilds the same tables (responses made up here)."""

import os

from feeds import envelope, feed, match, row, standing
from touchline.operators import merge
from touchline.plans.compaction import compact
from touchline.plans.ingest import match_batch
from touchline.sources.landing import read_feed


def _matches(*elements):
    return {**envelope(), "matches": list(elements)}


def _table(points):
    return {**envelope(), "standings": [{"type": "TOTAL", "table": [standing("Tolm", 1, 1, 1, 0, 0, 2, 0, points)]}]}


def test_only_first_and_latest_sightings_and_winning_rows_are_needed(spark, scratch):
    played = match(1, "A", "B", 1, 0, "2024-08-30T14:00:00Z")
    landed = [
        row(1, "matches", _matches(played), "2024-09-01T00:00:00"),
        row(2, "matches", _matches(played), "2024-09-02T00:00:00"),  # superseded on both sides
        row(3, "matches", _matches(played, match(2, "C", "D", 0, 0, "2024-08-30T14:00:00Z")), "2024-09-03T00:00:00"),
        row(3, "matches", _matches(played, match(2, "C", "D", 0, 0, "2024-08-30T14:00:00Z")), "2024-09-03T00:00:00"),
        row(4, "standings", _table(1), "2024-09-01T00:00:00"),
        row(5, "standings", _table(3), "2024-09-02T00:00:00", landed="2024-08-01T00:00:00"),
        row(6, "scorers", {**envelope(), "scorers": []}, "2024-09-02T00:00:00"),
        row(7, "matches", "busy", "2024-09-09T00:00:00", status=429),
    ]
    folder = os.path.join(scratch, "compacted")
    needed = {(r.response_id, r.needed_records) for r in compact(feed(spark, landed), folder).collect()}
    assert needed == {(1, 1), (3, 2), (5, 1)}
    kept = {tuple(r) for r in read_feed(spark, folder).collect()}
    assert kept == {landed[0], landed[2], landed[5]}
    again = compact(read_feed(spark, folder), os.path.join(scratch, "again"))
    assert {(r.response_id, r.needed_records) for r in again.collect()} == needed


def test_one_aggregation_gives_the_first_and_the_latest_sighting(spark):
    unplayed = match(1, "A", "B", None, None, "2024-08-30T14:00:00Z", status="SCHEDULED")
    played = match(1, "A", "B", 2, 1, "2024-08-30T14:00:00Z")
    landed = [
        row(5, "matches", _matches(played, match(2, "C", "D", 0, 0, "2024-08-30T14:00:00Z")), "2024-09-02T00:00:00"),
        row(4, "matches", _matches(unplayed, unplayed), "2024-08-20T00:00:00"),
        row(3, "matches", _matches(match(None, "A", "B", 0, 0, "2024-08-30T14:00:00Z")), "2024-08-01T00:00:00"),
    ]
    rows = match_batch(feed(spark, landed))
    both = merge.first_and_latest_sightings(rows)
    for name, single in (("first", merge.first_sightings(rows)), ("latest", merge.latest_sightings(rows))):
        picked = both.select("match_id", f"{name}.*").select(*single.columns)
        assert sorted(picked.collect(), key=lambda r: r.match_id) == sorted(single.collect(), key=lambda r: r.match_id)
    assert {r.match_id: (r.first.position, r.latest.home_score) for r in both.collect()} == {1: (0, 2), 2: (1, 0)}
