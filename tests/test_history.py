"""Standings versions and missed syncs over small made-up responses."""

from datetime import date

from feeds import envelope, feed, row, scorer, standing
from touchline import schemas
from touchline.operators import flatten as fl
from touchline.operators.history import standings_history
from touchline.operators.syncs import missed_syncs
from touchline.plans import ingest


def _table(points, name="Coast", team="Tolm", lost=0):
    entry = standing(team, 1, points, points, 0, 0, points, 0, points) | {"lost": lost}
    return {**envelope(name), "standings": [{"type": "TOTAL", "table": [entry]}]}


def test_versions_follow_runs_of_equal_counters(spark):
    other = _table(1, team="Ulvik")
    landed = [
        row(1, "standings", _table(1), "2024-09-01T08:00:00"),
        row(2, "standings", _table(1), "2024-09-01T09:00:00", landed="2024-09-20T00:00:00"),
        row(2, "standings", _table(1), "2024-09-01T09:00:00", landed="2024-09-20T00:00:00"),  # landed twice
        row(3, "standings", _table(2), "2024-09-01T10:00:00"),
        row(4, "standings", _table(2), "2024-09-02T10:00:00"),
        row(6, "standings", _table(2, lost=None), "2024-09-03T10:00:00"),  # of two at one time the higher id is later
        row(5, "standings", _table(1), "2024-09-03T10:00:00"),
        row(7, "standings", other, "2024-09-04T10:00:00"),
        row(8, "standings", _table(5, name=None), "2024-09-04T10:00:00"),
    ]
    history = standings_history(ingest.snapshot_batch(feed(spark, landed).repartition(4), "standings"))
    found = sorted(
        (r.competition or "", r.team, r.version, r.points, r.lost, r.valid_from.isoformat(), r.valid_to and r.valid_to.isoformat())
        for r in history.collect()
    )
    assert found == [
        ("", "Tolm", 1, 5, 0, "2024-09-04T10:00:00", None),
        ("Coast", "Tolm", 1, 1, 0, "2024-09-01T08:00:00", "2024-09-01T10:00:00"),
        ("Coast", "Tolm", 2, 2, 0, "2024-09-01T10:00:00", "2024-09-03T10:00:00"),
        ("Coast", "Tolm", 3, 1, 0, "2024-09-03T10:00:00", "2024-09-03T10:00:00"),
        ("Coast", "Tolm", 4, 2, None, "2024-09-03T10:00:00", None),
        ("Coast", "Ulvik", 1, 1, 0, "2024-09-04T10:00:00", None),
    ]


def test_missed_syncs_are_runs_of_days_without_a_loadable_response(spark):
    empty = {**envelope(), "scorers": []}
    full = {**envelope(), "scorers": [scorer("Ivar Lund", "Norvik", 4)]}
    landed = [
        row(1, "scorers", "busy", "2024-09-01T08:00:00", status=429),
        row(2, "scorers", "busy", "2024-09-02T08:00:00", status=429),
        row(2, "scorers", "busy", "2024-09-02T08:00:00", status=429),  # landed twice
        row(3, "scorers", "{", "2024-09-02T09:00:00"),
        row(4, "scorers", empty, "2024-09-03T08:00:00"),  # an empty snapshot is a sync
        row(5, "scorers", "busy", "2024-09-03T09:00:00", status=503),
        row(6, "scorers", full, "2024-09-06T08:00:00", page=2),
        row(7, "scorers", "busy", "2024-09-07T08:00:00", status=503),
        row(8, "standings", _table(1), "2024-09-08T23:59:59"),
        row(9, "standings", _table(1), "2024-09-09T00:00:00", code="OTHER"),
    ]
    verdicts = None
    for endpoint in schemas.ENDPOINTS:
        found = fl.load_verdicts(feed(spark, landed), endpoint).drop("items")
        verdicts = found if verdicts is None else verdicts.unionByName(found)
    runs = {tuple(r) for r in missed_syncs(verdicts).collect()}
    assert runs == {
        ("TL", "scorers", date(2024, 9, 1), date(2024, 9, 2), 2, 3),
        ("TL", "scorers", date(2024, 9, 4), date(2024, 9, 5), 2, 0),
        ("TL", "scorers", date(2024, 9, 7), date(2024, 9, 9), 3, 1),
        ("TL", "standings", date(2024, 9, 9), date(2024, 9, 9), 1, 0),
    }
    assert missed_syncs(verdicts.where("false")).collect() == []
