"""Upkeep of the stored form mart equals building it anew (matches made up here)."""

import pytest

from feeds import envelope, feed, match, row
from touchline.operators.form import mart_team_form_by_competition
from touchline.operators.staging import stg_matches
from touchline.plans import ingest, upkeep
from touchline.sources.warehouse import Warehouse


def _response(response_id, fetched, name, season, *elements):
    return row(response_id, "matches", {**envelope(name, season), "matches": list(elements)}, fetched)


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def league(spark, scratch):
    """A warehouse with two competitions and its mart, and the responses of the following week."""
    warehouse = Warehouse(spark, scratch)
    warehouse.create_tables()
    first = [
        _response(1, "2024-09-01T00:00:00", None, "2024",
                  match(1, "A", "B", 1, 0, "2024-08-30T14:00:00Z"), match(2, "B", "C", 2, 2, "2024-08-31T14:00:00Z")),
        _response(2, "2024-09-01T00:00:00", "Quiet", "2024", match(3, "X", "Y", 0, 0, "2024-08-30T14:00:00Z")),
    ]
    ingest.load_matches(feed(spark, first), warehouse)
    upkeep.build_team_form(warehouse)
    # A new season starts with A and D, so that B and C leave the mart.
    return warehouse, feed(spark, [_response(3, "2025-09-01T00:00:00", None, "2025", match(4, "D", "A", 3, 1, "2025-08-30T14:00:00Z"))])


def test_changes_bring_the_mart_up_to_date(spark, league):
    warehouse, week = league
    changes = upkeep.load_and_update_team_form(week, warehouse)
    assert sorted((r.team, r.action, r.season, r.total_points) for r in changes.collect()) == [
        ("A", "update", "2025", 0), ("B", "delete", "2024", 1), ("C", "delete", "2024", 1), ("D", "insert", "2025", 3),
    ]
    rebuilt = mart_team_form_by_competition(stg_matches(warehouse.raw("raw_matches")))
    assert _rows(warehouse.model(upkeep.MART)) == _rows(rebuilt)
    assert upkeep.load_and_update_team_form(week, warehouse).collect() == []


def test_stop_before_the_switch_leaves_the_old_mart(spark, league, monkeypatch):
    warehouse, week = league
    before = _rows(warehouse.model(upkeep.MART))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "replace", stop)
        with pytest.raises(KeyboardInterrupt):
            upkeep.load_and_update_team_form(week, warehouse)
    assert _rows(warehouse.model(upkeep.MART)) == before
    assert upkeep.load_and_update_team_form(week, Warehouse(spark, warehouse.root)).count() == 4
