"""Season forecasts against results worked out by hand (teams and scores made up here)."""

from math import exp, factorial

import pytest

from touchline import schemas
from touchline.operators import forecast


def played(spark, rows):
    """Matches from (competition, season, home, away, home score, away score, status)."""
    matches = [(i, i, c, s, 1, status, h, a, hs, as_, None, None) for i, (c, s, h, a, hs, as_, status) in enumerate(rows)]
    found = forecast.season_forecast(spark.createDataFrame(matches, schemas.RAW_MATCHES)).collect()
    return {(r.competition, r.season, r.team): tuple(r)[3:] for r in found}


def test_seasons_whose_end_is_certain(spark):
    done = "FINISHED"
    got = played(spark, [
        ("Over", "2023", "A", "B", 9, 0, done),
        ("Over", "2024", "A", "B", 1, 0, done),
        ("Over", "2024", "C", "D", 1, 0, done),
        ("Over", "2024", "A", "A", 7, 0, done),
        ("Over", "2024", "A", None, 7, 0, done),
        ("Over", "2024", "A", "E", 3, 0, "AWARDED"),
        ("Over", "2025", "A", "B", None, None, "TIMED"),
        # Nobody has scored, so nobody will; an interim score is no result.
        (None, "2024", "A", "B", 0, 0, done),
        (None, "2024", "B", "C", 5, 0, "IN_PLAY"),
        (None, None, "B", "C", 5, 0, done),
        # The finished match has no scores, so there is no average either.
        ("Unknown", "2024", "A", "B", None, None, done),
        ("Unknown", "2024", "B", "A", None, None, "SCHEDULED"),
        ("Not begun", "2024", "A", "B", None, None, "SCHEDULED"),
    ])
    assert got == {
        ("Over", "2024", "A"): (3, 0, 3.0, 1.0, 1.0),
        ("Over", "2024", "C"): (3, 0, 3.0, 1.0, 1.0),
        ("Over", "2024", "B"): (0, 0, 0.0, 3.0, 0.0),
        ("Over", "2024", "D"): (0, 0, 0.0, 3.0, 0.0),
        (None, "2024", "A"): (1, 0, 1.0, 2.0, 0.0),
        (None, "2024", "B"): (1, 1, 2.0, 1.0, 1.0),
        (None, "2024", "C"): (0, 1, 1.0, 2.0, 0.0),
        ("Unknown", "2024", "A"): (0, 1, 1.0, 1.0, 1.0),
        ("Unknown", "2024", "B"): (0, 1, 1.0, 1.0, 1.0),
    }


@pytest.mark.parametrize("ranked_at_once", [4_000_000, 9_000])
def test_one_open_match_decides(spark, monkeypatch, ranked_at_once):
    monkeypatch.setattr(forecast, "RANKED_AT_ONCE", ranked_at_once)
    got = played(spark, [
        ("Cup", "2024", "A", "B", 2, 1, "FINISHED"),
        ("Cup", "2024", "B", "A", 2, 1, "FINISHED"),
        ("Cup", "2024", "A", "B", None, None, "POSTPONED"),
    ])
    # Both score and concede 1.5 goals a match, so both means are 1.5.
    goals = [exp(-1.5) * 1.5**n / factorial(n) for n in range(30)]
    draw = sum(p * p for p in goals)
    win = (1 - draw) / 2
    for team in "AB":
        points, open_matches, expected_points, position, title = got["Cup", "2024", team]
        assert (points, open_matches) == (3, 1)
        assert expected_points == pytest.approx(3 + 3 * win + draw, abs=0.06)
        assert position == pytest.approx(1 + win, abs=0.02)
        assert title == pytest.approx(win + draw, abs=0.02)


def test_blocks_of_matches_add_up(spark, monkeypatch):
    monkeypatch.setattr(forecast, "BLOCK", 3)
    teams = "ABCDE"
    fixtures = [("League", "2024", h, a, None, None, "TIMED") for h in teams for a in teams if h != a]
    got = played(spark, [("League", "2024", "A", "B", 1, 1, "FINISHED"), *fixtures])
    assert len(got) == 5 and all(row[1] == 8 for row in got.values())
    # All expect one goal a match: a draw has a chance of 0.3085.
    assert got["League", "2024", "C"][2] == pytest.approx(8 * (3 - 0.3085) / 2, abs=0.2)
    assert sum(row[4] for row in got.values()) == pytest.approx(1, abs=0.1)


def test_a_large_cup_is_dealt_to_few_tasks(spark, monkeypatch):
    """However many teams there are, the runs are shared out to at most SPANS tasks, which see each match once."""
    monkeypatch.setattr(forecast, "RANKED_AT_ONCE", 1_000)
    pairs = [(f"H{i}", f"A{i}") for i in range(20)]
    rows = [("Cup", "2024", h, a, 1, 1, "FINISHED") for h, a in pairs] + [("Cup", "2024", h, a, None, None, "TIMED") for h, a in pairs]
    matches = [(i, i, c, s, 1, status, h, a, hs, as_, None, None) for i, (c, s, h, a, hs, as_, status) in enumerate(rows)]
    counted = forecast.current_matches(spark.createDataFrame(matches, schemas.RAW_MATCHES)).selectExpr("*", "status = 'TIMED' as open")
    assert {row.spans for row in forecast.team_records(counted).collect()} == {48}
    got = played(spark, rows)
    assert len(got) == 40
    # One goal a match is expected of all, and the margin of its last match ranks a team.
    goals = [exp(-1) / factorial(n) for n in range(20)]
    margins = [sum(p * q for p, q in zip(goals[max(m, 0) :], goals[max(-m, 0) :])) for m in range(-19, 20)]
    equal, draw = sum(p * p for p in margins), margins[19]
    position = 1 + 38 * (1 - equal) / 2 + (1 - draw) / 2
    assert all(row[2] == pytest.approx(1 + 3 * (1 - draw) / 2 + draw, abs=0.06) for row in got.values())
    assert all(row[3] == pytest.approx(position, rel=0.03) for row in got.values())


def test_many_goals_are_drawn_one_by_one(spark):
    rows = [("Cup", "2024", "A", "B", 400, 100, "FINISHED"), ("Cup", "2024", "B", "A", None, None, "TIMED")]
    got = played(spark, rows)
    # A expects 640 goals and B 40, so A wins again.
    assert got == {("Cup", "2024", "A"): (3, 1, 6.0, 1.0, 1.0), ("Cup", "2024", "B"): (0, 1, 0.0, 2.0, 0.0)}
