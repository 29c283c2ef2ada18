"""Ratings against the equations they must solve (teams and scores made up here)."""

import random

import pytest

from touchline import schemas
from touchline.operators.ratings import team_ratings
from touchline.operators.staging import stg_matches


def staged(spark, rows):
    """Staged matches from (competition, season, home, away, home score, away score, status)."""
    matches = [(i, i, c, s, 1, status, h, a, hs, as_, None, None) for i, (c, s, h, a, hs, as_, status) in enumerate(rows)]
    return stg_matches(spark.createDataFrame(matches, schemas.RAW_MATCHES))


def ratings(df):
    return {(r.competition, r.season, r.team): (r.played, round(r.rating, 6)) for r in df.collect()}


@pytest.mark.parametrize("teams_per_task", [1000, 1])
def test_ratings_worked_out_by_hand(spark, teams_per_task):
    done = "FINISHED"
    rows = [
        ("Coast", "2024", "A", "B", 3, 1, done),
        # A chain: C is 1 above D, D 4 above E, and the three average 100.
        ("Coast", "2024", "C", "D", 2, 1, done),
        ("Coast", "2024", "E", "D", 0, 4, done),
        # Two meetings with margins 2 and 0 put F 1 above G.
        (None, None, "F", "G", 2, 0, done),
        (None, None, "G", "F", 1, 1, done),
        # None of these counts.
        ("Coast", "2024", "A", "A", 5, 0, done),
        ("Coast", "2024", "A", None, 5, 0, done),
        ("Coast", "2024", "A", "C", None, 0, done),
        ("Coast", "2024", "A", "C", 5, 0, "AWARDED"),
    ]
    assert ratings(team_ratings(staged(spark, rows), teams_per_task)) == {
        ("Coast", "2024", "A"): (1, 101.0),
        ("Coast", "2024", "B"): (1, 99.0),
        ("Coast", "2024", "C"): (1, 102.0),
        ("Coast", "2024", "D"): (2, 101.0),
        ("Coast", "2024", "E"): (1, 97.0),
        (None, None, "F"): (2, 100.5),
        (None, None, "G"): (2, 99.5),
    }


def test_large_and_small_leagues_solve_the_same_equations(spark):
    draw = random.Random(2)
    rows = []
    for league, teams in (("Small", 5), ("Large", 14)):
        for _ in range(3 * teams):
            home, away = draw.sample(range(teams), 2)
            rows.append((league, "2024", f"T{home}", f"T{away}", draw.randrange(6), draw.randrange(6), "FINISHED"))
    found = {}
    for r in team_ratings(staged(spark, rows), teams_per_task=8).collect():
        found[r.competition, r.team] = r.rating
    owed = dict.fromkeys(found, 0.0)
    for league, _, home, away, hs, as_, _ in rows:
        gap = found[league, home] - found[league, away] - (hs - as_)
        owed[league, home] += gap
        owed[league, away] -= gap
    assert max(map(abs, owed.values())) < 1e-6
    assert team_ratings(staged(spark, [])).collect() == []


def test_groups_of_a_large_cup_are_solved_apart(spark, monkeypatch):
    """A cup has more teams than one task solves, but none of its groups has."""
    monkeypatch.setattr("touchline.operators.ratings._ratings_by_steps", None)
    rows = [("Cup", "2024", f"A{i}", f"B{i}", 2 * i, 0, "FINISHED") for i in range(5)]
    found = ratings(team_ratings(staged(spark, rows), teams_per_task=3))
    assert found == {("Cup", "2024", f"{side}{i}"): (1, 100.0 + sign * i) for i in range(5) for side, sign in (("A", 1), ("B", -1))}
