"""Staging views over the raw tables: renamed, cast and null-filled projections.

They are plain projections, so Catalyst folds them into whatever reads them
and column pruning and predicate pushdown reach the raw table scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.scalars import zero_if_null

STANDING_COUNTERS = (
    "position",
    "played",
    "won",
    "drawn",
    "lost",
    "goals_for",
    "goals_against",
    "goal_difference",
    "points",
)
SCORER_COUNTERS = ("goals", "assists", "penalties")


def stg_matches(raw_matches: DataFrame) -> DataFrame:
    """Matches without the surrogate id; matchday becomes match_day, kick-off its UTC date.

    match_date is a zoneless UTC timestamp, so the cast to date reads the UTC
    calendar day whatever the session time zone is. Scores stay NULL.
    """
    return raw_matches.select(
        "match_id",
        "competition",
        "season",
        F.col("matchday").alias("match_day"),
        "status",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        F.col("match_date").cast("date").alias("match_date"),
        "inserted_at",
    )


def stg_standings(raw_standings: DataFrame) -> DataFrame:
    """Standings without the surrogate id; the nine counters with NULL read as 0."""
    return raw_standings.select(
        "competition",
        "season",
        "team",
        *[zero_if_null(F.col(c)).alias(c) for c in STANDING_COUNTERS],
        "inserted_at",
    )


def stg_scorers(raw_scorers: DataFrame) -> DataFrame:
    """Scorers without the surrogate id; goals, assists and penalties with NULL read as 0."""
    return raw_scorers.select(
        "competition",
        "season",
        "player_name",
        "team",
        *[zero_if_null(F.col(c)).alias(c) for c in SCORER_COUNTERS],
        "inserted_at",
    )


# DuckDB reference SQL over the raw tables, registered under their own names.
STG_MATCHES_SQL = """
SELECT match_id, competition, season, matchday AS match_day, status, home_team, away_team,
       home_score, away_score, CAST(match_date AS DATE) AS match_date, inserted_at
FROM raw_matches
"""

STG_STANDINGS_SQL = """
SELECT competition, season, team,
       coalesce(CAST(position AS INTEGER), 0) AS position,
       coalesce(CAST(played AS INTEGER), 0) AS played,
       coalesce(CAST(won AS INTEGER), 0) AS won,
       coalesce(CAST(drawn AS INTEGER), 0) AS drawn,
       coalesce(CAST(lost AS INTEGER), 0) AS lost,
       coalesce(CAST(goals_for AS INTEGER), 0) AS goals_for,
       coalesce(CAST(goals_against AS INTEGER), 0) AS goals_against,
       coalesce(CAST(goal_difference AS INTEGER), 0) AS goal_difference,
       coalesce(CAST(points AS INTEGER), 0) AS points,
       inserted_at
FROM raw_standings
"""

STG_SCORERS_SQL = """
SELECT competition, season, player_name, team,
       coalesce(CAST(goals AS INTEGER), 0) AS goals,
       coalesce(CAST(assists AS INTEGER), 0) AS assists,
       coalesce(CAST(penalties AS INTEGER), 0) AS penalties,
       inserted_at
FROM raw_scorers
"""
