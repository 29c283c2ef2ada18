"""League tables from stored standings: current season, per-game rates and positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.scalars import exact_rate, exact_rate_sql
from touchline.operators.form import in_latest_season
from touchline.operators.ranking import null_safe_on, rank_desc
from touchline.operators.staging import STG_MATCHES_SQL, STG_STANDINGS_SQL

RANK_KEYS = ("points", "goal_difference")


def started(stg_standings: DataFrame) -> DataFrame:
    """Standings rows of a team that has played at least one game."""
    return stg_standings.where(F.col("played") > 0)


def current_standings(stg_standings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All rows of the greatest season (as text) in which some row has played > 0."""
    return in_latest_season(stg_standings, started(stg_standings), by)


def rates(played: str = "played") -> list:
    """Points per game (2 places), win percentage (1) and goals per game (2), exact."""
    p = F.col(played)
    return [
        exact_rate(F.col("points"), p, 2).alias("points_per_game"),
        exact_rate(F.col("won"), p, 1, multiplier=100).alias("win_percentage"),
        exact_rate(F.col("goals_for"), p, 2).alias("goals_per_game"),
    ]


def standings_rates(stg_standings: DataFrame) -> DataFrame:
    """Per-game rates of every staged standings row; NULL when no game was played."""
    return stg_standings.select("competition", "season", "team", "played", *rates())


def league_rank(current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Position by points, then goal difference; ties share a position and leave a gap."""
    ranked = rank_desc(current, RANK_KEYS, partition_cols=by)
    return ranked.select("competition", "team", "points", "goal_difference", "league_position")


TABLE_COLUMNS = (
    "team",
    "played",
    "won",
    "drawn",
    "lost",
    "goals_for",
    "goals_against",
    "goal_difference",
    "points",
)


def mart_standings(stg_standings: DataFrame) -> DataFrame:
    """The current league table: every competition's rows of the one current season."""
    ranked = rank_desc(current_standings(stg_standings), RANK_KEYS)
    return ranked.select("league_position", *TABLE_COLUMNS, *rates())


def mart_standings_by_competition(stg_standings: DataFrame) -> DataFrame:
    """One league table per competition, each over its own latest started season."""
    by = ("competition",)
    ranked = rank_desc(current_standings(stg_standings, by), RANK_KEYS, partition_cols=by)
    return ranked.select("competition", "season", "league_position", *TABLE_COLUMNS, *rates())


def current_seasons(stg_standings: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """Per competition, the season each mart treats as current (NULL when none).

    Both sides are aggregated to one row per competition before the full
    outer join, which matches NULL competitions to each other.
    """
    standings = stg_standings.groupBy("competition").agg(
        F.max(F.when(F.col("played") > 0, F.col("season"))).alias("standings_season")
    )
    results = stg_matches.groupBy("competition").agg(
        F.max(F.when(F.col("status") == "FINISHED", F.col("season"))).alias("results_season")
    )
    joined = standings.join(results, null_safe_on(standings, results, ["competition"]), "full")
    return joined.select(
        F.coalesce(standings["competition"], results["competition"]).alias("competition"),
        "standings_season",
        "results_season",
    )


# DuckDB reference SQL over the raw tables, registered under their own names.
_RATES_SQL = ", ".join(
    [
        exact_rate_sql("points", "played", 2) + " AS points_per_game",
        exact_rate_sql("won", "played", 1, multiplier=100) + " AS win_percentage",
        exact_rate_sql("goals_for", "played", 2) + " AS goals_per_game",
    ]
)

CURRENT_STANDINGS_SQL = f"""
WITH s AS ({STG_STANDINGS_SQL})
SELECT * FROM s
WHERE season = (SELECT max(season) FROM s WHERE played > 0)
"""

STANDINGS_RATES_SQL = f"""
WITH s AS ({STG_STANDINGS_SQL})
SELECT competition, season, team, played, {_RATES_SQL} FROM s
"""

LEAGUE_RANK_SQL = f"""
WITH cur AS ({CURRENT_STANDINGS_SQL})
SELECT competition, team, points, goal_difference,
       rank() OVER (ORDER BY points DESC, goal_difference DESC) AS league_position
FROM cur
"""

MART_STANDINGS_SQL = f"""
WITH cur AS ({CURRENT_STANDINGS_SQL})
SELECT rank() OVER (ORDER BY points DESC, goal_difference DESC) AS league_position,
       team, played, won, drawn, lost, goals_for, goals_against, goal_difference, points,
       {_RATES_SQL}
FROM cur
"""

MART_STANDINGS_BY_COMPETITION_SQL = f"""
WITH s AS ({STG_STANDINGS_SQL}),
seasons AS (
    SELECT competition, max(season) AS season FROM s
    WHERE played > 0 AND season IS NOT NULL GROUP BY competition
),
cur AS (
    SELECT s.* FROM s JOIN seasons x
    ON s.competition IS NOT DISTINCT FROM x.competition AND s.season = x.season
)
SELECT competition, season,
       rank() OVER (PARTITION BY competition ORDER BY points DESC, goal_difference DESC) AS league_position,
       team, played, won, drawn, lost, goals_for, goals_against, goal_difference, points,
       {_RATES_SQL}
FROM cur
"""

CURRENT_SEASONS_SQL = f"""
WITH s AS ({STG_STANDINGS_SQL}), m AS ({STG_MATCHES_SQL}),
a AS (SELECT competition, max(CASE WHEN played > 0 THEN season END) AS standings_season
      FROM s GROUP BY competition),
b AS (SELECT competition, max(CASE WHEN status = 'FINISHED' THEN season END) AS results_season
      FROM m GROUP BY competition)
SELECT coalesce(a.competition, b.competition) AS competition, standings_season, results_season
FROM a FULL OUTER JOIN b ON a.competition IS NOT DISTINCT FROM b.competition
"""
