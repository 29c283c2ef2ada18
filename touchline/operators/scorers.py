"""Top-scorer mart: each competition's current ranking of scorers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.scalars import exact_rate, exact_rate_sql
from touchline.operators.ranking import rank_desc
from touchline.operators.staging import STG_SCORERS_SQL, STG_STANDINGS_SQL


def mart_top_scorers(stg_scorers: DataFrame, stg_standings: DataFrame) -> DataFrame:
    """Scorers of each competition's latest season with a goal, ranked by goals.

    The share of the team's goals takes the goals of the team's standings row;
    it is NULL where there is no such row or the team has not scored.
    """
    latest = stg_scorers.where("goals > 0").groupBy(F.col("competition").alias("_competition")).agg(
        F.max("season").alias("_season")
    )
    current = stg_scorers.join(
        latest, F.col("competition").eqNullSafe(F.col("_competition")) & (F.col("season") == F.col("_season"))
    ).drop("_competition", "_season")
    ranked = rank_desc(current, ("goals",), ("competition",), "scorer_rank")
    team_key = ["competition", "season", "team"]
    team_goals = stg_standings.groupBy(*team_key).agg(F.max("goals_for").alias("goals_for"))
    return ranked.join(team_goals, team_key, "left").select(
        "competition",
        "season",
        "scorer_rank",
        "player_name",
        "team",
        "goals",
        "assists",
        "penalties",
        (F.col("goals") - F.col("penalties")).alias("non_penalty_goals"),
        exact_rate(F.col("goals"), F.col("goals_for"), 1, 100).alias("team_goals_percentage"),
    )


# DuckDB reference SQL over the raw tables, registered under their own names.
MART_TOP_SCORERS_SQL = f"""
WITH p AS ({STG_SCORERS_SQL}), s AS ({STG_STANDINGS_SQL}),
latest AS (SELECT competition, max(season) AS season FROM p WHERE goals > 0 GROUP BY competition),
teams AS (SELECT competition, season, team, max(goals_for) AS goals_for FROM s GROUP BY ALL)
SELECT p.competition, p.season,
       rank() OVER (PARTITION BY p.competition ORDER BY p.goals DESC) AS scorer_rank,
       p.player_name, p.team, p.goals, p.assists, p.penalties,
       p.goals - p.penalties AS non_penalty_goals,
       {exact_rate_sql("p.goals", "teams.goals_for", 1, 100)} AS team_goals_percentage
FROM p
JOIN latest ON p.competition IS NOT DISTINCT FROM latest.competition AND p.season = latest.season
LEFT JOIN teams ON p.competition = teams.competition AND p.season = teams.season AND p.team = teams.team
"""
