"""League tables recomputed from stored results, and their reconciliation with standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.form import finished, team_matches
from touchline.operators.ranking import rank_desc
from touchline.operators.staging import STG_MATCHES_SQL, STG_STANDINGS_SQL

SEASON_KEY = ("competition", "season", "team")


def totals_from_results(stg_matches: DataFrame) -> DataFrame:
    """Counters of every competition, season and team from finished matches with both scores."""
    scored = finished(stg_matches).where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    )
    sides = team_matches(scored, keep=("competition", "season")).where(
        F.col("team").isNotNull()
    )
    result = F.col("result")
    table = sides.groupBy(*SEASON_KEY).agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(result == "W").alias("won"),
        F.count_if(result == "D").alias("drawn"),
        F.count_if(result == "L").alias("lost"),
        F.sum("goals_scored").cast("bigint").alias("goals_for"),
        F.sum("goals_conceded").cast("bigint").alias("goals_against"),
        F.sum("points_earned").cast("bigint").alias("points"),
    )
    return table.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))


def league_tables_from_results(stg_matches: DataFrame) -> DataFrame:
    """Standings of every competition and season from finished matches, ranked within each."""
    table = totals_from_results(stg_matches)
    ranked = rank_desc(table, ("points", "goal_difference"), partition_cols=("competition", "season"))
    return ranked.select(
        *SEASON_KEY,
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        "goal_difference",
        "points",
        "league_position",
    )


def tables_by_matchday(stg_matches: DataFrame) -> DataFrame:
    """The league table after every matchday, with the places each team gained since the one before.

    Matches are first summed per team and matchday. A team's totals then hold on
    every matchday of its season until it plays again.
    """
    league = ["competition", "season"]
    scored = finished(stg_matches).where("home_score is not null and away_score is not null and match_day is not null")
    sides = team_matches(scored, keep=league).where("team is not null")
    per_day = sides.groupBy(*SEASON_KEY, "match_day").agg(
        F.count("*").alias("played"),
        F.sum("goals_scored").cast("bigint").alias("goals_for"),
        F.sum("goals_conceded").cast("bigint").alias("goals_against"),
        F.sum("points_earned").cast("bigint").alias("points"),
    )
    sums = ("played", "goals_for", "goals_against", "points")
    by_team = Window.partitionBy(*SEASON_KEY).orderBy("match_day")
    totals = per_day.withColumns({c: F.sum(c).over(by_team) for c in sums} | {"next": F.lead("match_day").over(by_team)})
    days = scored.groupBy(*league).agg(F.collect_set("match_day").alias("days"))
    days = days.withColumnsRenamed({"competition": "_competition", "season": "_season"})
    same_league = F.col("competition").eqNullSafe(F.col("_competition")) & F.col("season").eqNullSafe(F.col("_season"))
    until_next = F.filter("days", lambda d: (d >= F.col("match_day")) & (F.col("next").isNull() | (d < F.col("next"))))
    table = totals.join(days, same_league).select(
        *SEASON_KEY,
        F.explode(until_next).alias("match_day"),
        *sums,
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
    )
    ranked = rank_desc(table, ("points", "goal_difference"), (*league, "match_day"))
    return ranked.select(
        *league,
        F.col("match_day").alias("matchday"),
        "team",
        "played",
        "goals_for",
        "goals_against",
        "goal_difference",
        "points",
        "league_position",
        (F.lag("league_position").over(by_team) - F.col("league_position")).alias("places_gained"),
    )


COMPARED = ("played", "won", "drawn", "lost", "goals_for", "goals_against", "points")


def standings_vs_results(stg_standings: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """Stored standings rows that the finished results contradict.

    The key match is exact: NULL competition, season or team never matches,
    so such a row disagrees whenever it has played > 0.
    """
    results = totals_from_results(stg_matches).select(
        *SEASON_KEY, *[F.col(c).alias(f"r_{c}") for c in COMPARED]
    )
    joined = stg_standings.join(results, list(SEASON_KEY), "left")
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | (F.col(c) != F.col(f"r_{c}"))
    absent = F.col("r_played").isNull() & (F.col("played") > 0)
    bad = joined.where(F.coalesce(differs, F.lit(False)) | absent)
    return bad.select(
        *SEASON_KEY,
        F.col("played").alias("stored_played"),
        F.col("r_played").alias("results_played"),
        F.col("points").alias("stored_points"),
        F.col("r_points").alias("results_points"),
        F.col("goals_for").alias("stored_goals_for"),
        F.col("r_goals_for").alias("results_goals_for"),
        F.col("goals_against").alias("stored_goals_against"),
        F.col("r_goals_against").alias("results_goals_against"),
    )


# DuckDB reference SQL over the raw tables, registered under their own names.
LEAGUE_TABLES_FROM_RESULTS_SQL = f"""
WITH m AS ({STG_MATCHES_SQL}),
fin AS (SELECT * FROM m WHERE status = 'FINISHED'
        AND home_score IS NOT NULL AND away_score IS NOT NULL),
sides AS (
    SELECT competition, season, home_team AS team, home_score AS gf, away_score AS ga FROM fin
    UNION ALL
    SELECT competition, season, away_team AS team, away_score AS gf, home_score AS ga FROM fin
),
t AS (
    SELECT competition, season, team, count(*) AS played,
           count(*) FILTER (WHERE gf > ga) AS won,
           count(*) FILTER (WHERE gf = ga) AS drawn,
           count(*) FILTER (WHERE gf < ga) AS lost,
           CAST(sum(gf) AS BIGINT) AS goals_for,
           CAST(sum(ga) AS BIGINT) AS goals_against,
           CAST(3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS BIGINT) AS points
    FROM sides WHERE team IS NOT NULL GROUP BY competition, season, team
)
SELECT competition, season, team, played, won, drawn, lost, goals_for, goals_against,
       goals_for - goals_against AS goal_difference, points,
       rank() OVER (PARTITION BY competition, season
                    ORDER BY points DESC, goals_for - goals_against DESC) AS league_position
FROM t
"""

STANDINGS_VS_RESULTS_SQL = f"""
WITH s AS ({STG_STANDINGS_SQL}), r AS ({LEAGUE_TABLES_FROM_RESULTS_SQL})
SELECT s.competition, s.season, s.team,
       s.played AS stored_played, r.played AS results_played,
       s.points AS stored_points, r.points AS results_points,
       s.goals_for AS stored_goals_for, r.goals_for AS results_goals_for,
       s.goals_against AS stored_goals_against, r.goals_against AS results_goals_against
FROM s LEFT JOIN r
  ON s.competition = r.competition AND s.season = r.season AND s.team = r.team
WHERE (r.team IS NULL AND s.played > 0)
   OR (r.team IS NOT NULL AND (s.played <> r.played OR s.won <> r.won OR s.drawn <> r.drawn
       OR s.lost <> r.lost OR s.goals_for <> r.goals_for OR s.goals_against <> r.goals_against
       OR s.points <> r.points))
"""

TABLES_BY_MATCHDAY_SQL = f"""
WITH m AS ({STG_MATCHES_SQL}),
fin AS (SELECT * FROM m WHERE status = 'FINISHED' AND home_score IS NOT NULL
        AND away_score IS NOT NULL AND match_day IS NOT NULL),
days AS (SELECT DISTINCT competition, season, match_day FROM fin),
sides AS (
    SELECT competition, season, match_day, home_team AS team, home_score AS gf, away_score AS ga FROM fin
    UNION ALL
    SELECT competition, season, match_day, away_team AS team, away_score AS gf, home_score AS ga FROM fin
),
t AS (
    SELECT days.competition, days.season, days.match_day AS matchday, team, count(*) AS played,
           CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
           CAST(sum(gf - ga) AS BIGINT) AS goal_difference,
           CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS points
    FROM days JOIN sides ON days.competition IS NOT DISTINCT FROM sides.competition
         AND days.season IS NOT DISTINCT FROM sides.season AND sides.match_day <= days.match_day
    WHERE team IS NOT NULL GROUP BY ALL
),
r AS (
    SELECT *, rank() OVER (PARTITION BY competition, season, matchday
                           ORDER BY points DESC, goal_difference DESC) AS league_position FROM t
)
SELECT *, lag(league_position) OVER (PARTITION BY competition, season, team ORDER BY matchday)
          - league_position AS places_gained
FROM r
"""
