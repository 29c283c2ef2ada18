"""Team form from finished results: season totals, home and away split, last five.

The season is chosen by a scalar subquery (or, per competition, a semi-join
to one row per competition), which Catalyst turns into a partition filter on
a season-partitioned table. Totals and the venue split are plain aggregates
with map-side partial aggregation; the last five per team use a row_number
filter that Spark plans as a WindowGroupLimit, which keeps at most five rows
per team on the map side before the shuffle. No team's full history is ever
sorted or collected in one task for the mart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.scalars import exact_rate, exact_rate_sql, points_earned, result_letter
from touchline.operators.ranking import null_safe_on, sequence_number
from touchline.operators.staging import STG_MATCHES_SQL

FINISHED = "FINISHED"
FORM_LENGTH = 5


def finished(stg_matches: DataFrame) -> DataFrame:
    """Matches whose status is exactly FINISHED (AWARDED and 'Finished' do not count)."""
    return stg_matches.where(F.col("status") == FINISHED)


def latest_season(rows: DataFrame) -> Column:
    """Scalar subquery: the greatest non-NULL season of rows, compared as text."""
    return rows.where(F.col("season").isNotNull()).agg(F.max("season")).scalar()


def latest_season_per(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per group of `by` (NULL is a group) with its greatest non-NULL season."""
    return (
        rows.where(F.col("season").isNotNull())
        .groupBy(*by)
        .agg(F.max("season").alias("season"))
    )


def in_latest_season(rows: DataFrame, qualifying: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows of the latest season of `qualifying`, globally or per group of `by`."""
    if not by:
        return rows.where(F.col("season") == latest_season(qualifying))
    seasons = latest_season_per(qualifying, by)
    return rows.join(seasons, null_safe_on(rows, seasons, [*by, "season"]), "left_semi")


def current_results(stg_matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Finished matches of the greatest season that has one (per group of `by` if given)."""
    done = finished(stg_matches)
    return in_latest_season(done, done, by)


def _side(
    venue: str, team: str, scored: str, conceded: str, keep: Sequence[str]
) -> Column:
    s, c = F.col(scored), F.col(conceded)
    return F.struct(
        *[F.col(k) for k in keep],
        F.col("match_id"),
        F.col("match_date"),
        F.col("match_day"),
        F.col(team).alias("team"),
        s.alias("goals_scored"),
        c.alias("goals_conceded"),
        result_letter(s, c).alias("result"),
        points_earned(s, c).alias("points_earned"),
        F.lit(venue).alias("venue"),
    )


def team_matches(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot each match into a HOME and an AWAY row, in one pass over the input.

    keep names extra columns (such as competition) copied to both rows.
    """
    home = _side("HOME", "home_team", "home_score", "away_score", keep)
    away = _side("AWAY", "away_team", "away_score", "home_score", keep)
    return matches.select(F.inline(F.array(home, away)))


def recency_window(by: Sequence[str] = ()) -> Window:
    """Newest first: date descending with NULL dates newest, then match id, then venue."""
    return Window.partitionBy(*by, "team").orderBy(*recency_order())


def recency_order() -> list[Column]:
    """Newest first: date descending with NULL dates newest, then match id, then venue."""
    return [
        F.col("match_date").desc_nulls_first(),
        F.col("match_id").desc_nulls_first(),
        F.col("venue").asc_nulls_last(),
    ]


def match_recency(team_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number each team's matches 1, 2, ... from the newest.

    Every row is numbered, so the numbering is range-partitioned rather than
    one window task per team: a team (or the NULL team) holding a large share
    of the rows is split across tasks.
    """
    return sequence_number(team_rows, [*by, "team"], recency_order(), "match_recency")


def last_matches(team_rows: DataFrame, by: Sequence[str] = (), n: int = FORM_LENGTH) -> DataFrame:
    """Each team's n newest matches, or all of them when it has fewer.

    The row_number filter is planned as a WindowGroupLimit: at most n rows per
    team survive on the map side, so the shuffle carries n rows per team and task.
    """
    ranked = team_rows.withColumn(
        "match_recency", F.row_number().over(recency_window(by)).cast("bigint")
    )
    return ranked.where(F.col("match_recency") <= n)


def season_totals(team_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Games, points and goals per team (a NULL team is one group)."""
    return team_rows.groupBy(*by, "team").agg(
        F.count(F.lit(1)).alias("total_played"),
        F.sum("points_earned").cast("bigint").alias("total_points"),
        F.sum("goals_scored").cast("bigint").alias("total_goals_scored"),
        F.sum("goals_conceded").cast("bigint").alias("total_goals_conceded"),
    )


def _venue_aggs() -> list[Column]:
    home = F.col("venue") == "HOME"
    away = F.col("venue") == "AWAY"
    return [
        F.count_if(home).alias("home_played"),
        F.sum(F.when(home, F.col("points_earned"))).cast("bigint").alias("home_points"),
        F.count_if(away).alias("away_played"),
        F.sum(F.when(away, F.col("points_earned"))).cast("bigint").alias("away_points"),
    ]


def home_away_split(team_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Games and points per team and venue; points are NULL where there was no game."""
    return team_rows.groupBy(*by, "team").agg(*_venue_aggs())


def _form_aggs() -> list[Column]:
    result = F.col("result")
    return [
        F.count(F.lit(1)).alias("games_in_form"),
        F.sum("points_earned").cast("bigint").alias("form_points"),
        F.count_if(result == "W").alias("form_wins"),
        F.count_if(result == "D").alias("form_draws"),
        F.count_if(result == "L").alias("form_losses"),
        F.sum("goals_scored").cast("bigint").alias("form_goals_scored"),
        F.sum("goals_conceded").cast("bigint").alias("form_goals_conceded"),
    ]


def _form_string() -> Column:
    # At most FORM_LENGTH entries per team; oldest (highest recency) first.
    ordered = F.sort_array(F.collect_list(F.struct("match_recency", "result")), asc=False)
    return F.array_join(F.transform(ordered, lambda x: x["result"]), " ")


def recent_form(last_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts and goals over each team's last matches."""
    return last_rows.groupBy(*by, "team").agg(*_form_aggs())


def form_string(last_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each team's last results as letters separated by spaces, oldest first."""
    return last_rows.groupBy(*by, "team").agg(_form_string().alias("form_string"))


MART_TEAM_FORM_COLUMNS = (
    "team",
    "total_points",
    "total_played",
    "total_goals_scored",
    "total_goals_conceded",
    "season_goal_difference",
    "points_per_game",
    "home_points",
    "away_points",
    "form_points",
    "form_wins",
    "form_draws",
    "form_losses",
    "form_goals_scored",
    "form_goals_conceded",
    "form_string",
)


def team_form(team_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Season totals, venue split and last-five form per non-NULL team.

    Two aggregations over the team rows, both keyed by (by, team): the totals
    and venue split with partial aggregation, the form over the rows the
    WindowGroupLimit keeps. Both outputs are hash-partitioned on the same key,
    so their join adds no exchange.
    """
    rows = team_rows.where(F.col("team").isNotNull())
    season = rows.groupBy(*by, "team").agg(
        F.count(F.lit(1)).alias("total_played"),
        F.sum("points_earned").cast("bigint").alias("total_points"),
        F.sum("goals_scored").cast("bigint").alias("total_goals_scored"),
        F.sum("goals_conceded").cast("bigint").alias("total_goals_conceded"),
        *_venue_aggs(),
    )
    form = last_matches(rows, by).groupBy(*by, "team").agg(
        *_form_aggs(), _form_string().alias("form_string")
    )
    if by:
        joined = season.join(form, null_safe_on(season, form, [*by, "team"]), "inner")
        keys = [season[c] for c in (*by, "team")]
    else:
        joined = season.join(form, "team", "inner")
        keys = [F.col("team")]
    return joined.select(
        *keys,
        "total_points",
        "total_played",
        "total_goals_scored",
        "total_goals_conceded",
        (F.col("total_goals_scored") - F.col("total_goals_conceded")).alias(
            "season_goal_difference"
        ),
        exact_rate(F.col("total_points"), F.col("total_played"), 2).alias("points_per_game"),
        "home_points",
        "away_points",
        "form_points",
        "form_wins",
        "form_draws",
        "form_losses",
        "form_goals_scored",
        "form_goals_conceded",
        "form_string",
    )


def mart_team_form(stg_matches: DataFrame) -> DataFrame:
    """Form mart over the latest finished season, all competitions together."""
    return team_form(team_matches(current_results(stg_matches)))


def mart_team_form_by_competition(stg_matches: DataFrame) -> DataFrame:
    """Form mart per competition, each over its own latest finished season."""
    by = ("competition",)
    current = current_results(stg_matches, by)
    rows = team_matches(current, keep=("competition", "season"))
    return team_form(rows, by=("competition", "season")).select(
        "competition", "season", *MART_TEAM_FORM_COLUMNS
    )


# DuckDB reference SQL over the raw tables, registered under their own names.
CURRENT_RESULTS_SQL = f"""
WITH m AS ({STG_MATCHES_SQL})
SELECT * FROM m
WHERE status = 'FINISHED' AND season = (SELECT max(season) FROM m WHERE status = 'FINISHED')
"""


def _sides_sql(source: str, keep: str = "") -> str:
    return f"""
    SELECT {keep} match_id, match_date, match_day, home_team AS team,
           home_score AS goals_scored, away_score AS goals_conceded, 'HOME' AS venue FROM {source}
    UNION ALL
    SELECT {keep} match_id, match_date, match_day, away_team AS team,
           away_score AS goals_scored, home_score AS goals_conceded, 'AWAY' AS venue FROM {source}
    """


def _team_matches_sql(source: str, keep: str = "") -> str:
    return f"""
    SELECT {keep} match_id, match_date, match_day, team, goals_scored, goals_conceded,
           CASE WHEN goals_scored > goals_conceded THEN 'W'
                WHEN goals_scored = goals_conceded THEN 'D' ELSE 'L' END AS result,
           CASE WHEN goals_scored > goals_conceded THEN 3
                WHEN goals_scored = goals_conceded THEN 1 ELSE 0 END AS points_earned,
           venue
    FROM ({_sides_sql(source, keep)})
    """


TEAM_MATCHES_SQL = f"""
WITH cur AS ({CURRENT_RESULTS_SQL})
{_team_matches_sql("cur")}
"""

_RECENCY_SQL = (
    "row_number() OVER (PARTITION BY {by} team "
    "ORDER BY match_date DESC NULLS FIRST, match_id DESC, venue ASC) AS match_recency"
)

MATCH_RECENCY_SQL = f"""
WITH tm AS ({TEAM_MATCHES_SQL})
SELECT *, {_RECENCY_SQL.format(by="")} FROM tm
"""

LAST_FIVE_MATCHES_SQL = f"""
SELECT * FROM ({MATCH_RECENCY_SQL}) WHERE match_recency <= 5
"""

SEASON_TOTALS_SQL = f"""
SELECT team, count(*) AS total_played,
       CAST(sum(points_earned) AS BIGINT) AS total_points,
       CAST(sum(goals_scored) AS BIGINT) AS total_goals_scored,
       CAST(sum(goals_conceded) AS BIGINT) AS total_goals_conceded
FROM ({TEAM_MATCHES_SQL}) GROUP BY team
"""

HOME_AWAY_SPLIT_SQL = f"""
SELECT team,
       count(*) FILTER (WHERE venue = 'HOME') AS home_played,
       CAST(sum(points_earned) FILTER (WHERE venue = 'HOME') AS BIGINT) AS home_points,
       count(*) FILTER (WHERE venue = 'AWAY') AS away_played,
       CAST(sum(points_earned) FILTER (WHERE venue = 'AWAY') AS BIGINT) AS away_points
FROM ({TEAM_MATCHES_SQL}) GROUP BY team
"""

_FORM_AGGS_SQL = """
       count(*) AS games_in_form,
       CAST(sum(points_earned) AS BIGINT) AS form_points,
       count(*) FILTER (WHERE result = 'W') AS form_wins,
       count(*) FILTER (WHERE result = 'D') AS form_draws,
       count(*) FILTER (WHERE result = 'L') AS form_losses,
       CAST(sum(goals_scored) AS BIGINT) AS form_goals_scored,
       CAST(sum(goals_conceded) AS BIGINT) AS form_goals_conceded
"""

RECENT_FORM_SQL = f"""
SELECT team, {_FORM_AGGS_SQL} FROM ({LAST_FIVE_MATCHES_SQL}) GROUP BY team
"""

FORM_STRING_SQL = f"""
SELECT team, string_agg(result, ' ' ORDER BY match_recency DESC) AS form_string
FROM ({LAST_FIVE_MATCHES_SQL}) GROUP BY team
"""


def _mart_team_form_sql(team_matches_sql: str, by: str, join_by: str) -> str:
    return f"""
    WITH tm AS ({team_matches_sql}),
    ranked AS (SELECT *, {_RECENCY_SQL.format(by=by)} FROM tm WHERE team IS NOT NULL),
    season AS (
        SELECT {by} team, count(*) AS total_played,
               CAST(sum(points_earned) AS BIGINT) AS total_points,
               CAST(sum(goals_scored) AS BIGINT) AS total_goals_scored,
               CAST(sum(goals_conceded) AS BIGINT) AS total_goals_conceded,
               CAST(sum(points_earned) FILTER (WHERE venue = 'HOME') AS BIGINT) AS home_points,
               CAST(sum(points_earned) FILTER (WHERE venue = 'AWAY') AS BIGINT) AS away_points
        FROM ranked GROUP BY ALL
    ),
    form AS (
        SELECT {by} team, {_FORM_AGGS_SQL},
               string_agg(result, ' ' ORDER BY match_recency DESC) AS form_string
        FROM ranked WHERE match_recency <= 5 GROUP BY ALL
    )
    SELECT {", ".join("s." + c.strip() for c in by.split(",") if c.strip())}{", " if by else ""}
           s.team, s.total_points, s.total_played, s.total_goals_scored, s.total_goals_conceded,
           s.total_goals_scored - s.total_goals_conceded AS season_goal_difference,
           {exact_rate_sql("s.total_points", "s.total_played", 2)} AS points_per_game,
           s.home_points, s.away_points, f.form_points, f.form_wins, f.form_draws, f.form_losses,
           f.form_goals_scored, f.form_goals_conceded, f.form_string
    FROM season s JOIN form f ON s.team = f.team {join_by}
    """


MART_TEAM_FORM_SQL = _mart_team_form_sql(TEAM_MATCHES_SQL, "", "")

_CURRENT_RESULTS_BY_COMPETITION_SQL = f"""
WITH m AS ({STG_MATCHES_SQL}),
fin AS (SELECT * FROM m WHERE status = 'FINISHED'),
seasons AS (SELECT competition, max(season) AS season FROM fin
            WHERE season IS NOT NULL GROUP BY competition)
SELECT fin.* FROM fin JOIN seasons x
ON fin.competition IS NOT DISTINCT FROM x.competition AND fin.season = x.season
"""

MART_TEAM_FORM_BY_COMPETITION_SQL = _mart_team_form_sql(
    f"WITH cur AS ({_CURRENT_RESULTS_BY_COMPETITION_SQL}) "
    + _team_matches_sql("cur", "competition, season,"),
    "competition, season,",
    "AND s.competition IS NOT DISTINCT FROM f.competition AND s.season = f.season",
)
