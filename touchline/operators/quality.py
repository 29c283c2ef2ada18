"""Data-quality checks: each returns the offending rows; no rows means the check passes.

The report evaluates all 23 checks with as few passes as the checks allow:
the row-level predicates of a model are counted together in one aggregate
(one scan of that model), and each grouped check is one aggregation with
map-side partial counts. A predicate that evaluates to NULL is not a failure.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The statuses a match may carry, compared exactly.
ACCEPTED_STATUSES = (
    "SCHEDULED",
    "TIMED",
    "IN_PLAY",
    "PAUSED",
    "FINISHED",
    "SUSPENDED",
    "POSTPONED",
    "CANCELLED",
    "AWARDED",
)

MAX_POINTS_PER_GAME = 3


class QualityCheckFailed(RuntimeError):
    """Raised after publishing when a check returns rows."""

    def __init__(self, failed: Sequence[tuple[str, int]]):
        self.failed = list(failed)
        detail = ", ".join(f"{name}={n}" for name, n in self.failed)
        super().__init__(f"{len(self.failed)} data-quality checks failed: {detail}")


@dataclass(frozen=True)
class Models:
    """The five models the checks read, with the names the report gives them.

    mart_key is the uniqueness key of both marts: ("team",) for the league-wide
    marts, ("competition", "team") for the per-competition ones.
    """

    stg_matches: DataFrame
    stg_standings: DataFrame
    stg_scorers: DataFrame
    mart_standings: DataFrame
    mart_team_form: DataFrame
    mart_standings_name: str = "mart_standings"
    mart_team_form_name: str = "mart_team_form"
    mart_key: tuple[str, ...] = ("team",)


# --- single checks --------------------------------------------------------------

def _finished_without_score() -> Column:
    return (F.col("status") == "FINISHED") & (
        F.col("home_score").isNull() | F.col("away_score").isNull()
    )


def _self_play() -> Column:
    return F.col("home_team") == F.col("away_team")


def _expected_goal_difference() -> Column:
    return F.col("goals_for") - F.col("goals_against")


def _goal_difference_off() -> Column:
    return F.col("goal_difference") != _expected_goal_difference()


def _games_off() -> Column:
    return F.col("played") != F.col("won") + F.col("drawn") + F.col("lost")


def _expected_points() -> Column:
    return F.col("won") * 3 + F.col("drawn")


def _points_off() -> Column:
    return F.col("points") != _expected_points()


def _penalties_over_goals() -> Column:
    return F.col("penalties") > F.col("goals")


def _points_per_game_over_max() -> Column:
    return F.col("points_per_game") > MAX_POINTS_PER_GAME


def _status_not_accepted() -> Column:
    return F.col("status").isNotNull() & ~F.col("status").isin(*ACCEPTED_STATUSES)


def _key_text(columns: Sequence[str]) -> Column:
    parts = [F.col(c).cast("string") for c in columns]
    return parts[0] if len(parts) == 1 else F.concat_ws(" | ", *parts)


def duplicated_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values of the key columns (no part NULL) that occur in more than one row."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    counts = df.where(present).groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.where(F.col("n_records") > 1)


def check_unique(models: Models) -> DataFrame:
    """Values occurring more than once in stg_matches.match_id and in each mart's key."""
    uses = [
        ("stg_matches", models.stg_matches, ("match_id",)),
        (models.mart_standings_name, models.mart_standings, models.mart_key),
        (models.mart_team_form_name, models.mart_team_form, models.mart_key),
    ]
    parts = [
        duplicated_values(df, cols).select(
            F.lit(model).alias("model"),
            F.lit(", ".join(cols)).alias("column_name"),
            _key_text(cols).alias("value"),
            "n_records",
        )
        for model, df, cols in uses
    ]
    return reduce(DataFrame.unionByName, parts)


def _not_null_uses(models: Models) -> list[tuple[str, DataFrame, list[str]]]:
    return [
        ("stg_matches", models.stg_matches, ["match_id", "home_team", "away_team"]),
        ("stg_standings", models.stg_standings, ["team", "position"]),
        ("stg_scorers", models.stg_scorers, ["player_name", "goals"]),
        (models.mart_standings_name, models.mart_standings, ["team", "league_position"]),
        (models.mart_team_form_name, models.mart_team_form, ["team"]),
    ]


def check_not_null(models: Models) -> DataFrame:
    """Per checked column, the number of rows holding NULL there (only columns with any)."""
    parts = []
    for model, df, cols in _not_null_uses(models):
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        rows = counts.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(model).alias("model"),
                            F.lit(c).alias("column_name"),
                            F.col(c).alias("failures"),
                        )
                        for c in cols
                    ]
                )
            )
        )
        parts.append(rows)
    return reduce(DataFrame.unionByName, parts).where(F.col("failures") > 0)


def check_accepted_values(stg_matches: DataFrame) -> DataFrame:
    """Statuses outside the accepted nine, with the number of matches carrying each."""
    return (
        stg_matches.where(_status_not_accepted())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_finished_scores(stg_matches: DataFrame) -> DataFrame:
    """Finished matches missing a home or an away score."""
    return stg_matches.where(_finished_without_score()).select(
        "match_id", "home_team", "away_team", "home_score", "away_score"
    )


def check_self_play(stg_matches: DataFrame) -> DataFrame:
    """Matches whose home and away team are the same text."""
    return stg_matches.where(_self_play()).select("match_id", "home_team", "away_team")


def check_goal_difference(stg_standings: DataFrame) -> DataFrame:
    """Standings rows whose goal difference is not goals for minus goals against."""
    return stg_standings.where(_goal_difference_off()).select(
        "team",
        "goal_difference",
        "goals_for",
        "goals_against",
        _expected_goal_difference().alias("expected_goal_difference"),
    )


def check_games_add_up(stg_standings: DataFrame) -> DataFrame:
    """Standings rows whose games played differ from wins + draws + losses."""
    return stg_standings.where(_games_off()).select("team", "played", "won", "drawn", "lost")


def check_points_formula(stg_standings: DataFrame) -> DataFrame:
    """Standings rows whose points are not 3 a win and 1 a draw (deductions included)."""
    return stg_standings.where(_points_off()).select(
        "team", "points", "won", "drawn", _expected_points().alias("expected_points")
    )


def check_penalties(stg_scorers: DataFrame) -> DataFrame:
    """Scorer rows with more penalty goals than goals."""
    return stg_scorers.where(_penalties_over_goals()).select(
        "player_name", "team", "goals", "penalties"
    )


def check_points_per_game(mart_standings: DataFrame) -> DataFrame:
    """League table rows whose rounded points per game exceed three."""
    return mart_standings.where(_points_per_game_over_max()).select(
        "team", "points", "played", "points_per_game"
    )


def _grain(df: DataFrame, key: Sequence[str]) -> DataFrame:
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") > 1)


def check_standings_grain(stg_standings: DataFrame) -> DataFrame:
    """Competition, season and team groups (NULL a value) with more than one row."""
    return _grain(stg_standings, ("competition", "season", "team"))


def check_scorers_grain(stg_scorers: DataFrame) -> DataFrame:
    """Competition, season and player groups (NULL a value) with more than one row."""
    return _grain(stg_scorers, ("competition", "season", "player_name"))


# --- the report -----------------------------------------------------------------

def _row_counts(df: DataFrame, model: str, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """One scan of df counting the rows of every predicate; one report row per check."""
    counts = df.agg(*[F.count_if(pred).alias(f"c{i}") for i, (_, pred) in enumerate(checks)])
    structs = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.lit(model).alias("model"),
            F.col(f"c{i}").alias("failures"),
        )
        for i, (name, _) in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*structs)))


def _group_count(df: DataFrame, name: str, model: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("check_name"), F.lit(model).alias("model"), "failures"
    )


def quality_report(models: Models) -> DataFrame:
    """All 23 checks with their failure counts and pass flags, one row per check."""
    m = models
    mart_key = "_".join(m.mart_key)
    parts = [
        _group_count(duplicated_values(m.stg_matches, ["match_id"]), "unique_stg_matches_match_id", "stg_matches"),
        _group_count(
            duplicated_values(m.mart_standings, m.mart_key),
            f"unique_{m.mart_standings_name}_{mart_key}",
            m.mart_standings_name,
        ),
        _group_count(
            duplicated_values(m.mart_team_form, m.mart_key),
            f"unique_{m.mart_team_form_name}_{mart_key}",
            m.mart_team_form_name,
        ),
        _row_counts(
            m.stg_matches,
            "stg_matches",
            [
                ("not_null_stg_matches_match_id", F.col("match_id").isNull()),
                ("not_null_stg_matches_home_team", F.col("home_team").isNull()),
                ("not_null_stg_matches_away_team", F.col("away_team").isNull()),
                ("assert_finished_matches_have_scores", _finished_without_score()),
                ("assert_no_team_plays_itself", _self_play()),
            ],
        ),
        _group_count(check_accepted_values(m.stg_matches), "accepted_values_stg_matches_status", "stg_matches"),
        _row_counts(
            m.stg_standings,
            "stg_standings",
            [
                ("not_null_stg_standings_team", F.col("team").isNull()),
                ("not_null_stg_standings_position", F.col("position").isNull()),
                ("assert_goal_difference_consistent", _goal_difference_off()),
                ("assert_standings_games_add_up", _games_off()),
                ("assert_standings_points_formula", _points_off()),
            ],
        ),
        _group_count(
            check_standings_grain(m.stg_standings),
            "assert_one_standings_row_per_team_per_season",
            "stg_standings",
        ),
        _row_counts(
            m.stg_scorers,
            "stg_scorers",
            [
                ("not_null_stg_scorers_player_name", F.col("player_name").isNull()),
                ("not_null_stg_scorers_goals", F.col("goals").isNull()),
                ("assert_penalties_not_exceed_goals", _penalties_over_goals()),
            ],
        ),
        _group_count(
            check_scorers_grain(m.stg_scorers),
            "assert_one_scorer_row_per_player_per_season",
            "stg_scorers",
        ),
        _row_counts(
            m.mart_standings,
            m.mart_standings_name,
            [
                (f"not_null_{m.mart_standings_name}_team", F.col("team").isNull()),
                (f"not_null_{m.mart_standings_name}_league_position", F.col("league_position").isNull()),
                ("assert_points_per_game_within_max", _points_per_game_over_max()),
            ],
        ),
        _row_counts(
            m.mart_team_form,
            m.mart_team_form_name,
            [(f"not_null_{m.mart_team_form_name}_team", F.col("team").isNull())],
        ),
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "check_name",
        "model",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def enforce(report: DataFrame) -> DataFrame:
    """Raise QualityCheckFailed when any check of a computed report has failures.

    The report is small (one row per check), so it is collected here; the
    checks themselves ran distributed.
    """
    rows = report.collect()
    failed = [(r["check_name"], r["failures"]) for r in rows if not r["passed"]]
    if failed:
        raise QualityCheckFailed(failed)
    return report


# DuckDB reference SQL over the raw tables, registered under their own names.
def _models_sql() -> str:
    from touchline.operators.form import MART_TEAM_FORM_SQL
    from touchline.operators.staging import STG_MATCHES_SQL, STG_SCORERS_SQL, STG_STANDINGS_SQL
    from touchline.operators.standings import MART_STANDINGS_SQL

    return (
        f"WITH m AS ({STG_MATCHES_SQL}), s AS ({STG_STANDINGS_SQL}), c AS ({STG_SCORERS_SQL}), "
        f"ms AS ({MART_STANDINGS_SQL}), mf AS ({MART_TEAM_FORM_SQL})"
    )


_STATUS_LIST_SQL = ", ".join(f"'{s}'" for s in ACCEPTED_STATUSES)

_BAD_STATUS_SQL = f"""
SELECT status, count(*) AS n_records FROM m
WHERE status IS NOT NULL AND status NOT IN ({_STATUS_LIST_SQL}) GROUP BY status
"""
_FINISHED_SCORES_SQL = """
SELECT match_id, home_team, away_team, home_score, away_score FROM m
WHERE status = 'FINISHED' AND (home_score IS NULL OR away_score IS NULL)
"""
_SELF_PLAY_SQL = "SELECT match_id, home_team, away_team FROM m WHERE home_team = away_team"
_GOAL_DIFFERENCE_SQL = """
SELECT team, goal_difference, goals_for, goals_against,
       goals_for - goals_against AS expected_goal_difference
FROM s WHERE goal_difference <> goals_for - goals_against
"""
_GAMES_SQL = "SELECT team, played, won, drawn, lost FROM s WHERE played <> won + drawn + lost"
_POINTS_SQL = """
SELECT team, points, won, drawn, won * 3 + drawn AS expected_points FROM s
WHERE points <> won * 3 + drawn
"""
_PENALTIES_SQL = "SELECT player_name, team, goals, penalties FROM c WHERE penalties > goals"
_PPG_SQL = "SELECT team, points, played, points_per_game FROM ms WHERE points_per_game > 3"
_STANDINGS_GRAIN_SQL = """
SELECT competition, season, team, count(*) AS row_count FROM s
GROUP BY competition, season, team HAVING count(*) > 1
"""
_SCORERS_GRAIN_SQL = """
SELECT competition, season, player_name, count(*) AS row_count FROM c
GROUP BY competition, season, player_name HAVING count(*) > 1
"""
_UNIQUE_SQL = """
SELECT 'stg_matches' AS model, 'match_id' AS column_name, CAST(match_id AS VARCHAR) AS value,
       count(*) AS n_records
FROM m WHERE match_id IS NOT NULL GROUP BY match_id HAVING count(*) > 1
UNION ALL
SELECT 'mart_standings', 'team', team, count(*) FROM ms
WHERE team IS NOT NULL GROUP BY team HAVING count(*) > 1
UNION ALL
SELECT 'mart_team_form', 'team', team, count(*) FROM mf
WHERE team IS NOT NULL GROUP BY team HAVING count(*) > 1
"""
_NOT_NULL_USES = [
    ("stg_matches", "m", "match_id"),
    ("stg_matches", "m", "home_team"),
    ("stg_matches", "m", "away_team"),
    ("stg_standings", "s", "team"),
    ("stg_standings", "s", "position"),
    ("stg_scorers", "c", "player_name"),
    ("stg_scorers", "c", "goals"),
    ("mart_standings", "ms", "team"),
    ("mart_standings", "ms", "league_position"),
    ("mart_team_form", "mf", "team"),
]
_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{model}' AS model, '{col}' AS column_name, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS failures FROM {alias}"
    for model, alias, col in _NOT_NULL_USES
)

CHECK_UNIQUE_SQL = f"{_models_sql()} {_UNIQUE_SQL}"
CHECK_NOT_NULL_SQL = f"{_models_sql()} SELECT * FROM ({_NOT_NULL_SQL}) WHERE failures > 0"
CHECK_ACCEPTED_VALUES_SQL = f"{_models_sql()} {_BAD_STATUS_SQL}"
CHECK_FINISHED_SCORES_SQL = f"{_models_sql()} {_FINISHED_SCORES_SQL}"
CHECK_SELF_PLAY_SQL = f"{_models_sql()} {_SELF_PLAY_SQL}"
CHECK_GOAL_DIFFERENCE_SQL = f"{_models_sql()} {_GOAL_DIFFERENCE_SQL}"
CHECK_GAMES_ADD_UP_SQL = f"{_models_sql()} {_GAMES_SQL}"
CHECK_POINTS_FORMULA_SQL = f"{_models_sql()} {_POINTS_SQL}"
CHECK_PENALTIES_SQL = f"{_models_sql()} {_PENALTIES_SQL}"
CHECK_POINTS_PER_GAME_SQL = f"{_models_sql()} {_PPG_SQL}"
CHECK_STANDINGS_GRAIN_SQL = f"{_models_sql()} {_STANDINGS_GRAIN_SQL}"
CHECK_SCORERS_GRAIN_SQL = f"{_models_sql()} {_SCORERS_GRAIN_SQL}"

_REPORT_ROWS = [
    ("unique_stg_matches_match_id", "stg_matches",
     "SELECT match_id FROM m WHERE match_id IS NOT NULL GROUP BY match_id HAVING count(*) > 1"),
    ("unique_mart_standings_team", "mart_standings",
     "SELECT team FROM ms WHERE team IS NOT NULL GROUP BY team HAVING count(*) > 1"),
    ("unique_mart_team_form_team", "mart_team_form",
     "SELECT team FROM mf WHERE team IS NOT NULL GROUP BY team HAVING count(*) > 1"),
    *[
        (f"not_null_{model}_{col}", model, f"SELECT 1 FROM {alias} WHERE {col} IS NULL")
        for model, alias, col in _NOT_NULL_USES
    ],
    ("accepted_values_stg_matches_status", "stg_matches", _BAD_STATUS_SQL),
    ("assert_finished_matches_have_scores", "stg_matches", _FINISHED_SCORES_SQL),
    ("assert_no_team_plays_itself", "stg_matches", _SELF_PLAY_SQL),
    ("assert_goal_difference_consistent", "stg_standings", _GOAL_DIFFERENCE_SQL),
    ("assert_standings_games_add_up", "stg_standings", _GAMES_SQL),
    ("assert_standings_points_formula", "stg_standings", _POINTS_SQL),
    ("assert_one_standings_row_per_team_per_season", "stg_standings", _STANDINGS_GRAIN_SQL),
    ("assert_penalties_not_exceed_goals", "stg_scorers", _PENALTIES_SQL),
    ("assert_points_per_game_within_max", "mart_standings", _PPG_SQL),
    ("assert_one_scorer_row_per_player_per_season", "stg_scorers", _SCORERS_GRAIN_SQL),
]

QUALITY_REPORT_SQL = (
    f"{_models_sql()}, checks AS ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, '{model}' AS model, "
        f"(SELECT count(*) FROM ({sql})) AS failures"
        for name, model, sql in _REPORT_ROWS
    )
    + ") SELECT check_name, model, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks"
)
