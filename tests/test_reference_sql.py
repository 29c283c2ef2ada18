"""Every job that plain SQL can state is compared with its DuckDB reference SQL."""

import pytest

from league_tables import tables
from oracle import compare
from touchline.operators import form, quality, results, scorers, staging, standings, team_names
from touchline.plans import jobs
from touchline.sources import landing

CASES = [
    (jobs.stg_matches, staging.STG_MATCHES_SQL),
    (jobs.stg_standings, staging.STG_STANDINGS_SQL),
    (jobs.stg_scorers, staging.STG_SCORERS_SQL),
    (jobs.current_standings, standings.CURRENT_STANDINGS_SQL),
    (jobs.standings_rates, standings.STANDINGS_RATES_SQL),
    (jobs.league_rank, standings.LEAGUE_RANK_SQL),
    (jobs.mart_standings, standings.MART_STANDINGS_SQL),
    (jobs.mart_standings_by_competition, standings.MART_STANDINGS_BY_COMPETITION_SQL),
    (jobs.current_seasons, standings.CURRENT_SEASONS_SQL),
    (jobs.current_results, form.CURRENT_RESULTS_SQL),
    (jobs.team_matches, form.TEAM_MATCHES_SQL),
    (jobs.match_recency, form.MATCH_RECENCY_SQL),
    (jobs.last_five_matches, form.LAST_FIVE_MATCHES_SQL),
    (jobs.season_totals, form.SEASON_TOTALS_SQL),
    (jobs.home_away_split, form.HOME_AWAY_SPLIT_SQL),
    (jobs.recent_form, form.RECENT_FORM_SQL),
    (jobs.form_string, form.FORM_STRING_SQL),
    (jobs.mart_team_form, form.MART_TEAM_FORM_SQL),
    (jobs.mart_team_form_by_competition, form.MART_TEAM_FORM_BY_COMPETITION_SQL),
    (jobs.league_tables_from_results, results.LEAGUE_TABLES_FROM_RESULTS_SQL),
    (jobs.tables_by_matchday, results.TABLES_BY_MATCHDAY_SQL),
    (jobs.mart_top_scorers, scorers.MART_TOP_SCORERS_SQL),
    (jobs.team_name_map, team_names.TEAM_NAME_MAP_SQL),
    (jobs.standings_vs_results, results.STANDINGS_VS_RESULTS_SQL),
    (jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (jobs.check_accepted_values, quality.CHECK_ACCEPTED_VALUES_SQL),
    (jobs.check_finished_scores, quality.CHECK_FINISHED_SCORES_SQL),
    (jobs.check_self_play, quality.CHECK_SELF_PLAY_SQL),
    (jobs.check_goal_difference, quality.CHECK_GOAL_DIFFERENCE_SQL),
    (jobs.check_games_add_up, quality.CHECK_GAMES_ADD_UP_SQL),
    (jobs.check_points_formula, quality.CHECK_POINTS_FORMULA_SQL),
    (jobs.check_penalties, quality.CHECK_PENALTIES_SQL),
    (jobs.check_points_per_game, quality.CHECK_POINTS_PER_GAME_SQL),
    (jobs.check_standings_grain, quality.CHECK_STANDINGS_GRAIN_SQL),
    (jobs.check_scorers_grain, quality.CHECK_SCORERS_GRAIN_SQL),
    (jobs.quality_report, quality.QUALITY_REPORT_SQL),
    (jobs.duplicate_landings, landing.DUPLICATE_LANDINGS_SQL),
    (jobs.late_landings, landing.LATE_LANDINGS_SQL),
    (jobs.rejected_payloads, landing.REJECTED_PAYLOADS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    folder = tables(scale)
    ok, detail = compare(job(spark, folder), folder, sql)
    assert ok, detail
