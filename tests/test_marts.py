"""Marts and their building blocks on small seasons built here (all names made up)."""

from datetime import datetime

from touchline import schemas
from touchline.operators import form, results, staging, standings

LOADED = datetime(2024, 9, 1)


def raw_matches(spark, rows, competition="Test League", season="2024"):
    data = [
        (i, mid, competition, season, md, status, home, away, hs, as_, datetime.fromisoformat(d), LOADED)
        for i, (mid, md, status, home, away, hs, as_, d) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.RAW_MATCHES)


def raw_standings(spark, rows, season="2024", competition="Test League"):
    data = [
        (i, competition, season, team, pos, p, w, d, l, gf, ga, gf - ga, pts, LOADED)
        for i, (team, pos, p, w, d, l, gf, ga, pts) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.RAW_STANDINGS)


MINI_SEASON = [
    (31, 1, "FINISHED", "Norvik", "Halden", 0, 2, "2024-09-07 13:00:00"),
    (32, 1, "FINISHED", "Brask", "Tolm", 1, 1, "2024-09-08 15:00:00"),
    (33, 2, "FINISHED", "Halden", "Brask", 4, 1, "2024-09-21 13:00:00"),
    (34, 2, "FINISHED", "Tolm", "Norvik", 0, 1, "2024-09-22 15:00:00"),
    (35, 3, "FINISHED", "Brask", "Norvik", 2, 2, "2024-10-05 13:00:00"),
    (36, 3, "TIMED", "Halden", "Tolm", None, None, "2024-10-06 15:00:00"),
]


def test_team_form_mini_season(spark):
    mart = form.mart_team_form(staging.stg_matches(raw_matches(spark, MINI_SEASON)))
    got = {r.team: r for r in mart.collect()}
    assert sorted(got) == ["Brask", "Halden", "Norvik", "Tolm"]
    norvik = got["Norvik"]  # 0-2 at home, then 1-0 and 2-2 away
    assert (norvik.total_points, norvik.total_played) == (4, 3)
    assert (norvik.total_goals_scored, norvik.total_goals_conceded) == (3, 4)
    assert (norvik.points_per_game, norvik.home_points, norvik.away_points) == (1.33, 0, 4)
    assert norvik.form_string == "L W D"
    brask = got["Brask"]
    assert (brask.total_points, brask.season_goal_difference, brask.points_per_game) == (2, -3, 0.67)
    assert (got["Halden"].form_string, got["Tolm"].form_string, brask.form_string) == ("W W", "D L", "D L D")


def test_form_string_is_oldest_first_over_last_five(spark):
    results = ["L", "L", "W", "D", "W", "W", "L"]
    score = {"W": (2, 0), "D": (1, 1), "L": (0, 1)}
    rows = [
        (100 + i, i, "FINISHED", "Us", f"Them {i}", *score[r], f"2024-08-{10 + i:02d} 12:00:00")
        for i, r in enumerate(results)
    ]
    mart = form.mart_team_form(staging.stg_matches(raw_matches(spark, rows)))
    us = mart.where("team = 'Us'").first()
    assert us.form_string == "W D W W L"
    assert (us.form_points, us.form_wins, us.form_draws, us.form_losses) == (10, 3, 1, 1)
    assert us.away_points is None


def test_same_day_higher_match_id_is_newer_and_null_score_is_a_loss(spark):
    rows = [
        (50, 1, "FINISHED", "Us", "X", 1, 0, "2024-08-10 12:00:00"),
        (51, 1, "FINISHED", "Us", "Y", 0, 3, "2024-08-10 12:00:00"),
        (52, 2, "FINISHED", "Z", "Us", None, 2, "2024-08-03 12:00:00"),
    ]
    tm = form.team_matches(form.current_results(staging.stg_matches(raw_matches(spark, rows))))
    ranked = {(r.match_id, r.venue): r for r in form.match_recency(tm).collect()}
    assert ranked[(51, "HOME")].match_recency == 1
    assert ranked[(50, "HOME")].match_recency == 2
    assert ranked[(52, "HOME")].result == "L" and ranked[(52, "AWAY")].result == "L"


def test_results_season_ignores_later_unplayed_season(spark):
    played = raw_matches(spark, MINI_SEASON[:2], season="2024")
    future = raw_matches(spark, [MINI_SEASON[5]], season="2025")
    cur = form.current_results(staging.stg_matches(played.unionByName(future)))
    assert {r.season for r in cur.collect()} == {"2024"}


def test_nothing_finished_gives_empty_marts(spark):
    rows = [MINI_SEASON[5]]
    assert form.mart_team_form(staging.stg_matches(raw_matches(spark, rows))).count() == 0
    empty = raw_standings(spark, [("A", 1, 0, 0, 0, 0, 0, 0, 0)])
    assert standings.mart_standings(staging.stg_standings(empty)).count() == 0


def test_standings_ties_share_a_position_and_rates_are_exact(spark):
    table = raw_standings(
        spark,
        [
            ("A", 1, 80, 23, 0, 57, 100, 50, 69),
            ("B", 2, 80, 23, 0, 57, 110, 60, 69),
            ("C", 3, 40, 13, 2, 25, 41, 41, 41),
            ("D", 4, 0, 0, 0, 0, 0, 0, 0),
        ],
    )
    mart = {r.team: r for r in standings.mart_standings(staging.stg_standings(table)).collect()}
    assert [mart[t].league_position for t in "ABCD"] == [1, 1, 3, 4]
    assert mart["A"].win_percentage == 28.8
    assert mart["C"].points_per_game == 1.03 and mart["C"].goals_per_game == 1.03
    assert (mart["D"].points_per_game, mart["D"].win_percentage, mart["D"].goals_per_game) == (None, None, None)


def test_standings_season_and_competitions(spark):
    old = raw_standings(spark, [("A", 1, 3, 3, 0, 0, 8, 2, 9)], season="2024", competition="L1")
    other = raw_standings(spark, [("B", 1, 3, 0, 0, 3, 1, 9, 0)], season="2024", competition="L2")
    new = raw_standings(spark, [("A", 1, 0, 0, 0, 0, 0, 0, 0)], season="2025", competition="L1")
    stg = staging.stg_standings(old.unionByName(other).unionByName(new))
    league_wide = standings.mart_standings(stg).collect()
    assert sorted((r.team, r.league_position) for r in league_wide) == [("A", 1), ("B", 2)]
    per = standings.mart_standings_by_competition(stg).collect()
    assert sorted((r.competition, r.team, r.league_position) for r in per) == [("L1", "A", 1), ("L2", "B", 1)]


def test_stage_matches_date_does_not_move_with_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        stg = staging.stg_matches(raw_matches(spark, [MINI_SEASON[1]])).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(stg.match_date) == "2024-09-08"


def test_matchday_tables_are_not_grouped_once_spread_over_matchdays(spark):
    """A group of a large cup's teams times its matchdays would have to fit one task."""
    matches = staging.stg_matches(spark.createDataFrame([], schemas.RAW_MATCHES))
    plan = results.tables_by_matchday(matches)._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" not in plan[: plan.index("Generate explode")]
