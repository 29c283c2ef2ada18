"""Team ratings from goal margins, corrected for the strength of the opponents met.

In each competition and season, ratings r solve one linear equation per team:
over its matches, own rating minus opponent's rating adds up to goals scored
minus goals conceded. The matrix is the Laplacian of the graph of matches, so
the solution of least length averages 0 over every set of teams linked by
matches, and 100 is added to it.

Matches are first summed up per pair of teams. Leagues of a bounded number of
teams are then solved by one task each. Larger ones, such as cups played in
groups, are first split into their sets of linked teams, whose equations have
nothing in common. Sets that are still too large are solved together by
conjugate gradients, as joins and sums over pairs; started from 0, they arrive
at the same solution of least length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared import connected_components
from touchline.operators.form import finished

AVERAGE = 100.0
# Teams of a league that one task solves; its matrix then takes 8 MB.
TEAMS_PER_TASK = 1000
# Length of the remaining error of the equations, as a share of the goal margins.
TOLERANCE = 1e-10


def meetings(stg_matches: DataFrame) -> DataFrame:
    """(league, team, opponent, matches, margin): every ordered pair of teams that met.

    league is the competition and season, where NULL forms a group of its own.
    Finished matches count that have both scores and two different named teams.
    """

    def side(team: str, opponent: str, scored: str, conceded: str):
        return F.struct(
            F.col(team).alias("team"),
            F.col(opponent).alias("opponent"),
            (F.col(scored) - F.col(conceded)).cast("double").alias("margin"),
        )

    counted = finished(stg_matches).where("home_team <> away_team and home_score is not null and away_score is not null")
    sides = F.array(
        side("home_team", "away_team", "home_score", "away_score"),
        side("away_team", "home_team", "away_score", "home_score"),
    )
    rows = counted.select(F.struct("competition", "season").alias("league"), F.inline(sides))
    return rows.groupBy("league", "team", "opponent").agg(
        F.count("*").alias("matches"), F.sum("margin").alias("margin")
    )


def _solve_league(pairs: pd.DataFrame) -> pd.DataFrame:
    teams, team = np.unique(pairs["team"], return_inverse=True)
    opponent = np.searchsorted(teams, pairs["opponent"])
    met = np.zeros((len(teams), len(teams)))
    met[team, opponent] = pairs["matches"]
    played = met.sum(axis=1)
    margins = np.bincount(team, pairs["margin"], len(teams))
    solution = np.linalg.lstsq(np.diag(played) - met, margins, rcond=None)[0]
    return pd.DataFrame(
        {
            "competition": pairs["competition"].iloc[0],
            "season": pairs["season"].iloc[0],
            "team": teams,
            "played": played.astype(int),
            "rating": AVERAGE + solution,
        }
    )


def _ratings_by_task(pairs: DataFrame) -> DataFrame:
    rows = pairs.select("league.*", "team", "opponent", "matches", "margin")
    return rows.groupBy("competition", "season", "linked").applyInPandas(
        _solve_league, "competition string, season string, team string, played bigint, rating double"
    )


def _ratings_by_steps(pairs: DataFrame, most_teams: int) -> DataFrame:
    """Conjugate gradients over all leagues of pairs at once, each with step lengths of its own."""

    def ratio(a: str, b: str):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))  # a solved league stays where it is

    # left is what the equations still miss, way the direction of the next step.
    state = pairs.groupBy("league", "team").agg(F.sum("matches").alias("played"), F.sum("margin").alias("left"))
    state = state.withColumn("rating", F.lit(0.0)).withColumn("way", F.col("left")).checkpoint()
    goal = state.groupBy("league").agg((F.sum(F.col("left") ** 2) * TOLERANCE**2).alias("goal")).checkpoint()
    for _ in range(2 * most_teams):
        way = state.select("league", F.col("team").alias("opponent"), F.col("way").alias("_way"))
        pull = pairs.join(way, ["league", "opponent"]).groupBy("league", "team").agg(
            F.sum(F.col("matches") * F.col("_way")).alias("_pull")
        )
        pulled = state.join(pull, ["league", "team"]).withColumn("_pull", F.col("played") * F.col("way") - F.col("_pull"))
        steps = pulled.groupBy("league").agg(
            F.sum(F.col("left") ** 2).alias("_before"), F.sum(F.col("way") * F.col("_pull")).alias("_bend")
        )
        moved = pulled.join(steps.withColumn("_step", ratio("_before", "_bend")), "league").select(
            "league",
            "team",
            "played",
            "way",
            "_before",
            (F.col("rating") + F.col("_step") * F.col("way")).alias("rating"),
            (F.col("left") - F.col("_step") * F.col("_pull")).alias("left"),
        ).checkpoint()
        lengths = moved.groupBy("league").agg(F.sum(F.col("left") ** 2).alias("_after"))
        if lengths.join(goal, "league").where("_after > goal").isEmpty():
            return moved.select("league.competition", "league.season", "team", "played", (F.col("rating") + AVERAGE).alias("rating"))
        state = moved.join(lengths, "league").select(
            "league",
            "team",
            "played",
            "rating",
            "left",
            (F.col("left") + ratio("_after", "_before") * F.col("way")).alias("way"),
        )
    raise ArithmeticError("ratings did not settle")


def _league(linked: Column) -> Column:
    return F.struct("league.competition", "league.season", linked.cast("bigint").alias("linked"))


def _split_by_links(pairs: DataFrame) -> DataFrame:
    """pairs with every set of linked teams as a league of its own."""
    teams = pairs.select("league", "team").distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()
    opponents = teams.select("league", F.col("team").alias("opponent"), F.col("node").alias("b"))
    links = pairs.join(teams, ["league", "team"]).join(opponents, ["league", "opponent"])
    sets = teams.join(connected_components(links.select(F.col("node").alias("a"), "b")), "node")
    return pairs.join(sets.select("league", "team", "component"), ["league", "team"]).select(
        _league(F.col("component")).alias("league"), "team", "opponent", "matches", "margin"
    )


def _large(pairs: DataFrame, teams_per_task: int) -> tuple[DataFrame, int]:
    """Leagues with more teams than one task solves, and the most teams that one of them has."""
    teams = pairs.select("league", "team").distinct().groupBy("league").agg(F.count("*").alias("teams"))
    large = teams.where(F.col("teams") > teams_per_task).checkpoint()
    return large, large.agg(F.max("teams")).first()[0] or 0


def team_ratings(stg_matches: DataFrame, teams_per_task: int = TEAMS_PER_TASK) -> DataFrame:
    """(competition, season, team, played, rating) for every team with a counted match."""
    pairs = meetings(stg_matches).withColumn("league", _league(F.lit(None))).checkpoint()
    large, most_teams = _large(pairs, teams_per_task)
    if not most_teams:
        return _ratings_by_task(pairs)
    split = _split_by_links(pairs.join(large, "league", "left_semi")).checkpoint()
    pairs = pairs.join(large, "league", "left_anti").unionByName(split)
    large, most_teams = _large(split, teams_per_task)
    if not most_teams:
        return _ratings_by_task(pairs)
    by_steps = _ratings_by_steps(split.join(large, "league", "left_semi").checkpoint(), most_teams)
    return _ratings_by_task(pairs.join(large, "league", "left_anti")).unionByName(by_steps)
