"""Forecast of how each competition's current season ends, by playing its open matches many times.

Goals are Poisson numbers whose means come from what both teams scored and
conceded so far. A task plays the open matches of whole competitions and ranks
each final table at once, so that only sums over the runs leave it. A large
competition is dealt to several tasks, each of which plays it in a span of the
runs. There are at most SPANS of them, so the work grows in proportion to the
matches; a task needs some 200 bytes for each open match of its competition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.scalars import points_earned
from touchline.operators.form import finished

OPEN_STATUSES = ("SCHEDULED", "TIMED", "IN_PLAY", "PAUSED", "SUSPENDED", "POSTPONED")
# With 10,000 runs the error of a title chance has a standard deviation of at most 0.005.
RUNS = 10_000
SEED = 11
# Open matches whose results are drawn together, few enough for a processor's cache.
BLOCK = 1024
# Table rows times runs that one task ranks, unless the runs then make more than SPANS spans.
RANKED_AT_ONCE = 4_000_000
SPANS = 48
# Matches and teams times runs that a task holds at once, at some 20 bytes each.
HELD_AT_ONCE = 1_000_000
# A match's margins share out this many equal chances.
CHANCES = 2**15
# Goals of larger means are drawn one by one.
TABLED_MEAN = 30
# A place in a table as one number: points count this much, then goal difference decides.
POINT = 2**32

LEAGUE = ["competition", "season"]


def current_matches(matches: DataFrame) -> DataFrame:
    """(league, ...) matches of two different named teams in each competition's current season.

    That is the greatest season, as text, with a finished match. A NULL
    competition is one of its own.
    """
    named = matches.where("home_team <> away_team")
    seasons = finished(named).groupBy("competition").agg(F.max("season").alias("season")).where("season is not null")
    leagues = seasons.select(F.struct(*LEAGUE).alias("league"))
    return named.withColumn("league", F.struct(*LEAGUE)).join(leagues, "league", "left_semi")


def _side(team: str, scored: str, conceded: str) -> Column:
    def of_result(value: Column) -> Column:
        return F.when(F.col("open"), 0).otherwise(value).cast("bigint")

    return F.struct(
        F.col(team).alias("team"),
        of_result(F.col(scored)).alias("scored"),
        of_result(F.col(conceded)).alias("conceded"),
        of_result(points_earned(F.col(scored), F.col(conceded))).alias("points"),
        F.col("open").cast("bigint").alias("open_matches"),
        (~F.col("open")).cast("bigint").alias("results"),
    )


def team_records(counted: DataFrame) -> DataFrame:
    """One row per league and team: points so far, open matches, and goals scored and conceded per result.

    number is the team's own, and spans the number of tasks that share out the runs of its league.
    """
    sides = F.array(_side("home_team", "home_score", "away_score"), _side("away_team", "away_score", "home_score"))
    sums = ("scored", "conceded", "points", "open_matches", "results")
    teams = counted.select("league", F.inline(sides)).groupBy("league", "team").agg(*[F.sum(c).alias(c) for c in sums])
    overall = teams.groupBy("league").agg(
        F.try_divide(F.sum("scored"), F.sum("results")).alias("average"),
        F.count("*").alias("teams"),
    )
    return teams.join(overall, "league").select(
        "league",
        "team",
        "points",
        "open_matches",
        (F.col("scored") - F.col("conceded")).alias("goal_difference"),
        "average",
        F.coalesce(F.try_divide("scored", "results"), "average").alias("attack"),
        F.coalesce(F.try_divide("conceded", "results"), "average").alias("defence"),
        F.monotonically_increasing_id().alias("number"),
        F.least(F.ceil(F.col("teams") * RUNS / RANKED_AT_ONCE), F.lit(SPANS)).cast("int").alias("spans"),
    )


def _goal_chances(means: np.ndarray, most: int) -> np.ndarray:
    """Chances of 0 to `most` goals, one column for each mean."""
    chances = np.empty((most + 1, len(means)))
    chances[0] = np.exp(-means)
    for goals in range(1, most + 1):
        chances[goals] = chances[goals - 1] * means / goals
    return chances


class _Block:
    """Open matches whose margins are drawn together."""

    def __init__(self, draw: np.random.Generator, home_means: np.ndarray, away_means: np.ndarray):
        self.draw, self.means = draw, (home_means, away_means)
        highest = max(home_means.max(), away_means.max())
        self.limits = None
        if highest <= TABLED_MEAN:
            most = int(highest + 7 * highest**0.5 + 7)
            home, away = _goal_chances(home_means, most), _goal_chances(away_means, most)
            margins = np.zeros((2 * most + 1, len(home_means)))  # from -most to most
            for goals in range(most + 1):
                margins[goals : goals + most + 1] += home[goals] * away[::-1]
            # Rounded up or down at random, so that rare margins keep their chances.
            limits = np.floor(np.cumsum(margins, axis=0)[:-1] * CHANCES + draw.random(len(home_means))).astype(np.uint16)
            never = int((limits == 0).all(axis=1).sum())
            self.lowest = never - most
            self.limits = limits[never:][(limits[never:] < CHANCES).any(axis=1), :, None]

    def margins(self, runs: int) -> np.ndarray:
        """The home team's goals less the away team's, by match and run."""
        shape = len(self.means[0]), runs
        if self.limits is None:
            home, away = (self.draw.poisson(means[:, None], shape) for means in self.means)
            return home - away
        size = shape[0] * runs
        drawn = self.draw.integers(0, 2**64, size // 4 + 1, dtype=np.uint64).view(np.uint16)[:size].reshape(shape) % CHANCES
        found = np.full(shape, self.lowest, np.int8)
        for limit in self.limits:
            found += (drawn >= limit).view(np.int8)
        return found


def _place(tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of positions and number of first places of each team (column) over all runs (rows)."""
    teams = tables.shape[1]
    order = np.argsort(-tables, axis=1)
    ranked = np.take_along_axis(tables, order, axis=1)
    positions = np.ones(tables.shape, np.int64)
    positions[:, 1:] = np.where(ranked[:, 1:] != ranked[:, :-1], np.arange(2, teams + 1), 1)
    np.maximum.accumulate(positions, axis=1, out=positions)  # teams that tie share the first one's position
    return np.bincount(order.ravel(), positions.ravel(), teams), np.bincount(order[positions == 1], minlength=teams)


def _finish(rows: pd.DataFrame, block: int) -> pd.DataFrame:
    """Sums over a span of runs of a league: points, positions and titles of each team.

    Rows with an opponent are open matches, the others what each team has now.
    """
    span, spans = int(rows["span"].iloc[0]), int(rows["spans"].iloc[0])
    draw, runs = np.random.default_rng([SEED, span]), len(range(span, RUNS, spans))
    now = rows[rows["opponent"] < 0].sort_values("team")
    matches = rows[rows["opponent"] >= 0].sort_values("match_id")  # the same numbers if the task runs again
    teams = now["team"].to_numpy()
    sides = np.searchsorted(teams, np.concatenate([matches["team"], matches["opponent"]]))
    by_team = np.argsort(sides, kind="stable")
    playing, starts = np.unique(sides[by_team], return_index=True)
    means = matches["mean"].to_numpy(), matches["opponent_mean"].to_numpy()
    blocks = [_Block(draw, *(mean[at : at + block] for mean in means)) for at in range(0, len(matches), block)]
    final_points, positions, titles = (np.zeros(len(teams), np.int64) for _ in range(3))
    at_once = max(HELD_AT_ONCE // len(rows), 8)
    for first in range(0, runs, at_once):
        count = min(at_once, runs - first)
        points = np.repeat(now["points"].to_numpy()[:, None], count, axis=1)
        difference = np.repeat(now["goal_difference"].to_numpy()[:, None], count, axis=1)
        if blocks:
            margins = np.concatenate([b.margins(count) for b in blocks])
            margins = np.concatenate([margins, -margins])[by_team]
            earned = (margins > 0).view(np.int8) * np.int8(3) + (margins == 0).view(np.int8)
            points[playing] += np.add.reduceat(earned, starts, axis=0, dtype=np.int32)
            difference[playing] += np.add.reduceat(margins, starts, axis=0, dtype=np.int64)
        final_points += points.sum(axis=1)
        placed = _place(np.ascontiguousarray((points * POINT + difference).T))
        positions += placed[0].astype(np.int64)
        titles += placed[1]
    return pd.DataFrame({"number": teams, "runs": runs, "final_points": final_points, "positions": positions, "titles": titles})


def season_forecast(matches: DataFrame) -> DataFrame:
    """Expected points, expected position and chance of the title for every team of a current season.

    Teams that tie on points and goal difference share a position, also the
    first. A team without results is taken to score and concede the average.
    """
    is_open = F.col("status").isin(*OPEN_STATUSES)
    counted = (
        current_matches(matches)
        .withColumn("open", is_open)
        .where("open or (status = 'FINISHED' and home_score is not null and away_score is not null)")
        .checkpoint()
    )
    teams = team_records(counted).checkpoint()

    def rated(side: str) -> DataFrame:
        columns = ("number", "attack", "defence")
        return teams.select("league", F.col("team").alias(f"{side}_team"), *[F.col(c).alias(f"{side}_{c}") for c in columns])

    def mean(attack: str, defence: str) -> Column:
        return F.greatest(F.coalesce(F.try_divide(F.col(attack) * F.col(defence), F.col("average")), F.lit(0.0)), F.lit(0.0))

    # A league goes by the number of one of its teams.
    leagues = teams.groupBy("league").agg(
        F.min("number").alias("league_number"), F.first("average").alias("average"), F.first("spans").alias("spans")
    )
    none = F.lit(0).cast("bigint")
    to_play = (
        counted.where("open")
        .select("league", "match_id", "home_team", "away_team")
        .join(rated("home"), ["league", "home_team"])
        .join(rated("away"), ["league", "away_team"])
        .join(leagues, "league")
        .select(
            "league_number",
            "spans",
            F.col("home_number").alias("team"),
            F.col("away_number").alias("opponent"),
            "match_id",
            mean("home_attack", "away_defence").alias("mean"),
            mean("away_attack", "home_defence").alias("opponent_mean"),
            none.alias("points"),
            none.alias("goal_difference"),
        )
    )
    now = teams.join(leagues.select("league", "league_number"), "league").select(
        "league_number",
        "spans",
        F.col("number").alias("team"),
        F.lit(-1).cast("bigint").alias("opponent"),
        none.alias("match_id"),
        F.lit(0.0).alias("mean"),
        F.lit(0.0).alias("opponent_mean"),
        "points",
        "goal_difference",
    )
    block = BLOCK

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        return _finish(rows, block)

    # A few bytes cost much work here, so the tasks must not be merged by their size.
    tasks = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = to_play.unionByName(now).withColumn("span", F.explode(F.sequence(F.lit(0), F.col("spans") - 1)))
    finished_runs = dealt.repartition(tasks, "league_number", "span").groupBy("league_number", "span").applyInPandas(
        finish, "number bigint, runs bigint, final_points bigint, positions bigint, titles bigint"
    )
    forecast = finished_runs.groupBy("number").agg(
        *[(F.sum(total) / F.sum("runs")).alias(name) for total, name in (
            ("final_points", "expected_points"), ("positions", "expected_position"), ("titles", "title_chance")
        )]
    )
    return teams.join(forecast, "number").select(
        "league.*", "team", "points", "open_matches", "expected_points", "expected_position", "title_chance"
    )
