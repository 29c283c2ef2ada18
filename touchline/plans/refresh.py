"""The scheduled refresh: load the landed feeds, rebuild the models, run the checks.

One Spark application does all of it. Only the loads, the two mart writes and
the report are actions; the staging views stay lazy projections that every
reader folds into its own plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from touchline.operators import form, quality, staging, standings
from touchline.plans.ingest import LoadReport, load_matches, load_scorers, load_standings
from touchline.sources.warehouse import Warehouse


@dataclass
class RefreshResult:
    report: DataFrame
    loads: list[LoadReport]


def publish_models(
    spark: SparkSession, warehouse: Warehouse, by_competition: bool = False
) -> quality.Models:
    """Register the staging views and replace both marts; return the models as published."""
    stg_matches = staging.stg_matches(warehouse.raw("raw_matches"))
    stg_standings = staging.stg_standings(warehouse.raw("raw_standings"))
    stg_scorers = staging.stg_scorers(warehouse.raw("raw_scorers"))
    stg_matches.createOrReplaceTempView("stg_matches")
    stg_standings.createOrReplaceTempView("stg_standings")
    stg_scorers.createOrReplaceTempView("stg_scorers")
    if by_competition:
        names = ("mart_standings_by_competition", "mart_team_form_by_competition")
        marts = (
            standings.mart_standings_by_competition(stg_standings),
            form.mart_team_form_by_competition(stg_matches),
        )
        key = ("competition", "team")
    else:
        names = ("mart_standings", "mart_team_form")
        marts = (standings.mart_standings(stg_standings), form.mart_team_form(stg_matches))
        key = ("team",)
    published = [warehouse.replace(name, mart) for name, mart in zip(names, marts)]
    for name, mart in zip(names, published):
        mart.createOrReplaceTempView(name)
    return quality.Models(
        stg_matches,
        stg_standings,
        stg_scorers,
        published[0],
        published[1],
        mart_standings_name=names[0],
        mart_team_form_name=names[1],
        mart_key=key,
    )


def refresh(
    spark: SparkSession,
    feed: DataFrame,
    warehouse: Warehouse,
    by_competition: bool = False,
    fail_on_violation: bool = True,
    seed: dict[str, DataFrame] | None = None,
    loaded_at: Column | None = None,
) -> RefreshResult:
    """Create absent raw tables, load the three feeds, publish the models, check them.

    The checks run after publishing, as a scheduled run does; with
    fail_on_violation any failing check then raises QualityCheckFailed. A
    rerun over the same landed files writes the same tables.
    """
    warehouse.create_tables(seed)
    loads = [
        load_matches(feed, warehouse, loaded_at=loaded_at),
        load_standings(feed, warehouse, loaded_at=loaded_at),
        load_scorers(feed, warehouse, loaded_at=loaded_at),
    ]
    models = publish_models(spark, warehouse, by_competition)
    report = warehouse.replace("quality_report", quality.quality_report(models))
    if fail_on_violation:
        quality.enforce(report)
    return RefreshResult(report, loads)
