"""Upkeep of the stored team form mart by the changes that a load of matches brings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import form, staging
from touchline.operators.ranking import null_safe_on
from touchline.plans.ingest import load_matches
from touchline.sources.warehouse import Warehouse

MART = "mart_team_form_by_competition"
KEY = ("competition", "team")


def build_team_form(warehouse: Warehouse) -> DataFrame:
    """Build the mart in full from the stored matches."""
    return warehouse.replace(MART, form.mart_team_form_by_competition(staging.stg_matches(warehouse.raw("raw_matches"))))


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that are new ('insert'), gone ('delete') or different ('update') after, by competition and team.

    NULL equals NULL. Deleted rows show what they were.
    """
    values = [name for name in after.columns if name not in KEY]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*[F.col(c).alias(f"{name}_{c}") for c in KEY], F.struct(*rows.columns).alias(name))

    old, new = side(before.select(*after.columns), "old"), side(after, "new")
    same = F.lit(True)
    for column in KEY:
        same &= F.col(f"old_{column}").eqNullSafe(F.col(f"new_{column}"))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    changed = old.join(new, same, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    rows = changed.select(action.alias("action"), F.coalesce("new", "old").alias("row"))
    return rows.select(*[f"row.{c}" for c in KEY], "action", *[f"row.{c}" for c in values])


def load_and_update_team_form(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load landed matches with their latest state, bring the stored mart up to date, return its changes.

    Only competitions that the load touched are computed again. The mart is
    switched in one step. If a run stops between storing the matches and
    switching the mart, the next run over the same landed files catches up.
    """
    report = load_matches(feed, warehouse, on_conflict="update")
    touched = report.competitions
    stored, matches = warehouse.model(MART), staging.stg_matches(warehouse.raw("raw_matches"))

    def in_touched(rows: DataFrame) -> DataFrame:
        return rows.join(touched, null_safe_on(rows, touched, ["competition"]), "left_semi")

    after = form.mart_team_form_by_competition(in_touched(matches))
    changes = mart_changes(in_touched(stored), after).checkpoint()
    if not changes.isEmpty():
        kept = stored.join(changes, null_safe_on(stored, changes, KEY), "left_anti")
        warehouse.replace(MART, kept.unionByName(changes.where("action <> 'delete'").drop("action")))
    return changes
