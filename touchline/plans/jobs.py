"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

tables_dir holds the landing table and the raw tables as Parquet, named
feed_responses.parquet, raw_matches.parquet, raw_standings.parquet and
raw_scorers.parquet. Jobs that load or publish write into a new warehouse
folder under the cluster's checkpoint folder and return what they wrote,
read back; the input folder is never written.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.operators import flatten as fl
from touchline.operators import (
    fields,
    forecast,
    form,
    history,
    merge,
    quality,
    ratings,
    results,
    scorers,
    staging,
    standings,
    syncs,
    team_names,
)
from touchline.plans import compaction, ingest, upkeep
from touchline.plans.refresh import refresh
from touchline.session import checkpoint_root, run_folder
from touchline.sources import landing
from touchline.sources.warehouse import Warehouse


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.read_feed(spark, f"{tables_dir}/feed_responses.parquet")


def read_raw(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_TABLES[table]).parquet(f"{tables_dir}/{table}.parquet")


def _stg_matches(spark, d):
    return staging.stg_matches(read_raw(spark, d, "raw_matches"))


def _stg_standings(spark, d):
    return staging.stg_standings(read_raw(spark, d, "raw_standings"))


def _stg_scorers(spark, d):
    return staging.stg_scorers(read_raw(spark, d, "raw_scorers"))


def _seeded_warehouse(spark: SparkSession, tables_dir: str, purpose: str, *seeded: str) -> Warehouse:
    """A new warehouse that holds the stored rows of the seeded tables, by default of all."""
    warehouse = Warehouse.new(spark, purpose)
    warehouse.create_tables({t: read_raw(spark, tables_dir, t) for t in seeded or schemas.RAW_TABLES})
    return warehouse


def models(spark: SparkSession, tables_dir: str, by_competition: bool = False) -> quality.Models:
    """The five checked models over the stored raw tables, computed lazily."""
    m, s, c = _stg_matches(spark, tables_dir), _stg_standings(spark, tables_dir), _stg_scorers(spark, tables_dir)
    if by_competition:
        return quality.Models(
            m, s, c,
            standings.mart_standings_by_competition(s),
            form.mart_team_form_by_competition(m),
            "mart_standings_by_competition",
            "mart_team_form_by_competition",
            ("competition", "team"),
        )
    return quality.Models(m, s, c, standings.mart_standings(s), form.mart_team_form(m))


# --- the scheduled run and loads ------------------------------------------------

def _refresh_report(spark: SparkSession, tables_dir: str, by_competition: bool) -> DataFrame:
    """The report that a scheduled run wrote before it ended, by success or by failed checks."""
    warehouse = _seeded_warehouse(spark, tables_dir, "refresh")
    with suppress(quality.QualityCheckFailed):
        refresh(spark, read_feed(spark, tables_dir), warehouse, by_competition=by_competition)
    return warehouse.model("quality_report")


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed feeds into a warehouse seeded with the stored raw tables,
    publish staging views and marts, and return the 23-check report that the run wrote."""
    return _refresh_report(spark, tables_dir, by_competition=False)


def refresh_by_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As daily_refresh, with both marts built per competition."""
    return _refresh_report(spark, tables_dir, by_competition=True)


def ingest_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_matches after inserting the first sighting of every unseen landed match id."""
    warehouse = _seeded_warehouse(spark, tables_dir, "ingest-matches", "raw_matches")
    ingest.load_matches(read_feed(spark, tables_dir), warehouse)
    return warehouse.raw("raw_matches")


def ingest_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_standings after upserting the latest landed row of every key."""
    warehouse = _seeded_warehouse(spark, tables_dir, "ingest-standings", "raw_standings")
    ingest.load_standings(read_feed(spark, tables_dir), warehouse)
    return warehouse.raw("raw_standings")


def ingest_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_scorers after upserting the latest landed row of every player key."""
    warehouse = _seeded_warehouse(spark, tables_dir, "ingest-scorers", "raw_scorers")
    ingest.load_scorers(read_feed(spark, tables_dir), warehouse)
    return warehouse.raw("raw_scorers")


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the loads of the three feeds into the stored raw tables did, one row per load."""
    warehouse, feed = _seeded_warehouse(spark, tables_dir, "ingest-report"), read_feed(spark, tables_dir)
    reports = [load(feed, warehouse) for load in (ingest.load_matches, ingest.load_standings, ingest.load_scorers)]
    return spark.createDataFrame(
        [(r.endpoint, r.inserted, r.skipped, r.updated, r.rejected_count()) for r in reports],
        "endpoint string, inserted bigint, skipped bigint, updated bigint, rejected bigint",
    )


def incremental_team_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored per-competition form mart that a load of the landed matches changes."""
    warehouse = _seeded_warehouse(spark, tables_dir, "team-form", "raw_matches")
    upkeep.build_team_form(warehouse)
    return upkeep.load_and_update_team_form(read_feed(spark, tables_dir), warehouse)


def append_matches_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_matches after a load whose conflicts take the latest landed state."""
    warehouse = _seeded_warehouse(spark, tables_dir, "append-matches-update", "raw_matches")
    ingest.load_matches(read_feed(spark, tables_dir), warehouse, on_conflict="update")
    return warehouse.raw("raw_matches").drop("id")


_MATCH_OUT = [f.name for f in schemas.MATCH_COLUMNS]


def replay_matches_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A matches table rebuilt from the landing table alone: first sighting per id."""
    return merge.first_sightings(ingest.match_batch(read_feed(spark, tables_dir))).select(*_MATCH_OUT)


def append_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that an insert-if-absent load appends to raw_matches: first sightings of ids not stored."""
    warehouse = _seeded_warehouse(spark, tables_dir, "append-matches", "raw_matches")
    return ingest.load_matches(read_feed(spark, tables_dir), warehouse).written.select(*_MATCH_OUT)


def _upsert(spark: SparkSession, tables_dir: str, endpoint: str) -> DataFrame:
    table, _, values, _ = ingest.SNAPSHOTS[endpoint]
    warehouse = _seeded_warehouse(spark, tables_dir, f"upsert-{endpoint}", table)
    return ingest.load_snapshot(read_feed(spark, tables_dir), warehouse, endpoint).written.select(*values, "action")


def upsert_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that a standings upsert writes to the seasons it touches, each marked insert or update."""
    return _upsert(spark, tables_dir, "standings")


def upsert_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that a scorers upsert writes to the seasons it touches, each marked insert or update."""
    return _upsert(spark, tables_dir, "scorers")


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, skipped, updated and rejected records per endpoint for a full load."""
    return ingest.load_counts(
        read_feed(spark, tables_dir),
        read_raw(spark, tables_dir, "raw_matches"),
        read_raw(spark, tables_dir, "raw_standings"),
        read_raw(spark, tables_dir, "raw_scorers"),
    )


def stale_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored matches frozen before their result although a later sighting is FINISHED."""
    rows = ingest.match_batch(read_feed(spark, tables_dir))
    return merge.stale_fixtures(rows, read_raw(spark, tables_dir, "raw_matches"))


# --- the landing table ------------------------------------------------------------

def scan_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.scan_matches(read_feed(spark, tables_dir))


def scan_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.scan_standings(read_feed(spark, tables_dir))


def scan_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.scan_scorers(read_feed(spark, tables_dir))


def rejected_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that can't load, as a run wrote them before it failed for having any."""
    rejected = landing.rejected_payloads(read_feed(spark, tables_dir))
    written = Warehouse.new(spark, "rejected").replace("rejected_payloads", rejected)
    with suppress(landing.ResponsesRejected):
        landing.enforce_accepted(written)
    return written


def payload_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.payload_counts(read_feed(spark, tables_dir))


def empty_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.empty_snapshots(read_feed(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return landing.late_landings(read_feed(spark, tables_dir))


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the landed responses with its types, how often and when it was seen."""
    return fields.payload_fields(read_feed(spark, tables_dir))


def missed_syncs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which no loadable response of a competition and endpoint was fetched."""
    checkpoint_root(spark)
    feed = read_feed(spark, tables_dir)
    columns = ("competition_code", "endpoint", "fetched_at", "response_id", "load_reason")
    verdicts = [fl.load_verdicts(feed, endpoint).select(*columns) for endpoint in schemas.ENDPOINTS]
    return syncs.missed_syncs(verdicts[0].unionByName(verdicts[1]).unionByName(verdicts[2]))


def standings_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that a team's standings went through in the landed snapshots."""
    checkpoint_root(spark)
    return history.standings_history(ingest.snapshot_batch(read_feed(spark, tables_dir), "standings"))


def compact_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed responses that a rebuild of the raw tables needs, after writing them to a folder of their own."""
    return compaction.compact(read_feed(spark, tables_dir), run_folder(spark, "compacted-landing"))


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.duplicate_landings(read_feed(spark, tables_dir))


def flatten_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.flatten_matches(read_feed(spark, tables_dir))


def flatten_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.flatten_standings(read_feed(spark, tables_dir))


def flatten_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.flatten_scorers(read_feed(spark, tables_dir))


def missing_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.missing_required_fields(read_feed(spark, tables_dir))


def duplicate_payload_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.duplicate_payload_keys(read_feed(spark, tables_dir))


# --- staging views and marts ------------------------------------------------------

def stg_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stg_matches(spark, tables_dir)


def stg_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stg_standings(spark, tables_dir)


def stg_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stg_scorers(spark, tables_dir)


def current_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.current_standings(_stg_standings(spark, tables_dir))


def current_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form.current_results(_stg_matches(spark, tables_dir))


def current_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.current_seasons(_stg_standings(spark, tables_dir), _stg_matches(spark, tables_dir))


def standings_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.standings_rates(_stg_standings(spark, tables_dir))


def league_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standings.league_rank(standings.current_standings(_stg_standings(spark, tables_dir)))


def mart_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse.new(spark, "marts").replace("mart_standings", standings.mart_standings(_stg_standings(spark, tables_dir)))


def mart_standings_by_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse.new(spark, "marts").replace("mart_standings_by_competition", standings.mart_standings_by_competition(_stg_standings(spark, tables_dir)))


def _team_matches(spark, d):
    return form.team_matches(form.current_results(_stg_matches(spark, d)))


def team_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _team_matches(spark, tables_dir)


def match_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form.match_recency(_team_matches(spark, tables_dir))


def last_five_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form.last_matches(_team_matches(spark, tables_dir))


def season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form.season_totals(_team_matches(spark, tables_dir))


def home_away_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form.home_away_split(_team_matches(spark, tables_dir))


def recent_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form.recent_form(form.last_matches(_team_matches(spark, tables_dir)))


def form_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form.form_string(form.last_matches(_team_matches(spark, tables_dir)))


def mart_team_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse.new(spark, "marts").replace("mart_team_form", form.mart_team_form(_stg_matches(spark, tables_dir)))


def mart_team_form_by_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse.new(spark, "marts").replace("mart_team_form_by_competition", form.mart_team_form_by_competition(_stg_matches(spark, tables_dir)))


def league_tables_from_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.league_tables_from_results(_stg_matches(spark, tables_dir))


def tables_by_matchday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.tables_by_matchday(_stg_matches(spark, tables_dir))


def team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's strength by goal margins and opponents, per competition and season."""
    checkpoint_root(spark)
    return ratings.team_ratings(_stg_matches(spark, tables_dir))


def season_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each competition's current season will end, once stored matches have their latest landed state."""
    return forecast.season_forecast(append_matches_update(spark, tables_dir))


def mart_top_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-scorer mart, written in full and read back."""
    mart = scorers.mart_top_scorers(_stg_scorers(spark, tables_dir), _stg_standings(spark, tables_dir))
    return Warehouse.new(spark, "top-scorers").replace("mart_top_scorers", mart)


def team_name_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return team_names.team_name_map(*[read_raw(spark, tables_dir, table) for table in schemas.RAW_TABLES])


def standings_vs_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.standings_vs_results(_stg_standings(spark, tables_dir), _stg_matches(spark, tables_dir))


# --- data-quality checks ------------------------------------------------------------

def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(models(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(models(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(_stg_matches(spark, tables_dir))


def check_finished_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_finished_scores(_stg_matches(spark, tables_dir))


def check_self_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_self_play(_stg_matches(spark, tables_dir))


def check_goal_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_goal_difference(_stg_standings(spark, tables_dir))


def check_games_add_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_games_add_up(_stg_standings(spark, tables_dir))


def check_points_formula(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_points_formula(_stg_standings(spark, tables_dir))


def check_penalties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_penalties(_stg_scorers(spark, tables_dir))


def check_points_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_points_per_game(standings.mart_standings(_stg_standings(spark, tables_dir)))


def check_standings_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_standings_grain(_stg_standings(spark, tables_dir))


def check_scorers_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_scorers_grain(_stg_scorers(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of all checks, as a run wrote it before it failed for any violation."""
    warehouse, checked = Warehouse.new(spark, "quality"), models(spark, tables_dir)
    # Several checks read each mart, which is computed once for all of them.
    checked = replace(
        checked,
        mart_standings=warehouse.replace("mart_standings", checked.mart_standings),
        mart_team_form=warehouse.replace("mart_team_form", checked.mart_team_form),
    )
    report = warehouse.replace("quality_report", quality.quality_report(checked))
    with suppress(quality.QualityCheckFailed):
        quality.enforce(report)
    return report
