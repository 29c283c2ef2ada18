"""Declared schemas for the landing table, the payload elements and the raw tables.

Nothing in the package infers a schema: every read names one of these, so a
new key in a feed or a partition folder that looks numeric cannot change a
column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One landed API response per row.
FEED_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("competition_code", T.StringType()),
        T.StructField("season_param", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

ENDPOINTS = ("matches", "standings", "scorers")

# The record array each endpoint's body carries.
RECORD_ARRAY = {"matches": "matches", "standings": "standings", "scorers": "scorers"}

# Keys an element must carry (absent, not null, is the fault), as dotted paths.
REQUIRED_KEYS = {
    "matches": (
        "id",
        "matchday",
        "status",
        "homeTeam.name",
        "awayTeam.name",
        "score.fullTime.home",
        "score.fullTime.away",
        "utcDate",
    ),
    "standings": (
        "team.name",
        "position",
        "playedGames",
        "won",
        "draw",
        "lost",
        "goalsFor",
        "goalsAgainst",
        "goalDifference",
        "points",
    ),
    "scorers": ("player.name", "team.name", "goals"),
}

# The element key that identifies a record and must not be null.
LOAD_KEY = {"matches": "id", "standings": "team.name", "scorers": "player.name"}


def _fields(*pairs: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(name, dtype) for name, dtype in pairs]


MATCH_COLUMNS = _fields(
    ("match_id", T.LongType()),
    ("competition", T.StringType()),
    ("season", T.StringType()),
    ("matchday", T.IntegerType()),
    ("status", T.StringType()),
    ("home_team", T.StringType()),
    ("away_team", T.StringType()),
    ("home_score", T.IntegerType()),
    ("away_score", T.IntegerType()),
    ("match_date", T.TimestampNTZType()),
)
STANDING_COLUMNS = _fields(
    ("competition", T.StringType()),
    ("season", T.StringType()),
    ("team", T.StringType()),
    ("position", T.IntegerType()),
    ("played", T.IntegerType()),
    ("won", T.IntegerType()),
    ("drawn", T.IntegerType()),
    ("lost", T.IntegerType()),
    ("goals_for", T.IntegerType()),
    ("goals_against", T.IntegerType()),
    ("goal_difference", T.IntegerType()),
    ("points", T.IntegerType()),
)
SCORER_COLUMNS = _fields(
    ("competition", T.StringType()),
    ("season", T.StringType()),
    ("player_name", T.StringType()),
    ("team", T.StringType()),
    ("goals", T.IntegerType()),
    ("assists", T.IntegerType()),
    ("penalties", T.IntegerType()),
)

_ID = T.StructField("id", T.LongType())
_INSERTED_AT = T.StructField("inserted_at", T.TimestampNTZType())

RAW_MATCHES = T.StructType([_ID, *MATCH_COLUMNS, _INSERTED_AT])
RAW_STANDINGS = T.StructType([_ID, *STANDING_COLUMNS, _INSERTED_AT])
RAW_SCORERS = T.StructType([_ID, *SCORER_COLUMNS, _INSERTED_AT])

RAW_TABLES = {
    "raw_matches": RAW_MATCHES,
    "raw_standings": RAW_STANDINGS,
    "raw_scorers": RAW_SCORERS,
}

# Natural keys of the raw tables.
MATCH_KEY = ("match_id",)
STANDING_KEY = ("competition", "season", "team")
SCORER_KEY = ("competition", "season", "player_name")

# Lineage columns the warehouse keeps beside each snapshot row: the response
# whose values the row holds. Incremental loads compare against them so that a
# late file cannot roll a row back.
LINEAGE = T.StructType(
    [
        T.StructField("source_fetched_at", T.TimestampNTZType()),
        T.StructField("source_response_id", T.LongType()),
    ]
)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
