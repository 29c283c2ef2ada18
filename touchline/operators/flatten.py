"""Flatten landed responses into raw-table rows, and judge whether each response may load.

A response loads whole or not at all. Every rule of that verdict looks at one
body only, so it is evaluated with array functions on the row that holds the
body, before any element is exploded and without grouping by response.

A load reads all elements of a response into typed structs in one pass. Whether a
NULL value was an absent key or a JSON null is asked of the VARIANT only where a
value came out NULL. Scores are null in every season under way, so they are first
taken out as VARIANT, in which a JSON null isn't NULL, and a second pass is rare.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.scalars import utc_instant
from touchline.sources.landing import first_table, is_absent, one_copy, scanned, typed_replies, vget

# Reasons a response may not load, after the transport ones, in the order tested.
LOAD_REASONS = ("missing_envelope", "missing_field", "null_key", "duplicate_key")

# Per endpoint: (column, payload path, type) of every element field loaded.
FIELDS = {
    "matches": (
        ("match_id", "id", "bigint"),
        ("matchday", "matchday", "int"),
        ("status", "status", "string"),
        ("home_team", "homeTeam.name", "string"),
        ("away_team", "awayTeam.name", "string"),
        ("home_score", "score.fullTime.home", "int"),
        ("away_score", "score.fullTime.away", "int"),
        ("utc_date", "utcDate", "string"),
    ),
    "standings": (
        ("team", "team.name", "string"),
        ("position", "position", "int"),
        ("played", "playedGames", "int"),
        ("won", "won", "int"),
        ("drawn", "draw", "int"),
        ("lost", "lost", "int"),
        ("goals_for", "goalsFor", "int"),
        ("goals_against", "goalsAgainst", "int"),
        ("goal_difference", "goalDifference", "int"),
        ("points", "points", "int"),
    ),
    "scorers": (
        ("player_name", "player.name", "string"),
        ("team", "team.name", "string"),
        ("goals", "goals", "int"),
        ("assists", "assists", "int"),
        ("penalties", "penalties", "int"),
    ),
}
KEY_COLUMN = {"matches": "match_id", "standings": "team", "scorers": "player_name"}
# Required keys that a normal reply leaves null: the scores of every match still to play.
OFTEN_NULL = ("score.fullTime.home", "score.fullTime.away")


def _elements(endpoint: str, records: Column) -> Column:
    """The loadable elements of a response: the first table for standings."""
    return first_table(records) if endpoint == "standings" else records


def _required(endpoint: str) -> list[tuple[str, str]]:
    required = set(schemas.REQUIRED_KEYS[endpoint])
    return [(name, path) for name, path, _ in FIELDS[endpoint] if path in required]


def typed_items(endpoint: str, elements: Column) -> Column:
    """array<struct>: each element's typed fields plus `_absent`, the dotted paths
    of required keys the element lacks, and `_null_key`, whether its load key is
    present but null."""
    fields = FIELDS[endpoint]
    key = KEY_COLUMN[endpoint]
    key_path = schemas.LOAD_KEY[endpoint]
    read = F.transform(
        elements,
        lambda e: F.struct(e.alias("_v"), *[vget(e, path, dtype).alias(name) for name, path, dtype in fields]),
    )

    def judged(x: Column) -> Column:
        absent = [
            F.when(x[name].isNull() & is_absent(x["_v"], path), F.lit(path))
            for name, path in _required(endpoint)
        ]
        null_key = x[key].isNull() & ~is_absent(x["_v"], key_path)
        return F.struct(
            *[x[name].alias(name) for name, _, _ in fields],
            F.filter(F.array(*absent), lambda p: p.isNotNull()).alias("_absent"),
            null_key.alias("_null_key"),
        )

    return F.transform(read, judged)


def _record_type(endpoint: str, leaves: dict[str, str]) -> str:
    """DDL of an element of the reply's record array that holds the given dotted paths with their types."""

    def struct(fields: dict[str, str]) -> str:
        inner: dict[str, dict[str, str]] = {}
        for path, dtype in fields.items():
            name, _, rest = path.partition(".")
            inner.setdefault(name, {})[rest] = dtype
        return "struct<" + ", ".join(f"`{name}`: {below.get('') or struct(below)}" for name, below in inner.items()) + ">"

    return f"struct<`table`: array<{struct(leaves)}>>" if endpoint == "standings" else struct(leaves)


def _typed_elements(endpoint: str, records: Column) -> Column:
    """As _elements, for records of a _record_type."""
    return F.get(records, 0)["table"] if endpoint == "standings" else records


def _at(element: Column, path: str) -> Column:
    for name in path.split("."):
        element = element[name]
    return element


def _lacks(endpoint: str, element: Column) -> Column:
    """Whether any required path of a typed element is NULL."""
    return reduce(or_, [_at(element, path).isNull() for _, path in _required(endpoint)])


def load_verdicts(feed: DataFrame, endpoint: str) -> DataFrame:
    """Every landed row of one endpoint, its typed items, and why it may not load.

    load_reason is NULL when the response loads. Checked in order: the
    transport rules, the envelope (competition.name and filters.season
    present; for snapshots the season also non-null), then the elements: a
    required key absent, a null team or player name, a name twice in one
    snapshot. A matches element with a null id does not block the response;
    the element is skipped later.

    Rows are not deduplicated; copies of one file get the same verdict.
    """
    leaves = {path: "variant" if path in OFTEN_NULL else dtype for _, path, dtype in FIELDS[endpoint]}
    rows = typed_replies(feed, endpoint, _record_type(endpoint, leaves))
    reply = F.col("reply")
    envelope_ok = ~is_absent(reply, "reply.competition.name") & ~is_absent(reply, "reply.filters.season")
    if endpoint != "matches":
        envelope_ok = envelope_ok & vget(reply, "reply.filters.season", "string").isNotNull()
    elements = _typed_elements(endpoint, F.col("records"))
    # Whether a NULL was an absent key is asked of the reply only where there is a NULL.
    present = _record_type(endpoint, {path: "variant" for _, path in _required(endpoint)})
    found = _typed_elements(endpoint, vget(reply, f"reply.{endpoint}", f"array<{present}>"))
    missing = F.when(F.exists(elements, lambda e: _lacks(endpoint, e)), F.exists(found, lambda e: _lacks(endpoint, e)))

    def typed(element: Column, path: str, dtype: str) -> Column:
        return vget(_at(element, path), "", dtype) if path in OFTEN_NULL else _at(element, path)

    staged = rows.select(
        "response_id",
        "endpoint",
        "competition_code",
        "page",
        "fetched_at",
        "landed_at",
        "reason",
        vget(reply, "reply.competition.name", "string").alias("competition"),
        vget(reply, "reply.filters.season", "string").alias("season"),
        F.when(reply.isNotNull(), envelope_ok).alias("_envelope_ok"),
        missing.alias("_missing"),
        F.transform(
            elements, lambda e: F.struct(*[typed(e, path, dtype).alias(name) for name, path, dtype in FIELDS[endpoint]])
        ).alias("items"),
    )
    reason = F.coalesce(
        F.col("reason"),
        F.when(~F.col("_envelope_ok"), F.lit("missing_envelope")),
        F.when(F.col("_missing"), F.lit("missing_field")),
    )
    if endpoint != "matches":
        # No key is absent by now, so a NULL name is one that the reply gives.
        names = F.transform("items", lambda x: x[KEY_COLUMN[endpoint]])
        reason = F.coalesce(
            reason,
            F.when(F.exists(names, lambda n: n.isNull()), F.lit("null_key")),
            F.when(F.size(F.array_distinct(names)) < F.size(names), F.lit("duplicate_key")),
        )
    return staged.withColumn("load_reason", reason).drop("reason", "_envelope_ok", "_missing")


def rejections_of(verdicts: DataFrame) -> DataFrame:
    """One row per response id that may not load, with its reason."""
    return (
        verdicts.where(F.col("load_reason").isNotNull())
        .select("response_id", "endpoint", "competition_code", F.col("load_reason").alias("reason"))
        .dropDuplicates(["response_id"])
    )


def _exploded(rows: DataFrame, endpoint: str, index_name: str) -> DataFrame:
    fields = [name for name, _, _ in FIELDS[endpoint]]
    out = rows.select(
        "response_id",
        "fetched_at",
        "competition",
        "season",
        F.posexplode_outer("items").alias(index_name, "x"),
    )
    # The outer explode and a filter on its output keep Spark from inferring a
    # filter on the items array that it would evaluate a second time.
    out = out.where(F.col(index_name).isNotNull())
    return out.select(
        "response_id", index_name, "fetched_at", "competition", "season",
        *[F.col("x")[f].alias(f) for f in fields],
    )


def match_rows(rows: DataFrame) -> DataFrame:
    """Raw matches columns for every item of the given responses (copies kept)."""
    out = _exploded(rows, "matches", "position")
    return out.select(
        "response_id",
        "position",
        "fetched_at",
        "match_id",
        "competition",
        "season",
        "matchday",
        "status",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        utc_instant(F.col("utc_date")).alias("match_date"),
    )


def standing_rows(rows: DataFrame) -> DataFrame:
    """Raw standings columns for every row of the first table (copies kept)."""
    return _exploded(rows, "standings", "position_in_table")


def scorer_rows(rows: DataFrame) -> DataFrame:
    """Raw scorers columns for every scorer item (copies kept)."""
    return _exploded(rows, "scorers", "position")


def _scanned_items(feed: DataFrame, endpoint: str) -> DataFrame:
    rows = scanned(one_copy(feed), endpoint, keep_unparsed=True)
    return rows.withColumn("items", typed_items(endpoint, _elements(endpoint, F.col("records"))))


def flatten_matches(feed: DataFrame) -> DataFrame:
    """One row per match element of every accepted matches response, each response once."""
    return match_rows(_scanned_items(feed, "matches"))


def flatten_standings(feed: DataFrame) -> DataFrame:
    """One row per team of the first table of every accepted standings response."""
    return standing_rows(_scanned_items(feed, "standings"))


def flatten_scorers(feed: DataFrame) -> DataFrame:
    """One row per scorer element of every accepted scorers response."""
    return scorer_rows(_scanned_items(feed, "scorers"))


def missing_required_fields(feed: DataFrame) -> DataFrame:
    """Elements of accepted responses that lack a required key or carry a null load key.

    Faulty elements are picked out inside each response's array before
    anything is exploded, so only the faults become rows.
    """
    parts = []
    problem_type = "array<struct<field:string,problem:string>>"
    for endpoint in schemas.ENDPOINTS:
        key_path = schemas.LOAD_KEY[endpoint]
        items = typed_items(endpoint, _elements(endpoint, F.col("records")))
        faults = F.filter(
            F.transform(
                items,
                lambda x, i: F.struct(
                    i.alias("position"),
                    F.concat(
                        F.transform(x["_absent"], lambda p: F.struct(p.alias("field"), F.lit("absent").alias("problem"))),
                        F.when(
                            x["_null_key"],
                            F.array(F.struct(F.lit(key_path).alias("field"), F.lit("null_key").alias("problem"))),
                        ).otherwise(F.array().cast(problem_type)),
                    ).alias("problems"),
                ),
            ),
            lambda y: F.size(y["problems"]) > 0,
        )
        rows = scanned(feed, endpoint, keep_unparsed=True).select(
            "response_id", "endpoint", F.explode_outer(faults).alias("f")
        ).where(F.col("f").isNotNull())
        exploded = rows.select(
            "response_id", "endpoint", F.col("f.position").alias("position"), F.explode("f.problems").alias("p")
        )
        parts.append(exploded.select("response_id", "endpoint", "position", "p.field", "p.problem"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.dropDuplicates(["response_id", "position", "field"])


def duplicate_payload_keys(feed: DataFrame) -> DataFrame:
    """Team or player names that occur more than once inside one accepted snapshot.

    Names are counted within each response's array, so that only repeated ones become rows.
    """
    parts = []
    for endpoint in ("standings", "scorers"):
        key_path = schemas.LOAD_KEY[endpoint]
        names = F.transform(_elements(endpoint, F.col("records")), lambda e: vget(e, key_path, "string"))
        rows = scanned(feed, endpoint, keep_unparsed=True).select("response_id", "endpoint", names.alias("names"))
        counted = F.transform(
            F.array_distinct("names"),
            lambda name: F.struct(
                name.alias("key_value"),
                F.size(F.filter("names", lambda other: other == name)).cast("bigint").alias("occurrences"),
            ),
        )
        repeated = F.explode_outer(F.filter(counted, lambda c: c["occurrences"] > 1))
        found = rows.select("response_id", "endpoint", repeated.alias("name")).where("name is not null")
        parts.append(found.select("response_id", "endpoint", "name.*"))
    return parts[0].unionByName(parts[1]).dropDuplicates(["response_id", "key_value"])
