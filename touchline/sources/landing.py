"""The landing table: API responses as they were received, one row per landed file.

A response body is parsed once into a VARIANT; acceptance flags, record arrays
and typed values are all read from that one parse. Every rule here is
row-local (array higher-order functions over one body), so classifying and
scanning responses needs no shuffle. A file landed twice arrives as identical
rows; views that promise each response once find the copies by a census of ids
before any body is parsed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.overtaking import count_overtakers
from touchline.session import checkpoint_root

# Reasons a reply fails at transport level, in the order they are tested.
TRANSPORT_REASONS = ("http_status", "not_json", "missing_array", "empty_standings")

# Repeated response ids that a census may broadcast, at most about 200 MB with their rows' places.
BROADCAST_COPIES = 1_000_000

_JSON_OBJECT_START = r"^[ \t\n\r]*\{"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed responses (Parquet) with the declared landing schema."""
    return spark.read.schema(schemas.FEED_RESPONSES).parquet(path)


def one_copy(feed: DataFrame) -> DataFrame:
    """The landed rows without further copies of a response.

    Only ids and the places of rows are compared: of a repeated id the row that
    comes first in the files stays. Bodies are shuffled only if the repeated ids
    are too many to broadcast, or if feed isn't read from Parquet files, whose rows
    have a known place.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    try:
        placed = feed.select("*", place.alias("_place"))
    except AnalysisException:
        return feed.dropDuplicates(["response_id"])
    checkpoint_root(feed.sparkSession)
    census = placed.groupBy("response_id").agg(F.min("_place").alias("_first"), F.count("*").alias("_copies"))
    repeated = census.where("_copies > 1").select(F.col("response_id").alias("_repeated"), "_first").checkpoint()
    if repeated.count() <= BROADCAST_COPIES:
        repeated = F.broadcast(repeated)
    first = F.col("_first").isNull() | (F.col("_place") == F.col("_first"))
    return placed.join(repeated, F.col("response_id") == F.col("_repeated"), "left").where(first).select(*feed.columns)


def vget(value: Column, path: str, dtype: str) -> Column:
    """Typed value at a dotted path of a VARIANT; NULL when absent, null or mistyped."""
    return F.try_variant_get(value, f"$.{path}" if path else "$", dtype)


def is_absent(value: Column, path: str) -> Column:
    """True when the dotted path does not exist; a JSON null there is present."""
    return F.variant_get(value, f"$.{path}", "variant").isNull()


def _record_array(endpoint: Column, doc: Column) -> Column:
    arrays = F.when(endpoint == "matches", vget(doc, "matches", "array<variant>"))
    arrays = arrays.when(endpoint == "standings", vget(doc, "standings", "array<variant>"))
    return arrays.when(endpoint == "scorers", vget(doc, "scorers", "array<variant>"))


def _wrapped() -> Column:
    """VARIANT {"reply": body} of a 200 reply that is one JSON object, else NULL."""
    # Inside another object, text after the reply's closing brace is an error.
    wrapped = F.try_parse_json(F.concat(F.lit('{"reply":'), F.col("body"), F.lit("}")))
    return F.when((F.col("http_status") == 200) & F.col("body").rlike(_JSON_OBJECT_START), wrapped)


def _transport_reason(doc: Column, records: Column) -> Column:
    """First failed rule of TRANSPORT_REASONS, NULL when the reply passes."""
    first_table_empty = F.col("endpoint") == "standings"
    return (
        F.when((F.col("http_status") != 200) | F.col("http_status").isNull(), F.lit("http_status"))
        .when(doc.isNull(), F.lit("not_json"))
        .when(records.isNull(), F.lit("missing_array"))
        .when(first_table_empty & (F.size(records) == 0), F.lit("empty_standings"))
    )


def parsed(feed: DataFrame) -> DataFrame:
    """Add the parsed body and its transport-level verdict to each landed row.

    doc      VARIANT of a 200 reply that is one JSON object, else NULL
    records  the endpoint's record array as array<variant>, else NULL
    reason   first failed rule of TRANSPORT_REASONS, NULL when the reply passes
    """
    out = feed.withColumn("doc", F.variant_get(_wrapped(), "$.reply", "variant")).withColumn(
        "records", _record_array(F.col("endpoint"), F.col("doc"))
    )
    return out.withColumn("reason", _transport_reason(F.col("doc"), F.col("records")))


def typed_replies(feed: DataFrame, endpoint: str, record: str) -> DataFrame:
    """As parsed, for the rows of one endpoint, with records read as array<record> in one pass.

    record is a struct type in DDL whose fields are named like the JSON keys. A
    value that is absent, null or mistyped is NULL, as with vget. reply holds the
    body under the key "reply", since taking it out would copy the whole body.
    """
    rows = feed.where(F.col("endpoint") == endpoint).withColumn("reply", _wrapped())
    rows = rows.withColumn("records", vget(F.col("reply"), f"reply.{endpoint}", f"array<{record}>"))
    return rows.withColumn("reason", _transport_reason(F.col("reply"), F.col("records")))


def scanned(feed: DataFrame, endpoint: str, keep_unparsed: bool = False) -> DataFrame:
    """Rows of one endpoint whose reply is a JSON object carrying the record array.

    Not deduplicated: copies of a landed file stay as identical rows, which the
    key-level steps downstream absorb without a separate shuffle of bodies.
    Adds the envelope: competition, season (JSON number or text, as text) and
    whether each envelope key is present at all.

    With keep_unparsed, rows that fail are kept with NULL records, for callers
    that explode the records anyway: a filter on a parsed column would be
    pushed below the parse and evaluate it again.
    """
    rows = parsed(feed.where(F.col("endpoint") == endpoint))
    if not keep_unparsed:
        rows = rows.where(F.col("doc").isNotNull() & F.col("records").isNotNull())
    return rows.select(
        "response_id",
        "endpoint",
        "competition_code",
        "page",
        "fetched_at",
        "landed_at",
        "doc",
        "records",
        "reason",
        vget(F.col("doc"), "competition.name", "string").alias("competition"),
        vget(F.col("doc"), "filters.season", "string").alias("season"),
        (~is_absent(F.col("doc"), "competition.name")).alias("has_competition"),
        (~is_absent(F.col("doc"), "filters.season")).alias("has_season"),
    )


def rejected_payloads(feed: DataFrame) -> DataFrame:
    """Responses that fail a transport rule, one row per response id, with the first reason."""
    rows = parsed(feed).where(F.col("reason").isNotNull())
    return rows.select(
        "response_id", "endpoint", "competition_code", "http_status", "reason"
    ).dropDuplicates(["response_id"])


class ResponsesRejected(RuntimeError):
    """Some landed responses can't be loaded."""


def enforce_accepted(rejected: DataFrame) -> None:
    """Raise ResponsesRejected, with the number of responses per reason, if there are any."""
    counts = rejected.groupBy("reason").count().orderBy("reason").collect()  # a handful of reasons
    if counts:
        raise ResponsesRejected(", ".join(f"{row['reason']}: {row['count']}" for row in counts))


def _match_struct(e: Column) -> Column:
    return F.struct(
        vget(e, "id", "bigint").alias("id"),
        vget(e, "matchday", "int").alias("matchday"),
        vget(e, "status", "string").alias("status"),
        vget(e, "homeTeam.name", "string").alias("home_team"),
        vget(e, "awayTeam.name", "string").alias("away_team"),
        vget(e, "score.fullTime.home", "int").alias("home_score"),
        vget(e, "score.fullTime.away", "int").alias("away_score"),
        vget(e, "utcDate", "string").alias("utc_date"),
    )


def _standing_row_struct(e: Column) -> Column:
    return F.struct(
        vget(e, "team.name", "string").alias("team"),
        vget(e, "position", "int").alias("position"),
        vget(e, "playedGames", "int").alias("played"),
        vget(e, "won", "int").alias("won"),
        vget(e, "draw", "int").alias("drawn"),
        vget(e, "lost", "int").alias("lost"),
        vget(e, "goalsFor", "int").alias("goals_for"),
        vget(e, "goalsAgainst", "int").alias("goals_against"),
        vget(e, "goalDifference", "int").alias("goal_difference"),
        vget(e, "points", "int").alias("points"),
    )


def _standing_table_struct(t: Column) -> Column:
    return F.struct(
        vget(t, "type", "string").alias("type"),
        vget(t, "group", "string").alias("group"),
        F.transform(vget(t, "table", "array<variant>"), _standing_row_struct).alias(
            "table"
        ),
    )


def _scorer_struct(e: Column) -> Column:
    return F.struct(
        vget(e, "player.name", "string").alias("player_name"),
        vget(e, "team.name", "string").alias("team"),
        vget(e, "goals", "int").alias("goals"),
        vget(e, "assists", "int").alias("assists"),
        vget(e, "penalties", "int").alias("penalties"),
    )


def _scan(feed: DataFrame, endpoint: str, column: str, element) -> DataFrame:
    rows = scanned(one_copy(feed), endpoint, keep_unparsed=True)
    typed = F.struct(
        "response_id", "fetched_at", "competition", "season", F.transform("records", element).alias(column)
    )
    # A filter on the exploded row, unlike one on the records, doesn't parse the body again.
    accepted = F.explode_outer(F.array(F.when(F.col("records").isNotNull(), typed)))
    return rows.select(accepted.alias("row")).where("row is not null").select("row.*")


def scan_matches(feed: DataFrame) -> DataFrame:
    """Typed nested matches responses, one row per accepted response id."""
    return _scan(feed, "matches", "matches", _match_struct)


def scan_standings(feed: DataFrame) -> DataFrame:
    """Typed nested standings responses with every table kept, one row per response id."""
    return _scan(feed, "standings", "standings", _standing_table_struct)


def scan_scorers(feed: DataFrame) -> DataFrame:
    """Typed nested scorers responses, one row per accepted response id."""
    return _scan(feed, "scorers", "scorers", _scorer_struct)


def first_table(records: Column) -> Column:
    """Rows of the first standings table as array<variant>; NULL when there is none."""
    return vget(F.get(records, 0), "table", "array<variant>")


def record_count(endpoint: Column, records: Column) -> Column:
    """Records a response carries: matches or scorers, or rows of the first standings table."""
    standings = F.coalesce(F.size(first_table(records)), F.lit(0))
    return F.when(endpoint == "standings", standings).otherwise(F.size(records))


def payload_counts(feed: DataFrame) -> DataFrame:
    """Number of records in each accepted response, one row per response id."""
    parts = [
        scanned(feed, endpoint).select(
            "response_id",
            "endpoint",
            "competition_code",
            "fetched_at",
            record_count(F.col("endpoint"), F.col("records")).cast("bigint").alias("records"),
        )
        for endpoint in schemas.ENDPOINTS
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.dropDuplicates(["response_id"])


def empty_snapshots(feed: DataFrame) -> DataFrame:
    """Accepted standings or scorers responses without records: loads must skip them."""
    standings = scanned(feed, "standings").where(
        (F.size("records") > 0) & (F.size(first_table(F.col("records"))) == 0)
    )
    scorers = scanned(feed, "scorers").where(F.size("records") == 0)
    cols = ["response_id", "endpoint", "competition_code", "fetched_at"]
    out = standings.select(*cols).unionByName(scorers.select(*cols))
    return out.dropDuplicates(["response_id"])


def duplicate_landings(feed: DataFrame) -> DataFrame:
    """Response ids landed in more than one row, with the number of copies."""
    counts = feed.groupBy("response_id").agg(
        F.first("endpoint").alias("endpoint"),
        F.first("competition_code").alias("competition_code"),
        F.count(F.lit(1)).alias("copies"),
    )
    return counts.where(F.col("copies") > 1)


def late_landings(feed: DataFrame) -> DataFrame:
    """Responses that landed after a later fetch of the same endpoint, competition and page.

    newer_landed counts the responses with a later fetch that had landed before.
    They are counted in sorted runs, so a heavily polled competition costs time
    in proportion to its responses, however late they are.
    """
    columns = ["response_id", "endpoint", "competition_code", "page", "fetched_at", "landed_at"]
    responses = feed.select(*columns).dropDuplicates(["response_id"])
    late = count_overtakers(
        responses, ["endpoint", "competition_code", "page"], "response_id", "fetched_at", "landed_at", "newer_landed"
    )
    return late.select(*columns, "newer_landed")


# DuckDB reference SQL over the landing table, registered as feed_responses.
DUPLICATE_LANDINGS_SQL = """
SELECT response_id, any_value(endpoint) AS endpoint, any_value(competition_code) AS competition_code,
       count(*) AS copies
FROM feed_responses GROUP BY response_id HAVING count(*) > 1
"""

LATE_LANDINGS_SQL = """
WITH r AS (SELECT DISTINCT response_id, endpoint, competition_code, page, fetched_at, landed_at
           FROM feed_responses)
SELECT a.response_id, a.endpoint, a.competition_code, a.page, a.fetched_at, a.landed_at,
       count(*) AS newer_landed
FROM r a JOIN r b
  ON a.endpoint = b.endpoint AND a.competition_code = b.competition_code AND a.page = b.page
 AND b.fetched_at > a.fetched_at AND b.landed_at < a.landed_at
GROUP BY a.response_id, a.endpoint, a.competition_code, a.page, a.fetched_at, a.landed_at
"""

REJECTED_PAYLOADS_SQL = """
WITH r AS (SELECT DISTINCT response_id, endpoint, competition_code, http_status, body
           FROM feed_responses),
j AS (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc FROM r),
t AS (SELECT *, json_type(doc) AS doc_type, json_type(doc, '$.' || endpoint) AS array_type FROM j),
v AS (
    SELECT *, CASE
        WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
        WHEN doc IS NULL OR doc_type <> 'OBJECT' THEN 'not_json'
        WHEN array_type IS NULL OR array_type <> 'ARRAY' THEN 'missing_array'
        WHEN endpoint = 'standings' AND json_array_length(doc, '$.standings') = 0 THEN 'empty_standings'
    END AS reason
    FROM t
)
SELECT response_id, endpoint, competition_code, http_status, reason FROM v WHERE reason IS NOT NULL
"""
