"""Compaction of the landing folder to the responses that a rebuild of the raw tables needs.

Every poll repeats a whole season, so most responses say nothing that others
don't. Needed are those with the first or the latest sighting of a match, or with
the winning row of a standings or scorers key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import merge
from touchline.plans import ingest
from touchline.session import checkpoint_root
from touchline.sources.landing import one_copy, read_feed

# Needed response ids that may be broadcast, about 50 MB.
BROADCAST_IDS = 1_000_000


class LandingsDiffer(RuntimeError):
    """The compacted responses rebuild other tables than all responses do."""


def _chosen(verdicts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The sightings and rows that loads of all responses would store, by endpoint."""
    chosen = {"matches": merge.first_and_latest_sightings(ingest.match_batch(verdicts["matches"]))}
    for endpoint, (_, key, values, _) in ingest.SNAPSHOTS.items():
        chosen[endpoint] = merge.latest_snapshot(ingest.snapshot_batch(verdicts[endpoint], endpoint), key, values)
    return chosen


def _fingerprint(rows: DataFrame) -> tuple:
    """A number of rows and a sum over their hashes, whatever their order."""
    text = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(text).cast("decimal(38,0)"))).first())


def compact(feed: DataFrame, folder: str) -> DataFrame:
    """Write the needed responses to a new folder, once each and unchanged, and return one row for each.

    needed_records counts the match ids or keys that a response is needed for.
    Raises LandingsDiffer if the two landings don't rebuild the same tables;
    the old one is only read.
    """
    spark = feed.sparkSession
    checkpoint_root(spark)
    verdicts = {endpoint: ingest.materialized_verdicts(feed, endpoint) for endpoint in schemas.ENDPOINTS}
    # Both the needed responses and the comparison below read the chosen rows.
    chosen = {endpoint: rows.checkpoint() for endpoint, rows in _chosen(verdicts).items()}
    both = F.array_distinct(F.array("first.response_id", "latest.response_id"))
    sightings = chosen["matches"].select(F.explode(both).alias("response_id"))
    uses = [sightings, *(chosen[endpoint].select("response_id") for endpoint in ingest.SNAPSHOTS)]
    needed = (
        reduce(DataFrame.union, uses)
        .groupBy("response_id")
        .agg(F.count("*").alias("needed_records"))
        .checkpoint()
    )
    # The bodies of all landings are shuffled only if the needed ids are too many to broadcast.
    wanted = F.broadcast(needed) if needed.count() <= BROADCAST_IDS else needed
    one_copy(feed).join(wanted, "response_id", "left_semi").select(*feed.columns).write.parquet(folder)
    written = read_feed(spark, folder)
    rebuilt = _chosen({endpoint: ingest.materialized_verdicts(written, endpoint) for endpoint in schemas.ENDPOINTS})
    differ = [name for name, rows in chosen.items() if _fingerprint(rows) != _fingerprint(rebuilt[name])]
    if differ:
        raise LandingsDiffer(", ".join(differ))
    responses = written.select("response_id", "endpoint", "competition_code", "fetched_at")
    return responses.join(needed, "response_id")
