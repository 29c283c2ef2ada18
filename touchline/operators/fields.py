"""The fields that landed responses carry, at any depth, to notice when a provider changes its format."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.landing import one_copy

JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def fields_of(body: str | None) -> list[tuple[str, str, int]]:
    """(path, JSON type, number of values) for all values inside a JSON object; empty for any other text.

    Values are counted path by path, so that the many elements of an array cost
    one step for each of their fields.
    """
    try:
        # Numbers are only counted, so they may be longer than Python reads as integers.
        doc = json.loads(body or "", parse_int=float, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return []
    found, level = Counter(), {None: [doc]} if isinstance(doc, dict) else {}
    while level:
        deeper: dict[str, list] = {}
        for path, values in level.items():
            for value in values:
                if type(value) is dict:
                    for name, child in value.items():
                        deeper.setdefault(name if path is None else f"{path}.{name}", []).append(child)
                elif type(value) is list and value:
                    deeper.setdefault(f"{path}[]", []).extend(value)
        for path, values in deeper.items():
            for kind, n in Counter(map(type, values)).items():
                found[path, JSON_TYPES[kind]] += n
        level = deeper
    # A name may hold half of a surrogate pair, which no column can.
    return [(path.encode("utf-8", "replace").decode(), kind, n) for (path, kind), n in found.items()]


def payload_fields(feed: DataFrame) -> DataFrame:
    """One row per endpoint, path and JSON type, with how often, in how many responses and when it was seen.

    Replies with status 200 count whose body is one JSON object, whether or not
    a load accepts them, and each response once. Bodies stay where they are
    read; only their counts are shuffled.
    """
    fields = F.udf(fields_of, "array<struct<path: string, json_type: string, n: bigint>>", useArrow=True)
    seen = one_copy(feed).where("http_status = 200").select("endpoint", "response_id", "fetched_at", F.inline(fields("body")))
    return seen.groupBy("endpoint", "path", "json_type").agg(
        F.sum("n").alias("occurrences"),
        F.count("*").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
