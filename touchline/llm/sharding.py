"""Shards of nearly equal size for groups that must stay whole, by Karmarkar-Karp differencing.

A partial partition divides some groups over all shards. The two with the
largest spread between fullest and emptiest shard are combined in opposite
order, again and again, until one is left. Tasks do this for about
GROUPS_PER_TASK groups each; what a task is left with is a single partial
partition, and the driver combines those in the same way.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared import checkpointed, with_rank

GROUPS_PER_TASK = 100_000


def combine_partitions(loads: np.ndarray) -> np.ndarray:
    """The shard for each entry of loads, one row per partial partition and one column per shard.

    Each row's entries go to different shards.
    """
    number, shards = loads.shape
    if not number:
        return np.zeros((0, shards), np.int64)
    order = np.argsort(-loads, axis=1, kind="stable")
    parts = dict(enumerate(np.take_along_axis(loads, order, axis=1)))
    heap = [(int(part[-1] - part[0]), i) for i, part in parts.items()]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, first), (_, second) = heapq.heappop(heap), heapq.heappop(heap)
        both = parts.pop(first) + parts.pop(second)[::-1]
        fullest = np.argsort(-both, kind="stable")
        parts[number + len(merges)] = both = both[fullest]
        heapq.heappush(heap, (int(both[-1] - both[0]), number + len(merges)))
        merges.append((first, second, fullest))
    places = {heap[0][1]: np.arange(shards)}
    for i in range(len(merges) - 1, -1, -1):
        first, second, fullest = merges[i]
        place = np.empty(shards, np.int64)
        place[fullest] = places.pop(number + i)
        places[first], places[second] = place, place[::-1]
    result = np.empty((number, shards), np.int64)
    np.put_along_axis(result, order, np.stack([places[i] for i in range(number)]), axis=1)
    return result


def balance(groups: DataFrame, shards: int) -> DataFrame:
    """(group, shard) for groups (group bigint, bytes bigint), with sums of bytes as equal as differencing gets them."""

    def divide(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("group", ignore_index=True)
        loads = np.zeros((len(table), shards), np.int64)
        loads[:, 0] = table["bytes"]
        return table.assign(place=combine_partitions(loads)[:, 0])

    tasks = 1 + groups.count() // GROUPS_PER_TASK
    divided = checkpointed(
        groups.select("group", "bytes", F.pmod(F.hash("group"), F.lit(tasks)).alias("task"))
        .groupBy("task")
        .applyInPandas(divide, "group bigint, bytes bigint, task int, place bigint")
    )
    sums = divided.groupBy("task", "place").agg(F.sum("bytes").alias("bytes")).toPandas()
    loads = sums.pivot(index="task", columns="place", values="bytes").reindex(columns=range(shards)).fillna(0)
    final = combine_partitions(loads.to_numpy(np.int64))
    rows = [(int(task), place, int(final[i, place])) for i, task in enumerate(loads.index) for place in range(shards)]
    shard_of = groups.sparkSession.createDataFrame(rows, "task int, place bigint, shard int")
    return divided.join(F.broadcast(shard_of), ["task", "place"]).select("group", "shard")


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, size, text_crc32, shard, slot) for every row of docs.

    Documents with equal texts stay together; a null text counts as an empty
    one. size is the text's UTF-8 length plus 8, slot a gapless number from 0
    within the shard. A group larger than an even share makes its shard as much
    larger; the others stay even.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = checkpointed(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + 8).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        )
    )
    placed = balance(sized.groupBy("group").agg(F.sum("size").alias("bytes")), shards)
    ranked = with_rank(checkpointed(sized.join(placed, "group").drop("group")), "shard", "slot")
    return ranked.select(id_col, "size", "text_crc32", "shard", F.col("slot").cast("bigint").alias("slot"))
