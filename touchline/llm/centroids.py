"""Clustering of vectors by k-means in exact integers, with lookup tables for the distances.

Components are scaled and floored to integers, of which few occur in each
dimension. Vectors are kept in blocks of codes into the occurring integers, so
that a round squares the difference of every occurring integer to every centroid
once, and the distances of all vectors are sums over those tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared import checkpointed

# Vectors of one block; their codes fit 16 bits.
BLOCK_ROWS = 4096
# Integers beyond this size count as this size, so that 64 squared differences fit a long.
LARGEST = 2**27

BLOCK = "ids array<bigint>, occurring array<bigint>, sizes array<int>, codes binary"


def integer_components(batch: pa.RecordBatch, dimensions: int, scale: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and floor(scale * x) of the vectors with the right length and only finite components."""
    batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), dimensions))
    values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    finite = np.isfinite(values).all(axis=1)
    integers = np.floor(values[finite] * scale).clip(-LARGEST, LARGEST).astype(np.int64)
    return batch.column(0).filter(pa.array(finite)), integers


def coded_blocks(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Blocks of the usable vectors (id, components), each component as a code into the block's integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                ids, integers = integer_components(batch.slice(first, BLOCK_ROWS), dimensions, scale)
                if not len(ids):
                    continue
                pairs = [np.unique(column, return_inverse=True) for column in integers.T]
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "ids": ids.to_pylist(),
                            "occurring": np.concatenate([values for values, _ in pairs]),
                            "sizes": [len(values) for values, _ in pairs],
                            "codes": np.concatenate([codes for _, codes in pairs]).astype("<u2").tobytes(),
                        }
                    ],
                    schema=pa.schema(
                        {
                            "ids": pa.list_(pa.int64()),
                            "occurring": pa.list_(pa.int64()),
                            "sizes": pa.list_(pa.int32()),
                            "codes": pa.binary(),
                        }
                    ),
                )

    return vectors.mapInArrow(run, BLOCK)


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray], np.ndarray]]:
    """For each block its ids, the occurring integers of each dimension, and the codes (dimension, vector)."""
    for batch in batches:
        for block in batch.to_pylist():
            occurring = np.split(np.array(block["occurring"], np.int64), np.cumsum(block["sizes"])[:-1])
            yield block["ids"], occurring, np.frombuffer(block["codes"], "<u2").reshape(len(occurring), -1)


def nearest(occurring: list[np.ndarray], codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    distances = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for values, code, at in zip(occurring, codes, centroids.T):
        distances += np.square(values[:, None] - at)[code]
    clusters = distances.argmin(axis=1)
    return clusters, distances[np.arange(len(clusters)), clusters]


def first_centroids(blocks: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors with the smallest SHA-256 of `seed:id`, in that order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, occurring, codes in read_blocks(batches):
            hashes = ((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), row) for row, i in enumerate(ids))
            rows = [
                {"hash": text, "at": [int(values[code[row]]) for values, code in zip(occurring, codes)]}
                for text, row in sorted(hashes)[:clusters]
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"hash": pa.string(), "at": pa.list_(pa.int64())}))

    found = blocks.mapInArrow(run, "hash string, at array<bigint>").orderBy("hash", "at").limit(clusters)
    return np.array([row["at"] for row in found.collect()], np.int64)


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floored mean of the vectors nearest to each centroid; a centroid without vectors stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, occurring, codes in read_blocks(batches):
            clusters, _ = nearest(occurring, codes, centroids)
            sizes += np.bincount(clusters, minlength=len(centroids))
            for dimension, (values, code) in enumerate(zip(occurring, codes)):
                # Sums of one block are exact in doubles.
                sums[:, dimension] += np.bincount(clusters, values[code], len(centroids)).astype(np.int64)
        yield pa.RecordBatch.from_pydict(
            {"cluster": np.arange(len(centroids), dtype=np.int32), "size": sizes, "sums": pa.array(list(sums))}
        )

    parts = blocks.mapInArrow(run, "cluster int, size bigint, sums array<bigint>")
    sums = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, size, *totals in parts.groupBy("cluster").agg(F.sum("size"), *sums).collect():
        if size:
            moved[cluster] = [int(total) // size for total in totals]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: str = "1",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(id_col, cluster, distance, cluster_inertia, inertia, centroid) for every usable vector.

    A vector is usable if it has the given number of components, none of them
    null or infinite or not a number; others give no row. Equal vectors and
    repeated rows are vectors of their own, null ids hash as `None`, and an
    empty table gives no rows. With fewer vectors than clusters each starts a
    cluster. distance is squared; inertia sums it over all vectors, and is null
    if that exceeds a long.
    """
    pairs = vectors.select(F.col(id_col).cast("bigint"), F.col(vector_col).cast("array<double>"))
    blocks = checkpointed(coded_blocks(pairs, dimensions, scale))
    centroids = first_centroids(blocks, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(blocks, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, occurring, codes in read_blocks(batches):
            found, distances = nearest(occurring, codes, centroids)
            columns = [pa.array(ids, pa.int64()), pa.array(found, pa.int32()), pa.array(distances)]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "cluster", "distance"])

    placed = checkpointed(blocks.mapInArrow(run, f"`{id_col}` bigint, cluster int, distance bigint"))
    # One row for each cluster, whatever the number of vectors.
    inertias = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    totals = inertias.agg(F.try_sum("cluster_inertia").alias("inertia"), F.count_if(F.isnull("cluster_inertia")) > 0)
    total, too_large = totals.first()
    found = placed.sparkSession.createDataFrame(
        [(cluster, at.tolist(), None if too_large else total) for cluster, at in enumerate(centroids)],
        "cluster int, centroid array<bigint>, inertia bigint",
    )
    summary = inertias.join(F.broadcast(found), "cluster")
    return placed.join(F.broadcast(summary), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
