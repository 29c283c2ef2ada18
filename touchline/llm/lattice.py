"""Near-duplicate vectors by lattice hashing.

Each table projects unit vectors on eight random directions and decodes the
result to the nearest point of the E8 lattice, the densest packing of cells in
eight dimensions. A vector lives in its own cell and also probes the cells
nearest to it; a pair that meets in any table is verified by its cosine.

Equal vectors are merged before that and share their links, so copies cost no
comparisons. Vectors are sent only to cells where some other one is met.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared import checkpointed, connected_components

# Six tables, each with two cells beside the own one, miss about one pair in ten thousand at a cosine of 0.98.
TABLES = 6
PROBES = 2
SEED = 8
# Vectors of a cell that one task compares with as many others; fuller cells are cut into blocks.
BLOCK = 4096
COMPARED_AT_ONCE = 256
# Rows that a task holds at a time, on average; the number of tasks grows with the rows.
ROWS_PER_TASK = 32_768


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: two coordinates of 1 or -1, or all halves with an even number of minus signs."""
    pairs = [
        [sign_a * (k == a) + sign_b * (k == b) for k in range(8)]
        for a, b in combinations(range(8), 2)
        for sign_a, sign_b in product((1, -1), repeat=2)
    ]
    halves = [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if np.prod(signs) == 1]
    return np.vstack([pairs, halves])


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: round, and mend an odd sum where that costs least."""
    near = np.round(points)
    off = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: an even-sum integer point, or one shifted by a half everywhere."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def _codes(cells: np.ndarray) -> np.ndarray:
    """One number for each lattice point; unlike points may share it, which only costs a comparison."""
    codes = np.zeros(cells.shape[:-1], np.uint64)
    for axis in range(8):
        codes = (codes ^ (2 * cells[..., axis]).astype(np.int64).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        codes ^= codes >> np.uint64(31)
    return (codes >> np.uint64(33)).astype(np.int32)


def lattice_cells(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """Cells of unit vectors, one row per vector, table and probe; the own cell comes first."""
    random, around = np.random.default_rng(SEED), shortest_vectors()
    cells = np.empty((len(vectors), tables, 1 + probes), np.int32)
    for table in range(tables):
        points = vectors @ random.standard_normal((vectors.shape[1], 8))
        own = nearest_lattice_points(points)
        nearest = np.argsort(-((points - own) @ around.T), axis=1, kind="stable")[:, :probes]
        cells[:, table] = _codes(np.concatenate([own[:, None], own[:, None] + around[nearest]], axis=1))
    return cells


def unit_vectors(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are usable, and those as unit vectors in double precision."""
    rows = [None if vector is None else np.asarray(vector, np.float64) for vector in vectors]
    usable = np.array([row is not None and len(row) > 0 and np.isfinite(row).all() and row.any() for row in rows], bool)
    if not usable.any():
        return usable, np.zeros((0, 1))
    kept = np.stack([row for row, good in zip(rows, usable) if good])
    kept = kept / np.abs(kept).max(axis=1, keepdims=True)
    return usable, kept / np.linalg.norm(kept, axis=1, keepdims=True)


def _meets(home: np.ndarray, probed: np.ndarray) -> np.ndarray:
    """For pairs and tables, whether the first one's own cell is among those that the second one probes."""
    return (home[:, :, :1] == probed).any(axis=2)


def _spanning_links(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Each id with the smallest id that the links lead to."""
    ids, at = np.unique(np.concatenate([first, second]), return_inverse=True)
    left, right = at[: len(first)], at[len(first) :]
    smallest, before = np.arange(len(ids)), None
    while before is None or (smallest != before).any():
        before = smallest.copy()
        least = np.minimum(smallest[left], smallest[right])
        np.minimum.at(smallest, left, least)
        np.minimum.at(smallest, right, least)
    return np.column_stack([ids, ids[smallest]])


def count_links(
    inhabitants: tuple[np.ndarray, ...], visitors: tuple[np.ndarray, ...], table: int, least_cosine: float
) -> list[np.ndarray]:
    """Links that a cell adds: rows (id, hub, n) with the number of links and a link towards the smallest id.

    Both sides are (ids, unit vectors, cells, copies); a link to a vector counts once for each copy. A pair can meet in several tables
    and cells. It counts in the first table where it meets, and there in the
    cell of the vector with the smaller id if that one is probed by the other.
    """
    (a, x, cells_a, copies_a), (b, y, cells_b, copies_b), found = inhabitants, visitors, []
    for start in range(0, len(a), COMPARED_AT_ONCE):
        i, j = np.nonzero(x[start : start + COMPARED_AT_ONCE] @ y.T >= least_cosine)
        i += start
        i, j = i[a[i] != b[j]], j[a[i] != b[j]]
        if not len(i):
            continue
        forward = _meets(cells_a[i][:, : table + 1], cells_b[j][:, : table + 1])
        backward = _meets(cells_b[j][:, : table + 1], cells_a[i][:, : table + 1])
        earlier = (forward | backward)[:, :table].any(axis=1)
        counts = ~earlier & ((a[i] < b[j]) | ~backward[:, table])
        if counts.any():
            i, j = i[counts], j[counts]
            at = np.unique(np.concatenate([a[i], b[j]]), return_inverse=True)[1]
            numbers = np.bincount(at, np.concatenate([copies_b[j], copies_a[i]])).astype(np.int64)
            found.append(np.column_stack([_spanning_links(a[i], b[j]), numbers]))
    return found


def near_duplicate_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(id_col, n_links, component_id, kept) for every row of vectors.

    Only vectors with equal labels and lengths are compared. Null and zero vectors, those
    with a null or non-finite component and those without a label have no links.
    Rows that repeat an id are one vector, the one with the smallest label and
    values; a row without an id has no links and no component.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, alike in batch.groupby(batch["vector"].map(len)):
                usable, units = unit_vectors(alike["vector"])
                if not len(units):
                    continue
                cells = [of_one.ravel() for of_one in lattice_cells(units, TABLES, PROBES)]
                values = [unit.tobytes() for unit in units]
                digests = [blake2b(value, digest_size=16).digest() for value in values]
                yield alike[usable].assign(vector=values, cells=cells, digest=digests)

    ids = vectors.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("bigint").alias("vec_id"))
    label, values = F.col(label_col).cast("string"), F.col(vector_col).cast("array<double>")
    single = ids.agg(F.min(F.struct(label.alias("label"), values.alias("vector"))).alias("v")).select("vec_id", "v.*")
    # The length is part of the label from here on.
    labelled = single.where("vector is not null").withColumn("label", F.concat("label", F.lit(":"), F.size("vector")))
    placed = checkpointed(
        labelled.where("label is not null").mapInPandas(
            place, "vec_id bigint, label string, vector binary, cells array<int>, digest binary"
        )
    )
    # One row per different vector, under the smallest id that has it.
    same = ["label", "digest"]
    unlike = checkpointed(
        placed.groupBy(*same)
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first(F.struct("vector", "cells")).alias("v"))
        .select(*same, "vec_id", "copies", "v.*")
    )
    # Position 0 of a table is the own cell, where a vector lives and probes; it only probes the others.
    met = unlike.select("label", "vec_id", F.posexplode("cells").alias("at", "cell")).withColumns(
        {"table": F.floor(F.col("at") / (1 + PROBES)).cast("int"), "lives": F.col("at") % (1 + PROBES) == 0}
    )
    key = ["label", "table", "cell"]
    sizes = met.groupBy(key).agg(F.count("*").alias("n"), F.max("lives").alias("lived")).where("lived and n > 1")
    sizes = checkpointed(sizes.select(*key, "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    # Each block of inhabitants meets each block of visitors; who lives in a cell visits it too.
    lives = F.transform(blocks, lambda other: F.struct(own.alias("i"), other.alias("j"), F.lit(True).alias("home")))
    visits = F.transform(blocks, lambda other: F.struct(other.alias("i"), own.alias("j"), F.lit(False).alias("home")))
    sides = F.when(F.col("lives"), F.concat(lives, visits)).otherwise(visits)
    dealt = (
        met.join(sizes.drop("n"), key)
        .select(*key, "vec_id", F.explode(sides).alias("side"))
        .select("table", "vec_id", "side.home", F.xxhash64(*key, "side.i", "side.j").alias("meeting"))
        .join(unlike.select("vec_id", "vector", "cells", "copies"), "vec_id")
    )
    rows_dealt = sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    tasks = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows_dealt // ROWS_PER_TASK)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["meeting", "home"], ignore_index=True)
        ids, home, found = rows["vec_id"].to_numpy(), rows["home"].to_numpy(), [np.zeros((0, 3), np.int64)]
        copies = rows["copies"].to_numpy()
        units = [np.frombuffer(vector) for vector in rows["vector"]]
        cells = np.stack(rows["cells"].to_numpy()).reshape(len(rows), TABLES, 1 + PROBES)
        cuts = np.flatnonzero(np.diff(rows["meeting"].to_numpy())) + 1
        for start, end in zip([0, *cuts], [*cuts, len(rows)]):
            middle = end - int(home[start:end].sum())
            sides = (slice(start, middle), slice(middle, end))
            visitors, inhabitants = (
                (ids[x], np.array(units[x]).reshape(-1, len(units[start])), cells[x], copies[x]) for x in sides
            )
            found += count_links(inhabitants, visitors, int(rows["table"][start]), least_cosine)
        return pd.DataFrame(np.concatenate(found), columns=["vec_id", "hub", "n"])

    found = checkpointed(
        dealt.withColumn("task", F.pmod("meeting", F.lit(tasks)))
        .groupBy("task")
        .applyInPandas(compare, "vec_id bigint, hub bigint, n bigint")
    )
    numbers = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    nodes = connected_components(found.select(F.col("vec_id").alias("a"), F.col("hub").alias("b")))
    linked = unlike.join(numbers, "vec_id", "left").join(nodes.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    linked = linked.select(
        *same,
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    linked = placed.select(F.col("vec_id").alias("_id"), *same).join(linked, same).drop(*same)
    every = vectors.select(F.col(id_col).cast("bigint").alias(id_col))
    return every.join(linked, F.col(id_col) == F.col("_id"), "left").select(
        id_col,
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", id_col).alias("component_id"),
        F.coalesce(F.coalesce("component", id_col) == F.col(id_col), F.lit(True)).alias("kept"),
    )
