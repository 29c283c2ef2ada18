"""Near-duplicate documents by SimHash, with candidates pruned by the pigeonring principle.

A fingerprint has 64 bits; two documents are linked when their fingerprints
differ in at most max_bits of them. The fingerprint is cut into max_bits + 1
segments that form a ring. If two fingerprints are that close, then from some
segment on the differences, added up around the ring, stay within the
proportional budget after every segment: the first segment is equal, the first
two differ in at most one bit, and so on. One bit at most lies in the second
segment, so one of its halves is equal too: a candidate pair shares a whole
segment and half of the next one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared import checkpointed, connected_components

BITS = 64
SEED = 42
# Shingles whose bits are counted at once; bounds the memory of a long text.
SHINGLES_AT_ONCE = 1 << 16
# Buckets with more fingerprints than this are linked through shared neighbours.
PAIRED_BUCKET = 2_000


def simhash(text: bytes | None, width: int) -> int:
    """Majority of the XXH64 bits of all shingles of width words; 0 without words.

    A-Z count as lower case, words end at ASCII white space, and a text of fewer
    words than width is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    grams = zip(*(words[i:] for i in range(width))) if len(words) >= width else iter([words])
    total, ones = max(1, len(words) - width + 1), np.zeros(BITS, np.int64)
    join = b" ".join
    for start in range(0, total, SHINGLES_AT_ONCE):
        count = min(SHINGLES_AT_ONCE, total - start)
        hashes = np.fromiter((digest(join(gram), SEED) for gram in islice(grams, count)), "<u8", count)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, fingerprint bigint) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text, width) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], names=[id_col, "fingerprint"]
            )

    pairs = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    return pairs.mapInArrow(run, f"`{id_col}` bigint, fingerprint bigint")


def ring_segments(max_bits: int) -> list[int]:
    """Bit masks of max_bits + 1 segments of nearly equal width."""
    cuts = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _halves(mask: int) -> list[int]:
    """The lower and the upper half of a run of set bits."""
    low, width = (mask & -mask).bit_length() - 1, mask.bit_count()
    lower = ((1 << (width // 2)) - 1) << low
    return [lower, mask ^ lower]


def ring_keys(max_bits: int) -> list[tuple[int, int]]:
    """(first segment, bits that a candidate pair shares) of each candidate table."""
    ring = ring_segments(max_bits)
    if max_bits == 0:
        return [(0, ring[0])]
    return [(i, ring[i] | half) for i in range(len(ring)) for half in _halves(ring[(i + 1) % len(ring)])]


def _within_budgets(first: Column, second: Column, start: Column, max_bits: int) -> Column:
    """Whether the differences from segment start on stay within every proportional budget."""
    ring, differing = ring_segments(max_bits), first.bitwiseXOR(second)
    chains = F.lit(False)
    for i in range(len(ring)):
        chain, mask = start == i, 0
        for length in range(1, len(ring) + 1):
            mask |= ring[(i + length - 1) % len(ring)]
            budget = length * max_bits // len(ring)
            chain &= F.bit_count(differing.bitwiseAND(F.lit(_signed(mask)))) <= budget
        chains |= chain
    return chains


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most max_bits apart.

    Buckets of a few thousand fingerprints are compared pair by pair. Within a
    larger bucket the number of pairs would grow with its square; its
    fingerprints are linked through what lies between them instead. For two
    bits that is exact: two fingerprints are at most two bits apart if and only
    if some value is at most one bit away from both. Wider distances are always
    compared in pairs.
    """
    keys = ring_keys(max_bits)
    tables = F.array(
        *(
            F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("shared"))
            for t, (_, mask) in enumerate(keys)
        )
    )
    rows = prints.select("fingerprint", F.explode(tables).alias("k")).select("fingerprint", "k.t", "k.shared")
    linked = None
    if max_bits == 2:
        crowded = checkpointed(
            rows.groupBy("t", "shared").agg(F.count("*").alias("n")).where(F.col("n") > PAIRED_BUCKET)
        )
        crowd = rows.join(crowded, ["t", "shared"], "left_semi").select("fingerprint").distinct()
        rows = rows.join(crowded, ["t", "shared"], "left_anti")
        flips = F.array(F.lit(0), *(F.lit(_signed(1 << bit)) for bit in range(BITS)))
        near = crowd.select("fingerprint", F.explode(flips).alias("flip")).select(
            "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between")
        )
        hubs = near.groupBy("between").agg(F.min("fingerprint").alias("hub"))
        linked = near.join(hubs, "between").where("fingerprint <> hub").select(
            F.col("fingerprint").alias("a"), F.col("hub").alias("b")
        )
    left, right = rows.alias("x"), rows.alias("y")
    starts = F.element_at(F.array(*(F.lit(i) for i, _ in keys)), F.col("x.t") + 1)
    first, second = F.col("x.fingerprint"), F.col("y.fingerprint")
    pairs = left.join(
        right,
        (F.col("x.t") == F.col("y.t"))
        & (F.col("x.shared") == F.col("y.shared"))
        & (first < second)
        & _within_budgets(first, second, starts, max_bits)
        & (F.bit_count(first.bitwiseXOR(second)) <= max_bits),
    ).select(first.alias("a"), second.alias("b"))
    return pairs.unionByName(linked) if linked is not None else pairs


def near_duplicates(
    docs: DataFrame, width: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id_col, fingerprint bigint, component_id) for every row of docs.

    component_id is the smallest id that links lead to, the row's own included;
    null ids never count as smallest, so it is null only where no id is known.
    Texts without words have fingerprint 0 and are linked like any other. Equal
    fingerprints are one node, so copies cost no pairs. Repeated rows get equal
    results; an empty table gives none.
    """
    prints = checkpointed(fingerprints(docs, width, id_col, text_col))
    classes = checkpointed(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")))
    nodes = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    grouped = classes.join(nodes, classes["fingerprint"] == nodes["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    known = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(known, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2, id_col: str = "doc_id") -> DataFrame:
    """docs with one document of each group, the one with the smallest id.

    Rows that share that id count as one document, and rows without an id stay.
    """
    found = near_duplicates(docs.select(id_col, "text"), width, max_bits, id_col)
    extra = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(extra.hint("shuffle_hash"), id_col, "left_anti")
