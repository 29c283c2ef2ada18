"""Removal of benchmark passages from training documents.

The word n-grams of all benchmark items are broadcast as a hash set. Each
document is scanned once: its words become ids of the benchmark's vocabulary,
a rolling hash of every window is looked up, and hits are verified word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared import checkpointed

# A-Z count as lower case; all ASCII characters but letters and digits part words.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Benchmark text that one pass broadcasts; a larger benchmark takes several passes. The index takes
# up to 10 times as much memory, so that a Python worker holds at most about 320 MB of it.
BYTES_PER_PASS = 32 << 20
FOUND = "n_words bigint, hit_spans array<struct<start:int,end:int>>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    """Normalised words of a text: runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


class Grams(NamedTuple):
    """Benchmark windows: words to ids; the ids of all items' words in order; and for each window length the
    distinct hashes, where the windows of each begin in the next two, and these windows' items and first words."""

    vocabulary: dict[bytes, int]
    words: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    names: list[str | None]


def _rolling(ids: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of width ids."""
    hashes = np.zeros(len(ids) - width + 1, np.uint64)
    for i in range(width):
        hashes = (hashes ^ ids[i : i + len(hashes)].astype(np.uint64)) * FACTOR
        hashes ^= hashes >> np.uint64(29)
    return hashes


def index_items(items: list[tuple[object, bytes | None]], width: int) -> Grams:
    """Index of all windows of width words of (name, text) items; a shorter item is one window."""
    vocabulary: dict[bytes, int] = {}
    names, words, total, found = [], [np.zeros(0, np.int32)], 0, defaultdict(list)
    for name, text in items:
        ids = np.array([vocabulary.setdefault(word, len(vocabulary)) for word in words_of(text)], np.int32)
        if len(ids):
            size = min(width, len(ids))
            hashes = _rolling(ids, size)
            found[size].append((hashes, np.full(len(hashes), len(names), np.int32), total + np.arange(len(hashes))))
            words.append(ids)
            total += len(ids)
            names.append(None if name is None else str(name))
    by_length = {}
    for size, parts in found.items():
        hashes, owners, starts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        distinct, first = np.unique(hashes[order], return_index=True)
        by_length[size] = (distinct, np.append(first, len(order)), owners[order], starts[order])
    return Grams(vocabulary, np.concatenate(words), by_length, names)


def find_grams(text: bytes | None, grams: Grams) -> tuple[int, np.ndarray, set[int]]:
    """Number of words, a flag for each word inside an occurring window, and the items of these windows."""
    lookup, words = grams.vocabulary.get, words_of(text)
    ids = np.array([lookup(word, -1) for word in words], np.int32)
    hit, owners_found = np.zeros(len(ids), bool), set()
    unknown = np.concatenate([[0], np.cumsum(ids < 0)])
    for size, (distinct, first, owners, places) in grams.by_length.items():
        if len(ids) < size:
            continue
        # Only windows without foreign words can occur in the benchmark.
        starts = np.flatnonzero(unknown[size:] == unknown[:-size])
        if not len(starts):
            continue
        hashes = _rolling(ids, size)[starts]
        at = np.minimum(np.searchsorted(distinct, hashes), len(distinct) - 1)
        for start, slot in zip(starts[distinct[at] == hashes], at[distinct[at] == hashes]):
            same = range(first[slot], first[slot + 1])
            window = ids[start : start + size]
            if verified := {int(owners[k]) for k in same if np.array_equal(grams.words[places[k] : places[k] + size], window)}:
                hit[start : start + size] = True
                owners_found |= verified
    return len(ids), hit, owners_found


def _parts(benchmark: DataFrame, id_col: str, text_col: str) -> list[DataFrame]:
    """The benchmark's (name, text) in parts whose size one broadcast can hold."""
    items = benchmark.select(F.col(id_col).alias("name"), F.col(text_col).cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    number = 1 + total // BYTES_PER_PASS
    return [items.where(F.pmod(F.xxhash64("text"), F.lit(number)) == part) for part in range(number)]


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """(id_col, n_words, hit_spans, items) for every row of docs.

    hit_spans are the maximal runs [start, end) of words inside any occurring
    benchmark window, items the distinct item ids of these windows as sorted
    text. A null text has no words; a benchmark item without words has no
    window; windows of an item with a null id hit, but name nothing. Repeated
    rows get equal results, and an empty table gives none.
    """
    found = docs.select(
        F.col(id_col).cast("bigint"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("hit_spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
        F.col(text_col).cast("binary").alias("_text"),
    )
    schema = f"`{id_col}` bigint, {FOUND}"
    parts = _parts(benchmark, item_col, "text")
    for number, part in enumerate(parts, 1):
        grams = index_items([(row["name"], row["text"]) for row in part.collect()], width)
        shared = docs.sparkSession.sparkContext.broadcast(tuple(grams))
        carried = 5 if number < len(parts) else 4  # the text, as long as a pass follows

        def run(batches: Iterator[pa.RecordBatch], shared=shared, carried=carried) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *_scan(batch, Grams(*shared.value)), batch.column(4)][:carried],
                    names=batch.schema.names[:carried],
                )

        found = found.mapInArrow(run, schema + ", _text binary" * (carried == 5))
        if carried == 5:
            found = checkpointed(found)
    return found


def _scan(batch: pa.RecordBatch, grams: Grams) -> list[pa.Array]:
    """The three result columns of a batch, with what earlier passes found."""
    totals, spans, names = [], [], []
    before = zip(batch.column(4).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist())
    for text, spans_before, names_before in before:
        total, hit, owners = find_grams(text, grams)
        for span in spans_before:
            hit[span["start"] : span["end"]] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).reshape(-1, 2).tolist()
        totals.append(total)
        spans.append([{"start": start, "end": end} for start, end in edges])
        names.append(sorted({*names_before, *(grams.names[i] for i in owners)} - {None}))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return [pa.array(totals, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(names, pa.list_(pa.string()))]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """docs without the documents that hold a benchmark window."""
    for number, part in enumerate(_parts(benchmark, "item_id", "text")):
        if number:
            docs = checkpointed(docs)
        grams = index_items([(row["name"], row["text"]) for row in part.collect()], width)
        shared = docs.sparkSession.sparkContext.broadcast(tuple(grams))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            grams = Grams(*shared.value)
            for batch in batches:
                texts = batch.column("text").cast(pa.binary()).to_pylist()
                yield batch.filter(pa.array([not find_grams(text, grams)[1].any() for text in texts], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
