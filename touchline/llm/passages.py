"""Repeated passages across documents by MinHash banding of paragraphs.

Texts come with line breaks anywhere, so a paragraph is taken to end with a
sentence of LONG_SENTENCE words or more; short sentences belong to the next long
one. The cut depends on nothing but the words around it, hence a passage falls
into the same paragraphs wherever it is pasted. Paragraphs that share a band of
MinHash values are verified by the exact Jaccard similarity of their word
shingles, and links form clusters. The first paragraph of a cluster stays.

A passage can also stand within a longer paragraph, after other words without a
sentence end. So each text has stretches too: STRETCH words from wherever a
shingle has the least hash of STRETCH shingles in a row. Where they begin depends
on the words alone, and 2 * STRETCH words that two texts share hold one that both
have. Only equal stretches are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.shared import checkpointed, connected_components

SHINGLE = 5
SIMILARITY = 0.8
LONG_SENTENCE = 8
STRETCH = 25
# Least share of pairs at SIMILARITY that banding must find.
RECALL = 0.98
ROWS = 2
WORDS_AT_ONCE = 1 << 18
# Paragraphs of one band that one task compares with the others of that band.
BAND_PART = 1024
ROUNDING = 1e-9
PADDING = [b"\0"] * (SHINGLE - 1)  # follows each text, so that a text of one word has a shingle too

PARAGRAPHS = "doc_id bigint, start int, end int, paragraph bigint, bands array<int>"


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """Fewest bands of so many rows that find pairs of this similarity with this recall."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    values = (values ^ np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(31))


def _cut(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """Shingle hashes of all texts in a row, where each text begins and ends, and each paragraph's text, first and end word."""
    lines = [[line.split() for line in (text or "").lower().encode().split(b"\n")] for text in texts]
    words, line_ends, sizes = [], [], []
    for text in lines:
        begin = len(words)
        for line in text:
            words += line
            line_ends.append(len(words))
        sizes.append(len(words) - begin)
        words += PADDING
    ends = np.cumsum(np.array(sizes, np.int64) + len(PADDING)) - len(PADDING)
    begins = ends - sizes
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    last = np.fromiter((word[-1] for word in words), np.uint8, len(words))
    close = np.isin(last, np.frombuffer(b".!?", np.uint8))
    edges = np.concatenate([ends, ends + len(PADDING)])
    close[np.concatenate([line_ends, edges]).astype(np.int64) - 1] = True
    sentences = np.flatnonzero(close) + 1
    long = np.diff(sentences, prepend=0) >= LONG_SENTENCE
    long |= np.isin(sentences, edges)
    stops = sentences[long]
    starts = np.concatenate([[0], stops[:-1]])[: len(stops)]
    text = np.searchsorted(begins, starts, side="right") - 1
    # The words left over at the end of a text are a paragraph if they fill a shingle or are all it has.
    enough = (stops <= ends[text]) & ((stops - starts >= SHINGLE) | (stops - starts == np.array(sizes)[text]))
    text, starts, stops = text[enough], starts[enough], stops[enough]
    shingles = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for i in range(SHINGLE):
        shingles = _mixed(shingles * np.uint64(31) + hashes[i : i + len(shingles)], i)
    return shingles, begins, ends, text, starts, stops


def _stretches(shingles: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and hash of each stretch; of equal ones that overlap, as in a repeated word, those side by side."""
    if len(shingles) < STRETCH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    left = np.repeat(ends, ends - begins + len(PADDING)) - np.arange(len(shingles) + len(PADDING))
    windows = np.flatnonzero(left[: len(shingles) - STRETCH + 1] >= STRETCH + SHINGLE - 1)
    least = np.lib.stride_tricks.sliding_window_view((shingles >> np.uint64(32)).astype(np.uint32), STRETCH)
    starts = np.unique(windows + least[windows].argmin(axis=1))
    starts = starts[left[starts] >= STRETCH]
    text = np.searchsorted(begins, starts, side="right") - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(shingles, 99))])
    hashes = sums[starts + STRETCH - SHINGLE + 1] - sums[starts]
    order = np.lexsort([starts, hashes, text])
    text, starts, hashes = text[order], starts[order], hashes[order]
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (np.diff(text) != 0) | (hashes[1:] != hashes[:-1]) | (np.diff(starts) >= STRETCH)
    place = (starts - starts[fresh][np.cumsum(fresh) - 1]) // STRETCH
    fresh[1:] |= np.diff(place) != 0
    return text[fresh], starts[fresh], hashes[fresh]


def _over(reduce: np.ufunc, values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """reduce over the shingles of each paragraph."""
    edges = np.column_stack([starts, np.maximum(stops - SHINGLE, starts) + 1]).ravel()
    return reduce.reduceat(np.append(values, values[:1]), edges)[::2]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts, about WORDS_AT_ONCE words at a time."""
    for batch in batches:
        texts, start, size = batch.column(1).to_pylist(), 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text or "")
            if size > 6 * WORDS_AT_ONCE or i == len(texts):
                yield batch.column(0).slice(start, i - start), texts[start:i]
                start, size = i, 0


def find_paragraphs(docs: DataFrame) -> DataFrame:
    """PARAGRAPHS of docs (doc_id, text): word span, a hash of all shingles, and the MinHash bands; stretches have no bands."""
    bands = bands_for(SIMILARITY, ROWS, RECALL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _batches(batches):
            shingles, begins, ends, text, starts, stops = _cut(texts)
            if not len(text):
                continue
            paragraph = _over(np.add, _mixed(shingles, 99), starts, stops)
            least = [_over(np.minimum, _mixed(shingles, 1000 + i), starts, stops) for i in range(bands * ROWS)]
            keys = np.zeros((len(text), bands), np.uint64)
            for i, values in enumerate(least):
                keys[:, i // ROWS] = _mixed(keys[:, i // ROWS] ^ values, i // ROWS)
            keys = (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)
            within, first, stretch = _stretches(shingles, begins, ends)
            sizes = np.repeat([0, bands, 0], [1, len(text), len(within)])
            text, starts = np.concatenate([text, within]), np.concatenate([starts, first])
            stops = np.concatenate([stops, first + STRETCH])
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(text)),
                    pa.array(starts - begins[text], pa.int32()),
                    pa.array(stops - begins[text], pa.int32()),
                    pa.array(np.concatenate([paragraph, stretch]).view(np.int64)),
                    pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), keys.ravel()),
                ],
                names=[column.split()[0] for column in PARAGRAPHS.split(", ")],
            )

    return docs.mapInArrow(run, PARAGRAPHS)


def find_shingles(docs: DataFrame) -> DataFrame:
    """(paragraph, distinct shingles) of all paragraphs of docs but stretches, as find_paragraphs names them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _batches(batches):
            shingles, _, _, text, starts, stops = _cut(texts)
            if len(text):
                named = _over(np.add, _mixed(shingles, 99), starts, stops).view(np.int64)
                named, first = np.unique(named, return_index=True)
                short = (shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)
                parts = [np.unique(short[a : max(b - SHINGLE, a) + 1]) for a, b in zip(starts[first], stops[first])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(named), pa.array(parts, pa.list_(pa.int32()))], names=["paragraph", "shingles"]
                )

    return docs.mapInArrow(run, "paragraph bigint, shingles array<int>")


def _similar(s: str, t: str) -> Column:
    """Whether two arrays of distinct shingles have a Jaccard similarity of SIMILARITY; sizes are compared first."""
    sizes, common = (F.size(s), F.size(t)), F.size(F.array_intersect(s, t))
    may_be = F.least(*sizes) >= SIMILARITY * F.greatest(*sizes) - ROUNDING
    return may_be & (common * (1 + SIMILARITY) >= SIMILARITY * (sizes[0] + sizes[1]) - ROUNDING)


def similar_paragraphs(docs: DataFrame, single: DataFrame) -> DataFrame:
    """(a, b): links between unlike paragraphs that share a band and have a Jaccard similarity of SIMILARITY.

    single has each paragraph once. The links join the same paragraphs into
    clusters as all similar pairs would: each paragraph is first compared with
    two leaders of its band, and then with those neighbours that the leaders did
    not put into the same cluster. Shingles travel with the paragraphs of a
    band, so that pairs are compared where they meet and only links are kept.
    """
    band = ["at", "band"]
    banded = single.select("paragraph", F.posexplode("bands").alias(*band))
    order = Window.partitionBy(*band).orderBy("paragraph")
    beside = banded.withColumns({"before": F.lag("paragraph").over(order), "after": F.lead("paragraph").over(order)})
    met = checkpointed(beside.where("before is not null or after is not null").select(*band, "paragraph"))
    wanted = met.select("paragraph").distinct()
    shingles = find_shingles(docs).join(wanted, "paragraph").groupBy("paragraph").agg(F.min("shingles").alias("s"))
    members = checkpointed(met.join(shingles, "paragraph"))

    member = F.struct("paragraph", "s")
    leaders = members.groupBy(*band).agg(F.array(F.min(member), F.max(member)).alias("leaders"))
    leaders = leaders.select(*band, F.inline("leaders").alias("b", "t"))
    led = members.join(leaders, band).where("paragraph <> b").where(_similar("s", "t"))
    led = checkpointed(led.select(F.col("paragraph").alias("a"), "b").distinct())

    clusters = connected_components(led).withColumnRenamed("node", "paragraph")
    placed = members.join(clusters, "paragraph", "left").withColumn("cluster", F.coalesce("component", "paragraph"))
    parts = F.ceil(F.count("*") / BAND_PART).cast("int").alias("parts")
    mixed = placed.groupBy(*band).agg(parts, F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low < high")
    placed = placed.join(mixed.select(*band, "parts"), band)
    others = placed.select(
        *band,
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.col("paragraph").alias("b"),
        F.col("s").alias("t"),
        F.col("cluster").alias("other"),
    )
    across = (
        placed.withColumn("part", F.expr("pmod(hash(paragraph), parts)"))
        .join(others, [*band, "part"])
        .where("paragraph < b and cluster <> other")
        .where(_similar("s", "t"))
    )
    return led.unionByName(across.select(F.col("paragraph").alias("a"), "b"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_repeats, n_words, repeats) for every row of docs.

    repeats lists the runs of paragraphs and stretches that an earlier document, or the same
    one further up, has too: their first and end word, and the ids of the
    documents that keep them. n_words is the number of words in them. Null and
    empty texts have none; rows that repeat an id share their results.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    paragraphs = find_paragraphs(texts.where("doc_id is not null and text is not null"))
    place = F.struct("doc_id", "start")
    single = paragraphs.groupBy("paragraph").agg(F.max("bands").alias("bands"), F.count("*").alias("n"), F.min(place).alias("first"))
    single = checkpointed(single.where("n > 1 or size(bands) > 0"))
    nodes = connected_components(similar_paragraphs(texts, single))
    several = single.join(nodes.withColumnRenamed("node", "paragraph"), "paragraph", "left").where("n > 1 or component is not null")
    several = checkpointed(several.select("paragraph", "first", F.coalesce("component", "paragraph").alias("cluster")))
    kept = several.groupBy("cluster").agg(F.min("first").alias("kept"))
    removed = paragraphs.drop("bands").join(several.join(kept, "cluster").select("paragraph", "kept"), "paragraph").where(place != F.col("kept"))
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    parted = removed.withColumn("parted", F.when(F.col("start") <= reached, 0).otherwise(1))
    runs = (
        parted.withColumn("run", F.sum("parted").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sort_array(F.collect_set("kept.doc_id")).alias("kept_in"))
        .groupBy("doc_id")
        .agg(F.sum(F.col("end") - F.col("start")).alias("n"), F.sort_array(F.collect_list(F.struct("start", "end", "kept_in"))).alias("repeats"))
    )
    every = docs.select(F.col(id_col).cast("bigint").alias(id_col))
    runs = runs.withColumnRenamed("doc_id", "_id")
    return every.join(runs, F.col(id_col) == F.col("_id"), "left").select(
        id_col,
        F.coalesce(F.size("repeats"), F.lit(0)).alias("n_repeats"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("repeats", F.array()).alias("repeats"),
    )
