"""Drawing of documents that resemble a target text collection, by importance weights of hashed n-grams.

Texts are read in runs: a run's texts are joined with line feeds between them,
one pass of a pattern finds the words of all, and the places where documents
start tell to which one a word belongs and which n-grams cross from one document
into the next. The documents' buckets are kept, so that texts are read once.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared import checkpointed
from touchline.operators.ranking import sequence_number

# Letters, digits and everything beyond ASCII, in UTF-8 bytes after lower-casing.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WORD_BYTES = np.array([bool(WORD.fullmatch(bytes([byte]))) for byte in range(256)])
# Texts are joined until a run has this many bytes.
RUN_BYTES = 1 << 20


def text_runs(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about RUN_BYTES; a null text is empty."""
    run, size = [], 0
    for text in texts:
        run.append(text or b"")
        size += len(run[-1])
        if size >= RUN_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def hashed_ngrams(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words of each text, text of each n-gram, bucket of each n-gram), n-grams in the order of their texts."""
    joined = b"\n".join(texts).lower()
    words = WORD.findall(joined)
    inside = WORD_BYTES[np.frombuffer(joined, np.uint8)]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
    owners = np.searchsorted(text_starts, starts, side="right") - 1
    of_text, found = [], []
    for n in range(1, min(longest, len(words)) + 1):
        grams = words if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(n))))
        hashes = np.fromiter(map(zlib.crc32, grams), np.int64, len(words) - n + 1)
        first, last = owners[: len(hashes)], owners[n - 1 :]
        of_text.append(first[first == last])
        found.append(hashes[first == last] % buckets)
    if not found:
        return np.zeros(len(texts), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    of_text, found = np.concatenate(of_text), np.concatenate(found)
    order = np.argsort(of_text, kind="stable")
    return np.bincount(owners, minlength=len(texts)), of_text[order], found[order]


def ngram_buckets(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(id, n_words, n_features, buckets) for docs (id, text as bytes); the buckets are packed integers."""
    packed = np.min_scalar_type(buckets - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in text_runs(batch.column(1).to_pylist()):
                n_words, owners, found = hashed_ngrams(texts, longest, buckets)
                sizes = np.bincount(owners, minlength=len(texts))
                ends = np.cumsum(sizes) * packed.itemsize
                data = found.astype(packed).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array(n_words.astype(np.int64)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array([data[end - size * packed.itemsize : end] for size, end in zip(sizes, ends)], pa.binary()),
                    ],
                    names=["id", "n_words", "n_features", "buckets"],
                )
                first += len(texts)

    return docs.mapInArrow(run, "id bigint, n_words bigint, n_features bigint, buckets binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all documents fall into each bucket."""
    packed = np.min_scalar_type(buckets - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch.column(0).to_pylist():
                counts += np.bincount(np.frombuffer(found, packed), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    parts = features.select("buckets").mapInArrow(run, "bucket bigint, n bigint")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row for each bucket
        counts[bucket] = n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, with add-one smoothing."""
    raw_total, target_total = float(raw.sum() + len(raw)), float(target.sum() + len(target))
    ratios = (target + 1.0) * raw_total / ((raw + 1.0) * target_total)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: str = "2024",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id_col, n_features, weight, score, rank) for every document; rank is null for those not drawn.

    weight is the floored mean gain of a document's n-grams of up to `longest`
    words. score adds Gumbel noise from a hash of `seed:id` to it, so that the
    highest scores are a draw without replacement in proportion to the exponential
    of weight / 1000. Drawn are `percent` of the documents with at least
    `least_words` words.

    A null or empty text has no n-grams and weight 0. A null id is hashed as an
    empty one; equal scores are drawn by smaller id. Repeated rows are documents of
    their own. Empty documents give no rows, and an empty target an even smoothing.
    """

    def texts(table: DataFrame, key: str | None) -> DataFrame:
        ids = F.col(key).cast("bigint") if key else F.lit(None).cast("bigint")
        return table.select(ids.alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))

    features = checkpointed(ngram_buckets(texts(docs, id_col), longest, buckets))
    wanted = bucket_counts(ngram_buckets(texts(target, None), longest, buckets), buckets)
    gains = bucket_gains(bucket_counts(features, buckets), wanted)
    packed = np.min_scalar_type(buckets - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [
                int(gains[np.frombuffer(found, packed)].sum()) // (len(found) // packed.itemsize) if found else 0
                for found in batch.column(3).to_pylist()
            ]
            columns = [*batch.columns[:3], pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_features", "weight"])

    weighed = features.mapInArrow(run, "id bigint, n_words bigint, n_features bigint, weight bigint")
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digits, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(enough).count() // 100
    order = [F.desc("score"), F.asc("id")]
    ranked = sequence_number(scored.where(enough), [], order, "rank").withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank"))
    )
    others = scored.where(~enough).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(others).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
