"""Language identification with bit-sliced Bloom filters over byte 4-grams.

Every slot of the filter holds one bit per language. An n-gram sets its
languages' bits in a few slots, so that reading the same slots and and-ing them
returns all languages whose filter has the n-gram at once. A text gets, for each
language, the share of its n-grams found there, corrected for the share that the
filter's own fill would let through by chance; the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.shared import checkpointed

UNKNOWN = "und"
SLOT_BITS = 20
# Odd multipliers of the hash functions; below 2^31, so that products stay within a bigint.
PROBES = (0x1E3779B1, 0x45EBCA6B, 0x42B2AE35)
# An n-gram belongs to a language if it is at least this often there as in the language that uses it most.
RELATIVE_USE = 0.4
# Bytes of text that are looked up at once.
BYTES_AT_ONCE = 1 << 20
# ASCII characters other than letters part words; all other bytes belong to letters.
LETTER_BYTES = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8)


class LanguageFilter(NamedTuple):
    """languages[i] has bit i of each slot; chance[i] is its share of n-grams found by accident."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all byte 4-grams of lower-cased texts, word ends included, and where each text's begin."""
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    before, after, space = (pa.scalar(text, pa.large_string()) for text in ("", "  ", " "))
    padded = pc.binary_join_element_wise(before, lowered, after, space)
    buffers, first = padded.buffers(), padded.offset
    offsets = np.frombuffer(buffers[1], np.int64)[first : first + len(padded) + 1]
    letters = LETTER_BYTES[np.frombuffer(buffers[2], np.uint8)[offsets[0] : offsets[-1]]].astype(np.uint32)
    codes = letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16 | letters[3:] << 24
    return codes, offsets[:-1] - offsets[0]


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of texts with about BYTES_AT_ONCE bytes, one text at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (texts.slice(start, end - start) for start, end in zip(cuts, cuts[1:]) if end > start)


def _slots(codes: np.ndarray, probe: int) -> np.ndarray:
    return (codes * np.uint32(probe)) >> np.uint32(32 - SLOT_BITS)


def count_grams(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, gram, n): how often each language uses each 4-gram, over all rows with a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                counted = [np.unique(_grams(part)[0], return_counts=True) for part in _pieces(texts)]
                grams, at = np.unique(np.concatenate([grams for grams, _ in counted]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([n for _, n in counted])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"],
                )

    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string"), F.col(text_col).cast("string")
    )
    return known.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageFilter:
    """Filter of all languages of lang_col, from every row that has a language and a text.

    The driver receives the filter's slots, whose number is fixed.
    """
    counts = checkpointed(count_grams(docs, lang_col, text_col))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = sorted(row["lang"] for row in totals.collect())
    if not languages:
        return LanguageFilter([], np.zeros((1 << SLOT_BITS, 1), np.uint64), np.zeros(0))
    use = counts.join(totals, "lang").withColumn("use", F.col("n") / F.col("total"))
    most = F.max("use").over(Window.partitionBy("gram"))
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    members = use.withColumn("most", most).where(F.col("use") >= RELATIVE_USE * F.col("most"))
    probes = F.array(*(
        F.shiftright((F.col("gram") * F.lit(probe)).bitwiseAND(F.lit(0xFFFFFFFF)), 32 - SLOT_BITS) for probe in PROBES
    ))
    bits = (
        members.select(F.explode(probes).alias("slot"), F.floor(number / 63).alias("word"), (number % 63).alias("bit"))
        .groupBy("slot", "word")
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit as int))")).alias("bits"))
        .toPandas()
    )
    slots = np.zeros((1 << SLOT_BITS, 1 + (len(languages) - 1) // 63), np.uint64)
    slots[bits["slot"].to_numpy(np.int64), bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.uint64)
    fill = np.array([(slots[:, i // 63] >> np.uint64(i % 63) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageFilter(languages, slots, fill ** len(PROBES))


def language_shares(texts: pa.Array, model: LanguageFilter) -> np.ndarray:
    """For each text and language, the corrected share of 4-grams that the language uses."""
    shares = []
    for part in _pieces(texts):
        codes, starts = _grams(part)
        found = model.slots[_slots(codes, PROBES[0])]
        for probe in PROBES[1:]:
            found &= model.slots[_slots(codes, probe)]
        numbers = np.diff(np.append(starts, len(codes)))
        hits = np.stack([
            np.add.reduceat((found[:, i // 63] >> np.uint64(i % 63) & np.uint64(1)).astype(np.int64), starts)
            for i in range(len(model.languages))
        ], axis=1)
        rate = hits / numbers[:, None]
        shares.append(np.clip((rate - model.chance) / (1 - np.minimum(model.chance, 0.99)), 0, 1))
    return np.concatenate(shares) if shares else np.zeros((0, len(model.languages)))


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)


def predict_batch(texts: pa.Array, model: LanguageFilter) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; UNKNOWN and 0 for a text without letters."""
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    shares, lettered = language_shares(texts, model), _has_letter(texts)
    best, total = shares.argmax(axis=1), shares.sum(axis=1)
    scores = np.where(lettered & (total > 0), shares.max(axis=1) / np.where(total > 0, total, 1), 0.0)
    return [model.languages[i] if known else UNKNOWN for i, known in zip(best, lettered)], scores


def identify_languages(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, lang_pred, score) for every row of docs.

    lang_pred is a learned language, or "und" if the text is null or has no
    letter or no language was learned. The score is the language's part of all
    languages' shares, 0 to 1. Equal shares go to the language first in
    alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = predict_batch(batch.column(1), LanguageFilter(*shared.value))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores)],
                names=[id_col, "lang_pred", "score"],
            )

    pairs = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return pairs.mapInArrow(run, f"`{id_col}` bigint, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """docs without those whose language cannot be told; if no language was learned, all texts with a letter stay."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, learned = batch.column("text"), LanguageFilter(*shared.value)
            known = [language != UNKNOWN for language in predict_batch(texts, learned)[0]] if learned.languages else _has_letter(texts)
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
