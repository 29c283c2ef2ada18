"""Packing of tokenized documents into training sequences by best-fit decreasing.

Documents are placed from the longest to the shortest, each into the open
sequence with the least room that still takes it. Documents of equal length are
interchangeable, so the driver plans with the number of documents per length,
at most one entry per token of a sequence however many documents there are.
Spark ranks the documents of each length and looks their places up in the plan.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.shared import checkpointed, with_rank

# Split pattern of the byte-level BPE vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern recurses once for each character of a run of white space, and its stack ends at a million.
LONG_SPACE = re.compile(r"\s{100000}")
PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


class Run(NamedTuple):
    """Documents of one length, numbered from first_rank, in consecutive sequences."""

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    offset: int


class RoomTree:
    """Segment tree over the room left in open sequences; finds the tightest fit in logarithmic time."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)

    def mark(self, room: int, used: bool) -> None:
        node = self.leaves + room
        self.used[node] = used
        while node := node // 2:
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest room of at least length, or None."""
        node = self.leaves + length
        while not self.used[node]:
            while node & 1:  # a right child has nothing larger beside it
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where best-fit decreasing puts counts[length] documents of each length from 1 to capacity."""
    tree, ranges, runs, sequences = RoomTree(capacity), {}, [], 0

    def leave(room: int, first: int, number: int) -> None:
        if number:
            ranges.setdefault(room, []).append((first, number))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            room = tree.tightest(length)
            if room is None:
                room, number = capacity, -(-(total - placed) // (capacity // length))
                leave(room, sequences, number)
                sequences += number
            first, number = ranges[room].pop()
            tree.mark(room, bool(ranges[room]))
            # The tightest sequence keeps taking documents of this length until it has no room.
            fits, left = room // length, total - placed
            each, filled = (fits, min(number, left // fits)) if left >= fits else (left, 1)
            runs.append(Run(length, placed, placed + each * filled, each, first, capacity - room))
            placed += each * filled
            leave(room - each * length, first, filled)
            leave(room, first + filled, number - filled)
    return runs


def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The byte-level BPE whose tokens and ids the file lists, one base64 token and id per line."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Ids of texts, by tiktoken, or by the slower tokenizers where white space is too long for it.

    The same vocabulary as a JSON file for tokenizers lies beside the file of ranks.
    """

    def __init__(self, ranks_path: str) -> None:
        self.encoding = load_encoding(ranks_path)
        self.json_path = f"{os.path.splitext(ranks_path)[0]}.json"

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.json_path)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) >= 100_000 and LONG_SPACE.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.encoding.encode_ordinary(text)


def token_pieces(
    docs: DataFrame, ranks_path: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id_col, piece, start, length, ids_crc32): each document's ids and end_id, cut if longer than capacity.

    All pieces of a cut document but the first have capacity tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_path)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.array([*encoder.encode(text or ""), end_id], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                if len(ids) <= capacity:
                    cuts = [0, len(ids)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[start:end]))
            columns = [pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *columns],
                names=[id_col, "piece", "start", "length", "ids_crc32"],
            )

    pairs = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return pairs.mapInArrow(run, f"`{id_col}` bigint, {PIECES}")


def pack(
    docs: DataFrame,
    ranks_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """token_pieces with the sequence_id and the offset of each piece.

    A null text is a document with only end_id. Repeated rows are documents of
    their own, and an empty table gives no rows. Pieces of equal length keep the
    order in which the table is read.
    """
    pieces = checkpointed(token_pieces(docs, ranks_path, capacity, end_id, id_col, text_col))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        best_fit_plan(counts, capacity),
        "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint, at bigint",
    )
    # A length has few runs, since sequences with equal room are filled together.
    ranked = with_rank(pieces, "length", "rank").join(F.broadcast(plan), "length")
    step = F.col("rank") - F.col("first_rank")
    return ranked.where("rank >= first_rank and rank < end_rank").select(
        id_col,
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).cast("bigint").alias("sequence_id"),
        (F.col("at") + step % F.col("per_sequence") * F.col("length")).cast("bigint").alias("offset"),
    )
