"""Packing of tokenized documents into training sequences in one pass, with a few open windows.

Every task keeps a fixed number of open windows and puts each document into the
one with the least room that still takes it. If none does, the fullest window is
closed: the document's first tokens fill it up, and the rest is placed again. What
is left in the windows of all tasks is merged in groups, again into full
sequences. The very last tokens form sequences whose lengths are powers of two,
so that no sequence needs padding.
"""

from __future__ import annotations

import itertools
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.shared import checkpointed

TOKEN_BYTES = 4
# Words whose tokens a task remembers at a time.
WORDS_KEPT = 1 << 19
# Latin letters and the signs among them.
BEYOND_ASCII = range(0xC0, 0x250)
# All printable ASCII but capitals and apostrophes, which may start a run of their own.
PLAIN_SAMPLE = "abcdefghijklm-nopqrstuvwxyz 2024 v1.2!? 56789 (a) x=3; \"#$%&a*+,/ a:<>@ [\\]^_` {|}~"
# Tasks whose last windows one merging task takes.
MERGED_TASKS = 256
# Sequences whose rows travel together.
BATCH_SEQUENCES = 128
# Sequences are numbered from a multiple of two to this power in each task.
SEQUENCE_BITS = 32

PLACED = pa.schema(
    {
        "id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "task": pa.int64(),
    }
)
PLACED_DDL = "id bigint, start bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint, task bigint"


class Piece(NamedTuple):
    """Consecutive tokens of a document, packed as little-endian 32-bit integers."""

    doc: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        rest = self._replace(start=self.start + tokens, ids=self.ids[tokens * TOKEN_BYTES :])
        return self._replace(ids=self.ids[: tokens * TOKEN_BYTES]), rest

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_BYTES


class WordTokens(dict):
    """Packed tokens of each word, for a tokenizer that lower-cases and never joins text across white space.

    A plain word, of Latin letters, digits and printable signs, is looked up by its
    runs of letters, its digits and its other runs, if the tokenizer takes these
    apart, as a sample tells. Many words share such runs.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.runs: dict[str, bytes] = {}
        # What the model sees for each letter beyond ASCII, if letters around it stay in its run.
        shown = {code: self.split(f"a{chr(code)}a") for code in BEYOND_ASCII}
        self.letters = {code: runs[0][1:-1] for code, runs in shown.items() if len(runs) == 1}
        letters = "a-z" + "".join(map(chr, self.letters))
        self.run_pattern = re.compile(f"[{letters}]+|[0-9]|[^{letters}0-9]+")
        self.plain = re.compile(f"[!-&(-@\\[-~{letters}]+")
        if self.split(PLAIN_SAMPLE) != [run for word in PLAIN_SAMPLE.split() for run in self.run_pattern.findall(word)]:
            self.plain = re.compile("(?!)")

    def split(self, text: str) -> list[str]:
        """The runs that the tokenizer takes apart before its model sees them."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        normal = normalizer.normalize_str(text) if normalizer else text
        return [run for run, _ in splitter.pre_tokenize_str(normal)] if splitter else [normal]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
            self.runs.clear()
        text = word.decode("utf-8", "replace")
        if self.plain.fullmatch(text):
            runs = [text] if text.isalpha() else self.run_pattern.findall(text)
            ids = b"".join([self.runs.get(run) or self.run(run) for run in runs])
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def run(self, run: str) -> bytes:
        tokens = self.model.tokenize(run if run.isascii() else run.translate(self.letters))
        ids = self.runs[run] = b"".join([token.id.to_bytes(TOKEN_BYTES, "little") for token in tokens])
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.lower().split()))


class Windows:
    """At most `number` open windows of `capacity` tokens, ordered by the room they have left."""

    def __init__(self, capacity: int, number: int) -> None:
        self.capacity, self.number = capacity, number
        self.rooms: list[tuple[int, int]] = []
        self.open: dict[int, list[Piece]] = {}
        self.opened = itertools.count()

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece, and give every window that this fills."""
        while piece.length:
            at = bisect_left(self.rooms, (min(piece.length, self.capacity),))
            if at < len(self.rooms):
                room, window = self.rooms.pop(at)  # the tightest that takes it whole, or a whole window of it
            elif len(self.rooms) < self.number or piece.length >= self.capacity:
                room, window = self.capacity, next(self.opened)
                self.open[window] = []
            else:
                room, window = self.rooms.pop(0)
            placed, piece = piece.cut(room)
            self.open[window].append(placed)
            if placed.length == room:
                yield self.open.pop(window)
            else:
                insort(self.rooms, (room - placed.length, window))

    def left(self) -> Iterator[Piece]:
        """The pieces in open windows, fullest window first."""
        for _, window in self.rooms:
            yield from self.open[window]


def placed_rows(sequences: Iterator[list[Piece]], first_id: int) -> Iterator[pa.RecordBatch]:
    """Rows of the pieces of each sequence, numbered from first_id, in batches of some sequences."""
    numbered = enumerate(sequences, first_id)
    while some := list(itertools.islice(numbered, BATCH_SEQUENCES)):
        rows = []
        for sequence_id, pieces in some:
            offsets = itertools.accumulate((piece.length for piece in pieces), initial=0)
            rows += [(*piece, sequence_id, offset, None) for piece, offset in zip(pieces, offsets)]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PLACED)], schema=PLACED)


def left_rows(pieces: list[Piece], task: int) -> pa.RecordBatch:
    """Rows of pieces without a sequence yet, in their order."""
    rows = [(*piece, None, at, task) for at, piece in enumerate(pieces)]
    return pa.RecordBatch.from_pylist([dict(zip(PLACED.names, row)) for row in rows], schema=PLACED)


def merged(pieces: Iterator[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """The pieces one after another in full sequences, and those that don't fill one."""
    windows = Windows(capacity, 1)
    return [full for piece in pieces for full in windows.add(piece)], list(windows.left())


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """The pieces one after another in sequences whose lengths are falling powers of two."""
    sequences, total = [], sum(piece.length for piece in pieces)
    while total:
        length = 1 << (total.bit_length() - 1)
        full, pieces = merged(iter(pieces), length)
        # Fewer tokens than `length` are left, so that one sequence is full.
        sequences += full
        total -= length
    return sequences


def packed_tasks(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, windows: int) -> DataFrame:
    """Full sequences of each task, and rows without a sequence_id for the tokens left at its end."""

    def sequences(batches: Iterator[pa.RecordBatch], words: WordTokens, opened: Windows) -> Iterator[list[Piece]]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py() or b"") + end
                yield from opened.add(Piece(doc, 0, len(ids) // TOKEN_BYTES, ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, opened = TaskContext.get().partitionId(), Windows(capacity, windows)
        full = sequences(batches, WordTokens(tokenizer_path), opened)
        rest: list[Piece] = []

        def last() -> Iterator[list[Piece]]:
            closed, pieces = merged(opened.left(), capacity)
            rest.extend(pieces)
            yield from closed

        yield from placed_rows(itertools.chain(full, last()), task << SEQUENCE_BITS)
        yield left_rows(rest, task)

    return docs.mapInArrow(run, PLACED_DDL)


def merged_tasks(left: DataFrame, capacity: int, level: int, is_last: bool) -> DataFrame:
    """Full sequences from the tokens that groups of tasks left; the last group leaves nothing."""

    def run(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        group = key[0].as_py()
        ordered = rows.sort_by([("task", "ascending"), ("offset", "ascending")]).select(PLACED.names[:4])
        full, rest = merged((Piece(*row.values()) for row in ordered.to_pylist()), capacity)
        if is_last:
            full, rest = full + powers_of_two(rest), []
        first_id = (level << 2 * SEQUENCE_BITS - 8) + (group << SEQUENCE_BITS)
        return pa.Table.from_batches([*placed_rows(iter(full), first_id), left_rows(rest, group)], PLACED)

    group = F.floor(F.col("task") / MERGED_TASKS).cast("bigint")
    return left.groupBy(group.alias("group")).applyInArrow(run, PLACED_DDL)


def pack_in_windows(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    windows: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id_col, start, doc_tokens, ids, sequence_id, offset): every token of every document in one piece.

    A document is the tokens of its text and end_id. ids are a piece's tokens as
    little-endian 32-bit integers, start the number of its document's tokens before
    it, and offset its place in the sequence. The tokenizer must lower-case, and
    treat white space as a boundary and drop it.

    A null or empty text is a document of end_id alone, also one with a null id.
    Repeated rows are documents of their own, and an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string").cast("binary"))
    rows = checkpointed(packed_tasks(texts, tokenizer_path, capacity, end_id, windows))
    done, left = [rows.where("sequence_id is not null")], rows.where("sequence_id is null")
    tasks = (left.agg(F.max("task")).first()[0] or 0) + 1
    for level in itertools.count(1):
        tasks = -(-tasks // MERGED_TASKS)
        rows = checkpointed(merged_tasks(left, capacity, level, is_last=tasks == 1))
        done.append(rows.where("sequence_id is not null"))
        left = rows.where("sequence_id is null")
        if tasks == 1:
            break
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    return placed.select(F.col("id").alias(id_col), "start", "doc_tokens", "ids", "sequence_id", "offset")
