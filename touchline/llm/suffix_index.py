"""Exact removal of long repeated passages with a logarithmic family of suffix arrays.

A byte goes if some string of `length` bytes around it also starts in a document
with a smaller id. Only suffixes that can matter are sorted. The least hash of
the `length - GRAM + 1` short grams in a string marks an anchor, the same one
wherever the string occurs, so strings without a common anchor need no
comparison:

1. each scan batch sends the hashes of its anchors to buckets, which tell the
   documents which of their anchors occur elsewhere;
2. the text around those anchors goes to buckets by anchor;
3. a bucket takes it in batches by document id. Each batch gets a suffix array,
   which is merge-scanned against the existing levels for matches of full
   length and then becomes a level itself; levels of similar size are merged.

Documents are dealt over slices for the steps that need their text. Batches and
slices send one entry for whatever they hold many times, so that a passage in a
third of all documents reaches its bucket once per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from zstandard import compress, decompress

GRAM = 20
# Text that is hashed at once, and text of a scan batch whose anchors are sent together.
BYTES_AT_ONCE = 1 << 18
BYTES_PER_BATCH = 1 << 23
# Suffixes that are sorted as one batch, and suffixes about which a family is closed.
SUFFIXES_AT_ONCE = 1 << 17
SUFFIXES_PER_FAMILY = 1 << 20
# A document without an id comes after all others.
LAST = np.iinfo(np.int64).max

BASE, MIX, SPREAD = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

ANCHORS = "bucket int, codes binary, owners binary, known binary"
REPEATED = "slice int, pairs binary"
CONTEXTS = "bucket int, text binary, sizes binary, codes binary, places binary, known binary"
SPANS = "slice int, spans binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def _pair(owners: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """One number for a document and an anchor."""
    return _mixed(owners ^ (anchors * SPREAD))


def _part(numbers: np.ndarray, slices: int) -> np.ndarray:
    return (numbers % np.uint64(slices)).astype(np.int64)


def _short(codes: np.ndarray, slices: int) -> np.ndarray:
    """Hashes with 32 bits besides those that choose the bucket."""
    return (codes >> np.uint64(32)) * np.uint64(slices) + (codes & np.uint64(0xFFFFFFFF)) % np.uint64(slices)


class Powers:
    """Powers of the hash base and of its inverse, as many as were asked for so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < number:
            steps = np.ones(number, np.uint64)
            self.up, self.down = (np.multiply.accumulate(np.r_[steps[:1], steps[1:] * x]) for x in (BASE, INVERSE))
        return self.up[:number], self.down[:number]


def find_anchors(data: np.ndarray, ends: np.ndarray, length: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of length bytes that lie within one document.

    data holds the documents one after the other, ends where each ends. Returns
    the anchors' hashes and the first and last start of the strings that each
    anchor stands for.
    """
    grams, width = len(data) - GRAM + 1, length - GRAM + 1
    if grams < width:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64))
    up, down = powers.upto(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up)])
    hashes = _mixed((sums[GRAM:] - sums[:-GRAM]) * down[:grams])
    place = np.uint64((1 << max(24, int(grams).bit_length())) - 1)
    least = hashes & ~place | np.arange(grams, dtype=np.uint64)
    have = 1
    while have < width:  # the least hash, and the first place of it, in ever wider windows
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    inside = np.ones(len(least), bool)
    for end in ends[ends < len(data)].tolist():
        inside[max(0, end - length + 1) : end] = False
    starts = np.flatnonzero(inside)
    anchors = (least[starts] & place).astype(np.int64)
    new = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(new[1:], len(starts)) - 1
    return hashes[anchors[new]], starts[new], starts[last[: len(new)]]


def _document_anchors(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Number of the text, hash, first and last string start of all anchors; starts count from the text's own."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data, powers, found = np.frombuffer(texts.buffers()[2] or b"", np.uint8), Powers(), []
    part = (offsets[1:] - offsets[0]) // BYTES_AT_ONCE
    for cut in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
        if len(cut):
            low, ends = offsets[cut[0]], offsets[cut + 1]
            codes, first, last = find_anchors(data[low : ends[-1]], ends - low, length, powers)
            text = np.searchsorted(ends - low, first, side="right")
            begins = (offsets[cut] - low)[text]
            found.append((text + cut[0], codes, first - begins, last - begins))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros(0, np.int64) for _ in range(4))


def _deal(keys: np.ndarray, *columns: np.ndarray) -> dict[int, list[np.ndarray]]:
    """The rows of columns for each key, in their order."""
    order = np.argsort(keys, kind="stable")
    distinct, first = np.unique(keys[order], return_index=True)
    parts = [np.split(column[order], first[1:]) for column in columns]
    return {int(key): [part[i] for part in parts] for i, key in enumerate(distinct)}


def _blobs(schema: str, rows: list[tuple]) -> pa.Table:
    """A table with an int column and binary columns that hold compressed arrays, column by column."""
    names = [column.split()[0] for column in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    packed = ([compress(x if isinstance(x, bytes) else x.T.tobytes(), 1) for x in column] for column in columns[1:])
    arrays = [pa.array(columns[0], pa.int32()), *(pa.array(column, pa.binary()) for column in packed)]
    return pa.Table.from_arrays(arrays, names=names)


def _joined(table: pa.Table, name: str, kind: type, width: int = 1) -> np.ndarray:
    """The arrays of a binary column of _blobs, one after the other; width columns make a matrix."""
    parts = [np.frombuffer(decompress(part.as_py()), kind) for part in table.column(name)]
    if width > 1:
        return np.concatenate([np.zeros((0, width), kind), *(part.reshape(width, -1).T for part in parts)])
    return np.concatenate([np.zeros(0, kind), *parts])


class SuffixFamily:
    """Sorted suffixes of fixed length with the smallest document that has each, in levels of growing size."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Add a batch, in order of document; True for suffixes that a smaller document has."""
        order = np.argsort(suffixes, kind="stable")
        batch, owners = suffixes[order], documents[order]
        new = np.concatenate([[True], batch[1:] != batch[:-1]])
        found = owners > owners[new][np.cumsum(new) - 1]
        for level, smallest in self.levels:
            at = np.minimum(np.searchsorted(level, batch), len(level) - 1)
            found |= (level[at] == batch) & (smallest[at] < owners)
        self.levels.append((batch[new], owners[new]))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (older, first), (newer, second) = self.levels[-2:]
            both, owners = np.concatenate([older, newer]), np.concatenate([first, second])
            merged = np.argsort(both, kind="stable")  # of equal suffixes the older, smaller document comes first
            both, owners = both[merged], owners[merged]
            new = np.concatenate([[True], both[1:] != both[:-1]])
            self.levels[-2:] = [(both[new], owners[new])]
        result = np.empty(len(found), bool)
        result[order] = found
        return result


def match_contexts(contexts: list[bytes], documents: np.ndarray, length: int) -> list[np.ndarray]:
    """For each context, which of its strings of length bytes a smaller document has. Documents ascend."""
    family, flags, start = SuffixFamily(), [], 0
    numbers = np.array([len(context) - length + 1 for context in contexts], np.int64)
    batches = np.cumsum(numbers) // SUFFIXES_AT_ONCE
    for end in [*(np.flatnonzero(np.diff(batches)) + 1).tolist(), len(contexts)]:
        data = np.frombuffer(b"".join(contexts[start:end]), np.uint8)
        sizes = numbers[start:end]
        begins = np.concatenate([[0], np.cumsum(sizes + length - 1)[:-1]])
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        windows = np.lib.stride_tricks.sliding_window_view(data, length)[np.repeat(begins, sizes) + within]
        suffixes = np.ascontiguousarray(windows).view(f"S{length}").ravel()
        found = family.add(suffixes, np.repeat(documents[start:end], sizes))
        flags += np.split(found, np.cumsum(sizes)[:-1])
        start = end
    return flags


def _runs(flags: np.ndarray) -> np.ndarray:
    """(start, end) of every run of True."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags, [0]]))).reshape(-1, 2)


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A scan batch in parts of about BYTES_PER_BATCH of text."""
    sizes = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)
    cuts = (np.flatnonzero(np.diff(np.cumsum(sizes) // BYTES_PER_BATCH)) + 1).tolist()
    return (batch.slice(start, end - start) for start, end in zip([0, *cuts], [*cuts, len(sizes)]))


def _share_anchors(length: int, slices: int) -> Callable:
    """Step 1, in scan batches: one (anchor, document) for each anchor, and what repeats within the batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in _portions(batch)):
            keys = batch.column(0).to_numpy().view(np.uint64)
            text, codes = _document_anchors(batch.column(1), length)[:2]
            codes = _short(codes.astype(np.uint64), slices)
            order = np.argsort(codes, kind="stable")
            text, codes = text[order], codes[order]
            new = np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)]
            group = np.cumsum(new) - 1
            shared = (np.bincount(group[text != text[new][group]], minlength=new.sum()) > 0)[group]
            owners = keys[text[shared]]
            pairs, first = np.unique(_pair(owners, codes[shared]), return_index=True)
            known = _deal(_part(owners[first], slices), pairs)
            one = np.flatnonzero(new)[np.argsort(text[new], kind="stable")]  # in order of document, to compress well
            sent = (codes[one] // np.uint64(slices)).astype(np.uint32)
            dealt = _deal(_part(codes[one], slices), sent, keys[text[one]])
            rows = [(i, *dealt.get(i, (b"", b"")), *known.get(i, (b"",))) for i in sorted({*dealt, *known})]
            yield from _blobs(ANCHORS, rows).to_batches()

    return run


def _tell_documents(slices: int) -> Callable:
    """Step 1, in buckets: (document, anchor) pairs of the anchors that several batches sent, by slice."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        codes, owners = _joined(table, "codes", np.uint32), _joined(table, "owners", np.uint64)
        _, at, counts = np.unique(codes, return_inverse=True, return_counts=True)
        again = counts[at] > 1
        pairs = _pair(owners[again], codes[again].astype(np.uint64) * np.uint64(slices) + np.uint64(bucket))
        rows = [(i, *part) for i, part in _deal(_part(owners[again], slices), pairs).items()]
        return _blobs(REPEATED, [*rows, (bucket, _joined(table, "known", np.uint8))])

    return run


def _share_contexts(length: int, slices: int) -> Callable:
    """Step 2, in slices: the text around repeated anchors, once for each smallest document that has it."""

    def run(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        texts = pa.concat_arrays(docs.column("_text").chunks) if docs.num_rows else pa.array([], pa.binary())
        keys = docs.column("_key").to_numpy().view(np.uint64)
        documents = docs.column("_order").to_numpy()
        text, codes, first, last = _document_anchors(texts, length)
        codes = _short(codes.astype(np.uint64), slices)
        hit = np.isin(_pair(keys[text], codes), _joined(repeated, "pairs", np.uint64))
        text, codes, first, last = text[hit], codes[hit], first[hit], last[hit]
        contexts, current, body = [], -1, b""
        for number, start, end in zip(text.tolist(), first.tolist(), (last + length).tolist()):
            if number != current:
                current, body = number, texts[number].as_py()
            contexts.append(body[start:end])
        owners = documents[text]
        covered = owners > _smallest(contexts, owners)
        spans = np.column_stack([keys[text].view(np.int64), first, last + length])
        known = _deal(_part(keys[text[covered]], slices), spans[covered])
        open_ = np.flatnonzero(~covered)
        places = np.column_stack([spans[open_, :2], owners[open_]])
        sent = (codes[open_] // np.uint64(slices)).astype(np.uint32)
        dealt = _deal(_part(codes[open_], slices), open_, sent, places)
        rows = []
        for i in sorted({*dealt, *known}):
            chosen, anchors, where = dealt.get(i, (np.zeros(0, np.int64), b"", b""))
            parts = [contexts[j] for j in chosen.tolist()]
            sizes = np.array([len(part) for part in parts], np.uint16)
            rows.append((i, b"".join(parts), sizes, anchors, where, *known.get(i, (b"",))))
        return _blobs(CONTEXTS, rows)

    return run


def _smallest(contexts: list[bytes], documents: np.ndarray) -> np.ndarray:
    """The smallest document with the same context, for each."""
    smallest: dict[bytes, int] = {}
    for context, document in zip(contexts, documents.tolist()):
        if document < smallest.get(context, LAST + 1):
            smallest[context] = document
    return np.array([smallest[context] for context in contexts], np.int64)


def _match_buckets(length: int, slices: int) -> Callable:
    """Step 3, in buckets: the spans of each document that a smaller document has too, by slice."""

    def run(table: pa.Table) -> pa.Table:
        sizes, codes = _joined(table, "sizes", np.uint16).astype(np.int64), _joined(table, "codes", np.uint32)
        keys, first, owners = _joined(table, "places", np.int64, 3).T
        contexts = []
        for part, lengths in zip(table.column("text"), table.column("sizes")):
            text, ends = decompress(part.as_py()), np.cumsum(np.frombuffer(decompress(lengths.as_py()), np.uint16), dtype=int)
            contexts += [text[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]
        covered = owners > _smallest(contexts, owners)
        whole = np.column_stack([keys, first, first + sizes])[covered]
        spans = [_joined(table, "known", np.int64, 3), whole]
        # What is left has no smaller document with the whole context. Anchors with
        # a single context are done; the others may share shorter strings.
        left = np.flatnonzero(~covered)
        distinct: dict[bytes, list[int]] = {}
        for i in left[np.argsort(owners[left], kind="stable")].tolist():
            distinct.setdefault(contexts[i], []).append(i)
        one = np.array([same[0] for same in distinct.values()], np.int64)
        _, at, counts = np.unique(codes[one], return_inverse=True, return_counts=True)
        suffixes = np.cumsum(np.bincount(at, (sizes[one] - length + 1) * (counts[at] > 1)))
        # Strings only match under one anchor, so a few anchors at a time have a family of their own.
        families = _deal((suffixes[at] // SUFFIXES_PER_FAMILY)[counts[at] > 1], one[counts[at] > 1])
        for (chosen,) in families.values():
            flags = match_contexts([contexts[i] for i in chosen.tolist()], owners[chosen], length)
            for i, flag in zip(chosen.tolist(), flags):
                for start, end in _runs(flag).tolist() if flag.any() else ():
                    same = distinct[contexts[i]]
                    begins = first[same] + start
                    spans.append(np.column_stack([keys[same], begins, begins + end - start - 1 + length]))
        found = np.concatenate(spans)
        return _blobs(SPANS, [(i, part) for i, (part,) in _deal(_part(found[:, 0].view(np.uint64), slices), found).items()])

    return run


def _whole_characters(gone: np.ndarray, text: bytes) -> np.ndarray:
    """gone, with all bytes of each UTF-8 character that loses one."""
    begins = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    begins[:1] = True
    return np.logical_or.reduceat(gone, np.flatnonzero(begins))[np.cumsum(begins) - 1]


def _merge_spans(length: int, schema: pa.Schema, characters: bool) -> Callable:
    """Last step, in slices: the documents with their merged spans and what is left of their text."""

    def run(docs: pa.Table, spans: pa.Table) -> pa.Table:
        found = _joined(spans, "spans", np.int64, 3)
        by_key = {key: part for key, (part,) in _deal(found[:, 0], found[:, 1:]).items()}
        removed, kept = [], []
        for key, text in zip(docs.column("_key").to_pylist(), docs.column("_text").to_pylist()):
            runs, text = np.zeros((0, 2), np.int64), text or b""
            if key in by_key:
                steps = np.zeros(len(text) + 1, np.int64)
                np.add.at(steps, by_key[key][:, 0], 1)
                np.add.at(steps, by_key[key][:, 1], -1)
                gone = np.cumsum(steps)[:-1] > 0
                gone = _whole_characters(gone, text) if characters else gone
                runs, text = _runs(gone), np.frombuffer(text, np.uint8)[~gone].tobytes()
            removed.append([{"start": start, "end": end} for start, end in runs.tolist()])
            kept.append(text)
        docs = docs.drop_columns(["_key", "_order", "_slice", "_text"])
        for name, values in (("_removed", removed), ("_kept", kept)):
            docs = docs.append_column(name, pa.array(values, schema.field(name).type))
        return docs.cast(schema)

    return run


def with_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", characters: bool = False
) -> DataFrame:
    """docs without text_col, with _removed (byte spans) and _kept (the other bytes).

    A byte is removed if a string of length bytes that covers it starts in a
    document with a smaller id too; matches never cross documents, and what is
    removed elsewhere still counts. A null text is empty. Documents with equal
    ids never remove anything from each other; a document without an id comes
    after all that have one. With characters, spans are widened to whole
    characters, so that _kept is valid text.
    """
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(
        *(column for column in docs.columns if column != text_col),
        F.xxhash64(id_col, text_col).alias("_key"),
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST)).alias("_order"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("_text"),
    ).withColumn("_slice", F.expr(f"cast(pmod(cast(_key as decimal(20)) + if(_key < 0, 18446744073709551616BD, 0BD), {slices}) as int)"))
    result = docs.drop(text_col).withColumns(
        {"_removed": F.lit(None).cast("array<struct<start:bigint,end:bigint>>"), "_kept": F.lit(None).cast("binary")}
    )
    anchors = dealt.select("_key", "_text").mapInArrow(_share_anchors(length, slices), ANCHORS)
    repeated = anchors.groupBy("bucket").applyInArrow(_tell_documents(slices), REPEATED)
    by_slice = dealt.groupBy("_slice")
    contexts = by_slice.cogroup(repeated.groupBy("slice")).applyInArrow(_share_contexts(length, slices), CONTEXTS)
    spans = contexts.groupBy("bucket").applyInArrow(_match_buckets(length, slices), SPANS)
    merge = _merge_spans(length, to_arrow_schema(result.schema), characters)
    return by_slice.cogroup(spans.groupBy("slice")).applyInArrow(merge, result.schema)


def drop_repeats(docs: DataFrame, length: int = 50, text_col: str = "text") -> DataFrame:
    """docs with repeated passages cut out of text_col; documents of which nothing is left go.

    A character that loses one of its bytes goes as a whole.
    """
    found = with_repeats(docs, length, text_col=text_col, characters=True)
    left = found.where((F.size("_removed") == 0) | (F.length("_kept") > 0))
    return left.withColumn(text_col, F.col("_kept").cast("string")).select(docs.columns)
