"""Every token comes back once and in order, and no sequence needs padding (texts made up here)."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm import open_windows


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def whole_texts(tokenizer_path, texts, end_id=1):
    """Tokens of each text as the tokenizer gives them for the text in one piece."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id] for text in texts]


def check(rows, expected, capacity):
    """Documents and sequences have no gaps; returns the lengths of all sequences."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids
        docs[row["doc_id"]].append((row["start"], ids, row["doc_tokens"]))
        sequences[row["sequence_id"]].append((row["offset"], len(ids)))
    assert docs.keys() == expected.keys()
    for doc, pieces in docs.items():
        joined = []
        for start, ids, doc_tokens in sorted(pieces):
            assert start == len(joined) and doc_tokens == len(expected[doc])
            joined += ids
        assert joined == expected[doc]
    lengths = []
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        lengths.append(end)
    assert all(length == capacity or length < capacity and length & (length - 1) == 0 for length in lengths)
    return lengths


@pytest.mark.parametrize("partitions, merged_tasks, windows", [(1, 256, 8), (7, 2, 3), (5, 256, 1)])
def test_round_trip_without_padding(spark, tokenizer_path, monkeypatch, partitions, merged_tasks, windows):
    draw = random.Random(partitions)
    words = ["Harbour", "l'été", "it's", "<|endoftext|>", "42nd", "ΟΔΟΣ", "école", "́x", "…", "İzmir", "日本語", "🙂"]
    spaces = [" ", "\n\n", "\t", " ", " ", "\u0085", "\x1c", "\r\n"]
    texts = ["".join(w + draw.choice(spaces) for w in draw.choices(words, k=draw.randrange(60))) for _ in range(150)]
    texts += [None, "", "  \n ", "pier " * 5000, "a" * 3000, " " * 50_000 + "x"]
    expected = dict(enumerate(whole_texts(tokenizer_path, texts)))
    monkeypatch.setattr(open_windows, "MERGED_TASKS", merged_tasks)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(partitions)
    packed = open_windows.pack_in_windows(docs, tokenizer_path, capacity=128, windows=windows)
    lengths = check(packed.collect(), expected, 128)
    assert sum(length < 128 for length in lengths) <= 7


def test_repeated_rows_missing_ids_and_empty_table(spark, tokenizer_path):
    docs = spark.createDataFrame([(1, "pier", 0), (1, "pier", 0), (None, None, 0)], "doc_id bigint, text string, start int")
    rows = open_windows.pack_in_windows(docs, tokenizer_path, capacity=4).collect()
    assert sum(len(row["ids"]) for row in rows) == 5 * open_windows.TOKEN_BYTES
    assert open_windows.pack_in_windows(docs.where("false"), tokenizer_path).collect() == []


def test_documents_that_fit_stay_whole(spark, tokenizer_path):
    sizes = [5, 3, 4, 2, 2]  # tokens of each text, without the end of the document
    docs = spark.createDataFrame(
        [(i, "pier " * size) for i, size in enumerate(sizes)], "doc_id bigint, text string"
    ).coalesce(1)
    rows = open_windows.pack_in_windows(docs, tokenizer_path, capacity=10, windows=4).collect()
    assert {row["doc_id"]: row["sequence_id"] for row in rows if row["start"] == 0 and row["doc_id"] in (0, 1)} == {0: 0, 1: 0}
