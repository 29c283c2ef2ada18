"""Benchmark words in documents against a plain search for every window (texts made up here)."""

import random
import sys

import pytest

from touchline.llm import decontamination


def plain(text, items, width):
    """Words of text, how many lie in a window of an item, and the items found."""
    words, hit, found = text.lower().split(), set(), set()
    for name, item in items:
        own = item.lower().split()
        size = min(width, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("bytes_per_pass", [32 << 20, 300])
def test_hits_equal_a_plain_search_in_one_pass_or_many(spark, monkeypatch, bytes_per_pass):
    monkeypatch.setattr(decontamination, "BYTES_PER_PASS", bytes_per_pass)
    draw = random.Random(1)
    items = [(i, " ".join(draw.choices("abcde", k=draw.randrange(0, 14)))) for i in range(60)]
    texts = [" ".join(draw.choices("Abcdef", k=draw.randrange(0, 60))) for _ in range(80)]
    found = decontamination.find_benchmark(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
        spark.createDataFrame(items, "item_id bigint, text string"),
        width=6,
    )
    for row in found.collect():
        hits = sum(span["end"] - span["start"] for span in row["hit_spans"])
        assert (row["n_words"], hits, row["items"]) == plain(texts[row["doc_id"]], items, 6)


def test_index_takes_at_most_ten_times_its_text():
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(2000)]
    text = " ".join(draw.choices(words, k=100_000)).encode()
    grams = decontamination.index_items([(1, text)], 10)
    arrays = [grams.words, *(array for arrays in grams.by_length.values() for array in arrays)]
    vocabulary = sys.getsizeof(grams.vocabulary) + sum(map(sys.getsizeof, grams.vocabulary))
    assert sum(array.nbytes for array in arrays) + vocabulary < 10 * len(text)
