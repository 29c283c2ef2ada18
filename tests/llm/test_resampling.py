"""Importance weights are compared with a plain count of n-grams (texts made up here)."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from touchline.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BUCKETS = 97


def plain_features(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    grams = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(gram.encode()) % BUCKETS for gram in grams]


def plain_resample(docs, target, percent, least_words, longest, seed):
    features = {i: plain_features(text, longest) for i, text in docs.items()}
    raw = Counter(b for _, found in features.values() for b in found)
    wanted = Counter(b for text in target for b in plain_features(text, longest)[1])
    raw_total, total = sum(raw.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * raw_total / ((raw[b] + 1) * total))) for b in range(BUCKETS)]
    rows = {}
    for i, (_, found) in features.items():
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        draw = (int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log(draw))))
    enough = [i for i in rows if features[i][0] >= least_words]
    drawn = sorted(enough, key=lambda i: (-rows[i][2], i))[: percent * len(enough) // 100]
    ranks = {i: rank for rank, i in enumerate(drawn, 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_draw_equal_a_plain_count(spark, monkeypatch, longest):
    draw = random.Random(3)
    words = ["Kai", "pier", "ÉTÉ", "straße", "x2", "7", "tide", "don't", "日本", "rope", "a-b"]
    docs = {i: " ,\n".join(draw.choices(words, k=draw.randrange(0, 40))) for i in range(200)}
    docs |= {200: None, 201: "", 202: " \t!?", 203: "tide " * 70_000, 204: "one", 205: "One."}
    target = ["tide pier rope", None, "tide x2 été", ""]
    monkeypatch.setattr(resampling, "RUN_BYTES", 500)
    found = resampling.resample(
        spark.createDataFrame([(i, text, 1) for i, text in docs.items()], "doc_id bigint, text string, rank int").repartition(3),
        spark.createDataFrame([(text,) for text in target], "text string"),
        percent=15, least_words=9, longest=longest, buckets=BUCKETS, seed="s",
    )
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == plain_resample(docs, target, 15, 9, longest, "s")


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    schema = "doc_id bigint, text string"
    docs = spark.createDataFrame([(1, "tide and rope"), (1, "tide and rope"), (None, "tide")], schema)
    rows = resampling.resample(docs, docs, percent=100, least_words=1).collect()
    assert sorted(row["rank"] for row in rows) == [1, 2, 3]
    empty = docs.where("false")
    assert resampling.resample(empty, docs).collect() == []
    assert {row["rank"] for row in resampling.resample(docs, empty, percent=0, least_words=0).collect()} == {None}
