"""Links between paragraphs form the clusters that comparing all pairs of a band gives."""

import random

from pyspark.sql import functions as F

from touchline.llm import passages


def clusters(nodes, links):
    found = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_links_form_the_clusters_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(passages, "BAND_PART", 8)
    draw = random.Random(5)
    base, texts = [f"w{i}" for i in range(60)], []
    for _ in range(80):  # made-up copies of one paragraph, each with up to three other words
        words = list(base)
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(60)] = f"x{draw.randrange(1000)}"
        texts.append((len(texts), " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    single = passages.find_paragraphs(docs).groupBy("paragraph").agg(F.min("bands").alias("bands"))
    bands = {row.paragraph: row.bands for row in single.collect()}
    shingles = {row.paragraph: set(row.shingles) for row in passages.find_shingles(docs).collect()}
    every = [
        (a, b)
        for a in bands
        for b in bands
        if a < b
        and any(x == y for x, y in zip(bands[a], bands[b]))
        and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])
    ]
    links = [(row.a, row.b) for row in passages.similar_paragraphs(docs, single).collect()]
    assert every and {tuple(sorted(link)) for link in links} <= set(every)
    assert clusters(bands, links) == clusters(bands, every)
