"""Corpus operators against plain versions of what they compute, on small made-up rows."""

import re
import zlib

import numpy as np
import pytest
import xxhash

from touchline.llm import (
    decontamination,
    html_text,
    language,
    lattice,
    packing,
    passages,
    sharding,
    simhash,
    suffix_index,
    toxicity,
)


def rows_of(df):
    return [tuple(row) for row in df.collect()]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(corpus):
    found = simhash.near_duplicates(corpus)
    texts = {row.doc_id: row.text for row in corpus.collect()}
    got = rows_of(found)
    assert len(got) == corpus.count()
    assert all(value % (1 << 64) == plain_fingerprint(texts[doc_id]) for doc_id, value, _ in got)
    groups = {doc_id: group for doc_id, _, group in got}
    assert groups[4] == 3 and groups[6] == groups[7] == 5 and groups[None] is None


@pytest.mark.parametrize("paired", [1, 2000])
def test_links_connect_all_fingerprints_two_bits_apart(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", paired)
    random = np.random.default_rng(1)
    seeds = random.integers(-(2**63), 2**63 - 1, 20)
    values = sorted({int(seed ^ np.int64(1 << int(a)) ^ np.int64(1 << int(b))) for seed in seeds for a, b in random.integers(0, 63, (8, 2))})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 2)

    def groups(pairs):
        parent = {value: value for value in values}
        for _ in values:
            for a, b in pairs:
                parent[a] = parent[b] = min(parent[a], parent[b])
        return parent

    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    assert groups(rows_of(links)) == groups(near)


def test_packing_keeps_every_token_without_gaps(corpus, ranks):
    packed = packing.pack(corpus, ranks, capacity=64, end_id=2).toPandas()
    encoding = packing.load_encoding(ranks)
    total = sum(len(encoding.encode_ordinary(row.text or "")) + 1 for row in corpus.collect())
    assert packed["length"].sum() == total
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 64
    one = packed[packed["doc_id"] == 6].iloc[0]
    assert one["length"] == 1 and one["ids_crc32"] == zlib.crc32(np.array([2], "<u4"))


def test_plan_equals_best_fit_decreasing_document_by_document():
    counts = {int(length): int(n) for length, n in zip(range(1, 40, 3), np.random.default_rng(2).integers(1, 30, 13))}
    room = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [i for i, left in enumerate(room) if left >= length]
            if not fits:
                room.append(40)
                fits = [len(room) - 1]
            room[min(fits, key=lambda i: room[i])] -= length
    used = {}
    for run in packing.best_fit_plan(counts, 40):
        for rank in range(run.end_rank - run.first_rank):
            sequence = run.first_sequence + rank // run.per_sequence
            used[sequence] = used.get(sequence, 0) + run.length
    assert sorted(used.values()) == sorted(40 - left for left in room)


@pytest.mark.parametrize("limit", [64 << 20, 40])
def test_benchmark_words_are_found(spark, corpus, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BYTES_PER_PASS", limit)
    items = [(1, "Ferry left, the northern quay before dawn AND carried nine crates"), (2, "unlike all others"), (None, None), (3, "--")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {row.doc_id: row for row in decontamination.find_benchmark(corpus, benchmark).collect()}
    assert found[1]["items"] == found[2]["items"] == ["1"] and found[3]["items"] == ["2"]
    assert [(s.end - s.start) for s in found[1].hit_spans] == [11]
    assert found[6].n_words == 0 and found[9].hit_spans == []
    kept = {row.doc_id for row in decontamination.drop_contaminated(corpus, benchmark).collect()}
    assert kept == {5, 6, 7, 8, 9, None, 12}


def test_bytes_shared_with_smaller_documents_go(corpus):
    length, documents = 50, [(row.doc_id, (row.text or "").encode()) for row in corpus.collect()]
    order = {doc_id: suffix_index.LAST if doc_id is None else doc_id for doc_id, _ in documents}
    first = {}
    for doc_id, text in documents:
        for i in range(len(text) - length + 1):
            key = text[i : i + length]
            first[key] = min(first.get(key, order[doc_id]), order[doc_id])
    expected = []
    for doc_id, text in documents:
        gone = set()
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < order[doc_id]:
                gone.update(range(i, i + length))
        expected.append((str(doc_id), bytes(b for i, b in enumerate(text) if i not in gone)))
    found = suffix_index.with_repeats(corpus, length).select("doc_id", "_kept")
    assert sorted((str(doc_id), bytes(kept)) for doc_id, kept in rows_of(found)) == sorted(expected)
    assert suffix_index.drop_repeats(corpus, length).columns == corpus.columns


def test_languages_are_told_apart(spark):
    english = "the people of this town went to the river when the summer was over and the nights grew cold"
    german = "die leute aus dieser stadt gingen an den fluss als der sommer vorbei war und die nacht kalt wurde"
    texts = spark.createDataFrame([(1, english, "en"), (2, german, "de"), (3, None, "en"), (4, "12 !", None)], "doc_id bigint, text string, lang string")
    model = language.learn_languages(texts)
    asked = spark.createDataFrame([(1, "The summer nights"), (2, "Der kalte Fluss"), (3, None), (4, "7, 8.")], "doc_id bigint, text string")
    assert {row.doc_id: row.lang_pred for row in language.identify_languages(asked, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_shards_are_even_and_keep_copies_together(spark, corpus):
    texts = spark.createDataFrame([(i, "x" * (i % 97) + str(i // 2)) for i in range(400)], "doc_id bigint, text string")
    found = sharding.shard_documents(texts, shards=5).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 2
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in found.groupby("shard"))
    copies = sharding.shard_documents(corpus, shards=3).toPandas().set_index("doc_id")["shard"]
    assert copies[3] == copies[4] and copies[5] == copies[6]


def test_page_text_is_the_article(spark):
    page = (
        "<html><body class=no-sidebar><nav><a href=/>Home</a></nav><script>if (a < b) { x('<p>') }</script>"
        "<article><h1>A &amp; B</h1><p>One  line<br>and more of it.<p>Two.</article><div class=comments><p>Nice!</p></div>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "<p")], "page_id bigint, url string, html string")
    found = {row.page_id: (row.text, row.n_chars) for row in html_text.extract_pages(pages).collect()}
    assert found == {1: ("A & B\n\nOne line and more of it.\n\nTwo.", 37), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize("block", [4096, 7])
def test_close_vectors_are_counted_once(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK", block)
    random = np.random.default_rng(3)
    vectors = np.repeat(random.standard_normal((6, 32)), 5, axis=0) + 0.05 * random.standard_normal((30, 32))
    rows = [(i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)]
    odd = [(90, None, 1), (91, [0.0] * 32, 1), (92, [float("nan")] * 32, 1), (93, vectors[0].tolist(), None), (None, None, None)]
    found = lattice.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int"))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(30) % 2
    linked = (units @ units.T >= 0.98) & (label[:, None] == label) & ~np.eye(30, dtype=bool)
    got = {row.vec_id: row.n_links for row in found.collect()}
    assert [got[i] for i in range(30)] == linked.sum(axis=1).tolist() and linked.any()
    assert [got[i] for i in (90, 91, 92, 93, None)] == [0] * 5


def test_repeated_passage_is_named_with_its_keeper(spark):
    passage = (
        "Nobody at the harbour knew who had painted the boats. It must have been a long and cold night for the man with "
        "the brush. By noon the whole village had come down to look at them, and the baker brought bread for everyone."
    )
    texts = [(1, f"A start of some kind. {passage} An end."), (2, f"Here is something else entirely, you see. {passage} More."), (3, None)]
    found = passages.repeated_passages(spark.createDataFrame(texts, "doc_id bigint, text string"))
    got = {row.doc_id: [run.kept_in for run in row.repeats] for row in found.collect()}
    assert got == {1: [], 2: [[1]], 3: []}


def test_short_copies_are_repeats(spark):
    short = "Seven crates of pears were sold."
    texts = [(1, short), (2, short), (3, "Sold out"), (4, "sold\n\nout"), (5, "Sold"), (6, ""), (7, "Sold out early")]
    found = passages.repeated_passages(spark.createDataFrame(texts, "doc_id bigint, text string"))
    got = {row.doc_id: [(run.start, run.end, run.kept_in) for run in row.repeats] for row in found.collect()}
    assert got == {1: [], 2: [(0, 6, [1])], 3: [], 4: [(0, 2, [3])], 5: [], 6: [], 7: []}


def test_passage_within_unpunctuated_words_is_a_repeat(spark):
    shared = " ".join(f"s{i}" for i in range(50))
    texts = [(i, " ".join([*(f"a{i}x{j}" for j in range(30 * i)), shared, *(f"b{i}x{j}" for j in range(40))])) for i in range(1, 9)]
    texts += [(20, "so " * 90), (21, "and then " + "so " * 70), (22, " ".join(f"c{i}" for i in range(200)))]
    found = passages.repeated_passages(spark.createDataFrame(texts, "doc_id bigint, text string"))
    got = {row.doc_id: row for row in found.collect()}
    assert all(got[i].repeats[0].kept_in == [1] and 25 <= got[i].n_words <= 50 for i in range(2, 9))
    assert got[1].n_repeats == got[22].n_repeats == 0 and got[21].repeats[0].kept_in == [20]


def test_toxicity_is_learned_from_few_words(spark):
    filler = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows = [(i, " ".join([*filler[i % 250 : i % 250 + 20], *(["rotten"] if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(row[0], row[2]) for row in rows], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    asked = spark.createDataFrame([(1, "you rotten thing"), (2, "a kind word"), (3, None)], "doc_id bigint, text string")
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(asked, model).collect()}
    assert scores[1] > 0.5 > scores[2] == scores[3]


def test_empty_tables_give_empty_results(corpus, ranks):
    empty = corpus.limit(0)
    model = language.learn_languages(empty.withColumnRenamed("component", "lang"))
    results = [
        simhash.near_duplicates(empty),
        packing.pack(empty, ranks),
        suffix_index.with_repeats(empty),
        language.identify_languages(empty, model),
        sharding.shard_documents(empty),
        passages.repeated_passages(empty),
        toxicity.score_toxicity(empty, toxicity.learn_toxicity(empty, empty.selectExpr("doc_id", "n as toxic"))),
    ]
    assert [result.count() for result in results] == [0] * len(results)
