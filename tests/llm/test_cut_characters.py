"""Characters at and outside the edges of passages that are cut out."""

from touchline.llm import suffix_index


def test_characters_outside_the_passage_stay(spark):
    passage = "the slow ferry left the northern quay before dawn and carried nine crates"
    # Made-up texts: a replacement character that was there before, and characters that share their first byte.
    rows = [(1, f"{passage}\u00e9"), (2, f"A \ufffd sign. {passage}\u00e8 B \ufffd")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {row.doc_id: row.text for row in suffix_index.drop_repeats(docs, 50).collect()}
    assert got == {1: rows[0][1], 2: "A \ufffd sign.  B \ufffd"}
