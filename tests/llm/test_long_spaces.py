"""Texts with very long white space are encoded like all others (texts made up here)."""

import os

from tokenizers import Tokenizer

from touchline.llm import packing


def test_two_million_spaces_are_packed(spark, ranks):
    text = "A pier" + " " * 2_000_000 + "and <|endoftext|>\n\n a boat"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert packing.Encoder(ranks).encode(text) == expected
    docs = spark.createDataFrame([(1, text), (2, "A pier")], "doc_id bigint, text string")
    rows = packing.pack(docs, ranks).where("doc_id = 1").collect()
    assert sum(row["length"] for row in rows) == len(expected) + 1


def test_both_encoders_agree(ranks):
    encoder = packing.Encoder(ranks)
    for text in ("It's 42 o'clock,  é\t\n\n", " " * 1000 + "x", "\x1c \u0085  ünder <|endoftext|>", "\n" * 99 + "日本 🙂"):
        assert encoder.encode(text) == encoder.tokenizer.encode(text, add_special_tokens=False).ids
