import os

import pytest


@pytest.fixture(scope="session")
def ranks():
    """Token ranks of a public byte-level BPE vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents made up for the tests: copies, a shared passage, odd and empty texts, repeated and missing ids."""
    passage = "the slow ferry left the northern quay before dawn and carried nine crates of pears to the island market again"
    texts = [
        (1, f"First come some words. {passage}. And then an end of its own."),
        (2, f"Quite another start here {passage}. Nothing else is shared."),
        (3, "Quite another start here, unlike all others in tone."),
        (4, "Quite another start here, unlike all others in tone."),
        (5, ""),
        (6, None),
        (7, "  \n\t "),
        (8, "é" * 80),
        (9, "aaaa " * 300),
        (9, "aaaa " * 300),
        (None, "A text without an id, but with quite a few words in it."),
        (12, "word " * 3000 + "end"),
    ]
    rows = [(doc_id, text, "x", 0) for doc_id, text in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, component string, n int")
