"""The corpus stages in a row over a small folder of tables (texts made up here)."""

import os
from urllib.parse import urlparse

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch):
    leaked = "which of the nine harbour bells rings first when the fog comes in from the north at dawn"
    texts = [
        (1, "The ferry left the quay before dawn with nine crates of pears for the island.", "en"),
        (2, "The ferry left the quay before dawn with nine crates of pears for the island.", "en"),
        (3, "Un vieux bateau attend la marée dans le petit port depuis hier soir.", "fr"),
        (4, f"Somebody asked {leaked} and nobody could say.", "en"),
        (5, "12345 !!", "en"),
        (6, None, "en"),
    ]
    rows = [(i, text, lang, "made up", len(text or "")) for i, text, lang in texts]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, scratch)
    assert {row["doc_id"] for row in packed.collect()} == {1, 3}
    last_stage = os.path.dirname(urlparse(packed.inputFiles()[0]).path)
    stages = [name for name in os.listdir(os.path.dirname(last_stage)) if not name.startswith(".")]
    assert stages == [os.path.basename(last_stage)]
