"""Corpus jobs: one function (spark, tables_dir) -> DataFrame for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    centroids,
    decontamination,
    html_text,
    language,
    lattice,
    open_windows,
    packing,
    passages,
    resampling,
    sharding,
    simhash,
    suffix_index,
    toxicity,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), width=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(_table(spark, tables_dir, "documents"), ranks, capacity=1024, end_id=2)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    found = decontamination.find_benchmark(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), width=10
    )
    hits = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def suffix_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document inside 50-byte strings that an earlier document has too."""
    found = suffix_index.with_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"), length=50)
    removed = F.aggregate("_removed", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        (F.length("_kept") + removed).cast("bigint").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("_removed").cast("bigint").alias("n_spans"),
        F.sha2("_kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard out of 24 for every document, with equal texts together and near-equal sums of bytes."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"), shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = _table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(_table(spark, tables_dir, "pages"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of near duplicates and group of every embedding, within its label."""
    return lattice.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), least_cosine=0.98)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of each document that an earlier document has too."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components, with the inertia of the clustering."""
    found = centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"), clusters=16, rounds=3, seed="1")
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every document for resembling the benchmark, and a draw of a tenth of them."""
    docs, target = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return resampling.resample(docs, target, percent=10, least_words=20, longest=1, buckets=10_000, seed="2024")


def window_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    placed = open_windows.pack_in_windows(_table(spark, tables_dir, "documents"), tokenizer, capacity=2048, end_id=1)
    return placed.select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / open_windows.TOKEN_BYTES).alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
