"""From raw documents to packed training sequences.

run() applies the stages in turn. Each stage works on all documents that the
stage before it kept; its result is written to the cluster's shared folder and
read again, so that a lost executor never costs more than one stage. A stage's
result is deleted once the next one is written, which leaves only the last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, language, packing, simhash, suffix_index
from touchline.session import run_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go."""
    return language.keep_identified(docs, language.learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, width=3, max_bits=2)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 bytes or more that an earlier document has."""
    return suffix_index.drop_repeats(docs, length=50).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), width=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document in training sequences of 1024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), capacity=1024)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_documents),
    ("best_fit_packing", pack_sequences),
]


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of sf_dir; returns what the last one does."""
    folder, docs = run_folder(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        if before:
            _delete(spark, f"{folder}/{before}")
        docs, before = spark.read.parquet(f"{folder}/{name}"), name
    return docs
