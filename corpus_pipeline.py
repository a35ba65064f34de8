"""Turns raw documents into packed training sequences.

The stages run in order over all that the one before kept: poor texts go, then
exact copies, near copies and documents with benchmark passages; what is left
is tokenized and packed. ``run`` saves each stage's result to the shared
folder before the next one reads it, so a lost executor costs one stage at most.

Rows are judged by their texts and told apart by their place in the stored files,
not by doc_id: of rows delivered twice one stays, two texts under one doc_id are
two documents, and rows without a doc_id are judged like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospark.llm import decontamination, exact_dedup, packing, quality, simhash
from hospark.llm.common import read, stored_row
from hospark.llm.tokens import tokenizer_file
from hospark.session import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, trained on ``labels``, accepts."""
    return quality.keep_good(docs, read(spark, sf_dir, "labels"), read(spark, sf_dir, "documents"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs, stored_row())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of close SimHash fingerprints."""
    return simhash.keep_one_per_group(docs, row=stored_row())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's tokens in the training sequences."""
    return packing.pack(docs, tokenizer_file(packing.TOKENIZER))


STAGES = [
    ("quality", keep_good_texts),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the whole ``documents`` table of a source folder."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
