"""From raw documents to tokens for training: five stages, each over all that
the stage before it kept.

``run(spark, folder)`` reads the documents table of a folder, writes what each
stage returns as Parquet to the session's shared folder, and returns the last.
Every stage but the last returns the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablelens.llm import decontamination, line_dedup, ngram_join, piece_tokenizer, quality_rules
from tablelens.session import scratch_path
from tablelens.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break a quality rule go."""
    return quality_rules.keep_documents(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each line stays where it occurs first; documents with nothing of their own go."""
    return line_dedup.without_repeated_lines(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates stays."""
    return ngram_join.one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return decontamination.remove_passages(docs, read_table(spark, folder, "benchmark"))


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their tokens."""
    return piece_tokenizer.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], piece_tokenizer.VOCABULARY_FILE))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("SentencePiece encoding", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, each written and read again."""
    docs = read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{i + 1}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
