"""Clean a document corpus and encode it for training.

Each stage takes the documents its predecessor kept, written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.bpe import RANK_FILE, read_ranks, tokenize
from lotlens.llm.common import materialise, read
from lotlens.llm.decontamination import drop_contaminated
from lotlens.llm.line_dedup import dedupe_lines
from lotlens.llm.simhash import keep_first_copies
from lotlens.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Toxic documents go; the lexicon is learned from the labels table."""
    return drop_toxic(docs, read(spark, sf_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that repeat an earlier one go; every document stays."""
    columns = docs.columns
    return dedupe_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return keep_first_copies(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark passages go."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (packed, little-endian unsigned 32-bit) and the text they decode to."""
    ranks = read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return tokenize(docs, ranks)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("simhash near-dedup", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_texts),
    ("bpe encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
