"""Prepare ``documents`` for training: quality rules, near-dedup, secrets, source mix, token ids.

Every stage takes ``(spark, docs, folder)``, works on all documents that the stage before
left, and returns a DataFrame that is written before the next stage reads it.  All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeworks.llm import bpe, mixing, quality, secret_scan, simhash_dedup
from edgeworks.session import work_dir
from edgeworks.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject; cutoffs come from the labelled documents."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    cutoffs = quality.risk_controlled_cutoffs(quality.good_labels(docs, labels))
    return quality.keep_good(docs, cutoffs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash_dedup.keep_one_of_each(docs, shingle=3, max_bits=2)


def secret_scans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars`` follows the new text."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents until the sources have their target weights."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, and the text they decode to, as digests."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return bpe.round_trip_digests(docs, file.read())


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_dedup),
    ("secret scans", secret_scans),
    ("source mix", source_mix),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    root = work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
