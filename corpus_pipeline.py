"""From raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage before it
kept, and returns a DataFrame. :func:`run` writes every result as Parquet to shared
storage and reads it back as the next stage's documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiptally.llm import bpe, exact_dedup, mixing, near_dedup, quality
from shiptally.llm.storage import chosen_documents, stored

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accept_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal up to white space."""
    return chosen_documents(docs, exact_dedup.find_copies(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return chosen_documents(docs, near_dedup.find_near_copies(docs).filter("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the sources' weights; one taken several times has as many rows."""
    return mixing.draw_documents(docs, SOURCE_WEIGHTS)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of each document, as little-endian unsigned 32-bit integers."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = bpe.encode(docs, vocabulary, "doc_id", "lang", "source")
    return tokens.withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
