"""The operators over whole stored tables: each function takes a session and the folder
that holds the tables as ``NAME.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiptally.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    substring_dedup,
    token_alignment,
    token_shards,
    url_filter,
)
from shiptally.llm.storage import scratch_dir

#: Weights of the mix, in turn over the sources.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]

URL_RULES: list[url_filter.Rule] = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words left after every passage of 35 words found twice is cut."""
    out = substring_dedup.remove_repeats(_table(spark, folder, "documents"), window=35)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays of all equal to it up to white space."""
    found = exact_dedup.find_copies(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources at fixed weights takes."""
    return mixing.mix(_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by character model."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Each document's tokens and the text they decode to, as digests."""
    vocabulary = vocabulary or _default_vocabulary()
    tokens = bpe.encode(_table(spark, folder, "documents"), vocabulary, "doc_id")
    return bpe.decode(tokens, vocabulary).select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label at a cosine of 0.93 or more."""
    return embedding_dedup.link_vectors(_table(spark, folder, "embeddings"), least=0.93)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of near copies: five-word shingles, 0.8 or more alike."""
    return near_dedup.find_near_copies(_table(spark, folder, "documents"), least=0.8).drop("text_key")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and whether it is accepted."""
    found = quality.judge_documents(_table(spark, folder, "documents"))
    return found.select("doc_id", "quality_score", "accepted")


def lines_without_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without later copies of runs of three lines, or of 50 words, or more."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"), least_lines=3, least_words=50)


def training_order(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents written as token shards in training order, and a digest of each record."""
    vocabulary = vocabulary or _default_vocabulary()
    records = token_shards.write_shards(_table(spark, folder, "documents"), scratch_dir(spark), vocabulary)
    return records.select("slot", "shard", "byte_offset", F.sha2("tokens", 256).alias("tokens_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, from a model that learned on two thirds of the documents."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.train(documents.filter(~held_out))
    found = language_id.identify(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.drop("text")


def aligned_tokens(
    spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None
) -> DataFrame:
    """How the tokens of two tokenizers align in each document, with a digest of the groups."""
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = _table(spark, folder, "documents")
    found = token_alignment.align_tokens(documents, byte_level or _default_vocabulary(), pieces, "doc_id")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
