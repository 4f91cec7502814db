"""Corpus operators configured with production settings and applied to the tables in a data directory.

The directory contains the Parquet tables ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark``
(``item_id``, ``text``). Tokenizer files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmill.llm import simhash
from salesmill.llm.corpus import read_documents, read_table
from salesmill.llm.decontamination import leak_report
from salesmill.llm.line_dedup import similar_line_report
from salesmill.llm.packing import SequencePacker
from salesmill.llm.quality import QualityModel, select_trusted_documents
from salesmill.llm.sharding import ShardTable
from salesmill.llm.suffix_dedup import remove_repeated_strings
from salesmill.llm.token_store import TokenStore
from salesmill.llm.unit_dedup import remove_repeated_units
from salesmill.session import make_scratch_path

STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SHARDS = 64


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to the tokenizer file ``name``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store and return each document's offset, token count and checksum."""
    tokenizer_path = get_tokenizer_path(STORE_TOKENIZER, tokenizer_dir)
    store = TokenStore.write(
        read_documents(spark, data_dir),
        make_scratch_path(spark, "tokens"),
        tokenizer_path,
        STORE_END_ID,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return each piece with its checksum and placement."""
    packer = SequencePacker()
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packer.cut(read_documents(spark, data_dir), tokenizer_path, PACKING_END_ID)
    # Replace the token ids with checksums before the join to avoid shuffling them.
    return (
        pieces.withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
        .join(packer.place(pieces), ["doc_id", "piece"])
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def passage_dedup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and sentences, and return each document's remaining text and removed spans."""
    max_span_length = F.array_max(
        F.transform("removed", lambda span: span["end"] - span["start"])
    )
    return remove_repeated_units(read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("length").alias("n_chars"),
        "n_removed",
        F.zeroifnull(max_span_length).alias("longest_removed"),
        "removed",
        "text",
    )


def substring_dedup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings, and return per-document removal counts and a checksum of the remaining text."""
    return remove_repeated_strings(read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("length").alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def line_dedup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and return each document with its removed line numbers."""
    return similar_line_report(read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with exact or fuzzy benchmark matches, and report the matched items and their positions."""
    return leak_report(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and score, and whether it passes the filter."""
    docs = read_documents(spark, data_dir)
    return train_quality_model(docs, data_dir).assess(docs)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a model that contrasts the trusted documents, according to ``labels``, with all of ``docs``."""
    return QualityModel.fit(
        docs,
        select_trusted_documents(
            docs, read_table(docs.sparkSession, data_dir, "labels")
        ),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to 64 shards and return each document's slot, shard and text checksum."""
    sharded_docs = ShardTable.numbered(SHARDS).write(
        read_documents(spark, data_dir), make_scratch_path(spark, "shards")
    )
    return sharded_docs.select(
        "doc_id",
        "slot",
        "shard",
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
