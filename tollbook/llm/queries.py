"""The corpus jobs as queries over a folder of tables.

Each function reads the whole ``documents`` table of ``source_dir``, applies
one operator with production settings and returns a compact row per document
(or per packed piece): ids, counts and digests of the operator's real output.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.llm import alignment, bpe_codec, decontamination, exact_dedup, near_dedup, packing, quality, repeats, sharding, token_counts, token_files, toxicity
from tollbook.llm.scratch import fresh_folder

#: The id that closes each document.
END_ID = 1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat the text of another, white space aside, and which one stays."""
    return exact_dedup.exact_groups(documents(spark, source_dir))


def shard_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents shuffled uniformly into 40 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return sharding.shuffled_into_shards(documents(spark, source_dir), shards=40).select(
        "doc_id",
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus written as token files and read back: place, length and checksum of each document."""
    folder = fresh_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, source_dir), tokenizer_file("word_bpe_49k.json"), END_ID, folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(lambda raw: zlib.crc32(np.frombuffer(raw, "<u2").astype("<u4").tobytes()))

    return packing.packed_documents(documents(spark, source_dir), tokenizer_file("word_bpe_49k.json"), END_ID).select(
        "doc_id",
        "start",
        F.col("tokens").alias("length"),
        checksum("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")

    @F.pandas_udf("string")
    def ids_digest(ids: pd.Series) -> pd.Series:
        return ids.map(lambda raw: hashlib.sha256(",".join(map(str, np.frombuffer(raw, "<u4").tolist())).encode()).hexdigest())

    return bpe_codec.decoded(bpe_codec.encoded(documents(spark, source_dir), ranks), ranks).select(
        "doc_id",
        (F.octet_length("ids") / F.lit(4)).cast("long").alias("n_tokens"),
        ids_digest("ids").alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def token_totals(spark: SparkSession, source_dir: str, limit: int = 1024) -> DataFrame:
    """How many tokens each document has, and whether that is over the limit."""
    return token_counts.token_counts(documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json")).withColumn(
        "over_limit", F.col("n_tokens") > F.lit(limit)
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier in the corpus."""
    return repeats.cut_repeats(documents(spark, source_dir), min_bytes=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 85 percent or more."""
    return near_dedup.near_groups(documents(spark, source_dir), words_each=3, percent=85)


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word statistics of each document, and whether the rules and its perplexity let it stay."""
    return quality.quality_verdicts(documents(spark, source_dir))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Poor and toxic documents, predicted in this order from the labelled ones."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select(
        "doc_id", (F.lit(1) - F.col("quality")).alias("poor"), "toxic"
    )
    return toxicity.toxicity(documents(spark, source_dir), labels, ["poor", "toxic"])


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and in passages of which items."""
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    hits = F.length(F.translate("marks", "0", ""))
    return decontamination.mark_passages(documents(spark, source_dir), items).select(
        "doc_id",
        F.length("marks").cast("long").alias("n_words"),
        hits.cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (hits > F.lit(0)).alias("contaminated"),
    )


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer lie on each document."""
    pieces = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return alignment.aligned_documents(documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"), pieces).withColumnRenamed(
        "groups", "groups_sha256"
    )
