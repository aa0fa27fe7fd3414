"""From raw documents to packed training sequences.

Five stages run in a row, each on what the one before it kept: quality rules,
exact deduplication, near-duplicate removal, removal of repeated passages, and
packing. Every stage's result is written to the session's shared folder, so a
run that loses executors repeats the current stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollbook.llm import exact_dedup, near_dedup, packing, quality, repeats
from tollbook.llm.queries import END_ID, documents, tokenizer_file
from tollbook.llm.scratch import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that fail the word rules or read unlike their language."""
    return quality.passing(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first of the documents whose texts are equal but for white space."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first document of each group that shares most five-word shingles."""
    return near_dedup.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts strings of 100 bytes or more that occur earlier in the corpus."""
    return repeats.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 2,048 tokens."""
    return packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``source_dir``; returns the packed pieces."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
