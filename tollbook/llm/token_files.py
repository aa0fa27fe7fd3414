"""Token ids of a corpus as compact files, in document order.

A token file folder holds three Parquet tables:

``frequencies``
    the shared frequency table of the coder (``token``, ``frequency``);
``blocks``
    independent blocks of whole documents: ``start`` (ids before the block in
    the corpus), ``doc_ids`` and ``lengths`` of its documents, and ``data``,
    their ids as coded by ``rans``;
``parts``
    ids per written part, in order.

Blocks can be decoded in parallel and in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.llm.rans import Coder, scaled_frequencies
from tollbook.llm.scratch import written
from tollbook.llm.word_ids import tokenized

VOCABULARY = 1 << 16
#: Ids after which a block is closed at the end of a document.
BLOCK_IDS = 1 << 20
BLOCKS = "start long, doc_ids array<long>, lengths array<int>, data binary"


def _token_counts(ids: DataFrame) -> np.ndarray:
    """Occurrences of each id over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(VOCABULARY, dtype=np.int64)
        for batch in batches:
            joined = b"".join(batch.column(0).to_pylist())
            counts += np.bincount(np.frombuffer(joined, "<u2"), minlength=VOCABULARY)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.astype(np.int32)), pa.array(counts[found])], names=["token", "n"]
        )

    counts = np.zeros(VOCABULARY, dtype=np.int64)
    summed = ids.select("ids").mapInArrow(count, "token int, n long").groupBy("token").agg(F.sum("n").alias("n"))
    table = summed.toArrow()
    counts[table.column("token").to_numpy()] = table.column("n").to_numpy()
    return counts


def _with_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``before``: the ids of all earlier documents of the same partition."""
    total = 0
    for batch in batches:
        sizes = np.array([len(x) // 2 for x in batch.column(1).to_pylist()], dtype=np.int64)
        before = total + np.cumsum(sizes) - sizes
        total += int(sizes.sum())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before)], names=["doc_id", "ids", "before"])


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them to ``folder`` by ascending ``doc_id``.

    Each document ends with ``end_id``; NULL and empty texts are that id alone.
    Rows with a NULL ``doc_id`` come first. ``folder`` must not exist yet.
    """
    spark = docs.sparkSession
    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ids = written(
        tokenized(in_order, tokenizer_json, end_id, _with_place, "doc_id long, ids binary, before long").withColumn(
            "part", F.spark_partition_id()
        ),
        "token-ids",
        compression="zstd",
    )
    frequencies = scaled_frequencies(_token_counts(ids))
    tokens = np.flatnonzero(frequencies)
    table = pa.table({"token": pa.array(tokens, pa.int32()), "frequency": pa.array(frequencies[tokens], pa.int32())})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{folder}/frequencies")
    sizes = (
        ids.groupBy("part")
        .agg(F.sum((F.octet_length("ids") / F.lit(2)).cast("long")).alias("n_tokens"))
        .orderBy("part")
        .collect()
    )
    starts, total = {}, 0
    for row in sizes:
        starts[row["part"]] = total
        total += row["n_tokens"]
    spark.createDataFrame(sizes, "part int, n_tokens long").coalesce(1).write.parquet(f"{folder}/parts")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        open_ids: list[bytes] = []
        open_docs: list[int] = []
        begin = size = 0
        part = None

        def block() -> pa.RecordBatch:
            lengths = [len(x) // 2 for x in open_ids]
            data = coder.encode(np.frombuffer(b"".join(open_ids), "<u2"))
            columns = [
                pa.array([begin], pa.int64()),
                pa.array([open_docs], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int32())),
                pa.array([data], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["start", "doc_ids", "lengths", "data"])

        for batch in batches:
            for doc_id, raw, its_part, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if open_ids and (its_part != part or size >= BLOCK_IDS):
                    yield block()
                    open_ids, open_docs, size = [], [], 0
                if not open_ids:
                    begin, part = starts[its_part] + before, its_part
                open_ids.append(raw)
                open_docs.append(doc_id)
                size += len(raw) // 2
        if open_ids:
            yield block()

    ids.select("doc_id", "ids", "part", "before").mapInArrow(encode, BLOCKS).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token file folder: ``doc_id``, ``start``, ``n_tokens`` and
    ``ids`` (unsigned 32-bit, little-endian)."""
    frequencies = np.zeros(VOCABULARY, dtype=np.uint32)
    table = spark.read.parquet(f"{folder}/frequencies").toArrow()
    frequencies[table.column("token").to_numpy()] = table.column("frequency").to_numpy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for start, doc_ids, lengths, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw = coder.decode(data).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                begins = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()),
                        pa.array(begins + start, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([raw[4 * b : 4 * e] for b, e in zip(begins, ends, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
