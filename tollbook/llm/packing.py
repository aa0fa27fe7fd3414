"""Packing of training examples into fixed-length sequences under several limits.

Every sequence has room for a number of tokens, of segments and of tokens that
bear loss. A sequence is filled by the dot-product rule of vector bin packing:
of the examples that still fit, take the one whose demand points most in the
direction of the room that is left. Examples are dealt at random into groups of
bounded size and the groups are packed side by side, so the work spreads over
the cluster and no task grows with the input. Groups hold sizes only; the
examples themselves are joined to their places afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.llm.scratch import written
from tollbook.llm.word_ids import tokenized

#: The column that tells examples apart while they are packed.
NUMBER = "example number"


def pack_vectors(demands: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each demand vector and its place in the order of filling.

    ``demands`` is (items, dimensions); each must fit into an empty bin.
    """
    if (demands > limits).any():
        raise ValueError("an example exceeds the limits of an empty sequence")
    kinds, kind_of = np.unique(demands, axis=0, return_inverse=True)
    by_kind = np.argsort(kind_of, kind="stable")
    waiting = np.bincount(kind_of, minlength=len(kinds))
    next_item = np.concatenate([[0], np.cumsum(waiting)[:-1]]).astype(np.int64)
    scaled = kinds / limits
    bins = np.zeros(len(demands), dtype=np.int64)
    order = np.zeros(len(demands), dtype=np.int64)
    room, current = limits.copy(), 0
    for place in range(len(demands)):
        fits = (waiting > 0) & (kinds <= room).all(axis=1)
        if not fits.any():
            room, current = limits.copy(), current + 1
            fits = waiting > 0
        best = int(np.argmax(np.where(fits, scaled @ (room / limits), -1.0)))
        item = by_kind[next_item[best]]
        next_item[best] += 1
        waiting[best] -= 1
        room = room - kinds[best]
        bins[item], order[item] = current, place
    return bins, order


def packed(
    examples: DataFrame,
    max_tokens: int = 2048,
    max_segments: int = 64,
    max_loss_tokens: int | None = None,
    group_examples: int = 20_000,
) -> DataFrame:
    """``examples`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    ``examples`` has ``tokens`` and ``loss_tokens`` (NULL: none) within the
    limits; its other columns are kept, ``sequence_id`` and ``offset`` are
    replaced. About ``group_examples`` are packed together; 20,000 leave little
    padding. An empty table stays empty.
    """
    limits = np.array([max_tokens, max_segments, max_loss_tokens or max_tokens], dtype=np.int64)
    columns = [c for c in examples.columns if c not in ("sequence_id", "offset")]
    # Numbers given while writing stay the same for all who read the table.
    kept = written(examples.select(*[f"`{c}`" for c in columns], F.monotonically_increasing_id().alias(NUMBER)), "examples")
    groups = max(1, -(-kept.count() // group_examples))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        sizes = [table.column(c).fill_null(0).to_numpy().astype(np.int64) for c in ("tokens", "loss_tokens")]
        bins, order = pack_vectors(np.stack([sizes[0], np.ones_like(sizes[0]), sizes[1]], axis=1), limits)
        filled = np.argsort(order)
        ends = np.cumsum(sizes[0][filled])
        before = ends - sizes[0][filled]
        first = np.flatnonzero(np.diff(bins[filled], prepend=-1))
        offset = np.empty_like(before)
        offset[filled] = before - np.repeat(before[first], np.diff(np.append(first, len(filled))))
        sequence = (int(key[0].as_py()) << 32) + bins
        return pa.table({NUMBER: table.column(NUMBER), "sequence_id": pa.array(sequence, pa.int64()), "offset": pa.array(offset, pa.int64())})

    places = (
        kept.select(NUMBER, "tokens", "loss_tokens", F.pmod(F.xxhash64(NUMBER), F.lit(groups)).alias("group"))
        .groupBy("group")
        .applyInArrow(pack, f"`{NUMBER}` long, sequence_id long, offset long")
    )
    return kept.join(places, NUMBER).select(*[f"`{c}`" for c in columns], "sequence_id", "offset")


def pieces(docs: DataFrame, tokenizer_json: str, end_id: int, max_tokens: int) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``max_tokens``.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``tokens``, ``loss_tokens``, ``doc_tokens`` and ``ids`` (unsigned 16-bit,
    little-endian). All but the last piece of a document are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                size = len(ids) // 2
                for start in range(0, size, max_tokens):
                    length = min(max_tokens, size - start)
                    rows.append((doc_id, start, length, length, size, ids[2 * start : 2 * (start + length)]))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "start", "tokens", "loss_tokens", "doc_tokens", "ids"],
            )

    schema = "doc_id long, start long, tokens long, loss_tokens long, doc_tokens long, ids binary"
    return tokenized(docs, tokenizer_json, end_id, cut, schema)


def packed_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, max_tokens: int = 2048, max_segments: int = 64
) -> DataFrame:
    """All ``docs`` (``doc_id``, ``text``) tokenized, cut and packed into sequences.

    Every id of every document, its closing ``end_id`` included, lies in exactly
    one piece; all tokens bear loss. NULL and empty texts are packed as
    ``end_id`` alone. Returns the columns of ``pieces`` with ``sequence_id`` and
    ``offset``.
    """
    return packed(pieces(docs, tokenizer_json, end_id, max_tokens), max_tokens, max_segments)
