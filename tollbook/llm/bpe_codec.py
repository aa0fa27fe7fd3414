"""Byte-level BPE encoding and decoding.

Each task takes the words of its documents one by one, cuts them into the pieces
that no merge crosses, and joins the bytes of each piece, lowest rank first. Words
come again and again, so a task remembers the ids of a bounded number of them.
The ids of a document are those of its words in a row; decoding joins the bytes
that its ids stand for.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.llm.byte_bpe import CUTS, PIECES, read_ranks

#: Words whose ids a task remembers before it starts anew, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1 << 19, 100
#: Bytes from which the neighbours in a piece wait in a heap.
LONG_PIECE = 100
NO_RANK = 1 << 32
#: Documents that a task passes on at once.
ROWS = 500


def piece_ids(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: its own rank if it has one, else those of its parts once no two neighbours can join.

    Of all neighbours whose joined bytes have a rank, the lowest joins first, and the
    leftmost of equals.
    """
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) >= LONG_PIECE:
        return long_piece_ids(piece, ranks)
    parts = [piece[at : at + 1] for at in range(len(piece))]
    pairs = [ranks.get(piece[at : at + 2], NO_RANK) for at in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < NO_RANK:
        at = pairs.index(lowest)
        parts[at] += parts.pop(at + 1)
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], NO_RANK)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], NO_RANK)
    return [ranks[part] for part in parts]


def long_piece_ids(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with the neighbours in a heap, so that time grows little faster than the piece."""
    size = len(piece)
    ends = list(range(1, size + 1))  # of the part that starts at each place; 0 once it has joined the one before
    before = list(range(-1, size))  # where the part before starts
    waiting = [(ranks[piece[at : at + 2]], at) for at in range(size - 1) if piece[at : at + 2] in ranks]
    heapify(waiting)
    while waiting:
        rank, at = heappop(waiting)
        middle = ends[at]
        if not 0 < middle < size or ranks.get(piece[at : ends[middle]]) != rank:
            continue  # one of the two has joined another part meanwhile
        end = ends[at] = ends[middle]
        ends[middle] = 0
        before[end] = at
        for start, stop in ((before[at], end), (at, ends[end] if end < size else 0)):
            if start >= 0 and (joined := ranks.get(piece[start:stop])) is not None:
                heappush(waiting, (joined, start))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return ids


def encoded(docs: DataFrame, ranks_text: str) -> DataFrame:
    """(doc_id, ids) of every document: token ids as unsigned 32-bit little-endian integers.

    ``ranks_text`` is the content of a ``.tiktoken`` file. Special strings in a
    text are ordinary text. NULL and empty texts have no ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_text)
        words: dict[str, bytes] = {}

        def word(text: str) -> bytes:
            found = words.get(text)
            if found is None:
                ids = [i for piece in PIECES.findall(text) for i in piece_ids(piece.encode(), ranks)]
                found = struct.pack(f"<{len(ids)}I", *ids)
                if len(text) <= REMEMBERED_LENGTH:
                    if len(words) >= REMEMBERED_WORDS:
                        words.clear()
                    words[text] = found
            return found

        def document(text: str | None) -> bytes:
            first, *rest = CUTS.split(text or "")
            return b"".join([word(first), *[word(" " + part) for part in rest]])

        for rows in (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS)):
            found = pa.array([document(text.as_py()) for text in rows.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(0), found], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")


def decoded(ids: DataFrame, ranks_text: str) -> DataFrame:
    """``ids`` (``doc_id``, ``ids``) with ``bytes``, the text that the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_text)
        pieces = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            pieces[rank] = token
        for rows in (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS)):
            texts = [b"".join(map(pieces.__getitem__, np.frombuffer(raw, "<u4").tolist())) for raw in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "bytes"])

    return ids.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, bytes binary")
