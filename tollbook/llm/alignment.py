"""Aligns the tokens of two tokenizers on the same texts.

Every token covers some bytes of a text. With one row per token and one column per
byte, the product of one tokenizer's matrix with the other's, transposed, has an
entry for each two tokens that overlap. Where both tokens change from one overlap
to the next, both end at the same byte: there the text falls into groups. With
one row per token and one column per group, the same kind of product links all
tokens that share a group.

No token of either tokenizer reaches over a space that follows a visible
character, so texts are cut there, and each distinct word of a block of documents is
aligned once. How often two ids are linked in the whole corpus is added up by
Spark from one row per block and pair, and joined back to the blocks.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbook.llm.byte_bpe import CUTS, byte_names
from tollbook.llm.scratch import written
from tollbook.llm.sparse import Rows, from_entries, product

#: Characters of the documents that are aligned together.
BLOCK_CHARS = 1 << 23
#: Distinct words tokenized and multiplied at once.
WORDS_AT_ONCE = 1 << 15
#: Documents whose pairs are counted at once.
DOCS_AT_ONCE = 1 << 11
#: A pair of ids is one number; the second id takes these bits.
ID_BITS = 20
SPACE = "▁"

#: A block's documents, its pairs of ids and its words' pairs, each in rows of their own; the other columns are NULL.
_BLOCKS = """
    block string,
    doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, words binary, times binary,
    place long, pair long, docs long,
    starts binary, columns binary, values binary
"""
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Words(NamedTuple):
    """Distinct words, aligned."""

    counts: np.ndarray  # per word: tokens of either tokenizer, groups and links
    groups: list[str | None]  # None where a tokenizer does not give the word's bytes back
    pairs: Rows  # links between ids, per word


class Aligner:
    """A byte-level BPE tokenizer (A) and a piece model that marks spaces (B)."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=piece_model)
        names = byte_names()
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        self._a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self._a_bytes[number] = bytes(names[c] for c in token) if all(c in names for c in token) else token.encode()
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            raise ValueError("the piece model has pieces that reach over a space")
        self._b_bytes = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        self._a_sizes, self._b_sizes = (np.array(list(map(len, side)), dtype=np.int64) for side in (self._a_bytes, self._b_bytes))
        self._names = np.array(list(map(str, range(max(len(self._a_bytes), len(pieces))))), dtype=object)
        if len(self._names) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have {1 << ID_BITS} ids at most")

    def align(self, words: list[str]) -> Words:
        """Aligns words that each follow a space."""
        a = [e.ids for e in self._a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        # A space at the end of a text has no word behind it, and the model adds none to an empty text.
        b = [ids or [self._b.piece_to_id(SPACE)] for ids in self._b.encode(words, num_threads=1)]
        fits = [
            b"".join([self._a_bytes[i] for i in x]) == b"".join([self._b_bytes[i] for i in y]) == (" " + w).encode()
            for w, x, y in zip(words, a, b, strict=True)
        ]
        a, b = ([ids if fit else [] for ids, fit in zip(side, fits, strict=True)] for side in (a, b))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(side), dtype=np.int64) for side in (a, b))
        a_word, b_word = (np.repeat(np.arange(len(words)), [len(ids) for ids in side]) for side in (a, b))
        a_group, b_group = self._groups(a_ids, b_ids)
        n_groups = int(a_group[-1]) + 1 if len(a_group) else 0

        # Equal ids in one group count once, with their number; rows are the ids of A in each word.
        keys, row = np.unique(a_word * len(self._a_bytes) + a_ids, return_inverse=True)
        ones = [np.ones(len(ids), dtype=np.int64) for ids in (a_ids, b_ids)]
        links = product(from_entries(row, a_group, ones[0], len(keys)), from_entries(b_group, b_ids, ones[1], n_groups))
        of_word, a_id = np.divmod(keys[links.row_of], len(self._a_bytes))
        pairs = from_entries(of_word, (a_id << ID_BITS) + links.columns, links.values, len(words))

        group_word = np.zeros(n_groups, dtype=np.int64)
        group_word[a_group] = a_word
        counts = [np.bincount(x, minlength=len(words)) for x in (a_word, b_word, group_word)]
        counts.append(pairs.row_sums)
        texts = [f"{x}|{y}" for x, y in zip(self._id_lists(a_ids, a_group), self._id_lists(b_ids, b_group), strict=True)]
        ends = np.cumsum(counts[2]).tolist()
        names = [";".join(texts[end - n : end]) if fit else None for end, n, fit in zip(ends, counts[2].tolist(), fits, strict=True)]
        return Words(np.stack(counts, axis=1), names, pairs)

    def _groups(self, a_ids: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each token, from the overlaps of the tokens' bytes."""
        a_sizes, b_sizes = self._a_sizes[a_ids], self._b_sizes[b_ids]
        size = int(a_sizes.sum())
        ones, every = np.ones(size, dtype=np.int64), np.arange(size + 1)
        tokens_to_bytes = Rows(np.concatenate([[0], np.cumsum(a_sizes)]), every[:-1], ones)
        bytes_to_tokens = Rows(every, np.repeat(np.arange(len(b_ids)), b_sizes), ones)
        overlaps = product(tokens_to_bytes, bytes_to_tokens)
        a_token, b_token = overlaps.row_of, overlaps.columns
        both_change = (np.diff(a_token, prepend=-1) > 0) & (np.diff(b_token, prepend=-1) > 0)
        group = np.cumsum(both_change) - 1
        a_group, b_group = np.zeros(len(a_ids), dtype=np.int64), np.zeros(len(b_ids), dtype=np.int64)
        a_group[a_token], b_group[b_token] = group, group
        return a_group, b_group

    def _id_lists(self, ids: np.ndarray, group: np.ndarray) -> list[str]:
        """The ids of each group, joined by commas."""
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(starts, append=len(ids))
        found = self._names[ids[starts]]
        for at in np.flatnonzero(sizes > 1).tolist():
            found[at] = ",".join(self._names[ids[starts[at] : starts[at] + sizes[at]]])
        return found.tolist()


def _stacked(parts: list[Rows]) -> Rows:
    """Matrices below one another."""
    sizes = np.cumsum([0, *[len(p.columns) for p in parts]])
    starts = [p.starts[:-1] + size for p, size in zip(parts, sizes, strict=False)]
    return Rows(np.concatenate([*starts, sizes[-1:]]), *(np.concatenate([p[i] for p in parts]) for i in (1, 2)))


def _aligned_block(aligner: Aligner, doc_ids: list[int | None], texts: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of one block: its words' pairs, its pairs with their documents, and its documents."""
    numbers: dict[str, int] = {}
    docs = [[numbers.setdefault(w, len(numbers)) for w in CUTS.split(text)] if text else [] for text in texts]
    words = list(numbers)
    parts = [aligner.align(words[at : at + WORDS_AT_ONCE]) for at in range(0, len(words), WORDS_AT_ONCE)] or [aligner.align([])]
    names = [name for part in parts for name in part.groups]
    void = {number for number, name in enumerate(names) if name is None}
    if void:
        docs = [[] if void.intersection(doc) else doc for doc in docs]
    digests = [hashlib.sha256(";".join([names[w] for w in doc]).encode()).hexdigest() if doc else "" for doc in docs]
    counts = np.concatenate([part.counts for part in parts])
    by_word = _stacked([part.pairs for part in parts])
    pairs, column = np.unique(by_word.columns, return_inverse=True)
    by_word = by_word._replace(columns=column)
    in_doc = np.array([number for doc in docs for number in doc], dtype=np.int64)
    of_doc = np.repeat(np.arange(len(docs)), [len(doc) for doc in docs])
    by_doc = from_entries(of_doc, in_doc, np.ones(len(in_doc), dtype=np.int64), len(docs))
    pair_docs = np.zeros(len(pairs), dtype=np.int64)
    for at in range(0, len(docs), DOCS_AT_ONCE):
        starts = by_doc.starts[at : at + DOCS_AT_ONCE + 1]
        some = Rows(starts - starts[0], *(values[starts[0] : starts[-1]] for values in by_doc[1:]))
        pair_docs += np.bincount(product(some, by_word).columns, minlength=len(pairs))

    block = uuid.uuid4().hex
    yield _rows(block, 1, **{name: [_raw(values)] for name, values in zip(Rows._fields, by_word, strict=True)})
    yield _rows(block, len(pairs), place=np.arange(len(pairs)), pair=pairs, docs=pair_docs)
    spans = list(zip(by_doc.starts[:-1].tolist(), by_doc.starts[1:].tolist(), strict=True))
    yield _rows(
        block,
        len(docs),
        doc_id=pa.array(doc_ids, pa.int64()),
        **{name: by_doc.times(counts[:, i]) for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
        groups=digests,
        words=[_raw(by_doc.columns[a:b]) for a, b in spans],
        times=[_raw(by_doc.values[a:b]) for a, b in spans],
    )


def _raw(values: np.ndarray) -> bytes:
    return values.astype("<i4").tobytes()


def _whole(column: pa.ChunkedArray) -> np.ndarray:
    """The numbers of all rows of a binary column in a row."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<i4").astype(np.int64)


def _rows(block: str, size: int, **columns) -> pa.RecordBatch:
    """Rows with the given columns; all others are NULL."""
    types = {"block": pa.string(), "groups": pa.string()} | dict.fromkeys(("words", "times", *Rows._fields), pa.binary())
    columns["block"] = [block] * size
    names = [part.split()[0] for part in _BLOCKS.split(",")]
    kinds = [types.get(name, pa.int64()) for name in names]
    found = [pa.array(columns[n], k) if n in columns else pa.nulls(size, k) for n, k in zip(names, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(found, names=names)


def aligned_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """How the tokens of two tokenizers lie on each document.

    ``tokenizer_json`` is a byte-level BPE vocabulary (A), ``piece_model`` a model of
    pieces that adds a space before a text (B); A gets that space too. Special
    tokens are plain text. Tokens that overlap, directly or over others, form a group,
    and every token of A is linked with every token of B in its group. Two ids are
    linked in as many documents as their count says.

    Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links whose count is the highest of their A id), ``count_sum`` (counts of all
    links) and ``groups``, the SHA-256 of the ids of all groups in order, as
    ``a1,a2|b1;a3|b2,b3``. NULL and empty texts, and those whose bytes a tokenizer
    does not give back, have no tokens: zeros and an empty string. Repeated rows
    count each by itself; other columns are not read.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer_json, piece_model)
        ids: list[int | None] = []
        texts: list[str] = []
        waiting = 0

        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                waiting += len(texts[-1])
                if waiting >= BLOCK_CHARS:
                    yield from _aligned_block(aligner, ids, texts)
                    ids, texts, waiting = [], [], 0
        if ids:
            yield from _aligned_block(aligner, ids, texts)

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = written(source.mapInArrow(align, _BLOCKS), "aligned-blocks", compression="zstd")
    return _scored(blocks)


def _scored(blocks: DataFrame) -> DataFrame:
    """The documents of all blocks, with what depends on the counts of pairs in the whole corpus."""
    pairs = blocks.where("pair IS NOT NULL").select("block", "place", "pair", "docs")
    of_a = Window.partitionBy(F.shiftright("pair", ID_BITS))
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("count"))
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(of_a)).cast("long"))
    scores = pairs.join(counts, "pair").select(F.col("block").alias("of_block"), "place", "count", "best")

    def score(rows: pa.Table, scores: pa.Table) -> pa.Table:
        words = rows.filter(pc.is_valid(rows["starts"]))
        docs = rows.filter(pc.is_valid(rows["n_a"]))
        by_word = Rows(*(_whole(words[name]) for name in Rows._fields))
        sizes = np.array([len(raw) // 4 for raw in docs["words"].to_pylist()], dtype=np.int64)
        by_doc = Rows(np.concatenate([[0], np.cumsum(sizes)]), _whole(docs["words"]), _whole(docs["times"]))
        sums = {}
        for name in ("best", "count"):
            of_pair = np.zeros(scores.num_rows, dtype=np.int64)
            of_pair[scores["place"].to_numpy()] = scores[name].to_numpy()
            sums[name] = pa.array(by_doc.times(by_word.times(of_pair)))
        found = [docs[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
        names = [part.split()[0] for part in _RESULT.split(",")]
        return pa.table([*found, sums["best"], sums["count"], docs["groups"]], names=names)

    rows = blocks.where("pair IS NULL").drop("place", "pair", "docs")
    return rows.groupBy("block").cogroup(scores.groupBy("of_block")).applyInArrow(score, _RESULT)
