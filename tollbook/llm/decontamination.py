"""Finds passages of benchmark items in documents.

Items are cut into windows of some consecutive words, and documents are searched
for all windows at once. The search looks at the last two words under a window's
place. A shift table says how far the window may move on: to the next place where
these words could stand in some window, or past them if no window has them. Only
where they end a window, the strings filed under them are compared with the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.llm.scratch import written

#: Bytes of benchmark text searched for at a time, and so held by each worker.
BLOCK_BYTES = 1 << 23
#: Words of an item per row of patterns.
PIECE_WORDS = 1 << 12
#: Bytes of a text split into words at once.
CHUNK_BYTES = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII letters in lower case, digits and all bytes of other characters; else a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(_UPPER.encode(), _LOWER.encode())
)


def item_words(text: Column) -> Column:
    """The words of a text as the search sees them."""
    parts = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(parts, lambda word: word != F.lit(""))


class WindowSearch:
    """Searches word lists for many windows of one length."""

    def __init__(self, size: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.size = size
        self._block = min(2, size)
        self._shift: dict[bytes, int] = {}
        self._ends: dict[bytes, dict[bytes, set[str]]] = defaultdict(dict)
        for window, items in windows.items():
            for last in range(self._block - 1, size):
                words = b" ".join(window[last + 1 - self._block : last + 1])
                self._shift[words] = min(size - 1 - last, self._shift.get(words, size))
            self._ends[words][b" ".join(window)] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """First word and items of each occurrence."""
        size, shifts, ends = self.size, self._shift, self._ends
        unknown = size + 1 - self._block
        at = size
        while at <= len(words):
            block = words[at - 1] if self._block == 1 else words[at - 2] + b" " + words[at - 1]
            shift = shifts.get(block, unknown)
            if not shift:
                items = ends[block].get(b" ".join(words[at - size : at]))
                if items is not None:
                    yield at - size, items
                shift = 1
            at += shift


def _searches(pieces: list[tuple[str, list[str]]], window: int) -> list[WindowSearch]:
    """One search per length: items of fewer words than a window are windows by themselves."""
    found: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in pieces:
        words = [word.encode() for word in text]
        size = min(window, len(words))
        for at in range(len(words) - size + 1):
            found[size][tuple(words[at : at + size])].add(item)
    return [WindowSearch(size, windows) for size, windows in found.items()]


def _word_lists(text: str, overlap: int) -> Iterator[tuple[int, list[bytes]]]:
    """The words of a text in lists that overlap, each with the number of words before it."""
    data = text.encode().translate(_WORD_BYTES)
    before, kept, start = 0, [], 0
    while start < len(data) or not start:
        end = len(data) if len(data) - start <= CHUNK_BYTES else data.find(b" ", start + CHUNK_BYTES)
        end = len(data) if end < 0 else end
        words = kept + data[start:end].split()
        yield before, words
        kept = words[-overlap:] if overlap else []
        before += len(words) - len(kept)
        start = end + 1


def mark_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Every document's words that stand in a passage of an item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A
    passage is ``window`` consecutive words of an item, or a whole item of fewer.
    Words are runs of digits, ASCII letters without regard to case, and all other
    characters outside ASCII. Returns ``doc_id``, ``marks`` (a character per word, 1
    in a passage and 0 elsewhere) and ``items`` (the ``item_id`` of all items with
    passages in the document, as sorted strings). Repeated rows are searched each by
    itself; NULL and empty texts have no words, items without words no passages, and
    a NULL ``item_id`` counts as an empty string. Other columns are not read. Items
    may be many: they are searched for in blocks.
    """
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), item_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - F.lit(window), F.lit(0)), F.lit(PIECE_WORDS))
    pieces = F.transform(starts, lambda at: F.slice("words", at + F.lit(1), F.lit(PIECE_WORDS + window - 1)))
    patterns = words.where(F.size("words") > 0).select("item", F.explode(pieces).alias("words"))
    size = patterns.agg(F.sum(F.octet_length(F.concat_ws(" ", "words")))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    if blocks > 1:
        patterns = written(patterns.withColumn("block", F.pmod(F.xxhash64("item", "words"), F.lit(blocks))), "benchmark-passages")

    state = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.lit(None).cast("string").alias("marks"),
        F.array().cast("array<string>").alias("items"),
    )
    for number in range(blocks):
        block = patterns.where(F.col("block") == F.lit(number)) if blocks > 1 else patterns
        last = number == blocks - 1
        state = _searched(state, [(r.item, r.words) for r in block.select("item", "words").collect()], window, keep_text=not last)
        if not last:
            state = written(state, "marked-documents")
    return state.select("doc_id", "marks", "items")


def _searched(state: DataFrame, pieces: list[tuple[str, list[str]]], window: int, keep_text: bool) -> DataFrame:
    """``state`` with the marks and items that one block of patterns adds."""
    shared, columns = state.sparkSession.sparkContext.broadcast(pieces), state.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = _searches(shared.value, window)

        def marked(text: str, marks: str | None, items: list[str]) -> tuple[str, list[str]]:
            found, hits = set(items), bytearray((marks or "").encode())
            for before, words in _word_lists(text, window - 1):
                hits.extend(b"0" * (before + len(words) - len(hits)))
                for one in searches:
                    for at, passage_items in one.find(words):
                        hits[before + at : before + at + one.size] = b"1" * one.size
                        found |= passage_items
            return hits.decode(), sorted(found)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, texts, *before = batch.slice(at, 500).columns
                rows = [marked(t.as_py() or "", m.as_py(), i.as_py()) for t, m, i in zip(texts, *before, strict=True)]
                marks, items = zip(*rows, strict=True)
                kept = texts if keep_text else pa.nulls(len(texts), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [ids, kept, pa.array(marks, pa.string()), pa.array(items, pa.list_(pa.string()))], names=columns
                )

    return state.mapInArrow(search, "doc_id long, text string, marks string, items array<string>")
