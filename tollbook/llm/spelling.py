"""Groups rare spellings of a word under the frequent one they come from.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Near words agree in their first or in their second half. So words meet
under both halves, together with the length, and each group is a short sorted list.

For each word the list is scanned once, comparing by dynamic programming: only
the three entries around the diagonal of the edit matrix matter for one edit. A
row of the matrix stands for a prefix, so the next word in the list goes on from
the row of the prefix that it shares with the last one, and where all entries of a
row exceed one edit, every following word with that prefix is skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.llm.scratch import written

#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 400_000
#: Words of a group that are compared in one task; larger groups are cut into parts.
GROUP_WORDS = 20_000
#: Rows per Arrow batch handed back to Spark.
BATCH_ROWS = 50_000
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_counts(docs: DataFrame, min_letters: int) -> DataFrame:
    """(word, n) of all runs of Latin letters in whole texts, A to Z in lower case."""
    words = re.compile("[A-Za-zÀ-ÿ]{%d,}" % min_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words.findall((text.as_py() or "").translate(_LOWER)))
                if len(found) > COUNTED_WORDS:
                    yield _batch(found.items(), ("word", pa.string()), ("n", pa.int64()))
                    found.clear()
        yield _batch(found.items(), ("word", pa.string()), ("n", pa.int64()))

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _batch(rows, *columns: tuple[str, pa.DataType]) -> pa.RecordBatch:
    values = list(zip(*rows, strict=True)) or [()] * len(columns)
    return pa.RecordBatch.from_arrays(
        [pa.array(v, kind) for v, (_, kind) in zip(values, columns, strict=True)], names=[name for name, _ in columns]
    )


class SortedWords:
    """A sorted list of words that finds those within one edit of another."""

    def __init__(self, words: list[str]):
        self.words = words
        self._shared = [0]  # characters that a word shares with the one before it
        for last, word in zip(words, words[1:], strict=False):
            both = zip(last, word, strict=False)
            self._shared.append(next((i for i, (a, b) in enumerate(both) if a != b), min(len(last), len(word))))
        # Where the next word follows that shares less with its predecessor.
        self._beyond = [len(words)] * len(words)
        open_: list[int] = []
        for i, shared in enumerate(self._shared):
            while open_ and self._shared[open_[-1]] > shared:
                self._beyond[open_.pop()] = i
            open_.append(i)

    def near(self, query: str) -> Iterator[int]:
        """Places of the words at most one edit away from ``query``."""
        size = len(query)
        # No letter equals the padding, and what is past the end costs an edit at least.
        padded = query + "\0\0\0"
        # Costs against the query's first d-1, d and d+1 characters, for a prefix of d.
        rows = [(2, 0, 1)] + [(2, 2, 2)] * (size + 2)
        place = known = 0
        while place < len(self.words):
            word = self.words[place]
            depth = min(known, self._shared[place])
            row = rows[depth]
            for d in range(depth, len(word)):
                letter = word[d]
                left, middle, right = row
                # Along the diagonal if the letters agree, else one edit more than the least neighbour.
                if d and padded[d - 1] != letter:
                    left += 1
                if middle < left:
                    left = middle + 1
                if padded[d] != letter:
                    middle += 1
                if right < middle:
                    middle = right + 1
                if left < middle:
                    middle = left + 1
                if padded[d + 1] != letter:
                    right += 1
                if middle < right:
                    right = middle + 1
                if left > 1 and middle > 1 and right > 1:
                    known = d
                    place += 1
                    while place < len(self.words) and self._shared[place] > d:
                        place = self._beyond[place]
                    break
                row = rows[d + 1] = (left, middle, right)
            else:
                known = len(word)
                if abs(size - known) <= 1 and row[size - known + 1] <= 1:
                    yield place
                place += 1


def _views(word: Column) -> Column:
    """The groups of a word: length of the pair's longer word, and the half that both share.

    ``head`` is that half and ``rest`` what follows it, both reversed for the second half.
    """
    found = []
    for length in (F.length(word), F.length(word) + F.lit(1)):
        half = F.floor(length / F.lit(2)).cast("int")
        for backward, text, size in ((False, word, half), (True, F.reverse(word), length - half)):
            found.append(
                F.struct(
                    F.lit(backward).alias("backward"),
                    length.alias("length"),
                    F.substring(text, F.lit(1), size).alias("head"),
                    F.substring(text, size + F.lit(1), length).alias("rest"),
                )
            )
    return F.array(*found)


_GROUP = ["backward", "length", "head"]


def _near_words(groups: Iterator[tuple[tuple, list[tuple]]]) -> Iterator[tuple[str, str, int]]:
    """(word, near word, its count), both ways, of each group's sorted rows."""
    for (backward, length, head, *_), rows in groups:
        listed = [(rest, n) for rest, n, is_listed, _ in rows if is_listed]
        words = SortedWords([rest for rest, _ in listed])
        half = length // 2
        for rest, n, _, asks in rows:
            if not asks or len(head) + len(rest) < length:
                continue
            for place in words.near(rest):
                other, other_n = listed[place]
                # Words of one length find each other twice; those that share both halves meet in two groups.
                if len(other) == len(rest) and other <= rest:
                    continue
                a, b = ((head + w)[::-1] if backward else head + w for w in (rest, other))
                if not backward or a[:half] != b[:half]:
                    yield a, b, other_n
                    yield b, a, n


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two words of ``words`` (word, n) that are one edit apart, both ways.

    A group of more than ``GROUP_WORDS`` words is cut into parts, and every part is
    compared with every other in a task of its own.
    """
    views = words.select("n", F.explode(_views(F.col("word"))).alias("view")).select("view.*", "n")
    large = views.groupBy(*_GROUP).count().where(F.col("count") > F.lit(GROUP_WORDS))
    parts = F.ceil(F.col("count") / F.lit(GROUP_WORDS)).cast("int")
    views = views.join(F.broadcast(large.select(*_GROUP, parts.alias("parts"))), _GROUP, "left")
    own = F.pmod(F.xxhash64("rest"), F.coalesce("parts", F.lit(1))).cast("int")

    def cells(part: Column) -> Column:
        other = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - F.lit(1))
        as_listed = F.transform(
            other, lambda x: F.struct(part.alias("list"), x.alias("asker"), F.lit(True).alias("listed"), (x == part).alias("asks"))
        )
        as_asker = F.transform(
            F.filter(other, lambda x: x != part),
            lambda x: F.struct(x.alias("list"), part.alias("asker"), F.lit(False).alias("listed"), F.lit(True).alias("asks")),
        )
        return F.explode(F.concat(as_listed, as_asker))

    key = [*_GROUP, "list", "asker"]
    dealt = views.withColumn("part", own).select(*_GROUP, "rest", "n", cells(F.col("part")).alias("cell"))
    ordered = (
        dealt.select(*_GROUP, "cell.list", "cell.asker", "rest", "n", "cell.listed", "cell.asks")
        .repartition(*key)
        .sortWithinPartitions(*key, "rest")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        groups = ((k, [row[5:] for row in group]) for k, group in groupby(rows, key=lambda row: row[:5]))
        found: list[tuple[str, str, int]] = []
        columns = ("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())
        for row in _near_words(groups):
            found.append(row)
            if len(found) >= BATCH_ROWS:
                yield _batch(found, *columns)
                found = []
        yield _batch(found, *columns)

    return ordered.mapInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word ends. Steps double, so few rounds are needed."""
    links = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not links.where("moved").isEmpty():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = written(
            links.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "spelling-roots",
        )
    return links.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Every word of the corpus with the more frequent spelling that it is a variant of.

    Words are runs of Latin letters in whole texts, with A to Z in lower case, that
    have ``min_letters`` or more (4 at least) and occur ``min_count`` times or more.
    ``form`` is the near word with the largest count, the first in code-point order
    among ties, if it occurs ``times`` as often as the word; ``root`` is where
    following the forms ends, the word itself without one. Returns ``word``,
    ``form``, ``root``, ``n``, ``n_near`` (near words) and ``form_n``. NULL and
    empty texts have no words, repeated rows count each time, and other columns
    are not read.
    """
    if min_letters < 4:
        raise ValueError("words need 4 letters at least to share a half")
    words = written(word_counts(docs, min_letters).where(F.col("n") >= F.lit(min_count)), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= F.col("n") * F.lit(times)
    found = written(
        words.join(nearest, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
