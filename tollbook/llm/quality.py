"""Quality rules: word statistics, and perplexity within a band for the language.

Spark counts the words of the whole corpus, the pairs of neighbouring words and the
character n-grams. The counts become a modified Kneser-Ney model that scores each
word after the one before it: what is taken off the pairs' counts goes to all words
by the number of different words they follow. Probabilities lie beside sorted
arrays. The model keeps words and pairs that are more frequent the larger the corpus
is, so it grows with the square root of the corpus, which bounds its size; other
words count as one, which is spelled by a Kneser-Ney model of characters.

Every document is scored by it. Prose mixes common and rare words in much the same
way; lists, tables and symbol noise do not. A document whose perplexity lies below
the lower or above the upper limit of its language is rejected.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.llm.scratch import written
from tollbook.operators.broadcast import bounded_broadcast

#: A corpus of n words keeps those that occur sqrt(n) / VOCABULARY times, so at most VOCABULARY * sqrt(n).
VOCABULARY = 20
#: Distinct words, and pairs of neighbouring words, that a task counts before it passes them on.
COUNTED_WORDS, COUNTED_PAIRS = 1 << 18, 1 << 21
ORDER, CLASS_BITS = 4, 6
CLASSES = 1 << CLASS_BITS
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 8


def character_classes() -> np.ndarray:
    """The class of each code point below 2 ** 16: a-z, capitals, digits, white
    space, line ends, eight of punctuation, and the rest by code point."""
    classes = np.arange(1 << 16) % 26 + 38
    classes[:128] = np.arange(128) % 8 + 30
    classes[ord("a") : ord("z") + 1] = np.arange(26)
    classes[ord("A") : ord("Z") + 1] = 26
    classes[ord("0") : ord("9") + 1] = 27
    classes[[ord(c) for c in WHITE_SPACE]] = 28
    classes[ord("\n")] = 29
    return classes.astype(np.uint32)


_CLASSES = character_classes()


def grams(text: str) -> np.ndarray:
    """The packed n-gram that ends at each character; line ends precede the text."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4") & 0xFFFF
    classes = np.concatenate([np.full(ORDER - 1, 29, dtype=np.uint32), _CLASSES[points]])
    packed = np.zeros(len(points), dtype=np.uint32)
    for place in range(ORDER):
        packed = (packed << CLASS_BITS) | classes[place : place + len(points)]
    return packed


class KneserNey:
    """An interpolated modified Kneser-Ney model over packed n-grams."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys`` are the distinct n-grams of the highest order, sorted, with their counts."""
        levels = [(keys.astype(np.uint32), counts.astype(np.float64))]
        for order in range(ORDER - 1, 0, -1):
            shorter, kinds = np.unique(levels[-1][0] & ((1 << CLASS_BITS * order) - 1), return_counts=True)
            levels.append((shorter.astype(np.uint32), kinds.astype(np.float64)))
        #: From the lowest order up: n-grams, log probabilities, contexts, log back-off weights.
        self.levels: list[tuple[np.ndarray, ...]] = []
        for keys, counts in reversed(levels):
            contexts, context_of = np.unique(keys >> CLASS_BITS, return_inverse=True)
            total = np.bincount(context_of, counts)
            discount = self._discounts(counts)[np.minimum(counts, 3).astype(np.int64)]
            back_off = np.bincount(context_of, discount) / total
            lower = np.exp(self.log_probability(keys, len(self.levels)))
            probability = (counts - discount) / total[context_of] + back_off[context_of] * lower
            self.levels.append((keys, np.log(probability), contexts, np.log(np.maximum(back_off, 1e-12))))

    @staticmethod
    def _discounts(counts: np.ndarray) -> np.ndarray:
        return discounts([int(np.count_nonzero(counts == c)) for c in range(1, 5)])

    def log_probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of the last character of each n-gram after those before it."""
        if order == 0:
            return np.full(len(keys), -math.log(CLASSES))
        known, log_p, contexts, back_off = self.levels[order - 1]
        keys = keys & np.uint32((1 << CLASS_BITS * order) - 1)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        found = log_p[at]
        if len(missing := np.flatnonzero(known[at] != keys)):
            context = keys[missing] >> CLASS_BITS
            place = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            weight = np.where(contexts[place] == context, back_off[place], 0.0)
            found[missing] = weight + self.log_probability(keys[missing], order - 1)
        return found



class Words(NamedTuple):
    """The words of some texts in a row."""

    distinct: list[bytes]
    places: np.ndarray  # of each word of the texts among the distinct ones
    ends: np.ndarray  # of each text among the words

    @classmethod
    def of(cls, texts: Iterable[str | None]) -> Words:
        split = [(text or "").encode().split() for text in texts]
        ends = np.cumsum([len(words) for words in split], dtype=np.int64)
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        places = map(numbers.__getitem__, chain.from_iterable(split))
        found = np.fromiter(places, np.int64, ends[-1] if len(ends) else 0)
        return cls(list(numbers), found, ends)


class Vocabulary(NamedTuple):
    """The frequent words of a corpus, numbered from 1; 0 is any other word."""

    hashes: np.ndarray  # sorted

    @property
    def width(self) -> int:
        """Numbers in use, that of the start of a text included."""
        return len(self.hashes) + 2

    def numbers(self, words: list[bytes]) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(words), dtype=np.int64)
        hashes = word_hashes(words)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, 0)

    def pairs(self, words: Words, numbers: np.ndarray) -> np.ndarray:
        """Each word of the texts and the one before it as one number, given the numbers of the distinct words."""
        found = numbers[words.places]
        before = np.concatenate([[self.width - 1], found[:-1]])[: len(found)]
        begins = np.concatenate([[0], words.ends[:-1]])
        before[begins[begins < len(found)]] = self.width - 1
        return before * self.width + found


class WordModel(NamedTuple):
    """A Kneser-Ney model of words given the word before, over a model of characters for rare words."""

    characters: KneserNey
    vocabulary: Vocabulary
    pairs: np.ndarray  # frequent ones, sorted
    shares: np.ndarray  # of each pair among those with the same first word, discounted
    back_off: np.ndarray  # by first word: what its frequent pairs leave
    kinds: np.ndarray  # by word: its share of all distinct pairs

    def log_perplexities(self, texts: list[str]) -> list[float | None]:
        """Mean negative log probability of each text's words after those before them; None without words."""
        words = Words.of(texts)
        if not words.distinct:
            return [None] * len(texts)
        numbers = self.vocabulary.numbers(words.distinct)
        pairs, pair_of = np.unique(self.vocabulary.pairs(words, numbers), return_inverse=True)
        spelled = np.zeros(len(numbers))
        if len(rare := np.flatnonzero(numbers == 0)):
            spelled[rare] = self.log_spelling([words.distinct[i] for i in rare])
        total = np.concatenate([[0], np.cumsum(self.log_probability(pairs)[pair_of] + spelled[words.places])])
        begins = np.concatenate([[0], words.ends[:-1]])
        return [
            float(total[begin] - total[end]) / (end - begin) if end > begin else None
            for begin, end in zip(begins.tolist(), words.ends.tolist(), strict=True)
        ]

    def log_probability(self, pairs: np.ndarray) -> np.ndarray:
        """Log probability of the second word of each pair after the first."""
        before, word = np.divmod(pairs, self.vocabulary.width)
        found = self.back_off[before] * self.kinds[word]
        if len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            found += np.where(self.pairs[at] == pairs, self.shares[at], 0.0)
        return np.log(np.maximum(found, 1e-300))

    def log_spelling(self, words: list[bytes]) -> np.ndarray:
        """Log probability of the characters of each word and the space after it."""
        text = b" ".join(words).decode() + " "
        by_character = self.characters.log_probability(grams(text))
        ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype="<u4") == ord(" "))
        return np.diff(np.concatenate([[0], np.cumsum(by_character)[ends]]))


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(word) for word in words], dtype=np.uint64).view(np.int64)


def discounts(found: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, given how many n-grams have each count from 1 to 4."""
    n = [max(1, x) for x in found]
    share = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0] + [min(max(c - (c + 1) * share * n[c] / n[c - 1], 0.1), c - 0.1) for c in (1, 2, 3)])


def corpus_model(docs: DataFrame) -> WordModel | None:
    """The model of all texts of ``docs``; None if there are no words."""
    characters = character_model(docs)
    if characters is None:
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(word_hashes(counts)), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").encode().split())
                if len(counts) > COUNTED_WORDS:
                    yield found()
                    counts.clear()
        yield found()

    words = docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = written(words, "word-counts")
    total = words.agg(F.sum("n")).first()[0]
    if not total:
        return None
    least = max(3, math.isqrt(total) // VOCABULARY)
    kept = words.where(F.col("n") >= F.lit(least)).select("word").toArrow().sort_by("word")
    return word_model(docs, characters, Vocabulary(kept["word"].to_numpy()), least)


def word_model(docs: DataFrame, characters: KneserNey, vocabulary: Vocabulary, least: int) -> WordModel:
    """The model of all pairs of neighbouring words; those that occur ``least`` times have a probability of their own.

    So has a rare word after each word of the vocabulary.
    """
    width = vocabulary.width

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def found() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                words = Words.of(batch.column(0).slice(at, 500).to_pylist())
                waiting.append(vocabulary.pairs(words, vocabulary.numbers(words.distinct)))
                if sum(map(len, waiting)) > COUNTED_PAIRS:
                    yield found()
                    waiting.clear()
        yield found()

    pairs = docs.select(F.col("text").cast("string")).mapInArrow(neighbours, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = written(pairs, "word-pairs")
    before, word = F.floor(F.col("pair") / F.lit(width)), F.col("pair") % F.lit(width)
    after = pairs.groupBy(before.alias("word")).agg(F.sum("n").alias("n")).toArrow()
    rare = [F.count_if(F.col("n") == F.lit(c)).alias(f"found_{c}") for c in range(1, 5)]
    kinds = pairs.groupBy(word.alias("word")).agg(F.count("*").alias("n"), *rare).toArrow()
    few = [int(kinds[f"found_{c}"].to_numpy().sum()) for c in range(1, 5)]
    frequent = pairs.where((F.col("n") >= F.lit(least)) | (word == F.lit(0))).toArrow().sort_by("pair")

    def by_word(table: pa.Table) -> np.ndarray:
        counts = np.zeros(width)
        counts[table["word"].to_numpy()] = table["n"].to_numpy()
        return counts

    keys, n = frequent["pair"].to_numpy(), frequent["n"].to_numpy()
    shares = (n - discounts(few)[np.minimum(n, 3)]) / by_word(after)[keys // width]
    back_off = 1 - np.bincount(keys // width, shares, minlength=width)
    return WordModel(characters, vocabulary, keys, shares, back_off, by_word(kinds) / kinds["n"].to_numpy().sum())


def character_model(docs: DataFrame) -> KneserNey | None:
    """The model of the characters of all texts; None if there is no text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CLASS_BITS * ORDER, dtype=np.uint32)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                texts = batch.column(0).slice(at, 200).to_pylist()
                found, n = np.unique(np.concatenate([grams(t or "") for t in texts]), return_counts=True)
                counts[found] += n.astype(np.uint32)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found].astype(np.int64))], names=["gram", "n"])

    table = (
        docs.select(F.col("text").cast("string"))
        .mapInArrow(count, "gram int, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("gram")
    )
    return KneserNey(table.column("gram").to_numpy(), table.column("n").to_numpy()) if table.num_rows else None


def word_statistics(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        found, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if found[window] > 1:
                repeated += at + WINDOW - max(end, at)
                end = at + WINDOW
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def quality_verdicts(docs: DataFrame, spread: float = 8.0, least_band: float = 0.5) -> DataFrame:
    """Statistics and verdict for every document of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``base_failed``: fewer than 20 words, or over 30 percent of them in repeated
    windows of eight. ``kept``: not so, and the log perplexity within the limits of
    the language. These lie ``spread`` times as far from the median as the lower and
    the upper quartile do, and ``least_band`` at least, over the language's documents
    that pass the base rules. NULL texts count as empty and fail; NULL languages share one band.
    Rows that repeat a ``doc_id`` are judged one by one.
    """
    model = corpus_model(docs)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            texts = [text or "" for text in rows.column(1).to_pylist()]
            columns = zip(*map(word_statistics, texts), strict=True)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(2)]
                + [pa.array(c, pa.int64()) for c in columns]
                + [pa.array(model.log_perplexities(texts) if model else [None] * len(texts), pa.float64())],
                names=["doc_id", "lang", *counts, "log_perplexity"],
            )

    schema = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in counts) + ", log_perplexity double"
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    scored = written(
        columns.mapInArrow(score, schema)
        .withColumn("base_failed", (F.col("n_words") < 20) | (F.lit(100) * F.col("n_repeat_words") > F.lit(30) * F.col("n_words")))
        .withColumn("lang", F.coalesce("lang", F.lit(""))),
        "quality",
    )
    passed = scored.where("not base_failed")
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000)
    lower, middle, upper = (F.get("q", F.lit(i)) for i in range(3))

    def reach(quartile: F.Column) -> F.Column:
        return F.greatest(F.abs(quartile - middle) * F.lit(spread), F.lit(least_band))

    limits = passed.groupBy("lang").agg(quartiles.alias("q")).select(
        "lang", (middle - reach(lower)).alias("lowest"), (middle + reach(upper)).alias("highest")
    )
    usual = F.col("log_perplexity").between(F.col("lowest"), F.col("highest"))
    return scored.join(bounded_broadcast(limits), "lang", "left").select(
        "doc_id", *counts, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"), "log_perplexity"
    )


def passing(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the quality rules reject, all columns kept."""
    rejected = quality_verdicts(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
