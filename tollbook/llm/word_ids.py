"""Token ids of whole texts from a word-level tokenizer, one word at a time.

A tokenizer that drops white space encodes each word by itself, so the ids of a
text are the ids of its words in a row. Words repeat: every Python worker keeps
the ids of the words it has met and asks the tokenizer for new ones only. Most new
words are known ones in another case or before another punctuation mark; those are
put together from what is known.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from itertools import islice
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.llm.byte_bpe import byte_names

#: Words a worker remembers before it starts anew; bounds memory, not results.
REMEMBERED_WORDS = 600_000
#: Words a worker keeps from one task to the next. Those it met first are the frequent ones.
KEPT_WORDS = 200_000
#: Documents per Arrow batch handed back to Spark.
BATCH_ROWS = 500
#: Marks that often follow a word; a run of them is encoded apart from the letters before it.
MARKS = b",.;:!?%#$&*"
#: Below it all letters are precomposed and have one lower-case form, wherever they stand.
PLAIN_LETTERS = "\u0250"

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without added special tokens.

    The tokenizer must lower-case texts, drop white space, and part letters from
    punctuation marks; ValueError if it doesn't.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        normalized = self._tokenizer.normalizer and self._tokenizer.normalizer.normalize_str("Word,.")
        parts = self._tokenizer.pre_tokenizer and self._tokenizer.pre_tokenizer.pre_tokenize_str("some word,.")
        if normalized != "word,." or [part for part, _ in parts or []] != ["some", "word", ",."]:
            raise ValueError("the tokenizer must lower-case, drop white space and part letters from marks")
        # The same model without the patterns that part words, for words that have letters only.
        self._letters = Tokenizer.from_str(tokenizer_json)
        self._letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self._letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        for tokenizer in (self._tokenizer, self._letters):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self._words: dict[bytes, bytes] = {}
        self._added = [token.content.encode().lower() for token in self._tokenizer.get_added_tokens_decoder().values()]
        #: The character by which the model knows each byte of a word.
        self._names = {byte: name for name, byte in byte_names().items()}
        mark = self._tokenizer.encode("0", add_special_tokens=False).ids
        self._mark = mark[0] if len(mark) == 1 else None

    def _ask(self, tokenizer, words: list[bytes]) -> None:
        """Encode words, many to a call, with a lone digit 0 between them as a mark."""
        size = 1 if self._mark is None else 64
        for at in range(0, len(words), 64 * size):
            groups = [words[i : i + size] for i in range(at, min(at + 64 * size, len(words)), size)]
            encoded = tokenizer.encode_batch_fast([b" 0 ".join(g).decode() for g in groups], add_special_tokens=False)
            for group, result in zip(groups, encoded, strict=True):
                found = np.array(result.ids, dtype="<u4")
                ends = np.flatnonzero(found == self._mark).tolist() if size > 1 else []
                raw, start = found.tobytes(), 0
                for word, end in zip(group, [*ends, len(found)], strict=True):
                    self._words[word] = raw[4 * start : 4 * end]
                    start = end + 1

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words: letters alone, marks behind them alone, all others whole."""
        known, joined, letters, other = self._words, [], set(), set()
        tokenize, names = self._letters.model.tokenize, self._names
        for word in words:
            if word.isalpha():
                stem, marks = word, b""
            else:
                stem = word.rstrip(MARKS)
                marks = word[len(stem) :]
            text = "" if stem.isalpha() else stem.decode().lower()
            if stem and (not text or (text.isalpha() and max(text) < PLAIN_LETTERS)):
                lower = text.encode() if text else stem.lower()
                if lower not in known:
                    # ASCII letters are their own byte names, so the model takes them as they are.
                    named = lower.decode("latin-1").translate(names) if text else lower.decode()
                    known[lower] = array("I", [token.id for token in tokenize(named)]).tobytes()
                if not marks or marks in known:
                    known[word] = known[lower] + known[marks] if marks else known[lower]
                    continue
            # Some letters become a letter and an accent, which are encoded apart.
            elif stem.isascii() or not normalize("NFC", stem.decode()).lower().isalpha():
                other.add(word)
                continue
            else:
                lower = stem
                if lower not in known:
                    letters.add(lower)
            if marks and marks not in known:
                other.add(marks)
            if lower != word:
                joined.append((word, lower, marks))
        self._ask(self._letters, list(letters))
        self._ask(self._tokenizer, [word for word in other if b"0" not in word])
        for word in other:
            if b"0" in word:
                ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
                known[word] = np.array(ids, dtype="<u4").tobytes()
        for word, lower, marks in joined:
            known[word] = known[lower] + known[marks] if marks else known[lower]

    def _lower(self, text: bytes) -> bytes:
        """``text`` with A-Z lower-cased, which leaves fewer words to know. Added tokens differ by case, so texts with one stay as they are."""
        lower = text.lower()
        return text if any(token in lower for token in self._added) else lower

    def forget(self) -> None:
        """Give back the memory of most words, for other workers of the executor."""
        self._words = dict(islice(self._words.items(), KEPT_WORDS))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; NULL counts as empty."""
        split = [self._lower((text or "").encode()).split() for text in texts]
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        new = [word for word in set().union(*split) if word not in self._words]
        if new:
            self._learn(new)
        return [b"".join(map(self._words.__getitem__, words)) for words in split]


def encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder for the tokenizer, kept from task to task."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


Batches = Iterator[pa.RecordBatch]


def tokenized(
    docs: DataFrame, tokenizer_json: str, end_id: int, then: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Every document tokenized, and what ``then`` makes of it in the same task.

    ``then`` gets batches of ``doc_id`` and ``ids``, unsigned 16-bit little-endian
    with ``end_id`` last, and returns batches of ``schema``. The tokenizer must drop
    white space and have at most 65,536 ids. NULL and empty texts give ``end_id``
    alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(at, BATCH_ROWS)
                ids = [
                    np.frombuffer(raw + end, dtype="<u4").astype("<u2").tobytes()
                    for raw in words.encode(rows.column(1).to_pylist())
                ]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])
        words.forget()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: then(encode(batches)), schema
    )
