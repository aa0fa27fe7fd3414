"""Token counts from a byte-level BPE vocabulary compiled into a transducer.

The transducer reads a piece of text byte by byte. Each transition carries the
number of tokens by which the encoding of the text read so far grows or
shrinks, so counting needs no merges and no ids. A state holds what later bytes
can still touch: the end of the text that may yet begin a longer token, and
the last token at each place in it. Two neighbouring tokens decide by
themselves whether an encoding may hold them side by side, which makes the next
last token unique. States and transitions are compiled when first reached.

Texts of any length are cut into chunks. What a chunk does to the state it is
entered in is summed up by the text before its first certain piece boundary,
the tokens up to its last one, and the text after that. Such maps compose
associatively and are combined pairwise, as in a parallel prefix scan.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.llm.byte_bpe import CUTS, PIECES, byte_names

#: Characters per chunk.
CHUNK = 1 << 16
#: Compiled transitions and remembered words at which a worker starts anew;
#: bounds memory, not results.
MAX_TRANSITIONS = 400_000
MAX_WORDS = 400_000
#: The rank of a merge that does not exist.
NEVER = 1 << 60

_counters: dict[str, TokenCounter] = {}


class ChunkMap(NamedTuple):
    """What a chunk does: ``head`` joins the text left open before it.

    Without a certain boundary inside, ``head`` is the whole chunk and ``tail``
    is None.
    """

    head: str
    tokens: int
    tail: str | None


class Edges(NamedTuple):
    """The first and the last part of a token over its encoding, each with the
    rank up to which merges must have been done before it joins its neighbour."""

    first: list[tuple[bytes, int]]
    last: list[tuple[bytes, int]]


class Transducer:
    """A lazily compiled deterministic transducer from bytes to changes of the token count."""

    def __init__(self, tokens: set[bytes], merges: dict[tuple[bytes, bytes], int]):
        self._merges = merges
        self._tokens = tokens
        self._starts = {token[:end] for token in tokens for end in range(1, len(token))}
        self._edges_of: dict[bytes, Edges | None] = {}
        self._clear()

    def _clear(self) -> None:
        self._ids = {(b"", ((None, 0),)): 0}
        self._states = [(b"", ((None, 0),))]
        self._moves: dict[int, tuple[int, int]] = {}

    def _edges(self, token: bytes) -> Edges | None:
        """How the outermost parts of ``token`` change while it is encoded by itself.

        None if its encoding is not the token alone.
        """
        if token not in self._edges_of:
            parts = [token[i : i + 1] for i in range(len(token))]
            first, last = [], []
            first_rank = last_rank = -1
            while len(parts) > 1:
                ranks = [self._merges.get(pair, NEVER) for pair in zip(parts, parts[1:], strict=False)]
                rank = min(ranks)
                if rank == NEVER:
                    break
                at = ranks.index(rank)
                first_rank, last_rank = max(first_rank, rank), max(last_rank, rank)
                if at == 0:
                    first.append((parts[0], first_rank))
                    first_rank = -1
                if at == len(ranks) - 1:
                    last.append((parts[-1], last_rank))
                    last_rank = -1
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = [(token, NEVER)]
            self._edges_of[token] = Edges(first + whole, last + whole) if len(parts) == 1 else None
        return self._edges_of[token]

    def _fits(self, before: bytes | None, token: bytes) -> bool:
        """Whether an encoding may hold ``token`` right after ``before`` (None: at the start).

        It may unless, on the way to the two tokens, the parts that touch would
        have merged first. Equal ranks merge from the left.
        """
        right = self._edges(token)
        if before is None or right is None:
            return right is not None
        left = self._edges(before)
        if left is None:
            return False
        ends, starts = iter(left.last), iter(right.first)
        (end, end_until), (start, start_until) = next(ends), next(starts)
        while True:
            rank = self._merges.get((end, start), NEVER)
            if rank < end_until and rank <= start_until and rank != NEVER:
                return False
            if end_until == start_until == NEVER:
                return True
            if end_until <= start_until:
                end, end_until = next(ends)
            else:
                start, start_until = next(starts)

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition for ``byte``: next state and change of the count."""
        open_end, places = self._states[state]
        text = open_end + bytes((byte,))
        token, change = next(
            (text[at:], grown + 1)
            for at, (last, grown) in enumerate(places)
            if text[at:] in self._tokens and self._fits(last, text[at:])
        )
        places = tuple((last, grown - change) for last, grown in places) + ((token, 0),)
        cut = next((i for i in range(len(text)) if text[i:] in self._starts), len(text))
        reached = (text[cut:], places[cut:])
        if reached not in self._ids:
            self._ids[reached] = len(self._states)
            self._states.append(reached)
        move = self._moves[state << 8 | byte] = (self._ids[reached], change)
        return move

    def count(self, piece: bytes) -> int:
        """Tokens of a piece."""
        if len(self._moves) > MAX_TRANSITIONS:
            self._clear()
        state = total = 0
        for byte in piece:
            state, change = self._moves.get(state << 8 | byte) or self._compile(state, byte)
            total += change
        return total


class TokenCounter:
    """Counts the tokens of texts as the vocabulary's own library would."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)
        names = byte_names()

        def raw(token: str) -> bytes:
            return bytes(names[c] for c in token)

        self._special = [t["content"] for t in model["added_tokens"]]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        tokens = {raw(t) for t in model["model"]["vocab"] if t not in self._special}
        self._transducer = Transducer(tokens, {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)})
        self._words: dict[str, int] = {}

    def _piece_tokens(self, text: str) -> int:
        return sum(self._transducer.count(piece.encode()) for piece in PIECES.findall(text))

    def _word_tokens(self, words: list[str]) -> int:
        """Tokens of words that each follow a space."""
        known = self._words
        if len(known) > MAX_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self._piece_tokens(" " + word)
        return sum(map(known.__getitem__, words))

    def chunk_map(self, chunk: str) -> ChunkMap:
        parts = CUTS.split(chunk)
        if len(parts) == 1:
            return ChunkMap(chunk, 0, None)
        return ChunkMap(parts[0], self._word_tokens(parts[1:-1]), " " + parts[-1])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks taken as one."""
        if left.tail is None:
            joined = self.chunk_map(left.head + right.head)
        else:
            joined = self.chunk_map(left.tail + right.head)
            joined = ChunkMap(left.head, left.tokens + self._closed(joined), joined.tail or joined.head)
        if right.tail is None:
            return joined
        if joined.tail is None:
            return ChunkMap(joined.head, right.tokens, right.tail)
        return ChunkMap(joined.head, joined.tokens + self._piece_tokens(joined.tail) + right.tokens, right.tail)

    def _closed(self, part: ChunkMap) -> int:
        return 0 if part.tail is None else self._piece_tokens(part.head) + part.tokens

    def count(self, text: str) -> int:
        """Tokens of a whole text; special strings in it are one token each."""
        for special in self._special:
            if special in text:
                parts = text.split(special)
                return len(parts) - 1 + sum(map(self.count, parts))
        maps = [self.chunk_map(text[at : at + CHUNK]) for at in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2], strict=False)]
            maps = pairs + maps[len(maps) & ~1 :]
        if not maps:
            return 0
        whole = maps[0]
        return self._piece_tokens(whole.head) + whole.tokens + self._piece_tokens(whole.tail or "")


def token_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every document, special tokens not added.

    ``tokenizer_json`` is a byte-level BPE vocabulary. NULL and empty texts have
    no tokens. Other columns of ``docs`` are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_json not in _counters:
            _counters.clear()
            _counters[tokenizer_json] = TokenCounter(tokenizer_json)
        counter = _counters[tokenizer_json]
        for rows in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            texts = [text or "" for text in rows.column(1).to_pylist()]
            columns = [
                rows.column(0),
                pa.array([len(text.encode()) for text in texts], pa.int64()),
                pa.array(list(map(counter.count, texts)), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
