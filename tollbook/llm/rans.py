"""Interleaved range asymmetric numeral coding of token ids with a static table.

A block of ids is dealt over lanes that are coded in step, each with a 64-bit
state, so that numpy handles one step of all lanes at once. Blocks depend on
the shared frequency table only. At checkpoints a block notes the states and
the place in its stream, from which decoding can start; checksums cover the
ids and the coded bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Frequencies sum to this power of two.
SCALE_BITS = 20
LOW = np.uint64(1 << 31)
MAX_LANES = 1024
#: Steps between two checkpoints.
CHECKPOINT_STEPS = 256
HEADER = struct.Struct("<4sIIIIII")
MAGIC = b"TRA1"

_BITS, _WORD = np.uint64(SCALE_BITS), np.uint64(32)
_MASK = np.uint64((1 << SCALE_BITS) - 1)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to ``2 ** SCALE_BITS``, at least 1 for every id that occurs."""
    total, whole = int(counts.sum()), 1 << SCALE_BITS
    if total == 0:
        return np.zeros(len(counts), dtype=np.uint32)
    if np.count_nonzero(counts) > whole // 2:
        raise ValueError("too many different ids for the frequency table")
    scaled = np.where(counts > 0, np.maximum(1, counts.astype(np.float64) * whole // total), 0).astype(np.int64)
    while excess := int(scaled.sum()) - whole:
        order = np.argsort(-scaled, kind="stable")[: max(1, min(abs(excess), np.count_nonzero(scaled > 1)))]
        scaled[order] -= np.sign(excess)
    return scaled.astype(np.uint32)


class Coder:
    """Codes and decodes blocks of ids under one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self._freq = frequencies.astype(np.uint64)
        self._start = np.concatenate([[0], np.cumsum(self._freq)[:-1]]).astype(np.uint64)
        self._symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        ids = np.asarray(ids, dtype=np.uint32)
        lanes = max(1, min(MAX_LANES, len(ids) // 64))
        steps = -(-len(ids) // lanes)
        states = np.full(lanes, LOW, dtype=np.uint64)
        words: list[np.ndarray] = []
        marks, written = [], 0
        for step in range(steps - 1, -1, -1):
            symbols = ids[step * lanes : (step + 1) * lanes]
            n = len(symbols)
            freq, state = self._freq[symbols], states[:n]
            full = state >= (((LOW >> _BITS) << _WORD) * freq)
            if full.any():
                out = state[full].astype(np.uint32)
                words.append(out)
                written += len(out)
                state = np.where(full, state >> _WORD, state)
            high, low = np.divmod(state, freq)
            states[:n] = (high << _BITS) + low + self._start[symbols]
            if step % CHECKPOINT_STEPS == 0:
                marks.append((written, states.copy()))
        stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
        body = b"".join(
            struct.pack("<I", len(stream) - at) + kept.astype("<u8").tobytes() for at, kept in reversed(marks)
        ) + stream.astype("<u4").tobytes()
        check = zlib.crc32(ids.astype("<u4").tobytes())
        return HEADER.pack(MAGIC, len(ids), lanes, len(marks), len(stream), check, zlib.crc32(body)) + body

    def decode(self, block: bytes, checkpoint: int = 0) -> np.ndarray:
        """The ids of a block, or those from the given checkpoint on."""
        magic, count, lanes, marks, size, check, body_check = HEADER.unpack_from(block)
        body = memoryview(block)[HEADER.size :]
        if magic != MAGIC or zlib.crc32(body) != body_check:
            raise ValueError("damaged block of token ids")
        if not count:
            return np.zeros(0, np.uint32)
        each = 4 + 8 * lanes
        at = struct.unpack_from("<I", body, checkpoint * each)[0]
        states = np.frombuffer(body, "<u8", lanes, checkpoint * each + 4).astype(np.uint64)
        stream = np.frombuffer(body, "<u4", size, marks * each).astype(np.uint64)
        first = checkpoint * CHECKPOINT_STEPS * lanes
        ids = np.empty(count - first, dtype=np.uint32)
        for begin in range(0, count - first, lanes):
            n = min(lanes, count - first - begin)
            state = states[:n]
            slot = state & _MASK
            symbols = self._symbol[slot]
            ids[begin : begin + n] = symbols
            state = self._freq[symbols] * (state >> _BITS) + slot - self._start[symbols]
            short = np.flatnonzero(state < LOW)
            if len(short):
                state[short] = (state[short] << _WORD) | stream[at : at + len(short)]
                at += len(short)
            states[:n] = state
        if not checkpoint and zlib.crc32(ids.astype("<u4").tobytes()) != check:
            raise ValueError("decoded token ids do not match their checksum")
        return ids
