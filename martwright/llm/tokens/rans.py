"""Compress blocks of token ids with a static range asymmetric numeral system (rANS).

The ids of a block are distributed round-robin across many coders (lanes), which write to one
interleaved stream of 32-bit words, so each coding step is vectorized over a row of ids. All
numbers in a block are little-endian:

    header       "RANS", table crc32 (u32), id count (u64), lanes (u32), rows per span (u32)
    checkpoints  per span: word offset (u64), crc32 of its ids (u32), lane states (u64)
    words        u32 each
    trailer      crc32 of all the above (u32)

Decoding a block requires only the frequency table and can start at any span.
"""

import struct
import zlib
from functools import cached_property
from typing import Self

import numpy as np

# Frequencies sum to 2**PRECISION. Coder states stay within [2**31, 2**63).
PRECISION = 20
MAX_LANES = 1024
# Small blocks use fewer lanes, so that each lane amortizes its 8-byte state over this many ids.
MIN_ROWS = 128
ROWS_PER_SPAN = 512

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4sIQII")
_TRAILER = struct.Struct("<I")
_STATE_LOWER_BOUND = 2**31


class CorruptBlock(ValueError):
    """A block is damaged, or was written with another frequency table."""


class FrequencyTable:
    """The quantized frequency and starting slot (cumulative frequency) of each token id."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = ids_crc32(frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Allocate slots in proportion to `counts`, with at least one for every id that occurs."""
        free_slots = 2**PRECISION - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"more than {2**PRECISION} different ids occur")
        frequencies = (counts > 0) + (counts / (counts.sum() or 1) * free_slots).astype(
            np.int64
        )
        if counts.any():
            frequencies[counts.argmax()] += 2**PRECISION - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies)


def ids_crc32(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    n_lanes = min(max(1, len(ids) // MIN_ROWS), MAX_LANES)
    span_size = n_lanes * ROWS_PER_SPAN
    checkpoints = np.zeros(-(-len(ids) // span_size), _checkpoint_dtype(n_lanes))
    states = np.full(n_lanes, _STATE_LOWER_BOUND, np.int64)
    # rANS is last in, first out, so encode the ids in reverse order.
    words, n_words = [], 0
    for start in reversed(range(0, len(ids), n_lanes)):
        row = ids[start : start + n_lanes].astype(np.intp)
        state = states[: len(row)]
        frequencies = table.frequencies[row]
        if not frequencies.all():
            raise ValueError("the frequency table lacks an id of the block")
        renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequencies)
        words.append(state[renorm_lanes].astype("<u4").tobytes())
        n_words += len(renorm_lanes)
        state[renorm_lanes] >>= 32
        quotient, remainder = np.divmod(state, frequencies)
        state[:] = (quotient << PRECISION) + remainder + table.starts[row]
        if start % span_size == 0:
            checkpoints[start // span_size] = (
                n_words,
                ids_crc32(ids[start : start + span_size]),
                states,
            )
    checkpoints["word"] = n_words - checkpoints["word"]
    header = _HEADER.pack(_MAGIC, table.checksum, len(ids), n_lanes, ROWS_PER_SPAN)
    body = b"".join([header, checkpoints.tobytes(), *reversed(words)])
    return body + _TRAILER.pack(zlib.crc32(body))


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the ids at positions [`start`, `stop`), decoding only the spans that contain them."""
    body = memoryview(block)[: -_TRAILER.size]
    if (
        len(body) < _HEADER.size
        or _TRAILER.pack(zlib.crc32(body)) != block[len(body) :]
    ):
        raise CorruptBlock("the block does not match its checksum")
    magic, table_checksum, n_ids, n_lanes, rows_per_span = _HEADER.unpack_from(body)
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptBlock("the block was not written with this frequency table")
    span_size = n_lanes * rows_per_span
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(n_lanes), -(-n_ids // span_size), _HEADER.size
    )
    words = np.frombuffer(body[_HEADER.size + checkpoints.nbytes :], "<u4")
    aligned_start, stop = start - start % span_size, (
        n_ids if stop is None else min(stop, n_ids)
    )
    spans = [
        _decode_span(
            checkpoints[offset // span_size],
            words,
            table,
            min(span_size, n_ids - offset),
        )
        for offset in range(aligned_start, stop, span_size)
    ]
    return np.concatenate([np.empty(0, "<u4"), *spans])[
        start - aligned_start : stop - aligned_start
    ]


def _decode_span(
    checkpoint: np.void, words: np.ndarray, table: FrequencyTable, n_ids: int
) -> np.ndarray:
    states = checkpoint["states"].astype(np.int64)
    position = int(checkpoint["word"])
    ids = np.empty(n_ids, "<u4")
    for start in range(0, n_ids, len(states)):
        state = states[: n_ids - start]
        slots = state & (2**PRECISION - 1)
        row = ids[start : start + len(state)] = table.id_of_slot[slots].astype(np.intp)
        state[:] = (
            table.frequencies[row] * (state >> PRECISION) + slots - table.starts[row]
        )
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        state[renorm_lanes] = (
            state[renorm_lanes] << 32 | words[position : position + len(renorm_lanes)]
        )
        position += len(renorm_lanes)
    if ids_crc32(ids) != checkpoint["crc32"]:
        raise CorruptBlock("the decoded ids do not match their checksum")
    return ids


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype([("word", "<u8"), ("crc32", "<u4"), ("states", "<u8", (n_lanes,))])
