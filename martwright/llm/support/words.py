"""Vectorized tokenization of texts into 64-bit word hashes.

Words are delimited by ASCII whitespace: space and the control characters 0x09 to 0x0D. The letters
A to Z are lowercased before hashing.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.support.arrays import flat_bytes, mix_hashes

# Words of up to this many bytes use vectorized hashing, eight bytes at a time.
SHORT_WORD_BYTES = 32

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordHashes(NamedTuple):
    """Word hashes for a batch of texts. Text `i` has `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> WordHashes:
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = flat_bytes(terminated)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    return WordHashes(
        _hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each complete sliding window of `width` values."""
    windows = hashes
    for shift in range(1, width):
        windows = mix_hashes(windows[:-1]) + hashes[shift:]
    return mix_hashes(windows)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = mix_hashes(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix_hashes(hashes[pending]) ^ blocks
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return mix_hashes(hashes)
