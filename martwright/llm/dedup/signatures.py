"""Shingle sets, 8-bit MinHash signatures and multi-index hashing keys.

The fraction of symbols in which two signatures differ approximates the Jaccard distance between
their sets. Each signature is split into chunks. If two signatures differ in fewer than
`chunks * (chunk_errors + 1)` symbols, then by the pigeonhole principle some chunk has at most
`chunk_errors` mismatches. The index has one table per chunk and per choice of that many symbols to
ignore, so every such pair shares a key in at least one table.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from martwright.llm.support.arrays import mix_hashes
from martwright.llm.support.words import split_words, window_hashes

# Bytes of storage per chunk. An index key can hold all but two of them.
CHUNK_BYTES = 8
# Number of shingles hashed at a time for long texts.
_SHINGLE_BATCH_SIZE = 2048
_SYMBOL_BITS = 8 * (CHUNK_BYTES - 2)


@dataclass(frozen=True)
class SignatureScheme:
    """Shingle size, similarity threshold and index layout for near-duplicate detection."""

    shingle_words: int = 5
    percent: int = 80
    chunks: int = 25
    chunk_symbols: int = 6
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        key_symbols = self.chunk_symbols - self.chunk_errors
        if not (
            0 < 8 * key_symbols <= _SYMBOL_BITS
            and key_symbols <= self.chunk_symbols <= 8
        ):
            raise ValueError(
                "a chunk has up to 8 symbols, of which a key must keep 1 to 6"
            )
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity is from 1 to 100 percent"
            )
        if self.miss_chance > 0.01:
            raise ValueError(
                "this index would miss many links: allow more errors per symbol"
            )

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance at which the index is guaranteed to find a signature pair."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def miss_chance(self) -> float:
        """Upper bound on the probability that a pair at the threshold exceeds `max_distance`."""
        n = self.chunks * self.chunk_symbols
        p_mismatch = 1 - self.percent / 100
        tail = range(self.max_distance + 1, n + 1)
        return sum(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k) for k in tail
        )

    @property
    def n_tables(self) -> int:
        return self.chunks * len(self._key_positions)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = split_words(texts)
        shingles = window_hashes(words.hashes, self.shingle_words)
        sets = []
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start < self.shingle_words:
                sets.append(window_hashes(words.hashes[start:stop], stop - start))
            else:
                hashes = np.sort(shingles[start : stop - self.shingle_words + 1])
                sets.append(hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures of shape (sets, chunks, `CHUNK_BYTES`), padded with zeros."""
        factors = self._hash_factors
        min_hashes = np.full((len(sets), len(factors)), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
                )
                np.minimum(row, (factors * batch).min(axis=1), out=row)
        symbols = mix_hashes(min_hashes.astype(np.uint64)).astype(np.uint8)
        signatures = np.zeros((len(sets), self.chunks, CHUNK_BYTES), np.uint8)
        signatures[..., : self.chunk_symbols] = symbols.reshape(
            len(sets), self.chunks, -1
        )
        return signatures

    def index_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's key per table: the table number, then the selected symbols."""
        keys = np.zeros((len(signatures), self.n_tables), np.int64)
        for positions in self._key_positions.T:
            keys = keys << 8 | signatures[..., positions].reshape(keys.shape)
        return np.arange(self.n_tables) << _SYMBOL_BITS | keys

    def meet_at(
        self, keys: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs within `max_distance` whose first shared key is given by `keys`.

        A pair can share many keys, so it is evaluated only under the first to avoid duplicate work.
        """
        mismatches = np.packbits(left != right, bitorder="little").reshape(
            len(keys), self.chunks
        )
        distances = np.bitwise_count(mismatches)
        first_chunk = (distances <= self.chunk_errors).argmax(axis=1)
        table_offset = self._first_table[mismatches[np.arange(len(keys)), first_chunk]]
        is_first = (
            first_chunk * len(self._key_positions) + table_offset
            == keys >> _SYMBOL_BITS
        )
        return is_first & (distances.sum(axis=1, dtype=np.uint16) <= self.max_distance)

    def is_link(
        self, n_shared: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Check whether the set and intersection sizes meet the Jaccard similarity threshold."""
        return 100 * n_shared >= self.percent * (left_size + right_size - n_shared)

    @cached_property
    def _hash_factors(self) -> np.ndarray:
        seeds = np.arange(1, self.chunks * self.chunk_symbols + 1, dtype=np.uint64)
        return mix_hashes(seeds).astype(np.uint32)[:, None] | 1

    @cached_property
    def _key_positions(self) -> np.ndarray:
        positions = combinations(
            range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
        )
        return np.array(list(positions))

    @cached_property
    def _first_table(self) -> np.ndarray:
        """Lookup from a chunk's mismatch bitmask to its first table that ignores those symbols."""
        key_masks = (1 << self._key_positions).sum(axis=1)
        return (np.arange(256)[:, None] & key_masks == 0).argmax(axis=1)
