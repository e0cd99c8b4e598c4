"""Vectorized application of BPE merges to batches of short pieces."""

from collections.abc import Mapping, Sequence

import numpy as np

from martwright.llm.support.arrays import binary_column, lengths_to_offsets
from martwright.llm.tokens.vocabulary import Merge

# Sentinel ids for a boundary between pieces and for a token consumed by a merge.
_BORDER, _MERGED = -1, -2


class MergeTable:
    """An array-backed BPE merge table. `byte_ids` maps each byte to its token id."""

    def __init__(self, merges: Sequence[Merge], byte_ids: Mapping[int, int]):
        left, right, self._results = np.array(merges, np.int64).reshape(-1, 3).T
        self._no_rank = len(merges)
        # Append a sentinel larger than any pair so that binary search results stay in bounds.
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]
        self._byte_ids = np.zeros(256, np.int64)
        self._byte_ids[list(byte_ids)] = list(byte_ids.values())

    def apply(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each piece.

        Each iteration applies the leftmost lowest-rank merge in every piece, and pieces with no
        merge left become inactive. The cost is quadratic in the length of a piece.
        """
        tokens = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        tokens = np.insert(
            tokens, lengths_to_offsets(np.fromiter(map(len, pieces), np.int64)), _BORDER
        )
        ranks, active = self._rank(tokens, np.roll(tokens, -1)), np.arange(len(tokens))
        while len(active):
            starts = np.flatnonzero(tokens[active] == _BORDER)
            best = np.minimum.reduceat(
                ranks[active] << 32 | np.arange(len(active)), starts
            )
            can_merge = best >> 32 < self._no_rank
            merge_idx = best[can_merge] & (2**32 - 1)
            before, left, right, after = (
                active.take(merge_idx + n, mode="wrap") for n in range(-1, 3)
            )
            tokens[left], tokens[right] = self._results[ranks[left]], _MERGED
            ranks[before] = self._rank(tokens[before], tokens[left])
            ranks[left] = self._rank(tokens[left], tokens[after])
            keep_mask = np.repeat(can_merge, np.diff(starts, append=len(active)))
            keep_mask[merge_idx + 1] = False
            active = active[keep_mask]
        is_token = tokens >= 0
        ids = tokens[is_token].astype("<u4")
        offsets = np.cumsum(is_token)[tokens == _BORDER]
        return binary_column(ids, offsets).to_numpy(zero_copy_only=False).tolist()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        idx = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[idx] == pairs, self._ranks[idx], self._no_rank)
