"""Pairwise comparison within tiles, the bounded units of work that index buckets are split into.

A tile is identified by its bucket `key` and two block numbers, `low` and `high`. It compares the
members of one `block` with those of the other, or with each other if `low == high`. Members of the
same `component` are already connected and are not compared. Candidate pairs are never shuffled.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from martwright.llm.dedup.signatures import CHUNK_BYTES, SignatureScheme
from martwright.llm.support.arrays import (
    flat_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from martwright.llm.support.tasks import split_batch

TILE_COLUMNS = ["key", "low", "high"]
MEMBER_COLUMNS = ["block", "node", "component", "n_shingles", "signature"]


def close_members(
    batches: Iterator[pa.RecordBatch], scheme: SignatureScheme
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that belong to a candidate pair. The input must be sorted by tile."""
    for batch in _rebatch_by_tile(batches, "signature"):
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _iter_candidate_pairs(batch, scheme):
            is_candidate[left] = is_candidate[right] = True
        yield batch.filter(is_candidate)


def confirmed_links(
    batches: Iterator[pa.RecordBatch], scheme: SignatureScheme
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs on full shingle sets and yield edges that merge their components."""
    for batch in _rebatch_by_tile(batches, "text"):
        left, right = np.hstack(
            [np.empty((2, 0), int), *_iter_candidate_pairs(batch, scheme)]
        )
        order = np.argsort(left, kind="stable")
        left, right = left[order], right[order]
        sets = [
            shingles
            for part in split_batch(batch, "text")
            for shingles in scheme.shingle_sets(part["text"])
        ]
        components, component_idx = np.unique(
            batch["component"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(components))
        for start, stop in pairwise(run_offsets(left)):
            row, candidates = left[start], right[start:stop]
            root = roots[component_idx[row]]
            candidates = candidates[roots[component_idx[candidates]] != root]
            if len(candidates):
                matches = candidates[
                    _meets_similarity_threshold(
                        sets[row], [sets[i] for i in candidates], scheme
                    )
                ]
                roots[np.isin(roots, roots[component_idx[matches]])] = root
        merged = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"node": components[merged], "root": components[roots[merged]]}
        )


def signature_array(
    column: pa.Array | pa.ChunkedArray, scheme: SignatureScheme
) -> np.ndarray:
    return flat_bytes(column)[0].reshape(-1, scheme.chunks, CHUNK_BYTES)


def _meets_similarity_threshold(
    query: np.ndarray, candidates: list[np.ndarray], scheme: SignatureScheme
) -> np.ndarray:
    sizes = np.array([len(candidate) for candidate in candidates])
    shingles = np.concatenate(candidates)
    is_shared = query.take(np.searchsorted(query, shingles), mode="clip") == shingles
    n_shared = np.add.reduceat(
        is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return scheme.is_link(n_shared, len(query), sizes)


def _iter_candidate_pairs(
    batch: pa.RecordBatch, scheme: SignatureScheme
) -> Iterator[np.ndarray]:
    """Yield the row indices of candidate pairs, in order of increasing gap between the rows."""
    key, low, high, block, component, size = (
        batch[name].to_numpy()
        for name in (*TILE_COLUMNS, "block", "component", "n_shingles")
    )
    signatures = signature_array(batch["signature"], scheme)
    offsets = run_offsets(key, low, high)
    rows = np.arange(len(batch))
    tile_end = offsets[offsets_to_row_indices(offsets) + 1]
    for gap in range(1, np.diff(offsets).max()):
        rows = rows[rows + gap < tile_end[rows]]
        a, b = rows, rows + gap
        eligible = (component[a] != component[b]) & (
            (block[a] != block[b]) | (low[a] == high[a])
        )
        a = a[eligible & scheme.is_link(np.minimum(size[a], size[b]), size[a], size[b])]
        a = a[
            scheme.meet_at(
                key[a], signatures.take(a, axis=0), signatures.take(a + gap, axis=0)
            )
        ]
        yield np.array([a, a + gap])


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into small batches aligned to tile boundaries."""
    remainder = None
    for part in (part for batch in batches for part in split_batch(batch, payload_col)):
        rows = part if remainder is None else pa.concat_batches([remainder, part])
        last_tile_start = run_offsets(
            *(rows[name].to_numpy() for name in TILE_COLUMNS)
        )[-2]
        if last_tile_start:
            yield rows[:last_tile_start]
        remainder = rows[last_tile_start:]
    if remainder is not None:
        yield remainder
