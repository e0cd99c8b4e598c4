"""Exact maximum inner product search over quantised vectors using a bit-sliced index.

Each shard stores one bitmap per component and bit position, with one bit per row. A query's
weighted sum of the components is computed directly on these bitmaps, 64 rows per machine word, and
is itself bit-sliced. The top-k rows are selected by scanning from the most significant slice down.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.search.shards import (
    select_finite_vectors,
    build_hit_table,
    store_with_serial_ids,
    rank_and_sort_hits,
    search_shards,
    compute_shard_count,
)
from martwright.llm.support.arrays import flat_bytes, padded_matrix
from martwright.llm.support.tables import store_large_rows
from martwright.llm.support.tasks import ship_library
from martwright.storage.scratch import ScratchDir, materialize

SCALE = 256
SHARD_ROWS = 32_768
QUERIES_PER_BLOCK = 256


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index of vectors quantised as floor(`scale` * x), stored in shards numbered from 0."""

    shards: DataFrame
    n_shards: int
    scale: int

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top `k` hits per query row: `query_id`, 1-based `rank`, `vec_id` and `score`.

        `queries` has `vec_id` and `embedding`, and is filtered and quantised like the indexed rows.
        Rows with the query's own id are excluded. Scores are integer inner products, with ties
        broken by the smaller id. If there are `k` or fewer candidates, all are returned. The search
        fails if the vectors are large enough that a score could overflow 63 bits.
        """
        with ScratchDir(queries.sparkSession) as scratch:
            valid_queries_df = store_with_serial_ids(
                select_finite_vectors(queries).filter(F.lit(self.n_shards > 0)), scratch
            )
            probes_df = valid_queries_df.selectExpr(
                "*", f"explode(sequence(0L, {self.n_shards - 1})) AS shard"
            )
            search_fn = partial(_search_shard, scale=self.scale, k=k)
            hits_df = search_shards(
                self.shards, probes_df, search_fn, "long", QUERIES_PER_BLOCK, scratch
            )
            return materialize(rank_and_sort_hits(hits_df, k))


def build_bit_sliced_index(
    rows: DataFrame, scale: int = SCALE, shard_rows: int = SHARD_ROWS
) -> BitSlicedIndex:
    """Build an index on `embedding` and store it in the session's shared checkpoint directory.

    Rows are dropped if `vec_id` is null, or if the vector is null or has a null or non-finite
    component. Short and empty vectors are zero-padded. Duplicate rows are all indexed and
    distributed across shards. An empty index returns no hits.
    """
    spark = rows.sparkSession
    ship_library(spark)
    with ScratchDir(spark) as scratch:
        vectors_df = store_with_serial_ids(select_finite_vectors(rows), scratch)
        n_rows, width = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
        n_shards = compute_shard_count(n_rows, width, shard_rows)
        assigned_df = vectors_df.withColumn(
            "shard", F.pmod(F.xxhash64("serial"), F.lit(max(n_shards, 1)))
        )
        shards_df = assigned_df.groupBy("shard").applyInArrow(
            lambda group: _build_shard(group, scale),
            "shard long, ids binary, least binary, slices binary",
        )
        stored_df = store_large_rows(shards_df, ScratchDir(spark).path("shards"))
    return BitSlicedIndex(stored_df, n_shards, scale)


def slice_bits(values: np.ndarray) -> np.ndarray:
    """Convert a non-negative (row, component) matrix to bitmaps indexed by (bit, component)."""
    bits = range(max(1, int(values.max()).bit_length()))
    return np.array([_pack_bitmap(values.T >> bit & 1 == 1) for bit in bits])


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return each row's weighted sum of components as bit slices, least significant first.

    `weights` must be non-negative. Bit `i` of a component contributes to position `i + j` for each
    set bit `j` of its weight.
    """
    n_bits, n_components, n_words = slices.shape
    bitmaps = slices.reshape(-1, n_words)
    weight_bits = np.arange(int(weights.max()).bit_length())
    shifts, components = np.nonzero(weights >> weight_bits[:, None] & 1)
    sum_slices, carries = [], []
    while carries or len(sum_slices) < n_bits + shifts.max(initial=0):
        bits = len(sum_slices) - shifts
        in_range = (bits >= 0) & (bits < n_bits)
        addends = bitmaps.take(
            bits[in_range] * n_components + components[in_range], axis=0
        )
        sum_slice, carries = _add_bitmaps(np.concatenate([addends, *carries]))
        sum_slices.append(sum_slice)
    return sum_slices


def top_k_rows(
    sum_slices: list[np.ndarray], eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return the top `k` rows by sum from the `eligible` bitmap, breaking ties by lowest index."""
    selected, tied = np.zeros_like(eligible), eligible
    for sum_slice in reversed(sum_slices):
        candidates = selected | tied & sum_slice
        if np.bitwise_count(candidates).sum() > k:
            tied = tied & sum_slice
        else:
            selected, tied = candidates, tied & ~sum_slice
    # The remaining tied rows match in every bit slice, so their sums are exactly equal.
    return np.concatenate((_bitmap_to_indices(selected), _bitmap_to_indices(tied)))[:k]


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps at one bit position with carry-save adders. Return the sum slice and carries."""
    carries, n_remaining = [], len(bitmaps)
    while n_remaining > 2:
        n_adders = n_remaining // 3
        n_remaining -= 2 * n_adders
        a, b, c = bitmaps[n_remaining - n_adders : n_remaining + 2 * n_adders].reshape(
            3, n_adders, -1
        )
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        a ^= c
        carries.append(carry)
    if n_remaining == 2:
        carries.append(bitmaps[:1] & bitmaps[1])
    return np.bitwise_xor.reduce(bitmaps[:n_remaining]), carries


def _pack_bitmap(mask: np.ndarray) -> np.ndarray:
    padding = [(0, 0)] * (mask.ndim - 1) + [(0, -mask.shape[-1] % 64)]
    packed = np.packbits(np.pad(mask, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def _quantize(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    values = np.floor(scale * padded_matrix(vectors, width))
    if np.abs(values).max() >= 2**61:
        raise OverflowError("a quantised component does not fit a 64-bit score")
    return values.astype(np.int64)


def _build_shard(group: pa.Table, scale: int) -> pa.Table:
    """Build a shard sorted by id, storing each component as an offset from its minimum."""
    group = group.sort_by("vec_id")
    width = group["vector"].combine_chunks().value_lengths().to_numpy().max(initial=1)
    values = _quantize(group["vector"], width, scale)
    lower_bounds = values.min(axis=0)
    arrays = group["vec_id"].to_numpy(), lower_bounds, slice_bits(values - lower_bounds)
    columns = [group["shard"][:1], *([array.tobytes()] for array in arrays)]
    return pa.table(columns, ["shard", "ids", "least", "slices"])


def _search_shard(shard: pa.Table, queries: pa.Table, scale: int, k: int) -> pa.Table:
    ids, lower_bounds = (
        flat_bytes(shard[name])[0].view(np.int64) for name in ("ids", "least")
    )
    n_words = math.ceil(len(ids) / 64)
    slices = (
        flat_bytes(shard["slices"])[0]
        .view("<u8")
        .reshape(-1, len(lower_bounds), n_words)
    )
    # For a negative weight, apply its absolute value to the complemented slices, which encode the
    # offset below the largest representable value.
    upper_bounds = lower_bounds + (2 ** len(slices) - 1)
    slices_and_complements = np.concatenate((slices, ~slices), axis=1)
    query_weights = _quantize(queries["vector"], len(lower_bounds), scale)
    if (
        np.abs(query_weights)
        @ (np.abs(lower_bounds) + np.abs(upper_bounds).astype(float))
    ).max() >= 2**63:
        raise OverflowError("an inner product might not fit a 64-bit score")

    def find_top_k(weights: np.ndarray, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        sum_slices = weighted_sum(
            slices_and_complements, np.maximum(np.concatenate((weights, -weights)), 0)
        )
        rows = top_k_rows(sum_slices, _pack_bitmap(ids != query_id), k)
        bits = np.array(sum_slices).view(np.int64)[:, rows // 64] >> rows % 64 & 1
        sums = (bits << np.arange(len(sum_slices))[:, None]).sum(axis=0)
        return ids[rows], sums + weights @ np.where(
            weights > 0, lower_bounds, upper_bounds
        )

    return build_hit_table(
        queries, list(map(find_top_k, query_weights, queries["vec_id"].to_numpy()))
    )
