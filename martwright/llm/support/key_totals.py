"""Attach corpus-wide totals to every occurrence of a key.

This is an aggregate joined back to its input, for keys as numerous as the words of the corpus. One
row per occurrence would shuffle many times the corpus size and cause skew on hot keys, so the
corpus is processed in chunks. Each chunk pre-aggregates its keys and shuffles the packed partial
aggregates ("partials") to their hash buckets; each bucket sums them and returns the totals. Even a
hot key is shuffled only once per chunk. If that is still too much for one task, the bucket is
salted into intermediate groups (the `relay` column) and reduced by tree aggregation.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.support.arrays import (
    mix_hashes,
    pack_varints,
    run_offsets,
    unpack_varints,
)
from martwright.llm.support.tables import store_large_rows, join_lookup
from martwright.llm.support.tasks import map_batches
from martwright.storage.scratch import ScratchDir

# Target number of key occurrences per bucket, used to choose the bucket count.
KEYS_PER_BUCKET = 2_000_000
# A bucket with more partials than this is salted into groups of about this size.
PARTIALS_PER_GROUP = 500_000

_PARTIAL_SCHEMA = "chunk long, bucket long, steps binary, amounts binary"
_TOTALS_SCHEMA = "chunk long, bucket long, totals binary"


class Occurrences(NamedTuple):
    """Keys from 0 to 2**63 - 1, each with a row of integer amounts to sum."""

    keys: np.ndarray
    amounts: np.ndarray


def with_key_totals(
    chunks: DataFrame,
    extract_occurrences: Callable[[pa.Table], Occurrences],
    finalize: Callable[[pa.Table, Occurrences, np.ndarray], pa.Table],
    schema: str,
    scratch: ScratchDir,
    partials_per_group: int = PARTIALS_PER_GROUP,
) -> DataFrame:
    """Call `finalize(chunk, occurrences, key_totals)` for each chunk and return the resulting rows.

    Each row of `chunks` is one chunk, passed to the callbacks as a single-row table. Its `n_keys`
    column estimates its occurrence count. Every chunk must have at least one occurrence.
    """
    if partials_per_group < 2:
        raise ValueError("a relay must be allowed two parcels to merge")
    indexed = chunks.withColumn("chunk", F.monotonically_increasing_id())
    stored = store_large_rows(indexed, scratch.path("chunks"))
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_chunks, n_keys = stored.agg(F.count("*"), F.zeroifnull(F.sum("n_keys"))).first()
    n_buckets = max(n_partitions, math.ceil(n_keys / KEYS_PER_BUCKET))

    def emit_partials(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for i, chunk_id in enumerate(batch["chunk"].to_pylist()):
            yield _build_partials(
                chunk_id, extract_occurrences(pa.table(batch[i : i + 1])), n_buckets
            )

    def apply_totals(chunk: pa.Table, chunk_totals: pa.Table) -> pa.Table:
        occurrences = extract_occurrences(chunk)
        keys, inverse = np.unique(occurrences.keys, return_inverse=True)
        flat_totals, _ = unpack_varints(chunk_totals.sort_by("bucket")["totals"])
        totals = np.empty((len(keys), occurrences.amounts.shape[1]), np.int64)
        totals[_argsort_by_bucket(keys, n_buckets)[0]] = flat_totals.reshape(
            totals.shape
        )
        return finalize(chunk, occurrences, totals.take(inverse, axis=0))

    partials = map_batches(stored, emit_partials, _PARTIAL_SCHEMA)
    totals_df = _aggregate_partials(
        partials, n_chunks, n_buckets, partials_per_group, scratch
    )
    return (
        stored.groupBy("chunk")
        .cogroup(totals_df.groupBy("chunk"))
        .applyInArrow(apply_totals, schema)
    )


def sum_by_key(
    keys: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys, their sums, and each input key's index into them."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    sums = [np.bincount(inverse, column, len(unique_keys)) for column in amounts.T]
    return unique_keys, np.column_stack(sums).astype(np.int64), inverse


def _aggregate_partials(
    parcels: DataFrame,
    max_partials: int,
    n_buckets: int,
    group_size: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the key totals for each partial in `parcels`, given at most `max_partials` per bucket.

    A hot key's bucket receives a partial from every chunk. Buckets with more than `group_size`
    partials are salted into groups. Each group is merged into one partial and aggregated
    recursively, then its totals are distributed back to the original partials. This bounds the
    group size regardless of corpus size.
    """
    if max_partials <= group_size:
        return parcels.groupBy("bucket").applyInArrow(_reduce_bucket, _TOTALS_SCHEMA)

    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _build_partials(
                group["relay"][0].as_py(), _unpack_partials(group)[0], n_buckets
            )
        )

    parcels = scratch.materialize(parcels)
    group_counts = parcels.groupBy("bucket").agg(
        F.ceil(F.count("*") / group_size).alias("relays")
    )
    hot_buckets = scratch.materialize(group_counts.filter("relays > 1"))
    salted = join_lookup(parcels, F.col("bucket"), hot_buckets, "bucket")
    salted = salted.selectExpr(
        *parcels.columns, "pmod(xxhash64(chunk), relays) AS relay"
    )
    direct_totals = (
        salted.filter("relay IS NULL")
        .groupBy("bucket")
        .applyInArrow(_reduce_bucket, _TOTALS_SCHEMA)
    )

    groups = scratch.materialize(salted.filter("relay IS NOT NULL")).groupBy(
        "bucket", "relay"
    )
    max_groups = hot_buckets.agg(F.max("relays")).first()[0] or 0
    group_totals = _aggregate_partials(
        groups.applyInArrow(merge_group, _PARTIAL_SCHEMA),
        max_groups,
        n_buckets,
        group_size,
        scratch,
    )
    group_totals = scratch.materialize(group_totals.withColumnRenamed("chunk", "relay"))
    hot_totals = groups.cogroup(group_totals.groupBy("bucket", "relay")).applyInArrow(
        _distribute_totals, _TOTALS_SCHEMA
    )
    return direct_totals.union(hot_totals)


def _argsort_by_bucket(
    keys: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort `keys` by bucket, and the sorted bucket ids."""
    bucket_ids = (mix_hashes(keys.view(np.uint64)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    return order, bucket_ids[order]


def _build_partials(
    chunk_id: int, occurrences: Occurrences, n_buckets: int
) -> pa.RecordBatch:
    """Build one partial aggregate row per bucket, with its keys sorted and delta-encoded."""
    keys, sums, _ = sum_by_key(*occurrences)
    order, bucket_ids = _argsort_by_bucket(keys, n_buckets)
    keys = keys[order]
    offsets = run_offsets(bucket_ids)
    starts = offsets[:-1]
    deltas = np.diff(keys, prepend=0)
    deltas[starts] = keys[starts]
    return pa.record_batch(
        {
            "chunk": np.full(len(starts), chunk_id),
            "bucket": bucket_ids[starts].astype(np.int64),
            "steps": pack_varints(deltas, offsets),
            "amounts": pack_varints(
                sums.take(order, axis=0).ravel(), offsets * sums.shape[1]
            ),
        }
    )


def _unpack_partials(parcels: pa.Table) -> tuple[Occurrences, np.ndarray]:
    """Decode partials into their concatenated occurrences and the offset of each partial."""
    deltas, offsets = unpack_varints(parcels["steps"])
    prefix_sums = np.cumsum(deltas)
    keys = prefix_sums - np.repeat(
        (prefix_sums - deltas)[offsets[:-1]], np.diff(offsets)
    )
    return (
        Occurrences(keys, unpack_varints(parcels["amounts"])[0].reshape(len(keys), -1)),
        offsets,
    )


def _reduce_bucket(parcels: pa.Table) -> pa.Table:
    """Sum one bucket's partials by key and return the totals for each partial."""
    occurrences, offsets = _unpack_partials(parcels)
    _, sums, inverse = sum_by_key(*occurrences)
    return _build_totals_table(parcels, sums.take(inverse, axis=0), offsets)


def _distribute_totals(parcels: pa.Table, answer: pa.Table) -> pa.Table:
    """Distribute a salted group's key totals, given in `answer`, to its original partials."""
    occurrences, offsets = _unpack_partials(parcels)
    keys, inverse = np.unique(occurrences.keys, return_inverse=True)
    totals = unpack_varints(answer["totals"])[0].reshape(len(keys), -1)
    return _build_totals_table(parcels, totals.take(inverse, axis=0), offsets)


def _build_totals_table(
    parcels: pa.Table, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    packed = pack_varints(totals.ravel(), offsets * totals.shape[1])
    return parcels.select(["chunk", "bucket"]).append_column("totals", packed)
