"""Near-duplicate document detection using a multi-index Hamming join of MinHash signatures.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Nodes that share an index key form a bucket. Large buckets are split into blocks.
3. Signatures are compared within each block. Text is fetched only for nodes in a candidate pair,
   and edges are verified on the full shingle sets. This connects nearly all of any large group.
4. In multi-block buckets, nodes still outside the largest component are then compared with all
   other nodes, block by block. No pair within the distance threshold is missed, and the cost of a
   near-duplicate group is linear in its size.

Each document is represented by the set of its 64-bit shingle hashes. A text shorter than one
shingle yields a single shingle of all its words. Null texts and texts without words yield the empty
set and match nothing. Each row is a separate document, even if its `doc_id` is duplicated or null.
Texts are never truncated, the similarity threshold is inclusive, and empty input yields no groups.
Columns other than `doc_id` and `text` are ignored, regardless of their names.
"""

from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.dedup import tiles
from martwright.llm.dedup.signatures import SignatureScheme
from martwright.llm.support.arrays import binary_column, to_contiguous_array
from martwright.llm.support.components import EDGE_SCHEMA, connected_components
from martwright.llm.support.key_totals import Occurrences, with_key_totals
from martwright.llm.support.tables import broadcast_if_small, join_lookup
from martwright.llm.support.tasks import (
    map_batches,
    map_partitions,
    split_batch,
    sanitized_text,
    with_text_columns,
)
from martwright.storage.scratch import ScratchDir, materialize

BLOCK_SIZE = 128
# A node takes one extra slot in its block per this many shingles, which bounds the text per tile.
SHINGLES_PER_PLACE = 8192

_MEMBER_SCHEMA = "key long, n_blocks long, node long, n_shingles long, signature binary"


def find_duplicate_groups(
    docs: DataFrame,
    scheme: SignatureScheme = SignatureScheme(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest `doc_id` in the row's connected component, and is null only if
    all ids in the component are null. `kept` is true if it equals the row's own `doc_id`.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        result_df = _assign_representatives(
            docs, scheme, block_size, scratch
        ).selectExpr(
            "origin.doc_id",
            "n_shingles",
            "leader.doc_id AS component_id",
            "origin.doc_id <=> leader.doc_id AS kept",
        )
        return materialize(result_df)


def drop_near_duplicates(
    docs: DataFrame,
    scheme: SignatureScheme = SignatureScheme(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the row with the smallest `doc_id` (nulls last) from each group, unchanged.

    Rows with the same `doc_id` and text are deduplicated even if the text has no words.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        by_row_key = _assign_representatives(docs, scheme, block_size, scratch).groupBy(
            "origin", "leader"
        )
        duplicate_keys = by_row_key.count().filter("origin != leader OR count > 1")
        duplicate_keys = materialize(
            duplicate_keys.selectExpr("origin", "origin = leader AS leads")
        )
    key_col = uuid4().hex
    keyed_df = docs.withColumn(key_col, _row_key())
    duplicate_keys = duplicate_keys.toDF(key_col, "leads")
    unique_df = keyed_df.join(broadcast_if_small(duplicate_keys), key_col, "anti")
    repeated_df = keyed_df.join(
        broadcast_if_small(duplicate_keys.filter("leads")), key_col, "semi"
    )
    return unique_df.union(repeated_df.dropDuplicates([key_col])).drop(key_col)


def _row_key() -> Column:
    """Build a row key from `doc_id` and the text hash. It sorts by `doc_id`, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64("text").alias("text")
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), text_hash
    ).alias("origin")


def _assign_representatives(
    docs: DataFrame, scheme: SignatureScheme, block_size: int, scratch: ScratchDir
) -> DataFrame:
    """Return each row's key (`origin`), `n_shingles` and its group's smallest key (`leader`)."""
    schema = "n_shingles long, digest string, signature binary"
    texts = docs.select(_row_key(), "text")
    signature_fn = partial(_compute_signatures, scheme=scheme)
    signatures_df = scratch.materialize(
        with_text_columns(texts, signature_fn, schema).drop("text")
    )
    by_shingle_set = signatures_df.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature"
    )
    nodes = by_shingle_set.agg(
        F.min("origin").alias("origin"), F.count("*").alias("copies")
    )
    nodes = scratch.materialize(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )

    members = scratch.materialize(
        _build_bucket_members(nodes, scheme, block_size, scratch)
    )
    find_edges = partial(
        _find_verified_edges, docs=docs, nodes=nodes, scheme=scheme, scratch=scratch
    )
    roots = connected_components(find_edges(_build_intra_block_tiles(members)), scratch)
    if (
        cross_block_tiles := _build_cross_block_tiles(members, roots, scratch)
    ) is not None:
        roots = connected_components(
            find_edges(cross_block_tiles).union(roots), scratch
        )

    components = join_lookup(nodes.drop("signature"), F.col("node"), roots, "node")
    components = components.withColumn("root", F.coalesce("root", "node"))
    groups = components.groupBy("root").agg(
        F.min("origin").alias("leader"), F.sum("copies").alias("n")
    )
    groups = scratch.materialize(groups.filter("n > 1").drop("n"))
    duplicate_nodes = join_lookup(components, F.col("root"), groups, "root").filter(
        "leader IS NOT NULL"
    )
    representatives = scratch.materialize(duplicate_nodes.select("digest", "leader"))
    assigned_df = join_lookup(
        signatures_df.drop("signature"), F.col("digest"), representatives, "digest"
    )
    return assigned_df.withColumn("leader", F.coalesce("leader", "origin"))


def _compute_signatures(texts: pa.Array, scheme: SignatureScheme) -> dict:
    shingle_sets = scheme.shingle_sets(texts)
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [xxhash.xxh3_128_hexdigest(shingles) for shingles in shingle_sets],
        "signature": _signature_column(scheme.signatures(shingle_sets)),
    }


def _signature_column(signatures: np.ndarray) -> pa.Array:
    _, n_chunks, n_symbols = signatures.shape
    return binary_column(
        signatures.ravel(), np.arange(len(signatures) + 1) * n_chunks * n_symbols
    )


def _build_bucket_members(
    nodes: DataFrame, scheme: SignatureScheme, block_size: int, scratch: ScratchDir
) -> DataFrame:
    """Return one row per node and shared index key, with the bucket's `n_blocks`."""

    def to_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for sub_batch in split_batch(batch, "signature"):
            rows = pa.ListArray.from_arrays(
                [0, len(sub_batch)], sub_batch.to_struct_array()
            )
            yield pa.record_batch(
                {"nodes": rows, "n_keys": [len(sub_batch) * scheme.n_tables]}
            )

    def build_index_entries(chunk: pa.Table) -> Occurrences:
        _, sizes, signatures = to_contiguous_array(chunk["nodes"]).flatten().flatten()
        keys = scheme.index_keys(tiles.signature_array(signatures, scheme))
        slots = 1 + sizes.to_numpy() // SHINGLES_PER_PLACE
        return Occurrences(keys.ravel(), np.repeat(slots, scheme.n_tables)[:, None])

    def select_shared_entries(
        chunk: pa.Table, entries: Occurrences, total_slots: np.ndarray
    ) -> pa.Table:
        shared = np.flatnonzero(total_slots > entries.amounts)
        rows = (
            to_contiguous_array(chunk["nodes"])
            .flatten()
            .take(shared // scheme.n_tables)
        )
        columns = [
            entries.keys[shared],
            -(-total_slots[shared, 0] // block_size),
            *rows.flatten(),
        ]
        return pa.table(columns, ["key", "n_blocks", "node", "n_shingles", "signature"])

    schema = (
        "nodes array<struct<node long, n_shingles long, signature binary>>, n_keys long"
    )
    chunks = map_batches(
        nodes.select("node", "n_shingles", "signature"), to_chunks, schema
    )
    return with_key_totals(
        chunks, build_index_entries, select_shared_entries, _MEMBER_SCHEMA, scratch
    )


def _block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("key", "node"), F.col(n_blocks_col))


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build the tiles that compare each block with itself."""
    block_columns = dict.fromkeys(("block", "low", "high"), _block_id("n_blocks"))
    return members.withColumns(block_columns | {"component": F.col("node")})


def _build_cross_block_tiles(
    members: DataFrame, roots: DataFrame, scratch: ScratchDir
) -> DataFrame | None:
    """Build tiles for node pairs in multi-block buckets that `roots` leaves unconnected, if any.

    Nodes outside a bucket's largest component fill the first `stray_blocks` blocks, and nodes
    inside it fill the remaining `inner_blocks`. Two blocks form a tile unless both are inner.
    """
    large_members = join_lookup(
        members.filter("n_blocks > 1"), F.col("node"), roots, "node"
    )
    large_members = large_members.withColumn("component", F.coalesce("root", "node"))
    component_sizes = large_members.groupBy("key", "n_blocks", "component").agg(
        F.count("*").alias("n")
    )
    buckets = component_sizes.groupBy("key", "n_blocks").agg(
        F.expr("max(struct(n, component)).component AS largest"),
        F.expr("ceil(n_blocks * (sum(n) - max(n)) / sum(n)) AS stray_blocks"),
        F.expr("ceil(n_blocks * max(n) / sum(n)) AS inner_blocks"),
    )
    unresolved_buckets = scratch.materialize(
        buckets.filter("stray_blocks > 0").drop("n_blocks")
    )
    if unresolved_buckets.isEmpty():
        return None
    joined_df = join_lookup(large_members, F.col("key"), unresolved_buckets, "key")
    is_outside = F.col("component") != F.col("largest")
    n_outer_blocks = F.col("stray_blocks")
    block = F.when(is_outside, _block_id("stray_blocks")).otherwise(
        n_outer_blocks + _block_id("inner_blocks")
    )
    n_paired_blocks = F.when(
        is_outside, n_outer_blocks + F.col("inner_blocks")
    ).otherwise(n_outer_blocks)
    return (
        joined_df.filter(n_outer_blocks.isNotNull())
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )


def _find_verified_edges(
    members: DataFrame,
    docs: DataFrame,
    nodes: DataFrame,
    scheme: SignatureScheme,
    scratch: ScratchDir,
) -> DataFrame:
    """Return verified edges between components that share a tile in `members`."""

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition(*tiles.TILE_COLUMNS).sortWithinPartitions(
            *tiles.TILE_COLUMNS
        )

    members = members.select(*tiles.TILE_COLUMNS, *tiles.MEMBER_COLUMNS)
    find_candidates = partial(tiles.close_members, scheme=scheme)
    candidates = scratch.materialize(
        map_partitions(partition_by_tile(members), find_candidates, members.schema)
    )
    candidate_keys = nodes.select("origin", "node").join(
        candidates.select("node").distinct(), "node"
    )
    candidate_keys = scratch.materialize(candidate_keys)
    texts = docs.select(_row_key(), "text").join(
        broadcast_if_small(candidate_keys), "origin"
    )
    texts = texts.select("node", sanitized_text()).dropDuplicates(["node"])
    verify_edges = partial(tiles.confirmed_links, scheme=scheme)
    return map_partitions(
        partition_by_tile(candidates.join(texts, "node")), verify_edges, EDGE_SCHEMA
    )
