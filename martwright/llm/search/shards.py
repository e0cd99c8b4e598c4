"""Helpers shared by both indexes: vector filtering, distributed shard search and final ranking.

An index is a table with one row per `shard`, each of bounded size. A task searches one shard for
one bounded block of queries.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.support.tables import join_lookup
from martwright.llm.support.tasks import ship_library
from martwright.storage.scratch import ScratchDir

# Target maximum number of vector components per shard, regardless of dimensionality.
SHARD_COMPONENTS = 2**22


def select_finite_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `vector` (the embedding cast to doubles) for all searchable rows.

    Rows are dropped if the id is null, or if `embedding` is null or has a null or non-finite
    component.
    """
    vectors_df = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    return vectors_df.filter(f"vec_id IS NOT NULL AND {is_finite}")


def store_with_serial_ids(vectors_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Materialize the rows with a unique `serial` id that distinguishes duplicate rows."""
    return scratch.materialize(
        vectors_df.withColumn("serial", F.monotonically_increasing_id())
    )


def compute_shard_count(n_rows: int, width: int | None, shard_rows: int) -> int:
    """Return the number of shards needed for `n_rows` vectors of up to `width` components."""
    return math.ceil(max(n_rows / shard_rows, n_rows * (width or 0) / SHARD_COMPONENTS))


def search_shards(
    shards_df: DataFrame,
    probes_df: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    block_size: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Run `search_fn(shard, queries)` on the queries that `probes_df` routes to each `shard`.

    Hits have the query's `serial` and `query_id`, a `vec_id` and a `score`. Each shard is
    replicated once per `block_size` queries routed to it, spreading hot shards across many tasks.
    """
    ship_library(shards_df.sparkSession)
    n_blocks = F.ceil(F.count("*") / block_size).alias("n_blocks")
    block_counts_df = scratch.materialize(probes_df.groupBy("shard").agg(n_blocks))
    salted_probes_df = join_lookup(probes_df, F.col("shard"), block_counts_df, "shard")
    salted_probes_df = salted_probes_df.withColumn(
        "block", F.pmod(F.xxhash64("serial"), F.col("n_blocks"))
    )
    replicas_df = join_lookup(shards_df, F.col("shard"), block_counts_df, "shard")
    replicas_df = replicas_df.withColumn(
        "block", F.expr("explode(sequence(0, n_blocks - 1))")
    )
    cogrouped = replicas_df.groupBy("shard", "block").cogroup(
        salted_probes_df.groupBy("shard", "block")
    )
    schema = f"serial long, query_id long, vec_id long, score {score_type}"

    def search_block(shard: pa.Table, queries: pa.Table) -> pa.Table:
        # Rows are hash-partitioned across shards, so a shard may be empty.
        return search_fn(shard, queries) if len(shard) else pa.table({})

    return cogrouped.applyInArrow(search_block, schema)


def build_hit_table(
    queries: pa.Table, results: Sequence[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Flatten the per-query (ids, scores) results into a table with one row per hit."""
    ids, scores = zip(*results, strict=True)
    query_indices = np.repeat(
        np.arange(len(queries)), [len(hit_ids) for hit_ids in ids]
    )
    return pa.table(
        {
            "serial": queries["serial"].take(query_indices),
            "query_id": queries["vec_id"].take(query_indices),
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )


def top_k_hits(hits_df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per query with their `rank`, breaking ties by the smaller `vec_id`.

    Spark also applies the limit before the shuffle, so each task emits at most `k` hits per query.
    """
    window = Window.partitionBy("serial").orderBy(F.desc("score"), "vec_id")
    return hits_df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def rank_and_sort_hits(hits_df: DataFrame, k: int) -> DataFrame:
    ranked_df = top_k_hits(hits_df, k).select("query_id", "rank", "vec_id", "score")
    return ranked_df.sortWithinPartitions("query_id", "rank")
