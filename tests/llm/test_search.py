"""Tests for the projected and bit-sliced vector indexes, checked against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from martwright.llm.search.bit_sliced import (
    build_bit_sliced_index,
    slice_bits,
    weighted_sum,
)
from martwright.llm.search.projected import (
    Shard,
    build_projected_index,
    chi_square_quantile,
)
from tests.llm.corpus import (
    brute_force_top_k,
    make_embeddings_df,
    with_conflicting_columns,
)

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]
PARAMETRIZE_INDEX_BUILDERS = pytest.mark.parametrize(
    "build", [build_projected_index, build_bit_sliced_index]
)


def make_random_vectors(n, dim):
    rng = np.random.default_rng(n)
    return (rng.normal(size=(n, dim)) * rng.uniform(0.5, 2, (n, 1))).astype("f4")


def collect_search_hits(index, queries_df, k):
    return sorted(map(tuple, index.search(queries_df, k).collect()))


def test_projected_search_reaches_90_percent_recall_with_exact_scores(
    spark, as_if_large
):
    vectors = make_random_vectors(3000, 48)
    df = make_embeddings_df(spark, vectors)
    hits = collect_search_hits(
        build_projected_index(df, shard_rows=500), df.filter("vec_id % 40 = 0"), 20
    )
    vectors_f64 = vectors.astype(float)
    expected = brute_force_top_k(vectors_f64, range(3000), range(0, 3000, 40), 20)
    assert [hit[:2] for hit in hits] == [hit[:2] for hit in expected]
    assert len(
        {hit[::2] for hit in hits} & {hit[::2] for hit in expected}
    ) >= 0.9 * len(expected)
    assert [hit[3] for hit in hits] == pytest.approx(
        [vectors_f64[q] @ vectors_f64[v] for q, _, v, _ in hits]
    )
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))


def test_projected_search_stops_early_on_well_separated_clusters(spark):
    vectors = np.repeat(
        make_random_vectors(100, 48), 30, axis=0
    ) + 0.1 * make_random_vectors(3000, 48)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = build_projected_index(make_embeddings_df(spark, vectors))
    shard = Shard(index.shards.toArrow(), index.router.projection)
    distortion_bound = chi_square_quantile(0.95, 16)
    ids, _ = shard.nearest(vectors[0].astype(float), 0, -math.inf, 10, distortion_bound)
    assert len(ids) == 10 and ids.max() < 30 and shard.verified < 60


def test_chi_square_quantiles_match_reference_values():
    quantiles = [chi_square_quantile(0.95, 1), chi_square_quantile(0.99, 16)]
    assert quantiles == pytest.approx([3.841, 32.000], abs=1e-3)


def test_bit_sliced_search_is_exact_over_many_shards_and_blocks(spark, as_if_large):
    vectors = np.vstack([make_random_vectors(600, 12), np.zeros((2, 12), "f4")])
    vectors[100:300] = np.sign(vectors[100:300]) / 256
    df = make_embeddings_df(spark, vectors)
    hits = collect_search_hits(
        build_bit_sliced_index(df, shard_rows=150), df.filter("vec_id % 2 = 0"), 5
    )
    quantised = np.floor(256 * vectors.astype(float)).astype(np.int64)
    assert hits == brute_force_top_k(quantised, range(602), range(0, 602, 2), 5)


def test_bit_sliced_weighted_sum_matches_dot_product():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**20, (130, 9))
    weights = rng.integers(0, 2**30, 9)
    sum_slices = np.array(weighted_sum(slice_bits(values), weights))
    bits = np.unpackbits(sum_slices.view(np.uint8), axis=1, bitorder="little")[:, :130]
    assert np.array_equal(2 ** np.arange(len(bits)) @ bits, values @ weights)


def test_bit_sliced_search_raises_on_score_overflow(spark):
    df = make_embeddings_df(spark, [[1e9, 1e9], [1e9, -1e9]])
    with pytest.raises(PythonException, match="64-bit"):
        build_bit_sliced_index(df).search(df, 1)


@PARAMETRIZE_INDEX_BUILDERS
def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark, build):
    vectors = make_random_vectors(600, 8)
    vectors[::3] = 9
    df = make_embeddings_df(spark, vectors)
    index = build(df, shard_rows=64)
    hits = collect_search_hits(index, df.filter("vec_id = 6"), 4)
    assert [vec_id for _, _, vec_id, _ in hits] == [0, 3, 9, 12]
    assert max(len(row.ids) // 8 for row in index.shards.collect()) < 100


@pytest.mark.parametrize(
    ("build", "unit", "zero"),
    [
        (build_projected_index, 1, []),
        (build_bit_sliced_index, 256**2, [(5, 0), (6, 0)]),
    ],
)
def test_handles_edge_case_vectors_and_fewer_than_k_candidates(
    spark, build, unit, zero
):
    vectors = [
        [1.0, 1.0],
        [2.0, 1.0],
        [2.0, 1.0],
        [1.0],
        [-1.0, 0.0, 4.0],
        [0.0, 0.0],
        [],
        [7.0],
    ]
    ids = [1, 2, 2, 3, 4, 5, 6, None, *range(10, 15)]
    df = with_conflicting_columns(
        make_embeddings_df(spark, vectors + INVALID_VECTORS, ids),
        "score",
        "shard",
        "vector",
    )
    hits = collect_search_hits(
        build(df, shard_rows=1), df.filter("vec_id = 1 OR vec_id >= 10"), 20
    )
    expected_ranking = [(2, 3 * unit), (2, 3 * unit), (3, unit), *zero, (4, -unit)]
    assert hits == [(1, rank, *hit) for rank, hit in enumerate(expected_ranking, 1)]


@PARAMETRIZE_INDEX_BUILDERS
def test_returns_no_hits_for_empty_index_empty_queries_or_self_match(spark, build):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [[1.0]])
    index = build(single_row_df)
    assert (
        collect_search_hits(build(empty_df), single_row_df, 3)
        == collect_search_hits(index, empty_df, 3)
        == collect_search_hits(index, single_row_df, 3)
        == []
    )
