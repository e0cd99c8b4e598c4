import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.operators import keyed
from martwright.operators.frames import create_literal_df
from martwright.operators.frequent import find_frequent_values
from martwright.operators.keyed import KeySet, get_latest_per_key
from martwright.operators.skew import JoinSide
from martwright.operators.windows import (
    Lookback,
    compute_exact_quantiles,
    with_lookbacks,
    with_running_total,
)
from martwright.storage.scratch import ScratchDir
from tests.support import (
    assert_same_frames,
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
)

ROW_COUNT = 12_000


@pytest.fixture
def uncoalesced(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)


def make_skewed_df(spark, value_col, hot_key_expr):
    """Build a DataFrame with a third of rows keyed by SQL `hot_key_expr` and the rest by row ID."""
    key_expr = f"if(id % 3 = 0, {hot_key_expr}, string(id)) AS k"
    return spark.range(ROW_COUNT, numPartitions=12).selectExpr(
        key_expr, f"id AS {value_col}"
    )


@pytest.mark.parametrize(
    ("hot_left", "hot_right"),
    [
        ("'1'", "string(-id)"),
        ("string(id)", "'1'"),
        ("'1'", "'2'"),
        ("NULL", "NULL"),
        ("'only left'", "'only right'"),
    ],
)
def test_salted_join_is_correct_and_balanced(
    spark, as_if_large, uncoalesced, hot_left, hot_right
):
    left_df = make_skewed_df(spark, "a", hot_left)
    right_df = make_skewed_df(spark, "b", hot_right)
    joined_df = (
        JoinSide.probed(left_df, "k")
        .left_join(JoinSide.probed(right_df, "k"), "k")
        .rows
    )
    assert_same_frames(joined_df, left_df.join(right_df, "k", "left"))
    partition_sizes = Counter(
        collect_sorted_rows(joined_df.select(F.spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def test_hot_key_on_both_sides_produces_each_pair_once(spark, as_if_large):
    left_df, right_df = (
        spark.range(n).selectExpr("'hot' AS k", f"id AS of_{n}") for n in (200, 300)
    )
    sides = JoinSide.probed(left_df, "k"), JoinSide.probed(right_df, "k")
    assert all(side.hot for side in sides)
    assert_same_frames(
        sides[0].left_join(sides[1], "k").rows, left_df.join(right_df, "k")
    )


def test_small_input_skips_hot_key_detection(spark):
    assert JoinSide.probed(make_skewed_df(spark, "a", "'1'"), "k").hot == {}


def test_small_key_set_is_broadcast_and_null_safe(spark):
    keys_df = create_literal_df(spark, [["1"], ["1"], [None], ["absent"]], "k string")
    selected_df = KeySet(keys_df, ["k"], ScratchDir(spark)).select(
        make_skewed_df(spark, "a", "NULL")
    )
    assert selected_df.count() == ROW_COUNT // 3 + 1
    assert "hashpartitioning" not in get_query_plan(selected_df)


def test_large_key_set_selects_and_excludes_exact_matches(spark, as_if_large):
    df = make_skewed_df(spark, "a", "NULL")
    keys = KeySet(df.filter("a % 7 = 0"), ["k", "a + 1"], ScratchDir(spark))
    assert_same_frames(keys.select(df), df.filter("a % 7 = 0"))
    assert_same_frames(keys.exclude(df), df.filter("a % 7 != 0"))


@pytest.mark.parametrize(
    ("pick", "count"), [(KeySet.select, 600), (KeySet.exclude, ROW_COUNT - 600)]
)
def test_large_key_set_shuffles_few_unmatched_rows(
    spark, as_if_large, monkeypatch, pick, count
):
    df = spark.range(ROW_COUNT).selectExpr("string(id) AS k", "id")
    shuffled_row_counts = []
    original_left_join = JoinSide.left_join

    def spy_left_join(side, *args):
        shuffled_row_counts.append(side.rows.count())
        return original_left_join(side, *args)

    monkeypatch.setattr(JoinSide, "left_join", spy_left_join)
    assert (
        pick(KeySet(df.filter("id % 20 = 0"), ["k"], ScratchDir(spark)), df).count()
        == count
    )
    assert 600 <= sum(shuffled_row_counts) < 600 + 0.03 * ROW_COUNT


def test_key_set_is_exact_with_saturated_bloom_filter_and_mixed_int_types(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_SIEVE_WORDS", 30)
    df = spark.range(ROW_COUNT)
    keys = KeySet(
        df.filter("id % 20 = 0").selectExpr("int(id) AS id"), ["id"], ScratchDir(spark)
    )
    assert_same_frames(keys.select(df), df.filter("id % 20 = 0"))
    assert_same_frames(keys.exclude(df), df.filter("id % 20 != 0"))


def test_large_key_set_join_spreads_hot_key_across_partitions(
    spark, as_if_large, uncoalesced
):
    df = make_skewed_df(spark, "a", "'1'")
    selected_df = KeySet(df, ["k"], ScratchDir(spark)).select(df)
    partition_sizes = Counter(
        collect_sorted_rows(selected_df.select(F.spark_partition_id()))
    )
    assert (
        partition_sizes.total() == ROW_COUNT
        and max(partition_sizes.values()) < 0.25 * ROW_COUNT
    )


def test_get_latest_per_key_returns_entire_latest_row(spark):
    versions = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, 1, 1, "only"),
    ]
    df = create_literal_df(spark, versions, "k string, time int, id int, v string")
    assert collect_sorted_rows(get_latest_per_key(df, ["k"], ["time", "id"])) == [
        versions[3],
        versions[2],
    ]


def test_finds_frequent_values_when_cardinality_exceeds_counters(spark):
    value_expr = "CASE WHEN id < 12000 THEN 'early' WHEN id % 10 = 0 THEN 'spread' ELSE string(id) END"
    df = spark.range(200_000, numPartitions=5).selectExpr(f"{value_expr} AS v")
    approx_counts = dict(
        collect_sorted_rows(find_frequent_values(df, "v", 0.05), "value", "approx_rows")
    )
    assert approx_counts == pytest.approx(
        {"early": 12_000, "spread": 18_800}, abs=2_500
    )


def test_running_totals_accumulate_across_range_partitions(spark, uncoalesced):
    rng = random.Random(2)
    amounts = [(n, Decimal(rng.randint(-5, 30)) / 10**9) for n in range(300)]
    df = create_literal_df(spark, amounts, "id int, amount decimal(38, 9)")
    sorted_rows = sorted(amounts, key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(amount for _, amount in sorted_rows))
    expected = [
        (*row, n + 1, totals[n], totals[-1]) for n, row in enumerate(sorted_rows)
    ]
    ranked_df = with_running_total(df, "amount", [F.desc("amount"), F.asc("id")])
    assert_same_rows(collect_sorted_rows(ranked_df), expected)


def test_lookbacks_cross_block_boundaries_and_respect_gaps(spark):
    periods = random.Random(3).sample(range(-400, 800), 600)
    df = create_literal_df(spark, [[period] for period in periods], "p int")
    result_df = with_lookbacks(
        df, F.col("p"), last=Lookback("p", 1, 1), week=Lookback("p", 0, 6)
    )
    expected = [
        (
            p,
            p - 1 if p - 1 in periods else None,
            sum(q for q in periods if 0 <= p - q <= 6),
        )
        for p in periods
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    groups = {
        "wide": rng.normal(0, 1000, 501).tolist(),
        "ties": rng.integers(0, 4, 100).astype(float).tolist(),
        None: [7.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    df = create_literal_df(spark, rows, "k string, v double")
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.937, "most": 1.0}
    expected = [
        (
            key,
            len(group),
            np.mean(group),
            *np.quantile(group, list(probabilities.values())),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(compute_exact_quantiles(df, ["k"], "v", probabilities)),
        expected,
    )
