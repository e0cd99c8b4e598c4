"""Tests that approximate queries match exact results within their error bounds."""

import math
from collections import defaultdict

import pytest

from martwright.plain_sql import plain_sql
from martwright.quality import queries as quality
from martwright.reports import queries as reports
from tests.support import collect_sorted_rows, run_sql

pytestmark = pytest.mark.parametrize("data", ["sample", "messy", "scrambled", "empty"])


@pytest.mark.parametrize("query", [quality.raw_column_profile])
def test_column_profile_is_exact_except_for_distinct_counts(result, data_dir, query):
    exact = run_sql(plain_sql("exact_column_profile"), data_dir)
    for row, (*counts, distinct) in zip(
        collect_sorted_rows(result), collect_sorted_rows(exact), strict=True
    ):
        assert list(row[:-1]) == counts
        assert row[-1] == pytest.approx(distinct, rel=0.05, abs=min(distinct, 2))


@pytest.mark.parametrize("query", [reports.approx_buyer_rollup])
def test_buyer_counts_are_within_five_percent_at_every_rollup_level(
    result, data_dir, query
):
    exact = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            run_sql(plain_sql("exact_buyer_rollup"), data_dir)
        )
    }
    assert {row[:3]: row[3] for row in collect_sorted_rows(result)} == pytest.approx(
        exact, rel=0.05, abs=2
    )


@pytest.mark.parametrize("query", [reports.approx_delivery_percentiles])
def test_percentile_rank_error_is_within_half_a_percent(result, data_dir, query):
    days_by_state = defaultdict(list)
    enriched = run_sql(plain_sql("order_enriched"), data_dir)
    for state, days in collect_sorted_rows(
        enriched.select(["customer_state", "delivery_days"]).drop_null()
    ):
        days_by_state[state].append(days)
    assert len(result) == len(days_by_state)
    for state, count, min_days, max_days, *estimates in collect_sorted_rows(result):
        days = days_by_state[state]
        assert (count, min_days, max_days) == (len(days), days[0], days[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                estimate in days[min_rank - 1 : math.ceil((quantile + 0.005) * count)]
            )


@pytest.mark.parametrize("query", [reports.approx_best_selling_products])
def test_best_sellers_include_all_frequent_products_and_exclude_rare_ones(
    result, data_dir, query
):
    count_sql = "SELECT product_id, count(*) FROM raw_order_items GROUP BY ALL"
    exact_units = dict(collect_sorted_rows(run_sql(count_sql, data_dir).drop_null()))
    total = sum(exact_units.values())
    approx_units = dict(collect_sorted_rows(result, "product_id", "approx_units"))
    assert {product for product, n in exact_units.items() if n >= 0.002 * total} <= set(
        approx_units
    )
    for product, estimate, total_units in collect_sorted_rows(result):
        assert total_units == total and exact_units[product] >= 0.001 * total
        assert abs(estimate - exact_units[product]) <= 0.001 * total
