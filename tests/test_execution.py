"""Tests for Spark query plans and execution settings that affect scalability."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from martwright.cli import get_public_functions
from martwright.concurrency import map_concurrently, run_each
from martwright.models.layers import Layers
from martwright.models.marts import SELLER_PERFORMANCE, STATE_SALES
from martwright.plain_sql import plain_sql
from martwright.plans import mart_totals
from martwright.plans.build import build_models
from martwright.reports import assortment
from martwright.reports import queries as reports
from martwright.session import get_small_split_session
from martwright.storage.scratch import get_shared_checkpoint_dir
from tests.support import assert_matches_sql, get_query_plan


def test_reports_avoid_cross_joins_and_python_udfs(spark, shop_dir):
    def find_slow_operators(query):
        return re.findall(
            "Cartesian|NestedLoop|Python|InPandas",
            get_query_plan(query(spark, shop_dir)),
        )

    queries = get_public_functions(reports)
    slow_operators = dict(
        zip(
            queries, run_each(spark, find_slow_operators, queries.values()), strict=True
        )
    )
    assert slow_operators == dict.fromkeys(queries, [])


def test_warehouse_queries_push_down_filters_to_one_materialized_table(spark, stocked):
    build_models(stocked)
    series_plan = get_query_plan(
        reports.daily_gmv_series(spark, stocked.base, date(2024, 1, 2))
    )
    assert (
        "GreaterThanOrEqual(order_date,2024-01-02)" in series_plan
        and "Join" not in series_plan
    )
    assert "TakeOrderedAndProject" in get_query_plan(
        reports.top_sellers(spark, stocked.base)
    )
    mart_plan = get_query_plan(
        SELLER_PERFORMANCE.build(stocked.intermediate("order_enriched").read())
    )
    assert (
        "PushedFilters: [IsNotNull(seller_id)]" in mart_plan
        and "customer_city" not in mart_plan
    )


def test_drilldown_sort_partitions_scale_with_input_size(spark, shop_dir, monkeypatch):
    def count_sort_partitions(bytes_per_sort):
        monkeypatch.setattr(assortment, "INPUT_BYTES_PER_SORT", bytes_per_sort)
        plan = get_query_plan(reports.sales_drilldown(spark, shop_dir))
        return max(
            map(int, re.findall(r"hashpartitioning\(order_id#\d+, (\d+)\)", plan))
        )

    assert count_sort_partitions(250) >= 2 * count_sort_partitions(500) > 16
    assert_matches_sql(
        reports.sales_drilldown(spark, shop_dir), plain_sql("sales_drilldown"), shop_dir
    )


def test_small_split_session_scales_with_input_and_preserves_caller_conf(
    spark, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "4k")
    set_conf("spark.sql.parquet.compression.codec", "gzip")
    original_conf = spark.conf.getAll
    assert get_small_split_session(spark, 1024) is spark
    for input_bytes, partitions in [(2048, "8"), (102_400, "100"), (1_024_000, "1000")]:
        assert get_small_split_session(
            spark, input_bytes
        ).conf.getAll == original_conf | {
            "spark.sql.files.maxPartitionBytes": "1024",
            "spark.sql.shuffle.partitions": partitions,
        }
    assert spark.conf.getAll == original_conf


def test_order_count_shuffles_only_key_columns(spark, shop_dir):
    enriched_df = Layers(spark, shop_dir).joined_once().enriched()
    plan = re.sub(
        r"#\d+",
        "",
        get_query_plan(mart_totals._aggregate_totals(STATE_SALES, enriched_df)),
    )
    shuffled_columns = re.findall(r"Exchange\nInput \[\d+\]: \[(.*order_id.*)\]", plan)
    assert shuffled_columns == ["customer_state, order_id"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_shared_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_jobs_inherit_caller_tags_and_raise_in_submission_order(spark):
    def run_job(divisor):
        return 6 // divisor, spark.getTags()

    spark.addTag("nightly")
    try:
        results = map_concurrently(spark, run_job, [2, 0, 3])
        assert next(results) == (3, {"nightly"})
        with pytest.raises(ZeroDivisionError):
            next(results)
    finally:
        spark.removeTag("nightly")
