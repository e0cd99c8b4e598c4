"""Tests for the enriched table and marts, using hand-computed values for the small shop dataset."""

import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.models.enriched import COLUMNS, Extension, enrich_orders
from martwright.models.layers import Layers
from martwright.models.layouts import BY_MONTH_AND_SELLER, filter_by_date_range, publish
from martwright.models.marts import DAILY_SALES, SELLER_PERFORMANCE, STATE_SALES
from martwright.models.order_systems import stage_wholesale_items
from martwright.operators.frames import SMALL_TABLE_BYTES_CONF, create_literal_df
from martwright.plain_sql import plain_sql
from tests import shop
from tests.support import (
    assert_matches_sql,
    assert_same_frames,
    get_query_plan,
    collect_sorted_rows,
    write_export,
)


@pytest.fixture
def layers(spark, shop_dir):
    return Layers(spark, shop_dir)


def test_orders_fan_out_only_on_line_items_and_duplicate_lookup_keys(layers):
    columns = ["order_id", "product_category_name_english", "total_payment_value"]
    assert collect_sorted_rows(
        layers.enriched(), *columns, "avg_review_score", "delivery_days"
    ) == [
        *[("o1", "toys", 33, 5, 1)] * 3,
        ("o2", None, None, 1, 5),
        ("o3", None, None, None, None),
        ("o4", "books", None, 3.5, None),
        ("o4", "reading", None, 3.5, None),
        ("o5", "toys", None, None, -1),
    ]


def test_daily_sales_averages_over_line_items_and_counts_empty_order_as_one_item(
    layers,
):
    assert collect_sorted_rows(layers.mart(DAILY_SALES)) == [
        (date(2023, 6, 10), 1, 1, 20, 4, 24, None, -1),
        (date(2024, 1, 1), 2, 4, 35, 3, 33, 4, 2),
        (date(2024, 1, 2), 1, 1, None, None, None, None, None),
        (date(2024, 1, 8), 1, 2, 14, 4, 18, 3.5, None),
    ]


def test_unmatched_sellers_are_kept_and_states_are_case_sensitive(layers):
    sellers = collect_sorted_rows(
        layers.mart(SELLER_PERFORMANCE), "seller_id", "seller_state", "total_orders"
    )
    assert sellers == [("s1", "AA", 2), ("s2", "BB", 1), ("s9", None, 1)]
    assert collect_sorted_rows(layers.mart(STATE_SALES), "customer_state") == [
        ("AA",),
        ("BB",),
        ("aa",),
    ]


def test_mart_prunes_columns_and_uses_no_python_udfs(layers):
    plan = get_query_plan(layers.mart(DAILY_SALES))
    read_schemas = " ".join(re.findall("ReadSchema: (.*)", plan))
    assert "review_score" in read_schemas
    assert not re.search(
        "review_comment|payment|customer_city|order_approved_at", read_schemas
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_locations_are_means_of_distinct_valid_points(layers):
    locations = collect_sorted_rows(
        layers.located(), "order_id", "customer_lng", "seller_lng", "distance_km"
    )
    assert len(locations) == 8
    assert locations[0] == ("o1", 0, 90, pytest.approx(10007.543))
    assert locations[3] == ("o2", None, 90, None)


def test_extension_joins_on_any_staging_key(spark, layers):
    tiers_df = create_literal_df(
        spark, [("s2", "gold")], "seller_id string, tier string"
    )
    extended_df = enrich_orders(layers.staging(), [Extension(tiers_df, "seller_id")])
    assert extended_df.columns == [*COLUMNS, "tier"]
    assert collect_sorted_rows(extended_df.filter("tier = 'gold'"), "order_id") == [
        ("o2",)
    ]
    with pytest.raises(ValueError, match="no staging model has a column tier"):
        enrich_orders(layers.staging(), [Extension(tiers_df, "tier")])


@pytest.mark.parametrize(
    "hot_table", ["raw_order_items", "raw_orders", "raw_customers"]
)
def test_duplicate_rows_are_spread_across_tasks(
    spark, as_if_large, set_conf, tmp_path, hot_table
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.files.maxPartitionBytes", 8_000)
    set_conf("spark.sql.files.openCostInBytes", 0)
    ids = [str(number) for number in range(3_000)]
    tables = {
        "raw_orders": [shop.make_order(n, n, "2024-01-01") for n in ids],
        "raw_order_items": [shop.make_order_item(n, "1", n, n, "5", "1") for n in ids],
        "raw_order_reviews": [shop.make_review(n, n, "4") for n in ids],
        "raw_customers": [shop.make_customer(n, "AA") for n in ids],
        "raw_sellers": [shop.make_seller(n, "BB") for n in ids],
    }
    tables[hot_table] = [
        record for row in tables[hot_table] for record in (row, tables[hot_table][0])
    ]
    data_dir = write_export(tmp_path, **tables)
    enriched_df = Layers(spark, data_dir).enriched()
    assert not re.search(
        "shipping_limit_date|order_approved_at|unique_id", get_query_plan(enriched_df)
    )
    arrow_table = enriched_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert_matches_sql(
        arrow_table.drop_columns("task"), plain_sql("order_enriched"), data_dir
    )
    assert (
        max(Counter(collect_sorted_rows(arrow_table, "task")).values())
        < len(arrow_table) / 3
    )


def test_date_range_filter_prunes_partitions(layers, warehouse):
    published_df = publish(
        warehouse.intermediate("lines"), layers.enriched(), BY_MONTH_AND_SELLER
    )
    week_df = filter_by_date_range(published_df, date(2024, 1, 2), date(2024, 1, 8))
    assert collect_sorted_rows(week_df, "order_id") == [("o3",), ("o4",), ("o4",)]
    assert re.search(
        r"PartitionFilters: .*order_month#\d+ >= 2024-01-01", get_query_plan(week_df)
    )


def test_wholesale_amounts_are_rounded_to_cents_first(spark):
    rows = [(1, 1.005, 0.125), (2, float("nan"), 0.1), (3, 2.0, float("inf"))]
    items_df = create_literal_df(
        spark, rows, "l_orderkey bigint, l_extendedprice double, l_tax double"
    )
    assert collect_sorted_rows(stage_wholesale_items(items_df)) == [
        ("1", Decimal("1.01"), Decimal("0.1313")),
        ("2", None, None),
        ("3", 2, None),
    ]


@pytest.mark.parametrize(
    ("mart", "unread"),
    [
        (DAILY_SALES, {"customer_id", "product_id", "seller_id"}),
        (STATE_SALES, {"product_id", "seller_id"}),
        (SELLER_PERFORMANCE, {"customer_id", "product_id"}),
    ],
)
def test_unused_lookups_preserve_fan_out_without_shuffling_line_items(
    spark, tmp_path, set_conf, mart, unread
):
    set_conf(SMALL_TABLE_BYTES_CONF, 20_000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", 20_000)
    ids = ["c1", "p1", "s1", "s1", None, None, *map(str, range(20_000))]
    extra_rows = {
        "raw_customers": [shop.make_customer(key, "DD") for key in ids],
        "raw_products": [shop.make_product(key, "brinquedo") for key in ids],
        "raw_sellers": [shop.make_seller(key, "DD") for key in ids],
    }
    tables = {
        name: rows + extra_rows.get(name, []) for name, rows in shop.TABLES.items()
    }
    layers = Layers(spark, write_export(tmp_path, **tables))
    mart_df = layers.mart(mart)
    assert unread.isdisjoint(
        re.findall(r"hashpartitioning\((\w+)#", get_query_plan(mart_df))
    )
    assert_same_frames(mart_df, mart.build(layers.enriched()))
    assert_matches_sql(mart_df, plain_sql(mart.name), layers.data_dir)
